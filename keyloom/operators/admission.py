"""Validation of changes against reference tables before they are applied, like a set-based ``BEFORE`` trigger."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from keyloom.errors import ChangeRefused
from keyloom.functions.columns import JoinKey
from keyloom.functions.logic import all_of, is_true
from keyloom.operators.joins import flag_matches


@dataclass(frozen=True)
class ReferenceRequirement:
    """A referential constraint: a change must match a row in ``eligible``, which must be unique on the join key."""

    eligible: DataFrame
    on: JoinKey


@dataclass(frozen=True)
class AdmissionRule:
    """The constraints a change must satisfy and the error to report if it doesn't.

    ``conditions`` are predicates on the change's own columns. Null or unmatched keys fail validation, as do conditions
    that evaluate to null.
    """

    requirements: Sequence[ReferenceRequirement]
    error_code: int
    error_message: str
    conditions: Sequence[Column] = ()

    def vet(self, changes: DataFrame) -> DataFrame:
        """Add an ``admitted`` flag, plus ``error_code`` and ``error_message`` for rejected changes."""
        flag_cols = [f"_meets_{index}" for index in range(len(self.requirements))]
        for flag_col, requirement in zip(flag_cols, self.requirements):
            changes = flag_matches(
                changes, requirement.eligible, requirement.on, flag_col
            )
        is_admitted = all_of([*map(col, flag_cols), *map(is_true, self.conditions)])
        result_cols = {
            "admitted": is_admitted,
            "error_code": when(~is_admitted, self.error_code),
            "error_message": when(~is_admitted, self.error_message),
        }
        return changes.withColumns(result_cols).drop(*flag_cols)

    def require_all(self, changes: DataFrame) -> None:
        """Raise :class:`ChangeRefused` if any change fails validation."""
        if not self.vet(changes).filter("NOT admitted").isEmpty():
            raise ChangeRefused(self.error_code, self.error_message)
