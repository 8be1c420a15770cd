"""Table and named constraint definitions. These are plain values and do not require a Spark session."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import Column
from pyspark.sql.functions import expr

from keyloom.functions.columns import (
    JoinKey,
    Key,
    get_key_columns,
    get_join_key_mapping,
)
from keyloom.functions.logic import all_null, any_null


@dataclass(frozen=True)
class Rule:
    """A constraint whose name is unique within its table."""

    name: str
    enabled: bool = field(default=True, kw_only=True)


@dataclass(frozen=True)
class NotNull(Rule):
    """Requires all of the columns to be non-null."""

    columns: Key

    def is_broken(self) -> Column:
        """Return a condition that is true for rows that violate the rule."""
        return any_null(self.columns)


@dataclass(frozen=True)
class Check(Rule):
    """Requires that a row-level Spark SQL condition is not false. A null result passes."""

    condition: str

    def is_broken(self) -> Column:
        """Return a condition that is true for rows that violate the rule."""
        return ~expr(self.condition)


@dataclass(frozen=True)
class Unique(Rule):
    """Requires the combination of columns to be unique. Rows where all of them are null are exempt.

    ``unique_at_source`` declares that the input has no hot keys, so a load can skip the skew detection scan.
    The constraint is still enforced.
    """

    columns: Key
    unique_at_source: bool = field(default=False, kw_only=True)

    def is_exempt(self) -> Column:
        """Return a condition that is true for rows exempt from the uniqueness check."""
        return all_null(self.columns)


@dataclass(frozen=True)
class PrimaryKey(Unique):
    """Requires the combination of columns to be unique and each column to be non-null."""

    def is_broken(self) -> Column:
        """Return a condition that is true for rows with a null key column. Uniqueness is checked separately."""
        return any_null(self.columns)


@dataclass(frozen=True)
class ForeignKey(Rule):
    """Requires the columns to reference a row in the parent table, unless any of them is null."""

    on: JoinKey
    parent: str

    def from_parent(self) -> dict[str, str]:
        """Return the join key as a mapping from parent columns to child columns."""
        return {
            parent_col: child_col
            for child_col, parent_col in get_join_key_mapping(self.on).items()
        }


@dataclass(frozen=True)
class Table:
    """A table definition: its name, its schema as a Spark DDL string, and its rules in evaluation order.

    ``defaults`` maps column names to the Spark SQL expressions used when an insert omits the column.
    """

    name: str
    columns: str
    rules: Sequence[Rule] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        names = [rule.name for rule in self.rules]
        if len(set(names)) < len(names):
            raise ValueError(f"table {self.name!r} uses a rule name twice: {names}")

    def enabled_rules(self, *rule_types: type[Rule]) -> list:
        """Return the enabled rules, optionally filtered by type."""
        return [
            rule
            for rule in self.rules
            if rule.enabled and isinstance(rule, rule_types or Rule)
        ]

    def primary_key(self) -> list[str]:
        """Return the columns of the enabled primary key."""
        primary_keys = self.enabled_rules(PrimaryKey)
        if not primary_keys:
            raise ValueError(f"table {self.name!r} has no primary key")
        return get_key_columns(primary_keys[0].columns)


class DataModel:
    """An immutable collection of related tables. Each modification returns a new model."""

    def __init__(self, *tables: Table):
        self._tables = {table.name: table for table in tables}

    def __getitem__(self, name: str) -> Table:
        return self._tables[name]

    def __iter__(self) -> Iterator[Table]:
        return iter(self._tables.values())

    def add_rule(self, table_name: str, rule: Rule) -> "DataModel":
        """Return a new model with the rule added to the table."""
        return self._with_rules(table_name, [*self[table_name].rules, rule])

    def drop_rule(self, table_name: str, name: str) -> "DataModel":
        """Return a new model without the named rule."""
        dropped_rule = self._rule(table_name, name)
        return self._with_rules(
            table_name,
            [rule for rule in self[table_name].rules if rule is not dropped_rule],
        )

    def disable_rule(self, table_name: str, name: str) -> "DataModel":
        """Return a new model with the named rule still declared, but neither checked nor enforced."""
        return self._switched(table_name, name, enabled=False)

    def enable_rule(self, table_name: str, name: str) -> "DataModel":
        """Return a new model with the named rule enabled."""
        return self._switched(table_name, name, enabled=True)

    def references_to(self, parent: str) -> list[tuple[str, ForeignKey]]:
        """Return a (child table name, foreign key) pair for each enabled foreign key that references ``parent``."""
        return [
            (child.name, fk)
            for child in self
            for fk in child.enabled_rules(ForeignKey)
            if fk.parent == parent
        ]

    def parents_first(self) -> list[Table]:
        """Return the tables sorted topologically by enabled foreign keys. Cycles and self-references raise an error."""
        dependencies = {
            table.name: [fk.parent for fk in table.enabled_rules(ForeignKey)]
            for table in self
        }
        try:
            return [
                self[name]
                for name in TopologicalSorter(dependencies).static_order()
                if name in dependencies
            ]
        except CycleError as error:
            raise ValueError(
                f"disable a foreign key to break the cycle {error.args[1]}"
            ) from None

    def _rule(self, table_name: str, name: str) -> Rule:
        for rule in self[table_name].rules:
            if rule.name == name:
                return rule
        raise KeyError(f"table {table_name!r} has no rule {name!r}")

    def _switched(self, table_name: str, name: str, enabled: bool) -> "DataModel":
        old_rule = self._rule(table_name, name)
        new_rule = replace(old_rule, enabled=enabled)
        return self._with_rules(
            table_name,
            [new_rule if rule is old_rule else rule for rule in self[table_name].rules],
        )

    def _with_rules(self, table_name: str, rules: Sequence[Rule]) -> "DataModel":
        return DataModel(
            *(
                replace(table, rules=rules) if table.name == table_name else table
                for table in self
            )
        )
