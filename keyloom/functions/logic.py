"""Predicate helpers for SQL three-valued logic."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, isnull, lit, when

from keyloom.functions.columns import Key, get_key_columns


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false, so that it is safe to negate or store."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def any_null(key: Key) -> Column:
    """Return whether any key column is null."""
    return any_of(isnull(name) for name in get_key_columns(key))


def all_null(key: Key) -> Column:
    """Return whether all key columns are null."""
    return all_of(isnull(name) for name in get_key_columns(key))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the order given.

    Exploding the array assigns a row to multiple labels in one pass, whereas a union would scan once per label.
    """
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none matches."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(None).cast("string"))


def outside_band(value: Column, lower_bound: Column, upper_bound: Column) -> Column:
    """Return whether a value is out of range. A null bound is treated as unbounded; a null value returns false."""
    return is_true((value < lower_bound) | (value > upper_bound))
