"""``ANY``, ``ALL`` and ``NOT IN`` over sets of any size, with SQL semantics for nulls and empty sets.

Spark does not support ``ANY`` or ``ALL`` subqueries, and for ``NOT IN`` it broadcasts the set regardless of size.
"""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    count,
    count_if,
    isnotnull,
    isnull,
    struct,
    when,
)

from keyloom.functions.columns import ColumnOrName, to_column
from keyloom.operators.joins import lookup_join

_COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "<>": operator.ne,
}
_NEGATED_COMPARISONS = {"<": ">=", "<=": ">", ">": "<=", ">=": "<", "=": "<>"}


def compare_any(value: ColumnOrName, comparison: str, members: DataFrame) -> Column:
    """Return the predicate ``value <comparison> ANY (members)`` for a single-column set. It is safe to negate.

    The result is true if the comparison is true for any member, false if it is false for all members or the set is
    empty, and null otherwise. Values are compared only with the set's minimum and maximum. For ``= ANY``, use a semi-join.
    """
    if comparison not in _COMPARISONS:
        raise ValueError(f"ANY supports {', '.join(_COMPARISONS)}, not {comparison!r}")
    compare = _COMPARISONS[comparison]
    value = to_column(value)
    stats = _summarise_members(members)
    has_match = compare(value, stats["lowest"]) | compare(value, stats["highest"])
    unknown_if_null_member = when(stats["n_null"] == 0, False)
    return (stats["size"] > 0) & (has_match | unknown_if_null_member)


def compare_all(value: ColumnOrName, comparison: str, members: DataFrame) -> Column:
    """Return the predicate ``value <comparison> ALL (members)`` for a single-column set. It is safe to negate.

    Unlike a comparison with the maximum, it is true for an empty set and never true for a set that contains
    a null. For ``<> ALL``, use :func:`not_in`.
    """
    if comparison not in _NEGATED_COMPARISONS:
        raise ValueError(
            f"ALL supports {', '.join(_NEGATED_COMPARISONS)}, not {comparison!r}"
        )
    return ~compare_any(value, _NEGATED_COMPARISONS[comparison], members)


def not_in(df: DataFrame, column: str, members: DataFrame) -> DataFrame:
    """Return the rows where ``column NOT IN (members)`` is true, for a single-column set.

    An empty set keeps every row, and a set containing a null keeps none. Any other set also drops rows with a null value.
    """
    member_col = _single_column_name(members)
    has_null = members.agg(bool_or(isnull(member_col))).scalar()
    is_empty = has_null.isNull()
    candidates = df.filter(is_empty | (~has_null & isnotnull(column)))
    return lookup_join(
        candidates, members.distinct(), {column: member_col}, "left_anti"
    )


def _summarise_members(members: DataFrame) -> Column:
    member_col = _single_column_name(members)
    stats = struct(
        count("*").alias("size"),
        count_if(isnull(member_col)).alias("n_null"),
        F.min(member_col).alias("lowest"),
        F.max(member_col).alias("highest"),
    )
    return members.agg(stats).scalar()


def _single_column_name(members: DataFrame) -> str:
    if len(members.columns) != 1:
        raise ValueError(f"the set must have one column, not {members.columns}")
    return members.columns[0]
