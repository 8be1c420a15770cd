"""Relationship filters on entities: exists, not exists, matches all, matches only, and shared values.

Each operator reduces the facts to one row per key before joining, so joins never fan out and skewed keys
are partially aggregated in every task before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct

from keyloom.functions.columns import (
    JoinKey,
    Key,
    get_key_columns,
    get_join_key_mapping,
)
from keyloom.functions.logic import all_of, any_of, is_true
from keyloom.operators.joins import lookup_join
from keyloom.plans.lineage import Snapshot


def filter_with_match(entities: DataFrame, facts: DataFrame, on: JoinKey) -> DataFrame:
    """Return the entities (one row per key) referenced by at least one fact, using a semi join."""
    return entities.join(
        _distinct_keys(facts, on), list(get_join_key_mapping(on)), "left_semi"
    )


def filter_without_match(
    entities: DataFrame, facts: DataFrame, on: JoinKey
) -> DataFrame:
    """Return the entities (one row per key) not referenced by any fact, using an anti join. Null keys never match."""
    return entities.join(
        _distinct_keys(facts, on), list(get_join_key_mapping(on)), "left_anti"
    )


def keys_matching_all(facts: DataFrame, key: Key, *conditions: Column) -> DataFrame:
    """Return the keys that have at least one matching fact for each condition."""
    all_matched = all_of(bool_or(condition) for condition in conditions)
    return _keys_where(facts.filter(any_of(conditions)), key, all_matched)


def keys_matching_except(
    facts: DataFrame, key: Key, include: Column, exclude: Column
) -> DataFrame:
    """Return the keys with a fact matching ``include`` and none matching ``exclude``. Null is not a match."""
    return _keys_where(
        facts.filter(include | exclude),
        key,
        bool_or(include) & ~bool_or(is_true(exclude)),
    )


def keys_matching_only(facts: DataFrame, key: Key, condition: Column) -> DataFrame:
    """Return the keys with at least one fact and none that fails the condition. Null is not a failure."""
    return _keys_where(facts, key, ~bool_or(is_true(~condition)))


def relational_divide(
    facts: DataFrame, requirements: DataFrame, entity: str, group: str, item: str
) -> DataFrame:
    """Return each ``entity`` and ``group`` pair whose facts cover all of the group's items (relational division).

    ``requirements`` lists the ``item`` values of each group. Matched and required item counts are compared,
    which avoids cross joining entities with items. The result includes ``n_items``.
    """
    required_df = requirements.select(group, item).dropna().distinct()
    matched_df = lookup_join(facts.select(entity, item), required_df, item)
    counts_df = matched_df.groupBy(entity, group).agg(
        count_distinct(item).alias("n_items")
    )
    return lookup_join(
        counts_df,
        required_df.groupBy(group).count(),
        {group: group, "n_items": "count"},
        "left_semi",
    )


def find_peers(
    facts: DataFrame,
    entity: str,
    via: Key,
    anchor: object,
    *,
    keep_anchor: bool = False
) -> DataFrame:
    """Return the entities that share a ``via`` value with ``anchor``, and the number of shared values in ``n_shared``.

    The anchor's values are materialized first so that Spark knows their size. If they are small enough, it
    broadcasts them and filters the facts without a shuffle.
    """
    via_cols = get_key_columns(via)
    links_df = facts.select(entity, *via_cols).dropna()
    anchor_values = Snapshot(
        links_df.filter(col(entity) == anchor).select(*via_cols).distinct()
    )
    matched_df = lookup_join(links_df, anchor_values.rows, via_cols, "left_semi")
    if not keep_anchor:
        matched_df = matched_df.filter(col(entity) != anchor)
    return matched_df.groupBy(entity).agg(count_distinct(*via_cols).alias("n_shared"))


def filter_multi_valued_keys(df: DataFrame, key: Key, column: str) -> DataFrame:
    """Return the rows for which another row has the same key and a different, non-null ``column`` value.

    Such a row exists exactly when the minimum and maximum values for the key differ.
    """
    non_null_df = df.dropna(subset=[*get_key_columns(key), column])
    return lookup_join(
        non_null_df,
        _keys_where(non_null_df, key, F.min(column) != F.max(column)),
        key,
        "left_semi",
    )


def _keys_where(facts: DataFrame, key: Key, aggregate_condition: Column) -> DataFrame:
    return (
        facts.groupBy(*get_key_columns(key))
        .agg(aggregate_condition.alias("_met"))
        .filter("_met")
        .drop("_met")
    )


def _distinct_keys(facts: DataFrame, on: JoinKey) -> DataFrame:
    return facts.select(
        *(col(right).alias(left) for left, right in get_join_key_mapping(on).items())
    ).distinct()
