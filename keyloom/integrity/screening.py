"""Validation of incoming rows against a table's schema and constraints."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    desc,
    get,
    lit,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from keyloom.functions.columns import get_key_columns, get_join_key_mapping
from keyloom.functions.logic import any_null
from keyloom.integrity.conform import (
    FAILED_COLUMNS,
    RAW,
    align_columns,
    build_casts,
    apply_conversions,
)
from keyloom.integrity.rules import (
    Check,
    ForeignKey,
    NotNull,
    PrimaryKey,
    Rule,
    Table,
    Unique,
)
from keyloom.operators.duplicates import flag_first_per_key
from keyloom.operators.joins import flag_matches, lookup_join
from keyloom.plans.skew import has_hot_key

BROKEN_RULE = "broken_rule"
RAW_VALUES = "raw_values"


def validate_rows(
    df: DataFrame,
    table: Table,
    read_parent: Callable[[str], DataFrame],
    stored: DataFrame | None = None,
    *,
    by_name: bool = True,
    prefer: Sequence[str] = (),
    taken_keys: DataFrame | None = None,
) -> DataFrame:
    """Cast incoming rows to the table's schema and record each row's first violated rule in :data:`BROKEN_RULE`.

    Types are checked first: a failed cast is reported as ``type_<column>``, and :data:`RAW_VALUES` preserves
    the original input. The declared rules follow in order, with uniqueness checked last so that an invalid row
    never causes a valid one to be rejected as a duplicate. Among duplicates, an existing row in ``stored`` takes
    precedence; otherwise the first row ordered by ``prefer`` and then by the other columns, nulls last, is kept.

    A caller that already knows which incoming keys exist can pass them, deduplicated, as ``taken_keys`` instead
    of ``stored``. Foreign keys must reference columns that are unique in the parent.
    """
    schema = StructType.fromDDL(table.columns)
    typed_df = _cast_to_schema(
        align_columns(df, schema, by_name=by_name, defaults=table.defaults), schema
    )
    skew_candidates = [
        rule for rule in table.enabled_rules(Unique) if not rule.unique_at_source
    ]
    skewed_rule_names = {
        rule.name for rule in skew_candidates if has_hot_key(typed_df, rule.columns)
    }

    validated_df = typed_df
    for rule in table.enabled_rules(NotNull, Check, PrimaryKey, ForeignKey):
        if isinstance(rule, ForeignKey):
            validated_df = _flag_orphans(validated_df, rule, read_parent(rule.parent))
        else:
            validated_df = _flag_violations(validated_df, rule, rule.is_broken())
    for rule in table.enabled_rules(Unique):
        existing_keys_df = (
            taken_keys
            if stored is None
            else _find_existing_keys(
                typed_df.select(*get_key_columns(rule.columns)), stored
            )
        )
        validated_df = _flag_duplicates(
            _add_existing_key_placeholders(validated_df, existing_keys_df),
            rule,
            prefer,
            salted=rule.name in skewed_rule_names,
        )
    return validated_df.select(*schema.names, BROKEN_RULE, RAW_VALUES)


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    casts = build_casts(df, schema)
    if not casts:
        return df.withColumns(
            dict.fromkeys((BROKEN_RULE, RAW_VALUES), lit(None).cast("string"))
        )
    error_columns = {
        BROKEN_RULE: concat(lit("type_"), get(FAILED_COLUMNS, 0)),
        RAW_VALUES: to_json(RAW),
    }
    return (
        apply_conversions(df, casts)
        .withColumns(error_columns)
        .drop(FAILED_COLUMNS, RAW)
    )


def _flag_violations(df: DataFrame, rule: Rule, is_violation: Column) -> DataFrame:
    return df.withColumn(
        BROKEN_RULE, coalesce(BROKEN_RULE, when(is_violation, rule.name))
    )


def _flag_orphans(df: DataFrame, rule: ForeignKey, parent_df: DataFrame) -> DataFrame:
    is_orphan = ~col("_has_parent") & ~any_null(list(get_join_key_mapping(rule.on)))
    return _flag_violations(
        flag_matches(df, parent_df, rule.on, "_has_parent"), rule, is_orphan
    ).drop("_has_parent")


def _find_existing_keys(keys_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct incoming keys that already exist in ``stored``.

    Keys are matched by hash. The hashes are small enough to broadcast even for a large batch, which avoids
    shuffling the table, and a hash collision only adds a placeholder row that matches no incoming key.
    """
    key_hash = xxhash64(*keys_df.columns).alias("_hash")
    stored_keys_df = stored.select(
        *(col(field.name).cast(field.dataType) for field in keys_df.schema)
    ).select("*", key_hash)
    return (
        lookup_join(
            stored_keys_df, keys_df.select(key_hash).distinct(), "_hash", "left_semi"
        )
        .drop("_hash")
        .distinct()
    )


def _add_existing_key_placeholders(
    df: DataFrame, existing_keys_df: DataFrame | None
) -> DataFrame:
    df = df.withColumn("_is_stored", lit(False))
    if existing_keys_df is None:
        return df
    return df.unionByName(
        existing_keys_df.withColumn("_is_stored", lit(True)), allowMissingColumns=True
    )


def _flag_duplicates(
    df: DataFrame, rule: Unique, prefer: Sequence[str], salted: bool
) -> DataFrame:
    ranking_columns = (
        *get_key_columns(rule.columns),
        "_is_stored",
        BROKEN_RULE,
        *prefer,
    )
    tiebreakers = [name for name in df.columns if name not in ranking_columns]
    order_by = [
        desc("_is_stored"),
        asc_nulls_first(BROKEN_RULE),
        *map(asc_nulls_last, [*prefer, *tiebreakers]),
    ]
    incoming_df = flag_first_per_key(
        df, rule.columns, order_by, "_first", salted=salted
    ).filter("NOT _is_stored")
    return _flag_violations(incoming_df, rule, ~col("_first") & ~rule.is_exempt()).drop(
        "_first", "_is_stored"
    )
