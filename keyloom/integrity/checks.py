"""Find constraint violations in stored tables."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from keyloom.functions.columns import (
    JoinKey,
    Key,
    get_key_columns,
    get_join_key_mapping,
)
from keyloom.functions.logic import (
    all_null,
    any_null,
    first_matching_label,
    matching_labels,
)
from keyloom.integrity.rules import (
    Check,
    DataModel,
    ForeignKey,
    NotNull,
    PrimaryKey,
    Table,
    Unique,
)
from keyloom.operators.joins import lookup_join, union_all


def find_missing_values(df: DataFrame, required_columns: Key) -> DataFrame:
    """Return rows with a null in any required column, listing those columns in ``missing_columns``."""
    missing_columns = matching_labels(
        {name: isnull(name) for name in get_key_columns(required_columns)}
    )
    return df.filter(any_null(required_columns)).withColumn(
        "missing_columns", missing_columns
    )


def find_duplicate_keys(df: DataFrame, key: Key) -> DataFrame:
    """Return duplicate values of a candidate key, with their count in ``n_rows``. All-null keys are ignored."""
    return _count_rows_per_key(df.filter(~all_null(key)), key).filter("n_rows > 1")


def find_primary_key_violations(df: DataFrame, key: Key) -> DataFrame:
    """Return invalid primary key values, with ``n_rows`` and a ``problem`` of ``null_key`` or ``repeated``."""
    violation_type = first_matching_label(
        {"null_key": any_null(key), "repeated": col("n_rows") > 1}
    )
    return (
        _count_rows_per_key(df, key)
        .withColumn("problem", violation_type)
        .filter("problem IS NOT NULL")
    )


def find_orphan_rows(df: DataFrame, parent_df: DataFrame, on: JoinKey) -> DataFrame:
    """Return rows whose foreign key has no null columns and no matching parent row."""
    key_map = get_join_key_mapping(on)
    return lookup_join(
        df.filter(~any_null(list(key_map))),
        parent_df.select(*key_map.values()).distinct(),
        on,
        "left_anti",
    )


def find_missing_parents(
    foreign_keys: Sequence[tuple[str, ForeignKey]], dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the key values with no matching parent row, for several ``(table name, foreign key)`` pairs.

    ``missing_value`` is a string, JSON-encoded for composite keys. ``n_rows`` is an array of row counts, one per entry
    in ``foreign_keys``. Each table is scanned once for all of its referencing and referenced keys. Values are
    pre-aggregated in each task and then matched to their parents in a single shuffle, without a join.
    """
    structs_by_table: dict[str, list[Column]] = defaultdict(list)
    target_ids: dict[tuple, int] = {}
    for index, (table, key) in enumerate(foreign_keys):
        key_map = get_join_key_mapping(key.on)
        common_dtypes = (
            dfs[table]
            .select(*key_map)
            .union(dfs[key.parent].select(*key_map.values()))
            .dtypes
        )
        types = [data_type for _, data_type in common_dtypes]
        target = (key.parent, *key_map.values(), *types)
        if target not in target_ids:
            target_ids[target] = len(target_ids)
            structs_by_table[key.parent].append(
                _build_reference_struct(
                    target_ids[target], list(key_map.values()), types, link=-1
                )
            )
        structs_by_table[table].append(
            _build_reference_struct(
                target_ids[target], list(key_map), types, link=index
            )
        )

    n_rows = array(
        *(count_if(col("link") == index) for index in range(len(foreign_keys)))
    )
    return (
        union_all(
            dfs[table].select(inline(array(*structs)))
            for table, structs in structs_by_table.items()
        )
        .filter("missing_value IS NOT NULL")
        .groupBy("target", "missing_value")
        .agg(F.min("link").alias("lowest_link"), n_rows.alias("n_rows"))
        .filter("lowest_link >= 0")
        .select("missing_value", "n_rows")
    )


def _build_reference_struct(
    target_id: int, columns: Sequence[str], types: Sequence[str], link: int
) -> Column:
    parts = [
        col(name).cast(data_type).cast("string")
        for name, data_type in zip(columns, types, strict=True)
    ]
    value = (
        parts[0]
        if len(parts) == 1
        else when(~any_null(columns), to_json(array(*parts)))
    )
    return struct(
        lit(target_id).alias("target"),
        value.alias("missing_value"),
        lit(link).alias("link"),
    )


def profile_cardinality(df: DataFrame, left: str, right: str) -> DataFrame:
    """Return a one-row cardinality profile of two columns, based on their distinct non-null pairs.

    ``max_rights`` is the maximum number of right values per left value, and ``max_lefts`` is the reverse. They
    determine whether ``kind`` is ``1:1``, ``1:N``, ``N:1`` or ``N:N``.
    """
    pairs_df = df.select(left, right).filter(~any_null([left, right])).distinct()
    degrees_df = union_all(
        pairs_df.groupBy(side)
        .count()
        .select("count", lit(side == left).alias("of_left"))
        for side in (left, right)
    )
    stats_df = degrees_df.selectExpr(
        "coalesce(sum(count) FILTER (WHERE of_left), 0) AS n_pairs",
        "coalesce(max(count) FILTER (WHERE of_left), 0) AS max_rights",
        "coalesce(max(count) FILTER (WHERE NOT of_left), 0) AS max_lefts",
    )
    return stats_df.selectExpr(
        "*",
        "if(max_lefts > 1, 'N', '1') || ':' || if(max_rights > 1, 'N', '1') AS kind",
    )


def count_violations(model: DataModel, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name``, ``rule_name`` and the ``violations`` count for each enabled rule, including zeros.

    Each rule is evaluated against the unfiltered tables, so foreign keys may form cycles. Every row of a duplicate key
    is counted. A table is scanned once for its first unique key and row-level rules, and once for all foreign keys.
    """
    count_dfs = [
        df for table in model for df in _count_table_violations(table, dfs[table.name])
    ]
    if foreign_keys := [
        (table.name, key) for table in model for key in table.enabled_rules(ForeignKey)
    ]:
        orphan_counts = {
            (table, key.name): col("n_rows")[index]
            for index, (table, key) in enumerate(foreign_keys)
        }
        count_dfs.append(
            _unpivot_violation_counts(
                find_missing_parents(foreign_keys, dfs), orphan_counts
            )
        )
    if not count_dfs:
        raise ValueError("the model has no enabled rule")
    return union_all(count_dfs)


def _count_table_violations(table: Table, df: DataFrame) -> Iterator[DataFrame]:
    """Yield violation counts. Row-level rules share the aggregation of the first unique key, if there is one."""
    row_flags = {
        rule.name: rule.is_broken().cast("bigint")
        for rule in table.enabled_rules(NotNull, Check)
    }
    for key in table.enabled_rules(Unique):
        flag_sums = [
            F.sum(flag).alias(f"_broken_{name}") for name, flag in row_flags.items()
        ]
        per_key_df = df.groupBy(*get_key_columns(key.columns)).agg(
            F.count("*").alias("_n_rows"), *flag_sums
        )
        is_duplicate = col("_n_rows") > 1
        is_invalid = (
            is_duplicate | key.is_broken()
            if isinstance(key, PrimaryKey)
            else is_duplicate & ~key.is_exempt()
        )
        counts = {
            key.name: when(is_invalid, col("_n_rows")),
            **{name: col(f"_broken_{name}") for name in row_flags},
        }
        yield _unpivot_violation_counts(
            per_key_df, {(table.name, name): count for name, count in counts.items()}
        )
        row_flags = {}
    if row_flags:
        yield _unpivot_violation_counts(
            df, {(table.name, name): flag for name, flag in row_flags.items()}
        )


def _unpivot_violation_counts(
    df: DataFrame, violations: Mapping[tuple[str, str], Column]
) -> DataFrame:
    totals = (
        struct(*map(lit, names), coalesce(F.sum(count), lit(0)))
        for names, count in violations.items()
    )
    totals_df = df.agg(array(*totals).alias("totals"))
    return totals_df.select(inline("totals")).toDF(
        "table_name", "rule_name", "violations"
    )


def _count_rows_per_key(df: DataFrame, key: Key) -> DataFrame:
    return df.groupBy(*get_key_columns(key)).agg(F.count("*").alias("n_rows"))
