"""Tests for query plans and partition sizes under key skew, and for Parquet column pruning and filter pushdown."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from keyloom.integrity.rules import PrimaryKey, Table
from keyloom.integrity.screening import validate_rows
from keyloom.jobs import find_jobs
from keyloom.operators.duplicates import flag_first_per_key
from keyloom.operators.joins import lookup_join
from keyloom.operators.pairs import tiled_join
from keyloom.operators.ranking import ascending, top_k, with_position
from keyloom.plans.skew import has_hot_key
from keyloom.plans.slices import SLICE, sort_into_slices, with_running_aggregate
from keyloom.sources import read_tables
from tests.comparing import as_dict, executed_plan, partition_sizes, values

JOBS = find_jobs()
N_ROWS = 60_000
MAX_ROWS_PER_TASK = N_ROWS // 10


@pytest.fixture
def skewed(spark, as_if_large, configure):
    """Return a DataFrame where a third of the rows have key 0, with AQE size thresholds scaled down to match."""
    configure(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    return spark.range(0, N_ROWS, 1, 20).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_against_aggregate_splits_skewed_partition(spark, skewed, how):
    keys_df = spark.range(-9, 0) if how == "left_anti" else spark.range(N_ROWS)
    lookup_df = keys_df.selectExpr("id - id % 1 AS key").groupBy("key").count()
    assert max(partition_sizes(skewed.join(lookup_df, "key", how))) > N_ROWS // 3
    sizes = partition_sizes(lookup_join(skewed, lookup_df, "key", how))
    assert sum(sizes) == N_ROWS and max(sizes) < MAX_ROWS_PER_TASK


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("on", [["key"], ["half", "key"]])
def test_lookup_join_before_aggregate_on_join_key_splits_skewed_partition(
    spark, skewed, on, null_safe
):
    df, lookup_df = (
        side.withColumn("half", expr("key DIV 2"))
        for side in (skewed, spark.range(N_ROWS).toDF("key"))
    )
    joined_df = lookup_join(
        df, lookup_df.select(*on).distinct(), on, null_safe=null_safe
    )
    assert "skew=true" in executed_plan(joined_df.groupBy(*on).agg(F.max("payload")))


def test_hot_key_is_detected_and_salted(skewed):
    assert has_hot_key(skewed, "key") and not has_hot_key(skewed, "payload")
    flagged_df = flag_first_per_key(
        skewed.withColumn("payload", lit("copy")),
        "key",
        [col("payload")],
        "first",
        salted=True,
    )
    assert max(partition_sizes(flagged_df)) < MAX_ROWS_PER_TASK
    assert flagged_df.filter("first AND key = 0").count() == 1


@pytest.mark.parametrize("stored_keys", [[], [0, 1]])
def test_validate_rows_distributes_hot_key_and_accepts_it_at_most_once(
    frame, skewed, stored_keys
):
    table = Table("t", "key bigint, payload string", [PrimaryKey("pk", "key")])
    validated_df = validate_rows(
        skewed, table, {}.get, stored=frame("key bigint", stored_keys)
    )
    assert max(partition_sizes(validated_df)) < MAX_ROWS_PER_TASK
    assert values(validated_df.filter("broken_rule IS NULL")) == sorted(
        set(values(skewed)) - set(stored_keys)
    )


def test_rows_with_equal_sort_keys_are_numbered_across_slices(skewed):
    assert (
        max(
            as_dict(
                sort_into_slices(skewed, [col("key")]).groupBy(SLICE).count()
            ).values()
        )
        < MAX_ROWS_PER_TASK
    )
    key_by_position = as_dict(
        with_position(skewed, ascending("key")).select("list_position", "key")
    )
    assert [key_by_position[position] for position in range(1, N_ROWS + 1)] == values(
        skewed
    )


def test_tiled_join_distributes_single_key_across_tasks(spark):
    left_df, right_df = (
        spark.range(300).selectExpr("id DIV 1000 AS key", f"id AS {name}")
        for name in "ab"
    )
    sizes = partition_sizes(tiled_join(left_df, right_df, "key", tile_rows=30))
    assert sum(sizes) == 300 * 300 and max(sizes) < 300 * 300 // 4


def test_top_k_scans_in_parallel_and_limits_heaps_merged_by_final_task(
    skewed, configure
):
    configure({"spark.sql.shuffle.partitions": "500"})
    top_df = top_k(skewed, ascending("payload"), 10_000)
    plan = executed_plan(top_df)
    assert (
        "TakeOrderedAndProject(limit=10000" in plan
        and "RoundRobinPartitioning(100)" in plan
    )
    assert "Coalesce" not in plan
    assert values(top_df.select("payload")) == values(skewed.select("payload"))[:10_000]


def test_running_aggregates_for_hot_key_carry_across_slices(skewed):
    sliced_df = sort_into_slices(skewed, [col("key"), col("payload")])
    counted_df = with_running_aggregate(sliced_df, "key", "n_before", F.sum, lit(1))
    hot_key_df = with_running_aggregate(
        counted_df, "key", "next", F.min, col("payload"), backwards=True
    ).filter("key = 0")
    payloads = values(skewed.filter("key = 0").select("payload"))
    expected = zip(
        payloads, zip([None, *range(1, len(payloads))], [*payloads[1:], None])
    )
    assert as_dict(hot_key_df.select("payload", "n_before", "next")) == dict(expected)
    assert max(partition_sizes(counted_df)) < 2 * MAX_ROWS_PER_TASK


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.fixture
def plan_of(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda name: executed_plan(JOBS[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name, table, columns",
    [
        ("dealers_above_average_stock", "lineitem", {"l_suppkey", "l_quantity"}),
        ("students_only_compulsory", "takes", {"student_id", "course_id"}),
        ("grid_roles", "red_distribucion", {"numred"}),
        (
            "companies_with_send_only_grids",
            "red_distribucion",
            {"numred", "pertenece", "cnombre"},
        ),
        (
            "producers_only_to_gridless_stations",
            "estacion",
            {"enombre", "entregas", "pnombre", "residuos"},
        ),
    ],
)
def test_scans_prune_unused_columns_and_nested_fields(plan_of, name, table, columns):
    read_schemas = [
        set(re.findall(r"(\w+):", scan.split("ReadSchema:")[1]))
        for scan in find_file_scans(plan_of(name), table)
    ]
    assert read_schemas and all(field_names == columns for field_names in read_schemas)


@pytest.mark.parametrize(
    "name, table, pushed",
    [
        ("student_search", "student", "StringStartsWith(phone,456)"),
        ("students_without_failed_compulsory", "takes", "LessThan(grade,5.0)"),
        ("check_required_values", "takes", "IsNull(recorded_at)"),
        ("transfers_to_smaller_station", "envia_energia", "GreaterThan(volumen,16000)"),
        ("transcript_detail", "takes", "IsNotNull(student_id)"),
    ],
)
def test_filters_are_pushed_down_to_scans(plan_of, name, table, pushed):
    scans = find_file_scans(plan_of(name), table)
    assert scans and all(pushed in scan for scan in scans)


def test_join_key_filter_is_pushed_to_both_sides_of_lookup_join(
    spark, sample_dir, as_if_large, plan_of
):
    takes, course = read_tables(spark, sample_dir, "takes", "course")
    scans = find_file_scans(
        executed_plan(
            lookup_join(takes, course.filter("course_id = 'GEN-100'"), "course_id")
        ),
        "takes",
    )
    assert scans and all("EqualTo(course_id,GEN-100)" in scan for scan in scans)


@pytest.mark.parametrize(
    "name, n_scans", [("validate_dataset", 2), ("check_foreign_keys", 1)]
)
def test_audit_does_not_rescan_table_per_rule(plan_of, name, n_scans):
    plan = plan_of(name).split("== Initial Plan ==")[0]
    assert [len(find_file_scans(plan, table)) for table in ("takes", "instructor")] == [
        n_scans
    ] * 2
