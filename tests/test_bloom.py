"""Test that the Bloom-filtered semi join matches a plain semi join while shuffling far fewer rows."""

import pytest

from keyloom.operators.bloom import apply_bloom_filter, bloom_semi_join
from keyloom.operators.joins import lookup_join
from keyloom.sources import read_tables
from tests.comparing import as_multiset, executed_plan


def count_shuffled_rows(plan) -> int:
    """Return the total number of rows written by all shuffles in an executed physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    n_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return n_written + sum(
        count_shuffled_rows(plan.children().apply(index))
        for index in range(plan.children().size())
    )


def test_bloom_filter_reduces_shuffled_rows(spark, sample_dir, as_if_large):
    lineitem, orders = read_tables(spark, sample_dir, "lineitem", "orders")
    selected_orders = orders.filter("o_custkey % 40 = 0")
    on = {"l_orderkey": "o_orderkey"}
    plain_df = lookup_join(lineitem, selected_orders, on, "left_semi")
    bloom_df = bloom_semi_join(lineitem, selected_orders, on)
    assert as_multiset(bloom_df) == as_multiset(plain_df) != {}
    n_plain, n_bloom = (
        count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        for df in (plain_df, bloom_df)
    )
    assert n_plain > lineitem.count() and 0 < n_bloom < n_plain / 20


def test_no_false_negatives_and_few_false_positives(spark):
    filtered_df = apply_bloom_filter(
        spark.range(-500_000, 500_000),
        spark.range(-500_000, 500_000, 20),
        "id",
        n_bits=12 * 50_000,
    )
    n_true_positives, n_false_positives = filtered_df.selectExpr(
        "count_if(id % 20 = 0)", "count_if(id % 20 <> 0)"
    ).first()
    assert n_true_positives == 50_000 and n_false_positives < 0.007 * 950_000


def test_mixed_key_types_nulls_and_signed_zeros_match_plain_join(frame, as_if_large):
    left_df = frame(
        "a int, b float",
        [(1, -0.0), (1, -0.0), (2, 1.5), (3, 1.5), (None, 1.5), (4, float("nan"))],
    )
    right_df = frame(
        "x bigint, y double",
        [(1, 0.0), (2, 1.5), (2, 1.5), (None, 1.5), (4, float("nan"))],
    )
    on = {"a": "x", "b": "y"}
    assert as_multiset(bloom_semi_join(left_df, right_df, on).select("a")) == {
        (1,): 2,
        (2,): 1,
        (4,): 1,
    }
    assert bloom_semi_join(left_df, right_df.filter("false"), on).collect() == []


@pytest.mark.parametrize("max_filter_bytes, is_used", [(512, True), (64, False)])
def test_filter_respects_size_limit_or_is_skipped(
    spark, as_if_large, max_filter_bytes, is_used
):
    joined = bloom_semi_join(
        spark.range(5000), spark.range(0, 5000, 5), "id", max_filter_bytes
    )
    assert (
        joined.count() == 1000
        and ("BroadcastExchange" in executed_plan(joined)) == is_used
    )


def test_filter_is_skipped_for_broadcast_joins(spark):
    plan = executed_plan(bloom_semi_join(spark.range(5000), spark.range(9), "id"))
    assert "BroadcastHashJoin" in plan and "_block" not in plan
