"""Check that each job matches its equivalent SQL on DuckDB and uses a scalable physical plan."""

import pytest

from keyloom.jobs import get_equivalent_sql, find_jobs
from tests.comparing import assert_matches_sql

JOBS = find_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_equivalent_sql(job)]
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    result_df = JOBS[name](spark, sample_dir)
    assert assert_matches_sql(result_df, get_equivalent_sql(JOBS[name]), sample_dir) > 0


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_scalable_plan(
    spark, awkward_dir, as_if_large, name
):
    result_df = JOBS[name](spark, awkward_dir)
    assert (
        assert_matches_sql(result_df, get_equivalent_sql(JOBS[name]), awkward_dir) > 0
    )

    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []

    # Only Bloom filter blocks may be broadcast, because their size is bounded.
    assert [
        line
        for line in plan.splitlines()
        if "BroadcastHashJoin" in line and "[_block#" not in line
    ] == []


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        JOBS[name](spark, empty_dir), get_equivalent_sql(JOBS[name]), empty_dir
    )
