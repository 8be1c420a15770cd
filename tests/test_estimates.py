"""Test sketch estimates against exact counts, and the grade forecast against held-out grades."""

from decimal import Decimal

import pytest

from keyloom.jobs.quality.keys import approx_key_profile
from keyloom.jobs.university.enrolments import approx_students_per_course
from keyloom.jobs.university.forecast import forecast_backtest, forecast_term_grades
from keyloom.operators.forecasting import fit_effects_model
from keyloom.operators.profiling import profile_columns
from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.comparing import as_dict, as_multiset, connect_duckdb

IN_TERM = "semester = 'Fall' AND sec_year = 2024"

BASELINE_SQL = f"""
    WITH history AS (SELECT * FROM takes WHERE ({IN_TERM}) IS NOT TRUE AND grade BETWEEN 0 AND 10)
    SELECT student_id, course_id, grade::DOUBLE, coalesce(own_mean, (SELECT avg(grade) FROM history))
    FROM takes LEFT JOIN (SELECT student_id, avg(grade) AS own_mean FROM history GROUP BY ALL) USING (student_id)
    WHERE {IN_TERM} AND grade BETWEEN 0 AND 10 AND student_id IS NOT NULL AND course_id IS NOT NULL
"""


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def root_mean_square(errors: list[float]) -> float:
    return (sum(error**2 for error in errors) / len(errors)) ** 0.5


def test_students_per_course(spark, data_dir):
    sql = "SELECT course_id, count(*), count(DISTINCT student_id) FROM takes WHERE course_id IS NOT NULL GROUP BY 1"
    expected = {
        course: (n_rows, pytest.approx(n, rel=0.06, abs=1))
        for course, n_rows, n in run_sql(data_dir, sql)
    }
    assert as_dict(approx_students_per_course(spark, data_dir)) == expected


def test_key_profile(spark, data_dir):
    profile = as_dict(approx_key_profile(spark, data_dir))
    assert len(profile) == 6
    for name, stats in profile.items():
        table, column = name.split(".")
        sql = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}"
        ((n_rows, n_null, n_distinct),) = run_sql(data_dir, sql)
        assert stats == (n_rows, n_null, pytest.approx(n_distinct, rel=0.02))


def test_sketch_is_accurate_at_high_cardinality_and_counts_empty_strings(spark):
    df = spark.range(1_000_000).selectExpr(
        "id", "'' AS blank", "string(NULL) AS missing"
    )
    estimates = as_dict(
        profile_columns(df, df.columns).select("column_name", "approx_distinct")
    )
    assert estimates == {
        "id": pytest.approx(1_000_000, rel=0.02),
        "blank": 1,
        "missing": 0,
    }


def test_each_term_enrolment_gets_one_forecast_within_grade_range(spark, data_dir):
    sql = f"SELECT DISTINCT student_id, course_id FROM takes WHERE {IN_TERM}"
    forecasts = forecast_term_grades(spark, data_dir).collect()
    assert sorted(row[:2] for row in forecasts) == sorted(
        pair for pair in run_sql(data_dir, sql) if None not in pair
    )
    assert all(0 <= row.forecast_grade <= 10 for row in forecasts)


def test_forecast_beats_student_mean_baseline_and_backtest_reports_same_rmse(
    spark, sample_dir
):
    forecasts = {
        row[:2]: row[2] for row in forecast_term_grades(spark, sample_dir).collect()
    }
    held_out = run_sql(sample_dir, BASELINE_SQL)
    rmse = root_mean_square(
        [forecasts[student, course] - grade for student, course, grade, _ in held_out]
    )
    baseline_rmse = root_mean_square(
        [baseline - grade for _, _, grade, baseline in held_out]
    )
    assert len(held_out) > 1000 and rmse < 0.95 * baseline_rmse
    assert tuple(forecast_backtest(spark, sample_dir).first()) == pytest.approx(
        (len(held_out), rmse, baseline_rmse)
    )


def test_forecast_is_independent_of_target_term_grades_and_row_order(
    spark, awkward_dir, tmp_path
):
    takes = [
        (*row[:5], Decimal(1), row[6]) if row[3:5] == ("Fall", 2024) else row
        for row in reversed(generate_edge_case_rows(seed=0)["takes"])
    ]
    regraded_dir = write_tables(tmp_path, {"takes": takes})
    assert as_multiset(forecast_term_grades(spark, regraded_dir)) == as_multiset(
        forecast_term_grades(spark, awkward_dir)
    )


def test_multiple_sweeps_separate_correlated_factors(frame):
    factor_levels = [(0, 0)] * 3 + [(1, 1)] * 3 + [(0, 1), (1, 0)]
    history = frame(
        "a int, b int, y int", [(a, b, 1 + 2 * a + 4 * b) for a, b in factor_levels]
    )
    model = fit_effects_model(history, "y", {"a": 0, "b": 0}, sweeps=4)
    assert all(
        row.guess == pytest.approx(row.y, abs=0.05)
        for row in model.predict(history, "guess").collect()
    )
    assert model.predict(frame("a int, b int", [(7, None)]), "guess").first().guess == 4
