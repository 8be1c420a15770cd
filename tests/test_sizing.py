"""Tests that shuffles scale by adding partitions, not by growing them, as the input grows."""

import re

import pytest

from keyloom.jobs import find_jobs
from keyloom.plans import sizing
from tests.awkward_tables import write_tables
from tests.comparing import as_multiset, executed_plan, partition_sizes


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)


@pytest.mark.parametrize("n_rows", [300, 3000])
def test_partition_size_stays_bounded_as_input_grows(spark, n_rows):
    sizes = partition_sizes(sizing.spread(spark.range(n_rows), "id", n_rows))
    assert sum(sizes) == n_rows and max(sizes) < 150


@pytest.mark.parametrize("n_students", [150, 600])
def test_department_summary_plan_has_no_expand_or_sort(
    spark, tmp_path, as_if_large, n_students
):
    courses = [
        ("A", "a", "D", "Free", 2),
        ("B", "b", "D", "Free", None),
        ("C", "c"),
        ("unused", "d", "D", "Free", 9),
    ]
    takes = [(student, course) for student in range(n_students) for course in "AB"] + [
        (None, "C"),
        (1, "unknown"),
    ]
    data_dir = write_tables(tmp_path, {"course": courses, "takes": takes})
    summary_df = find_jobs()["department_course_summary"](spark, data_dir)
    assert as_multiset(summary_df) == {
        ("D", "Free", 2 * n_students, 2, n_students, 2 * n_students, 2.0): 1,
        (None, None, 1, 1, 0, None, None): 1,
    }

    plan = executed_plan(summary_df)
    assert "Expand" not in plan and "Sort" not in plan
    assert re.search(
        rf"student_id#\d+L, {len(takes) // 100 + 1}\), REPARTITION_BY_NUM", plan
    )


def test_duplicate_course_rows_count_as_one_distinct_course(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"course": [("A", "a", "D", "Free", 2)] * 2, "takes": [(1, "A")]}
    )
    assert as_multiset(find_jobs()["department_course_summary"](spark, data_dir)) == {
        ("D", "Free", 2, 1, 1, 4, 4.0): 1
    }
