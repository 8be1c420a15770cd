"""Staff job tests on seven instructors and five change events. All names and values are synthetic."""

from collections import Counter
from datetime import datetime

import pytest

MAY = datetime(2024, 5, 1)

TABLES = {
    "department": [("A", "North", 1), ("B", "South", 4), ("Empty",)],
    # Al's manager doesn't exist, and Fay and Gus manage each other.
    "instructor": [
        (1, "Eva", "A", 90, None, "HEAD"),
        (2, "Dan", "A", 60, 1, "PROF"),
        (3, "Cai", "A", 90, 2, "LECT"),
        (4, "Bea", "B", 100, 1, "HEAD"),
        (5, "Al", "B", 60, 99, "LECT"),
        (6, "Fay", "b", None, 7, "VISIT"),
        (7, "Gus", None, 10, 6, "PROF"),
    ],
    # Change 1 is out of order and duplicated, change 3 has a deliberately wrong before image, and change 5 is a no-op.
    "instructor_changes": [
        (2, MAY, "update", 2, ("Dan", "B", 60), ("Dan", "B", 65)),
        (1, MAY, "update", 2, ("Dan", "A", 60), ("Dan", "B", 60)),
        (1, MAY, "update", 2, ("Dan", "A", 60), ("Dan", "B", 60)),
        (3, MAY, "delete", 5, ("Al", "A", 60), None),
        (4, MAY, "insert", 8, None, ("Hal", "A", 20)),
        (5, MAY, "update", 3, ("Cai", "A", 90), ("Cai", "A", 90)),
    ],
}

EXPECTED_RESULTS = {
    "staff_with_managers": (
        "list_position instructor_id manager_name",
        [
            (1, 5, None),
            (2, 4, "Eva"),
            (3, 3, "Dan"),
            (4, 2, "Eva"),
            (5, 1, None),
            (6, 6, "Gus"),
            (7, 7, "Fay"),
        ],
    ),
    "departments_without_job": ("dept_name manager_id", [("B", 4), ("Empty", None)]),
    "direct_report_counts": (
        "instructor_name n_reports has_most",
        [("Eva", 2, True), ("Dan", 1, False), ("Fay", 1, False), ("Gus", 1, False)],
    ),
    "department_head_count_extremes": (
        "category dept_name n_staff",
        [("most", "A", 3), ("fewest", "B", 2), ("under_three", "B", 2)],
    ),
    "management_chains": (
        "instructor_id chain_status top_id chain_depth",
        [
            (1, "complete", 1, 0),
            (2, "complete", 1, 1),
            (3, "complete", 1, 2),
            (4, "complete", 1, 1),
            (5, "broken", 5, 0),
            (6, "loop", None, None),
            (7, "loop", None, None),
        ],
    ),
    "reporting_line_payroll": (
        "instructor_id n_subordinates payroll",
        [(1, 3, 250), (2, 1, 90), (6, 1, 10), (7, 1, None)],
    ),
    "salary_above_any": (
        "compared_job instructor_id",
        [("PROF", number) for number in (1, 2, 3, 4, 5)],
    ),
    "salary_above_all": (
        "compared_job instructor_id",
        [
            ("PROF", 1),
            ("PROF", 3),
            ("PROF", 4),
            *(("DEAN", number) for number in range(1, 8)),
        ],
    ),
    "salary_extremes_with_ties": (
        "side instructor_id salary_rank",
        [
            ("highest", 4, 1),
            ("highest", 1, 2),
            ("highest", 3, 2),
            ("lowest", 7, 1),
            ("lowest", 2, 2),
            ("lowest", 5, 2),
        ],
    ),
    "lowest_pay_in_best_paid_department": (
        "dept_name mean_salary lowest_salary",
        [("A", 80, 60), ("B", 80, 60)],
    ),
    "paid_above_manager": (
        "instructor_id manager_id difference",
        [(3, 2, -30), (4, 1, -10)],
    ),
    "merge_instructor_changes": (
        "instructor_name dept_name salary last_change_id",
        [
            ("Eva", "A", 90, None),
            ("Dan", "B", 65, 2),
            ("Cai", "A", 90, 5),
            ("Bea", "B", 100, None),
            ("Fay", "b", None, None),
            ("Gus", None, 10, None),
            ("Hal", "A", 20, 4),
        ],
    ),
    "diff_instructor_snapshots": (
        "instructor_id op old_dept_name old_salary new_dept_name new_salary",
        [
            (2, "update", "A", 60, "B", 65),
            (5, "delete", "B", 60, None, None),
            (8, "insert", None, None, "A", 20),
        ],
    ),
    "check_change_feed": (
        "change_id previous_change_id finding",
        [
            (1, None, "ok"),
            (2, 1, "ok"),
            (3, None, "image_differs"),
            (4, None, "ok"),
            (5, None, "ok"),
        ],
    ),
    "reconcile_instructor_counts": (
        "dept_name numinstructors recount drift",
        [("A", 2, 3, -1), ("B", 3, 2, 1), ("Empty", 0, 0, 0)],
    ),
}


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_returns_expected_rows(answer_of, job):
    columns, expected_rows = EXPECTED_RESULTS[job]
    assert answer_of(job, columns) == Counter(expected_rows)
