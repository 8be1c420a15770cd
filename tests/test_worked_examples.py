"""Small test cases with manually calculated expected results, independent of any reference SQL.

All names and values are synthetic.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from keyloom.jobs import find_jobs
from tests.awkward_tables import write_tables
from tests.comparing import as_dict, as_multiset

FALL_SECTION = ("1", "Fall", 2023)
MARCH, APRIL, MAY, JUNE = (datetime(2024, month, 1) for month in (3, 4, 5, 6))


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: find_jobs()[job](spark, write_tables(tmp_path, tables))


def test_customer_rejection_cascades_to_orders_and_line_items(run):
    counts_df = run(
        "load_trade_schema",
        region=[(0,)],
        nation=[(0, "n", 0), (1, "of no region", 5)],
        customer=[
            (1, "kept", 0, 1.0),
            (2, "of a refused nation", 1, 1.0),
            (3, "overflows", None, 1e17),
        ],
        supplier=[(1, "kept", None)],
        part=[(1,)],
        orders=[(1, 1), (2, 2), (3, None)],
        lineitem=[
            (1, 1, 1, 1),
            (1, 1, 1, 1),
            (1, 1, 1, None),
            (2, 1, 1, 1),
            (3, None, None, 1),
            (3, 9, 1, 2),
        ],
    )
    assert as_dict(counts_df) == {
        "region": (1, 1, 0),
        "nation": (2, 1, 1),
        "customer": (3, 1, 2),
        "supplier": (1, 1, 0),
        "part": (1, 1, 0),
        "orders": (3, 2, 1),
        "lineitem": (6, 2, 4),
    }


def test_adviser_rejection_cascades_to_students_and_enrolments(run):
    counts_df = run(
        "load_university_schema",
        department=[("D", None, 99)],
        instructor=[(1, "kept", "D"), (2, "misspelt department", "d")],
        project=[(1,)],
        course=[("C", None, None)],
        student=[(1, "kept", "D", None), (2, "refused adviser", "D", 2)],
        participates=[
            (1, MAY, "insert", 1, 1),
            (2, MAY, "update", 1, 1),
            (3, MAY, "insert", None, 1),
        ],
        teaches=[(1, "C", *FALL_SECTION), (2, "C", *FALL_SECTION)],
        takes=[
            (1, "C", *FALL_SECTION),
            (1, "C", "1", "fall", 2023),
            (1, "C", *FALL_SECTION),
            (2, "C", *FALL_SECTION),
            (1, "C"),
        ],
    )
    assert as_dict(counts_df) == {
        "department": (1, 1, 0),
        "instructor": (2, 1, 1),
        "project": (1, 1, 0),
        "course": (1, 1, 0),
        "student": (2, 1, 1),
        "participates": (3, 1, 2),
        "teaches": (2, 1, 1),
        "takes": (5, 2, 3),
    }


def test_head_with_null_job_rejects_department_and_transitive_dependents(run):
    staff = [
        (1, "sound", 2, "HEAD"),
        (2, "sound", 1, "PROF"),
        (3, None, None, None),
        (4, "headless", None, "PROF"),
    ]
    staff.append((5, None, 4, "LAB"))
    rows = [
        (key, None, department, None, manager, job)
        for key, department, manager, job in staff
    ]
    status_df = run(
        "load_staff_schema",
        department=[("sound", None, 1), ("headless", None, 3)],
        instructor=rows,
    )
    expected = {
        "sound": True,
        "headless": False,
        "1": True,
        "2": True,
        "3": False,
        "4": False,
        "5": False,
    }
    assert as_dict(status_df.drop("table_name")) == expected


def test_array_elements_load_only_if_parent_row_loads(run):
    valid_delivery = ("P", 0, date(2024, 1, 1), None, None)
    undated_delivery = ("Q", 1, None, None, None)
    zone = ("S", "Z", *[None] * 5)
    counts_df = run(
        "load_grid_schema",
        estacion=[
            ("é" * 15, 999, [valid_delivery, valid_delivery, undated_delivery]),
            ("too many", 1000, [valid_delivery]),
        ],
        red_distribucion=[
            (
                1,
                "é" * 15,
                None,
                [(1, Decimal(0)), (2, None)],
                [("A", 1, None), ("B", 1, -1)],
                [zone],
            ),
            (2, "é" * 15, Decimal(0), None, [], [zone, None]),
            (3, "too many", None, [(1, Decimal(1))], [], []),
        ],
        envia_energia=[(1, 2, 0), (1, 2, 5), (2, 1, None), (1, 3, 5), (1, 1, 5)],
    )
    assert as_dict(counts_df) == {
        "estacion": (2, 1, 1),
        "entrega": (4, 1, 3),
        "red_distribucion": (3, 2, 1),
        "linea": (3, 1, 2),
        "pertenece": (2, 1, 1),
        "distribuye": (3, 1, 2),
        "envia_energia": (5, 2, 3),
    }


def test_project_report_produces_expected_lines(run):
    requests = [
        (1, 1, 1, "5"),
        (2, 1, 1, "0.5"),
        (3, 2, 1, None),
        (4, 3, 1, "9"),
        (5, 1, 2, None),
        (6, 1, 3, "1"),
    ]
    report_df = run(
        "instructor_project_report",
        instructor=[(1, "Ana"), (2, "Zoe"), (3, "Advises")],
        student=[(1, None, None, 3), (2, None, None, None)],
        project=[(1, "Closed", 2), (2, "Active", 3), (3, "Active", 1)],
        participates=[
            (key, MAY, "insert", project_id, instructor_id, pay and Decimal(pay))
            for key, project_id, instructor_id, pay in requests
        ],
        department=[("D", None)],
        course=[
            ("A", "Alpha", "D"),
            ("B", "Beta", "D"),
            ("C", "Gamma", "D", None, None, ["A", "B"]),
        ],
        teaches=[
            (1, "A", *FALL_SECTION),
            (1, "A", *FALL_SECTION),
            (1, "B", *FALL_SECTION),
            (1, "C", *FALL_SECTION),
            (3, "A", *FALL_SECTION),
        ],
    )
    assert as_dict(report_df) == {
        1: (2, "INSTRUCTOR: 2 / Zoe / 1 / "),
        2: (1, "INSTRUCTOR: 1 / Ana / 2 / 0.50"),
        3: (1, "--SECTION: D -  - B - Beta - 1 - Fall - 2023"),
        4: (1, "--SECTION: D -  - A - Alpha - 1 - Fall - 2023"),
    }


def test_lowest_single_year_mean_is_threshold_for_all_year_means(run):
    # Student 1 has the lowest 2023 mean (3.5), but their 2020 grade raises their overall mean above that threshold.
    grades = [
        (1, 2023, 3),
        (1, 2023, 4),
        (1, 2020, 9),
        (2, 2020, "3.5"),
        (3, 2020, 0),
        (3, 2021, 1),
        (4, 2020, 1),
    ]
    report_df = run(
        "lowest_average_students",
        student=[
            (1, "Lifted", "D"),
            (2, "Level", "D"),
            (3, None, "D"),
            (4, "No electives", "E"),
        ],
        course=[
            ("A", None, "D", "Compulsory"),
            ("B", None, "D", "Elective"),
            ("C", None, "E", "Compulsory"),
        ],
        takes=[
            (student_id, "A", "1", "Fall", year, Decimal(grade))
            for student_id, year, grade in grades
        ],
    )
    assert as_dict(report_df) == {
        2: (
            "Level",
            3.5,
            "Nombre del estudiante: Level cuyo id: 2 tiene una nota media de: 3.50",
        ),
        3: (
            None,
            0.5,
            "Nombre del estudiante:  cuyo id: 3 tiene una nota media de: 0.50",
        ),
    }


INSTRUCTOR_HISTORY_TABLES = {
    "instructor": [(1, "Ana", "D", Decimal(10))],
    "instructor_changes": [
        (4, JUNE, "insert", 1, None, ("Ana", "E", None)),
        (1, MARCH, "update", 1, None, ("Ana", "D", Decimal(10))),
        (2, APRIL, "update", 1, None, ("Ana", "E", None)),
        (3, MAY, "delete", 1, None, ("Ana", "left", None)),
        (2, APRIL, "update", 1, None, ("Ana", "E", None)),
    ],
}


def test_history_skips_noop_changes_and_opens_new_version_on_reinsert(run):
    assert as_dict(
        run("build_instructor_history", **INSTRUCTOR_HISTORY_TABLES).drop(
            "instructor_id", "instructor_name"
        )
    ) == {
        1: ("D", 10, None, APRIL),
        2: ("E", None, APRIL, MAY),
        3: ("E", None, JUNE, None),
    }


def test_as_of_join_includes_change_at_request_timestamp(run):
    requests = [
        (1, datetime(2024, 1, 1), 1),
        (2, APRIL, 1),
        (3, MAY, 1),
        (4, JUNE, None),
        (5, JUNE, 9),
    ]
    participates = [
        (key, requested_at, "insert", 1, instructor_id)
        for key, requested_at, instructor_id in requests
    ]
    as_of_df = run(
        "staff_at_request_time", participates=participates, **INSTRUCTOR_HISTORY_TABLES
    )
    assert as_dict(as_of_df.drop("instructor_id")) == {
        1: (None, True, "D", 10),
        2: (2, True, "E", None),
        3: (3, False, None, None),
        4: (None, False, None, None),
        5: (None, False, None, None),
    }


def test_latest_grade_is_final_even_without_responsible_instructor(run):
    grades = [
        (1, "1", 9, MARCH),
        (1, "1", 4, APRIL),
        (1, "1", None, MAY),
        (2, "1", 8, None),
        (2, "2", 6, MARCH),
    ]
    grade_book_df = run(
        "build_grade_book",
        student=[(1,), (2,)],
        course=[("C",)],
        instructor=[(5,), (6,)],
        teaches=[(instructor_id, "C", *FALL_SECTION) for instructor_id in (4, 5, 6)],
        takes=[
            (
                student_id,
                "C",
                section,
                "Fall",
                2023,
                grade and Decimal(grade),
                graded_at,
            )
            for student_id, section, grade, graded_at in grades
        ],
    )
    assert set(as_multiset(grade_book_df)) == {
        (1, "C", 4, date(2024, 4, 1), 5, True),
        (2, "C", 6, date(2024, 3, 1), None, False),
    }


def test_includes_buyers_from_all_dealers_tied_for_max_stock(run):
    buyers_df = run(
        "buyers_from_best_stocked_dealers",
        supplier=[(1,), (2,), (3,)],
        customer=[(key, f"c{key}", None, None, "S") for key in range(1, 6)],
        orders=[(key, key) for key in range(1, 6)],
        lineitem=[
            *[(1, 1, 1, 1, 5.0), (1, 1, 1, 1, 5.0)],
            *[(2, 1, 2, 1, 12.0), (9, 1, 2, 1, -2.004), (3, 1, 2, 1, None)],
            *[(4, 1, 3, 1, 9.99), (5, 1, 77, 1, 500.0)],
        ],
    )
    assert as_dict(buyers_df) == {key: (f"c{key}", "S", 10) for key in (1, 2, 3)}


def test_joint_sections_ignore_duplicate_rows_but_count_unknown_teachers(run):
    teachers_df = run(
        "sole_and_joint_teachers",
        instructor=[(1, "a"), (2, "a"), (3, "c")],
        teaches=[
            *[
                (1, "A", *FALL_SECTION),
                (1, "A", *FALL_SECTION),
                (1, "B", *FALL_SECTION),
                (99, "B", *FALL_SECTION),
                (1, "C", *FALL_SECTION),
                (2, "C", *FALL_SECTION),
            ],
            *[
                (2, "D", "1", None, 2023),
                (3, "E", *FALL_SECTION),
                (3, "F", *FALL_SECTION),
                (None, "F", *FALL_SECTION),
            ],
        ],
    )
    assert as_dict(teachers_df) == {1: ("a", 1, 2)}


def test_teaching_and_advising_roles_are_classified_per_department(run):
    roles_df = run(
        "teachers_and_advisers_by_department",
        department=[("D",), ("E",)],
        instructor=[(1, "a"), (2, "b")],
        course=[("C", None, "D"), ("X", None, "d")],
        teaches=[(1, "C"), (1, "C", *FALL_SECTION), (2, "C"), (2, "X"), (9, "C")],
        student=[
            (1, None, "D", 1),
            (2, None, "E", 2),
            (3, None, "D", None),
            (4, None, None, 2),
        ],
    )
    expected = [
        ("D", 1, "a", "both"),
        ("D", 2, "b", "teaches_only"),
        ("E", 2, "b", "advises_only"),
    ]
    assert as_multiset(roles_df) == dict.fromkeys(expected, 1)


def test_rejected_change_affects_outcome_of_later_changes(run):
    steps = [
        (2, "insert", "nowhere", "unknown_department", None),
        (2, "update", "D", "no_row", None),
        (2, "insert", "D", "applied", "v2"),
        (2, "insert", "nowhere", "repeated_key", "v2"),
        (2, "update", "nowhere", "unknown_department", "v2"),
        (2, "Update", "D", "malformed", "v2"),
        (2, "delete", "D", "applied", None),
        (2, "delete", "D", "no_row", None),
        (1, "delete", "D", "still_referenced", "head"),
        (1, "update", None, "applied", "v9"),
    ]
    changes = [
        (key, MAY, op, instructor_id, None, (f"v{key}", dept, None))
        for key, (instructor_id, op, dept, *_) in enumerate(steps)
    ]
    replayed_df = run(
        "replay_staff_changes_under_keys",
        department=[("D", None, 1)],
        instructor=[(1, "head", "D")],
        instructor_changes=changes[::-1] * 2,
    )
    assert as_dict(
        replayed_df.select("change_id", "verdict", "on_staff", "instructor_name")
    ) == {
        key: (verdict, name is not None, name)
        for key, (*_, verdict, name) in enumerate(steps)
    }


def test_quarantines_all_versions_of_conflicting_entities(spark, tmp_path, warehouse):
    holdings = [
        ("same", 5, 1),
        ("same", 5, 2),
        ("split", 5, 1),
        ("split", None, 1),
        ("poor", -1, 1),
        (None, 1, 1),
    ]
    data_dir = write_tables(
        tmp_path / "data", {"red_distribucion": [(1, None, None, None, holdings)]}
    )
    outcomes_df = find_jobs()["normalise_grid_entities"](
        spark, data_dir, output_dir=warehouse.folder.root
    )
    expected = {
        "same": (2, 1, "loaded"),
        "split": (2, 2, "conflict"),
        "poor": (1, 1, "invalid"),
    }
    assert as_dict(outcomes_df.drop("table_name")) == expected
    assert as_dict(warehouse.read("compania")) == {"same": 5}
    quarantined_df = warehouse.read("compania_rejected").select(
        "cnombre", "capitalsocial"
    )
    assert set(as_multiset(quarantined_df)) == {
        ("split", 5),
        ("split", None),
        ("poor", -1),
    }
