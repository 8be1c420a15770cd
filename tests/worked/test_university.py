"""University job tests on four students, six courses and eight enrolments. All data is synthetic."""

from collections import Counter
from datetime import datetime

import pytest

MAY = datetime(2024, 5, 1)
ALGEBRA = ("ALG", "3", "Fall", 2023)
CALCULUS = ("CAL", "10", "Fall", 2024)
BASICS = ("GEN", "1", "Fall", 2024)

TABLES = {
    "department": [("Maths", None, 1), ("Art", None, 2)],
    "instructor": [
        (1, "Zoe", "Maths", None, None, None, "office", None, "Avon"),
        (2, "Yan", "Art", None, None, None, "office"),
        (3, "Xia", "General Studies"),
        (4, "Wen"),
    ],
    "project": [(1, "Active"), (2, "Closed")],
    "participates": [(1, MAY, "insert", 1, 1), (2, MAY, "insert", 2, 2)],
    "course": [
        ("ALG", "Seminar", "Maths", "Compulsory", 6, []),
        ("CAL", "Calculus", "Maths", "Compulsory", 3, ["ALG", "ALG", None]),
        ("INK", "Seminar", "Art", "Elective", 2, ["CAL"]),
        ("GEN", "Basics", "General Studies", "free", 1, ["GEN"]),
        ("HUM", "Humming", "Music", "Free", 1),
        ("OLD", "Calculus"),
    ],
    "student": [
        (1, "Ana", "Maths", 1, "20.000.000", "555", "1 Elm St", "Avon"),
        (2, "Ana", "Art", 1, "9", "556", "1 Elm St", "Bree"),
        (3, "Ben", "Law", 2, "10.000.000", None, "1 elm st", "Avon"),
        (4, None, None, None, "9"),
    ],
    "takes": [
        (1, *ALGEBRA, 5),
        (1, *CALCULUS, 8),
        (1, "INK", "WEB", "Fall", 2023, 8),
        (2, *ALGEBRA, 4),
        (2, *ALGEBRA, 6),
        (3, *ALGEBRA, 10),
        (3, *CALCULUS, None),
        (None, *BASICS, 11),
    ],
    "teaches": [
        (1, *ALGEBRA),
        (1, *ALGEBRA),
        (2, *ALGEBRA),
        (1, *CALCULUS),
        (2, "ALG", "1", "Fall", 2024),
        (3, *BASICS),
        (None, "INK", "1", "Fall", 2023),
        (None, "INK", "1", "Fall", 2024),
    ],
}

EXPECTED_RESULTS = {
    "titles_in_several_departments": (
        "course_id dept_name",
        [("ALG", "Maths"), ("INK", "Art")],
    ),
    "prerequisite_closure": (
        "course_id prereq_id hops",
        [("CAL", "ALG", 1), ("INK", "CAL", 1), ("INK", "ALG", 2), ("GEN", "GEN", 1)],
    ),
    "section_sizes": (
        "course_id n_rows n_graded n_students min_grade max_grade",
        [
            ("ALG", 4, 4, 3, 4, 10),
            ("CAL", 2, 1, 2, 8, 8),
            ("INK", 1, 1, 1, 8, 8),
            ("GEN", 1, 1, 0, 11, 11),
        ],
    ),
    "department_course_summary": (
        "dept_name n_enrolments n_courses n_students total_credits credits_per_student",
        [
            ("Maths", 6, 2, 3, 30, 10),
            ("Art", 1, 1, 1, 2, 2),
            ("General Studies", 1, 1, 0, 1, None),
        ],
    ),
    "enrolment_page_at_share": (
        "list_position student_id grade",
        [(5, 2, 6), (6, 1, 5), (7, 2, 4), (8, 3, None)],
    ),
    "passing_students": ("student_id mean_grade", [(1, 7), (2, 5)]),
    "students_with_grade_spread": (
        "student_id max_grade wide_spread",
        [(1, 8, False), (2, 6, True)],
    ),
    "section_means_numeric_order": (
        "sec_id mean_grade numeric_position text_position",
        [("3", 6.25, 1, 2), ("10", 8, 2, 1)],
    ),
    "students_with_both_course_types": ("student_id", [(1,)]),
    "students_passed_never_failed": ("student_id", [(1,), (3,)]),
    "students_completing_compulsory": (
        "student_id dept_name n_courses",
        [(1, "Maths", 2)],
    ),
    "enrolments_missing_prerequisites": (
        "student_id course_id first_year prereq_id passed_year",
        [(1, "INK", 2023, "CAL", 2024)],
    ),
    "student_directory": ("list_position student_id", [(1, 2), (2, 1), (3, 3), (4, 4)]),
    "student_households": (
        "student_id household_id household_size",
        [(1, 1, 2), (2, 1, 2)],
    ),
    "students_sharing_address": ("student_id other_student_id", [(1, 2), (2, 1)]),
    "same_city_pairs": (
        "instructor_id student_id city",
        [(1, 1, "Avon"), (1, 3, "Avon")],
    ),
    "teaching_kept_between_years": (
        "instructor_id course_id",
        [(2, "ALG"), (None, "INK")],
    ),
    "teaching_dropped_between_years": ("instructor_id course_id", [(1, "ALG")]),
    "own_department_teaching": (
        "instructor_id course_id",
        [(1, "ALG"), (1, "ALG"), (1, "CAL"), (3, "GEN")],
    ),
    "co_teacher_pairs": ("instructor_id other_instructor_id n_sections", [(1, 2, 1)]),
    "teaching_or_project_staff": (
        "list_position instructor_name",
        [(1, "Xia"), (2, "Zoe")],
    ),
    "insert_after_column_default": (
        "dept_name numinstructors",
        [("Maths", 0), ("Art", 0), ("General Studies", 1), ("Law", 0), ("Music", None)],
    ),
    "check_enrolment_primary_key": (
        "student_id course_id n_rows problem",
        [(2, "ALG", 2, "repeated"), (None, "GEN", 1, "null_key")],
    ),
    "check_candidate_keys": (
        "rule_name key_value n_rows",
        [
            ("instructor.email", "office", 2),
            ("student.dni", "9", 2),
            ("course.title", "Seminar", 2),
            ("course.title", "Calculus", 2),
        ],
    ),
    "check_section_references": ("student_id course_id sec_id", [(1, "INK", "WEB")]),
    "check_relationship_cardinality": (
        "relationship n_pairs kind",
        [
            ("heads", 2, "1:1"),
            ("advises", 3, "1:N"),
            ("offered_by", 5, "N:1"),
            ("takes", 6, "N:N"),
            ("teaches", 4, "N:N"),
        ],
    ),
    "find_ternary_keys": (
        "relationship n_triples kind minimal_keys",
        [
            ("enrolment", 6, "N:N:1", ("ab",)),
            ("advising", 3, "1:1:1", ("a", "c")),
            ("sale", 0, "1:1:1", ("a", "b", "c")),
            ("supply", 0, "1:1:1", ("a", "b", "c")),
        ],
    ),
    "check_value_rules": (
        "rule_name row_key bad_value",
        [("grade_range", None, "11.0"), ("course_type_list", "GEN", "free")],
    ),
}


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_returns_expected_rows(answer_of, job):
    columns, expected_rows = EXPECTED_RESULTS[job]
    assert answer_of(job, columns) == Counter(expected_rows)
