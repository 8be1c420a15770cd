"""Tests for the transcript job: section key matching and the enrolment columns that are shuffled."""

import re

from keyloom.jobs import get_equivalent_sql
from keyloom.jobs.university.enrolments import transcript_detail
from tests.awkward_tables import write_tables
from tests.comparing import assert_matches_sql, executed_plan


def test_section_join_matches_every_key_column_and_preserves_duplicates(
    spark, tmp_path, as_if_large
):
    sections = [
        ("C", "a|b", "Fall", 2024),
        ("C|a", "b", "Fall", 2024),
        ("C", "", "Fall", 2024),
        ("C", "\\N", "Fall", 2024),
        ("C", None, "Fall", 2024),
        ("C", "1", "Fall", None),
        (None, None, None, None),
    ]
    unmatched_sections = [("C", " ", "Fall", 2024), ("C", "", "fall", 2024)]
    tables = {
        "takes": [
            (student, *section)
            for student in (1, 1, 2, 9, None)
            for section in sections + unmatched_sections
        ],
        "teaches": [
            (instructor, *section)
            for instructor in (7, 7, 9, None)
            for section in sections
        ],
        "student": [(1, "one"), (2, None), (2, None)],
        "course": [("C", "plain", "D"), ("C|a", None, "D")],
        "department": [("D", "hall")],
        "instructor": [(7, "seven")],
    }
    data_dir = write_tables(tmp_path, tables)
    n_rows = assert_matches_sql(
        transcript_detail(spark, data_dir),
        get_equivalent_sql(transcript_detail),
        data_dir,
    )
    assert n_rows == 4 * 4 * 2


def test_enrolment_section_key_is_shuffled_as_single_column(
    spark, sample_dir, as_if_large
):
    plan = executed_plan(transcript_detail(spark, sample_dir))
    shuffle_inputs = re.findall(
        r"Exchange .*\n.*Project \[(.*)\]", plan.split("== Initial Plan ==")[0]
    )
    enrolment_inputs = [columns for columns in shuffle_inputs if "grade#" in columns]
    assert len(enrolment_inputs) == 2
    assert not any(
        re.search(r"(^|, )(course_id|sec_id|semester|sec_year)#\d+(, |$)", columns)
        for columns in enrolment_inputs
    )
