"""Tests for non-default job behaviour: parameters, strict modes, views and report files."""

from decimal import Decimal
from pathlib import Path

import pytest

from keyloom.errors import ChangeRefused, NoDataFound, TooManyRows
from keyloom.integrity.rules import Check
from keyloom.jobs import get_equivalent_sql, find_jobs
from keyloom.jobs.quality.dataset import CONSTRAINTS
from keyloom.jobs.university.registry import append_enrolments
from tests.awkward_tables import write_tables
from tests.comparing import as_dict, assert_matches_sql, as_multiset, values

JOBS = find_jobs()

# Job name, parameter overrides, and the text replacements that keep the job's SQL equivalent.
PARAMETER_CASES = [
    ("lowest_average_students", {"year": 2020}, {"2023": "2020"}),
    (
        "recent_hire_mean_salaries",
        {"since": "04/07/2010"},
        {"2000-01-01": "2010-07-04"},
    ),
    (
        "enrolment_pages",
        {"pages": [(0, 7)]},
        {"2 AND 3": "1 AND 7", "1001 AND 1100": "1 AND 7"},
    ),
    (
        "transfer_page_with_ties",
        {"offset": 30, "size": 9},
        {"2 AND 3": "31 AND 39", "> 3": "> 39", "= 3": "= 39"},
    ),
    ("top_buyers_with_ties", {"k": 5}, {"<= 2": "<= 5"}),
    ("teachers_not_in_advisers", {"country": "QQ"}, {"ZZ": "QQ", "zz": "qq"}),
    (
        "raise_salaries_audit_bands",
        {"percent": "2.5", "course_type": "Free"},
        {"1.15": "1.025", "Elective": "Free"},
    ),
    ("classmates_of_student", {"student_id": 7}, {"min(student_id)": "min(7)"}),
    (
        "classmates_of_student",
        {"keep_student": True},
        {"student_id <> (FROM anchor) AND": ""},
    ),
]


@pytest.mark.parametrize(
    "name, settings, edits", PARAMETER_CASES, ids=[case[0] for case in PARAMETER_CASES]
)
def test_job_matches_sql_with_parameter_overrides(
    spark, awkward_dir, name, settings, edits
):
    sql = get_equivalent_sql(JOBS[name])
    for old, new in edits.items():
        assert old in sql
        sql = sql.replace(old, new)
    assert (
        assert_matches_sql(JOBS[name](spark, awkward_dir, **settings), sql, awkward_dir)
        > 0
    )


def test_strict_admission_is_atomic(spark, awkward_dir, tmp_path, output_dir):
    with pytest.raises(ChangeRefused) as exc_info:
        JOBS["admit_participations"](
            spark, awkward_dir, strict=True, output_dir=output_dir
        )
    assert exc_info.value.code == -20001 and not Path(output_dir).exists()

    tables = {
        "project": [(1, "Active")],
        "instructor": [{"instructor_id": 2, "salary": Decimal("69999.99")}],
        "participates": [{"request_id": 3, "project_id": 1, "instructor_id": 2}],
    }
    result_df = JOBS["admit_participations"](
        spark, write_tables(tmp_path / "data", tables), strict=True
    )
    assert as_dict(result_df) == {3: (1, 2, True, None, None)}


@pytest.mark.parametrize(
    "galas, error", [(0, NoDataFound), (1, None), (2, TooManyRows)]
)
def test_strict_lookups_require_exactly_one_row(spark, tmp_path, galas, error):
    courses = [
        ("C", "Closing Seminar"),
        *((f"G{i}", "Opening Gala") for i in range(galas)),
    ]
    data_dir = write_tables(tmp_path, {"course": courses, "takes": [(1, "C")]})
    if error:
        with pytest.raises(error, match="opening_gala"):
            JOBS["single_row_lookups"](spark, data_dir, strict=True)
    else:
        assert (
            values(
                JOBS["single_row_lookups"](spark, data_dir, strict=True).select(
                    "outcome"
                )
            )
            == ["ok"] * 3
        )


def test_top_buyers_view_is_queryable_from_sql(spark, awkward_dir):
    purchases_df = JOBS["top_buyers_view"](
        spark, awkward_dir, k=3, view="best_customers"
    )
    buyers = values(spark.sql("SELECT c_custkey FROM best_customers"))
    assert len(buyers) == 3 and set(values(purchases_df)) == set(buyers)


@pytest.mark.parametrize(
    "name, report",
    [
        ("dealer_stock_report", "stock_report"),
        ("instructor_project_report", "project_report"),
    ],
)
def test_report_files_are_ordered_and_replace_previous_report(
    spark, awkward_dir, sample_dir, as_if_large, warehouse, name, report
):
    JOBS[name](spark, awkward_dir, output_dir=warehouse.folder.root)
    lines_df = JOBS[name](spark, sample_dir, output_dir=warehouse.folder.root)
    report_dir = Path(warehouse.folder.root, "reports", report)
    current_dir = report_dir / (report_dir / "CURRENT").read_text().strip()
    assert [str(current_dir)] == warehouse.version().paths(report)
    part_files = sorted(current_dir.glob("part-*"))
    assert len(part_files) > 1
    assert "".join(file.read_text("utf-8") for file in part_files) == "".join(
        f"{row.line}\n" for row in sorted(lines_df.collect())
    )


def test_price_update_affects_one_city_and_returns_previous_price(
    spark, tmp_path, warehouse
):
    entries = [
        (1, 1, "A", "shoe", 5),
        (2, 2, "A", "shoe", None),
        (3, 1, "a", "shoe", 9),
        (4, 1, "A", None, 7),
    ]
    data_dir = write_tables(tmp_path / "data", {"price_list": entries})

    def set_price(city: str, price: int, **overrides):
        settings = {
            "city": city,
            "product": "shoe",
            "price": price,
            "output_dir": warehouse.folder.root,
            **overrides,
        }
        result_df = JOBS["update_price_by_city"](spark, data_dir, **settings)
        return as_dict(
            result_df.select("entry_id", "precio", "updated", "returned_price")
        )

    assert set_price("A", 6) == {
        1: (6, True, 5),
        2: (6, True, 5),
        3: (9, False, 5),
        4: (7, False, 5),
    }
    assert set_price("A", 8, city_groups=3)[2] == (8, True, 6)
    assert set_price("B", 1, city_groups=3)[1] == (8, False, None)
    assert as_dict(warehouse.read("price_list").select("entry_id", "precio")) == {
        1: 8,
        2: 8,
        3: 9,
        4: 7,
    }


@pytest.mark.parametrize(
    "name, table",
    [
        ("add_station_transformers", "estacion"),
        ("raise_salaries_audit_bands", "instructor"),
    ],
)
def test_update_leaves_other_columns_unchanged(
    spark, awkward_dir, warehouse, name, table
):
    JOBS[name](spark, awkward_dir, output_dir=warehouse.folder.root)
    source_df = spark.read.parquet(f"{awkward_dir}/{table}.parquet")
    published_df = warehouse.read(table)
    assert published_df.columns == source_df.columns and as_multiset(
        published_df
    ) != as_multiset(source_df)
    assert as_multiset(published_df.drop("salary", "transformadores")) == as_multiset(
        source_df.drop("salary", "transformadores")
    )


def test_invalid_student_rows_are_quarantined_with_raw_values(
    spark, tmp_path, warehouse
):
    # Synthetic form input.
    students = [
        {"student_id": 1, "dni": " 007 "},
        {"student_id": 2, "dni": "7-A", "credits_earned": "1.25"},
    ]
    data_dir = write_tables(tmp_path / "data", {"student": students})
    JOBS["conform_student_rows"](spark, data_dir, output_dir=warehouse.folder.root)
    assert as_dict(warehouse.read("student_typed").select("student_id", "dni")) == {
        1: 7
    }
    rejected_df = warehouse.read("student_typed_rejected").select(
        "student_id", "raw.dni", "raw.credits_earned", "problems"
    )
    assert as_dict(rejected_df) == {2: ("7-A", "1.25", ("dni",))}


def test_positional_append_of_string_batch_is_idempotent(frame, warehouse):
    rows = [
        ("7", "C", "1", "Fall", "2024", grade, None) for grade in ("8", "6.45", "none")
    ]
    batch_df = frame(", ".join(f"field_{i} string" for i in range(7)), rows)
    assert as_dict(
        append_enrolments(warehouse, batch_df, by_name=False).select(
            "student_id", "grade"
        )
    ) == {7: 6.5}
    assert append_enrolments(warehouse, batch_df, by_name=False).isEmpty()
    assert as_multiset(warehouse.read("takes_rejected").select("broken_rule")) == {
        ("repeated_key",): 1,
        ("type_grade",): 1,
    }
    assert append_enrolments(
        warehouse, batch_df, by_name=False, batch_name="another"
    ).isEmpty()
    assert as_multiset(warehouse.read("takes_rejected").select("broken_rule")) == {
        ("repeated_key",): 3,
        ("type_grade",): 2,
    }


def test_one_invalid_row_rejects_entire_grade_sheet(spark, tmp_path, warehouse):
    sheets = {
        "good": [(1, 5), (1, 5), (2, None)],
        "regraded": [(1, 5), (1, 6), (2, 7)],
        "high": [(1, 5), (2, 11)],
    }
    takes = [
        (student, "C", sheet, "Fall", 2024, grade and Decimal(grade))
        for sheet, rows in sheets.items()
        for student, grade in rows
    ]
    data_dir = write_tables(
        tmp_path / "data", {"takes": takes, "student": [(1,), (2,)], "course": [("C",)]}
    )
    JOBS["commit_grade_sheets"](spark, data_dir, output_dir=warehouse.folder.root)
    assert as_multiset(warehouse.read("grades").select("sec_id")) == {("good",): 2}
    assert as_multiset(warehouse.read("grades_rejected").select("sec_id")) == {
        ("regraded",): 3,
        ("high",): 2,
    }


def test_constraints_are_added_dropped_and_toggled_by_name(spark, awkward_dir):
    model = CONSTRAINTS.add_rule(
        "course", Check("ck_credits", "credits > 0")
    ).drop_rule("department", "fk_manager")
    rule_toggles = {"enable": ["course.uq_title"], "disable": ["course.fk_department"]}
    counts_df = JOBS["validate_dataset"](
        spark, awkward_dir, model=model, **rule_toggles
    )
    violations = as_dict(
        counts_df.filter("table_name IN ('course', 'department')").drop("table_name")
    )
    assert violations.keys() == {"uq_title", "ck_credits"} and all(violations.values())
