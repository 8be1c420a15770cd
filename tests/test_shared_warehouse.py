"""Tests that run jobs in sequence against a shared warehouse and check the stored tables."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from keyloom.jobs import find_jobs
from tests.awkward_tables import write_tables
from tests.comparing import as_dict, as_multiset, values

HIGH_WASTE_ROWS = [("P", 1, date(2024, 1, 1), 1, 30_001)]
TABLES = {
    "department": [("D", None, None, Decimal(0), Decimal(70_000))],
    "instructor": [
        (1, "a", "D", Decimal(65_000)),
        (2, "b", "D", Decimal(100)),
        (3, "c", "unknown", Decimal(200)),
    ],
    "course": [("C", None, "D", "Elective")],
    "teaches": [(1, "C", "1", "Fall", 2024), (3, "C", "1", "Fall", 2024)],
    "project": [(1, "Active")],
    "participates": [
        (number, datetime(2024, 1, 1), "insert", 1, number) for number in (1, 2)
    ],
    "student": [(1,)],
    "takes": [
        (student, "C", "1", "Fall", year, Decimal(grade))
        for student, year, grade in [
            (1, 2018, 4),
            (1, 2019, 6),
            (1, 2021, 3),
            (1, 2021, 8),
            (9, 2024, 7),
        ]
    ],
    "estacion": [
        ("near", 980, HIGH_WASTE_ROWS),
        ("far", 5, []),
        ("far too long a name", 7, HIGH_WASTE_ROWS),
    ],
    "price_list": [
        (number, 1, f"city {number % 9}", "shoe", 10) for number in range(18)
    ],
}


@pytest.fixture
def run(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path / "data", TABLES)
    return lambda name, **job_kwargs: find_jobs()[name](
        spark, data_dir, output_dir=output_dir, **job_kwargs
    )


def test_salary_raise_is_reapplied_after_reload_and_audit_matches_stored_table(
    run, warehouse
):
    def run_raise_and_check_audit(**job_kwargs) -> dict:
        audit = as_dict(
            run("raise_salaries_audit_bands", **job_kwargs).select(
                "instructor_id", "salary"
            )
        )
        assert audit == as_dict(
            warehouse.read("instructor").select("instructor_id", "salary")
        )
        return audit

    assert (
        run_raise_and_check_audit()
        == run_raise_and_check_audit(percent="15.0")
        == {1: 74_750, 2: 100, 3: 230}
    )
    run("load_university_schema")
    assert run_raise_and_check_audit() == {1: 74_750, 2: 100}
    assert (
        run_raise_and_check_audit(percent="100")
        == run_raise_and_check_audit()
        == {1: 149_500, 2: 100}
    )


def test_requests_are_validated_against_published_salaries(run):
    run("raise_salaries_audit_bands")
    assert as_dict(run("admit_participations").select("instructor_id", "admitted")) == {
        1: False,
        2: True,
    }


def test_transformer_update_is_reapplied_once_after_reload(run, warehouse):
    run("add_station_transformers")
    run("load_grid_schema")
    assert as_dict(warehouse.read("estacion")) == {"near": 980, "far": 5}
    for _ in range(2):
        assert as_dict(run("add_station_transformers")) == {
            "near": (990, True),
            "far": (5, False),
        }
        assert as_dict(warehouse.read("estacion")) == {"near": 990, "far": 5}


@pytest.mark.parametrize(
    "extra, committed, counts", [(10, True, [5, 27, 990]), (20, False, [5, 27, 980])]
)
def test_validated_update_is_atomic(run, warehouse, extra, committed, counts):
    result_df = run("validated_station_update", extra=extra)
    assert as_dict(result_df.select("update_no", "is_committed").distinct()) == {
        1: committed,
        2: True,
    }
    stored_df = warehouse.read("bounded_estacion")
    assert stored_df.columns == ["enombre", "transformadores", "entregas"]
    assert values(stored_df.select("transformadores")) == counts


def test_stream_after_batch_load_counts_only_streamed_rows(run, warehouse):
    run("load_university_schema")
    loaded_rows = as_multiset(warehouse.read("takes"))
    status_counts_df = (
        run("stream_validate_enrolments").groupBy("verdict").sum("n_rows")
    )
    assert as_dict(status_counts_df) == {
        "loaded": 3,
        "repeated_key": 1,
        "unknown_student": 1,
    }
    assert (
        warehouse.read("streamed_takes").count() == 3
        and as_multiset(warehouse.read("takes")) == loaded_rows
    )


def test_delete_rewrites_only_affected_year_partitions(run, warehouse):
    run("delete_failed_enrolments")
    paths_before = set(warehouse.version().paths("takes"))
    run("delete_failed_enrolments", before_year=2022)
    assert [
        path[-2:] for path in paths_before - set(warehouse.version().paths("takes"))
    ] == ["21"]
    assert as_dict(warehouse.read("takes").select("sec_year", "grade")) == {
        2019: 6,
        2021: 8,
        2024: 7,
    }


def test_delete_works_after_full_load(run):
    run("load_university_schema")
    assert as_dict(run("delete_failed_enrolments").select("sec_year", "grade")) == {
        2019: 6,
        2021: 3,
    }


def test_enrolments_inserted_after_delete_are_partitioned_by_year(run, warehouse):
    run("delete_failed_enrolments")
    assert as_dict(run("insert_new_enrolments").select("sec_year", "grade")) == {
        2018: 4
    }
    years = sorted(
        path.rsplit("/sec_year=")[1] for path in warehouse.version().paths("takes")
    )
    assert (
        years == ["2018", "2019", "2021", "2024"]
        and warehouse.read("takes").count() == 5
    )


def test_price_update_rewrites_only_affected_city_partition(run, warehouse):
    run("update_listed_price", city="city 1", product="shoe", price=11)
    paths_before = set(warehouse.version().paths("price_list"))
    assert as_dict(run("update_listed_price", city="city 1", product="shoe")) == {
        1: (1, 11, 60),
        10: (1, 11, 60),
    }
    assert (
        len(paths_before) > 4
        and len(paths_before - set(warehouse.version().paths("price_list"))) == 1
    )
    assert as_multiset(warehouse.read("price_list").select("precio")) == {
        (10,): 16,
        (60,): 2,
    }
    with pytest.raises(ValueError, match="cannot be -1"):
        run("update_listed_price", price=-1)
