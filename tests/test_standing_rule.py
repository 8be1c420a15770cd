"""Tests that late-arriving staff changes correct admission decisions across runs. All data is synthetic."""

from datetime import datetime
from decimal import Decimal

from keyloom.jobs.staff.salary_rule import (
    TIMED_REQUESTS_TABLE,
    admit_at_current_salary,
    stream_admit_at_current_salary,
)
from keyloom.sources.warehouse import quarantine_table_name
from tests.awkward_tables import write_parquet_file
from tests.comparing import as_dict, as_multiset

OUTPUT_TABLES = (TIMED_REQUESTS_TABLE, quarantine_table_name(TIMED_REQUESTS_TABLE))


def request(request_id: int, month: int, instructor_id: int = 1) -> tuple:
    return request_id, datetime(2024, month, 1), "insert", 1, instructor_id


def change(change_id: int, month: int, salary: int, op: str = "update") -> tuple:
    return (
        change_id,
        datetime(2024, month, 1),
        op,
        1,
        None,
        (None, None, Decimal(salary)),
    )


# For each run: new requests, new instructor changes, and the expected salaries of admitted and rejected requests.
INCREMENTAL_RUNS = [
    (
        [request(1, 1), request(2, 3), request(3, 5), request(4, 3, instructor_id=2)],
        [change(20, 4, 90_000)],
        [{1: 100, 2: 100, 4: 200}, {3: 90_000}],
    ),
    (
        [request(2, 3), request(5, 7)],
        [
            change(10, 3, 70_000),
            change(21, 4, 300),
            change(19, 4, 400),
            change(30, 6, 1, "delete"),
        ],
        [{1: 100, 3: 300, 4: 200}, {2: 70_000, 5: None}],
    ),
]


def test_late_changes_reclassify_requests_without_rewriting_earlier_partitions(
    spark, tmp_path, warehouse
):
    write_parquet_file(tmp_path / "project.parquet", "project", [(1, "Active")])
    write_parquet_file(
        tmp_path / "instructor.parquet",
        "instructor",
        [(key, None, None, Decimal(100 * key)) for key in (1, 2)],
    )
    job_kwargs = {"batches": 1, "state_stores": 2, "output_dir": warehouse.folder.root}
    january_paths = set()
    for run_index, (requests, changes, expected) in enumerate(INCREMENTAL_RUNS):
        write_parquet_file(
            tmp_path / "participates.parquet" / f"{run_index}.parquet",
            "participates",
            requests,
        )
        write_parquet_file(
            tmp_path / "instructor_changes.parquet" / f"{run_index}.parquet",
            "instructor_changes",
            changes,
        )
        result_df = stream_admit_at_current_salary(spark, str(tmp_path), **job_kwargs)
        assert [
            as_dict(warehouse.read(name).select("request_id", "salary"))
            for name in OUTPUT_TABLES
        ] == expected
        january_paths.update(
            path
            for path in warehouse.version().paths(TIMED_REQUESTS_TABLE)
            if path.endswith("=202401")
        )

    assert len(january_paths) == 1 and warehouse.version().number == len(
        INCREMENTAL_RUNS
    )
    assert as_multiset(result_df) == as_multiset(
        admit_at_current_salary(spark, str(tmp_path))
    )
