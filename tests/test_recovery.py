"""Tests that jobs that publish tables can be restarted after a crash at any commit."""

import pytest
from pyspark.errors import StreamingQueryException

from keyloom.jobs import get_equivalent_sql, find_jobs, get_module_jobs
from keyloom.jobs.university import named_tables
from keyloom.sources.catalog import Catalog
from keyloom.sources.folder import Folder
from tests.comparing import assert_matches_sql, as_multiset

WRITER_JOBS = {
    name: job
    for name, job in find_jobs().items()
    if "output_dir" in (job.__kwdefaults__ or {})
}
CATALOG_JOBS = get_module_jobs(named_tables)
PUBLISHING_JOBS = {
    name: job for name, job in WRITER_JOBS.items() if name not in CATALOG_JOBS
}
STREAMING_JOB_NAMES = [name for name in PUBLISHING_JOBS if name.startswith("stream_")]

# A second full run is expected to delete courses whose last referencing row was deleted in the first run.
TABLES_CHANGED_ON_RERUN = {
    "delete_unreferenced_courses": {"course", "course_deletions"}
}


class Killed(Exception):
    """Simulates the process being killed."""


def inject_commit_failures(monkeypatch, *, after: bool) -> None:
    """Fail the first attempt at every commit, just before or just after the write. No cleanup runs."""
    create_text, attempted = Folder.create_text, set()

    def fail_once(folder, name, text):
        if name in attempted:
            return create_text(folder, name, text)
        attempted.add(name)
        if after:
            create_text(folder, name, text)
        raise Killed

    monkeypatch.setattr(Folder, "create_text", fail_once)


def run_with_restarts(job, spark, data_dir, warehouse):
    """Restart the job after every crash. Return its result and the warehouse version number after each crash."""
    crash_versions = []
    while len(crash_versions) < 20:
        try:
            return (
                job(spark, data_dir, output_dir=warehouse.folder.root),
                crash_versions,
            )
        except (Killed, StreamingQueryException) as error:
            assert isinstance(error, Killed) or "Killed" in str(error)
            crash_versions.append(warehouse.version().number)
    raise AssertionError("the job makes no progress")


def read_warehouse_tables(warehouse, exclude=()) -> dict:
    version = warehouse.version()
    return {
        name: as_multiset(version.read(name))
        for name in version.table_names()
        if name not in exclude
    }


@pytest.mark.parametrize("name", CATALOG_JOBS)
def test_catalog_jobs_recover_from_crash_at_each_table_definition_and_are_idempotent(
    spark, awkward_dir, warehouse, monkeypatch, name
):
    job = CATALOG_JOBS[name]
    root = warehouse.folder.root
    with monkeypatch.context() as patch:
        inject_commit_failures(patch, after=False)
        result, crash_versions = run_with_restarts(job, spark, awkward_dir, warehouse)
    assert crash_versions and assert_matches_sql(
        result, get_equivalent_sql(job), awkward_dir
    )

    stored_tables = {
        table: as_multiset(spark.table(table))
        for table in Catalog(spark, root).definitions()
    }
    job(spark, awkward_dir, output_dir=root)
    assert (
        {table: as_multiset(spark.table(table)) for table in stored_tables}
        == stored_tables
        != {}
    )
