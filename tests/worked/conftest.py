"""Fixture for running a job on the current test module's input tables."""

import pytest

from keyloom.jobs import find_jobs
from tests.awkward_tables import write_tables
from tests.comparing import as_multiset


@pytest.fixture(scope="module")
def answer_of(spark, tmp_path_factory, request):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), request.module.TABLES)
    return lambda job, columns: as_multiset(
        find_jobs()[job](spark, data_dir).select(*columns.split())
    )
