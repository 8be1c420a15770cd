"""Continuity checks for change data capture (CDC) feeds."""

from pyspark.sql import DataFrame, SparkSession

from keyloom.jobs.staff.roster import ROSTER_COLUMNS
from keyloom.operators.changes import check_continuity
from keyloom.sources import read_tables


def check_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each staff change's before image matches the previous change's after image.

    A mismatch means that a change was lost or corrupted, and that counters maintained from the feed will drift.
    """
    instructor, changes = read_tables(
        spark, data_dir, "instructor", "instructor_changes"
    )
    return check_continuity(
        instructor.select(*ROSTER_COLUMNS), changes, "instructor_id"
    )
