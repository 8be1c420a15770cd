"""Materialized intermediate results that survive executor loss.

Snapshots are written as Parquet under the shared folder set by ``spark.checkpoint.dir``. Reading them back gives
the optimizer accurate size statistics, so a shrinking frontier is broadcast exactly when it is small enough.
``checkpoint()`` would propagate size estimates instead, and those multiply with every join in a loop.
"""

import atexit
import functools
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from typing import ParamSpec

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from keyloom.errors import KeyloomError
from keyloom.session import is_local_mode, use_default_settings
from keyloom.sources.folder import Folder

Arguments = ParamSpec("Arguments")

# Shuffle files are not needed once a result is written, but Spark would keep them until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SNAPSHOT_SCOPE: ContextVar[list["Snapshot"]] = ContextVar("snapshot_scope")
_SCRATCH_NAMES: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``, or else Spark's SQL warehouse."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not is_local_mode(spark):
        raise KeyloomError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return warehouse_dir


def scratch_folder(spark: SparkSession) -> Folder:
    """Return this process's scratch folder under the shared folder. It is created on first use and deleted on exit."""
    shared = Folder(spark, shared_folder(spark))
    if shared.root not in _SCRATCH_NAMES:
        name = f"keyloom-{uuid.uuid4().hex}"
        shared.make(name)
        _SCRATCH_NAMES[shared.root] = name
        atexit.register(_remove_scratch, shared, name)
    return Folder(spark, shared.path(_SCRATCH_NAMES[shared.root]))


def _remove_scratch(shared: Folder, name: str) -> None:
    """Delete the scratch folder. If the JVM has already stopped, the file system is unreachable and it is left behind."""
    with suppress(Py4JError, ConnectionError):
        shared.remove(name)


class Snapshot:
    """A DataFrame that is computed once and materialized as Parquet.

    ``rows`` reads the data back and ``count`` is the row count. Keyword arguments are additional aggregates,
    observed during the same write and exposed in ``measures``, so a loop needs no extra job to check for termination.
    """

    def __init__(self, rows: DataFrame, **measures: Column):
        spark = rows.sparkSession
        self._folder = scratch_folder(spark)
        self._name = f"snapshot-{uuid.uuid4().hex}"
        self.path = self._folder.path(self._name)
        _SNAPSHOT_SCOPE.get([]).append(self)

        observation = Observation()
        aggregates = [
            value.alias(name)
            for name, value in {"count": count("*"), **measures}.items()
        ]
        with use_default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            rows.observe(observation, *aggregates).write.parquet(self.path)

        self.measures = observation.get
        self.count: int = self.measures["count"]
        self.rows = spark.read.schema(rows.schema).parquet(self.path)

    @classmethod
    def of(
        cls, operator: Callable[..., DataFrame], *args: object, **kwargs: object
    ) -> "Snapshot":
        """Materialize an operator's result, then discard the intermediate snapshots it created."""
        with snapshot_scope() as snapshots:
            result = cls(operator(*args, **kwargs))
            snapshots.remove(result)
        _SNAPSHOT_SCOPE.get([]).append(result)
        return result

    def fits_broadcast(self) -> bool:
        """Return whether the snapshot's file size is within Spark's auto-broadcast join threshold."""
        threshold = (
            self.rows.sparkSession._jsparkSession.sessionState()
            .conf()
            .autoBroadcastJoinThreshold()
        )
        return self._folder.size(self._name) <= threshold

    def discard(self) -> None:
        """Delete the snapshot's files. Call this only when no pending computation reads ``rows``."""
        self._folder.remove(self._name)


@contextmanager
def snapshot_scope() -> Iterator[list[Snapshot]]:
    """Discard the snapshots created in the block when it exits. Results must be consumed within the block."""
    snapshots: list[Snapshot] = []
    token = _SNAPSHOT_SCOPE.set(snapshots)
    try:
        yield snapshots
    finally:
        _SNAPSHOT_SCOPE.reset(token)
        for snapshot in snapshots:
            snapshot.discard()


def leaves_only_result(
    operator: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate an operator to materialize its result and discard intermediate snapshots via :meth:`Snapshot.of`."""

    @functools.wraps(operator)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        return Snapshot.of(operator, *args, **kwargs).rows

    return wrapper


def read_snapshots(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Read snapshots with the same schema in a single scan, so a loop's plan doesn't grow with each iteration."""
    first_df = snapshots[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(snapshot.path for snapshot in snapshots)
    )
