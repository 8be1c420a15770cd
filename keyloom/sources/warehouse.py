"""Versioned table storage with atomic multi-table commits.

Spark writes every result to a new folder under ``data/``. A numbered manifest under ``commits/`` then lists
the folders of each table. Creating the manifest is the commit, so several tables change atomically and a
failed job leaves the previous version current. Committed files are never modified or deleted.

A table may be partitioned by one column. Partitioning is delegated to Spark: writes use ``partitionBy``, and
reads use partition discovery and pruning.

A warehouse supports one writer at a time and any number of readers.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from keyloom.errors import ConcurrentCommit, UnknownTable
from keyloom.functions.logic import is_true
from keyloom.plans.lineage import scratch_folder
from keyloom.sources.folder import Folder
from keyloom.sources.tables import read_table

_DATA_DIR = "data"
_MATCHES_DIR = "_matches"

# Each partitioned write's folder is named like a top-level partition, so Spark reads multiple writes as one table.
_WRITE_ID_FIELD = StructField("_write", StringType())


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that stores the rows rejected from ``table``."""
    return f"{table}_rejected"


@dataclass(frozen=True)
class Files:
    """A set of data folders and the schema to read them with. Several tables may share the same folders."""

    folders: tuple[str, ...]
    schema: StructType
    format: str = "parquet"
    partition_by: str | None = None

    def select(self, *columns: str) -> "Files":
        """Return the same files with the schema projected to the given columns."""
        return replace(self, schema=StructType([self.schema[name] for name in columns]))

    def drop(self, *columns: str) -> "Files":
        """Return the same files with the given columns removed from the schema."""
        return self.select(*(name for name in self.schema.names if name not in columns))


class Version:
    """A consistent, read-only view of all tables as of one commit."""

    def __init__(self, spark: SparkSession, folder: Folder, number: int):
        self.spark = spark
        self.number = number
        self._folder = folder
        manifest = json.loads(folder.read_text(_commit_path(number))) if number else {}
        self._batches: dict[str, int] = manifest.get("batches", {})
        self._marks: dict[str, list[str]] = manifest.get("marks", {})
        self._tables = {
            name: Files(
                **entry
                | {
                    "folders": tuple(entry["folders"]),
                    "schema": StructType.fromJson(entry["schema"]),
                }
            )
            for name, entry in manifest.get("tables", {}).items()
        }

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def table_names(self) -> list[str]:
        """Return all table names in sorted order."""
        return sorted(self._tables)

    def files(self, table: str | Files) -> Files:
        """Resolve a table name to its files. A :class:`Files` argument is returned unchanged."""
        if isinstance(table, Files):
            return table
        if table not in self._tables:
            raise UnknownTable(
                f"no table {table!r} in version {self.number} of {self._folder.root}"
            )
        return self._tables[table]

    def paths(self, table: str | Files) -> list[str]:
        """Return the full paths of a table's folders, for readers that don't use this library."""
        return [self._folder.path(name) for name in self.files(table).folders]

    def read(self, table: str | Files) -> DataFrame:
        """Read a table or staged files. Later commits don't affect the result."""
        files = self.files(table)
        if not (files.partition_by and files.folders):
            return self.spark.read.load(self.paths(files), files.format, files.schema)
        schema = StructType([*files.schema, _WRITE_ID_FIELD])
        base = self._folder.path(_DATA_DIR)
        return self.spark.read.load(
            self.paths(files), files.format, schema, basePath=base
        ).select(*files.schema.names)

    def files_holding(
        self, table: str, row_filter: Callable[[DataFrame], DataFrame]
    ) -> Files:
        """Return the folders with rows that pass ``row_filter``. Collects one path per matching file to the driver."""
        files = self.files(table)
        paths = (
            row_filter(self.read(table))
            .select("_metadata.file_path")
            .distinct()
            .collect()
        )
        folders = {
            unquote(path[path.rindex(f"/{_DATA_DIR}/") + 1 : path.rindex("/")])
            for (path,) in paths
        }
        return replace(files, folders=tuple(sorted(folders)))

    def read_or(self, table: str, default_df: DataFrame) -> DataFrame:
        """Read a table, or return ``default_df`` if it doesn't exist yet."""
        return self.read(table) if table in self else default_df

    def read_or_sources(self, data_dir: str, *tables: str) -> list[DataFrame]:
        """Read several tables, falling back to the source table for any that isn't in the warehouse yet."""
        return [
            self.read(name) if name in self else read_table(self.spark, data_dir, name)
            for name in tables
        ]

    def has_mark(self, table: str, marker: str) -> bool:
        """Return whether the idempotency marker has been recorded for the table since it was last dropped."""
        return marker in self._marks.get(table, [])

    def last_batch(self, stream_name: str) -> int:
        """Return the ID of a stream's last committed micro-batch, or -1 if there is none."""
        return self._batches.get(stream_name, -1)


class Transaction(Version):
    """The uncommitted next version. It reads its own writes, which other readers can't see until the commit."""

    def __init__(self, spark: SparkSession, folder: Folder, number: int):
        super().__init__(spark, folder, number)
        self._staged: list[str] = []
        self._started_with = self._record()

    def stage(
        self,
        df: DataFrame,
        format: str = "parquet",
        parent: str = _DATA_DIR,
        **options: str | int,
    ) -> Files:
        """Write a DataFrame without adding it to a table yet. ``options`` are passed to Spark's writer."""
        folder = self._new_folder(f"{parent}/")
        df.write.save(self._folder.path(folder), format, **options)
        return Files((folder,), df.schema, format)

    def stage_partitioned(
        self, df: DataFrame, column: str, *, gather: bool = True
    ) -> Files:
        """Stage a DataFrame partitioned by a column, rebalancing on it first so large partitions span several tasks.

        Pass ``gather=False`` to skip that shuffle if each task already holds only a few partition values.
        """
        if isinstance(df.schema[column].dataType, StringType):
            raise ValueError(
                f"text cannot partition a table: an empty {column} would be read back as null"
            )
        folder = self._new_folder(f"{_DATA_DIR}/{_WRITE_ID_FIELD.name}=")
        output_df = df.hint("rebalance", column) if gather else df
        output_df.write.partitionBy(column).parquet(self._folder.path(folder))
        partitions = sorted(
            entry for entry in self._folder.names_in(folder) if "=" in entry
        )
        return Files(
            tuple(f"{folder}/{partition}" for partition in partitions),
            df.schema,
            partition_by=column,
        )

    def stage_like(self, df: DataFrame, template: Files) -> Files:
        """Stage a DataFrame with the same format and partitioning as ``template``."""
        if template.partition_by:
            return self.stage_partitioned(df, template.partition_by)
        return self.stage(df, template.format)

    def stage_split(self, df: DataFrame, condition: Column) -> tuple[Files, Files]:
        """Stage a DataFrame in one pass as two outputs: rows where the condition is true, and all other rows."""
        folder = self._new_folder()
        df.withColumn(_MATCHES_DIR, is_true(condition)).write.partitionBy(
            _MATCHES_DIR
        ).parquet(self._folder.path(folder))
        matched_dir = f"{folder}/{_MATCHES_DIR}=true"
        unmatched_dir = f"{folder}/{_MATCHES_DIR}=false"
        for partition_dir in (matched_dir, unmatched_dir):
            self._folder.make(partition_dir)
        return Files((matched_dir,), df.schema), Files((unmatched_dir,), df.schema)

    def replace(self, table: str, data: DataFrame | Files) -> None:
        """Overwrite a table, creating it if it doesn't exist."""
        self._tables[table] = data if isinstance(data, Files) else self.stage(data)

    def append(self, table: str, data: DataFrame | Files) -> None:
        """Append rows in the table's layout without rewriting existing files, creating the table if needed."""
        if table not in self:
            return self.replace(table, data)
        existing = self._tables[table]
        expected_schema = existing.schema.simpleString()
        actual_schema = data.schema.simpleString()
        if expected_schema != actual_schema:
            raise ValueError(
                f"table {table!r} holds {expected_schema}, not {actual_schema}"
            )
        if isinstance(data, Files) and data.partition_by != existing.partition_by:
            data = self.read(data)
        new_files = data if isinstance(data, Files) else self.stage_like(data, existing)
        self._tables[table] = replace(
            existing, folders=existing.folders + new_files.folders
        )

    def detach(self, table: str, files: Files) -> None:
        """Remove the given folders from a table. They remain available in earlier versions."""
        existing = self.files(table)
        removed = set(files.folders)
        self._tables[table] = replace(
            existing,
            folders=tuple(name for name in existing.folders if name not in removed),
        )

    def drop(self, table: str) -> None:
        """Drop a table and its markers if it exists. It remains available in earlier versions."""
        self._tables.pop(table, None)
        self._marks.pop(table, None)

    def mark(self, table: str, marker: str) -> None:
        """Record an idempotency marker for a change to the table that must not be applied twice."""
        self._marks[table] = [*self._marks.get(table, []), marker]

    def mark_batch(self, stream_name: str, batch_id: int) -> None:
        """Record that this commit includes the given micro-batch."""
        self._batches[stream_name] = batch_id

    def commit(self) -> None:
        """Commit atomically and delete unreferenced staged folders. No version is created if nothing changed."""
        manifest = self._record()
        if manifest != self._started_with:
            self._folder.make("commits")
            if not self._folder.create_text(
                _commit_path(self.number + 1), json.dumps(manifest)
            ):
                self.roll_back()
                raise ConcurrentCommit(
                    f"version {self.number + 1} of {self._folder.root} already exists"
                )
            self.number, self._started_with = self.number + 1, manifest

        committed_folders = [
            folder for files in self._tables.values() for folder in files.folders
        ]
        staged_folders, self._staged = self._staged, []
        for staged_folder in staged_folders:
            if not any(
                folder.startswith(staged_folder) for folder in committed_folders
            ):
                self._folder.remove(staged_folder)

    def roll_back(self) -> None:
        """Delete the folders staged by this transaction."""
        for staged_folder in self._staged:
            self._folder.remove(staged_folder)

    def _new_folder(self, prefix: str = f"{_DATA_DIR}/") -> str:
        folder = f"{prefix}{uuid.uuid4().hex}"
        self._staged.append(folder)
        return folder

    def _record(self) -> dict:
        tables = {
            name: vars(files) | {"schema": files.schema.jsonValue()}
            for name, files in self._tables.items()
        }
        return {
            "tables": tables,
            "batches": dict(self._batches),
            "marks": dict(self._marks),
        }


class Warehouse:
    """Named tables under one root folder. Without ``root``, they live in the scratch folder until the process exits."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(
            spark, root or scratch_folder(spark).path(f"warehouse-{uuid.uuid4().hex}")
        )
        commit_files = [
            name for name in self.folder.names_in("commits") if name.endswith(".json")
        ]
        self._latest = max(
            (int(name.removesuffix(".json")) for name in commit_files), default=0
        )

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the latest by default. Version 0 is empty."""
        return Version(
            self.spark, self.folder, self._latest_number() if number is None else number
        )

    def read(self, table: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.version().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits and rolls back if it raises."""
        transaction = Transaction(self.spark, self.folder, self._latest_number())
        try:
            yield transaction
        except BaseException:
            transaction.roll_back()
            raise
        transaction.commit()

    def superseded_paths(self, keep_versions: int = 1) -> list[str]:
        """List committed folders unused by the last ``keep_versions`` versions, for a retention policy to delete."""
        if keep_versions < 1:
            raise ValueError("the latest version has to be kept")
        versions = [self.version(number + 1) for number in range(self._latest_number())]
        paths = [
            {path for name in version.table_names() for path in version.paths(name)}
            for version in versions
        ]
        return sorted(
            set().union(*paths[:-keep_versions]).difference(*paths[-keep_versions:])
        )

    def _latest_number(self) -> int:
        while self.folder.exists(_commit_path(self._latest + 1)):
            self._latest += 1
        return self._latest


def _commit_path(version_number: int) -> str:
    return f"commits/{version_number:010d}.json"
