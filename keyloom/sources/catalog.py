"""Tables in the Spark session catalog, which can be queried, altered and inserted into with plain SQL.

Bucketing, column defaults and inserts are native Spark features. The tables are external, so dropping one deletes no
data files. Their definitions are stored alongside the data, because a session without a metastore loses them on exit.

Unlike warehouse tables, these tables are not versioned: an insert appends files directly to the table's folder.
"""

import json
import uuid
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyloom.errors import ConcurrentCommit, KeyloomError, UnknownTable
from keyloom.integrity.conform import align_columns
from keyloom.integrity.rules import DataModel, Table
from keyloom.plans.lineage import scratch_folder
from keyloom.sources.folder import Folder

_DEFINITIONS_DIR = "catalog/definitions"
_BYTES_PER_BUCKET = 128 << 20
_MIN_BUCKETS, _MAX_BUCKETS = 8, 1 << 16


class Buckets(NamedTuple):
    """A bucketing spec. Tables with the same bucket column and count join and group on it without a shuffle."""

    column: str
    count: int

    @classmethod
    def for_size(cls, column: str, n_bytes: int) -> "Buckets":
        """Size the buckets for the largest table. The count is a power of two, so Spark can join differing counts."""
        return cls(
            column,
            min(
                max(1 << (n_bytes // _BYTES_PER_BUCKET).bit_length(), _MIN_BUCKETS),
                _MAX_BUCKETS,
            ),
        )


class Catalog:
    """Named tables under one folder. Without a ``root``, they use a scratch folder that is deleted on process exit."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(
            spark, root or scratch_folder(spark).path(f"catalog-{uuid.uuid4().hex}")
        )

    def definitions(self) -> dict[str, str]:
        """Return each table's DDL (the part after the name in ``CREATE TABLE``), parent tables first."""
        version = self._latest_number()
        return (
            json.loads(self.folder.read_text(_definitions_path(version)))
            if version
            else {}
        )

    def attach(self) -> None:
        """Register all tables under the folder in the session, replacing existing tables with the same names."""
        self._name(self.definitions())

    def reload(
        self,
        model: DataModel,
        inputs: Mapping[str, DataFrame],
        buckets: Buckets | None = None,
    ) -> None:
        """Fully reload the model's tables with their declared schemas and defaults. Constraints are not validated.

        All inputs are written to new folders first. Only then are the existing tables dropped, children first, and
        the new ones created, parents first. A failed load therefore leaves the existing tables unchanged.
        """
        tables = model.parents_first()
        for table in tables:
            self._check_droppable(table.name)
        definitions = {
            table.name: self._load(table, inputs[table.name], buckets)
            for table in tables
        }
        self._save(definitions)
        self._name(definitions)

    def add_column(self, table: str, name: str, data_type: str, default: str) -> None:
        """Add a column whose ``default``, a Spark SQL constant, applies to existing rows and future inserts.

        No data files are rewritten: Spark supplies the default when a file lacks the column.
        """
        self._check_known(table)
        self.spark.sql(
            f"ALTER TABLE `{table}` ADD COLUMN `{name}` {data_type} DEFAULT {default}"
        )
        self._save({table: self._definition(table)})

    def insert(self, table: str, df: DataFrame) -> None:
        """Append rows by column name. Omitted columns get their default, or null; explicit nulls are preserved."""
        self._check_known(table)
        columns = ", ".join(f"`{name}`" for name in df.columns)
        self.spark.sql(
            f"INSERT INTO `{table}` ({columns}) SELECT * FROM {{rows}}", rows=df
        )

    def _load(self, table: Table, df: DataFrame, buckets: Buckets | None) -> str:
        schema = StructType.fromDDL(table.columns)
        staging_table = f"{table.name}_{uuid.uuid4().hex}"
        typed_df = align_columns(df, schema, defaults=table.defaults).to(schema)
        writer = typed_df.write
        if buckets:
            # Write one file per bucket, unless a hot key makes a bucket large enough to be split across tasks.
            column, n_buckets = buckets
            writer = (
                typed_df.hint("rebalance", n_buckets, column)
                .write.bucketBy(n_buckets, column)
                .sortBy(column)
            )
        try:
            writer.saveAsTable(
                staging_table,
                "parquet",
                path=f"{self.folder.qualified()}/catalog/{staging_table}",
            )
            for name, default in table.defaults.items():
                self.spark.sql(
                    f"ALTER TABLE `{staging_table}` ALTER COLUMN `{name}` SET DEFAULT {default}"
                )
            return self._definition(staging_table)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS `{staging_table}`")

    def _name(self, definitions: Mapping[str, str]) -> None:
        for name in reversed(definitions):
            self._check_droppable(name)
            self.spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        for name, definition in definitions.items():
            self.spark.sql(f"CREATE TABLE `{name}` {definition}")

    def _check_droppable(self, name: str) -> None:
        """Raise if the name is a view or a managed table. Dropping a managed table would delete its files."""
        if (
            self.spark.catalog.tableExists(name)
            and self.spark.catalog.getTable(name).tableType != "EXTERNAL"
        ):
            raise KeyloomError(
                f"{name} is a view or a managed table; drop it yourself if it is to be replaced"
            )

    def _check_known(self, table: str) -> None:
        if table not in self.definitions():
            raise UnknownTable(
                f"no table {table!r} in the catalog of {self.folder.root}"
            )

    def _definition(self, table: str) -> str:
        ddl = self.spark.sql(f"SHOW CREATE TABLE `{table}`").first()[0]
        return ddl[ddl.index("(") :]

    def _save(self, updates: Mapping[str, str]) -> None:
        path = _definitions_path(self._latest_number() + 1)
        payload = json.dumps({**self.definitions(), **updates})
        self.folder.make(_DEFINITIONS_DIR)
        if not self.folder.create_text(path, payload):
            raise ConcurrentCommit(f"{self.folder.path(path)} already exists")

    def _latest_number(self) -> int:
        filenames = (
            name
            for name in self.folder.names_in(_DEFINITIONS_DIR)
            if name.endswith(".json")
        )
        return max((int(name.removesuffix(".json")) for name in filenames), default=0)


def _definitions_path(version: int) -> str:
    return f"{_DEFINITIONS_DIR}/{version:010d}.json"
