"""Read source tables from ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from keyloom.sources.folder import Folder
from keyloom.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def register_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Register each existing source table as a temp view and return the view names."""
    existing_tables = [
        name for name in SCHEMAS if Folder(spark, table_path(data_dir, name)).exists()
    ]
    for name in existing_tables:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return existing_tables
