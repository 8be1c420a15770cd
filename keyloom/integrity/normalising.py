"""Extract an entity that is repeated across denormalised rows into its own table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from keyloom.functions.logic import any_null, first_matching_label
from keyloom.integrity.rules import Check, NotNull, Table
from keyloom.integrity.updating import violates_any
from keyloom.operators.joins import flag_matches
from keyloom.sources.warehouse import Transaction, quarantine_table_name

LOADED = "loaded"


def extract_entity(
    transaction: Transaction, table: Table, source_df: DataFrame
) -> DataFrame:
    """Build a table with one row per primary key whose source rows all agree and satisfy the row-level rules.

    A version is a distinct combination of a key's attribute values, using null-safe comparison. Keys that are invalid
    or have multiple versions are quarantined with all their versions and the ``n_entries`` of each. Source rows with a
    null key are skipped. Duplicates are pre-aggregated in each task before the shuffle, so hot keys don't cause skew.

    Returns each key with its ``n_entries``, ``n_versions`` and ``outcome``: ``conflict``, ``invalid`` or
    ``loaded``.
    """
    key = table.primary_key()
    columns = StructType.fromDDL(table.columns).names
    versions_df = (
        source_df.filter(~any_null(key))
        .groupBy(*columns)
        .agg(count("*").alias("n_entries"))
    )
    conflicts_df = versions_df.groupBy(*key).count().filter("count > 1")
    outcomes = {
        "conflict": col("_is_disputed"),
        "invalid": violates_any(table.enabled_rules(NotNull, Check)),
        LOADED: lit(True),
    }
    flagged_df = flag_matches(
        versions_df, conflicts_df, key, "_is_disputed"
    ).withColumn("outcome", first_matching_label(outcomes))
    valid, rejected = transaction.stage_split(
        flagged_df.drop("_is_disputed"), col("outcome") == LOADED
    )
    transaction.replace(table.name, valid.select(*columns))
    transaction.replace(quarantine_table_name(table.name), rejected)

    aggregations = (
        F.sum("n_entries").alias("n_entries"),
        count("*").alias("n_versions"),
    )
    rejected_keys_df = (
        transaction.read(rejected).groupBy(*key, "outcome").agg(*aggregations)
    )
    loaded_keys_df = transaction.read(valid).selectExpr(
        *key, "n_entries", "1L AS n_versions", "outcome"
    )
    return loaded_keys_df.unionByName(rejected_keys_df)
