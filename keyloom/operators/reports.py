"""Text reports and single-row lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, first, lit, struct, when

from keyloom.errors import NoDataFound, TooManyRows
from keyloom.operators.joins import lookup_join
from keyloom.operators.ranking import SortOrder, ascending, with_position
from keyloom.sources.warehouse import Warehouse

OK = "ok"
NO_DATA_FOUND = "no_data_found"
TOO_MANY_ROWS = "too_many_rows"


def build_master_detail_report(
    masters: DataFrame,
    details: DataFrame,
    key: str,
    master_order: SortOrder,
    detail_order: SortOrder,
) -> DataFrame:
    """Build numbered report lines in which each master row is followed by its detail rows.

    Both inputs must have the master key, a ``line`` column and their own sort columns. Masters without details
    are kept, and orphaned details are dropped. The result has ``line_no``, the key and ``line``. All lines are
    sorted globally, so one master's details can span any number of tasks.
    """
    master_keys_df = masters.select(
        key, *(sort_key.name for sort_key in master_order if sort_key.name != key)
    )
    lines_df = masters.withColumn("_level", lit(0)).unionByName(
        lookup_join(details, master_keys_df, key).withColumn("_level", lit(1)),
        allowMissingColumns=True,
    )
    order = [*master_order, *ascending(key, "_level"), *detail_order]
    return with_position(lines_df, order, "line_no").select("line_no", key, "line")


def publish_report(
    warehouse: Warehouse, name: str, lines: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Overwrite a text report with the ``line`` column and return the rows published to ``<name>_lines``.

    Reading the text files in filename order gives the report order. They are written to a new folder under
    ``reports/<name>``. After the commit, the ``CURRENT`` file next to that folder is updated to point to it.
    """
    report_dir = f"reports/{name}"
    with warehouse.transaction() as transaction:
        transaction.replace(f"{name}_lines", lines)
        published_df = transaction.read(f"{name}_lines")
        staged_text = transaction.stage(
            published_df.orderBy(*order).select("line"), "text", report_dir
        )
        transaction.replace(name, staged_text)
    warehouse.folder.write_text(
        f"{report_dir}/CURRENT",
        staged_text.folders[0].removeprefix(f"{report_dir}/") + "\n",
    )
    return published_df


def single_row_outcome(df: DataFrame) -> DataFrame:
    """Return one row whose ``outcome`` indicates whether the input has exactly one row, with its values if so."""
    summary_df = df.agg(count("*").alias("n"), first(struct(*df.columns)).alias("row"))
    is_single = col("n") == 1
    outcome = (
        when(is_single, OK).when(col("n") == 0, NO_DATA_FOUND).otherwise(TOO_MANY_ROWS)
    )
    value_cols = (when(is_single, col("row")[name]).alias(name) for name in df.columns)
    return summary_df.select(outcome.alias("outcome"), *value_cols)


def select_one(df: DataFrame, description: str = "the lookup") -> Row:
    """Collect exactly one row. Raises :class:`NoDataFound` if there is none, or :class:`TooManyRows` if several."""
    rows = df.take(2)
    if not rows:
        raise NoDataFound(f"{description} found no row")
    if len(rows) > 1:
        raise TooManyRows(f"{description} found more than one row")
    return rows[0]
