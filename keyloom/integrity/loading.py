"""Create, insert into and reload stored tables with constraint enforcement.

No rows are lost: each is written either to its table or, with the rule it violated, to that table's quarantine.
"""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull
from pyspark.sql.types import StructType

from keyloom.integrity.conform import align_columns
from keyloom.integrity.rules import DataModel, Table
from keyloom.integrity.screening import BROKEN_RULE, RAW_VALUES, validate_rows
from keyloom.operators.joins import union_all_labelled
from keyloom.sources.warehouse import Transaction, Version, quarantine_table_name


def create_table(transaction: Transaction, table: Table, rows: DataFrame) -> None:
    """Write existing rows with the declared schema, without validation. Rules only apply to later inserts."""
    schema = StructType.fromDDL(table.columns)
    transaction.replace(
        table.name, align_columns(rows, schema, defaults=table.defaults).to(schema)
    )


def insert_rows(
    transaction: Transaction,
    table: Table,
    rows: DataFrame,
    *,
    by_name: bool = True,
    prefer: Sequence[str] = (),
    read_parent: Callable[[str], DataFrame] | None = None,
    taken_keys: DataFrame | None = None,
) -> DataFrame:
    """Append the rows that satisfy the table's rules, quarantine the rest, and return the appended rows.

    Columns are matched by name or by position and cast to the table's types; see :func:`validate_rows`.
    Parent tables are read from the transaction, unless ``read_parent`` supplies them by name. If the caller knows
    which incoming keys already exist, it can pass them, deduplicated, as ``taken_keys`` to skip reading the table.
    """
    existing_df = (
        transaction.read(table.name)
        if taken_keys is None and table.name in transaction
        else None
    )
    validated_df = validate_rows(
        rows,
        table,
        read_parent or transaction.read,
        existing_df,
        by_name=by_name,
        prefer=prefer,
        taken_keys=taken_keys,
    )
    valid, rejected = transaction.stage_split(validated_df, isnull(BROKEN_RULE))
    appended = valid.drop(BROKEN_RULE, RAW_VALUES)
    transaction.append(table.name, appended)
    transaction.append(quarantine_table_name(table.name), rejected)
    return transaction.read(appended)


def reload_tables(
    transaction: Transaction, model: DataModel, inputs: Mapping[str, DataFrame]
) -> None:
    """Drop the model's tables, children first, and reload them, parents first.

    Children are validated against the loaded parents, so rejecting a parent row also rejects its children.
    Each table waits only for its own parents, so independent tables load concurrently.
    """
    tables = model.parents_first()
    for table in reversed(tables):
        transaction.drop(table.name)
        transaction.drop(quarantine_table_name(table.name))

    futures: dict[str, Future[DataFrame]] = {}

    def read_parent(name: str) -> DataFrame:
        return futures[name].result() if name in futures else transaction.read(name)

    with ThreadPoolExecutor(len(tables)) as pool:
        for table in tables:
            load = inheritable_thread_target(transaction.spark)(insert_rows)
            futures[table.name] = pool.submit(
                load, transaction, table, inputs[table.name], read_parent=read_parent
            )
    for future in futures.values():
        future.result()


def summarize_load(version: Version, model: DataModel) -> DataFrame:
    """Return ``rows_in``, ``rows_loaded`` and ``rows_rejected`` for each table, counted from the stored files."""

    def count_rows(name: str) -> DataFrame:
        loaded_df = version.read(name).selectExpr("true AS is_loaded")
        return loaded_df.union(
            version.read(quarantine_table_name(name)).selectExpr("false")
        ).selectExpr(
            "count(*) AS rows_in",
            "count_if(is_loaded) AS rows_loaded",
            "count_if(NOT is_loaded) AS rows_rejected",
        )

    return union_all_labelled(
        "table_name", {table.name: count_rows(table.name) for table in model}
    )
