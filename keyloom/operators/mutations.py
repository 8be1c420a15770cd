"""``UPDATE``, ``DELETE`` and ``ADD COLUMN`` as DataFrame transformations, with helpers to commit the results.

Updates return the whole table with a flag on the affected rows, so a single pass produces both the
new table and an audit record. Functions on stored tables rewrite only the folders that contain an
affected row, and a predicate on the partition column lets Spark prune the others from the scan as well.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bool_or, coalesce, col, isnull, lit, when

from keyloom.functions.columns import JoinKey, get_join_key_mapping
from keyloom.functions.logic import is_true, matching_labels
from keyloom.operators.joins import flag_matches, lookup_join, union_all
from keyloom.sources.warehouse import Transaction, Warehouse

Transform = Callable[[DataFrame], DataFrame]


def update_where(
    df: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    flag_col: str = "updated",
) -> DataFrame:
    """Update rows where the condition is true. The condition and all assignments are evaluated on the original row."""
    if unknown_cols := assignments.keys() - set(df.columns):
        raise ValueError(f"the table has no column {', '.join(sorted(unknown_cols))}")
    new_values = {
        name: when(col(flag_col), value).otherwise(col(name))
        for name, value in assignments.items()
    }
    return df.withColumn(flag_col, is_true(condition)).withColumns(new_values)


def update_matching(
    df: DataFrame,
    source_df: DataFrame,
    on: JoinKey,
    assignments: Mapping[str, Column],
    flag_col: str = "updated",
) -> DataFrame:
    """Update rows whose key exists in ``source_df``. Each row is updated once, even if the source has duplicate keys."""
    source_keys = source_df.select(*get_join_key_mapping(on).values()).distinct()
    return update_where(
        flag_matches(df, source_keys, on, flag_col),
        col(flag_col),
        assignments,
        flag_col,
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where the condition is true. Unlike a negated filter, this keeps rows where it is null."""
    return df.filter(~is_true(condition))


def plan_restricted_delete(
    candidates: DataFrame, key: str, foreign_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Determine which rows can be deleted without leaving orphans, as in ``ON DELETE RESTRICT``.

    ``foreign_keys`` maps each referencing table's name to a single-column DataFrame of its foreign key values. The
    result has the key, ``deleted``, and ``referenced_by``, which lists the tables blocking the delete in the order given.
    """
    references = union_all(
        fk_df.toDF(key).withColumn("user", lit(name))
        for name, fk_df in foreign_keys.items()
    )
    referencing_tables = matching_labels(
        {name: bool_or(col("user") == name) for name in foreign_keys}
    )
    return candidates.join(
        references.groupBy(key).agg(referencing_tables.alias("users")), key, "left"
    ).select(
        key,
        isnull("users").alias("deleted"),
        coalesce("users", array()).alias("referenced_by"),
    )


def add_column(
    df: DataFrame, name: str, data_type: str, default: object = None
) -> DataFrame:
    """Add a column and backfill existing rows with the default. The column must not already exist."""
    if name.lower() in map(str.lower, df.columns):
        raise ValueError(f"the table already has a column {name}")
    return df.withColumn(name, lit(default).cast(data_type))


def apply_migration_once(
    warehouse: Warehouse,
    table: str,
    initial_df: DataFrame,
    transform: Transform,
    migration_name: str,
) -> DataFrame:
    """Apply a non-idempotent migration, such as a salary increase, only once and return the current stored table.

    ``migration_name`` is committed with the change and prevents reruns until the table is dropped or reloaded.
    """
    with warehouse.transaction() as transaction:
        if not transaction.has_mark(table, migration_name):
            current_df = transaction.read_or(table, initial_df)
            transaction.replace(
                table, transform(current_df).select(*current_df.columns)
            )
            transaction.mark(table, migration_name)
    return transaction.read(table)


def create_table_if_missing(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    partition_by: str,
    *,
    gather: bool = True,
) -> None:
    """Create a table from ``df``, partitioned by a column. An existing table is left unchanged.

    ``gather`` is passed to :meth:`Transaction.stage_partitioned`.
    """
    with warehouse.transaction() as transaction:
        if table not in transaction:
            transaction.replace(
                table, transaction.stage_partitioned(df, partition_by, gather=gather)
            )


def update_table(
    transaction: Transaction,
    table: str,
    condition: Column,
    assignments: Mapping[str, Column],
    flag_col: str = "updated",
) -> DataFrame:
    """Apply :func:`update_where` to a stored table and return all rows with the flag. Rows may move between partitions."""
    affected_files = transaction.files_holding(table, lambda df: df.filter(condition))
    updated_df = update_where(
        transaction.read(affected_files), condition, assignments, flag_col
    )
    transaction.detach(table, affected_files)
    unaffected_df = transaction.read(table).withColumn(flag_col, lit(False))
    if not affected_files.folders:
        return unaffected_df
    schema_casts = {
        name: col(name).cast(affected_files.schema[name].dataType)
        for name in assignments
    }
    staged_files = transaction.stage_like(
        updated_df.withColumns(schema_casts), affected_files
    )
    transaction.append(table, staged_files.drop(flag_col))
    return unaffected_df.unionByName(transaction.read(staged_files))


def delete_from_table(transaction: Transaction, table: str, condition: Column) -> None:
    """Apply :func:`delete_where` to a stored table."""
    affected_files = transaction.files_holding(table, lambda df: df.filter(condition))
    if affected_files.folders:
        transaction.detach(table, affected_files)
        transaction.append(
            table, delete_where(transaction.read(affected_files), condition)
        )


def delete_and_insert(
    transaction: Transaction,
    table: str,
    deletes: DataFrame,
    inserts: DataFrame,
    within: Column,
) -> None:
    """Delete rows that match ``deletes`` on all of its columns and append ``inserts``, in a single write.

    ``within`` is a predicate used for partition pruning. Every row to be deleted must satisfy it.
    """
    affected_files = transaction.files_holding(
        table,
        lambda df: lookup_join(
            df.filter(within), deletes, deletes.columns, "left_semi"
        ),
    )
    transaction.detach(table, affected_files)
    transaction.append(
        table,
        lookup_join(
            transaction.read(affected_files), deletes, deletes.columns, "left_anti"
        ).unionByName(inserts),
    )
