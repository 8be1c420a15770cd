"""Deferred foreign key enforcement. Tables with circular references can only be validated after loading."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from keyloom.functions.columns import get_join_key_mapping
from keyloom.functions.logic import any_null
from keyloom.integrity.rules import DataModel, ForeignKey, Table
from keyloom.integrity.screening import BROKEN_RULE, RAW_VALUES
from keyloom.operators.graph import hops_from
from keyloom.operators.joins import lookup_join, union_all
from keyloom.operators.relationships import filter_without_match
from keyloom.plans.lineage import Snapshot
from keyloom.sources.warehouse import Transaction, quarantine_table_name


def enforce_foreign_keys(transaction: Transaction, model: DataModel) -> None:
    """Reduce the loaded tables to the largest set of rows that satisfies all enabled foreign keys.

    Rows from all tables form one graph, with an edge from each parent to its child. Every row reachable from a
    missing parent is quarantined. Cycles that don't depend on a missing parent are kept. Every table must have a
    primary key, and every foreign key must reference a primary key within the model.
    """
    children = [table for table in model if table.enabled_rules(ForeignKey)]
    if not children:
        return
    orphans_snapshot = Snapshot.of(
        _find_transitive_orphans, transaction, model, children
    )
    for table in children:
        df = transaction.read(table.name).withColumn(
            "_node", _node(table, table.primary_key())
        )
        flagged_df = df.join(orphans_snapshot.rows, "_node", "left").drop("_node")
        valid, rejected = transaction.stage_split(flagged_df, isnull(BROKEN_RULE))
        transaction.replace(table.name, valid.drop(BROKEN_RULE, RAW_VALUES))
        transaction.append(quarantine_table_name(table.name), rejected)
    orphans_snapshot.discard()


def _find_transitive_orphans(
    transaction: Transaction, model: DataModel, children: Iterable[Table]
) -> DataFrame:
    """Return the ``_node`` of each direct or transitive orphan, with the first foreign key (by name) it violates."""
    nodes_df = union_all(
        transaction.read(table.name).select(
            _node(table, table.primary_key()).alias("node")
        )
        for table in model
    )
    edges_df = Snapshot(
        union_all(
            _build_parent_edges(transaction.read(table.name), table, model)
            for table in children
        )
    ).rows
    missing_parents_df = filter_without_match(
        edges_df.selectExpr("src AS node").distinct(), nodes_df, "node"
    )
    return (
        lookup_join(
            edges_df,
            hops_from(missing_parents_df, edges_df),
            {"src": "node"},
            "left_semi",
        )
        .groupBy(col("dst").alias("_node"))
        .agg(F.min("rule").alias(BROKEN_RULE))
        .withColumn(RAW_VALUES, lit(None).cast("string"))
    )


def _build_parent_edges(df: DataFrame, table: Table, model: DataModel) -> DataFrame:
    edges = []
    for key in table.enabled_rules(ForeignKey):
        parent = model[key.parent]
        parent_to_child = {
            parent_col: child_col
            for child_col, parent_col in get_join_key_mapping(key.on).items()
        }
        if set(parent_to_child) != set(parent.primary_key()):
            raise ValueError(
                f"{table.name}.{key.name} doesn't refer to the primary key of {parent.name}"
            )
        fk_columns = [parent_to_child[name] for name in parent.primary_key()]
        parent_node = when(~any_null(fk_columns), _node(parent, fk_columns))
        edges.append(struct(parent_node.alias("src"), lit(key.name).alias("rule")))
    child_node = _node(table, table.primary_key()).alias("dst")
    return df.select(inline(array(*edges)), child_node).filter("src IS NOT NULL")


def _node(table: Table, key: Iterable[str]) -> Column:
    """Build a node ID that is unique across tables. Key values are length-prefixed to prevent collisions."""
    parts = [col(name).cast("string") for name in key]
    return concat_ws(
        ":",
        lit(table.name),
        *(segment for part in parts for segment in (length(part), part)),
    )
