"""Updates that roll back if they violate a table's constraints or the foreign keys of its child tables.

Keys are validated incrementally. Unchanged rows, parent tables and child tables are only searched for the added or
removed key values, so a small update shuffles none of them. Keys with no assigned column are not checked.
For a partitioned table, only the folders containing a matching row are rewritten, and a key that includes the
partition column is only checked in the target partitions of the changed rows.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    substring_index,
    xxhash64,
)

from keyloom.functions.columns import get_key_columns, get_join_key_mapping
from keyloom.functions.logic import any_of, is_true, matching_labels
from keyloom.integrity.checks import find_orphan_rows
from keyloom.integrity.rules import (
    Check,
    DataModel,
    ForeignKey,
    NotNull,
    PrimaryKey,
    Unique,
)
from keyloom.operators.joins import lookup_join, union_all
from keyloom.operators.mutations import update_where
from keyloom.sources.warehouse import (
    Files,
    Transaction,
    Version,
    Warehouse,
    quarantine_table_name,
)

BROKEN_RULES = "broken_rules"

_ROW = "_row"
_PREVIOUS = "_previous"
_IS_CHANGED = "_is_changed"

# Pre-filtering unchanged rows by the changed keys costs a join, which only pays off above this unchanged/changed ratio.
_KEY_LOOKUP_MIN_RATIO = 4


@dataclass(frozen=True)
class Update:
    """Column assignments for the rows of a table that match a condition. ``name`` is the update's idempotency key."""

    name: str
    table: str
    condition: Column
    assignments: Mapping[str, Column]

    @property
    def spared(self) -> str:
        """Name of the table that references the folders with no matching rows. The folders are shared, not copied."""
        return f"{self.name}_spared"

    def assigns_any(self, columns: Iterable[str]) -> bool:
        """Return whether the update assigns to any of the columns."""
        return not self.assignments.keys().isdisjoint(columns)

    def undone(self, staged_df: DataFrame) -> DataFrame:
        """Return the staged rows with the assigned columns reverted to their previous values."""
        return staged_df.withColumns(
            {column: col(_PREVIOUS)[column] for column in self.assignments}
        )


def violates_any(rules: Sequence[Check | NotNull]) -> Column:
    """Return a condition that is true if a row violates any of the rules. It is never null."""
    return is_true(any_of([lit(False), *(rule.is_broken() for rule in rules)]))


def update_if_valid(
    warehouse: Warehouse, model: DataModel, update: Update
) -> DataFrame:
    """Apply an update to a stored table if the result satisfies all rules of the model; otherwise leave it unchanged.

    Only the final state is validated, so rows may swap keys. Updates do not cascade. All rows sharing a duplicate key
    are violations, changed or not, and a row violates a child's foreign key if it removes a value that the child still
    references. Assigned values are cast to the column type before validation, and rows may move between partitions.

    Returns the rows after commit or rollback, with the ``proposed`` values, the :data:`BROKEN_RULES` that those violate
    in declaration order, and an ``is_committed`` flag. The staged result is published under the update's name, and an
    unpartitioned table shares its files. The update is idempotent: a rerun reports the original result until the table
    is dropped or reloaded.
    """
    quarantine_table = quarantine_table_name(update.name)
    with warehouse.transaction() as transaction:
        columns = transaction.files(update.table).schema.names
        is_first_run = not transaction.has_mark(update.table, update.name)
        if is_first_run:
            transaction.replace(
                quarantine_table, _stage_and_validate_update(transaction, model, update)
            )
            transaction.mark(update.table, update.name)
        is_committed = transaction.read(quarantine_table).isEmpty()
        if is_first_run and is_committed:
            transaction.replace(update.table, transaction.files(update.spared))
            transaction.append(
                update.table, transaction.files(update.name).select(*columns)
            )

    empty_array = array().cast("array<string>")
    if is_committed:
        staged_df = _union_untouched_rows(transaction, update, update.name)
        violated_rules = empty_array
    else:
        staged_df = _read_with_violations(transaction, update)
        violated_rules = coalesce(BROKEN_RULES, empty_array)
    staged_df = staged_df.withColumn("proposed", struct(*update.assignments))
    result_df = staged_df if is_committed else update.undone(staged_df)
    return result_df.select(
        *columns,
        "proposed",
        violated_rules.alias(BROKEN_RULES),
        lit(is_committed).alias("is_committed"),
    )


def find_orphaned_keys(
    removed_df: DataFrame,
    parent_df: DataFrame,
    child_df: DataFrame,
    foreign_key: ForeignKey,
) -> DataFrame:
    """Return the keys in ``removed_df`` that ``child_df`` still references but ``parent_df`` no longer contains.

    The result is deduplicated and uses the child's column names. Both tables are only searched for the removed keys.
    """
    on = get_join_key_mapping(foreign_key.on)
    remaining_parents_df = _filter_by_keys(
        parent_df, removed_df, get_join_key_mapping(list(on.values()))
    )
    return find_orphan_rows(
        _filter_by_keys(child_df, removed_df, on).select(*on).distinct(),
        remaining_parents_df,
        on,
    )


def _stage_and_validate_update(
    transaction: Transaction, model: DataModel, update: Update
) -> DataFrame:
    """Stage the updated folders and return the violated rules for each invalid row.

    Changed rows are written to a separate folder, so Spark can use its size to decide whether to broadcast their keys.
    """
    affected_files = table_files = transaction.files(update.table)
    if table_files.partition_by:
        affected_files = transaction.files_holding(
            update.table, lambda df: df.filter(update.condition)
        )
    transaction.replace(update.spared, table_files)
    transaction.detach(update.spared, affected_files)

    original_df = transaction.read(affected_files).withColumn(
        _PREVIOUS, struct(*update.assignments)
    )
    updated_df = update_where(
        original_df, update.condition, update.assignments, _IS_CHANGED
    )
    casts = {
        name: col(name).cast(table_files.schema[name].dataType)
        for name in update.assignments
    }
    splits = transaction.stage_split(updated_df.withColumns(casts), col(_IS_CHANGED))
    staged_files = [split.drop(_IS_CHANGED) for split in splits]
    transaction.drop(update.name)
    for files in staged_files:
        transaction.append(update.name, files)

    changed_df = _read_with_row_ids(transaction, staged_files[0])
    unchanged_df = _union_untouched_rows(transaction, update, staged_files[1])
    violations_by_rule = list(
        _find_violations_by_rule(transaction, model, update, changed_df, unchanged_df)
    ) or [("", changed_df.filter("false"))]
    violations_df = union_all(
        df.select(_ROW, lit(name).alias("rule")) for name, df in violations_by_rule
    )
    violated_rules = matching_labels(
        {name: bool_or(col("rule") == name) for name, _ in violations_by_rule}
    )
    return violations_df.groupBy(_ROW).agg(violated_rules.alias(BROKEN_RULES))


def _read_with_row_ids(version: Version, table: str | Files) -> DataFrame:
    """Read a table and add a row ID made of the file path and row index, which is stable across tasks and reads."""
    row_id_expr = "struct(substring_index(_metadata.file_path, '/', -2) AS file, _metadata.row_index AS index)"
    return version.read(table).withColumn(_ROW, expr(row_id_expr))


def _union_untouched_rows(
    version: Version, update: Update, staged: str | Files
) -> DataFrame:
    """Union the staged rows with the rows from the folders that the update did not rewrite."""
    staged_df = _read_with_row_ids(version, staged)
    if update.spared not in version or not version.files(update.spared).folders:
        return staged_df
    return staged_df.unionByName(
        _read_with_row_ids(version, update.spared).withColumn(
            _PREVIOUS, struct(*update.assignments)
        )
    )


def _read_with_violations(version: Version, update: Update) -> DataFrame:
    """Read the full staged result with :data:`BROKEN_RULES` (null if valid). Only folders with violations are joined."""
    violations_df = version.read(quarantine_table_name(update.name))
    folders_df = violations_df.select(
        substring_index(col(_ROW)["file"], "/", 1)
    ).distinct()
    folders_with_violations = {unquote(folder) for (folder,) in folders_df.collect()}

    def read_folders(table: str, has_violations: bool) -> DataFrame:
        files = version.files(table)
        folders = tuple(
            name
            for name in files.folders
            if (name.rpartition("/")[2] in folders_with_violations) == has_violations
        )
        df = _read_with_row_ids(version, replace(files, folders=folders))
        return (
            df
            if table == update.name
            else df.withColumn(_PREVIOUS, struct(*update.assignments))
        )

    tables = [table for table in (update.name, update.spared) if table in version]
    affected_df, valid_df = (
        union_all(read_folders(table, has_violations) for table in tables)
        for has_violations in (True, False)
    )

    # Put the row index first: sorting by the row ID struct would compare long, mostly identical file names.
    join_keys = {"_index": col(_ROW)["index"], "_file": col(_ROW)["file"]}
    affected_df, violations_df = (
        df.withColumns(join_keys).drop(_ROW) for df in (affected_df, violations_df)
    )
    return affected_df.join(violations_df, list(join_keys), "left").unionByName(
        valid_df, allowMissingColumns=True
    )


def _find_violations_by_rule(
    transaction: Transaction,
    model: DataModel,
    update: Update,
    changed_df: DataFrame,
    unchanged_df: DataFrame,
) -> Iterator[tuple[str, DataFrame]]:
    """Yield a (rule name, violating rows) pair for each rule that the update could violate."""

    def read_after_update(table: str) -> DataFrame:
        return (
            _union_untouched_rows(transaction, update, update.name)
            if table == update.table
            else transaction.read(table)
        )

    for rule in model[update.table].enabled_rules():
        if isinstance(rule, (NotNull, Check, PrimaryKey)):
            yield rule.name, changed_df.filter(rule.is_broken())
        if isinstance(rule, Unique) and update.assigns_any(
            get_key_columns(rule.columns)
        ):
            non_exempt_df = changed_df.filter(~rule.is_exempt())
            yield rule.name, _find_duplicate_key_rows(
                transaction,
                update.table,
                non_exempt_df,
                unchanged_df,
                get_key_columns(rule.columns),
            )
        if isinstance(rule, ForeignKey) and update.assigns_any(
            get_join_key_mapping(rule.on)
        ):
            parent_df = _filter_by_keys(
                read_after_update(rule.parent), changed_df, rule.from_parent()
            )
            yield rule.name, find_orphan_rows(changed_df, parent_df, rule.on)

    for child_table, rule in model.references_to(update.table):
        if update.assigns_any(rule.from_parent()):
            original_df = update.undone(changed_df)
            orphaned_keys_df = find_orphaned_keys(
                original_df,
                read_after_update(update.table),
                read_after_update(child_table),
                rule,
            )
            yield rule.name, _filter_by_keys(
                original_df, orphaned_keys_df, rule.from_parent()
            )


def _find_duplicate_key_rows(
    transaction: Transaction,
    table: str,
    changed_df: DataFrame,
    unchanged_df: DataFrame,
    key_columns: list[str],
) -> DataFrame:
    """Return all rows with a duplicate key that occurs in at least one changed row.

    Duplicate keys are computed from the key columns alone and materialised, so Spark can broadcast them if they are few.
    """
    if (partition_by := transaction.files(table).partition_by) in key_columns:
        unchanged_df = _prune_partitions(unchanged_df, changed_df, partition_by)
    changed_keys_df = changed_df.select(*key_columns)
    unchanged_keys_df = unchanged_df.select(*key_columns)
    if unchanged_keys_df.count() > _KEY_LOOKUP_MIN_RATIO * changed_keys_df.count():
        unchanged_keys_df = lookup_join(
            unchanged_keys_df,
            changed_keys_df.distinct(),
            key_columns,
            "left_semi",
            null_safe=True,
        )
    duplicate_keys_df = (
        union_all(
            [
                changed_keys_df.withColumn(_IS_CHANGED, lit(True)),
                unchanged_keys_df.withColumn(_IS_CHANGED, lit(False)),
            ]
        )
        .groupBy(*key_columns)
        .agg(((count("*") > 1) & bool_or(_IS_CHANGED)).alias("_is_contested"))
        .filter("_is_contested")
    )
    staged_keys_df = transaction.read(
        transaction.stage(duplicate_keys_df.select(*key_columns))
    )
    return lookup_join(
        changed_df.unionByName(unchanged_df),
        staged_keys_df,
        key_columns,
        "left_semi",
        null_safe=True,
    )


def _prune_partitions(
    df: DataFrame, lookup_df: DataFrame, partition_column: str
) -> DataFrame:
    """Prune the partitions absent from ``lookup_df``. Collects one hash per remaining partition value, including null."""
    partition_hashes = [
        partition_hash
        for (partition_hash,) in lookup_df.select(xxhash64(partition_column))
        .distinct()
        .collect()
    ]
    return df.filter(xxhash64(partition_column).isin(partition_hashes))


def _filter_by_keys(
    df: DataFrame, lookup_df: DataFrame, on: Mapping[str, str]
) -> DataFrame:
    return lookup_join(df, lookup_df.select(*on.values()).distinct(), on, "left_semi")
