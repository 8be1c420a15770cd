"""Referential integrity and relationship cardinality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, explode, lit, map_from_arrays, transform

from keyloom.functions.lists import explode_structs
from keyloom.integrity.checks import (
    profile_cardinality,
    find_missing_parents,
    find_orphan_rows,
)
from keyloom.integrity.discovery import describe_relationship
from keyloom.integrity.rules import ForeignKey
from keyloom.operators.joins import lookup_join, union_all_labelled
from keyloom.plans.lineage import Snapshot, snapshot_scope
from keyloom.sources import read_table, read_tables
from keyloom.sources.schemas import SECTION_KEY

# (child table, foreign key column, parent table, parent key)
FOREIGN_KEYS = [
    ("department", "manager_id", "instructor", "instructor_id"),
    ("instructor", "dept_name", "department", "dept_name"),
    ("instructor", "manager_id", "instructor", "instructor_id"),
    ("student", "dept_name", "department", "dept_name"),
    ("student", "instructor_id", "instructor", "instructor_id"),
    ("takes", "student_id", "student", "student_id"),
    ("takes", "course_id", "course", "course_id"),
]

# Relationship name -> (table, left column, right column)
RELATIONSHIPS = {
    "heads": ("department", "manager_id", "dept_name"),
    "advises": ("student", "instructor_id", "student_id"),
    "offered_by": ("course", "course_id", "dept_name"),
    "takes": ("takes", "student_id", "course_id"),
    "teaches": ("teaches", "instructor_id", "course_id"),
}


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned values of each single-column foreign key, with their row counts."""
    foreign_keys = [
        (table, ForeignKey(f"{table}.{column}", {column: parent_key}, parent))
        for table, column, parent, parent_key in FOREIGN_KEYS
    ]
    tables = {
        name: read_table(spark, data_dir, name)
        for table, fk in foreign_keys
        for name in (table, fk.parent)
    }
    counts_by_rule = map_from_arrays(lit([fk.name for _, fk in foreign_keys]), "n_rows")
    orphan_counts = find_missing_parents(foreign_keys, tables).select(
        explode(counts_by_rule).alias("rule_name", "n_rows"), "missing_value"
    )
    return orphan_counts.filter("n_rows > 0").select(
        "rule_name", "missing_value", "n_rows"
    )


def check_section_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrolments whose section key contains no nulls and has no match in ``teaches``."""
    takes, teaches = read_tables(spark, data_dir, "takes", "teaches")
    return find_orphan_rows(takes, teaches, SECTION_KEY)


def check_relationship_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each relationship's observed cardinality as one-to-one, one-to-many, many-to-one or many-to-many."""
    cardinalities = {
        name: profile_cardinality(read_table(spark, data_dir, table), left, right)
        for name, (table, left, right) in RELATIONSHIPS.items()
    }
    return union_all_labelled("relationship", cardinalities)


def find_ternary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed cardinality (N:N:N, N:N:1 or N:1:1) and candidate keys of each ternary relationship.

    Roles a, b and c are dealer, buyer and product for ``sale``; student, course and term for ``enrolment``;
    substation, zone and grid for ``supply``; and student, adviser and department for ``advising``.
    """
    lineitem, orders, takes, grids, student = read_tables(
        spark, data_dir, "lineitem", "orders", "takes", "red_distribucion", "student"
    )
    supplies = grids.select(
        "numred", explode_structs("distribuye", "nsubestacion", "zcodigo")
    )
    sales = lookup_join(lineitem, orders, {"l_orderkey": "o_orderkey"})
    sale_keys = ("l_suppkey", "o_custkey", "l_partkey")
    with snapshot_scope():
        relationships = {
            "sale": (Snapshot(sales.select(*sale_keys)).rows, *sale_keys),
            "enrolment": (takes, "student_id", "course_id", ["semester", "sec_year"]),
            "supply": (supplies, "nsubestacion", "zcodigo", "numred"),
            "advising": (student, "student_id", "instructor_id", "dept_name"),
        }
        profiles = {
            name: describe_relationship(df, dict(zip("abc", role_keys)))
            for name, (df, *role_keys) in relationships.items()
        }
    key_labels = transform("minimal_keys", lambda roles: array_join(roles, ""))
    summary = union_all_labelled("relationship", profiles).withColumn(
        "minimal_keys", key_labels
    )
    return summary.withColumnRenamed("n_tuples", "n_triples")
