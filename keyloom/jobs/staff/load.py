"""Load the department and instructor tables, which have circular foreign keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from keyloom.integrity.cycles import enforce_foreign_keys
from keyloom.integrity.loading import reload_tables
from keyloom.integrity.rules import DataModel, ForeignKey, NotNull, PrimaryKey, Table
from keyloom.operators.joins import union_all
from keyloom.sources import read_table
from keyloom.sources.schemas import SCHEMAS
from keyloom.sources.warehouse import Warehouse, quarantine_table_name

_MANAGER_FK = ForeignKey("fk_manager", {"manager_id": "instructor_id"}, "instructor")

STAFF_MODEL = DataModel(
    Table(
        "department",
        SCHEMAS["department"],
        [PrimaryKey("pk", "dept_name", unique_at_source=True), _MANAGER_FK],
    ),
    Table(
        "instructor",
        SCHEMAS["instructor"],
        [
            PrimaryKey("pk", "instructor_id", unique_at_source=True),
            NotNull("nn_job", "job_id"),
            ForeignKey("fk_department", "dept_name", "department"),
            _MANAGER_FK,
        ],
    ),
)


def load_staff_schema(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Reload departments and instructors, and report whether each row was committed or quarantined.

    Both tables are loaded with the manager foreign keys disabled. Enforcing those keys then rejects every row that
    directly or transitively references a missing or rejected row. Both tables are published in a single commit.
    """
    inputs = {
        table.name: read_table(spark, data_dir, table.name) for table in STAFF_MODEL
    }
    acyclic_model = STAFF_MODEL.disable_rule("department", "fk_manager").disable_rule(
        "instructor", "fk_manager"
    )
    with Warehouse(spark, output_dir).transaction() as transaction:
        reload_tables(transaction, acyclic_model, inputs)
        enforce_foreign_keys(transaction, STAFF_MODEL)
    return union_all(
        transaction.read(name).select(
            lit(table.name).alias("table_name"),
            col(*table.primary_key()).cast("string").alias("row_key"),
            lit(name == table.name).alias("is_committed"),
        )
        for table in STAFF_MODEL
        for name in (table.name, quarantine_table_name(table.name))
    )
