"""Row-level checks for missing and invalid values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from keyloom.integrity.checks import find_missing_values
from keyloom.integrity.rules import Check
from keyloom.jobs.university import VALID_GRADE_CONDITION
from keyloom.operators.joins import union_all
from keyloom.sources import read_table
from keyloom.sources.schemas import ENROLMENT_KEY

# (table, column to report on violation, rule)
VALUE_RULES = [
    ("takes", "grade", Check("grade_range", VALID_GRADE_CONDITION)),
    ("instructor", "salary", Check("salary_sign", "salary >= 0")),
    ("envia_energia", "volumen", Check("volume_sign", "volumen >= 0")),
    (
        "course",
        "course_type",
        Check("course_type_list", "course_type IN ('Compulsory', 'Elective', 'Free')"),
    ),
    ("department", "min_salary", Check("band_order", "min_salary <= max_salary")),
]


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrolments missing a key column or ``recorded_at``, with the names of the missing columns."""
    return find_missing_values(
        read_table(spark, data_dir, "takes"), [*ENROLMENT_KEY, "recorded_at"]
    )


def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first column and invalid value of each row that violates a bound, range or allowed-values check."""

    def find_violations(df: DataFrame, column: str, rule: Check) -> DataFrame:
        return df.filter(rule.is_broken()).select(
            lit(rule.name).alias("rule_name"),
            col(df.columns[0]).cast("string").alias("row_key"),
            col(column).cast("string").alias("bad_value"),
        )

    return union_all(
        find_violations(read_table(spark, data_dir, table), column, rule)
        for table, column, rule in VALUE_RULES
    )
