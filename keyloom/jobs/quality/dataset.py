"""Violation counts for every named constraint on the university dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keyloom.integrity.checks import count_violations
from keyloom.integrity.rules import (
    Check,
    DataModel,
    ForeignKey,
    NotNull,
    PrimaryKey,
    Table,
    Unique,
)
from keyloom.jobs.university import VALID_GRADE_CONDITION
from keyloom.sources import read_table
from keyloom.sources.schemas import ENROLMENT_KEY, SCHEMAS

_DEPARTMENT_FK = ForeignKey("fk_department", "dept_name", "department")
_MANAGER_FK = ForeignKey("fk_manager", {"manager_id": "instructor_id"}, "instructor")

_RULES = {
    "department": [_MANAGER_FK],
    "instructor": [
        _DEPARTMENT_FK,
        _MANAGER_FK,
        NotNull("nn_job", "job_id"),
        Unique("uq_email", "email"),
        Check("ck_salary", "salary >= 0"),
    ],
    "student": [
        PrimaryKey("pk", "student_id"),
        ForeignKey("fk_adviser", "instructor_id", "instructor"),
    ],
    "course": [_DEPARTMENT_FK, Unique("uq_title", "title", enabled=False)],
    "takes": [
        PrimaryKey("pk", ENROLMENT_KEY),
        ForeignKey("fk_student", "student_id", "student"),
        ForeignKey("fk_course", "course_id", "course"),
        Check("ck_grade", VALID_GRADE_CONDITION),
    ],
}

CONSTRAINTS = DataModel(
    *(Table(name, SCHEMAS[name], rules) for name, rules in _RULES.items())
)


def validate_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    model: DataModel = CONSTRAINTS,
    enable: Sequence[str] = (),
    disable: Sequence[str] = (),
) -> DataFrame:
    """Count the rows that violate each enabled constraint, including constraints with no violations.

    ``enable`` and ``disable`` toggle rules for this run by qualified name, e.g. ``course.uq_title``. To add or drop
    rules, pass a model modified with :meth:`DataModel.add_rule` or :meth:`DataModel.drop_rule`.
    """
    for rule_name in enable:
        model = model.enable_rule(*rule_name.split(".", 1))
    for rule_name in disable:
        model = model.disable_rule(*rule_name.split(".", 1))
    parent_tables = {
        fk.parent for table in model for fk in table.enabled_rules(ForeignKey)
    }
    table_names = parent_tables | {table.name for table in model}
    return count_violations(
        model, {name: read_table(spark, data_dir, name) for name in table_names}
    )
