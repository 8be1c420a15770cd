"""Course catalogue queries and constraint-checked updates and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, left, length, lit

from keyloom.functions.logic import is_true
from keyloom.integrity.checks import find_duplicate_keys
from keyloom.integrity.rules import DataModel, ForeignKey, PrimaryKey, Table, Unique
from keyloom.integrity.updating import BROKEN_RULES, Update, update_if_valid
from keyloom.operators.graph import transitive_closure
from keyloom.operators.groups import is_max
from keyloom.operators.joins import (
    flag_matches,
    lookup_join,
    union_all,
    union_all_labelled,
)
from keyloom.operators.mutations import plan_restricted_delete
from keyloom.operators.relationships import filter_multi_valued_keys
from keyloom.operators.reports import select_one, single_row_outcome
from keyloom.sources import read_table, read_tables
from keyloom.sources.schemas import SCHEMAS
from keyloom.sources.warehouse import Transaction, Warehouse

COURSE_DELETIONS_TABLE = "course_deletions"

KEYED_DEPARTMENTS = "keyed_department"
KEYED_COURSES = "keyed_course"
KEYED_TAKES = "keyed_takes"
KEYED_CATALOGUE_MODEL = DataModel(
    Table(KEYED_DEPARTMENTS, SCHEMAS["department"], [PrimaryKey("pk", "dept_name")]),
    Table(
        KEYED_COURSES,
        f"{SCHEMAS['course']}, original_id string",
        [
            PrimaryKey("pk", "course_id"),
            Unique("uq", "title"),
            ForeignKey("fk_department", "dept_name", KEYED_DEPARTMENTS),
        ],
    ),
    Table(
        KEYED_TAKES,
        SCHEMAS["takes"],
        [ForeignKey("fk_takes", "course_id", KEYED_COURSES)],
    ),
)


def titles_in_several_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return courses whose title appears in more than one department."""
    courses = read_table(spark, data_dir, "course").select(
        "course_id", "title", "dept_name"
    )
    return filter_multi_valued_keys(courses, "title", "dept_name")


def prerequisite_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all direct and transitive prerequisites of each course, with the shortest path length to each.

    A course that appears as its own prerequisite is part of a cycle.
    """
    closure = transitive_closure(
        _build_prerequisite_edges(read_table(spark, data_dir, "course"))
    )
    return closure.selectExpr("src AS course_id", "dst AS prereq_id", "hops")


def single_row_lookups(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Look up the most enrolled course and two courses by title, distinguishing no match from multiple matches.

    With ``strict``, the first lookup that doesn't find exactly one course raises an error instead.
    """
    course, takes = read_tables(spark, data_dir, "course", "takes")
    courses = course.select("course_id", "title")
    enrolment_counts = courses.join(takes.groupBy("course_id").count(), "course_id")
    lookups = {
        "most_taken": enrolment_counts.filter(is_max(enrolment_counts, "count")).drop(
            "count"
        ),
        "closing_seminar": courses.filter("title = 'Closing Seminar'"),
        "opening_gala": courses.filter("title = 'Opening Gala'"),
    }
    if strict:
        for name, matches in lookups.items():
            select_one(matches, name)
    return union_all_labelled(
        "lookup_name",
        {name: single_row_outcome(matches) for name, matches in lookups.items()},
    )


def delete_unreferenced_courses(
    spark: SparkSession,
    data_dir: str,
    *,
    course_type: str = "Free",
    output_dir: str | None = None,
) -> DataFrame:
    """Delete unreferenced courses of the given type from ``course``, and report the reason for each blocked delete.

    A reference from an enrolment, a teaching assignment or another course's prerequisites blocks the delete. Deletes
    do not cascade, so even a course deleted in the same run still blocks the deletion of its prerequisites.
    """
    course, takes, teaches = read_tables(spark, data_dir, "course", "takes", "teaches")
    with Warehouse(spark, output_dir).transaction() as transaction:
        course = transaction.read_or("course", course)
        references_by_table = {
            "course": _build_prerequisite_edges(course)
            .filter("src <> dst")
            .select("dst"),
            "takes": transaction.read_or("takes", takes).select("course_id"),
            "teaches": transaction.read_or("teaches", teaches).select("course_id"),
        }
        candidates = course.filter(col("course_type") == course_type)
        transaction.replace(
            COURSE_DELETIONS_TABLE,
            plan_restricted_delete(candidates, "course_id", references_by_table),
        )
        delete_results = transaction.read(COURSE_DELETIONS_TABLE)
        transaction.replace(
            "course",
            course.join(delete_results.filter("deleted"), "course_id", "left_anti"),
        )
    return delete_results


def validated_course_key_update(
    spark: SparkSession,
    data_dir: str,
    *,
    course_type: str = "Free",
    output_dir: str | None = None,
) -> DataFrame:
    """Attempt five updates on the stored courses of a type, committing only those that violate no key constraint.

    The updates truncate the ids, set a single title, assign a new department, prefix the ids, and prefix only the ids
    of courses without enrolments. Each is atomic and is attempted only once across reruns. Returns the constraint
    violations and the resulting stored values for each update and course.
    """
    warehouse = Warehouse(spark, output_dir)
    with warehouse.transaction() as transaction:
        if KEYED_COURSES not in transaction:
            _store_keyed_catalogue(transaction, data_dir)

    is_target_type = col("course_type") == course_type
    course_id = col("course_id")
    has_enrolments = is_true(
        course_id.isin(warehouse.read(KEYED_TAKES).select("course_id").distinct())
    )
    prefix_assignment = {"course_id": concat(lit("F-"), course_id)}
    update_specs = [
        (is_target_type, {"course_id": left(course_id, length(course_id) - 1)}),
        (is_target_type, {"title": lit("Open Seminar")}),
        (is_target_type, {"dept_name": lit("Open Studies")}),
        (is_target_type, prefix_assignment),
        (is_target_type & ~has_enrolments, prefix_assignment),
    ]
    results = []
    output_columns = (
        "original_id",
        BROKEN_RULES,
        "is_committed",
        "course_id",
        "title",
        "dept_name",
    )
    for update_no, (condition, assignments) in enumerate(update_specs, start=1):
        update = Update(
            f"course_update_{update_no}_of_{course_type}",
            KEYED_COURSES,
            condition,
            assignments,
        )
        result = update_if_valid(warehouse, KEYED_CATALOGUE_MODEL, update)
        results.append(
            result.select(lit(update_no).alias("update_no"), *output_columns)
        )
    return union_all(results)


def _store_keyed_catalogue(transaction: Transaction, data_dir: str) -> None:
    """Store the departments, valid courses and their enrolments. All courses with a duplicate title are excluded."""
    department, course, takes = read_tables(
        transaction.spark, data_dir, "department", "course", "takes"
    )
    unique_title_courses = lookup_join(
        course, find_duplicate_keys(course, "title"), "title", "left_anti"
    )
    valid_courses = flag_matches(
        unique_title_courses, department, "dept_name", "is_known"
    ).filter("is_known OR dept_name IS NULL")
    transaction.replace(KEYED_DEPARTMENTS, department)
    transaction.replace(
        KEYED_COURSES,
        valid_courses.selectExpr(*course.columns, "course_id AS original_id"),
    )
    transaction.replace(
        KEYED_TAKES,
        lookup_join(takes, transaction.read(KEYED_COURSES), "course_id", "left_semi"),
    )


def _build_prerequisite_edges(course: DataFrame) -> DataFrame:
    return course.selectExpr("course_id AS src", "explode(prereq_ids) AS dst")
