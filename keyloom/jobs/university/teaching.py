"""Teaching assignment reports: courses taught, co-teaching and year-over-year changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from keyloom.operators.joins import lookup_join, natural_join, union_all_labelled
from keyloom.operators.pairs import pairs_with_shared_key
from keyloom.operators.quantifiers import not_in
from keyloom.operators.ranking import ascending, with_position
from keyloom.operators.relationships import filter_with_match
from keyloom.sources import read_table, read_tables
from keyloom.sources.schemas import SECTION_KEY


def teaching_kept_between_years(
    spark: SparkSession, data_dir: str, *, year: int = 2023, other_year: int = 2024
) -> DataFrame:
    """Return the (instructor, course) pairs present in both years, using null-safe equality."""
    teaches = read_table(spark, data_dir, "teaches")
    return _get_distinct_assignments(teaches, year).intersect(
        _get_distinct_assignments(teaches, other_year)
    )


def teaching_dropped_between_years(
    spark: SparkSession, data_dir: str, *, year: int = 2023, other_year: int = 2024
) -> DataFrame:
    """Return the (instructor, course) pairs present in ``year`` but not ``other_year``, using null-safe equality."""
    teaches = read_table(spark, data_dir, "teaches")
    return _get_distinct_assignments(teaches, year).subtract(
        _get_distinct_assignments(teaches, other_year)
    )


def own_department_teaching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teaching assignments where the course belongs to the instructor's own department.

    This is the natural join of the three tables: instructors and courses share the ``dept_name`` column.
    """
    teaches, instructor, course = read_tables(
        spark, data_dir, "teaches", "instructor", "course"
    )
    joined = natural_join(natural_join(teaches, instructor), course)
    return joined.select(*teaches.columns, "dept_name", "instructor_name", "title")


def co_teacher_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared sections for each pair of instructors who have co-taught."""
    teaches = read_table(spark, data_dir, "teaches")
    instructor_pairs = pairs_with_shared_key(
        teaches, "instructor_id", SECTION_KEY, both_orders=False
    )
    return instructor_pairs.groupBy("instructor_id", "other_instructor_id").agg(
        count("*").alias("n_sections")
    )


def teachers_not_in_advisers(
    spark: SparkSession, data_dir: str, *, country: str = "ZZ"
) -> DataFrame:
    """Return the teachers who advise nobody in each of three lists: all students, advised ones, and one country's.

    Follows SQL ``NOT IN`` semantics: a list containing a student with a null adviser returns no teachers, and an
    empty list returns every teacher.
    """
    teaches, student = read_tables(spark, data_dir, "teaches", "student")
    teachers = teaches.select("instructor_id").distinct()
    student_lists = {
        "all_students": student,
        "advised_students": student.filter("instructor_id IS NOT NULL"),
        f"country_{country.lower()}": student.filter(col("country_id") == country),
    }
    non_advisers = {
        name: not_in(teachers, "instructor_id", df.select("instructor_id"))
        for name, df in student_lists.items()
    }
    return union_all_labelled("list_name", non_advisers)


def teaching_or_project_staff(
    spark: SparkSession, data_dir: str, *, dept_name: str = "General Studies"
) -> DataFrame:
    """Return the instructors who teach for ``dept_name`` or have applied to an active project, ranked by name."""
    teaches, course, participates, project, instructor = read_tables(
        spark, data_dir, "teaches", "course", "participates", "project", "instructor"
    )
    assignments = lookup_join(
        teaches, course.filter(col("dept_name") == dept_name), "course_id", "left_semi"
    )
    applications = lookup_join(
        participates, project.filter("pr_status = 'Active'"), "project_id", "left_semi"
    )
    instructor_ids = assignments.select("instructor_id").union(
        applications.select("instructor_id")
    )
    staff = filter_with_match(
        instructor.select("instructor_id", "instructor_name"),
        instructor_ids,
        "instructor_id",
    )
    return with_position(staff, ascending("instructor_name", "instructor_id"))


def teachers_and_advisers_by_department(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Classify each department's instructors by whether they teach its courses, advise its students, or both.

    ``involvement`` is ``teaches_only``, ``advises_only`` or ``both``. The instructor's own department is ignored.
    """
    instructor, department, teaches, course, student = read_tables(
        spark, data_dir, "instructor", "department", "teaches", "course", "student"
    )
    key_columns = ("dept_name", "instructor_id")
    dfs_by_role = {
        "teaches_only": lookup_join(teaches, course, "course_id"),
        "advises_only": student,
    }
    involvement = (
        union_all_labelled(
            "role", {role: df.select(*key_columns) for role, df in dfs_by_role.items()}
        )
        .groupBy(*key_columns)
        .agg(expr("if(min(role) = max(role), min(role), 'both') AS involvement"))
    )
    matched = lookup_join(involvement, department, "dept_name", "left_semi")
    return lookup_join(matched, instructor.drop("dept_name"), "instructor_id").select(
        *key_columns, "instructor_name", "involvement"
    )


def sole_and_joint_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instructors who have both sole-taught and co-taught sections, with a count of each."""
    teaches, instructor = read_tables(spark, data_dir, "teaches", "instructor")
    assignments = teaches.dropna().distinct()
    sections = assignments.groupBy(*SECTION_KEY).agg(
        (count("instructor_id") == 1).alias("is_sole")
    )
    counts = (
        lookup_join(assignments, sections, SECTION_KEY)
        .groupBy("instructor_id")
        .agg(
            count_if("is_sole").alias("n_sole"),
            count_if(~col("is_sole")).alias("n_joint"),
        )
        .filter("n_sole > 0 AND n_joint > 0")
    )
    return instructor.select("instructor_id", "instructor_name").join(
        counts, "instructor_id"
    )


def _get_distinct_assignments(teaches: DataFrame, year: int) -> DataFrame:
    """Deduplicate a year's assignments up front to avoid skew, as set operations only deduplicate after their join."""
    return (
        teaches.filter(col("sec_year") == year)
        .select("instructor_id", "course_id")
        .distinct()
    )
