"""Term grade forecasts, used to detect low averages before grades are recorded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, greatest, least, lit

from keyloom.functions.logic import is_true
from keyloom.jobs.university import (
    HIGHEST_GRADE,
    LOWEST_GRADE,
    PASS_MARK,
    VALID_GRADE_CONDITION,
)
from keyloom.operators.forecasting import fit_effects_model
from keyloom.operators.joins import lookup_join
from keyloom.sources import read_table

# Prior strength: the number of average-grade pseudo-observations added for each course and each student.
SHRINKAGE = {"course_id": 3.0, "student_id": 1.0}


def forecast_term_grades(
    spark: SparkSession, data_dir: str, *, semester: str = "Fall", year: int = 2024
) -> DataFrame:
    """Forecast a grade for each student-course pair in a term from student and course effects.

    Both effects are fitted on the valid grades of all other terms; the target term's grades are never read.
    """
    history, term = _split_at_term(read_table(spark, data_dir, "takes"), semester, year)
    return _add_forecast(term.select("student_id", "course_id").distinct(), history)


def forecast_backtest(
    spark: SparkSession, data_dir: str, *, semester: str = "Fall", year: int = 2024
) -> DataFrame:
    """Return the root mean squared error of the forecast and of a naive baseline for a graded term.

    The baseline predicts each student's mean grade in the other terms, or the overall mean if they have no history.
    """
    history, term = _split_at_term(read_table(spark, data_dir, "takes"), semester, year)
    mean_grade = avg(col("grade").cast("double"))
    student_means = history.groupBy("student_id").agg(mean_grade.alias("own_mean"))
    predictions = _add_forecast(
        lookup_join(
            term.filter(VALID_GRADE_CONDITION), student_means, "student_id", "left"
        ),
        history,
    )
    return predictions.withColumn(
        "baseline", coalesce("own_mean", history.agg(mean_grade).scalar())
    ).selectExpr(
        "count(*) AS n_grades",
        "sqrt(avg(pow(forecast_grade - grade, 2))) AS forecast_error",
        "sqrt(avg(pow(baseline - grade, 2))) AS baseline_error",
    )


def _split_at_term(
    takes: DataFrame, semester: str, year: int
) -> tuple[DataFrame, DataFrame]:
    in_term = (col("semester") == semester) & (col("sec_year") == year)
    history = takes.filter(~is_true(in_term)).filter(VALID_GRADE_CONDITION)
    return history, takes.filter(in_term).dropna(subset=["student_id", "course_id"])


def _add_forecast(enrolments: DataFrame, history: DataFrame) -> DataFrame:
    model = fit_effects_model(history, "grade", SHRINKAGE, fallback=PASS_MARK)
    clamped_grade = least(
        greatest("forecast_grade", lit(LOWEST_GRADE)), lit(HIGHEST_GRADE)
    )
    return model.predict(enrolments, "forecast_grade").withColumn(
        "forecast_grade", clamped_grade
    )
