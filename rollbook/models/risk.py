"""Absence risk prediction one week ahead."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.entities import PERIOD_COLUMNS
from rollbook.functions.marks import present
from rollbook.models.logistic import fit_logistic_regression, log_odds
from rollbook.operators.frames import filled
from rollbook.operators.skew import HotKeys, transform_per_key, salted_join
from rollbook.sources.scratch import materialize, materialize_with_metrics
from rollbook.sources.tables import read_tables

# Prior absence rate, used when there is no history. The fitted intercept corrects it.
_PRIOR_RATE = 0.2
_FEATURES = (
    "season",
    "own_history",
    "own_recent",
    "own_last",
    "student_history",
    "student_recent",
    "course_history",
)
# Window frame starts for the student and course features that aggregate earlier weeks.
_ALL_WEEKS = {"history": Window.unboundedPreceding}
_LAST_WEEK = {"recent": -1}


def predict_absence_risk(attendance: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Return ``was_absent`` and the predicted ``risk`` for each enrollment and week of the latest semester.

    The model is fitted on earlier semesters. Its features are the week number and the absences of the
    enrollment, its student and its course in strictly earlier weeks, which prevents target leakage.
    """
    enrollment_semesters, metrics = materialize_with_metrics(
        _build_enrollment_features(attendance, enrollments),
        last_semester=F.max("semester_id"),
        cases=F.sum(F.size("weeks")),
    )
    joined = enrollment_semesters
    features = {"season": F.col("week_id") / 4}
    for entity, prior_trials, frame_starts in (
        ("course", 40, _ALL_WEEKS),
        ("student", 8, _ALL_WEEKS | _LAST_WEEK),
    ):
        history = _build_absence_history(
            enrollment_semesters, metrics["cases"], entity, prior_trials, frame_starts
        )
        hot_keys = HotKeys.find(
            enrollment_semesters, f"{entity}_id", within=["semester_id"]
        )
        joined = salted_join(
            joined, history, [f"{entity}_id", "semester_id"], hot_keys, "left"
        )
        features |= {
            f"{entity}_{name}": _get_current_week_entry(entity)[name]
            for name in frame_starts
        }
    examples = joined.select("*", F.inline("weeks")).withColumns(features)
    is_training = F.col("semester_id") < F.lit(metrics["last_semester"])
    risk = fit_logistic_regression(
        examples.filter(is_training), _FEATURES, F.col("was_absent")
    )
    return examples.filter(~is_training).select(
        "enrollment_id", *PERIOD_COLUMNS, "was_absent", risk.alias("risk")
    )


def absence_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each enrollment's absence risk for every week of the current semester."""
    return predict_absence_risk(
        *read_tables(spark, data_dir, "attendance", "enrollments")
    )


def _build_enrollment_features(
    attendance: DataFrame, enrollments: DataFrame
) -> DataFrame:
    """Return one row per enrollment and semester, with its student, its course and a ``weeks`` array.

    Each week holds features from the enrollment's own history. Nesting the weeks shuffles the ids once per semester.
    """
    student_course = F.max(F.struct("student_id", "course_id")).alias("owner")
    enrollment_lookup = (
        enrollments.groupBy("enrollment_id")
        .agg(student_course)
        .select("enrollment_id", "owner.*")
    )
    enrollment_window = Window.partitionBy("enrollment_id").orderBy(*PERIOD_COLUMNS)

    def absence_log_odds(frame_start: int, prior_trials: float) -> Column:
        lookback = enrollment_window.rowsBetween(frame_start, -1)
        return log_odds(
            F.count_if("was_absent").over(lookback),
            F.count("*").over(lookback),
            _PRIOR_RATE,
            prior_trials,
        )

    def aggregate_by_week(marks: DataFrame) -> DataFrame:
        return marks.groupBy("enrollment_id", *PERIOD_COLUMNS).agg(
            (~F.bool_or(present())).alias("was_absent")
        )

    week_features = F.struct(
        "week_id",
        "was_absent",
        absence_log_odds(Window.unboundedPreceding, 4).alias("own_history"),
        absence_log_odds(-3, 2).alias("own_recent"),
        absence_log_odds(-1, 2).alias("own_last"),
    )
    return (
        transform_per_key(
            filled(attendance, "enrollment_id", *PERIOD_COLUMNS),
            "enrollment_id",
            aggregate_by_week,
        )
        .withColumn("week", week_features)
        .groupBy("enrollment_id", "semester_id")
        .agg(F.sort_array(F.collect_list("week")).alias("weeks"))
        .join(enrollment_lookup, "enrollment_id", "left")
    )


def _build_absence_history(
    enrollment_semesters: DataFrame,
    num_examples: int | None,
    entity: str,
    prior_trials: float,
    frame_starts: Mapping[str, int],
) -> DataFrame:
    """Collect the weekly log odds of past absence into an array named ``entity``, per student or course and semester.

    The window runs over weekly totals, so even the largest course contributes only one row per week.
    """
    key = f"{entity}_id"

    def aggregate_by_week(df: DataFrame) -> DataFrame:
        weeks = df.select(
            key, "semester_id", F.inline(F.arrays_zip("week_id", "was_absent"))
        )
        totals = F.count_if("was_absent").alias("absent"), F.count("*").alias("cases")
        return weeks.groupBy(key, *PERIOD_COLUMNS).agg(*totals)

    def absence_log_odds(frame_start: int) -> Column:
        lookback = (
            Window.partitionBy(key)
            .orderBy(*PERIOD_COLUMNS)
            .rowsBetween(frame_start, -1)
        )
        return log_odds(
            F.sum("absent").over(lookback),
            F.sum("cases").over(lookback),
            _PRIOR_RATE,
            prior_trials,
        )

    outcomes = filled(enrollment_semesters, key).select(
        key, "semester_id", "weeks.week_id", "weeks.was_absent"
    )
    features = (
        absence_log_odds(frame_start).alias(name)
        for name, frame_start in frame_starts.items()
    )
    return materialize(
        transform_per_key(outcomes, key, aggregate_by_week, unpacked_rows=num_examples)
        .withColumn("week", F.struct("week_id", *features))
        .groupBy(key, "semester_id")
        .agg(F.collect_list("week").alias(entity))
    )


def _get_current_week_entry(history_column: str) -> Column:
    return F.get(
        history_column,
        F.array_position(F.col(history_column)["week_id"], F.col("week_id")).cast("int")
        - 1,
    )
