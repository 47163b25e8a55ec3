"""Impute null presence flags from observed attendance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.entities import PERIOD_COLUMNS
from rollbook.models.logistic import fit_logistic_regression, log_odds
from rollbook.operators.skew import HotKeys, transform_per_key, salted_join
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import read_tables

# Prior presence rate for an enrollment with no observed flags. The fitted intercept corrects its bias.
_PRIOR_RATE = 0.8
_MIDDLE_WEEK = 7
_FEATURES = ("season", "all_weeks", "near_weeks", "adjacent_weeks")


def predict_missing_presence(attendance: DataFrame) -> DataFrame:
    """Predict the probability of presence for each ``attendance_id`` whose flags are all null.

    The model is trained to predict each observed week of an enrollment from its other weeks, with separate
    features for nearby weeks. This matches the information available for a missing week.
    """
    # Serialize the join key as JSON so that marks with a null enrollment, semester or week still match.
    join_key = F.to_json(F.struct("enrollment_id", *PERIOD_COLUMNS)).alias("slot")
    features = materialize(_build_weekly_features(attendance))
    probability = fit_logistic_regression(
        features.filter(F.col("share").isNotNull()), _FEATURES, F.col("share")
    )
    predictions = features.filter("has_blanks").select(
        join_key, probability.alias("presence_chance")
    )
    missing_marks = materialize(
        attendance.groupBy("attendance_id")
        .agg(
            F.count("is_present").alias("known"),
            F.max(F.when(F.col("is_present").isNull(), join_key)).alias("slot"),
        )
        .filter(F.col("known") == 0)
    )
    imputed = salted_join(
        missing_marks, predictions, ["slot"], HotKeys.find(missing_marks, "slot")
    )
    return imputed.select("attendance_id", "presence_chance")


def presence_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the prior batch's null flags and join them to any values backfilled in the current batch."""
    prior, current = read_tables(spark, data_dir, "prior_attendance", "attendance")
    actuals = current.groupBy("attendance_id").agg(
        F.bool_or(F.col("is_present") != 0).alias("later_present")
    )
    return predict_missing_presence(prior).join(actuals, "attendance_id", "left")


def _build_weekly_features(attendance: DataFrame) -> DataFrame:
    """Compute the observed presence rate (``share``) and leave-one-out features per enrollment and week."""
    rate = F.col("share")
    enrollment_window = Window.partitionBy("enrollment_id").orderBy(*PERIOD_COLUMNS)

    def leave_one_out_log_odds(start: int, end: int) -> Column:
        window = enrollment_window.rowsBetween(start, end)
        num_other_weeks = F.count(rate).over(window) - rate.isNotNull().cast("int")
        return log_odds(
            F.sum(rate).over(window) - F.zeroifnull(rate),
            num_other_weeks,
            _PRIOR_RATE,
            3,
        )

    def aggregate_by_week(marks: DataFrame) -> DataFrame:
        return marks.groupBy("enrollment_id", *PERIOD_COLUMNS).agg(
            F.avg((F.col("is_present") != 0).cast("int")).alias("share"),
            F.bool_or(F.col("is_present").isNull()).alias("has_blanks"),
        )

    return transform_per_key(
        attendance, "enrollment_id", aggregate_by_week
    ).withColumns(
        {
            "season": (F.col("week_id").cast("double") - _MIDDLE_WEEK) / 4,
            "all_weeks": leave_one_out_log_odds(
                Window.unboundedPreceding, Window.unboundedFollowing
            ),
            "near_weeks": leave_one_out_log_odds(-3, 3),
            "adjacent_weeks": leave_one_out_log_odds(-1, 1),
        }
    )
