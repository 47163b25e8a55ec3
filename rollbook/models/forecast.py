"""Linear trend forecasts of course attendance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.operators.report import compute_weekly_counts
from rollbook.sources.tables import read_report_inputs

_COURSE_KEYS = ["semester_id", "course_name"]


def forecast_attendance(weekly_counts: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Fit a least-squares regression of presence on week number and forecast the next week's attendance rate.

    Weighting each week from `compute_weekly_counts` by its mark count is equivalent to fitting the individual marks.
    """
    week = F.col("week_id").cast("double")
    marks = F.col("marks")
    offset = F.col("offset")
    course_window = Window.partitionBy(*_COURSE_KEYS)
    # Centre both variables first to avoid catastrophic cancellation between large, nearly equal sums.
    centred = weekly_counts.filter(F.col("week_id") >= 1).withColumns(
        {
            "offset": week
            - F.sum(week * marks).over(course_window)
            / F.sum(marks).over(course_window),
            "mean_rate": F.sum("present_marks").over(course_window)
            / F.sum(marks).over(course_window),
        }
    )
    deviation = F.col("present_marks") - marks * F.col("mean_rate")
    slope = F.try_divide(F.sum(offset * deviation), F.sum(offset * offset * marks))
    next_rate = F.max("mean_rate") + slope * (F.max(offset) + 1)
    return (
        centred.groupBy(*_COURSE_KEYS)
        .agg(
            F.count("*").alias("weeks_seen"),
            slope.alias("slope"),
            (F.max("week_id") + 1).alias("next_week"),
            F.greatest(F.lit(0.0), F.least(F.lit(1.0), next_rate)).alias(
                "forecast_rate"
            ),
        )
        .filter(F.col("weeks_seen") >= min_weeks)
    )


def course_attendance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attendance trend and next week's forecast rate for each course and semester."""
    return forecast_attendance(
        compute_weekly_counts(*read_report_inputs(spark, data_dir))
    )
