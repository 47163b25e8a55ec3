"""Test approximate aggregates against exact results, and models against closed-form solutions or held-out data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rollbook.analytics.enrollments import PERCENTILES, approx_attendance_quantiles
from rollbook.analytics.students import (
    approx_distinct_attendees,
    estimate_distinct_attendees,
)
from rollbook.models.adjusted import adjusted_course_attendance
from rollbook.models.imputation import presence_imputation
from rollbook.models.logistic import fit_logistic_regression
from rollbook.models.patterns import (
    attendance_pattern_clusters,
    cluster_attendance_patterns,
)
from rollbook.models.risk import absence_risk_model, predict_absence_risk
from rollbook.quality.keys import approx_hot_keys, find_frequent_values
from rollbook.sources.tables import read_tables
from tests.support import assert_same_rows, data_dir, collect_rows, run_sql

PRESENT = "(is_present IS DISTINCT FROM 0)"


@pytest.fixture(params=["awkward", "sample", "empty"])
def folder(request) -> str:
    return (
        data_dir("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def test_approx_quantiles_are_within_rank_error(spark, folder):
    sql = f"""SELECT coalesce(semester_id, 0) AS semester, avg({PRESENT}::INT) AS rate
              FROM (SELECT DISTINCT * FROM attendance) WHERE enrollment_id IS NOT NULL GROUP BY 1, enrollment_id"""
    rates = dict(list(run_sql(sql, folder).to_pandas().groupby("semester").rate))
    result = collect_rows(approx_attendance_quantiles(spark, folder))
    assert sorted(row[:2] for row in result) == [
        (semester, percentile) for semester in rates for percentile in PERCENTILES
    ]
    for semester, percentile, count, rate in result:
        assert count == len(rates[semester]) and rate in rates[semester].values
        assert (
            (rates[semester] < rate).mean() - 0.001
            <= percentile / 100
            <= (rates[semester] <= rate).mean() + 0.001
        )


def test_approx_distinct_attendees_are_within_tolerance(spark, folder):
    sql = f"""SELECT course_id, semester, count(DISTINCT student_id) AS students
              FROM (SELECT *, coalesce(semester_id, 0) AS semester FROM attendance)
              JOIN enrollments USING (enrollment_id)
              WHERE {PRESENT} AND course_id IS NOT NULL GROUP BY CUBE (course_id, semester) HAVING students > 0"""
    exact_counts = {row[:2]: row[2] for row in collect_rows(run_sql(sql, folder))}
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(approx_distinct_attendees(spark, folder))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_attendees_are_counted_once_across_large_courses(spark):
    df = spark.range(300_000).selectExpr(
        "id AS enrollment_id",
        "id div 3 AS student_id",
        "id % 3 AS course_id",
        "1 AS semester_id",
        "1 AS is_present",
    )
    assert [
        row[2] for row in collect_rows(estimate_distinct_attendees(df, df))
    ] == pytest.approx([100_000] * 8, rel=0.03)


def test_approx_hot_keys_includes_all_frequent_keys_and_excludes_rare_keys(
    spark, folder
):
    result = approx_hot_keys(spark, folder).toArrow().to_pandas()
    for source in (
        "attendance.enrollment_id",
        "enrollments.student_id",
        "enrollments.course_id",
    ):
        name, column = source.split(".")
        values = pd.read_parquet(f"{folder}/{name}.parquet")[column]
        exact_counts = values.value_counts()
        hot_keys = result[result.source_column == source].set_index("key_value")
        assert set(exact_counts[exact_counts >= 0.01 * len(values)].index) <= set(
            hot_keys.index
        )
        assert (exact_counts[hot_keys.index] >= 0.005 * len(values)).all() and (
            hot_keys.table_rows == len(values)
        ).all()
        assert (
            (exact_counts[hot_keys.index] - hot_keys.estimated_rows).abs()
            <= 0.002 * len(values)
        ).all()


def test_hot_key_at_threshold_is_detected_among_many_rare_keys(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 201 = 1 THEN 'warm' WHEN id % 2 = 1 THEN string(id) END AS key"
    ((value, estimate, total),) = collect_rows(
        find_frequent_values(spark.range(0, 400_000, 1, 16).selectExpr(key_expr), "key")
    )
    assert (value, estimate, total) == ("hot", pytest.approx(4000, abs=800), 400_000)


def test_adjusted_rates_match_closed_form_ridge_solution(spark, folder):
    sql = f"""SELECT student_id, course_id, avg({PRESENT}::INT) AS rate
              FROM (SELECT DISTINCT * FROM attendance) JOIN (SELECT DISTINCT * FROM enrollments) USING (enrollment_id)
              WHERE student_id IS NOT NULL AND course_id IS NOT NULL GROUP BY ALL"""
    pairs = run_sql(sql, folder).to_pandas()
    design = np.hstack(
        [
            pd.get_dummies(pairs[column], dtype=float)
            for column in ("course_id", "student_id")
        ]
    )
    deviations = (pairs.rate - pairs.rate.mean()).to_numpy()
    effects = np.linalg.solve(
        design.T @ design + 2 * np.eye(design.shape[1]), design.T @ deviations
    )
    expected = {
        course: pytest.approx(
            (len(rates), rates.mean(), pairs.rate.mean() + effect), abs=1e-8
        )
        for (course, rates), effect in zip(pairs.groupby("course_id").rate, effects)
    }
    assert {
        row[0]: row[1:]
        for row in collect_rows(adjusted_course_attendance(spark, folder))
    } == expected


def test_risk_model_scores_all_rows_and_generalizes_to_held_out_semester(spark, folder):
    sql = f"""SELECT enrollment_id, semester_id, week_id, NOT bool_or({PRESENT}) AS was_absent FROM attendance
              WHERE enrollment_id IS NOT NULL AND week_id IS NOT NULL GROUP BY 1, 2, 3
              QUALIFY semester_id = max(semester_id) OVER ()"""
    result = absence_risk_model(spark, folder)
    assert_same_rows(result.drop("risk"), run_sql(sql, folder))
    predictions = result.toArrow().to_pandas()
    assert predictions.risk.between(0, 1).all()
    if folder == data_dir("sf0.01"):
        num_absent = predictions.was_absent.sum()
        roc_auc = (
            predictions.risk.rank()[predictions.was_absent].mean()
            - (num_absent + 1) / 2
        ) / (len(predictions) - num_absent)
        assert roc_auc > 0.7
        assert predictions.risk.mean() == pytest.approx(
            predictions.was_absent.mean(), abs=0.02
        )


def test_risk_model_has_no_leakage_from_current_or_future_weeks(spark):
    attendance, enrollments = read_tables(
        spark, data_dir("sf0.001"), "attendance", "enrollments"
    )
    modified_df = attendance.withColumn(
        "is_present", F.expr("if(semester_id = 6 AND week_id = 7, 0, is_present)")
    )
    before, after = (
        sorted(collect_rows(predict_absence_risk(df, enrollments)))
        for df in (attendance, modified_df)
    )
    affected_weeks = {
        old[2] for old, new in zip(before, after, strict=True) if old[-1] != new[-1]
    }
    assert min(affected_weeks) == 8


@pytest.mark.parametrize("earlier", [[], [("a", "e", 1, 1, 1)]])
def test_risk_model_handles_training_data_without_absences(table, earlier):
    result = predict_absence_risk(
        table("attendance", [*earlier, ("b", "new", 2, 1, 0)]), table("enrollments", [])
    )
    ((*observation, risk),) = collect_rows(result)
    assert observation == ["new", 2, 1, True] and 0 < risk < 1


def test_imputes_probability_for_every_null_presence_flag(spark, folder):
    sql = """SELECT attendance_id,
             (SELECT bool_or(is_present <> 0) FROM attendance WHERE attendance_id = p.attendance_id)
             AS later_present FROM prior_attendance p GROUP BY attendance_id HAVING count(is_present) = 0"""
    result = presence_imputation(spark, folder)
    assert_same_rows(result.drop("presence_chance"), run_sql(sql, folder))
    assert all(0 < probability < 1 for _, probability, _ in collect_rows(result))


def test_imputation_outperforms_constant_baseline_on_late_arriving_flags(spark):
    predictions = (
        presence_imputation(spark, data_dir("sf0.1")).dropna().toArrow().to_pandas()
    )
    labels = predictions.later_present.astype(float)
    assert len(predictions) > 200
    assert ((predictions.presence_chance - labels) ** 2).mean() < 0.9 * labels.var(
        ddof=0
    )


def test_clustering_reduces_variance_and_groups_identical_patterns(spark, folder):
    sql = f"""SELECT enrollment_id, semester_id, week_id, max({PRESENT}::DOUBLE) AS there FROM attendance
              WHERE enrollment_id IS NOT NULL AND semester_id IS NOT NULL AND week_id BETWEEN 1 AND 13 GROUP BY ALL"""
    key_columns = ["enrollment_id", "semester_id"]
    weekly_presence = (
        run_sql(sql, folder)
        .to_pandas()
        .pivot(index=key_columns, columns="week_id", values="there")
    )
    result = (
        attendance_pattern_clusters(spark, folder)
        .toArrow()
        .to_pandas()
        .set_index(key_columns)
        .sort_index()
    )
    assert result.mean_presence.to_dict() == pytest.approx(
        weekly_presence.mean(axis=1).to_dict()
    )
    if len(result):
        patterns = (
            weekly_presence.reindex(columns=range(1, 14))
            .T.fillna(weekly_presence.mean(axis=1))
            .T
        )
        within_cluster_sse = (
            ((patterns - patterns.groupby(result.cluster_no).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )
        assert (
            within_cluster_sse
            < 0.75 * ((patterns - patterns.mean()) ** 2).to_numpy().sum()
        )
        assert len(patterns.join(result.cluster_no).drop_duplicates()) == len(
            patterns.drop_duplicates()
        )
        assert set(result.cluster_no) == {1, 2, 3, 4}


def test_fewer_patterns_than_clusters(table):
    attendance = table(
        "attendance",
        [("a", "e1", 1, 1, 1), ("b", "e2", 1, 5, None), ("c", "e3", 1, 1, 0)],
    )
    assert sorted(collect_rows(cluster_attendance_patterns(attendance))) == [
        ("e1", 1, 1.0, 1),
        ("e2", 1, 1.0, 1),
        ("e3", 1, 0.0, 2),
    ]


def test_logistic_regression_detects_small_differences_in_large_feature_values(spark):
    training_df = spark.range(400).selectExpr(
        "10 + id % 2 / 10 AS feature", "id % 2 AS outcome"
    )
    probability = fit_logistic_regression(
        training_df, ["feature"], training_df["outcome"]
    )
    assert sorted(
        collect_rows(training_df.select("outcome", probability > 0.5).distinct())
    ) == [(0, False), (1, True)]
