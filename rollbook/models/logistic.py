"""Logistic regression that returns the fitted model as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Floating-point sums depend on summation order; rounding keeps that noise out of the predictions.
_COEFFICIENT_DIGITS = 5


def log_odds(
    successes: Column, trials: Column, prior_rate: float, prior_trials: float
) -> Column:
    """Return the log odds of a rate smoothed toward a prior, or of the prior itself if there are no trials."""
    successes = F.zeroifnull(successes)
    trials = F.zeroifnull(trials)
    return F.log(
        (successes + prior_trials * prior_rate)
        / (trials - successes + prior_trials * (1 - prior_rate))
    )


def fit_logistic_regression(
    training_df: DataFrame, features: Sequence[str], outcome: Column
) -> Column:
    """Fit a model of ``outcome``, a proportion from 0 to 1, and return its prediction expression.

    All rows are used, without sampling or feature preprocessing. Null features are treated as 0.
    """
    feature_columns = [F.zeroifnull(name).cast("double") for name in features]
    # One neutral row keeps the fit defined when the training data is empty or has only one class.
    neutral_row = training_df.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(0.0) for _ in features), F.lit(0.5)
    )
    label_weights = F.posexplode(F.array(1 - F.col("outcome"), F.col("outcome"))).alias(
        "label", "weight"
    )
    weighted_df = (
        training_df.select(*feature_columns, outcome.cast("double"))
        .union(neutral_row)
        .toDF(*features, "outcome")
        .select(array_to_vector(F.array(*features)).alias("features"), label_weights)
        .filter(F.col("weight") > 0)
    )
    model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50).fit(
        weighted_df
    )
    terms = (
        round(float(coef), _COEFFICIENT_DIGITS) * column
        for coef, column in zip(model.coefficients, feature_columns)
    )
    return 1 / (
        1 + F.exp(-sum(terms, F.lit(round(model.intercept, _COEFFICIENT_DIGITS))))
    )
