"""Model fitting helpers. The last four weeks are held out so that every result can be checked for accuracy."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEST_DAYS = 28
# Minimal L2 regularisation to keep the fit stable when features are collinear.
_RIDGE_PENALTY = 1e-4
# Fits normally stop at Spark's convergence tolerances. Reaching this many iterations indicates a failure.
PASS_LIMIT = 2000


def require_convergence(iterations: int, model_name: str) -> None:
    if iterations >= PASS_LIMIT:
        raise ArithmeticError(f"{model_name} did not converge in {iterations} passes")


def in_test_period(df: DataFrame, days: int = TEST_DAYS) -> Column:
    """Return whether ``report_date`` falls in the last ``days`` days, ending on the latest date in ``df``."""
    max_date = F.lit(df.agg(F.max("report_date")).first()[0]).cast("date")
    return F.col("report_date") > max_date - days


def fit_linear_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a linear regression on ``label`` and return its prediction expression, or 0 with no training rows."""
    if train_df.isEmpty():
        return F.lit(0.0)
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(
        _examples(train_df, features, label)
    )
    return _weighted_sum(features, model.coefficients, model.intercept)


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Return the fitted probability of ``label`` as an expression, or its smoothed base rate if it is constant."""
    num_rows, num_positives = train_df.agg(F.count("*"), F.count_if(label)).first()
    if num_positives in (0, num_rows):
        return F.lit((num_positives + 1) / (num_rows + 2))
    model = LogisticRegression(regParam=_RIDGE_PENALTY, maxIter=PASS_LIMIT).fit(
        _examples(train_df, features, label)
    )
    require_convergence(model.summary.totalIterations, "The logistic regression")
    return 1 / (
        1 + F.exp(-_weighted_sum(features, model.coefficients, model.intercept))
    )


def _zero_if_missing(feature: Column) -> Column:
    """Fill null feature values with 0. These occur when a series has too little history."""
    return F.coalesce(feature.cast("double"), F.lit(0.0))


def _examples(df: DataFrame, features: Sequence[Column], label: Column) -> DataFrame:
    vector = array_to_vector(F.array(*map(_zero_if_missing, features)))
    return df.select(vector.alias("features"), label.cast("double").alias("label"))


def _weighted_sum(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    terms = (
        _zero_if_missing(feature) * float(weight)
        for feature, weight in zip(features, weights, strict=True)
    )
    return sum(terms, F.lit(intercept))
