"""Linear models trained with Spark ML and applied as column expressions."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, count_if, exp, expr, lit

# Light L2 regularization keeps the fit well defined on small or collinear training sets.
_RIDGE_PENALTY = 1e-3
# Round weights to this many digits to mask floating-point noise from task summation order.
_DIGITS = 6


def _assemble_vectors(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column
) -> DataFrame:
    vector = array_to_vector(array(*feature_cols))
    return train_df.select(
        vector.alias("features"), label.cast("double").alias("label")
    )


def _weighted_sum(
    feature_cols: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    terms = (
        f"{weight:.{_DIGITS}e}D * {name}" for name, weight in zip(feature_cols, weights)
    )
    return expr(" + ".join([f"{intercept:.{_DIGITS}e}D", *terms]))


def fit_linear_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column
) -> Column:
    """Fit a least-squares model and return an expression that predicts ``label``.

    Feature values must be non-null. The prediction is 0 if there are no labelled rows.
    """
    labelled_df = train_df.filter(label.isNotNull())
    if labelled_df.isEmpty():
        return lit(0.0)
    estimator = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
    model = estimator.fit(_assemble_vectors(labelled_df, feature_cols, label))
    return _weighted_sum(feature_cols, model.coefficients, model.intercept)


def fit_logistic_regression(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label: Column,
    max_iterations: int = 50,
) -> Column:
    """Fit a logistic model and return an expression for the probability that ``label`` is true.

    Feature values must be non-null. Falls back to the Laplace-smoothed positive rate if either
    class is missing from the training data.
    """
    positive_count, total_count = train_df.agg(count_if(label), count("*")).first()
    if positive_count in (0, total_count):
        return lit((positive_count + 1) / (total_count + 2))
    estimator = LogisticRegression(
        regParam=_RIDGE_PENALTY, tol=1e-4, maxIter=max_iterations
    )
    model = estimator.fit(_assemble_vectors(train_df, feature_cols, label))
    if model.summary.totalIterations >= max_iterations:
        warnings.warn(
            f"the fit had not settled after {max_iterations} iterations", stacklevel=2
        )
    return 1 / (
        1 + exp(-_weighted_sum(feature_cols, model.coefficients, model.intercept))
    )
