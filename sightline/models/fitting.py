"""Helpers for fitting Spark ML models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, lit, log

Model = TypeVar("Model")


def fit_in_parallel(
    spark: SparkSession, fit: Callable[[int], Model], runs: Sequence[int]
) -> list[Model]:
    """Fit independent models concurrently so that their short iterations share the cluster."""
    with ThreadPoolExecutor(len(runs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), run) for run in runs
        ]
        return [future.result() for future in futures]


def fit_logistic_regression(
    df: DataFrame, features: Sequence[str], label: str, reg_param: float = 0.001
) -> Column:
    """Fit a logistic regression on numeric features. The boolean label must contain both classes.

    Returns a column expression for the log odds, so scoring is plain arithmetic.
    """
    training_df = df.select(
        array_to_vector(array(*features)).alias("features"),
        col(label).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=reg_param, maxIter=30, tol=1e-4).fit(
        training_df
    )
    terms = (
        col(name) * float(weight) for name, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def logit(probability: Column) -> Column:
    """Convert a probability to log odds."""
    return -log(1 / probability - 1)


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))
