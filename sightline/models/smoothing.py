"""Empirical Bayes smoothing: shrink each placement's view rate towards a shared, fitted prior."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, posexplode

from sightline.operators.counts import count_rows
from sightline.operators.showings import count_showings
from sightline.sources.workspace import materialize

PRIOR_BOUNDS = (0.01, 1000.0)


def smoothed_placement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed view rate for every placement, including those with little traffic."""
    counts = materialize(count_showings(spark, data_dir, "placement"), "placements")
    alpha, beta = fit_beta_prior(counts, "viewed_ct", "showing_ct")
    return counts.withColumns(
        {
            "prior_alpha": lit(alpha),
            "prior_beta": lit(beta),
            "smoothed_rate": (col("viewed_ct") + alpha)
            / (col("showing_ct") + alpha + beta),
        }
    )


def fit_beta_prior(
    counts: DataFrame, successes_col: str, trials_col: str
) -> tuple[float, float]:
    """Return the alpha and beta within ``PRIOR_BOUNDS`` that maximise the beta-binomial likelihood.

    The likelihood depends only on the histograms of success, failure and trial counts. Counts that
    sum to N have at most sqrt(2N) + 1 distinct values, so the histograms stay small for any log
    size, and a single pass over the data is enough.
    """
    count_array = array(successes_col, col(trials_col) - col(successes_col), trials_col)
    exploded = counts.select(posexplode(count_array).alias("part", "value"))
    histograms = count_rows(exploded, ["part", "value"], "row_ct")
    rows = np.array(sorted(histograms.collect())).reshape(-1, 3)
    successes, failures, trials = (
        _Histogram(rows[rows[:, 0] == part, 1:]) for part in range(3)
    )

    def fit_alpha(beta: float) -> float:
        return _maximize_by_bisection(
            lambda alpha: successes.slope(alpha) - trials.slope(alpha + beta),
            *PRIOR_BOUNDS,
        )

    def profile_log_likelihood(beta: float) -> float:
        alpha = fit_alpha(beta)
        return (
            successes.log_terms(alpha)
            + failures.log_terms(beta)
            - trials.log_terms(alpha + beta)
        )

    # The likelihood can be multimodal, so bracket the maximum with a coarse grid search first.
    grid = np.geomspace(*PRIOR_BOUNDS, num=21)
    best_idx = int(np.argmax([profile_log_likelihood(beta) for beta in grid]))
    low = grid[max(best_idx - 1, 0)]
    high = grid[min(best_idx + 1, len(grid) - 1)]
    beta = _maximize_by_bisection(
        lambda beta: failures.slope(beta) - trials.slope(fit_alpha(beta) + beta),
        low,
        high,
    )
    return fit_alpha(beta), beta


class _Histogram:
    """Evaluates the sum of ``ln(Gamma(value + x) / Gamma(x))`` over rows, and its derivative."""

    def __init__(self, value_counts: np.ndarray):
        self._values = np.append(value_counts[:, 0], 0).astype(float)
        self._weights = np.append(value_counts[:, 1], -value_counts[:, 1].sum()).astype(
            float
        )

    def log_terms(self, x: float) -> float:
        return float(self._weights @ [math.lgamma(value + x) for value in self._values])

    def slope(self, x: float) -> float:
        return float(self._weights @ _digamma(self._values + x))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma by asymptotic series, using the recurrence to avoid small arguments."""
    offsets = np.arange(16)
    shifted = x + len(offsets)
    series = np.polyval(
        [1 / 240, -1 / 252, 1 / 120, -1 / 12, 0], 1 / (shifted * shifted)
    )
    return (
        np.log(shifted)
        - 0.5 / shifted
        + series
        - (1 / np.add.outer(offsets, x)).sum(axis=0)
    )


def _maximize_by_bisection(
    derivative: Callable[[float], float], low: float, high: float
) -> float:
    """Find the argmax of a unimodal function between two positive bounds, given its derivative."""
    if derivative(low) <= 0:
        return float(low)
    if derivative(high) >= 0:
        return float(high)
    while high > low * (1 + 1e-11):
        mid = math.sqrt(low * high)
        low, high = (mid, high) if derivative(mid) > 0 else (low, mid)
    return float(low)
