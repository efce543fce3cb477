"""Decompose view rates into placement and browser effects.

Views for each placement and agent class are modelled as the product of impressions, the overall
rate, a placement factor and a class factor. A prior of ten pseudo-views shrinks each factor
towards 1, so that at the solution::

    factor = (observed views + 10) / (expected views with this factor set to 1 + 10)

Given the class factors, this yields all placement factors in closed form. Only the 23 class factors
are therefore solved for, using Newton's method with one aggregation over the placements per step.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    get,
    lit,
    posexplode,
    zip_with,
)

from sightline.functions.agents import AGENT_CLASSES
from sightline.operators.counts import COUNT_COLUMNS, sums, aggregate_event_counts
from sightline.operators.event_table import read_events
from sightline.sources.workspace import materialize

PRIOR_VIEWS = 10
# Newton's method converges quadratically, so the final error is far below this step tolerance.
CONVERGENCE_TOLERANCE = 1e-6
MAX_STEPS = 200


def placement_agent_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the multiplicative effect of each placement and agent class on the overall rate."""
    events = read_events(spark, data_dir)
    cells = aggregate_event_counts(events, "placement", "clean_ua").filter(
        col("imp_ct") > 0
    )
    placements = cells.groupBy("placement").agg(
        *sums(*COUNT_COLUMNS),
        _aggregate_by_class("view_ct").alias("views"),
        _aggregate_by_class("imp_ct").alias("imps"),
    )
    placements = materialize(placements, "placements")
    classes = (
        placements.select(posexplode("imps").alias("class_no", "imp_ct"), "views")
        .filter(col("imp_ct") > 0)
        .groupBy("class_no")
        .agg(F.sum(get("views", "class_no")).alias("view_ct"), *sums("imp_ct"))
    )

    views, impressions = np.zeros((2, len(AGENT_CLASSES)))
    for row in classes.collect():
        views[row.class_no], impressions[row.class_no] = row.view_ct, row.imp_ct
    overall_rate = views.sum() / max(impressions.sum(), 1)
    initial_factors = (views + PRIOR_VIEWS) / (overall_rate * impressions + PRIOR_VIEWS)
    factors = _solve_class_factors(placements, views, overall_rate, initial_factors)

    def select_factors(
        df: DataFrame, kind: str, name: Column, factor: Column
    ) -> DataFrame:
        labels = lit(kind).alias("factor_kind"), name.alias("factor_name")
        return df.select(*labels, *COUNT_COLUMNS, factor.alias("factor"))

    class_name = get(lit(list(AGENT_CLASSES)), "class_no")
    return select_factors(
        placements,
        "placement",
        col("placement"),
        _placement_factor(overall_rate * factors),
    ).union(select_factors(classes, "agent", class_name, get(lit(factors), "class_no")))


def _aggregate_by_class(count_column: str) -> Column:
    """Sum ``count_column`` into an array with one entry per agent class."""
    sum_exprs = (
        f"sum(if(clean_ua = '{label}', {count_column}, 0))" for label in AGENT_CLASSES
    )
    return array(*map(expr, sum_exprs))


def _placement_factor(class_rates: np.ndarray) -> Column:
    cell_views = zip_with("imps", lit(class_rates), lambda imps, rate: imps * rate)
    expected = aggregate(cell_views, lit(0.0), lambda total, views: total + views)
    return (col("view_ct") + PRIOR_VIEWS) / (expected + PRIOR_VIEWS)


def _solve_class_factors(
    placements: DataFrame, views: np.ndarray, overall_rate: float, factors: np.ndarray
) -> np.ndarray:
    """Maximise the log posterior, which is concave in the log class factors."""
    for _ in range(MAX_STEPS):
        rates = overall_rate * factors
        exposure, coupling = _class_sums(placements, rates)
        fitted = rates * exposure + PRIOR_VIEWS * factors
        neg_hessian = np.diag(fitted) - np.outer(rates, rates) * coupling
        step = np.linalg.solve(neg_hessian, views + PRIOR_VIEWS - fitted)
        step_range = np.ptp(np.append(step, 0))
        if step_range < CONVERGENCE_TOLERANCE:
            return factors * np.exp(step)
        # Damp large steps to guarantee progress from any starting point.
        factors = factors * np.exp(step * np.log1p(step_range) / step_range)
    raise ArithmeticError(f"the class factors did not converge in {MAX_STEPS} steps")


def _class_sums(
    placements: DataFrame, class_rates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-class impressions weighted by placement factor, and the class coupling matrix."""
    weighted_imps = col("own_ct") * col("factor")
    class_totals = (
        placements.withColumn("factor", _placement_factor(class_rates))
        .select("*", posexplode("imps").alias("class_no", "own_ct"))
        .filter(col("own_ct") > 0)
        .withColumn(
            "tie", weighted_imps * col("factor") / (col("view_ct") + PRIOR_VIEWS)
        )
        .groupBy("class_no")
        .agg(
            F.sum(weighted_imps),
            *(expr(f"sum(tie * imps[{i}])") for i in range(len(AGENT_CLASSES))),
        )
    )
    totals = np.zeros((len(AGENT_CLASSES), 1 + len(AGENT_CLASSES)))
    for class_no, *values in class_totals.collect():
        totals[class_no] = values
    return totals[:, 0], totals[:, 1:]
