"""Root cause analysis: find the few traffic segments that explain drops in the view rate.

A segment is the traffic with given values in one or more dimensions, such as one agent class in
one region. For each segment, the search finds the days whose rate is furthest below that of its
other days, covering both short, sharp drops and long, mild ones. The segment with the strongest
evidence is reported as a cause. Its traffic on those days is then subtracted from all segments'
counts, so that the next cause must explain something new.

Segments made up of frequent values are few and are searched first. The rest are aggregated only if
their upper bound could match the best of those, so pruning never misses a cause.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_except,
    bit_get,
    broadcast,
    coalesce,
    col,
    collect_list,
    date_add,
    desc,
    expr,
    greatest,
    last,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from sightline.functions.agents import extract_browser_version
from sightline.functions.values import typed_literal
from sightline.models.segment_counts import (
    Cause,
    Shape,
    Shapes,
    pack_groups,
    compute_partial_daily_counts,
    uneven_days,
)
from sightline.operators.counts import COUNT_COLUMNS, sums, aggregate_event_counts
from sightline.operators.event_table import read_timed_events
from sightline.operators.lookup import read_lookup, get_unambiguous_categories
from sightline.operators.skew import salted_join
from sightline.sources.tables import read_table
from sightline.sources.workspace import materialize, temporary_scratch

DIMENSIONS = (
    "clean_ua",
    "version",
    "category",
    "placement",
    "campaign",
    "creative",
    "geo",
    "collector",
)
# Evidence is a binomial log-likelihood ratio minus a complexity penalty: PENALTY_PER_DAY for each
# date needed to describe the drop, plus the log of the dimension's cardinality for each condition.
PENALTY_PER_DAY = 2.0
MIN_EVIDENCE = 10.0
# A value is frequent if it occurs in more than this fraction of the cells, or in more cells than
# one task should process at once. Both affect only the execution plan.
FREQUENT_SHARE = 0.005
GROUP_CELLS = 250_000
# Number of segments with the highest upper bounds to score first, to prune most of the rest.
LEADERS = 1000
_BROADCAST_VALUES = 200_000
# Tolerance that stops rounding error from pruning a borderline segment.
_MARGIN = 1e-3
CAUSE_SCHEMA = (
    "rank_no int, segment string, first_day date, last_day date, day_ct bigint, view_ct bigint, "
    "imp_ct bigint, drop_rate double, usual_rate double, lost_views double, evidence double"
)


def view_rate_drop_causes(
    spark: SparkSession, data_dir: str, top: int = 5, depth: int = 3
) -> DataFrame:
    """Return the segments and days that best explain view rate drops, strongest first.

    Segments combine up to ``depth`` dimensions and have no minimum share of traffic.
    ``lost_views`` is the number of additional views expected on the affected days at the segment's
    ``usual_rate``. The result is empty if the log has no significant drop.
    """
    causes: list[Cause] = []
    rows: list[dict] = []
    with temporary_scratch(spark):
        cells = materialize(_count_by_dimensions(spark, data_dir), "cells")
        space = _SegmentSpace(cells, depth)
        days, rare_segments, drop = (
            _candidate_daily_counts(cells, space),
            _RareSegments(cells, space),
            None,
        )
        while len(causes) < top:
            if drop:
                is_explained = _is_explained(causes[-1])
                event_ct = drop.bad_view_ct + drop.bad_imp_ct
                days = _subtract_counts(
                    days, space.frequent_days(cells.filter(is_explained), event_ct)
                )
                cells = cells.filter(~is_explained)
            drop = _find_strongest_drop(days, space.charge, None)
            if rare_segments.most_evidence >= _evidence_threshold(drop) - _MARGIN:
                drop = _find_strongest_drop(
                    rare_segments.days(causes, _evidence_threshold(drop)),
                    space.charge,
                    drop,
                )
            if not drop:
                break
            dims = space.shapes[drop.shape]
            in_segment = space.segment(lit(drop.shape)) == drop.segment
            values = cells.filter(in_segment).select(*dims).dropna().first().asDict()
            causes.append(Cause(values, drop.bad_days))
            label = " & ".join(f"{dim}={value}" for dim, value in values.items())
            rows.append(
                {"rank_no": len(causes), "segment": label, **_summarize_drop(drop)}
            )
    return spark.tvf.inline(typed_literal(rows, f"array<struct<{CAUSE_SCHEMA}>>"))


class _SegmentSpace:
    """Search space that keys each segment by ``shape`` (its dimension set's index) and a hash."""

    def __init__(self, cells: DataFrame, depth: int):
        distinct_counts = (approx_count_distinct(dim).alias(dim) for dim in DIMENSIONS)
        cardinalities = cells.agg(
            *distinct_counts, F.count("*").alias("cell_ct")
        ).first()
        self.cell_ct = cardinalities.cell_ct
        self.shapes = [
            s for size in range(1, depth + 1) for s in combinations(DIMENSIONS, size)
        ]
        self.charges = [
            sum(math.log(cardinalities[dim] or 1) for dim in dims)
            for dims in self.shapes
        ]
        self.charge = typed_literal(self.charges, "array<double>")[col("shape")]
        bitmasks = [
            sum(1 << DIMENSIONS.index(dim) for dim in dims) for dims in self.shapes
        ]
        self.bits = typed_literal(bitmasks, "array<int>")
        self.names = sorted(DIMENSIONS, key=lambda dim: -cardinalities[dim])

        hashes = posexplode(array(*map(xxhash64, self.names))).alias("anchor", "value")
        by_value = cells.select(hashes, "imp_ct").groupBy("anchor", "value")
        value_counts = materialize(
            by_value.agg(F.count("*").alias("cell_ct"), *sums("imp_ct")), "values"
        )
        is_frequent = col("cell_ct") > min(FREQUENT_SHARE * self.cell_ct, GROUP_CELLS)
        frequent = value_counts.filter(is_frequent).collect()
        self.rare_values = value_counts.filter(~is_frequent)
        self.is_rare = {dim: col(dim).isNotNull() for dim in self.names}
        for i, dim in enumerate(self.names):
            if in_list := ", ".join(
                f"{row.value}L" for row in frequent if row.anchor == i
            ):
                self.is_rare[dim] &= expr(f"xxhash64({dim}) NOT IN ({in_list})")

    def segment(self, shape: Column) -> Column:
        """Return a cell's segment hash. The hash skips nulls, so the shape's values must be set."""
        salt = typed_literal([" ".join(dims) for dims in self.shapes], "array<string>")[
            shape
        ]
        values = (
            when(bit_get(self.bits[shape], lit(i)) == 1, col(dim))
            for i, dim in enumerate(DIMENSIONS)
        )
        return xxhash64(salt, *values)

    def named(self, days: DataFrame) -> DataFrame:
        """Key the daily counts by ``segment`` hash instead of by dimension values."""
        segment = self.segment(col("shape")).alias("segment")
        return days.select("shape", segment, "event_day", *COUNT_COLUMNS)

    def needing(self, evidence: float) -> Shapes:
        """Return each shape with the minimum log-likelihood ratio needed to reach ``evidence``."""
        return {
            frozenset(dims): Shape(
                i, evidence + PENALTY_PER_DAY + self.charges[i] - _MARGIN
            )
            for i, dims in enumerate(self.shapes)
        }

    def frequent_days(self, cells: DataFrame, cell_ct: int) -> DataFrame:
        """Compute partial daily counts for segments with no rare value.

        ``cell_ct`` is the estimated input size, used to choose the number of partitions.
        """
        masked_columns = {
            dim: when(~is_rare, col(dim)) for dim, is_rare in self.is_rare.items()
        }
        cells = cells.withColumn("cell", F.hash(*DIMENSIONS)).withColumns(
            masked_columns
        )
        # Co-locate similar cells from the same day so most aggregation happens within a partition.
        partitioned = cells.repartitionByRange(
            _compute_group_count(cells, cell_ct), "event_day", *DIMENSIONS, "cell"
        )
        return self.named(
            compute_partial_daily_counts(
                partitioned, self.names, self.needing(-math.inf), 2 * GROUP_CELLS
            )
        )


class _RareSegments:
    """Segments with a rare value, each fully aggregated in the task holding that value's cells.

    Cells are partitioned lazily, once their value has enough impressions to reach the required
    evidence.
    """

    def __init__(self, cells: DataFrame, space: _SegmentSpace):
        self.cells, self.space = cells, space
        max_evidence = col("imp_ct") * math.log(2) - PENALTY_PER_DAY
        self.values = space.rare_values.withColumn("most_evidence", max_evidence)
        self.most_evidence = self.values.agg(F.max("most_evidence")).first()[0] or 0.0
        self.groups, self.dealt_for = None, math.inf

    def days(self, causes: list[Cause], evidence: float) -> DataFrame:
        """Return daily counts for segments that may reach ``evidence``, excluding explained cells."""
        if evidence < self.dealt_for:
            # Use a lower threshold so that later, weaker causes can usually reuse the partitions.
            self._deal(evidence / 4)
        days = uneven_days(
            self.groups, self.space.names, self.space.needing(evidence), causes
        )
        return materialize(self.space.named(days), "uneven-days")

    def _deal(self, evidence: float) -> None:
        dims = self.space.names
        is_rare = self.space.is_rare
        rare_mask = sum(
            when(is_rare[dim], 1 << i).otherwise(0) for i, dim in enumerate(dims)
        )
        hashes = posexplode(array(*map(xxhash64, dims))).alias("anchor", "value")
        exploded = self.cells.withColumn("rare", rare_mask).select("*", hashes)
        exploded = exploded.filter(bit_get("rare", "anchor") == 1)
        candidate_values = self.values.filter(
            col("most_evidence") >= evidence - _MARGIN
        )
        self.dealt_for = 0.0
        if candidate_values.count() <= _BROADCAST_VALUES:
            exploded = exploded.join(
                broadcast(candidate_values.select("value")), "value", "semi"
            )
            self.dealt_for = evidence
        bucket = pmod(
            "value", lit(_compute_group_count(self.cells, self.space.cell_ct))
        )
        self.groups = materialize(
            pack_groups(exploded.withColumn("lane", bucket).drop("value")), "groups"
        )


def _compute_group_count(cells: DataFrame, cell_ct: int) -> int:
    return max(
        math.ceil(cell_ct / GROUP_CELLS),
        cells.sparkSession.sparkContext.defaultParallelism,
    )


def _is_explained(cause: Cause) -> Column:
    condition = col("event_day").isin(cause.days)
    for dim, value in cause.values.items():
        condition &= col(dim).eqNullSafe(value)
    return condition


def _count_by_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and impressions per cell: one day and one combination of all dimension values."""
    events = read_timed_events(spark, data_dir, "creative", "geo")
    event_dims = [dim for dim in DIMENSIONS if dim not in ("category", "campaign")]
    cells = aggregate_event_counts(
        events.withColumn("version", extract_browser_version("user_agent")),
        "event_day",
        *event_dims,
    )
    cells = materialize(
        cells.withColumn("cell", xxhash64("event_day", *event_dims)), "counts"
    )
    categories = get_unambiguous_categories(read_lookup(spark, data_dir))
    cells = materialize(
        salted_join(cells, categories, "placement", "cell", "left"), "counts"
    )
    campaigns = read_table(spark, data_dir, "creatives").select("creative", "campaign")
    return salted_join(cells, campaigns, "creative", "cell", "left").drop("cell")


def _candidate_daily_counts(cells: DataFrame, space: _SegmentSpace) -> DataFrame:
    """Compute daily counts for every frequent-value segment that could qualify as a cause.

    The log-likelihood ratio of any set of days is at most impressions * log(2). Removing days only
    lowers that bound, so segments whose bound misses ``MIN_EVIDENCE`` are pruned permanently.
    """
    impressions = F.sum("imp_ct").over(Window.partitionBy("segment"))
    max_evidence = impressions * math.log(2) - PENALTY_PER_DAY - space.charge
    days = _daily_counts(
        space.frequent_days(cells, space.cell_ct).repartition("segment")
    )
    days = days.withColumn("is_promising", max_evidence >= MIN_EVIDENCE)
    return materialize(days.filter("is_promising").drop("is_promising"), "segment-days")


def _subtract_counts(days: DataFrame, explained_counts: DataFrame) -> DataFrame:
    """Subtract ``explained_counts`` from the daily counts and drop rows with no impressions left."""
    combined = days.unionByName(
        explained_counts.withColumns({name: -col(name) for name in COUNT_COLUMNS})
    )
    remaining = _daily_counts(combined.repartition("segment")).filter(col("imp_ct") > 0)
    return materialize(remaining, "segment-days")


def _daily_counts(partial_counts: DataFrame) -> DataFrame:
    return partial_counts.groupBy("shape", "segment", "event_day").agg(
        *sums(*COUNT_COLUMNS)
    )


def _evidence_threshold(drop: Row | None) -> float:
    """Return the minimum evidence needed to compete with ``drop``."""
    return max(drop.evidence - _MARGIN, MIN_EVIDENCE) if drop else MIN_EVIDENCE


def _find_strongest_drop(
    days: DataFrame, penalty: Column, current_best: Row | None
) -> Row | None:
    """Return the drop with the highest evidence among these segments and ``current_best``.

    A segment is pruned if it would miss the threshold even with a separate rate for each day.
    Views in excess of a day's impressions are reported but do not count as evidence.
    """
    days = days.filter(col("imp_ct") > 0).withColumn("seen_ct", least(*COUNT_COLUMNS))
    seen_ct = col("seen_ct")
    imp_ct = col("imp_ct")
    max_evidence = col("most_evidence")
    max_ratio = F.sum(_log_likelihood(seen_ct, imp_ct)) - _log_likelihood(
        F.sum(seen_ct), F.sum(imp_ct)
    )
    bounds = days.groupBy("shape", "segment").agg(
        (max_ratio - PENALTY_PER_DAY - penalty).alias("most_evidence")
    )
    bounds = materialize(
        bounds.filter(max_evidence >= _evidence_threshold(current_best)), "bounds"
    )

    def select_strongest(drop: Row | None, segments: DataFrame) -> Row | None:
        drops = filter(
            None,
            [
                drop,
                _find_top_scoring_segment(
                    days.join(segments, "segment", "semi"), penalty
                ),
            ],
        )
        return min(
            drops, key=lambda row: (-row.evidence, row.shape, row.segment), default=None
        )

    top_candidates = bounds.orderBy(max_evidence.desc(), "segment").limit(LEADERS)
    candidate_ct, min_bound = top_candidates.agg(
        F.count("*"), F.min(max_evidence)
    ).first()
    drop = (
        select_strongest(current_best, broadcast(top_candidates))
        if candidate_ct
        else current_best
    )
    if candidate_ct == LEADERS and min_bound >= _evidence_threshold(drop):
        drop = select_strongest(
            drop,
            materialize(
                bounds.filter(max_evidence >= _evidence_threshold(drop)), "bounds"
            ),
        )
    return drop


def _find_top_scoring_segment(days: DataFrame, penalty: Column) -> Row | None:
    """Return the segment and days with the highest evidence, with counts for those days and overall.

    Each segment's days are ranked by the z-score of their views. The candidate sets are the
    prefixes of that ranking: the worst day, the two worst days and so on.
    """
    seen_ct = col("seen_ct")
    imp_ct = col("imp_ct")
    count_columns = [*COUNT_COLUMNS, "seen_ct"]
    segment_window = Window.partitionBy("segment")
    expected_views = (
        imp_ct
        / F.sum(imp_ct).over(segment_window)
        * F.sum(seen_ct).over(segment_window)
    )
    scored = days.withColumn(
        "z_score", try_divide(seen_ct - expected_views, sqrt(expected_views))
    )
    running_window = segment_window.orderBy("z_score", "event_day")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_majority = 2 * F.count("*").over(running_window) > F.count("*").over(
        segment_window
    )
    best_day = last(struct(seen_ct, imp_ct)).over(unbounded_window)
    candidates = scored.select(
        "shape",
        "segment",
        collect_list("event_day").over(running_window).alias("bad_days"),
        *(
            F.sum(name).over(running_window).alias(f"bad_{name}")
            for name in count_columns
        ),
        *(F.sum(name).over(segment_window).alias(name) for name in count_columns),
        when(is_majority, best_day).alias("doubtful"),
        F.sum(_log_likelihood(seen_ct, imp_ct))
        .over(segment_window)
        .alias("day_by_day"),
        F.count("*").over(segment_window).alias("all_day_ct"),
    )
    ratio = _drop_log_likelihood_ratio()
    total_penalty = penalty + PENALTY_PER_DAY * _days_description_length(
        col("bad_days")
    )
    return (
        candidates.filter(ratio / _dispersion() - total_penalty >= MIN_EVIDENCE)
        .withColumn("evidence", F.round(ratio - total_penalty, 6))
        .orderBy(desc("evidence"), "shape", "segment")
        .first()
    )


def _drop_log_likelihood_ratio() -> Column:
    """Return the log-likelihood ratio for a lower rate on the affected days, or null if not lower.

    When most days are flagged, the best day (``doubtful``) is excluded as a possible outlier, so
    that a single spike in views does not make all normal days look like a drop.
    """
    views = col("bad_seen_ct")
    imps = col("bad_imp_ct")
    baseline_views, baseline_imps = (
        col(name) - col(f"bad_{name}") - coalesce(f"doubtful.{name}", lit(0))
        for name in ("seen_ct", "imp_ct")
    )
    split_loglik = _log_likelihood(views, imps) + _log_likelihood(
        baseline_views, baseline_imps
    )
    is_drop = (baseline_imps > 0) & (
        views / imps < try_divide(baseline_views, baseline_imps)
    )
    return when(
        is_drop,
        split_loglik - _log_likelihood(views + baseline_views, imps + baseline_imps),
    )


def _dispersion() -> Column:
    """Estimate the overdispersion of daily rates within the affected and baseline days.

    Bot traffic is bursty, so a drop must also be significant relative to this extra variance.
    """
    views = col("bad_seen_ct")
    imps = col("bad_imp_ct")
    split_loglik = _log_likelihood(views, imps) + _log_likelihood(
        col("seen_ct") - views, col("imp_ct") - imps
    )
    deviance = 2 * (col("day_by_day") - split_loglik)
    return greatest(try_divide(deviance, col("all_day_ct") - 2), lit(1.0))


def _log_likelihood(views: Column, imps: Column) -> Column:
    """Return the binomial log-likelihood of ``views`` out of ``imps`` at the observed rate."""

    def term(count: Column) -> Column:
        return when(count > 0, count * log(try_divide(count, imps))).otherwise(0.0)

    return term(views) + term(imps - views)


def _days_description_length(days: Column) -> Column:
    """Count the dates needed to encode ``days``: all of them or two per consecutive run, if fewer."""
    run_ct = F.size(array_except(days, transform(days, lambda day: date_add(day, 1))))
    return least(F.size(days), 2 * run_ct)


def _summarize_drop(drop: Row) -> dict:
    views, imps = drop.bad_view_ct, drop.bad_imp_ct
    baseline_rate = (drop.view_ct - views) / (drop.imp_ct - imps)
    return {
        "first_day": min(drop.bad_days),
        "last_day": max(drop.bad_days),
        "day_ct": len(drop.bad_days),
        "view_ct": views,
        "imp_ct": imps,
        "drop_rate": views / imps,
        "usual_rate": baseline_rate,
        "lost_views": baseline_rate * imps - views,
        "evidence": drop.evidence,
    }
