"""Forecast next week's impressions per category for ad inventory planning."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, weekday, when

from sightline.functions.times import DAYS_PER_WEEK, to_utc_date
from sightline.operators.counts import count_events_by_category
from sightline.operators.event_table import read_impressions
from sightline.operators.lookup import read_lookup
from sightline.sources.tables import read_table
from sightline.sources.workspace import materialize

LAST_HISTORY_DAY = date(2024, 4, 21)
# Impression count at which category-level and global weekday seasonality are weighted equally.
PATTERN_WEIGHT = 50


def category_impression_forecast(
    spark: SparkSession, data_dir: str, last_history_day: date = LAST_HISTORY_DAY
) -> DataFrame:
    """Forecast impressions per category and received date for the week after ``last_history_day``.

    The forecast is the product of the category's daily mean, a weekday factor and recent overall
    growth. Weekday seasonality shrinks towards the global pattern for small categories, while large
    ones follow their own. ``actual_ct`` is the logged count for that day, for comparison.
    """
    day = col("day")
    impressions = read_impressions(spark, data_dir).withColumn(
        "day", to_utc_date("received_at")
    )
    daily = count_events_by_category(impressions, read_lookup(spark, data_dir), "day")
    daily = materialize(daily, "days")
    is_history = day <= last_history_day

    observed_totals = dict(
        daily.filter(is_history).groupBy(day).sum("imp_ct").collect()
    )
    (log_start,) = (
        read_table(spark, data_dir, "ad_log")
        .agg(to_utc_date(F.min("received_at")))
        .first()
    )
    first_day = min(filter(None, [log_start, last_history_day, *observed_totals]))
    day_ct = (last_history_day - first_day).days + 1
    totals = {
        first_day + timedelta(days=offset): 0 for offset in range(day_ct)
    } | observed_totals

    def sum_impressions(condition: Column) -> Column:
        return F.sum(when(condition, col("imp_ct")).otherwise(0))

    def build_forecast(target: date) -> Column:
        same_weekdays = [
            past_day for past_day in totals if past_day.weekday() == target.weekday()
        ]
        expected = (
            sum_impressions(is_history)
            / day_ct
            * _relative_level(totals, same_weekdays)
        )
        observed = sum_impressions(is_history & (weekday(day) == target.weekday()))
        category_factor = (observed + PATTERN_WEIGHT) / (
            expected * len(same_weekdays) + PATTERN_WEIGHT
        )
        growth = _relative_level(totals, list(totals)[-DAYS_PER_WEEK:])
        return struct(
            lit(target).alias("forecast_day"),
            sum_impressions(day == target).alias("actual_ct"),
            (expected * category_factor * growth).alias("forecast_ct"),
        )

    forecasts = [
        build_forecast(last_history_day + timedelta(days=offset + 1))
        for offset in range(DAYS_PER_WEEK)
    ]
    return (
        daily.groupBy("category")
        .agg(
            array(*forecasts).alias("week"),
            sum_impressions(is_history).alias("history_ct"),
        )
        .filter(col("history_ct") > 0)
        .select("category", inline("week"))
    )


def _relative_level(totals: Mapping[date, int], days: list[date]) -> float:
    """Return the ratio of the mean total on ``days`` to the overall mean, or 1 if undefined."""
    overall_mean = fmean(totals.values())
    return (
        fmean(totals[day] for day in days) / overall_mean
        if days and overall_mean
        else 1.0
    )
