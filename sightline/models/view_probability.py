"""Predict the probability that an ad is viewed, using only impression-time features.

Each categorical feature is target encoded: a value, such as a placement, is replaced by how far
its historical view rate deviates from the global rate. A logistic regression is then fitted on the
encoded features. The encodings are joined in as tables, so the model has one coefficient per
feature regardless of the number of placements and creatives.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from sightline.functions.times import utc_midnight_literal
from sightline.models.fitting import fit_logistic_regression, logistic, logit
from sightline.operators.events import IMPRESSION, VIEW, only
from sightline.operators.lookup import read_lookup, get_unambiguous_categories
from sightline.operators.showings import (
    read_showing_events,
    showing_count_aggs,
    showings,
)
from sightline.sources.tables import read_table
from sightline.sources.workspace import keeps_only_result, materialize

FIRST_SCORED_DAY = date(2024, 4, 22)
LOGGED_FEATURES = ("placement", "creative", "slot", "clean_ua")
CATEGORICAL_FEATURES = (*LOGGED_FEATURES, "ad_format", "category")
# Target encoding smoothing: the global view rate is weighted as this many showings.
PRIOR_IMPRESSIONS = 20
MIN_PROBABILITY = 0.001


@keeps_only_result
def view_probability_model(
    spark: SparkSession, data_dir: str, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Score showings received on or after ``first_scored_day``, training on earlier log lines.

    Training uses the log as of midnight UTC on that day, so views that arrive later are excluded.
    The output's ``is_viewed`` is the ground truth from the full log, for model evaluation.
    """
    is_past = col("is_past")
    events = only(
        read_showing_events(spark, data_dir, *LOGGED_FEATURES), VIEW, IMPRESSION
    )
    events = events.withColumn(
        "is_past", col("received_at") < utc_midnight_literal(first_scored_day)
    )
    columns = ("is_past", *LOGGED_FEATURES)
    events = events.select("iid", "event_code", "event_ms", "log_offset", *columns)
    events = materialize(events, "events")
    dataset = (
        showings(events.filter(is_past), *columns)
        .union(showings(events, *columns).filter(~is_past))
        .join(read_table(spark, data_dir, "creatives"), "creative", "left")
        .join(
            get_unambiguous_categories(read_lookup(spark, data_dir)),
            "placement",
            "left",
        )
        .select("log_offset", "is_viewed", "is_past", *CATEGORICAL_FEATURES)
        .fillna("")
    )
    dataset = materialize(dataset, "showings")

    train_ct, viewed_ct = dataset.filter(is_past).agg(*showing_count_aggs()).first()
    global_rate = (viewed_ct + 1) / (train_ct + 2)
    probability = lit(global_rate)
    if 0 < viewed_ct < train_ct:
        dataset = materialize(_target_encode(dataset, global_rate), "features")
        probability = logistic(
            fit_logistic_regression(
                dataset.filter(is_past), CATEGORICAL_FEATURES, "is_viewed"
            )
        )
    clipped = least(
        greatest(probability, lit(MIN_PROBABILITY)), lit(1 - MIN_PROBABILITY)
    )
    holdout = dataset.filter(~is_past)
    return holdout.select("log_offset", "is_viewed", clipped.alias("view_probability"))


def _target_encode(dataset: DataFrame, global_rate: float) -> DataFrame:
    """Encode each feature as its smoothed log-odds lift over the global rate; 0 for unseen values.

    Training rows use leave-one-out encoding to prevent overfitting from target leakage.
    """
    target_stats = (
        dataset.filter("is_past")
        .unpivot("is_viewed", list(CATEGORICAL_FEATURES), "trait", "value")
        .groupBy("trait", "value")
        .agg(*showing_count_aggs())
    )
    target_stats = materialize(target_stats, "track-records")

    leave_out_ct = col("is_past").cast("int")
    trials = col("showing_ct") - leave_out_ct
    successes = col("viewed_ct") - leave_out_ct * col("is_viewed").cast("int")
    smoothed_rate = (successes + PRIOR_IMPRESSIONS * global_rate) / (
        trials + PRIOR_IMPRESSIONS
    )
    lift = coalesce(logit(smoothed_rate) - logit(lit(global_rate)), lit(0.0))
    for feature in CATEGORICAL_FEATURES:
        feature_stats = target_stats.filter(col("trait") == feature).withColumnRenamed(
            "value", feature
        )
        dataset = (
            dataset.join(feature_stats, feature, "left")
            .withColumn(feature, lift)
            .select(*dataset.columns)
        )
    return dataset
