"""Bot detection from per-cookie behavioural features."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    log1p,
    pmod,
    unix_millis,
    when,
    xxhash64,
)

from sightline.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, period_index
from sightline.models.fitting import fit_in_parallel, fit_logistic_regression, logistic
from sightline.operators.counts import count_rows, event_count_aggs
from sightline.operators.events import CLICK, is_event, parse_log_events
from sightline.operators.skew import get_latest_records
from sightline.sources.tables import read_log, read_table
from sightline.sources.workspace import materialize

FOLDS = 4
# Audit labels are scarce and noisy, so the model is strongly regularised.
PENALTY = 0.02
NIGHT_ENDS_MS = 6 * HOUR_MS


def invalid_viewer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each cookie's bot probability with a logistic regression trained on audited cookies.

    Cookies are assigned to folds by hash, and each fold is scored by a model trained on the others.
    Predictions are out-of-fold, so audited cookies can evaluate the model without label leakage.
    """
    audits = read_table(spark, data_dir, "viewer_audits").dropna(
        subset=["uid", "is_invalid"]
    )
    labels = get_latest_records(audits, ["uid"], ["audited_at", "audit_id"]).select(
        "uid", "is_invalid"
    )
    features = build_cookie_features(read_log(spark, data_dir))
    feature_cols = features.drop("uid", "event_ct").columns
    fold_id = pmod(xxhash64("uid"), lit(FOLDS))
    cookies = features.join(labels, "uid", "left").withColumn("fold", fold_id)
    cookies = materialize(cookies, "cookies")
    audited = materialize(
        cookies.dropna(subset="is_invalid").hint("rebalance"), "audited"
    )
    label_counts = count_rows(audited, ["fold", "is_invalid"], "uid_ct").collect()

    def fit_excluding_fold(fold: int) -> Column:
        train_counts = [row for row in label_counts if row.fold != fold]
        bot_ct = sum(row.uid_ct for row in train_counts if row.is_invalid)
        human_ct = sum(row.uid_ct for row in train_counts) - bot_ct
        if not human_ct or not bot_ct:
            return lit(math.log((bot_ct + 1) / (human_ct + 1)))
        return fit_logistic_regression(
            audited.filter(col("fold") != fold), feature_cols, "is_invalid", PENALTY
        )

    models = fit_in_parallel(spark, fit_excluding_fold, range(FOLDS))
    log_odds = coalesce(
        *(when(col("fold") == i, model) for i, model in enumerate(models))
    )
    score = logistic(log_odds).alias("invalid_score")
    return cookies.select("uid", "event_ct", "is_invalid", score)


def build_cookie_features(log: DataFrame) -> DataFrame:
    """Return ``event_ct`` and numeric event rate, diversity and engagement features per ``uid``."""
    events = parse_log_events(log, "uid", "acct", "event_ms").filter(
        col("uid").isNotNull()
    )
    received_ms = unix_millis("received_at")
    minute = period_index(coalesce("event_ms", received_ms), MINUTE_MS).alias("minute")
    minute_counts = events.groupBy("uid", "placement", minute).agg(
        count("*").alias("event_ct"),
        *event_count_aggs(),
        count_if(is_event(CLICK)).alias("click_ct"),
        count("acct").alias("signed_in_ct"),
        count_if(pmod(received_ms, lit(DAY_MS)) < NIGHT_ENDS_MS).alias("night_ct"),
    )
    event_ct = F.sum("event_ct")
    view_share = least((F.sum("view_ct") + 1) / (F.sum("imp_ct") + 2), lit(1.0))
    return minute_counts.groupBy("uid").agg(
        event_ct.alias("event_ct"),
        F.log(event_ct).alias("volume"),
        F.log(avg("event_ct")).alias("usual_pace"),
        log1p(F.max("imp_ct")).alias("top_pace"),
        F.log(count_distinct("placement") / event_ct).alias("variety"),
        view_share.alias("view_share"),
        F.abs(view_share - 0.5).alias("all_or_no_views"),
        (F.sum("click_ct") / (event_ct + 5)).alias("click_share"),
        (F.sum("signed_in_ct") / event_ct).alias("signed_in_share"),
        (F.sum("night_ct") / event_ct).alias("night_share"),
    )
