"""Predict a placement's category from the URLs of the pages it appears on."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lit,
    log1p,
    lower,
    map_from_entries,
    sort_array,
    split,
    struct,
    udf,
    when,
)

from sightline.operators.counts import count_rows
from sightline.operators.event_table import read_impressions
from sightline.operators.lookup import read_lookup, get_unambiguous_categories
from sightline.sources.workspace import materialize

# Additive smoothing, so that a word unseen in a category does not give it zero probability.
SMOOTHING = 0.05
# A word is common if it occurs in more categories than this. Counts for the most frequent common
# words are broadcast, up to SHARED_CELLS matrix entries. Both affect only the execution plan.
_SPARSE_CATEGORY_LIMIT = 8
SHARED_CELLS = 2_000_000


def placement_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each placement's category using naive Bayes on the words in its page URLs.

    The model is trained on placements with exactly one category. Because it is count-based,
    subtracting a placement's own counts gives the exact leave-one-out model. Labelled placements
    are scored that way, so their predictions double as cross-validation.
    """
    # The leading slash gives every placement an empty token, whose counts act as the class prior.
    url = concat_ws("", lit("/"), lower("ref"))
    words = (
        read_impressions(spark, data_dir, "ref")
        .select("placement", explode(split(url, r"[^\p{L}]+")).alias("word"))
        .distinct()
    )
    labels = get_unambiguous_categories(read_lookup(spark, data_dir)).toDF(
        "placement", "known_category"
    )
    # Co-locate each placement's words so they are aggregated before any later shuffle.
    words = words.join(labels, "placement", "left").repartitionByRange(
        "placement", "word"
    )
    words = materialize(words.sortWithinPartitions("placement"), "words")
    labelled = words.select("word", col("known_category").alias("category")).dropna()
    model = materialize(
        count_rows(labelled, ["word", "category"], "use_ct"), "word-counts"
    )
    vocabulary = materialize(count_rows(words, ["word"], "placement_ct"), "vocabulary")
    category_totals = dict(
        sorted(model.groupBy("category").agg(F.sum("use_ct")).collect())
    )
    common_words = _find_common_words(
        model, vocabulary, SHARED_CELLS // max(len(category_totals), 1)
    )

    # Common words span most categories, so joining them would fan out to placements x categories.
    flagged = words.join(
        broadcast(common_words.withColumn("is_common", lit(True))), "word", "left"
    )
    placements = flagged.groupBy("placement", "known_category").agg(
        count("*").alias("word_ct"),
        sort_array(collect_list(when(col("is_common"), col("word")))).alias("words"),
    )
    placements = materialize(placements, "placements")
    predict = _build_predictor(
        model.join(broadcast(common_words), "word"), category_totals, vocabulary.count()
    )

    # The remaining words contribute to only a few category scores each.
    # Filter on the model side: two joins sharing one shuffle could not split a skewed word.
    uncommon_counts = materialize(
        model.join(broadcast(common_words), "word", "anti"), "uncommon-counts"
    )
    scored = placements.join(
        _compute_category_evidence(words, uncommon_counts), "placement", "left"
    ).withColumn("best", predict("known_category", "word_ct", "words", "raised"))
    return scored.select(
        "placement",
        "known_category",
        col("best.category").alias("predicted_category"),
        F.round("best.confidence", 12).alias("confidence"),
    )


def _find_common_words(
    model: DataFrame, vocabulary: DataFrame, max_words: int
) -> DataFrame:
    """Return the common words with the largest fan-out when joining placements to the model."""
    candidates = count_rows(model, ["word"], "category_ct").filter(
        col("category_ct") > _SPARSE_CATEGORY_LIMIT
    )
    joined_ct = col("category_ct") * col("placement_ct")
    top_words = (
        candidates.join(vocabulary, "word")
        .orderBy(joined_ct.desc(), "word")
        .limit(max_words)
    )
    return materialize(top_words.select("word"), "common")


def _compute_category_evidence(words: DataFrame, model: DataFrame) -> DataFrame:
    """Sum each placement's leave-one-out log word weights per category, skipping zero counts."""
    others_ct = col("use_ct") - col("category").eqNullSafe(col("known_category")).cast(
        "int"
    )
    return (
        words.join(model, "word")
        .filter(others_ct > 0)
        .groupBy("placement", "category")
        .agg(F.sum(log1p(others_ct / SMOOTHING)).alias("evidence"))
        .groupBy("placement")
        .agg(
            map_from_entries(collect_list(struct("category", "evidence"))).alias(
                "raised"
            )
        )
    )


def _build_predictor(
    common_counts: DataFrame, category_totals: dict[str, int], vocabulary_ct: int
) -> Callable[..., Column]:
    """Build a UDF that returns a placement's top-scoring category and its confidence.

    ``common_counts`` holds the per-category counts of the common words. ``category_totals`` maps
    each category to its total word count; its order breaks ties.
    """
    categories = list(category_totals)
    category_index = {category: i for i, category in enumerate(categories)}
    word_rows = (
        common_counts.groupBy("word")
        .agg(collect_list("category"), collect_list("use_ct"))
        .collect()
    )
    word_index = {row.word: i for i, row in enumerate(word_rows)}
    counts = np.zeros((len(word_rows), len(categories)))
    for word, word_categories, use_cts in word_rows:
        counts[
            word_index[word], [category_index[category] for category in word_categories]
        ] = use_cts
    word_cts = np.array(list(category_totals.values()), float)
    broadcast_model = common_counts.sparkSession.sparkContext.broadcast(
        (
            categories,
            category_index,
            word_index,
            counts,
            np.log1p(counts / SMOOTHING),
            word_cts,
        )
    )

    def predict(
        known_category: str | None,
        word_ct: int,
        words: list[str],
        sparse_scores: dict | None,
    ) -> tuple:
        categories, category_index, word_index, counts, weights, word_cts = (
            broadcast_model.value
        )
        rows = np.array([word_index[word] for word in words], int)
        scores = weights[rows].sum(axis=0)
        totals = word_cts.copy()
        if known_category is not None:
            label_index = category_index[known_category]
            scores[label_index] = np.log1p(
                (counts[rows, label_index] - 1) / SMOOTHING
            ).sum()
            totals[label_index] -= word_ct
        if not totals.any():
            return None, None
        if sparse_scores:
            scores[[category_index[category] for category in sparse_scores]] += list(
                sparse_scores.values()
            )
        scores -= word_ct * np.log(totals / SMOOTHING + vocabulary_ct)
        scores[totals == 0] = -np.inf
        # A placement's words are highly correlated, so use sqrt(word_ct) as the softmax temperature.
        odds = np.exp((scores - scores.max()) / word_ct**0.5)
        return categories[np.rint(scores * 1e6).argmax()], float(1 / odds.sum())

    return udf(predict, "category string, confidence double", useArrow=False)
