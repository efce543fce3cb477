"""A text quality classifier trained with positive-unlabelled (PU) learning, without negative labels."""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, floor, lit, pmod, when, xxhash64

from sightline.llm.sampling import sample_distinct
from sightline.llm.tasks import Batches, map_batches, map_groups, make_text_udf
from sightline.llm.text_features import FEATURES, extract_text_features
from sightline.sources.workspace import materialize, temporary_scratch

_DESCENT_STEPS = 600
_L2_PENALTY = 1e-3
_BLOCK_ROWS = 1024
# Multiples of this step sum without rounding error, so results do not depend on task order.
_QUANTIZATION_STEP = 2.0**-40
# Training has converged when the mean squared change in the logits over one pass falls below this
# value, with each text weighted by the derivative of its score.
_CONVERGENCE_TOLERANCE = 1e-6
_MAX_PASSES = 200
_SCORE_BINS = 1000
_PRIOR_ERROR_RATE = 0.1
# Shrink the estimated prior by this factor because it is biased upwards. An overestimate makes the
# risk undercount bad text, whereas a slight underestimate does little harm.
_PRIOR_SHRINKAGE = 0.98

# Maps (positive logits, unlabelled logits) to the gradient of the risk with respect to each.
LossGradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
# Maps (positive logits, first and second corpus moments, weight update since they were computed) to
# (risk gradient with respect to the logits, gradient of the unlabelled term).
RiskGradientFn = Callable[
    [np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over ``FEATURES``, with the positive class prior used to fit it."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    bias: float = 0.0
    prior: float = 0.5

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is good. Null is scored as empty text."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    (extract_text_features(texts) * self.weights).sum(axis=1)
                    + self.bias
                )
            )

        return make_text_udf(predict_proba, "double")(text)

    def score_features(self, features: Column) -> Column:
        """Return the quality score for a precomputed array of ``FEATURES``."""
        logit = (
            sum(features[i] * weight for i, weight in enumerate(self.weights))
            + self.bias
        )
        return 1 / (1 + exp(-logit))


@dataclass(frozen=True)
class _CorpusFeatures:
    """The features of ``size`` unlabelled texts, stored as one matrix per block."""

    blocks: DataFrame
    size: int

    def moments(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the means of s x and s (1 - s) x x^T, for scores s and features x with an intercept."""
        size = self.size

        def sum_moments(batches: Batches) -> Batches:
            sums = np.zeros((len(weights) + 1, len(weights)))
            for batch in batches:
                for block in batch["features"].to_pylist():
                    design = _add_intercept(np.frombuffer(block))
                    scores = _sigmoid(design @ weights)
                    factors = np.vstack([scores, design.T * (scores * (1 - scores))])
                    sums += (
                        np.rint(factors @ design / size / _QUANTIZATION_STEP)
                        * _QUANTIZATION_STEP
                    )
            yield pa.record_batch({"sums": [sums.tobytes()]})

        partial_sums = map_batches(self.blocks, sum_moments, "sums binary").collect()
        sums = sum(np.frombuffer(row.sums) for row in partial_sums).reshape(
            -1, len(weights)
        )
        return sums[0], sums[1:]


def fit_quality_model(
    documents: DataFrame,
    trusted_ids: DataFrame,
    sample_size: int = 20_000,
    prior: float | None = None,
) -> QualityModel:
    """Fit a quality classifier by minimising the non-negative PU risk.

    ``documents`` (``doc_id``, ``text``) is the unlabelled corpus, and ``trusted_ids`` lists the
    ``doc_id`` of documents known to be good. The weights are fitted on ``sample_size`` distinct
    trusted texts and on all documents. Feature scales are computed over all documents, as is the
    class ``prior`` (the fraction of good text) unless it is provided.

    Duplicate texts count once. Null and empty texts are excluded, a null id is never trusted,
    and other columns are ignored. If there are no trusted texts, every score is 0.5.
    """
    features_udf = make_text_udf(
        lambda texts: pa.array(list(extract_text_features(texts))), "array<double>"
    )
    with temporary_scratch(documents.sparkSession):
        doc_features = documents.filter(col("text") != "").select(
            "doc_id",
            xxhash64("text").alias("digest"),
            features_udf("text").alias("features"),
        )
        doc_features = materialize(doc_features, "features")
        positives = doc_features.distinct().join(
            trusted_ids.select("doc_id").distinct(), "doc_id"
        )
        examples = positives.withColumn("trusted", lit(True)).unionByName(
            doc_features.withColumn("trusted", lit(False))
        )
        examples = materialize(examples.drop("doc_id").distinct(), "examples")
        sample = sample_distinct(
            examples.filter("trusted"), [], col("digest"), sample_size
        )
        sample = sample.toArrow().sort_by("digest")
        even, odd = _materialize_corpus_halves(examples.filter("NOT trusted"))
        if prior is None:
            prior = _estimate_prior(examples, sample, [even, odd])
        corpus = _CorpusFeatures(even.blocks.union(odd.blocks), even.size + odd.size)
        return _minimize_risk(
            sample, corpus, _make_corpus_risk(non_negative_risk(prior)), prior
        )


def non_negative_risk(prior: float) -> LossGradientFn:
    """Return the gradient function of the non-negative PU risk with sigmoid loss (Kiryo et al., 2017).

    The negative-class risk is the loss of classifying unlabelled texts as bad, minus ``prior`` times
    the loss of classifying positives as bad. This estimate is unbiased, but overfitting can drive
    it below zero. In that case, the step performs gradient ascent on it instead.
    """

    def loss_gradient(
        positive: np.ndarray, unlabelled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positive = _sigmoid(positive)
        unlabelled = _sigmoid(unlabelled)
        positive_grad = prior * positive * (1 - positive) / len(positive)
        unlabelled_grad = unlabelled * (1 - unlabelled) / len(unlabelled)
        if unlabelled.mean() < prior * positive.mean():
            return positive_grad, -unlabelled_grad
        return -2 * positive_grad, unlabelled_grad

    return loss_gradient


def _make_corpus_risk(loss_gradient: LossGradientFn) -> RiskGradientFn:
    """Build a risk gradient function that represents the corpus by the logit of its mean score.

    The second moment bounds the curvature of that mean, which keeps weight updates conservative.
    """

    def risk_gradient(
        positive: np.ndarray, first: np.ndarray, second: np.ndarray, move: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        mean = np.clip(
            first[-1] + second[-1] @ move + move @ second @ move / 2, 1e-9, 1 - 1e-9
        )
        positive_grad, logit_grad = loss_gradient(positive, np.log([mean / (1 - mean)]))
        return positive_grad, logit_grad / (mean * (1 - mean)) * (
            second[-1] + second @ move
        )

    return risk_gradient


def _balanced_logistic_risk(
    positive: np.ndarray, first: np.ndarray, second: np.ndarray, move: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the balanced logistic loss for positive versus unlabelled rows."""
    return -_sigmoid(-positive) / len(positive), first + second @ move


def _materialize_corpus_halves(unlabelled: DataFrame) -> list[_CorpusFeatures]:
    """Split the corpus by digest parity and materialize it in blocks independent of row order."""
    sizes = dict(unlabelled.groupBy(pmod("digest", lit(2))).count().collect())
    n_blocks = 2 * (sum(sizes.values()) // (2 * _BLOCK_ROWS) + 1)

    def serialize_block(block: pa.Table) -> pa.Table:
        matrix = _features_to_numpy(block.sort_by("digest")).tobytes()
        return pa.table({"block": block["block"][:1], "features": [matrix]})

    bucketed = unlabelled.withColumn("block", pmod("digest", lit(n_blocks)))
    blocks = map_groups(
        bucketed, ["block"], serialize_block, "block bigint, features binary"
    )
    blocks = materialize(blocks, "blocks")
    return [
        _CorpusFeatures(blocks.filter(f"block % 2 = {parity}"), sizes.get(parity, 0))
        for parity in (0, 1)
    ]


def _estimate_prior(
    examples: DataFrame, sample: pa.Table, folds: list[_CorpusFeatures]
) -> float:
    """Estimate the class prior over all examples using best bin estimation (Garg et al., 2021).

    Above a score that only good texts reach, the fraction of unlabelled texts equals the prior times
    the fraction of positives. The cutoff with the lowest upper confidence bound on that ratio is used.
    Scores are cross-fitted: each of the two folds is scored by a model trained on the other.
    """
    is_odd = sample["digest"].to_numpy() % 2 == 1
    even_model_score, odd_model_score = (
        _minimize_risk(
            sample.filter(mask), fold, _balanced_logistic_risk, 0.5
        ).score_features(col("features"))
        for mask, fold in zip((~is_odd, is_odd), folds)
    )
    score = when(col("digest") % 2 == 0, odd_model_score).otherwise(even_model_score)
    bins = examples.groupBy("trusted", floor((1 - score) * _SCORE_BINS)).count()
    counts = np.zeros((2, _SCORE_BINS + 1))
    for is_trusted, score_bin, count in bins.collect():
        counts[int(is_trusted), score_bin] = count
    totals = counts.sum(axis=1)
    if not totals.all():
        return 0.5
    unlabelled, positive = counts.cumsum(axis=1) / totals[:, None]
    unlabelled = unlabelled[positive > 0]
    positive = positive[positive > 0]
    confidence_margin = np.sqrt(math.log(4 / _PRIOR_ERROR_RATE) / (2 * totals)).sum()
    best_bin = np.argmin((unlabelled + confidence_margin) / positive)
    return float(min(unlabelled[best_bin] / positive[best_bin], 1)) * _PRIOR_SHRINKAGE


def _minimize_risk(
    sample: pa.Table, corpus: _CorpusFeatures, gradient_fn: RiskGradientFn, prior: float
) -> QualityModel:
    """Fit a model on standardised features, iterating over the corpus until the weights converge.

    Each pass computes the exact value and gradient of the unlabelled term at the current weights,
    along with the curvature used for the following gradient descent steps.
    """
    if not len(sample) or not corpus.size:
        return QualityModel(prior=prior)
    weights = np.zeros(len(FEATURES) + 1)
    # All scores start at 0.5, so the first pass also yields the feature means and variances.
    first, second = corpus.moments(weights)
    mean = 2 * first[:-1]
    scale = np.sqrt((4 * second.diagonal()[:-1] - mean**2).clip(min=0.05**2))
    scaler = np.diag(np.append(1 / scale, 1))
    scaler[-1, :-1] = -mean / scale
    positive = _add_intercept(_features_to_numpy(sample)) @ scaler
    for _ in range(_MAX_PASSES):
        first = first @ scaler
        second = scaler.T @ second @ scaler
        update = _run_gradient_descent(weights, positive, first, second, gradient_fn)
        weights = weights + update
        if update @ second @ update < _CONVERGENCE_TOLERANCE:
            break
        first, second = corpus.moments(scaler @ weights)
    else:
        warnings.warn(
            f"the quality model did not settle in {_MAX_PASSES} passes", stacklevel=2
        )
    *coefficients, bias = (scaler @ weights).tolist()
    return QualityModel(tuple(coefficients), bias, prior)


def _run_gradient_descent(
    init_weights: np.ndarray,
    positive: np.ndarray,
    first: np.ndarray,
    second: np.ndarray,
    gradient_fn: RiskGradientFn,
) -> np.ndarray:
    """Run gradient descent with momentum and return the total update to ``init_weights``."""
    l2_penalty = np.append(np.full(len(FEATURES), _L2_PENALTY), 0)
    update, velocity = np.zeros((2, len(init_weights)))
    for step in range(_DESCENT_STEPS):
        weights = init_weights + update
        positive_grad, unlabelled_grad = gradient_fn(
            positive @ weights, first, second, update
        )
        velocity = (
            0.9 * velocity
            + positive_grad @ positive
            + unlabelled_grad
            + l2_penalty * weights
        )
        update -= 0.2 * (1 - step / _DESCENT_STEPS) * velocity
    return update


def _features_to_numpy(table: pa.Table) -> np.ndarray:
    return table["features"].combine_chunks().flatten().to_numpy()


def _add_intercept(features: np.ndarray) -> np.ndarray:
    matrix = features.reshape(-1, len(FEATURES))
    return np.column_stack([matrix, np.ones(len(matrix))])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
