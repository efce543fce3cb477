"""Tests for the positive-unlabelled quality classifier on synthetic data and held-out labels."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from sightline.llm.quality_classifier import fit_quality_model, non_negative_risk
from sightline.llm.queries import quality_scores
from tests.llm.corpus import documents, prose, read_table_rows


def ids(spark, values):
    return spark.createDataFrame([(value,) for value in values], "doc_id bigint")


def make_corpus(n_good, n_bad):
    rng = random.Random(1)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text[:9] * 40,
    ]
    texts = [prose(rng, rng.randrange(20, 200)) for _ in range(n_good + n_bad)]
    return list(
        enumerate(
            texts[:n_good] + [rng.choice(corruptions)(text) for text in texts[n_good:]]
        )
    )


@pytest.mark.parametrize("good", [500, 900, 1000])
def test_estimates_prior_and_rejects_low_quality_text(spark, good):
    docs_df = documents(spark, make_corpus(good, 1000 - good))
    model = fit_quality_model(docs_df, ids(spark, range(0, good, 3)))
    assert model.prior == pytest.approx(good / 1000, abs=0.04)
    misclassified_df = docs_df.filter(
        (model.score(col("text")) >= 0.3) != (col("doc_id") < good)
    )
    assert misclassified_df.count() <= 10


def test_edge_case_rows_do_not_affect_fit_and_get_valid_scores(spark):
    rows = make_corpus(200, 50)
    edge_cases = [(300, None), (301, ""), (None, rows[0][1]), *[rows[-1]] * 100]
    model = fit_quality_model(
        documents(spark, rows), ids(spark, range(100)), sample_size=150
    )
    trusted_df = ids(spark, [*range(100), 5, None, 300, 301, 999])
    assert (
        fit_quality_model(
            documents(spark, edge_cases + rows), trusted_df, sample_size=150
        )
        == model
    )
    eval_df = documents(
        spark, [*edge_cases[:3], (302, " \n"), (303, "long " * 300_000)]
    )
    scores = [score for (score,) in eval_df.select(model.score(col("text"))).collect()]
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)


def test_sample_size_limits_only_trusted_texts(spark):
    docs_df = documents(spark, make_corpus(2000, 500))
    trusted_df = ids(spark, range(100))
    bounded, unbounded = (
        fit_quality_model(docs_df, trusted_df, size, prior=0.78) for size in (100, 2500)
    )
    assert bounded == unbounded


def test_gradients_reverse_when_risk_is_negative():
    gradient_fn = non_negative_risk(prior=0.5)
    positive_grad, unlabelled_grad = gradient_fn(np.array([0.0]), np.array([0.0]))
    assert positive_grad < 0 < unlabelled_grad
    positive_grad, unlabelled_grad = gradient_fn(np.array([5.0]), np.array([-5.0]))
    assert unlabelled_grad < 0 < positive_grad


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_scores_default_to_half_without_trusted_text(spark, rows):
    docs_df = documents(spark, rows)
    scores = docs_df.select(
        fit_quality_model(docs_df, ids(spark, [])).score(col("text"))
    ).collect()
    assert scores == [(0.5,)] * len(rows)


def test_predicts_held_out_labels(spark, large_dir):
    true_labels = {
        label["doc_id"]: label["quality"]
        for label in read_table_rows(large_dir, "labels")
    }
    held_out = quality_scores(spark, large_dir).filter("held_out").collect()
    for quality in (0, 1):
        is_correct = [
            row.predicted == quality
            for row in held_out
            if true_labels.get(row.doc_id) == quality
        ]
        assert np.mean(is_correct) > 0.97
