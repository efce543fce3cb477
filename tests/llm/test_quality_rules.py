"""Tests for text metrics against brute force and for the calibration's risk guarantee."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import numpy as np
from pyspark.sql.functions import col

from sightline.llm.quality_rules import (
    apply_quality_rules,
    compute_text_metrics,
    max_allowed_rejections,
    select_levels,
)
from sightline.llm.queries import quality_verdicts
from tests.llm.corpus import (
    documents,
    executed_plan,
    prose,
    read_table_rows,
    split_words,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LABEL_SCHEMA = "doc_id bigint, quality int"


def measures_of(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "#\t", " \n", "\r", "😀\xa0", "\x0b"]
    texts = [
        "".join(rng.choices(fragments, [30, 8, 4, 1, 1, 1, 1, 1], k=n))
        for n in range(120)
    ]
    texts += [
        None,
        "x " * 8,
        "x " * 9,
        prose(rng, 60_000),
        (prose(rng, 20_000) + "\n") * 3,
    ]
    metrics_df = compute_text_metrics(documents(spark, enumerate(texts)), "doc_id")
    assert "Python" not in executed_plan(metrics_df)
    actual = metrics_df.orderBy("doc_id").select(METRIC_COLUMNS).collect()
    assert list(map(tuple, actual)) == list(map(measures_of, texts))


def test_max_allowed_rejections_matches_exact_binomial(spark):
    def compute_exact_limit(n, p=Fraction(1, 20)):
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n // 10 + 1))
        return sum(cdf <= Fraction(1, 100) for cdf in accumulate(pmf)) - 1

    sizes = [1, 89, 90, 130, 1000, 20_000]
    trials_df = spark.createDataFrame([(n,) for n in sizes], "n bigint")
    actual = trials_df.select(max_allowed_rejections(col("n"), 0.05, 0.01)).collect()
    assert [k for (k,) in actual] == [compute_exact_limit(n) for n in sizes[:-1]] + [
        928
    ]


def test_controls_risk_in_all_strata_simultaneously(spark):
    # Before the -60 shift, good documents' levels are uniform on 0..99, so cutoff c has a true
    # rejection rate of (99 - c)%. The many bad documents drive each cutoff to the lowest value
    # the binomial test allows.
    rng = np.random.default_rng(5)
    rows = [
        (stratum, int(level), n < 200)
        for stratum in range(40)
        for n, level in enumerate(rng.integers(0, 100, 1000) - 60)
    ]
    labelled_df = spark.createDataFrame(
        rows, "stratum bigint, level int, is_good boolean"
    )
    risks = [
        (39 - row.level) / 100
        for row in select_levels(labelled_df, 0.2, 0.05).collect()
    ]
    assert len(risks) == 40 and 0.03 < min(risks) and max(risks) <= 0.2


def test_calibrates_cutoffs_per_stratum(spark):
    rng = random.Random(2)

    def make_symbol_text():
        return prose(rng, 40).replace(" ", "# ")

    rows = [(n, prose(rng, 40), "prose") for n in range(150)]
    rows += [(n, make_symbol_text(), None) for n in range(150, 300)]
    rows += [(300, make_symbol_text(), "prose"), (301, prose(rng, 40), "rare")]
    labels = [(n, int(n != 300)) for n in range(302)] + [(None, 1), (400, None), (0, 0)]
    eval_rows = [
        (400, make_symbol_text(), "prose"),
        (401, make_symbol_text(), None),
        (402, make_symbol_text(), "rare"),
    ]
    eval_rows += [
        (403, None, "prose"),
        (404, "", None),
        (405, "again " * 50, "prose"),
        eval_rows[1],
    ]
    docs_df = documents(
        spark, [*rows, *eval_rows, (None, prose(rng, 40), "prose")], ", lang string"
    )
    verdicts_df = apply_quality_rules(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    actual = (
        verdicts_df.filter("doc_id IS NULL OR doc_id >= 400")
        .orderBy("doc_id")
        .collect()
    )
    assert [(r.doc_id, r.base_failed, r.kept, r.failed_rules) for r in actual] == [
        (None, False, True, []),
        (400, False, False, ["symbols"]),
        *[(401, False, True, [])] * 2,
        (402, False, True, []),
        *[(doc_id, True, False, []) for doc_id in (403, 404, 405)],
    ]
    assert actual[4].cutoff_scale is None


def test_empty_input_returns_no_verdicts(spark):
    empty_df = documents(spark, [], ", lang string")
    assert (
        apply_quality_rules(empty_df, spark.createDataFrame([], LABEL_SCHEMA)).collect()
        == []
    )


def test_stored_corpus_verdicts_agree_with_labels(spark, large_dir):
    verdicts = {row.doc_id: row for row in quality_verdicts(spark, large_dir).collect()}
    for document in read_table_rows(large_dir, "documents"):
        row = verdicts[document["doc_id"]]
        assert tuple(row[name] for name in METRIC_COLUMNS) == measures_of(
            document["text"]
        )
    labelled_verdicts = (
        (label["quality"], verdicts[label["doc_id"]])
        for label in read_table_rows(large_dir, "labels")
    )
    confusion = Counter(
        (quality, row.kept) for quality, row in labelled_verdicts if not row.base_failed
    )
    assert confusion[1, False] < 0.02 * confusion[1, True]
    assert confusion[0, True] < 0.1 * confusion[0, False]
