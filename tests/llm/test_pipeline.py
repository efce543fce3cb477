"""Tests for the corpus pipeline stages, run in sequence."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sightline.llm.queries import read_corpus_table
from sightline.sources.workspace import materialize
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    prose,
    read_table_rows,
    spy_on_tiled_row_counts,
    make_dissimilar_lines,
    split_words,
)

EXTRA_COLUMNS = ", lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def stages(spark, small_dir):
    """Return each stage's output rows for the stored documents plus synthetic test documents."""
    rng = random.Random(1)
    text = "".join(
        f"{prose(rng, 8).capitalize()}, {prose(rng, 4)}. " for _ in range(40)
    )
    words = text.split()
    rewrapped = "\n".join(" ".join(words[n : n + 30]) for n in range(0, len(words), 30))
    injected = {
        9000: text,
        9001: text,
        9002: rewrapped,
        9003: text.upper().replace(" ", "!! "),
    }
    edge_cases = [
        *injected.items(),
        (9000, text),
        (9004, None),
        (9005, ""),
        (None, "No id here."),
    ]
    rows = [tuple(row.values()) for row in read_table_rows(small_dir, "documents")]
    docs_df = documents(
        spark, rows + [(*row, None, None, None) for row in edge_cases], EXTRA_COLUMNS
    )
    columns, results = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, small_dir), "stage")
        results.append(docs_df.collect())
    return results


def test_each_stage_removes_expected_documents(stages):
    remaining_ids = [
        sorted(r.doc_id for r in rows if r.doc_id in range(9000, 9004))
        for rows in stages
    ]
    assert remaining_ids[:3] == [[9000, 9000, 9001, 9002], [9000, 9000, 9002], [9000]]


def test_quality_filter_agrees_with_labels(stages, small_dir):
    retained_ids = {row.doc_id for row in stages[0]}
    confusion = Counter(
        (row["quality"], row["doc_id"] in retained_ids)
        for row in read_table_rows(small_dir, "labels")
    )
    assert confusion[1, False] + confusion[0, True] <= 0.03 * confusion.total()


def test_deduplicates_lines_and_updates_char_counts(stages):
    lines = [
        line
        for row in stages[2]
        for line in (row.text or "").split("\n")
        if line.strip()
    ]
    assert len(lines) == len(set(lines))
    assert all(row.n_chars == len(row.text) for row in stages[1] if row.text)


def test_dissimilar_lines_skip_pairwise_comparison(spark, monkeypatch):
    rows = list(enumerate(make_dissimilar_lines(1000)))
    tiled_row_counts = spy_on_tiled_row_counts(monkeypatch)
    deduped_df = corpus_pipeline.remove_repeated_lines(
        spark, documents(spark, rows), ""
    )
    assert sorted((row.doc_id, row.text) for row in deduped_df.collect()) == rows
    assert tiled_row_counts == [0]


def test_mixing_preserves_corpus_size(stages):
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in stages[2:4]
    )
    assert words_after == pytest.approx(words_before, rel=0.1)
    assert set(stages[3]) <= set(stages[2]) and max(Counter(stages[3]).values()) == 3


def test_packing_preserves_token_count(stages):
    token_count = sum(len(reference_token_ids(row.text)) + 1 for row in stages[3])
    assert sum(len(row.ids) // 4 for row in stages[4]) == token_count


def test_pipeline_handles_empty_corpus(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        read_corpus_table(spark, small_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
