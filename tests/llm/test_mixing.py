"""Tests for source mixing against a reference water-filling algorithm, and for schedule balance."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from sightline.llm import mixing
from sightline.llm.queries import source_mix
from sightline.session import session_settings
from tests.llm.corpus import NO_BROADCAST, documents, read_table_rows, split_words


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        rate = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if rate * weight > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: rate * weight for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_matches_targets(usage_rows, sizes):
    sampled_sizes = Counter()
    targets = reference_targets(sizes)
    for row in usage_rows:
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[row.source], targets[row.source])
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 for source, target in targets.items()
    )


def edge_case_rows():
    rng = random.Random(1)
    sources = rng.choices(["hot", "B", "a", "é", None, ""], [60, 1, 8, 3, 8, 2], k=600)
    rows = [(n, "w " * rng.randrange(40), source) for n, source in enumerate(sources)]
    rows += [
        (600, None, "a"),
        (601, "", "silent"),
        (None, "no id", "a"),
        (602, "w " * 5000, "hot"),
    ]
    return rows + [(603, "repeated row", "B")] * 3


def run_mixing(df):
    doc_sizes = mixing.compute_document_sizes(df)
    targets = mixing.source_targets(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes, (5, 2, 1))
    )
    spans = mixing.schedule_mix(doc_sizes, targets, block_size=16)
    return mixing.compute_document_usage(doc_sizes, targets, spans).collect(), spans


@pytest.fixture(scope="module")
def mixed(spark):
    return run_mixing(documents(spark, edge_case_rows(), ", source string"))


def test_every_source_meets_its_capped_target(mixed):
    sizes = Counter()
    for _, text, source in edge_case_rows():
        sizes[source] += len(split_words(text))
    assert len(mixed[0]) == len(edge_case_rows())
    assert_matches_targets(mixed[0], sizes)


def test_blocks_are_equal_sized_and_every_prefix_is_balanced(mixed):
    block_sizes, source_by_slot = defaultdict(int), {}
    for span in mixed[1].orderBy("slot", "offset").collect():
        assert (
            span.offset == block_sizes[span.slot]
            and span.start + span.length <= span.size
        )
        assert source_by_slot.setdefault(span.slot, span.source) == span.source
        block_sizes[span.slot] += span.length
    totals = Counter(source_by_slot.values())
    running_counts = Counter()
    assert sum(size != 16 for size in block_sizes.values()) <= len(totals)
    for n, source in enumerate(source_by_slot.values(), start=1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[s] - n * total / len(source_by_slot)) < 5
            for s, total in totals.items()
        )


def test_mix_is_independent_of_partitioning_and_join_strategy(spark, mixed):
    with session_settings(spark, NO_BROADCAST):
        usage_rows, _ = run_mixing(
            documents(spark, edge_case_rows()[::-1], ", source string").repartition(5)
        )
    assert Counter(usage_rows) == Counter(mixed[0])


def test_van_der_corput_points_reverse_the_bits(spark):
    points = spark.range(8).select(mixing.van_der_corput(col("id"), 3)).collect()
    assert [point for (point,) in points] == [0, 4, 2, 6, 1, 5, 3, 7]


def test_resampling_repeats_whole_rows(spark):
    rows = [(0, "a b", "rare")] * 2 + [(n, "c d", "usual") for n in range(1, 21)]
    df = documents(spark, rows, ", source string")
    resampled = mixing.resample_documents(df, (1,))
    assert resampled.columns == df.columns
    assert Counter(row.source for row in resampled.collect()) == {
        "rare": 6,
        "usual": 16,
    }


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_or_null_input_has_zero_usage(spark, rows):
    usage_rows, _ = run_mixing(documents(spark, rows, ", source string"))
    assert [(row.target, row.taken) for row in usage_rows] == [(0, 0)] * len(rows)


def test_sample_data_sources_meet_their_targets(spark, small_dir):
    sizes = Counter()
    for document in read_table_rows(small_dir, "documents"):
        sizes[document["source"]] += len(split_words(document["text"]))
    assert_matches_targets(source_mix(spark, small_dir).collect(), sizes)
