"""Tests comparing the three near-duplicate operators and union-find with brute force."""

import math
import random
from collections import Counter
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sightline.llm import joins, screening
from sightline.llm.arrays import character_shingles
from sightline.llm.embedding_dedup import (
    LEAF_ROWS,
    find_candidate_interval_pairs,
    link_embeddings,
)
from sightline.llm.jaccard_join import drop_near_duplicates, jaccard_join
from sightline.llm.line_dedup import MinHash, dedup_lines
from sightline.llm.queries import similar_documents
from sightline.llm.screening import SimilarityPrefilter
from sightline.llm.tiles import TiledJaccardJoin, pair_blocks
from sightline.llm.union_find import union_find
from sightline.session import session_settings
from tests.llm.corpus import (
    NO_BROADCAST,
    documents,
    edited,
    prose,
    reference_connected_components,
    read_table_rows,
    spy_on_tiled_row_counts,
    make_dissimilar_lines,
    split_words,
)
from tests.shuffles import shuffled_rows


def windows(items, width):
    return {
        tuple(items[i : i + width])
        for i in range(max(len(items) - width + 1, 1))
        if items
    }


def similar_pairs(sets, threshold):
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    return [
        (a, b)
        for a, b in combinations(sets, 2)
        if (overlap := len(sets[a] & sets[b]))
        and overlap * denominator >= numerator * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def brute_force_join(texts, width, threshold):
    lowercased = {
        key: (text or "").encode().lower().decode() for key, text in texts.items()
    }
    shingles = {
        key: windows(split_words(text), width) for key, text in lowercased.items()
    }
    edges = similar_pairs(shingles, threshold)
    roots = reference_connected_components(shingles, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return {key: (len(shingles[key]), roots[key], degrees[key]) for key in shingles}


def families():
    """Generate near-duplicates around the threshold, an edit chain, boilerplate and edge cases."""
    rng = random.Random(1)
    texts = []
    for size, copies in [(120, 150), (40, 20), (12, 10), (6000, 3)]:
        original = prose(rng, size)
        texts += [edited(rng, original, rng.randrange(4)) for _ in range(copies)]
    texts.append(prose(rng, 100))
    for _ in range(25):
        texts.append(edited(rng, texts[-1], 1))
    boilerplate = prose(rng, 80)
    boundary_text = prose(rng, 12)
    texts += [f"{boilerplate} {prose(rng, n)}" for n in range(40)]
    texts += [prose(rng, 30, "ab")[:n] for n in range(0, 60, 2)]
    texts += [
        boundary_text,
        boundary_text.rpartition(" ")[0],
        texts[0].upper().replace(" ", "\t\n"),
    ]
    return dict(
        enumerate(
            [*texts, None, None, "", " ", "a b", "A  B", "a", "é", "É", "a a a a"]
        )
    )


@pytest.mark.parametrize(
    ("width", "threshold", "settings"),
    [(3, 0.9, {}), (5, 0.8, NO_BROADCAST), (1, 0.5, {})],
)
def test_jaccard_join_matches_brute_force(spark, width, threshold, settings):
    with session_settings(spark, settings):
        joined_df = jaccard_join(
            documents(spark, families().items()), width, threshold, part_rows=16
        )
    actual = {
        r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in joined_df.collect()
    }
    assert actual == brute_force_join(families(), width, threshold)


def test_skipping_connected_rows_preserves_components(spark):
    docs_df = documents(spark, families().items())
    actual = jaccard_join(docs_df, 3, 0.9, count_links=False, part_rows=2).collect()
    expected = {
        key: root for key, (_, root, _) in brute_force_join(families(), 3, 0.9).items()
    }
    assert {row.doc_id: row.component_id for row in actual} == expected


def test_stored_corpus_join_matches_brute_force(spark, small_dir):
    texts = {d["doc_id"]: d["text"] for d in read_table_rows(small_dir, "documents")}
    actual = {
        row.doc_id: tuple(row[1:4])
        for row in similar_documents(spark, small_dir).collect()
    }
    assert actual == brute_force_join(texts, 3, 0.9)


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    text = prose(random.Random(2), 200_000)
    rows = [
        (1, text),
        (1, text),
        (1, text + " x"),
        (2, text + " y"),
        (None, "alone"),
        (3, "alone"),
    ]
    docs_df = documents(spark, [*rows, (4, None), (5, None), (2, "another text")])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row.doc_id for row in deduped_df.orderBy("doc_id").collect()] == [
        None,
        1,
        2,
        4,
        5,
    ]


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_line_dedup_keeps_first_line_per_component(spark, settings):
    rng = random.Random(3)
    originals = [prose(rng, size) for size in (4, 15, 30, 30, 60)]
    pool = [edited(rng, rng.choice(originals), rng.randrange(4)) for _ in range(300)]
    pool += ["", " \t", "ok", "ok.", "日本語のテキスト", "a" * 9, "a" * 50] * 5
    texts = ["\n".join(rng.choices(pool, k=rng.randrange(8))) for _ in range(120)]
    long_line = prose(rng, 30_000)
    texts += [long_line, edited(rng, long_line, 300)]
    shingles = {
        line: windows(line, 5)
        for text in texts
        for line in text.split("\n")
        if line.strip()
    }
    roots = reference_connected_components(shingles, similar_pairs(shingles, 0.8))
    seen = set()
    expected = []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            if not line.strip() or roots[line] not in seen:
                retained_lines.append(line)
                seen.add(roots.get(line))
        expected.append(
            ("\n".join(retained_lines), text.count("\n") + 1 - len(retained_lines))
        )
    with session_settings(spark, settings):
        deduped_df = dedup_lines(documents(spark, enumerate(texts)), part_rows=4)
    assert [
        (row.text, row.n_removed) for row in deduped_df.orderBy("doc_id").collect()
    ] == expected


def test_lsh_false_positives_are_filtered_before_tiling(spark, monkeypatch):
    lines = make_dissimilar_lines(1500)
    tiled_row_counts = spy_on_tiled_row_counts(monkeypatch)
    deduped_df = dedup_lines(
        documents(spark, enumerate(lines + [f"{x} too" for x in lines[:300]]))
    )
    affected_ids = [row.doc_id for row in deduped_df.filter("n_removed > 0").collect()]
    assert sorted(affected_ids) == list(range(1500, 1800))
    assert tiled_row_counts == [600]


@pytest.mark.parametrize(
    ("threshold", "part_rows"), [(0.8, 16), (0.5, 4096), (1.0, 4096)]
)
def test_prefilter_keeps_similar_texts_in_same_group(
    spark, monkeypatch, threshold, part_rows
):
    rng, texts = random.Random(7), ["a" * 9, "a" * 50, "é", "ok"]
    for size in range(9, 700, 9):
        source = prose(rng, size)
        texts += [source[: size + 4], source[size // 9 : size + 4 + size // 9]]
        source = prose(rng, size)
        texts += [source[: size + 4], source[: math.ceil(size * threshold) + 4]]
    texts_df = spark.createDataFrame(enumerate(texts), "node long, text string")
    prefilter = SimilarityPrefilter(
        partial(character_shingles, width=5), Fraction(str(threshold)), part_rows
    )
    monkeypatch.setattr(screening, "_WAVE_BYTES", 500_000)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        candidates = prefilter.narrow(
            texts_df.selectExpr("0L AS key", "node"), texts_df
        ).collect()
    key_by_node = {row.node: row.key for row in candidates}
    expected_pairs = similar_pairs(
        {node: windows(text, 5) for node, text in enumerate(texts)}, threshold
    )
    assert len(expected_pairs) > 70 and all(
        key_by_node[a] == key_by_node[b] for a, b in expected_pairs
    )
    assert max(Counter(key_by_node.values()).values()) == 2


@pytest.mark.parametrize(("broadcast_rows", "most_shuffled"), [(100, 600), (1, 20_000)])
def test_distinct_semi_join_with_keys_over_broadcast_limit(
    spark, monkeypatch, broadcast_rows, most_shuffled
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    texts_df = spark.range(40_000).selectExpr(
        "id div 2 - 9000 AS node", "string(id div 2) AS text"
    )
    keys_df = spark.range(-9000, 11_400, 40).selectExpr("int(id) AS node")
    no_auto_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "1"}
    with session_settings(spark, no_auto_broadcast), shuffled_rows(
        spark
    ) as shuffle_counts:
        actual = joins.distinct_semi_join(texts_df, keys_df, "node").collect()
    assert sorted(actual) == [(i - 9000, str(i)) for i in range(0, 20_000, 40)]
    assert max(shuffle_counts) <= most_shuffled


def test_large_cluster_tiles_are_shuffled_in_batches(spark):
    rng = random.Random(9)
    original = prose(rng, 40)
    lines = [edited(rng, original, rng.randint(1, 4)) for _ in range(200)]
    lines_df = spark.createDataFrame(enumerate(lines), "node long, text string")
    texts_df = lines_df.selectExpr("node", "text", "1 AS copies")
    members_df = pair_blocks(
        lines_df.selectExpr("0L key", "node", "length(text) size", "1 needed")
    )
    tiled_join = TiledJaccardJoin(
        partial(character_shingles, width=5), Fraction(4, 5), part_size=1000
    )
    with shuffled_rows(spark) as shuffle_counts:
        links_df = tiled_join.all_links(members_df, texts_df)
    edges = similar_pairs(
        {node: windows(line, 5) for node, line in enumerate(lines)}, 0.8
    )
    degrees = Counter(node for edge in edges for node in edge)
    assert degrees and dict(links_df.groupBy("node").sum("links").collect()) == degrees
    assert max(shuffle_counts) < sum(shuffle_counts) / 3


def test_line_dedup_handles_null_empty_and_duplicate_rows(spark):
    rows = [
        (None, "first"),
        (1, "first\nown\nown"),
        (1, "first\nown\nown"),
        (2, None),
        (3, ""),
    ]
    actual = dedup_lines(documents(spark, rows)).orderBy("doc_id").collect()
    assert [(row.text, row.n_lines, row.n_removed, row.kept) for row in actual] == [
        ("first", 1, 0, "extra"),
        *[("own", 3, 2, "extra")] * 2,
        (None, 0, 0, "extra"),
        ("", 0, 0, "extra"),
    ]


@pytest.mark.parametrize("shingle_ct", [18, 45, 450])
def test_lsh_banding_has_high_recall_at_threshold(shingle_ct):
    rng, shift = random.Random(4), shingle_ct // 9
    sources = [prose(rng, shingle_ct)[: shingle_ct + 4 + shift] for _ in range(2000)]
    prefixes = [text[:-shift] for text in sources]
    suffixes = [text[shift:] for text in sources]
    a, b = (
        MinHash().band_keys(pa.array(lines)).values for lines in (prefixes, suffixes)
    )
    assert (a == b).reshape(len(sources), -1).any(axis=1).mean() > 0.98


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(60, 12)) * np.geomspace(4, 0.3, 12)
    points = (rng.choice(centres, 700) + rng.normal(size=(700, 12)) * 0.9).astype(
        np.float32
    )
    points[600:] = points[0]
    unit_vectors = points.astype(float) / np.linalg.norm(
        points.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(700, dtype=bool)
    roots = reference_connected_components(range(700), np.argwhere(adjacency).tolist())
    expected = [
        (n, int(adjacency[n].sum()), roots[n], roots[n] == n) for n in range(700)
    ]
    embeddings_df = spark.createDataFrame(
        enumerate(points.tolist()), "vec_id long, embedding array<float>"
    )
    for block_rows in (20, 4096):
        actual = (
            link_embeddings(embeddings_df, block_rows=block_rows)
            .orderBy("vec_id")
            .collect()
        )
        assert list(map(tuple, actual)) == expected


def test_invalid_or_mismatched_vectors_are_not_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    vectors = [
        *invalid_vectors,
        [1.0, 0.0, 0.0],
        [1.0, 0.0],
        [1e300, 1e299],
        [1e-300, 0.0],
    ]
    rows = [(n, vector, "x") for n, vector in enumerate(vectors)] + [
        (None, [1.0, 0.0], "x")
    ]
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, node string"
    )
    actual = [
        tuple(row) for row in link_embeddings(embeddings_df).orderBy("vec_id").collect()
    ]
    singletons = [(n, 0, n, True) for n in range(13)]
    assert actual == [
        (None, 3, 13, False),
        *singletons,
        *((n, 3, 13, n == 13) for n in (13, 14, 15)),
    ]


def test_distant_intervals_are_skipped():
    positions = range(16 * LEAF_ROWS)
    leaf_pairs = find_candidate_interval_pairs(
        np.array([positions]) / LEAF_ROWS, positions, positions, epsilon=0.5
    )
    assert len(list(leaf_pairs)) == 16 + 15


def test_union_find_across_many_shards(spark):
    rng = random.Random(6)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(200, 300)),
        (7, 7),
        (400, 401),
    ] * 2
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = union_find(
        spark.createDataFrame(edges, "a long, b long"), shard_edges=40
    ).collect()
    assert sorted(actual) == sorted(
        item for item in roots.items() if item[0] != item[1]
    )


def test_empty_inputs_return_no_rows(spark):
    embeddings_df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert link_embeddings(embeddings_df).collect() == []
    assert jaccard_join(documents(spark, [])).collect() == []
    assert dedup_lines(documents(spark, [])).collect() == []
