"""Tests comparing the distributed algorithms with brute-force implementations."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from sightline.operators.graph import connected_components, transitive_closure
from sightline.operators.showings import VIEW_WINDOW_MS, build_showing_funnel, showings
from sightline.operators.similarity import SimilarityThreshold, cluster_similar_sets
from sightline.operators.skew import with_previous_values, with_running_totals
from sightline.plans.rates.bursts import find_bursty_viewers
from sightline.session import session_settings
from tests.compare import collect_sorted_rows

# Disable AQE coalescing so small test data spans several partitions, as large data would.
NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_running_totals_and_previous_values_span_partitions_for_hot_key(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice("abhhhhhhz"),
            row_id,
            rng.randrange(5),
            row_id if rng.random() < 0.02 else None,
        )
        for row_id in range(500)
    ]
    totals, last_marks, expected = Counter(), {}, []
    for key, row_id, amount, mark in rows:
        totals[key] += amount
        expected.append((row_id, totals[key], last_marks.get(key)))
        last_marks[key] = last_marks.get(key) if mark is None else mark

    df = spark.createDataFrame(
        rng.sample(rows, 500), "key string, no int, amount int, mark int"
    )
    with session_settings(spark, NO_COALESCE):
        totals_df = with_running_totals(df, ["key"], ["no"], {"total": "amount"})
        result_df = with_previous_values(
            totals_df, ["key"], ["no"], {"last_mark": "mark"}
        )
        assert (
            collect_sorted_rows(result_df.select("no", "total", "last_mark"))
            == expected
        )


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((599, leaf) for leaf in range(300, 600)),
        (1000, 1000),
    ]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(170)]
    roots_df = connected_components(spark.createDataFrame(edges * 2, "a int, b int"))
    expected = [
        (node, root)
        for node, root in reference_connected_components(edges).items()
        if node != root
    ]
    assert collect_sorted_rows(roots_df) == sorted(expected)


def test_transitive_closure_on_deep_chain_with_cycle(spark):
    edges = [(node, node + 1) for node in range(20)] + [(20, 18)]
    expected = {
        *combinations(range(21), 2),
        *((a, b) for a in (18, 19, 20) for b in (18, 19, 20)),
    }
    closure_df = transitive_closure(
        spark.createDataFrame(edges, "child int, parent int")
    )
    assert collect_sorted_rows(closure_df) == sorted(expected)


@pytest.mark.parametrize(
    "likeness",
    [SimilarityThreshold(3, Fraction(1, 4)), SimilarityThreshold(1, Fraction(3, 5))],
)
def test_clusters_sets_with_frequent_items_and_duplicates(spark, likeness):
    rng = random.Random(3)
    sets = {}
    for set_id in range(150):
        pool = range(set_id // 10 * 25, set_id // 10 * 25 + 30)
        frequent_items = rng.sample([-1, -2, -3], rng.choice([0, 1, 2, 2, 2, 2, 3]))
        sets[set_id] = {
            *rng.sample(pool, rng.choice([1, 2, 4, 7, 12, 25])),
            *frequent_items,
        }
    for set_id in range(150, 200):
        unique_items = range(set_id * 100, set_id * 100 + rng.choice([0, 0, 3, 12]))
        sets[set_id] = {*sets[rng.randrange(8)], *unique_items}

    def is_similar(a, b):
        overlap = len(sets[a] & sets[b])
        return overlap >= max(
            likeness.min_shared, likeness.min_jaccard * len(sets[a] | sets[b])
        )

    edges = [pair for pair in combinations(sets, 2) if is_similar(*pair)]
    degrees = Counter(set_id for edge in edges for set_id in edge)
    expected = [
        (set_id, root, degrees[set_id])
        for set_id, root in reference_connected_components(edges).items()
    ]
    members = [(set_id, item) for set_id, items in sets.items() for item in items]
    members_df = spark.createDataFrame(members + members[:50], "id int, item int")
    assert collect_sorted_rows(cluster_similar_sets(members_df, likeness)) == sorted(
        expected
    )


def test_counts_links_in_large_near_duplicate_cluster(spark):
    members_df = spark.range(30_000).selectExpr(
        "id", "explode(array(-1, -2, -3, id)) AS item"
    )
    clusters_df = cluster_similar_sets(
        members_df, SimilarityThreshold(3, Fraction(1, 4))
    )
    assert collect_sorted_rows(
        clusters_df.groupBy("cluster_id", "link_ct").count()
    ) == [(0, 29_999, 30_000)]


def test_showings_at_view_window_boundaries(spark):
    rng = random.Random(4)
    times = [
        step * VIEW_WINDOW_MS // 2 + delta_ms
        for step in range(1, 7)
        for delta_ms in (-1, 0, 1)
    ]
    codes = ["impression", "view", "view", "click", "click"]
    events = [
        (rng.randrange(700), rng.choice(codes), rng.choice(times), i)
        for i in range(4000)
    ]
    events_by_key = defaultdict(list)
    for iid, code, time, offset in events:
        events_by_key[iid, code].append((time, offset))

    def get_min_delay(iid, code, shown_ms, not_before=0):
        delays = [time - shown_ms for time, _ in events_by_key[iid, code]]
        return min(
            (delay for delay in delays if not_before <= delay <= VIEW_WINDOW_MS),
            default=None,
        )

    expected = []
    for iid in filter(lambda iid: events_by_key[iid, "impression"], range(700)):
        shown_ms, offset = min(events_by_key[iid, "impression"])
        view_delay = get_min_delay(iid, "view", shown_ms)
        post_view_click_delay = (
            None
            if view_delay is None
            else get_min_delay(iid, "click", shown_ms, view_delay)
        )
        expected.append(
            (
                iid,
                shown_ms,
                offset,
                view_delay,
                get_min_delay(iid, "click", shown_ms),
                post_view_click_delay,
            )
        )

    invalid_events = [(None, "impression", 0, -1), (1, "impression", None, -2)]
    schema = "iid int, event_code string, event_ms bigint, log_offset bigint"
    events_df = spark.createDataFrame(events + invalid_events, schema)
    assert collect_sorted_rows(build_showing_funnel(events_df)) == expected
    assert collect_sorted_rows(showings(events_df)) == [
        (*row[:3], row[3] is not None) for row in expected
    ]


def test_detects_bursts_at_threshold_and_across_minute_boundaries(spark):
    times_by_uid = {
        "at the limit": [30_000] * 5 + [90_000] * 5,
        "just too slow": [30_000] * 5 + [90_001] * 5,
        "one short": [0] * 9 + [None],
        "flood": range(5000),
        None: [0] * 10,
    }
    rows = [
        (uid, "impression", time)
        for uid, times in times_by_uid.items()
        for time in times
    ]
    rows.append(("one short", "view", 0))
    events_df = spark.createDataFrame(
        rows, "uid string, event_code string, event_ms bigint"
    )
    assert collect_sorted_rows(find_bursty_viewers(events_df)) == [
        ("at the limit", 30_000),
        ("flood", 0),
    ]
