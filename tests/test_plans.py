"""Tests for the physical plan properties that determine whether jobs scale to large logs."""

import re
from inspect import unwrap
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from sightline.catalog import discover_jobs
from sightline.operators.event_table import read_events
from sightline.operators.graph import connected_components
from sightline.operators.lookup import read_lookup
from sightline.operators.similarity import cluster_similar_sets
from sightline.operators.skew import salted_join, aggregate_for_skew_join
from sightline.plans.audience.links import AUDIENCE_OVERLAP_THRESHOLD
from sightline.plans.batch.report import build_report
from sightline.session import session_settings
from sightline.sources import workspace
from sightline.sources.workspace import new_scratch_path, temporary_scratch
from tests.builders import at, line, make_log_rows, make_category_rows, write_tables
from tests.compare import assert_matches_sql_definition, collect_sorted_rows

JOBS = discover_jobs()
# Simulate large data: disable auto-broadcast and lower the AQE thresholds for splitting partitions.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


def skew_join_keys(plans: list[str]) -> set[str]:
    """Return the first join key of each join whose skewed partitions were split."""
    return set(re.findall(r"Join\(skew=true\) \[(\w+)#", "".join(plans)))


@pytest.fixture
def large_plans(spark, monkeypatch):
    """Provide a job runner that simulates large data and returns materialized and final plans."""
    plans, original_store = [], workspace._store

    def record_plan_and_store(df, path):
        plans.append(executed_plan(df))
        return original_store(df, path)

    def run_job(job, *args, **kwargs):
        no_coalesce = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        with session_settings(spark, LARGE_DATA_SETTINGS | no_coalesce):
            plans.append(executed_plan(job(*args, **kwargs)))
        return plans

    monkeypatch.setattr(workspace, "_store", record_plan_and_store)
    return run_job


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write a synthetic log heavily skewed toward one placement, cookie, creative and ad ID."""
    ids = [f"{i // 2}" if i < 400 else "hot" for i in range(20_000)]
    log = [
        line(("impression", "view")[i % 2], p=key, ms=i, iid=key, uid=key, c=key)
        for i, key in enumerate(ids)
    ]
    lookup = make_category_rows(*(f"{key},news" for key in sorted(set(ids))))
    data_dir = tmp_path_factory.mktemp("skewed")
    return write_tables(data_dir, ad_log=make_log_rows(*log), category_lines=lookup)


@pytest.mark.parametrize(
    "name",
    [
        "join_counts",
        "log_flow_audit",
        "view_rate_cube",
        "weekly_rate_change_drivers",
        "matched_view_rate",
        "ad_format_funnel",
        "approx_segment_reach",
    ],
)
def test_log_is_scanned_and_parsed_once_without_python_udfs(spark, small_dir, name):
    plan = executed_plan(JOBS[name](spark, small_dir))
    assert len(re.findall(r"FileScan parquet \[[^]]*log_line", plan)) == 1
    assert plan.count("regexp_replace(log_line") == 1
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)


def test_log_scan_prunes_unused_columns(spark, small_dir):
    plan = executed_plan(JOBS["count_by_group"](spark, small_dir))
    assert re.search(r"ReadSchema: struct<(log_offset:bigint,)?log_line:string>", plan)


@pytest.mark.parametrize("name", ["join_categories", "view_rate_without_bursts"])
def test_hot_key_uses_skew_join_when_broadcast_is_disabled(spark, skewed_dir, name):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        plan = executed_plan(unwrap(JOBS[name])(spark, skewed_dir))
    assert "skew=true" in plan and "Broadcast" not in plan


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a synthetic log where most impressions and cookies share a placement, creative and account."""
    keys = [f"{i}" if i < 100 else "hot" for i in range(8000)]
    log = [
        line(code, p=key, ms=i, iid=i, uid=i, c=key, acct=key)
        for i, key in enumerate(keys)
        for code in ("impression", "view")[: 1 + i % 2]
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        ad_log=make_log_rows(*log),
        category_lines=make_category_rows(
            *(f"{key},news" for key in sorted(set(keys)))
        ),
        creatives=[(key, key, "box", 1, 1) for key in sorted(set(keys))],
    )


@pytest.mark.parametrize(
    "name, keys",
    [
        ("campaign_reach_frequency", {"creative"}),
        ("viewer_identity_clusters", {"acct", "cluster_uid"}),
        ("view_probability_model", {"creative", "placement", "category"}),
    ],
)
def test_hot_keys_use_skew_joins_in_materialized_steps(
    spark, crowded_dir, large_plans, name, keys
):
    assert keys <= skew_join_keys(large_plans(JOBS[name], spark, crowded_dir))


def test_category_prediction_uses_skew_join_for_frequent_word(
    spark, tables, large_plans
):
    words = ["hot" if i % 5 < 2 else chr(0x4E00 + i // 50) for i in range(5000)]
    pages = [(i, word) for i, word in enumerate(words) if word == "hot" or i < 500]
    log = [line("impression", p=i, ref=word) for i, word in pages]
    log += [line("impression", p=i) for i in range(len(words))]
    lookup = make_category_rows(*(f"{i},topic {i % 3}" for i, _ in pages))
    data_dir = tables(ad_log=make_log_rows(*log), category_lines=lookup)
    plan = large_plans(JOBS["placement_category_prediction"], spark, data_dir)[-1]
    assert set(re.findall(r"Join(\S*) \[word#", plan)) == {"(skew=true)"}


def test_connected_components_uses_skew_join_for_hub_node(spark, large_plans):
    edges_df = spark.range(1, 30_000, 1, 8).selectExpr(
        "id", "if(id = 1, 0L, 1L) AS hub"
    )
    assert "root" in skew_join_keys(large_plans(connected_components, edges_df))


def test_set_clustering_uses_skew_join_for_frequent_item(spark, large_plans):
    members_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id", "if(id < 300, id, -1) AS item"
    )
    assert "item" in skew_join_keys(
        large_plans(cluster_similar_sets, members_df, AUDIENCE_OVERLAP_THRESHOLD)
    )


def test_drop_detection_salts_lookup_joins(spark, crowded_dir, large_plans):
    plans = large_plans(JOBS["view_rate_drop_causes"], spark, crowded_dir, depth=1)
    salted_keys = re.findall(r"Join\S* \[(\w+)#\d+, _lane#", "".join(plans))
    assert set(salted_keys) == {"placement", "creative"}


def test_small_lookup_is_broadcast_and_only_aggregates_are_shuffled(spark, small_dir):
    events_df = read_events(spark, small_dir)
    plan = executed_plan(build_report(events_df, read_lookup(spark, small_dir)))
    assert plan.count("BroadcastHashJoin") == 1
    assert "hashpartitioning(clean_ua" in plan
    assert not re.search(r"hashpartitioning\(placement#\d+, clean_ua", plan)


def test_events_are_aggregated_before_high_fanout_category_join(spark, tables):
    lookup = make_category_rows(*(f"1,topic {i}" for i in range(50)))
    data_dir = tables(
        ad_log=make_log_rows(line("view"), line("impression")), category_lines=lookup
    )
    report_df = build_report(read_events(spark, data_dir), read_lookup(spark, data_dir))
    assert re.search(
        r"hashpartitioning\(placement#\d+, clean_ua", executed_plan(report_df)
    )
    assert report_df.count() == 50


@pytest.mark.parametrize(
    "name",
    [
        "coded_event_view_rate",
        "log_flow_audit",
        "matched_view_rate",
        "view_rate_all_groups",
        "view_rate_as_of_category",
        "view_rate_cube",
        "view_rate_without_retries",
    ],
)
def test_large_lookup_matches_sql_definition_without_broadcast(
    spark, awkward_dir, name
):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        result_df = JOBS[name](spark, awkward_dir)
        assert "Broadcast" not in executed_plan(result_df)
        assert_matches_sql_definition(JOBS[name], result_df, awkward_dir)


def test_joining_aggregate_back_to_source_uses_skew_join(spark):
    df = spark.range(0, 30_000, 1, 8).selectExpr("id", "if(id < 600, id, -1) AS key")
    with session_settings(spark, LARGE_DATA_SETTINGS):
        plan = executed_plan(
            df.join(
                aggregate_for_skew_join(df, "key", F.max("id").alias("last")), "key"
            )
        )
    assert "skew=true" in plan


def test_salted_join_distributes_hot_and_null_keys_and_preserves_result(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    df = spark.range(0, 30_000, 1, 8).selectExpr("id", key_expr)
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    no_aqe_settings = {**LARGE_DATA_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    with session_settings(spark, no_aqe_settings):
        joined_df = salted_join(df, lookup_df, "key", "id", "left")
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            df.join(lookup_df, "key", "left")
        )
        partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 6000


def test_rank_limit_is_applied_before_shuffle(spark, small_dir):
    plan = executed_plan(JOBS["top_placements_per_category"](spark, small_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def scratch_table_row_counts(spark) -> list[int]:
    """Return the row count of each table in the current scratch directory."""
    scratch_dir = Path(new_scratch_path(spark, "probe")).parent
    return [
        spark.read.parquet(str(table_path)).count()
        for table_path in scratch_dir.iterdir()
    ]


def test_links_through_bot_cookies_are_counted_in_linear_space(spark):
    num_sets = 20_000
    items_expr = f"explode(array(-1, -2, -3, id, (id + 1) % {num_sets})) AS item"
    with temporary_scratch(spark):
        members_df = spark.range(num_sets).selectExpr("id", items_expr)
        clusters_df = unwrap(cluster_similar_sets)(
            members_df, AUDIENCE_OVERLAP_THRESHOLD
        )
        assert collect_sorted_rows(
            clusters_df.groupBy("cluster_id", "link_ct").count()
        ) == [(0, num_sets - 1, num_sets)]
        assert max(scratch_table_row_counts(spark)) <= 5 * num_sets


def test_events_are_aggregated_by_day_before_joining_category_changes(spark, tables):
    log = make_log_rows(
        *(line(("view", "impression")[ms % 2], ms=ms) for ms in range(5000))
    )
    changes = [(1, at(1000), "1", "set", "sport")]
    data_dir = tables(
        ad_log=log,
        category_lines=make_category_rows("1,news"),
        category_changes=changes,
    )
    with temporary_scratch(spark):
        report_df = JOBS["view_rate_as_of_category"](spark, data_dir)
        assert collect_sorted_rows(report_df.select("category", "imp_ct")) == [
            ("news", 500),
            ("sport", 2000),
        ]
        assert max(scratch_table_row_counts(spark)) == 3


def test_job_cleans_up_intermediate_tables(spark, skewed_dir):
    with temporary_scratch(spark):
        result_df = JOBS["view_rate_without_bursts"](spark, skewed_dir)
        assert scratch_table_row_counts(spark) == [result_df.count()]


def test_category_pair_blocks_scale_out_across_balanced_partitions(spark, tables):
    lookup = make_category_rows(*(f"1,topic {i}" for i in range(450)))
    data_dir = tables(
        ad_log=make_log_rows(line("impression", uid="u")), category_lines=lookup
    )
    pairs_df = JOBS["approx_category_overlap"](spark, data_dir)
    sizes = [
        size for _, size in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        len(sizes) >= 25 and sum(sizes) == 450 * 449 / 2 and max(sizes) < 2 * min(sizes)
    )
