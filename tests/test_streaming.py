"""Streaming tests for varying batch boundaries, crashes and late data. All log lines are synthetic."""

import os
import time
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from sightline.cli import main
from sightline.operators.skew import frequent_items_agg, find_hot_keys
from sightline.session import session_settings
from sightline.sources.stores import SnapshotTable
from sightline.sources.tables import SCHEMAS, read_table
from sightline.streaming import alarms, events, matches, rates, visits
from tests.builders import DAY, HOUR, MINUTE, line, make_log_rows, make_category_rows
from tests.compare import collect_sorted_rows
from tests.shuffles import scanned_rows, shuffled_rows

OFFSETS = count()
STREAMS = {
    rates.LiveReport: rates.stream_view_rate_report,
    rates.HourlyRates: rates.stream_hourly_view_rate,
    events.UniqueEvents: events.stream_dedupe_events,
    matches.ViewMatches: matches.stream_impression_view_match,
    visits.ViewerSessions: visits.stream_viewer_sessions,
    alarms.RejectMonitor: alarms.stream_reject_monitor,
    alarms.LowViewAlerts: alarms.stream_low_view_alerts,
}


def create_job(spark, job_class, data_dir, base_dir):
    needs_lookup = issubclass(job_class, rates.CategoryCounts)
    lookups = [read_table(spark, data_dir, "category_lines")] if needs_lookup else []
    return job_class(spark, *lookups, output_dir=str(base_dir / "out"))


def write_to_inbox(job, base_dir, rows):
    log_df = job.spark.createDataFrame(rows, SCHEMAS["ad_log"]).coalesce(1)
    writer = (
        log_df.select("log_line").write.format("text")
        if job.reads_text
        else log_df.write
    )
    writer.save(str(base_dir / "inbox"), mode="append")


def process(job, base_dir, *entries):
    write_to_inbox(
        job, base_dir, [(next(OFFSETS), *row[1:]) for row in make_log_rows(*entries)]
    )
    job.catch_up(str(base_dir / "inbox"))


def test_late_event_merges_two_sessions(spark, tmp_path):
    job = visits.ViewerSessions(spark, str(tmp_path / "out"))
    process(
        job, tmp_path, *((ms, line("impression", ms=ms, uid="u")) for ms in (0, HOUR))
    )
    assert job.waiting().count() == 2
    process(job, tmp_path, (DAY + 30 * MINUTE, line("view", ms=30 * MINUTE, uid="u")))
    assert collect_sorted_rows(job.close().select("event_ct", "imp_ct", "view_ct")) == [
        (3, 2, 1)
    ]
    with pytest.raises(RuntimeError, match="has been closed"):
        process(job, tmp_path, line("view"))


def test_backlog_merges_and_extends_emitted_sessions(spark, tmp_path):
    def make_event(code, ms, uid):
        return ms, line(code, ms=ms, uid=uid)

    job = visits.ViewerSessions(spark, str(tmp_path / "out"))
    process(
        job,
        tmp_path,
        *(make_event("impression", ms, uid) for ms in (0, HOUR) for uid in "uv"),
    )
    for _ in range(2):
        process(job, tmp_path, make_event("click", 9 * DAY, "u"))
    assert collect_sorted_rows(job.result().select("uid")) == [
        ("u",),
        ("u",),
        ("v",),
        ("v",),
    ]
    process(
        job,
        tmp_path,
        make_event("view", 30 * MINUTE, "u"),
        make_event("view", 90 * MINUTE + 1, "v"),
    )
    process(job, tmp_path, make_event("click", 90 * MINUTE, "u"))
    counts = collect_sorted_rows(
        job.result().select("uid", "event_ct", "imp_ct", "view_ct")
    )
    assert counts == [("u", 4, 2, 1), ("v", 1, 0, 1), ("v", 1, 1, 0), ("v", 1, 1, 0)]
    assert collect_sorted_rows(job.waiting().select("uid", "event_ct")) == [("u", 2)]
    last_batch_df = job.read_batches("sessions", job.SCHEMA, [4])
    assert collect_sorted_rows(last_batch_df.select("event_ct", "change")) == [
        (3, -1),
        (4, 1),
    ]


def test_hot_uid_is_preaggregated_to_one_row_per_half_hour(spark):
    skewed_df = spark.range(0, HOUR, 100).selectExpr(
        "'0' AS uid", "id AS event_ms", "'view' AS event_code"
    )
    assert collect_sorted_rows(
        visits.build_partial_sessions(skewed_df).select("view_ct")
    ) == [(18000,), (18000,)]


def test_future_dated_event_does_not_drop_event_at_max_lateness(spark, tmp_path):
    job = events.UniqueEvents(spark, str(tmp_path / "out"))
    for _ in range(2):
        process(job, tmp_path, (DAY, line("ahead", ms=DAY + 5 * MINUTE)))
    process(job, tmp_path, (DAY, line("behind", ms=0)), (DAY, line("too late", ms=-1)))
    assert collect_sorted_rows(job.result().select("event_code")) == [
        ("ahead",),
        ("behind",),
    ]


def test_backlog_adds_new_lines_and_drops_duplicates(spark, tmp_path):
    job = events.UniqueEvents(spark, str(tmp_path / "out"))
    known = (0, line("known", ms=0))
    recent = (9 * DAY, line("recent", ms=9 * DAY))
    process(job, tmp_path, known, recent)
    process(job, tmp_path, recent)
    process(job, tmp_path, known, *[(0, line("backlog", ms=0))] * 2)
    assert collect_sorted_rows(job.result().select("event_code")) == [
        ("backlog",),
        ("known",),
        ("recent",),
    ]


def test_batch_is_rescanned_only_to_deduplicate_against_earlier_batches(
    spark, tmp_path
):
    job = events.UniqueEvents(spark, str(tmp_path / "out"))
    for iids, scan_ct in [(range(50), 1), (range(30, 100), 2)]:
        with scanned_rows(spark) as row_counts:
            process(job, tmp_path, *(line("view", ms=0, iid=iid) for iid in iids))
        assert row_counts.count(len(iids)) == scan_ct
    assert job.result().count() == 100


def test_malformed_batches_do_not_affect_deduplication(spark, tmp_path):
    job = events.UniqueEvents(spark, str(tmp_path / "out"))
    line_without_ids = line("view", ms=0)
    for _ in range(2):
        process(job, tmp_path, None, "", line("view"))
        process(
            job, tmp_path, line_without_ids, line_without_ids, f"{line_without_ids},"
        )
    assert (
        collect_sorted_rows(job.result().select("event_code", "iid", "uid"))
        == [("view", None, None)] * 2
    )


def test_unmatched_impression_is_emitted_and_evicted_on_expiry(spark, tmp_path):
    job = matches.ViewMatches(spark, str(tmp_path / "out"))
    recent = [
        (3 * DAY, line(code, ms=3 * DAY, iid="recent"))
        for code in ("impression", "view")
    ]
    pending = (3 * DAY, line("impression", ms=3 * DAY, iid="pending"))
    process(job, tmp_path, (0, line("impression", ms=0, iid="old")), *recent)
    process(job, tmp_path, (3 * DAY, line("click")))
    assert collect_sorted_rows(job.result().select("iid", "wait_ms")) == [
        ("old", None),
        ("recent", 0),
    ]
    process(job, tmp_path, pending)
    assert collect_sorted_rows(job.waiting().select("iid")) == [("pending",)]


def test_hot_key_is_matched_after_cli_restart(spark, tmp_path):
    job = matches.ViewMatches(spark, str(tmp_path / "out"))
    process(job, tmp_path, *[line("impression", ms=0, iid="hot")] * 200)
    write_to_inbox(job, tmp_path, make_log_rows(line("view", ms=5, iid="hot")))
    main(["stream", "matches", str(tmp_path / "inbox"), job.output_dir])
    assert collect_sorted_rows(job.close().groupBy("wait_ms").count()) == [(5, 200)]


@pytest.mark.parametrize("codes", [("impression", "view"), ("view", "impression")])
def test_skewed_join_key_is_spread_across_partitions(spark, codes):
    code_expr = f"if(id = 0, '{codes[0]}', '{codes[1]}') AS event_code"
    other_exprs = (
        "'hot' AS iid",
        "0L AS event_ms",
        "id AS log_offset",
        "'1' AS placement",
        "true AS is_new",
    )
    shuffle_join_settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, shuffle_join_settings):
        joined_df = matches.join_impressions_to_views(
            spark.range(9001).selectExpr(code_expr, *other_exprs)
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 3000


def test_hot_keys_are_detected_across_all_frequency_summaries(spark):
    def build_summary(row_ct, iid_expr):
        return spark.range(row_ct).agg(frequent_items_agg(expr(iid_expr))).first()[0]

    large_summary = build_summary(
        50_000, "CASE id % 50 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id) END"
    )
    summaries = [
        large_summary,
        build_summary(5, "'rare'"),
        build_summary(900, "'old flood'"),
        build_summary(0, "'none'"),
    ]
    assert sorted(find_hot_keys(summaries)) == ["hot", "old flood"]


def test_matching_scans_batch_only_to_store_and_join_it(spark, tmp_path):
    job = matches.ViewMatches(spark, str(tmp_path / "out"))
    lines = [
        line(code, ms=0, iid=i) for i in range(50) for code in ("impression", "view")
    ]
    with scanned_rows(spark) as row_counts:
        process(job, tmp_path, *lines)
    assert row_counts.count(len(lines)) == 3
    assert job.result().count() == 50


def test_views_outside_match_window_of_old_impressions_are_shuffled_once(spark):
    code_expr = "if(id < 2, 'impression', 'view') AS event_code"
    time_exprs = f"if(id = 0, 0L, {HOUR}L) AS event_ms", "id > 0 AS is_new"
    events_df = spark.range(1002).selectExpr(
        "string(id) AS iid",
        code_expr,
        "id AS log_offset",
        "'1' AS placement",
        *time_exprs,
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with shuffled_rows(spark) as row_counts:
            assert matches.join_impressions_to_views(events_df).collect() == []
    assert max(row_counts) < 1100


def test_matching_handles_malformed_lines_and_duplicate_ids_across_batches(
    spark, tmp_path
):
    job = matches.ViewMatches(spark, str(tmp_path / "out"))
    impression = line("impression", ms=0, iid="a")
    process(job, tmp_path, None, "", line("view", ms=0), line("impression", iid="a"))
    process(job, tmp_path, impression, impression, line("impression", ms=0, iid="b"))
    delays_ms = 30 * MINUTE, 30 * MINUTE + 1
    process(job, tmp_path, *((HOUR, line("view", ms=ms, iid="a")) for ms in delays_ms))
    result_df = job.close()
    assert collect_sorted_rows(result_df.select("iid", "wait_ms")) == [
        ("a", delays_ms[0])
    ] * 2 + [("b", None)]


def test_backlog_view_retracts_unmatched_impression_row(spark, tmp_path):
    job = matches.ViewMatches(spark, str(tmp_path / "out"))
    process(
        job, tmp_path, *((ms, line("impression", ms=ms, iid=ms)) for ms in (0, 5 * DAY))
    )
    assert collect_sorted_rows(job.result().select("iid", "wait_ms")) == [("0", None)]
    process(job, tmp_path, (0, line("view", ms=7, iid=0)))
    assert collect_sorted_rows(job.result().select("iid", "wait_ms")) == [("0", 7)]


def test_backlog_file_with_old_mtime_is_counted(spark, tmp_path):
    job = alarms.RejectMonitor(spark, str(tmp_path / "out"))
    for _ in range(2):
        process(job, tmp_path, (9 * DAY, line("view")))
    existing_files = set((tmp_path / "inbox").iterdir())
    write_to_inbox(job, tmp_path, make_log_rows(*["garbage"] * 3))
    for file in set((tmp_path / "inbox").iterdir()) - existing_files:
        os.utime(file, (time.time() - 9 * DAY / 1000,) * 2)
    job.catch_up(str(tmp_path / "inbox"))
    window_counts_df = job.result().groupBy("line_ct", "is_alarm").count()
    assert collect_sorted_rows(window_counts_df) == [(2, False, 6), (3, True, 6)]


def test_only_changed_totals_are_written_between_full_snapshots(spark, tmp_path):
    job = alarms.LowViewAlerts(spark, str(tmp_path / "out"))
    job.FULL_EVERY = 2
    for placements in ("a" * 19 + "bc", "b", "d", "a"):
        process(
            job,
            tmp_path,
            *(line("impression", p=placement) for placement in placements),
        )
    rows_per_batch = [
        job.read_batches("totals", job.TOTALS_SCHEMA, [batch_id]).count()
        for batch_id in range(4)
    ]
    assert rows_per_batch == [3, 1, 4, 1]
    assert collect_sorted_rows(job.result().select("placement", "imp_ct")) == [
        ("a", 20)
    ]


def test_replay_rejects_previously_used_output_dir(spark, tables, tmp_path):
    data_dir = tables(ad_log=make_log_rows("garbage"))
    alarms.stream_reject_monitor(spark, data_dir, str(tmp_path))
    with pytest.raises(FileExistsError):
        alarms.stream_reject_monitor(spark, data_dir, str(tmp_path))


def test_events_with_missing_or_out_of_range_timestamps_are_quarantined(
    spark, tables, tmp_path
):
    job = create_job(
        spark,
        rates.HourlyRates,
        tables(category_lines=make_category_rows("1,news")),
        tmp_path,
    )
    process(
        job,
        tmp_path,
        line("view", ms=0),
        line("view", ms=DAY),
        line("view"),
        line("click"),
    )
    last_offset = next(OFFSETS) - 1
    assert collect_sorted_rows(job.read_output("untimely", "log_offset bigint")) == [
        (last_offset - 2,),
        (last_offset - 1,),
    ]


def test_live_report_processes_new_files_and_expires_old_versions(
    spark, tables, tmp_path
):
    data_dir = tables(category_lines=make_category_rows("1,news", "bad"))
    job = create_job(spark, rates.LiveReport, data_dir, tmp_path)
    (tmp_path / "inbox").mkdir()
    query = job.start(job.watch(str(tmp_path / "inbox")), interval="100 milliseconds")
    try:
        for text in [line("view"), line("impression"), "garbage", line("impression")]:
            write_to_inbox(job, tmp_path, make_log_rows(text))
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result()) == [
        ("Windows/Chrome", "news", 1, 2, "50.00%")
    ]
    assert collect_sorted_rows(job.read_output("rejects", "record string")) == [
        ("garbage",)
    ]
    assert collect_sorted_rows(job.read_output("lookup_rejects", "record string")) == [
        ("bad",)
    ]
    assert len(list(tmp_path.glob("out/rates/rows-*"))) == SnapshotTable.VERSIONS_KEPT
