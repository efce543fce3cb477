"""Tests for the persisted output and rerun behavior of batch jobs. All log lines are synthetic."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import col

from sightline.catalog import discover_jobs
from sightline.operators.edits import validate_edits
from sightline.operators.event_table import EVENT_TABLE_CONFIG_KEY, EventTable
from sightline.operators.lookup import read_lookup
from sightline.plans.batch.categories import (
    REJECT_SCHEMA,
    StoredLookup,
    category_lookup_upsert,
)
from sightline.plans.batch.daily import (
    DAILY_SCHEMA,
    incremental_daily_counts,
    merge_received_days,
    publish_days,
    restate_days,
)
from sightline.plans.batch.ingest import (
    event_table_view_rate,
    ingest_log_events,
    replay_rejected_lines,
    report_received_days,
)
from sightline.plans.batch.purge import purge_invalid_traffic
from sightline.plans.records.files import split_by_event
from sightline.session import session_settings
from sightline.sources.stores import SnapshotTable
from sightline.sources.tables import read_table
from tests.builders import (
    DAY,
    at,
    make_edge_case_tables,
    line,
    make_log_rows,
    make_category_rows,
    write_tables,
)
from tests.compare import assert_matches_sql_definition, collect_sorted_rows
from tests.shuffles import scanned_rows


def test_reingesting_a_day_overwrites_only_that_partition(spark, tables, tmp_path):
    both_days = make_log_rows(
        (0, line("view", p="a")), (DAY, line("view", p="b")), (DAY, "garbage")
    )
    ingest_log_events(spark, tables(ad_log=both_days), str(tmp_path))
    second_day_dir = tables(
        ad_log=make_log_rows((DAY, line("view", p="c")), (DAY, "garbage"))
    )
    for _ in range(2):
        stored_df = ingest_log_events(spark, second_day_dir, str(tmp_path))
        assert collect_sorted_rows(stored_df.select("placement")) == [("a",), ("c",)]
    assert collect_sorted_rows(
        EventTable(spark, str(tmp_path)).rejects().select("record")
    ) == [("garbage",)]
    assert (
        tmp_path / "ad_events.parquet" / "status=event" / "received_day=2024-04-02"
    ).is_dir()


def list_day_files(folder, day):
    return sorted(folder.glob(f"**/received_day=2024-04-0{day}/*"))


def test_reingesting_a_day_removes_stale_events_and_rejects(spark, tables, tmp_path):
    table = EventTable(spark, str(tmp_path))
    for text, expected_counts in [
        ("garbage", (0, 1)),
        (line("view"), (1, 0)),
        (",,", (0, 0)),
    ]:
        ingest_log_events(spark, tables(ad_log=make_log_rows(text)), str(tmp_path))
        assert (table.events().count(), table.rejects().count()) == expected_counts


def test_report_rerun_ingests_only_new_and_changed_days(spark, tables, tmp_path):
    def run_report(*codes):
        log = make_log_rows(
            *((day * DAY, line(code)) for day, code in enumerate(codes))
        )
        data_dir = tables(ad_log=log, category_lines=make_category_rows("1,news"))
        return event_table_view_rate(spark, data_dir, str(tmp_path)).select(
            "view_ct", "imp_ct"
        )

    assert collect_sorted_rows(run_report("view", "impression")) == [(1, 1)]
    first_day_files = list_day_files(tmp_path, 1)
    assert collect_sorted_rows(run_report("view", "view", "impression")) == [(2, 1)]
    assert list_day_files(tmp_path, 1) == first_day_files != []


@pytest.mark.parametrize("ingested", [[], ["view"], ["click", "click"]])
def test_stale_event_table_does_not_cause_missing_rows(spark, tables, ingested):
    def write_log(codes):
        return tables(
            ad_log=make_log_rows(
                *((day * DAY, line(code)) for day, code in enumerate(codes))
            )
        )

    data_dir = write_log(["view"] * 3)
    ingest_log_events(spark, write_log(ingested), data_dir)
    for settings in ({}, {EVENT_TABLE_CONFIG_KEY: data_dir}):
        with session_settings(spark, settings):
            counts_df = discover_jobs()["count_by_group"](spark, data_dir)
        assert collect_sorted_rows(counts_df) == [("1", "Windows/Chrome", "view", 3)]


def test_purge_rewrites_only_affected_partitions_and_is_reversible(
    spark, tables, tmp_path
):
    bot_entry = (DAY, line("impression", uid="r", cost=70))
    log = make_log_rows((0, line("view", uid="h")), bot_entry, bot_entry)

    def run_purge(*verdicts):
        audits = [(i, at(0), "r", verdict) for i, verdict in enumerate(verdicts)]
        result_df = purge_invalid_traffic(
            spark, tables(ad_log=log, viewer_audits=audits), str(tmp_path)
        )
        return [row[2:] for row in collect_sorted_rows(result_df)]

    assert run_purge(True) == [(1, 0, 1, 0, 0), (0, 2, 0, 0, 70)]
    original_files = [list_day_files(tmp_path, day) for day in (1, 2)]
    run_purge(True, None)
    assert list_day_files(tmp_path, 2) == original_files[1]
    assert run_purge(True, False) == [(1, 0, 1, 0, 0), (2, 0, 0, 2, 0)]
    assert list_day_files(tmp_path, 1) == original_files[0]


@pytest.mark.parametrize("broadcast_bytes, scan_ct", [("10m", 3), ("-1", 4)])
def test_purge_avoids_redundant_event_scans(spark, tables, broadcast_bytes, scan_ct):
    uids = ["r"] * 30 + ["h"] * 20 + [None] * 10
    log = make_log_rows(*(line("impression", uid=uid, cost=70) for uid in uids))
    verdicts = [("r", True), ("r", True), ("r", None), ("h", False), (None, True)]
    audits = [(i, at(0), *verdict) for i, verdict in enumerate(verdicts)]
    data_dir = tables(ad_log=log, viewer_audits=audits)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        with scanned_rows(spark) as row_counts:
            result_df = purge_invalid_traffic(spark, data_dir)
    assert row_counts.count(len(log)) == scan_ct
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [(30, 30, 0, 30, 70)]


def test_purge_resumes_after_log_with_no_events(spark, tables, tmp_path):
    entries = [None, "", (DAY, line("view", uid="r"))]
    for line_ct, expected_counts in [(0, []), (2, []), (3, [(0, 1)])]:
        data_dir = tables(
            ad_log=make_log_rows(*entries[:line_ct]),
            viewer_audits=[(0, at(0), "r", True)],
        )
        result_df = purge_invalid_traffic(spark, data_dir, str(tmp_path))
        assert (
            collect_sorted_rows(result_df.select("kept_ct", "purged_ct"))
            == expected_counts
        )


@pytest.fixture(scope="module")
def ingested_dir(spark, awkward_dir, tmp_path_factory):
    """Return a directory of edge-case tables with events ingested and an empty raw log."""
    rows_by_table = make_edge_case_tables() | {"ad_log": []}
    data_dir = write_tables(tmp_path_factory.mktemp("ingested"), **rows_by_table)
    ingest_log_events(spark, awkward_dir, data_dir)
    return data_dir


@pytest.mark.parametrize(
    "name",
    [
        "filter_event",
        "daily_view_rate_trend",
        "screen_time_by_format",
        "campaign_viewable_cost",
        "campaign_viewer_reach",
    ],
)
def test_jobs_reading_event_table_match_sql_definition(
    spark, awkward_dir, ingested_dir, name
):
    job = discover_jobs()[name]
    with session_settings(spark, {EVENT_TABLE_CONFIG_KEY: ingested_dir}):
        assert_matches_sql_definition(job, job(spark, ingested_dir), awkward_dir)


def test_report_excludes_days_outside_date_range(spark, tables, tmp_path):
    log = [
        (day * DAY, line(code)) for day in range(4) for code in ("view", "impression")
    ]
    data_dir = tables(
        ad_log=make_log_rows(*log), category_lines=make_category_rows("1,news")
    )
    ingest_log_events(spark, data_dir, str(tmp_path))
    events_df = EventTable(spark, str(tmp_path)).events()
    date_range = date(2024, 4, 2), date(2024, 4, 3)
    report_df = report_received_days(
        events_df, read_lookup(spark, data_dir), *date_range
    )
    assert collect_sorted_rows(report_df) == [
        ("Windows/Chrome", "news", 2, 2, "100.00%")
    ]


def test_unrecovered_lines_stay_in_quarantine_unchanged(spark, tables, tmp_path):
    data_dir = tables(
        ad_log=make_log_rows(
            line("view", agent="A (B, C) D"), " p=1,,junk", line("view")
        )
    )
    recovered_df = replay_rejected_lines(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(recovered_df) == [
        (0, "1", "A (B, C) D", "view", "Other")
    ]
    unrecovered_df = spark.read.parquet(str(tmp_path / "unrecovered"))
    assert collect_sorted_rows(unrecovered_df.select("log_offset", "record")) == [
        (1, " p=1,,junk")
    ]


def test_split_by_event_partitions_output_by_branch(spark, tables, tmp_path):
    data_dir = tables(ad_log=make_log_rows(*map(line, ["view", "impression", "click"])))
    split_by_event(spark, data_dir, str(tmp_path / "out"))
    partition_dirs = {
        path.name for path in (tmp_path / "out").iterdir() if path.is_dir()
    }
    assert partition_dirs == {"branch=view", "branch=impression"}


def test_daily_counts_resume_and_skip_already_merged_days(spark, awkward_dir, tmp_path):
    log_df = read_table(spark, awkward_dir, "ad_log")
    lookup = read_lookup(spark, awkward_dir)
    for days in ([1, 8], [8, 2], [8, 2]):
        table = SnapshotTable(spark, str(tmp_path), DAILY_SCHEMA)
        merge_received_days(table, log_df, lookup, [date(2024, 4, day) for day in days])
    assert sorted(table.note["received_days"]) == [
        "2024-04-01",
        "2024-04-02",
        "2024-04-08",
    ]
    result_df = incremental_daily_counts(spark, awkward_dir, str(tmp_path), batch_ct=2)
    assert_matches_sql_definition(incremental_daily_counts, result_df, awkward_dir)


def test_daily_counts_include_lines_appended_between_runs(spark, tables, tmp_path):
    for line_ct in (1, 6, 6):
        log = make_log_rows(*[line("impression", ms=0)] * line_ct)
        data_dir = tables(ad_log=log, category_lines=make_category_rows("1,news"))
        counts_df = incremental_daily_counts(spark, data_dir, str(tmp_path))
        assert collect_sorted_rows(counts_df.select("imp_ct")) == [(line_ct,)]
    assert len(list(tmp_path.glob("commits/*.json"))) == 2


def test_restate_rewrites_only_changed_partitions(spark, tmp_path):
    schema = "event_day date, category string, view_ct bigint, imp_ct bigint"
    unchanged_day = date(2024, 4, 1)
    changed_day = date(2024, 4, 2)
    unchanged_rows = [(unchanged_day, "news", 1, 2), (changed_day, "news", 1, 2)]
    publish_days(
        spark.createDataFrame([*unchanged_rows, (changed_day, None, 1, 4)], schema),
        str(tmp_path),
    )
    original_files = sorted((tmp_path / f"event_day={unchanged_day}").iterdir())

    current_df = spark.createDataFrame(
        [*unchanged_rows, (changed_day, None, 2, 4)], schema
    )
    changes_df = restate_days(current_df, str(tmp_path))
    assert collect_sorted_rows(changes_df) == [
        (changed_day, None, 1, 4, "25.00%", 2, 4, "50.00%")
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)).select(*current_df.columns)
    ) == collect_sorted_rows(current_df)
    assert sorted((tmp_path / f"event_day={unchanged_day}").iterdir()) == original_files
    assert collect_sorted_rows(restate_days(current_df, str(tmp_path))) == []


def test_merge_handles_out_of_order_and_duplicate_edits(spark, awkward_dir, tmp_path):
    edits_df = validate_edits(
        read_table(spark, awkward_dir, "category_changes")
    ).accepted
    change_ids = random.Random(3).sample(range(70), 70)
    stored_lookup = StoredLookup(spark, str(tmp_path))
    stored_lookup.load(read_lookup(spark, awkward_dir))
    for batch_ids in (
        change_ids[:20],
        change_ids[20:45],
        change_ids[45:],
        change_ids[10:30],
    ):
        stored_lookup.merge(edits_df.filter(col("change_id").isin(batch_ids)))
    assert_matches_sql_definition(
        category_lookup_upsert, stored_lookup.current(), awkward_dir
    )


def test_upsert_is_idempotent_for_lookup_and_quarantine(spark, awkward_dir, tmp_path):
    def run_upsert():
        lookup = collect_sorted_rows(
            category_lookup_upsert(spark, awkward_dir, str(tmp_path))
        )
        quarantine = SnapshotTable(spark, str(tmp_path / "rejects"), REJECT_SCHEMA)
        return lookup, collect_sorted_rows(quarantine.read())

    lookup, rejects = run_upsert()
    assert {reject[0] for reject in rejects} == {"category", "edit"}
    assert run_upsert() == (lookup, rejects)
