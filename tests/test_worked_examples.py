"""Tests that compare job output with hand-calculated results. All log lines are synthetic."""

from datetime import date

from sightline.catalog import discover_jobs
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    START_MS,
    at,
    line,
    make_log_rows,
    make_category_rows,
)
from tests.compare import collect_sorted_rows

JOBS = discover_jobs()
CREATIVES = [("a", "spring", "box", 1, 1), ("v", "spring", "video", 1, 1)]


def hours_since_start_sql(column_name):
    return f"(unix_millis({column_name}) - {START_MS}) DIV {HOUR}"


def test_category_history(spark, tables):
    edits = [
        (1, at(HOUR), "1", "set", "news"),
        (2, at(2 * HOUR), "1", "set", "overruled"),
        (3, at(2 * HOUR), "1", "delete", None),
        (4, at(3 * HOUR), "1", "set", None),
        (5, at(4 * HOUR), "1", "Set", "invalid"),
    ]
    data_dir = tables(
        category_lines=make_category_rows("1,news", "1,sport"), category_changes=edits
    )
    history_df = JOBS["category_history"](spark, data_dir)
    periods_df = history_df.selectExpr(
        "category",
        hours_since_start_sql("valid_from"),
        hours_since_start_sql("valid_to"),
    )
    assert collect_sorted_rows(periods_df) == [
        (None, 3, None),
        ("news", None, 2),
        ("sport", None, 1),
    ]


def test_cube_totals_count_each_event_once(spark, tables):
    log = make_log_rows(
        line("view"), line("impression"), line("impression", agent="Linux Chrome")
    )
    data_dir = tables(
        ad_log=log, category_lines=make_category_rows("1,news", "1,news", "1,")
    )
    assert collect_sorted_rows(
        JOBS["view_rate_cube"](spark, data_dir).filter("total_code IN (3, 6, 7)")
    ) == [
        (3, "Linux", None, None, 0, 1, "0.00%"),
        (3, "Windows", None, None, 1, 1, "100.00%"),
        (6, None, None, None, 1, 2, "50.00%"),
        (6, None, None, "news", 1, 2, "50.00%"),
        (7, None, None, None, 1, 2, "50.00%"),
    ]


def test_weekly_change_decomposes_into_mix_and_rate_effects(spark, tables):
    traffic = [(0, "Windows Chrome", 1, 2), (0, "-", 2, 2), (7, "Windows Chrome", 1, 4)]
    log = [
        line(code, agent=agent, ms=day * DAY)
        for day, agent, view_ct, imp_ct in traffic
        for code in ["view"] * view_ct + ["impression"] * imp_ct
    ]
    assert collect_sorted_rows(
        JOBS["weekly_rate_change_drivers"](spark, tables(ad_log=make_log_rows(*log)))
    ) == [
        (date(2024, 4, 8), "Other", 0.0, 1.0, -0.5, 0.0),
        (date(2024, 4, 8), "Windows/Chrome", 1.0, 0.25, 0.1875, -0.1875),
    ]


def test_frequency_buckets_tenth_and_later_impressions_together(spark, tables):
    log = [line("impression", ms=i * HOUR, iid=i, uid="u", c="a") for i in range(12)]
    log += [line("view", ms=30 * MINUTE + 1, iid=0), line("view", ms=11 * HOUR, iid=11)]
    log += [
        line(code, ms=0, iid="x", uid="w", c="a") for code in ("impression", "view")
    ]
    rates_df = JOBS["view_rate_by_frequency"](
        spark, tables(ad_log=make_log_rows(*log), creatives=CREATIVES)
    )
    middle_buckets = [("box", frequency, 1, 0, 1, 0.0) for frequency in range(2, 10)]
    assert collect_sorted_rows(rates_df) == [
        ("box", 1, 2, 1, 2, 0.5),
        *middle_buckets,
        ("box", 10, 3, 1, 1, 1 / 3),
    ]


def test_collector_gap_exceeds_one_hour_and_excludes_endpoints(spark, tables):
    arrivals = [("a", 0), ("a", 1), ("a", 3), ("b", 1), ("b", 2), ("b", 2), ("b", 3)]
    log = [
        (offset, collector, at(hour * HOUR), "")
        for offset, (collector, hour) in enumerate(arrivals)
    ]
    gaps_df = JOBS["collector_silences"](spark, tables(ad_log=log))
    columns = (
        "collector",
        hours_since_start_sql("silent_from"),
        hours_since_start_sql("silent_until"),
        "other_line_ct",
    )
    assert collect_sorted_rows(gaps_df.selectExpr(*columns)) == [("a", 1, 3, 2)]


def test_reports_repair_split_user_agents_and_deduplicate_retries(spark, tables):
    split_agent_line = line("view", agent="Windows (KHTML, like Gecko) Chrome")
    log = make_log_rows(
        split_agent_line,
        line("view"),
        *[line("impression")] * 3,
        line("impression", iid="other"),
    )
    data_dir = tables(ad_log=log, category_lines=make_category_rows("1,news"))
    repaired_df = JOBS["repaired_view_rate_report"](spark, data_dir)
    assert collect_sorted_rows(repaired_df) == [
        ("Windows/Chrome", "news", 2, 4, 1, 0, "50.00%")
    ]
    deduplicated_df = JOBS["view_rate_without_retries"](spark, data_dir)
    assert collect_sorted_rows(deduplicated_df) == [
        ("Windows/Chrome", "news", 1, 2, 0, 2, "50.00%")
    ]


def test_video_requires_two_seconds_to_be_billable(spark, tables):
    log = [
        f"{line('view', c=creative_id, pos='top')},ms={ms}"
        for creative_id in "av"
        for ms in (1000, 2000, "-")
    ]
    screen_time_df = JOBS["screen_time_by_format"](
        spark, tables(ad_log=make_log_rows(*log), creatives=CREATIVES)
    )
    assert collect_sorted_rows(screen_time_df) == [
        ("box", "top", 3, 2, 2, 1500.0),
        ("video", "top", 3, 2, 1, 1500.0),
    ]


def test_cookies_sharing_an_account_count_as_one_viewer(spark, tables):
    log = [line("impression", c="a", uid=uid) for uid in "xxyz"]
    log += [line("click", uid=uid, acct="kim") for uid in "xy"]
    reach_df = JOBS["campaign_viewer_reach"](
        spark, tables(ad_log=make_log_rows(*log), creatives=CREATIVES)
    )
    assert collect_sorted_rows(reach_df) == [("spring", 4, 3, 2)]


def test_large_rates_use_shortest_decimal_representation(spark, tables):
    claimed_views = ["2e21", "-1.25e30", "0.03125", "1e307"]
    claims = [
        (i, at(0), None, None, views, "1") for i, views in enumerate(claimed_views)
    ]
    rates = [
        rate
        for _, rate in collect_sorted_rows(
            JOBS["rate_percent"](spark, tables(publisher_claims=claims))
        )
    ]
    assert rates == [f"2{'0' * 23}.00%", f"-125{'0' * 30}.00%", "3.13%", None]


def test_export_preserves_byte_order_mark_in_id(spark, tables):
    log = make_log_rows(line("view", p="﻿8"), line("impression", p="﻿8"))
    data_dir = tables(ad_log=log, category_lines=make_category_rows("﻿8,news"))
    assert JOBS["sink_delimited"](spark, data_dir).first()[0] == "﻿8"


def test_rejects_are_located_by_byte_offset(spark, tables):
    log = make_log_rows("﻿,,", "p=é", "", ' a\t"b\\', (DAY, "p=1"), (DAY, ""))
    data_dir = tables(ad_log=log, category_lines=make_category_rows("﻿1,news", "bad"))
    rejects_df = JOBS["locate_rejected_lines"](spark, data_dir)
    assert collect_sorted_rows(
        rejects_df.selectExpr("stage", "day(received_day)", "byte_offset", "record")
    ) == [
        ("category", None, 10, "bad"),
        ("log", 1, 0, "﻿,,"),
        ("log", 1, 11, ""),
        ("log", 1, 12, ' a\t"b\\'),
        ("log", 2, 4, ""),
    ]
