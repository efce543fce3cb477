"""Tests comparing sketch estimates and sampling with exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from sightline.plans.audience.reach import (
    approx_category_overlap,
    approx_rolling_reach,
    approx_segment_reach,
)
from sightline.plans.audits.agents import approx_heavy_agents
from sightline.plans.audits.collectors import approx_arrival_delay_quantiles
from sightline.plans.records.files import sample_whole_impressions
from sightline.sources.tables import read_table
from tests.builders import DAY, line, make_log_rows, make_category_rows, write_tables
from tests.compare import collect_sorted_rows, query_expected_rows


@pytest.fixture(scope="module")
def crowd_dir(tmp_path_factory):
    """Write synthetic data with more distinct users and user agents than a sketch holds exactly."""
    audiences = {"1": range(90_000), "2": range(60_000, 110_000), "3": range(10)}

    def make_user_agent(uid):
        return next(
            (f"one in {n}" for n in (199, 260, 7) if uid % n == 0), f"rare {uid}"
        )

    entries = [
        (
            uid * uid % DAY,
            line(
                "impression",
                placement,
                make_user_agent(uid),
                ms=uid % 2 * 6 * DAY,
                uid=uid,
            ),
        )
        for placement, audience in audiences.items()
        for uid in audience
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowd"),
        ad_log=make_log_rows(*entries),
        category_lines=make_category_rows("1,news", "2,sport", "3,pets"),
    )


@pytest.fixture(params=["awkward_dir", "crowd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def paired(result_df, exact, n_keys=2):
    """Assert that both results have the same keys and return (estimated, exact) value pairs."""
    exact = {row[:n_keys]: row[n_keys:] for row in exact}
    rows = collect_sorted_rows(result_df)
    assert (
        exact
        and len(rows) == len(exact)
        and {row[:n_keys] for row in rows} == set(exact)
    )
    return [(row[n_keys:], exact[row[:n_keys]]) for row in rows]


def test_segment_reach(spark, data_dir):
    exact = query_expected_rows(
        data_dir,
        """SELECT clean_ua, category,
                  count(DISTINCT uid) FILTER (is_imp), count(DISTINCT uid) FILTER (is_view)
           FROM pairs WHERE uid IS NOT NULL GROUP BY ALL""",
    )
    for estimates, counts in paired(approx_segment_reach(spark, data_dir), exact):
        assert estimates == pytest.approx(counts, rel=0.05)


def test_rolling_reach(spark, data_dir):
    exact = query_expected_rows(
        data_dir,
        """SELECT *, (SELECT count(DISTINCT uid) FROM pairs
                      WHERE is_imp AND category IS NOT DISTINCT FROM days.category
                        AND days.event_day - event_day BETWEEN 0 AND 6)
           FROM (SELECT category, event_day, count(*), count(DISTINCT uid) FROM pairs
                 WHERE is_imp AND uid IS NOT NULL AND event_day IS NOT NULL GROUP BY ALL) days""",
    )
    for estimates, counts in paired(approx_rolling_reach(spark, data_dir), exact):
        assert estimates[0] == counts[0]
        assert estimates == pytest.approx(counts, rel=0.05)


def test_category_overlap(spark, data_dir):
    audiences = query_expected_rows(
        data_dir,
        """SELECT category, list(uid) FROM pairs
           WHERE is_imp AND uid IS NOT NULL AND category IS NOT NULL GROUP BY ALL""",
    )
    exact = [
        (a, b, len({*uids_a, *uids_b}), len({*uids_a} & {*uids_b}))
        for a, uids_a in audiences
        for b, uids_b in audiences
        if a < b
    ]
    for estimates, counts in paired(approx_category_overlap(spark, data_dir), exact):
        assert estimates == pytest.approx(counts, abs=0.05 * counts[0])
        assert 0 <= estimates[1] <= estimates[0]


def test_delay_quantiles(spark, data_dir):
    exact = query_expected_rows(
        data_dir,
        """SELECT collector, list_sort(list(epoch_us(received_at) // 1000 - event_ms))
           FROM ad_events WHERE event_ms IS NOT NULL GROUP BY ALL""",
    )
    for actual, (delays,) in paired(
        approx_arrival_delay_quantiles(spark, data_dir), exact, 1
    ):
        assert actual[:2] == (len(delays), bisect_left(delays, 0))
        for quantile, value in zip((0.5, 0.95, 0.99), actual[2:]):
            assert value in delays
            assert bisect_left(delays, value) <= (quantile + 0.002) * len(delays)
            assert bisect_right(delays, value) >= (quantile - 0.002) * len(delays)


def test_heavy_agents(spark, data_dir):
    exact = query_expected_rows(
        data_dir, "SELECT user_agent, clean_ua, count(*) FROM ad_events GROUP BY ALL"
    )
    counts = {row[:2]: row[2] for row in exact}
    total = sum(counts.values())
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(approx_heavy_agents(spark, data_dir))
    }
    assert {agent for agent, count in counts.items() if count >= 0.005 * total} <= set(
        estimates
    )
    for agent, estimate in estimates.items():
        assert counts[agent] >= 0.004 * total
        assert estimate == pytest.approx(counts[agent], abs=0.0005 * total)


def test_samples_ten_percent_of_impressions_with_all_events_unchanged(
    spark, medium_dir, tmp_path
):
    sample = collect_sorted_rows(
        sample_whole_impressions(spark, medium_dir, str(tmp_path))
    )
    events = query_expected_rows(
        medium_dir, "SELECT log_offset, iid, event_code, clean_ua FROM ad_events"
    )
    sampled_iids = {row[1] for row in sample}
    n_impressions = len({row[1] for row in events})
    assert None not in sampled_iids
    assert abs(len(sampled_iids) - n_impressions / 10) <= 1.5 * math.sqrt(n_impressions)
    assert sample == sorted(row for row in events if row[1] in sampled_iids)

    written_df, source_df = (
        read_table(spark, str(folder), "ad_log") for folder in (tmp_path, medium_dir)
    )
    assert written_df.exceptAll(source_df).isEmpty()
    assert collect_sorted_rows(sample_whole_impressions(spark, str(tmp_path))) == sample
