"""Tests for model optimality, holdout accuracy and data leakage. Log lines are synthetic."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from sightline.models import categories, drop_causes
from sightline.models.agent_families import agent_family_discovery
from sightline.models.categories import placement_category_prediction
from sightline.models.drop_causes import view_rate_drop_causes
from sightline.models.effects import placement_agent_effects
from sightline.models.forecast import category_impression_forecast
from sightline.models.robots import invalid_viewer_model
from sightline.models.segments import AUDIENCE_SYSTEMS, placement_audience_segments
from sightline.models.smoothing import (
    PRIOR_BOUNDS,
    fit_beta_prior,
    smoothed_placement_rates,
)
from sightline.models.view_probability import view_probability_model
from tests.builders import (
    DAY,
    at,
    make_edge_case_tables,
    line,
    make_log_rows,
    make_category_rows,
)
from tests.compare import collect_sorted_rows, query_expected_rows
from tests.shuffles import shuffled_rows


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_maximizes_likelihood(counts, alpha, beta):
    def log_likelihood(a, b):
        def log_beta(x, y):
            return math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)

        return sum(log_beta(k + a, n - k + b) - log_beta(a, b) for n, k in counts)

    grid = np.geomspace(*PRIOR_BOUNDS, num=25)
    perturbations = (0.999, 1, 1.001)
    candidates = [(a, b) for a in grid for b in grid]
    candidates += [
        np.clip((alpha * x, beta * y), *PRIOR_BOUNDS)
        for x in perturbations
        for y in perturbations
    ]
    assert PRIOR_BOUNDS[0] <= min(alpha, beta) <= max(alpha, beta) <= PRIOR_BOUNDS[1]
    assert (
        log_likelihood(alpha, beta)
        >= max(log_likelihood(*candidate) for candidate in candidates) - 1e-8
    )


def test_smoothed_rates_use_maximum_likelihood_prior(spark, data_dir):
    rows = collect_sorted_rows(smoothed_placement_rates(spark, data_dir))
    counts_sql = "SELECT placement, count(*), count(*) FILTER (is_viewed) FROM showings GROUP BY ALL"
    assert [row[:3] for row in rows] == sorted(
        query_expected_rows(data_dir, counts_sql)
    )
    ((alpha, beta),) = {row[3:5] for row in rows}
    assert_maximizes_likelihood([row[1:3] for row in rows], alpha, beta)
    for _, shown, viewed, _, _, rate in rows:
        assert rate == pytest.approx((viewed + alpha) / (shown + alpha + beta))


@pytest.mark.parametrize(
    "counts",
    [
        pytest.param([(5, 0), (9, 0)], id="never seen"),
        pytest.param([(4, 4), (6, 0)], id="all or nothing"),
        pytest.param([(100, 30)] * 3, id="all alike"),
        pytest.param([(1, 1)], id="single"),
        pytest.param([(900, 450)] * 2 + [(3, 0)] * 6, id="large against small"),
    ],
)
def test_fit_beta_prior_handles_extreme_counts(spark, counts):
    counts_df = spark.createDataFrame(counts, "shown int, viewed int")
    assert_maximizes_likelihood(counts, *fit_beta_prior(counts_df, "viewed", "shown"))


def test_effects_satisfy_fixed_point_equations(spark, data_dir):
    cells = query_expected_rows(
        data_dir,
        """SELECT placement, clean_ua, count(*) FILTER (is_view), count(*) FILTER (is_imp) AS imp_ct
           FROM ad_events GROUP BY ALL HAVING imp_ct > 0""",
    )
    effects = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(placement_agent_effects(spark, data_dir))
    }
    overall_rate = sum(cell[2] for cell in cells) / sum(cell[3] for cell in cells)
    totals = defaultdict(lambda: np.zeros(3))
    for placement, agent, views, imps in cells:
        effect_keys = ("placement", placement), ("agent", agent)
        for effect_key, other_key in (effect_keys, effect_keys[::-1]):
            totals[effect_key] += (
                views,
                imps,
                overall_rate * imps * effects[other_key][2],
            )
    assert set(effects) == set(totals)
    for key, (views, imps, expected_views) in totals.items():
        factor = (views + 10) / (expected_views + 10)
        assert effects[key] == pytest.approx((views, imps, factor), rel=1e-10)


def test_view_probabilities_outperform_base_rate(spark, medium_dir):
    predictions = collect_sorted_rows(view_probability_model(spark, medium_dir))
    holdout_sql = (
        "SELECT log_offset, is_viewed FROM showings WHERE received_day >= '2024-04-22'"
    )
    assert [row[:2] for row in predictions] == sorted(
        query_expected_rows(medium_dir, holdout_sql)
    )
    base_rate_sql = (
        "SELECT avg(is_viewed::INT) FROM showings WHERE received_day < '2024-04-22'"
    )
    ((base_rate,),) = query_expected_rows(medium_dir, base_rate_sql)
    _, viewed, probabilities = np.array(predictions).T

    def log_loss(probability):
        return -np.log(np.where(viewed, probability, 1 - probability)).mean()

    assert log_loss(probabilities) <= 0.96 * log_loss(base_rate)
    assert probabilities.mean() == pytest.approx(viewed.mean(), abs=0.05)


def test_view_probabilities_do_not_leak_holdout_labels(spark, awkward_dir, tables):
    table_rows = make_edge_case_tables()
    log = [
        row
        for row in table_rows.pop("ad_log")
        if row[2] < at(21 * DAY) or "=view" not in row[3]
    ]
    baseline = collect_sorted_rows(view_probability_model(spark, awkward_dir))
    masked = collect_sorted_rows(
        view_probability_model(spark, tables(ad_log=log, **table_rows))
    )
    assert any(row[1] for row in baseline) and all(0 < row[2] < 1 for row in baseline)
    assert {row[0]: row[2] for row in masked} == pytest.approx(
        {row[0]: row[2] for row in baseline}
    )


def test_view_probabilities_without_training_data(spark, tables):
    log = make_log_rows((22 * DAY, line("impression", ms=22 * DAY, iid="a")))
    assert collect_sorted_rows(view_probability_model(spark, tables(ad_log=log))) == [
        (0, False, 0.5)
    ]


def test_predicts_categories_from_page_urls(spark, medium_dir):
    rows = collect_sorted_rows(placement_category_prediction(spark, medium_dir))
    labels_sql = """SELECT placement, CASE count(DISTINCT category) WHEN 1 THEN min(category) END
               FROM ad_events LEFT JOIN lookup_rows USING (placement) WHERE is_imp GROUP BY 1"""
    assert [row[:2] for row in rows] == sorted(
        query_expected_rows(medium_dir, labels_sql)
    )
    assert all(row[2] is not None and 0 <= row[3] <= 1 for row in rows)
    assert np.mean([row[1] == row[2] for row in rows if row[1] is not None]) >= 0.4


def test_category_prediction_does_not_leak_own_label(spark, tables):
    pages = {"1": "x/cats", "2": "x/cats", "3": "x/goals", "4": None}
    log = make_log_rows(
        *(line("impression", p=placement, ref=ref) for placement, ref in pages.items())
    )

    def predict(*lookup_lines):
        data_dir = tables(ad_log=log, category_lines=make_category_rows(*lookup_lines))
        return {
            row[0]: row[2:]
            for row in collect_sorted_rows(
                placement_category_prediction(spark, data_dir)
            )
        }

    unlabeled_prediction = predict("2,pets", "3,sport")["1"]
    assert unlabeled_prediction[0] == "pets"
    assert predict("1,sport", "2,pets", "3,sport")["1"] == pytest.approx(
        unlabeled_prediction
    )
    assert predict("1,pets") == {
        "1": (None, None),
        **dict.fromkeys("234", ("pets", 1.0)),
    }


def test_predictions_match_reference_naive_bayes(spark, tables):
    rng = random.Random(8)
    pages = {str(i): {"", "www", *rng.sample("abcdefghijklmnop", 3)} for i in range(40)}
    labels = {placement: rng.choice("WXYZ") for placement in list(pages)[:30]}
    log = make_log_rows(
        *(
            line("impression", p=placement, ref="/".join(page))
            for placement, page in pages.items()
        )
    )
    data_dir = tables(
        ad_log=log, category_lines=make_category_rows(*map(",".join, labels.items()))
    )
    vocab_size = len(set().union(*pages.values()))
    for placement, _, predicted, confidence in collect_sorted_rows(
        placement_category_prediction(spark, data_dir)
    ):
        scores = []
        for category in "WXYZ":
            train_placements = [
                other
                for other in labels
                if other != placement and labels[other] == category
            ]
            word_counts = Counter(
                word for other in train_placements for word in pages[other]
            )
            word_probs = [
                (word_counts[w] + 0.05) / (word_counts.total() + 0.05 * vocab_size)
                for w in pages[placement]
            ]
            scores.append(math.prod(word_probs) ** (len(word_probs) ** -0.5))
        assert scores["WXYZ".index(predicted)] == pytest.approx(max(scores))
        assert confidence == pytest.approx(max(scores) / sum(scores))


def test_common_words_do_not_shuffle_every_placement_category_pair(
    spark, tables, monkeypatch
):
    rng = random.Random(9)
    pages = ["/".join(rng.sample("abcdefghijkl", 3)) for _ in range(2000)]
    log = make_log_rows(
        *(line("impression", p=i, ref=page) for i, page in enumerate(pages))
    )
    lookup = make_category_rows(*(f"{i},topic {i % 200}" for i in range(1800)))
    data_dir = tables(ad_log=log, category_lines=lookup)
    with shuffled_rows(spark) as shuffle_counts:
        rows = collect_sorted_rows(placement_category_prediction(spark, data_dir))
    assert sum(shuffle_counts) < 50 * len(pages)

    monkeypatch.setattr(categories, "SHARED_CELLS", 5 * 200)
    joined_rows = collect_sorted_rows(placement_category_prediction(spark, data_dir))
    assert [row[:3] for row in joined_rows] == [row[:3] for row in rows]
    assert [row[3] for row in joined_rows] == pytest.approx([row[3] for row in rows])


def test_bots_score_higher_than_humans(spark, medium_dir):
    rows = collect_sorted_rows(invalid_viewer_model(spark, medium_dir))
    bot_scores = np.array(
        [score for *_, is_invalid, score in rows if is_invalid is True]
    )
    human_scores = np.array(
        [score for *_, is_invalid, score in rows if is_invalid is False]
    )
    assert (np.sign(bot_scores[:, None] - human_scores).mean() + 1) / 2 >= 0.8


def test_invalid_viewer_score_does_not_leak_own_label(spark, awkward_dir, tables):
    before = collect_sorted_rows(invalid_viewer_model(spark, awkward_dir))
    labels_sql = """SELECT uid, count(*), (SELECT arg_max(is_invalid, (audited_at, audit_id))
                                         FROM viewer_audits WHERE uid = ad_events.uid)
                  FROM ad_events WHERE uid IS NOT NULL GROUP BY uid"""
    assert [row[:3] for row in before] == sorted(
        query_expected_rows(awkward_dir, labels_sql)
    )
    assert all(0 <= row[3] <= 1 for row in before)

    uid, event_ct, is_invalid, score = next(row for row in before if row[2] is not None)
    table_rows = make_edge_case_tables()
    table_rows["viewer_audits"].append((999, at(DAY), uid, not is_invalid))
    after = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            invalid_viewer_model(spark, tables(**table_rows))
        )
    }
    assert after[uid] == (event_ct, not is_invalid, pytest.approx(score))


def test_segments_are_compact_and_assign_placements_to_nearest_centroid(
    spark, data_dir
):
    os_sql = "SELECT placement, list(split_part(clean_ua, '/', 1)) FROM ad_events WHERE is_imp"
    audiences = sorted(query_expected_rows(data_dir, f"{os_sql} GROUP BY placement"))
    rows = collect_sorted_rows(placement_audience_segments(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (placement, len(os_names)) for placement, os_names in audiences
    ]

    counts = np.array(
        [
            [os_names.count(name) for name in AUDIENCE_SYSTEMS]
            for _, os_names in audiences
        ]
    )
    profiles = counts / counts.sum(axis=1, keepdims=True)
    segments, distances = np.array([row[2:] for row in rows]).T
    centroids = {
        segment: profiles[segments == segment].mean(axis=0) for segment in set(segments)
    }
    centroid_dists = {
        segment: np.linalg.norm(profiles - centroid, axis=1)
        for segment, centroid in centroids.items()
    }
    assert set(segments) == {1, 2, 3, 4, 5}
    assert distances == pytest.approx(
        [centroid_dists[segment][row] for row, segment in enumerate(segments)]
    )
    assert (
        np.mean(distances <= np.min(list(centroid_dists.values()), axis=0) + 1e-9)
        >= 0.95
    )
    assert (distances**2).sum() <= 0.55 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_identical_profiles_share_a_segment(spark, tables):
    log = make_log_rows(*(line("impression", p=placement) for placement in "abb"))
    segments_df = placement_audience_segments(spark, tables(ad_log=log))
    assert collect_sorted_rows(segments_df) == [("a", 1, 1, 0.0), ("b", 2, 1, 0.0)]


def test_forecast_outperforms_daily_mean_at_high_volume(spark, large_dir):
    daily_counts = Counter(
        query_expected_rows(
            large_dir, "SELECT category, received_day FROM pairs WHERE is_imp"
        )
    )
    train_totals = Counter(
        category
        for category, day in daily_counts.elements()
        if day <= date(2024, 4, 21)
    )
    rows = collect_sorted_rows(category_impression_forecast(spark, large_dir))
    holdout_keys = [
        (category, date(2024, 4, day))
        for category in train_totals
        for day in range(22, 29)
    ]
    assert {row[:2]: row[2] for row in rows} == {
        key: daily_counts[key] for key in holdout_keys
    }
    abs_error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    assert abs_error <= 0.8 * sum(
        abs(actual - train_totals[name] / 21) for name, _, actual, _ in rows
    )


def test_forecast_captures_weekly_seasonality_without_leakage(spark, tables):
    volumes = {day: 30 if day % 7 == 0 else 10 for day in range(21)} | {21: 500}
    log = [
        (day * DAY, line("impression"))
        for day, count in volumes.items()
        for _ in range(count)
    ]
    data_dir = tables(
        ad_log=make_log_rows(*log), category_lines=make_category_rows("1,")
    )
    rows = collect_sorted_rows(category_impression_forecast(spark, data_dir))
    assert [row[2] for row in rows] == [500, *[0] * 6]
    assert [row[3] for row in rows] == pytest.approx([30, *[10] * 6])


def test_detects_each_injected_rate_drop_once(spark, tables):
    rng = random.Random(5)
    log = []
    for _ in range(16_000):
        day, geo, creative = (
            rng.randrange(8),
            rng.choice(["n", "s", None]),
            rng.choice("abcd"),
        )
        agent = rng.choice(
            ["Windows Chrome/30", "Linux Chrome/30", "Windows Firefox/2"]
        )
        is_affected = (agent, geo, day // 2) == ("Linux Chrome/30", "n", 1)
        is_affected |= (creative, day) == ("c", 6)
        codes = ["impression", "view"][
            : 1 + (rng.random() < (0.05 if is_affected else 0.6))
        ]
        log += [
            line(code, agent=agent, ms=day * DAY, geo=geo, c=creative) for code in codes
        ]
    causes_df = view_rate_drop_causes(
        spark, tables(ad_log=make_log_rows(*log, line("view"), ""))
    )
    assert collect_sorted_rows(
        causes_df.select("segment", "first_day", "last_day")
    ) == [
        ("clean_ua=Linux/Chrome & geo=n", date(2024, 4, 3), date(2024, 4, 4)),
        ("creative=c", date(2024, 4, 7), date(2024, 4, 7)),
    ]
    for cause in causes_df.collect():
        assert cause.lost_views == pytest.approx(0.55 * cause.imp_ct, rel=0.1)


@pytest.mark.parametrize(
    "cause",
    [
        {"placement": "7"},
        {"creative": "small"},
        {"clean_ua": "Other", "creative": "a", "geo": "n"},
    ],
    ids=["one of 250 placements", "a small creative", "three conditions"],
)
def test_detects_rate_drops_in_small_segments(spark, tables, cause):
    rng = random.Random(6)
    log = []
    for i in range(50_000):
        day, agent = rng.randrange(8), rng.choice(["Other", "Linux/Opera"])
        creative = "small" if i < 200 else rng.choice("abc")
        dimensions = {
            "placement": str(i % 250),
            "creative": creative,
            "geo": rng.choice("nsw"),
        }
        is_affected = (
            day >= 4 and cause.items() <= (dimensions | {"clean_ua": agent}).items()
        )
        log_fields = {
            "p": dimensions["placement"],
            "geo": dimensions["geo"],
            "c": creative,
        }
        codes = ["impression", "view"][: 1 + (not is_affected and rng.random() < 0.6)]
        log += [line(code, agent=agent, ms=day * DAY, **log_fields) for code in codes]
    causes_df = view_rate_drop_causes(spark, tables(ad_log=make_log_rows(*log)))
    expected_segment = " & ".join(f"{name}={value}" for name, value in cause.items())
    assert collect_sorted_rows(causes_df.select("segment", "day_ct")) == [
        (expected_segment, 4)
    ]


def test_drop_detection_does_not_shuffle_every_cell_per_grouping_set(
    spark, tables, monkeypatch
):
    rng = random.Random(10)
    log = []
    for i in range(24_000):
        day, geo, placement = rng.randrange(8), rng.choice("ns"), i % 60
        is_affected = (day == 1 and geo == "s") or (
            day >= 4 and (placement, geo) == (7, "n")
        )
        codes = ["impression", "view"][: 1 + (not is_affected and rng.random() < 0.7)]
        log += [line(code, p=placement, ms=day * DAY, geo=geo, c=i) for code in codes]
    data_dir = tables(ad_log=make_log_rows(*log))
    with shuffled_rows(spark) as shuffle_counts:
        causes = collect_sorted_rows(view_rate_drop_causes(spark, data_dir))
    assert [(row[1], row[4]) for row in causes] == [
        ("geo=s", 1),
        ("placement=7 & geo=n", 4),
    ]
    assert sum(shuffle_counts) < 12 * 24_000

    monkeypatch.setattr(drop_causes, "FREQUENT_SHARE", 0.6)
    monkeypatch.setattr(drop_causes, "LEADERS", 1)
    assert collect_sorted_rows(view_rate_drop_causes(spark, data_dir)) == causes


def test_detects_sustained_drop_when_no_single_day_is_significant(spark, tables):
    log = []
    for day in range(21):
        for geo in "ns":
            view_ct = 33 if geo == "s" and day >= 14 else 60
            codes = ["impression"] * 100 + ["view"] * view_ct
            log += [line(code, ms=day * DAY, geo=geo) for code in codes]
    causes_df = view_rate_drop_causes(spark, tables(ad_log=make_log_rows(*log)))
    actual_df = causes_df.select(
        "segment", "first_day", "day_ct", "drop_rate", "usual_rate"
    )
    assert collect_sorted_rows(actual_df) == [
        ("geo=s", date(2024, 4, 15), 7, 0.33, 0.6)
    ]


def test_detects_zero_view_week_and_ignores_view_spike(spark, tables):
    log = []
    for day in range(14):
        counts = {
            "small": (7, 0 if 4 <= day < 11 else 4),
            "flooded": (100, 400 if day == 5 else 50),
        }
        for geo, (imp_ct, view_ct) in counts.items():
            codes = ["impression"] * imp_ct + ["view"] * view_ct
            log += [line(code, ms=day * DAY, geo=geo) for code in codes]
    causes_df = view_rate_drop_causes(spark, tables(ad_log=make_log_rows(*log)))
    actual_df = causes_df.select("segment", "first_day", "day_ct")
    assert collect_sorted_rows(actual_df) == [("geo=small", date(2024, 4, 5), 7)]


def test_generates_one_rule_per_agent_family(spark, tables):
    vendors = ["Alder", "Birch", "Cedar"]
    agents = [
        f"Mozilla/5.0 (GladeOS {i}; {name}; en) Finch/1"
        for i, name in enumerate(vendors)
    ]
    agents += [f"{name}Crawler/1.0 (+https://crawler.example)" for name in vendors]
    agents += [f"Wren/2 (SMART-TV; {name})" for name in vendors] + [
        "-",
        "Windows Chrome",
    ]
    data_dir = tables(
        ad_log=make_log_rows(*(line("impression", agent=agent) for agent in agents))
    )
    families_df = agent_family_discovery(spark, data_dir)
    assert collect_sorted_rows(
        families_df.select("agent_label", "agent_ct", "covered_share")
    ) == [
        (None, 1, 0.0),
        ("GladeOS/Finch", 3, 1.0),
        ("SMART-TV/Wren", 3, 1.0),
        ("crawler/Crawler", 3, 1.0),
    ]


def test_generates_no_rule_for_truncated_agents(spark, tables):
    agents = ["Mozilla/5.0 (GladeOS 3) Finch/1"] * 20 + ["Mozi"] * 3 + ["Desk"]
    data_dir = tables(
        ad_log=make_log_rows(*(line("impression", agent=agent) for agent in agents))
    )
    families_df = agent_family_discovery(spark, data_dir).select(
        "agent_label", "event_ct", "precision"
    )
    assert collect_sorted_rows(families_df) == [
        (None, 4, None),
        ("GladeOS/Finch", 20, 1.0),
    ]
