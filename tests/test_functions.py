"""Tests for column expressions and row filters. User agent strings are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from sightline.functions.agents import (
    BUILT_IN_RULES,
    AgentRule,
    agent_class,
    extract_browser_version,
)
from sightline.functions.rates import (
    format_percent,
    two_proportion_z,
    wilson_lower_bound,
)
from sightline.functions.times import millis_to_utc_date, truncate_to_week
from sightline.functions.values import (
    parse_decimal,
    epoch_millis,
    normalize_id,
    whole_number,
)
from sightline.operators.agents import label_by_rules
from sightline.operators.quality import drop_incomplete, split_valid_and_rejected
from tests.compare import collect_sorted_rows


def evaluate_expression(spark, expression, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return dict(df.select("x", expression).collect())


def test_each_built_in_rule_matches_its_os_and_browser(spark):
    cases = {
        f"{rule.browser_text} on {rule.os_text}": rule.label for rule in BUILT_IN_RULES
    }
    assert len(cases) == 22
    assert evaluate_expression(spark, agent_class("x"), cases) == cases


def test_agent_class_respects_rule_order_and_is_case_sensitive(spark):
    cases = {
        "Mozilla/5.0 (Linux; Android 4.3) Chrome/30.0": "Android/Chrome",
        "Mozilla/5.0 (Mac OS X 10_9) Chrome/30.0 Safari/537.36": "OS X/Chrome",
        "Mozilla/5.0 (iOS 7 like Mac OS X) Safari/9537.53": "OS X/Safari",
        "Mozilla/5.0 (Linux; SmartTV) AppleWebKit/534.7": "SmartTV/WebKit",
        "Mozilla/5.0 (Windows NT 6.1) Safari/534.57": "Other",
        "Opera/9.80 (BlackBerry)": "Other",
        "windows chrome": "Other",
        "": "Other",
        None: None,
    }
    assert evaluate_expression(spark, agent_class("x"), cases) == cases


def test_agent_class_accepts_custom_rules_and_fallback(spark):
    expression = agent_class("x", (AgentRule("Glade", "Finch", "Bird"),), "Unknown")
    cases = {"Finch on Glade": "Bird", "Windows Chrome": "Unknown"}
    assert evaluate_expression(spark, expression, cases) == cases


@pytest.mark.parametrize("max_inline", [0, 100], ids=["joined", "inlined"])
@pytest.mark.parametrize("catch_all", [[], [(99, None, "", "Any")]])
def test_joined_and_inlined_rules_produce_same_labels(spark, max_inline, catch_all):
    rules = [
        (2, "a", None, "A"),
        (1, "a.c", "longer text", "Both"),
        (3, "", "🙂z", "Smile"),
    ]
    schema = "rule_no bigint, os_text string, browser_text string, agent_label string"
    fallback = "Any" if catch_all else "Other"
    cases = {
        "longer text a.c": "Both",
        "longer text abc": "A",
        "x🙂z": "Smile",
        "A": fallback,
        "": fallback,
    }
    agents_df = spark.createDataFrame(
        [(agent,) for agent in cases], "user_agent string"
    )
    rules_df = spark.createDataFrame(rules + catch_all, schema)
    assert (
        dict(label_by_rules(agents_df, rules_df, "label", max_inline).collect())
        == cases
    )


def test_format_percent(spark):
    cases = {
        ("1", "3"): "33.33%",
        ("2", "3"): "66.67%",
        ("1", "32"): "3.13%",
        ("23", "160"): "14.37%",
        ("25", "2"): "1250.00%",
        ("0", "5"): "0.00%",
        ("0", "-5"): "-0.00%",
        ("-1", "32"): "-3.13%",
        ("1", "1e999"): "0.00%",
        ("1", "0"): None,
        ("1", "-0"): None,
        ("1e308", "1"): None,
        ("1e999", "1e999"): None,
        (None, "1"): None,
        ("x", "1"): None,
    }
    rate = format_percent(parse_decimal(col("views")), parse_decimal(col("imps")))
    df = spark.createDataFrame(list(cases), "views string, imps string").select(
        "*", rate
    )
    assert {(views, imps): text for views, imps, text in df.collect()} == cases


def test_numeric_parsing_is_strict(spark):
    x = col("x")
    decimals = {"007": 7, "\t7. ": 7, ".5": 0.5, "+7e-1": 0.7}
    decimals |= dict.fromkeys(
        ["1,007", "7d", "0x7", "NaN", "Infinity", ".", "", "７", "7\u0085"]
    )
    assert evaluate_expression(spark, parse_decimal(x), decimals) == decimals
    integers = {"007": 7, "999999999": 999_999_999} | dict.fromkeys(
        ["1000000000", " 7", "-1", "７"]
    )
    assert evaluate_expression(spark, whole_number(x), integers) == integers
    timestamps = {"0000000000001": 1, "171193391928": None, "17119339192870": None}
    assert evaluate_expression(spark, epoch_millis(x), timestamps) == timestamps


def test_normalizes_ids_and_extracts_browser_versions(spark):
    ids = {'"0 012 0"': "120", "100": "100", '0"0': None}
    assert evaluate_expression(spark, normalize_id(col("x")), ids) == ids
    versions = {
        "WebKit/5 Chrome/30.1": "Chrome/30",
        "(MSIE 9.0)": "MSIE 9",
        "curl/7": None,
    }
    assert (
        evaluate_expression(spark, extract_browser_version("x"), versions) == versions
    )


def test_day_and_week_boundaries_use_utc(spark):
    days = {
        -1: date(1969, 12, 31),
        86_399_999: date(1970, 1, 1),
        86_400_000: date(1970, 1, 2),
    }
    assert (
        evaluate_expression(spark, millis_to_utc_date(col("x")), days, "bigint") == days
    )
    weeks = {date(2024, 4, 7): date(2024, 4, 1), date(2024, 4, 8): date(2024, 4, 8)}
    assert evaluate_expression(spark, truncate_to_week("x"), weeks, "date") == weeks


def test_statistics_match_worked_examples(spark):
    stats_df = spark.range(1).select(
        wilson_lower_bound(lit(81), lit(263)),
        wilson_lower_bound(lit(0), lit(7)),
        two_proportion_z(*map(lit, (60, 100, 40, 100))),
        two_proportion_z(*map(lit, (5, 5, 9, 9))),
        two_proportion_z(*map(lit, (2, 5, 0, 0))),
    )
    assert tuple(stats_df.first()) == pytest.approx(
        (0.2553, 0, 8**0.5, None, None), abs=1e-4
    )


def test_drop_incomplete_with_and_without_missing_value_markers(spark):
    df = spark.createDataFrame(
        [("a", 1), ("-", 2), ("", 3), (" -", 4), (None, 5), ("b", None)]
    )
    assert [row_id for _, row_id in drop_incomplete(df).collect()] == [1, 2, 3, 4]
    assert [
        row_id for _, row_id in drop_incomplete(df, markers=("", "-")).collect()
    ] == [1, 4]


def test_validation_reports_first_failed_check_and_preserves_all_rows(spark):
    df = spark.createDataFrame([(1, 5), (2, -3), (3, 4), (4, None)], "id int, x int")
    x = col("x")
    reject_conditions = {"negative": x < 0, "odd": x % 2 != 0}
    valid_df, rejected_df = split_valid_and_rejected(
        df, "count", reject_conditions, x.cast("string"), ["id"]
    )
    assert collect_sorted_rows(valid_df) == [(3, 4), (4, None)]
    assert collect_sorted_rows(rejected_df) == [
        ("count", 1, "5", "odd"),
        ("count", 2, "-3", "negative"),
    ]
