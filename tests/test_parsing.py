"""Test log parsing against a pure Python reference implementation. All lines are synthetic."""

from itertools import product

import pytest

from sightline.operators.parsing import (
    parse_all_keys,
    parse_key_values,
    repair_key_values,
    split_delimited,
)
from tests.compare import collect_sorted_rows

KEYS = {"p": "p", "agent": "userAgent", "code": "eventCode"}
SHORT_KEYS = {"a": "p", "b": "pq", "c": ""}
SHORT_LINES = [
    "".join(chars) for length in range(8) for chars in product("pq=,", repeat=length)
]


def pieces(token):
    return token.rstrip("=").split("=")


def reference_parse(line):
    """Return a line's parse status and its key-value pairs in order."""
    if line and not line.strip(","):
        return "empty", []
    tokens = [pieces(token) for token in line.rstrip(",").split(",")]
    if any(len(token) < 2 for token in tokens):
        return "malformed", []
    return "ok", [(token[0], token[1]) for token in tokens]


def reference_repair(line):
    tokens = []
    for token in filter(None, line.split(",")):
        if "=" in token:
            tokens.append(token)
        elif tokens:
            tokens[-1] += f",{token}"
    return dict(token[:2] for token in map(pieces, tokens) if len(token) >= 2)


def make_log_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "log_line string")


def test_parses_documented_cases(spark):
    cases = {
        "p=1,userAgent=U,eventCode=view": ("ok", "1", "U", "view"),
        "eventCode=view,c=9,userAgent=U,p=1,,": ("ok", "1", "U", "view"),
        "p=1,p=2,userAgent=-": ("ok", "2", "-", None),
        "p=1=x,userAgent==x": ("ok", "1", "", None),
        "P=1, userAgent=U,prevEventCode=view": ("ok", None, None, None),
        "p=$1\\,userAgent=🙂 \t,eventCode=\u0085": ("ok", "$1\\", "🙂 \t", "\u0085"),
        "=v": ("ok", None, None, None),
        ",,,": ("empty", None, None, None),
        "": ("malformed", None, None, None),
        "p=1,debug": ("malformed", None, None, None),
        "p=1, ": ("malformed", None, None, None),
        "p=1,userAgent=X (KHTML, like Gecko),eventCode=view": (
            "malformed",
            None,
            None,
            None,
        ),
    }
    parsed = parse_key_values(make_log_df(spark, cases), KEYS).collect()
    assert {row[0]: tuple(row[1:]) for row in parsed} == cases


def test_parse_matches_reference_for_all_short_lines(spark):
    parsed = parse_key_values(make_log_df(spark, SHORT_LINES), SHORT_KEYS).collect()
    assert len(parsed) == len(SHORT_LINES)
    for line, *actual in parsed:
        status, pairs = reference_parse(line)
        assert actual == [status, *map(dict(pairs).get, SHORT_KEYS.values())], line


def test_repair_matches_reference_for_all_short_lines(spark):
    repaired = repair_key_values(
        make_log_df(spark, SHORT_LINES), SHORT_KEYS, "log_line"
    ).collect()
    assert len(repaired) == len(SHORT_LINES)
    for line, *actual in repaired:
        assert actual == list(
            map(reference_repair(line).get, SHORT_KEYS.values())
        ), line


def test_parse_all_keys_deduplicates_keys_and_keeps_last_value(spark):
    lines = [*SHORT_LINES, "a=1,b=2,a=3,c==x,a=4=5,,"]
    expected = []
    for line in lines:
        pairs = reference_parse(line)[1]
        keys = [key for key, _ in pairs]
        expected += [
            (line, key, value, keys.count(key) > 1)
            for key, value in dict(pairs).items()
        ]
    assert collect_sorted_rows(parse_all_keys(make_log_df(spark, lines))) == sorted(
        expected
    )


def test_parses_very_long_lines_without_truncation(spark):
    lines = [
        "k=v," * 200_000 + "p=last",
        "note=" + "x" * 1_000_000 + ",p=last",
        "=" * 500_000,
    ]
    parsed_df = parse_key_values(make_log_df(spark, lines), KEYS).select(
        "line_status", "p"
    )
    assert collect_sorted_rows(parsed_df) == [
        ("malformed", None),
        ("ok", "last"),
        ("ok", "last"),
    ]


@pytest.mark.parametrize("separator, assignment", ["|:", "\t$", "\\^", "&]"])
def test_supports_custom_delimiters(spark, separator, assignment):
    text = f"a.b{assignment}1,2{separator}aXb{assignment}no{separator}"
    parsed_df = parse_key_values(
        make_log_df(spark, [text]), {"v": "a.b"}, "log_line", separator, assignment
    )
    assert collect_sorted_rows(parsed_df) == [(text, "ok", "1,2")]


@pytest.mark.parametrize(
    "keys, separator", [({"x": "a,b"}, ","), ({}, "="), ({}, ";;")]
)
def test_invalid_keys_or_separators_raise(spark, keys, separator):
    with pytest.raises(ValueError):
        parse_key_values(make_log_df(spark, ["a=1"]), keys, separator=separator)


def test_delimited_lines_are_split_verbatim_or_rejected(spark):
    lines_df = make_log_df(spark, ['01| "a\\', "|", "null|-", "", "alone", '1|"a|b"'])
    valid_df, rejected_df = split_delimited(
        lines_df, "log_line", ["x", "y"], "pairs", delimiter="|"
    )
    assert collect_sorted_rows(valid_df.select("x", "y")) == [
        (None, None),
        ("01", ' "a\\'),
        ("null", "-"),
    ]
    assert collect_sorted_rows(rejected_df) == [
        ("pairs", "", "blank line"),
        ("pairs", '1|"a|b"', "more than 2 fields"),
        ("pairs", "alone", "fewer than 2 fields"),
    ]
