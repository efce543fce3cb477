"""Parse text lines into columns.

A log line is a list of comma-separated ``key=value`` tokens. Nothing is trimmed, unquoted or
case-folded. Trailing commas are ignored, a value ends at the next ``=``, and duplicate keys keep
their last value. Every line has one of three statuses:

* ``empty``: the line contains only commas.
* ``malformed``: the line is an empty string, or a token has no value (``debug``, ``p=``, or the
  empty token in ``a=1,,b=2``), whether or not that key was requested.
* ``ok``: any other line.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    col,
    get,
    inline,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    reverse,
    size,
    split,
    split_part,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from sightline.functions.values import as_written
from sightline.operators.quality import ValidationResult, split_valid_and_rejected
from sightline.session import built_once

OK = "ok"
EMPTY = "empty"
MALFORMED = "malformed"


class FieldSpec(NamedTuple):
    """A column's source log key and the function that converts its raw value."""

    key: str
    read: Callable[[Column], Column] = as_written


def parse_key_values(
    lines: DataFrame,
    fields: Mapping[str, str | FieldSpec],
    column: str = "log_line",
    separator: str = ",",
    assignment: str = "=",
) -> DataFrame:
    """Add ``line_status`` and one column per entry in ``fields`` (a log key or ``FieldSpec``).

    A value is null if its key is missing or the line status is not ``ok``. Each line is parsed
    once, by a single regex that both validates it and extracts the requested values.
    """
    specs = tuple(
        (name, FieldSpec(f) if isinstance(f, str) else f) for name, f in fields.items()
    )
    captures, raw_cols, record = _build_parser_exprs(
        specs, column, separator, assignment
    )
    return (
        lines.select("*", captures)
        .select("*", *raw_cols)
        .select(*lines.columns, record)
    )


@built_once
def _build_parser_exprs(
    fields: tuple[tuple[str, FieldSpec], ...],
    column: str,
    separator: str,
    assignment: str,
) -> tuple[Column, list[Column], Column]:
    """Build the three parser projections: regex captures, status and raw values, parsed fields."""
    if len(separator) != 1 or len(assignment) != 1 or separator == assignment:
        raise ValueError(
            "separator and assignment must be two different single characters"
        )
    keys = list(dict.fromkeys(field.key for _, field in fields))
    if any(separator in key or assignment in key for key in keys):
        raise ValueError("a key cannot hold the separator or the assignment character")

    pattern = _build_line_pattern(keys, re.escape(separator), re.escape(assignment))
    # The error capture comes first, then one value per key. No capture can contain the separator.
    positions = {key: i for i, key in enumerate(keys, start=1)}
    group_refs = [f"${i}" for i in (len(keys) + 1, *positions.values())]
    joined_captures = regexp_replace(column, pattern, f"\\{separator}".join(group_refs))
    captures = split(joined_captures, re.escape(separator)).alias("_captures")
    raw_cols = [
        _line_status(column, separator),
        *(_text(i, assignment) for i in positions.values()),
    ]
    values = [
        parse(col(f"_text{positions[key]}")).alias(name)
        for name, (key, parse) in fields
    ]
    # The generator blocks predicate pushdown. Without it, each downstream filter would inline
    # these expressions and parse the line again.
    return captures, raw_cols, inline(array(struct("line_status", *values)))


@built_once
def _line_status(column: str, separator: str) -> Column:
    line = col(column)
    is_malformed = (get("_captures", 0) != "") | (line == "")
    status = (
        when(is_malformed, MALFORMED)
        .when(line.startswith(separator), EMPTY)
        .otherwise(OK)
    )
    return status.alias("line_status")


@built_once
def _text(no: int, assignment: str) -> Column:
    text = get("_captures", no)
    is_missing = (get("_captures", 0) != "") | (text == "")
    return (
        when(is_missing, None)
        .when(text == assignment, "")
        .otherwise(text)
        .alias(f"_text{no}")
    )


def _build_line_pattern(keys: Sequence[str], sep: str, eq: str) -> str:
    """Build a regex that matches any line, with one capture group per key and a final error group.

    A key's group captures its last value and stays unset if the key is missing. For an empty
    value, as in ``p==x``, it captures the assignment character, which no real value can contain.
    The error group captures the first character that is not part of a valid token.
    """
    text_char = f"[^{sep}{eq}]"
    value = f"{text_char}+|{eq}(?={eq}*+{text_char})"
    key_patterns = [f"{re.escape(key)}{eq}({value})[^{sep}]*" for key in keys]
    token = "|".join([*key_patterns, f"{text_char}*{eq}++[^{sep}]+"])
    return rf"(?s)\A(?:(?:{token}){sep}?)*+{sep}*+(.?).*"


def parse_all_keys(lines: DataFrame, column: str = "log_line") -> DataFrame:
    """Explode ``ok`` lines by distinct key into ``key_name``, last ``value``, ``is_repeated``."""
    valid_lines = parse_key_values(lines, {}, column).filter(col("line_status") == OK)
    exploded = (
        valid_lines.withColumn("_tokens", array_remove(split(column, ","), ""))
        .withColumn(
            "_keys", transform("_tokens", lambda token: substring_index(token, "=", 1))
        )
        .withColumn("_all_differ", size(array_distinct("_keys")) == size("_keys"))
        .select("*", posexplode("_tokens").alias("_no", "_token"))
    )
    key = get("_keys", "_no")
    all_unique = col("_all_differ")
    is_first = all_unique | (array_position("_keys", key) == col("_no") + 1)
    reverse_position = size("_keys") - col("_no")
    is_last = all_unique | (array_position(reverse("_keys"), key) == reverse_position)
    return exploded.filter(is_last).select(
        *lines.columns,
        key.alias("key_name"),
        get(split("_token", "=", 3), 1).alias("value"),
        (~is_first).alias("is_repeated"),
    )


def repair_key_values(
    lines: DataFrame, keys: Mapping[str, str], column: str
) -> DataFrame:
    """Add one column per entry in ``keys``, parsing malformed lines leniently where safe.

    A fragment without ``=`` is treated as a continuation of the previous value, split by a comma.
    Tokens that still have no value are skipped instead of invalidating the line.
    """
    cleaned_line = regexp_replace(column, r",(?=,|\z)", "")
    tokens = F.filter(
        split(cleaned_line, ",(?=[^,=]*+=)"), lambda token: token.rlike("=[^=]")
    )

    def get_last_value(key: str) -> Column:
        matches = F.filter("_tokens", lambda token: token.startswith(f"{key}="))
        return split_part(try_element_at(matches, lit(-1)), lit("="), lit(2))

    values = struct(*(get_last_value(key).alias(name) for name, key in keys.items()))
    repaired = lines.withColumn("_tokens", tokens).select("*", inline(array(values)))
    return repaired.drop("_tokens")


def split_delimited(
    lines: DataFrame,
    column: str,
    names: Sequence[str],
    stage: str,
    delimiter: str = ",",
    origin: Sequence[Column | str] = (),
) -> ValidationResult:
    """Split headerless delimited lines into columns, rejecting lines with the wrong field count.

    There is no quoting, escaping or trimming. Empty fields become null.
    """
    fields = split(column, re.escape(delimiter))
    reject_rules = {
        "blank line": col(column) == "",
        f"fewer than {len(names)} fields": size(fields) < len(names),
        f"more than {len(names)} fields": size(fields) > len(names),
    }
    accepted, rejects = split_valid_and_rejected(
        lines, stage, reject_rules, col(column), origin
    )
    values = {name: nullif(get(fields, i), lit("")) for i, name in enumerate(names)}
    return ValidationResult(accepted.withColumns(values), rejects)
