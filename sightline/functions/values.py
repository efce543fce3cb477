"""Parsers from raw strings to typed values. Malformed input returns null instead of raising."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_json,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)

# Placeholders that ad tags send for missing values.
MISSING_MARKERS = ("", "-")

_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def as_written(text: Column) -> Column:
    """Return the text unchanged, including missing-value markers."""
    return text


def optional_text(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~text.isin(*MISSING_MARKERS), text)


def whole_number(text: Column) -> Column:
    """Parse one to nine ASCII digits as a bigint."""
    return when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("bigint"))


def epoch_millis(text: Column) -> Column:
    """Parse exactly thirteen ASCII digits as epoch milliseconds."""
    return when(text.rlike(r"\A[0-9]{13}\z"), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal with optional sign and exponent as a double, ignoring surrounding padding."""
    number = regexp_extract(text, rf"\A[\x00-\x20]*+({_DECIMAL})[\x00-\x20]*+\z", 1)
    return number.try_cast("double")


def normalize_id(text: Column) -> Column:
    """Remove spaces, double quotes and leading zeros from an id; null if the result is empty."""
    return nullif(regexp_replace(text, r'\A[ "0]+|[ "]', ""), lit(""))


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal of the given type from a list or dict, even a large or empty one."""
    return from_json(lit(json.dumps(value, default=str)), data_type)
