"""Parse the raw log into typed ad events.

An event is a well-formed line with a placement, a user agent and an event code. Duplicate lines
are treated as separate events.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, lit, sequence, sha2, unhex, when

from sightline.functions.agents import agent_class
from sightline.functions.times import millis_to_utc_date
from sightline.functions.values import epoch_millis, optional_text, whole_number
from sightline.operators.parsing import MALFORMED, FieldSpec, parse_key_values
from sightline.operators.quality import ValidationResult, split_valid_and_rejected
from sightline.session import built_once
from sightline.sources.workspace import temporary_table

# Values of the log's eventCode key.
VIEW = "view"
IMPRESSION = "impression"
CLICK = "click"

FIELDS = {
    "placement": FieldSpec("p"),
    "user_agent": FieldSpec("userAgent"),
    "event_code": FieldSpec("eventCode"),
    "creative": FieldSpec("c", optional_text),
    "iid": FieldSpec("iid", optional_text),
    "uid": FieldSpec("uid", optional_text),
    "acct": FieldSpec("acct", optional_text),
    "geo": FieldSpec("geo", optional_text),
    "slot": FieldSpec("pos", optional_text),
    "ref": FieldSpec("ref", optional_text),
    "event_ms": FieldSpec("ts", epoch_millis),
    "event_day": FieldSpec("ts", lambda text: millis_to_utc_date(epoch_millis(text))),
    "cost": FieldSpec("cost", whole_number),
    "view_ms": FieldSpec("ms", whole_number),
}
REQUIRED_FIELDS = ("placement", "user_agent", "event_code")
# Lineage columns of the log table that identify each line's source.
ORIGIN_COLUMNS = ("log_offset", "collector", "received_at")


def parse_log(log: DataFrame, *fields: str) -> DataFrame:
    """Parse every log line, adding ``line_status``, the required fields and ``fields``."""
    return parse_key_values(
        log, {name: FIELDS[name] for name in (*REQUIRED_FIELDS, *fields)}
    )


@built_once
def is_complete() -> Column:
    """Check whether a parsed line has all the fields required of an event."""
    return reduce(and_, (col(name).isNotNull() for name in REQUIRED_FIELDS))


def filter_events(parsed: DataFrame) -> DataFrame:
    """Keep parsed lines that are complete events and add the user agent class as ``clean_ua``."""
    return parsed.filter(is_complete()).withColumn(
        "clean_ua", agent_class("user_agent")
    )


def parse_log_events(log: DataFrame, *fields: str) -> DataFrame:
    """Parse the log into events: source columns, required fields, ``fields`` and ``clean_ua``."""
    return filter_events(parse_log(log, *fields))


def prefilter_by_event_code(log: DataFrame, code: str) -> DataFrame:
    """Keep lines that may match ``code``; a cheap substring check avoids parsing the rest."""
    return log.filter(col("log_line").contains(f"{FIELDS['event_code'].key}={code}"))


@built_once
def is_event(*codes: str) -> Column:
    """Check whether ``event_code`` exactly matches one of ``codes``."""
    return col("event_code").isin(*codes)


def only(events: DataFrame, *codes: str) -> DataFrame:
    """Keep events whose code exactly matches one of ``codes``."""
    return events.filter(is_event(*codes))


def line_digest() -> Column:
    """Return the SHA-256 digest of ``log_line``, a compact key for identifying duplicate lines."""
    return unhex(sha2("log_line", 256)).alias("digest")


def has_split_agent() -> Column:
    """Check whether a comma in the user agent causes ``log_line`` to be split incorrectly."""
    return col("log_line").rlike(r"(?<![^,])userAgent=[^,]*+,[^,=]++(?![^,])")


def get_log_rejects(parsed: DataFrame, *origin: Column | str) -> DataFrame:
    """Return malformed lines as rejects for the ``log`` stage, identified by ``origin``."""
    reject_rules = {
        "blank line": col("log_line") == "",
        "comma in the user agent": has_split_agent(),
        "token without a value": lit(True),
    }
    malformed = parsed.filter(col("line_status") == MALFORMED)
    return split_valid_and_rejected(
        malformed, "log", reject_rules, col("log_line"), origin
    ).rejects


@contextmanager
def counted_log(
    log: DataFrame,
    *fields: str,
    origin: Sequence[str],
    missing_markers: Sequence[str] = (),
) -> Iterator[ValidationResult]:
    """Yield view and impression counts along with rejects, scanning the log only once.

    Counts are an ``event_ct`` per ``placement``, ``event_code``, ``clean_ua`` and ``fields``. They
    are aggregated during parsing, so the stored counts do not grow with traffic volume. Events
    with one of ``missing_markers`` in a required field are excluded.
    """
    is_malformed = col("line_status") == MALFORMED
    is_counted = is_complete() & is_event(VIEW, IMPRESSION)
    for name in REQUIRED_FIELDS if missing_markers else ():
        is_counted &= ~col(name).isin(*missing_markers)
    keys = ["placement", "event_code", *fields]
    reject_cols = (
        when(is_malformed, col(name)).alias(name) for name in (*origin, "log_line")
    )
    aggregated = (
        parse_log(log, *fields)
        .filter(is_counted | is_malformed)
        .groupBy(
            *keys,
            agent_class("user_agent").alias("clean_ua"),
            "line_status",
            *reject_cols,
        )
        .agg(count("*").alias("event_ct"))
    )
    with temporary_table(aggregated, "counts") as stored:
        counts = stored.filter(~is_malformed).select(*keys, "clean_ua", "event_ct")
        malformed = stored.filter(is_malformed).select(
            "*", explode(sequence(lit(1), "event_ct"))
        )
        yield ValidationResult(counts, get_log_rejects(malformed, *origin))
