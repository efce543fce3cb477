"""Builders for test input tables. All lines, IDs and user agents, valid or not, are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sightline.sources.tables import SCHEMAS

START = datetime(2024, 4, 1, tzinfo=timezone.utc)
START_MS = int(START.timestamp() * 1000)
MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        fields = [field.split() for field in schema.split(",")]
        columns = {
            column: pa.array(
                [row[i] for row in rows_by_table.get(name, [])], ARROW_TYPES[data_type]
            )
            for i, (column, data_type) in enumerate(fields)
        }
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def at(offset_ms: float) -> datetime:
    """Return the timestamp ``offset_ms`` milliseconds after ``START``."""
    return START + timedelta(milliseconds=offset_ms)


def line(
    code: str,
    p: str = "1",
    agent: str = "Windows Chrome",
    ms: int | None = None,
    **keys,
):
    """Build a log line. ``ms`` is the event time as an offset from ``START``."""
    event_ms = None if ms is None else START_MS + ms
    fields = {"p": p, "userAgent": agent, "eventCode": code, "ts": event_ms, **keys}
    return ",".join(
        f"{key}={value}" for key, value in fields.items() if value is not None
    )


def make_log_rows(*entries: str | tuple[float, str]) -> list[tuple]:
    """Build ``ad_log`` rows from log lines or ``(arrival_ms, line)`` pairs."""
    timed_entries = [
        entry if isinstance(entry, tuple) else (0, entry) for entry in entries
    ]
    return [
        (offset, "edge", at(arrival_ms), text)
        for offset, (arrival_ms, text) in enumerate(timed_entries)
    ]


def make_category_rows(*csv_lines: str) -> list[tuple]:
    """Build ``category_lines`` rows from CSV lines."""
    return list(enumerate(csv_lines))


PLACEMENTS = ["1"] * 8 + ["01", " 1", *"23456", '"7"', "7 ", "8", "00", "-", "=x", "é"]
CATEGORIES = [
    "news",
    "sport",
    " news",
    '"quoted"',
    "a\\b",
    "tab\there",
    "null",
    "囲碁",
    "🙂",
    "～",
]
AGENTS = [
    "Windows NT 6.1 Chrome/30.0 Safari/537",
    "Linux; Android 4.3 Chrome/31.0 Opera/9",
    "iOS 7 like Mac OS X Safari/9",
    "MSIE 9; Windows ",
    "Finch/1.2 (GladeOS 3; en)",
    "Finch/14.0 (GladeOS 22; en)",
    "Opera/9 (BlackBerry)",
    "-",
    "=x",
]
MALFORMED_LINES = [
    "",
    ",,,",
    "garbage",
    "=v",
    "=",
    " ",
    "p=1,eventCode=view",
    ",p=1",
    "\ufeffp=1",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Build small tables with many nulls, ties, duplicates, hot keys and boundary values."""
    rng = random.Random(seed)
    choice = rng.choice
    timestamps = [
        None,
        *(at(day * DAY + ms) for day in (-1, 0, 6, 7, 21) for ms in (0, HOUR)),
    ]
    changes = [
        (
            i,
            choice(timestamps),
            choice([None, "1", "1", "2", "3", "5", "8", "9"]),
            choice(["set", "set", "set", "delete", "Set", None]),
            choice([None, "news", "news", "sport"]),
        )
        for i in range(70)
    ]
    raw_counts = [
        None,
        "",
        "n/a",
        " 7 ",
        "7.0",
        "-1",
        "-0",
        "1,007",
        "1e1",
        ".5",
        "NaN",
        "７",
        "1e999",
    ]
    raw_counts += ["0", "1", "2", "3", "32"] * 4
    dates = [None, date(2024, 4, 1), date(2024, 4, 3), date(2024, 4, 8)]
    lookup_lines = [f"{p},{choice(CATEGORIES)}" for p in [*"1123347é9", "10"]]
    lookup_lines += [
        "1,news",
        "1,news",
        "2,",
        "5,",
        ",news",
        ",",
        "",
        "bad",
        "6,a,b",
        "\ufeff8,news",
    ]
    return {
        "ad_log": _make_edge_case_log(rng),
        "category_lines": make_category_rows(
            *reversed(lookup_lines), *(f"4,{name}" for name in CATEGORIES)
        ),
        "category_changes": changes + changes[:9],
        "category_tree": [
            *[
                ("news", "media"),
                ("news", "media"),
                ("sport", "media"),
                ("sport", "fun"),
            ],
            *[
                ("fun", "games"),
                ("games", "fun"),
                ("media", "all"),
                ("null", "null"),
                ("🙂", None),
            ],
        ],
        "creatives": [
            *[("a", "spring", "box", 1, 1), ("b", "spring", None, None, None)],
            *[
                ("c", "solo\t", "video", 2, 2),
                ("d", None, "box", 1, 1),
                ("e", "", "box", 1, 1),
            ],
        ],
        "publisher_claims": [
            (
                i,
                at(i % 2),
                choice(dates),
                choice([None, *PLACEMENTS]),
                choice(raw_counts),
                choice(raw_counts),
            )
            for i in range(200)
        ],
        "viewer_audits": [
            (
                i,
                at(choice([0, 1])),
                choice([None, f"u{i % 25}"]),
                choice([None, True, False]),
            )
            for i in range(90)
        ],
        "agent_rules": [
            *[
                (5, "Win.*", None, "Pattern"),
                (7, None, "Finch/", "Finch"),
                (9, "", "-", "Dash"),
            ],
            *[
                (3, "Android", "Opera", "It's\\Opera"),
                (8, "GladeOS", "Finch", "Shadowed"),
            ],
        ],
        "event_codes": [
            ("106", "view"),
            ("101", "impression"),
            ("150", None),
            ("click", "106"),
        ],
    }


def _make_edge_case_log(rng: random.Random) -> list[tuple]:
    choice = rng.choice
    event_delays = [-1, 0, 0, 1, 5000, 29 * MINUTE, 30 * MINUTE, 30 * MINUTE + 1, HOUR]
    arrival_delays = [0] * 8 + [
        0.5,
        2 * HOUR,
        DAY,
        DAY + 0.5,
        -5 * MINUTE,
        -5 * MINUTE - 1,
        3 * DAY,
    ]
    entries = []
    for i in range(420):
        impression_ms = (
            choice([0, 1, 6, 7, 8, 14, 21, 22]) * DAY
            + choice([0, 0, 29, 30, 60, 1439]) * MINUTE
        )
        keys = {
            "p": choice(PLACEMENTS),
            "agent": choice(AGENTS),
            "iid": choice([f"i{i}"] * 5 + [f"i{i // 9}", "hot", "hot", "-", None]),
            "uid": choice([f"u{rng.randrange(40)}"] * 4 + ["000", "000", "-", None]),
            "acct": choice([None] * 12 + [f"u{rng.randrange(14)}", "-"]),
            "c": choice(["a", "a", "b", "c", "d", "e", "f", "-", None]),
            "pos": choice(["top", "side", "-", None]),
            "cost": choice(["0", "007", "1500", "1234567890", "-5", "７", None]),
            "ref": choice(["https://a.example/x?y=1", "-", None]),
        }
        follow_up_codes = ["view"] * 4 + [
            "click",
            "click",
            "impression",
            "106",
            "101",
            "150",
            "View",
            "-",
        ]
        impressions = [("impression", 0)] * choice([0, 1, 1, 1, 2])
        for code, delay_ms in impressions + [
            (choice(follow_up_codes), choice(event_delays))
            for _ in range(rng.randrange(4))
        ]:
            text = line(
                code,
                ms=choice([impression_ms + delay_ms] * 14 + [None, -4000 * DAY]),
                **keys,
            )
            text = choice([text] * 22 + _corrupted_variants(text))
            entries += [
                (impression_ms + delay_ms + choice(arrival_delays), text)
                for _ in range(choice([1, 1, 1, 2]))
            ]
    entries += [
        (day * DAY, line("impression", p="dull", ms=day * DAY)) for day in range(24)
    ]
    entries += [(choice([0, 4, 9]) * DAY, text) for text in MALFORMED_LINES * 4]
    offsets = rng.sample(range(10 * len(entries)), len(entries))
    collectors = ["edge", "edge", "01", "a/b=c", ""]
    return [
        (offset, choice(collectors), at(ms), text)
        for offset, (ms, text) in zip(offsets, entries)
    ]


def _corrupted_variants(text: str) -> list[str]:
    commas_in_agent = text.replace(",eventCode", " (KHTML,, like Gecko),eventCode")
    return [
        f"{text},,",
        f"{text},p=2=x",
        f"{text},debug",
        f"junk,{text},p=",
        commas_in_agent,
        text[:25],
    ]
