"""Classification of user-agent strings by OS and browser."""

from __future__ import annotations

from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    get,
    lit,
    regexp_replace,
    regexp_substr,
    substring_index,
    when,
)

from sightline.session import built_once

OTHER = "Other"


class AgentRule(NamedTuple):
    """Rule that assigns ``label`` to user agents containing both substrings (case-sensitive)."""

    os_text: str
    browser_text: str
    label: str


# Built-in classes in order of precedence: every combination of OS and common browser, followed
# by the OS-specific browsers.
OPERATING_SYSTEMS = ("Android", "Blackberry", "iOS", "Linux", "OS X", "Windows")
COMMON_BROWSERS = ("Chrome", "Firefox", "Opera")
NATIVE_BROWSERS = (
    ("SmartTV", "WebKit"),
    ("Windows", "MSIE"),
    ("OS X", "Safari"),
    ("iOS", "Safari"),
)
BUILT_IN_RULES = tuple(
    AgentRule(system, browser, f"{system}/{browser}")
    for system, browser in (
        *((s, b) for s in OPERATING_SYSTEMS for b in COMMON_BROWSERS),
        *NATIVE_BROWSERS,
    )
)
AGENT_CLASSES = (*(rule.label for rule in BUILT_IN_RULES), OTHER)


@built_once
def agent_class(
    column: str, rules: tuple[AgentRule, ...] = BUILT_IN_RULES, default: str = OTHER
) -> Column:
    """Return the label of the first matching rule, or ``default``. Null input returns null.

    Consecutive rules that pair several operating systems with the same browsers are grouped into
    a grid. Its first match is indexed by the first matching OS and the first matching browser, so
    each substring is searched for only once per grid.
    """
    agent = col(column)

    def find_match_index(substrings: list[str]) -> Column:
        match_index = when(agent.contains(substrings[0]), 0)
        for index, substring in enumerate(substrings[1:], start=1):
            match_index = match_index.when(agent.contains(substring), index)
        return match_index

    def find_match_label(grid: list[list[AgentRule]]) -> Column:
        systems = [row[0].os_text for row in grid]
        browsers = [rule.browser_text for rule in grid[0]]
        labels = [rule.label for row in grid for rule in row]
        if len(labels) == 1:
            return when(
                agent.contains(systems[0]) & agent.contains(browsers[0]), labels[0]
            )
        return get(
            lit(labels),
            find_match_index(browsers) + find_match_index(systems) * len(browsers),
        )

    rules_by_os = [
        list(row) for _, row in groupby(rules, key=lambda rule: rule.os_text)
    ]
    grids = groupby(rules_by_os, key=lambda row: [rule.browser_text for rule in row])
    matches = [find_match_label(list(grid)) for _, grid in grids]
    return when(agent.isNotNull(), coalesce(*matches, lit(default)))


def matching_classes(
    column: str, rules: tuple[AgentRule, ...] = BUILT_IN_RULES
) -> Column:
    """Return the labels of all matching rules, in order of precedence."""
    agent = col(column)
    labels = [
        when(
            agent.contains(rule.os_text) & agent.contains(rule.browser_text), rule.label
        )
        for rule in rules
    ]
    return array_compact(array(*labels))


def extract_class_os(label: Column | str) -> Column:
    """Extract the OS from a class label. ``Other`` is returned unchanged."""
    return substring_index(label, "/", 1)


def extract_class_browser(label: Column | str) -> Column:
    """Extract the browser from a class label. ``Other`` is returned unchanged."""
    return substring_index(label, "/", -1)


def mask_agent_digits(agent: Column | str) -> Column:
    """Replace each run of digits with ``#`` so that versions of a user agent group together."""
    return regexp_replace(agent, "[0-9]+", "#")


def extract_browser_version(agent: Column | str) -> Column:
    """Extract a user agent's first browser token and major version, such as ``Chrome/63``."""
    return regexp_substr(agent, lit("(?:Opera|Firefox|Chrome|MSIE|Version)[/ ][0-9]+"))
