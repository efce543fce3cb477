"""Traffic aggregation per user agent, and rule-based user agent classification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    explode,
    lit,
    min_by,
    sequence,
    substring,
    transform,
    when,
)

from sightline.functions.agents import OTHER, AgentRule, agent_class
from sightline.operators.counts import event_count_aggs
from sightline.sources.workspace import materialize

# Rule sets up to this size are inlined as a single expression; larger ones are joined.
MAX_INLINE_RULES = 100
ANCHOR_LENGTH = 4


def aggregate_agent_traffic(events: DataFrame) -> DataFrame:
    """Return ``event_ct``, ``view_ct``, ``imp_ct`` and ``clean_ua`` for each ``user_agent``."""
    agents = events.groupBy("user_agent").agg(
        count("*").alias("event_ct"), *event_count_aggs()
    )
    return agents.withColumn("clean_ua", agent_class("user_agent"))


def label_by_rules(
    agents: DataFrame,
    rules: DataFrame,
    output_col: str,
    max_inline: int = MAX_INLINE_RULES,
) -> DataFrame:
    """Add the ``agent_label`` of the matching rule with the lowest ``rule_no`` as ``output_col``.

    ``agents`` must have one row per ``user_agent``. A rule matches if its ``os_text`` and
    ``browser_text`` are both substrings of the user agent; a null pattern always matches.
    Unmatched user agents are labelled ``Other``.
    """
    rules = rules.select("rule_no", "os_text", "browser_text", "agent_label").fillna("")
    rule_rows = rules.take(max_inline + 1)
    if len(rule_rows) <= max_inline:
        ordered_rules = tuple(AgentRule(*rule[1:]) for rule in sorted(rule_rows))
        return agents.withColumn(output_col, agent_class("user_agent", ordered_rules))
    agents = materialize(agents, "agents")
    labels = _labels_by_join(agents, rules).withColumnRenamed("agent_label", output_col)
    return agents.join(labels, "user_agent", "left").fillna(OTHER, output_col)


def _labels_by_join(agents: DataFrame, rules: DataFrame) -> DataFrame:
    """Label user agents, checking only rules whose longer pattern starts with an agent n-gram."""
    agent = col("user_agent")
    os_text = col("os_text")
    browser_text = col("browser_text")

    def extract_ngrams(length: int) -> Column:
        starts = sequence(lit(1), F.length(agent) + 1)
        return transform(starts, lambda start: substring(agent, start, length))

    ngrams = array_distinct(
        concat(*(extract_ngrams(n) for n in range(1, ANCHOR_LENGTH + 1)))
    )
    longer_pattern = when(
        F.length(os_text) > F.length(browser_text), os_text
    ).otherwise(browser_text)
    return (
        agents.select(agent, explode(ngrams).alias("anchor"))
        .join(
            rules.withColumn("anchor", substring(longer_pattern, 1, ANCHOR_LENGTH)),
            "anchor",
        )
        .filter(agent.contains(os_text) & agent.contains(browser_text))
        .groupBy(agent)
        .agg(min_by("agent_label", "rule_no").alias("agent_label"))
    )
