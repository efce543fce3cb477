"""Discover device and browser families among user agents that match no rule."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_union,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    forall,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    when,
)

from sightline.functions.agents import OTHER
from sightline.operators.agents import aggregate_agent_traffic
from sightline.operators.counts import COUNT_COLUMNS, sums, with_view_rate
from sightline.operators.event_table import read_events
from sightline.operators.similarity import SimilarityThreshold, cluster_similar_sets
from sightline.operators.skew import aggregate_for_skew_join
from sightline.sources.workspace import materialize

# Tokens that all browser families include for compatibility with legacy web servers.
STOP_WORDS = (
    "Mozilla compatible AppleWebKit WebKit KHTML like Gecko Version Mobile".split()
)
FAMILY_SIMILARITY = SimilarityThreshold(min_shared=2, min_jaccard=Fraction(1, 2))
# Minimum fraction of a family's events that must contain a word for a rule to use it.
MIN_WORD_SHARE = 0.8
# Minimum rule support (matches within its family) and precision (their share of all matches).
MIN_RULE_EVENTS = 3
MIN_PRECISION = 0.5


def agent_family_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unclassified user agents by keyword and propose a rule for each family.

    ``os_text``, ``browser_text`` and ``agent_label`` follow the ``agent_rules`` schema; a text is
    null if the family has no common word. ``covered_share`` is the rule's recall on the family's
    events, ``precision`` is the family's share of all unclassified events the rule matches, and
    ``example_agent`` is the family's most frequent user agent. Clusters with the same rule are
    merged, and those without a reliable rule share one row. Rows are sorted by descending traffic.
    """
    agents = (
        aggregate_agent_traffic(read_events(spark, data_dir))
        .filter(col("clean_ua") == OTHER)
        .withColumn(
            "wording", array_join(sort_array(_extract_keywords(col("user_agent"))), " ")
        )
    )
    agents = materialize(agents, "agents")
    tokens = agents.select("wording", explode(split("wording", "[ -]")))
    clusters = cluster_similar_sets(tokens, FAMILY_SIMILARITY).withColumnRenamed(
        "set_id", "wording"
    )
    agents = agents.join(clusters, "wording", "left").select(
        coalesce("cluster_id", "wording").alias("family"),
        "user_agent",
        "event_ct",
        *COUNT_COLUMNS,
    )
    agents = materialize(agents, "families")
    proposals = materialize(agents.join(_rules(agents), "family", "left"), "proposals")

    evaluated = proposals.join(_filter_reliable_rules(proposals), "rule", "left")
    evaluated = evaluated.withColumn(
        "rule", when(col("precision").isNotNull(), col("rule"))
    )
    label = nullif(concat_ws("/", "rule.os_text", "rule.browser_text"), lit(""))
    families = evaluated.groupBy(
        label.alias("agent_label"), "rule.os_text", "rule.browser_text"
    ).agg(
        F.min(struct(-col("event_ct"), "user_agent"))["user_agent"].alias(
            "example_agent"
        ),
        (_sum_matched_events() / F.sum("event_ct")).alias("covered_share"),
        F.max("precision").alias("precision"),
        count("*").alias("agent_ct"),
        *sums("event_ct", *COUNT_COLUMNS),
    )
    return with_view_rate(families).orderBy(desc("event_ct"), "example_agent")


def _sum_matched_events() -> Column:
    """Sum ``event_ct`` over rows whose user agent matches the row's ``rule``."""
    agent = col("user_agent")
    substrings = array_compact(array("rule.os_text", "rule.browser_text"))
    matches = (size(substrings) > 0) & forall(
        substrings, lambda text: agent.contains(text)
    )
    return F.sum(when(matches, col("event_ct")).otherwise(0))


def _filter_reliable_rules(proposals: DataFrame) -> DataFrame:
    """Evaluate each ``rule`` on all agents and keep those with enough support and ``precision``.

    The join is blocked on trigrams: a rule is compared only with agents that contain the first
    three letters of one of its texts.
    """
    rules = aggregate_for_skew_join(
        proposals, "rule", _sum_matched_events().alias("own_ct")
    )
    prefix = substring(coalesce("rule.os_text", "rule.browser_text"), 1, 3)
    rules = rules.filter(col("own_ct") >= MIN_RULE_EVENTS).withColumn("letters", prefix)
    trigrams = regexp_extract_all("user_agent", lit(r"(?=(\p{L}{3}))"), 1)
    agents = proposals.drop("rule").withColumn(
        "letters", explode(array_distinct(trigrams))
    )
    precision = (F.max("own_ct") / _sum_matched_events()).alias("precision")
    evaluated = aggregate_for_skew_join(
        agents.join(rules, "letters"), "rule", precision
    )
    return evaluated.filter(col("precision") >= MIN_PRECISION)


def _extract_keywords(
    text: Column, pattern: str = r"\p{L}{3,}+(?:-\p{L}++)*+"
) -> Column:
    """Extract distinct keywords, excluding stop words, version numbers and language codes."""
    cleaned = regexp_replace(text, rf"(?i)\b(?:{'|'.join(STOP_WORDS)})\b", " ")
    return array_distinct(regexp_extract_all(cleaned, lit(pattern), 0))


def _rules(agents: DataFrame) -> DataFrame:
    """Build a rule per family from its top-ranked keywords inside and outside parentheses.

    User agents list the platform inside parentheses and the product outside. Words are ranked by
    event count within the family; ties go to the lowest overall count, then the longest word.
    """

    def extract_candidates(text: Column) -> Column:
        capitalised_parts = _extract_keywords(text, r"\p{Lu}\p{Ll}{2,}+")
        return array_union(_extract_keywords(text), capitalised_parts)

    product = regexp_replace("user_agent", r"\([^()]*+", " ")
    word_counts = (
        agents.withColumn("product_words", extract_candidates(product))
        .withColumn("word", explode(extract_candidates(col("user_agent"))))
        .withColumn("is_product", array_contains("product_words", col("word")))
        .groupBy("family", "word", "is_product")
        .agg(*sums("event_ct"))
    )
    sort_key = struct(-col("event_ct"), "all_ct", -length("word"), "word")
    common_words = (
        word_counts.join(
            aggregate_for_skew_join(
                word_counts, "word", F.sum("event_ct").alias("all_ct")
            ),
            "word",
        )
        .join(
            aggregate_for_skew_join(
                agents, "family", F.sum("event_ct").alias("family_ct")
            ),
            "family",
        )
        .filter(col("event_ct") >= MIN_WORD_SHARE * col("family_ct"))
    )
    rule = struct(
        F.min(when(~col("is_product"), sort_key))["word"].alias("os_text"),
        F.min(when(col("is_product"), sort_key))["word"].alias("browser_text"),
    )
    return aggregate_for_skew_join(common_words, "family", rule.alias("rule"))
