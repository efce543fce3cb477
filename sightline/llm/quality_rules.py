"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

The method is Learn then Test (Angelopoulos et al., 2021), in built-in functions only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    exp,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log1p,
    log2,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from sightline.llm.joins import hash_group_key, broadcast_or_salted_join
from sightline.sources.workspace import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
# Each rule is a signal over the measures, higher being worse, with its customary cutoff.
RULES = {
    "symbols": ("n_symbols / n_words", 0.1),
    "capitals": ("n_capitals / word_chars", 0.2),
    "duplicate_lines": ("n_dup_lines / n_lines", 0.3),
    "repeats": ("n_repeat_words / n_words", 0.15),
    "long_words": ("word_chars / n_words", 10.0),
}
# Candidate cutoffs are the customary ones times 2 ** (level / LEVELS_PER_DOUBLING).
LEVELS_PER_DOUBLING = 8
LEVELS = range(-16, 49)


def compute_text_metrics(documents: DataFrame, *kept: Column | str) -> DataFrame:
    """The ``kept`` columns and these measures of each whole ``text``, all zero for null.

    Words lie between ASCII white space. ``word_chars`` counts their code points, ``n_symbols``
    the characters ``#*$%&|<>``, ``n_capitals`` the upper-case letters, ``n_lines`` the lines with
    a word, ``n_dup_lines`` those equal to an earlier one, and ``n_repeat_words`` the words in
    windows of eight that occur more than once.
    """
    text = coalesce("text", lit(""))
    parts = struct(
        text.alias("text"),
        regexp_extract_all(text, lit(r"\S+"), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    )
    # A generator keeps the optimizer from splitting the text again wherever the words are used.
    split = documents.select(struct(*kept).alias("kept"), inline(array(parts)))
    measures = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_lines": size("lines"),
    }
    return split.select(
        "kept.*", *(v.cast("bigint").alias(name) for name, v in measures.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Most texts are cleared by their windows' hashes. The others compare the windows' text."""
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)

    def window(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def with_equal_neighbour(ordered: Column) -> Column:
        def is_repeat(own: Column, i: Column) -> Column:
            return own["text"].isin(
                get(ordered, i - 1)["text"], get(ordered, i + 1)["text"]
            )

        return F.filter(ordered, is_repeat)["start"]

    def cover(so_far: Column, start: Column) -> Column:
        added = least(start - so_far["start"], lit(REPEAT_WINDOW))
        return struct(start.alias("start"), (so_far["words"] + added).alias("words"))

    def placed(start: Column) -> Column:
        return struct(concat_ws(" ", window(start)).alias("text"), start.alias("start"))

    hashes = transform(starts, lambda start: xxhash64(window(start)))
    ordered = sort_array(transform(starts, placed))
    repeats = sort_array(flatten(transform(array(ordered), with_equal_neighbour)))
    nothing = struct(lit(-REPEAT_WINDOW).alias("start"), lit(0).alias("words"))
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) == size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(aggregate(repeats, nothing, cover)["words"])
    )


def apply_quality_rules(
    documents: DataFrame,
    holdout: DataFrame,
    strata: Sequence[str] = ("lang",),
    max_false_rejection: float = 0.05,
    error_rate: float = 0.05,
    rules: Mapping[str, tuple[str, float]] = RULES,
) -> DataFrame:
    """Judge every document by cutoffs that are calibrated for its stratum.

    A document fails the base rules if it has under 20 words or over 30% of them are repeats. The
    others are judged by ``rules``, scaled per stratum by ``select_levels``. ``holdout`` has
    ``doc_id`` and ``quality`` (1 good, 0 bad), and must not have been used to devise the rules.
    With probability ``1 - error_rate``, no stratum then rejects more than ``max_false_rejection``
    of its distinct good texts that pass the base rules.

    Returns a row per input row: ``doc_id``, the columns of ``measure_texts``, ``base_failed``,
    ``kept``, the ``failed_rules``, and ``cutoff_scale``, the factor on the customary cutoffs. It
    is null where there are too few labels for the guarantee, and only the base rules apply then.
    Null and empty texts fail the base rules, null is a stratum, and a signal equal to its cutoff
    passes. Null labels and ids are no evidence; copies of a text count once, as good if any label
    says so. Other columns are ignored, and no documents give no rows.
    """
    identity = (
        "doc_id",
        hash_group_key(*strata).alias("stratum"),
        xxhash64("text").alias("digest"),
    )
    measured = materialize(compute_text_metrics(documents, *identity), "measures")
    excess = {name: expr(signal) / cutoff for name, (signal, cutoff) in rules.items()}
    needed = {name: _min_passing_level(value) for name, value in excess.items()}
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    labelled = (
        measured.filter(~base_failed)
        .select(
            *measured.columns[:3], array_max(array(*needed.values())).alias("level")
        )
        .distinct()
        .join(
            holdout.groupBy("doc_id").agg(F.max("quality").alias("quality")), "doc_id"
        )
        .groupBy("stratum", "digest", "level")
        .agg((F.max("quality") == 1).alias("is_good"))
    )
    levels = materialize(
        select_levels(labelled, max_false_rejection, error_rate), "levels"
    )

    failures = [
        when(~base_failed & (own > col("level")), name) for name, own in needed.items()
    ]
    failed_rules = array_compact(array(*failures))
    return broadcast_or_salted_join(measured, levels, "stratum", "doc_id").select(
        *measured.drop("stratum", "digest").columns,
        base_failed.alias("base_failed"),
        (~base_failed & (size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("failed_rules"),
        F.pow(2, col("level") / LEVELS_PER_DOUBLING).alias("cutoff_scale"),
    )


def select_levels(
    labelled: DataFrame, max_false_rejection: float, error_rate: float
) -> DataFrame:
    """Choose a cutoff ``level`` for each ``stratum`` in which one can be certified.

    ``labelled`` has ``stratum``, ``is_good`` and the lowest ``level`` that passes each document.
    A level is certified if an exact binomial test rules out that it rejects more than
    ``max_false_rejection`` of the good documents. Levels are tested in a fixed sequence from
    loose to strict, which needs no correction, and ``error_rate`` is divided among the strata
    (Bonferroni). Of the certified levels, the one that misjudges the fewest documents wins, and
    of equals the loosest.
    """
    cells = labelled.groupBy("stratum", "level").agg(
        count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad")
    )
    histograms = cells.groupBy("stratum").agg(
        F.sum("good").alias("n_good"),
        collect_list(struct("level", "good", "bad")).alias("cells"),
    )
    histograms = materialize(histograms.filter(col("n_good") > 0), "histograms")
    significance = error_rate / max(histograms.count(), 1)
    tolerated = max_allowed_rejections(col("n_good"), max_false_rejection, significance)
    # An empty cell above the last level makes that level a candidate in every stratum.
    top = struct(
        lit(LEVELS.stop).alias("level"), lit(0).alias("good"), lit(0).alias("bad")
    )
    tested = materialize(
        histograms.withColumn("tolerated", tolerated), "strata"
    ).select("stratum", "n_good", "tolerated", inline(concat("cells", array(top))))
    at_or_above = Window.partitionBy("stratum").orderBy(desc("level"))
    candidates = tested.select(
        "stratum",
        "n_good",
        "tolerated",
        (col("level") - 1).alias("level"),
        F.sum("good").over(at_or_above).alias("good_rejected"),
        F.sum("bad").over(at_or_above).alias("bad_rejected"),
    )
    gain = col("bad_rejected") - col("good_rejected")
    best = F.max(struct(gain.alias("gain"), "level", "n_good", "good_rejected")).alias(
        "best"
    )
    certified = candidates.filter(col("good_rejected") <= col("tolerated"))
    return (
        certified.groupBy("stratum").agg(best).select("stratum", "best.*").drop("gain")
    )


def max_allowed_rejections(trials: Column, rate: float, significance: float) -> Column:
    """The largest k with P(Binomial(trials, rate) <= k) <= significance; -1 if there is none.

    Equivalently, the Clopper-Pearson upper bound for k of ``trials`` is at most ``rate``.
    """
    if not (0 < rate < 1 and 0 < significance < 0.5):
        raise ValueError(
            "the rate must lie between 0 and 1, and the error rate below a half"
        )

    def state(log_mass: Column, total: Column, passed: Column) -> Column:
        return struct(
            log_mass.alias("log_mass"), total.alias("total"), passed.alias("passed")
        )

    def add_term(so_far: Column, k: Column) -> Column:
        total = so_far["total"] + exp(so_far["log_mass"])
        log_ratio = log((trials - k) / (k + 1) * (rate / (1 - rate)))
        passed = so_far["passed"] + (total <= significance).cast("int")
        return state(so_far["log_mass"] + log_ratio, total, passed)

    up_to_mean = sequence(lit(0), (trials * rate).cast("int"))
    first = state(trials * log1p(lit(-rate)), lit(0.0), lit(-1))
    return aggregate(up_to_mean, first, add_term)["passed"]


def _min_passing_level(excess: Column) -> Column:
    """The lowest level that lets a signal pass which is ``excess`` times its customary cutoff."""
    level = when(col("n_words") > 0, ceil(log2(excess) * LEVELS_PER_DOUBLING))
    return least(greatest(level, lit(LEVELS.start)), lit(LEVELS.stop)).cast("int")
