"""Turning mail and forum messages into conversations by what they quote, in built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    floor,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from sightline.operators.skew import (
    get_latest_records,
    with_previous_values,
    with_running_totals,
)
from sightline.sources.workspace import keeps_only_result, materialize

# A line's quote level is the number of > in this prefix.
_QUOTE_MARKS = r"\A[ \t>]*"
# A line such as "On Monday, Kim wrote:" right before a quotation.
_ATTRIBUTION = r"(?md)^(?=.*+\n\s*+>).*\bwrote:[ \t]*\n"
# Passages are sentences, so that partial and rewrapped quotations still match.
_PASSAGE_END = r"[.!?…][\"')\]]*+\s|[。！？]|\n[ \t]*+\n"
# The extent of a passage: one sentence, all the text of a quote level, or that and what it quotes.
_SENTENCE, _WHOLE, _EXCHANGE = range(3)


def link_quotations(messages: DataFrame, min_chars: int = 12) -> DataFrame:
    """Find what each message replies to, and put the messages in reply order without quotes.

    ``messages`` has ``role``, ``text`` and a ``message_id`` of any type that sorts in the order
    of sending, such as a struct of time and address. Each quoted sentence of ``min_chars`` or more
    letters and digits is hashed without case, spacing and punctuation, and traced to the latest
    earlier message that wrote it. So is the whole text of each quote level, however short, to the
    latest message that wrote just that; a text without letters and digits goes by its signs.

    The parent is the message found at the shallowest quote level, so a deeper level stands in for
    a lost message. There, a match of the whole text with what that text quotes ranks first, then
    one of the whole text, then that of the sentence with the fewest earlier writers. Ties go to
    the one with the most quoted text, then to the later one. Of messages with the same whole text,
    the latest unanswered one is taken if there is one. A message's first reply continues its
    conversation; any other reply opens a new one.

    Returns ``conversation_id`` (the opening message's id), ``turn`` (gapless from 0),
    ``message_id``, ``reply_to``, the ``quote_level`` of that link, ``role`` and ``text``. Null text
    becomes empty, and a null id sorts first. Rows that share an id are one message, and the one
    with the greatest text counts. Other columns are ignored, and no messages give no rows.
    """
    text = regexp_replace(coalesce("text", lit("")), "\r\n", "\n")
    # Structs are equal in joins even where they hold nulls.
    keyed = messages.select(
        struct("message_id").alias("message"), text.alias("text"), "role"
    )
    distinct = get_latest_records(keyed, ["message"], ["text", "role"])
    parsed = materialize(
        distinct.select("message", "role", _lines().alias("lines")), "messages"
    )
    parents = _find_parents(parsed, min_chars)
    own_lines = F.filter("lines", lambda line: line["level"] == 0)["body"]
    own_text = btrim(array_join(own_lines, "\n"), lit("\n"))
    return (
        parsed.select("message", "role", own_text.alias("text"))
        .join(parents, "message", "left")
        .join(_number_turns(parents), "message", "left")
        .select(
            coalesce("opener", "message")["message_id"].alias("conversation_id"),
            coalesce("turn", lit(0)).alias("turn"),
            "message.message_id",
            col("parent.message_id").alias("reply_to"),
            *("quote_level", "role", "text"),
        )
    )


def format_chats(turns: DataFrame, max_turns: int = 64) -> DataFrame:
    """Render linked messages as ChatML: ``conversation_id``, ``part``, ``n_turns`` and ``chat``.

    A conversation of more than ``max_turns`` goes on in further parts. A null role is ``user``.
    """
    role = coalesce("role", lit("user"))
    rendered = concat(lit("<|im_start|>"), role, lit("\n"), "text", lit("<|im_end|>\n"))
    in_order = sort_array(collect_list(struct("turn", rendered.alias("text"))))
    return turns.groupBy(
        "conversation_id", floor(col("turn") / max_turns).alias("part")
    ).agg(count("*").alias("n_turns"), concat_ws("", in_order["text"]).alias("chat"))


def _lines() -> Column:
    """The lines of ``text`` with their quote ``level`` and ``body``, without attributions."""

    def parse(line: Column) -> Column:
        level = regexp_count(regexp_extract(line, _QUOTE_MARKS, 0), lit(">"))
        body = when(level > 0, regexp_replace(line, _QUOTE_MARKS, "")).otherwise(line)
        return struct(level.alias("level"), body.alias("body"))

    return transform(split(regexp_replace("text", _ATTRIBUTION, ""), "\n"), parse)


def _text_at_quote_level(level: Column) -> Column:
    """The ``lines`` of one quote level in lower case, with the other lines left blank."""

    def body(line: Column) -> Column:
        return when(line["level"] == level, line["body"]).otherwise("")

    return lower(array_join(transform("lines", body), "\n"))


def _strip_non_alphanumeric(text: Column) -> Column:
    return regexp_replace(text, r"[^\p{L}\p{N}]+", "")


def _normalize_full_text(text: Column) -> Column:
    """The letters and digits of a text, or its signs if it has none."""
    signs = regexp_replace(text, r"(?U)\s+", "")
    return when(text.rlike(r"[\p{L}\p{N}]"), _strip_non_alphanumeric(text)).otherwise(
        signs
    )


def _extract_passages(parsed: DataFrame, min_chars: int) -> DataFrame:
    """The hash, extent and length of each passage of each message, with its quote level."""

    def passage(extent: int, *texts: Column | str) -> Column:
        return struct(
            xxhash64(lit(extent), *texts).alias("passage"),
            lit(extent).alias("extent"),
            length(texts[-1]).alias("chars"),
        )

    level = col("level")
    texts = (
        parsed.withColumn("level", explode(array_distinct("lines.level")))
        .withColumns(
            {
                "text": _text_at_quote_level(level),
                "quoted": _text_at_quote_level(level + 1),
            }
        )
        .withColumns(
            {
                "whole": _normalize_full_text(col("text")),
                "quoted": _normalize_full_text(col("quoted")),
            }
        )
    )
    sentences = transform(
        array_distinct(transform(split("text", _PASSAGE_END), _strip_non_alphanumeric)),
        lambda sentence: passage(_SENTENCE, sentence),
    )
    blocks = array(passage(_WHOLE, "whole"), passage(_EXCHANGE, "whole", "quoted"))
    passages = texts.select("message", "level", inline(concat(sentences, blocks)))
    least_chars = when(col("extent") == _SENTENCE, max(min_chars, 1)).otherwise(1)
    return passages.filter(col("chars") >= least_chars)


@keeps_only_result
def _count_writers(parsed: DataFrame, min_chars: int) -> DataFrame:
    """The passages with their number of ``writers`` so far, and that less their direct quotes."""
    passages = materialize(_extract_passages(parsed, min_chars), "passages")
    wrote, answered = ((col("level") == level).cast("int") for level in (0, 1))
    steps = passages.withColumns({"wrote": wrote, "change": wrote - answered})
    totals = {"writers": "wrote", "balance": "change"}
    return with_running_totals(steps, ["passage"], _passage_sort_order(), totals).drop(
        "wrote", "change"
    )


def _passage_sort_order() -> list[Column | str]:
    """The order of sending, such that a message cannot be traced to itself."""
    return ["message", desc("level")]


@keeps_only_result
def _find_parents(parsed: DataFrame, min_chars: int) -> DataFrame:
    """Join each quoted passage to its latest earlier writer, and let the passages vote.

    The join is a scan over the sorted passages, so a sentence that many messages write and quote
    costs one row for each and is spread over tasks. Writers and replies of one whole text also
    pair up like brackets: a reply finds the latest unanswered writer at the balance it undoes.
    """
    level, balance = col("level"), col("balance")
    passages = _count_writers(parsed, min_chars).withColumns(
        {"writer": when(level == 0, col("message")), "paired": lit(False)}
    )
    brackets = passages.filter((col("extent") != _SENTENCE) & (level <= 1)).withColumns(
        {"passage": xxhash64("passage", balance + level), "paired": lit(True)}
    )
    candidates = passages.unionByName(brackets).drop("balance")
    traced = with_previous_values(
        candidates, ["passage"], _passage_sort_order(), {"parent": "writer"}
    )
    evidence = struct("extent", "paired", (-col("writers")).alias("rarity"))
    votes = (
        traced.filter((level > 0) & col("parent").isNotNull())
        .groupBy("message", "parent", (-level).alias("nearness"))
        .agg(F.max(evidence).alias("evidence"), F.sum("chars").alias("chars"))
    )
    winners = get_latest_records(
        votes, ["message"], ["nearness", "evidence", "chars", "parent"]
    )
    return winners.select("message", "parent", (-col("nearness")).alias("quote_level"))


@keeps_only_result
def _number_turns(parents: DataFrame) -> DataFrame:
    """The ``opener`` and ``turn`` of every first reply, by pointer doubling.

    First replies form chains, so no join key repeats however many replies a message has. Each
    step moves only the messages that have not reached their opener yet.
    """
    chains = parents.groupBy(col("parent").alias("opener")).agg(
        F.min("message").alias("message")
    )
    first_step = {"turn": lit(1).cast("bigint"), "arrived": lit(False)}
    climbing = materialize(chains.withColumns(first_step), "turns")
    arrived = climbing.limit(0)
    while not climbing.isEmpty():
        known = climbing.union(arrived)
        onward = known.select(
            col("message").alias("opener"), struct("*").alias("onward")
        )
        jumped = climbing.join(onward, "opener", "left").select(
            coalesce("onward.opener", "opener").alias("opener"),
            "message",
            (col("turn") + coalesce("onward.turn", lit(0))).alias("turn"),
            coalesce("onward.arrived", lit(True)).alias("arrived"),
        )
        jumped = materialize(jumped, "turns")
        climbing = jumped.filter("NOT arrived")
        arrived = arrived.union(jumped.filter("arrived"))
    return arrived.drop("arrived")
