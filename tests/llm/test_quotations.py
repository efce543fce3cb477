"""Tests for linking replies to parent messages by quoted text. All messages are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, when

from sightline.llm.quotations import format_chats, link_quotations
from tests.llm.corpus import documents, prose

QUESTION = "How do I repot a fern? It has outgrown its pot, and the roots are showing."
ANSWER = "Use a slightly larger pot."
MESSAGES = {
    1: QUESTION,
    2: f"On Monday, Kim wrote:\r\n> it has OUTGROWN its pot\r\n> and the roots are showing\r\n\r\n{ANSWER}",
    3: f"That worked nicely.\n\n> > {QUESTION}\n>\n> {ANSWER}",
    4: "> How do I repot a fern?\nDivide it instead.",
    5: ">> Divide it instead.\n> This reply was lost in transit.\nAgreed, on both counts.",
    6: "> Nobody here has ever said this.\nAs Kim wrote:\n  two > one",
    7: "> Yes.\n> I quote only myself here.\nI quote only myself here.",
    8: None,
    9: "",
    10: "> Written only afterwards.",
    11: "Written only afterwards.",
    None: "Yes.",
}


def messages(spark, rows):
    df = documents(spark, rows).withColumnRenamed("doc_id", "message_id")
    return df.withColumn("role", when(col("message_id") % 2 == 0, "assistant"))


@pytest.fixture(scope="module")
def linked(spark):
    return link_quotations(
        messages(spark, [*MESSAGES.items(), (1, QUESTION), (1, None)])
    )


def test_links_replies_and_strips_quotes(linked):
    actual = {
        row.message_id: (
            row.conversation_id,
            row.turn,
            row.reply_to,
            row.quote_level,
            row.text,
        )
        for row in linked.collect()
    }
    assert linked.count() == len(actual)
    assert actual == {
        1: (1, 0, None, None, QUESTION),
        2: (1, 1, 1, 1, ANSWER),
        3: (1, 2, 2, 1, "That worked nicely."),
        4: (4, 0, 1, 1, "Divide it instead."),
        5: (4, 1, 4, 2, "Agreed, on both counts."),
        6: (6, 0, None, None, "As Kim wrote:\n  two > one"),
        7: (7, 0, None, None, "I quote only myself here."),
        **{message_id: (message_id, 0, None, None, "") for message_id in (8, 9, 10)},
        11: (11, 0, None, None, MESSAGES[11]),
        None: (None, 0, None, None, "Yes."),
    }


def test_formats_chats_in_reply_order_and_splits_at_max_turns(linked):
    chats_df = (
        format_chats(linked, max_turns=2).filter("conversation_id = 1").orderBy("part")
    )
    assert [row.chat for row in chats_df.collect()] == [
        f"<|im_start|>user\n{QUESTION}<|im_end|>\n<|im_start|>assistant\n{ANSWER}<|im_end|>\n",
        "<|im_start|>user\nThat worked nicely.<|im_end|>\n",
    ]


def test_reconstructs_interleaved_threads_with_shared_sentence(spark):
    rng = random.Random(1)
    rows, expected, latest_by_thread = [], {}, {}
    for message_id, thread in enumerate(rng.choices(range(12), [8] + [1] * 11, k=90)):
        body = f"Thanks for writing. {prose(rng, 30_000 if message_id == 5 else 8)}."
        root_id, turn, quoted = latest_by_thread.get(thread, (message_id, -1, ""))
        rows.append((message_id, f"> {quoted}\n{body}"))
        expected[message_id] = latest_by_thread[thread] = (root_id, turn + 1, body)
    actual = link_quotations(messages(spark, rows)).collect()
    assert {
        row.message_id: (row.conversation_id, row.turn, row.text) for row in actual
    } == expected


def test_short_messages_match_as_parents_when_fully_quoted(spark):
    texts = [QUESTION, "Wait. Is it dry?\nOr wet?", "No.", "👍", "?!", "7", ANSWER]
    quotes = ["", QUESTION, "wait is it\n> dry or wet", *texts[2:-1]]
    rows = [
        (n, f"> {quote}\n{text}") for n, (quote, text) in enumerate(zip(quotes, texts))
    ]
    rows += [
        (7, ""),
        (8, ">\nAn empty quote."),
        (9, "> Is it dry?\nToo little to go by."),
    ]
    actual = link_quotations(messages(spark, rows)).orderBy("message_id").collect()
    assert [row.reply_to for row in actual] == [None, *range(6), None, None, None]


def test_shared_text_does_not_link_replies_across_threads(spark):
    footer = "This message is meant only for the members of the fern society and their guests."
    cases = [
        (f"Is the soil too wet? It smells musty. {footer}", None),
        (f"Why? {footer}", None),
        (f"Which pots are best? {footer}", None),
        (f"> Is the soil too wet? {footer}\nYes.", 0),
        (f"> Why? {footer}\nYes.", 1),
        (f">> Is the soil too wet? {footer}\n> Yes.\nI will drain it.", 3),
        (QUESTION, None),
        (QUESTION, None),
        (f"> {QUESTION}\nIn spring.", 7),
        (f"> {QUESTION}\nGently.", 6),
        (f"> {QUESTION}\nNot at all.", 7),
    ]
    messages_df = messages(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    actual = link_quotations(messages_df).orderBy("message_id").collect()
    assert [row.reply_to for row in actual] == [parent for _, parent in cases]


def test_empty_input_returns_no_chats(spark):
    assert format_chats(link_quotations(messages(spark, []))).collect() == []
