"""Exact per-document token counts, computed by composing per-chunk state maps."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    lit,
    log2,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from sightline.llm.splitter import START
from sightline.llm.tasks import make_text_udf
from sightline.llm.tokenizer import Tokenizer, distribute_tokenizer

# A chunk's exit state and token count, indexed by entry state.
STATE_MAP_TYPE = "array<struct<state: bigint, tokens: bigint>>"
_ARROW_STATE_MAP = pa.list_(pa.struct({"state": pa.int64(), "tokens": pa.int64()}))


def count_tokens(
    documents: DataFrame, tokenizer_path: str | None = None, chunk_bytes: int = 32_768
) -> DataFrame:
    """Count the tokens in each document's ``text`` without materializing them.

    The tokenizer is compiled to transducers whose transitions carry token counts. Each text is
    split into chunks of about ``chunk_bytes``. The first chunk is counted in the task that reads
    it, so short texts are never shuffled. The rest are shuffled across tasks, which return a state
    map because the entry state is unknown. A prefix scan then composes each text's maps.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, and
    ``running_tokens``, the cumulative count after each chunk. A special token's string counts as
    one token. Null text is treated as empty, null and duplicate ids are passed through, other
    columns are ignored, and empty input yields no rows.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")
    get_tokenizer = distribute_tokenizer(documents.sparkSession, tokenizer_path)
    split_udf = make_text_udf(
        lambda texts: _split_and_count_first_chunks(
            get_tokenizer(), texts, chunk_bytes
        ),
        f"struct<first_map: {STATE_MAP_TYPE}, later_chunks: array<binary>>",
    )
    state_map_udf = make_text_udf(
        lambda chunks: _compute_state_maps(get_tokenizer(), chunks), STATE_MAP_TYPE
    )

    text = coalesce("text", lit(""))
    key_columns = ["doc_id", "digest", "n_bytes"]
    split_docs = documents.select(
        "doc_id",
        xxhash64(text).alias("digest"),
        octet_length(text).cast("bigint").alias("n_bytes"),
        split_udf(text).alias("opened"),
    )
    all_chunks = array_prepend("opened.later_chunks", lit(None).cast("binary"))
    chunks = split_docs.select(
        *key_columns,
        "opened.first_map",
        posexplode(all_chunks).alias("chunk_no", "chunk"),
    )
    deduped = chunks.groupBy(*chunks.columns).agg(count("*").alias("copies"))
    state_map = coalesce(state_map_udf("chunk"), "first_map").alias("state_map")
    chunk_maps = deduped.select(
        *key_columns, "copies", struct("chunk_no", state_map).alias("chunk")
    )
    doc_maps = chunk_maps.groupBy(*key_columns, "copies").agg(
        collect_list("chunk").alias("chunks")
    )
    running_tokens = transform(
        _prefix_scan(sort_array("chunks")["state_map"]),
        lambda prefix: prefix[START]["tokens"],
    )
    doc_counts = doc_maps.select(
        *key_columns,
        explode(array_repeat(running_tokens, col("copies").cast("int"))).alias(
            "running_tokens"
        ),
    )
    n_tokens = element_at("running_tokens", -1).alias("n_tokens")
    return doc_counts.select("doc_id", "n_bytes", n_tokens, "running_tokens")


def _prefix_scan(maps: Column) -> Column:
    """Compose each state map with all preceding maps using a Hillis-Steele scan."""

    def compose(first: Column, second: Column) -> Column:
        return transform(
            first,
            lambda transition: struct(
                second[transition["state"]]["state"].alias("state"),
                (transition["tokens"] + second[transition["state"]]["tokens"]).alias(
                    "tokens"
                ),
            ),
        )

    def apply_scan_step(prefixes: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            prefixes,
            lambda x, i: when(i >= stride, compose(prefixes[i - stride], x)).otherwise(
                x
            ),
        )

    return aggregate(
        sequence(lit(0), log2(size(maps)).cast("int")), maps, apply_scan_step
    )


def _split_and_count_first_chunks(
    tokenizer: Tokenizer, texts: pa.Array, chunk_bytes: int
) -> pa.Array:
    """Return each text's first-chunk state map (``START`` only) and its remaining chunks."""
    first_chunks = texts.cast(pa.binary())
    later_chunks = [[] for _ in range(len(texts))]
    is_long = pc.greater(pc.binary_length(texts), chunk_bytes)
    heads = []
    for row in pc.indices_nonzero(is_long).to_pylist():
        head, *later_chunks[row] = tokenizer.chunks(
            first_chunks[row].as_py(), chunk_bytes
        )
        heads.append(head)
    first_chunks = pc.replace_with_mask(
        first_chunks, is_long, pa.array(heads, pa.binary())
    )
    transitions = zip(*tokenizer.count(first_chunks, np.full(len(texts), START)))
    fields = {
        "first_map": pa.array(
            [[transition] for transition in transitions], _ARROW_STATE_MAP
        ),
        "later_chunks": pa.array(later_chunks, pa.list_(pa.binary())),
    }
    return pa.record_batch(fields).to_struct_array()


def _compute_state_maps(tokenizer: Tokenizer, chunks: pa.Array) -> pa.Array:
    maps = [
        chunk and list(zip(*tokenizer.state_map(chunk))) for chunk in chunks.to_pylist()
    ]
    return pa.array(maps, _ARROW_STATE_MAP)
