"""Small synthetic test corpora and brute-force reference implementations."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Hashable, Iterable
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from sightline.llm.tiles import TiledJaccardJoin
from sightline.llm.tokenizer import DEFAULT_FILE

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Column names the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "row node key root size count digest level kept score lines position block pair part no lot "
    "shard document identity offset sequence_id length n_words n_lines margin copies col a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghiklmnoprstuvw"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` words replaced at random."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = prose(rng, 1)
    return " ".join(words)


def make_dissimilar_lines(count: int) -> list[str]:
    """Generate dissimilar lines from a vocabulary so small that many collide in a MinHash band."""
    rng = random.Random(0)
    vocabulary = prose(rng, 40).split()
    return [" ".join(rng.choices(vocabulary, k=60)) for _ in range(count)]


def spy_on_tiled_row_counts(monkeypatch) -> list[int]:
    """Return a list that records the member count of each ``TiledJaccardJoin.components`` call."""
    counts = []
    original_components = TiledJaccardJoin.components

    def components_spy(self, members, texts):
        counts.append(members.count())
        return original_components(self, members, texts)

    monkeypatch.setattr(TiledJaccardJoin, "components", components_spy)
    return counts


def documents(spark, rows: Iterable[tuple], extra_schema: str = "") -> DataFrame:
    """Build a (doc_id, text, ...) DataFrame in three partitions, plus ``CLASHING_NAMES`` columns."""
    df = spark.createDataFrame(
        list(rows), f"doc_id bigint, text string{extra_schema}"
    ).coalesce(3)
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


def reference_token_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component, by merging sets."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
