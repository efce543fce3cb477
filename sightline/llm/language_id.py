"""Compression-based language identification using one zstandard dictionary per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    desc,
    greatest,
    length,
    lit,
    lower,
    pmod,
    regexp_replace,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from sightline.llm.sampling import sample_distinct
from sightline.llm.tasks import make_text_udf

UNDETERMINED = "und"
MAX_LANGUAGES = 512
EXCERPT_CHARS = 256
_TYPICAL_BYTES = 2048
# As a frame grows, matches within the text displace dictionary matches, and eventually the
# dictionary falls outside the window. Each chunk of this size is therefore a separate frame.
_CHUNK_BYTES = 8192
_PREDICTION_TYPE = pa.struct(
    {"best_lang": pa.string(), "score": pa.float64(), "margin": pa.int64()}
)


@dataclass(frozen=True)
class LanguageModel:
    """A zstandard raw-content dictionary for each language, the most frequent language first."""

    dictionaries: dict[str, bytes]
    level: int = 5

    def compressed_sizes(self, texts: list[bytes]) -> np.ndarray:
        """Return the compressed size per text (row) and language (column), summed over chunks."""
        sizes = np.zeros((len(texts), len(self.dictionaries)), np.int64)
        for lang_idx, dict_bytes in enumerate(self.dictionaries.values()):
            compressor = self._compressor(dict_bytes)
            sizes[:, lang_idx] = [
                sum(len(compressor.compress(chunk)) for chunk in _iter_chunks(text))
                for text in texts
            ]
        return sizes

    def judge(self, texts: pa.Array) -> pa.Array:
        """Predict ``best_lang``, ``score`` and ``margin`` for each normalized text."""
        languages = list(self.dictionaries)
        encoded_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        predictions = [(UNDETERMINED, 0.0, 0)] * len(encoded_texts)
        if languages:
            sizes = self.compressed_sizes(encoded_texts)
            size_deltas = np.sort(sizes - sizes.min(axis=1, keepdims=True), axis=1)
            scores = 1 / np.exp2(-size_deltas).sum(axis=1)
            margins = (
                size_deltas[:, 1].tolist()
                if len(languages) > 1
                else [None] * len(encoded_texts)
            )
            for row, best_idx in enumerate(sizes.argmin(axis=1).tolist()):
                if encoded_texts[row]:
                    predictions[row] = languages[best_idx], scores[row], margins[row]
        return pa.array(predictions, _PREDICTION_TYPE)

    def _compressor(self, dict_bytes: bytes) -> zstandard.ZstdCompressor:
        """Build a compressor. All languages share parameters, tuned to match even short words."""
        params = zstandard.ZstdCompressionParameters.from_level(
            self.level,
            source_size=_TYPICAL_BYTES,
            dict_size=max(map(len, self.dictionaries.values())),
            min_match=4,
        )
        dictionary = zstandard.ZstdCompressionDict(
            dict_bytes, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(compression_params=params, dict_data=dictionary)


def fit_language_model(labeled_df: DataFrame, sample_size: int = 512) -> LanguageModel:
    """Build each language's dictionary from excerpts of ``sample_size`` distinct texts.

    ``labeled_df`` must have ``text`` and ``lang``. Rows with no language or no letters are not
    sampled. To bound the model size, more than ``MAX_LANGUAGES`` languages raises ``ValueError``.
    """
    with_lang_df = labeled_df.select("lang", "text").dropna(subset="lang")
    lang_counts_df = with_lang_df.groupBy("lang").count().orderBy(desc("count"), "lang")
    languages = [row["lang"] for row in lang_counts_df.take(MAX_LANGUAGES + 1)]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")

    text_hash = xxhash64("text")
    valid_df = with_lang_df.filter(col("text").rlike(r"\p{L}"))
    sample_df = sample_distinct(valid_df, ["lang"], text_hash, sample_size)
    normalized_text = _normalize_text(col("text"))
    start = (
        pmod(text_hash, greatest(length(normalized_text) - EXCERPT_CHARS, lit(1))) + 1
    )
    excerpt = substring(normalized_text, start.cast("int"), EXCERPT_CHARS).alias(
        "excerpt"
    )
    sorted_excerpts = sort_array(collect_list(struct("draw", excerpt)))["excerpt"]
    text_by_lang = dict(
        sample_df.groupBy("lang").agg(concat_ws(" ", sorted_excerpts)).collect()
    )
    return LanguageModel(
        {
            lang: text_by_lang[lang].encode()
            for lang in languages
            if lang in text_by_lang
        }
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_margin: int = 3
) -> DataFrame:
    """Detect the language of each ``text`` by finding the dictionary that compresses it best.

    Adds ``best_lang``; its ``margin`` in bytes over the runner-up; a ``score`` from 0 to 1, where
    each byte of margin doubles the odds; and ``detected_lang``, which is ``und`` when the margin
    is below ``min_margin``. Case, digits and punctuation are ignored. Long texts are compressed
    in full, in consecutive chunks, so all parts carry equal weight.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model is
    empty. With a single language, the margin is null and ``min_margin`` has no effect. Ties go to
    the more frequent language. Rows are classified independently. The output columns overwrite
    any of the same name, and other columns pass through.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    predict_udf = make_text_udf(
        lambda texts: broadcast_model.value.judge(texts),
        "struct<best_lang: string, score: double, margin: bigint>",
    )
    input_df = documents.drop(*_PREDICTION_TYPE.names, "detected_lang")
    scored_df = input_df.select(
        struct("*").alias("row"), predict_udf(_normalize_text(col("text"))).alias("v")
    )
    detected_lang = when(col("v.margin") < min_margin, UNDETERMINED).otherwise(
        col("v.best_lang")
    )
    return scored_df.select("row.*", "v.*", detected_lang.alias("detected_lang"))


def _iter_chunks(text: bytes) -> Iterator[bytes]:
    return (
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    )


def _normalize_text(text: Column) -> Column:
    """Lowercase and collapse runs of non-letters to one space; return null if there are no letters."""
    words = regexp_replace(text, r"[^\p{L}\p{M}]+", " ")
    return when(text.rlike(r"\p{L}"), lower(words))
