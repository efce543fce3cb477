"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. Null or empty text, null or duplicate ids,
extra columns and empty inputs are all supported; see each stage for how they are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from sightline.llm.jaccard_join import drop_near_duplicates
from sightline.llm.line_dedup import dedup_lines
from sightline.llm.mixing import resample_documents
from sightline.llm.packing import tokenize_into_pieces, pack_pieces
from sightline.llm.quality_classifier import fit_quality_model
from sightline.llm.queries import (
    MIN_QUALITY,
    SOURCE_WEIGHTS,
    read_corpus_table,
    read_trusted_ids,
)
from sightline.sources.workspace import keeps_only_result


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the trusted documents.

    Null text is scored as empty. If no document is labelled as trusted, all are kept.
    """
    model = fit_quality_model(docs, read_trusted_ids(spark, sf_dir))
    return docs.filter(model.score(col("text")) >= MIN_QUALITY)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents with no lines left.

    ``n_chars`` is recomputed from the new text. Documents that had no lines are left unchanged.
    """
    deduplicated = dedup_lines(docs.select("doc_id", "text", struct("*").alias("row")))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    should_keep = (col("n_removed") == 0) | (col("n_removed") < col("n_lines"))
    return deduplicated.filter(should_keep).select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates at a Jaccard similarity of 0.8 or more on five-word shingles.

    The smallest id in each cluster is kept. Documents without words are never clustered.
    Duplicate rows are kept once.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the documents to match ``SOURCE_WEIGHTS``, assigned to the sources in order.

    A document is sampled up to three times and keeps its id. Documents without words are never
    sampled. A null source is ordered last.
    """
    return resample_documents(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, returning one row per piece with its ``ids`` and position.

    Null or empty text produces only the end-of-document token.
    """
    return pack_pieces(tokenize_into_pieces(docs)).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = keeps_only_result(stage)(spark, docs, sf_dir)
    return docs
