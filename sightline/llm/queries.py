"""Queries that run the operators on full stored tables with production settings.

Each query takes a Spark session and a directory containing ``documents`` (``doc_id``, ``text``,
``lang``, ``source``), ``labels`` (``doc_id``, ``quality``) or ``embeddings`` (``vec_id``,
``embedding``) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, size

from sightline.llm import mixing
from sightline.llm.embedding_dedup import link_embeddings
from sightline.llm.jaccard_join import jaccard_join
from sightline.llm.language_id import fit_language_model, identify_languages
from sightline.llm.line_dedup import dedup_lines
from sightline.llm.packing import tokenize_into_pieces, pack_pieces
from sightline.llm.quality_classifier import fit_quality_model
from sightline.llm.quality_rules import apply_quality_rules
from sightline.llm.token_counts import count_tokens
from sightline.sources.folders import fits_file_limits
from sightline.sources.tables import table_path

TOKEN_LIMIT = 1024
SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY = 0.3
# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table, repartitioning it if it is too small to give every core an input split."""
    df = spark.read.parquet(table_path(data_dir, name))
    parallelism = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) < parallelism and fits_file_limits(
        df, parallelism * _MIN_SPLIT_BYTES
    ):
        return df.repartition(parallelism, df.columns[0])
    return df


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents labelled good."""
    return (
        spark.read.parquet(table_path(data_dir, "labels"))
        .filter("quality = 1")
        .select("doc_id")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed ``TOKEN_LIMIT``."""
    counts = count_tokens(read_corpus_table(spark, data_dir))
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    n_chunks = size("running_tokens").alias("n_chunks")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, n_chunks)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and rule results, calibrating per-language cutoffs on the labels."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    rule_results = apply_quality_rules(read_corpus_table(spark, data_dir), labels)
    return rule_results.withColumn("failed_rules", array_join("failed_rules", ","))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word usage with ``SOURCE_WEIGHTS`` assigned to sources round-robin."""
    doc_sizes = mixing.compute_document_sizes(read_corpus_table(spark, data_dir))
    targets = mixing.source_targets(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    )
    return mixing.compute_document_usage(
        doc_sizes, targets, mixing.schedule_mix(doc_sizes, targets)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    pieces = tokenize_into_pieces(read_corpus_table(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents.

    ``detected_lang`` equals the prediction, or ``und`` if the margin is too small to be reliable.
    """
    held_out = _in_fold(2, of=4).alias("held_out")
    documents = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", "lang", held_out
    )
    predictions = identify_languages(
        documents, fit_language_model(documents.filter("NOT held_out"))
    )
    lang_pred = col("best_lang").alias("lang_pred")
    return predictions.select(
        "doc_id", "held_out", lang_pred, "score", "margin", "detected_lang"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component at a cosine similarity threshold of 0.9."""
    return link_embeddings(
        spark.read.parquet(table_path(data_dir, "embeddings")), threshold=0.9
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with near-duplicates of earlier lines removed."""
    return dedup_lines(read_corpus_table(spark, data_dir).select("doc_id", "text"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's links and connected component (Jaccard threshold 0.9, 3-word shingles)."""
    joined = jaccard_join(read_corpus_table(spark, data_dir), words=3, threshold=0.9)
    return joined.select("doc_id", "n_shingles", "component_id", "n_links", "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good with a model trained on 80% of the documents."""
    held_out = _in_fold(0, of=5).alias("held_out")
    documents = read_corpus_table(spark, data_dir).select("doc_id", "text", held_out)
    model = fit_quality_model(
        documents.filter("NOT held_out"), read_trusted_ids(spark, data_dir)
    )
    scored = documents.select(
        "doc_id", "held_out", model.score(col("text")).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document hashes to ``fold`` out of ``of`` folds. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
