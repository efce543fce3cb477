"""Base class for streaming jobs: file source, query lifecycle and log replay."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, format_string, unix_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sightline.session import SHUFFLE_PARTITIONS, session_settings
from sightline.sources.folders import Folder
from sightline.sources.tables import SCHEMAS, read_log, read_table
from sightline.sources.text import with_source_file, write_partitioned_lines
from sightline.sources.workspace import (
    read_with_schema_of,
    new_scratch_path,
    temporary_scratch,
)

# Replay sizing: target lines per core in a micro-batch, and maximum lines per staged file.
LINES_PER_CORE = 1_000_000
LINES_PER_FILE = 125_000
UNLIMITED_FILE_AGE = "365000d"


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under ``output_dir``.

    Restarting with the same folder resumes from the checkpoint without double counting.
    """

    CLOSING_BATCH = -1
    reads_text = False

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.output_dir = output_dir or new_scratch_path(spark, "stream")
        self.checkpoint = f"{self.output_dir}/checkpoint"

    @abstractmethod
    def writer(self, log_df: DataFrame) -> DataStreamWriter:
        """Build the query's transformations and sink for a stream of log rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def watch(self, input_dir: str, max_batch_bytes: int | None = None) -> DataFrame:
        """Stream files from ``input_dir`` as text lines or as Parquet with the log schema.

        If set, ``max_batch_bytes`` limits the size of each micro-batch. A backlog is processed
        oldest files first.
        """
        # By default, Spark skips files more than a week older than the newest file it has seen.
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
        )
        if max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        if not self.reads_text:
            return reader.schema(SCHEMAS["ad_log"]).parquet(input_dir)
        return with_source_file(reader.schema("log_line string").text(input_dir))

    def start(self, log_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or using ``availableNow`` if unset."""
        writer = self.writer(log_df).option("checkpointLocation", self.checkpoint)
        settings = {}
        if self.spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
            # Micro-batches are small, so one shuffle partition per core is enough.
            settings[SHUFFLE_PARTITIONS] = str(
                self.spark.sparkContext.defaultParallelism
            )
        if interval:
            writer = writer.trigger(processingTime=interval)
        else:
            writer = writer.trigger(availableNow=True)
        with session_settings(self.spark, settings):
            return writer.start()

    def catch_up(self, input_dir: str) -> None:
        """Process the files that have arrived in ``input_dir`` since the last run."""
        self.start(self.watch(input_dir)).awaitTermination()

    def replay(self, data_dir: str, num_deliveries: int | None = None) -> DataFrame:
        """Replay a stored log in arrival order, restarting the job for each ``delivery`` partition.

        By default, ``num_deliveries`` scales with the log size, with a minimum of two.
        """
        if self.has_started():
            raise FileExistsError(
                f"a replay needs a new folder, but {self.output_dir} is in use"
            )
        with temporary_scratch(self.spark):
            staging_folder = Folder(
                self.spark, new_scratch_path(self.spark, "deliveries")
            )
            input_folder = Folder(self.spark, new_scratch_path(self.spark, "inbox"))
            input_folder.create()
            log_df = _with_delivery_no(self.spark, data_dir, num_deliveries)
            if self.reads_text:
                write_partitioned_lines(
                    log_df, "log_line", staging_folder.path, ["delivery"]
                )
            else:
                writer = log_df.write.option("maxRecordsPerFile", LINES_PER_FILE)
                writer.partitionBy("delivery").parquet(staging_folder.path)
            for name in staging_folder.names():
                if name.startswith("delivery="):
                    staging_folder.move(name, input_folder, name)
                    self.catch_up(input_folder.path)
        return self.close()

    def close(self) -> DataFrame:
        """Signal end of input, flush any buffered rows and return the result."""
        return self.result()

    def is_closed(self, table: str) -> bool:
        """Return whether ``close`` has written the final batch to ``table``."""
        return Folder(self.spark, f"{self.output_dir}/{table}").has(
            f"batch_id={self.CLOSING_BATCH}"
        )

    def check_open(self, table: str) -> None:
        """Raise ``RuntimeError`` if ``table`` is closed."""
        if self.is_closed(table):
            raise RuntimeError(f"the stream in {self.output_dir} has been closed")

    def has_started(self) -> bool:
        """Return whether the job has committed at least one batch."""
        return bool(Folder(self.spark, f"{self.checkpoint}/commits").names())

    def append_batch(self, table: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Idempotently append a batch to ``table`` and return the batch's stored rows."""
        folder = Folder(self.spark, f"{self.output_dir}/{table}")
        partition_name = f"batch_id={batch_id}"
        # Evaluate the batch even on a retry, because doing so updates the query's state.
        staging_folder = folder.new_subfolder("_pending")
        df.write.parquet(staging_folder.path)
        if folder.has(partition_name):
            staging_folder.remove()
        else:
            folder.move(staging_folder.name, folder, partition_name)
        return read_with_schema_of(df, f"{folder.path}/{partition_name}")

    def read_batches(
        self, table: str, schema: str, batch_ids: Iterable[int]
    ) -> DataFrame:
        """Read the given batches from ``table`` without listing its other partitions."""
        paths = [
            f"{self.output_dir}/{table}/batch_id={batch_id}" for batch_id in batch_ids
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def read_output(self, table: str, schema: str) -> DataFrame:
        """Read all rows appended to ``table`` so far."""
        path = f"{self.output_dir}/{table}"
        paths = [path] if Folder(self.spark, path).names() else []
        return self.spark.read.schema(schema).parquet(*paths).drop("batch_id")


def _with_delivery_no(
    spark: SparkSession, data_dir: str, num_deliveries: int | None
) -> DataFrame:
    """Read the log and add a ``delivery`` column numbering equal-width ``received_at`` ranges.

    The numbers are zero-padded so that partition names sort chronologically.
    """
    received_sec = unix_seconds("received_at")
    log_df = read_table(spark, data_dir, "ad_log")
    stats_df = log_df.agg(count("*"), F.min(received_sec), F.max(received_sec))
    num_lines, min_sec, max_sec = (value or 0 for value in stats_df.first())
    lines_per_batch = LINES_PER_CORE * spark.sparkContext.defaultParallelism
    num_deliveries = num_deliveries or max(2, math.ceil(num_lines / lines_per_batch))
    delivery_no = floor(
        (received_sec - min_sec) * num_deliveries / (max_sec - min_sec + 1)
    )
    return read_log(spark, data_dir).withColumn(
        "delivery", format_string("%06d", delivery_no)
    )
