"""Working space that every executor can reach and that outlives any of them."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from sightline.session import is_local, session_settings
from sightline.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Without this, shuffle files stay on the executors until their plan is garbage-collected.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_run_folders: dict[str, str] = {}
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The cluster's checkpoint folder. Only a local session may do without one."""
    configured = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _get_run_folder(spark: SparkSession) -> str:
    parent = get_checkpoint_folder(spark)
    if parent not in _run_folders:
        folder = Folder(spark, parent).new_subfolder("sightline")
        folder.remove_at_exit()
        _run_folders[parent] = folder.path
    return _run_folders[parent]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in the shared folder. What is written there lasts until the run ends."""
    parent = _temporary_folder.get() or _get_run_folder(spark)
    return f"{parent}/{label}-{uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the scratch paths made in a ``with`` block at its end, for runs that never end."""
    folder = Folder(spark, _get_run_folder(spark)).new_subfolder("step")
    token = _temporary_folder.set(folder.path)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute rows once into a Parquet table in the shared folder, and read them from there.

    This cuts the lineage in a way that survives lost executors. It also gives the optimizer the
    true size of the rows, so it broadcasts them only if they really are small.
    """
    return _store(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def temporary_table(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, for the length of a ``with`` block."""
    folder = Folder(
        rows.sparkSession, _get_run_folder(rows.sparkSession)
    ).new_subfolder(label)
    try:
        yield _store(rows, folder.path)
    finally:
        folder.remove()


def keeps_only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store a step's result as ``materialize`` does, and remove its working tables at once.

    The step's first argument must be the session or a DataFrame.
    """

    @wraps(step)
    def run(first: SparkSession | DataFrame, /, *args, **kwargs) -> DataFrame:
        spark = first.sparkSession if isinstance(first, DataFrame) else first
        path = new_scratch_path(spark, step.__name__.strip("_"))
        with temporary_scratch(spark):
            return _store(step(first, *args, **kwargs), path)

    return run


def _store(rows: DataFrame, path: str) -> DataFrame:
    with session_settings(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_with_schema_of(rows: DataFrame, path: str) -> DataFrame:
    """Read a Parquet table with the columns of ``rows``, even if it is divided or empty."""
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep rows for several writes. Blocks lost with an executor are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()
