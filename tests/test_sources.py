"""Tests for text I/O, snapshot tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from sightline.sources.folders import fits_file_limits
from sightline.sources.stores import SnapshotTable
from sightline.sources.text import (
    read_partitioned_lines,
    read_delimited,
    write_delimited,
    write_partitioned_lines,
)
from sightline.sources.workspace import (
    materialize,
    get_checkpoint_folder,
    temporary_scratch,
)
from tests.compare import collect_sorted_rows

EDGE_CASE_TEXTS = [
    "plain",
    " padded ",
    '"quoted"',
    '"',
    "back\\slash",
    "a\tb",
    '"\t"',
    "null",
    "🙂",
]


def local_files(df):
    return [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]


def test_partitioned_lines_round_trip(spark, tmp_path):
    rows = [(text, "01") for text in [*EDGE_CASE_TEXTS, "", "", "\ufeffmarked"]]
    rows += [("\ufeff", "a/b"), ("\ufeff\ufeffx", "a/b")]
    path = str(tmp_path / "tree")
    write_partitioned_lines(
        spark.createDataFrame(rows, "text string, host string"), "text", path, ["host"]
    )
    actual_df = read_partitioned_lines(spark, path, "host string", "text")
    assert collect_sorted_rows(actual_df.drop("source_file")) == sorted(rows)


@pytest.mark.parametrize("delimiter", ["\t", "|", "\\"])
def test_delimited_values_round_trip(spark, tmp_path, delimiter):
    rows = [(i, text, 0.5) for i, text in enumerate([*EDGE_CASE_TEXTS, None])]
    path = str(tmp_path / "values")
    df = spark.createDataFrame(rows, "no int, text string, rate double")
    write_delimited(df, path, delimiter)
    assert (
        collect_sorted_rows(read_delimited(spark, path, df.schema, delimiter)) == rows
    )


def test_file_size_check_handles_special_characters_in_file_names(spark, tmp_path):
    (tmp_path / "100% a+b é.csv").write_text("1,news")
    lines_df = spark.read.text(str(tmp_path))
    assert fits_file_limits(lines_df, 6) and not fits_file_limits(lines_df, 5)
    assert not fits_file_limits(spark.range(1), 1000)


def test_failed_commit_preserves_previous_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert not table.exists and table.read().count() == 0
    table.commit(spark.range(2), step="first")
    with pytest.raises(PySparkException):
        table.commit(
            table.read().selectExpr("cast(raise_error('stop') AS bigint) id"),
            step="next",
        )
    reopened = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert (collect_sorted_rows(reopened.read()), reopened.note) == (
        [(0,), (1,)],
        {"step": "first"},
    )


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    writer, stale_writer = (
        SnapshotTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    writer.commit(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.commit(spark.range(5))


def test_writer_expires_only_its_own_versions(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "id bigint").commit(spark.range(1))
    (existing_version_dir,) = tmp_path.glob("rows-*")
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for _ in range(SnapshotTable.VERSIONS_KEPT + 2):
        table.commit(table.read().selectExpr("id + 1 AS id"))
    assert collect_sorted_rows(table.read()) == [(SnapshotTable.VERSIONS_KEPT + 2,)]
    assert existing_version_dir.exists()
    assert len(list(tmp_path.glob("rows-*"))) == SnapshotTable.VERSIONS_KEPT + 1


def test_materialize_writes_to_checkpoint_dir(spark):
    retained_files = local_files(materialize(spark.range(3), "kept"))
    with temporary_scratch(spark):
        temp_files = local_files(materialize(spark.range(3), "passing"))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        path.is_relative_to(checkpoint_dir) for path in retained_files + temp_files
    )
    assert retained_files and all(path.exists() for path in retained_files)
    assert temp_files and not any(path.exists() for path in temp_files)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
