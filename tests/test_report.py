"""End-to-end tests for the report and CLI, using a synthetic log that includes invalid lines."""

import gzip

import pytest

from sightline.cli import main
from sightline.operators.events import counted_log
from sightline.plans.batch.report import run_report
from sightline.session import session_settings
from sightline.sources.text import read_lines
from sightline.streaming.rates import LiveReport
from tests.builders import line
from tests.compare import collect_sorted_rows

TRAFFIC = [
    (3, "impression", "1", "Windows Chrome"),
    (1, "view", "1", "Windows Chrome"),
    (1, "impression", "2", "Linux Firefox"),
    (2, "view", "2", "Linux Firefox"),
    (32, "impression", "1", "-"),
    (1, "view", "1", "-"),
    (2, "impression", "3", "Windows Chrome"),
    (1, "view", "3", "Windows Chrome"),
    (1, "impression", "1", "Windows MSIE"),
    (1, "view", "1", "OS X Safari"),
    (1, "view", "01", "Windows Chrome"),
    (1, "106", "1", "Windows Chrome"),
]
LOG = [line(*event) for copies, *event in TRAFFIC for _ in range(copies)]
LOG += ["p=1,eventCode=view", ",,,", "garbage"]
EXPECTED_REPORT = [
    ("Linux/Firefox", ' "pro\\mo" ', 2, 1, "200.00%"),
    ("Linux/Firefox", "sports", 2, 1, "200.00%"),
    ("Other", "news", 1, 32, "3.13%"),
    ("Windows/Chrome", None, 1, 2, "50.00%"),
    ("Windows/Chrome", "news", 1, 3, "33.33%"),
]


@pytest.fixture
def paths(tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "a.log").write_text("\n".join(LOG))
    (tmp_path / "lookup.csv").write_text('1,news\n2,sports\n2, "pro\\mo" \n3,\nbad\n')
    return [
        str(tmp_path / name) for name in ("logs", "lookup.csv", "report", "rejects")
    ]


def read_output_lines(output_dir):
    return sorted(
        text
        for part_file in output_dir.glob("part-*")
        for text in part_file.read_text().splitlines()
    )


def test_writes_report_and_rejects(spark, tmp_path, paths):
    assert collect_sorted_rows(run_report(spark, *paths)) == EXPECTED_REPORT
    expected_lines = [
        "\t".join("" if value is None else str(value) for value in row)
        for row in EXPECTED_REPORT
    ]
    assert read_output_lines(tmp_path / "report") == expected_lines
    for stage, record, source_file in [
        ("log", "garbage", "a.log"),
        ("category", "bad", "lookup.csv"),
    ]:
        (reject,) = spark.read.parquet(f"{paths[3]}/stage={stage}").collect()
        assert reject.record == record and reject.source_file.endswith(source_file)


def test_duplicate_log_doubles_counts_and_preserves_rates(spark, tmp_path, paths):
    nested_dir = tmp_path / "logs" / "older"
    nested_dir.mkdir()
    (nested_dir / "b.log.gz").write_bytes(
        gzip.compress("\r\n".join(reversed(LOG)).encode())
    )
    expected = [
        (*keys, 2 * views, 2 * imps, rate)
        for *keys, views, imps, rate in EXPECTED_REPORT
    ]
    assert collect_sorted_rows(run_report(spark, *paths)) == expected


def test_existing_report_is_not_overwritten(spark, tmp_path, paths):
    (tmp_path / "report").mkdir()
    (tmp_path / "report" / "part-0").write_text("keep me")
    with pytest.raises(FileExistsError, match="already exists"):
        run_report(spark, *paths)
    assert read_output_lines(tmp_path / "report") == ["keep me"]
    assert not (tmp_path / "rejects").exists()


def test_text_rejects_include_block_offset(spark, tmp_path, paths):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        main(["report", *paths, "--text-rejects"])
    (reject,) = read_output_lines(tmp_path / "rejects" / "stage=log")
    source_file, block_start, *rest = reject.split("\t")
    assert source_file.endswith("a.log") and rest == [
        "token without a value",
        "garbage",
    ]
    assert 0 < "\n".join(LOG).index("garbage") - int(block_start) <= 500


def test_counted_log_reads_once_and_aggregates_repeated_events(spark, tmp_path):
    for copies in (1, 50):
        (tmp_path / "a.log").write_text("\n".join(LOG * copies))
        with counted_log(
            read_lines(spark, str(tmp_path)), origin=["source_file"]
        ) as log:
            (tmp_path / "a.log").write_text("")
            assert spark.read.parquet(*log.accepted.inputFiles()).count() == len(
                TRAFFIC
            )
            assert log.accepted.groupBy().sum("event_ct").first()[0] == 46 * copies
            assert log.rejects.count() == copies


def test_report_command(spark, tmp_path, paths, capsys):
    main(["report", *paths, "--explain"])
    assert "Physical Plan" in capsys.readouterr().out
    assert len(read_output_lines(tmp_path / "report")) == len(EXPECTED_REPORT)


def test_report_command_drops_missing_values_and_writes_single_sorted_file(
    spark, tmp_path, paths
):
    main(["report", *paths, "--drop-missing", "--single-file"])
    (part_file,) = (tmp_path / "report").glob("part-*")
    keys = [text.split("\t")[:2] for text in part_file.read_text().splitlines()]
    assert keys == [
        [agent, category or ""]
        for agent, category, *_ in EXPECTED_REPORT
        if agent != "Other"
    ]


def test_stream_command(spark, paths):
    logs_dir, categories_path, output_dir, _ = paths
    main(
        [
            "stream",
            "report",
            logs_dir,
            output_dir,
            "--categories",
            categories_path,
            "--batch-bytes",
            "100",
        ]
    )
    job = LiveReport(spark, read_lines(spark, categories_path, "csv_line"), output_dir)
    assert collect_sorted_rows(job.result()) == EXPECTED_REPORT


def test_run_command_passes_options_to_the_job(spark, small_dir, tmp_path):
    output_dir = tmp_path / "shapes"
    command = ["run", "unclassified_agent_shapes", small_dir]
    main([*command, "top=3", f"--save={output_dir}", "--format=tsv"])
    assert [text[0] for text in read_output_lines(output_dir)] == ["1", "2", "3"]
    with pytest.raises(SystemExit, match="has no option 'bottom'"):
        main([*command, "bottom=3"])


def test_list_command_describes_every_job(capsys):
    main(["list"])
    job_summaries = dict(
        text.split(": ", 1) for text in capsys.readouterr().out.splitlines()
    )
    assert "view_rate_report" in job_summaries
    assert all(summary.endswith(".") for summary in job_summaries.values())
