"""End-to-end tests that run the jobs through the CLI on small synthetic text files."""

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from fairsketch.cli import main
from fairsketch.jobs import clustering, formats
from fairsketch.plans import audits
from fairsketch.sources.lines import parse_points
from fairsketch.sources.streams import stream_lines
from tests.helpers import read_report_text

BATCHES = ["1 2 3 1", "5 2 oops 1 -7", "3 1 8192 2", "3 1"]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command, checks stdout against the saved report and returns its lines."""

    def run_command(*args):
        main([*map(str, args), "--output", f"{tmp_path}/out"])
        stdout_lines = capsys.readouterr().out.splitlines()
        assert stdout_lines == read_report_text(tmp_path / "out" / "report")
        return stdout_lines

    return run_command


@pytest.fixture
def point_file(tmp_path):
    def write(lines):
        (tmp_path / "points.csv").write_text("\r\n".join(lines))
        return tmp_path / "points.csv"

    return write


@pytest.fixture
def item_files(tmp_path):
    """Write one file per batch, with ascending modification times so the read order is deterministic."""
    (tmp_path / "items").mkdir()
    for batch_idx, batch in enumerate(BATCHES):
        file = tmp_path / "items" / f"{batch_idx}.txt"
        file.write_text(batch.replace(" ", "\n"))
        os.utime(file, (1_000_000 + batch_idx,) * 2)
    return tmp_path / "items"


def test_audit_of_three_dimensional_points(run, point_file, tmp_path):
    path = point_file(
        ["x,y,z,label", "0,0,0,A", "0,0,0,A", "0,0,0,C", "4,0,1,B", "1,2,A"]
    )
    assert run("audit", path, 3, 1, 2) == [
        f"Input file = {path}, L = 3, K = 1, M = 2",
        "N = 4, NA = 2, NB = 1",
        "Delta(U,C) = 3.187500",
        "Phi(A,B,C) = 9.562500",
        "i = 0, center = (1.000000,0.000000,0.250000), NA0 = 2, NB0 = 1",
    ]
    assert sorted(
        pq.read_table(tmp_path / "out" / "quarantine")["line"].to_pylist()
    ) == ["1,2,A", "x,y,z,label"]


def test_compare_reports_lower_fair_objective_for_fair_centers(run, point_file):
    path = point_file(["0,A"] * 15 + ["4,B"] * 5 + ["1000,A"] * 15 + ["1004,B"] * 5)
    assert [
        re.sub(r"\d+ ms", "? ms", line) for line in run("compare", path, 2, 2, 3)
    ] == [
        f"Input file = {path}, L = 2, K = 2, M = 3",
        "N = 40, NA = 30, NB = 10",
        "Fair Objective with Standard Centers = 9.0000",
        "Fair Objective with Fair Centers = 4.0000",
        "Time to compute standard centers = ? ms",
        "Time to compute fair centers = ? ms",
        "Time to compute objective with standard centers = ? ms",
        "Time to compute objective with fair centers = ? ms",
    ]


@pytest.mark.parametrize("job", ["audit", "compare"])
def test_input_is_parsed_once_with_requested_partition_count(
    spark, run, point_file, monkeypatch, job
):
    partition_counts = []
    parsed_count = spark.sparkContext.accumulator(0)

    def count_line(line):
        parsed_count.add(1)
        return line

    def spy_parse_points(lines_df, dim):
        partition_counts.append(lines_df.rdd.getNumPartitions())
        return parse_points(
            lines_df.withColumn("line", udf(count_line).asNondeterministic()("line")),
            dim,
        )

    monkeypatch.setattr(clustering, "parse_points", spy_parse_points)
    run(job, point_file([f"{n},A" for n in range(30)] + ["no point"]), 7, 2, 1)
    assert partition_counts == [7] and parsed_count.value == 31


@pytest.mark.parametrize(("job", "k"), [("audit", 4), ("compare", 3)])
def test_too_few_points_exits_with_error_message(run, point_file, capsys, job, k):
    with pytest.raises(SystemExit):
        run(job, point_file(["1,1,A", "1,1,A", "2,2,B"]), 1, k, 1)
    assert re.search(
        f"error: cannot (draw|choose) {k} centres", capsys.readouterr().err
    )


def test_missing_input_exits_with_error_message(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("audit", tmp_path / "absent", 1, 1, 1)
    assert "does not exist" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("threshold", "processed", "distinct", "largest"),
    [(4, 4, 3, 3), (5, 8, 5, 5), (9, 12, 6, 8192), (100, 14, 6, 8192)],
    ids=["exact boundary", "overshoot", "last batch ignored", "source ends first"],
)
def test_distinct_report(
    run, item_files, caplog, threshold, processed, distinct, largest
):
    assert run("distinct", item_files, threshold, "--files-per-batch", 1) == [
        f"Threshold = {threshold}",
        f"Number of items processed = {processed}",
        f"Number of distinct items = {distinct}",
        f"Largest item = {largest}",
    ]
    logged_sizes = [
        int(size)
        for size in re.findall(r"Batch size at time \[.+\] is: (\d+)", caplog.text)
    ]
    assert (
        logged_sizes == [4, 4, 4, 2][: len(logged_sizes)]
        and sum(logged_sizes) == processed
    )


def test_polling_job_reports_on_timeout_and_resumes_on_rerun(run, item_files):
    partial_report = run(
        "distinct", item_files, 15, "--interval", "100 milliseconds", "--timeout", 4
    )
    assert (partial_report[0], partial_report[-1]) == (
        "Threshold = 15",
        formats.TIMED_OUT,
    )
    (item_files / "more.txt").write_text("9000\n9000\n")
    assert run(
        "distinct", item_files, 15, "--interval", "100 milliseconds", "--timeout", 120
    )[1:] == [
        "Number of items processed = 16",
        "Number of distinct items = 7",
        "Largest item = 9000",
    ]


def test_sketch_report_lists_heavy_hitters_with_ties_only_for_small_k(
    run, item_files, tmp_path
):
    assert run("sketch", item_files, 100, 5, 4096, 2) == [
        f"Source = {item_files} T = 100 D = 5 W = 4096 K = 2",
        "Number of processed items = 14",
        "Number of distinct items  = 6",
        "Number of Top-K Heavy Hitters = 3",
        f"Avg Relative Error for Top-K Heavy Hitters with CM = {0.2 / 3}",
        f"Avg Relative Error for Top-K Heavy Hitters with CS = {0.2 / 3}",
        "Top-K Heavy Hitters:",
        "Item 1 True Frequency = 5 Estimated Frequency with CM = 6",
        "Item 2 True Frequency = 3 Estimated Frequency with CM = 3",
        "Item 3 True Frequency = 3 Estimated Frequency with CM = 3",
    ]
    assert pq.read_table(tmp_path / "out" / "quarantine")["line"].to_pylist() == [
        "oops"
    ]
    resumed_report = run("sketch", item_files, 100, 5, 4096, 11)
    assert (
        len(resumed_report) == 6
        and resumed_report[1] == "Number of processed items = 14"
    )


def test_empty_source_reports_zero_counts(run, tmp_path):
    (tmp_path / "nothing").mkdir()
    assert run("sketch", tmp_path / "nothing", 5, 2, 8, 3)[1:4] == [
        "Number of processed items = 0",
        "Number of distinct items  = 0",
        "Number of Top-K Heavy Hitters = 0",
    ]


@pytest.mark.parametrize(
    "numbers", [(0, 1, 1, 1), (1, 0, 1, 1), (1, 1, 0, 1), (1, 1, 1, 0)]
)
def test_numeric_arguments_must_be_positive(run, capsys, numbers):
    with pytest.raises(SystemExit):
        run("sketch", "anywhere", *numbers)
    assert "must be at least 1" in capsys.readouterr().err


def test_socket_source_creates_line_stream_without_connecting(spark):
    stream_df = stream_lines(spark, "tcp://sender.invalid:8888")
    assert stream_df.isStreaming and stream_df.dtypes == [("line", "string")]
    with pytest.raises(ValueError, match="tcp://host:port"):
        stream_lines(spark, "tcp://sender.invalid")


def test_cluster_report_is_written_as_single_ordered_file(spark, awkward_dir, tmp_path):
    rows = (
        audits.cluster_report_text(spark, awkward_dir, output_dir=str(tmp_path))
        .orderBy("line_no")
        .collect()
    )
    assert len(list((tmp_path / "report").glob("part-*"))) == 1
    assert read_report_text(tmp_path / "report") == [row.line for row in rows]
