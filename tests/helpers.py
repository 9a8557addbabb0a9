"""Helpers for building test inputs and comparing Spark results with expected rows or DuckDB queries."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fairsketch.runtime import create_local_df
from fairsketch.sources.tables import SCHEMAS


def connect(data_dir):
    """Open a DuckDB connection with a view for each table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch_sql_rows(data_dir, sql):
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def collect_rows(df):
    """Collect rows as tuples, using Arrow to avoid time zone conversion of TIMESTAMP_NTZ values."""
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def _row_sort_key(row):
    return [repr(value) for value in row if not isinstance(value, float)], [
        v for v in row if isinstance(v, float)
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(df, expected):
    """Assert that ``df`` contains exactly the expected rows, in any order, within floating-point tolerance."""
    actual = sorted(collect_rows(df), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` matches the schema and rows of the DuckDB query result, which must be non-empty."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert expected.num_rows > 0
    assert [(f.name, f.type) for f in df.limit(0).toArrow().schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(df, [row.values() for row in expected.to_pylist()])


def read_report_text(folder):
    """Read the lines of all part files in a folder, in file name order."""
    return [
        line
        for file in sorted(Path(folder).glob("part-*"))
        for line in file.read_text().splitlines()
    ]


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df):
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        return (metric.get().value() if metric.isDefined() else 0) + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


@contextmanager
def override_spark_conf(spark, settings):
    """Temporarily set Spark config values. Keys are unset on exit, not restored, so they must not already be set."""
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def make_points_df(spark, points):
    """Create a DataFrame from (features, label) pairs, with ``point_id`` starting at 0."""
    rows = [
        (i, [float(value) for value in features], label)
        for i, (features, label) in enumerate(points)
    ]
    return create_local_df(
        spark, rows, "point_id bigint, features array<double>, grp string"
    )


def make_items_df(spark, items):
    return create_local_df(spark, [(item,) for item in items], "item bigint")


class ParquetStreamSource:
    """A streaming file source backed by a folder to which tests add Parquet files one at a time."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = Path(folder) / "inbox"
        self.schema = schema
        self.folder.mkdir()

    def deliver(self, rows):
        file = self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(create_local_df(self.spark, rows, self.schema).toArrow(), file)
        return self.stream()

    def stream(self):
        return self.spark.readStream.schema(self.schema).parquet(str(self.folder))


def crash_after_commit(job, stream):
    """Run one micro-batch and fail after the job writes its tables but before Spark checkpoints the commit."""
    original_commit = job.commit

    def commit_and_crash(batch, version):
        original_commit(batch, version)
        job.finished = False
        raise RuntimeError("crash for the test")

    job.commit = commit_and_crash
    with pytest.raises(StreamingQueryException, match="crash for the test"):
        job.run(stream)
