"""Test parsing text lines into points and items, and the plans that ingest and export them."""

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairsketch.plans import point_files, streams
from fairsketch.plans.inputs_sql import PARSED_ITEM_LINES, PARSED_POINT_LINES
from fairsketch.runtime import create_local_df
from fairsketch.sources.lines import infer_dimension, parse_items, parse_points
from fairsketch.sources.points import (
    read_points,
    filter_invalid_points,
    filter_valid_points,
    write_group_files,
)
from tests.helpers import (
    assert_rows_equal,
    make_points_df,
    read_report_text,
    collect_rows,
    fetch_sql_rows,
)

# All input lines in this file, including the malformed ones, are synthetic test data.
POINT_CASES = {
    "1,2,A": ([1.0, 2.0], "A", None),
    " \t5. , .5 , B \r": ([5.0, 0.5], " B", None),
    "+1e2,-2E-1,": ([100.0, -0.2], "", None),
    "0.1,1e-999,a": ([0.1, 0.0], "a", None),
    " \t": (None, None, "blank line"),
    "1,2": (None, None, "not 3 comma-separated fields"),
    "1,2,A,": (None, None, "not 3 comma-separated fields"),
    "1,x,A": (None, None, "a coordinate is not a decimal number"),
    "1f,2,A": (None, None, "a coordinate is not a decimal number"),
    "Infinity,2,A": (None, None, "a coordinate is not a decimal number"),
    "1e999,2,A": (None, None, "a coordinate is too large for a double"),
}
ITEM_CASES = {
    " +007\r": (7, None),
    str(-(2**63)): (-(2**63), None),
    "0" * 4000 + "12": (12, None),
    "": (None, "blank line"),
    str(2**63): (None, "outside the 64-bit range"),
    "12.0": (None, "not an integer"),
    "1\n2": (None, "not an integer"),
}


def make_lines_df(spark, lines):
    return create_local_df(spark, [(line,) for line in lines], "line string")


def test_parse_points(spark):
    parsed_rows = collect_rows(parse_points(make_lines_df(spark, POINT_CASES), 2))
    assert {row[0]: row[1:] for row in parsed_rows} == POINT_CASES


def test_parse_items(spark):
    assert {
        row[0]: row[1:]
        for row in collect_rows(parse_items(make_lines_df(spark, ITEM_CASES)))
    } == ITEM_CASES


@pytest.mark.parametrize("dim", [1, 3, 3000])
def test_infer_dimension_returns_most_common_dimension(spark, dim):
    lines_df = make_lines_df(
        spark, ["1.5," * dim + "A"] * 2 + ["1,2,A"] + ["x,y,label"] * 3
    )
    assert infer_dimension(lines_df) == dim
    assert [
        row.features
        for row in parse_points(lines_df, dim).where("reason IS NULL").collect()
    ] == [[1.5] * dim] * 2


def test_infer_dimension_raises_without_valid_points(spark):
    with pytest.raises(ValueError, match="no valid point"):
        infer_dimension(make_lines_df(spark, ["", "x,y,label"]))


def test_every_row_is_valid_or_has_rejection_reason(spark):
    vectors = [
        [1.0, 2.0],
        None,
        [],
        [1.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    df = create_local_df(spark, enumerate(vectors), "id int, features array<double>")
    assert_rows_equal(filter_valid_points(df, 2).select("id"), [(0,)])
    assert_rows_equal(
        filter_invalid_points(df, 2).where("reason IS NOT NULL").select("id"),
        [(i,) for i in range(1, 7)],
    )


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(values=st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=50))
def test_coordinates_round_trip_exactly_through_text_files(
    spark, tmp_path_factory, values
):
    output_dir = str(tmp_path_factory.mktemp("groups"))
    write_group_files(
        make_points_df(spark, [([value], "A") for value in values]), output_dir
    )
    assert sorted(
        row.features[0] for row in read_points(spark, output_dir, 1).collect()
    ) == sorted(values)


def test_export_overwrites_both_group_partitions_and_keeps_other_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    write_group_files(
        make_points_df(spark, [([1, 2], "A"), ([3, 4], "B"), ([5, 6], "b")]),
        str(tmp_path),
    )
    assert [
        read_report_text(tmp_path / "groups" / f"grp={group}") for group in "AB"
    ] == [["1.0,2.0,A"], ["3.0,4.0,B"]]
    path = write_group_files(make_points_df(spark, [([7, 8], "A")]), str(tmp_path))
    assert collect_rows(read_points(spark, path, 2)) == [([7.0, 8.0], "A")]
    assert (tmp_path / "notes.txt").exists()


def test_point_file_ingestion_is_idempotent(spark, data_dir, tmp_path):
    expected = fetch_sql_rows(
        data_dir,
        f"SELECT line_id, is_valid, x, y, grp, is_valid FROM {PARSED_POINT_LINES}",
    )
    for _ in range(2):
        result_df = point_files.ingest_point_files(spark, data_dir, str(tmp_path))
        assert_rows_equal(
            result_df.selectExpr("* EXCEPT (reason)", "reason IS NULL"), expected
        )
    quarantine = pq.read_table(tmp_path / "quarantine")
    assert quarantine.column_names == ["line_id", "file_name", "line", "reason"]
    assert quarantine.num_rows == sum(not row[1] for row in expected)


def test_item_stream_ingestion_is_idempotent(spark, data_dir, tmp_path):
    sql = f"SELECT line_id, batch_id, item IS NOT NULL, item, item IS NOT NULL FROM {PARSED_ITEM_LINES}"
    for _ in range(2):
        result_df = streams.ingest_item_stream(spark, data_dir, str(tmp_path))
        assert_rows_equal(
            result_df.selectExpr("* EXCEPT (reason)", "reason IS NULL"),
            fetch_sql_rows(data_dir, sql),
        )
