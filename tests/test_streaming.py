"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, restarts or replays."""

import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, udf

from fairsketch.operators.sketch_spec import IncompatibleSketchesError, SketchSpec
from fairsketch.plans import streams
from fairsketch.runtime import create_local_df
from fairsketch.sources.streams import TableReplay
from fairsketch.streaming.items import (
    BatchStatsJob,
    FrequentItems,
    HourlyTopKItems,
    ItemIngestionJob,
    RunningHistogram,
    ItemDeduplicationJob,
)
from fairsketch.streaming.job import LARGE_STATE_SETTINGS
from fairsketch.streaming.points import StreamingKMeansJob, PointScoringJob
from fairsketch.streaming.sketches import DeduplicatingLineSketch, RunningSketch
from fairsketch.streaming.threshold import (
    ItemCaptureJob,
    LineItemCountJob,
    ShortBatchCaptureJob,
)
from tests import brute_force as bf
from tests.helpers import (
    ParquetStreamSource,
    assert_rows_equal,
    crash_after_commit,
    get_executed_plan,
)

SPEC = SketchSpec.draw(3, 8, seed=1)
EARLY = datetime(2031, 5, 6, 9)
LATE = datetime(2031, 5, 6, 17)
LINES_SCHEMA = "line_id bigint, batch_id bigint, line string"
FEEDS_SCHEMA = "feed string, batch_id bigint, item bigint"


@pytest.fixture
def through_a_crash(spark, tmp_path):
    """Return a function that runs a job over three micro-batches, restarting it for each.

    The second run crashes after writing its output, so that micro-batch is replayed on restart.
    """

    def run(job_factory, schema, first_batch, second_batch, third_batch):
        source = ParquetStreamSource(spark, tmp_path, schema)
        path = f"{tmp_path}/job"
        job_factory(path).run(source.deliver(first_batch))
        crash_after_commit(job_factory(path), source.deliver(second_batch))
        return job_factory(path).run(source.deliver(third_batch))

    return run


def test_ingestion_parses_items_and_flags_malformed_lines(spark, through_a_crash):
    micro_batches = [(1, 0, "5")], [(2, 0, "5"), (3, 1, "five")], [(4, 1, "+6")]
    job = through_a_crash(
        lambda path: ItemIngestionJob(spark, path), LINES_SCHEMA, *micro_batches
    )
    expected = [(1, 0, 5, None, None), (2, 0, 5, None, None), (4, 1, 6, None, None)]
    expected.append((3, 1, None, "five", "not an integer"))
    assert_rows_equal(job.result(), expected)


def test_batch_stats_handle_split_and_out_of_order_batches(spark, through_a_crash):
    micro_batches = (
        [(7, LATE, "1")],
        [(2, LATE, "1"), (7, EARLY, "2")],
        [(5, LATE, ""), (2, LATE, "3")],
    )
    schema = "batch_id bigint, batch_time timestamp_ntz, line string"
    job = through_a_crash(
        lambda path: BatchStatsJob(spark, path), schema, *micro_batches
    )
    assert_rows_equal(
        job.result(), [(2, LATE, 2, 2, 2), (5, LATE, 1, 0, 2), (7, EARLY, 2, 2, 4)]
    )


def test_histogram_writes_only_changed_counts_and_restores_session_conf(
    spark, through_a_crash
):
    micro_batches = [(1,), (1,), (2,)], [(1,), (3,), (None,)], [(3,)]
    job = through_a_crash(
        lambda path: RunningHistogram(spark, path), "item bigint", *micro_batches
    )
    assert_rows_equal(job.result(), [(1, 3), (2, 1), (3, 2)])
    assert_rows_equal(job.counts.changes.snapshot(), [(3, 2)])
    assert "RocksDB" in Path(job.path, "checkpoint", "offsets", "0").read_text()
    assert not LARGE_STATE_SETTINGS.keys() & spark.conf.getAll.keys()


def test_deduplication_emits_first_occurrence_per_feed(spark, through_a_crash):
    micro_batches = (
        [("x", 1), ("x", 1), ("x", None)],
        [("y", 1), ("x", 2), ("x", 1)],
        [("x", 2), ("y", 3)],
    )
    job = through_a_crash(
        lambda path: ItemDeduplicationJob(spark, path, ["feed"]),
        "feed string, item bigint",
        *micro_batches,
    )
    assert_rows_equal(
        job.seen.log(), [("x", 1, 0), ("x", 2, 1), ("y", 1, 1), ("y", 3, 2)]
    )


def test_late_arriving_items_update_hourly_top_k(spark, through_a_crash):
    micro_batches = (
        [(1, EARLY)] * 2 + [(2, EARLY), (3, EARLY)],
        [(9, LATE)] + [(2, EARLY)] * 2,
        [(3, EARLY)] * 2,
    )
    job = through_a_crash(
        lambda path: HourlyTopKItems(spark, path, 1),
        "item bigint, sent_at timestamp_ntz",
        *micro_batches,
    )
    assert_rows_equal(job.hitters.read(0), [(EARLY, 1, 2, 1)])
    assert_rows_equal(
        job.result(), [(EARLY, 2, 3, 1), (EARLY, 3, 3, 1), (LATE, 9, 1, 1)]
    )


def assert_frequent_items(result_df, items, support):
    counts = Counter(items)
    estimates = dict(result_df.collect())
    error_bound = support * len(items) / 2
    assert (
        estimates.keys()
        >= {item for item, freq in counts.items() if freq >= 2 * error_bound}
        != set()
    )
    assert all(
        counts[item] >= error_bound and abs(estimate - counts[item]) <= error_bound
        for item, estimate in estimates.items()
    )


@pytest.mark.parametrize(
    "arrange",
    [list.sort, list.reverse, random.Random(1).shuffle],
    ids=["first", "last", "mixed"],
)
def test_frequent_items_are_retained_when_rare_items_outnumber_counters(
    spark, through_a_crash, arrange
):
    items = [1] * 3000 + [2] * 900 + [3] * 449 + list(range(10, 4661))
    arrange(items)
    micro_batches = [
        [(item,) for item in items[start : start + 3000]] for start in (0, 3000, 6000)
    ]
    job = through_a_crash(
        lambda path: FrequentItems(spark, path, 0.1), "item bigint", *micro_batches
    )
    assert_frequent_items(job.result(), items, 0.1)


def test_frequent_items_on_replayed_events(spark, data_dir):
    items = [
        row["item"]
        for row in bf.table(data_dir, "item_events")
        if row["item"] is not None
    ]
    assert_frequent_items(
        streams.stream_frequent_items(spark, data_dir), items, 1 / 500
    )


def test_running_sketch(spark, through_a_crash):
    micro_batches = [(1,), (-2,)], [(1,)], [(None,)]
    job = through_a_crash(
        lambda path: RunningSketch(spark, path, SPEC), "item bigint", *micro_batches
    )
    assert_rows_equal(job.result().dense(), bf.compute_sketch_cells([1, -2, 1], SPEC))


def test_line_sketch_deduplicates_redelivered_lines(spark, through_a_crash):
    lines = [
        (1, 4, "1"),
        (2, 4, "1"),
        (3, 4, "2"),
        (4, 4, "?"),
        (0, 3, "3"),
        (5, 5, "4"),
    ]
    micro_batches = lines[:2], lines[:4], lines + lines[4:]
    job = through_a_crash(
        lambda path: DeduplicatingLineSketch(spark, path, SPEC),
        LINES_SCHEMA,
        *micro_batches,
    )
    assert_rows_equal(
        DeduplicatingLineSketch(spark, job.path).result().dense(),
        bf.compute_sketch_cells([1, 1, 2, 3, 4], SPEC),
    )


def test_line_sketch_deduplicates_out_of_order_lines_across_restarts(
    spark, through_a_crash
):
    line_ids = [*range(-70, 200), -(2**63), 2**63 - 1]
    lines = [(line_id, line_id % 3, str(line_id % 17)) for line_id in line_ids]
    random.Random(1).shuffle(lines)
    duplicates = [line for line in lines if line[1] == 1]
    micro_batches = lines[::2], lines[1:150:2] + duplicates, lines[151::2]
    job = through_a_crash(
        lambda path: DeduplicatingLineSketch(spark, path, SPEC),
        LINES_SCHEMA,
        *micro_batches,
    )
    assert_rows_equal(
        job.result().dense(),
        bf.compute_sketch_cells([line_id % 17 for line_id in line_ids], SPEC),
    )


def test_line_sketch_shuffles_only_when_duplicates_arrive(spark, tmp_path, monkeypatch):
    source = ParquetStreamSource(spark, tmp_path, LINES_SCHEMA)
    job = DeduplicatingLineSketch(spark, f"{tmp_path}/job", SPEC)
    plans = []
    monkeypatch.setattr(
        RunningSketch,
        "commit",
        lambda job, lines, version: plans.append(get_executed_plan(lines)),
    )
    for line_ids in ([1, 3], [2], [3, 4]):
        job.run(source.deliver([(line_id, 0, "7") for line_id in line_ids]))
    assert ["Exchange" in plan for plan in plans] == [False, False, True]


@pytest.mark.parametrize(
    "other",
    [SketchSpec.draw(3, 8, seed=2), SketchSpec.draw(2, 8, 1), SketchSpec.draw(3, 9, 1)],
)
def test_sketch_rejects_resume_with_different_hash_functions(spark, tmp_path, other):
    with pytest.raises(ValueError, match="no sketch to resume"):
        DeduplicatingLineSketch(spark, str(tmp_path))
    DeduplicatingLineSketch(spark, str(tmp_path), SPEC)
    with pytest.raises(IncompatibleSketchesError):
        DeduplicatingLineSketch(spark, str(tmp_path), other)


@pytest.mark.parametrize(
    ("job", "setting", "other"),
    [
        (LineItemCountJob, 5, 6),
        (HourlyTopKItems, 1, 2),
        (FrequentItems, 0.1, 0.2),
        (PointScoringJob, [[0]], [[1]]),
    ],
)
def test_job_rejects_resume_with_different_settings(
    spark, tmp_path, job, setting, other
):
    job(spark, str(tmp_path), setting)
    with pytest.raises(ValueError, match="was started with"):
        job(spark, str(tmp_path), other)


def test_count_job_rejects_adding_sketches_on_resume(spark, tmp_path):
    LineItemCountJob(spark, str(tmp_path), 5)
    with pytest.raises(ValueError, match="other settings for sketches"):
        LineItemCountJob(spark, str(tmp_path), 5, SPEC)


def test_capture_includes_entire_threshold_crossing_batch_even_when_split(
    spark, through_a_crash
):
    micro_batches = (
        [("x", 0, 1), ("x", 1, 2), ("y", 1, 3), (None, 1, 4)],
        [("x", 1, 5), ("x", 2, 6), ("y", 2, None)],
        [("x", 2, 7), ("y", 3, 8), ("z", 3, 9), ("y", 4, 10)],
    )
    job = through_a_crash(
        lambda path: ItemCaptureJob(spark, path, 2, ["feed"], streams=3),
        FEEDS_SCHEMA,
        *micro_batches,
    )
    assert sorted(row.item for row in job.captured().collect()) == [1, 2, 3, 5, 8, 9]
    expected_batches = [
        ("x", 0, 1, 1),
        ("x", 1, 2, 3),
        ("y", 1, 1, 1),
        ("y", 3, 1, 2),
        ("z", 3, 1, 1),
    ]
    assert_rows_equal(job.batches().drop("batch_time"), expected_batches)
    assert not job.finished


def test_capture_stops_reading_once_all_feeds_are_complete(spark, tmp_path):
    events_df = create_local_df(
        spark, [(feed, batch, 1) for feed in "xy" for batch in range(8)], FEEDS_SCHEMA
    )
    for _ in range(2):
        job = ItemCaptureJob(spark, f"{tmp_path}/job", 3, ["feed"], streams=2)
        job.run(
            TableReplay(events_df, "batch_id", f"{tmp_path}/replay", min_deliveries=4)
        )
        assert job.finished and job.captured().count() == 6
        assert job.next_version() == 2


def test_capture_rejects_out_of_order_batch(spark, tmp_path):
    source = ParquetStreamSource(spark, tmp_path, FEEDS_SCHEMA)
    job = ItemCaptureJob(spark, f"{tmp_path}/job", 9, ["feed"])
    job.run(source.deliver([("x", 5, 1)]))
    with pytest.raises(
        StreamingQueryException, match="batch 4 arrived after a later batch"
    ):
        job.run(source.deliver([("x", 4, 1)]))


def test_interrupted_replay_resumes_from_checkpoint(spark, tmp_path):
    events_df = create_local_df(
        spark,
        [("x", batch, batch) for batch in (-(2**63), -1, 0, 2**63 - 1)],
        FEEDS_SCHEMA,
    )
    replay = TableReplay(events_df, "batch_id", f"{tmp_path}/replay", min_deliveries=4)
    job = RunningHistogram(spark, f"{tmp_path}/job")
    assert_rows_equal(job.run(next(iter(replay))).result(), [(-(2**63), 1)])
    assert_rows_equal(
        job.run(replay).result(), [(row.item, 1) for row in events_df.collect()]
    )


def test_replay_recovers_from_crash_in_later_micro_batch(spark, tmp_path):
    replay = TableReplay(
        create_local_df(spark, [("x", n, n) for n in range(3)], FEEDS_SCHEMA),
        "batch_id",
        f"{tmp_path}/replay",
        3,
    )
    first_stream, second_stream, _ = replay
    RunningSketch(spark, f"{tmp_path}/job", SPEC).run(first_stream)
    crash_after_commit(RunningSketch(spark, f"{tmp_path}/job"), second_stream)
    assert_rows_equal(
        RunningSketch(spark, f"{tmp_path}/job").run(replay).result().dense(),
        bf.compute_sketch_cells([0, 1, 2], SPEC),
    )


def test_replay_splits_by_row_count_and_scans_source_only_twice(spark, tmp_path):
    rows_scanned = spark.sparkContext.accumulator(0)

    def compute_batch_id(row_id):
        rows_scanned.add(1)
        return 50 if row_id % 3 == 0 else (row_id * 7919 % 3000 // 10) ** 2

    events_df = spark.range(3000).select(
        udf(compute_batch_id, "bigint")("id").alias("batch_id"), col("id").alias("item")
    )
    assert (
        len(list(TableReplay(events_df, "batch_id", str(tmp_path), delivery_rows=100)))
        == 30
        and rows_scanned.value == 6000
    )
    staged_groups = spark.read.parquet(f"{tmp_path}/deliveries").groupBy("delivery")
    _, sizes, min_ids, max_ids = zip(
        *sorted(
            staged_groups.agg(
                count("*"), F.min("batch_id"), F.max("batch_id")
            ).collect()
        )
    )
    assert sum(sizes) == 3000 and max(sizes) < 140
    assert all(
        max_id <= next_min_id for max_id, next_min_id in zip(max_ids, min_ids[1:])
    )


def test_count_job_stops_within_one_micro_batch_of_threshold_with_bounded_writes(
    spark, tmp_path
):
    lines_df = spark.range(400).selectExpr(
        "id * 37 % 400 div 5 AS batch_id", "string(id % 9) AS line"
    )
    lines_df.write.parquet(f"{tmp_path}/unordered")
    job = LineItemCountJob(spark, f"{tmp_path}/job", threshold=112)
    job.histogram.compact_every = 3
    job.run(
        TableReplay(
            spark.read.parquet(f"{tmp_path}/unordered"),
            "batch_id",
            f"{tmp_path}/replay",
            delivery_rows=20,
        )
    )
    assert job.finished and not job.timed_out
    assert [
        job.ledger.changes.read(version).count()
        for version in range(job.next_version())
    ] == [4, 5, 5, 5, 5, 4]
    assert_rows_equal(
        job.batches().drop("batch_time"),
        [(batch, 5, 5 * batch + 5) for batch in range(23)],
    )
    assert_rows_equal(
        job.counts(),
        Counter(
            int(row.line) for row in lines_df.where("batch_id < 23").collect()
        ).items(),
    )
    assert all("/compacted/version=5/" in file for file in job.counts().inputFiles())


@pytest.mark.parametrize(("threshold", "admitted"), [(3, 3), (4, 3), (5, 4), (99, 6)])
def test_short_batches_are_captured_by_event_time_regardless_of_arrival_order(
    spark, through_a_crash, threshold, admitted
):
    def from_epoch_millis(millis):
        return datetime(1970, 1, 1) + timedelta(milliseconds=millis)

    rows = [
        (0, 5, 1),
        (0, -0.001, 2),
        (1, 35, 3),
        (1, 20, 4),
        (1, 0, 5),
        (1, 9.999, 6),
        (1, 0, None),
        (2, 0, 7),
    ]
    rows = [(batch, from_epoch_millis(millis), item) for batch, millis, item in rows]
    schema = "batch_id bigint, sent_at timestamp_ntz, item bigint"
    micro_batches = (rows[:3], rows[3:5], rows[5:])
    job = through_a_crash(
        lambda path: ShortBatchCaptureJob(spark, path, threshold, interval_ms=10),
        schema,
        *micro_batches,
    )
    expected_batches = [
        (0, -10, 1, 1),
        (0, 0, 1, 2),
        (1, 0, 2, 4),
        (1, 20, 1, 5),
        (1, 30, 1, 6),
        (2, 0, 1, 7),
    ][:admitted]
    assert_rows_equal(
        job.short_batches(),
        [
            (batch, from_epoch_millis(millis), *sizes)
            for batch, millis, *sizes in expected_batches
        ],
    )
    stored_df = spark.read.parquet(f"{job.path}/items").select("item")
    assert_rows_equal(
        stored_df,
        [(item,) for item in [2, 1, 5, 6, 4, 3, 7][: expected_batches[-1][-1]]],
    )


def test_short_batch_capture_can_finish_in_first_micro_batch(spark, tmp_path):
    source = ParquetStreamSource(
        spark, tmp_path, "batch_id bigint, sent_at timestamp_ntz, item bigint"
    )
    stream = source.deliver([(0, LATE, 1), (0, EARLY, 2), (1, EARLY, 3)])
    job = ShortBatchCaptureJob(spark, f"{tmp_path}/job", 1).run(stream)
    assert job.finished
    assert_rows_equal(job.captured(), [(0, EARLY, 2)])


def test_short_batch_capture_resumes_after_crash_before_checkpoint_commit(
    spark, tmp_path
):
    source = ParquetStreamSource(
        spark, tmp_path, "batch_id bigint, sent_at timestamp_ntz, item bigint"
    )
    crash_after_commit(
        ShortBatchCaptureJob(spark, f"{tmp_path}/job", 9),
        source.deliver([(0, EARLY, 1)]),
    )
    job = (
        ShortBatchCaptureJob(spark, f"{tmp_path}/job", 9)
        .run([])
        .run(source.deliver([(1, LATE, 2)]))
    )
    assert_rows_equal(job.captured(), [(0, EARLY, 1), (1, LATE, 2)])


def test_point_scoring(spark, through_a_crash):
    micro_batches = (
        [(1, [1.0], "A")],
        [(2, [3.0], "A"), (3, [], "B")],
        [(4, [9.0], None), (5, [8.0], "a")],
    )
    schema = "point_id bigint, features array<double>, grp string"
    job = through_a_crash(
        lambda path: PointScoringJob(spark, path, [[0], [10]]), schema, *micro_batches
    )
    assert_rows_equal(job.result(), [(0, "A", 2, 5.0, 9.0), (1, "other", 2, 2.5, 4.0)])
    assert_rows_equal(
        job.scored.log().select("point_id", "cluster_idx"),
        [(1, 0), (2, 0), (4, 1), (5, 1)],
    )
    assert_rows_equal(job.quarantine.log().select("point_id"), [(3,)])


def reference_streaming_kmeans(points, centers):
    rows = []
    for load_no, load_points in points.by("load_no").items():
        phi, sizes = load_points.objectives(centers)["phi"], load_points.sizes(centers)
        centers = bf.lloyd_step(load_points, centers)
        rows += [
            (load_no, i, sizes[i][0], *center, phi)
            for i, center in enumerate(centers.tolist())
        ]
    return rows


def test_streaming_kmeans_matches_reference_on_replayed_loads(spark, data_dir):
    expected = reference_streaming_kmeans(
        bf.pickups(data_dir), bf.start(data_dir, "city")
    )
    assert_rows_equal(streams.stream_center_updates(spark, data_dir), expected)


def test_streaming_kmeans_handles_loads_split_across_micro_batches(
    spark, awkward_dir, through_a_crash
):
    points = bf.pickups(awkward_dir)
    initial_centers = bf.start(awkward_dir, "city")
    rows = sorted(
        ((row["load_no"], row["features"], row["grp"]) for row in points.rows),
        key=lambda row: row[0],
    )
    schema = "load_no int, features array<double>, grp string"
    micro_batches = rows[:200], rows[200:210], rows[210:]
    job = through_a_crash(
        lambda path: StreamingKMeansJob(spark, path, initial_centers),
        schema,
        *micro_batches,
    )
    result_df = job.result().selectExpr(
        "load_no", "cluster_idx", "n", "center[0]", "center[1]", "phi"
    )
    assert_rows_equal(result_df, reference_streaming_kmeans(points, initial_centers))


def test_streaming_kmeans_rejects_out_of_order_load(spark, tmp_path):
    source = ParquetStreamSource(
        spark, tmp_path, "load_no int, features array<double>, grp string"
    )
    job = StreamingKMeansJob(spark, f"{tmp_path}/job", [[0.0]])
    job.run(source.deliver([(2, [1.0], "A")])).run(source.deliver([(3, None, "A")]))
    with pytest.raises(
        StreamingQueryException, match="delivery 1 arrived after delivery 2"
    ):
        job.run(source.deliver([(1, [1.0], "A")]))
