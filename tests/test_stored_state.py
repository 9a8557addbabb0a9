"""Tests for persisted state: idempotent upserts, failed writes and the shared directory."""

from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from fairsketch.operators.frequency import ItemHistory
from fairsketch.operators.moments import DailyMoments
from fairsketch.operators.nearest import assign
from fairsketch.plans import audits, audits_sql
from fairsketch.plans.inputs import pickups
from fairsketch.runtime import (
    collect_at_most,
    create_local_df,
    resolve_run_dir,
    get_shared_dir,
)
from fairsketch.sources.versions import UpsertTable, VersionedTable
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    collect_rows,
    override_spark_conf,
)

NOON = datetime(2031, 5, 6, 12)


def make_daily_items_df(spark, items):
    return create_local_df(
        spark, [(item, NOON) for item in items], "item bigint, sent_at timestamp_ntz"
    )


@pytest.fixture
def history(spark, tmp_path):
    item_history = ItemHistory(spark, str(tmp_path))
    schema = "item bigint, freq bigint, last_seen timestamp_ntz"
    item_history.initialize(
        create_local_df(spark, [(1, 10, None), (2, 20, None)], schema)
    )
    return item_history


def test_history_upsert_is_idempotent(spark, history):
    for _ in range(2):
        history.upsert(make_daily_items_df(spark, [1, 1, 3, None]), day_no=1)
    assert_rows_equal(
        history.read(),
        [
            (1, 12, NOON, "updated"),
            (2, 20, None, "unchanged"),
            (3, 1, NOON, "inserted"),
        ],
    )
    history.upsert(make_daily_items_df(spark, [2]), day_no=5)
    history.upsert(make_daily_items_df(spark, [1, 1, 3, None]), day_no=1)
    assert_rows_equal(
        history.read(),
        [
            (1, 12, NOON, "unchanged"),
            (2, 21, NOON, "updated"),
            (3, 1, NOON, "unchanged"),
        ],
    )


def test_history_upsert_rejects_out_of_order_day(spark, history):
    history.upsert(make_daily_items_df(spark, [1]), day_no=2)
    with pytest.raises(ValueError, match="delivery 1 arrives after delivery 2"):
        history.upsert(make_daily_items_df(spark, [1]), day_no=1)


def test_failed_upsert_preserves_existing_data_and_can_be_retried(spark, history):
    failing_df = (
        make_daily_items_df(spark, [1])
        .repartition(2)
        .withColumn("sent_at", raise_error("bad disk").cast("timestamp_ntz"))
    )
    with pytest.raises(Exception, match="bad disk"):
        history.upsert(failing_df, day_no=1)
    assert_rows_equal(history.read().select("item", "freq"), [(1, 10), (2, 20)])
    history.upsert(make_daily_items_df(spark, [1]), day_no=1)
    assert_rows_equal(history.read().select("item", "freq"), [(1, 11), (2, 20)])


def test_late_arriving_moments_are_merged_exactly_once(spark, tmp_path):
    store = DailyMoments(spark, str(tmp_path))
    monday = date(2031, 3, 3)
    tuesday = date(2031, 3, 4)
    schema = "date date, cluster_idx int, grp string, n bigint, mean array<double>, sse double"
    store.upsert(
        create_local_df(spark, [(monday, 0, "A", 2, [1.0], 2.0)], schema), load_no=0
    )
    for _ in range(2):
        store.upsert(
            create_local_df(
                spark,
                [(monday, 0, "A", 1, [7.0], 0.0), (tuesday, 0, "A", 1, [5.0], 0.0)],
                schema,
            ),
            3,
        )
    assert sorted(collect_rows(store.read())) == [
        (monday, 0, "A", 3, [3.0], 26.0, 3),
        (tuesday, 0, "A", 1, [5.0], 0.0, 3),
    ]


def test_incremental_moments_upsert_processes_only_new_loads(
    spark, sample_dir, tmp_path, monkeypatch
):
    assign_inputs = []
    monkeypatch.setattr(
        audits,
        "assign",
        lambda points, centers: assign_inputs.append(points) or assign(points, centers),
    )

    def run_upsert(load_filter, subdir):
        monkeypatch.setattr(
            audits, "pickups", lambda *args: pickups(*args).where(load_filter)
        )
        return audits.upsert_cluster_moments(
            spark, sample_dir, output_dir=f"{tmp_path}/{subdir}"
        )

    run_upsert("load_no <= 3", "steady")
    assert_matches_sql(
        run_upsert("true", "steady"), sample_dir, audits_sql.UPSERT_CLUSTER_MOMENTS
    )
    assert assign_inputs[-1].agg(F.min("load_no")).first()[0] == 4
    with override_spark_conf(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert "GreaterThan(load_no,3)" in get_executed_plan(assign_inputs[-1])
    run_upsert("true", "steady")
    assert assign_inputs[-1].isEmpty()

    run_upsert("load_no IN (0, 2)", "gap")
    with pytest.raises(ValueError, match="delivery 1 arrives after delivery 2"):
        run_upsert("true", "gap")


def test_compaction_preserves_upserted_rows(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "name string, value int", ["name"], compact_every=2
    )
    expected = {}
    assert table.read().isEmpty()
    for version, changes in [
        (0, {"a": 1, None: 1}),
        (1, {"a": 2}),
        (1, {"a": 2}),
        (2, {"b": 3, "a": None}),
        (3, {}),
    ]:
        table.upsert(
            create_local_df(spark, changes.items(), "name string, value int"), version
        )
        expected |= changes
        assert_rows_equal(table.read(), expected.items())
    assert all("/compacted/version=3/" in file for file in table.read().inputFiles())


def test_only_latest_version_can_be_overwritten(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for version in (0, 1, 1):
        table.write(spark.range(1), version)
    with pytest.raises(ValueError, match="later ones build on it"):
        table.write(spark.range(1), 0)


def test_run_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = resolve_run_dir(spark, "job")
    second_dir = resolve_run_dir(spark, "job")
    assert first_dir != second_dir and first_dir.startswith(get_shared_dir(spark))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_at_most(spark.range(3), 2, "rows")
