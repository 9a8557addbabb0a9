"""Streaming jobs that ingest items until a count threshold is reached.

Batches are admitted in full: a batch is admitted if the preceding batches contain fewer items than
the threshold. The batch that reaches the threshold is therefore included and later ones are dropped.
The rule applies to the producer's ``batch_id``, which must not decrease between micro-batches.
Micro-batch boundaries do not affect the result, even when they split a batch.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    format_string,
    lead,
    lit,
    localtimestamp,
    raise_error,
    when,
)

from fairsketch.operators.frequency import histogram, drop_null_items
from fairsketch.operators.lookup import look_up
from fairsketch.operators.sketch_spec import SketchSpec
from fairsketch.operators.sketches import Sketch
from fairsketch.runtime import cached, require_at_least
from fairsketch.sources.lines import parse_items, filter_rejected
from fairsketch.sources.versions import UpsertTable, VersionedTable
from fairsketch.streaming.items import key_schema
from fairsketch.streaming.job import Source, StreamJob
from fairsketch.streaming.sketches import SketchTable

LOGGER = logging.getLogger(__name__)

# Log message format for an admitted batch.
BATCH_LOG_FORMAT = "Batch size at time [%s] is: %d"


class ThresholdJob(StreamJob):
    """Tracks admitted batches per ``by`` key in a ledger table and passes their rows to ``store``.

    The job finishes once ``streams`` streams have reached the threshold. If the number of streams is unknown,
    a new one could still appear, so the job runs until the source ends. Each micro-batch reads and writes only
    the ledger rows for its own batches plus one per stream, regardless of how long the job has run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        threshold: int,
        by: Sequence[str],
        streams: int | None,
    ):
        require_at_least(1, threshold=threshold)
        super().__init__(spark, path)
        self.threshold = threshold
        self.by = list(by)
        self.streams = streams
        schema = f"{key_schema(by)}batch_id bigint, batch_time timestamp_ntz, batch_size bigint, stream_length bigint"
        self.keys = [*self.by, "batch_id"]
        progress_schema = "since bigint, last boolean, closed boolean"
        self.ledger = UpsertTable(
            spark, f"{path}/ledger", f"{schema}, {progress_schema}", self.keys
        )
        self.finished = self.next_version() > 0 and self._all_closed(self.frontier())

    def store(self, admitted: DataFrame, version: int) -> None:
        """Write the output for a micro-batch's admitted rows. ``last`` flags each stream's latest admitted batch."""
        raise NotImplementedError

    def commit(self, batch: DataFrame, version: int) -> None:
        if self.ledger.changes.has(version):
            return
        has_batch_id = "batch_id" in batch.columns
        if not has_batch_id:
            batch = batch.withColumn("batch_id", lit(version).cast("bigint"))
        with cached(
            self._extend_ledger(batch, version, whole_batches=not has_batch_id)
        ) as ledger:
            all_closed = self._all_closed(ledger)
            self.store(
                look_up(batch, ledger.select(*self.keys, "last"), self.keys), version
            )
            # Write the ledger last as the commit marker: a version in the ledger is complete in all tables.
            self.ledger.upsert(ledger.hint("rebalance"), version)
            _log_batches(ledger)
        self.finished = all_closed

    def next_version(self) -> int:
        """Return the next version to write. All earlier versions are committed in every table of the job."""
        latest = self.ledger.changes.latest()
        return 0 if latest is None else latest + 1

    def frontier(self, before: int | None = None) -> DataFrame:
        """Return each stream's latest admitted batch. ``since`` is the version in which it first appeared."""
        return self.ledger.changes.snapshot(before).where("last")

    def batches(self) -> DataFrame:
        """Return the non-empty admitted batches with their time, size and cumulative ``stream_length``."""
        return (
            self.ledger.read()
            .where(col("batch_size") > 0)
            .drop("since", "last", "closed")
        )

    def _extend_ledger(
        self, batch: DataFrame, version: int, whole_batches: bool
    ) -> DataFrame:
        """Compute the ledger rows for the frontier and the micro-batch. Windows run over one row per batch."""
        keys = self.keys
        existing = self.frontier(before=version).selectExpr(
            "* EXCEPT (stream_length, last)",
            "stream_length - batch_size AS earlier",
            "false AS new",
        )
        initial_exprs = (
            "bigint(item IS NOT NULL) AS batch_size",
            "0L AS earlier",
            f"{version}L AS since",
        )
        incoming = batch.selectExpr(
            *keys, "batch_time", *initial_exprs, "false AS closed", "true AS new"
        )
        batch_sizes = (
            existing.unionByName(incoming)
            .groupBy(*keys)
            .agg(
                expr("min(batch_time) AS batch_time"),
                expr("sum(batch_size) AS batch_size"),
                expr("sum(earlier) AS earlier"),
                expr("min(since) AS since"),
                expr("bool_or(closed) AS closed"),
                expr("bool_or(new) AS grew"),
                expr("bool_or(NOT new) AS known"),
            )
        )
        window = Window.partitionBy(*self.by).orderBy("batch_id")
        next_is_known = lead("known").over(window)
        length = expr("sum(earlier + batch_size)").over(window)
        # Close a stream only when no more rows can arrive for its last admitted batch.
        is_complete = lit(whole_batches) | next_is_known.isNotNull()
        return batch_sizes.select(
            *keys,
            "batch_time",
            "batch_size",
            "grew",
            "since",
            (next_is_known.isNull() | (length >= self.threshold)).alias("last"),
            when(col("grew") & next_is_known, _raise_out_of_order_error())
            .otherwise(length)
            .alias("stream_length"),
            (col("closed") | (is_complete & (length >= self.threshold))).alias(
                "closed"
            ),
        ).where(col("stream_length") - col("batch_size") < self.threshold)

    def _all_closed(self, ledger: DataFrame) -> bool:
        closed_count = ledger.where("closed").count()
        return self.streams is not None and closed_count >= self.streams


def _log_batches(ledger: DataFrame) -> None:
    """Log the time and size of newly admitted batches. A batch spanning micro-batches is logged on each update."""
    if LOGGER.isEnabledFor(logging.INFO):
        for batch in (
            ledger.where("grew AND batch_size > 0")
            .orderBy("batch_id")
            .toLocalIterator()
        ):
            LOGGER.info(BATCH_LOG_FORMAT, batch.batch_time, batch.batch_size)


def _raise_out_of_order_error() -> Column:
    return raise_error(
        format_string("batch %d arrived after a later batch", "batch_id")
    )


class ItemCaptureJob(ThresholdJob):
    """Writes items from multiple streams to a table, closing each stream at the threshold."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        threshold: int,
        by: Sequence[str],
        streams: int | None = None,
    ):
        super().__init__(spark, path, threshold, by, streams)
        self.pin(threshold=threshold, by=self.by)
        self.items = VersionedTable(
            spark, f"{path}/items", f"{key_schema(by)}batch_id bigint, item bigint"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        items = drop_null_items(stream).select(*self.by, "batch_id", "item").dropna()
        return items.withColumn("batch_time", localtimestamp())

    def store(self, admitted: DataFrame, version: int) -> None:
        self.items.write(admitted, version)

    def captured(self) -> DataFrame:
        return self.items.log(range(self.next_version())).drop("version")


class LineItemCountJob(ThresholdJob):
    """Counts the items in one stream of text lines up to the threshold, and sketches them if ``spec`` is given.

    All outputs are computed from a single read of each line. If the source has no ``batch_id`` and
    ``batch_time`` (e.g. a socket), each micro-batch is treated as one batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        threshold: int,
        spec: SketchSpec | None = None,
    ):
        super().__init__(spark, path, threshold, by=(), streams=1)
        self.pin(threshold=threshold, sketches=spec is not None)
        self.histogram = UpsertTable(
            spark, f"{path}/counts", "item bigint, freq bigint", ["item"], combine=F.sum
        )
        self.quarantine = VersionedTable(
            spark, f"{path}/quarantine", "batch_id bigint, line string, reason string"
        )
        self.sketches = spec and SketchTable(spark, f"{path}/running_sketch", spec)

    def prepare(self, stream: DataFrame) -> DataFrame:
        if "batch_time" not in stream.columns:
            stream = stream.withColumn("batch_time", localtimestamp())
        input_columns = [
            name
            for name in ("batch_id", "batch_time", "line")
            if name in stream.columns
        ]
        lines = parse_items(stream.select(*input_columns))
        # Only the quarantine table needs the raw text, so valid lines are cached without it.
        return lines.withColumn("line", when(col("reason").isNotNull(), col("line")))

    def commit(self, batch: DataFrame, version: int) -> None:
        with cached(batch):
            super().commit(batch, version)

    def store(self, admitted: DataFrame, version: int) -> None:
        self.quarantine.write(filter_rejected(admitted), version)
        self.histogram.upsert(histogram(admitted), version)
        if self.sketches:
            self.sketches.add(
                Sketch.of_counts(
                    self.histogram.changes.read(version), self.sketches.spec
                ),
                version,
            )

    def counts(self) -> DataFrame:
        """Return the exact histogram of the admitted items."""
        return self.histogram.read(before=self.next_version())

    def sketch(self) -> Sketch:
        """Return the sketches of the admitted items."""
        return self.sketches.read(before=self.next_version())


class ShortBatchCaptureJob(ThresholdJob):
    """Captures one stream of ``batch_id``, ``sent_at`` and ``item`` to within one short batch of the threshold.

    Micro-batches take seconds, so a fast source could far overshoot the threshold. Each ``batch_id`` is therefore
    split into *short batches*, event-time windows of ``interval_ms``, which are admitted in full and in order.
    Rows within a batch can arrive out of order, so the last admitted batch is buffered and only split once it is
    complete or the run ends.
    """

    ROW = "batch_id bigint, batch_start timestamp_ntz, item bigint"

    def __init__(
        self, spark: SparkSession, path: str, threshold: int, interval_ms: int = 50
    ):
        require_at_least(1, interval_ms=interval_ms)
        super().__init__(spark, path, threshold, by=(), streams=1)
        self.pin(threshold=threshold, interval_ms=interval_ms)
        self.interval_ms = interval_ms
        self.held = VersionedTable(spark, f"{path}/held", self.ROW)
        self.items = VersionedTable(spark, f"{path}/items", self.ROW)

    def prepare(self, stream: DataFrame) -> DataFrame:
        micros = (
            "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', sent_at)"
        )
        start_expr = f"sent_at - INTERVAL 1 MICROSECOND * pmod({micros}, {1000 * self.interval_ms:d}) AS batch_start"
        items = stream.select("batch_id", "sent_at", "item").dropna()
        return items.selectExpr("batch_id", "sent_at AS batch_time", start_expr, "item")

    def commit(self, batch: DataFrame, version: int) -> None:
        with cached(batch):
            super().commit(batch, version)

    def store(self, admitted: DataFrame, version: int) -> None:
        self.held.write(admitted.where("last"), version)
        # Once a later batch is admitted, the buffered batch is entirely below the threshold and can be flushed.
        latest_batch_id = self.held.read(version).agg(F.max("batch_id")).scalar()
        flushed = self._last_batch(version)[0].where(col("batch_id") < latest_batch_id)
        self.items.write(
            admitted.where("NOT last").select(*flushed.columns).union(flushed), version
        )

    def run(
        self, source: Source, interval: str | None = None, timeout: float | None = None
    ) -> Self:
        super().run(source, interval, timeout)
        # Flush to the next version, so the next micro-batch overwrites this output if the stream resumes.
        version = self.next_version()
        buffered, prior_count = self._last_batch(version)
        sizes = _compute_short_batch_sizes(buffered)
        admitted = sizes.where(
            col("stream_length") - col("batch_size") < self.threshold - prior_count
        )
        self.items.write(
            buffered.where(
                col("batch_start") <= admitted.agg(F.max("batch_start")).scalar()
            ),
            version,
        )
        return self

    def _last_batch(self, before: int) -> tuple[DataFrame, int]:
        """Return the buffered rows of the last admitted batch and the number of items preceding them."""
        last_batch = self.frontier(before).first()
        if last_batch is None:
            return self.held.read(None), 0
        buffered = self.held.log(range(last_batch.since, before)).drop("version")
        return buffered, last_batch.stream_length - last_batch.batch_size

    def captured(self) -> DataFrame:
        return self.items.log().drop("version")

    def short_batches(self) -> DataFrame:
        """Return the admitted short batches with their size and cumulative ``stream_length``."""
        offsets = self.batches().selectExpr(
            "batch_id", "stream_length - batch_size AS earlier"
        )
        sizes = _compute_short_batch_sizes(self.captured())
        lengths = look_up(sizes, offsets, ["batch_id"]).withColumn(
            "stream_length", expr("earlier + stream_length")
        )
        return lengths.drop("earlier")


def _compute_short_batch_sizes(items: DataFrame) -> DataFrame:
    """Compute short batch sizes and their running total per batch. The window runs over one row per short batch."""
    sizes = items.groupBy("batch_id", "batch_start").agg(count("*").alias("batch_size"))
    window = Window.partitionBy("batch_id").orderBy("batch_start")
    return sizes.withColumn("stream_length", F.sum("batch_size").over(window))
