"""Base class and lifecycle management for streaming jobs."""

from __future__ import annotations

import json
import math
import time
from collections.abc import Iterable
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fairsketch.runtime import is_local
from fairsketch.sources.files import Folder

# A single streaming DataFrame, or an iterable of them (such as a TableReplay) to process in order.
Source = DataFrame | Iterable[DataFrame]

# RocksDB keeps state on disk instead of the heap. Tracking its row count would cost a lookup per write.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
POLL_SECONDS = 0.05
SETTINGS_FILE = "settings.json"


class StreamJob:
    """Base class for a streaming query that stores its checkpoint and tables under ``path``.

    Rerunning a job on the same path resumes it. Spark may then replay the last micro-batch with the
    same batch ID, so ``commit`` must be idempotent: it derives version ``n`` of its tables only from
    the micro-batch and from versions below ``n``. This provides exactly-once semantics.
    """

    output_mode = "append"

    # True for jobs that keep one state row per distinct item.
    unbounded_state = False

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.finished = False
        self.timed_out = False

    def pin(self, **settings) -> None:
        """Persist the settings that the stored state depends on, raising ``ValueError`` if they differ on resume."""
        job_dir = Folder(self.spark, self.path)
        if not job_dir.exists(SETTINGS_FILE):
            job_dir.create_text(SETTINGS_FILE, json.dumps(settings))
        saved_settings = json.loads(job_dir.read_text(SETTINGS_FILE))
        if changed_keys := [
            name
            for name, value in settings.items()
            if saved_settings.get(name) != value
        ]:
            raise ValueError(
                f"the job in {self.path} was started with other settings for {', '.join(changed_keys)}"
            )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operator."""
        return stream_df

    def commit(self, batch_df: DataFrame, version: int) -> None:
        """Write the changes from one micro-batch. Set ``finished`` to stop consuming input."""
        raise NotImplementedError

    def run(
        self, source: Source, interval: str | None = None, timeout: float | None = None
    ) -> Self:
        """Process the source until the job finishes or ``timeout`` seconds elapse, and return the job.

        Without an ``interval``, the run also ends once all available input is processed. With one, such as
        ``"1 second"``, it keeps polling at that trigger interval. ``timed_out`` records whether the timeout was hit.
        """
        deadline = math.inf if timeout is None else time.monotonic() + timeout
        streams = iter([source] if isinstance(source, DataFrame) else source)

        def should_continue() -> bool:
            self.timed_out = not self.finished and time.monotonic() >= deadline
            return not (self.finished or self.timed_out)

        while should_continue() and (stream_df := next(streams, None)) is not None:
            query = self._start(stream_df, interval)
            try:
                while should_continue() and not query.awaitTermination(POLL_SECONDS):
                    continue
            finally:
                query.stop()
        return self

    def _preferred_settings(self) -> dict[str, str]:
        """Return the default Spark settings for this job's query. Values set on the session take precedence."""
        settings = dict(LARGE_STATE_SETTINGS) if self.unbounded_state else {}
        if is_local(self.spark):
            # Each shuffle partition has a state store, and Spark's default of 200 is far too many for one machine.
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        return settings

    def _start(self, stream_df: DataFrame, interval: str | None) -> StreamingQuery:
        writer = self.prepare(stream_df).writeStream.outputMode(self.output_mode)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        writer = writer.option(
            "checkpointLocation", f"{self.path}/checkpoint"
        ).foreachBatch(self.commit)
        conf = stream_df.sparkSession.conf
        temp_settings = {
            key: value
            for key, value in self._preferred_settings().items()
            if conf.get(key, None) is None
        }
        # A query copies the session config when it starts, so the config can be restored immediately afterwards.
        try:
            for key, value in temp_settings.items():
                conf.set(key, value)
            return writer.start()
        finally:
            for key in temp_settings:
                conf.unset(key)
