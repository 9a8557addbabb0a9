"""Streaming sketches. State is limited to the sketch cells; no per-item state is stored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, lit

from fairsketch.operators.lookup import look_up
from fairsketch.operators.sketch_spec import SketchSpec
from fairsketch.operators.sketches import SPEC_FILE, Sketch, merge_sketches
from fairsketch.runtime import cached
from fairsketch.sources.files import Folder
from fairsketch.sources.lines import parse_items
from fairsketch.sources.versions import UpsertTable, VersionedTable
from fairsketch.streaming.items import key_schema
from fairsketch.streaming.job import StreamJob


class SketchTable:
    """A persisted, versioned sketch. It cannot be reopened with different hash functions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: SketchSpec | None,
        by: Sequence[str] = (),
    ):
        folder = Folder(spark, path)
        if spec is not None and not folder.exists(SPEC_FILE):
            folder.create_text(SPEC_FILE, spec.to_json())
        if not folder.exists(SPEC_FILE):
            raise ValueError(f"there is no sketch to resume in {path}")
        self.spec = SketchSpec.from_json(folder.read_text(SPEC_FILE))
        self.spec.require_same(spec or self.spec)
        self.by = tuple(by)
        counter_schema = ", ".join(f"{kind}_counter bigint" for kind in self.spec.kinds)
        self.cells = VersionedTable(
            spark, path, f"{key_schema(by)}row_idx int, bucket int, {counter_schema}"
        )

    def add(self, increment: Sketch, version: int) -> None:
        """Merge ``increment`` into the previous snapshot and write the result as ``version``."""
        self.cells.write(
            merge_sketches([self.read(before=version), increment], self.by).cells,
            version,
        )

    def read(self, before: int | None = None) -> Sketch:
        return Sketch(self.spec, self.cells.snapshot(before), self.by)


class RunningSketch(StreamJob):
    """Maintains a sketch of an item stream, or one per ``by`` key, and publishes it after each micro-batch.

    Omit ``spec`` to resume from the persisted state alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: SketchSpec | None = None,
        by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.sketch = SketchTable(spark, f"{path}/running_sketch", spec, by)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*self.sketch.by, "item")

    def commit(self, batch: DataFrame, version: int) -> None:
        self.sketch.add(
            Sketch.of_items(batch, self.sketch.spec, self.sketch.by), version
        )

    def result(self) -> Sketch:
        return self.sketch.read()


class DeduplicatingLineSketch(RunningSketch):
    """A running sketch over ``batch_id``, ``line_id`` and ``line`` rows from an at-least-once source.

    The stream position is a bitmap of the ``line_id`` values ingested for each batch, stored in 64-bit words, so
    lines may arrive out of order and any number of times. Only batches that contain duplicates are shuffled.
    """

    WORD = ["batch_id", "word_no"]

    def __init__(self, spark: SparkSession, path: str, spec: SketchSpec | None = None):
        super().__init__(spark, path, spec)
        schema = "batch_id bigint, word_no bigint, taken bigint"
        self.position = UpsertTable(
            spark, f"{path}/position", schema, self.WORD, combine=bit_or
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        line_id = "if(batch_id IS NULL OR line_id IS NULL, raise_error('a line needs both its ids'), bigint(line_id))"
        word_no = f"shiftright({line_id}, 6) AS word_no"
        bit = "shiftleft(1L, int(line_id & 63)) AS bit"
        return parse_items(stream).selectExpr("batch_id", word_no, bit, "item")

    def commit(self, batch: DataFrame, version: int) -> None:
        bitmaps = batch.groupBy(*self.WORD).agg(
            bit_or("bit").alias("arrived"), count("*").alias("lines")
        )
        with cached(batch), cached(bitmaps):
            super().commit(self.unseen(batch, bitmaps, version), version)
            self.position.upsert(
                bitmaps.withColumnRenamed("arrived", "taken").hint("rebalance"), version
            )

    def unseen(self, batch: DataFrame, bitmaps: DataFrame, version: int) -> DataFrame:
        """Deduplicate a micro-batch, given its own ``bitmaps``, and drop lines seen in earlier micro-batches."""
        min_id, max_id = bitmaps.agg(F.min("batch_id"), F.max("batch_id")).first()
        position = self.position.read(before=version).where(
            col("batch_id").between(lit(min_id), lit(max_id))
        )
        joined = bitmaps.join(position, self.WORD, "left")
        dup_batches = (
            joined.where("lines > bit_count(arrived) OR arrived & taken != 0")
            .select("batch_id")
            .distinct()
        )
        if dup_batches.isEmpty():
            return batch
        deduplicated = look_up(
            batch, dup_batches, ["batch_id"], "left_semi"
        ).dropDuplicates([*self.WORD, "bit"])
        new_lines = deduplicated.join(position, self.WORD, "left").where(
            "taken IS NULL OR taken & bit = 0"
        )
        return look_up(batch, dup_batches, ["batch_id"], "left_anti").unionByName(
            new_lines.drop("taken")
        )
