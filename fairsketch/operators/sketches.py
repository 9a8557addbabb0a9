"""Count-Min and Count Sketch, represented as DataFrames of cells.

Both sketches are linear. Building one is an aggregation whose shuffle size is bounded by the number of
cells, merging sums the matching cells, and estimating joins items to their cells.

Cells have ``row_idx``, ``bucket`` and, for each kind in use, ``cm_counter`` or ``cs_counter``.
Missing cells are treated as 0. Additional key columns, listed in ``by``, allow many sketches in one table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fairsketch.functions.hashing import MAX_PRIME, bucket_sql, residue_sql, sign_sql
from fairsketch.operators.frequency import drop_null_items
from fairsketch.operators.lookup import join_null_safe
from fairsketch.operators.sketch_spec import COUNT_MIN, COUNT_SKETCH, SketchSpec
from fairsketch.sources.files import Folder
from fairsketch.sources.tables import write_table

CELL_KEY_COLUMNS = ("row_idx", "bucket")
SPEC_FILE = "_spec.json"

# An ungrouped sketch with up to this many counters is inlined as array literals. All others use a join.
MAX_ARRAY_COUNTERS = 2**18

# Up to this prime, all residues fit in a task's hash table, so items are pre-aggregated by residue.
MAX_PREAGGREGATION_PRIME = 2**17


def with_residue(df: DataFrame, spec: SketchSpec) -> DataFrame:
    """Add ``residue``, the (optionally scrambled) ``item`` modulo the prime. It is the hash functions' only input."""
    scrambled_sql = (
        f"if(item IS NULL, NULL, xxhash64({spec.scramble_seed}L, bigint(item)))"
    )
    item_sql = "item" if spec.scramble_seed is None else scrambled_sql
    return df.selectExpr("*", f"{residue_sql(item_sql, spec.prime)} AS residue")


def _hash_exprs(spec: SketchSpec, kind: str) -> list[tuple[str, str]]:
    """Return SQL for the bucket and sign of ``residue`` in each sketch row. The Count-Min sign is always 1."""
    buckets = [
        bucket_sql("residue", a, b, spec.prime, spec.width)
        for a, b in getattr(spec, kind)
    ]
    signs = (
        [sign_sql("residue", a, b, spec.prime) for a, b in spec.sign]
        if kind == COUNT_SKETCH
        else repeat("1")
    )
    return list(zip(buckets, signs))


def explode_to_cells(residues: DataFrame, specs: Sequence[SketchSpec]) -> DataFrame:
    """Explode each row into one row per cell that its ``residue`` hashes to. All specs must share a prime.

    Adds ``spec_no``, ``row_idx``, ``bucket``, and the counter increments per occurrence, ``cm_step`` and
    ``cs_step``, one of which is always 0. A null residue gets bucket -1, which matches no cell.
    """
    cell_structs = []
    for spec_no, spec in enumerate(specs):
        for kind in spec.kinds:
            for row_idx, (bucket, sign) in enumerate(_hash_exprs(spec, kind)):
                cm_step, cs_step = (sign, 0) if kind == COUNT_MIN else (0, sign)
                cell_structs.append(
                    f"struct({spec_no}, {row_idx}, coalesce({bucket}, -1), {cm_step}, {cs_step})"
                )
    generator = f"inline(array({', '.join(cell_structs)})) AS (spec_no, row_idx, bucket, cm_step, cs_step)"
    return residues.selectExpr("*", generator)


def build_cells(
    counts: DataFrame, specs: Sequence[SketchSpec], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate rows of ``item`` and ``freq`` into sketch cells. All specs must share a prime.

    With more than one spec, ``by`` must include ``spec_no`` to keep their cells separate.
    """
    spec = specs[0]
    residue_counts = with_residue(drop_null_items(counts), spec)
    if spec.prime <= MAX_PREAGGREGATION_PRIME:
        group_keys = [name for name in by if name != "spec_no"]
        residue_counts = residue_counts.groupBy(*group_keys, "residue").agg(
            expr("sum(freq) AS freq")
        )
    counter_aggs = [
        expr(f"sum(freq * {kind}_step) AS {kind}_counter") for kind in spec.kinds
    ]
    return (
        explode_to_cells(residue_counts, specs)
        .groupBy(*by, *CELL_KEY_COLUMNS)
        .agg(*counter_aggs)
    )


def _upper_median_sql(exprs: Sequence[str], last_row_idx: int | str) -> str:
    """Return SQL for the median of ``exprs``, taking the higher middle value for an even count. Nulls sort last."""
    return f"sort_array(array({', '.join(exprs)}), false)[int({last_row_idx} div 2)]"


def estimate_by_join(
    probes: DataFrame, cells: DataFrame, specs: Sequence[SketchSpec], by: Sequence[str]
) -> DataFrame:
    """Return estimates per distinct probe and ``spec_no`` by joining probes to cells on ``by`` and the cell key."""
    joined = join_null_safe(
        explode_to_cells(with_residue(probes, specs[0]), specs),
        cells,
        [*by, *CELL_KEY_COLUMNS],
        "left",
    )
    # Using one aggregate per sketch row, instead of collecting a list, keeps this a hash aggregation.
    signed_counters = [
        f"max(cs_step * coalesce(cs_counter, 0)) FILTER (WHERE row_idx = {row_idx} AND cs_step != 0)"
        for row_idx in range(max(spec.depth for spec in specs))
    ]
    estimators = {
        COUNT_MIN: "min(coalesce(cm_counter, 0)) FILTER (WHERE cm_step = 1 AND residue IS NOT NULL)",
        COUNT_SKETCH: _upper_median_sql(signed_counters, "max(row_idx)"),
    }
    estimates = [
        expr(f"{estimators[kind]} AS {kind}_estimate") for kind in specs[0].kinds
    ]
    return joined.groupBy(*probes.columns, "spec_no").agg(*estimates)


def _estimate_by_arrays(
    probes: DataFrame, cells: DataFrame, spec: SketchSpec
) -> DataFrame:
    """Compute estimates in a projection that indexes array literals, avoiding a join and a shuffle."""
    cell_table = cells.toArrow()
    estimates = []
    for kind in spec.kinds:
        counters = np.zeros((spec.depth, spec.width), dtype=np.int64)
        counters[cell_table["row_idx"].to_numpy(), cell_table["bucket"].to_numpy()] = (
            cell_table[f"{kind}_counter"].to_numpy()
        )
        # Catalyst constant-folds from_json into one array, which is much faster than analyzing thousands of literals.
        row_estimates = [
            f"{sign} * from_json('{row}', 'array<bigint>')[{bucket}]"
            for row, (bucket, sign) in zip(counters.tolist(), _hash_exprs(spec, kind))
        ]
        min_sql = f"array_min(array({', '.join(row_estimates)}))"
        estimator = (
            min_sql
            if kind == COUNT_MIN
            else _upper_median_sql(row_estimates, spec.depth - 1)
        )
        estimates.append(f"{estimator} AS {kind}_estimate")
    return with_residue(probes, spec).selectExpr("* EXCEPT (residue)", *estimates)


@dataclass(frozen=True)
class Sketch:
    """The cells of a single sketch, or of one sketch per ``by`` group, and the spec used to build them."""

    spec: SketchSpec
    cells: DataFrame
    by: tuple[str, ...] = ()

    @classmethod
    def of_items(
        cls, items: DataFrame, spec: SketchSpec, by: Sequence[str] = ()
    ) -> Sketch:
        """Build a sketch from one row per occurrence, without computing per-item counts."""
        return cls.of_counts(items.selectExpr(*by, "item", "1L AS freq"), spec, by)

    @classmethod
    def of_counts(
        cls, counts: DataFrame, spec: SketchSpec, by: Sequence[str] = ()
    ) -> Sketch:
        """Build a sketch from rows weighted by ``freq``."""
        return cls(spec, build_cells(counts, [spec], by), tuple(by))

    @property
    def counters(self) -> list[str]:
        return [f"{kind}_counter" for kind in self.spec.kinds]

    def estimate(self, probes: DataFrame) -> DataFrame:
        """Add ``cm_estimate`` and ``cs_estimate`` for the ``item`` of each row, preserving duplicate rows.

        Count-Min takes the minimum of the item's counters and never underestimates. Count Sketch takes
        the upper median of the signed counters and may be negative. Null items get null estimates.
        """
        if (
            not self.by
            and len(self.counters) * self.spec.depth * self.spec.width
            <= MAX_ARRAY_COUNTERS
        ):
            return _estimate_by_arrays(probes, self.cells, self.spec)
        join_keys = [*self.by, "item"]
        estimates = estimate_by_join(
            probes.select(*join_keys).distinct(), self.cells, [self.spec], self.by
        )
        return join_null_safe(probes, estimates.drop("spec_no"), join_keys, "left")

    def dense(self) -> DataFrame:
        """Return every cell of an ungrouped sketch, filling missing cells with 0."""
        if self.by:
            raise ValueError("merge the sketches into one before listing all cells")
        width = self.spec.width
        grid = self.cells.sparkSession.range(self.spec.depth * width)
        grid = grid.selectExpr(
            f"int(id div {width}) AS row_idx", f"int(id % {width}) AS bucket"
        )
        return grid.join(self.cells, list(CELL_KEY_COLUMNS), "left").fillna(0)

    def save(self, folder: str) -> None:
        """Write the cells to the table ``<folder>/sketch``, with the spec in a JSON sidecar file."""
        write_table(self.cells, folder, "sketch")
        Folder(self.cells.sparkSession, f"{folder}/sketch").create_text(
            SPEC_FILE, self.spec.to_json()
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Sketch:
        """Load the sketch that ``save`` wrote to ``folder``."""
        table_dir = Folder(spark, f"{folder}/sketch")
        sketch = cls(
            SketchSpec.from_json(table_dir.read_text(SPEC_FILE)),
            spark.read.parquet(table_dir.path),
        )
        return replace(
            sketch,
            by=tuple(sketch.cells.drop(*CELL_KEY_COLUMNS, *sketch.counters).columns),
        )


def merge_sketches(
    sketches: Sequence[Sketch], by: Sequence[str] = (), extra: Sequence[Column] = ()
) -> Sketch:
    """Merge sketches by summing their counters, grouped by the keys in ``by``. Their specs must be identical.

    ``extra`` lists additional aggregates to compute for each merged cell.
    """
    first = sketches[0]
    for other in sketches[1:]:
        first.spec.require_same(other.spec)
    cells = reduce(
        DataFrame.unionByName,
        (
            sketch.cells.select(*by, *CELL_KEY_COLUMNS, *first.counters)
            for sketch in sketches
        ),
    )
    merged = cells.groupBy(*by, *CELL_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in first.counters), *extra
    )
    return Sketch(first.spec, merged, tuple(by))


def count_min_for_error(error: float, confidence: float, seed: int) -> SketchSpec:
    """Return a Count-Min spec that overestimates by at most ``error`` times the stream length.

    The bound holds for each item with probability ``confidence``.
    """
    if not (0 < error < 1 and 0 < confidence < 1):
        raise ValueError("error and confidence must lie strictly between 0 and 1")
    depth = math.ceil(-math.log(1 - confidence))
    width = math.ceil(math.e / error)
    return replace(
        SketchSpec.draw(depth, width, seed, [COUNT_MIN], MAX_PRIME), scramble_seed=seed
    )
