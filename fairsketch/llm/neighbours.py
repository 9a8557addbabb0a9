"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised by its own codebook, and the pair of centroids is the vector's *cell*. A query
probes cells in order of summed distance to their centroids until it has enough candidates, which are then reranked
by exact distance. The number of candidates is calibrated against brute-force search to reach a target recall.

Consecutive cells form *shards* of bounded size, and an oversized cell spans several. Each query is routed to the
shards it probes, along with its final search *radius*. Only the codebooks and cell sizes are sent to every task.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from fairsketch.llm.arrays import flat_lists, lengths_to_offsets
from fairsketch.llm.frames import (
    broadcast_if_small,
    sample_distinct,
    with_struct_fields,
)
from fairsketch.runtime import (
    checkpoint_to_shared_dir,
    create_local_df,
    require_at_least,
    ensure_min_partitions,
)

# Codebooks are sized for this many entries per cell, up to a million cells.
ENTRIES_PER_CELL = 4
MAX_CENTROIDS = 1024
KMEANS_ITERATIONS = 12

# Limits on the number of distances and query routes held in memory at once.
DISTANCE_BLOCK_SIZE = 2**20
ROUTING_BLOCK_SIZE = 64

NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
CANDIDATES_SCHEMA = (
    "query_id bigint, query_key bigint, vec_id bigint, cell int, score double"
)


def select_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Select ``vec_id`` and ``vector`` from rows with a non-null id and a finite, non-zero vector."""
    vectors_df = df.select(
        col(vec_id).cast("bigint").alias("vec_id"), col(vector).alias("vector")
    )
    is_finite = forall(
        "vector", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return vectors_df.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flat_lists(vectors)[0].astype(np.float64).reshape(len(vectors), -1)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = (centroids * centroids).sum(axis=1)
    blocks = np.array_split(
        points, 1 + len(points) * len(centroids) // DISTANCE_BLOCK_SIZE
    )
    return np.concatenate(
        [(squared_norms - 2 * block @ centroids.T).argmin(axis=1) for block in blocks]
    )


def _kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm, initialised from the first points. Assumes ``points`` is shuffled."""
    centroids = points[:num_centroids].copy()
    for _ in range(KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids


@dataclass(frozen=True)
class Codebooks:
    """Two codebooks with the same number of centroids, one for each half of a vector."""

    first: np.ndarray
    second: np.ndarray

    def cells(self, points: np.ndarray) -> np.ndarray:
        first_half, second_half = np.split(points, [self.first.shape[1]], axis=1)
        return _nearest_centroids(first_half, self.first) * len(
            self.second
        ) + _nearest_centroids(second_half, self.second)

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each half of a query to the centroids of its codebook."""
        first_half, second_half = np.split(query, [self.first.shape[1]])
        return ((self.first - first_half) ** 2).sum(axis=1), (
            (self.second - second_half) ** 2
        ).sum(axis=1)

    def traverse(self, query: np.ndarray) -> Iterator[tuple[float, int]]:
        """Yield ``(summed distance, cell)`` for all cells, nearest first. The heap holds only the search frontier."""
        ranked = []
        for distances in self.distances(query):
            order = np.argsort(distances, kind="stable")
            ranked += [order.tolist(), distances[order].tolist()]
        rows, row_distances, columns, column_distances = ranked
        frontier = [(row_distances[0] + column_distances[0], 0, 0)]
        while frontier:
            radius, row, column = heapq.heappop(frontier)
            yield radius, rows[row] * len(columns) + columns[column]
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )


def _rerank(
    queries: pa.Table, entries: pa.Table, codebooks: Codebooks, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest entries by exact distance, considering only cells within its ``radius``."""
    query_indices = [np.zeros(0, np.int64)]
    entry_indices = [np.zeros(0, np.int64)]
    scores = [np.zeros(0)]
    if len(entries) and len(queries):
        points = _to_matrix(entries["vector"])
        entry_ids = entries["vec_id"].to_numpy()
        first_codes, second_codes = np.divmod(
            entries["cell"].to_numpy(), len(codebooks.second)
        )
        query_ids = queries["query_id"].to_numpy()
        radii = queries["radius"].to_numpy() * (1 + 1e-12)
        for i, query in enumerate(_to_matrix(queries["vector"])):
            first_dists, second_dists = codebooks.distances(query)
            candidates = np.flatnonzero(
                (first_dists[first_codes] + second_dists[second_codes] <= radii[i])
                & (entry_ids != query_ids[i])
            )
            diffs = points[candidates] - query
            distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
            nearest = np.flatnonzero(
                distances
                <= (np.partition(distances, k)[k] if len(candidates) > k else math.inf)
            )
            nearest = nearest[
                np.lexsort([entry_ids[candidates[nearest]], distances[nearest]])[:k]
            ]
            query_indices.append(np.full(len(nearest), i))
            entry_indices.append(candidates[nearest])
            scores.append(distances[nearest])
    columns = (
        queries.select(["query_id", "query_key"])
        .take(np.concatenate(query_indices))
        .columns
    )
    columns += (
        entries.select(["vec_id", "cell"]).take(np.concatenate(entry_indices)).columns
    )
    return pa.table(
        [*columns, np.concatenate(scores)],
        ["query_id", "query_key", "vec_id", "cell", "score"],
    )


def _top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id", "query_key").orderBy("score", "vec_id")
    )
    return candidates_df.withColumn("rank", rank).where(col("rank") <= k)


@dataclass(frozen=True)
class SearchDepth:
    """The number of ``entries`` to scan per query, and the resulting ``recall`` against brute-force search."""

    entries: int
    recall: float


@dataclass(frozen=True)
class MultiIndex:
    """Indexed ``entries`` (``vec_id``, ``vector``, ``cell``) and their ``cell_sizes``. Both may be empty."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray

    def _queries(self, df: DataFrame, vec_id: str, vector: str) -> DataFrame:
        dimensions = self.codebooks.first.shape[1] + self.codebooks.second.shape[1]
        queries = (
            select_valid_vectors(df, vec_id, vector)
            .where(size("vector") == dimensions)
            .distinct()
        )
        return queries.select(
            col("vec_id").alias("query_id"),
            xxhash64("vector").alias("query_key"),
            "vector",
        )

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        max_queries: int = 200,
        vec_id: str = "vec_id",
        vector: str = "embedding",
    ) -> SearchDepth:
        """Find the smallest depth that reaches ``recall`` over all entries, using up to ``max_queries`` queries."""
        require_at_least(1, k=k, max_queries=max_queries)
        sample = sample_distinct(
            self._queries(queries, vec_id, vector), max_queries, seed=0
        ).toArrow()
        unbounded_queries = sample.append_column(
            "radius", pa.repeat(math.inf, len(sample))
        )
        codebooks = self.codebooks

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _rerank(
                    unbounded_queries, pa.table(batch), codebooks, k
                ).to_batches()

        true_cells = defaultdict(list)
        for row in _top_k(
            self.entries.mapInArrow(brute_force_search, CANDIDATES_SCHEMA), k
        ).collect():
            true_cells[row.query_id, row.query_key].append(row.cell)
        required_depths = []
        for query in sample.to_pylist():
            target_cells = true_cells[query["query_id"], query["query_key"]]
            num_scanned = 0
            remaining_cells = set(target_cells)
            traversal = self.codebooks.traverse(np.array(query["vector"]))
            while remaining_cells:
                if (cell := next(traversal)[1]) in remaining_cells:
                    remaining_cells.remove(cell)
                    required_depths += [num_scanned + 1] * target_cells.count(cell)
                num_scanned += int(self.cell_sizes[cell])
        required_depths = np.array(required_depths or [0])
        depth = max(int(np.quantile(required_depths, recall, method="higher")), 2 * k)
        return SearchDepth(depth, float(np.mean(required_depths <= depth)))

    def search(
        self,
        queries: DataFrame,
        k: int,
        depth: int,
        vec_id: str = "vec_id",
        vector: str = "embedding",
        shard_entries: int = 2**12,
        block_queries: int = 2**11,
    ) -> DataFrame:
        """Find each query's ``k`` nearest neighbours among the first ``depth`` entries, rounded up to a whole cell.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id``, and the double-precision Euclidean distance as ``score``.
        Ties go to the smaller id. Entries with the query's own id are excluded, and duplicate entries count separately.
        Identical queries are deduplicated; different vectors with the same id are ranked separately. Queries that are
        invalid for this index return no rows. A task holds about ``shard_entries`` entries and ``block_queries`` queries.
        """
        require_at_least(
            1,
            k=k,
            depth=depth,
            shard_entries=shard_entries,
            block_queries=block_queries,
        )
        if not self.cell_sizes.any():
            return create_local_df(queries.sparkSession, [], NEIGHBOURS_SCHEMA)
        codebooks = self.codebooks
        cell_sizes = self.cell_sizes
        cell_offsets = lengths_to_offsets(self.cell_sizes)

        def route_query(
            query: np.ndarray, offsets: list[int]
        ) -> tuple[float, list[int]]:
            shards, num_scanned = set(), 0
            for radius, cell in codebooks.traverse(query):
                if (stop := offsets[cell + 1]) > (start := offsets[cell]):
                    shards.update(
                        range(start // shard_entries, (stop - 1) // shard_entries + 1)
                    )
                    if (num_scanned := num_scanned + stop - start) >= depth:
                        break
            return radius, sorted(shards)

        def route_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            offsets = cell_offsets.tolist()
            route_type = pa.struct(
                {"radius": pa.float64(), "shards": pa.list_(pa.int64())}
            )
            for batch in batches:
                for block in np.split(
                    _to_matrix(batch),
                    range(ROUTING_BLOCK_SIZE, len(batch), ROUTING_BLOCK_SIZE),
                ):
                    yield pa.array(
                        [route_query(query, offsets) for query in block], route_type
                    )

        def assign_shards(cells: pa.Array, salts: pa.Array) -> pa.Array:
            return pa.array(
                (
                    cell_offsets[cells.to_numpy()]
                    + salts.to_numpy() % cell_sizes[cells.to_numpy()]
                )
                // shard_entries
            )

        route_col = arrow_udf(route_batches, "radius double, shards array<bigint>")(
            "vector"
        )
        # Routing is CPU-heavy relative to the data size, so spread even small query sets across partitions.
        routed_df = checkpoint_to_shared_dir(
            with_struct_fields(
                ensure_min_partitions(self._queries(queries, vec_id, vector)),
                route_col,
                ["radius", "shards"],
            )
        )
        probes_df = routed_df.withColumn("shard", explode("shards")).drop("shards")
        # Replicate hot shards to limit skew; each replica serves one block of queries.
        block_counts_df = probes_df.groupBy("shard").agg(
            ceil(count("*") / block_queries).alias("blocks")
        )
        block_counts_df = broadcast_if_small(checkpoint_to_shared_dir(block_counts_df))
        probes_df = probes_df.join(block_counts_df, "shard").withColumn(
            "block", pmod(xxhash64("query_id", "query_key"), "blocks")
        )
        shards_df = self.entries.withColumn(
            "shard", arrow_udf(assign_shards, "bigint")("cell", xxhash64("row"))
        )
        shards_df = shards_df.join(block_counts_df.toDF("shard", "copies"), "shard")
        shards_df = shards_df.withColumn(
            "block", explode(sequence(lit(0), col("copies") - 1))
        )
        cogrouped = probes_df.groupBy("shard", "block").cogroup(
            shards_df.groupBy("shard", "block")
        )
        candidates_df = cogrouped.applyInArrow(
            lambda probes, entries: _rerank(probes, entries, codebooks, k),
            CANDIDATES_SCHEMA,
        )
        return _top_k(candidates_df, k).select("query_id", "rank", "vec_id", "score")


def build_multi_index(
    df: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    max_sample: int = 2**15,
    seed: int = 0,
) -> MultiIndex:
    """Index every valid row. The codebooks are fitted on a hash-based sample of at most ``max_sample`` rows.

    A row is skipped if its id is null, or if its vector is null, empty or all zeros, contains a null, infinite
    or NaN component, or does not have the most common length. Other columns are ignored.
    """
    require_at_least(1, max_sample=max_sample)
    vectors_df = select_valid_vectors(df, vec_id, vector)
    length_counts_df = vectors_df.groupBy(size("vector").alias("length")).count()
    dimensions, num_vectors = length_counts_df.orderBy(
        desc("count"), "length"
    ).first() or (0, 0)
    vectors_df = vectors_df.where(size("vector") == dimensions)
    if not num_vectors:
        empty = np.zeros((0, 0))
        return MultiIndex(
            vectors_df.withColumn("cell", lit(0)),
            Codebooks(empty, empty),
            np.zeros(0, np.int64),
        )

    sample = _to_matrix(
        sample_distinct(vectors_df, max_sample, seed).toArrow()["vector"]
    )
    num_centroids = min(
        math.isqrt(num_vectors // ENTRIES_PER_CELL) + 1, MAX_CENTROIDS, len(sample)
    )
    codebooks = Codebooks(
        *(
            _kmeans(half, num_centroids)
            for half in np.split(sample, [dimensions // 2], axis=1)
        )
    )

    def quantise(batch: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells(_to_matrix(batch)), pa.int32())

    index_columns = {
        "cell": arrow_udf(quantise, "int")("vector"),
        "row": monotonically_increasing_id(),
    }
    entries_df = checkpoint_to_shared_dir(vectors_df.withColumns(index_columns))
    cell_sizes = np.zeros(num_centroids * num_centroids, np.int64)
    cell_counts = entries_df.groupBy("cell").count().toArrow()
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(entries_df, codebooks, cell_sizes)
