"""Pack tokenized documents into as few fixed-capacity sequences as possible.

A document is split only if it is longer than a sequence. The packing plan is computed from the length
histogram alone. Spark then ranks the pieces of each length and maps each rank to a slot in the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    from_json,
    inline,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fairsketch.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from fairsketch.llm.frames import annotate_texts, temp_column_name, with_struct_fields
from fairsketch.llm.packing_plan import PackingPlan, plan_packing
from fairsketch.llm.tokenizing import ENCODING_CHUNK_BYTES, make_document_encoder
from fairsketch.runtime import checkpoint_to_shared_dir, require_at_least

# Rank pieces in roughly this many equal-sized salted groups, so a common length does not skew a single task.
NUM_RANK_GROUPS = 2**14


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of ``capacity`` ids; the first may be shorter.

    Returns ``doc_id``, the zero-based ``piece`` index, ``start`` within the document, ``length``, and ``ids`` as
    little-endian unsigned 32-bit integers. A null or empty text yields one piece containing only ``end_id``.
    Each row is treated as a document, even if its id is null or duplicated. Other columns are ignored.
    """
    require_at_least(1, capacity=capacity)
    encode = make_document_encoder(tokenizer_path, end_id)

    def split_batch(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = encode(texts)
        piece_counts = -(-np.diff(offsets) // capacity)
        piece_indices = concat_ranges(0, piece_counts)
        boundaries = np.append(
            0,
            np.repeat(offsets[1:] - (piece_counts - 1) * capacity, piece_counts)
            + piece_indices * capacity,
        )
        buffers = [
            None,
            pa.py_buffer((4 * boundaries).astype(np.int32)),
            pa.py_buffer(ids.astype("<u4")),
        ]
        packed_ids = pa.Array.from_buffers(pa.binary(), len(piece_indices), buffers)
        columns = [
            piece_indices,
            boundaries[:-1] - np.repeat(offsets[:-1], piece_counts),
            np.diff(boundaries),
            packed_ids,
        ]
        pieces = pa.StructArray.from_arrays(
            columns, ["piece", "start", "length", "ids"]
        )
        return [to_list_array(lengths_to_offsets(piece_counts), pieces)]

    schema = "pieces array<struct<piece int, start bigint, length bigint, ids binary>>"
    texts_df = docs.select(col(doc_id).alias("doc_id"), col(text).alias("text"))
    return annotate_texts(
        texts_df, "text", split_batch, schema, ENCODING_CHUNK_BYTES
    ).select("doc_id", inline("pieces"))


def _piece_placement(
    plan: PackingPlan, group_starts: np.ndarray, group: Column, rank: Column
) -> Column:
    """Map a piece's ``group`` and ``rank`` to its ``sequence_id`` and ``offset``. Groups must ascend by length."""
    runs, sequence_id = [], 0
    for pattern, copies in sorted(plan.patterns.items()):
        offset = 0
        for length, count in pattern:
            runs.append((length, sequence_id, offset, count, copies))
            offset += length * count
        sequence_id += copies
    lengths, sequence_ids, offsets, counts, copies = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    run_starts = lengths_to_offsets(counts * copies)

    def compute_placement(groups: pa.Array, ranks: pa.Array) -> pa.Array:
        global_ranks = group_starts[groups.to_numpy()] + ranks.to_numpy()
        run = np.searchsorted(run_starts, global_ranks, "right") - 1
        copy_index, slot = np.divmod(global_ranks - run_starts[run], counts[run])
        columns = [sequence_ids[run] + copy_index, offsets[run] + slot * lengths[run]]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return arrow_udf(compute_placement, "sequence_id bigint, offset bigint")(
        group, rank
    )


def _lookup_by_length(values: np.ndarray) -> Column:
    return from_json(lit(str(values.tolist())), "array<int>")[col("length").cast("int")]


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int, keys: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add a zero-based ``sequence_id`` and an ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Each sequence is filled contiguously from offset 0. Pieces of the same length are distributed by a hash of
    their ``keys``, so the result does not depend on input partitioning. Duplicate rows each get their own slot,
    and empty input yields no sequences. Raises ``ValueError`` if any length is null or out of range.
    """
    require_at_least(1, capacity=capacity)
    pieces = checkpoint_to_shared_dir(pieces)
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_or_zero).count().collect():
        demand[length] = count
    if demand[0]:
        raise ValueError(f"{demand[0]} pieces have no length from 1 to {capacity}")

    salt_counts = -(-demand // (demand.sum() // NUM_RANK_GROUPS + 1))
    group_col = temp_column_name()
    salted_df = pieces.withColumn(
        group_col,
        _lookup_by_length(lengths_to_offsets(salt_counts))
        + pmod(xxhash64(*keys), _lookup_by_length(salt_counts)),
    )
    group_sizes = np.zeros(salt_counts.sum(), np.int64)
    for group_id, count in salted_df.groupBy(group_col).count().collect():
        group_sizes[group_id] = count
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*keys)) - 1
    placement = _piece_placement(
        plan_packing(demand), lengths_to_offsets(group_sizes), col(group_col), rank
    )
    return with_struct_fields(salted_df, placement, ["sequence_id", "offset"]).drop(
        group_col
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its total ``length``, concatenated ``ids``, and the layout of its ``pieces``."""
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("parts", lit(b""), lambda acc, part: concat(acc, part["ids"])).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )
