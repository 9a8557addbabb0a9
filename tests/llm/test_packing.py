"""Test sequence packing plans against known optima, and packed pieces against the tokenizers library."""

import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairsketch.llm import queries
from fairsketch.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from fairsketch.llm.packing_plan import (
    best_fit_decreasing,
    solve_pricing_problem,
    plan_packing,
)
from fairsketch.llm.queries import BYTE_TOKENIZER, END_ID
from fairsketch.runtime import create_local_df
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    encode_with_reference_tokenizer,
    read_table_rows,
)


def validated_sequence_lengths(assignments_df):
    """Assert that the pieces in each sequence are contiguous and return the sequence lengths."""
    sequence_lengths = []
    for _, pieces in groupby(
        sorted(collect_rows(assignments_df.select("sequence_id", "offset", "length"))),
        lambda row: row[0],
    ):
        _, offsets, lengths = zip(*pieces)
        assert offsets == (0, *accumulate(lengths[:-1]))
        sequence_lengths.append(sum(lengths))
    return sequence_lengths


def test_packed_pieces(spark, corpus_dir):
    docs = read_table_rows(corpus_dir, "documents")
    expected = []
    for doc, ids in zip(
        docs,
        encode_with_reference_tokenizer(BYTE_TOKENIZER, [doc["text"] for doc in docs]),
    ):
        ids = np.array([*ids, END_ID], "<u4")
        for piece_idx, stop in enumerate(
            range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)
        ):
            start = max(stop - 1024, 0)
            expected.append(
                (
                    doc["doc_id"],
                    piece_idx,
                    start,
                    stop - start,
                    zlib.crc32(ids[start:stop]),
                )
            )
    result = queries.packed_pieces(spark, corpus_dir)
    assert_rows_equal(result.drop("sequence_id", "offset"), expected)
    sequence_lengths = validated_sequence_lengths(result)
    assert (
        max(sequence_lengths, default=0) <= 1024
        and len(sequence_lengths) <= 1.005 * sum(sequence_lengths) / 1024 + 2
    )


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(0, 50) | st.just(0), min_size=1, max_size=24))
def test_plan_satisfies_demand_exactly(demand):
    plan = plan_packing(np.array([0, *demand]))
    packed_counts = [0] * len(demand)
    for pattern, num_sequences in plan.patterns.items():
        assert num_sequences > 0 and 0 < sum(
            length * count for length, count in pattern
        ) <= len(demand)
        for length, count in pattern:
            packed_counts[length - 1] += count * num_sequences
    assert packed_counts == demand
    assert plan.lower_bound <= plan.sequences <= 1.02 * plan.lower_bound + 2


def test_lower_bound_counts_one_sequence_per_piece_over_half_capacity():
    plan = plan_packing(np.array([0, 0, 0, 12, 31, 0, 0, 0]))
    assert plan.lower_bound == plan.sequences == 31


def test_linear_program_finds_optimum_missed_by_best_fit():
    # These lengths fill sequences exactly as 51 + 26 + 23 and as 27 + 27 + 23 + 23.
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = np.array([6, 6, 6, 12]) * 10**10
    assert best_fit_decreasing(Counter(), demand).total() == 11 * 10**10
    plan = plan_packing(demand)
    assert plan.lower_bound == 9 * 10**10 and plan.sequences <= 1.001 * plan.lower_bound


def test_pricing_knapsack_finds_highest_value_pattern():
    prices = np.zeros(11)
    prices[[3, 4, 7]] = 0.31, 0.45, 0.7
    patterns, best_value = solve_pricing_problem(prices)
    assert patterns == [
        ((4, 1), (3, 2)),
        ((4, 1), (3, 2)),
        ((7, 1), (3, 1)),
    ] and best_value == pytest.approx(1.07)


def test_documents_round_trip_through_packed_sequences(spark):
    assignments_df = assign_pieces_to_sequences(
        split_into_pieces(
            make_docs_df(spark, EDGE_CASE_TEXTS), BYTE_TOKENIZER, 16, END_ID
        ),
        16,
    )
    ids_by_piece = {}
    for sequence in assemble_sequences(assignments_df).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.length <= 16
        ids_by_piece |= {
            (piece.doc_id, piece.piece): ids[piece.offset : piece.offset + piece.length]
            for piece in sequence.pieces
        }
    restored_ids = [
        sum((ids_by_piece[key] for key in keys), [])
        for _, keys in groupby(sorted(ids_by_piece), lambda key: key[0])
    ]
    assert restored_ids == [
        [*ids, END_ID]
        for ids in encode_with_reference_tokenizer(BYTE_TOKENIZER, EDGE_CASE_TEXTS)
    ]


def test_assignments_are_independent_of_partitioning_with_skewed_lengths(spark):
    pieces_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 2 = 0, 7, id % 31 + 1) AS length"
    )
    assignments_df = assign_pieces_to_sequences(pieces_df, 32)
    assert max(validated_sequence_lengths(assignments_df)) <= 32
    assert sorted(collect_rows(assignments_df)) == sorted(
        collect_rows(assign_pieces_to_sequences(pieces_df.repartition(7), 32))
    )


@pytest.mark.parametrize("length", [None, 0, 33])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 32"):
        assign_pieces_to_sequences(
            create_local_df(
                spark, [(1, 0, length)], "doc_id bigint, piece int, length bigint"
            ),
            32,
        )
