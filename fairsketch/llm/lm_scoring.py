"""Document scoring with a GRU language model and an add-one smoothed unigram baseline.

Texts are ASCII-lower-cased, split on ASCII whitespace and terminated with an end-of-text token. Tokens are
identified by 64-bit hashes and counted over all training texts. The most frequent tokens get dedicated network
symbols. Every other token maps to the symbol of its *suffix bucket*, whose probability is divided among the
bucket's tokens in proportion to their add-one counts, with one extra pseudo-count reserved for unseen tokens.

The network is also trained on all training texts, which are hash-partitioned into rounds. In each round, every
task trains a replica on its own texts and the replicas are averaged. Token counts stay in a DataFrame: tasks
receive the counts of a bounded number of common tokens, and the rest are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from fairsketch.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    row_sums,
    run_offsets,
)
from fairsketch.llm.frames import (
    CheckpointScope,
    annotate_texts,
    map_text_partitions,
    sum_over_texts,
    sanitize_text,
)
from fairsketch.llm.gru import GruModel
from fairsketch.llm.texts import TextBatch, text_chunks
from fairsketch.runtime import (
    checkpoint_to_shared_dir,
    require_at_least,
    resolve_run_dir,
)
from fairsketch.sources.tables import write_table

# Hash value reserved for the end-of-text token.
END_SYMBOL = 0
NUM_SUFFIX_BUCKETS = 256

BATCH_BYTES = 2**24
LEARNING_RATE = 0.01

# The cumulative number of training texts grows by this factor each round.
ROUND_GROWTH_FACTOR = 6


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and suffix bucket of every token, and the offsets of each text's tokens.

    The suffix bucket is a hash of the last two bytes, which capture a token's punctuation and often its language.
    """
    words = TextBatch.of(texts).lowered().words()
    data = np.frombuffer(words.data, np.uint8)
    suffixes = (
        data[np.maximum(words.ends - 2, words.starts)].astype(np.uint64) << 8
        | data[words.ends - 1]
    )
    tokens = words.hashes().view(np.int64)
    buckets = (mix64(suffixes) & (NUM_SUFFIX_BUCKETS - 1)).astype(np.int32)
    ends = words.offsets[1:]
    return (
        np.insert(tokens, ends, END_SYMBOL),
        np.insert(buckets, ends, 0),
        words.offsets + np.arange(len(words.offsets)),
    )


def count_training_tokens(docs: DataFrame, text: str) -> DataFrame:
    """Return one row per distinct ``token``, with its suffix bucket (``ending``) and ``count``."""

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[Sequence]:
        for texts in batches:
            tokens, buckets, _ = map(
                np.concatenate, zip(*map(tokenize, text_chunks([texts])))
            )
            codes, unique_tokens = pd.factorize(tokens, size_hint=len(tokens) // 8)
            token_buckets = np.empty(len(unique_tokens), np.int32)
            token_buckets[codes] = buckets
            yield unique_tokens, token_buckets, np.bincount(codes)

    partial_df = map_text_partitions(
        docs, text, count_tokens, "token bigint, ending int, count bigint", BATCH_BYTES
    )
    return partial_df.groupBy("token").agg(
        F.max("ending").alias("ending"), F.sum("count").alias("count")
    )


class Vocabulary:
    """The common tokens with their counts, and the mapping from any token to its network symbol."""

    def __init__(self, top_tokens: pa.Table, bucket_totals: np.ndarray, symbols: int):
        """``top_tokens`` is sorted by descending count. ``bucket_totals`` sums all add-one counts per suffix bucket."""
        self.tokens = pd.Index(top_tokens["token"].to_numpy())
        self.counts = np.append(top_tokens["count"].to_numpy(), 0)
        self.own = min(symbols, len(top_tokens))
        dedicated_totals = np.bincount(
            top_tokens["ending"].to_numpy()[: self.own],
            self.counts[: self.own] + 1,
            NUM_SUFFIX_BUCKETS,
        )
        # P(token | symbol) = (token count + 1) / symbol frequency.
        frequencies = np.append(
            self.counts[: self.own] + 1, bucket_totals - dedicated_totals + 1
        )
        order = np.argsort(-frequencies, kind="stable")
        self.frequencies = frequencies[order]
        self.symbols = np.argsort(order).astype(np.int32)

    def class_offsets(self) -> np.ndarray:
        """Return offsets of classes with equal total square-root frequency, so frequent symbols get small classes."""
        sqrt_freqs = np.sqrt(self.frequencies)
        return run_offsets(
            (
                (np.cumsum(sqrt_freqs) - sqrt_freqs)
                / sqrt_freqs.sum()
                * math.isqrt(len(sqrt_freqs) // 2)
            ).astype(np.int64)
        )

    def look_up(
        self, tokens: np.ndarray, buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and its index among the common tokens (-1 if absent)."""
        indices = self.tokens.get_indexer(tokens)
        return (
            self.symbols[
                np.where(
                    (indices < 0) | (indices >= self.own), self.own + buckets, indices
                )
            ],
            indices,
        )


def _train_round(
    docs: DataFrame, vocab: Vocabulary, network: GruModel, learning_rate: float
) -> GruModel:
    """Train one replica per task and average their parameters, weighted by the number of tokens processed."""

    def encode_batches(
        batches: Iterator[pa.Array],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for texts in batches:
            symbols, lengths = [], []
            for tokens, buckets, offsets in map(tokenize, text_chunks([texts])):
                symbols.append(vocab.look_up(tokens, buckets)[0])
                lengths.append(np.diff(offsets))
            yield np.concatenate(symbols), lengths_to_offsets(np.concatenate(lengths))

    def train_replica(batches: Iterator[pa.Array]) -> np.ndarray:
        replica = network.with_vector(network.vector.copy())
        num_tokens = replica.learn(encode_batches(batches), learning_rate)
        return np.append(replica.vector, 1.0) * num_tokens

    total = sum_over_texts(
        docs, "text", train_replica, len(network.vector) + 1, BATCH_BYTES
    )
    return (
        network.with_vector((total[:-1] / total[-1]).astype(np.float32))
        if total[-1]
        else network
    )


def _with_partial_scores(
    docs: DataFrame, vocab: Vocabulary, network: GruModel
) -> DataFrame:
    """Add partial log10 scores per text, treating tokens outside the common set (listed in ``rare``) as unseen."""

    def score_batch(texts: pa.Array) -> Sequence:
        log_counts = np.log10(vocab.counts + 1.0)
        log_freqs = np.log10(vocab.frequencies)
        parts = []
        for tokens, buckets, offsets in map(tokenize, text_chunks([texts])):
            symbols, indices = vocab.look_up(tokens, buckets)
            sums = [
                row_sums(values, offsets, float)
                for values in (log_counts[indices], log_freqs[symbols], indices < 0)
            ]
            parts.append((symbols, tokens[indices < 0], np.diff(offsets), *sums))
        symbols, rare_tokens, lengths, log_count_sums, log_freq_sums, n_rare = map(
            np.concatenate, zip(*parts)
        )
        scores = (
            network.log_likelihoods(symbols, lengths_to_offsets(lengths)) / math.log(10)
            + log_count_sums
            - log_freq_sums
        )
        return (
            lengths,
            log_count_sums,
            scores,
            to_list_array(lengths_to_offsets(n_rare), rare_tokens),
        )

    schema = "n_tokens bigint, weight double, score double, rare array<bigint>"
    return annotate_texts(docs, "text", score_batch, schema, BATCH_BYTES)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its vocabulary, token ``counts`` table, and total and distinct token counts."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Vocabulary
    network: GruModel

    def score(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each full text's log10 probability under the network (``score``) and unigram model (``base_score``).

        Also returns ``doc_id``, ``n_tokens``, ``n_known`` (the number of them seen in training) and ``train_tokens``.
        A null or empty text consists of just the end-of-text token. Rows are scored independently, even with null or
        duplicate ids, and empty input gives empty output. Other columns are ignored.
        """
        input_df = docs.select(col(doc_id).alias("doc_id"), col(text).alias("text"))
        partial_df = _with_partial_scores(input_df, self.lexicon, self.network).drop(
            "text"
        )
        partial_df = partial_df.withColumns(
            {"row": monotonically_increasing_id(), "n_rare": size("rare")}
        )
        with CheckpointScope(docs.sparkSession) as checkpoints:
            partial_df = checkpoints.store(partial_df, "partial_scores")
            matched_df = partial_df.select("row", explode("rare").alias("token")).join(
                self.counts, "token"
            )
            corrections_df = matched_df.groupBy("row").agg(
                expr("count(*) AS found"), expr("sum(log10(count + 1)) AS gain")
            )
            correction = coalesce("gain", lit(0.0))
            n_matched = coalesce("found", lit(0))
            log_normaliser = math.log10(self.train_tokens + self.distinct_tokens + 1)
            scores_df = partial_df.join(corrections_df, "row", "left").select(
                "doc_id",
                "n_tokens",
                (col("n_tokens") - col("n_rare") + n_matched).alias("n_known"),
                lit(self.train_tokens).cast("bigint").alias("train_tokens"),
                (col("weight") + correction - col("n_tokens") * log_normaliser).alias(
                    "base_score"
                ),
                (col("score") + correction).alias("score"),
            )
            return checkpoint_to_shared_dir(scores_df)


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    symbols: int = 2048,
    units: int = 24,
    rounds: int = 3,
    common_tokens: int = 2**18,
    output_dir: str | None = None,
    seed: int = 0,
) -> LanguageModel:
    """Count all tokens in ``docs`` and train the network for one epoch, split into ``rounds`` of increasing size.

    The ``symbols`` most frequent tokens get dedicated embeddings, and ``units`` is the hidden state size. Token counts
    are written to ``output_dir``; ``common_tokens`` only limits how many are sent to the tasks. Null texts are treated
    as empty, duplicate rows are counted each time, and empty input gives a model that is uniform over suffix buckets.
    """
    require_at_least(1, symbols=symbols, units=units, rounds=rounds)
    require_at_least(symbols, common_tokens=common_tokens)
    texts_df = docs.select(sanitize_text(text).alias("text"))
    run_dir = resolve_run_dir(docs.sparkSession, "language_model", output_dir)
    counts_df = write_table(
        count_training_tokens(texts_df, "text"), run_dir, "token_counts"
    )

    total_counts, distinct_counts = np.zeros((2, NUM_SUFFIX_BUCKETS), np.int64)
    for bucket, total, n_distinct in (
        counts_df.groupBy("ending").agg(F.sum("count"), count("*")).collect()
    ):
        total_counts[bucket], distinct_counts[bucket] = total, n_distinct
    vocab = Vocabulary(
        _most_frequent_tokens(counts_df, common_tokens),
        total_counts + distinct_counts,
        symbols,
    )

    network = GruModel.from_frequencies(
        vocab.frequencies, vocab.class_offsets(), units, seed
    )
    hash_bucket = pmod(
        xxhash64(lit(seed), "text"), lit(ROUND_GROWTH_FACTOR ** (rounds - 1))
    )
    for round_idx in range(rounds):
        round_df = texts_df.where(
            hash_bucket.between(
                ROUND_GROWTH_FACTOR**round_idx // ROUND_GROWTH_FACTOR,
                ROUND_GROWTH_FACTOR**round_idx - 1,
            )
        )
        network = _train_round(
            round_df, vocab, network, LEARNING_RATE / (1 + round_idx / 2)
        )
    return LanguageModel(
        counts_df, int(total_counts.sum()), int(distinct_counts.sum()), vocab, network
    )


def _most_frequent_tokens(counts_df: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` most frequent tokens by descending count, dropping all ties that straddle the limit.

    The cutoff comes from a histogram of the counts, which has fewer than sqrt(2N) rows for a corpus of N tokens.
    """
    histogram = (
        counts_df.groupBy("count")
        .agg(count("*").alias("tokens"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["tokens"].to_numpy()) > limit
    ]
    top_tokens = counts_df.where(
        col("count") > int(excluded_counts.max(initial=0))
    ).toArrow()
    return top_tokens.sort_by([("count", "descending"), ("token", "ascending")])
