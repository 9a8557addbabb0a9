"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency. A document
span can reach the overlap threshold only if it contains one of the window's rarest shingles, called its
*prefix*, so documents are joined against the prefixes only. Length and position filters prune the
candidates, and the remaining ones are verified over spans of the window's length.

The benchmark is the build side of the join and is sent to every task, so the corpus is never shuffled.
A benchmark that is too large for this is split into partitions, which are joined sequentially.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from fairsketch.llm.arrays import (
    HashIndex,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    iter_row_chunks,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from fairsketch.llm.frames import (
    annotate_texts,
    broadcast_if_small,
    sum_over_texts,
    temp_column_name,
    sanitize_text,
)
from fairsketch.llm.texts import (
    TextBatch,
    build_byte_class_table,
    shingle_hashes,
    text_chunks,
)
from fairsketch.runtime import checkpoint_to_shared_dir, require_at_least

WORD_BYTES = build_byte_class_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

# Candidates are generated and verified in blocks of this many values, regardless of how many a single text has.
EXPANSION_BLOCK_SIZE = 2**19


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a document span against a window of a benchmark item.

    A window is ``window`` consecutive words. If the item is shorter or ``window`` is None, the whole item is one window.
    The span must contain at least ``percent`` percent of the window's distinct ``shingle``-word shingles.
    If ``verbatim`` is set, it must also match the window's word sequence exactly.
    """

    window: int | None = 10
    shingle: int = 3
    percent: int = 100
    verbatim: bool = True

    def __post_init__(self) -> None:
        if self.shingle < 1 or (self.window is not None and self.window < 1):
            raise ValueError("windows and shingles must have at least one word")
        if not 0 < self.percent <= 100 or (self.verbatim and self.percent < 100):
            raise ValueError(
                "percent must be from 1 to 100, and 100 for verbatim matches"
            )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return a flat array of word hashes with per-text offsets."""
    batches = [
        TextBatch.of(chunk).lowered().words(WORD_BYTES)
        for chunk in [texts[:0], *text_chunks([texts])]
    ]
    return np.concatenate([batch.hashes() for batch in batches]), lengths_to_offsets(
        np.concatenate([batch.counts() for batch in batches])
    )


def _expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Explode each row's range ``[start, start + count)`` into (row indices, values), in blocks of bounded size."""
    for rows in iter_row_chunks(lengths_to_offsets(counts), EXPANSION_BLOCK_SIZE):
        yield np.repeat(np.arange(rows.start, rows.stop), counts[rows]), concat_ranges(
            starts[rows], counts[rows]
        )


class WindowShingles:
    """Shingle sets for the windows of benchmark items. A shingle's ID is its index in ``vocabulary``."""

    def __init__(self, items: pa.Table, rule: MatchRule):
        self.item_ids = items["item_id"].combine_chunks()
        self.words, offsets = _hash_words(items["text"].combine_chunks())
        word_counts = np.diff(offsets)
        lengths = (
            word_counts if rule.window is None else np.minimum(word_counts, rule.window)
        )
        widths = np.minimum(lengths, rule.shingle)
        window_counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
        self.items = offsets_to_row_indices(lengths_to_offsets(window_counts)).astype(
            np.int32
        )
        self.starts = concat_ranges(offsets[:-1], window_counts).astype(np.int32)
        self.lengths, self.widths = lengths[self.items].astype(np.int32), widths[
            self.items
        ].astype(np.int32)
        self.distinct_widths = np.unique(self.widths).tolist()

        hashes = np.zeros(len(self.words), np.uint64)
        for width in self.distinct_widths:
            positions = concat_ranges(
                offsets[:-1][widths == width], word_counts[widths == width] - width + 1
            )
            hashes[positions] = shingle_hashes(self.words, width)[positions]
        self.vocabulary = HashIndex(np.unique(hashes, return_counts=True)[0])
        self.shingles = np.searchsorted(self.vocabulary.hashes, hashes).astype(np.int32)

    def occurrences(self, chunks: Iterator[pa.Array]) -> np.ndarray:
        """Count the occurrences of each vocabulary shingle in the texts."""
        counts = np.zeros(len(self.vocabulary.hashes), np.int64)
        for texts in chunks:
            words, offsets = _hash_words(texts)
            for width in self.distinct_widths:
                np.add.at(counts, self.look_up(words, offsets, width)[1], 1)
        return counts

    def look_up(
        self, words: np.ndarray, offsets: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, shingle ID and text index of each vocabulary hit that does not cross a text boundary."""
        positions, shingle_ids = self.vocabulary.find(shingle_hashes(words, width))
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        in_bounds = positions + width <= offsets[text_indices + 1]
        return positions[in_bounds], shingle_ids[in_bounds], text_indices[in_bounds]


class PrefixIndex:
    """Inverted index from prefix shingles to windows. Call it to join texts against the index."""

    def __init__(
        self, windows: WindowShingles, shingle_counts: np.ndarray, rule: MatchRule
    ):
        self.windows = windows
        self.verbatim = rule.verbatim
        self.needed = np.zeros(len(windows.starts), np.int32)
        postings = [np.zeros((3, 0), np.int32)]
        for window_idx, position in _expand_ranges(
            windows.starts, windows.lengths - windows.widths + 1
        ):
            shingle_id = windows.shingles[position]
            order = np.lexsort([shingle_id, shingle_counts[shingle_id], window_idx])
            distinct = order[run_offsets(window_idx[order], shingle_id[order])[:-1]]
            set_sizes = np.diff(run_offsets(window_idx[distinct]))
            self.needed[window_idx[0] : window_idx[-1] + 1] = min_overlap = -(
                -set_sizes * rule.percent // 100
            )
            prefix = distinct[
                concat_ranges(0, set_sizes)
                <= np.repeat(set_sizes - min_overlap, set_sizes)
            ]
            postings.append(
                np.array(
                    [shingle_id, window_idx, position - windows.starts[window_idx]],
                    np.int32,
                )[:, prefix]
            )
        postings = np.concatenate(postings, axis=1)
        self.prefix_shingles, self.prefix_windows, self.prefix_places = postings[
            :, np.argsort(postings[0])
        ]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's word count and matches. Overlapping matches of the same item are merged."""
        words, offsets = _hash_words(texts)
        match_blocks = [np.zeros((4, 0), np.int64)]
        for width in self.windows.distinct_widths:
            match_blocks += [
                _merged(block) for block in self._join(words, offsets, width)
            ]
        text_idx, item_idx, start, stop = _merged(np.concatenate(match_blocks, axis=1))
        columns = [
            start - offsets[text_idx],
            stop - offsets[text_idx],
            self.windows.item_ids.take(item_idx),
        ]
        matches = pa.StructArray.from_arrays(columns, ["start", "stop", "item_id"])
        return np.diff(offsets), to_list_array(
            np.searchsorted(text_idx, np.arange(len(offsets))), matches
        )

    def _join(
        self, words: np.ndarray, offsets: np.ndarray, width: int
    ) -> Iterator[np.ndarray]:
        """Yield blocks of (text index, item index, start, stop) for spans matching windows of shingle size ``width``."""
        positions, shingle_ids, text_indices = self.windows.look_up(
            words, offsets, width
        )
        for text_idx, window_idx, start in self._candidates(
            positions, shingle_ids, text_indices, offsets, width
        ):
            stop = np.minimum(
                start + self.windows.lengths[window_idx], offsets[text_idx + 1]
            )
            # Only positions containing a benchmark shingle can contribute to the overlap.
            first_hit = np.searchsorted(positions, start)
            hit_counts = np.searchsorted(positions, stop - width, "right") - first_hit
            candidate_rows = np.flatnonzero(hit_counts >= self.needed[window_idx])
            for block in iter_row_chunks(
                lengths_to_offsets(self.windows.lengths[window_idx[candidate_rows]]),
                EXPANSION_BLOCK_SIZE,
            ):
                rows = candidate_rows[block]
                overlaps = self._overlaps(
                    window_idx[rows],
                    shingle_ids[concat_ranges(first_hit[rows], hit_counts[rows])],
                    hit_counts[rows],
                )
                rows = rows[overlaps >= self.needed[window_idx[rows]]]
                if self.verbatim:
                    rows = rows[self._same_words(window_idx[rows], words, start[rows])]
                yield np.array(
                    [
                        text_idx[rows],
                        self.windows.items[window_idx[rows]],
                        start[rows],
                        stop[rows],
                    ]
                )

    def _candidates(
        self,
        positions: np.ndarray,
        shingle_ids: np.ndarray,
        text_indices: np.ndarray,
        offsets: np.ndarray,
        width: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield blocks of (text index, window index, start) for spans containing one of the window's prefix shingles."""
        posting_starts = np.searchsorted(
            self.prefix_shingles, shingle_ids.astype(np.int32)
        )
        posting_counts = (
            np.searchsorted(self.prefix_shingles, shingle_ids.astype(np.int32), "right")
            - posting_starts
        )
        for hit, posting in _expand_ranges(posting_starts, posting_counts):
            window_idx = self.prefix_windows[posting]
            text_idx = text_indices[hit]
            position = positions[hit]
            length = self.windows.lengths[window_idx]
            text_start = offsets[text_idx]
            text_end = offsets[text_idx + 1]
            if self.verbatim:
                long_enough = text_end - text_start >= length
                min_start = max_start = position - self.prefix_places[posting]
            else:
                long_enough = (
                    text_end - text_start - width + 1 >= self.needed[window_idx]
                )
                min_start = position + width - length
                max_start = position
            min_start = np.maximum(min_start, text_start)
            max_start = np.minimum(max_start, np.maximum(text_end - length, text_start))
            for row, start in _expand_ranges(
                min_start, np.maximum(max_start - min_start + 1, 0) * long_enough
            ):
                unique_idx = np.unique(
                    start * len(self.needed) + window_idx[row], return_index=True
                )[1]
                yield text_idx[row[unique_idx]], window_idx[row[unique_idx]], start[
                    unique_idx
                ]

    def _overlaps(
        self, window_idx: np.ndarray, span_shingles: np.ndarray, span_counts: np.ndarray
    ) -> np.ndarray:
        """Count the distinct shingles each window shares with its span, given ``span_counts`` shingles per span."""
        vocab_size = len(self.windows.vocabulary.hashes)
        shingles_per_window = (
            self.windows.lengths[window_idx] - self.windows.widths[window_idx] + 1
        )
        window_keys = (
            offsets_to_row_indices(lengths_to_offsets(shingles_per_window)) * vocab_size
            + self.windows.shingles[
                concat_ranges(self.windows.starts[window_idx], shingles_per_window)
            ]
        )
        common_keys = np.intersect1d(
            window_keys,
            offsets_to_row_indices(lengths_to_offsets(span_counts)) * vocab_size
            + span_shingles,
        )
        return np.bincount(common_keys // vocab_size, minlength=len(window_idx))

    def _same_words(
        self, window_idx: np.ndarray, words: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        lengths = self.windows.lengths[window_idx]
        mismatches = (
            words[concat_ranges(starts, lengths)]
            != self.windows.words[
                concat_ranges(self.windows.starts[window_idx], lengths)
            ]
        )
        return row_sums(mismatches, lengths_to_offsets(lengths), np.int64) == 0


def _merged(matches: np.ndarray) -> np.ndarray:
    """Sort (text index, item index, start, stop) matches and merge overlapping or adjacent spans per text and item."""
    text_idx, item_idx, start, stop = matches[:, np.lexsort(matches[2::-1])]
    group_keys = offsets_to_row_indices(run_offsets(text_idx, item_idx)) << 32
    running_max_stop = np.maximum.accumulate(group_keys + stop)
    first_idx = np.flatnonzero(
        group_keys + start > np.append(-1, running_max_stop)[:-1]
    )
    return np.array(
        [
            text_idx[first_idx],
            item_idx[first_idx],
            start[first_idx],
            np.maximum.reduceat(stop, first_idx),
        ]
    )


def _covered_word_count(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def accumulate(acc: Column, match: Column) -> Column:
        stop = greatest(acc["stop"], match["stop"])
        word_count = acc["words"] + stop - greatest(acc["stop"], match["start"])
        return struct(word_count.alias("words"), stop.alias("stop"))

    return aggregate(matches, expr("struct(0L AS words, 0L AS stop)"), accumulate)[
        "words"
    ]


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    max_index_bytes: int = 2**23,
) -> DataFrame:
    """Annotate each document with the benchmark matches found in its full text.

    Matching is case-insensitive for ASCII letters, and non-alphanumeric ASCII characters are word delimiters.

    Adds ``n_words``; ``matches``, an array of ``start`` and ``stop`` word offsets with the ``item_id``; ``n_hit``, the
    number of words covered by any match; and the sorted, distinct ``item_ids``. Existing columns with these names
    are replaced.

    A null text has no words, and an item without words matches nothing. An item with a null ID produces matches but
    is excluded from ``item_ids``. Items sharing an ID count as one. An empty benchmark produces no matches. Each row
    of ``docs`` is evaluated independently. The corpus is scanned twice per ``max_index_bytes`` of benchmark text.
    """
    require_at_least(1, max_index_bytes=max_index_bytes)
    items = benchmark.select(
        col(item_id).alias("item_id"), sanitize_text(item_text).alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    num_partitions = -(-total_bytes // max_index_bytes)
    schema = f"n_words bigint, matches array<struct<start bigint, stop bigint, item_id {items.dtypes[0][1]}>>"

    def match_partition(df: DataFrame, text_col: str, partition_id: int) -> DataFrame:
        windows = WindowShingles(
            items.where(
                pmod(xxhash64("item_id", "text"), lit(num_partitions)) == partition_id
            ).toArrow(),
            rule,
        )
        shingle_counts = sum_over_texts(
            df, text_col, windows.occurrences, len(windows.vocabulary.hashes)
        )
        return annotate_texts(
            df, text_col, PrefixIndex(windows, shingle_counts, rule), schema
        )

    annotated = match_partition(docs, text, 0)
    if num_partitions > 1:
        digest_col = temp_column_name()
        extra_matches_col = temp_column_name()
        texts = docs.select(
            sanitize_text(text).alias("text"),
            sha2(sanitize_text(text), 256).alias(digest_col),
        )
        hits = [
            match_partition(texts, "text", partition_id).where(size("matches") > 0)
            for partition_id in range(1, num_partitions)
        ]
        hits = reduce(
            DataFrame.union,
            [
                checkpoint_to_shared_dir(df.select(digest_col, "matches").distinct())
                for df in hits
            ],
        )
        hits = checkpoint_to_shared_dir(
            hits.groupBy(digest_col).agg(
                flatten(collect_list("matches")).alias(extra_matches_col)
            )
        )
        annotated = annotated.join(
            broadcast_if_small(hits),
            sha2(sanitize_text(text), 256) == col(digest_col),
            "left",
        )
        annotated = annotated.withColumn(
            "matches", concat("matches", coalesce(extra_matches_col, array()))
        ).drop(digest_col, extra_matches_col)
    annotated = annotated.withColumn("matches", sort_array("matches"))
    item_ids = sort_array(array_distinct(array_compact(col("matches")["item_id"])))
    return annotated.withColumns(
        {"n_hit": _covered_word_count(col("matches")), "item_ids": item_ids}
    )
