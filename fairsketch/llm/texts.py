"""Vectorized word splitting and shingling over contiguous UTF-8 buffers, without a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fairsketch.llm.arrays import (
    FIRST_MULTIPLIER,
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    iter_row_chunks,
    row_sums,
)

# Process texts in chunks that fit in the CPU cache, regardless of Spark's batch size.
CHUNK_BYTES = 2**19
CHUNK_ROWS = 2**12

# Masks that keep the first 0 to 8 bytes of a little-endian integer.
LEADING_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_class_table(*classes: bytes) -> bytes:
    """Build a translation table mapping each byte to the 1-based index of its first matching character class, or 0."""
    indexed_classes = list(enumerate(classes, start=1))
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in indexed_classes
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


NON_WHITESPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")


def text_chunks(
    batches: Iterable[pa.Array], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield whole texts, in order, in chunks of at most ``max_bytes``. An oversized text gets its own chunk."""
    for texts in batches:
        for rows in iter_row_chunks(
            lengths_to_offsets(pc.binary_length(texts).to_numpy()),
            max_bytes,
            CHUNK_ROWS,
        ):
            yield texts[rows]


@dataclass(frozen=True)
class TextBatch:
    """Texts concatenated into one buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBatch:
        """Create a batch from an Arrow string array, which must not contain nulls."""
        if not len(texts):
            return cls(b"", np.zeros(1, np.int64))
        _, offsets, data = texts.buffers()
        offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        offsets = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
            texts.offset :
        ].astype(np.int64)
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def lowered(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased and all other bytes unchanged."""
        return TextBatch(self.data.lower(), self.offsets)

    def translated(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.translate(table), np.uint8)

    def words(self, table: bytes = NON_WHITESPACE) -> WordSpans:
        """Split into maximal runs of one byte class from a ``build_byte_class_table`` table. Class 0 is a delimiter."""
        byte_classes = self.translated(table)
        is_boundary = np.empty(len(byte_classes) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
        starts = boundaries[word_runs]
        return WordSpans(
            self.data,
            starts,
            boundaries[1:][word_runs],
            np.searchsorted(starts, self.offsets),
        )

    def strings(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.string(), len(self.offsets) - 1, buffers)


@dataclass(frozen=True)
class WordSpans:
    """Words as byte ranges of ``data``. Text ``i`` has the words from ``offsets[i]`` up to ``offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        words_and_gaps = TextBatch(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return words_and_gaps.strings().take(np.arange(0, 2 * len(self.starts), 2))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte blocks."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix64(
            (uint64_view[self.starts] & LEADING_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_words] - 1) >> 3
        block_indices = concat_ranges(1, extra_block_counts)
        block_starts = (
            np.repeat(self.starts[long_words], extra_block_counts) + 8 * block_indices
        )
        blocks = (
            uint64_view[block_starts]
            & LEADING_BYTE_MASKS[
                np.minimum(
                    np.repeat(self.ends[long_words], extra_block_counts) - block_starts,
                    8,
                )
            ]
        )
        hashes[long_words] += row_sums(
            mix64(blocks + block_indices.view(np.uint64) * FIRST_MULTIPLIER),
            lengths_to_offsets(extra_block_counts),
        )
        return hashes


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` consecutive word hashes."""
    num_shingles = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:num_shingles] + np.uint64(width)
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + num_shingles]
    return mix64(hashes)
