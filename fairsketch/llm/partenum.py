"""Text shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Similar sets have a small Hamming distance. The element domain is partitioned into many *groups*, and each
group into a few *parts*. A signature hashes a set's elements in one subset of a group's parts, and every
subset of a given size is enumerated. It takes several differing elements to change all signatures of a group,
so with enough groups, two similar sets share a signature however their differences are distributed.

The number of groups required depends on set size, so sizes are bucketed into power-of-two *bands*. A pair is
matched in the band of its larger set, so each set emits signatures for every band in which it could match.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa

from fairsketch.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
)
from fairsketch.llm.texts import TextBatch, shingle_hashes


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct ``width``-word shingles, and the per-text offsets.

    A text shorter than ``width`` words yields one shingle of all its words. A text with no words yields none.
    """
    words = TextBatch.of(texts).lowered().words()
    hashes = words.hashes()
    counts = words.counts()
    starts = words.offsets[:-1]
    widths = np.minimum(counts, width)
    sizes = np.where(counts > 0, counts - widths + 1, 0)
    offsets = lengths_to_offsets(sizes)
    elements = shingle_hashes(np.pad(hashes, (0, width)), width)[
        concat_ranges(starts, sizes)
    ]
    for short_width in range(1, width):
        short_rows = np.flatnonzero(widths == short_width)
        elements[offsets[short_rows]] = shingle_hashes(
            hashes[concat_ranges(starts[short_rows], counts[short_rows])], short_width
        )[::short_width]
    for start, stop in pairwise(offsets.tolist()):
        elements[start:stop].sort()
    is_first_occurrence = np.ones(len(elements) + 1, bool)
    is_first_occurrence[1:-1] = elements[1:] != elements[:-1]
    is_first_occurrence[offsets] = True
    distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
    return elements[distinct_indices], np.searchsorted(distinct_indices, offsets)


def set_fingerprints(
    elements: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two signed 64-bit hashes per set, which together form its fingerprint."""
    return row_sums(elements, offsets).view(np.int64), row_sums(
        mix64(elements), offsets
    ).view(np.int64)


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for finding sets with a Jaccard similarity of at least ``percent`` percent.

    Each group has ``parts`` parts, and a signature omits ``tolerance`` of them. The number of groups is
    ``surplus`` times the required minimum, which lets a join skip each set's most frequent signatures.
    """

    percent: int = 80
    parts: int = 3
    tolerance: int = 1
    surplus: float = 1.4

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and 0 <= self.tolerance < self.parts
            and self.surplus >= 1
        ):
            raise ValueError(
                "PartEnum needs 0 < percent <= 100, 0 <= tolerance < parts and surplus >= 1"
            )

    @property
    def subsets(self) -> list[tuple[int, ...]]:
        return list(combinations(range(self.parts), self.parts - self.tolerance))

    def spoiling_costs(self) -> list[int]:
        """Return the minimum number of differing elements needed to change 0, 1, 2, ... signatures of one group."""
        num_subsets = len(self.subsets)
        subset_size = self.parts - self.tolerance
        changed_counts = [
            num_subsets - comb(self.parts - changed_parts, subset_size)
            for changed_parts in range(self.tolerance + 2)
        ]
        return np.searchsorted(changed_counts, np.arange(num_subsets + 1)).tolist()

    def max_differences(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance to a similar set, given that neither exceeds the band's size limit."""
        max_match_sizes = np.minimum(sizes * 100 // self.percent, 1 << bands)
        return (sizes + max_match_sizes) * (100 - self.percent) // (100 + self.percent)

    def groups(self, bands: np.ndarray) -> np.ndarray:
        # Add a few extra groups for small sets, whose elements are likely to collide in the same groups.
        min_groups = (self.max_differences(1 << bands, bands) + 1) / (
            self.tolerance + 1
        )
        return np.ceil(self.surplus * min_groups).astype(np.int64) + 4

    def sign(self, elements: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Compute all signatures of non-empty sets, each with its set's ``row``, its ``band`` and its ``group``.

        ``spare`` is the number of differing elements needed to change all signatures of that set and band,
        minus the maximum Hamming distance to a similar set.
        """
        sizes = np.diff(offsets)
        min_band, max_band = (
            np.frexp(size - 1)[1] for size in (sizes, sizes * 100 // self.percent)
        )
        rows = offsets_to_row_indices(lengths_to_offsets(max_band - min_band + 1))
        bands = concat_ranges(min_band, max_band - min_band + 1)
        sizes, group_counts = sizes[rows], self.groups(bands)
        group_offsets = lengths_to_offsets(group_counts)

        members = elements[concat_ranges(offsets[rows], sizes)]
        part_indices = (members >> 32).view(np.int64) * np.repeat(
            group_counts * self.parts, sizes
        ) >> 32
        part_hashes = np.zeros(group_offsets[-1] * self.parts, np.uint64)
        np.add.at(
            part_hashes,
            np.repeat(group_offsets[:-1] * self.parts, sizes) + part_indices,
            members,
        )
        part_hashes = part_hashes.reshape(-1, self.parts)
        signatures = np.column_stack(
            [part_hashes[:, subset].sum(axis=1) for subset in self.subsets]
        ).ravel()

        signature_counts = group_counts * len(self.subsets)
        slots = concat_ranges(0, signature_counts)
        signature_bands = np.repeat(bands, signature_counts)
        slack = group_counts * (self.tolerance + 1) - self.max_differences(sizes, bands)
        return {
            "row": np.repeat(rows, signature_counts),
            "band": signature_bands,
            "spare": np.repeat(slack, signature_counts),
            "group": slots // len(self.subsets),
            "signature": mix64(
                signatures
                + (slots * 64 + signature_bands).view(np.uint64) * GOLDEN_GAMMA
            ).view(np.int64),
        }
