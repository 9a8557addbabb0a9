"""Token counting with vectorized byte-pair encoding (BPE).

The pre-tokens of a batch are concatenated into one symbol array. In each iteration, all pre-tokens merge their
lowest-ranked pair at once. A pre-token with no mergeable pair left is finished, and its symbols are its tokens.
"""

from __future__ import annotations

import json
import re
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fairsketch.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from fairsketch.llm.frames import annotate_texts
from fairsketch.llm.tokenizing import (
    ENCODING_CHUNK_BYTES,
    read_tokenizer,
    make_text_encoder,
)


class MergeTable:
    """Ranked BPE merge rules, applied to many symbol sequences at once."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        rules = np.array(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges],
            np.int64,
        )
        left, right, self.merged = rules.reshape(-1, 3).T
        self.pairs = pd.Index(left << 32 | right)
        self.no_merge = len(merges)
        # Merging all occurrences of a pair at once is only correct if no merge enables a lower-ranked one.
        creation_rank = np.full(max(vocabulary.values()) + 1, -1)
        np.maximum.at(creation_rank, self.merged, np.arange(len(merges)))
        if (
            np.maximum(creation_rank[left], creation_rank[right])
            >= np.arange(len(merges))
        ).any() or not self.pairs.is_unique:
            raise ValueError(
                "merges must be distinct, and ranked after those that make their parts"
            )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left << 32 | right).astype(np.int32)
        ranks[ranks < 0] = self.no_merge
        return ranks

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to each sequence and return the token ids and their offsets. Sequences must be non-empty."""
        token_ids = np.full(len(symbols), -1, np.int32)
        # Append an unmergeable sentinel to each sequence so that merges never cross sequence boundaries.
        positions = np.insert(np.arange(len(symbols)), offsets[1:], -1)
        symbols = np.insert(symbols.astype(np.int64), offsets[1:], -1)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(symbols):
            ends = np.flatnonzero(symbols < 0) + 1
            lengths = np.diff(ends, prepend=0)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, ends - lengths), lengths)
            active = min_ranks != self.no_merge
            finished = np.flatnonzero(~active & (symbols >= 0))
            token_ids[positions[finished]] = symbols[finished]

            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero(active & (ranks == min_ranks))
            )
            symbols[merge_indices] = self.merged[ranks[merge_indices]]
            active[merge_indices + 1] = False
            remaining = np.flatnonzero(active)
            symbols = symbols[remaining]
            ranks = ranks[remaining]
            positions = positions[remaining]
            changed = np.searchsorted(remaining, merge_indices)
            changed = np.concatenate([changed - 1, changed])
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        token_positions = np.flatnonzero(token_ids >= 0)
        return token_ids[token_positions], np.searchsorted(token_positions, offsets)


def _drop_overlapping_pairs(pair_indices: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in ``aaaa``), starting with the first."""
    runs = run_offsets(pair_indices - np.arange(len(pair_indices)))
    return pair_indices[concat_ranges(0, np.diff(runs)) % 2 == 0]


class ArrayEncoder:
    """Byte-level BPE encoder that computes token ids with ``MergeTable``.

    The ``tokenizers`` library only handles normalization and pre-tokenization, so that character classes
    follow its Unicode tables.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        if model["type"] != "BPE" or "ByteLevel" not in json.dumps(
            config["pre_tokenizer"]
        ):
            raise ValueError("token counts need a byte-level byte-pair tokenizer")
        unsupported = [
            name
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
            if model.get(name)
        ]
        unsupported += [
            name
            for name in ("normalized", "single_word", "lstrip", "rstrip")
            for t in added_tokens
            if t[name]
        ]
        if unsupported:
            raise ValueError(
                f"token counts do not support the tokenizer option {unsupported[0]}"
            )
        vocabulary = model["vocab"]
        self.merges = MergeTable(
            vocabulary,
            [m.split(" ") if isinstance(m, str) else m for m in model["merges"]],
        )
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Pre-tokens represent each byte as one character, which has a word-internal id and an end-of-word id.
        alphabet = ByteLevel.alphabet()
        suffix = model.get("end_of_word_suffix") or ""
        self.inner, self.final = np.zeros((2, ord(max(alphabet)) + 1), np.int64)
        for char in alphabet:
            self.inner[ord(char)], self.final[ord(char)] = (
                vocabulary[char],
                vocabulary[char + suffix],
            )
        self.splitter_definition = json.dumps(
            config | {"model": model | {"vocab": {}, "merges": []}}
        )

    @cached_property
    def splitter(self) -> Tokenizer:
        return Tokenizer.from_str(self.splitter_definition)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        normalize = (
            self.splitter.normalizer.normalize_str
            if self.splitter.normalizer is not None
            else str
        )
        pre_tokenize = self.splitter.pre_tokenizer.pre_tokenize_str
        pre_tokens = []
        special_ids = {}
        text_offsets = [0]
        for text in texts.to_pylist():
            for part in self.special.split(text):
                if part in self.special_ids:
                    special_ids[len(pre_tokens)] = self.special_ids[part]
                    pre_tokens.append("?")
                else:
                    pre_tokens += [
                        pre_token for pre_token, _ in pre_tokenize(normalize(part))
                    ]
            text_offsets.append(len(pre_tokens))
        offsets = lengths_to_offsets(
            np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        )
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-16-le"), "<u2")
        symbols = self.inner[code_points]
        symbols[offsets[1:] - 1] = self.final[code_points[offsets[1:] - 1]]
        symbols[offsets[list(special_ids)]] = list(special_ids.values())
        tokens, token_offsets = self.merges.apply(symbols, offsets)
        return to_list_array(token_offsets[text_offsets], tokens)


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full text, in one pass without a shuffle.

    Counts match the ``tokenizers`` library with ``add_special_tokens=False``. A special token that appears in
    the text counts as one token. Both counts are 0 for null or empty text. Rows are counted independently,
    regardless of their other columns. Existing ``n_bytes`` and ``n_tokens`` columns are replaced.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    array_encoder = ArrayEncoder(tokenizer_json)
    encode = make_text_encoder(tokenizer_json, array_encoder, array_encoder)

    def count_batch(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        return pc.binary_length(texts), encode(texts).value_lengths()

    return annotate_texts(
        docs, text, count_batch, "n_bytes bigint, n_tokens bigint", ENCODING_CHUNK_BYTES
    )
