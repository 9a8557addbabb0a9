"""Text tokenization that encodes each distinct word only once.

Byte-pair encoding (BPE) tokenizers never merge across the start of a word. Texts are therefore split there, the words
are deduplicated and encoded, and the token ids are reassembled in order. The result matches encoding the whole text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fairsketch.llm.arrays import flat_lists, to_list_array
from fairsketch.llm.texts import TextBatch, build_byte_class_table, text_chunks

Encoder = Callable[[pa.Array], pa.ListArray]

# Size of each chunk of text to encode, and size limit of the per-task cache of words and their token ids.
ENCODING_CHUNK_BYTES = 2**22
REMEMBERED_BYTES = 2**24

# Split patterns, normalizers and replacements that are known not to cross the start of a word.
WORDWISE_PATTERNS = (r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",)
WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Punctuation that ends a pre-token when it follows a letter.
PUNCTUATION = r'!"#$%&()*,.:;?'

# Bytes in classes >= LETTER start a character that is not whitespace in any Unicode version.
# LATIN_LEAD followed by LATIN_TAIL is the two-byte UTF-8 encoding of a letter from À to ÿ.
SPACE, LINE_SPACE, LATIN_TAIL, LETTER, STOP, LATIN_LEAD = range(1, 7)
SPLIT_BYTE_CLASSES = build_byte_class_table(
    rb" ",
    rb"[\t\n\r]",
    rb"[\x80-\x96\x98-\xB6\xB8-\xBF]",
    rb"[A-Za-z]",
    f"[{PUNCTUATION}]".encode(),
    rb"\xC3",
    rb"[\x21-\x7E\xC4-\xE0\xE4-\xF4]",
)

# Latin and Cyrillic letters that WORDWISE_NORMALIZERS map independently. Any run of them is a single pre-token.
PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿА-я"


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON definition. A bare file name is resolved against ``TOKENIZER_DIR``.

    The definition is serialized with the tasks, so the file does not need to exist on the executors.
    """
    directory = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(directory, path).read_text(encoding="utf-8")


def _component_steps(component: dict | None, key: str) -> list[dict]:
    return [] if component is None else component.get(key, [component])


def supports_wordwise_encoding(definition: str) -> bool:
    """Return whether word-by-word encoding is known to match whole-text encoding for this tokenizer."""
    config = json.loads(definition)
    added_tokens = config["added_tokens"]
    first, *rest = _component_steps(config["pre_tokenizer"], "pretokenizers") or [
        {"type": None}
    ]
    splits_words = (first["type"] == "ByteLevel" and first.get("use_regex", True)) or (
        first["type"] == "Split"
        and first["pattern"].get("Regex") in WORDWISE_PATTERNS
        and (first["behavior"], first["invert"]) == ("Removed", True)
    )
    return (
        splits_words
        and all(step["type"] == "ByteLevel" for step in rest)
        and not any(step.get("add_prefix_space") for step in [first, *rest])
        and all(
            step in WORDWISE_NORMALIZERS
            for step in _component_steps(config["normalizer"], "normalizers")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            re.search(rf"[\s{PUNCTUATION}]|^[{PLAIN_LETTERS}]+$", token["content"])
            for token in added_tokens
        )
    )


def _pretokenize(texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
    """Split texts into segments and return the segments with each text's offset into them.

    A segment is a word with its leading whitespace. A ``PUNCTUATION`` character after a letter also starts a
    segment, and a single line break between two words is its own segment.
    """
    classes = texts.translated(SPLIT_BYTE_CLASSES)
    is_visible = classes >= LETTER
    is_space = classes == SPACE
    is_boundary = np.zeros(len(classes) + 1, bool)
    is_boundary[:-2] = is_space[:-1] & is_visible[1:]
    is_boundary[1:-1] |= is_visible[:-1] & (is_space[1:] | (classes[1:] == LINE_SPACE))
    is_boundary[1:-1] |= (classes[:-1] == LETTER) & (classes[1:] == STOP)
    is_boundary[2:-1] |= (
        (classes[:-2] == LATIN_LEAD)
        & (classes[1:-1] == LATIN_TAIL)
        & (classes[2:] == STOP)
    )
    is_boundary[2:-1] |= (
        is_visible[:-2] & (classes[1:-1] == LINE_SPACE) & is_visible[2:]
    )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return TextBatch(texts.data, boundaries).strings(), np.searchsorted(
        boundaries, texts.offsets
    )


class WordwiseEncoder:
    """Encodes texts as lists of token ids, calling ``encode`` only for words that are not already cached."""

    def __init__(self, encode: Encoder):
        self.encode = encode
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words, word_offsets = _pretokenize(TextBatch.of(texts))
        n_cached = len(self.words)
        # Dictionary indices are assigned in order of first appearance, so cached words keep their indices.
        indexed = pc.dictionary_encode(pa.concat_arrays([self.words, words]))
        ids = pa.concat_arrays(
            [self.ids, *map(self.encode, text_chunks([indexed.dictionary[n_cached:]]))]
        )
        if indexed.dictionary.nbytes + ids.nbytes <= REMEMBERED_BYTES:
            self.words, self.ids = indexed.dictionary, ids
        tokens, token_offsets = flat_lists(ids.take(indexed.indices[n_cached:]))
        return to_list_array(token_offsets[word_offsets], tokens)


def make_text_encoder(
    definition: str, encode_texts: Encoder, encode_words: Encoder
) -> Encoder:
    """Build an encoder for batches of any size: word by word if the tokenizer supports it, otherwise text by text."""
    if supports_wordwise_encoding(definition):
        return WordwiseEncoder(encode_words)
    return lambda texts: pa.concat_arrays(
        [encode_texts(chunk) for chunk in text_chunks([texts])]
    )


class LibraryEncoder:
    """Encodes with the ``tokenizers`` library, without adding special tokens, truncating or padding."""

    def __init__(self, definition: str):
        self.definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable the library's parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Translation table from each plain letter, and a leading space, to its normalized, pre-tokenized form."""
        normalize = (
            self._tokenizer.normalizer.normalize_str
            if self._tokenizer.normalizer is not None
            else str
        )

        def preprocess(word: str) -> str:
            return self._tokenizer.pre_tokenizer.pre_tokenize_str(normalize(word))[0][0]

        letters = re.findall(
            f"[{PLAIN_LETTERS}]", "".join(map(chr, range(ord(max(PLAIN_LETTERS)) + 1)))
        )
        return str.maketrans(
            {letter: preprocess(letter) for letter in letters}
            | {" ": preprocess(" a")[:-1]}
        )

    def texts(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def words(self, words: pa.Array) -> pa.ListArray:
        """Encode like ``texts``, with a fast path that passes plain words directly to the tokenizer's model."""
        # Disable the model's cache: distinct words never hit it, and it stays in worker memory after the model is gone.
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        is_plain = pc.match_substring_regex(words, f"^ ?[{PLAIN_LETTERS}]+$").to_numpy(
            zero_copy_only=False
        )
        lines = pc.binary_join(
            to_list_array([0, is_plain.sum()], words.filter(is_plain)), "\n"
        )[0].as_py()
        tokenized = map(
            self._tokenizer.model.tokenize, lines.translate(self._spelling).splitlines()
        )
        ids = pa.array(
            [[token.id for token in tokens] for tokens in tokenized],
            pa.list_(pa.int32()),
        )
        indices = (
            np.where(is_plain, np.cumsum(is_plain), len(ids) + np.cumsum(~is_plain)) - 1
        )
        return pa.concat_arrays([ids, self.texts(words.filter(~is_plain))]).take(
            indices
        )


def make_document_encoder(
    tokenizer_path: str, end_id: int
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that encodes texts as flat token ids and offsets, appending ``end_id`` to each text."""
    encoder = LibraryEncoder(read_tokenizer(tokenizer_path))
    encode = make_text_encoder(encoder.definition, encoder.texts, encoder.words)

    def encode_documents(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = flat_lists(encode(texts))
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    return encode_documents
