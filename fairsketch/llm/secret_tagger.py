"""A conditional random field (CRF) that detects secrets by BIO (begin, inside, outside) token tagging.

A token is a run of alphanumerics, or of punctuation of one class. A *segment* is a run of tokens uninterrupted by
whitespace, quotes, brackets or separators. Features describe the shape of a token and its segment, the surrounding
words and punctuation, and the inferred file type.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fairsketch.llm.arrays import HashIndex, lengths_to_offsets, row_sums
from fairsketch.llm.crf import BEGIN, INSIDE, Crf, fit_crf
from fairsketch.llm.texts import TextBatch, WordSpans, build_byte_class_table

# Token classes: alphanumerics, punctuation in keys, punctuation in passwords and, from EQUALS on, segment delimiters.
TOKEN_KINDS = build_byte_class_table(
    rb"[0-9A-Za-z\x80-\xFF]",
    rb"[-_+/]",
    rb"\.",
    rb"@",
    rb"[!#$%&*]",
    rb"=",
    rb":",
    rb"[\"'`]",
    rb"[\x21-\x7E]",
)
ALPHANUMERIC, EQUALS, KINDS = 1, 6, 10

# One bit per byte class: a-f, g-z, A-F, G-Z, digits, non-ASCII and punctuation.
BYTE_BITS = bytes(
    (1 << kind) >> 1
    for kind in build_byte_class_table(
        rb"[a-f]", rb"[g-z]", rb"[A-F]", rb"[G-Z]", rb"\d", rb"[\x80-\xFF]", rb"\S"
    )
)
BYTE_CASES = build_byte_class_table(rb"[a-z]", rb"[A-Z]", rb"\d")

# The vowel ratio separates pronounceable words from keys. Non-ASCII bytes count as vowels, since keys have none.
VOWELS = build_byte_class_table(rb"[aeiouAEIOU\x80-\xFF]")

# Bucket lookup tables for lengths and for the number of transitions between a-z, A-Z and digits.
LENGTH_BUCKETS = np.searchsorted(
    [2, 4, 6, 8, 12, 16, 20, 24, 32, 37, 48], np.arange(49), "right"
).astype(np.int32)
TRANSITION_COUNT_BUCKETS = np.searchsorted(
    [1, 2, 3, 5, 8, 12, 18], np.arange(19), "right"
).astype(np.int32)
LENGTHS, CHANGES = 12, 8

# Context keywords that help classify the tokens after them, grouped by meaning.
CUE_WORDS = (
    (
        "password",
        "passwd",
        "pwd",
        "pass",
        "passphrase",
        "secret",
        "token",
        "apikey",
        "key",
        "auth",
        "credentials",
    ),
    ("bearer", "basic"),
    (
        "id",
        "name",
        "user",
        "host",
        "url",
        "path",
        "version",
        "date",
        "color",
        "uuid",
        "email",
        "page",
    ),
    ("http", "https", "www", "com", "org", "example"),
    ("null", "none", "true", "false", "redacted"),
    ("is",),
)
NUM_ROLES = KINDS + len(CUE_WORDS)

# Number of feature indices reserved for each feature template.
VALUES_PER_TEMPLATE = 2**10


def _build_cue_index() -> tuple[HashIndex, np.ndarray]:
    hashes = (
        TextBatch.of(pa.array([word for words in CUE_WORDS for word in words]))
        .words()
        .hashes()
    )
    roles = KINDS + np.repeat(np.arange(len(CUE_WORDS)), list(map(len, CUE_WORDS)))
    return HashIndex(np.sort(hashes)), roles[np.argsort(hashes)]


CUE_INDEX, CUE_ROLES = _build_cue_index()


def _feature_template_values(
    batch: TextBatch, tokens: WordSpans
) -> Iterator[np.ndarray]:
    """Yield an array of per-token values for each feature template. Features never cross text boundaries."""
    starts = tokens.starts
    ends = tokens.ends
    counts = tokens.counts()
    first_tokens = tokens.offsets[:-1][counts > 0]
    last_tokens = tokens.offsets[1:][counts > 0] - 1

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[first_tokens] = 0
        return shifted

    def lead(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, -1)
        shifted[last_tokens] = 0
        return shifted

    kind = batch.translated(TOKEN_KINDS)[starts].astype(np.int32)
    shape = np.bitwise_or.reduceat(batch.translated(BYTE_BITS), starts).astype(np.int32)
    cases = batch.translated(BYTE_CASES)
    prev_cases = np.roll(cases, 1)
    cumulative_transitions = np.cumsum(
        (cases != prev_cases) & (cases * prev_cases > 0), dtype=np.int32
    )
    length_bucket = LENGTH_BUCKETS.take(ends - starts, mode="clip")
    is_adjacent = (starts == lag(ends)) & (lag(kind) > 0)
    role = kind.copy()
    cue_tokens, cue_indices = CUE_INDEX.find(
        WordSpans(batch.data.lower(), starts, ends, tokens.offsets).hashes()
    )
    role[cue_tokens] = CUE_ROLES[cue_indices]

    is_segment_start = ~is_adjacent | (kind >= EQUALS) | (lag(kind) >= EQUALS)
    segment_first = np.flatnonzero(is_segment_start)
    segment_last = np.append(segment_first[1:], len(starts)) - 1
    segment_ids = np.cumsum(is_segment_start) - 1
    segment_shape = np.bitwise_or.reduceat(shape, segment_first)[segment_ids]
    segment_length = LENGTH_BUCKETS.take(
        ends[segment_last] - starts[segment_first], mode="clip"
    )[segment_ids]
    token_transitions = (
        cumulative_transitions[ends - 1] - cumulative_transitions[starts]
    )
    segment_transitions = TRANSITION_COUNT_BUCKETS.take(
        np.add.reduceat(token_transitions, segment_first), mode="clip"
    )[segment_ids]
    vowel_counts = np.add.reduceat(
        batch.translated(VOWELS), starts[segment_first], dtype=np.int64
    )
    vowel_ratio_bucket = (
        10 * vowel_counts // (ends[segment_last] - starts[segment_first])
    ).astype(np.int32)[segment_ids]
    max_length_bucket = np.maximum.reduceat(length_bucket, segment_first)[segment_ids]
    # Two bits encoding whether the token starts its segment, ends it, or both.
    boundary_flags = 2 * is_segment_start.astype(np.int32) + ~lead(~is_segment_start)

    # Left context: the roles of the two words before the segment, skipping punctuation, and the preceding token's kind.
    prev_word, second_prev_word = np.zeros((2, len(starts)), np.int32)
    lagged_role = role
    for _ in range(5):
        lagged_role = lag(lagged_role)
        is_word = (lagged_role == ALPHANUMERIC) | (lagged_role >= KINDS)
        second_prev_word += lagged_role * (
            is_word & (prev_word > 0) & (second_prev_word == 0)
        )
        prev_word += lagged_role * (is_word & (prev_word == 0))
    cue, second_prev_word, prev_kind = (
        values[segment_first][segment_ids]
        for values in (prev_word, second_prev_word, lag(kind))
    )

    # Config files and code have a higher density of assignment operators and quotes than prose.
    punctuation_masks = (kind == EQUALS) | (kind == EQUALS + 1), kind == EQUALS + 2
    assignment_heavy, quote_heavy = (
        row_sums(mask, tokens.offsets, np.int64) * 16 > counts
        for mask in punctuation_masks
    )
    file_kind = np.repeat(2 * assignment_heavy.astype(np.int32) + quote_heavy, counts)

    yield shape * 4 + boundary_flags
    yield length_bucket * CHANGES + TRANSITION_COUNT_BUCKETS.take(
        token_transitions, mode="clip"
    )
    yield (role * 4 + boundary_flags) * 2 + is_adjacent
    yield segment_shape * CHANGES + segment_transitions
    yield (segment_length * CHANGES + segment_transitions) * 4 + boundary_flags
    yield segment_length * LENGTHS + max_length_bucket
    yield vowel_ratio_bucket * LENGTHS + segment_length
    yield (lag(role) * KINDS + kind) * 2 + is_adjacent
    yield (lead(role) * KINDS + kind) * 2 + lead(is_adjacent)
    yield ((lag(segment_transitions) * KINDS + kind) * 2 + is_adjacent) * 2 + (
        length_bucket > 0
    )
    yield (cue * KINDS + prev_kind) * 2 + (kind < EQUALS)
    yield cue * NUM_ROLES + second_prev_word
    yield cue * CHANGES + segment_transitions
    yield cue * LENGTHS + segment_length
    yield file_kind * NUM_ROLES + cue


def token_features(batch: TextBatch, tokens: WordSpans) -> Iterator[np.ndarray]:
    """Yield the active feature index of every token, one array per feature template."""
    return (
        template_id * VALUES_PER_TEMPLATE + values
        for template_id, values in enumerate(_feature_template_values(batch, tokens))
    )


@dataclass(frozen=True)
class SecretTagger:
    crf: Crf

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[str, Sequence[tuple[int, int]]]], seed: int = 0
    ) -> SecretTagger:
        """Train on texts labelled with the start and end character offsets of their secrets."""
        batch = TextBatch.of(pa.array([text for text, _ in examples], pa.string()))
        tokens = batch.words(TOKEN_KINDS)
        if not len(tokens.starts):
            raise ValueError("the examples have no tokens to learn from")
        tags = np.zeros(len(tokens.starts), np.int64)
        for (text, spans), text_offset in zip(examples, batch.offsets):
            for start, end in spans:
                first_token = np.searchsorted(
                    tokens.ends, text_offset + len(text[:start].encode()), "right"
                )
                tags[
                    first_token : np.searchsorted(
                        tokens.starts, text_offset + len(text[:end].encode())
                    )
                ] = INSIDE
                tags[first_token] = BEGIN
        features = np.array(list(token_features(batch, tokens)))
        sequence_offsets = lengths_to_offsets(tokens.counts()[tokens.counts() > 0])
        return cls(
            fit_crf(
                features,
                tags,
                sequence_offsets,
                len(features) * VALUES_PER_TEMPLATE,
                seed=seed,
            )
        )

    def spans(self, batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of the predicted secrets within the batch."""
        tokens = batch.words(TOKEN_KINDS)
        if not len(tokens.starts):
            return tokens.starts, tokens.ends
        tags = self.crf.decode(
            self.crf.emissions(token_features(batch, tokens)), tokens.offsets
        )
        return (
            tokens.starts[tags == BEGIN],
            tokens.ends[(tags >= BEGIN) & (np.append(tags[1:], BEGIN) != INSIDE)],
        )
