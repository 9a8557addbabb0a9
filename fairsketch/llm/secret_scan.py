"""Secret detection and redaction using three regex patterns, plus a tagger for secrets the patterns miss."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from fairsketch.llm.frames import annotate_texts, temp_column_name, sanitize_text
from fairsketch.llm.secret_examples import SyntheticExampleGenerator
from fairsketch.llm.secret_tagger import SecretTagger
from fairsketch.llm.texts import TextBatch
from fairsketch.llm.training import sample_labelled
from fairsketch.runtime import require_at_least

# Secret kind -> (regex, minimum secret length). The last capture group of each regex is the secret.
PATTERNS = {
    "assign": (
        rb"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (rb"(AKIA[A-Z0-9]+)", 20),
    "hex": (rb"([0-9a-f]+)", 24),
}
# Matches every text in which PATTERNS would find a secret, and is much faster to evaluate in Arrow.
PREFILTER_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"""

TAGGED_KIND = "tagged"
SECRET_KINDS = (*PATTERNS, TAGGED_KIND)
SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

Span = tuple[str, int, int]


def find_pattern_spans(data: bytes) -> Iterator[Span]:
    """Yield the byte spans of each pattern's leftmost non-overlapping matches, skipping secrets that are too short."""
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, data):
            start, end = match.span(match.lastindex)
            if end - start >= min_length:
                yield kind, start, end


def _scan_texts(
    texts: pa.Array, tagger: SecretTagger
) -> Iterator[tuple[int, bytes, list[Span]]]:
    """Yield the row index, UTF-8 bytes and sorted spans of each text that contains secrets."""
    batch = TextBatch.of(texts)
    tagged_spans = defaultdict(list)
    starts, ends = tagger.spans(batch)
    for row, start, end in zip(
        (np.searchsorted(batch.offsets, starts, "right") - 1).tolist(), starts, ends
    ):
        tagged_spans[row].append(
            (TAGGED_KIND, start - batch.offsets[row], end - batch.offsets[row])
        )
    for row in {
        *tagged_spans,
        *pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        ).to_pylist(),
    }:
        data = batch.data[batch.offsets[row] : batch.offsets[row + 1]]
        spans, covered = list(find_pattern_spans(data)), np.zeros(len(data), bool)
        for _, start, end in spans:
            covered[start:end] = True
        spans += [
            (kind, start, end)
            for kind, start, end in tagged_spans[row]
            if not covered[start:end].all()
        ]
        if spans:
            yield row, data, sorted(
                spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0]))
            )


def find_secrets(
    docs: DataFrame, tagger: SecretTagger, text: str = "text"
) -> DataFrame:
    """Scan each full text and add ``secrets``, an array of ``kind``, ``start`` and exclusive ``end`` in code points.

    Spans are sorted by start, with ties broken by the order of ``SECRET_KINDS``. All regex spans are kept, even
    when different kinds overlap. A tagger span is added unless regex spans fully cover it. Null or empty texts get
    an empty array. Rows are scanned independently, without a shuffle. An existing ``secrets`` column is replaced.
    """

    def detect_batch(texts: pa.Array) -> list[pa.Array]:
        secrets = [[] for _ in range(len(texts))]
        for row, data, spans in _scan_texts(texts, tagger):
            char_offsets = np.append(
                0, np.cumsum(np.frombuffer(data, np.uint8) >> 6 != 0b10)
            )
            secrets[row] = [
                (kind, char_offsets[start], char_offsets[end])
                for kind, start, end in spans
            ]
        return [pa.array(secrets, SPANS_TYPE)]

    return annotate_texts(
        docs,
        text,
        detect_batch,
        "secrets array<struct<kind string, start bigint, end bigint>>",
    )


def redact_secrets(
    docs: DataFrame,
    tagger: SecretTagger,
    text: str = "text",
    mask: str = "[REDACTED]",
    length: str | None = None,
) -> DataFrame:
    """Replace each secret detected by ``find_secrets`` with ``mask``, merging overlapping spans into one mask.

    All rows and columns are preserved. Texts without secrets, including nulls, are left unchanged.
    If ``length`` names a column, it is updated to the new character count of each redacted text.
    """

    def redact_batch(texts: pa.Array) -> list[pa.Array]:
        redacted_texts = [None] * len(texts)
        for row, data, spans in _scan_texts(texts, tagger):
            parts, cursor = [], 0
            for _, start, end in spans:
                if start > cursor or not parts:
                    parts.append(data[cursor:start])
                cursor = max(cursor, end)
            redacted_texts[row] = mask.encode().join([*parts, data[cursor:]])
        return [pa.array(redacted_texts, pa.string())]

    temp_col = temp_column_name()
    updates = {text: coalesce(temp_col, text)} | (
        {length: coalesce(F.length(temp_col), length)} if length else {}
    )
    return (
        annotate_texts(docs, text, redact_batch, f"{temp_col} string")
        .withColumns(updates)
        .drop(temp_col)
    )


def train_secret_tagger(
    docs: DataFrame,
    text: str = "text",
    examples: int = 16_000,
    max_passages: int = 400,
    max_passage_bytes: int = 2**21,
    seed: int = 0,
) -> SecretTagger:
    """Train a tagger on ``examples`` synthetic examples, using words from ``docs`` as surrounding context.

    Words are sampled from at most ``max_passages`` distinct texts totalling at most ``max_passage_bytes``,
    excluding texts that match ``PREFILTER_PATTERN``. If none remain, random words are used. To train on
    manually labelled texts, use ``SecretTagger.fit``.
    """
    require_at_least(1, examples=examples)
    texts_df = docs.select(
        sanitize_text(text).alias("text"), lit("prose").alias("label")
    )
    passages = sample_labelled(
        texts_df, "text", "label", max_passages, max_passage_bytes, seed
    ).texts
    generator = SyntheticExampleGenerator(
        passages.filter(
            pc.invert(pc.match_substring_regex(passages, PREFILTER_PATTERN))
        ).to_pylist(),
        seed,
    )
    return SecretTagger.fit([generator.example() for _ in range(examples)], seed)
