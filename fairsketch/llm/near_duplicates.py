"""Near-duplicate detection by the Jaccard similarity of word shingles.

Texts are ASCII-lower-cased and split on ASCII whitespace. Two documents are linked if their shingle sets meet the
similarity threshold, and near-duplicates are grouped into connected components. Shingles are compared by 64-bit
hashes and whole sets by 128-bit fingerprints; barring collisions, the result is exact. Before the similarity join,
identical sets are deduplicated and sets with too many unique shingles to match any other are pruned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from fairsketch.llm.arrays import to_list_array
from fairsketch.llm.frames import (
    CheckpointScope,
    annotate_texts,
    broadcast_if_small,
    map_text_partitions,
    temp_column_name,
    sanitize_text,
)
from fairsketch.llm.jaccard_join import (
    count_similar_documents,
    find_similarity_components,
)
from fairsketch.llm.partenum import PartEnum, set_fingerprints, shingle_sets
from fairsketch.runtime import checkpoint_to_shared_dir

SET_KEY_COLUMNS = ["set_key", "set_check"]

# Fraction of the hash space scanned for unique shingles, as a multiple of the largest unique fraction a match allows.
PREFILTER_FACTOR = 1.5


@dataclass(frozen=True)
class JoinSettings:
    """Shingle ``width`` in words and signature ``scheme``. A task holds up to about ``2 * tile_elements`` shingles."""

    width: int = 5
    scheme: PartEnum = PartEnum()
    tile_elements: int = 2**18

    def __post_init__(self) -> None:
        if self.width < 1 or self.tile_elements < 1:
            raise ValueError("width and tile_elements must be at least 1")


def _row_key(doc_id: str, text: str) -> Column:
    return xxhash64(doc_id, sanitize_text(text))


def _count_unique_shingles(
    docs: DataFrame, width: int, threshold_percent: int
) -> DataFrame:
    """Return a lower bound on the number of shingles unique to each ``set_key``, by scanning a fixed hash range."""
    hash_limit = np.uint64(
        min(int(PREFILTER_FACTOR * (100 - threshold_percent) / 100 * 2**64), 2**64 - 1)
    )

    def sample_shingles(chunks: Iterator[pa.Array]) -> Iterator[Sequence]:
        for texts in chunks:
            elements, offsets = shingle_sets(texts, width)
            set_keys = np.repeat(
                set_fingerprints(elements, offsets)[0], np.diff(offsets)
            )
            in_range = elements < hash_limit
            yield elements[in_range].view(np.int64), set_keys[in_range]

    shingles_df = map_text_partitions(
        docs, "text", sample_shingles, "shingle bigint, set_key bigint"
    )
    key_ranges_df = shingles_df.groupBy("shingle").agg(
        F.min("set_key").alias("set_key"), F.max("set_key").alias("last_key")
    )
    return (
        key_ranges_df.where("set_key = last_key")
        .groupBy("set_key")
        .agg(count("*").alias("private"))
    )


def _assign_components(
    docs: DataFrame,
    doc_id: str,
    text: str,
    settings: JoinSettings,
    count_links: bool,
    checkpoints: CheckpointScope,
) -> DataFrame:
    """Return each document's ``doc_id``, ``row_key``, ``n_shingles`` and component representative's keys (``first``).

    ``n_links`` counts the other documents with an identical shingle set, plus similar ones if ``count_links`` is set.
    """
    input_df = docs.select(doc_id, text, _row_key(doc_id, text)).toDF(
        "doc_id", "text", "row_key"
    )

    def compute_set_columns(texts: pa.Array) -> list:
        elements, offsets = shingle_sets(texts, settings.width)
        return [
            *set_fingerprints(elements, offsets),
            np.diff(offsets),
            to_list_array(offsets, elements.view(np.int64)),
        ]

    schema = "set_key bigint, set_check bigint, size bigint"
    members_df = annotate_texts(
        input_df, "text", lambda texts: compute_set_columns(texts)[:-1], schema
    )
    members_df = checkpoints.store(members_df.drop("text"), "members")
    doc_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "row_key")
    distinct_sets_df = members_df.where("size > 0").groupBy(*SET_KEY_COLUMNS, "size")
    distinct_sets_df = distinct_sets_df.agg(
        F.min(doc_key).alias("first"), count("*").alias("copies")
    )

    prefilter_df = distinct_sets_df.join(
        _count_unique_shingles(input_df, settings.width, settings.scheme.percent),
        "set_key",
        "left",
    )
    is_candidate = 100 * coalesce("private", lit(0)) <= (
        100 - settings.scheme.percent
    ) * col("size")
    distinct_sets_df = checkpoints.store(
        prefilter_df.select(
            *SET_KEY_COLUMNS, "first", "copies", is_candidate.alias("hopeful")
        ),
        "equal",
    )
    candidates_df = input_df.join(
        broadcast_if_small(
            distinct_sets_df.where("hopeful").select("first.row_key", "first", "copies")
        ),
        "row_key",
    )
    sets_df = annotate_texts(
        candidates_df, "text", compute_set_columns, f"{schema}, elements array<bigint>"
    ).drop(*input_df.columns)
    sets_df = checkpoints.store(
        sets_df.dropDuplicates(SET_KEY_COLUMNS).withColumn(
            "node", monotonically_increasing_id()
        ),
        "sets",
    )

    sets_df = find_similarity_components(
        sets_df, settings.scheme, settings.tile_elements, checkpoints
    )
    representatives_df = checkpoints.store(
        sets_df.groupBy("root").agg(F.min("first").alias("linked")), "firsts"
    )
    if count_links:
        sets_df = count_similar_documents(
            sets_df, settings.scheme.percent, settings.tile_elements, checkpoints
        )
    else:
        sets_df = sets_df.withColumn("partners", lit(0))
    linked_df = sets_df.join(broadcast_if_small(representatives_df), "root").select(
        *SET_KEY_COLUMNS, "linked", "partners"
    )
    components_df = distinct_sets_df.join(
        linked_df, SET_KEY_COLUMNS, "left"
    ).selectExpr(
        *SET_KEY_COLUMNS,
        "coalesce(linked, first) AS first",
        "copies - 1 + coalesce(partners, 0) AS links",
    )
    return members_df.join(
        checkpoints.store(components_df, "classes"), SET_KEY_COLUMNS, "left"
    ).select(
        "doc_id",
        "row_key",
        col("size").alias("n_shingles"),
        coalesce("first", doc_key).alias("first"),
        coalesce("links", lit(0)).alias("n_links"),
    )


def find_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
    count_links: bool = False,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    ``count_links`` adds ``n_links``, the number of other documents it is directly linked to. Unlike finding the
    components, this requires an all-pairs comparison of the distinct texts in each component.

    A text shorter than the shingle width yields a single shingle. A null or blank text has no shingles and forms
    a singleton component. Links depend only on the text: rows with null or duplicate ids are treated like any
    other, and ``component_id`` is null only if every id in the component is null. Other columns are ignored.
    Empty input gives empty output.
    """
    with CheckpointScope(docs.sparkSession) as checkpoints:
        components_df = _assign_components(
            docs, doc_id, text, settings, count_links, checkpoints
        )
        columns = [
            "doc_id",
            "n_shingles",
            "first.doc_id AS component_id",
            *(["n_links"] if count_links else []),
        ]
        return checkpoint_to_shared_dir(components_df.selectExpr(*columns))


def drop_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` component, preserving all columns.

    Ties on id are broken by a hash of the text. Ties on both id and text are broken by the remaining columns.
    """
    join_key = temp_column_name()
    with CheckpointScope(docs.sparkSession) as checkpoints:
        components_df = _assign_components(
            docs, doc_id, text, settings, False, checkpoints
        )
        is_representative = (col("row_key") == col("first.row_key")).alias("stays")
        key_counts_df = components_df.groupBy(
            struct("doc_id", "row_key").alias(join_key), is_representative
        ).count()
        duplicate_keys_df = checkpoint_to_shared_dir(
            key_counts_df.where("NOT stays OR count > 1")
        )
    keyed_df = docs.withColumn(
        join_key,
        struct(col(doc_id).alias("doc_id"), _row_key(doc_id, text).alias("row_key")),
    )
    deduplicated_df = keyed_df.join(
        broadcast_if_small(duplicate_keys_df.select(join_key)), join_key, "left_anti"
    ).drop(join_key)
    tied_keys_df = duplicate_keys_df.where("stays").select(join_key)
    if not tied_keys_df.count():
        return deduplicated_df
    tied_rows_df = keyed_df.select(join_key, struct("*").alias("row")).join(
        broadcast_if_small(tied_keys_df), join_key, "left_semi"
    )
    resolved_df = tied_rows_df.groupBy(join_key).agg(
        min_by("row", to_json("row")).alias("row")
    )
    return deduplicated_df.union(resolved_df.select("row.*").drop(join_key))
