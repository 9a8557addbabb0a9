"""Predefined queries that run the corpus operators on a directory of tables and return compact per-document results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from fairsketch.llm.decontamination import find_benchmark_matches
from fairsketch.llm.language import train_language_identifier
from fairsketch.llm.lm_scoring import train_language_model
from fairsketch.llm.near_duplicates import find_near_duplicates
from fairsketch.llm.neighbours import build_multi_index
from fairsketch.llm.packing import split_into_pieces, assign_pieces_to_sequences
from fairsketch.llm.quality import train_quality_classifier
from fairsketch.llm.secret_scan import (
    PATTERNS,
    TAGGED_KIND,
    find_secrets,
    train_secret_tagger,
)
from fairsketch.llm.token_counts import count_tokens
from fairsketch.llm.token_store import ids_crc32, use_small_batches, write_tokens
from fairsketch.runtime import checkpoint_to_shared_dir, resolve_run_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
MAX_SEQUENCE_LENGTH = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether a row belongs to ``fold``, using the CRC-32 of its ``doc_id`` as a string. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. One fifth is held out of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(0, 5)
    )
    identifier = train_language_identifier(docs.where("NOT held_out"))
    return identifier.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return the position of each document piece in 1,024-token sequences, with its ids replaced by a checksum."""
    pieces = split_into_pieces(docs, BYTE_TOKENIZER, MAX_SEQUENCE_LENGTH, END_ID)
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), MAX_SEQUENCE_LENGTH
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_layout`` of all documents."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a recurrent and a unigram model. One seventh is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    scores = train_language_model(docs.where(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def token_counts(spark: SparkSession, data_dir: str, limit: int = 2048) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding a context window of ``limit`` tokens."""
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), WORD_TOKENIZER)
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-gram matches with benchmark items, and hash the matched item ids."""
    matches_df = find_benchmark_matches(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans in each document, with counts and a digest of those matched by the fixed patterns."""
    docs = read_table(spark, data_dir, "documents")

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_secrets(docs, train_secret_tagger(docs)).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in PATTERNS
        ),
        sha2(
            format_spans(F.filter("secrets", lambda span: span["kind"] != TAGGED_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Predict the probability that each document is high quality. A quarter of the labels are held out of training."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    held_out = in_fold(2, 4)
    scored_df = train_quality_classifier(docs, labels.where(~held_out)).score(docs)
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_stride: int = 100
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of each one whose id is divisible by ``query_stride``.

    ``measured_recall`` is the fraction of true neighbours that the search finds for a sample of these queries.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    index = build_multi_index(embeddings)
    queries = embeddings.where(col("vec_id") % query_stride == 0)
    search_depth = index.calibrate(queries, k)
    return index.search(queries, k, search_depth.entries).withColumn(
        "measured_recall", lit(search_depth.recall)
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, and read back each one's start offset, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    store = write_tokens(
        docs, resolve_run_dir(spark, "token_store", output_dir), WORD_TOKENIZER, END_ID
    )
    checksums_df = store.documents().select(
        "doc_id", "start", "n_tokens", ids_crc32(col("ids")).alias("ids_crc32")
    )
    with use_small_batches(spark):
        return checkpoint_to_shared_dir(checksums_df)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components, linking pairs whose 5-word shingles have Jaccard similarity >= 0.8."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))
