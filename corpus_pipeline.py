"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Stage outputs are written to Parquet and read back, so
losing an executor recomputes at most part of one stage. All stages except the last preserve their input schema.

Texts are never truncated, and extra columns pass through unchanged regardless of their names. The first stage
drops null and empty texts; later stages keep any they receive. Duplicate rows are deduplicated to a single row.
IDs may be null or non-unique: they only determine which document in a duplicate cluster is kept. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fairsketch.llm.decontamination import find_benchmark_matches
from fairsketch.llm.frames import filter_by_annotation
from fairsketch.llm.language import UNDETERMINED, train_language_identifier
from fairsketch.llm.near_duplicates import drop_near_duplicates
from fairsketch.llm.queries import packing_layout, read_table
from fairsketch.llm.secret_scan import redact_secrets, train_secret_tagger
from fairsketch.runtime import resolve_run_dir
from fairsketch.sources.tables import write_table

MIN_LANGUAGE_SCORE = 0.5


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that contain no letters or whose top language probability is below ``MIN_LANGUAGE_SCORE``.

    The identifier is trained on the ``lang`` column. If no text is labelled, none can be identified and all are dropped.
    """
    is_identified = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return filter_by_annotation(
        docs, train_language_identifier(docs).identify, is_identified
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return filter_by_annotation(
        docs, lambda df: find_benchmark_matches(df, benchmark_df), col("n_hit") == 0
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` for modified texts. No documents are dropped."""
    return redact_secrets(
        docs,
        train_secret_tagger(docs),
        length="n_chars" if "n_chars" in docs.columns else None,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of at most 1,024 tokens."""
    return packing_layout(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, saving each output to ``output_dir`` by stage name."""
    run_dir = resolve_run_dir(spark, "corpus_pipeline", output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = write_table(stage_fn(spark, docs, sf_dir), run_dir, stage_name)
    return docs
