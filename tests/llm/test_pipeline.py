"""End-to-end tests for the five-stage corpus pipeline."""

import pytest

import corpus_pipeline
from fairsketch.llm import queries_sql
from fairsketch.llm.queries import BYTE_TOKENIZER, read_table
from tests.helpers import assert_rows_equal
from tests.llm.corpus import run_corpus_sql, encode_with_reference_tokenizer


@pytest.mark.parametrize("corpus_dir", ["sample_dir", "odd_corpus"], indirect=True)
def test_each_stage_processes_previous_stage_output(spark, corpus_dir, tmp_path):
    packed_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    docs_df = read_table(spark, corpus_dir, "documents")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    known_language_df, deduplicated_df, decontaminated_df, masked_df, _ = stage_dfs
    assert (
        known_language_df.dtypes
        == deduplicated_df.dtypes
        == decontaminated_df.dtypes
        == masked_df.dtypes
        == docs_df.dtypes
    )

    docs_with_letters_df = docs_df.where(r"text RLIKE '\\p{L}'")
    assert (
        known_language_df.exceptAll(docs_with_letters_df).isEmpty()
        and known_language_df.count() >= 0.99 * docs_with_letters_df.count()
    )

    def run_reference_sql(df, name, sql):
        df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        read_table(spark, corpus_dir, "benchmark").write.parquet(
            f"{tmp_path}/{name}/benchmark.parquet"
        )
        return run_corpus_sql(tmp_path / name, sql).to_pylist()

    components = run_reference_sql(
        known_language_df, "before", queries_sql.NEAR_DUPLICATE_CLASSES
    )
    assert (
        deduplicated_df.exceptAll(known_language_df).isEmpty()
        and deduplicated_df.count() < known_language_df.count()
    )
    assert {row.doc_id for row in deduplicated_df.collect()} == {
        row["component_id"] for row in components
    }
    assert deduplicated_df.select("text").distinct().count() == deduplicated_df.count()

    overlaps = run_reference_sql(
        deduplicated_df, "after", queries_sql.BENCHMARK_OVERLAP
    )
    assert decontaminated_df.exceptAll(deduplicated_df).isEmpty() and any(
        row["contaminated"] for row in overlaps
    )
    assert_rows_equal(
        decontaminated_df.select("doc_id"),
        [(row["doc_id"],) for row in overlaps if not row["contaminated"]],
    )

    has_secret = "text RLIKE '(?i)token ?= ?\"?[0-9a-f]{8}|[0-9a-f]{24}'"
    changed_df = masked_df.exceptAll(decontaminated_df)
    assert (
        masked_df.count() == decontaminated_df.count()
        and changed_df.count() == decontaminated_df.where(has_secret).count() > 0
    )
    assert masked_df.where(f"{has_secret} OR n_chars != length(text)").isEmpty()

    token_ids = encode_with_reference_tokenizer(
        BYTE_TOKENIZER, [row.text for row in masked_df.collect()]
    )
    assert packed_df.where("piece = 0").count() == len(token_ids)
    assert packed_df.groupBy().sum("length").first()[0] == sum(
        len(ids) + 1 for ids in token_ids
    )


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
