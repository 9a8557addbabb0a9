"""Tests for language identification and quality scoring (held-out accuracy) and their shared training utilities."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from fairsketch.llm import queries
from fairsketch.llm.language import (
    MAX_NGRAM_LENGTH,
    Ftrl,
    ngram_counts,
    train_language_identifier,
)
from fairsketch.llm.quality import (
    train_word_vectors,
    train_quality_classifier,
    embedding_indices,
)
from fairsketch.llm.training import fit_temperature, log_softmax, sample_labelled
from fairsketch.runtime import create_local_df
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_doc_id,
    make_docs_df,
    generate_text,
    read_table_rows,
)


def assign_fold(doc_id, num_folds):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % num_folds


def copy_tables_with_changes(spark, data_dir, output_dir, **column_overrides):
    """Copy the documents and labels tables with per-table column overrides and return the output directory."""
    for name in ("documents", "labels"):
        table_df = queries.read_table(spark, data_dir, name)
        table_df.withColumns(column_overrides.get(name, {})).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def test_predicts_held_out_languages_without_label_leakage(spark, sample_dir, tmp_path):
    result = queries.language_labels(spark, sample_dir)
    true_langs = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(sample_dir, "documents")
    }
    held_out_rows = result.where("held_out").collect()
    accuracy = np.mean(
        [row.lang_pred == true_langs[row.doc_id] for row in held_out_rows]
    )
    assert (
        accuracy > 0.98
        and abs(np.mean([row.score for row in held_out_rows]) - accuracy) < 0.02
    )

    corrupted_columns = {
        "lang": when(queries.in_fold(0, 5), "xx").otherwise(col("lang")),
        "source": lit("elsewhere"),
    }
    corrupted_dir = copy_tables_with_changes(
        spark, sample_dir, tmp_path, documents=corrupted_columns
    )
    assert_rows_equal(
        queries.language_labels(spark, corrupted_dir), collect_rows(result)
    )


def test_language_labels_handle_edge_cases(spark, odd_corpus, empty_corpus):
    result = queries.language_labels(spark, odd_corpus)
    docs = read_table_rows(odd_corpus, "documents")
    expected = [
        (
            d["doc_id"],
            assign_fold(d["doc_id"], 5) == 0,
            not any(map(str.isalpha, d["text"] or "")),
        )
        for d in docs
    ]
    assert_rows_equal(
        result.selectExpr("doc_id", "held_out", "lang_pred = 'und'"), expected
    )
    for row in result.collect():
        assert (
            row.score == 0
            if row.lang_pred == "und"
            else row.lang_pred in SYLLABLES and 0.5 <= row.score <= 1
        )
    assert queries.language_labels(spark, empty_corpus).count() == 0


def test_elastic_net_model_is_sparse_and_predicts_from_full_text(spark):
    rows = [
        (generate_text(seed, 30, language), language)
        for language in SYLLABLES
        for seed in range(40)
    ]
    train_df = create_local_df(spark, rows, "text string, lang string")
    sparse_model, dense_model = (
        train_language_identifier(train_df, optimizer=Ftrl(l1=l1)) for l1 in (0.2, 0.0)
    )
    assert (
        np.count_nonzero(sparse_model.weights)
        < np.count_nonzero(dense_model.weights) / 2
    )
    texts = [
        f"{generate_text(100, 8, 'north')} {generate_text(101, 5000, 'east')}",
        generate_text(102, 5, "south").upper(),
    ]
    assert collect_sorted_by_doc_id(
        sparse_model.identify(make_docs_df(spark, texts)), "lang_pred"
    ) == ["east", "south"]


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = make_docs_df(spark, ["some words"]).withColumn("lang", lit(None))
    assert collect_sorted_by_doc_id(
        train_language_identifier(docs_df).identify(docs_df), "lang_pred", "score"
    ) == [("und", 0.0)]


def test_ngrams_are_counted_within_each_text():
    texts = ["abab", "", "É", "b a", "漢字漢字 abc"]
    counts = ngram_counts(pa.array(texts))
    for text_idx, text in enumerate(f" {text.lower()} " for text in texts):
        expected = Counter(
            text[i : i + n]
            for n in range(1, MAX_NGRAM_LENGTH + 1)
            for i in range(len(text) - n + 1)
        )
        assert sorted(counts.take(np.array([text_idx])).values) == sorted(
            expected.values()
        )


def test_predicts_held_out_quality_without_label_leakage(spark, sample_dir, tmp_path):
    result = queries.quality_scores(spark, sample_dir)
    held_out_rows = (
        result.where("held_out")
        .join(queries.read_table(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in held_out_rows
                    if row.quality == quality
                ]
            )
            > 0.85
        )

    corrupted_columns = {
        "quality": when(queries.in_fold(2, 4), 1 - col("quality")).otherwise(
            col("quality")
        )
    }
    corrupted_dir = copy_tables_with_changes(
        spark, sample_dir, tmp_path, labels=corrupted_columns
    )
    assert_rows_equal(
        queries.quality_scores(spark, corrupted_dir), collect_rows(result)
    )


def test_quality_scores_handle_edge_cases(spark, odd_corpus, empty_corpus):
    result = queries.quality_scores(spark, odd_corpus)
    expected = [
        (doc["doc_id"], assign_fold(doc["doc_id"], 4) == 2, True)
        for doc in read_table_rows(odd_corpus, "documents")
    ]
    consistency_expr = "score BETWEEN 0 AND 1 AND predicted = int(score >= 0.7)"
    assert_rows_equal(
        result.selectExpr("doc_id", "held_out", consistency_expr), expected
    )
    assert queries.quality_scores(spark, empty_corpus).count() == 0


def test_quality_score_is_one_half_without_training_labels(spark):
    docs_df = make_docs_df(spark, EDGE_CASE_TEXTS)
    classifier = train_quality_classifier(
        docs_df, create_local_df(spark, [], "doc_id bigint, quality int")
    )
    assert collect_sorted_by_doc_id(
        classifier.score(docs_df), "score"
    ) == pytest.approx([0.5] * len(EDGE_CASE_TEXTS))


def test_words_in_similar_contexts_have_similar_embeddings(spark):
    texts = [
        "the cat sleeps here",
        "the dog sleeps here",
        "prices of copper rose fast",
    ] * 50
    vectors = train_word_vectors(make_docs_df(spark, texts))
    cat, dog, copper = vectors[embedding_indices(pa.array(["cat dog copper"]))[0]]
    np.testing.assert_allclose(cat, dog)
    assert cat @ copper < 0.3 * (cat @ dog)
    np.testing.assert_array_equal(
        vectors, train_word_vectors(make_docs_df(spark, texts).repartition(7))
    )


def test_sample_is_bounded_balanced_and_deduplicated(spark):
    rows = [(generate_text(seed, 20), "common") for seed in range(900)] + [
        (generate_text(seed, 20), "rare") for seed in range(9)
    ]
    rows += [("copied", "common")] * 900 + [
        ("x" * 10_000, "rare"),
        ("unlabelled", None),
    ]
    df = create_local_df(spark, rows, "text string, kind string")
    sample = sample_labelled(df, "text", "kind", max_rows=40, max_bytes=9000, seed=1)
    assert sample.classes == ["common", "rare"] and np.bincount(
        sample.labels
    ).tolist() == [20, 9]
    assert np.bincount(sample.labels, sample.weights) / 29 == pytest.approx(
        [901 / 911, 10 / 911]
    )
    assert (
        sample_labelled(df.repartition(5), "text", "kind", 40, 9000, seed=1).texts
        == sample.texts
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 3))
    labels = (rng.random((5000, 1)) > np.exp(log_softmax(logits)).cumsum(axis=1)).sum(
        axis=1
    )
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_long_texts_do_not_displace_short_texts_from_sample(spark):
    rows = [(f"short text {n:09d}", "mixed") for n in range(20)]
    rows += [
        (f"{n:02d}".ljust(990, "x"), label)
        for n in range(40)
        for label in ("mixed", "long")
    ]
    labelled_df = create_local_df(spark, rows, "text string, label string")
    # Some of these seeds sample a very long text first.
    for seed in range(4):
        sample = sample_labelled(
            labelled_df, "text", "label", max_rows=200, max_bytes=2000, seed=seed
        )
        assert Counter(sample.classes[label] for label in sample.labels) == {
            "mixed": 20,
            "long": 1,
        }
