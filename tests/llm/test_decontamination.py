"""Test benchmark decontamination against SQL and brute-force reference implementations."""

import random

import pytest

from fairsketch.llm import queries, queries_sql
from fairsketch.llm.decontamination import MatchRule, find_benchmark_matches
from fairsketch.runtime import create_local_df
from tests.helpers import get_executed_plan
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    collect_sorted_by_doc_id,
    make_docs_df,
    generate_text,
)


def make_items_df(spark, texts):
    return create_local_df(spark, enumerate(texts), "item_id bigint, text string")


def make_ngrams(words, n):
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def brute_force_contamination(text, items, rule):
    words = text.split()
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(map(str.split, items)):
        window_size = min(len(item_words), rule.window or len(item_words))
        shingle_size = min(rule.shingle, window_size)
        for item_window in make_ngrams(item_words, window_size) if item_words else []:
            item_shingles = set(make_ngrams(item_window, shingle_size))
            for start, doc_window in enumerate(
                make_ngrams(words, window_size) or [tuple(words)]
            ):
                meets_threshold = 100 * len(
                    item_shingles & set(make_ngrams(doc_window, shingle_size))
                ) >= rule.percent * len(item_shingles)
                if doc_window == item_window if rule.verbatim else meets_threshold:
                    matched_positions.update(range(start, start + len(doc_window)))
                    matched_item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_item_ids)


def test_query_matches_sql(spark, corpus_dir):
    result = queries.benchmark_overlap(spark, corpus_dir)
    assert_matches_corpus_sql(result, corpus_dir, queries_sql.BENCHMARK_OVERLAP)


@pytest.mark.parametrize(
    ("rule", "max_index_bytes"),
    [
        (MatchRule(window=6), 2**20),
        (MatchRule(window=6), 150),
        (MatchRule(window=7, shingle=2, verbatim=False), 2**20),
        (MatchRule(window=None, shingle=3, percent=60, verbatim=False), 2**20),
    ],
)
def test_matches_equal_brute_force(spark, rule, max_index_bytes):
    # A tiny vocabulary produces many random near matches and windows with repeated shingles.
    rng = random.Random(1)
    items = [" ".join(rng.choices("abc", k=rng.randint(5, 14))) for _ in range(12)]
    items += ["", "e", "d a", "a a a a a a a"]
    texts = [
        " ".join(rng.choices("abcde", [30, 30, 30, 2, 1], k=rng.randint(0, 40)))
        for _ in range(200)
    ]
    docs_df = make_docs_df(spark, texts)
    benchmark_df = make_items_df(spark, items)
    matches_df = find_benchmark_matches(
        docs_df, benchmark_df, rule, max_index_bytes=max_index_bytes
    )
    assert collect_sorted_by_doc_id(matches_df, "n_words", "n_hit", "item_ids") == [
        brute_force_contamination(text, items, rule) for text in texts
    ]


def test_matches_report_word_offsets_and_do_not_span_documents(spark):
    item_words = [f"w{n}" for n in range(14)]
    tokenized_docs = [
        ["x", "y", *item_words[1:13], "z"],
        item_words[:9],
        item_words[9:],
        item_words[:5] + ["x"] + item_words[6:],
    ]
    docs_df = make_docs_df(spark, list(map(" ".join, tokenized_docs))).coalesce(1)
    matches_df = find_benchmark_matches(
        docs_df, make_items_df(spark, ["; ".join(item_words).upper()])
    )
    assert collect_sorted_by_doc_id(matches_df, "matches") == [[(2, 14, 0)], [], [], []]


def test_corpus_is_not_shuffled_and_empty_benchmark_has_no_matches(spark):
    matches_df = find_benchmark_matches(
        make_docs_df(spark, [generate_text(1, 30)]), make_items_df(spark, [])
    )
    assert "Exchange" not in get_executed_plan(matches_df)
    assert collect_sorted_by_doc_id(matches_df, "n_words", "n_hit") == [(30, 0)]


def test_text_of_one_repeated_word_is_fully_matched(spark):
    matches_df = find_benchmark_matches(
        make_docs_df(spark, ["la " * 200_000]), make_items_df(spark, ["la " * 14])
    )
    assert collect_sorted_by_doc_id(matches_df, "n_hit", "matches") == [
        (200_000, [(0, 200_000, 0)])
    ]
