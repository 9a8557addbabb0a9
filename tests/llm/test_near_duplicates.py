"""Test the Jaccard similarity join against a brute-force reference implementation."""

import random
import re
from collections import Counter
from itertools import chain, combinations
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairsketch.llm import frames, queries, queries_sql
from fairsketch.llm.arrays import lengths_to_offsets
from fairsketch.llm.components import connected_components
from fairsketch.llm.frames import CheckpointScope
from fairsketch.llm.near_duplicates import (
    JoinSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from fairsketch.llm.partenum import PartEnum, shingle_sets
from fairsketch.runtime import create_local_df, get_shared_dir
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    collect_sorted_by_doc_id,
    make_docs_df,
    generate_text,
)

SCHEMES = [
    PartEnum(),
    PartEnum(60, parts=4, tolerance=2, surplus=1),
    PartEnum(90, parts=2, tolerance=0, surplus=1),
]


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def label_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def brute_force_near_duplicates(texts, width, threshold_percent):
    sets = [shingles(text, width) for text in texts]
    pairs = combinations(enumerate(sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and b and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    degrees = Counter(chain.from_iterable(edges))
    return [
        (len(sets[n]), label, degrees[n])
        for n, label in enumerate(label_connected_components(len(sets), edges))
    ]


def generate_near_duplicate_texts(seed):
    """Generate edited variants above and below the similarity threshold, plus texts that share a long prefix."""
    rng, texts = random.Random(seed), []
    for base_seed, num_words in enumerate([6, 9, 20, 36, 68, 130, 300]):
        variants = [generate_text(base_seed, num_words).split()]
        for _ in range(50):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + num_words // 30)):
                position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
                words[position : position + rng.randint(0, 2)] = generate_text(
                    rng.random(), rng.randint(0, 2), "south"
                ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [
        f"{generate_text(50, 60)} {generate_text(n, rng.randint(1, 30), 'east')}"
        for n in range(100)
    ]
    rng.shuffle(texts)
    return texts


def test_query_matches_sql(spark, corpus_dir):
    result = queries.near_duplicate_classes(spark, corpus_dir)
    assert_matches_corpus_sql(result, corpus_dir, queries_sql.NEAR_DUPLICATE_CLASSES)


@pytest.mark.parametrize(
    ("width", "scheme", "tile_elements"),
    [
        (5, PartEnum(), 2**18),
        (5, PartEnum(), 900),
        (2, PartEnum(percent=70, parts=4, tolerance=2), 2000),
    ],
)
def test_components_match_brute_force(spark, width, scheme, tile_elements):
    texts = generate_near_duplicate_texts(tile_elements)
    components_df = find_near_duplicates(
        make_docs_df(spark, texts),
        JoinSettings(width, scheme, tile_elements),
        count_links=True,
    )
    expected = brute_force_near_duplicates(texts, width, scheme.percent)
    assert 10 < len({label for _, label, _ in expected}) < len(set(texts)) - 100
    assert (
        collect_sorted_by_doc_id(components_df, "n_shingles", "component_id", "n_links")
        == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(200)]
    tokenized_docs = [words[:8], words[:9], words[100:111], words[100:113]]
    tokenized_docs += [words[20:84], words[20:99], words[120:183], words[120:199]]
    components_df = find_near_duplicates(
        make_docs_df(spark, list(map(" ".join, tokenized_docs)))
    )
    assert collect_sorted_by_doc_id(components_df, "component_id") == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
    ]


@pytest.mark.parametrize(
    "limit", [frames.MAX_BROADCAST_ROWS, 0], ids=["broadcast", "shuffled"]
)
def test_deduplication_keeps_one_row_per_component(spark, monkeypatch, limit):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", limit)
    text = generate_text(1, 60)
    other_text = generate_text(2, 60)
    rows = [
        (5, text, "b"),
        (5, text, "a"),
        (6, text + " x", "c"),
        (None, text, "d"),
        (5, other_text, "e"),
    ]
    rows += [
        (7, None, "f"),
        (8, "", "g"),
        (None, generate_text(3, 9), "h"),
        (None, generate_text(3, 9), "i"),
    ]
    deduplicated_df = drop_near_duplicates(
        create_local_df(spark, rows, "doc_id bigint, text string, row_key string")
    )
    assert_rows_equal(deduplicated_df, [row for row in rows if row[2] in "aefgh"])


def test_shingle_set_sizes_for_edge_case_texts():
    _, offsets = shingle_sets(pa.array([text or "" for text in EDGE_CASE_TEXTS]), 5)
    assert np.diff(offsets).tolist() == [
        len(shingles(text, 5)) for text in EDGE_CASE_TEXTS
    ]


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 700), st.floats(0, 1), st.sampled_from(SCHEMES))
def test_sets_at_threshold_share_a_signature(num_shared, split_fraction, scheme):
    num_differences = num_shared * (100 - scheme.percent) // scheme.percent
    shared_hashes = np.random.default_rng(num_shared).integers(
        2**64, size=num_shared, dtype=np.uint64
    )
    # Evenly spaced differences are the worst case: they affect as many groups as possible.
    differing_hashes = np.arange(1, num_differences + 1, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // (num_differences + 1)
    )
    sets = [
        np.append(shared_hashes, part)
        for part in np.split(differing_hashes, [int(split_fraction * num_differences)])
    ]
    signatures = scheme.sign(
        np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))
    )
    assert (signatures["spare"] > 0).all()
    assert set(signatures["signature"][signatures["row"] == 0]) & set(
        signatures["signature"][signatures["row"] == 1]
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((60, n) for n in range(40, 70)),
        (70, 71),
        (71, 72),
        (72, 70),
        (71, 70),
    ]
    with CheckpointScope(spark) as checkpoints:
        components_df = connected_components(
            create_local_df(spark, edges, "node bigint, root bigint"), checkpoints
        )
        assert_rows_equal(
            components_df,
            [
                (node, root)
                for node, root in enumerate(label_connected_components(73, edges))
                if node != root
            ],
        )


def test_checkpoints_are_written_to_shared_dir_and_removed_on_exit(spark):
    original_conf = spark.conf.get(frames.SHUFFLE_CLEANUP_CONF)
    with CheckpointScope(spark) as checkpoints:
        file = Path(
            urlsplit(checkpoints.store(spark.range(5), "numbers").inputFiles()[0]).path
        )
        assert file.exists() and file.is_relative_to(
            urlsplit(get_shared_dir(spark)).path
        )
    assert (
        not file.parent.exists()
        and spark.conf.get(frames.SHUFFLE_CLEANUP_CONF) == original_conf
    )
