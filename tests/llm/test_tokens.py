"""Test token counts and the token store against whole-text encoding by the tokenizers library."""

import json
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from fairsketch.llm import queries, token_store, tokenizing
from fairsketch.llm.queries import BYTE_TOKENIZER, END_ID, WORD_TOKENIZER
from fairsketch.llm.token_counts import ArrayEncoder, MergeTable
from fairsketch.llm.token_store import StorageLayout, write_tokens
from fairsketch.llm.tokenizing import (
    LibraryEncoder,
    WordwiseEncoder,
    read_tokenizer,
    make_text_encoder,
)
from tests.helpers import assert_rows_equal, get_executed_plan
from tests.llm.corpus import (
    collect_sorted_by_doc_id,
    make_docs_df,
    encode_with_reference_tokenizer,
    generate_text,
    read_table_rows,
)

CHARACTERS = " \n\t\r\x00\x0b\x1c\x85\xa0\u2003\u0301.,'!#*×aAséÉßЖ1Σİ漢"
FRAGMENTS = [*CHARACTERS, "  ", "'ll", "the", "<|endoftext|>", "<|startoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
        "".join
    ),
    min_size=1,
)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def encoders(request):
    library = LibraryEncoder(read_tokenizer(request.param))
    return (
        library.texts,
        WordwiseEncoder(library.words),
        WordwiseEncoder(ArrayEncoder(library.definition)),
    )


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_wordwise_encoding_matches_whole_text_encoding(encoders, texts):
    expected, library_ids, array_ids = (
        encode(pa.array(texts)).to_pylist() for encode in encoders
    )
    assert library_ids == expected and array_ids == expected


def test_encodes_words_beyond_cache_limit(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 3000)
    encode = WordwiseEncoder(encoders[0])
    for seed in range(6):
        texts = pa.array([generate_text(seed, 50)])
        assert encode(texts).to_pylist() == encoders[0](texts).to_pylist()
    assert 0 < encode.words.nbytes < 3000


def test_falls_back_to_whole_text_encoding_when_tokenizer_merges_across_words():
    config = json.loads(read_tokenizer(BYTE_TOKENIZER))
    config["pre_tokenizer"] |= {"add_prefix_space": True, "use_regex": False}
    library = LibraryEncoder(json.dumps(config))
    texts = pa.array(["one,\ntwo  three.", ""])
    assert make_text_encoder(library.definition, library.texts, library.words)(
        texts
    ) == library.texts(texts)


def test_overlapping_pairs_merge_left_to_right_within_sequence_boundaries():
    table = MergeTable(
        {"a": 0, "b": 1, "aa": 2, "ab": 3, "aaaa": 4},
        [["a", "a"], ["a", "b"], ["aa", "aa"]],
    )
    symbols, offsets = table.apply(
        np.array([0, 0, 0, 1, 0, 0, 0, 0, 0, 0, 1]), np.array([0, 4, 9, 10, 11])
    )
    assert (symbols.tolist(), offsets.tolist()) == ([2, 3, 4, 0, 0, 1], [0, 2, 4, 5, 6])
    with pytest.raises(ValueError, match="ranked after"):
        MergeTable({"a": 0, "aa": 1, "aaa": 2}, [["aa", "a"], ["a", "a"]])


def test_token_counts(spark, corpus_dir):
    docs = read_table_rows(corpus_dir, "documents")
    counts = map(
        len,
        encode_with_reference_tokenizer(WORD_TOKENIZER, [doc["text"] for doc in docs]),
    )
    expected = [
        (doc["doc_id"], len((doc["text"] or "").encode()), n, n > 2048)
        for doc, n in zip(docs, counts)
    ]
    assert_rows_equal(queries.token_counts(spark, corpus_dir), expected)


def test_stored_tokens(spark, corpus_dir):
    docs = read_table_rows(corpus_dir, "documents")
    result_df = queries.stored_tokens(spark, corpus_dir)
    ids = [
        np.array([*ids, END_ID], "<u4")
        for ids in encode_with_reference_tokenizer(
            WORD_TOKENIZER, [doc["text"] for doc in docs]
        )
    ]
    assert_rows_equal(
        result_df.drop("start"),
        [
            (doc["doc_id"], len(tokens), zlib.crc32(tokens))
            for doc, tokens in zip(docs, ids)
        ],
    )
    rows = result_df.orderBy("start").collect()
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows), initial=0)
    )[:-1]
    assert rows == sorted(rows, key=lambda row: (row.doc_id is not None, row.doc_id))


def test_long_documents_round_trip_in_size_limited_batches(
    spark, tmp_path, monkeypatch
):
    def with_batch_size_check(func):
        def wrapper(values, *args):
            if (values[0] if isinstance(values, list) else values).nbytes > 2**22:
                raise MemoryError("a batch has over 4 MB")
            return func(values, *args)

        return wrapper

    for name in ("text_chunks", "flat_lists"):
        monkeypatch.setattr(
            token_store, name, with_batch_size_check(getattr(token_store, name))
        )
    text, num_docs = generate_text(0, 10_000), 600
    pq.write_table(
        pa.table({"doc_id": range(num_docs), "text": [text] * num_docs}),
        tmp_path / "documents.parquet",
    )
    ids = np.array(
        [*encode_with_reference_tokenizer(WORD_TOKENIZER, [text])[0], END_ID], "<u4"
    )
    original_conf = spark.conf.getAll
    result_df = queries.stored_tokens(spark, str(tmp_path))
    assert spark.conf.getAll == original_conf
    assert_rows_equal(
        result_df,
        [
            (doc_id, doc_id * len(ids), len(ids), zlib.crc32(ids))
            for doc_id in range(num_docs)
        ],
    )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_store_applies_layout_and_supports_selective_reads(
    spark, tmp_path, encoding, stored_as
):
    texts = [generate_text(seed, seed % 90) for seed in range(600)]
    docs_df = make_docs_df(spark, texts).repartition(5)
    path = str(tmp_path / "store")
    layout = StorageLayout(
        encoding, row_group_bytes=2**14, page_bytes=2**12, page_rows=16
    )
    store = write_tokens(docs_df, path, WORD_TOKENIZER, END_ID, layout, shards=3)
    expected = [
        [*ids, END_ID] for ids in encode_with_reference_tokenizer(WORD_TOKENIZER, texts)
    ]
    assert collect_sorted_by_doc_id(store.documents(), "ids") == expected

    files = [
        pq.ParquetFile(file) for file in sorted(Path(path, "tokens").glob("part-*"))
    ]
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == list(range(600))
    assert len(files) == 3 and all(file.num_row_groups > 1 for file in files)
    ids = files[0].metadata.row_group(0).column(4)
    assert stored_as in ids.encodings and ids.has_offset_index and ids.has_column_index

    assert "ids" not in get_executed_plan(store.metadata())
    assert "EqualTo(doc_id,7)" in get_executed_plan(
        store.documents().where("doc_id = 7")
    )
    all_tokens = [token for ids in expected for token in ids]
    for start, stop in [
        (0, 1),
        (1000, len(all_tokens) - 1000),
        (len(all_tokens) - 3, len(all_tokens) + 9),
        (50, 50),
    ]:
        rows = store.token_range(start, stop).orderBy("start").collect()
        assert [token for row in rows for token in row.ids] == all_tokens[start:stop]
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(docs_df, path, WORD_TOKENIZER, END_ID)
