"""Small test corpora and helpers for reading results. All text is synthetic."""

import random
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from fairsketch.llm.tokenizing import read_tokenizer
from fairsketch.runtime import create_local_df
from tests.helpers import assert_rows_equal

SYLLABLES = {
    "north": "ka ki ko sk rr ung tz ö".split(),
    "south": "la le lo mi ña ci ue á".split(),
    "east": "да не ко ст ов ри".split(),
}

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = "score lang_pred held_out n_tokens n_bytes n_hit matches secrets row row_key size label ids piece".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12345 67.8 ###",
    "One",
    "two  WORDS ",
    "It's they'LL've 'd\n\n  indented,text.Next ... ,",
    "ÉCOLE école İstanbul ΟΔΟΣ ß ﬁ K ́x",
    "a b   c  d 　e\u0085f\x1cg  ",
    "漢字かな交じり文 🙂🙂 ١٢٣ ½",
    "nul\x00inside \x00 <|endoftext|> x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|>",
    "a" * 3001,
    "ab" * 700 + " " * 300 + "!" * 257,
]


def generate_text(seed, num_words, language="north"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_docs_df(spark, texts, ids=None):
    return create_local_df(
        spark, zip(ids or range(len(texts)), texts), "doc_id bigint, text string"
    )


def collect_sorted_by_doc_id(df, *columns):
    """Collect the values of the given columns, sorted by ``doc_id``."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def encode_with_reference_tokenizer(tokenizer_name, texts):
    tokenizer = Tokenizer.from_str(read_tokenizer(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def read_table_rows(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def run_corpus_sql(data_dir, sql):
    """Run a DuckDB query against the corpus tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in ("documents", "benchmark"):
            connection.register(name, pq.read_table(Path(data_dir) / f"{name}.parquet"))
        return connection.sql(sql).to_arrow_table()


def assert_matches_corpus_sql(df, data_dir, sql):
    expected = run_corpus_sql(data_dir, sql)
    assert (
        df.limit(0).toArrow().schema.types == expected.schema.types
        and df.columns == expected.column_names
    )
    assert_rows_equal(df, [row.values() for row in expected.to_pylist()])


def write_edge_case_corpus(folder, empty=False):
    """Write corpus tables with nulls, duplicate IDs and rows, a very long text and conflicting column names."""
    texts = [
        (generate_text(n, 40, language), language)
        for n, language in enumerate(["north", "south"] * 15)
    ]
    texts += [(text, "north") for text in EDGE_CASE_TEXTS]
    texts += [
        (generate_text(99, 30_000), "north"),
        texts[0],
        (texts[1][0] + " la", None),
    ]
    # Fake credential, used only for testing.
    texts += [(f"{generate_text(7, 9)} TOKEN=abcdef12", None)]
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    rows += [
        rows[2],
        rows[2],
        rows[31],
        (3, generate_text(77, 30), "north"),
        (None, *texts[4]),
        (None, generate_text(78, 30), None),
    ]
    rows += [(-(2**63), generate_text(79, 20), "north"), (2**63 - 1, None, None)]
    ids, texts, languages = zip(*rows)
    documents = {
        "doc_id": ids,
        "text": texts,
        "lang": languages,
        "source": [None, *["web"] * (len(ids) - 1)],
    }
    documents["n_chars"] = [None if text is None else len(text) for text in texts]
    passage = " ".join(texts[6].split()[5:20])
    rng = random.Random(0)
    vectors = [[rng.gauss(0, 1) for _ in range(5)] for _ in range(30)]
    vectors += [
        vectors[0],
        None,
        [],
        [0.0] * 5,
        [1.0, None, 0, 0, 0],
        [float("nan")] * 5,
        [float("inf")] * 5,
        [1.0],
    ]
    tables = {
        "documents": documents
        | {name: ["extra"] * len(ids) for name in CONFLICTING_COLUMNS},
        "benchmark": {
            "item_id": [9, 10, 10, None, 3, 4, 5],
            "text": [
                passage,
                passage.upper(),
                passage,
                texts[8],
                None,
                "",
                "Two, words!",
            ],
        },
        "labels": {
            "doc_id": [*range(36), 0, 0, None, 777, 1],
            "quality": [*[1] * 30, *[0] * 6, 1, 0, 1, 1, None],
        },
        "embeddings": {
            "vec_id": [*range(0, 50 * len(vectors), 50), None],
            "embedding": pa.array([*vectors, vectors[1]], pa.list_(pa.float32())),
            "score": ["extra"] * (len(vectors) + 1),
        },
    }
    for name, columns in tables.items():
        pq.write_table(
            pa.table(columns).slice(0, 0 if empty else None),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)
