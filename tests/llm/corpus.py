"""Helpers for building small synthetic corpora, including edge cases found in real data."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
CONVERSATIONS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "two words",
    "ÉCOLE École école 😀 a\x00b \x1c\x85",
    "\n\n",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, vocab_size=5000):
    """Return a text of ``num_words`` random alphabetic words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioulmnst")
    return " ".join(
        str(rng.randrange(vocab_size)).translate(digits_to_letters)
        for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits=1):
    """Return ``text`` with up to ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = "x" + generate_text(rng.random(), 1)
    return " ".join(words)


def table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def make_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a multi-partition DataFrame from ``rows``, padding short rows with nulls."""
    return spark.createDataFrame(table(rows, schema)).repartition(3)


def create_data_dir(directory, documents=(), benchmark=(), labels=(), conversations=()):
    tables = {
        "documents": table(documents, DOCUMENTS_SCHEMA),
        "benchmark": table(benchmark, BENCHMARK_SCHEMA),
        "labels": table(labels, LABELS_SCHEMA),
        "conversations": table(conversations, CONVERSATIONS_SCHEMA),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, directory / f"{name}.parquet")
    return str(directory)


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_by_doc_id(df):
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
