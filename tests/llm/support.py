"""Small test corpora and pure-Python reference implementations of the operators."""

import random
import re
import string
from collections import defaultdict
from pathlib import Path

import duckdb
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

# Synthetic test data: empty, malformed, repetitive and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "One TWO  \n two",
    "É é 日本語のテキスト 😀 \x00 \x1c\x85",
    "a a a a a a a\na a a a a a a\n\n\n",
    "12 345 ... !!",
    "x" * 70_000,
    " ".join(f"w{n % 9973}" for n in range(60_000)),
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def prose(seed, words=120, syllables="ka lo mi ne su ta ri vo pe da"):
    """Generate seeded random sentences from the given syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    word_list = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = (
        " ".join(word_list[i : i + 12]).capitalize() for i in range(0, words, 12)
    )
    return ".\n".join(sentences) + "."


def _to_arrow_table(rows):
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def make_documents_df(spark, rows, **extra_columns):
    """Build a DataFrame from texts (ids from 0) or leading-column tuples, plus constant columns."""
    table = _to_arrow_table(rows)
    for name, value in extra_columns.items():
        table = table.append_column(name, pa.repeat(value, len(table)))
    return spark.createDataFrame(table).coalesce(3)


def write_documents(folder, rows):
    pq.write_table(_to_arrow_table(rows), Path(folder, "documents.parquet"))
    return str(folder)


def run_corpus_sql(data_dir, table, query):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = conn.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def shingle_set(text, width):
    words = tokenize_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_similar_groups(texts_by_id, width, percent):
    """Return each text's shingle count and smallest connected id, comparing all overlapping pairs."""
    shingles_by_id = {
        doc_id: shingle_set(text, width) for doc_id, text in texts_by_id.items()
    }
    components, inverted_index = {
        doc_id: {doc_id} for doc_id in shingles_by_id
    }, defaultdict(list)
    for doc_id, shingles in shingles_by_id.items():
        for other_id in {
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        }:
            overlap = len(shingles & shingles_by_id[other_id])
            if 100 * overlap >= percent * (
                len(shingles) + len(shingles_by_id[other_id]) - overlap
            ):
                merged = components[doc_id] | components[other_id]
                components |= dict.fromkeys(merged, merged)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return {
        doc_id: (len(shingles), min(components[doc_id]))
        for doc_id, shingles in shingles_by_id.items()
    }


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
