"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.rows import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that the operators also use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "place",
    "variant",
    "digest",
    "row",
    "size",
    "id",
    "node",
    "spans",
    "items",
    "a.b",
)

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "Ünï çödé 日本語 🙂", "nul\0byte", "  "]


def make_documents(spark, texts):
    """Build a DataFrame from an ID-to-text dict, or from (ID, text) pairs that may repeat."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [{"doc_id": doc_id, "text": text} for doc_id, text in pairs],
    )


def with_conflicting_columns(df, *output_columns):
    """Add sentinel columns whose names collide with intermediate columns or ``output_columns``."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def conflicting_columns_preserved(rows):
    """Return whether collected rows retain the values set by `with_conflicting_columns`."""
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def prose(chance: random.Random, words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{chance.randrange(vocabulary)}" for _ in range(words))


def apply_random_edits(chance: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    words = text.split()
    for _ in range(num_edits):
        pos = chance.randrange(len(words) + 1)
        words[pos : pos + chance.randrange(2)] = prose(
            chance, chance.randrange(2)
        ).split()
    return " ".join(words)


def read_sample_column(
    samples_dir, table_name, key_column, value_column, scale="sf0.01"
):
    table = pq.read_table(samples_dir / scale / f"{table_name}.parquet")
    return dict(zip(table[key_column].to_pylist(), table[value_column].to_pylist()))


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
