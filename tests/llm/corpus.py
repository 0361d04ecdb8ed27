"""Helpers for building small test corpora. All generated text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from itertools import product

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

VOCABULARY = [
    "".join(syllables)
    for syllables in product("ba de ki lo mu né ra so tü vi".split(), repeat=3)
]

# Names that operators use for intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc version key data start end position line words hash shard slot band tile node root weight size score kept "
    "leaks n_words _found _FIELDS _wanted _key _shard a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate text by randomly sampling words from the synthetic vocabulary."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples."""
    return make_df(spark, list(rows), "doc_id bigint, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(
    records: Sequence[dict], replaced: Sequence[str] = ()
) -> None:
    preserved_columns = set(CONFLICTING_COLUMNS) - set(replaced)
    assert records and all(
        row[name] == f"my {name}" for row in records for name in preserved_columns
    )


def collect_sorted_records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, sorted by doc_id (nulls last) and then by text."""
    rows = df.toArrow().to_pylist()
    return sorted(
        rows,
        key=lambda row: (row["doc_id"] is None, row["doc_id"], row.get("text") or ""),
    )


def stored(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_document_texts(data_dir: str) -> list[tuple[int, str]]:
    return sorted((row["doc_id"], row["text"]) for row in stored(data_dir, "documents"))
