"""Helpers for building small test corpora, and edge cases that every operator must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two\n\nwords  ",
    "nul\x00byte \x00\x00 and\x1fcontrol\x85marks",
    "ΟΔΟΣ İstanbul é J̌ ́x ǅ 漢字 😀👍🏽 a\xa0b   c 　 ２３",
    "it's  <|endoftext|> we'll\n <|startoftext|>x<|ENDOFTEXT|>  \n 'd 12,5",
)
# Names that collide with the columns operators use internally.
CLASHING_COLUMNS = (
    "count",
    "size",
    "start",
    "token",
    "word",
    "ids",
    "kept",
    "position",
    "copies",
    "Pii",
    "a.b",
)


def generate_text(
    seed: int,
    n_words: int,
    syllables: Sequence[str] = ("th", "er", "on", "an", "re", "ing", "ou", "st"),
) -> str:
    """Generate synthetic text with a few sentences per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Build a documents DataFrame that includes `CLASHING_COLUMNS`. IDs start at 0 unless `doc_id` is given."""
    data = {"doc_id": pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())}
    for name, values in {
        "text": texts,
        **columns,
        **dict.fromkeys(CLASHING_COLUMNS, ["x"] * len(texts)),
    }.items():
        data[name] = pa.array(values, pa.string())
    return spark.createDataFrame(pa.table(data))


def by_id(rows: DataFrame) -> list[dict]:
    return rows.toArrow().sort_by("doc_id").to_pylist()


def query_corpus(data_dir: Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in `data_dir`."""
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "labels"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir / table}.parquet'")
    return connection.sql(sql).to_arrow_table()
