"""Helpers for building small test corpora from synthetic words."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import sample_data_dir

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "ÄÖ İß 𝒳😀 é  \x85\x1c\x00 Z",
]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "count",
    "data",
    "start",
    "tag",
    "salt",
    "rank",
    "word",
    "c0",
    "_key_hash",
    "a.b `c`",
)


def words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghiklmnoprstuv", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def generate_text(seed: object, n_words: int = 80) -> str:
    return " ".join(words(seed, n_words))


def documents(spark: SparkSession, rows: Iterable[str | None | tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples or plain texts, which use their index as the id."""
    records = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    doc_rows = [
        (doc_id, text, None, (*source, None)[0], len(text or ""))
        for doc_id, text, *source in records
    ]
    return spark.createDataFrame(doc_rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *[lit("own").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)],
    )


def preserves_conflicting_columns(rows: list) -> bool:
    return all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS)


def read_sample_rows(table: str = "documents", size: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{sample_data_dir(size)}/{table}.parquet").to_pylist()


def stored(df: DataFrame, data_dir: object, table: str = "documents") -> str:
    """Write ``df`` as a Parquet table under ``data_dir`` and return that directory."""
    df.write.parquet(f"{data_dir}/{table}.parquet")
    return str(data_dir)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
