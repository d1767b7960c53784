"""Build a copy of the input tables that is deliberately corrupted with synthetic edge-case values."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql.types import StructField

from tests.support import append_rows
from yieldmart.schemas import INPUT_TABLES, DOUBLE, STRING, STRING_ARRAY

# Rows with the same key are exact duplicates, in both the original and the corrupted tables.
DEDUP_KEYS = {
    "pool_points": ("pool_id", "ts", "fetched_at"),
    "pools": ("pool",),
    "pool_snapshots": ("pool", "snapshot_date"),
}
CORRUPTED_TABLES = (*DEDUP_KEYS, "protocols", "base_rates")
ID_COLUMNS = ("pool", "pool_id", "protocol_id")

EDGE_CASES_BY_COLUMN = {
    "ts": [
        "",
        "2025-06-28",
        "2025-06-27 10:00",
        "2025-06-27T24:00:00Z",
        "2025-02-30",
        "2025-07-01",
        "2025-06-2٧",
    ],
    "pool_old": ["", "0x", "0xAB", "0xab-x", "x-0xAb", "ab", "0XAB", "-", "a-b-0xab"],
}
EDGE_CASES_BY_TYPE = {
    STRING: ["", " ", "Aurvane ", "AURVANE", "ß", "🙂", "\uffff", 'a"b', "a\r\nb"],
    DOUBLE: [0.0, -0.0, -1.0, -100.0, 1000.0, 1000.0000001, 1e5, 1e15, 1e-9],
    STRING_ARRAY: [[], [None], ["0xAa", "0xaa"], ["", "É", None]],
}


def _maybe_corrupt(value: object, field: StructField, rng: random.Random) -> object:
    choices = EDGE_CASES_BY_COLUMN.get(field.name) or EDGE_CASES_BY_TYPE.get(
        field.dataType
    )
    return (
        rng.choice([None, *choices])
        if choices and field.name not in ID_COLUMNS and rng.random() < 0.1
        else value
    )


def write_edge_case_tables(source_dir: str, data_dir: str) -> str:
    """Copy the tables, injecting nulls, boundary values and duplicates, and shuffle the rows across several files."""
    rng = random.Random(6)
    for table, schema in INPUT_TABLES.items():
        rows = pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()
        if table in CORRUPTED_TABLES:
            rows = [
                {
                    field.name: _maybe_corrupt(row[field.name], field, rng)
                    for field in schema
                }
                for row in rows
            ]
        if table in DEDUP_KEYS:
            rows_by_key = {
                tuple(row[name] for name in DEDUP_KEYS[table]): row for row in rows
            }
            rows = [
                row
                for row in rows_by_key.values()
                for _ in range(rng.choice([1] * 18 + [2, 3]))
            ]
        rng.shuffle(rows)
        for part in range(3):
            append_rows(data_dir, table, rows[part::3])
    return data_dir
