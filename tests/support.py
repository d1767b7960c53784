"""Helpers for building small input tables and for comparing results."""

from __future__ import annotations

import json
import math
import os
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from yieldmart.schemas import INPUT_TABLES

FETCHED_AT = datetime(2025, 7, 7, 6, tzinfo=UTC)


def sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{path / '*' if path.is_dir() else path}')"
            )
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so that floating-point rounding does not affect the order."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    float_indices = [
        index
        for index, column in enumerate(columns)
        if pa.types.is_floating(column.type)
    ]

    def sort_key(row: tuple) -> tuple:
        exact_key = repr(
            [value for index, value in enumerate(row) if index not in float_indices]
        )
        return exact_key, [
            -math.inf if row[index] is None else row[index] for index in float_indices
        ]

    return sorted(
        zip(*[column.to_pylist() for column in columns], strict=True), key=sort_key
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that both inputs have the same columns and rows, ignoring row order."""
    left = actual.toArrow()
    right = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert (
        left.column_names == right.column_names
    ), f"{left.column_names} != {right.column_names}"
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows, expected {right.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(left), _sorted_rows(right), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls last."""
    items = [
        row[0] if len(row) == 1 else tuple(row)
        for row in df.select(*(columns or ["*"])).collect()
    ]
    return sorted(
        items,
        key=lambda item: [
            (part is None, part) for part in (item if type(item) is tuple else [item])
        ],
    )


def list_parquet_files(directory: object) -> set[Path]:
    return {path for path in Path(directory).rglob("*.parquet") if path.is_file()}


def read_report(out_dir: str, job: str) -> dict:
    return json.loads(Path(out_dir, "reports", f"{job}.json").read_text())


def append_rows(data_dir: str, table: str, rows: Iterable[Mapping]) -> None:
    """Append rows to an input table as a new Parquet file. Missing columns default to null."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table]))
    # Write under a name that Spark ignores, then rename, so a running stream never reads a partial file.
    temp_path = table_dir / "_draft"
    pq.write_table(arrow_table, temp_path)
    temp_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def make_point(
    pool_id: str, ts: str | None, tvl_usd: float | None = 1.0, **columns: object
) -> dict:
    return {
        "pool_id": pool_id,
        "ts": ts,
        "tvl_usd": tvl_usd,
        "fetched_at": FETCHED_AT,
        **columns,
    }


def pool(pool_id: str, **columns: object) -> dict:
    labels = {"protocol_slug": "alpha", "chain": "Main", "symbol": "A-B"}
    return {
        "pool": pool_id,
        **labels,
        "ts": "2025-06-30",
        "pool_old": "0xAB",
        **columns,
    }


def record(pool_id: str | None, **fields: object) -> dict:
    return {
        "pool": pool_id,
        "project": "alpha",
        "chain": "Main",
        "symbol": "A-B",
        "pool_old": "0xAB",
        **fields,
    }


def make_response(
    response_id: int, data: object, pool_id: str | None = None, status: str = "success"
) -> dict:
    body = json.dumps({"status": status, "data": data})
    return {
        "response_id": response_id,
        "pool_id": pool_id,
        "fetched_at": FETCHED_AT,
        "body": body,
    }


def make_chart_response(
    response_id: int, pool_id: str, *points: tuple[str | None, float | None]
) -> dict:
    return make_response(
        response_id, [{"timestamp": ts, "tvlUsd": tvl} for ts, tvl in points], pool_id
    )
