"""Table schema definitions and schema validation helpers."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from yieldmart.errors import SchemaMismatchError

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
DOUBLE = DoubleType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()

MEASURES = ("tvl_usd", "apy", "apy_base", "apy_reward")
TOKEN_LIST_COLUMNS = ("underlying_tokens", "reward_tokens")
LABEL_COLUMNS = ("protocol_slug", "chain", "symbol")

# All pool attributes in a listing, and the subset used to build facts.
POOL_ATTRIBUTES = (*LABEL_COLUMNS, *TOKEN_LIST_COLUMNS, "ts", *MEASURES, "pool_old")
FACT_ATTRIBUTES = (*LABEL_COLUMNS, "pool_old")


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable columns. Columns that override one in ``base`` keep its position."""
    base_types = {field.name: field.dataType for field in base or ()}
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in {**base_types, **columns}.items()
        ]
    )


_MEASURE_FIELDS = dict.fromkeys(MEASURES, DOUBLE)
_LABEL_FIELDS = dict.fromkeys(LABEL_COLUMNS, STRING)
_POOL_STATE_FIELDS = {
    **_LABEL_FIELDS,
    **dict.fromkeys(TOKEN_LIST_COLUMNS, STRING_ARRAY),
    "ts": STRING,
    **_MEASURE_FIELDS,
    "pool_old": STRING,
}
_VALIDITY_FIELDS = {
    "valid_from": DATE,
    "valid_to": DATE,
    "is_current": BOOLEAN,
    "attrib_hash": STRING,
    "is_active": BOOLEAN,
}

LISTING = build_schema(pool=STRING, **_POOL_STATE_FIELDS)
PUBLISHED_LISTING = build_schema(LISTING, **dict.fromkeys(TOKEN_LIST_COLUMNS, STRING))
SERIES = build_schema(pool_id=STRING, ts=STRING, **_MEASURE_FIELDS)
SERIES_JSON = build_schema(timestamp=STRING, **_MEASURE_FIELDS, pool_id=STRING)
POOL_DIMENSION = build_schema(pool_id=STRING, **_POOL_STATE_FIELDS)
POOL_VERSIONS = build_schema(POOL_DIMENSION, **_VALIDITY_FIELDS)
FACTS = build_schema(
    day=DATE, address=BinaryType(), pool_id=STRING, **_LABEL_FIELDS, **_MEASURE_FIELDS
)
PUBLISHED_FACTS = build_schema(FACTS, address=STRING)
STREAMED_FACTS = build_schema(
    day=DATE,
    ts=STRING,
    address=STRING,
    pool_id=STRING,
    **_LABEL_FIELDS,
    **_MEASURE_FIELDS,
)
VERSIONED_FACTS = build_schema(
    day=DATE,
    pool_old_clean=STRING,
    pool_id=STRING,
    **_LABEL_FIELDS,
    **_MEASURE_FIELDS,
    **_VALIDITY_FIELDS,
)
PROTOCOLS = build_schema(
    protocol_id=STRING,
    name=STRING,
    address=STRING,
    symbol=STRING,
    category=STRING,
    chains=STRING_ARRAY,
    slug=STRING,
    tvl=DOUBLE,
    chain_tvls=STRING,
)
FLAT_PROTOCOLS = build_schema(PROTOCOLS, chains=STRING)
UPLOAD_AUDIT = build_schema(day=DATE, row_count=LONG, loaded_at=TIMESTAMP)

# Input tables in a data directory. Each is stored at ``<name>.parquet``, as a single file or a directory.
INPUT_TABLES = {
    "pool_points": build_schema(SERIES, fetched_at=TIMESTAMP),
    "pools": LISTING,
    "pool_snapshots": build_schema(LISTING, snapshot_date=DATE),
    "pool_responses": build_schema(response_id=LONG, fetched_at=TIMESTAMP, body=STRING),
    "chart_responses": build_schema(
        response_id=LONG, pool_id=STRING, fetched_at=TIMESTAMP, body=STRING
    ),
    "protocols": PROTOCOLS,
    "protocol_details": build_schema(slug=STRING, fetched_at=TIMESTAMP, body=STRING),
    "load_log": build_schema(
        load_id=LONG,
        dataset=STRING,
        protocol_slug=STRING,
        target_date=DATE,
        row_count=LONG,
        loaded_at=TIMESTAMP,
    ),
    "inbox_files": build_schema(file_name=STRING, content=STRING),
    "target_projects": build_schema(slug=STRING),
    "base_rates": build_schema(rate_date=DATE, rate=DOUBLE),
}


def column_types(schema: StructType) -> list[tuple[str, str]]:
    """Return (name, type) pairs in column order. Nullability is ignored because Parquet does not preserve it."""
    return [(field.name, field.dataType.simpleString()) for field in schema]


def compare_schemas(actual: StructType, expected: StructType) -> dict:
    """Compare column names, order and types. Return a report entry that includes both schemas on a mismatch."""
    if column_types(actual) == column_types(expected):
        return {"matches": True}
    return {
        "matches": False,
        "expected": expected.simpleString(),
        "actual": actual.simpleString(),
    }


def require_schema(actual: StructType, expected: StructType, dataset: str) -> None:
    """Raise ``SchemaMismatchError`` if the schemas differ, so a job fails before reading or writing ``dataset``."""
    comparison = compare_schemas(actual, expected)
    if not comparison["matches"]:
        raise SchemaMismatchError(
            f"{dataset}: expected {comparison['expected']}, found {comparison['actual']}"
        )
