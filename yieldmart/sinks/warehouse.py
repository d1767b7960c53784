"""Conversion of tables to the format a SQL warehouse loads: flat rows and a table definition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StructField,
    StructType,
)

from yieldmart.functions.columns import named
from yieldmart.functions.ids import binary_to_hex
from yieldmart.functions.values import filled_json
from yieldmart.sinks.files import JSON_OPTIONS

# Maps Spark types to warehouse column types. All other types, including arrays, are loaded as varchar.
WAREHOUSE_TYPES = {
    "string": "varchar",
    "double": "double",
    "bigint": "bigint",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "timestamp",
    "timestamp_ntz": "timestamp",
    "binary": "varbinary",
}


def warehouse_type(data_type: DataType) -> str:
    return WAREHOUSE_TYPES.get(data_type.simpleString(), "varchar")


def build_table_definition(name: str, schema: StructType) -> dict:
    columns = [
        {"name": field.name, "type": warehouse_type(field.dataType), "nullable": True}
        for field in schema
    ]
    return {"table": name, "columns": columns}


def _serialize_column(field: StructField) -> Column:
    column = named(field.name)
    match field.dataType:
        case BinaryType():
            return binary_to_hex(column)
        case ArrayType():
            return filled_json(column)
        case MapType() | StructType():
            return to_json(column)
    return column


def to_warehouse_rows(df: DataFrame) -> DataFrame:
    """Serialize binary columns as ``0x`` hex and nested columns as JSON strings. Empty arrays become null."""
    return df.select(
        *[_serialize_column(field).alias(field.name) for field in df.schema]
    )


def to_insert_json_lines(df: DataFrame) -> DataFrame:
    """Serialize each row as one JSON ``line``, including null fields, for a warehouse insert payload."""
    return to_warehouse_rows(df).select(
        to_json(struct("*"), JSON_OPTIONS).alias("line")
    )
