"""Schema drift handling: cast a stored table back to its declared schema."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, get
from pyspark.sql.types import ArrayType, StructField, StructType

from yieldmart.errors import SchemaMismatchError
from yieldmart.functions.columns import named
from yieldmart.schemas import column_types

log = logging.getLogger(__name__)


def _cast_column(df: DataFrame, field: StructField) -> Column:
    column = named(field.name)
    if isinstance(df.schema[field.name].dataType, ArrayType) and not isinstance(
        field.dataType, ArrayType
    ):
        column = get(column, 0)
    return column.try_cast(field.dataType)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of ``schema``, cast to their declared types.

    If an array is found where a single value is expected, its first element is used. Failed casts yield null.
    """
    return df.select(*[_cast_column(df, field).alias(field.name) for field in schema])


def count_cast_losses(df: DataFrame, schema: StructType) -> dict[str, int]:
    """Count the values per column that :func:`cast_to_schema` would turn into null, omitting zero counts."""
    loss_counts = [
        count_if(named(field.name).isNotNull() & _cast_column(df, field).isNull())
        for field in schema
    ]
    return {
        name: count
        for name, count in zip(schema.names, df.agg(*loss_counts).first(), strict=True)
        if count
    }


def conform_to_schema(df: DataFrame, schema: StructType, dataset: str) -> DataFrame:
    """Cast ``df`` to the declared schema. Raise if a column is missing or a cast would turn values into null."""
    if column_types(df.schema) == column_types(schema):
        return df
    message = (
        f"{dataset}: expected {schema.simpleString()}, found {df.schema.simpleString()}"
    )
    if not set(schema.names) <= set(df.columns):
        raise SchemaMismatchError(message)
    if losses := count_cast_losses(df, schema):
        raise SchemaMismatchError(f"{message}; casting would lose {losses}")
    log.warning("%s; casting", message)
    return cast_to_schema(df, schema)
