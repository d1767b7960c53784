"""Helpers for naming columns and avoiding repeated evaluation of expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    return col(column) if isinstance(column, str) else column


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots and backticks are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Append ``_`` to duplicate names until they are unique, comparing case-insensitively as Spark does."""
    unique_names: dict[str, str] = {}
    for name in names:
        while name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())


def with_expensive_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are expensive to evaluate, such as parsed JSON.

    With ``withColumns``, Catalyst inlines an expression into every filter that references it. The
    output of a single-row generator is never inlined, so each expression is evaluated once per row.
    """
    for name, column in columns.items():
        df = df.withColumn(name, explode(array(column)))
    return df


def record(**fields: object) -> Column:
    """Build a struct from the given fields, treating non-Column values as literals."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])
