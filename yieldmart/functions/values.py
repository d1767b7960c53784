"""Column helpers for predicates, measures, arrays and row hashes."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    array_sort,
    coalesce,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    map_entries,
    md5,
    struct,
    to_json,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, MapType, StructField

from yieldmart.functions.columns import ColumnLike, as_column, named

# APY values (in percent) outside this range are treated as source data errors.
MIN_APY = -100
MAX_APY = 1000

# Measures are exported as fixed-point integers with six decimal places.
FIXED_POINT_SCALE = 1_000_000


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true if any condition is true, treating null as false."""
    return coalesce(reduce(or_, conditions), lit(False))


def is_blank(text: ColumnLike) -> Column:
    """Check whether a string is null or empty."""
    return coalesce(text, lit("")) == ""


def is_plausible_apy(apy: ColumnLike) -> Column:
    return as_column(apy).between(MIN_APY, MAX_APY)


def clamp(value: ColumnLike, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to the given bounds. Null becomes ``lower_bound``."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def fixed_point(measure: ColumnLike, scale: int = FIXED_POINT_SCALE) -> Column:
    """Multiply ``measure`` by ``scale`` and truncate toward zero. Return null on 64-bit overflow."""
    scaled = as_column(measure) * float(scale)
    return when((scaled >= -(2.0**63)) & (scaled < 2.0**63), scaled.try_cast("bigint"))


def total(value: ColumnLike, where: Column | None = None) -> Column:
    """Sum ``value``, optionally filtered by ``where``. Return 0 if there are no values to sum."""
    value = as_column(value)
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def percent(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return try_divide(as_column(numerator) * 100.0, denominator)


def count_distinct_with_null(value: ColumnLike) -> Column:
    """Return the exact distinct count, including null as a value."""
    return count_distinct(value) + (count_if(as_column(value).isNull()) > 0).cast(
        "bigint"
    )


def array_or_empty(items: ColumnLike) -> Column:
    """Coalesce a null array to an empty array."""
    return coalesce(items, array())


def without_nulls(items: ColumnLike) -> Column:
    """Remove null elements from an array. A null array becomes empty."""
    return array_compact(array_or_empty(items))


def filled_json(items: ColumnLike) -> Column:
    """Serialize an array to compact JSON. Return null if the array is null or empty."""
    return when(array_size(items) > 0, to_json(items))


def canonicalize(field: StructField) -> Column:
    """Normalize a column for grouping and hashing, so that equal values have the same representation."""
    column = named(field.name)
    if isinstance(field.dataType, MapType):
        return array_sort(map_entries(column))
    if isinstance(field.dataType, DoubleType):
        return column + 0.0  # Normalize -0.0 to 0.0
    return column


def fingerprint(fields: Iterable[StructField]) -> Column:
    """Compute an MD5 row hash (32 hex digits) over ``fields``.

    Values are serialized as JSON before hashing, which distinguishes null from the empty string and avoids
    collisions caused by delimiters inside values.
    """
    values = struct(*[canonicalize(field).alias(field.name) for field in fields])
    return md5(to_json(values, {"ignoreNullFields": "false"}))
