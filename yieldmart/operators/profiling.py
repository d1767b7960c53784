"""Schema-driven summary statistics and data profiling for arbitrary tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_sort,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    stddev_samp,
    when,
)
from pyspark.sql.types import ArrayType, DataType, NumericType, StringType, StructField

from yieldmart.functions.columns import named, record
from yieldmart.functions.values import (
    canonicalize,
    count_distinct_with_null,
    percent,
    total,
)
from yieldmart.operators.medians import exact_medians
from yieldmart.operators.ordering import top_n_per_key
from yieldmart.schemas import MEASURES, TOKEN_LIST_COLUMNS

YIELD_COLUMNS = tuple(measure for measure in MEASURES if measure != "tvl_usd")


def figures(rows: DataFrame, /, **aggregates: Column) -> dict:
    """Evaluate aggregates over the whole DataFrame in one pass and return them as a dict."""
    return (
        rows.agg(*[agg_expr.alias(name) for name, agg_expr in aggregates.items()])
        .first()
        .asDict(recursive=True)
    )


def aggregate_to_rows(rows: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Evaluate structs of aggregates in a single pass and return one row per struct."""
    return rows.agg(array(*agg_structs).alias("figures")).select(inline("figures"))


def null_counts(columns: Iterable[str]) -> Column:
    """Build an aggregate expression that returns a struct of null counts per column."""
    return record(**{name: count_if(named(name).isNull()) for name in columns})


def null_profile(rows: DataFrame) -> DataFrame:
    """Return the count and percentage of nulls in each column."""
    agg_structs = [
        record(
            column_name=name,
            row_count=count("*"),
            null_count=count_if(named(name).isNull()),
        )
        for name in rows.columns
    ]
    return aggregate_to_rows(rows, agg_structs).withColumn(
        "null_pct", percent("null_count", "row_count")
    )


def _column_aggregates(field: StructField) -> Mapping[str, Column]:
    column = named(field.name)
    match field.dataType:
        case ArrayType():
            return {
                "avg_count": avg(array_size(column)),
                "max_count": F.max(array_size(column)),
            }
        case NumericType():
            return {"sum": total(column.cast("double")), "mean": avg(column)}
    return {"unique": count_distinct_with_null(canonicalize(field))}


def schema_summary(rows: DataFrame) -> DataFrame:
    """Summarize columns by type: sizes for arrays, sums and means for numerics, otherwise distinct counts."""
    stats_by_column = {"*": {"rows": count("*"), "columns": lit(len(rows.columns))}}
    stats_by_column.update(
        {field.name: _column_aggregates(field) for field in rows.schema}
    )
    agg_structs = [
        record(column_name=name, stat=stat, value=agg_expr.cast("double"))
        for name, column_stats in stats_by_column.items()
        for stat, agg_expr in column_stats.items()
    ]
    return aggregate_to_rows(rows, agg_structs)


def _unpivot_values(
    rows: DataFrame, source_type: type[DataType], target_type: str
) -> DataFrame:
    """Unpivot all columns of ``source_type`` into ``column_name`` and ``value``, dropping nulls."""
    column_structs = [
        record(column_name=field.name, value=named(field.name).cast(target_type))
        for field in rows.schema
        if isinstance(field.dataType, source_type)
    ]
    unpivoted = rows.select(
        inline(
            array(*column_structs).cast(
                f"array<struct<column_name:string,value:{target_type}>>"
            )
        )
    )
    return unpivoted.filter(col("column_name").isNotNull() & col("value").isNotNull())


def numeric_profile(rows: DataFrame) -> DataFrame:
    """Return the count, min, max, mean, exact median and sample standard deviation of each numeric column."""
    values = _unpivot_values(rows, NumericType, "double")
    stats = values.groupBy("column_name").agg(
        count("*").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
    )
    profile = stats.join(exact_medians(values, "column_name"), "column_name")
    return profile.select(
        "column_name", "value_count", "min_value", "max_value", "mean", "median", "std"
    )


def categorical_profile(rows: DataFrame, list_up_to: int = 10) -> DataFrame:
    """Return each string column's exact distinct count, and its values if there are at most ``list_up_to``."""
    distinct_values = _unpivot_values(rows, StringType, "string").distinct()
    names = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    columns = rows.sparkSession.range(1).select(
        explode(lit(names).cast("array<string>")).alias("column_name")
    )
    counts = distinct_values.groupBy("column_name").agg(count("*").alias("values"))
    first_values = top_n_per_key(
        distinct_values, ["column_name"], ["value"], list_up_to
    ).drop("position")
    combined = columns.unionByName(counts, allowMissingColumns=True).unionByName(
        first_values, allowMissingColumns=True
    )
    return combined.groupBy("column_name").agg(
        total("values").alias("distinct_values"),
        when(total("values") <= list_up_to, array_sort(collect_list("value"))).alias(
            "value_list"
        ),
    )


def copies(rows: DataFrame, ignoring: Sequence[str] = ()) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``. Nulls compare as equal."""
    group_columns = [
        canonicalize(field).alias(field.name)
        for field in rows.schema
        if field.name not in ignoring
    ]
    return rows.groupBy(*group_columns).agg(count("*").alias("copies"))


def find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], ignoring: Sequence[str] = ()
) -> DataFrame:
    """Return keys that occur in multiple rows. ``distinct_rows`` is 1 when the rows are exact duplicates."""
    grouped = copies(rows, ignoring).groupBy(*keys)
    key_counts = grouped.agg(
        F.sum("copies").alias("row_count"), count("*").alias("distinct_rows")
    )
    return key_counts.filter(col("row_count") > 1)


def dimension_summary(dimension: DataFrame) -> DataFrame:
    """Summarize a pool dimension in one row: row and distinct counts, token list sizes, total TVL and mean APYs."""
    distinct_count_columns = ("protocol_slug", "chain", "symbol", "ts", "pool_old")
    return dimension.agg(
        count("*").alias("total_pools"),
        *[
            count_distinct_with_null(name).alias(f"{name}_unique")
            for name in distinct_count_columns
        ],
        *[
            avg(array_size(name)).alias(f"{name}_avg_count")
            for name in TOKEN_LIST_COLUMNS
        ],
        total("tvl_usd").alias("tvl_usd_sum"),
        *[avg(name).alias(f"{name}_mean") for name in YIELD_COLUMNS],
    )


def fact_summary(facts: DataFrame) -> DataFrame:
    """Summarize a fact table in one row: row and pool counts, date range, total TVL and mean APYs."""
    return facts.agg(
        count("*").alias("total_records"),
        count_distinct("pool_id").alias("unique_pools"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        total("tvl_usd").alias("tvl_usd_sum"),
        *[avg(name).alias(f"{name}_mean") for name in YIELD_COLUMNS],
    )
