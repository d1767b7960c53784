"""File readers and writers. Each ``save_`` function overwrites a dataset and returns it read back from storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from yieldmart.sources.tables import require_path

Saver = Callable[[DataFrame, str], DataFrame]

# RFC 4180 without whitespace trimming: quotes are doubled, null is an empty field and an empty string is "".
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the row count and ``metrics`` during the write, avoiding a second pass.

    Write the returned DataFrame unchanged, then read the metrics from ``Observation.get``.
    """
    observation = Observation()
    aggregates = [
        metric.alias(name) for name, metric in {"rows": count("*"), **metrics}.items()
    ]
    return rows.observe(observation, *aggregates), observation


def save_parquet(
    rows: DataFrame, path: str, partition_by: list[str] | None = None
) -> DataFrame:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def load_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files in the format written by :func:`save_csv`.

    By default Spark reads both an empty field and ``""`` as null. Setting ``nullValue`` to a sentinel that
    never occurs in the data preserves ``""`` as an empty string.
    """
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.option("nullValue", uuid.uuid4().hex).csv(require_path(spark, path))


def save_csv(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return load_csv(rows.sparkSession, path, rows.schema)


def load_json(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    arrays: bool = False,
) -> DataFrame:
    """Read JSON Lines files or, with ``arrays``, files that each contain one JSON array of records."""
    reader = spark.read.options(**JSON_OPTIONS, multiLine=arrays, mode="FAILFAST")
    return reader.json(require_path(spark, path), schema)


def save_json(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as JSON Lines, including null fields."""
    rows.write.mode("overwrite").options(**JSON_OPTIONS).json(path)
    return load_json(rows.sparkSession, path, rows.schema)


def save_gzipped_json(rows: DataFrame, path: str) -> DataFrame:
    """Write the same format as :func:`save_json`, compressed as ``.json.gz`` files."""
    rows.write.mode("overwrite").options(**JSON_OPTIONS).json(path, compression="gzip")
    return load_json(rows.sparkSession, path, rows.schema)


def save_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame with a single string column as text files."""
    lines.write.mode("overwrite").text(path)
    return lines.sparkSession.read.text(path).toDF(*lines.columns)
