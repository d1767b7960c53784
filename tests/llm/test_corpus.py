"""Tests for the shared join and task helpers, mainly under data skew where one key holds a third of the rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.llm.support import physical_plan
from tests.support import values
from yieldmart.llm.corpus import (
    join_results,
    merge_spans,
    with_group_row_number,
    deduplicate_by_key,
)
from yieldmart.llm.tasks import balanced_ranges, with_mapped_columns


@pytest.fixture
def hot_rows(spark, settings):
    settings(
        **{
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    return spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS name", "sqrt(id) AS load"
    )


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_join_results_uses_skew_join_for_hot_key(spark, hot_rows):
    joined_df = join_results(
        hot_rows,
        col("name"),
        spark.range(2).selectExpr("id AS key", "'found' AS result"),
    )
    assert sum(row.result == "found" for row in joined_df.collect()) == 10_001
    assert "skew=true" in physical_plan(joined_df)


def test_row_numbering_spreads_hot_key_across_partitions(hot_rows):
    numbered_df = with_group_row_number(hot_rows, "name", ["id"], "number")
    assert values(numbered_df.filter("name = 0"), "number") == list(range(10_000))
    assert max_partition_rows(numbered_df.filter("number >= 0")) < 2_000


def test_deduplicates_before_shuffle(hot_rows):
    deduped_df = deduplicate_by_key(hot_rows, "name")
    assert len(deduped_df.collect()) == 20_001
    assert "Partial" in physical_plan(deduped_df)


def test_merges_adjacent_and_nested_spans(spark):
    spans_df = spark.createDataFrame(
        [(1, 0, 9), (1, 2, 3), (1, 9, 12), (1, 13, 14), (1, 13, 14)],
        ["key", "start", "end"],
    )
    assert list(map(tuple, merge_spans(spans_df, "spans").first().spans)) == [
        (0, 12),
        (13, 14),
    ]


def test_balanced_ranges_cover_all_rows_and_exceed_budget_by_at_most_one_row():
    sizes = np.array([0, 5, 5, 5, 90, 0, 1, 7, 7, 7, 0])
    ranges = list(balanced_ranges(sizes, 12))
    assert [i for start, stop in ranges for i in range(start, stop)] == list(
        range(len(sizes))
    )
    assert all(sizes[start : stop - 1].sum() <= 12 for start, stop in ranges)
    assert list(balanced_ranges(sizes[:0], 12)) == []


def test_with_mapped_columns_preserves_columns_of_any_type(spark):
    passthrough_exprs = [
        "map('a', array(1, null)) AS m",
        "timestamp_micros(1) AS t",
        "null AS n",
        "struct(1.50 AS x) AS s",
    ]
    df = spark.range(2).selectExpr("string(id) AS text", *passthrough_exprs)
    mapped_df = with_mapped_columns(
        df, [col("text")], lambda texts: [texts], "copy string"
    )
    assert mapped_df.collect() == df.withColumn("copy", col("text")).collect()
