"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014).

The edge count never grows, and the iteration count is polylogarithmic in graph size regardless of
diameter. Each step is an aggregation and a join, so no task holds a node's adjacency list in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    when,
)

from yieldmart.operators.joins import join_lookup
from yieldmart.sinks.scratch import ScratchSpace, materialize


def _min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key_alias)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest lower neighbour, if it has one."""
    return join_lookup(edges, _min_neighbours(edges, "low"), "low", "left").select(
        "high",
        coalesce("smallest", "low").alias("low"),
        col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour and reconnect its other lower neighbours to that one."""
    needs_relink = col("low") != col("smallest")
    return join_lookup(edges, _min_neighbours(edges, "high"), "high").select(
        when(needs_relink, col("low")).otherwise(col("high")).alias("high"),
        col("smallest").alias("low"),
        (col("moved") | needs_relink).alias("moved"),
    )


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Roots have no row."""
    edges = input_edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    with ScratchSpace(input_edges.sparkSession, "components") as scratch:
        edges, metrics = scratch.keep_measured(edges, moved=count("*"))
        while metrics["moved"]:
            next_edges = (
                _small_star(_large_star(edges))
                .groupBy("high", "low")
                .agg(bool_or("moved").alias("moved"))
            )
            edges, metrics = scratch.keep_measured(next_edges, moved=count_if("moved"))
        return materialize(
            edges.select(col("high").alias("node"), col("low").alias("root")),
            "components",
        )
