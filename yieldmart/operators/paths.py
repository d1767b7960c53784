"""Multi-source shortest distances in an undirected graph, optimized for long unbranched paths.

Chains of degree-2 nodes are compressed by pointer doubling, in a number of iterations logarithmic in the
chain length. The search then runs on the remaining nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, count_if, expr, lit

from yieldmart.operators.joins import join_lookup, union_by_name
from yieldmart.sinks.scratch import ScratchSpace

CHECKPOINT_INTERVAL = 4


def _compress_paths(
    sources: DataFrame, edges: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """For each edge leaving ``tail``, return the first terminal node ``end`` and the path ``length``.

    A node is terminal if it is a source or its degree is not 2. Until one is reached, ``beyond`` holds
    the next node after ``end``.
    """
    directed_edges = edges.toDF("tail", "head").union(
        edges.select(*reversed(edges.columns))
    )
    node_stats = directed_edges.groupBy("head").agg(
        count("*").alias("degree"), bit_xor("tail").alias("both")
    )
    interior_nodes = node_stats.filter(col("degree") == 2).join(
        sources.toDF("head"), "head", "anti"
    )
    next_node = col("both").bitwiseXOR(col("tail")).alias("beyond")
    paths = join_lookup(directed_edges, interior_nodes, "head", "left").select(
        "tail",
        "head",
        col("head").alias("end"),
        next_node,
        lit(1).cast("long").alias("length"),
    )
    completed_paths = []
    is_open = col("beyond").isNotNull()
    while True:
        paths, metrics = scratch.keep_measured(paths, open=count("beyond"))
        completed_paths.append(paths.filter(~is_open))
        # If no path completed in this iteration, the remaining ones are cycles that contain no source.
        if metrics["open"] in (0, metrics["rows"]):
            return union_by_name(completed_paths).select("tail", "end", "length")
        next_paths = union_by_name([*completed_paths[:-1], paths]).toDF(
            "end", "beyond", "next_end", "next_beyond", "more"
        )
        extended_paths = paths.filter(is_open).join(next_paths, ["end", "beyond"])
        paths = extended_paths.select(
            "tail", "head", "next_end", "next_beyond", expr("length + more")
        ).toDF(*paths.columns)


def compute_shortest_distances(
    sources: DataFrame, edges: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Compute the ``distance`` from the nearest source to each reachable ``node``, with no depth limit.

    Node ids must be integers. ``sources`` has one column and ``edges`` has two, with no duplicate edges. The
    result reads from tables in ``scratch``, so it must be consumed before they are cleaned up.
    """
    compressed_paths = _compress_paths(sources, edges, scratch)
    min_distance = F.min("distance").alias("distance")
    next_distance = (col("distance") + col("length")).alias("distance")

    def relax_edges(distances: DataFrame, src_col: str, dst_col: str) -> DataFrame:
        joined_df = join_lookup(
            compressed_paths, distances.withColumnRenamed("node", src_col), src_col
        )
        return (
            joined_df.select(col(dst_col).alias("node"), next_distance)
            .groupBy("node")
            .agg(min_distance)
        )

    distances = frontier = sources.toDF("node").withColumn(
        "distance", lit(0).cast("long")
    )
    while True:
        hop_distances = [relax_edges(frontier, "tail", "end")]
        for _ in range(CHECKPOINT_INTERVAL - 1):
            hop_distances.append(relax_edges(hop_distances[-1], "tail", "end"))
        # Only nodes whose distance improved in the last hop still need to propagate it.
        propagated = union_by_name([distances, *hop_distances[:-1]]).withColumn(
            "passed_on", col("distance")
        )
        by_node = propagated.unionByName(
            hop_distances[-1], allowMissingColumns=True
        ).groupBy("node")
        is_improved = ~F.min("distance").eqNullSafe(F.min("passed_on"))
        state, metrics = scratch.keep_measured(
            by_node.agg(min_distance, is_improved.alias("is_new")),
            new=count_if("is_new"),
        )
        distances, frontier = state.drop("is_new"), state.filter("is_new").drop(
            "is_new"
        )
        if not metrics["new"]:
            return (
                distances.union(relax_edges(distances, "end", "tail"))
                .groupBy("node")
                .agg(min_distance)
            )
