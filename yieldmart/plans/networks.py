"""Graph reports on pools and tokens: shared contracts, exposure, routes and centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yieldmart.jobs import job
from yieldmart.operators import token_graph
from yieldmart.operators.identity import build_identity_groups
from yieldmart.sources.tables import read_all_listings, read_table


@job
def pool_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pool IDs into connected components, linking pools that ever shared an address on the same chain."""
    return build_identity_groups(read_all_listings(spark, data_dir))


@job
def token_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each token's TVL exposure and the pools that hold it or pay it as a reward."""
    return token_graph.compute_token_exposure(read_table(spark, data_dir, "pools"))


@job
def token_route_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of pool hops from each token to its chain's hub (most held) token."""
    return token_graph.compute_hops_to_hub(read_table(spark, data_dir, "pools"))


@job
def token_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each token's centrality in the graph of tokens that share pools, to within one percent."""
    return token_graph.centrality(read_table(spark, data_dir, "pools"))
