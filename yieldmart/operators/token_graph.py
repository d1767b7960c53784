"""Graph metrics for tokens connected by shared pools.

A token-to-token edge list would grow quadratically with the size of a pool's token list. The graph is
therefore stored as *holdings*, a bipartite pool-token edge list, and values propagate from tokens to
pools and back.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bit_xor,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from yieldmart.functions.values import total, without_nulls
from yieldmart.operators.facts import pool_dimension
from yieldmart.operators.joins import join_lookup
from yieldmart.operators.ordering import sort_globally
from yieldmart.operators.paths import compute_shortest_distances
from yieldmart.schemas import TOKEN_LIST_COLUMNS
from yieldmart.session import run_concurrently
from yieldmart.sinks.scratch import ScratchSpace, materialize

TOKEN_KEY = ["chain", "token"]

# A token's PageRank is the base score plus the damped sum of its neighbours' contributions.
BASE_SCORE = 0.15
DAMPING_FACTOR = 0.85
# Iterations between checkpoints reuse the holdings shuffles, but each one doubles the query plan size.
CHECKPOINT_INTERVAL = 2


def token_set(column: str) -> Column:
    """Return the non-null addresses in a token list, lowercased, deduplicated and sorted."""
    return sort_array(
        array_distinct(transform(without_nulls(column), lambda token: lower(token)))
    )


def _get_pools_with_chain(listing: DataFrame, *attributes: str) -> DataFrame:
    return pool_dimension(
        listing.filter(col("chain").isNotNull()), "chain", *attributes
    )


def compute_token_exposure(listing: DataFrame) -> DataFrame:
    """Count pools holding or rewarding each token, and split positive pool TVL equally among underlying tokens."""
    token_lists = posexplode(
        array(*[token_set(name) for name in TOKEN_LIST_COLUMNS])
    ).alias("list", "tokens")
    is_underlying = col("list") == TOKEN_LIST_COLUMNS.index("underlying_tokens")
    tokens = (
        _get_pools_with_chain(listing, "protocol_slug", "tvl_usd", *TOKEN_LIST_COLUMNS)
        .select("chain", "protocol_slug", "tvl_usd", token_lists)
        .withColumn("share", try_divide("tvl_usd", array_size("tokens")))
        .withColumn("token", explode("tokens"))
    )
    return tokens.groupBy(*TOKEN_KEY).agg(
        count_if(is_underlying).alias("pool_count"),
        count_if(~is_underlying).alias("reward_pool_count"),
        count_distinct(when(is_underlying, col("protocol_slug"))).alias(
            "protocol_count"
        ),
        total("share", where=is_underlying & (col("share") > 0)).alias("tvl_usd"),
    )


def _build_basket_holdings(listing: DataFrame) -> DataFrame:
    """Return one row per token in each ``basket`` (a distinct token set on a chain), with its pool count."""
    pools = _get_pools_with_chain(listing, "underlying_tokens")
    baskets = pools.groupBy(
        "chain", token_set("underlying_tokens").alias("tokens")
    ).agg(count("*").alias("pools"))
    indexed_baskets = baskets.withColumns(
        {"basket": monotonically_increasing_id(), "size": array_size("tokens")}
    )
    return indexed_baskets.select(
        "basket", "size", "pools", "chain", explode("tokens").alias("token")
    )


def compute_hops_to_hub(listing: DataFrame) -> DataFrame:
    """Compute the fewest pool hops from each token to its chain's most widely held token; null if unreachable."""
    with ScratchSpace(listing.sparkSession, "hops") as scratch:
        holdings = scratch.keep(_build_basket_holdings(listing))
        pool_counts = holdings.groupBy(*TOKEN_KEY).agg(F.sum("pools").alias("pools"))
        # Tokens and baskets are nodes in the same graph, so tokens get negative IDs to avoid collisions.
        tokens = scratch.keep(
            pool_counts.withColumn("node", -1 - monotonically_increasing_id())
        )
        hub_token = min_by(struct("token", "node"), struct(-col("pools"), "token"))
        hubs = scratch.keep(tokens.groupBy("chain").agg(hub_token.alias("hub")))
        edges = join_lookup(holdings.filter(col("size") > 1), tokens, TOKEN_KEY).select(
            "basket", "node"
        )
        distances = tokens.join(
            compute_shortest_distances(hubs.select("hub.node"), edges, scratch),
            "node",
            "left",
        )
        hub_columns = [
            col("hub.token").alias("hub_token"),
            (col("distance") / 2).cast("int").alias("hops"),
        ]
        return materialize(
            join_lookup(distances, hubs, "chain").select(*TOKEN_KEY, *hub_columns),
            "hops",
        )


def _with_shuffle_join_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. A broadcast would send ``df`` through the driver on every iteration."""
    return df.hint("merge")


def _count_neighbours(holdings: DataFrame, members: DataFrame) -> DataFrame:
    """Count each node's ``neighbours`` exactly by ORing the membership bitmaps of its baskets."""
    bitmaps = members.groupBy(
        "basket", bitmap_bucket_number("number").alias("bucket")
    ).agg(bitmap_construct_agg(bitmap_bit_position("number")).alias("bitmap"))
    grouped = join_lookup(
        holdings.select("node", "basket"), _with_shuffle_join_hint(bitmaps), "basket"
    ).groupBy("node", "bucket")
    bucket_counts = grouped.agg(bitmap_count(bitmap_or_agg("bitmap")).alias("met"))
    return bucket_counts.groupBy("node").agg((F.sum("met") - 1).alias("neighbours"))


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    """Yield extrapolation weights for an iteration with real eigenvalues within ``spectral_radius`` of zero."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight


def _compute_pagerank(
    holdings: DataFrame, scratch: ScratchSpace, tolerance: float
) -> DataFrame:
    """Compute the PageRank of each ``node`` with Chebyshev acceleration (Golub and Varga, 1961).

    Iteration stops when the maximum residual is at most ``tolerance * BASE_SCORE``, which bounds each
    score's relative error by ``tolerance``.
    """
    nodes = holdings.groupBy("node").agg(
        F.sum("pools").alias("own_pools"),
        F.sum(col("pools") * (col("size") - 1)).alias("strength"),
    )
    nodes = scratch.keep(nodes.withColumns({"score": lit(1.0), "previous": lit(1.0)}))

    # Each token sends score / weighted degree to its pools and receives their totals minus its own contribution.
    score = col("score")
    previous_score = col("previous")
    contribution = score / col("strength")
    basket_inflow = F.sum(col("tokens") * contribution).alias("paid_in")
    node_inflow = F.sum(col("pools") * col("paid_in")).alias("drawn")
    new_score = BASE_SCORE + DAMPING_FACTOR * (
        col("drawn") - col("own_pools") * contribution
    )
    residual = F.abs(new_score - score)
    weights = _chebyshev_weights(DAMPING_FACTOR)
    while True:
        for weight in islice(weights, CHECKPOINT_INTERVAL):
            baskets = (
                join_lookup(holdings, _with_shuffle_join_hint(nodes), "node")
                .groupBy("basket")
                .agg(basket_inflow)
            )
            inflows = (
                join_lookup(holdings, _with_shuffle_join_hint(baskets), "basket")
                .groupBy("node")
                .agg(node_inflow)
            )
            updates = {
                "score": previous_score + weight * (new_score - previous_score),
                "previous": score,
                "residual": residual,
            }
            nodes = (
                inflows.join(_with_shuffle_join_hint(nodes), "node")
                .withColumns(updates)
                .drop("drawn")
            )
        nodes, metrics = scratch.keep_measured(nodes, residual=F.max("residual"))
        if (metrics["residual"] or 0) <= tolerance * BASE_SCORE:
            return nodes.select("node", previous_score.alias("score"))


def centrality(listing: DataFrame, tolerance: float = 0.009) -> DataFrame:
    """Compute each token's degree (``neighbours``) and its PageRank ``score``, weighted by shared pools.

    Tokens that belong to exactly the same baskets are equivalent and are collapsed into one node. This
    shrinks the long token lists of index pools, whose tokens mostly appear nowhere else. In a node's
    holdings, ``tokens`` is the number of tokens the node represents.
    """
    with ScratchSpace(listing.sparkSession, "centrality") as scratch:
        token_holdings = scratch.keep(_build_basket_holdings(listing))
        is_multi_token = col("size") > 1
        # The node ID is a 128-bit hash of its basket set. Tokens found only in single-token baskets get an empty ID.
        basket_hashes = [
            bit_xor(when(is_multi_token, xxhash64("basket", lit(seed))))
            for seed in (1, 2)
        ]
        node_id = concat_ws(":", *map(F.hex, basket_hashes))
        largest_basket = F.max(struct("size", "basket"))
        token_nodes = token_holdings.groupBy(*TOKEN_KEY).agg(
            node_id.alias("node"), largest_basket.alias("largest")
        )
        # Indexing in this order packs each basket's tokens into few bitmap buckets.
        indexed_tokens = sort_globally(token_nodes, "chain", "largest").withColumn(
            "number", monotonically_increasing_id() + 1
        )
        tokens = scratch.keep(indexed_tokens.drop("largest"))
        members = join_lookup(
            token_holdings.filter(is_multi_token),
            _with_shuffle_join_hint(tokens),
            TOKEN_KEY,
        )
        holdings = scratch.keep(
            members.groupBy("basket", "size", "pools", "node").agg(
                count("*").alias("tokens")
            )
        )
        neighbour_counts, scores = run_concurrently(
            listing.sparkSession,
            lambda: scratch.keep(_count_neighbours(holdings, members)),
            lambda: _compute_pagerank(holdings, scratch, tolerance),
        )
        node_metrics = neighbour_counts.join(_with_shuffle_join_hint(scores), "node")
        token_metrics = join_lookup(
            tokens, _with_shuffle_join_hint(node_metrics), "node", "left"
        ).drop("node", "number")
        return materialize(
            token_metrics.fillna({"neighbours": 0, "score": BASE_SCORE}), "centrality"
        )
