"""Entity resolution for pools, based on the contract addresses in their legacy ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, octet_length, when, zeroifnull

from yieldmart.functions.columns import with_expensive_columns
from yieldmart.functions.ids import extract_address, binary_to_hex, clean_id
from yieldmart.operators.components import connected_components
from yieldmart.operators.joins import join_lookup, count_rows_by_key


def audit_legacy_ids(listing: DataFrame) -> DataFrame:
    """Return each pool's cleaned legacy id and ``status``: ``missing``, ``bad``, or ``ok`` if it has an address."""
    pools = with_expensive_columns(
        listing.select("pool", "pool_old").distinct(),
        binary=extract_address("pool_old"),
    )
    status = (
        when(col("pool_old").isNull(), "missing")
        .when(col("binary").isNull(), "bad")
        .otherwise("ok")
    )
    parsed_ids = pools.select(
        "pool",
        clean_id("pool_old").alias("pool_old_clean"),
        status.alias("status"),
        binary_to_hex("binary").alias("address"),
        octet_length("binary").alias("address_bytes"),
    )
    address_counts = count_rows_by_key(parsed_ids, "address", "sharing_pools")
    return join_lookup(parsed_ids, address_counts, "address", "left").select(
        *parsed_ids.columns, "sharing_pools"
    )


def build_identity_groups(listings: DataFrame) -> DataFrame:
    """Group pools that are linked, directly or transitively, by a shared address on the same chain.

    ``listings`` may contain multiple versions of each pool. ``group_id`` is the smallest pool id in the group.
    """
    pool_versions = with_expensive_columns(
        listings.select("pool", "chain", "pool_old").distinct(),
        address=extract_address("pool_old"),
    )
    contracts = pool_versions.filter(
        col("chain").isNotNull() & (octet_length("address") > 0)
    )
    # Link each pool to one anchor pool per contract to avoid generating all pairwise edges.
    anchors = contracts.groupBy("chain", "address").agg(
        F.min("pool").alias("anchor"), count("*").alias("holders")
    )
    edges = join_lookup(
        contracts, anchors.filter(col("holders") > 1), ["chain", "address"]
    )
    components = connected_components(edges, "pool", "anchor").toDF("pool", "group_id")

    pools = listings.select("pool").distinct().join(components, "pool", "left")
    pool_groups = pools.withColumn("group_id", coalesce("group_id", "pool"))
    with_counts = join_lookup(
        pool_groups,
        count_rows_by_key(components, "group_id", "others"),
        "group_id",
        "left",
    )
    return with_counts.select(
        "pool", "group_id", (zeroifnull("others") + 1).alias("group_size")
    )
