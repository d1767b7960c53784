"""Balance shards by byte size using longest-processing-time (LPT) scheduling of co-located document groups.

Groups are assigned, largest first, to the least-loaded shard. Equal-sized groups are interchangeable, so running
the heap over a size histogram gives the same loads as assigning groups individually. A corpus of ``n`` bytes has
fewer than ``sqrt(2n)`` distinct sizes, and no group or document is collected to the driver.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length

from yieldmart.functions.columns import ColumnLike, as_column
from yieldmart.llm.corpus import digest, with_group_row_number, text_or_empty
from yieldmart.operators.joins import join_lookup
from yieldmart.sinks.scratch import ScratchSpace, materialize


def plan_shard_allocation(
    histogram: Iterable[tuple[int, int]], shard_count: int
) -> Iterator[list[int]]:
    """Yield per-shard group counts for each ``(size, count)`` entry. Entries must be in descending size order."""
    heap = [(0, shard) for shard in range(shard_count)]
    for size, remaining in histogram:
        allocation = [0] * shard_count
        while remaining:
            # Assigning groups individually would give the least-loaded shard at least an even share of the remainder.
            share = -(-remaining // shard_count)
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + share * size, shard))
            allocation[shard] += share
            remaining -= share
        yield allocation


def _rank_bounds(groups: DataFrame, shard_count: int) -> DataFrame:
    """Return each shard's exclusive upper rank bound for every ``group_size``."""
    histogram = (
        groups.groupBy("group_size")
        .count()
        .toArrow()
        .sort_by([("group_size", "descending")])
    )
    sizes, counts = (column.to_numpy() for column in histogram.columns)
    allocations = plan_shard_allocation(
        zip(map(int, sizes), map(int, counts), strict=True), shard_count
    )
    end_ranks = np.fromiter(allocations, (np.int64, (shard_count,)), len(sizes)).cumsum(
        axis=1
    )
    bounds = pa.ListArray.from_arrays(
        np.arange(len(sizes) + 1) * shard_count, end_ranks.ravel()
    )
    return groups.sparkSession.createDataFrame(
        pa.table({"group_size": sizes, "bounds": bounds})
    )


def assign_shards(
    docs: DataFrame, shard_count: int = 8, together: ColumnLike = "text"
) -> DataFrame:
    """Return a manifest of ``doc_id, size, text_crc32, shard, slot`` with one row per input row.

    ``size`` is the text's UTF-8 byte length plus one for a separator. Rows with the same ``together`` value go to
    the same shard, and slots are numbered from 0 within each shard. The maximum load is within 4/3 of optimal; a
    group larger than the average shard size unavoidably skews its shard.

    Null texts and grouping keys are treated as empty. Size ties are broken by hash, so the result is independent
    of input order. Duplicate rows and null ids each get a slot, empty input returns no rows, and other columns
    are ignored.
    """
    if shard_count < 1:
        raise ValueError("There must be at least one shard.")
    text_bytes = text_or_empty().cast("binary")
    doc_metadata = docs.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        digest(text_or_empty(as_column(together).cast("string"))).alias("group"),
    )
    with ScratchSpace(docs.sparkSession, "shard-groups") as scratch:
        members = scratch.keep(doc_metadata)
        groups = scratch.keep(
            members.groupBy("group").agg(F.sum("size").alias("group_size"))
        )
        ranked = with_group_row_number(groups, "group_size", ["group"], "rank")
        shard = F.size(F.filter("bounds", lambda end: end <= col("rank")))
        assignments = join_lookup(
            ranked, _rank_bounds(groups, shard_count), "group_size"
        ).select("group", shard.alias("shard"))
        sharded = materialize(
            join_lookup(members, assignments, "group").drop("group"), "shards"
        )
    manifest = with_group_row_number(
        sharded, "shard", ["doc_id", "size", "text_crc32"], "slot"
    )
    return manifest.select("doc_id", "size", "text_crc32", "shard", "slot")
