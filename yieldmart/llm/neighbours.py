"""Approximate nearest neighbour search by collision counting, using query-aware LSH (Huang et al., 2015).

Each random projection is stored as a sorted array. A vector collides with a query in a projection if it lies
in a window centred on the query, and its exact distance is computed once it reaches the collision threshold.
Widening the windows replaces rehashing at a larger radius. Vectors are hash-partitioned into shards of bounded
size, every query block searches every shard, and the per-shard results are merged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from yieldmart.llm.tasks import ship_library
from yieldmart.operators.joins import join_lookup
from yieldmart.operators.ordering import top_n_per_key
from yieldmart.sinks.scratch import materialize

# Window half-width as a multiple of the search radius. Collision counts separate distances best near 1.5.
_HALF_WIDTH = 1.5
_ROUNDING = 1e-12


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. ``edge_recall`` is the recall at the k-th neighbour's distance; closer vectors exceed it."""

    projections: int = 96
    edge_recall: float = 0.95
    least_growth: float = 1.2
    shard_rows: int = 8192
    seed: int = 0

    @property
    def threshold(self) -> int:
        """The collision count that a vector at the current radius reaches with probability ``edge_recall``."""
        prob = math.erf(_HALF_WIDTH / math.sqrt(2))
        collisions = NormalDist(
            self.projections * prob, math.sqrt(self.projections * prob * (1 - prob))
        )
        return max(1, math.floor(collisions.inv_cdf(1 - self.edge_recall)))


class CollisionIndex:
    """An LSH index holding the sorted random projections of one shard of vectors."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, settings: SearchSettings
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._settings = settings
        self._lines = np.random.default_rng(settings.seed).standard_normal(
            (settings.projections, vectors.shape[1])
        )
        projected = self._lines @ vectors.T
        order = np.argsort(projected, axis=1)
        self._rows = order.ravel()
        self._keys = self._on_lines(
            np.take_along_axis(projected, order, axis=1)
        ).ravel()

    @staticmethod
    def _on_lines(values: np.ndarray) -> np.ndarray:
        """Encode (projection index, value) pairs as complex sort keys.

        Complex numbers sort by their real part first, so one binary search covers all projections.
        """
        keys = np.empty(values.shape, complex)
        keys.real, keys.imag = np.arange(len(values))[:, None], values
        return keys

    def _places(self, values: np.ndarray) -> np.ndarray:
        """Return the insertion indices in the sorted keys, given one value per projection."""
        return self._keys.searchsorted(self._on_lines(values[:, None])[:, 0])

    def _first_radius(self, centre: np.ndarray, k: int) -> float:
        """Estimate an initial radius whose windows hold about ``k`` vectors, erring on the small side."""
        size = len(self._ids)
        starts = np.arange(len(centre)) * size
        positions = self._places(centre)
        kth_positions = np.where(
            positions + k < starts + size,
            positions + k,
            np.maximum(positions - k, starts),
        )
        return (
            float(np.median(np.abs(self._keys[kth_positions].imag - centre)))
            / _HALF_WIDTH
        )

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact distances of the ``k`` nearest vectors found, excluding ``query_id``."""
        centre = self._lines @ query
        threshold = self._settings.threshold
        tolerance = _ROUNDING * np.abs(query).sum() + np.finfo(float).tiny
        radius = max(self._first_radius(centre, k), tolerance)
        low = high = self._places(centre).tolist()
        collisions = np.zeros(len(self._ids), np.int64)
        unverified = self._ids != query_id
        ids, distances = self._ids[:0], np.empty(0)
        while unverified.any():
            half_width = _HALF_WIDTH * radius + tolerance
            new_low, new_high = (
                self._places(centre - half_width).tolist(),
                self._places(centre + half_width).tolist(),
            )
            new_rows = [
                self._rows[start:stop]
                for start, stop in zip(new_low + high, low + new_high, strict=True)
            ]
            collisions += np.bincount(
                np.concatenate(new_rows), minlength=len(collisions)
            )
            low, high = new_low, new_high

            candidates = np.flatnonzero(
                unverified
                & ((collisions >= threshold) | (not math.isfinite(half_width)))
            )
            unverified[candidates] = False
            exact = np.sqrt(np.square(self._vectors[candidates] - query).sum(axis=1))
            ids, distances = _top_k_nearest(
                np.append(ids, self._ids[candidates]), np.append(distances, exact), k
            )
            kth_distance = distances[-1] if len(ids) == k else math.inf
            if kth_distance <= radius:
                break
            # Expected collisions grow at most linearly with the radius, so skipped radii would add few candidates.
            growth_factor = threshold / np.max(collisions, where=unverified, initial=1)
            radius = min(
                radius * max(growth_factor, self._settings.least_growth), kth_distance
            )
        return ids, distances


def _top_k_nearest(
    ids: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, distances))
    first_occurrences = np.sort(np.unique(ids[order], return_index=True)[1])
    top_k = order[first_occurrences[:k]]
    return ids[top_k], distances[top_k]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    valid_df = df.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return valid_df.select(
        col("vec_id").cast("long"),
        vector.alias("vector"),
        F.size(vector).alias("width"),
    )


def _partition_counts(
    df: DataFrame, rows_per_partition: int, output_col: str
) -> DataFrame:
    return df.groupBy("width").agg(
        ceil(count("*") / rows_per_partition).alias(output_col)
    )


def _replicate_to_tiles(
    df: DataFrame, grid: DataFrame, partition_axis: str
) -> DataFrame:
    """Hash-partition rows along the grid's ``partition_axis`` and replicate them across the other axis."""

    def tile_index(axis: str) -> Column:
        bucket = pmod(xxhash64("vec_id", "vector"), col(axis))
        return (
            bucket
            if axis == partition_axis
            else explode(sequence(lit(0), col(axis) - 1))
        ).alias(axis)

    tiled = join_lookup(df, grid, "width").select(
        "vec_id", "vector", "width", tile_index("shard"), tile_index("block")
    )
    # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
    return tiled.toDF(*tiled.columns)


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), table[
        "vector"
    ].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings | None = None,
) -> DataFrame:
    """Return the approximate ``k`` nearest ``vectors`` for each query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. ``score`` is the exact Euclidean distance in double
    precision, with ties broken by the smaller id. A query never matches its own id. If there are fewer than
    ``k`` candidates, all are returned.

    Rows are dropped if their id is null or their vector is null, zero, or has a null or non-finite
    component. Only vectors of the same dimension are compared. Duplicate ids on either side are deduplicated,
    keeping the smallest distance. Empty inputs produce no rows, and other columns are ignored.
    """
    settings = settings or SearchSettings()

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = [np.empty(0, np.int64)]
        ids = [np.empty(0, np.int64)]
        distances = [np.empty(0)]
        if len(shard) and len(block):
            index = CollisionIndex(*_to_ids_and_matrix(shard), settings)
            for query_id, query in zip(*_to_ids_and_matrix(block), strict=True):
                neighbour_ids, scores = index.search(query_id, query, k)
                query_ids.append(np.full(len(neighbour_ids), query_id))
                ids.append(neighbour_ids)
                distances.append(scores)
        return pa.table(
            list(map(np.concatenate, (query_ids, ids, distances))),
            ["query_id", "vec_id", "score"],
        )

    ship_library(vectors.sparkSession)
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    shard_counts = _partition_counts(vectors, settings.shard_rows, "shard")
    grid = materialize(
        shard_counts.join(
            _partition_counts(queries, settings.shard_rows, "block"), "width"
        ),
        "search-grid",
    )
    tile_keys = ["width", "shard", "block"]
    shards = _replicate_to_tiles(vectors.distinct(), grid, "shard").groupBy(*tile_keys)
    blocks = _replicate_to_tiles(queries.distinct(), grid, "block").groupBy(*tile_keys)
    candidates = shards.cogroup(blocks).applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    ranked = top_n_per_key(deduplicated, ["query_id"], ["score", "vec_id"], k)
    return ranked.select("query_id", col("position").alias("rank"), "vec_id", "score")
