"""Tests for collision-counting nearest neighbour search against a brute-force baseline."""

import math

import numpy as np
import pytest

from tests.llm.support import read_sample_rows, with_conflicting_columns
from tests.support import sample_data_dir, values
from yieldmart.llm.neighbours import SearchSettings, nearest_neighbours
from yieldmart.llm.queries import neighbour_report

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def recall(results, vectors, query_ids):
    """Verify the scores and ranking of the results, and return recall@10."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = math.inf
        _, ranks, ids, scores = zip(
            *[row for row in results if row[0] == query_id], strict=True
        )
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(scores)
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / (10 * len(query_ids))


def test_report_meets_recall_target(spark):
    vectors = np.array(
        [row["embedding"] for row in read_sample_rows("embeddings", "sf0.1")]
    )
    results = values(neighbour_report(spark, sample_data_dir("sf0.1")))
    assert recall(results, vectors, range(0, len(vectors), 100)) >= 0.95


def test_meets_recall_target_across_shards_and_magnitudes(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((3000, 24)) * 10.0 ** rng.integers(-6, 6, (3000, 1))
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    neighbours_df = nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), settings=SearchSettings(shard_rows=140)
    )
    assert recall(values(neighbours_df), vectors, range(0, 3000, 20)) >= 0.95


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    df = spark.createDataFrame(
        [(vec_id, [1.0, 2.0 + vec_id % 3]) for vec_id in range(900)], VECTORS_SCHEMA
    )
    neighbours_df = nearest_neighbours(
        df, df.filter("vec_id = 3"), 4, SearchSettings(shard_rows=200)
    )
    assert values(neighbours_df) == [
        (3, 1, 0, 0.0),
        (3, 2, 6, 0.0),
        (3, 3, 9, 0.0),
        (3, 4, 12, 0.0),
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [4.0, 4.0]),
        (1, [4.0, 4.0]),
        (2, [1.0, 1e30]),
        (3, [1.0, 0.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "vector", "shard", "score"
    )
    neighbours_df = nearest_neighbours(df, df.filter("vec_id != 2"))
    assert values(neighbours_df) == [
        (0, 1, 1, 5.0),
        (0, 2, 2, 1e30),
        (1, 1, 0, 5.0),
        (1, 2, 2, 1e30),
    ]
    assert nearest_neighbours(df.limit(0), df).isEmpty()
