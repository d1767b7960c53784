"""Test graph jobs against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import physical_plan
from tests.support import pool, sample_data_dir, values
from yieldmart.plans import networks
from yieldmart.sinks import scratch
from yieldmart.sinks.scratch import ScratchSpace


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, tables):
    if request.param == "sample":
        return sample_data_dir("sf0.01")
    index_tokens = [f"i{i}" for i in range(60)]
    token_lists = [[f"t{left}", f"t{right}"] for left, right in pairwise(range(9))]
    token_lists += [["T0", "t0", None, f"leaf{i}"] for i in range(30)]
    token_lists += [
        index_tokens,
        index_tokens,
        [*index_tokens[20:], "t3"],
        ["i1", "i2"],
        ["i30", "t5"],
        ["alone"],
        ["x", "y"],
        [],
        None,
    ]
    for path in (
        ["t2", *"abcdefg", "t2"],
        ["t0", *"hijklmnopqrs", "t8"],
        ["u", "v", "w", "u"],
    ):
        token_lists += map(list, pairwise(path))
    pools = [
        pool(f"p{i}", underlying_tokens=tokens) for i, tokens in enumerate(token_lists)
    ]
    pools.append(pool("side", chain="Side", underlying_tokens=["t1", "t0"]))
    pools.append(pool("nowhere", chain=None, underlying_tokens=["z"]))
    return tables(pools=[*pools, pools[0]])


def count_tokens_and_pairs(data_dir):
    """Return the number of pools containing each token and each token pair."""
    pool_rows = pq.read_table(f"{data_dir}/pools.parquet").to_pylist()
    pools = {row["pool"]: row for row in pool_rows if row["chain"] is not None}
    token_counts = Counter()
    pair_counts = defaultdict(Counter)
    for row in pools.values():
        tokens = {
            (row["chain"], token.lower())
            for token in row["underlying_tokens"] or []
            if token is not None
        }
        token_counts.update(tokens)
        for left, right in permutations(tokens, 2):
            pair_counts[left][right] += 1
    return token_counts, pair_counts


def test_hop_counts_match_breadth_first_search(spark, data_dir):
    token_counts, pair_counts = count_tokens_and_pairs(data_dir)
    hubs = {}
    for chain, token in sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    ):
        hubs.setdefault(chain, token)
    hops = dict.fromkeys(hubs.items(), 0)
    queue = list(hops)
    for token in queue:
        for neighbour in pair_counts[token].keys() - hops.keys():
            hops[neighbour] = hops[token] + 1
            queue.append(neighbour)

    expected = sorted(
        (chain, token, hubs[chain], hops.get((chain, token)))
        for chain, token in token_counts
    )
    assert values(networks.token_route_hops(spark, data_dir)) == expected


def test_centrality_is_within_one_percent_of_exact_pagerank(spark, data_dir):
    token_counts, pair_counts = count_tokens_and_pairs(data_dir)
    tokens = sorted(token_counts)
    transition_matrix = np.array(
        [
            [pair_counts[src][dst] / (pair_counts[src].total() or 1) for src in tokens]
            for dst in tokens
        ]
    )
    exact_scores = np.linalg.solve(
        np.eye(len(tokens)) - 0.85 * transition_matrix, np.full(len(tokens), 0.15)
    )

    actual = values(networks.token_centrality(spark, data_dir))

    assert [row[:3] for row in actual] == [
        (*token, len(pair_counts[token])) for token in tokens
    ]
    assert [row[3] for row in actual] == pytest.approx(exact_scores, rel=0.01)


def test_centrality_avoids_broadcast_joins(spark, tables, monkeypatch):
    data_dir = tables(
        pools=[pool(pair, underlying_tokens=list(pair)) for pair in ("ab", "bc", "ca")]
    )
    plans, original_save = [], scratch.save_parquet

    def capture_plan_and_save(df, path):
        plans.append(physical_plan(df))
        return original_save(df, path)

    monkeypatch.setattr(scratch, "save_parquet", capture_plan_and_save)
    assert values(networks.token_centrality(spark, data_dir), "score") == pytest.approx(
        [1, 1, 1]
    )
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_300_hop_path_converges_in_few_iterations(spark, tables, stop_at):
    edges = pairwise(["t000", *[f"t{i:03}" for i in range(301)]])
    data_dir = tables(
        pools=[
            pool(f"p{i}", underlying_tokens=list(pair)) for i, pair in enumerate(edges)
        ]
    )
    stop_at(ScratchSpace, "keep", call=25)
    assert values(networks.token_route_hops(spark, data_dir), "hops") == list(
        range(301)
    )


def test_neighbour_counts_for_large_overlapping_token_sets(spark, tables):
    token_sets = [
        {f"t{i}" for i in random.Random(seed).sample(range(3000), 1000)}
        for seed in range(24)
    ]
    data_dir = tables(
        pools=[
            pool(f"p{i}", underlying_tokens=list(tokens))
            for i, tokens in enumerate(token_sets)
        ]
    )
    expected = {
        token: len(set().union(*[tokens for tokens in token_sets if token in tokens]))
        - 1
        for token in set().union(*token_sets)
    }
    assert (
        dict(values(networks.token_centrality(spark, data_dir), "token", "neighbours"))
        == expected
    )


def test_identity_groups_link_pools_transitively_by_shared_address(spark, tables):
    linked_ids = [f"c{i:03}" for i in range(100)]
    random.Random(3).shuffle(linked_ids)
    isolated_pools = [
        pool("other chain", chain="Side", pool_old="0x0001"),
        *[pool(f"empty {i}", pool_old="0x") for i in (1, 2)],
        *[pool(f"no chain {i}", chain=None) for i in (1, 2)],
    ]
    data_dir = tables(
        pools=[
            pool(pool_id, pool_old=f"0x{i:04x}") for i, pool_id in enumerate(linked_ids)
        ]
        + isolated_pools,
        pool_snapshots=[
            pool(pool_id, pool_old=f"main-0x{i + 1:04X}")
            for i, pool_id in enumerate(linked_ids)
        ],
    )
    expected = [(pool_id, "c000", 100) for pool_id in linked_ids] + [
        (row["pool"], row["pool"], 1) for row in isolated_pools
    ]
    assert values(networks.pool_identity_groups(spark, data_dir)) == sorted(expected)
