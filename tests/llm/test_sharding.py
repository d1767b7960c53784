"""Tests for longest-processing-time (LPT) sharding against a reference that assigns one group at a time."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import sample_data_dir, values
from yieldmart.llm.queries import shard_manifest
from yieldmart.llm.sharding import assign_shards, plan_shard_allocation


def reference_shard_loads(sizes, shard_count):
    loads = [0] * shard_count
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


def assert_contiguous_slots(rows):
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


@pytest.mark.parametrize("seed", range(20))
def test_histogram_allocation_matches_reference_loads(seed):
    rng = random.Random(seed)
    sizes = [int(rng.paretovariate(0.8)) for _ in range(rng.randint(1, 2000))]
    histogram = sorted(Counter(sizes).items(), reverse=True)
    shard_count = 1 + seed % 9
    loads = np.array(histogram)[:, 0] @ np.array(
        list(plan_shard_allocation(histogram, shard_count))
    )
    assert loads.tolist() == reference_shard_loads(sizes, shard_count)


def test_manifest_colocates_duplicate_texts_and_matches_reference_loads(spark):
    texts = {row["doc_id"]: row["text"].encode() for row in read_sample_rows()}
    rows = shard_manifest(spark, sample_data_dir("sf0.01")).collect()
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in rows) == [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    group_sizes = [
        (len(text) + 1) * copies for text, copies in Counter(texts.values()).items()
    ]
    loads = [sum(row.size for row in rows if row.shard == shard) for shard in range(8)]
    assert loads == reference_shard_loads(group_sizes, 8)
    assert_contiguous_slots(rows)


def test_handles_edge_case_rows_and_skewed_group(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000),
        *["copy"] * 500,
        *[(None, "twin")] * 3,
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "size", "shard", "slot", "group"
    )
    manifest = assign_shards(docs, 3)
    assignments = manifest.collect()
    assert len(assignments) == len(rows)
    assert_contiguous_slots(assignments)
    assert [(row.size, row.text_crc32) for row in assignments if row.doc_id == 0] == [
        (1, 0)
    ]
    assert (
        len({row.shard for row in assignments if row.text_crc32 == zlib.crc32(b"copy")})
        == 1
    )
    assert values(assign_shards(docs.repartition(5), 3)) == values(manifest)
    assert assign_shards(documents(spark, [])).isEmpty()


def test_colocates_rows_by_custom_column(spark):
    docs = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 3), f"source{doc_id % 2}")
            for doc_id in range(20)
        ],
    )
    assignments = values(assign_shards(docs, 4, together="source"), "doc_id", "shard")
    assert len({(doc_id % 2, shard) for doc_id, shard in assignments}) == 2
