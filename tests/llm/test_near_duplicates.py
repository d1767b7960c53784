"""Tests for the parity-sketch similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support import sample_data_dir, values
from yieldmart.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from yieldmart.llm.parity import Similarity, find_spanning_edges
from yieldmart.llm.queries import near_duplicate_report

COLUMNS = ("doc_id", "n_shingles", "component_id")


def reference_components(texts, similarity):
    width = similarity.shingle_words
    token_lists = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width, 0) + bool(tokens))
        }
        for tokens in token_lists
    ]
    labels = np.arange(len(texts))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= similarity.percent * (
            len(left) + len(right) - overlap
        ):
            min_label, max_label = sorted(labels[[left_id, right_id]])
            labels[labels == max_label] = min_label
    return [
        (doc_id, len(shingles), label)
        for doc_id, (shingles, label) in enumerate(
            zip(shingle_sets, labels.tolist(), strict=True)
        )
    ]


def generate_near_duplicates(seed, length, count, max_edits):
    """Generate texts by applying a few random edits to earlier ones, so that many pairs fall near any threshold."""
    rng = random.Random(seed)
    variants = [words(seed, length)]
    for i in range(count):
        variant = list(rng.choice(variants))
        for word in words((seed, i), rng.randint(0, max_edits)):
            position = rng.randrange(len(variant) + 1)
            variant[position : position + rng.randint(0, 2)] = [word]
        variants.append(variant)
    return [" ".join(variant) for variant in variants]


@pytest.mark.parametrize("percent", [51, 80, 90, 100])
def test_sketches_lower_bound_symmetric_difference_and_similar_sets_share_a_key(
    percent,
):
    similarity = Similarity(1, percent)
    for length in (1, 3, 8, 15, 31, 120):
        shingle_sets = [
            similarity.shingles(text.encode())
            for text in generate_near_duplicates(length, length, 40, 1 + length // 8)
        ]
        for left, right in combinations(shingle_sets, 2):
            difference = len(np.setxor1d(left, right))
            band = max(len(left), len(right)).bit_length()
            left_sketch = similarity.sketch(left, band)
            right_sketch = similarity.sketch(right, band)
            assert (
                np.bitwise_count(left_sketch.bits ^ right_sketch.bits).sum()
                <= difference
            )
            if similarity.allows(len(left) + len(right), difference):
                assert band in similarity.bands(len(left)) and band in similarity.bands(
                    len(right)
                )
                assert len(
                    np.setdiff1d(left_sketch.keys, right_sketch.keys)
                ) <= similarity.max_difference(len(left))
                assert len(np.intersect1d(left_sketch.keys, right_sketch.keys))


def test_links_near_duplicates_with_spanning_tree_instead_of_all_pairs():
    similarity = Similarity()
    shingle_sets = [
        similarity.shingles(f"{generate_text(0, 100)} {i}".encode()) for i in range(200)
    ]
    keys = [similarity.sketch(shingles, 7).keys for shingles in shingle_sets]
    assert (
        len(
            list(
                find_spanning_edges(
                    similarity, 7, shingle_sets, keys, np.arange(200), 200
                )
            )
        )
        == 199
    )


def test_report_matches_brute_force(spark):
    expected = reference_components(
        [row["text"] for row in read_sample_rows()], Similarity(3, 90)
    )
    assert values(near_duplicate_report(spark, sample_data_dir("sf0.01"))) == expected


@pytest.mark.parametrize(
    ("similarity", "chunk_shingles"),
    [(Similarity(3, 90), 6_000), (Similarity(5, 80), 10_000)],
)
def test_finds_near_duplicates_across_chunks_and_bands(
    spark, similarity, chunk_shingles
):
    texts = [
        text
        for length in (12, 64, 130, 258)
        for text in generate_near_duplicates(length, length, 90, 1 + length // 30)
    ]
    texts += [
        f"{generate_text('boilerplate', 60)} {generate_text(seed, seed % 12)}"
        for seed in range(60)
    ]
    random.Random(0).shuffle(texts)
    groups_df = near_duplicate_groups(
        documents(spark, texts), similarity, chunk_shingles
    )
    assert values(groups_df, *COLUMNS) == reference_components(texts, similarity)


def test_groups_borderline_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        "Ä",
        "ä",
        generate_text(1, 102),
        generate_text(1, 92),
        generate_text(2, 102),
        generate_text(2, 91),
    ]
    texts += [generate_text(3, 200_000), generate_text(3, 190_000)]
    groups_df = near_duplicate_groups(documents(spark, texts), Similarity(3, 90))
    assert values(groups_df, *COLUMNS) == reference_components(texts, Similarity(3, 90))


def test_keeps_exactly_one_row_per_group(spark):
    rows = [
        (5, generate_text(1)),
        (5, generate_text(1)),
        (None, generate_text(1, 81)),
        (5, generate_text(2)),
        (None, generate_text(3)),
        (8, None),
        (9, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "component_id", "is_first")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and preserves_conflicting_columns(
        deduped_df.collect()
    )
    assert values(deduped_df, "doc_id") == [5, 5, 8, 9, None]
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
