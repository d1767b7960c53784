"""Tests for repeated passage detection against a brute-force sliding window count."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    read_sample_rows,
    sha256,
    stored,
    with_conflicting_columns,
)
from tests.support import sample_data_dir, values
from yieldmart.llm.anchors import split_passages
from yieldmart.llm.bwt import merge_transforms, find_repeated_runs, suffix_array
from yieldmart.llm.queries import repeat_report
from yieldmart.llm.repeats import find_repeats, remove_repeats
from yieldmart.llm.tasks import sizes_to_offsets


def sliding_windows(data, window):
    return (data[start : start + window] for start in range(len(data) - window + 1))


def reference_repeats(texts, window):
    """Yield each text's maximal repeated spans and the bytes outside those spans."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(ngram) for data in encoded for ngram in sliding_windows(data, window)
    )
    for data in encoded:
        covered = np.zeros(len(data), bool)
        for start, ngram in enumerate(sliding_windows(data, window)):
            if counts[hash(ngram)] > 1:
                covered[start : start + window] = True
        spans = np.flatnonzero(np.diff(covered, prepend=False, append=False)).reshape(
            -1, 2
        )
        yield list(map(tuple, spans.tolist())), np.frombuffer(data, np.uint8)[
            ~covered
        ].tobytes()


def reference_passages(texts, n):
    """Yield each text's maximal spans covered by repeated sequences of ``n`` words."""
    encoded = [(text or "").encode() for text in texts]
    word_spans = [
        [word.span() for word in re.finditer(rb"[^\x20\x09-\x0D]+", data)]
        for data in encoded
    ]
    ngrams = [
        [
            (first[0], last[1])
            for first, last in zip(spans, spans[n - 1 :], strict=False)
        ]
        for spans in word_spans
    ]
    counts = Counter(
        data[start:end]
        for data, spans in zip(encoded, ngrams, strict=True)
        for start, end in spans
    )
    for data, spans in zip(encoded, ngrams, strict=True):
        covered = np.zeros(len(data), bool)
        for start, end in spans:
            if counts[data[start:end]] > 1:
                covered[start:end] = True
        yield list(
            map(
                tuple,
                np.flatnonzero(np.diff(covered, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist(),
            )
        )


def collect_passages(docs, num_words, **options):
    rows = sorted(
        find_repeats(docs, passage_words=num_words, **options).collect(),
        key=lambda row: row.doc_id,
    )
    return [list(map(tuple, row.passages)) for row in rows]


def collect_repeats(docs, **options):
    rows = sorted(find_repeats(docs, **options).collect(), key=lambda row: row.doc_id)
    return [(list(map(tuple, row.repeats)), row.kept) for row in rows]


@pytest.mark.parametrize("seed", range(10))
def test_merge_sorts_suffixes_without_reordering_a_shard(seed):
    rng, depth = random.Random(seed), seed + 1
    shards = [
        bytes(rng.choices([1, 1, 2], k=rng.randint(1, 80))) + b"\0" for _ in range(3)
    ]
    transforms, suffixes, shard_ids = [], [], []
    for shard_id, shard in enumerate(shards):
        symbols = np.frombuffer(shard, np.uint8).astype(np.uint16)
        order = suffix_array(symbols)
        assert order.tolist() == sorted(
            range(len(shard)), key=lambda start, shard=shard: shard[start:]
        )
        transforms.append(symbols[order - 1])
        suffixes += [shard[start:-1][:depth] for start in order]
        shard_ids += [shard_id] * len(shard)
    rows, common_prefix = merge_transforms(transforms, depth)
    merged = [suffixes[row] for row in rows]
    assert merged == sorted(suffixes)
    assert sorted(rows.tolist(), key=shard_ids.__getitem__) == list(range(len(rows)))
    for previous, suffix, lcp in zip(
        merged, merged[1:], common_prefix[1:], strict=False
    ):
        exact_lcp = len(os.path.commonprefix([previous, suffix]))
        assert exact_lcp / 2 <= lcp <= exact_lcp and (lcp == depth) == (
            exact_lcp == depth
        )


@pytest.mark.parametrize("seed", range(20))
def test_runs_match_windows_with_weighted_count_of_at_least_two(seed):
    rng, window = random.Random(seed), 1 + seed % 10
    passages = [bytes(rng.choices([0, 255], k=rng.randint(1, 50))) for _ in range(12)]
    copies = np.array(rng.choices([1, 1, 1, 3], k=12))
    all_copies = [
        data for data, count in zip(passages, copies, strict=True) for _ in range(count)
    ]
    counts = Counter(
        ngram for data in all_copies for ngram in sliding_windows(data, window)
    )
    expected = {
        (index, start)
        for index, data in enumerate(passages)
        for start, ngram in enumerate(sliding_windows(data, window))
        if counts[ngram] > 1
    }
    runs = zip(
        *find_repeated_runs(passages, copies, window, shard_bytes=70), strict=True
    )
    assert {
        (index, start + offset)
        for index, start, count in runs
        for offset in range(count)
    } == expected


@pytest.mark.parametrize("anchor_bytes", [5, 19, 20])
def test_equal_windows_get_equal_anchors_across_blocks(anchor_bytes):
    noise = bytes(random.Random(0).choices(b"abc", k=40_000))
    texts = [noise, b"", b"short", b"xy" * 20_000, noise[7:], b"z" * 20]
    splits = split_passages(
        np.frombuffer(b"".join(texts), np.uint8),
        sizes_to_offsets([*map(len, texts)]),
        20,
        anchor_bytes,
    )
    anchor_by_ngram, seen = {}, []
    for text_index, start, count, anchor, recurs in zip(
        *[column.tolist() for column in splits], strict=True
    ):
        ngrams = list(
            sliding_windows(texts[text_index][start : start + count + 19], 20)
        )
        assert all(
            anchor_by_ngram.setdefault(ngram, anchor) == anchor for ngram in ngrams
        )
        assert count <= 21 - anchor_bytes and (recurs or len(set(ngrams)) == count)
        seen += ngrams
    assert seen == [ngram for data in texts for ngram in sliding_windows(data, 20)]


def test_report_matches_brute_force_reference(spark):
    rows = read_sample_rows()
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(deduped),
        )
        for row, (spans, deduped) in zip(
            rows, reference_repeats([row["text"] for row in rows], 400), strict=True
        )
    ]
    expected = [
        (*removal_stats, len(spans), sum(end - start for start, end in spans))
        for removal_stats, spans in zip(
            expected, reference_passages([row["text"] for row in rows], 51), strict=True
        )
    ]
    assert values(repeat_report(spark, sample_data_dir("sf0.01"))) == expected


def test_report_counts_passages_over_fifty_words_below_removal_threshold(
    spark, tmp_path
):
    fifty_one = generate_text(1, 51)
    fifty = generate_text(2, 50)
    assert len(fifty_one) < 400
    texts = [
        f"A {fifty_one} B",
        f"C {fifty_one} D",
        f"A {fifty} B",
        f"C {fifty} D",
        generate_text(3),
        None,
    ]
    expected = [
        (
            doc_id,
            len(text or ""),
            0,
            0,
            sha256(text or ""),
            *((1, len(fifty_one)) if doc_id < 2 else (0, 0)),
        )
        for doc_id, text in enumerate(texts)
    ]
    assert (
        values(repeat_report(spark, stored(documents(spark, texts), tmp_path)))
        == expected
    )


def test_passages_match_reference_on_edge_case_and_long_texts(spark):
    shared = generate_text(1, 51)
    split_text = generate_text(2, 60)
    multibyte = f"{generate_text(3)} {'é' * 40_000} {generate_text(4)}"
    texts = [
        *EDGE_CASE_TEXTS,
        shared,
        f"\t{shared}\n",
        f"x{shared}",
        f"{shared}x",
        shared.replace(" ", "  ", 1),
    ]
    texts += [
        split_text,
        split_text[:200],
        split_text[200:],
        "a " * 51,
        "b " * 52,
        "c d " * 20_000,
        multibyte,
        multibyte,
    ]
    texts += [f"{generate_text(5)} {generate_text(6, 40_000)} {generate_text(5)}"]
    assert collect_passages(documents(spark, texts), 51) == list(
        reference_passages(texts, 51)
    )
    assert collect_passages(documents(spark, []), 51) == []


def test_finds_all_passages_in_oversized_groups(spark):
    line = generate_text("line", 7)
    passage = generate_text("passage", 12)
    texts = [
        f"{generate_text(seed, 9)} {line if seed % 2 else passage} {generate_text(-seed, 9)}"
        for seed in range(1, 400)
    ]
    assert collect_passages(documents(spark, texts), 9, group_bytes=300) == list(
        reference_passages(texts, 9)
    )


def test_repeats_match_reference_on_edge_case_and_long_texts(spark):
    exact = generate_text(1, 100)[:400]
    short = generate_text(2, 100)[:399]
    split_text = generate_text(3, 100)[:400]
    texts = [
        *EDGE_CASE_TEXTS,
        f"A{exact}B",
        f"C{exact}D",
        f"A{short}B",
        f"C{short}D",
        split_text,
        split_text[:200],
        split_text[200:],
    ]
    texts += [
        "q" * 400,
        "w" * 401,
        "é" * 300_000,
        f"{generate_text(4)}|{generate_text(5, 150_000)}|{generate_text(4)}",
        generate_text(6),
        generate_text(6),
    ]
    assert collect_repeats(documents(spark, texts)) == list(
        reference_repeats(texts, 400)
    )


def test_oversized_groups_are_split_without_losing_repeats(spark):
    line = generate_text("line", 4)
    passage = generate_text("passage", 12)
    texts = [
        f"{generate_text(seed, 9)} {line if seed % 2 else passage} {generate_text(-seed, 9)}"
        for seed in range(1, 400)
    ]
    assert collect_repeats(documents(spark, texts), window=48, group_bytes=300) == list(
        reference_repeats(texts, 48)
    )


def test_removal_produces_valid_text_and_preserves_other_columns(spark):
    shared = generate_text(1)
    rows = [
        (None, f"a{shared}é!"),
        (None, f"b{shared}è?"),
        (1, None),
        (1, "short"),
        (1, "short"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "repeats", "kept")
    cleaned = remove_repeats(docs)
    assert cleaned.columns == docs.columns and preserves_conflicting_columns(
        cleaned.collect()
    )
    assert values(cleaned, "text") == ["a!", "b?", "short", "short", None]
    assert find_repeats(documents(spark, [])).isEmpty()
