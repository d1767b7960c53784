"""Tests that sequence packing places every token exactly once, with little padding."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import sample_data_dir
from yieldmart.llm.bpe import Vocabulary, resolve_tokenizer_path
from yieldmart.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    plan_packs,
)
from yieldmart.llm.queries import VOCABULARY_FILE, packing_manifest


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_json_file(resolve_tokenizer_path(VOCABULARY_FILE))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(VOCABULARY_FILE)))
    tokenizer.encode_special_tokens = True
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def count_contiguous_tokens(chunks, key_col, offset_col):
    """Return the token count per key, asserting that each key's chunks are contiguous from offset 0."""
    end_offsets = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
        assert chunk[offset_col] == end_offsets[chunk[key_col]]
        end_offsets[chunk[key_col]] += chunk.length
    return end_offsets


def test_plan_fills_shortest_pack_first():
    assert sorted(plan_packs({7: 2, 6: 1, 3: 2}, 10)) == [
        (((6, 1), (3, 1)), 1),
        (((7, 1),), 1),
        (((7, 1), (3, 1)), 1),
    ]
    assert plan_packs({100: 10**12}, 2048) == [(((100, 20),), 5 * 10**10)]


@pytest.mark.parametrize("seed", range(20))
def test_plan_matches_reference_worst_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1, rng.choice([5, 30, 64])) for _ in range(500)]
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        if not pack_sizes or min(pack_sizes) + length > 64:
            pack_sizes.append(0)
        pack_sizes[pack_sizes.index(min(pack_sizes))] += length
    plan = plan_packs(Counter(lengths), 64)
    packs = [
        [length for length, n in pattern for _ in range(n)]
        for pattern, count in plan
        for _ in range(count)
    ]
    assert sorted(map(sum, packs)) == sorted(pack_sizes)
    assert sorted(length for pack in packs for length in pack) == sorted(lengths)


def test_manifest_matches_tokenizers_library(spark, ids_of):
    ids_by_doc = {row["doc_id"]: ids_of(row["text"]) for row in read_sample_rows()}
    chunks = packing_manifest(spark, sample_data_dir("sf0.01")).collect()
    assert count_contiguous_tokens(chunks, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    for chunk in chunks:
        assert chunk.doc_tokens == len(ids_by_doc[chunk.doc_id])
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
    seq_lengths = count_contiguous_tokens(chunks, "sequence_id", "offset")
    assert sorted(seq_lengths) == list(range(len(seq_lengths)))
    assert max(seq_lengths.values()) <= 2048 and sum(
        seq_lengths.values()
    ) >= 0.98 * 2048 * len(seq_lengths)


def test_edge_case_rows_round_trip_through_packed_sequences(spark, vocabulary, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        generate_text(1, 50_000),
        *["the same"] * 300,
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "ids", "length"
    )
    packed_df = pack_pieces(chunk_documents(docs, vocabulary, capacity=48), capacity=48)
    actual = []
    for sequence in assemble_sequences(packed_df, capacity=48, pad_id=7).collect():
        *chunks, padding = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.piece_lengths)
        )
        n_tokens = sum(sequence.piece_lengths)
        assert padding.tolist() == [7] * (
            0 if n_tokens.bit_count() == 1 else 48 - n_tokens
        )
        actual += [chunk.tolist() for chunk in chunks]
    expected = [
        ids[start : start + 48].tolist()
        for ids in map(ids_of, texts)
        for start in range(0, len(ids), 48)
    ]
    assert sorted(actual) == sorted(expected)


def test_accepts_empty_input_and_rejects_oversized_chunks(spark, vocabulary):
    assert pack_pieces(chunk_documents(documents(spark, []), vocabulary)).isEmpty()
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, start long, length long"),
            capacity=8,
        )
