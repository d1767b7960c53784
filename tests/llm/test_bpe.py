"""Tests for byte-level BPE against tiktoken and a reference implementation that merges one pair at a time."""

import base64
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    read_sample_rows,
    sha256,
    with_conflicting_columns,
)
from tests.support import sample_data_dir, values
from yieldmart.llm.bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_ids,
    encode_texts,
    resolve_tokenizer_path,
)
from yieldmart.llm.queries import RANK_FILE, token_report
from yieldmart.llm.rank_queue import RankQueue

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    "\x1c",
    "　",
    "'s",
    "'",
    "ll",
    "a",
    "the",
    "é",
    "7",
    "!",
    "😀",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_rank_file(resolve_tokenizer_path(RANK_FILE))


@pytest.fixture(scope="module")
def encode_plainly():
    lines = map(
        bytes.split, resolve_tokenizer_path(RANK_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def reference_bpe_merge(word, ranks):
    parts = [word] if word in ranks else [bytes([byte]) for byte in word]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


def test_queue_pops_buckets_in_rank_order():
    queue = RankQueue(300_000)
    ranks = np.array([299_999, 64, -1, 0, 4096, 64, 63])
    queue.push(ranks, np.arange(len(ranks)))
    popped = [queue.pop() for _ in range(5)]
    assert [(rank, sorted(positions)) for rank, positions in popped] == [
        (0, [3]),
        (63, [6]),
        (64, [1, 5]),
        (4096, [4]),
        (299_999, [0]),
    ]
    assert not queue


@pytest.mark.parametrize("seed", range(30))
def test_encode_matches_reference_for_random_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 60))) for _ in range(60)]
    expected = [reference_bpe_merge(text.encode(), ranks) for text in texts]
    assert Vocabulary(ranks).encode(pa.array(texts)).to_pylist() == expected


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=5)
)
def test_encode_matches_tiktoken_for_arbitrary_texts(vocabulary, encode_plainly, texts):
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(encode_plainly, texts)
    )


def test_splitting_matches_tiktoken_for_all_assigned_code_points(
    vocabulary, encode_plainly
):
    """An apostrophe starts a contraction after a letter or number, but is grouped with preceding punctuation."""
    characters = regex.findall(
        r"[^\p{Cn}\p{Cs}\p{Co}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [f"{character}'s" for character in characters]
    encoded = zip(texts, vocabulary.encode(pa.array(texts)).to_pylist(), strict=True)
    assert [text for text, ids in encoded if ids != encode_plainly(text)] == []


def test_very_long_pretokens(vocabulary, encode_plainly):
    letters = "".join(random.Random(0).choices("etaoinsh", k=2_000_000))
    texts = [letters[:20_000], "a" * 20_001, " " * 5_000 + "x", "=-" * 5_000]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(encode_plainly, texts)
    )
    assert vocabulary.decode(vocabulary.encode(pa.array([letters]))).to_pylist() == [
        letters.encode()
    ]


def test_report_matches_tiktoken(spark, encode_plainly):
    encoded = [(row, encode_plainly(row["text"])) for row in read_sample_rows()]
    expected = [
        (row["doc_id"], len(ids), sha256(" ".join(map(str, ids))), sha256(row["text"]))
        for row, ids in encoded
    ]
    assert values(token_report(spark, sample_data_dir("sf0.01"))) == expected


def test_edge_case_rows_round_trip(spark, vocabulary, encode_plainly):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", "<|endoftext|>"]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "ids", "decoded"
    )
    rows = decode_ids(encode_texts(docs, vocabulary), vocabulary).collect()
    assert [(row.ids, row.decoded.decode()) for row in rows] == [
        (encode_plainly(t or ""), t or "") for t in texts
    ]
    assert preserves_conflicting_columns(rows)
    assert encode_texts(documents(spark, []), vocabulary).isEmpty()


def test_unknown_ids_decode_to_null(spark, vocabulary):
    df = spark.createDataFrame(
        [([64, 65],), (None,), ([64, None],), ([-1],), ([50256],)], "ids array<int>"
    )
    assert [row.decoded for row in decode_ids(df, vocabulary).collect()] == [
        b"ab",
        b"",
        None,
        None,
        None,
    ]
