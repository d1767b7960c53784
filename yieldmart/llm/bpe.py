"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

Both are stateless map operations and need no shuffle. Within a batch of texts, pre-tokens are deduplicated
so that each is merged only once, by :mod:`yieldmart.llm.rank_queue`.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from yieldmart.errors import DataQualityError, MissingDatasetError
from yieldmart.llm.rank_queue import MergeTable, merge_pretokens
from yieldmart.llm.tasks import (
    from_byte_buffer,
    sizes_to_offsets,
    to_byte_buffer,
    with_mapped_columns,
)

# The pre-tokenization pattern that the vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. The regex package recognizes them, but tiktoken and tokenizers
# treat them as punctuation, and token ids must match between training and serving.
_NEWER_LETTERS = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1"
    r"\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE"
    r"\U00011B0A\U00011DB0-\U00011DDB\U00011DF1\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF3"
    r"\U000187F8-\U000187FF\U00018CD6-\U00018CDA\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191"
    r"\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81"
    r"\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5"
    r"\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E"
    r"\U0002CEA2-\U0002CEAD\U000323B0-\U00033479\U0003D000-\U0003FC3F"
)
_NEWER_NUMBERS = r"\U00011DE0-\U00011DE9\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016FF4-\U00016FF6"
# List ASCII first in each character class so that most characters skip the range lookup.
_LETTER = rf"[a-zA-Z[\p{{L}}--[{_NEWER_LETTERS}]]]"
_NUMBER = rf"[0-9[\p{{N}}--[{_NEWER_NUMBERS}]]]"
_SPLITTER = regex.compile(
    SPLIT_PATTERN.replace(r"\p{L}", _LETTER).replace(r"\p{N}", _NUMBER), regex.VERSION1
)

# Larger batches have more duplicate pre-tokens, which are merged only once. Decoding has no such benefit.
ENCODE_BATCH_BYTES = 16 * 2**20
_DECODE_BATCH_BYTES = 2**20
_SPLIT_BATCH_WORDS = 2**13


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise MissingDatasetError(f"Name the folder of {name}, or set TOKENIZER_DIR.")
    return Path(tokenizer_dir, name)


def _unicode_to_bytes() -> dict[int, int]:
    """Map code points back to bytes for a JSON vocabulary, which stores unprintable bytes as U+0100 and up."""
    unprintable_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {0x100 + index: byte for index, byte in enumerate(unprintable_bytes)}


def _to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(offsets, values)


def _gather_and_concat(
    lists: pa.Array, indices: pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Gather ``lists`` at ``indices`` and concatenate each group delimited by ``offsets`` into one list."""
    gathered = lists.take(indices)
    return _to_list_array(gathered.values, gathered.offsets.to_numpy()[offsets])


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find boundaries no pre-token crosses: between texts, and before a space next to a visible ASCII character."""
    is_visible_ascii = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_boundary[1:-2] |= (data[1:-1] == 0x20) & (
        is_visible_ascii[:-2] | is_visible_ascii[2:] & ~is_boundary[2:-1]
    )
    return np.flatnonzero(is_boundary)


def _pretokenize(words: pa.Array) -> pa.Array:
    """Split words into pre-tokens, materializing only a few thousand as Python strings at a time."""
    chunks = [words[:0]]
    for start in range(0, len(words), _SPLIT_BATCH_WORDS):
        texts = (
            words.slice(start, _SPLIT_BATCH_WORDS)
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
        )
        chunks.append(
            pa.array(
                list(chain.from_iterable(map(_SPLITTER.findall, texts))),
                pa.large_binary(),
            )
        )
    return pa.concat_arrays(chunks)


class Vocabulary:
    """A byte-level vocabulary without special tokens. Special token strings are encoded as ordinary text."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._table = MergeTable(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(self._table.rank_count)],
            pa.large_binary(),
        )

    @classmethod
    def from_rank_file(cls, path: str | Path) -> Vocabulary:
        """Load a file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @classmethod
    def from_json_file(cls, path: str | Path) -> Vocabulary:
        """Load a byte-level ``tokenizers`` file whose token ids are in merge order."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        special_ids = {token["id"] for token in config["added_tokens"]}
        byte_decoder = _unicode_to_bytes()
        token_to_id = config["model"]["vocab"]
        merge_ids = [
            token_to_id["".join(merge).replace(" ", "")]
            for merge in config["model"]["merges"]
        ]
        if merge_ids != sorted(merge_ids) or config["model"].get("end_of_word_suffix"):
            raise DataQualityError(
                f"{path} is no byte-level vocabulary with its ids in merge order."
            )
        mergeable_ranks = {
            token: rank
            for token, rank in token_to_id.items()
            if rank not in special_ids
        }
        return cls(
            {
                token.translate(byte_decoder).encode("latin-1"): rank
                for token, rank in mergeable_ranks.items()
            }
        )

    def _encode_pretokens(self, pretokens: pa.Array) -> pa.Array:
        """Encode pre-tokens. An exact vocabulary match takes precedence, even if no merge sequence produces it."""
        merged_ids = _to_list_array(
            *merge_pretokens(*to_byte_buffer(pretokens), self._table)
        )
        exact_match_ids = pc.index_in(pretokens, self._tokens)
        offsets = np.arange(len(pretokens) + 1)
        indices = offsets[:-1] + len(pretokens) * exact_match_ids.is_valid().to_numpy(
            zero_copy_only=False
        )
        return pa.concat_arrays(
            [merged_ids, _to_list_array(exact_match_ids.fill_null(0), offsets)]
        ).take(indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        pretokens = _pretokenize(words)
        offsets = np.searchsorted(
            to_byte_buffer(pretokens)[1], to_byte_buffer(words)[1]
        )
        dict_encoded = pretokens.dictionary_encode()
        return _gather_and_concat(
            self._encode_pretokens(dict_encoded.dictionary),
            dict_encoded.indices,
            offsets,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, text_offsets = to_byte_buffer(texts)
        word_offsets = _word_offsets(data, text_offsets)
        words = from_byte_buffer(data, word_offsets).dictionary_encode()
        return _gather_and_concat(
            self._encode_words(words.dictionary),
            words.indices,
            np.searchsorted(word_offsets, text_offsets),
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it contains a null or unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        data, offsets = to_byte_buffer(tokens)
        row_offsets = sizes_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        invalid_indices = np.flatnonzero(
            tokens.is_null().to_numpy(zero_copy_only=False)
        )
        return pc.if_else(
            np.diff(np.searchsorted(invalid_indices, row_offsets)) == 0,
            from_byte_buffer(data, offsets[row_offsets]),
            None,
        )


def encode_texts(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the ``text`` column and replace it with an ``ids`` column.

    Null or empty text produces an empty array. Texts and pre-tokens have no length limit. Duplicate rows
    are preserved, empty input returns no rows, and other columns pass through unless they are named ``ids``.
    Only the vocabulary is broadcast.
    """
    vocab_bc = df.sparkSession.sparkContext.broadcast(vocabulary)
    input_cols = [col("text")]
    output_schema = "ids array<int>"
    return with_mapped_columns(
        df,
        input_cols,
        lambda texts: [vocab_bc.value.encode(texts)],
        output_schema,
        ["text"],
        ENCODE_BATCH_BYTES,
    )


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``ids`` column into a new binary ``decoded`` column.

    The output is binary because a partial token sequence may end mid-character. A null array decodes to empty
    bytes, and one with a null or unknown id to null. Rows and other columns are handled as in :func:`encode_texts`.
    """
    vocab_bc = df.sparkSession.sparkContext.broadcast(vocabulary)
    input_cols = [col("ids")]
    output_schema = "ids array<int>, decoded binary"
    return with_mapped_columns(
        df,
        input_cols,
        lambda ids: [ids, vocab_bc.value.decode(ids)],
        output_schema,
        slice_bytes=_DECODE_BATCH_BYTES,
    )
