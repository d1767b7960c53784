"""Tests for the corpus pipeline on hand-crafted cases. The texts and the password in this file are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    stored,
    with_conflicting_columns,
)
from yieldmart.llm.bpe import Vocabulary, resolve_tokenizer_path
from yieldmart.llm.queries import RANK_FILE


def test_applies_all_stages_and_preserves_clean_texts(spark, tmp_path):
    passage = generate_text("shared", 90)
    other_passage = generate_text("also shared", 90)
    texts = [
        generate_text(0, 1500),
        generate_text(1, 20),
        generate_text(2).replace(" ", "### "),
        generate_text(3, 200),
        generate_text(3, 200),
        generate_text(3, 195),
        f"{generate_text(6)}A{passage}",
        f"{generate_text(7)}B{other_passage}",
        passage + other_passage,
        f"{generate_text(9)} password=made-up-for-the-test end",
        None,
    ]
    chunks = (
        corpus_pipeline.run(spark, stored(documents(spark, texts), tmp_path))
        .orderBy("start")
        .collect()
    )
    ids_by_doc = {}
    for chunk in chunks:
        ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    decoded = Vocabulary.from_rank_file(resolve_tokenizer_path(RANK_FILE)).decode(
        pa.array([ids[:-1] for ids in ids_by_doc.values()])
    )
    assert dict(
        zip(ids_by_doc, map(bytes.decode, decoded.to_pylist()), strict=True)
    ) == {
        0: texts[0],
        3: texts[3],
        6: f"{generate_text(6)}A",
        7: f"{generate_text(7)}B",
        9: f"{generate_text(9)} password=[REDACTED] end",
    }


def test_removes_repeats_over_fifty_words_regardless_of_byte_length(spark):
    def make_short_words(letter, count):
        return " ".join(f"{letter}{i}" for i in range(count))

    single_letters = " ".join("abc" * 17)
    accented = "é\n" + make_short_words("e", 55)
    fifty_words = make_short_words("f", 50)
    left = make_short_words("l", 30)
    right = make_short_words("r", 30)
    expected_by_text = {
        single_letters: None,
        f"one {single_letters} two": "one  two",
        f"three {accented} four\t{accented}": "three  four\t",
    }
    # Two adjacent short repeats do not count as one long repeat, and matches never cross document boundaries.
    unchanged_texts = [
        fifty_words,
        f"five {fifty_words} six",
        left,
        right,
        f"{left} {right}",
        make_short_words("u", 51),
        None,
        "",
    ]
    docs = documents(spark, [*expected_by_text, *unchanged_texts]).coalesce(1)
    rows = (
        corpus_pipeline.cut_repeated_passages(spark, docs, "")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [
        *filter(None, expected_by_text.values()),
        *unchanged_texts,
    ]


@pytest.mark.parametrize(("stage", "kept"), [(0, 2), (1, 7), (2, 6), (3, 8)])
def test_cleaning_stages_handle_edge_cases_and_preserve_schema(spark, stage, kept):
    """Only the two identical 55-word texts pass the rules. They form one group, and each is a fully repeated passage."""
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, *[(None, generate_text(1, 55))] * 2])
    )
    result_df = corpus_pipeline.STAGES[stage][1](spark, docs, "")
    rows = result_df.collect()
    assert result_df.dtypes == docs.dtypes and preserves_conflicting_columns(rows)
    assert len(rows) == kept


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, stored(documents(spark, []), tmp_path)).isEmpty()
