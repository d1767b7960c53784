"""Tests for the class-based bigram model, using pure-Python reference counts and held-out texts."""

import random
import zlib
from collections import Counter
from math import log10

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
from tests.support import sample_data_dir
from yieldmart.llm.class_model import ModelSettings, score_texts, train_class_model
from yieldmart.llm.exchange import block_gains, log_likelihood, move_gains
from yieldmart.llm.queries import language_model_scores
from yieldmart.llm.tasks import BATCH_BYTES

END_TOKEN = b" "
# A synthetic language whose sentences cycle through three word classes.
WORD_CLASSES = [words(class_id, 100) for class_id in range(3)]


def tokens_of(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


def generate_sentences(seed, count):
    rng = random.Random(seed)
    return [
        " ".join(rng.choice(WORD_CLASSES[i % 3]) for i in range(60))
        for _ in range(count)
    ]


def assert_base_scores(rows, texts, train_texts):
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for row, tokens in zip(rows, map(tokens_of, texts), strict=True):
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row.base_score == pytest.approx(
            sum(log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
            abs=1e-6,
        )


def collect_scores(spark, texts, model):
    docs = with_conflicting_columns(documents(spark, texts), "score")
    return sorted(score_texts(docs, model).collect(), key=lambda row: row.doc_id)


def collect_word_classes(model):
    return {row.word.encode(): row["class"] for row in model.vocabulary.collect()}


def test_move_gains_match_log_likelihood_deltas():
    rng = np.random.default_rng(0)
    bigrams = rng.integers(0, 6, (9, 9)).astype(float)
    membership = np.eye(4)[rng.integers(0, 4, 8)]
    gains = move_gains(
        membership.T @ bigrams[1:, 1:] @ membership,
        bigrams[0, 1:] @ membership,
        bigrams[1:, 0] @ membership,
        bigrams[0, 0],
    )
    assignments = [np.vstack([one_hot, membership]) for one_hot in np.eye(4)]
    expected = np.array(
        [
            log_likelihood(assignment.T @ bigrams @ assignment)
            for assignment in assignments
        ]
    )
    assert gains - gains[0] == pytest.approx(expected - expected[0])


def test_block_gains_match_single_move_log_likelihood_deltas():
    rng = np.random.default_rng(0)
    bigrams = rng.poisson(0.2, (30, 30)).astype(float)
    class_ids = rng.integers(0, 5, 30)
    membership = np.eye(5)[class_ids]
    off_diagonal = bigrams - np.diag(np.diagonal(bigrams))
    transitions = membership.T @ bigrams @ membership
    gains = block_gains(
        transitions,
        class_ids,
        off_diagonal @ membership,
        off_diagonal.T @ membership,
        np.diagonal(bigrams),
    )
    for word, target in np.ndindex(gains.shape):
        new_membership = np.eye(5)[np.where(np.arange(30) == word, target, class_ids)]
        delta = log_likelihood(
            new_membership.T @ bigrams @ new_membership
        ) - log_likelihood(transitions)
        assert gains[word, target] - gains[word, class_ids[word]] == pytest.approx(
            delta, abs=1e-9
        )


def test_assigns_correct_classes_to_rare_words_in_large_vocabulary(spark):
    # Synthetic texts with 40,000 words that occur once each, preceded by a marker for their class.
    train_texts = [
        " ".join(f"a x{n} b y{n}" for n in range(start, start + 100))
        for start in range(0, 20_000, 100)
    ]
    model = train_class_model(
        documents(spark, train_texts), ModelSettings(lexicon_words=100)
    )
    assert model.transitions[1].sum() == model.transitions[:, 1].sum() == 0
    assert model.train_tokens == sum(len(tokens_of(text)) for text in train_texts)
    matching, swapped = collect_scores(
        spark, ["a x9998 b y9998 a x9997", "a y9998 b x9998 a x9997"], model
    )
    assert matching.score > swapped.score + 4


def test_classes_and_scores_are_independent_of_lexicon_size_and_partitioning(
    spark, settings
):
    docs = documents(
        spark,
        [
            *generate_sentences(0, 30),
            *EDGE_CASE_TEXTS,
            "so so so",
            " ".join(["x" * 60] * 50),
        ],
    )
    baseline_model = train_class_model(docs, ModelSettings(classes=4, sweeps=1))
    settings(
        **{
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    no_lexicon_model = train_class_model(
        docs, ModelSettings(classes=4, lexicon_words=0, sweeps=1)
    )
    assert collect_word_classes(no_lexicon_model) == collect_word_classes(
        baseline_model
    )
    assert (no_lexicon_model.transitions == baseline_model.transitions).all()
    texts = [*generate_sentences(1, 3), "so so unseen so", None]
    expected = [row.score for row in collect_scores(spark, texts, baseline_model)]
    assert [
        row.score for row in collect_scores(spark, texts, no_lexicon_model)
    ] == pytest.approx(expected)


def test_report_matches_reference_unigram_scores(spark):
    docs = read_sample_rows(size="sf0.001")
    held_out = [zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 1 for doc in docs]
    train_texts = [
        doc["text"]
        for doc, is_held_out in zip(docs, held_out, strict=True)
        if not is_held_out
    ]
    rows = sorted(language_model_scores(spark, sample_data_dir("sf0.001")).collect())
    assert [row.held_out for row in rows] == held_out
    assert {row.train_tokens for row in rows} == {
        sum(len(tokens_of(text)) for text in train_texts)
    }
    assert_base_scores(rows, [doc["text"] for doc in docs], train_texts)


def test_exchange_recovers_word_classes_and_beats_unigrams_on_held_out_texts(spark):
    model = train_class_model(
        documents(spark, generate_sentences(0, 300)), ModelSettings(classes=6, sweeps=3)
    )
    held_out = generate_sentences(1, 20)
    *held_out_rows, reversed_row = collect_scores(
        spark, [*held_out, " ".join(reversed(held_out[0].split()))], model
    )
    assert all(
        row.perplexity < 110 and 10 ** (-row.base_score / row.n_tokens) > 270
        for row in held_out_rows
    )
    assert reversed_row.perplexity > 1000


def test_scores_match_normalised_model_probabilities(spark):
    train_texts = [
        *generate_sentences(0, 30),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "x" * 5000 + " one",
    ]
    model_settings = ModelSettings(classes=4, lexicon_words=90, sweeps=1)
    model = train_class_model(documents(spark, train_texts), model_settings)
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    class_by_token = collect_word_classes(model) | {END_TOKEN: 0, None: 1}
    assert class_by_token.keys() == {*counts, None}
    transitions = Counter(
        (class_by_token[prev_token], class_by_token[token])
        for tokens in map(tokens_of, train_texts)
        for prev_token, token in zip([END_TOKEN, *tokens], tokens, strict=False)
    )
    class_totals = Counter()
    for token, class_id in class_by_token.items():
        class_totals[class_id] += counts[token] + 0.5

    def probability(prev_token, token):
        prev_class = class_by_token.get(prev_token, 1)
        class_id = class_by_token.get(token, 1)
        transition_prob = (transitions[prev_class, class_id] + 0.5) / sum(
            transitions[prev_class, c] + 0.5 for c in class_totals
        )
        return transition_prob * (counts[token] + 0.5) / class_totals[class_id]

    assert sum(
        probability(END_TOKEN, token) for token in class_by_token
    ) == pytest.approx(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_sentences(1, 5),
        "X" * 5000,
        generate_text(1, 100_000),
    ]
    rows = collect_scores(spark, texts, model)
    assert_base_scores(rows, texts, train_texts)
    assert preserves_conflicting_columns(rows)
    for row, tokens in zip(rows, map(tokens_of, texts), strict=True):
        assert row.score == pytest.approx(
            sum(map(log10, map(probability, [END_TOKEN, *tokens], tokens)))
        )


def test_scores_are_correct_across_batch_slices(spark):
    train_texts = [generate_text(seed, 20 + seed) for seed in range(30)]
    model = train_class_model(
        documents(spark, train_texts), ModelSettings(classes=4, sweeps=1)
    )
    texts = [f"{text.upper()}\n" * 800 for text in train_texts]
    assert sum(map(len, texts)) > BATCH_BYTES
    rows = sorted(score_texts(documents(spark, texts).coalesce(1), model).collect())
    assert_base_scores(rows, texts, train_texts)


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = train_class_model(documents(spark, []), ModelSettings(sweeps=1))
    rows = collect_scores(spark, [None, "a b"], model)
    assert_base_scores(rows, [None, "a b"], [])
    assert np.isfinite([row.score for row in rows]).all()
    assert score_texts(documents(spark, []), model).isEmpty()
