"""Tests for quality rule evaluation, filtering policies and rule ablations."""

from importlib.resources import files

import duckdb
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    physical_plan,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sample_data_dir, values
from yieldmart.llm import quality
from yieldmart.llm.corpus import read_corpus
from yieldmart.llm.queries import quality_ledger


def expected_rule_results(spark, data_dir):
    with duckdb.connect() as connection:
        connection.register("documents", read_corpus(spark, data_dir).toArrow())
        return connection.sql(
            files("yieldmart.llm").joinpath("sql/quality_ledger.sql").read_text()
        ).to_arrow_table()


def test_rule_results_match_reference_sql(spark):
    data_dir = sample_data_dir("sf0.01")
    assert_same_rows(
        quality_ledger(spark, data_dir), expected_rule_results(spark, data_dir)
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *EDGE_CASE_TEXTS,
            (None, "a"),
            (None, "a"),
            generate_text(1, 150_000),
            "la " * 100_000,
        ],
    ],
)
def test_rule_results_match_reference_sql_on_edge_cases(spark, tmp_path, rows):
    data_dir = stored(documents(spark, rows), tmp_path)
    assert_same_rows(
        quality_ledger(spark, data_dir), expected_rule_results(spark, data_dir)
    )


def test_metrics_match_hand_computed_values(spark):
    texts = [
        "a b c x a b c",
        "a a a a",
        "a b a b",
        "x\n \nx\n \nx \n😀#|",
        "A b c a b c",
    ]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert values(quality.evaluate_rules(documents(spark, texts)), *columns) == [
        (0, 7, 7, 0, 0, 6),
        (1, 4, 4, 0, 0, 4),
        (2, 4, 4, 0, 0, 0),
        (3, 4, 6, 2, 1, 0),
        (4, 6, 6, 0, 0, 0),
    ]


def test_base_rules_at_threshold_boundaries(spark):
    half_repeated = (
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"
    )
    over_half_repeated = (
        f"{generate_text(1, 25)} {generate_text(2, 49)} {generate_text(1, 25)}"
    )
    docs = documents(
        spark,
        [generate_text(0, 49), generate_text(0, 50), half_repeated, over_half_repeated],
    )
    assert values(quality.filter_by_policy(docs, quality.BASE_POLICY), "doc_id") == [
        1,
        2,
    ]


def test_policies_and_ablation_run_from_stored_failure_bitmask(spark):
    texts = [
        generate_text(0),
        generate_text(1, 10),
        generate_text(2).replace(" ", "# "),
        generate_text(3, 10).replace(" ", "# "),
    ]
    rule_results_df = quality.evaluate_rules(documents(spark, texts)).select(
        "doc_id", "failures", "n_words"
    )
    assert values(
        quality.apply_policy(rule_results_df, quality.BASE_POLICY).filter("kept"),
        "doc_id",
    ) == [0, 2]
    assert values(
        quality.apply_policy(rule_results_df).filter("kept"), "doc_id", "policy"
    ) == [(0, "v2")]
    assert values(
        quality.ablation(rule_results_df, quality.BASE_POLICY).filter("failing > 0")
    ) == [
        ("many_symbols", False, 2, 1, 80, 0),
        ("too_short", True, 2, 2, 20, 0),
    ]


def test_standard_policy_agrees_with_labels(spark):
    data_dir = sample_data_dir("sf0.01")
    labelled_df = quality_ledger(spark, data_dir).join(
        read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    results = values(labelled_df.filter("NOT base_failed"), "quality", "kept")
    assert sum(bool(label) == is_kept for label, is_kept in results) >= 0.98 * len(
        results
    )


def test_filter_preserves_columns_without_shuffle_or_python_udfs(spark):
    docs = with_conflicting_columns(
        read_corpus(spark, sample_data_dir("sf0.001")),
        "n_words",
        "failures",
        "document",
    )
    filtered_df = quality.filter_by_policy(docs)
    assert filtered_df.columns == docs.columns
    assert preserves_conflicting_columns(filtered_df.collect()) and set(
        values(filtered_df, "failures")
    ) == {"own"}
    assert quality.evaluate_rules(docs).schema["n_words"].dataType.typeName() == "long"
    assert not any(
        node in physical_plan(filtered_df) for node in ("Exchange", "Python", "Arrow")
    )
