"""Text quality rules that compute metrics once and record one failure bit per rule in a ledger.

The ledger stores rule results rather than filtering decisions. Policies and ablations are bitwise operations
on its ``failures`` column, so a new policy can be applied to a stored ledger without rescanning the texts. Only
built-in functions are used, and building the ledger needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    bitwise_not,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from yieldmart.functions.columns import record, with_expensive_columns
from yieldmart.llm.corpus import WORD_PATTERN, let, temp_column_name, text_or_empty

# Each rule's failure predicate over a text's metrics. Append only: a rule's position determines its bit.
RULES: Mapping[str, Callable[[Column], Column]] = {
    "too_short": lambda m: m.n_words < 50,
    "repeated_phrases": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "many_symbols": lambda m: 100 * m.n_symbols > 10 * m.n_words,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 50 * m.n_lines,
    "odd_word_length": lambda m: ~m.word_chars.between(2 * m.n_words, 15 * m.n_words),
    "few_letters": lambda m: 100 * m.n_letters < 50 * m.word_chars,
    "some_repeated_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "too_long": lambda m: m.n_words > 100_000,
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}
METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that reject a document. Published versions must not change."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum({RULE_BITS[name] for name in self.rules})

    def violations(self) -> Column:
        return col("failures").bitwiseAND(self.mask)


BASE_POLICY = Policy("v1", ("too_short", "repeated_phrases"))
STANDARD_POLICY = Policy(
    "v2",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
    ),
)
STRICT_POLICY = Policy(
    "v3", (*STANDARD_POLICY.rules, "some_repeated_lines", "too_long")
)


def _elements_with_duplicate_key(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same key as an adjacent element."""

    def find_duplicates(items: Column) -> Column:
        return F.filter(
            items,
            lambda item, i: (key(item) == key(get(items, i - 1)))
            | (key(item) == key(get(items, i + 1))),
        )

    return let(sorted_array, find_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Trigrams are first sorted as longs, with the hash in the high bits and the position in the low bits. Only
    the few with equal hashes are then compared by text, which keeps the count exact.
    """

    def trigram_at(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(3)]

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return record(words=concat_ws(" ", *trigram_at(start)), start=start)

    start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    keys = transform(
        start_words,
        lambda _, start: shiftleft(F.hash(*trigram_at(start)).cast("long"), 32) + start,
    )
    candidates = _elements_with_duplicate_key(
        sort_array(keys), lambda key: shiftright(key, 32)
    )
    repeats = _elements_with_duplicate_key(
        sort_array(transform(candidates, decode_key)), lambda item: item.words
    )
    covered_positions = transform(
        repeats, lambda item: sequence(item.start, item.start + 2)
    )
    return size(array_distinct(flatten(covered_positions)))


def _compute_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_letters": length(regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
        }
        return record(**{name: count.cast("long") for name, count in counts.items()})

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Add the :data:`METRICS` computed from ``text`` and the ``failures`` bitmask to each row of ``docs``.

    A null text is treated as empty: all its metrics are zero and it fails ``too_short``. Texts are never
    truncated. Duplicate rows are preserved, an empty input produces an empty ledger, and other columns
    pass through unless an output column of the same name overwrites them.
    """
    temp_col = temp_column_name("measured")
    metrics = col(temp_col)
    bits = [
        when(predicate(metrics), RULE_BITS[rule]).otherwise(0)
        for rule, predicate in RULES.items()
    ]
    results = {field: metrics[field] for field in METRICS} | {
        "failures": reduce(add, bits).cast("long")
    }
    return (
        with_expensive_columns(docs, **{temp_col: _compute_metrics(text_or_empty())})
        .withColumns(results)
        .drop(temp_col)
    )


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the ``kept`` flag and the ``policy`` version that produced it to the ledger."""
    return ledger.withColumns(
        {"kept": policy.violations() == 0, "policy": lit(policy.version)}
    )


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the rows of ``docs`` that pass the policy, with all columns unchanged."""
    wrapped = docs.select(struct("*").alias("document"), "text")
    return evaluate_rules(wrapped).filter(policy.violations() == 0).select("document.*")


def ablation(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Report how toggling each rule would change a policy's results. An empty ledger produces no rows.

    For each ``rule``, returns whether it is ``enforced`` and the number of ``failing`` documents. ``decided`` and
    ``decided_words`` count the failing documents, and their words, that no other enforced rule rejects. These
    are recovered if the rule is disabled, or rejected if it is enabled. ``always_with`` is the bitmask of the
    other rules that fail whenever this one does.
    """
    failure_counts = ledger.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = array(*[record(rule=name, bit=bit) for name, bit in RULE_BITS.items()])
    fails_rule = col("failures").bitwiseAND(col("bit")) != 0
    is_sole_failure = fails_rule & (
        policy.violations().bitwiseAND(bitwise_not("bit")) == 0
    )
    return (
        failure_counts.select("*", inline(rules))
        .groupBy("rule", col("rule").isin(list(policy.rules)).alias("enforced"))
        .agg(
            F.sum(when(fails_rule, col("documents")).otherwise(0)).alias("failing"),
            F.sum(when(is_sole_failure, col("documents")).otherwise(0)).alias(
                "decided"
            ),
            F.sum(when(is_sole_failure, col("words")).otherwise(0)).alias(
                "decided_words"
            ),
            bit_and(when(fails_rule, col("failures") - col("bit"))).alias(
                "always_with"
            ),
        )
    )
