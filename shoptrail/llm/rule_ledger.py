"""Heuristic quality rules, evaluated once and stored in a ledger of failure bitmasks.

Scanning text is the expensive part of rule-based filtering. ``build_ledger`` scans it once and stores a few
counts and one bit per rule for each document. Applying, revising and ablating policies then only takes
bitwise operations on the stored ledger. This module uses only built-in Spark functions.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    bit_and,
    bit_count,
    bit_or,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    ltrim,
    octet_length,
    raise_error,
    regexp_count,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shoptrail.llm.columns import sanitized_text, with_struct_fields

REPEAT_WINDOW = 8
_WHITESPACE_CHARS = r"\x20\x09-\x0D"

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
    "n_letterless_words",
    "n_capital_runs",
    "n_broken_chars",
)


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the measurements. Stored ledgers rely on ``bit``, so assign a new bit when a rule changes."""

    bit: int
    name: str
    fails_when: str


RULES = (
    Rule(0, "too_few_words", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "repeated_lines", "n_dup_lines > 1 AND 100 * n_dup_lines > 30 * n_lines"),
    Rule(3, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(4, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule(5, "shouting", "100 * n_capital_runs > 50 * n_words"),
    Rule(6, "broken_encoding", "100 * n_broken_chars > word_chars"),
    Rule(7, "few_lettered_words", "100 * n_letterless_words > 20 * n_words"),
    Rule(8, "mostly_bullets", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(9, "trailing_ellipses", "100 * n_ellipsis_lines > 30 * n_lines"),
)


def build_rule_mask(names: Iterable[str], rules: Sequence[Rule] = RULES) -> int:
    """Return the bitmask of the named rules."""
    bit_by_name = {rule.name: rule.bit for rule in rules}
    return sum({1 << bit_by_name[name] for name in names})


@dataclass(frozen=True)
class Policy:
    """Rejects documents that fail any rule in the ``fatal`` mask, or more than ``tolerated`` rules in ``minor``."""

    version: str
    fatal: int
    minor: int = 0
    tolerated: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        """Return whether a document with these failure bits passes the policy."""
        minor_failures = bit_count(failure_bits.bitwiseAND(self.minor))
        return (failure_bits.bitwiseAND(self.fatal) == 0) & (
            minor_failures <= self.tolerated
        )


BASE_POLICY = Policy(
    "v1", fatal=build_rule_mask(["too_few_words", "repeated_passages"])
)
CURRENT_POLICY = Policy(
    "v2",
    fatal=BASE_POLICY.fatal
    | build_rule_mask(
        [
            "repeated_lines",
            "many_symbols",
            "odd_word_length",
            "shouting",
            "broken_encoding",
        ]
    ),
    minor=build_rule_mask(
        ["few_lettered_words", "mostly_bullets", "trailing_ellipses"]
    ),
    tolerated=1,
)


def build_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Replace each document's text with its ``MEASUREMENTS``, ``failure_bits`` and ``evaluated_bits``.

    Words are split on ASCII whitespace, and blank lines are ignored. Null or empty text gets 0 for every
    measurement and fails ``too_few_words``. A text of n words takes O(n log n) time. Each input row produces
    one output row, regardless of its id. Other columns pass through unless a ledger column has the same name.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not set(bits) <= set(range(63)):
        raise ValueError("each rule needs a bit of its own between 0 and 62")
    measurements = with_struct_fields(
        docs, _let(sanitized_text(), _compute_measurements), MEASUREMENTS
    ).drop("text")
    failure_masks = (
        when(expr(rule.fails_when), 1 << rule.bit).otherwise(0) for rule in rules
    )
    return measurements.withColumns(
        {
            "failure_bits": reduce(
                Column.bitwiseOR, failure_masks, lit(0).cast("bigint")
            ),
            "evaluated_bits": lit(sum(1 << bit for bit in bits)).cast("bigint"),
        }
    )


def passes_policy(policy: Policy) -> Column:
    """Return whether a ledger row passes ``policy``. Fails the job if a required rule was not evaluated for the row."""
    required_mask = policy.fatal | policy.minor
    all_evaluated = col("evaluated_bits").bitwiseAND(required_mask) == required_mask
    stale_ledger_error = raise_error(
        f"the ledger lacks a rule of policy {policy.version}; build it again"
    )
    return when(all_evaluated, policy.keeps(col("failure_bits"))).otherwise(
        stale_ledger_error
    )


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` and ``policy_version`` columns to a ledger."""
    return ledger.withColumns(
        {"kept": passes_policy(policy), "policy_version": lit(policy.version)}
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = CURRENT_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Measure the effect of removing each rule from a policy. Rules that no document fails are omitted.

    Returns:
        rule; failing_docs; regained_docs and regained_words, which would pass if the rule were removed;
        always_with and ever_with, bitmasks of the other rules failed by all or any of its failing documents.
    """
    failure_bits = col("failure_bits")
    rule_structs = (
        struct(lit(rule.name).alias("rule"), lit(1 << rule.bit).alias("mask"))
        for rule in rules
    )
    rule_failures = (
        _count_failure_patterns(ledger)
        .select("*", inline(array(*rule_structs)))
        .filter(failure_bits.bitwiseAND(col("mask")) != 0)
    )
    other_failure_bits = failure_bits.bitwiseXOR(col("mask"))
    is_regained = ~passes_policy(policy) & policy.keeps(other_failure_bits)
    return rule_failures.groupBy("rule").agg(
        F.sum("docs").alias("failing_docs"),
        F.sum(when(is_regained, col("docs")).otherwise(0)).alias("regained_docs"),
        F.sum(when(is_regained, col("words")).otherwise(0)).alias("regained_words"),
        bit_and(other_failure_bits).alias("always_with"),
        bit_or(other_failure_bits).alias("ever_with"),
    )


def compare_policies(ledger: DataFrame, before: Policy, after: Policy) -> DataFrame:
    """Count documents and words for each observed combination of ``kept_before`` and ``kept_after``."""
    by_outcome = _count_failure_patterns(ledger).groupBy(
        passes_policy(before).alias("kept_before"),
        passes_policy(after).alias("kept_after"),
    )
    return by_outcome.agg(F.sum("docs").alias("docs"), F.sum("words").alias("words"))


def _count_failure_patterns(ledger: DataFrame) -> DataFrame:
    by_pattern = ledger.groupBy("failure_bits", "evaluated_bits")
    return by_pattern.agg(F.count("*").alias("docs"), F.sum("n_words").alias("words"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it in every lambda call."""
    return transform(array(value), body)[0]


def _compute_measurements(text: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_struct(words: Column, lines: Column) -> Column:
        measurements = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": octet_length(text)
            - octet_length(regexp_replace(text, "[#*$%&|<>]+", "")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(
                    lines, lambda line: ltrim(line).substr(1, 2).isin("- ", "* ", "• ")
                )
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
            "n_letterless_words": count_matches(
                rf"(?:^|[{_WHITESPACE_CHARS}])[^{_WHITESPACE_CHARS}\p{{L}}]++(?![^{_WHITESPACE_CHARS}])"
            ),
            "n_capital_runs": count_matches(r"\p{Lu}\p{Lu}+"),
            "n_broken_chars": length(text)
            - length(replace(text, lit("\N{REPLACEMENT CHARACTER}"))),
        }
        return struct(
            *(measurements[name].cast("bigint").alias(name) for name in MEASUREMENTS)
        )

    all_words = array_remove(split(text, f"[{_WHITESPACE_CHARS}]"), "")
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return _let(
        all_words,
        lambda words: _let(non_blank_lines, lambda lines: build_struct(words, lines)),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    line = rtrim(line, lit(" \t\r"))
    return line.endswith("...") | line.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram of ``REPEAT_WINDOW`` words that occurs more than once."""
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    # Fast path: if all hashes are distinct, no n-gram repeats, so most texts can skip sorting the n-grams.
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("text"),
            start.alias("at"),
        ),
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["text"].isin(
                get(sorted_ngrams, index - 1)["text"],
                get(sorted_ngrams, index + 1)["text"],
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = transform(
            duplicate_starts,
            lambda start, index: least(
                lit(REPEAT_WINDOW), start - get(duplicate_starts, index - 1)
            ),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) == size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(
            _let(_let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )
