"""Test the rule ledger against brute-force and SQL references. The low-quality texts are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from shoptrail.llm import queries
from shoptrail.llm.rule_ledger import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    Rule,
    compute_rule_ablations,
    apply_policy,
    build_ledger,
    compare_policies,
    build_rule_mask,
)
from tests.builders import collect_sorted
from tests.compare import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    load_llm_sql,
    make_documents_df,
    make_edge_case_documents_df,
    make_edge_case_rows,
    prose,
)

# Maps each text to the rules it violates.
EXPECTED_VIOLATIONS = {
    prose(0, 20): [],
    prose(0, 19): ["too_few_words"],
    f"{prose(1, 15)} {prose(2, 70)} {prose(1, 15)}": [],
    f"{prose(1, 15)} {prose(2, 69)} {prose(1, 15)}": ["repeated_passages"],
    f"{prose(3, 40)}\nread more\nread more\nread more": ["repeated_lines"],
    prose(4, 30).replace(" ", "# "): ["many_symbols"],
    prose(4, 10).replace(" ", "# "): ["too_few_words", "many_symbols"],
    prose(5, 30).replace(" ", "overlongendings "): ["odd_word_length"],
    prose(6, 30, "east").upper(): ["shouting"],
    prose(7, 30).replace("e", "\N{REPLACEMENT CHARACTER}"): ["broken_encoding"],
    "\n".join(f"- {prose(seed, 9)}" for seed in range(5)): ["mostly_bullets"],
    "\n".join(f"{seed} {prose(seed, 3)}… " for seed in range(9)): [
        "few_lettered_words",
        "trailing_ellipses",
    ],
}
MINOR_RULES = {"mostly_bullets", "few_lettered_words", "trailing_ellipses"}


def passes_filter(violations):
    return set(violations) <= MINOR_RULES and len(violations) <= 1


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    ledger_path = str(tmp_path_factory.mktemp("rules") / "ledger")
    build_ledger(make_documents_df(spark, EXPECTED_VIOLATIONS)).write.parquet(
        ledger_path
    )
    return spark.read.parquet(ledger_path)


def test_rule_verdicts_match_sql_and_quality_labels(spark, medium_dir, sample):
    expected = run_sql(load_llm_sql("rule_measurements"), medium_dir)
    report = queries.rule_verdicts(spark, medium_dir)
    report = report.toArrow()
    assert_same_rows(report.select(expected.column_names), expected)
    verdicts = report.to_pandas().join(sample, on="doc_id")
    assert not (verdicts.kept & verdicts.base_failed).any()
    labelled = verdicts[~verdicts.base_failed].dropna()
    assert (labelled.kept == labelled.quality).mean() >= 0.98


def test_metrics_match_brute_force_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    texts = [
        " ".join(
            rng.choices(["a", "b", "a\n", "ab"], [9, 3, 2, 1], k=rng.randrange(40))
        )
        for _ in range(300)
    ]
    docs = make_edge_case_documents_df(spark).unionByName(
        make_documents_df(spark, texts), allowMissingColumns=True
    )
    expected = [
        (doc_id, *brute_force.compute_text_metrics(text).values())
        for doc_id, text in [*make_edge_case_rows(), *enumerate(texts)]
    ]
    assert Counter(
        collect_sorted(
            build_ledger(docs), "doc_id", *brute_force.compute_text_metrics("")
        )
    ) == Counter(expected)


def test_each_rule_sets_its_bit_and_policy_allows_one_minor_violation(ledger):
    assert collect_sorted(
        apply_policy(ledger), "doc_id", "failure_bits", "kept", "policy_version"
    ) == [
        (doc_id, build_rule_mask(violations), passes_filter(violations), "v2")
        for doc_id, violations in enumerate(EXPECTED_VIOLATIONS.values())
    ]


def test_ablations_report_documents_recovered_by_dropping_each_rule(ledger):
    expected = []
    for rule in RULES:
        other_violations = {
            text: set(violations) - {rule.name}
            for text, violations in EXPECTED_VIOLATIONS.items()
            if rule.name in violations
        }
        recovered_word_counts = [
            len(text.split())
            for text in other_violations
            if passes_filter(other_violations[text])
            and not passes_filter(EXPECTED_VIOLATIONS[text])
        ]
        cooccurrence_masks = build_rule_mask(
            set.intersection(*other_violations.values())
        ), build_rule_mask(set.union(*other_violations.values()))
        expected.append(
            (
                rule.name,
                len(other_violations),
                len(recovered_word_counts),
                sum(recovered_word_counts),
                *cooccurrence_masks,
            )
        )
    assert collect_sorted(compute_rule_ablations(ledger)) == sorted(expected)


def test_compare_policies_does_not_need_text_column(ledger):
    changes = compare_policies(ledger, BASE_POLICY, CURRENT_POLICY)
    assert "text" not in ledger.columns
    expected = [(False, False, 3), (True, False, 6), (True, True, 3)]
    assert collect_sorted(changes, "kept_before", "kept_after", "docs") == expected


def test_rejects_missing_policy_rules_and_duplicate_rule_bits(spark):
    docs = make_documents_df(spark, ["text"])
    outdated_ledger = build_ledger(docs, RULES[:2])
    assert collect_sorted(apply_policy(outdated_ledger, BASE_POLICY), "kept") == [
        (False,)
    ]
    with pytest.raises(PySparkException, match="lacks a rule of policy v2"):
        apply_policy(outdated_ledger, CURRENT_POLICY).collect()
    with pytest.raises(ValueError, match="bit of its own"):
        build_ledger(docs, [*RULES, Rule(0, "twin", "true")])


def test_filtered_plan_has_no_python_udf_or_shuffle_and_computes_metrics_once(
    spark, small_dir, capsys
):
    apply_policy(build_ledger(queries.read_table(spark, small_dir, "documents"))).where(
        "kept"
    ).explain()
    plan = capsys.readouterr().out
    assert (
        not re.search("Python|Arrow|Exchange", plan)
        and plan.count("array_remove(") == 1
    )


def test_empty_input(spark):
    empty_ledger = build_ledger(make_documents_df(spark, []))
    assert (
        apply_policy(empty_ledger).collect()
        == compute_rule_ablations(empty_ledger).collect()
        == []
    )
