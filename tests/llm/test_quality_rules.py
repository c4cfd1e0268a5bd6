"""Tests for quality metrics (against a brute-force reference), ledger policies and rule ablations.

The low-quality texts are synthetic.
"""

import random
import re
from collections import Counter

import pytest

from orderlake.llm import jobs, quality_rules
from orderlake.llm.quality_rules import (
    BASE_POLICY,
    RULE_BITS,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
)
from tests.helpers import get_executed_plan, collect_as_dict, collect_rows
from tests.llm.corpora import documents, generate_text, run_duckdb_statement, words

RNG = random.Random(5)
FAILING_TEXTS = {
    "too_few_words": generate_text(RNG, 9),
    "repeated_passages": " ".join(words(RNG, 40) * 2),
    "many_symbols": "## ".join(words(RNG, 60)),
    "odd_word_length": " ".join("".join(words(RNG, 9)) for _ in range(60)),
    "few_letters": " ".join(map(str, range(100, 160))),
    "shouting": generate_text(RNG, 60).upper(),
    "stuttering": " ".join(f"{word} {word}" for word in words(RNG, 30)),
    "short": generate_text(RNG, 10),
    "repeated_lines": "\nMenu\n".join(generate_text(RNG, 12) for _ in range(6)),
    "bullet_list": "\n".join(f"- {generate_text(RNG, 12)}" for _ in range(6)),
    "teasers": generate_text(RNG, 60).replace(".", "... "),
}


def compute_base_metrics(text: str | None) -> tuple:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    n_symbols = sum(map("".join(tokens).count, "#*$%&|<>"))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    texts = [
        *FAILING_TEXTS.values(),
        generate_text(RNG, 200),
        "\n".join(["A B"] * 9),
        None,
    ]
    output_dir = str(tmp_path_factory.mktemp("rules"))
    return quality_rules.store_ledger(
        documents(spark, list(enumerate(texts))), output_dir
    )


def test_metrics_match_brute_force_on_edge_case_texts(spark):
    fragments = [
        *"ab",
        "🌿#",
        "\xa0",
        "\x1c",
        *" " * 5,
        "\n",
        "\r\n",
        "\t",
        "\v",
        "a b a b a ",
    ]
    rows = [(n % 200, "".join(RNG.choices(fragments, k=n))) for n in range(300)]
    rows += [(None, None), (1, ""), (1, ""), (2, "x y z " * 70_000), (3, "x" * 300_000)]
    docs_df = documents(spark, rows, "n_words", "Failure_Bits", "row", "added")
    metrics_df = quality_rules.with_ledger(docs_df)
    expected = Counter(
        (doc_id, "clash", *compute_base_metrics(text)) for doc_id, text in rows
    )
    assert (
        collect_rows(metrics_df, "doc_id", "row", *quality_rules.METRIC_COLUMNS[:5])
        == expected
    )


def test_each_rule_violation_sets_its_failure_bit(ledger):
    failure_bits = collect_as_dict(ledger, "doc_id", "failure_bits")
    expected = {rule: RULE_BITS[rule] for rule in FAILING_TEXTS}
    expected["too_few_words"] |= RULE_BITS["short"]
    assert {
        rule: failure_bits[doc_id] for doc_id, rule in enumerate(FAILING_TEXTS)
    } == expected
    assert (
        failure_bits[len(FAILING_TEXTS)] == 0
        and failure_bits[len(FAILING_TEXTS) + 1] & RULE_BITS["mostly_repeated_lines"]
    )


def test_value_at_threshold_passes(spark):
    passage = words(RNG, 5)
    rows = [(n, " ".join(passage + words(RNG, n - 10) + passage)) for n in (49, 50)]
    result_df = quality_rules.apply_policy(
        quality_rules.with_ledger(documents(spark, rows)), BASE_POLICY
    )
    assert collect_as_dict(result_df, "doc_id", "broken_rules") == {
        49: ("repeated_passages",),
        50: (),
    }


def test_applies_multiple_policies_to_same_stored_ledger(ledger):
    for policy, expected_count in (
        (BASE_POLICY, 10),
        (STANDARD_POLICY, 5),
        (STRICT_POLICY, 1),
    ):
        passed_df = quality_rules.apply_policy(ledger, policy).where("kept")
        assert collect_rows(passed_df, "policy_version") == {
            (policy.version,): expected_count
        }


def test_ablations_match_policy_reevaluation(ledger):
    rows, expected = ledger.collect(), Counter()
    for rule, bit in RULE_BITS.items():
        masks = STANDARD_POLICY.mask, STANDARD_POLICY.mask ^ bit
        evaluations = [
            ({not row.failure_bits & mask for mask in masks}, row.n_words)
            for row in rows
        ]
        flipped_word_counts = [
            n_words for outcomes, n_words in evaluations if len(outcomes) > 1
        ]
        n_violations = sum(bool(row.failure_bits & bit) for row in rows)
        expected[
            rule,
            rule in STANDARD_POLICY.rules,
            n_violations,
            len(flipped_word_counts),
            sum(flipped_word_counts),
        ] += 1
    assert collect_rows(quality_rules.ablate_rules(ledger)) == expected


def test_empty_input_produces_empty_ledger(spark):
    assert quality_rules.ablate_rules(
        quality_rules.store_ledger(documents(spark, []))
    ).isEmpty()


def test_filter_computes_metrics_once_without_python_udfs_or_shuffle(spark, sample):
    docs_df = jobs.read_table(spark, sample, "documents")
    plan = get_executed_plan(
        quality_rules.apply_policy(quality_rules.with_ledger(docs_df)).where("kept")
    )
    assert plan.count(quality_rules.SYMBOL_PATTERN) == 1
    assert not re.search("Python|Arrow|Exchange", plan)


def test_sample_matches_sql_and_keeps_high_quality_documents(spark, sample):
    result_df = jobs.evaluate_quality_rules(spark, sample)
    columns, expected = run_duckdb_statement(
        sample, jobs.statement("base_measurements")
    )
    assert collect_rows(result_df, *columns) == expected
    labelled_df = result_df.join(jobs.read_table(spark, sample, "labels"), "doc_id")
    outcomes = collect_rows(labelled_df, "base_failed", "quality", "kept")
    assert outcomes[False, 1, False] <= 0.01 * outcomes[False, 1, True]
    assert (
        outcomes[True, 0, True]
        == outcomes[True, 1, True]
        == outcomes[False, 0, True]
        == 0
    )
    assert jobs.ablate_quality_rules(spark, sample).count() == len(RULES)
