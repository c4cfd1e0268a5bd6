"""Heuristic quality rules, with per-document results stored in a ledger table.

Metrics are computed once per text, and each violated rule sets one bit. A *policy* is a bitmask of
the rules to enforce. Changing the policy or measuring each rule's impact only needs bitwise
operations on the narrow ledger, without rereading the text. Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.expressions import let, total, with_struct_fields
from orderlake.sources.scratch import target_or_scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letterless_words",
    "n_capital_words",
    "n_stutters",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

# Failure condition of each rule. Order determines the bits in stored ledgers, so only append rules.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "few_letters": "100 * n_letterless_words > 40 * n_words",
    "shouting": "100 * n_capital_words > 50 * n_words",
    "stuttering": "100 * n_stutters > 30 * n_words",
    "mostly_repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "short": "n_words < 50",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "teasers": "100 * n_ellipsis_lines > 30 * n_lines",
}
RULE_BITS = {rule: 1 << index for index, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that reject a document. Published versions must not change."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        return sum({RULE_BITS[rule] for rule in self.rules})

    def tightened(self, *rules: str) -> Policy:
        """Return the next policy version, with ``rules`` added."""
        return Policy(self.version + 1, self.rules + rules)

    def broken(self) -> Column:
        """Return the bitmask of this policy's rules that a ledger row violates."""
        return F.col("failure_bits").bitwiseAND(self.mask)


BASE_POLICY = Policy(1, ("too_few_words", "repeated_passages"))
STANDARD_POLICY = BASE_POLICY.tightened(
    "many_symbols",
    "odd_word_length",
    "few_letters",
    "shouting",
    "stuttering",
    "mostly_repeated_lines",
)
STRICT_POLICY = STANDARD_POLICY.tightened(
    "short", "repeated_lines", "bullet_list", "teasers"
)


def with_ledger(docs: DataFrame) -> DataFrame:
    """Add the ``METRIC_COLUMNS`` for each full ``text``, and the ``failure_bits`` of all rules.

    Existing columns with the same names are overwritten. Null or blank text gets 0 for every metric
    and fails ``too_few_words``. A value exactly at a rule's threshold passes. Rows are evaluated
    independently without a shuffle, so null and duplicate ids have no effect. Empty input returns
    an empty DataFrame.
    """
    with_metrics = with_struct_fields(
        docs, _compute_text_metrics(F.coalesce("text", F.lit("")))
    )
    bits = (
        F.expr(condition).cast("long") * RULE_BITS[rule]
        for rule, condition in RULES.items()
    )
    return with_metrics.withColumn(
        "failure_bits", reduce(lambda a, b: a.bitwiseOR(b), bits)
    )


def store_ledger(docs: DataFrame, target: str | None = None) -> DataFrame:
    """Write ``doc_id``, metrics and failure bits to ``target/ledger``, and read them back."""
    spark = docs.sparkSession
    ledger = with_ledger(docs.select("doc_id", "text")).drop("text")
    path = f"{target_or_scratch(spark, target)}/ledger"
    ledger.write.parquet(path)
    return spark.read.schema(ledger.schema).parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``broken_rules`` (names of violated policy rules)."""
    violated_rules = (
        F.when(_violates_any_rule(F.lit(RULE_BITS[rule])), rule)
        for rule in policy.rules
    )
    return ledger.withColumns(
        {
            "kept": policy.broken() == 0,
            "policy_version": F.lit(policy.version),
            "broken_rules": F.array_compact(F.array(*violated_rules)),
        }
    )


def ablate_rules(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Measure the impact of removing each rule from the policy, or adding it.

    Returns one row per ``rule`` with ``in_policy``, ``n_breaking`` (documents that violate it), and
    ``n_flipped`` and ``flipped_words`` (documents and words whose outcome depends on that rule
    alone). An empty ledger returns an empty DataFrame.
    """
    bitmask_counts = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    rules = F.explode(
        F.create_map(*(F.lit(item) for entry in RULE_BITS.items() for item in entry))
    )
    bit = F.col("bit")
    is_flipped = _violates_any_rule(bit.bitwiseXOR(policy.mask)) != _violates_any_rule(
        F.lit(policy.mask)
    )
    return (
        bitmask_counts.select("*", rules.alias("rule", "bit"))
        .groupBy("rule", (bit.bitwiseAND(policy.mask) != 0).alias("in_policy"))
        .agg(
            F.sum(_violates_any_rule(bit).cast("long") * F.col("n_docs")).alias(
                "n_breaking"
            ),
            F.sum(is_flipped.cast("long") * F.col("n_docs")).alias("n_flipped"),
            F.sum(is_flipped.cast("long") * F.col("n_words")).alias("flipped_words"),
        )
    )


def _violates_any_rule(mask: Column) -> Column:
    return F.col("failure_bits").bitwiseAND(mask) != 0


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(
                _build_ngrams(words), _count_words_in_repeated_ngrams
            ),
            "n_lines": F.size(lines),
            "n_letterless_words": _count_matching(words, r"\A\P{L}++\z"),
            "n_capital_words": _count_matching(words, r"\A\P{L}*+\p{Lu}{2}\P{Ll}*+\z"),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_bullet_lines": _count_matching(lines, r"\A\s*+[-*•‣▪]"),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: _ends_with_ellipsis(line))
            ),
        }
        return F.struct(
            *(counts[name].cast("long").alias(name) for name in METRIC_COLUMNS)
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_matching(texts: Column, pattern: str) -> Column:
    return F.size(F.filter(texts, lambda text: text.rlike(pattern)))


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _build_ngrams(words: Column) -> Column:
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    return F.transform(
        start_words,
        lambda word, i: F.concat_ws(
            " ", word, *(words[i + n] for n in range(1, REPEAT_WINDOW))
        ),
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Sort the n-grams so that duplicates are adjacent, then count the words those cover."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                *(F.get(sorted_entries, i + offset)["window"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

        return total(F.transform(starts, count_new_words))

    entries = F.transform(
        windows, lambda text, i: F.struct(text.alias("window"), i.alias("start"))
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    starts = let(F.sort_array(entries), find_duplicate_starts)
    return F.when(all_distinct, 0).otherwise(let(starts, count_covered_words))
