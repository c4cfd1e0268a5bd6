"""Detect and redact credentials using built-in Spark functions.

Broad patterns match candidates, most of which are harmless: hashes, identifiers, placeholders. A
random forest trained on labelled findings filters out these false positives. It is evaluated as a
per-row expression, so a scan is a single pass over the texts without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.expressions import (
    split_on_matches,
    let,
    get_matches,
    replace_matches,
    get_match_contexts,
    with_struct_fields,
)
from orderlake.llm.forest import Forest
from orderlake.llm.secret_features import CANDIDATE_PATTERN, CONTEXT_CHARS, features
from orderlake.sources.scratch import Scratch

MASK = "<SECRET>"


def train_secret_filter(
    findings: DataFrame, max_findings: int = 50_000, n_trees: int = 24, depth: int = 10
) -> Forest:
    """Fit a random forest on at most ``max_findings`` labelled findings, sampled by hash.

    Each finding has a ``value``, the text ``before`` and ``after`` it, a ``path`` and ``is_secret``.
    Findings without a value or label are ignored. Raises ValueError unless both classes are present.
    """
    input_cols = [F.col(name) for name in ("value", "before", "after", "path")]
    labelled = findings.where("value != '' AND is_secret IS NOT NULL")
    sampled = labelled.orderBy(F.xxhash64(*input_cols), "is_secret").limit(max_findings)
    label = F.col("is_secret").cast("double").alias("label")
    with Scratch(findings.sparkSession) as scratch:
        train_set = scratch.keep(
            sampled.select(features(*input_cols).alias("features"), label)
        )
        if train_set.select("label").distinct().count() < 2:
            raise ValueError(
                "Training needs findings that are secrets and findings that are not"
            )
        return Forest.fit(train_set, n_trees, depth)


def scan_secrets(
    docs: DataFrame, forest: Forest, path_col: str = "source", threshold: float = 0.5
) -> DataFrame:
    """Redact the secrets in each full ``text``, and add ``findings`` and ``n_secrets``.

    Each candidate produces a finding with its zero-based ``start`` and ``length`` in the original
    text, its ``score``, and ``is_secret`` (``score >= threshold``). Existing columns with the same
    names are overwritten. ``path_col`` is the column holding each text's source path; a null path
    is treated as empty. Null text stays null, with no findings. Rows are scanned independently, so
    null and duplicate ids have no effect. Empty input returns an empty DataFrame.
    """

    def score_candidate(match: Column, context: Column) -> Column:
        def build_finding(score: Column) -> Column:
            return F.struct(
                match["start"].alias("start"),
                F.length(match["value"]).alias("length"),
                score.alias("score"),
                (score >= threshold).alias("is_secret"),
            )

        feature_vector = features(
            match["value"], context["before"], context["after"], F.col(path_col)
        )
        return let(forest.probability(feature_vector), build_finding)

    def scan(split_text: Column) -> Column:
        def build_result(findings: Column) -> Column:
            secret_flags = findings["is_secret"]
            replacements = F.zip_with(
                secret_flags,
                split_text["values"],
                lambda is_secret, value: F.when(is_secret, MASK).otherwise(value),
            )
            return F.struct(
                replace_matches(split_text, replacements).alias("text"),
                findings.alias("findings"),
                F.size(F.array_remove(secret_flags, False)).alias("n_secrets"),
            )

        return let(
            F.zip_with(
                get_matches(split_text),
                get_match_contexts(split_text, CONTEXT_CHARS),
                score_candidate,
            ),
            build_result,
        )

    return with_struct_fields(
        docs, let(split_on_matches(F.col("text"), CANDIDATE_PATTERN), scan)
    )
