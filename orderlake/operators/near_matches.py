"""Find strings within an edit distance of 1 without an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.execution import shuffle_width
from orderlake.operators.joins import splittable_join
from orderlake.operators.pairs import tiled_join
from orderlake.sources.scratch import Scratch, materialize


def find_pairs_within_one_edit(df: DataFrame) -> DataFrame:
    """Return pairs ``id_a < id_b`` in the same ``scope`` whose ``text`` has ``distance`` 0 or 1.

    ``df`` must have a unique ``id`` and no nulls. Strings are deduplicated before matching and
    joined back to their rows at the end, so the cost depends only on the text and output sizes.
    """
    df = materialize(df.select("id", "scope", "text"))
    distinct_texts = df.groupBy("scope", "text").agg(
        F.min("id").alias("spelling"), F.count("*").alias("n")
    )
    with Scratch(df.sparkSession) as scratch:
        candidates = materialize(_find_candidate_pairs(distinct_texts, scratch))
    with_text_ids = splittable_join(df, distinct_texts.drop("n"), ["scope", "text"])

    def build_join_side(side: str) -> DataFrame:
        renamed = with_text_ids.withColumnsRenamed(
            {c: f"{c}_{side}" for c in ("id", "text", "spelling")}
        )
        return splittable_join(renamed, candidates, f"spelling_{side}")

    # Candidates are matched by hash, so verify the scope and edit distance on the actual values.
    pairs = tiled_join(
        build_join_side("a"),
        build_join_side("b"),
        ["scope", *candidates.columns],
        "n_a",
        "n_b",
    )
    unique_pairs = pairs.where("spelling_a != spelling_b OR id_a < id_b")
    return unique_pairs.selectExpr(
        "least(id_a, id_b) AS id_a",
        "greatest(id_a, id_b) AS id_b",
        "IF(text_a = text_b, 0, levenshtein(text_a, text_b)) AS distance",
    ).where("distance <= 1")


def _find_candidate_pairs(distinct_texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Return candidate pairs of strings one edit apart, plus a self-pair per duplicated string.

    Two distinct strings are one edit apart if and only if deleting the same position from both, or
    some position from one, makes them equal. Position 0 means no deletion. Strings that share a
    deletion variant are paired with a tiled join, which handles groups of any size.
    """
    deletion_variant = F.expr(
        "concat(left(text, deleted - 1), substring(text, deleted + 1))"
    )
    variants = (
        distinct_texts.repartition(
            shuffle_width(distinct_texts.sparkSession), "spelling"
        )
        .withColumn("deleted", F.explode(F.sequence(F.lit(0), F.length("text"))))
        .select(
            F.xxhash64("scope", deletion_variant).alias("variant"),
            "spelling",
            "n",
            "deleted",
        )
    )
    variant_counts = variants.groupBy("variant").count().where("count > 1")
    shared_variants = scratch.keep(splittable_join(variants, variant_counts, "variant"))
    left, right = (
        shared_variants.withColumnsRenamed(
            {c: f"{c}_{side}" for c in ("spelling", "n", "deleted")}
        )
        for side in "ab"
    )
    is_one_edit = "spelling_a < spelling_b AND (deleted_a = deleted_b OR 0 IN (deleted_a, deleted_b))"
    candidates = tiled_join(
        left, right, variant_counts.columns, "count", "count"
    ).where(is_one_edit)
    self_pairs = distinct_texts.where("n > 1").select("spelling", "spelling", "n", "n")
    return (
        candidates.select("spelling_a", "spelling_b", "n_a", "n_b")
        .distinct()
        .union(self_pairs)
    )
