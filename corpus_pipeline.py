"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the
document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import jaccard, quality_classifier, quality_rules, secret_scan
from orderlake.llm.jobs import pack_tokens, read_table
from orderlake.llm.secret_examples import generate_synthetic_findings
from orderlake.sources.scratch import Scratch, materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, blank or violate a rule of the standard quality policy."""
    ledger_df = quality_rules.with_ledger(docs.select(DOCUMENT_COLUMNS))
    evaluated_df = quality_rules.apply_policy(ledger_df, quality_rules.STANDARD_POLICY)
    return evaluated_df.where("kept").select(DOCUMENT_COLUMNS)


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, blank or rejected by the co-trained classifier.

    Labelled examples are sampled from the raw documents, which still include the low-quality ones.
    If either class has no labels, the classifier rejects nothing.
    """
    raw_df, labels_df = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = quality_classifier.co_train(
        docs, quality_classifier.sample_labelled_examples(raw_df, labels_df)
    )
    return (
        model.score(docs.select(DOCUMENT_COLUMNS))
        .where("kept")
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per group.

    Blank documents are not deduplicated.
    """
    return jaccard.drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), width=5, percent=80
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars`` for the affected rows. No rows are dropped."""
    model = secret_scan.train_secret_filter(generate_synthetic_findings(spark))
    scanned_df = secret_scan.scan_secrets(docs.select(DOCUMENT_COLUMNS), model)
    n_chars = F.when(F.col("n_secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return scanned_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's tokens and sequence position. Null text is treated as empty."""
    return pack_tokens(docs)


PIPELINE_STAGES = [
    ("quality_rules", keep_by_rules),
    ("quality_classifier", keep_by_classifier),
    ("near_duplicates", keep_one_per_group),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = PIPELINE_STAGES
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
