"""Jobs that run each corpus operator, with production settings, on a corpus directory.

A corpus directory contains the ``documents``, ``labels``, ``pages``, ``embeddings`` and
``conversations`` tables, each stored as ``<name>.parquet``.
"""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    bpe,
    jaccard,
    neighbours,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    secret_scan,
    warc,
)
from orderlake.llm.secret_examples import generate_synthetic_findings
from orderlake.sources.scratch import Scratch

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
# For trial runs only: anyone who knows the key can reverse the pseudonymization.
DEMO_KEY = "trial run"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def statement(name: str) -> str:
    """Load the DuckDB reference query used to validate some or all of a job's output columns."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def compute_token_digests(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its ids and text."""
    vocabulary = bpe.Vocabulary.load(spark, WORD_VOCABULARY, tokenizer_dir)
    return bpe.encode_and_decode(
        read_table(spark, corpus_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        bpe.count_tokens("tokens").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the placement of each chunk."""
    return build_packing_manifest(
        read_table(spark, corpus_dir, "documents"), tokenizer_dir
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize, chunk and pack documents, replacing each chunk's token ids with a checksum."""
    return packing.pack_chunks(
        _build_checksummed_chunks(docs, tokenizer_dir).drop("tokens"), SEQUENCE_TOKENS
    )


def pack_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the ``build_packing_manifest`` columns plus chunk ``tokens`` for sequence assembly."""
    packed_df = packing.pack_chunks(
        _build_checksummed_chunks(docs, tokenizer_dir), SEQUENCE_TOKENS
    )
    return packed_df.select(*packed_df.drop("tokens").columns, "tokens")


def _build_checksummed_chunks(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    vocabulary = bpe.Vocabulary.load(docs.sparkSession, BYTE_VOCABULARY, tokenizer_dir)
    chunks = packing.split_into_chunks(
        bpe.encode(docs, vocabulary), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return chunks.withColumn("ids_crc32", F.crc32("tokens"))


def mask_document_secrets(
    spark: SparkSession, corpus_dir: str, findings_path: str | None = None
) -> DataFrame:
    """Mask the credentials in each document and score every candidate secret.

    ``findings_path`` is a Parquet table of labelled findings to train on instead of synthetic ones.
    """
    train_df = (
        spark.read.parquet(findings_path)
        if findings_path
        else generate_synthetic_findings(spark)
    )
    docs = read_table(spark, corpus_dir, "documents")
    scanned_df = secret_scan.scan_secrets(
        docs, secret_scan.train_secret_filter(train_df)
    )
    return scanned_df.select("doc_id", "text", "n_secrets", "findings")


def score_document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Co-train the quality classifier on the labels and all documents, then score each document."""
    docs = read_table(spark, corpus_dir, "documents")
    examples = quality_classifier.sample_labelled_examples(
        docs, read_table(spark, corpus_dir, "labels")
    )
    return quality_classifier.classify_quality(docs, examples)


def evaluate_quality_rules(
    spark: SparkSession, corpus_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the rule ledger for all documents and evaluate them against the standard policy."""
    ledger = quality_rules.store_ledger(
        read_table(spark, corpus_dir, "documents"), output_path
    )
    evaluated_df = quality_rules.apply_policy(
        ledger, quality_rules.STANDARD_POLICY
    ).withColumn("base_failed", quality_rules.BASE_POLICY.broken() != 0)
    leading_columns = [
        "doc_id",
        *quality_rules.METRIC_COLUMNS[:5],
        "base_failed",
        "kept",
    ]
    return evaluated_df.select(
        *leading_columns, *evaluated_df.drop(*leading_columns).columns
    )


def ablate_quality_rules(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Measure how much of the corpus each quality rule affects under the standard policy."""
    ledger = quality_rules.store_ledger(read_table(spark, corpus_dir, "documents"))
    return quality_rules.ablate_rules(ledger, quality_rules.STANDARD_POLICY)


def archive_pages(
    spark: SparkSession, corpus_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in ``output_path``, then read back and index the records."""
    with Scratch(spark) as scratch:
        archive_dir = output_path or scratch.path
        chunks = warc.pages_to_chunks(read_table(spark, corpus_dir, "pages"))
        warc.write_archives(chunks, archive_dir, in_order=True)
        return warc.index_records(warc.read_archives(spark, archive_dir))


def pseudonymize_documents(
    spark: SparkSession, corpus_dir: str, key: str = DEMO_KEY
) -> DataFrame:
    """Replace the personal data in each document with pseudonyms and report their positions."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return personal_data.pseudonymize(docs, key).withColumn(
        "n_replaced", F.size("personal_data")
    )


def near_duplicate_components(
    spark: SparkSession,
    corpus_dir: str,
    width: int = 3,
    percent: int = 90,
    all_links: bool = True,
) -> DataFrame:
    """Return each document's near-duplicate component and, with ``all_links``, direct link count."""
    docs = read_table(spark, corpus_dir, "documents")
    return jaccard.jaccard_components(docs, width, percent, all_links)


def find_nearest_embeddings(
    spark: SparkSession, corpus_dir: str, query_every: int = 50
) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % query_every == 0)
    )
