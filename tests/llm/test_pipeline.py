"""End-to-end tests for the corpus pipeline. The low-quality texts and credential are synthetic."""

import random
from collections import Counter

import corpus_pipeline
from orderlake.llm import bpe, jobs, packing
from orderlake.llm.secret_scan import MASK
from orderlake.llm.tokenizer import pack_ids
from orderlake.sources.scratch import materialize
from tests.helpers import collect_as_dict, collect_rows
from tests.llm.corpora import documents, create_df, generate_text

LABELS_SCHEMA = "doc_id long, quality int"


def test_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(10)
    clean = {n: generate_text(rng, rng.randint(100, 400)) for n in range(60)} | {
        60: generate_text(rng, 3000)
    }
    # These pass every quality rule, so only the classifier, trained on the labelled subset, can drop them.
    spam = {n: generate_text(rng, 200).replace(" ", "?! ") for n in range(100, 130)}
    invalid = {
        200: None,
        201: "",
        202: "too short",
        203: "the same five words again " * 30,
    }
    duplicates = {300: clean[1], 301: f"{clean[2]} One more line."}
    with_secret = {
        400: f'{generate_text(rng, 150)} token = "9d41c07be3a85f26d0b7e19c4a3f8562eb70d1ac" there'
    }
    rows = [*(clean | spam | invalid | duplicates | with_secret).items(), (3, clean[3])]
    labels = [(n, 1) for n in range(40)] + [(n, 0) for n in range(100, 120)]
    docs_df = documents(spark, rows, "kept", "n_words", "findings")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    remaining_ids = Counter((doc_id,) for doc_id, _ in rows)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, (invalid, spam, [*duplicates, 3], [])
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        remaining_ids -= Counter((doc_id,) for doc_id in dropped_ids)
        assert docs_df.dtypes == documents(spark, []).dtypes
        assert collect_rows(docs_df, "doc_id") == remaining_ids
    texts = collect_as_dict(docs_df, "doc_id", "text")
    assert texts.pop(400).endswith(f'token = "{MASK}" there') and texts == clean
    assert docs_df.where("n_chars != length(text)").isEmpty()
    assert (
        collect_rows(
            corpus_pipeline.pack(spark, docs_df, "").where("piece = 0"), "doc_id"
        )
        == remaining_ids
    )


def test_packed_sequences_contain_all_document_tokens(spark):
    rng = random.Random(11)
    texts = [
        None,
        "",
        f"token = {MASK}",
        *(generate_text(rng, n) for n in (5, 200, 200, 3000)),
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    packed_df = materialize(corpus_pipeline.pack(spark, docs_df, ""))
    sequences = collect_as_dict(
        packing.assemble_sequences(packed_df), "sequence_id", "tokens"
    )

    tokens_by_doc = dict.fromkeys(range(len(texts)), b"")
    for row in packed_df.orderBy("piece").collect():
        sequence_tail = sequences[row.sequence_id][row.offset * bpe.ID_BYTES :]
        tokens_by_doc[row.doc_id] += sequence_tail[: row.length * bpe.ID_BYTES]
    encoded_rows = bpe.encode(
        docs_df, bpe.Vocabulary.load(spark, jobs.BYTE_VOCABULARY, None)
    ).collect()
    end_token = pack_ids([jobs.END_OF_DOCUMENT_ID])
    assert tokens_by_doc == {
        row.doc_id: (row.tokens or b"") + end_token for row in encoded_rows
    }


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, [], LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
