"""Tests for the co-trained classifier, evaluated on held-out labels. Low-quality texts are synthetic."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlake.llm import jobs
from orderlake.llm.quality_classifier import (
    CoTrainingSettings,
    classify_quality,
    co_train,
    sample_labelled_examples,
)
from orderlake.llm.quality_views import VIEWS
from tests.helpers import collect_as_dict, collect_rows
from tests.llm.corpora import DOCUMENTS_SCHEMA, documents, create_df, generate_text

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def tables(spark, sample):
    return tuple(
        jobs.read_table(spark, sample, name) for name in ("documents", "labels")
    )


@pytest.fixture(scope="module")
def model(tables):
    docs_df, labels_df = tables
    return co_train(
        docs_df, sample_labelled_examples(docs_df, labels_df.where("doc_id % 2 = 0"))
    )


def test_predicts_held_out_labels_with_calibrated_scores(tables, model):
    docs_df, labels_df = tables
    scored_pdf = (
        model.score(docs_df)
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .toPandas()
    )
    recall_by_class = (
        (scored_pdf.kept == scored_pdf.quality).groupby(scored_pdf.quality).mean()
    )
    assert model.n_pseudo_labels > 0
    assert recall_by_class[0] >= 0.9 and recall_by_class[1] >= 0.98
    assert np.square(scored_pdf.quality_score - scored_pdf.quality).mean() < 0.02


def test_co_training_improves_metadata_accuracy_on_unlabelled_sources(spark):
    rng = random.Random(6)

    def make_document(n):
        text = generate_text(rng, 120).upper() if n % 2 else generate_text(rng, 120)
        return n, text, "en", f"{'known' if n < 60 else 'new'} site {n % 2}", len(text)

    docs_df = create_df(spark, list(map(make_document, range(300))), DOCUMENTS_SCHEMA)
    examples_df = sample_labelled_examples(
        docs_df, create_df(spark, [(n, 1 - n % 2) for n in range(60)], LABELS_SCHEMA)
    )

    def compute_metadata_accuracy(rounds):
        scored_df = classify_quality(
            docs_df, examples_df, CoTrainingSettings(rounds=rounds, per_round=40)
        )
        is_correct = (F.col("metadata_score") > 0.5) == (F.col("doc_id") % 2 == 0)
        return (
            scored_df.where("doc_id >= 60")
            .agg(F.avg(is_correct.cast("int")))
            .first()[0]
        )

    assert compute_metadata_accuracy(2) > max(0.95, compute_metadata_accuracy(0) + 0.15)


def test_resolves_labels_by_majority_vote_and_limits_sample_size(spark):
    docs_df = documents(
        spark, [(n, f"text {n}") for n in (1, 1, 2, 3, 4, 5)] + [(6, None)], "vote"
    )
    votes = [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 7),
        (6, 1),
        (None, 1),
    ]
    labels_df = create_df(spark, votes, LABELS_SCHEMA, "text")
    assert collect_as_dict(
        sample_labelled_examples(docs_df, labels_df), "doc_id", "label"
    ) == {1: True, 2: False}
    assert (
        sample_labelled_examples(
            docs_df, labels_df, settings=CoTrainingSettings(max_labelled=1)
        ).count()
        <= 1
    )


def test_training_avoids_extra_float_copies_of_features(spark):
    rng = np.random.default_rng(8)
    features = rng.integers(0, 256, (12_000, VIEWS["metadata"].stop), np.uint8)
    columns = {
        "text_key": rng.permutation(len(features)),
        "label": features[:, 0] > 127,
    }
    examples_df = spark.createDataFrame(
        pa.table(columns | {"views": list(map(bytes, features))})
    )
    docs_df = documents(spark, [])

    tracemalloc.start()
    try:
        fitted_model = co_train(docs_df, examples_df, CoTrainingSettings(rounds=0))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert fitted_model.view_weights["content"][:-1].argmax() == 0
    # The design matrix is memory-mapped, so tracemalloc ignores it. An extra float copy would hit this limit.
    assert peak_bytes < 4 * features.nbytes


def test_handles_edge_case_rows_and_column_name_collisions(spark, tables, model):
    high_quality_text = (
        tables[0]
        .join(tables[1], "doc_id")
        .where("quality = 1 AND n_chars > 2000")
        .first()
        .text
    )
    rows = [(1, None, None, None, None), (2, " \n", "", "", 0)]
    rows += [(3, "### " * 300_000, "en", "a", -1)]
    rows += [(None, high_quality_text, None, None, None)] * 2
    scored_df = model.score(
        create_df(spark, rows, DOCUMENTS_SCHEMA, "kept", "views", "Quality_Score")
    )
    assert collect_rows(scored_df, "doc_id", "kept", "views") == Counter(
        (doc_id, doc_id is None, "clash") for doc_id, *_ in rows
    )
    assert len(collect_rows(scored_df.where("doc_id IS NULL"), "quality_score")) == 1


@pytest.mark.parametrize("votes", [[], [(1, 0)]])
def test_keeps_all_documents_when_a_class_is_missing(spark, votes):
    labels_df = create_df(spark, votes, LABELS_SCHEMA)
    for rows in ([], [(1, "one text"), (2, "another")]):
        docs_df = documents(spark, rows)
        scored_df = classify_quality(
            docs_df, sample_labelled_examples(docs_df, labels_df)
        )
        assert collect_rows(scored_df, "quality_score", "kept") == Counter(
            [(0.5, True)] * len(rows)
        )


def test_trains_with_one_example_per_class(spark):
    docs_df = documents(
        spark, [(1, generate_text(random.Random(7), 50)), (2, "$$$ " * 50)]
    )
    examples_df = sample_labelled_examples(
        docs_df, create_df(spark, [(1, 1), (2, 0)], LABELS_SCHEMA)
    )
    assert collect_as_dict(
        classify_quality(docs_df, examples_df), "doc_id", "kept"
    ) == {1: True, 2: False}
