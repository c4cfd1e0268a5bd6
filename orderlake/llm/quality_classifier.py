"""A document quality classifier, trained by co-training (Blum and Mitchell, 1998).

One logistic regression model uses content features and another uses page metadata. In each round
both score all unlabelled documents, and each model's most confident predictions become
pseudo-labels for the other. The models are then calibrated and combined on a held-out labelled set.

Each model is fitted in memory on at most ``max_labelled`` labelled rows and ``rounds * per_round``
pseudo-labelled rows. Sample selection and scoring run over all documents. Features stay quantized
to one byte each: only the training set being fitted is held as floats, in a single copy.
"""

from __future__ import annotations

import mmap
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.execution import shuffle_width
from orderlake.llm.expressions import with_struct_fields
from orderlake.llm.quality_views import (
    QUANTIZATION_SCALE,
    N_FEATURES,
    VIEWS,
    as_matrix,
    build_document_views,
)
from orderlake.operators.dedupe import first_per_key, top_per_key
from orderlake.sources.scratch import Scratch, materialize

_VIEW_RIDGE = 0.1
_CALIBRATION_RIDGE = 1.0
_NEWTON_STEPS = 30
# Scoring needs 12 bytes per quantized byte, so rows are processed in blocks of this size.
_BLOCK_ROWS = 256
_SCORE_COLUMNS = [f"{view}_score" for view in VIEWS] + ["quality_score"]


@dataclass(frozen=True)
class CoTrainingSettings:
    """Hyperparameters. One in ``held_out_every`` labelled texts is held out for calibration."""

    max_labelled: int = 20_000
    held_out_every: int = 4
    rounds: int = 3
    per_round: int = 400
    min_confidence: float = 0.95
    threshold: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view weights and ensemble weights, each with the intercept last."""

    view_weights: dict[str, np.ndarray]
    combination: np.ndarray
    threshold: float
    n_pseudo_labels: int = 0

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``content_score``, ``metadata_score``, ``quality_score`` and ``kept``.

        Scores are probabilities of good quality, and the threshold is inclusive. Existing columns
        with the same names are overwritten. Null or blank text scores 0; a null source or language
        is treated as a regular category. Rows are scored independently without a shuffle, so null
        and duplicate ids have no effect. Empty input returns an empty DataFrame.
        """
        return self._judge(docs, build_document_views())

    def _judge(self, df: DataFrame, views: Column) -> DataFrame:
        view_weights = self.view_weights
        combination = self.combination

        @F.arrow_udf(", ".join(f"{name} double" for name in _SCORE_COLUMNS))
        def predict_scores(quantized: pa.Array) -> pa.Array:
            logits = _view_logits(view_weights, as_matrix(quantized.drop_null()))
            scores = np.zeros((len(_SCORE_COLUMNS), len(quantized)))
            has_words = quantized.is_valid().to_numpy(zero_copy_only=False)
            scores[:, has_words] = _sigmoid(
                np.vstack([logits.T, _linear(logits, combination)])
            )
            return pa.StructArray.from_arrays(list(scores), _SCORE_COLUMNS)

        scored = with_struct_fields(df, predict_scores(views))
        return scored.withColumn("kept", F.col("quality_score") >= self.threshold)


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Return the views and ``label`` of at most ``max_labelled`` documents, sampled by id hash.

    Labels other than 0 and 1 are ignored. Multiple labels for a document are resolved by majority
    vote, and ties are dropped.
    """
    votes = (
        labels.where(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias("vote"))
    )
    sampled = (
        votes.where("vote != 0.5")
        .orderBy(F.xxhash64("doc_id"))
        .limit(settings.max_labelled)
    )
    pages = docs.select("doc_id", "text", "source", "lang", "n_chars")
    joined = pages.join(F.broadcast(sampled), "doc_id")
    examples = _extract_views(joined, (F.col("vote") > 0.5).alias("label")).where(
        "views IS NOT NULL"
    )
    return first_per_key(examples, ["doc_id"], ["text_key", "views"])


def co_train(
    docs: DataFrame,
    examples: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> QualityModel:
    """Train a model on the output of ``sample_labelled_examples`` and all of ``docs``.

    If the examples do not include both classes, the model scores every text 0.5.
    """
    with Scratch(docs.sparkSession) as scratch:
        return _co_train(scratch.keep(_extract_views(docs)), examples, settings)


def classify_quality(
    docs: DataFrame,
    examples: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Return ``doc_id`` and the results of ``co_train(...).score(docs)``, reading each text once."""
    with Scratch(docs.sparkSession) as scratch:
        pool = scratch.keep(_extract_views(docs))
        scored = _co_train(pool, examples, settings)._judge(pool, F.col("views"))
        return materialize(scored.select("doc_id", *_SCORE_COLUMNS, "kept"))


def _extract_views(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    text_key = F.xxhash64("text").alias("text_key")
    return docs.select(
        "doc_id", text_key, build_document_views().alias("views"), *extra_cols
    )


def _co_train(
    pool: DataFrame, examples: DataFrame, settings: CoTrainingSettings
) -> QualityModel:
    used_keys, matrix, labels = _collect_examples(examples)
    if len(set(labels)) < 2:
        zero_weights = {
            view: np.zeros(cols.stop - cols.start + 1) for view, cols in VIEWS.items()
        }
        return QualityModel(zero_weights, np.zeros(len(VIEWS) + 1), settings.threshold)

    # Split by text hash so duplicates land in the same split. The first example of each class
    # always stays in the training set.
    is_held_out = used_keys % settings.held_out_every == 0
    is_held_out[[labels.argmin(), labels.argmax()]] = False
    train_sets = {
        view: [(matrix[~is_held_out, cols], labels[~is_held_out])]
        for view, cols in VIEWS.items()
    }
    held_out = matrix[is_held_out]
    del matrix

    def fit(n_pseudo_labels: int) -> QualityModel:
        weights, combination = _fit_views(train_sets, held_out, labels[is_held_out])
        return QualityModel(weights, combination, settings.threshold, n_pseudo_labels)

    model = fit(0)
    for _ in range(settings.rounds):
        pseudo_labels = _select_pseudo_labels(
            pool, model, used_keys, labels.mean(), settings
        )
        if not pseudo_labels:
            break
        for student_view, cols in VIEWS.items():
            new_examples = [row for row in pseudo_labels if row.teacher != student_view]
            views = as_matrix(
                pa.array([row.views for row in new_examples], pa.binary())
            )
            train_sets[student_view].append(
                (views[:, cols], np.array([row.label for row in new_examples], bool))
            )
        used_keys = np.concatenate([used_keys, [row.text_key for row in pseudo_labels]])
        model = fit(model.n_pseudo_labels + len(pseudo_labels))
    return model


def _collect_examples(examples: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the examples' text keys, quantized views and labels to the driver, sorted by key."""
    labelled = examples.select("text_key", "views", "label").toArrow()
    keys = labelled["text_key"].to_numpy()
    labels = labelled["label"].to_numpy()
    order = np.argsort(keys, kind="stable")
    row_indices = np.argsort(order)
    matrix = _allocate_matrix(len(keys), N_FEATURES, np.dtype(np.uint8))
    for chunk in labelled["views"].chunks:
        matrix[row_indices[: len(chunk)]] = as_matrix(chunk)
        row_indices = row_indices[len(chunk) :]
    return keys[order], matrix, labels[order]


def _select_pseudo_labels(
    pool: DataFrame,
    model: QualityModel,
    used_keys: np.ndarray,
    positive_ratio: float,
    settings: CoTrainingSettings,
) -> list:
    """Select each view's most confident predictions on unused texts, in the labelled class ratio.

    Predictions that disagree with the ensemble are dropped, so that a weak view does not propagate
    its errors to a strong one.
    """
    spark = pool.sparkSession
    used = F.broadcast(spark.createDataFrame(pa.table({"text_key": used_keys})))
    unused = pool.where("views IS NOT NULL").join(used, "text_key", "left_anti")
    scores_by_view = F.create_map(
        *(item for v in VIEWS for item in (F.lit(v), F.col(f"{v}_score")))
    )
    predictions = (
        model._judge(unused, F.col("views"))
        .select("*", F.explode(scores_by_view).alias("teacher", "score"))
        .selectExpr(
            "*", "score > 0.5 AS label", "greatest(score, 1 - score) AS confidence"
        )
        .where(F.col("confidence") >= settings.min_confidence)
        .where("label = (quality_score > 0.5)")
        .withColumn("heat", F.spark_partition_id() % shuffle_width(spark))
    )
    # Two-stage top-k, salted by "heat", so that no task receives the top rows of every other task.
    group_keys = ["teacher", "label"]
    order = [F.desc("confidence"), "text_key"]
    partial_top_k = top_per_key(
        predictions, [*group_keys, "heat"], order, settings.per_round
    )
    deduplicated = first_per_key(partial_top_k, [*group_keys, "text_key"], order)
    class_ratio = F.when(F.col("label"), positive_ratio).otherwise(1 - positive_ratio)
    top_k = top_per_key(deduplicated, group_keys, order, settings.per_round)
    top_k = top_k.where(F.col("rank_no") <= F.round(class_ratio * settings.per_round))
    return sorted(top_k.select("teacher", "text_key", "label", "views").collect())


def _fit_views(
    train_sets: dict[str, list], held_out: np.ndarray, labels: np.ndarray
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Fit each view on its training set; calibrate (Platt, 1999) and combine on held-out rows."""
    calibrated = {}
    for view, cols in VIEWS.items():
        batches, targets = zip(*train_sets[view], strict=True)
        prior = np.zeros(cols.stop - cols.start + 1)
        weights = _fit_logistic(
            batches, np.concatenate(targets), _VIEW_RIDGE, prior, QUANTIZATION_SCALE
        )
        raw_logits = _quantized_logits(held_out[:, cols], weights)[:, None]
        slope, intercept = _fit_logistic(
            [raw_logits], labels, _CALIBRATION_RIDGE, np.array([1.0, 0.0])
        )
        calibrated[view] = np.append(
            slope * weights[:-1], slope * weights[-1] + intercept
        )
    uniform_weights = np.append(np.full(len(VIEWS), 1 / len(VIEWS)), 0)
    logits = _view_logits(calibrated, held_out)
    return calibrated, _fit_logistic(
        [logits], labels, _CALIBRATION_RIDGE, uniform_weights
    )


def _fit_logistic(
    batches: Sequence[np.ndarray],
    labels: np.ndarray,
    ridge: float,
    prior: np.ndarray,
    scale: float = 1.0,
) -> np.ndarray:
    """Fit a logistic regression by damped Newton steps, with L2 regularization towards ``prior``.

    The inputs are the concatenated ``batches``, divided by ``scale``. Each step weights the rows of
    the design matrix in place and then refills it, to avoid allocating a second matrix of that size.
    """
    design = _allocate_matrix(
        len(labels), len(prior), np.result_type(batches[0], scale)
    )

    def fill_design_matrix() -> None:
        np.concatenate(batches, out=design[:, :-1])
        design[:, :-1] /= scale
        design[:, -1] = 1

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights.astype(design.dtype)
        log_loss = np.logaddexp(0, np.where(labels, -logits, logits)).sum(
            dtype=np.float64
        )
        return log_loss + ridge / 2 * np.square(weights - prior).sum()

    fill_design_matrix()
    weights = prior
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(design @ weights.astype(design.dtype))
        gradient = design.T @ (probabilities - labels) + ridge * (weights - prior)
        design *= np.sqrt(probabilities * (1 - probabilities))[:, None]
        step = np.linalg.solve(design.T @ design + ridge * np.eye(len(prior)), gradient)
        if gradient @ step < 1e-3:
            break
        fill_design_matrix()
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def _allocate_matrix(n_rows: int, n_columns: int, dtype: np.dtype) -> np.ndarray:
    """Allocate via mmap so freed memory returns to the OS; the default allocator would retain it."""
    buffer = mmap.mmap(
        -1, max(n_rows * n_columns * dtype.itemsize, 1), access=mmap.ACCESS_COPY
    )
    return np.ndarray((n_rows, n_columns), dtype, buffer)


def _view_logits(weights: dict[str, np.ndarray], matrix: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [_quantized_logits(matrix[:, cols], weights[v]) for v, cols in VIEWS.items()]
    )


def _quantized_logits(quantized: np.ndarray, weights: np.ndarray) -> np.ndarray:
    blocks = np.split(quantized, range(_BLOCK_ROWS, len(quantized), _BLOCK_ROWS))
    return np.concatenate(
        [_linear(block / QUANTIZATION_SCALE, weights) for block in blocks]
    )


def _linear(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute logits with a row-wise sum, so results do not depend on a row's batch position."""
    return (inputs * weights[:-1]).sum(axis=1) + weights[-1]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
