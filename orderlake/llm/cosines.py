"""Exact top-k cosine similarity search between two blocks of vectors, within a single task."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

_TILE_SIZE = 256
_RESCORE_BATCH_VALUES = 1 << 21
# Matrix multiplication can round equal similarities differently, but by far less than this.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Vectors:
    """A block of float64 vectors with their ids and L2 norms."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch) -> Vectors:
        """Build from a non-empty batch of ``vec_id`` and finite, non-zero ``embedding`` vectors."""
        flat = pa.table(batch)["embedding"].combine_chunks().flatten().to_numpy()
        values = flat.reshape(len(batch), -1).astype(np.float64)
        # Scaling by a power of two is exact and keeps the squares from overflowing or underflowing.
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        return cls(
            batch["vec_id"].to_numpy(), values, np.sqrt((values * values).sum(axis=1))
        )

    def unit(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the selected vectors (all by default), normalized to unit length."""
        return self.values[indices] / self.norms[indices, None]


def find_top_k_matches(
    queries: Vectors,
    corpus: Vectors,
    candidate_blocks: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> pa.Table:
    """Return the ``k`` nearest candidates for each query, excluding the vector with the same id.

    Each candidate block pairs query row indices with corpus row indices. Matrix multiplication
    produces a shortlist, which is rescored pairwise so that identical vectors tie exactly.
    """
    thresholds = np.full(len(queries.ids), -2.0)
    matches = []
    for query_indices, corpus_indices in candidate_blocks:
        for rows in _split_into_tiles(query_indices):
            for columns in _split_into_tiles(corpus_indices):
                similarities = queries.unit(rows) @ corpus.unit(columns).T
                similarities[queries.ids[rows, None] == corpus.ids[columns]] = -np.inf
                if len(columns) >= k:
                    thresholds[rows] = np.maximum(
                        thresholds[rows], np.partition(similarities, -k)[:, -k]
                    )
                row, column = np.nonzero(
                    similarities >= thresholds[rows, None] - _ROUNDING_TOLERANCE
                )
                row, column = rows[row], columns[column]
                scores = _cosine_similarities(queries, row, corpus, column)
                matches.append(
                    _select_top_k(queries.ids[row], corpus.ids[column], scores, k)
                )
    if not matches:
        return MATCH_SCHEMA.empty_table()
    return pa.table(
        list(_select_top_k(*map(np.concatenate, zip(*matches, strict=True)), k)),
        schema=MATCH_SCHEMA,
    )


def _split_into_tiles(indices: np.ndarray) -> list[np.ndarray]:
    return [
        indices[start : start + _TILE_SIZE]
        for start in range(0, len(indices), _TILE_SIZE)
    ]


def _cosine_similarities(
    left: Vectors, left_idx: np.ndarray, right: Vectors, right_idx: np.ndarray
) -> np.ndarray:
    n_batches = len(left_idx) * left.values.shape[1] // _RESCORE_BATCH_VALUES + 1
    batches = zip(
        np.array_split(left_idx, n_batches),
        np.array_split(right_idx, n_batches),
        strict=True,
    )
    dot_products = np.concatenate(
        [(left.values[a] * right.values[b]).sum(axis=1) for a, b in batches]
    )
    return dot_products / (left.norms[left_idx] * right.norms[right_idx])


def _select_top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple:
    """Return the top ``k`` distinct matches per query, breaking ties by the smaller vector id."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(query_ids[order]) != 0) | (np.diff(vec_ids[order]) != 0)
    order = order[is_first]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return query_ids[order], vec_ids[order], scores[order]
