"""Task-local Jaccard matching for a group of similar shingle sets with a shared vocabulary."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Probes beyond the minimum prefix length. Each requires one more match, pruning false candidates.
EXTRA_PROBES = 3
# Intersection sizes are products of binary matrices, built in blocks of this many cells.
_MATRIX_CELLS = 1 << 22

GROUP_SCHEMA = pa.schema(
    {
        "family": pa.int64(),
        "part": pa.int64(),
        "anchor_id": pa.int64(),
        "set_ids": pa.list_(pa.int64()),
        "copies": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int64()),
        "tokens": pa.list_(pa.int64()),
        "cells": pa.list_(pa.int32()),
    }
)
QUERY_SCHEMA = pa.schema(
    {
        "set_id": pa.int64(),
        "copies": pa.int64(),
        "size": pa.int64(),
        "home_family": pa.int64(),
        "asks_family": pa.bool_(),
        "home_id": pa.int64(),
        "n_probes": pa.int32(),
        "tokens": pa.list_(pa.int64()),
    }
)
LINKED_SETS_SCHEMA = pa.schema(
    {"set_id": pa.int64(), "n_links": pa.int64(), "reached_id": pa.int64()}
)


@dataclass(frozen=True)
class TokenGroup:
    """Shingle sets stored as a sorted union (``tokens``) and flattened indices into it (``cells``).

    A group is one ``part`` of a ``family``. If the family has other parts, ``anchor_id`` identifies
    a set shared with them.
    """

    family: int
    part: int
    anchor_id: int | None
    set_ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(
        cls, family: int, part: int, anchor_id: int | None, members: list[dict]
    ) -> TokenGroup:
        """Build a group from members with a ``set_id``, ``copies`` and packed ``shingles``."""
        members = sorted(members, key=lambda member: member["set_id"])
        sets = [np.frombuffer(member["shingles"], np.int64) for member in members]
        tokens, cells = np.unique(np.concatenate(sets), return_inverse=True)
        set_ids, copies = (
            np.array([m[name] for m in members]) for name in ("set_id", "copies")
        )
        sizes = np.array(list(map(len, sets)))
        return cls(
            family,
            part,
            anchor_id,
            set_ids,
            copies,
            sizes,
            tokens,
            cells.astype(np.int32),
        )

    @classmethod
    def read(cls, batch: pa.RecordBatch | pa.Table, row_index: int) -> TokenGroup:
        """Deserialize a group from one ``GROUP_SCHEMA`` row."""
        values = [batch[name][row_index] for name in GROUP_SCHEMA.names]
        scalars, lists = values[:3], values[3:]
        return cls(*(v.as_py() for v in scalars), *(v.values.to_numpy() for v in lists))

    def queries(
        self, shared_tokens: pa.StructArray, threshold_pct: int, all_links: bool
    ) -> Iterator[dict]:
        """Yield a query for each member that must probe other groups, with rarest tokens first.

        ``shared_tokens`` gives the index (``place``), group count and last family of each token
        that also occurs in other groups. A member probes later families. If its own family has
        other parts, it probes those too, unless it is already connected to the anchor and
        ``all_links`` is false. Tokens absent from all probed groups count against the number of
        mismatches the threshold allows.
        """
        positions, n_groups, last_family = (
            field.to_numpy() for field in shared_tokens.flatten()
        )
        global_freq, later_family_freq = np.zeros((2, len(self.tokens)), np.int64)
        global_freq[positions] = n_groups
        later_family_freq[positions] = n_groups * (last_family > self.family)
        probes_own_family = np.full(len(self.set_ids), self.anchor_id is not None)
        if self.anchor_id is not None and not all_links:
            _, labels = _component_labels(self._linked_inside(threshold_pct))
            probes_own_family = (
                labels != labels[np.searchsorted(self.set_ids, self.anchor_id)]
            )

        for member, cells in enumerate(
            np.split(self.cells, np.cumsum(self.sizes)[:-1])
        ):
            freq = global_freq if probes_own_family[member] else later_family_freq
            shared_cells = cells[freq[cells] > 0]
            max_misses = len(cells) * (100 - threshold_pct) // 100 - (
                len(cells) - len(shared_cells)
            )
            is_anchor_replica = (
                self.part and self.set_ids[member] == self.anchor_id and not all_links
            )
            if max_misses >= 0 and not is_anchor_replica:
                yield {
                    "set_id": self.set_ids[member],
                    "copies": self.copies[member],
                    "size": len(cells),
                    "home_family": self.family,
                    "asks_family": bool(probes_own_family[member]),
                    "n_probes": min(len(shared_cells), max_misses + 1 + EXTRA_PROBES),
                    "tokens": self.tokens[
                        shared_cells[np.argsort(freq[shared_cells], kind="stable")]
                    ],
                }

    def links_inside(self, threshold_pct: int) -> pa.Table:
        """Return link counts and component ids for members that match others in this group."""
        adjacency = self._linked_inside(threshold_pct)
        _, labels = _component_labels(adjacency)
        return _build_linked_sets_table(
            self.set_ids, adjacency @ self.copies - self.copies, self.set_ids[labels]
        )

    def links_with(self, queries: pa.Table, threshold_pct: int) -> pa.Table:
        """Match queries from other groups against this one and return linked sets on both sides."""
        set_ids, copies, sizes = (
            queries[name].to_numpy() for name in ("set_id", "copies", "size")
        )
        token_lists = queries["tokens"].combine_chunks()
        tokens = token_lists.flatten().to_numpy()
        query_rows = _row_indices(token_lists.value_lengths().to_numpy())
        positions = np.searchsorted(self.tokens, tokens)
        in_group = self.tokens.take(positions, mode="clip") == tokens
        adjacency = self._linked(
            query_rows[in_group], positions[in_group], sizes, threshold_pct
        )
        return _build_linked_sets_table(
            np.concatenate([set_ids, self.set_ids]),
            np.concatenate([adjacency @ self.copies, copies @ adjacency]),
            self.set_ids.take(
                np.concatenate(_component_labels(adjacency)), mode="clip"
            ),
        )

    def _linked_inside(self, threshold_pct: int) -> np.ndarray:
        is_shared = np.bincount(self.cells)[self.cells] > 1
        adjacency = self._linked(
            _row_indices(self.sizes)[is_shared],
            self.cells[is_shared],
            self.sizes,
            threshold_pct,
        )
        np.fill_diagonal(adjacency, True)
        return adjacency

    def _linked(
        self,
        query_rows: np.ndarray,
        positions: np.ndarray,
        sizes: np.ndarray,
        threshold_pct: int,
    ) -> np.ndarray:
        """Return a boolean query-by-member matrix of the pairs that meet the Jaccard threshold."""
        is_queried = np.bincount(positions, minlength=len(self.tokens)) > 0
        column_index = np.cumsum(is_queried) - 1
        cell_mask = is_queried[self.cells]
        query_coo = (len(sizes), query_rows, column_index[positions])
        member_coo = (
            len(self.sizes),
            _row_indices(self.sizes)[cell_mask],
            column_index[self.cells[cell_mask]],
        )
        n_columns = int(is_queried.sum())
        step = max(1, min(n_columns, _MATRIX_CELLS // (len(sizes) + len(self.sizes))))
        overlaps = np.zeros((len(sizes), len(self.sizes)))
        for start in range(0, n_columns, step):
            overlaps += (
                _to_dense_matrix(*query_coo, start, step)
                @ _to_dense_matrix(*member_coo, start, step).T
            )
        return (100 + threshold_pct) * overlaps >= threshold_pct * (
            sizes[:, None] + self.sizes
        )


def _row_indices(sizes: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(sizes)), sizes)


def _to_dense_matrix(
    n_rows: int, rows: np.ndarray, columns: np.ndarray, start: int, width: int
) -> np.ndarray:
    matrix = np.zeros((n_rows, width), np.float32)
    in_block = (start <= columns) & (columns < start + width)
    matrix[rows[in_block], columns[in_block] - start] = 1
    return matrix


def _component_labels(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column with the smallest column index in its connected component."""
    col_labels = np.arange(adjacency.shape[1], dtype=np.int16)
    sentinel = adjacency.shape[1]
    while True:
        row_labels = np.where(adjacency, col_labels, sentinel).min(axis=1)
        new_labels = np.minimum(
            col_labels, np.where(adjacency, row_labels[:, None], sentinel).min(axis=0)
        )
        if np.array_equal(new_labels, col_labels):
            return row_labels, col_labels
        col_labels = new_labels[new_labels]


def _build_linked_sets_table(
    set_ids: np.ndarray, n_links: np.ndarray, component_ids: np.ndarray
) -> pa.Table:
    return pa.table(
        [set_ids, n_links, component_ids], schema=LINKED_SETS_SCHEMA
    ).filter(n_links > 0)
