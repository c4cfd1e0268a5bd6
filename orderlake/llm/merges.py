"""Apply ranked byte-pair encoding (BPE) merges to words.

Each word has a contiguous array of tokens and an array of merge ranks, one per token boundary.
Each step finds the lowest rank, merges that pair and recomputes the two adjacent ranks.
Words with the same token count form the rows of one matrix, so each step is vectorized.
"""

import heapq

import numpy as np
import pandas as pd

# Scanning is quadratic, so words with more symbols than this use a heap to find the lowest rank.
MAX_SHORT_WORD_LENGTH = 96

# Sentinel token that pads both ends of each word and never merges.
_BOUNDARY_ID = -1
_NO_MERGE = np.iinfo(np.uint32).max


class MergeTable:
    """A vocabulary's merge rules, as ``(left, right, merged)`` token ids in priority order."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        merged_by_pair = {(left, right): merged for left, right, merged in merges}
        pairs = np.array(list(merged_by_pair), np.int64).reshape(-1, 2)
        self._pairs = pd.Index(pairs[:, 0] << 32 | pairs[:, 1])
        self._rank_of = {pair: rank for rank, pair in enumerate(merged_by_pair)}
        self._merged = np.array(list(merged_by_pair.values()), np.int32)

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to concatenated words. Return the tokens and each word's token count."""
        starts = np.cumsum(lengths) - lengths
        tokens = np.full_like(symbols, _BOUNDARY_ID)
        n_tokens = np.zeros_like(lengths)
        for word_indices, word_tokens in self._merge_words(symbols, starts, lengths):
            n_tokens[word_indices] = word_tokens.shape[1]
            tokens[starts[word_indices, None] + np.arange(word_tokens.shape[1])] = (
                word_tokens
            )
        return tokens[tokens != _BOUNDARY_ID], n_tokens

    def _merge_words(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ):
        """Yield the indices of fully merged words, with one row of tokens per word."""
        for word_index in np.flatnonzero(lengths > MAX_SHORT_WORD_LENGTH):
            word_symbols = symbols[starts[word_index] :][: lengths[word_index]]
            yield np.array([word_index]), np.array(
                [self._merge_long(word_symbols.tolist())]
            )

        max_width = lengths[lengths <= MAX_SHORT_WORD_LENGTH].max(initial=0)
        word_indices = np.empty(0, np.int64)
        tokens = np.empty((0, max_width + 2), np.int32)
        ranks = np.empty((0, max_width + 1), np.uint32)
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_tokens = np.full((len(new_indices), width + 2), _BOUNDARY_ID, np.int32)
            new_tokens[:, 1:-1] = symbols[starts[new_indices, None] + np.arange(width)]
            word_indices = np.concatenate([word_indices, new_indices])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            merge_positions = ranks.argmin(axis=1)
            finished = ranks[np.arange(len(word_indices)), merge_positions] == _NO_MERGE
            yield word_indices[finished], tokens[finished, 1:-1]
            active = np.flatnonzero(~finished)
            word_indices = word_indices[active]
            tokens, ranks = self._delete_boundaries(
                tokens[active], ranks[active], merge_positions[active]
            )

    def _delete_boundaries(
        self, tokens: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the tokens at ``positions`` and ``positions + 1`` in each row."""
        n_words, n_boundaries = ranks.shape
        rows = np.arange(n_words)
        merged = self._merged[ranks[rows, positions]]
        keep_mask = np.arange(n_boundaries + 1) != positions[:, None]
        tokens = tokens[keep_mask].reshape(n_words, n_boundaries)
        ranks = ranks[keep_mask[:, :-1]].reshape(n_words, n_boundaries - 1)
        tokens[rows, positions] = merged
        ranks[rows, positions - 1] = self._ranks(tokens[rows, positions - 1], merged)
        ranks[rows, positions] = self._ranks(merged, tokens[rows, positions + 1])
        return tokens, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Missing pairs give -1, which wraps to ``_NO_MERGE``."""
        indices = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return indices.astype(np.uint32).reshape(left.shape)

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge a long word in rank order, using a heap and a linked list that skips deleted slots."""
        slots = [_BOUNDARY_ID, *symbols, _BOUNDARY_ID]
        prev_pos = list(range(-1, len(slots) - 1))
        next_pos = list(range(1, len(slots) + 1))

        def get_rank(pos: int) -> int:
            return self._rank_of.get((slots[pos], slots[next_pos[pos]]), _NO_MERGE)

        heap = sorted((get_rank(pos), pos) for pos in range(len(symbols)))
        while heap[0][0] != _NO_MERGE:
            rank, pos = heapq.heappop(heap)
            if rank == get_rank(pos):
                slots[pos], slots[next_pos[pos]] = int(self._merged[rank]), _BOUNDARY_ID
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for boundary in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_rank(boundary), boundary))
        return [token for token in slots if token != _BOUNDARY_ID]
