"""Byte-level BPE merge rules, vectorized over batches of short words."""

import numpy as np
import pandas as pd

from shelfwatch.llm import texts as T

# Sentinel rank for a token pair with no merge rule.
NO_MERGE_RANK = (1 << 31) - 1

# Sentinel token that separates words and never merges.
NO_TOKEN = -1


class Merges:
    """BPE merge table: rank ``r`` merges ``left[r]`` and ``right[r]`` into ``merged[r]``.

    ``byte_ids`` maps each byte to its token id, and ``rules`` holds the (left, right, merged) ids
    for each rank. Words are passed as concatenated bytes with their bounds, and must not be empty.
    """

    def __init__(self, byte_ids: list[int], rules: list[tuple[int, int, int]]):
        self.byte_ids = np.array(byte_ids)
        self.left, self.right, self.merged = (
            np.array(rules, np.int64).reshape(-1, 3).T.copy()
        )
        self._pairs = pd.Index(self.left << 32 | self.right)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left << 32 | right) & NO_MERGE_RANK

    def encode(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and word bounds. Each pass applies the lowest-rank merge per word."""
        result = np.insert(self.byte_ids[data], bounds[1:], NO_TOKEN)
        ids = result.copy()
        positions = np.arange(len(result))
        sizes = np.diff(bounds) + 1
        ranks = self.rank_of(ids, np.roll(ids, -1))
        while len(sizes):
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), T.sizes_to_bounds(sizes)[:-1]
            )
            has_merge = best_merges >> 32 != NO_MERGE_RANK
            merge_idx = best_merges[has_merge] & 0xFFFFFFFF
            result[positions[merge_idx]] = ids[merge_idx] = self.merged[
                ranks[merge_idx]
            ]
            result[positions[merge_idx + 1]] = NO_TOKEN
            ranks[merge_idx - 1] = self.rank_of(ids[merge_idx - 1], ids[merge_idx])
            ranks[merge_idx] = self.rank_of(ids[merge_idx], ids[merge_idx + 2])

            keep_mask = np.repeat(has_merge, sizes)
            keep_mask[merge_idx + 1] = False
            keep_idx = np.flatnonzero(keep_mask)
            ids = ids[keep_idx]
            positions = positions[keep_idx]
            ranks = ranks[keep_idx]
            sizes = sizes[has_merge] - 1
        token_idx = np.flatnonzero(result != NO_TOKEN)
        return result[token_idx], np.searchsorted(
            token_idx, bounds + np.arange(len(bounds))
        )
