"""Nearest-neighbour scans that prune candidates after a few dimensions (Gao and Long, SIGMOD 2023).

After a random rotation, the first `d` of `D` coordinates account for about `d / D` of a squared distance.
A candidate whose partial distance makes it unlikely to be closer than the query's current k-th
neighbour is pruned without reading its remaining column blocks.
"""

from dataclasses import dataclass

import numpy as np

from riskvane.llm.vectors import paired_cosines

# While more than this fraction of a tile's pairs is unpruned, a matrix product is cheaper than gathering them.
_DENSE_FRACTION = 0.05
# Allows for float32 rounding error in the rotated coordinates.
_PRUNING_TOLERANCE = 1e-5
_PAIRS_PER_BATCH = 8192


def prune_candidate_pairs(
    query_blocks: list[np.ndarray],
    candidate_blocks: list[np.ndarray],
    radii: np.ndarray,
    significance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) index pairs that pass the pruning test after every column block.

    Args:
        query_blocks: The column blocks of the rotated queries.
        candidate_blocks: The column blocks of the rotated candidates.
        radii: The squared distance threshold for each query.
        significance: The margin of the test. The probability of a false rejection falls with its square.
    """
    total_dims = sum(block.shape[1] for block in query_blocks)
    scanned_dims = 0
    partial_dists = np.zeros((len(radii), len(candidate_blocks[0])), np.float32)
    query_idx = candidate_idx = None
    for queries, candidates in zip(query_blocks, candidate_blocks):
        scanned_dims += queries.shape[1]
        thresholds = (
            radii
            * min(
                1,
                scanned_dims / total_dims * (1 + significance / scanned_dims**0.5) ** 2,
            )
            + _PRUNING_TOLERANCE
        ).astype(np.float32)
        if query_idx is None:
            partial_dists += (
                (queries * queries).sum(axis=1)[:, None]
                + (candidates * candidates).sum(axis=1)
                - 2 * queries @ candidates.T
            )
            keep_mask = partial_dists <= thresholds[:, None]
            if (
                scanned_dims < total_dims
                and np.count_nonzero(keep_mask) > _DENSE_FRACTION * keep_mask.size
            ):
                partial_dists = np.where(keep_mask, partial_dists, np.inf)
                continue
            query_idx, candidate_idx = np.nonzero(keep_mask)
        else:
            diffs = queries[query_idx] - candidates[candidate_idx]
            partial_dists += np.einsum("ij,ij->i", diffs, diffs)
            keep_mask = partial_dists <= thresholds[query_idx]
            query_idx = query_idx[keep_mask]
            candidate_idx = candidate_idx[keep_mask]
        partial_dists = partial_dists[keep_mask]
        if not len(query_idx):
            break
    return query_idx, candidate_idx


@dataclass
class TopKNeighbours:
    """Running top `k` candidates per query by exact cosine similarity, with ties broken by lower index."""

    queries: np.ndarray
    candidates: np.ndarray
    floors: np.ndarray
    k: int

    def __post_init__(self):
        self.scores = np.full((len(self.queries), self.k), -np.inf)
        self.found = np.full((len(self.queries), self.k), -1)

    def radii(self, query_idx: np.ndarray) -> np.ndarray:
        """Return each query's current pruning threshold, as a squared distance between unit vectors."""
        return 2 - 2 * np.maximum(self.scores[query_idx, -1], self.floors[query_idx])

    def offer(self, query_idx: np.ndarray, candidate_idx: np.ndarray) -> None:
        """Score the (query, candidate) pairs on the original vectors and update the top `k`."""
        for start in range(0, len(query_idx), _PAIRS_PER_BATCH):
            batch_queries = query_idx[start : start + _PAIRS_PER_BATCH]
            batch_candidates = candidate_idx[start : start + _PAIRS_PER_BATCH]
            affected = np.unique(batch_queries)
            merged_queries = np.append(np.repeat(affected, self.k), batch_queries)
            merged_candidates = np.append(self.found[affected], batch_candidates)
            scores = np.append(
                self.scores[affected],
                paired_cosines(
                    self.queries[batch_queries], self.candidates[batch_candidates]
                ),
            )
            order = np.lexsort((merged_candidates, -scores, merged_queries))
            top_k = order[
                np.searchsorted(merged_queries[order], affected)[:, None]
                + np.arange(self.k)
            ]
            self.scores[affected], self.found[affected] = (
                scores[top_k],
                merged_candidates[top_k],
            )
