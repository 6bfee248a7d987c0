"""Top-k search with block-at-a-time pruning over one shard of integer vectors.

Each dimension is treated as a term. Candidates are sorted by id and split into small blocks, each of which stores the
maximum and minimum weight per term. Summing the larger of the two contributions over a query's terms gives an upper
bound on every score in the block. Blocks are visited in descending order of that bound and scored using their forward
indexes, until the bound drops below the query's kth best score.
"""

import numpy as np

from tariffmill.llm.batches import ragged_range

MAX_SCORE = 2**63 - 1
NO_SCORE = -MAX_SCORE - 1


class BlockIndex:
    """Blocks of ``block_rows`` consecutive ``ids``, each with a forward index and per-term min/max of ``weights``."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, block_rows: int):
        order = np.argsort(ids)
        block_starts = np.arange(0, len(ids), block_rows)
        ids, weights = ids[order], weights[order]
        self._ids = np.split(ids, block_starts[1:])
        self._first_ids = ids[block_starts]
        self._forward = [
            block.T.copy() for block in np.split(weights, block_starts[1:])
        ]
        self._extremes = np.hstack(
            [
                np.maximum.reduceat(weights, block_starts),
                np.minimum.reduceat(weights, block_starts),
            ]
        ).T
        self.blocks_scored = 0

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        initial_kth: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the top ``k`` hits per query as an array of three rows: query index, candidate id and score.

        ``initial_kth`` holds the id and score of each query's kth hit so far. Queries advance in lockstep, each in its
        own block order, so queries that need the same block share one matrix multiplication. The number of blocks
        visited doubles on each iteration.
        """
        bounds = _saturating_inner_products(
            np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]), self._extremes
        )
        order = np.argsort(-bounds, axis=1, kind="stable")
        bounds = np.take_along_axis(bounds, order, axis=1)

        top_hits = np.empty((3, 0), np.int64)
        kth = (
            np.full((len(queries), 2), NO_SCORE)
            if initial_kth is None
            else initial_kth.copy()
        )
        visited = 0
        while True:
            window = slice(visited, visited := 2 * visited + 1)
            query_indices, offsets = np.nonzero(
                _outranks_kth(bounds[:, window], self._first_ids[order[:, window]], kth)
            )
            if not len(query_indices):
                return top_hits
            self.blocks_scored += len(query_indices)

            candidate_blocks = order[:, window][query_indices, offsets]
            by_block = np.argsort(candidate_blocks, kind="stable")
            blocks, group_starts = np.unique(
                candidate_blocks[by_block], return_index=True
            )
            hits = [top_hits]
            for block, group in zip(
                blocks, np.split(query_indices[by_block], group_starts[1:])
            ):
                ids = self._ids[block]
                scores = _saturating_inner_products(
                    queries[group], self._forward[block]
                )
                rows, cols = np.nonzero(
                    _outranks_kth(scores, ids, kth[group])
                    & (ids != query_ids[group, None])
                )
                hits.append(np.stack([group[rows], ids[cols], scores[rows, cols]]))

            top_hits = np.concatenate(hits, axis=1)
            top_hits = top_hits[:, np.lexsort((top_hits[1], -top_hits[2], top_hits[0]))]
            ranks = ragged_range(np.bincount(top_hits[0]))
            kth[top_hits[0, ranks == k - 1]] = top_hits[1:, ranks == k - 1].T
            top_hits = top_hits[:, ranks < k]


def fastest_exact_type(queries: np.ndarray, weights: np.ndarray) -> type:
    """Choose float64 if it is exact (no sum can exceed 2**53), else int64. Float products are much faster."""
    magnitude_bounds = np.abs(queries.astype(np.float64)) @ np.abs(
        weights.astype(np.float64)
    ).max(axis=0)
    return np.float64 if magnitude_bounds.max() < 2**52 else np.int64


def _saturating_inner_products(queries: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute exact inner products, saturating at +/- ``MAX_SCORE`` near the limits of int64."""
    estimates = queries.astype(np.float64, copy=False) @ weights.astype(
        np.float64, copy=False
    )
    if queries.dtype == np.float64:
        return estimates.astype(np.int64)
    in_range = np.abs(estimates) < MAX_SCORE * (1 - 1e-12)
    return np.where(
        in_range, queries @ weights, np.sign(estimates).astype(np.int64) * MAX_SCORE
    )


def _outranks_kth(scores: np.ndarray, ids: np.ndarray, kth: np.ndarray) -> np.ndarray:
    kth_id, kth_score = kth[:, :1], kth[:, 1:]
    return (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
