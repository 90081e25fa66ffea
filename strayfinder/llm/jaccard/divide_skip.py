"""T-occurrence search over weighted inverted lists using DivideSkip (Li, Lu and Lu, 2008)."""

import heapq
import math
from bisect import bisect_left

import numpy as np

from strayfinder.llm.arrays import offsets_to_row_indices, ranges

# Coefficient from the paper that controls how much of the overlap threshold is allocated to the long lists.
MU = 0.0085
# Document IDs per merge block. Overlap counting is vectorized within each block.
BLOCK = 256


class InvertedIndex:
    """An index of sorted posting lists, built from each document's list IDs (``names``, delimited by ``offsets``)."""

    def __init__(self, names: np.ndarray, offsets: np.ndarray, block_size: int = BLOCK):
        self._size = len(offsets) - 1
        self._block = block_size
        self._names, list_indices = np.unique(names, return_inverse=True)
        # All lists share one sorted array, with each posting encoded as list index * document count + document ID.
        self._postings = np.sort(
            list_indices * self._size + offsets_to_row_indices(offsets)
        )
        self._documents = self._postings % self._size
        self._blocks = (self._documents // block_size).tolist()

    def search(
        self,
        names: np.ndarray,
        weights: np.ndarray,
        min_overlap: int,
        doc_id_limit: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and weighted overlaps of documents that reach ``min_overlap`` on the lists in ``names``.

        Only document IDs below ``doc_id_limit`` are searched. The longest lists, whose combined weight is below the
        threshold, are excluded from the merge: every match must get the remaining overlap from the short lists.
        Candidates from the merge are then looked up in the long lists by binary search.
        """
        list_indices = np.searchsorted(self._names, names).clip(
            max=len(self._names) - 1
        )
        starts = np.searchsorted(self._postings, list_indices * self._size)
        lengths = (
            np.searchsorted(self._postings, list_indices * self._size + doc_id_limit)
            - starts
        ) * (self._names[list_indices] == names)
        order = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        cumulative_weights = np.cumsum(weights[order])
        if not len(order) or cumulative_weights[-1] < min_overlap:
            return np.empty(0, np.int64), np.empty(0, np.int64)

        max_long_weight = min(
            min_overlap - 1, min_overlap / (MU * math.log2(lengths.max()) + 1)
        )
        long, short = np.split(
            order, [np.searchsorted(cumulative_weights, max_long_weight, "right")]
        )
        candidates, overlaps = self._merge_skip(
            starts[short],
            lengths[short],
            weights[short],
            min_overlap - weights[long].sum(),
        )
        probes = (list_indices[long] * self._size)[:, None] + candidates
        hits = (
            self._postings.take(np.searchsorted(self._postings, probes), mode="clip")
            == probes
        )
        overlaps += weights[long] @ hits
        return candidates[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]

    def _merge_skip(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        weights: np.ndarray,
        min_overlap: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Heap-merge posting lists, skipping blocks that cannot reach ``min_overlap``."""
        blocks = self._blocks
        cursors = zip(starts.tolist(), (starts + lengths).tolist(), weights.tolist())
        heap = sorted((blocks[pos], pos, end, weight) for pos, end, weight in cursors)
        candidates = [np.empty(0, np.int64)]
        overlaps = [np.empty(0, np.int64)]
        while heap:
            popped, total_weight = [], 0
            while heap and (total_weight < min_overlap or heap[0][0] == popped[0][0]):
                popped.append(heapq.heappop(heap))
                total_weight += popped[-1][3]
            if total_weight < min_overlap:
                break
            block = popped[-1][0]
            in_same_block = popped[0][0] == block
            stops = [
                bisect_left(blocks, block + in_same_block, pos, end)
                for _, pos, end, _ in popped
            ]
            if in_same_block:
                _, positions, _, list_weights = np.array(popped).T
                local_doc_ids = (
                    self._documents[ranges(positions, stops - positions)]
                    - block * self._block
                )
                counts = np.bincount(
                    local_doc_ids, np.repeat(list_weights, stops - positions)
                ).astype(np.int64)
                candidates.append(
                    np.flatnonzero(counts >= min_overlap) + block * self._block
                )
                overlaps.append(counts[counts >= min_overlap])
            for stop, (_, _, end, weight) in zip(stops, popped):
                if stop < end:
                    heapq.heappush(heap, (blocks[stop], stop, end, weight))
        return np.concatenate(candidates), np.concatenate(overlaps)
