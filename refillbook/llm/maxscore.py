"""MaxScore top-k retrieval (Turtle and Flood, 1995) over the candidates in a single task.

Each vector dimension is a term, and its non-zero weights are the term's postings. Once a query has
a score threshold, the lowest-impact terms, which together can't exceed it, are non-essential. Only
the essential terms' postings are traversed. Non-essential terms are then probed, highest impact
first, for as long as a candidate can still exceed the threshold.

The contribution of a set of terms has two upper bounds: one from their extreme weights, which is
tight for sparse vectors, and the product of the L2 norms, which is tight for dense ones.
"""

from collections import Counter
from math import inf

import numpy as np

from refillbook.llm.ragged import Ragged

# With no initial threshold, segments start small and grow fourfold to establish one quickly.
_FIRST_SEGMENT, _LARGEST_SEGMENT = 64, 16_384
_TERMS_PER_PROBE = 4
# Prevents rounding errors in square roots from making an upper bound too low.
_BOUND_SAFETY_FACTOR = 1 + 1e-9

to_python_ints = np.frompyfunc(int, 1, 1)


class Segment:
    """An inverted index over some candidates. ``work`` counts the postings traversed and probed.

    Terms present in most candidates are traversed as dense rows of ``weights``, the matrix that
    also serves all probes.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, work: Counter):
        self.ids, self.work = ids, work
        self.weights = np.ascontiguousarray(vectors.T)
        self.lowest = vectors.min(axis=0)
        self.highest = vectors.max(axis=0)
        self.longest = (
            np.linalg.norm(vectors.astype(float), axis=1).max() * _BOUND_SAFETY_FACTOR
        )
        has_posting = self.weights != 0
        self.is_frequent = 2 * has_posting.sum(axis=1) > len(ids)
        has_posting[self.is_frequent] = False
        self.postings = Ragged(np.nonzero(has_posting)[1], has_posting.sum(axis=1))

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query's terms by ascending impact, and a score upper bound for each prefix."""
        terms = np.flatnonzero(query)
        term_bounds = np.maximum(
            np.maximum(query * self.lowest, query * self.highest), 0
        )
        terms = terms[np.argsort(term_bounds[terms], kind="stable")]
        norm_bounds = np.floor(
            np.sqrt(np.cumsum(query[terms].astype(float) ** 2)) * self.longest
        )
        if query.dtype == object:
            norm_bounds = to_python_ints(norm_bounds)
        return terms, np.append(
            0, np.minimum(np.cumsum(term_bounds[terms]), norm_bounds)
        )

    def traverse(self, query: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Compute each candidate's partial score over ``terms``."""
        frequent = terms[self.is_frequent[terms]]
        rare = terms[~self.is_frequent[terms]]
        scores = query[frequent] @ self.weights[frequent]
        self.work["traversed"] += len(frequent) * len(scores)
        if len(rare):
            postings = self.postings.take(rare)
            posting_terms = np.repeat(rare, postings.sizes)
            rows = postings.values
            np.add.at(
                scores, rows, query[posting_terms] * self.weights[posting_terms, rows]
            )
            self.work["traversed"] += len(rows)
        return scores

    def beating(
        self, query: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the candidates that score above ``threshold``."""
        terms, upper_bounds = self.bounds(query)
        if upper_bounds[-1] <= threshold:
            return self.ids[:0], query[:0]
        num_nonessential = np.count_nonzero(upper_bounds[1:] <= threshold)
        scores = self.traverse(query, terms[num_nonessential:])
        rows = np.flatnonzero(scores > threshold - upper_bounds[num_nonessential])
        scores = scores[rows]
        while num_nonessential and len(rows):
            probe_terms = terms[
                max(num_nonessential - _TERMS_PER_PROBE, 0) : num_nonessential
            ]
            num_nonessential -= len(probe_terms)
            scores += query[probe_terms] @ self.weights.take(
                probe_terms[:, None] * len(self.ids) + rows
            )
            self.work["probed"] += len(probe_terms) * len(rows)
            competitive = np.flatnonzero(
                scores > threshold - upper_bounds[num_nonessential]
            )
            rows = rows[competitive]
            scores = scores[competitive]
        return self.ids[rows], scores


class Shard:
    """Integer candidate vectors, segmented by descending norm so that the bounds tighten."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, has_min_scores: bool = False
    ):
        order = np.argsort(
            -np.linalg.norm(vectors.astype(float), axis=1), kind="stable"
        )
        self.work, self.segments = Counter(), []
        start = 0
        stop = _LARGEST_SEGMENT if has_min_scores else _FIRST_SEGMENT
        while start < len(ids):
            rows = order[start:stop]
            self.segments.append(Segment(ids[rows], vectors[rows], self.work))
            start = stop
            stop = stop + min(3 * stop, _LARGEST_SEGMENT)

    def best(
        self, query: np.ndarray, query_id: int, k: int, min_score: float = -inf
    ) -> list[tuple[int, int]]:
        """Return the top ``k`` (id, score) pairs reaching ``min_score``, ties broken by lower id."""
        top_k: list[tuple[int, int]] = []
        for segment in self.segments:
            ids, scores = segment.beating(query, min_score - 1)
            if len(ids):
                top_indices = np.lexsort((ids, -scores))[: k + 1]
                top_k += [
                    (int(ids[i]), int(scores[i]))
                    for i in top_indices
                    if ids[i] != query_id
                ]
                top_k = sorted(top_k, key=lambda hit: (-hit[1], hit[0]))[:k]
                min_score = top_k[-1][1] if len(top_k) == k else min_score
        return top_k
