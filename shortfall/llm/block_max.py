"""Exact nearest-neighbor search over sparse vectors using a block-max inverted index."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from shortfall.llm.batches import concat_ranges

# Round similarities so that floating-point summation order does not affect tie-breaking.
_DECIMALS = 12


class SparseVector(NamedTuple):
    """Sparse vector of distinct ``terms`` with positive ``weights``."""

    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """Inverted index with posting lists split into blocks of consecutive vectors, storing each block's max weight.

    The maxima give an upper bound on the score of any vector in a block. Search scores blocks in descending
    order of that bound and stops once no remaining block can reach the top-k threshold. Based on Ding and Suel,
    "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011).
    """

    def __init__(
        self, vectors: Sequence[SparseVector], n_terms: int, block_size: int = 64
    ):
        self._n_blocks = len(vectors) // block_size + 1
        terms = np.concatenate(
            [np.empty(0, np.int64), *(vector.terms for vector in vectors)]
        )
        term_order = np.argsort(terms, kind="stable")
        sizes = [len(vector.terms) for vector in vectors]
        self._vectors = np.repeat(np.arange(len(vectors)), sizes)[term_order]
        self._weights = np.concatenate([[], *(vector.weights for vector in vectors)])[
            term_order
        ]

        # A segment is the part of a term's posting list that falls within one block.
        keys = terms[term_order] * self._n_blocks + self._vectors // block_size
        segments, self._starts, self._lengths = np.unique(
            keys, return_index=True, return_counts=True
        )
        self._blocks = segments % self._n_blocks
        self._maxima = np.maximum.reduceat(self._weights, self._starts)
        self._first_segment = np.searchsorted(
            segments, np.arange(n_terms + 1) * self._n_blocks
        )

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and dot products of the top ``k`` vectors sharing a query term. Ties favor the lower index."""
        candidates = np.empty(0, np.int64)
        scores = np.empty(0)
        if not len(query.terms):
            return candidates, scores
        counts = self._first_segment[query.terms + 1] - self._first_segment[query.terms]
        segments = concat_ranges(self._first_segment[query.terms], counts)
        weights = np.repeat(query.weights, counts)
        blocks = self._blocks[segments]
        bounds = np.bincount(
            blocks, weights * self._maxima[segments], self._n_blocks
        ).round(_DECIMALS)
        pending = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]
        batch_size = 2
        threshold = 0.0
        while len(pending):
            in_batch = np.zeros(self._n_blocks, bool)
            in_batch[pending[:batch_size]] = True
            selected = np.flatnonzero(in_batch[blocks])
            vector_ids, dot_products = self._score(
                segments[selected], weights[selected]
            )
            candidates = np.append(candidates, vector_ids)
            scores = np.append(scores, dot_products)
            if len(scores) >= k:
                threshold = np.partition(scores, -k)[-k]
                candidates = candidates[scores >= threshold]
                scores = scores[scores >= threshold]
            pending = pending[batch_size:][bounds[pending[batch_size:]] >= threshold]
            batch_size = 4 * batch_size
        top_k = np.lexsort((candidates, -scores))[:k]
        return candidates[top_k], scores[top_k]

    def _score(
        self, segments: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._lengths[segments]
        postings = concat_ranges(self._starts[segments], lengths)
        scores = np.bincount(
            self._vectors.take(postings),
            np.repeat(weights, lengths) * self._weights.take(postings),
        )
        vector_ids = np.flatnonzero(scores > 0)
        return vector_ids, scores[vector_ids].round(_DECIMALS)
