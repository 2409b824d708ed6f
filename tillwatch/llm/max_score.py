"""Term-at-a-time MaxScore (Turtle and Flood, 1995) over the posting lists of one shard."""

import numpy as np

# Maximum number of highest-impact query terms used to pick seed rows for the initial threshold.
_SEED_TERMS = 8
_SEEDS_PER_HIT = 8

# Posting lists covering at least this fraction of rows are also stored as dense columns, which are
# no larger than the postings themselves.
_DENSE_COLUMN_THRESHOLD = 0.5


class ShardIndex:
    """Inverted index mapping each term to ascending row ids and their signed integer weights.

    Long posting lists, such as those of embedding dimensions or stop words, use dense columns, so
    they can be traversed without a scatter-add and probed without a binary search.
    """

    def __init__(
        self, row_lengths: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> None:
        """Build the index from concatenated rows, each with ``row_lengths[i]`` distinct terms."""
        self._n_rows = len(row_lengths)
        order = np.argsort(terms, kind="stable")
        self._rows = np.arange(self._n_rows).repeat(row_lengths)[order]
        self._weights = weights[order]
        self._terms, starts = np.unique(terms[order], return_index=True)
        self._starts = [*starts.tolist(), len(terms)]
        # The bounds must include 0, the implicit weight of rows that lack the term.
        self._highest = np.maximum.reduceat(self._weights, starts).clip(min=0)
        self._lowest = np.minimum.reduceat(self._weights, starts).clip(max=0)
        dense_terms = np.flatnonzero(
            np.diff(self._starts) >= _DENSE_COLUMN_THRESHOLD * self._n_rows
        )
        self._columns = {term: self._as_column(term) for term in dense_terms.tolist()}

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows by inner product and their scores. Lower row ids win ties."""
        term_indices = self._terms.searchsorted(terms)
        is_indexed = term_indices < self._terms.searchsorted(terms, "right")
        term_indices = term_indices[is_indexed]
        weights = weights[is_indexed]
        max_weights = self._highest[term_indices]
        min_weights = self._lowest[term_indices]
        if (
            abs(weights.astype(float))
            * np.maximum(max_weights, -min_weights.astype(float))
        ).sum() >= 2**62:
            raise OverflowError("The weights are too large for 64-bit scores")
        upper_bounds = np.maximum(weights * max_weights, weights * min_weights)
        impact_order = np.argsort(-upper_bounds, kind="stable")
        query = list(
            zip(term_indices[impact_order].tolist(), weights[impact_order].tolist())
        )
        # Suffix sums: the maximum score contribution of the terms from each position onward.
        suffix_bounds = np.append(upper_bounds[impact_order][::-1].cumsum()[::-1], 0)

        scores = np.zeros(self._n_rows, np.int64)
        n_seed_terms = min(_SEED_TERMS, (len(query) + 3) // 4)
        self._traverse(query[:n_seed_terms], scores)
        threshold = self._threshold(query[n_seed_terms:], scores, k)

        # Non-essential terms cannot reach the threshold even combined, so they add no candidates.
        n_essential = max(
            n_seed_terms, np.count_nonzero(suffix_bounds[:-1] >= threshold)
        )
        self._traverse(query[n_seed_terms:n_essential], scores)
        rows = np.flatnonzero(scores >= threshold - suffix_bounds[n_essential])
        scores = scores[rows]
        for (term, weight), remaining_bound in zip(
            query[n_essential:], suffix_bounds[n_essential + 1 :]
        ):
            scores += weight * self._probe(term, rows)
            competitive = np.flatnonzero(scores >= threshold - remaining_bound)
            rows = rows[competitive]
            scores = scores[competitive]
        top_k = np.argsort(-scores, kind="stable")[:k]
        return rows[top_k], scores[top_k]

    def _threshold(
        self, remaining_terms: list[tuple[int, int]], partial_scores: np.ndarray, k: int
    ) -> int:
        """Return a lower bound on the top ``k`` scores, or on all scores given fewer rows."""
        n_seeds = min(_SEEDS_PER_HIT * k, self._n_rows)
        seed_rows = np.sort(np.argpartition(partial_scores, -n_seeds)[-n_seeds:])
        scores = partial_scores[seed_rows] + sum(
            weight * self._probe(term, seed_rows) for term, weight in remaining_terms
        )
        return np.sort(scores)[-k:][0]

    def _traverse(self, query: list[tuple[int, int]], scores: np.ndarray) -> None:
        for term, weight in query:
            if term in self._columns:
                scores += weight * self._columns[term]
            else:
                rows, weights = self._postings(term)
                np.add.at(scores, rows, weight * weights)

    def _probe(self, term: int, target_rows: np.ndarray) -> np.ndarray:
        """Look up a term's weights for ``target_rows`` in its dense column or by binary search."""
        if term in self._columns:
            return self._columns[term][target_rows]
        rows, weights = self._postings(term)
        positions = rows[:-1].searchsorted(target_rows)
        return weights[positions] * (rows[positions] == target_rows)

    def _as_column(self, term: int) -> np.ndarray:
        column, (rows, weights) = np.zeros(self._n_rows, np.int64), self._postings(term)
        column[rows] = weights
        return column

    def _postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        term_slice = slice(self._starts[term], self._starts[term + 1])
        return self._rows[term_slice], self._weights[term_slice]
