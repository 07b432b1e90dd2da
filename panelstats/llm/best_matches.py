"""The k best matches of many queries, kept while candidates arrive in blocks."""

from __future__ import annotations

import numpy as np

NO_ID = np.iinfo(np.int64).max


class BestMatches:
    """Per query the ``k`` best candidates: higher scores first, equal scores by smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), NO_ID)

    @property
    def weakest(self) -> np.ndarray:
        """The score that a candidate has to reach, per query; minus infinity while there's room."""
        return self.scores[:, -1]

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take candidates, given as three arrays of equal length, into account."""
        if not len(queries):
            return
        touched, place = np.unique(queries, return_inverse=True)
        place = np.concatenate([np.repeat(np.arange(len(touched)), self.k), place])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((ids, -scores, place))
        place = place[order]
        first = np.searchsorted(place, np.arange(len(touched)))
        best = order[np.arange(len(place)) - first[place] < self.k]
        self.scores[touched] = scores[best].reshape(-1, self.k)
        self.ids[touched] = ids[best].reshape(-1, self.k)

    def offer_block(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer a matrix of scores, a row per query and a column per id.

        Candidates that are out of the question have the score minus infinity.
        """
        limit = self.weakest[queries]
        if len(ids) > self.k:
            cut = len(ids) - self.k
            limit = np.maximum(limit, np.partition(scores, cut, axis=1)[:, cut])
        row, column = np.nonzero((scores >= limit[:, None]) & (scores > -np.inf))
        self.offer(queries[row], scores[row, column], ids[column])

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, score, id) of all matches kept."""
        row, column = np.nonzero(self.scores > -np.inf)
        return row, self.scores[row, column], self.ids[row, column]
