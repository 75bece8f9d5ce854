"""A task-local inverted index over texts, so that a search reads only the positions of its query terms."""

import numpy as np

from tillroll.llm.latent import STRIDE, Passages
from tillroll.llm.words import lengths_to_offsets, concat_ranges


class Postings:
    """Positional index over ``passages.terms``. ``counts[t]`` is the number of occurrences of term ``t``."""

    def __init__(self, passages: Passages, vocab_size: int):
        self.passages = passages
        self.counts = np.bincount(passages.terms, minlength=vocab_size)
        self._firsts = lengths_to_offsets(self.counts)
        self._places = np.argsort(passages.terms, kind="stable")

    def texts_with(self, phrases: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the texts that contain any row of ``phrases`` as consecutive terms."""
        terms = self.passages.terms
        bounds = self.passages.bounds
        has_match = np.zeros(len(bounds) - 1, bool)
        phrase_ids = np.arange(len(phrases))
        rarest_offsets = self.counts[phrases].argmin(axis=1)
        rarest_terms = phrases[phrase_ids, rarest_offsets]
        candidates = np.repeat(phrase_ids, self.counts[rarest_terms])
        starts = self._places_of(rarest_terms) - rarest_offsets[candidates]
        for offset, expected_terms in enumerate(phrases.T):
            is_match = (
                terms.take(starts + offset, mode="clip") == expected_terms[candidates]
            )
            starts = starts[is_match]
            candidates = candidates[is_match]
            if not len(starts):
                return has_match
        rows = np.searchsorted(bounds, starts + rarest_offsets[candidates], "right") - 1
        has_match[
            rows[
                (starts >= bounds[rows])
                & (starts + phrases.shape[1] <= bounds[rows + 1])
            ]
        ] = True
        return has_match

    def weight_around(
        self, terms: np.ndarray, weights: np.ndarray, margin: int
    ) -> np.ndarray:
        """Return an upper bound on the total weight of ``terms`` in or within ``margin`` words of each passage."""
        margin_strides = -(-margin // STRIDE)
        bins = self._places_of(terms) // STRIDE + (margin_strides + 1)
        num_bins = len(self.passages.terms) // STRIDE + 2 * margin_strides + 1
        window_size = 2 * margin_strides + 2
        prefix_sums = np.bincount(
            bins, np.repeat(weights, self.counts[terms]), num_bins
        ).cumsum()
        return (prefix_sums[window_size:] - prefix_sums[:-window_size])[
            self.passages.heads
        ]

    def _places_of(self, terms: np.ndarray) -> np.ndarray:
        return self._places[concat_ranges(self._firsts[terms], self.counts[terms])]
