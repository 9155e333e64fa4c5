"""Interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998) over a single task's n-gram counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

UNIGRAMS, BIGRAMS, TRIGRAMS = ORDERS = (1, 2, 3)

# Discounts for counts of 0, 1, 2 and 3+, used when the data are too sparse to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)


def estimate_discounts(count_freqs: Sequence[int]) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the number of n-grams that occur 1, 2, 3 and 4 times."""
    if all(count_freqs):
        ratio = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
        discounts = [
            count - (count + 1) * ratio * count_freqs[count] / count_freqs[count - 1]
            for count in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return np.array([0.0, *discounts])
    return np.array(FALLBACK_DISCOUNTS)


@dataclass(frozen=True)
class SmoothingParams:
    """Global smoothing parameters shared by all shards.

    Attributes:
        discounts: Discounts keyed by n-gram order.
        bigrams: The number of distinct bigrams, which equals the sum of all words' continuation counts.
        unseen: The unigram probability of a word that does not occur in the trusted text.
    """

    discounts: dict[int, np.ndarray]
    bigrams: int
    unseen: float

    @classmethod
    def estimate(cls, count_freqs: Mapping[int, Sequence[int]]) -> SmoothingParams:
        """Estimate the parameters from the number of n-grams of each order with a count of 1, 2, 3, 4 and 5+."""
        discounts = {
            order: estimate_discounts(count_freqs[order][:4]) for order in ORDERS
        }
        n_words = sum(count_freqs[UNIGRAMS])
        n_bigrams = sum(count_freqs[BIGRAMS])
        backoff = (
            np.dot(discounts[UNIGRAMS][[1, 2, 3, 3, 3]], count_freqs[UNIGRAMS])
            / n_bigrams
            if n_bigrams
            else 1.0
        )
        return cls(discounts, n_bigrams, backoff / (n_words + 1))

    def word_probability(self, continuation_counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities from continuation counts (the number of distinct preceding words)."""
        discounted_counts = (
            continuation_counts
            - self.discounts[UNIGRAMS][np.minimum(continuation_counts, 3)]
        )
        return discounted_counts / max(self.bigrams, 1) + self.unseen


class Shard:
    """The model for a subset of contexts, built from columns of ids and counts.

    Args:
        unigrams: (middle, continuation count) for the contexts' middle words.
        bigrams: (middle, word, bigram continuation count, word continuation count) for all bigrams
            that start with those middle words.
        trigrams: (middle, first, word, count) for all trigrams with those contexts.
    """

    def __init__(
        self,
        unigrams: Sequence[np.ndarray],
        bigrams: Sequence[np.ndarray],
        trigrams: Sequence[np.ndarray],
        smoothing: SmoothingParams,
    ):
        word_index = pd.Index(
            pd.unique(np.concatenate([unigrams[0], *bigrams[:2], *trigrams[:3]]))
        )
        self._number = word_index.get_indexer
        self._word_probabilities = np.full(len(word_index) + 1, smoothing.unseen)
        self._word_probabilities[self._number(unigrams[0])] = (
            smoothing.word_probability(unigrams[1])
        )
        self._follower_probabilities = np.append(
            smoothing.word_probability(bigrams[3]), 1.0
        )
        self._bigrams = _NgramLevel(
            *map(self._number, bigrams[:2]), bigrams[2], smoothing.discounts[BIGRAMS]
        )
        middle, first, word = map(self._number, trigrams[:3])
        self._trigrams = _NgramLevel(
            _pack_pair_key(middle, first),
            word,
            trigrams[3],
            smoothing.discounts[TRIGRAMS],
        )

    def surprise(
        self, middle: np.ndarray, first: np.ndarray, word: np.ndarray
    ) -> np.ndarray:
        """Return per-trigram terms, in nats, that sum over a whole text to its negative log-probability.

        A word's probability is its unigram probability times a context factor. A shard can compute that
        factor locally, since the unigram probability cancels out for unseen bigrams. The unigram term is
        added one trigram later, where the word is in the middle; the final boundary's is added at the start.
        """
        middle, first, word = map(self._number, (middle, first, word))
        bigram_idx, discounted_prob, backoff = self._bigrams.find(middle, word)
        unigram_prob = self._follower_probabilities[bigram_idx]
        bigram_prob = discounted_prob + backoff * unigram_prob
        _, discounted_prob, backoff = self._trigrams.find(
            _pack_pair_key(middle, first), word
        )
        return -np.log(
            (discounted_prob + backoff * bigram_prob)
            / unigram_prob
            * self._word_probabilities[middle]
        )


class _NgramLevel:
    """One n-gram order of the model. Missing entries map to index -1, where each array stores its default."""

    def __init__(
        self,
        contexts: np.ndarray,
        words: np.ndarray,
        counts: np.ndarray,
        discounts: np.ndarray,
    ):
        context_idx, unique_contexts = pd.factorize(contexts)
        ngram_discounts = discounts[np.minimum(counts, 3)]
        totals = np.bincount(context_idx, counts)
        self._contexts = pd.Index(unique_contexts)
        self._ngrams = pd.Index(_pack_pair_key(context_idx, words))
        self._shares = np.append((counts - ngram_discounts) / totals[context_idx], 0.0)
        self._backoffs = np.append(
            np.bincount(context_idx, ngram_discounts) / totals, 1.0
        )

    def find(
        self, contexts: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's index, its discounted conditional probability and its context's backoff weight."""
        context_idx = self._contexts.get_indexer(contexts)
        ngram_idx = self._ngrams.get_indexer(_pack_pair_key(context_idx, words))
        return ngram_idx, self._shares[ngram_idx], self._backoffs[context_idx]


def _pack_pair_key(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack two indices into one key, which is negative if either index is."""
    return high << 32 | low
