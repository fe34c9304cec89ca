"""Smoothed trigram probabilities and their 8-bit quantisation.

Each order is a Dirichlet posterior whose prior is the next lower order (MacKay and Peto, 1995):

    P(w | context) = (c(context w) + s * P(w | shorter context)) / (c(context) + s)

The prior strength s is a constant plus the context's expected count under independence. A true
collocation therefore relies on its own counts, while a chance pairing of frequent words backs off.

The backoff weight s / (c + s) of a two-word context is applied to the token that completes that
context, not to the next one (Heafield et al., "Language Model Rest Costs and Space-Efficient
Storage", 2012). A text's probability is unchanged, each n-gram needs only one stored value, and
that value depends only on n-grams ending in the same two words, so shards can be built
independently.
"""

from dataclasses import dataclass

import numpy as np

from trimestra.llm.word_ids import EOS_ID, UnigramCounts


@dataclass(frozen=True)
class NgramSmoother:
    """Dirichlet smoothing, parameterised by the unigram counts and the minimum prior strength.

    Trigrams are passed as three rows of word ids, for positions i, i - 1 and i - 2.
    """

    unigrams: UnigramCounts
    prior: float

    def _grid(self) -> tuple[float, int]:
        """Return the quantisation step in log10 units and the zero point (the cost of the value 1).

        The 256 cost levels cover every value possible for a corpus of this size. A value may exceed
        1, because its context's backoff weight was already applied to the previous token.
        """
        num_tokens = self.unigrams.tokens + 1
        positive_range = np.log10(1 + num_tokens / self.prior)
        negative_range = np.log10((4 * num_tokens + self.prior) * (1 + 1 / self.prior))
        step = float(positive_range + negative_range) / 254
        return step, int(positive_range / step) + 1

    def _quantised(self, values: np.ndarray) -> np.ndarray:
        step, zero_point = self._grid()
        return np.rint(zero_point - np.log10(values) / step).astype(np.uint8)

    def _pair_strength(
        self, first_count: np.ndarray, second_count: np.ndarray
    ) -> np.ndarray:
        return self.prior + first_count * (second_count / max(self.unigrams.tokens, 1))

    def costs(
        self,
        trigrams: np.ndarray,
        bigram_counts: np.ndarray,
        trigram_counts: np.ndarray | int,
    ) -> list[np.ndarray]:
        """Return the cost of each trigram's last word for a unigram, bigram and trigram match."""
        word_count, prev_count, prev2_count = map(self.unigrams.of, trigrams)
        unigram = self.unigrams.probabilities(word_count)
        strength = self.prior + prev_count
        bigram = (bigram_counts + strength * unigram) / (prev_count + strength)
        trigram = bigram + trigram_counts / self._pair_strength(prev2_count, prev_count)
        strength = self._pair_strength(prev_count, word_count)
        backoff = np.where(
            trigrams[0] == EOS_ID, 1, strength / (bigram_counts + strength)
        )
        return [
            self._quantised(value)
            for value in (unigram, bigram * backoff, trigram * backoff)
        ]

    def scores(self, summed_costs: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
        """Return each text's log10 probability, including its initial context's backoff weight."""
        (step, zero_point), num_texts = self._grid(), self.unigrams.of(EOS_ID)
        strength = self._pair_strength(num_texts, num_texts)
        return np.log10(strength / (num_texts + strength)) + step * (
            zero_point * token_counts - summed_costs
        )
