"""A binary linear-chain conditional random field (CRF) for tagging spans of words.

The score of a tag sequence is the sum of each positive word's emission score (the sum of its
feature weights), plus a `coupling` weight for each adjacent pair of positive words. With two tags,
this single weight replaces the transition matrix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from houselights.llm.ragged import GOLDEN_RATIO_64, RaggedArray, mix
from houselights.llm.text import Words

# Features are hashed into 2 ** FEATURE_BITS weights, which fixes the size of a model at 4 MB.
FEATURE_BITS = 20
STEM_BYTES = 6
_MAX_LOG_ODDS = 30.0


def word_features(words: Words) -> np.ndarray:
    """Return each word's weight indices, one row per feature: two word hashes, stem and suffix.

    Each word is hashed twice so that a single collision does not make two words indistinguishable.
    """
    hashes = words.hashes().values
    stems = words.prefixes(STEM_BYTES)
    features = [
        hashes,
        hashes * GOLDEN_RATIO_64,
        mix(stems + 1),
        mix(words.suffixes(4) + 2),
    ]
    return np.stack(
        [(feature >> (64 - FEATURE_BITS)).astype(np.int32) for feature in features]
    )


@dataclass(frozen=True)
class Tagger:
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, words: Words) -> RaggedArray:
        """Return each word's marginal probability of a positive tag, given its full text."""
        emissions = (
            self.weights.take(word_features(words)).sum(axis=0, dtype=float) + self.bias
        )
        probs, _ = forward_backward(
            RaggedArray(emissions, words.starts.bounds), self.coupling
        )
        return RaggedArray(probs, words.starts.bounds)


def fit_tagger(
    batches: Sequence[tuple[np.ndarray, RaggedArray]],
    epochs: int = 4,
    learning_rate: float = 1.0,
) -> Tagger:
    """Maximise the conditional likelihood with Adagrad, over batches of (features, tags by text).

    The gradient of a weight is its feature's observed count of positive tags minus the count
    expected under the model.
    """
    n_words = sum(len(tags.values) for _, tags in batches)
    n_positive = sum(int(tags.values.sum()) for _, tags in batches)
    # The bias and the coupling are the last two parameters.
    params = np.zeros(2**FEATURE_BITS + 2)
    params[-2] = np.log((n_positive + 1e-3) / (n_words - n_positive + 1))
    squared_grad_sums = np.full(len(params), 0.1)
    indexed_batches = []
    for features, tags in batches:
        param_indices, inverse = np.unique(features, return_inverse=True)
        indexed_batches.append(
            (np.append(param_indices, [-2, -1]), inverse.astype(np.int32), tags)
        )

    for param_indices, inverse, tags in indexed_batches * epochs:
        batch_params = params[param_indices]
        emissions = RaggedArray(
            batch_params.take(inverse).sum(axis=0) + batch_params[-2], tags.bounds
        )
        probs, pair_probs = forward_backward(emissions, batch_params[-1])
        errors = tags.values - probs
        gradient = (
            np.bincount(
                inverse.ravel(), np.tile(errors, len(inverse)), len(param_indices)
            )
            * 1.0
        )
        n_positive_pairs = tags.values.sum() - len(tags.runs(tags.values)[1])
        gradient[-2:] = errors.sum(), n_positive_pairs - pair_probs.sum()
        squared_grad_sums[param_indices] += gradient**2
        params[param_indices] += (
            learning_rate * gradient / np.sqrt(squared_grad_sums[param_indices])
        )
    return Tagger(params[:-2].astype(np.float32), *params[-2:].tolist())


def forward_backward(
    emissions: RaggedArray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probabilities that each word is positive, and that it and its predecessor are."""
    odds = np.exp(np.clip(emissions.values, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    # A transition factor of 1 makes adjacent texts independent, so a batch can run as one chain.
    transitions = np.full(len(odds) + 1, np.exp(coupling))
    transitions[emissions.bounds] = 1
    forward = _compute_messages(odds, transitions[:-1])
    backward = _compute_messages(odds[::-1], transitions[:0:-1])[::-1]
    posterior_odds = forward * backward / odds
    probs = posterior_odds / (1 + posterior_odds)
    prev_odds = np.roll(forward, 1) * transitions[:-1]
    prev_odds[emissions.bounds[:-1][emissions.sizes > 0]] = 0
    return probs, probs * prev_odds / (1 + prev_odds)


def _compute_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return each word's odds given the words up to and including it.

    Each message is `odds * (transition * prev + 1) / (prev + 1)`, for previous message `prev`.
    """
    return _solve_mobius_recurrence(odds * transitions, odds, np.ones(len(odds)))


def _solve_mobius_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return every term of the recurrence `x = (a * x + b) / (c * x + 1)`, starting from `x = 0`.

    Two steps compose into one of the same form, so a recursive prefix scan replaces the loop.
    """
    if len(a) < 2:
        return b.copy()
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    values = np.empty(len(a))
    values[odd] = _solve_mobius_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    previous = values[1:-1:2]
    values[0], values[2::2] = b[0], (a[2::2] * previous + b[2::2]) / (
        c[2::2] * previous + 1
    )
    return values
