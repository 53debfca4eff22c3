"""A linear-chain conditional random field with binary tags (Lafferty et al., 2001)."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd

from sunledger.llm.arrays import sorted_distinct
from sunledger.llm.training import Objective, minimize

_L2_PENALTY = 0.1
_MAX_STEPS = 60


@dataclass(frozen=True)
class Sequences:
    """Token sequences. `features[kinds[i]]` holds token i's hashed features; 0 means no feature."""

    features: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray

    def first(self) -> np.ndarray:
        """Return a mask that is true for the first token of each sequence."""
        is_first = np.zeros(len(self.kinds) + 1, bool)
        is_first[self.bounds] = True
        return is_first[:-1]


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF.

    A tag sequence's score sums the feature `weights` of tokens tagged 1 and each token's
    `transitions[prev_tag, tag]`. Every sequence starts with an implicit previous tag of 0.
    """

    features: pd.Index
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, sequences: Sequences, tags: np.ndarray) -> Self:
        """Fit to one tag per token by maximising the L2-regularised conditional likelihood."""
        features = pd.Index(
            sorted_distinct(sequences.features[sequences.features != 0])
        )
        objective = training_loss(features, sequences, tags)
        params = minimize(objective, np.zeros(4 + len(features)), _MAX_STEPS)
        return cls(features, params[4:], params[:4].reshape(2, 2))

    def marginals(self, sequences: Sequences) -> np.ndarray:
        """Return each token's marginal probability of tag 1, given its full sequence."""
        emissions = _emission_scores(
            self.weights, _feature_indices(self.features, sequences)
        )[sequences.kinds]
        potentials = _transition_potentials(
            emissions, self.transitions, sequences.first()
        )
        odds = _forward(potentials) * _backward_pass(potentials)
        return odds / (1 + odds)


def training_loss(
    features: pd.Index, sequences: Sequences, tags: np.ndarray
) -> Objective:
    """Build an objective that returns the L2-regularised negative log-likelihood and its gradient.

    The parameter vector holds the four transition scores followed by the feature weights.
    """
    feature_ids = _feature_indices(features, sequences)
    is_first = sequences.first()
    transition_counts = np.bincount(
        2 * np.where(is_first, 0, np.roll(tags, 1)) + tags, minlength=4
    )

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = _emission_scores(params[4:], feature_ids)[sequences.kinds]
        potentials = _transition_potentials(
            emissions, params[:4].reshape(2, 2), is_first
        )
        prev_odds = np.where(is_first, 0, np.roll(_forward(potentials), 1))
        backward_ratios = _backward_pass(potentials)
        potentials[1] *= prev_odds
        log_partition = np.log(potentials.sum(axis=(0, 1)) / (1 + prev_odds)).sum()
        potentials[:, 1] *= backward_ratios
        pair_marginals = potentials / potentials.sum(axis=(0, 1))

        residuals = np.bincount(
            sequences.kinds, pair_marginals[:, 1].sum(axis=0) - tags, len(feature_ids)
        )
        feature_gradient = np.bincount(
            feature_ids.ravel(),
            residuals.repeat(feature_ids.shape[1]),
            len(features) + 1,
        )
        gradient = np.append(
            pair_marginals.sum(axis=2).ravel() - transition_counts, feature_gradient[1:]
        )
        nll = log_partition - emissions @ tags - params[:4] @ transition_counts
        l2_gradient = _L2_PENALTY * params
        return nll + l2_gradient @ params / 2, gradient + l2_gradient

    return compute_loss_and_gradient


def _feature_indices(features: pd.Index, sequences: Sequences) -> np.ndarray:
    """Map feature hashes to 1-based indices, using 0 for unknown features."""
    return (
        features.get_indexer(sequences.features.ravel()).reshape(
            sequences.features.shape
        )
        + 1
    )


def _emission_scores(weights: np.ndarray, feature_ids: np.ndarray) -> np.ndarray:
    return np.append(0, weights)[feature_ids].sum(axis=1)


def _transition_potentials(
    emissions: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Combine transition and emission scores into `potentials[prev_tag, tag, token]`.

    A sequence's first token ignores the previous tag, so all sequences can be treated as one chain.
    """
    potentials = np.repeat(np.exp(transitions)[:, :, None], len(emissions), axis=2)
    potentials[:, 1] *= np.exp(emissions)
    potentials[1][:, is_first] = potentials[0][:, is_first]
    return potentials


def _forward(potentials: np.ndarray) -> np.ndarray:
    """Compute the forward odds of tag 1 at each token, starting from even odds.

    Uses a prefix scan: multiplying adjacent potential matrices halves the chain at each level, so
    the number of array operations is logarithmic in the text length.
    """
    odds = np.ones(potentials.shape[2] + 1)
    if potentials.shape[2] > 1:
        left = potentials[:, :, :-1:2]
        right = potentials[:, :, 1::2]
        pair_products = left[:, :1] * right[0] + left[:, 1:] * right[1]
        odds[2::2] = _forward(pair_products / pair_products[0, 0])
    remaining = potentials[:, :, ::2]
    prev_odds = odds[:-1:2]
    odds[1::2] = (remaining[0, 1] + prev_odds * remaining[1, 1]) / (
        remaining[0, 0] + prev_odds * remaining[1, 0]
    )
    return odds[1:]


def _backward_pass(potentials: np.ndarray) -> np.ndarray:
    """Compute, per token, the likelihood ratio of the rest of the chain given tag 1 versus 0."""
    return np.append(_forward(potentials.swapaxes(0, 1)[:, :, ::-1])[::-1], 1)[1:]
