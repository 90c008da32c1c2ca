"""A binary linear-chain conditional random field (CRF), vectorised over variable-length chains.

The forward and backward passes are prefix scans, so a chain of n items takes O(log n) array
operations. The loss and its derivatives are sums over chains, so they can be computed separately
for each batch and then added.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

TOLERANCE = 1e-7
STEP_LIMIT = 200
# Line-search multipliers for the Newton step, all evaluated in one pass over the chains.
STRIDES = (1, 2, 4)


class ChainLayout:
    """Offsets of consecutive chains in a flat array of items. All lengths must be positive."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self.starts = np.cumsum(lengths) - lengths
        self.ends = self.starts + lengths - 1

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)


@dataclass(frozen=True)
class ChainModel:
    """A CRF with unary score ``features @ weights + bias`` for label 1, plus ``transitions``."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    @classmethod
    def of(cls, parameters: np.ndarray) -> ChainModel:
        return cls(parameters[:-5], parameters[-5], parameters[-4:].reshape(2, 2))

    def marginals(self, features: np.ndarray, chains: ChainLayout) -> np.ndarray:
        """Return the probability that each item has label 1, given its whole chain."""
        return self.marginals_of(features @ self.weights, chains)

    def marginals_of(
        self, feature_scores: np.ndarray, chains: ChainLayout
    ) -> np.ndarray:
        """Return the marginals from precomputed ``features @ weights``."""
        return _forward_marginals(_sigmoid(self._backward(feature_scores, chains)))

    def misfit(
        self, features: np.ndarray, labels: np.ndarray, chains: ChainLayout
    ) -> np.ndarray:
        """Return the negative log-likelihood, its gradient and its Hessian as one flat array."""
        indices = np.arange(len(labels))
        log_odds = self._backward(features @ self.weights, chains)
        loss = np.logaddexp(
            0, (1 - 2 * labels) * log_odds[indices, np.roll(labels, 1)]
        ).sum()
        has_prev = np.ones((len(labels), 1))
        has_prev[chains.starts] = 0
        cond_probs = _sigmoid(log_odds)
        marginals = _forward_marginals(cond_probs)
        prev_marginals = np.roll(np.column_stack([1 - marginals, marginals]), 1, axis=0)
        # Probability of each label pair, conditioned on its first label.
        pair_probs = (
            np.stack([1 - cond_probs, cond_probs], axis=2).reshape(-1, 4) * has_prev
        )
        observed = np.bincount(
            2 * np.roll(labels, 1) + labels, has_prev[:, 0], minlength=4
        )
        residuals = marginals - labels
        expected = (pair_probs * prev_marginals.repeat(2, axis=1)).sum(axis=0)

        # The Hessian is the covariance of the feature totals. Each label contributes its variance
        # given the previous label, times its squared effect on the expected totals from there on.
        next_prob_delta = np.roll(cond_probs[:, 1] - cond_probs[:, 0], -1)
        next_pair_delta = np.roll(pair_probs * [-1, -1, 1, 1], -1, axis=0)
        effects = np.column_stack(
            [next_prob_delta, features, np.ones(len(labels)), next_pair_delta]
        )
        _prefix_scan(effects[::-1], _compose_affine)
        hessian = 0
        for prev_label, pair_delta in enumerate([(-1, 1, 0, 0), (0, 0, -1, 1)]):
            prob = cond_probs[:, prev_label]
            weighted_std = np.sqrt(prev_marginals[:, prev_label] * prob * (1 - prob))[
                :, None
            ]
            scaled = effects[:, 1:] * weighted_std
            scaled[:, -4:] += has_prev * weighted_std * pair_delta
            hessian += scaled.T @ scaled
        return np.r_[
            loss,
            residuals @ features,
            residuals.sum(),
            expected - observed,
            hessian.ravel(),
        ]

    def _backward(self, feature_scores: np.ndarray, chains: ChainLayout) -> np.ndarray:
        """Return each item's log-odds of label 1, given its chain and a previous label of 0 or 1."""
        scores = feature_scores + self.bias
        next_unary = _sigmoid(np.roll(scores, -1)[:, None] * [-1, 1])
        messages = (
            np.exp(self.transitions - self.transitions.max()) * next_unary[:, None, :]
        )
        messages[chains.ends] = 1
        _prefix_scan(messages[::-1], _compose_matrices)
        log_beta_0, log_beta_1 = np.log(messages.sum(axis=2)).T
        transition_log_odds = np.tile(
            self.transitions[:, 1] - self.transitions[:, 0], (len(scores), 1)
        )
        transition_log_odds[chains.starts] = 0
        return (scores + log_beta_1 - log_beta_0)[:, None] + transition_log_odds


def fit_chains(
    features: np.ndarray, labels: np.ndarray, chains: ChainLayout, penalty: float = 1.0
) -> ChainModel:
    """Run ``fit`` on in-memory chains. With chains of length one, this is logistic regression."""

    def evaluate(models: Sequence[ChainModel]) -> list[np.ndarray]:
        return [model.misfit(features, labels, chains) for model in models]

    return fit(evaluate, features.shape[1], penalty)


def fit(
    evaluate: Callable[[Sequence[ChainModel]], Sequence[np.ndarray]],
    n_features: int,
    penalty: float = 1.0,
) -> ChainModel:
    """Fit by maximum likelihood with an L2 ``penalty`` on the weights of standardised features.

    ``evaluate`` returns each model's ``misfit``, summed over all chains. Newton's method calls it
    about ten times and raises ``ArithmeticError`` if it does not converge.
    """
    n_params = n_features + 5
    [loss_stats] = evaluate([ChainModel.of(np.zeros(n_params))])
    basis = _standardising_transform(
        loss_stats[1 + n_params :].reshape(n_params, n_params)
    )

    def penalised_loss(params: np.ndarray, loss_stats: np.ndarray) -> float:
        return loss_stats[0] + penalty / 2 * params @ params

    params, step_size = np.zeros(n_params), 1.0
    for _ in range(STEP_LIMIT):
        gradient = loss_stats[1 : 1 + n_params] @ basis + penalty * params
        hessian = basis.T @ loss_stats[1 + n_params :].reshape(
            n_params, n_params
        ) @ basis + penalty * np.eye(n_params)
        step = step_size * np.linalg.solve(hessian, gradient)
        if gradient @ step <= TOLERANCE * max(penalised_loss(params, loss_stats), 1.0):
            return ChainModel.of(basis @ params)
        candidates = [params - multiplier * step for multiplier in STRIDES]
        trials = zip(
            candidates,
            evaluate([ChainModel.of(basis @ p) for p in candidates]),
            strict=True,
        )
        best = min(
            [(params, loss_stats), *trials], key=lambda trial: penalised_loss(*trial)
        )
        step_size = step_size / (2 * STRIDES[-1]) if best[0] is params else 1.0
        params, loss_stats = best
    raise ArithmeticError(f"the fit did not converge in {STEP_LIMIT} steps")


def _standardising_transform(hessian: np.ndarray) -> np.ndarray:
    """Return the matrix that maps parameters for standardised features to the original scale.

    The Hessian of the all-zero model is proportional to the features' second moments.
    """
    moments = hessian[:-4, :-4] / (hessian[-5, -5] or 1)
    means = moments[-1, :-1]
    stds = np.sqrt((np.diag(moments)[:-1] - means**2).clip(0)) + 1e-3
    basis = np.diag(np.r_[1 / stds, np.ones(5)])
    basis[-5, :-5] = -means / stds
    return basis


def _forward_marginals(cond_probs: np.ndarray) -> np.ndarray:
    """Compute each item's marginal for label 1 from its probabilities given the previous label."""
    affine_maps = np.column_stack(
        [cond_probs[:, 1] - cond_probs[:, 0], cond_probs[:, 0]]
    )
    _prefix_scan(affine_maps, _compose_affine)
    return affine_maps[:, 1].clip(0, 1)


def _prefix_scan(
    maps: np.ndarray, compose: Callable[[np.ndarray, np.ndarray], None]
) -> None:
    """Replace each map in place with the composition of all maps up to and including it."""
    if len(maps) > 1:
        compose(maps[:-1:2], maps[1::2])
        _prefix_scan(maps[1::2], compose)
        compose(maps[1:-1:2], maps[2::2])


def _compose_affine(earlier: np.ndarray, later: np.ndarray) -> None:
    """Compose affine maps into ``later`` in place. Each row is a scale followed by its offsets."""
    later[:, 1:] += later[:, :1] * earlier[:, 1:]
    later[:, 0] *= earlier[:, 0]


def _compose_matrices(earlier: np.ndarray, later: np.ndarray) -> None:
    product = later @ earlier
    later[:] = product / product.sum(axis=(1, 2), keepdims=True)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
