"""A factorization machine over binary features (Rendle, "Factorization Machines", 2010).

Input is in sparse COO format: feature ``features[i]`` is present in example ``rows[i]``, with no duplicate pairs.
"""

from dataclasses import dataclass

import numpy as np

# Adam's learning rate and the decay rates of its first and second moment estimates.
_STEP = 0.15
_MOMENTUM = 0.9
_SQUARE_MOMENTUM = 0.99
_TRAINING_STEPS = 250
_FACTOR_INIT_SCALE = 0.1
_NEGLIGIBLE = 0.1
# Regularization strength of the factors relative to the linear weights.
_FACTOR_REGULARIZATION = 6


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log-odds as the sum of ``bias``, the feature weights and the pairwise dot products of feature factors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, rows: np.ndarray, features: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Predict the probability of label 1 for each example, in time linear in its number of features."""
        return self._forward(rows, features, n_rows)[0]

    def used_features(self) -> np.ndarray:
        """Return a boolean mask of the features with a non-negligible weight or factors."""
        return np.abs(self.weights) + np.linalg.norm(self.factors, axis=0) > _NEGLIGIBLE

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        features: np.ndarray,
        labels: np.ndarray,
        n_features: int,
        rank: int,
        penalty: float,
    ) -> "FactorizationMachine":
        """Minimise the total logistic loss with proximal Adam. Training is deterministic.

        ``penalty`` scales L1 regularization on the weights and L2 on the factors, so a feature that merely
        co-occurs with a predictive one gets zero weight, and interactions are used only where linear terms
        are insufficient. It grows with the square root of feature frequency, as does the effect of label noise.
        """
        penalties = penalty * np.sqrt(np.bincount(features, minlength=n_features))
        base_rate = (labels.sum() + 0.1) / (len(labels) + 1)
        initial_factors = np.random.default_rng(0).normal(
            0, _FACTOR_INIT_SCALE, rank * n_features
        )
        params = np.concatenate(
            [
                [np.log(base_rate / (1 - base_rate))],
                np.zeros(n_features),
                initial_factors,
            ]
        )
        linear = slice(1, n_features + 1)

        def build_model() -> FactorizationMachine:
            return cls(
                params[0],
                params[linear],
                params[linear.stop :].reshape(rank, n_features),
            )

        moment1 = np.zeros_like(params)
        moment2 = np.zeros_like(params)
        for step in range(1, _TRAINING_STEPS + 1):
            gradient = build_model()._gradient(
                rows, features, labels, _FACTOR_REGULARIZATION * penalties
            )
            moment1 += (1 - _MOMENTUM) * (gradient - moment1)
            moment2 += (1 - _SQUARE_MOMENTUM) * (gradient**2 - moment2)
            lr = (
                _STEP
                * min(1, 2 - 2 * step / _TRAINING_STEPS)
                / (np.sqrt(moment2 / (1 - _SQUARE_MOMENTUM**step)) + 1)
            )
            params -= lr * moment1 / (1 - _MOMENTUM**step)
            params[linear] -= np.clip(
                params[linear], -penalties * lr[linear], penalties * lr[linear]
            )
        return build_model()

    def _forward(
        self, rows: np.ndarray, features: np.ndarray, n_rows: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return probabilities and factor sums, computing pairwise interactions as ``(sum(v)**2 - sum(v**2)) / 2``."""
        unary_terms = self.weights - 0.5 * (self.factors**2).sum(axis=0)
        sums = [np.bincount(rows, factor[features], n_rows) for factor in self.factors]
        log_odds = (
            self.bias
            + np.bincount(rows, unary_terms[features], n_rows)
            + 0.5 * sum(total**2 for total in sums)
        )
        return 0.5 + 0.5 * np.tanh(log_odds / 2), sums

    def _gradient(
        self,
        rows: np.ndarray,
        features: np.ndarray,
        labels: np.ndarray,
        decay: np.ndarray,
    ) -> np.ndarray:
        predictions, sums = self._forward(rows, features, len(labels))
        errors = predictions - labels

        def sum_by_feature(per_example: np.ndarray) -> np.ndarray:
            return np.bincount(features, per_example[rows], len(self.weights))

        weight_grads = sum_by_feature(errors)
        unary_grads = (decay - weight_grads) * self.factors
        factor_grads = [
            sum_by_feature(errors * total) + unary_grad
            for total, unary_grad in zip(sums, unary_grads)
        ]
        return np.concatenate([[errors.sum()], weight_grads, *factor_grads])
