"""A second-order factorization machine over binary features (Rendle, 2010)."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from shelfcast.defaults import SEED
from shelfcast.llm.batches import get_segment_ids, segment_sums


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Penalties are relative to the log loss summed over all examples.

    Weights use L1 regularization and factors use L2. Factors are penalized more heavily, so the
    model uses interactions only for what the linear weights cannot explain.
    """

    n_factors: int = 8
    weight_penalty: float = 0.3
    factor_penalty: float = 3.0
    n_steps: int = 600
    batch_size: int = 1024
    learning_rate: float = 0.2


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log odds as a bias plus the active features' weights and pairwise factor dot products.

    Row `i` of a batch has the distinct feature indices `features[bounds[i]:bounds[i + 1]]`.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: pa.ListArray,
        labels: np.ndarray,
        n_features: int,
        config: TrainingConfig,
    ) -> Self:
        """Minimize the regularized log loss with Adam. With no features, fit only the bias."""
        rng = np.random.default_rng(SEED)
        # Smooth with one extra pseudocount for class 0, so an empty training set predicts class 0.
        prior_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 2)
        factors = rng.normal(0, 0.01, (n_features, config.n_factors))
        model = cls(np.log([prior_odds]), np.zeros(n_features), factors)
        params = (model.bias, model.weights, model.factors)
        # Factors need a lower learning rate: each update shifts the score once per feature pair.
        learning_rates = config.learning_rate * np.array([1, 1, 0.1])
        first_moments, second_moments = (
            [np.zeros_like(p) for p in params] for _ in range(2)
        )
        for step in range(1, config.n_steps + 1) if n_features else ():
            batch_indices = rng.choice(
                len(rows), min(len(rows), config.batch_size), replace=False
            )
            grads = model._gradients(rows.take(batch_indices), labels[batch_indices])
            grads[1] += config.weight_penalty / len(rows) * np.sign(model.weights)
            grads[2] += config.factor_penalty / len(rows) * model.factors
            lr_scale = (
                (1 - step / config.n_steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            )
            for param, lr, grad, first_moment, second_moment in zip(
                params, learning_rates, grads, first_moments, second_moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad**2 - second_moment)
                param -= lr_scale * lr * first_moment / (np.sqrt(second_moment) + 1e-12)
        return model

    def probabilities(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return self._forward(features, bounds)[0]

    def _forward(
        self, features: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's probability and factor sum, whose square gives all pairwise terms."""
        factor_sums = segment_sums(self.factors[features], bounds)
        unary_terms = self.weights - 0.5 * np.square(self.factors).sum(axis=1)
        logits = (
            self.bias
            + segment_sums(unary_terms[features], bounds)
            + 0.5 * np.square(factor_sums).sum(axis=1)
        )
        return 0.5 + 0.5 * np.tanh(logits / 2), factor_sums

    def _gradients(self, rows: pa.ListArray, labels: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the mean log loss with respect to the bias, weights and factors."""
        features = rows.values.to_numpy().astype(np.intp)
        bounds = rows.offsets.to_numpy()
        predicted, factor_sums = self._forward(features, bounds)
        errors = (predicted - labels) / len(labels)
        row_ids = get_segment_ids(bounds)

        def sum_by_feature(row_values: np.ndarray) -> np.ndarray:
            return np.bincount(features, row_values[row_ids], len(self.weights)).astype(
                float
            )

        weight_grad = sum_by_feature(errors)
        factor_grad = -self.factors * weight_grad[:, None]
        for factor_index, row_sums in enumerate(factor_sums.T):
            factor_grad[:, factor_index] += sum_by_feature(errors * row_sums)
        return [errors.sum(keepdims=True), weight_grad, factor_grad]
