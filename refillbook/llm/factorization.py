"""A second-order factorisation machine for binary labels (Rendle, 2010), trained on Spark."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from refillbook.llm.ragged import Ragged
from refillbook.llm.tasks import map_groups

_BATCH_ROWS = 64
_LEARNING_RATE = 0.05
_INITIAL_SPREAD = 0.01
_INITIAL_CURVATURE = 1e-3
_WEIGHT_DECAY = 1e-3
_FACTOR_DECAY = 1e-2


class SparseRows(NamedTuple):
    """A sparse matrix stored as per-row feature indices and values."""

    features: Ragged
    values: Ragged

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at ``indices``, in the given order."""
        return SparseRows(self.features.take(indices), self.values.take(indices))


def compute_margins(
    parameters: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's log-odds and latent factor sums.

    ``parameters`` has one column per feature: its linear weight followed by its latent factors.
    Pairwise interactions are computed in linear time as (square of sum - sum of squares) / 2.
    """
    terms = parameters.take(rows.features.values, axis=1) * rows.values.values
    sums = rows.features.sums(terms)
    sum_of_squares = rows.features.sums(np.square(terms[1:]).sum(axis=0))
    return sums[0] + (np.square(sums[1:]).sum(axis=0) - sum_of_squares) / 2, sums[1:]


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Apply the logistic (sigmoid) function without overflow."""
    return (1 + np.tanh(log_odds.astype(float) / 2)) / 2


def compute_loss_gradient(
    parameters: np.ndarray, rows: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active feature indices and the mean log-loss gradient for their columns."""
    log_odds, factor_sums = compute_margins(parameters, rows)
    features = rows.features.values
    values = rows.values.values
    sizes = rows.features.sizes
    weight_grads = (
        np.repeat((probability(log_odds) - labels) / len(labels), sizes) * values
    )
    other_factor_sums = (
        np.repeat(factor_sums, sizes, axis=1)
        - parameters[1:].take(features, axis=1) * values
    )
    active_features, inverse = np.unique(features, return_inverse=True)
    return active_features, np.stack(
        [
            np.bincount(inverse, grads)
            for grads in (weight_grads, *(other_factor_sums * weight_grads))
        ]
    )


def _train_shard(
    shard: pa.Table, *, start: np.ndarray, steps: int, seed: int
) -> pa.Table:
    shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
    rows = SparseRows(
        Ragged.from_arrow(shard["features"]), Ragged.from_arrow(shard["values"])
    )
    labels = shard["label"].to_numpy()
    rng = np.random.default_rng(seed)
    parameters = start.copy()
    squared_grad_sum = np.full_like(start, _INITIAL_CURVATURE)
    decay = np.array([[_WEIGHT_DECAY]] + [[_FACTOR_DECAY]] * (len(start) - 1))
    for batch in np.resize(rng.permutation(len(labels)), (steps, _BATCH_ROWS)):
        active_features, gradient = compute_loss_gradient(
            parameters, rows.take(batch), labels[batch]
        )
        gradient += decay * parameters[:, active_features]
        squared_grad_sum[:, active_features] += np.square(gradient)
        parameters[:, active_features] -= (
            _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum[:, active_features])
        )
    return pa.table({"shard": shard["shard"][:1], "parameters": [parameters.tobytes()]})


def fit_machine(
    examples: DataFrame,
    num_features: int,
    rank: int,
    num_rounds: int = 3,
    steps: int = 64,
) -> np.ndarray:
    """Fit parameters to ``features``, ``values`` and ``label``, with examples sorted by ``draw``.

    In each round, one task per ``shard`` runs Adagrad from the same starting parameters, and the
    results are averaged. Returns all zeros if there are no examples.
    """
    initial_parameters = np.random.default_rng(0).normal(
        0, _INITIAL_SPREAD, (1 + rank, num_features)
    )
    initial_parameters[0] = 0
    parameters = initial_parameters.astype(np.float32)
    for round_index in range(num_rounds):
        train_fn = partial(
            _train_shard, start=parameters, steps=steps, seed=round_index
        )
        results = map_groups(
            examples, "shard", train_fn, "shard long, parameters binary"
        ).collect()
        if not results:
            return np.zeros_like(parameters)
        shard_parameters = [
            np.frombuffer(row.parameters, np.float32) for row in sorted(results)
        ]
        parameters = np.mean(shard_parameters, axis=0).reshape(parameters.shape)
    return parameters
