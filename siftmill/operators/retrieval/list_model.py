"""Linear listwise learning-to-rank model (ListNet; Cao et al., 2007).

A softmax converts each candidate list's scores to probabilities; the loss is their cross-entropy with the targets.
Only score differences within a list matter, so easy and hard queries are weighted equally and no pairs are generated.
The loss is convex. Tasks aggregate the loss, gradient and Hessian, and the Newton steps of all folds share the same
few passes over the data.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftmill.functions.vectors import to_matrix
from siftmill.runtime import collect_bounded, materialize, shuffle_partition_count

MAX_ITERATIONS = 100
STEP_TOLERANCE = 1e-4


@dataclass(frozen=True)
class ListwiseFitConfig:
    """Number of cross-validation ``folds`` and L2 ``penalty``, which adds ``penalty * ||w||^2 / 2`` to the loss."""

    folds: int = 5
    penalty: float = 0.1

    def __post_init__(self):
        if self.folds < 2 or self.penalty <= 0:
            raise ValueError(
                "There must be at least 2 folds, and the penalty must be above 0."
            )

    def fold_of(self, key: Column) -> Column:
        """Assign a fold by hashing the key, so lists with the same key share a fold."""
        return F.pmod(F.xxhash64(key), F.lit(self.folds)).cast("int")


def _compute_batch_sums(batch: pa.RecordBatch, model_weights: np.ndarray) -> np.ndarray:
    """Return one row of loss, gradient and flattened Hessian per model. Model i holds out fold i."""
    features = to_matrix(pc.list_flatten(batch["inputs"]))
    targets = pc.list_flatten(batch["targets"]).to_numpy()
    list_idx = pc.list_parent_indices(batch["targets"]).to_numpy()
    offsets = np.searchsorted(list_idx, np.arange(len(batch)))
    folds = batch["fold"].to_numpy()[list_idx]

    def compute_model_sums(model_idx: int, weights: np.ndarray) -> np.ndarray:
        scores = features @ weights
        log_probs = scores - np.logaddexp.reduceat(scores, offsets)[list_idx]
        probs = (np.exp(log_probs) * (folds != model_idx))[:, None]
        labels = targets * (folds != model_idx)
        centred = features - np.add.reduceat(features * probs, offsets)[list_idx]
        return np.concatenate(
            [
                [-labels @ log_probs],
                -labels @ centred,
                ((centred * probs).T @ centred).ravel(),
            ]
        )

    return np.stack(
        [
            compute_model_sums(model_idx, weights)
            for model_idx, weights in enumerate(model_weights)
        ]
    )


def _one_pass(
    lists_df: DataFrame, model_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each model's loss, gradient and Hessian in a single pass over all lists."""
    num_models, num_features = model_weights.shape
    num_cells = num_models * (1 + num_features + num_features**2)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial = sum(
            (_compute_batch_sums(batch, model_weights).ravel() for batch in batches),
            np.zeros(num_cells),
        )
        yield pa.record_batch({"cell": np.arange(num_cells), "part": partial})

    partial_df = lists_df.coalesce(shuffle_partition_count(lists_df)).mapInArrow(
        sum_partition, "cell bigint, part double"
    )
    sums_by_cell = dict(
        collect_bounded(partial_df.groupBy("cell").sum("part"), num_cells, "sums")
    )
    sums = np.array([sums_by_cell.get(cell, 0.0) for cell in range(num_cells)]).reshape(
        num_models, -1
    )
    return (
        sums[:, 0],
        sums[:, 1 : num_features + 1],
        sums[:, num_features + 1 :].reshape(num_models, num_features, num_features),
    )


def fit_listwise_weights(
    lists_df: DataFrame,
    num_features: int,
    config: ListwiseFitConfig = ListwiseFitConfig(),
) -> np.ndarray:
    """Return one row of weights per fold, trained with that fold held out, plus a final row trained on all lists.

    Each input row is a non-empty candidate list with its ``fold``. Each candidate has ``num_features`` values in
    ``inputs`` and a probability in ``targets``. A list's targets sum to 1. Empty input yields all-zero weights.
    """
    training_df = materialize(lists_df.select("fold", "inputs", "targets"))
    weights = np.zeros((config.folds + 1, num_features))
    best_weights = weights.copy()
    best_objective = np.full(len(weights), np.inf)
    for _ in range(MAX_ITERATIONS):
        loss, gradient, hessian = _one_pass(training_df, weights)
        objective = loss + config.penalty * (weights**2).sum(axis=1) / 2
        objective_grad = gradient + config.penalty * weights
        steps = np.linalg.solve(
            hessian + config.penalty * np.eye(num_features), objective_grad[:, :, None]
        )[:, :, 0]
        is_better = objective <= best_objective * (1 + 1e-12)
        best_weights[is_better], best_objective[is_better] = (
            weights[is_better],
            objective[is_better],
        )
        # Backtrack by halving the step for any model that overshot.
        weights = np.where(
            is_better[:, None], weights - steps, (weights + best_weights) / 2
        )
        if np.abs(steps).max() < STEP_TOLERANCE:
            return weights
    raise ArithmeticError(
        f"The ranking model did not converge in {MAX_ITERATIONS} passes."
    )
