"""Regularized logistic regression that trains many folds and hyperparameter settings at once.

Tasks aggregate each model's loss, gradient and Hessian, and the driver takes a Newton step from the
sums. A full cross-validated grid converges in about ten passes over the data, whereas quasi-Newton
solvers need hundreds per model on one-hot features.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftmill.functions.columns import total
from siftmill.functions.vectors import to_list_array, to_matrix
from siftmill.operators.churn.customers import NUMERIC_FEATURES
from siftmill.runtime import get_parallelism

MAX_ITERATIONS = 1000
STEP_TOLERANCE = 1e-3
DAMPING = 1e-11
RARE_LEVEL_SHARE = 0.01
MAX_COLLECTED_BYTES = 16 << 20
MAX_PARTITIONS_PER_TASK = 2
SUMS_SCHEMA = "model bigint, sums array<double>"


def probability(weights: Column) -> Column:
    """Return P(label = 1) for an encoded row. ``weights`` holds one value per feature slot, then the intercept."""
    numeric_terms = F.transform("numbers", lambda value, slot: value * weights[slot])
    categorical_terms = F.transform(
        "slots", lambda slot: F.coalesce(F.get(weights, slot), F.lit(0.0))
    )
    return 1 / (
        1
        + F.exp(
            -total(
                F.concat(numeric_terms, categorical_terms), F.element_at(weights, -1)
            )
        )
    )


def _solve_lasso(
    hessian: np.ndarray, linear_term: np.ndarray, penalty: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Minimize w'Hw/2 - linear_term'w + sum(penalty * |w|) with an active-set method."""
    weights, signs = start.copy(), np.sign(start)
    active = (weights != 0) | (penalty == 0)
    for _ in range(20 * len(weights)):
        candidate = np.zeros_like(weights)
        candidate[active] = np.linalg.solve(
            hessian[np.ix_(active, active)], (linear_term - penalty * signs)[active]
        )
        sign_flips = np.flatnonzero((penalty > 0) & (candidate * signs < 0))
        if len(sign_flips):
            step_sizes = weights[sign_flips] / (weights - candidate)[sign_flips]
            weights += step_sizes.min() * (candidate - weights)
            (
                weights[sign_flips[step_sizes.argmin()]],
                active[sign_flips[step_sizes.argmin()]],
            ) = (0, False)
            continue
        weights = candidate
        neg_gradient = linear_term - hessian @ candidate
        violations = np.where(active, 0, np.abs(neg_gradient) - penalty * (1 + 1e-6))
        if violations.max() <= 0:
            break
        active[violations.argmax()], signs[violations.argmax()] = True, np.sign(
            neg_gradient[violations.argmax()]
        )
    return weights


@dataclass
class Problem:
    """Solver state for minimizing ``c`` times the log loss on the rows of ``fit``, plus an 'l1' or 'l2' penalty."""

    fit: int
    width: int
    penalty: str = "l2"
    c: float = 1.0
    weights: np.ndarray = field(init=False)
    accepted: tuple[float, np.ndarray] = field(init=False)

    def __post_init__(self):
        if self.penalty not in ("l1", "l2") or self.c <= 0:
            raise ValueError("penalty must be 'l1' or 'l2', and c must be above 0.")
        self.weights = np.zeros(self.width + 1)
        self.accepted = (np.inf, self.weights)

    def advance(self, sums: np.ndarray) -> bool:
        """Take a Newton step, or backtrack halfway if the objective increased. Return True on convergence.

        ``sums`` holds the loss, gradient and Hessian at the current weights.
        """
        size, weights = self.width + 1, self.weights
        loss = sums[0]
        gradient = sums[1 : size + 1]
        hessian = sums[size + 1 :].reshape(size, size)
        reg_strength = np.append(np.full(self.width, 1 / self.c), 0)
        objective = loss + reg_strength @ (
            np.abs(weights) if self.penalty == "l1" else weights**2 / 2
        )
        if objective > self.accepted[0] * (1 + 1e-12):
            self.weights = (weights + self.accepted[1]) / 2
            return False
        self.accepted = (objective, weights)
        hessian = hessian + np.eye(size) * DAMPING * (1 + hessian[-1, -1])
        linear_term = hessian @ weights - gradient
        if self.penalty == "l1":
            self.weights = _solve_lasso(hessian, linear_term, reg_strength, weights)
        else:
            self.weights = np.linalg.solve(hessian + np.diag(reg_strength), linear_term)
        return np.abs(self.weights - weights).max() < STEP_TOLERANCE


def _build_design_matrix(rows: pa.RecordBatch, num_features: int) -> np.ndarray:
    """Build a dense design matrix. The last column is the intercept, which also absorbs unseen values (slot -1)."""
    matrix = np.zeros((rows.num_rows, num_features + 1))
    matrix[:, : len(NUMERIC_FEATURES)] = to_matrix(rows["numbers"])
    np.put_along_axis(matrix, to_matrix(rows["slots"], int), 1, axis=1)
    matrix[:, -1] = 1
    return matrix


def _make_loss_evaluator(
    rows: pa.RecordBatch, num_features: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps weights to the batch's loss, gradient and Hessian as one flat array.

    Most rows have no rare category, so their contribution to the Hessian needs only the common columns.
    """
    inputs = _build_design_matrix(rows, num_features)
    labels = rows["label"].to_numpy()
    is_common = np.count_nonzero(inputs, axis=0) > RARE_LEVEL_SHARE * len(inputs)
    has_rare = inputs[:, ~is_common].any(axis=1)
    common_inputs = inputs[np.ix_(~has_rare, is_common)]
    rare_inputs = inputs[has_rare]

    def evaluate_loss(weights: np.ndarray) -> np.ndarray:
        logits = inputs @ weights
        softplus = np.logaddexp(0, logits)
        probs = np.exp(logits - softplus)
        std_devs = np.sqrt(probs * (1 - probs))[:, None]
        scaled_rare = rare_inputs * std_devs[has_rare]
        scaled_common = common_inputs * std_devs[~has_rare]
        hessian = scaled_rare.T @ scaled_rare
        hessian[np.ix_(is_common, is_common)] += scaled_common.T @ scaled_common
        return np.concatenate(
            [
                [softplus.sum() - labels @ logits],
                (probs - labels) @ inputs,
                hessian.ravel(),
            ]
        )

    return evaluate_loss


def _to_record_batches(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for model_id, sums in totals.items():
        yield pa.record_batch(
            {"model": [model_id], "sums": to_list_array(sums[None, :])}
        )


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
    totals = {}
    for batch in batches:
        for model_id, sums in zip(
            batch["model"].to_pylist(), batch["sums"], strict=True
        ):
            totals[model_id] = totals.get(model_id, 0) + sums.values.to_numpy()
    return totals


def _one_pass(
    rows: DataFrame, num_tasks: int, problems: list[Problem]
) -> dict[int, np.ndarray]:
    models_by_fit = {}
    for model_id, problem in enumerate(problems):
        models_by_fit.setdefault((problem.fit, problem.width), []).append(
            (model_id, problem.weights)
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for (fit_id, num_features), models in models_by_fit.items():
                if len(fit_batch := batch.filter(batch["fit"].to_numpy() == fit_id)):
                    evaluate_loss = _make_loss_evaluator(fit_batch, num_features)
                    for model_id, weights in models:
                        totals[model_id] = totals.get(model_id, 0) + evaluate_loss(
                            weights
                        )
        return _to_record_batches(totals)

    sums_df = rows.coalesce(num_tasks).mapInArrow(aggregate_partition, SUMS_SCHEMA)
    if (
        num_tasks * sum(8 * (problem.width + 2) ** 2 for problem in problems)
        > MAX_COLLECTED_BYTES
    ):
        by_model_df = sums_df.repartition(len(problems), "model")
        sums_df = by_model_df.mapInArrow(
            lambda batches: _to_record_batches(_sum_batches(batches)), SUMS_SCHEMA
        )
    return _sum_batches(sums_df.toArrow().to_batches())


def solve(rows: DataFrame, problems: list[Problem]) -> list[np.ndarray]:
    """Return the fitted weights for each problem, given materialized rows of (fit, label, numbers, slots)."""
    rows = rows.select("fit", "label", "numbers", "slots")
    num_partitions = rows.rdd.getNumPartitions()
    # Fewer tasks make each pass faster, but the input per task must stay bounded as the table grows.
    num_tasks = max(
        min(num_partitions, 2 * get_parallelism(rows)),
        math.ceil(num_partitions / MAX_PARTITIONS_PER_TASK),
        1,
    )
    unsolved = list(problems)
    for _ in range(MAX_ITERATIONS):
        sums = _one_pass(rows, num_tasks, unsolved)
        unsolved = [
            unsolved[model_id]
            for model_id in sorted(sums)
            if not unsolved[model_id].advance(sums[model_id])
        ]
        if not unsolved:
            break
    return [problem.weights for problem in problems]
