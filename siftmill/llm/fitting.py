"""Shared training utilities for the text classifiers: bounded sampling of labelled texts and an L-BFGS optimizer."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftmill.llm.joins import row_key

LBFGS_HISTORY_SIZE = 8
SUFFICIENT_DECREASE = 1e-4
MIN_STEP_SIZE = 1e-10
CONVERGENCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a classifier's training sample, which is collected to the driver."""

    max_documents: int = 20_000
    max_bytes: int = 24 << 20


def collect_labelled_sample(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Collect untruncated texts and their ``labels`` (doc_id, label) in hash order until a limit is reached.

    Null labels and null ids are ignored. Rows are deduplicated, and an id with several labels uses the highest.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    doc_sizes = documents.select("doc_id", row_key().alias("row"), size.alias("size"))
    candidates = (
        doc_sizes.where(F.col("size") <= limits.max_bytes)
        .distinct()
        .join(doc_labels, "doc_id")
    )
    top_candidates = (
        candidates.orderBy(F.xxhash64("row"), "row")
        .limit(limits.max_documents)
        .toArrow()
    )
    selected = top_candidates.slice(
        0,
        int(
            np.sum(
                np.cumsum(top_candidates["size"].to_numpy(), dtype=np.int64)
                <= limits.max_bytes
            )
        ),
    )
    if not len(selected):
        return pa.array([], pa.string()), np.zeros(0, np.int64)
    ranked = selected.select(["row", "label"]).append_column(
        "rank", pa.array(np.arange(len(selected)))
    )
    sample_keys = F.broadcast(documents.sparkSession.createDataFrame(ranked))
    matched = documents.select(row_key().alias("row"), "text").join(sample_keys, "row")
    sample = (
        matched.select("rank", "label", F.make_valid_utf8("text").alias("text"))
        .distinct()
        .toArrow()
        .sort_by("rank")
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the search direction using the L-BFGS two-loop recursion.

    Each ``history`` entry holds the parameter change, the gradient change and their dot product (the curvature).
    """
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = -gradient, []
    for param_delta, grad_delta, curvature in reversed(history):
        alphas.append(param_delta @ direction / curvature)
        direction -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    direction *= curvature / (grad_delta @ grad_delta)
    for param_delta, grad_delta, curvature in history:
        direction += (alphas.pop() - grad_delta @ direction / curvature) * param_delta
    return direction


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Minimize ``objective``, which returns (value, gradient), using up to ``max_iterations`` L-BFGS iterations."""
    params = initial_params
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    value, gradient = objective(params)
    for _ in range(max_iterations):
        direction = _lbfgs_direction(gradient, history)
        step_size = 1.0
        new_value, new_gradient = objective(params + direction)
        while not new_value <= value + SUFFICIENT_DECREASE * step_size * (
            gradient @ direction
        ):
            step_size /= 2
            if step_size < MIN_STEP_SIZE:
                return params
            new_value, new_gradient = objective(params + step_size * direction)
        param_delta = step_size * direction
        grad_delta = new_gradient - gradient
        if param_delta @ grad_delta > 0:
            history.append((param_delta, grad_delta, param_delta @ grad_delta))
        converged = value - new_value <= CONVERGENCE_TOLERANCE * max(abs(value), 1.0)
        params = params + param_delta
        value = new_value
        gradient = new_gradient
        if converged:
            break
    return params
