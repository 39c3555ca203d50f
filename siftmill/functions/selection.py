"""Top-k selection within a single task, using the same ordering as the downstream Spark ranking."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np

NO_MATCH = -np.inf
MATRIX_CELLS = 1 << 22


class Pairs(NamedTuple):
    """Scored (row, column) pairs, where rows are queries and columns are passages."""

    rows: np.ndarray
    columns: np.ndarray
    scores: np.ndarray

    @classmethod
    def concatenate(cls, parts: Iterable["Pairs"]) -> "Pairs":
        empty = (np.empty(0, int), np.empty(0, int), np.empty(0))
        return cls(*map(np.concatenate, zip(empty, *parts, strict=True)))

    def best(self, depth: int) -> "Pairs":
        """Return the top ``depth`` pairs per row, comparing scores to nine decimals. Ties go to the lowest column."""
        order = np.lexsort((self.columns, -np.rint(self.scores * 1e9), self.rows))
        return self.where(top_k_per_group(self.rows, order, depth))

    def merge(self, other: "Pairs", depth: int) -> "Pairs":
        """Merge two ``best`` results into the top ``depth`` pairs per row.

        All column indices in ``other`` must be greater than those in ``self``.
        """
        combined = Pairs.concatenate([self, other])
        # Complex numbers act as a composite sort key, and a stable sort only has to merge the presorted runs.
        order = np.argsort(
            combined.rows - 1j * np.rint(combined.scores * 1e9), kind="stable"
        )
        return combined.where(top_k_per_group(combined.rows, order, depth))

    def where(self, kept: np.ndarray) -> "Pairs":
        return Pairs(*(values[kept] for values in self))


def top_k_per_group(groups: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the first ``limit`` indices of each group, given an ``order`` that sorts by group."""
    sorted_groups = groups[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups) < limit
    ]


def group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct integer in an array to the indices where it occurs."""
    order = np.argsort(values, kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return dict(zip(unique_values.tolist(), np.split(order, starts)[1:], strict=True))


def top_k_per_row(scores: np.ndarray, depth: int) -> Pairs:
    """Return the top ``depth`` entries in each row, excluding ``NO_MATCH``.

    The maxima of disjoint column groups give a threshold that prunes most scores, so only a few need sorting.
    """
    n_rows, n_cols = scores.shape
    depth = min(depth, n_cols)
    group_size = max(1, n_cols // (16 * depth))
    group_maxima = (
        scores[:, : n_cols - n_cols % group_size]
        .reshape(n_rows, group_size, -1)
        .max(axis=1)
    )
    thresholds = np.maximum(
        np.partition(group_maxima, -depth, axis=1)[:, -depth] - 2e-9,
        np.finfo(float).min,
    )
    rows, columns = np.divmod(np.flatnonzero(scores >= thresholds[:, None]), n_cols)
    return Pairs(rows, columns, scores[rows, columns]).best(depth)


def top_k_per_row_batched(
    score_rows: Callable[[slice], np.ndarray], n_rows: int, n_cols: int, depth: int
) -> Pairs:
    """Apply ``top_k_per_row`` to a score matrix computed in row batches, to bound memory usage."""
    batch_size = max(1, MATRIX_CELLS // n_cols)
    parts = []
    for start in range(0, n_rows, batch_size):
        top_pairs = top_k_per_row(score_rows(slice(start, start + batch_size)), depth)
        parts.append(top_pairs._replace(rows=top_pairs.rows + start))
    return Pairs.concatenate(parts)
