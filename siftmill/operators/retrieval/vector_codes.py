"""Leaf level of the approximate nearest neighbor index: quantizing and scanning one shard within a task.

A vector is stored as its leaf's mean plus an int8-quantized residual, together with the norm of the quantization
error. That norm bounds the error of any cosine similarity estimated from the code. A shortlist of all vectors whose
upper bound reaches the k-th highest lower bound therefore contains the true k nearest neighbors in the probed leaves.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from siftmill.functions.selection import MATRIX_CELLS, Pairs, group_indices_by_value
from siftmill.functions.vectors import to_matrix, normalize_rows
from siftmill.operators.retrieval.centroid_tree import (
    find_nearest_centroids,
    fit_spherical_kmeans,
)

MAX_QUANTIZED_VALUE = 127
FLOAT32_TOLERANCE = 2e-6
FLOAT_LIST_TYPE = pa.list_(pa.float32())
LEAF_SCHEMA = pa.schema(
    {
        "mean": FLOAT_LIST_TYPE,
        "keys": pa.list_(pa.int64()),
        "steps": FLOAT_LIST_TYPE,
        "errors": FLOAT_LIST_TYPE,
        "codes": pa.binary(),
    }
)


def leaf_count(num_vectors: int, leaf_factor: float) -> int:
    return math.ceil(leaf_factor * math.sqrt(num_vectors))


def encode_leaves(
    keys: np.ndarray, vectors: np.ndarray, leaf_factor: float, passes: int
) -> pa.Table:
    """Cluster and quantize a shard's unit vectors into ``LEAF_SCHEMA`` rows. The vectors must be in random order."""
    vectors_f32 = vectors.astype(np.float32)
    centroids = fit_spherical_kmeans(
        vectors_f32, leaf_count(len(keys), leaf_factor), passes
    )

    def encode_leaf(indices: np.ndarray) -> dict:
        mean = vectors_f32[indices].mean(axis=0)
        residuals = vectors[indices] - mean
        scales = (
            (np.abs(residuals).max(axis=1) / MAX_QUANTIZED_VALUE)
            .astype(np.float32)
            .clip(np.finfo(np.float32).tiny)
        )
        codes = np.rint(residuals / scales[:, None]).astype(np.int8)
        errors = (
            np.linalg.norm(residuals - codes * scales[:, None], axis=1)
            + FLOAT32_TOLERANCE
        )
        return dict(
            zip(
                LEAF_SCHEMA.names,
                (
                    mean,
                    keys[indices],
                    scales,
                    errors.astype(np.float32),
                    codes.tobytes(),
                ),
            )
        )

    return pa.Table.from_pylist(
        list(
            map(
                encode_leaf,
                group_indices_by_value(
                    find_nearest_centroids(vectors_f32, centroids)
                ).values(),
            )
        ),
        LEAF_SCHEMA,
    )


class QuantizedShard:
    """A shard's ``LEAF_SCHEMA`` rows, dequantized for search."""

    def __init__(self, leaves: pa.Table):
        means = to_matrix(leaves["mean"], np.float32)
        self.sizes = pc.list_value_length(leaves["keys"]).to_numpy()
        self.keys, scales, self.errors = (
            pc.list_flatten(leaves[name]).to_numpy()
            for name in ("keys", "steps", "errors")
        )
        codes = np.frombuffer(b"".join(leaves["codes"].to_pylist()), np.int8).reshape(
            len(self.keys), -1
        )
        self.vectors = np.repeat(means, self.sizes, axis=0) + codes * scales[:, None]
        self.centroids, self.starts = (
            normalize_rows(means),
            np.cumsum(self.sizes) - self.sizes,
        )

    def shortlist(
        self, queries: np.ndarray, probe_counts: np.ndarray, depths: np.ndarray
    ) -> tuple[Pairs, np.ndarray]:
        """Find candidates for the ``depths[i]`` nearest neighbors of query i in its ``probe_counts[i]`` nearest leaves.

        Returns the candidate pairs with their estimated scores, and the number of codes scanned per query.
        """
        candidates = []
        scan_counts = np.zeros(len(queries), np.int64)
        for depth, query_indices in group_indices_by_value(
            np.minimum(depths, len(self.keys))
        ).items():
            batch_size = max(
                MATRIX_CELLS // max(depth + int(self.sizes.max()), len(self.sizes)), 1
            )
            for batch in np.split(
                query_indices, range(batch_size, len(query_indices), batch_size)
            ):
                probe_mask = self._nearest_leaves(queries[batch], probe_counts[batch])
                pairs, scan_counts[batch] = (
                    self._scan(queries[batch], probe_mask, depth),
                    self.sizes @ probe_mask,
                )
                candidates.append(pairs._replace(rows=batch[pairs.rows]))
        return Pairs.concatenate(candidates), scan_counts

    def _nearest_leaves(
        self, queries: np.ndarray, probe_counts: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of which leaves (rows) are probed by which queries (columns)."""
        similarities = queries @ self.centroids.T
        thresholds = np.sort(similarities, axis=1)[
            np.arange(len(queries)), -np.minimum(probe_counts, len(self.sizes))
        ]
        return np.ascontiguousarray(similarities.T >= thresholds)

    def _scan(self, queries: np.ndarray, probe_mask: np.ndarray, depth: int) -> Pairs:
        """Scan each leaf once for all queries that probe it. Column 0 of ``lower_bounds`` is the running pruning threshold."""
        lower_bounds = np.full((len(queries), depth), -np.inf, np.float32)
        results = []
        for leaf in np.flatnonzero(probe_mask.any(axis=1)):
            query_indices = np.flatnonzero(probe_mask[leaf])
            leaf_slice = slice(self.starts[leaf], self.starts[leaf] + self.sizes[leaf])
            estimates = queries[query_indices] @ self.vectors[leaf_slice].T
            errors = self.errors[leaf_slice]
            has_candidates = (estimates + errors).max(axis=1) >= lower_bounds[
                query_indices, 0
            ]
            query_indices = query_indices[has_candidates]
            estimates = estimates[has_candidates]
            lower_bounds[query_indices] = np.partition(
                np.hstack([lower_bounds[query_indices], estimates - errors]), -depth
            )[:, -depth:]
            rows, columns = np.nonzero(
                estimates + errors >= lower_bounds[query_indices, :1]
            )
            results.append(
                Pairs(
                    query_indices[rows],
                    leaf_slice.start + columns,
                    estimates[rows, columns],
                )
            )
        candidates = Pairs.concatenate(results)
        return candidates.where(
            candidates.scores + self.errors[candidates.columns]
            >= lower_bounds[candidates.rows, 0]
        )
