"""Partition vectors into overlapping shards by recursively splitting clusters until each fits in a task.

A vector has the HOME role in its nearest cluster, GUEST in the second nearest, and VISITOR in any other cluster that
may contain a near neighbour. HOME and GUEST rows are indexed; rows of all three roles act as queries. Centroids are
never collected or broadcast.

Shard assignment and neighbour selection only need an approximate direction, so replicas are quantized to int8.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftmill.llm.flat_graph import fit_kmeans, squared_distances
from siftmill.llm.joins import apply_in_blocks, salted_join
from siftmill.llm.sharing import Materializer
from siftmill.llm.texts import (
    HASH_MULTIPLIER,
    segments_to_binary,
    sizes_to_offsets,
    mix64,
)
from siftmill.runtime import broadcast_if_small, materialize

HOME, GUEST, VISITOR = 0, 1, 2
MAX_BRANCHES = 64
# Approximate number of vectors sampled per centroid when splitting a cluster.
SAMPLE_PER_BRANCH = 64
# Approximate distance that quantization error can introduce between two nearly identical unit vectors.
QUANTIZATION_TOLERANCE = 0.02


def quantize_vector(vector: Column | str) -> Column:
    """Quantize a finite, non-zero vector to int8 bytes, scaled so that its largest absolute component is 127."""

    @F.arrow_udf("binary")
    def encode(vectors: pa.Array) -> pa.Array:
        values = vectors.flatten().to_numpy()
        lengths = pc.list_value_length(vectors).to_numpy()
        offsets = sizes_to_offsets(lengths)
        max_abs = np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths)
        return segments_to_binary(
            np.rint(values / max_abs * np.iinfo(np.int8).max).astype(np.int8), offsets
        )

    return encode(vector)


def decode_vectors(column: pa.ChunkedArray) -> np.ndarray:
    """Decode equal-length lists or ``quantize_vector`` outputs into a float64 matrix with one row per vector."""
    if pa.types.is_nested(column.type):
        values = column.combine_chunks().flatten().to_numpy()
    else:
        values = np.frombuffer(b"".join(column.to_pylist()), np.int8)
    return values.astype(np.float64).reshape(len(column), -1)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign_roles(
    rows: pa.Table, centroids: np.ndarray, distance: float, reach: float
) -> np.ndarray:
    """Return a (row, branch) matrix of roles, with -1 where the row is not assigned to the branch."""
    unit_vectors = normalize_rows(decode_vectors(rows["vector"]))
    parent_roles = rows["role"].to_numpy()
    row_idx = np.arange(len(rows))
    # Identical directions tie on distance, so add a tiny hash-based jitter to spread them across branches.
    keys = (rows["node"].to_numpy() ^ rows["cell"].to_numpy()).view(np.uint64)
    jitter = (
        mix64(
            keys[:, None] + np.arange(len(centroids), dtype=np.uint64) * HASH_MULTIPLIER
        )
        * 2.0**-94
    )
    sq_dists = squared_distances(unit_vectors, centroids) + jitter
    nearest, second_nearest = np.argsort(sq_dists, axis=1)[
        :, [0, min(1, len(centroids) - 1)]
    ].T
    # A random displacement of length ``distance`` moves about distance / sqrt(dimensions) towards any given boundary.
    centroid_dists = np.sqrt(np.maximum(squared_distances(centroids, centroids), 0))[
        nearest
    ]
    near_boundary = sq_dists - sq_dists[
        row_idx, nearest, None
    ] <= 2 * centroid_dists * reach * distance / math.sqrt(unit_vectors.shape[1])
    roles = np.where(near_boundary | (sq_dists <= distance**2), VISITOR, -1)
    roles[row_idx[parent_roles == HOME], second_nearest[parent_roles == HOME]] = GUEST
    roles[row_idx, nearest] = parent_roles
    return roles


def _split_oversized_cells(
    oversized_rows: DataFrame, shard_size: int, distance: float, reach: float
) -> DataFrame:
    """Fit k-means centroids for each oversized cell and route its rows to the resulting child cells."""
    num_branches = F.least(
        F.ceil(3 * F.col("indexed") / shard_size), F.lit(MAX_BRANCHES)
    )
    sample_bucket = F.pmod(F.xxhash64("draw", "cell"), "indexed")
    sample = oversized_rows.where(
        (F.col("role") != VISITOR) & (sample_bucket < num_branches * SAMPLE_PER_BRANCH)
    )

    def fit_centroids(rows: pa.Table) -> pa.Table:
        centroids = fit_kmeans(
            normalize_rows(decode_vectors(rows.sort_by("draw")["vector"])),
            rows["branches"][0].as_py(),
        )
        return pa.table(
            {
                "cell": rows["cell"][: len(centroids)],
                "branch": range(len(centroids)),
                "centre": list(centroids),
            }
        )

    def route_rows(rows: pa.Table, centroids: pa.Table) -> pa.Table:
        roles = _assign_roles(
            rows, decode_vectors(centroids.sort_by("branch")["centre"]), distance, reach
        )
        row_idx, branch_idx = np.nonzero(roles >= 0)
        assigned = rows.select(["cell", "node", "draw", "vector"]).take(row_idx)
        assigned = assigned.append_column(
            "role", pa.array(roles[row_idx, branch_idx], pa.int32())
        )
        return assigned.append_column("branch", pa.array(branch_idx))

    training_rows = sample.select(
        "cell", "vector", num_branches.alias("branches"), "draw"
    )
    centroids = materialize(
        training_rows.groupBy("cell").applyInArrow(
            fit_centroids, "cell bigint, branch bigint, centre array<double>"
        )
    )
    rows = oversized_rows.select("cell", "node", "draw", "vector", "role")
    schema = rows.schema.toNullable().add("branch", "long")
    routed = apply_in_blocks(
        rows, centroids, "cell", "node", shard_size, route_rows, schema
    )
    return routed.withColumn("cell", F.xxhash64("cell", "branch")).drop("branch")


def build_overlapping_shards(
    nodes: DataFrame,
    shard_size: int,
    distance: float,
    reach: float,
    materializer: Materializer,
) -> DataFrame:
    """Assign ``nodes`` (cell, node, vector), each with a ``role``, to cells that index at most ``shard_size`` vectors.

    Nodes from different initial cells never share a shard. Each node has exactly one HOME cell. It is replicated as a
    VISITOR to any cluster whose centroid is within ``distance``, or whose boundary a random displacement of that length
    would cross within ``reach`` standard deviations. This applies at every split and to every role, since a neighbour
    may lie across a boundary inside a cluster where the node is only a VISITOR.

    The result reads from the data written by ``materializer``, and its ``vector`` column is quantized. Many nodes can
    share a quantized vector, so sampling uses ``draw``, the hash of the original vector.
    """
    quantized = nodes.select(
        "cell",
        "node",
        F.xxhash64("vector").alias("draw"),
        quantize_vector("vector").alias("vector"),
    )
    pending = quantized.withColumn("role", F.lit(HOME))
    finished = []
    distance = math.hypot(distance, QUANTIZATION_TOLERANCE)
    count_exprs = (
        F.count("*").alias("size"),
        F.count_if(F.col("role") != VISITOR).alias("indexed"),
    )
    is_oversized = F.coalesce(F.col("indexed") > shard_size, F.lit(False))
    while True:
        cell_sizes = materialize(pending.groupBy("cell").agg(*count_exprs))
        oversized_cells = cell_sizes.where(is_oversized)
        if oversized_cells.count() == 0:
            return reduce(DataFrame.unionByName, finished, pending)
        if (broadcast_cells := broadcast_if_small(oversized_cells)) is oversized_cells:
            with_sizes = materializer(salted_join(pending, cell_sizes, "cell", "node"))
        else:
            with_sizes = pending.join(broadcast_cells, "cell", "left")
        finished.append(with_sizes.where(~is_oversized).drop("size", "indexed"))
        pending = materializer(
            _split_oversized_cells(
                with_sizes.where(is_oversized), shard_size, distance, reach
            )
        )
