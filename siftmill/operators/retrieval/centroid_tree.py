"""Coarse quantizer for the approximate index: a hierarchical k-means tree that routes vectors to nearby regions.

Each strategy has its own root. Every level splits oversized nodes with k-means, so the number of comparisons needed
to find a region is logarithmic in the collection size. Each level is capped at ``MAX_REGIONS`` nodes to bound the
broadcast size; a region that is still oversized is stored as multiple shards.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.functions.columns import typed_literal
from siftmill.functions.selection import (
    MATRIX_CELLS,
    Pairs,
    top_k_per_group,
    group_indices_by_value,
)
from siftmill.functions.vectors import (
    to_normalized_matrix,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from siftmill.runtime import collect_bounded, create_local_df
from siftmill.sources.outputs import load, save

FAN_OUT = 32
MAX_REGIONS = 1 << 16
# Approximate number of vectors sampled per child when fitting a node's child centroids.
SAMPLE_PER_CHILD = 256
ASSIGNMENT_BATCH_ROWS = 4096

# (offsets, centroids): the children of node i are ``centroids[offsets[i]:offsets[i + 1]]``.
Level = tuple[np.ndarray, np.ndarray]


def find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = (
        vectors[start : start + ASSIGNMENT_BATCH_ROWS]
        for start in range(0, len(vectors), ASSIGNMENT_BATCH_ROWS)
    )
    return np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches])


def fit_spherical_kmeans(vectors: np.ndarray, count: int, passes: int) -> np.ndarray:
    """Fit up to ``count`` unit-length centroids. ``vectors`` must be normalized and in random order."""
    centroids = vectors[:count]
    for _ in range(passes):
        assignments = find_nearest_centroids(vectors, centroids)
        sums = np.column_stack(
            [np.bincount(assignments, dim_values) for dim_values in vectors.T]
        )
        centroids = normalize_rows(sums[np.unique(assignments)]).astype(np.float32)
    return centroids


def beam_search(
    levels: Sequence[Level],
    roots: np.ndarray,
    vectors: np.ndarray,
    beam_widths: np.ndarray,
) -> Pairs:
    """Return (vector, region) pairs, nearest first per vector. Vector i keeps ``beam_widths[i]`` nodes per level."""
    frontier = Pairs(np.arange(len(vectors)), roots, np.zeros(len(vectors)))
    for offsets, centroids in levels:
        candidates = []
        for node, pair_indices in group_indices_by_value(frontier.columns).items():
            rows = frontier.rows[pair_indices]
            children = np.arange(offsets[node], offsets[node + 1])
            scores = vectors[rows] @ centroids[children].T
            candidates.append(
                Pairs(
                    np.repeat(rows, len(children)),
                    np.tile(children, len(rows)),
                    scores.ravel(),
                )
            )
        frontier = Pairs.concatenate(candidates)
        order = np.lexsort((-frontier.scores, frontier.rows))
        frontier = frontier.where(
            top_k_per_group(frontier.rows, order, beam_widths[frontier.rows[order]])
        )
    return frontier


class CentroidTree:
    """A hierarchical k-means tree with one root per strategy. The nodes of the last level are the regions."""

    def __init__(
        self,
        spark: SparkSession,
        strategies: Sequence[str],
        levels: Sequence[Level] = (),
    ):
        self.spark = spark
        self.strategies = list(strategies)
        self.levels = list(levels)
        self.region_count = len(levels[-1][1]) if levels else len(strategies)

    @classmethod
    def fit(
        cls, points_df: DataFrame, sizes: dict[str, int], region_size: int, passes: int
    ) -> tuple["CentroidTree", list[int]]:
        """Fit a tree on rows of (strategy, key, embedding) and return it with the row count of each region.

        ``key`` is a hash, and ``sizes`` maps each strategy to its row count.
        """
        tree, counts = cls(points_df.sparkSession, sizes), list(sizes.values())
        for _ in range(
            math.ceil(math.log(max([region_size, *counts]) / region_size, FAN_OUT))
        ):
            children = [
                min(math.ceil(count / region_size), FAN_OUT) or 1 for count in counts
            ]
            if sum(children) > MAX_REGIONS:
                children = [
                    min(count, MAX_REGIONS // len(children)) for count in children
                ]
            tree = tree._divided(points_df, counts, children, passes)
            counts_by_region = dict(
                collect_bounded(
                    tree.file(points_df).groupBy("region").count(),
                    MAX_REGIONS,
                    "regions",
                )
            )
            counts = [
                counts_by_region.get(region, 0) for region in range(tree.region_count)
            ]
        return tree, counts

    def _divided(
        self, points_df: DataFrame, counts: list[int], children: list[int], passes: int
    ) -> "CentroidTree":
        """Return a new tree with one more level, in which region i is split into up to ``children[i]`` children."""

        def fit_child_centroids(sample: pa.Table) -> pa.Table:
            vectors = to_normalized_matrix(sample.sort_by("key")["embedding"]).astype(
                np.float32
            )
            centroids = fit_spherical_kmeans(
                vectors, sample["children"][0].as_py(), passes
            )
            parents = sample["region"][: len(centroids)]
            return pa.table(
                {
                    "parent": parents,
                    "child": np.arange(len(centroids)),
                    "centroid": to_list_array(centroids),
                }
            )

        nodes = [
            {"region": region, "size": size, "children": children[region]}
            for region, size in enumerate(counts)
        ]
        non_empty_df = create_local_df(
            self.spark, nodes, "region bigint, size bigint, children int"
        ).where("size > 0")
        is_sampled = F.pmod("key", "size") < F.col("children") * SAMPLE_PER_CHILD
        sample_df = (
            self.file(points_df)
            .join(F.broadcast(non_empty_df), "region")
            .where(is_sampled)
        )
        centroids_df = sample_df.groupBy("region").applyInArrow(
            fit_child_centroids, "parent bigint, child bigint, centroid array<float>"
        )
        centroid_table = centroids_df.toArrow().sort_by("child")
        parents, centroids = centroid_table["parent"].to_numpy(), to_matrix(
            centroid_table["centroid"], np.float32
        )
        if len(childless := np.setdiff1d(np.arange(self.region_count), parents)):
            parents, centroids = np.append(parents, childless), np.vstack(
                [centroids, self.levels[-1][1][childless]]
            )
        level = (
            np.append(0, np.cumsum(np.bincount(parents))),
            centroids[np.argsort(parents, kind="stable")],
        )
        return CentroidTree(self.spark, self.strategies, [*self.levels, level])

    def route(self, rows: DataFrame) -> DataFrame:
        """Replicate each row for its ``beam`` nearest regions, adding ``region`` and the 1-based rank ``nearness``."""
        root = (
            F.array_position(
                typed_literal(self.strategies, "array<string>"), F.col("strategy")
            )
            - 1
        )
        with_root_df = rows.withColumns(
            {"region": root, "nearness": F.lit(1).cast("bigint")}
        ).where("region >= 0")
        if not self.levels:
            return with_root_df
        broadcast_levels = self.spark.sparkContext.broadcast(self.levels)
        region_count = self.region_count

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                beam_widths = np.minimum(batch["beam"].to_numpy(), region_count).astype(
                    np.int64
                )
                for indices in group_indices_by_value(
                    np.cumsum(beam_widths * FAN_OUT) // MATRIX_CELLS
                ).values():
                    sub_batch = batch.take(indices)
                    vectors = to_normalized_matrix(sub_batch["embedding"]).astype(
                        np.float32
                    )
                    row_indices, regions, _ = beam_search(
                        broadcast_levels.value,
                        sub_batch["region"].to_numpy(),
                        vectors,
                        beam_widths[indices],
                    )
                    ranks = (
                        np.arange(len(row_indices))
                        - np.searchsorted(row_indices, row_indices)
                        + 1
                    )
                    replicated = sub_batch.drop_columns(["region", "nearness"]).take(
                        row_indices
                    )
                    yield pa.RecordBatch.from_arrays(
                        [*replicated.columns, regions, ranks], batch.schema.names
                    )

        return with_root_df.mapInArrow(route_batches, with_root_df.schema.toNullable())

    def file(self, rows: DataFrame) -> DataFrame:
        """Assign each row to its single nearest ``region``."""
        return self.route(rows.withColumn("beam", F.lit(1))).drop("beam", "nearness")

    def save(self, folder: str) -> None:
        for depth, (offsets, centroids) in enumerate(self.levels):
            parents = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            nodes = pa.table(
                {
                    "node": np.arange(len(parents)),
                    "parent": parents,
                    "centroid": to_list_array(centroids),
                }
            )
            save(self.spark.createDataFrame(nodes), f"{folder}/level_{depth}")

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, strategies: Sequence[str], height: int
    ) -> "CentroidTree":
        def load_level(depth: int) -> Level:
            nodes = load(spark, f"{folder}/level_{depth}").toArrow().sort_by("node")
            offsets = np.append(0, np.cumsum(np.bincount(nodes["parent"].to_numpy())))
            return offsets, to_matrix(nodes["centroid"], np.float32)

        return cls(spark, strategies, [load_level(depth) for depth in range(height)])
