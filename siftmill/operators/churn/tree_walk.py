"""Vectorized decision tree traversal for training and scoring.

Near the root, a node's rows are stored as a bitset, so one operation routes 64 rows. That cost doubles with each
level, so beyond ``BITSET_DEPTH`` levels rows are routed individually.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from siftmill.functions.vectors import to_matrix
from siftmill.operators.churn.customers import NUMERIC_FEATURES
from siftmill.operators.churn.encoding import FeatureEncoder

LEAF = -1
BITSET_DEPTH = 10
MAX_CACHED_SPLITS = 512
ROWS_PER_TRAVERSAL = 80_000


def make_bitset_lookup(
    goes_right: Callable[[int], np.ndarray],
) -> Callable[[int], np.ndarray]:
    """Return a cached lookup from a split to the bitset of rows it sends right. The cache is shared across trees."""
    return lru_cache(MAX_CACHED_SPLITS)(lambda split: np.packbits(goes_right(split)))


def traverse_top_levels(
    splits: np.ndarray, children: np.ndarray, get_right_bitset: Callable, num_rows: int
) -> tuple[np.ndarray, ...]:
    """Return each row's bit-encoded path through a tree's top levels, and the end node of each path."""
    end_nodes = np.zeros(1 << BITSET_DEPTH, np.intp)
    all_rows = np.full((num_rows + 7) // 8, 255, np.uint8)
    level_bitsets, stack = [], [(0, 0, 0, all_rows)]
    while stack:
        node, level, path, node_rows = stack.pop()
        if level == BITSET_DEPTH or (split := splits.item(node)) == LEAF:
            end_nodes[path] = node
            continue
        if level == len(level_bitsets):
            level_bitsets.append(np.zeros_like(node_rows))
        right_rows = node_rows & get_right_bitset(split)
        node_rows ^= right_rows
        level_bitsets[level] |= right_rows
        stack.append((children.item(node, 0), level + 1, path, node_rows))
        stack.append((children.item(node, 1), level + 1, path | 1 << level, right_rows))
    paths = np.zeros(num_rows, np.uint8 if len(level_bitsets) <= 8 else np.uint16)
    for bitset in reversed(level_bitsets):
        paths += paths
        paths += np.unpackbits(bitset, count=num_rows)
    return paths, end_nodes


class _Tree(NamedTuple):
    """Per-node arrays of split index, two children and output values. A leaf's children point to itself."""

    splits: np.ndarray
    children: np.ndarray
    amounts: np.ndarray


def _read_trees(
    nodes: pa.Table, encoder: FeatureEncoder, get_leaf_values: Callable
) -> tuple[list[_Tree], tuple]:
    """Parse saved nodes into trees, plus each split's input feature and the (lower, upper] range that goes right."""
    table = pa.Table.from_struct_array(nodes["nodeData"]).append_column(
        "tree", nodes["treeID"]
    )
    table = table.sort_by([("tree", "ascending"), ("id", "ascending")]).flatten()
    ids = table["id"].to_numpy()
    children = np.column_stack([table["leftChild"], table["rightChild"]]).astype(
        np.intp
    )
    is_internal = children[:, 0] >= 0
    splits = np.full(len(ids), LEAF)
    node_thresholds = pc.list_flatten(
        table["split.leftCategoriesOrThreshold"].filter(is_internal)
    ).to_numpy()
    conditions = np.column_stack(
        [table["split.featureIndex"].to_numpy()[is_internal], node_thresholds]
    )
    distinct_conditions, splits[is_internal] = np.unique(
        conditions, axis=0, return_inverse=True
    )
    # Leaves index the last split, a sentinel that sends no rows right.
    slots, thresholds = np.vstack([distinct_conditions, [0, np.inf]]).T
    is_numeric = slots < len(NUMERIC_FEATURES)
    categorical_indices = (
        len(NUMERIC_FEATURES) + np.searchsorted(encoder.first_slots, slots, "right") - 1
    )
    split_ranges = (
        np.where(is_numeric, slots.astype(np.intp), categorical_indices),
        np.where(is_numeric, thresholds, slots - 1),
        np.where(is_numeric, np.inf, slots),
    )
    children[~is_internal] = ids[~is_internal, None]
    tree_arrays = (
        np.split(values, np.flatnonzero(ids == 0)[1:])
        for values in (splits, children, get_leaf_values(table))
    )
    return list(map(_Tree, *tree_arrays)), split_ranges


def _sum_leaf_values(
    trees: list[_Tree], split_ranges: tuple, features: np.ndarray
) -> np.ndarray:
    """Sum each row's leaf values in tree order. ``features`` has shape (num_features, num_rows)."""
    (feature_indices, lower, upper), num_rows = split_ranges, features.shape[1]
    get_right_bitset = make_bitset_lookup(
        lambda i: (features[feature_indices[i]] > lower[i])
        & (features[feature_indices[i]] <= upper[i])
    )
    sums = np.zeros((num_rows, trees[0].amounts.shape[1]))
    for splits, children, leaf_values in trees:
        paths, end_nodes = traverse_top_levels(
            splits, children, get_right_bitset, num_rows
        )
        nodes = end_nodes.take(paths)
        active_rows = np.arange(
            num_rows if (splits[end_nodes[end_nodes > 0]] != LEAF).any() else 0
        )
        while len(active_rows := active_rows[splits.take(nodes[active_rows]) != LEAF]):
            row_splits = splits.take(nodes[active_rows])
            values = features.take(
                feature_indices.take(row_splits) * num_rows + active_rows
            )
            nodes[active_rows] = children.take(
                2 * nodes[active_rows]
                + (
                    (values > lower.take(row_splits))
                    & (values <= upper.take(row_splits))
                )
            )
        sums += leaf_values.take(nodes, axis=0)
    return sums


def _coalesce_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[np.ndarray]:
    """Combine (numbers, slots) batches into feature-by-row matrices large enough to amortize a traversal."""
    buffer = []
    for numbers, slots in batches:
        buffer.append(
            np.ascontiguousarray(np.hstack([to_matrix(numbers), to_matrix(slots)]).T)
        )
        if sum(matrix.shape[1] for matrix in buffer) >= ROWS_PER_TRAVERSAL:
            features, buffer = np.hstack(buffer), []
            yield features
    if buffer:
        yield np.hstack(buffer)


def _probability(
    spark: SparkSession,
    model: tuple,
    to_probability: Callable[[np.ndarray], np.ndarray],
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for features in _coalesce_batches(batches):
            yield pa.array(
                to_probability(_sum_leaf_values(*broadcast_model.value, features).T)
            )

    # Mark the UDF nondeterministic so the optimizer never duplicates it to evaluate a filter.
    return F.arrow_udf(score, "double").asNondeterministic()("numbers", "slots")


def boosted_probability(
    spark: SparkSession, nodes: pa.Table, encoder: FeatureEncoder, weights: list[float]
) -> Column:
    """Score encoded rows with the saved ``nodes`` of boosted trees. Matches MLlib except for the last digit or two."""

    def get_weighted_predictions(table: pa.Table) -> np.ndarray:
        return (
            table["prediction"].to_numpy() * np.take(weights, table["tree"].to_numpy())
        )[:, None]

    return _probability(
        spark,
        _read_trees(nodes, encoder, get_weighted_predictions),
        lambda sums: 1 - 1 / (1 + np.exp(2 * sums[0])),
    )


def forest_probability(
    spark: SparkSession, nodes: pa.Table, encoder: FeatureEncoder
) -> Column:
    """Score encoded rows with a forest's saved ``nodes``, matching MLlib exactly. All splits must be continuous."""

    def get_class_probabilities(table: pa.Table) -> np.ndarray:
        counts = to_matrix(table["impurityStats"])
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    return _probability(
        spark,
        _read_trees(nodes, encoder, get_class_probabilities),
        lambda votes: votes[1] / (votes[0] + votes[1]),
    )
