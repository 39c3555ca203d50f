"""Random forests and boosted trees for many rows, grown by MLlib's rules and returned as MLlib's models.

MLlib's own training keeps four bytes for every slot and tree with each row, which is kilobytes a row on one-hot
features. Here tasks count over ``BinnedRows`` instead, and Spark adds up their counts, once per level of the trees.
Every tree is grown on all blocks. The sums are exact, so the order in which tasks end cannot change a model.
It also means that of two siblings only the smaller need be counted: the other has what is left of their parent.
"""

import json
import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import Column

from siftmill.functions.vectors import to_list_array
from siftmill.operators.churn.binning import (
    NUM_BIN_CODES,
    BinnedRows,
    Block,
    goes_right,
    compute_right_child_sums,
)
from siftmill.operators.churn.models import MLLIB_MAX_DEPTH
from siftmill.operators.churn.tree_walk import (
    BITSET_DEPTH,
    LEAF,
    make_bitset_lookup,
    boosted_probability,
    traverse_top_levels,
    forest_probability,
)
from siftmill.runtime import resolve_output_folder, get_parallelism, create_local_df

# A tree is an array of nodes. The right child follows the ``left`` one, and a leaf is its own left child.
# ``count`` and ``total`` are the number of a node's rows and the sum of their targets; an ``open`` node may yet split.
# The sums of a ``derived`` node are its parent's less its sibling's.
NODE_DTYPE = np.dtype(
    [("split", int), ("left", int), ("depth", "i1"), ("open", bool), ("derived", bool)]
    + [("count", "f8"), ("total", "f8"), ("gain", "f8")]
)
NODES_PER_PASS = 512
# Up to this many open nodes times splits, a tree's sums are taken for every split and handed down to the next level.
MAX_CACHED_PARENT_SUMS = 10_000
ROUNDS_PER_CHECKPOINT = 20
# Residuals are multiples of this, so that doubles hold the sums of 500 million rows exactly.
RESIDUAL_QUANTIZATION_STEP = 2.0**-22
DRAW_RANGE = 1 << 16


class Ensemble(NamedTuple):
    """A grown model and its ``probability`` for an encoded row, which is quicker than its own transform."""

    model: Model
    probability: Column


def _create_root() -> np.ndarray:
    return np.array([(LEAF, 0, 0, True, False, 0, 0, 0)], NODE_DTYPE)


def _get_open_nodes(tree: np.ndarray) -> np.ndarray:
    return np.flatnonzero(tree["open"])[:NODES_PER_PASS]


def _compute_node_means(tree: np.ndarray) -> np.ndarray:
    return tree["total"] / np.maximum(tree["count"], 1)


def _find_derived_nodes(tree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks the derived ones among the open nodes, and gives the places of their siblings there."""
    nodes = _get_open_nodes(tree)
    derived = tree["derived"][nodes]
    return derived, np.flatnonzero(derived) + np.where(nodes[derived] % 2, 1, -1)


def _make_split_bitset_lookup(block: Block) -> Callable:
    return make_bitset_lookup(partial(goes_right, block))


def _trace_paths(
    tree: np.ndarray, block: Block, right_bits: Callable
) -> tuple[np.ndarray, ...]:
    return traverse_top_levels(
        tree["split"], tree["left"][:, None] + [0, 1], right_bits, len(block.labels)
    )


def _assign_leaves(
    tree: np.ndarray, block: Block, codes: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """The node in which each row ends, from the ``nodes`` at the ends of their paths."""
    splits = tree["split"] % len(block.sides)
    code_starts = block.groups[splits] * len(nodes)
    side_starts = splits * NUM_BIN_CODES
    lefts = tree["left"].copy()
    for _ in range(BITSET_DEPTH, tree["depth"].max()):
        code = codes.take(code_starts.take(nodes) + np.arange(len(nodes)))
        nodes = lefts.take(nodes) + block.sides.take(side_starts.take(nodes) + code)
    return nodes


def _select_histogram_rows(
    tree: np.ndarray,
    block: Block,
    right_bits: Callable,
    sampled: np.ndarray | bool,
    by_row: np.ndarray | None = None,
) -> tuple:
    """The sampled rows that a pass must count, their codes, their places among the counted nodes, and how many places.

    The last place is for rows that turn out below the end of their path to lie in no such node. From the
    block's codes ``by_row`` a row is fetched in one step, which pays for that copy when many trees share it.
    """
    counted = _get_open_nodes(tree)[~_find_derived_nodes(tree)[0]]
    places = np.full(len(tree), len(counted))
    places[counted] = np.arange(len(counted))
    paths, ends = _trace_paths(tree, block, right_bits)
    may_count = (places < len(counted)) | (tree["split"] != LEAF)
    rows = np.flatnonzero(may_count[ends].take(paths) & sampled)
    codes = (
        block.codes.take(rows, axis=1)
        if by_row is None
        else by_row.take(rows, axis=0).T
    )
    if tree["depth"].max() <= BITSET_DEPTH:
        return rows, codes, places[ends].take(paths.take(rows)), len(counted) + 1
    codes = np.ascontiguousarray(codes)
    return (
        rows,
        codes,
        places.take(_assign_leaves(tree, block, codes, ends.take(paths.take(rows)))),
        len(counted) + 1,
    )


@dataclass(frozen=True)
class _Growth:
    """How trees grow. ``slots`` has the slot of each split, and every node draws ``tried`` of the ``width`` slots."""

    slots: np.ndarray
    width: int
    tried: int
    max_depth: int
    min_leaf: int
    seed: int

    def __post_init__(self):
        if not (
            0 <= self.max_depth <= MLLIB_MAX_DEPTH
            and self.min_leaf >= 1
            and 0 < self.tried <= self.width
        ):
            raise ValueError(
                f"Trees need a depth in 0..{MLLIB_MAX_DEPTH}, rows in each leaf and a share of the slots."
            )

    def dice(self, *key: int) -> np.random.Generator:
        return np.random.default_rng(
            np.random.SeedSequence(self.seed % 2**64, spawn_key=key)
        )

    def wanted(self, number: int, tree: np.ndarray) -> np.ndarray:
        """Marks the ``right_sums`` that each open node needs: those of the slots that it draws, and its total."""
        nodes = _get_open_nodes(tree)
        lots = self.dice(number, len(tree), int(nodes[0])).random(
            (len(nodes), self.width)
        )
        drawn = lots <= np.partition(lots, self.tried - 1)[:, [self.tried - 1]]
        return np.column_stack([drawn[:, self.slots], np.ones(len(nodes), bool)])

    def needed(self, number: int, tree: np.ndarray) -> np.ndarray:
        """Marks the ``right_sums`` to take for each counted node: for itself, its sibling and their children."""
        derived, siblings = _find_derived_nodes(tree)
        if self.hands_down(tree):
            return np.ones((np.count_nonzero(~derived), len(self.slots) + 1), bool)
        wanted = self.wanted(number, tree)
        wanted[siblings] |= wanted[derived]
        return wanted[~derived]

    def hands_down(self, tree: np.ndarray) -> bool:
        """Whether the open nodes' sums are few enough to keep, and all their children fit in the next pass."""
        nodes = np.count_nonzero(tree["open"])
        return (
            nodes * len(self.slots) <= MAX_CACHED_PARENT_SUMS
            and 2 * nodes <= NODES_PER_PASS
        )

    def grow(
        self,
        number: int,
        tree: np.ndarray,
        needed_sums: np.ndarray,
        parent_sums: np.ndarray | int,
    ) -> tuple:
        """Split each open node where the variance of its targets falls most; the first split wins a tie.

        Returns the tree and the ``parent_sums`` of its new derived nodes. A root starts with 0 for these.
        """
        tree, nodes, hands_down = (
            tree.copy(),
            _get_open_nodes(tree),
            self.hands_down(tree),
        )
        (derived, siblings), wanted = _find_derived_nodes(tree), self.wanted(
            number, tree
        )
        sums = np.zeros((2, *wanted.shape))
        taken = np.zeros_like(wanted)
        taken[~derived] = self.needed(number, tree)
        sums[:, taken] = needed_sums
        sums[:, derived] = parent_sums - sums[:, siblings]
        right = np.where(wanted, sums, 0)
        whole = right[:, :, -1:]
        left = whole - right
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                left[0]
                * right[0]
                * ((left[1] / left[0] - right[1] / right[0]) / whole[0]) ** 2
            )
        gains[np.minimum(left[0], right[0]) < self.min_leaf] = 0
        tree["count"][nodes], tree["total"][nodes], tree["open"][nodes] = (
            *whole[:, :, 0],
            False,
        )
        places = np.flatnonzero(
            (gains.max(axis=1) > 0) & (tree["depth"][nodes] < self.max_depth)
        )
        parents = nodes[places]
        splits = gains[places].argmax(axis=1)
        children = np.repeat(_create_root(), 2 * len(parents))
        children["left"], children["depth"] = (
            len(tree) + np.arange(len(children)),
            tree["depth"][parents].repeat(2) + 1,
        )
        halves = np.dstack([left[:, places, splits], right[:, places, splits]])
        children["count"], children["total"] = halves.reshape(2, -1)
        children["open"] = (children["depth"] < self.max_depth) & (
            children["count"] >= 2 * self.min_leaf
        )
        tree["split"][parents], tree["gain"][parents] = splits, gains[places, splits]
        tree["left"][parents] = children["left"][::2]
        pairs = np.flatnonzero(
            children["open"][::2] & children["open"][1::2] & hands_down
        )
        children["derived"][2 * pairs + halves[0, pairs].argmax(axis=1)] = True
        return np.concatenate([tree, children]), sums[:, places[pairs]]


def _bootstrap_counts() -> np.ndarray:
    """How often a row is in a tree's sample for each of ``DRAWS`` equally likely draws: Poisson with mean 1."""
    chances = np.cumsum([math.exp(-1) / math.factorial(times) for times in range(12)])
    return np.searchsorted(chances, (np.arange(DRAW_RANGE) + 0.5) / DRAW_RANGE).astype(
        np.uint8
    )


def _compute_forest_histograms(
    blocks: RDD, growth: _Growth, growing: dict[int, tuple]
) -> dict[int, tuple]:
    """One more pass for the trees that are ``growing``, each paired with the sums that it was handed down."""
    trees = blocks.context.broadcast(
        {number: tree for number, (tree, _) in growing.items()}
    )
    parent_sums = blocks.context.broadcast(
        {number: sums for number, (_, sums) in growing.items()}
    )
    times_of = _bootstrap_counts()
    first_drawn = int(np.searchsorted(times_of, 1))

    def count(block: Block):
        right_bits = _make_split_bitset_lookup(block)
        by_row = np.ascontiguousarray(block.codes.T)
        for number, tree in trees.value.items():
            draws = growth.dice(number, block.number).integers(
                0, DRAW_RANGE, len(block.labels), np.uint16
            )
            rows, codes, cells, size = _select_histogram_rows(
                tree, block, right_bits, draws >= first_drawn, by_row
            )
            times = times_of.take(draws.take(rows)).astype(float)
            [sums] = compute_right_child_sums(
                block, codes, 2 * cells + block.labels.take(rows), 2 * size, [times]
            )
            needed = growth.needed(number, tree)
            negatives = sums[0:-2:2][needed]
            positives = sums[1:-2:2][needed]
            yield number, np.array([negatives + positives, positives])

    def grow(pair: tuple[int, np.ndarray]) -> tuple:
        number, sums = pair
        return number, growth.grow(
            number, trees.value[number], sums, parent_sums.value[number]
        )

    added = blocks.flatMap(count).reduceByKey(
        add, min(len(growing), blocks.context.defaultParallelism)
    )
    grown = added.map(grow).collectAsMap()
    trees.destroy()
    parent_sums.destroy()
    return grown


def fit_forest(rows: BinnedRows, settings: dict, seed: int) -> Ensemble:
    """Trees on bootstrap samples, split by Gini impurity on the square root of the slots at each node."""
    tried = math.ceil(math.sqrt(rows.width)) if settings["trees"] > 1 else rows.width
    growth = _Growth(
        rows.slots, rows.width, tried, settings["max_depth"], settings["min_leaf"], seed
    )
    blocks, states = rows.blocks(), {
        number: (_create_root(), 0) for number in range(settings["trees"])
    }
    while growing := {
        number: (tree, sums)
        for number, (tree, sums) in states.items()
        if tree["open"].any()
    }:
        states |= _compute_forest_histograms(blocks, growth, growing)
    nodes = _build_node_table([tree for tree, _ in states.values()], rows, by_gini=True)
    weights = [1.0] * len(states)
    model = _to_mllib_model(
        RandomForestClassificationModel,
        rows,
        growth,
        nodes,
        weights,
        {"numTrees": len(states)},
    )
    return Ensemble(
        model, forest_probability(rows.packed.sparkSession, nodes, rows.encoder)
    )


def _residual_sums(
    growth: _Growth, row_share: float, number: int, tree: np.ndarray, state: tuple
) -> np.ndarray:
    block, _, residuals = state
    sampled = (
        row_share == 1
        or growth.dice(number, block.number).random(len(residuals)) < row_share
    )
    rows, codes, cells, size = _select_histogram_rows(
        tree, block, _make_split_bitset_lookup(block), sampled
    )
    sums = compute_right_child_sums(
        block, codes, cells, size, [None, residuals.take(rows).astype(float)]
    )
    return sums[:, :-1][:, growth.needed(number, tree)]


def _add_tree(tree: np.ndarray, weight: float, state: tuple) -> tuple:
    """A block with its rows' margins after one more tree, and the slopes of the log loss there."""
    block, margins, _ = state
    paths, ends = _trace_paths(tree, block, _make_split_bitset_lookup(block))
    leaves = _assign_leaves(tree, block, block.codes, ends.take(paths))
    margins = margins + (weight * _compute_node_means(tree)).take(leaves)
    signs = 2 * block.labels - 1
    residuals = (
        np.rint(
            4 * signs / (1 + np.exp(2 * signs * margins)) / RESIDUAL_QUANTIZATION_STEP
        )
        * RESIDUAL_QUANTIZATION_STEP
    )
    return block, margins.astype(np.float32), residuals.astype(np.float32)


def fit_boosted(rows: BinnedRows, settings: dict, seed: int) -> Ensemble:
    """Gradient boosting for log loss. The first tree fits the labels as -1 and 1, and counts in full."""
    if not (
        0 < settings["learning_rate"] <= 1
        and 0 < settings["row_share"] <= 1
        and settings["trees"] >= 1
    ):
        raise ValueError(
            "Boosting needs a tree or more, and a learning_rate and row_share above 0 and at most 1."
        )
    tried = math.ceil(settings["feature_share"] * rows.width)
    growth = _Growth(rows.slots, rows.width, tried, settings["max_depth"], 1, seed)
    trees = []
    weights = [1.0] + [float(settings["learning_rate"])] * (settings["trees"] - 1)
    # The passes are many and light, so there are no more tasks than cores.
    state = rows.blocks(get_parallelism(rows.packed)).map(
        lambda block: (block, 0, 2 * block.labels - 1)
    )
    cached = []
    try:
        for number, weight in enumerate(weights):
            cached.append(state.persist(StorageLevel.MEMORY_AND_DISK))
            if number and number % ROUNDS_PER_CHECKPOINT == 0:
                state.checkpoint()
            tree, parent_sums = _create_root(), 0
            while tree["open"].any():
                sums = state.map(
                    partial(_residual_sums, growth, settings["row_share"], number, tree)
                ).reduce(add)
                tree, parent_sums = growth.grow(number, tree, sums, parent_sums)
            trees.append(tree)
            if number:
                cached.pop(0).unpersist()
            state = state.map(partial(_add_tree, tree, weight))
    finally:
        for kept in cached:
            kept.unpersist()
    own = {
        "maxIter": len(trees),
        "stepSize": float(settings["learning_rate"]),
        "subsamplingRate": float(settings["row_share"]),
        "featureSubsetStrategy": str(float(settings["feature_share"])),
    }
    nodes = _build_node_table(trees, rows, by_gini=False)
    model = _to_mllib_model(GBTClassificationModel, rows, growth, nodes, weights, own)
    return Ensemble(
        model,
        boosted_probability(rows.packed.sparkSession, nodes, rows.encoder, weights),
    )


def _prune_tree(
    tree: np.ndarray, predictions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The nodes that split and those that remain when, as in MLlib, two leaves that predict the same are merged."""
    inner = tree["split"] != LEAF
    kept = np.ones(len(tree), bool)
    left = tree["left"]
    right = left + inner
    while (
        needless := inner
        & ~inner[left]
        & ~inner[right]
        & (predictions[left] == predictions[right])
    ).any():
        inner[needless] = kept[left[needless]] = kept[right[needless]] = False
    return inner, kept


def _to_mllib_node_data(
    tree: np.ndarray, rows: BinnedRows, by_gini: bool
) -> pa.StructArray:
    """A tree as MLlib saves it."""
    means = _compute_node_means(tree)
    count = tree["count"]
    total = tree["total"]
    left = tree["left"]
    predictions = (means > 0.5).astype(float) if by_gini else means
    inner, kept = _prune_tree(tree, predictions)
    # Gini impurity is twice the variance of the labels. Boosting never needs the squares of its residuals.
    unknown = np.full(len(tree), np.nan)
    ids = np.cumsum(kept) - 1
    splits = np.where(inner, tree["split"], LEAF)
    split = {
        "featureIndex": np.append(rows.slots, -1)[splits].astype(np.int32),
        "leftCategoriesOrThreshold": to_list_array(
            np.append(rows.thresholds, 0)[splits, None]
        ),
        "numCategories": np.full(len(tree), -1, np.int32),
    }
    fields = {
        "id": ids.astype(np.int32),
        "prediction": predictions,
        "impurity": 2 * means * (1 - means) if by_gini else unknown,
        "impurityStats": to_list_array(
            np.column_stack(
                [count - total, total] if by_gini else [count, total, unknown]
            )
        ),
        "rawCount": count.astype(np.int64),
        "gain": np.where(inner, tree["gain"] * (2 if by_gini else 1), -1),
        "leftChild": np.where(inner, ids[left], -1).astype(np.int32),
        "rightChild": np.where(inner, ids[left + inner], -1).astype(np.int32),
        "split": pa.record_batch(split).to_struct_array(),
    }
    return pa.record_batch(fields).to_struct_array().filter(kept)


def _build_node_table(
    trees: list[np.ndarray], rows: BinnedRows, by_gini: bool
) -> pa.Table:
    nodes = [_to_mllib_node_data(tree, rows, by_gini) for tree in trees]
    numbers = np.repeat(
        np.arange(len(trees), dtype=np.int32), [len(tree) for tree in nodes]
    )
    return pa.table({"treeID": numbers, "nodeData": pa.concat_arrays(nodes)})


def _to_mllib_model(
    kind: type,
    rows: BinnedRows,
    growth: _Growth,
    nodes: pa.Table,
    weights: list[float],
    own: dict,
) -> Model:
    """MLlib builds a model from given trees only by loading them, so they go through the shared folder."""
    spark = rows.packed.sparkSession
    by_gini = kind is RandomForestClassificationModel
    folder = resolve_output_folder(spark, None)
    params = {
        "impurity": "gini" if by_gini else "variance",
        "maxDepth": growth.max_depth,
        "minInstancesPerNode": growth.min_leaf,
        "seed": growth.seed,
    }

    def metadata(name: str, params: dict, **shape: int) -> str:
        identity = {
            "class": f"org.apache.spark.ml.{name}",
            "uid": uuid.uuid4().hex,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **identity,
                "timestamp": 0,
                "paramMap": params,
                "defaultParamMap": {},
                **shape,
            }
        )

    member = (
        "classification.DecisionTreeClassificationModel"
        if by_gini
        else "regression.DecisionTreeRegressionModel"
    )
    members = [
        {"treeID": number, "metadata": metadata(member, params), "weights": weight}
        for number, weight in enumerate(weights)
    ]
    shape = {"numFeatures": rows.width, "numClasses": 2, "numTrees": len(weights)}
    whole = [
        {"value": metadata(f"classification.{kind.__name__}", params | own, **shape)}
    ]
    create_local_df(spark, whole, "value string").coalesce(1).write.text(
        f"{folder}/metadata"
    )
    create_local_df(
        spark, members, "treeID int, metadata string, weights double"
    ).write.parquet(f"{folder}/treesMetadata")
    spark.createDataFrame(nodes).write.parquet(f"{folder}/data")
    return kind.load(folder)
