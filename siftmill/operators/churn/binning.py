"""Pack encoded rows into compact blocks, about ten bytes per row, for tree training.

Numeric features are discretized into bins. Adjacent features are then bundled into one byte as long as their distinct
combinations in the block fit, so a single histogram pass serves every split on the bundled features.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftmill.functions.vectors import to_matrix
from siftmill.operators.churn.customers import NUMERIC_FEATURES
from siftmill.operators.churn.encoding import FeatureEncoder
from siftmill.operators.groups import with_running_totals
from siftmill.runtime import collect_bounded, materialize

MAX_BINS = 32
NUM_BIN_CODES = 256

# A block holds its partition id (``number``), row ``labels``, bin ``codes`` indexed by (feature bundle, row), and the
# number of codes each bundle uses (``sizes``). For each split, ``groups`` gives the bundle it reads and ``sides`` masks
# the codes that go to the right child. The last split is a sentinel that sends no rows right.
Block = SimpleNamespace
# Each row's bin index, and a (split, bin) mask of the bins that go to the right child.
BinnedFeature = tuple[np.ndarray, np.ndarray]


def _compute_bin_thresholds(rows: DataFrame) -> list[np.ndarray]:
    """Return the midpoints between each numeric feature's distinct values, or quantile bins if there are too many."""
    value_counts = (
        rows.select(F.posexplode("numbers").alias("slot", "value"))
        .groupBy("slot", "value")
        .count()
    )
    cumulative_counts = with_running_totals(
        value_counts.withColumn("values", F.lit(1)),
        ["slot"],
        F.col("value"),
        ["count", "values"],
    )
    quantile_bin = F.ceil(
        (F.col("running_count") - F.col("count") / 2) * MAX_BINS / F.col("total_count")
    )
    bin_index = F.when(
        F.col("total_values") <= MAX_BINS, F.col("running_values")
    ).otherwise(quantile_bin)
    bin_ranges = cumulative_counts.groupBy("slot", bin_index.alias("bin")).agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    bins = sorted(collect_bounded(bin_ranges, MAX_BINS * len(NUMERIC_FEATURES), "bins"))
    bins_by_slot = (
        [bin_range for bin_range in bins if bin_range.slot == slot]
        for slot in range(len(NUMERIC_FEATURES))
    )
    return [
        np.array([(lower.high + upper.low) / 2 for lower, upper in pairwise(slot_bins)])
        for slot_bins in bins_by_slot
    ]


def _bin_features(
    rows: pa.Table, thresholds: list[np.ndarray], slot_bounds: list[int]
) -> Iterator[BinnedFeature]:
    for values, bin_edges in zip(to_matrix(rows["numbers"]).T, thresholds, strict=True):
        yield np.searchsorted(bin_edges, values), ~np.tri(
            len(bin_edges), len(bin_edges) + 1, dtype=bool
        )
    for slots, (first_slot, end_slot) in zip(
        to_matrix(rows["slots"], np.int32).T, pairwise(slot_bounds), strict=True
    ):
        # A categorical feature with more levels than fit in a byte is split into several features.
        for start in range(first_slot, end_slot, NUM_BIN_CODES - 1):
            num_levels = min(NUM_BIN_CODES - 1, end_slot - start)
            levels = slots - start
            yield np.where(
                (levels >= 0) & (levels < num_levels), levels, num_levels
            ), np.eye(num_levels, num_levels + 1, dtype=bool)


def _bundle_features(features: Iterator[BinnedFeature]) -> Iterator[BinnedFeature]:
    codes, masks = next(features)
    for feature_codes, feature_masks in features:
        num_bins = feature_masks.shape[1]
        joint_codes = codes * num_bins + feature_codes
        is_used = np.bincount(joint_codes) > 0
        if len(used_codes := np.flatnonzero(is_used)) <= NUM_BIN_CODES:
            codes = np.cumsum(is_used)[joint_codes] - 1
            masks = np.vstack(
                [
                    masks[:, used_codes // num_bins],
                    feature_masks[:, used_codes % num_bins],
                ]
            )
        else:
            yield codes, masks
            codes, masks = feature_codes, feature_masks
    yield codes, masks


def _build_block(
    rows: pa.Table, thresholds: list[np.ndarray], slot_bounds: list[int]
) -> Block:
    codes, masks = zip(
        *_bundle_features(_bin_features(rows, thresholds, slot_bounds)), strict=True
    )
    return Block(
        number=rows["block"][0].as_py(),
        labels=rows["label"].to_numpy().astype(np.int8),
        codes=np.array(codes, np.uint8),
        sizes=[mask.shape[1] for mask in masks],
        groups=np.append(
            np.repeat(np.arange(len(masks)), [len(mask) for mask in masks]), 0
        ),
        sides=np.vstack(
            [
                *(
                    np.pad(mask, ((0, 0), (0, NUM_BIN_CODES - mask.shape[1])))
                    for mask in masks
                ),
                np.zeros(NUM_BIN_CODES, bool),
            ]
        ),
    )


@dataclass(frozen=True)
class BinnedRows:
    """Serialized blocks (``packed``), their ``encoder``, and the slot and threshold of every candidate split."""

    packed: DataFrame
    encoder: FeatureEncoder
    slots: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def of(
        cls, rows: DataFrame, encoder: FeatureEncoder, num_blocks: int
    ) -> "BinnedRows":
        """Pack (row_id, label, numbers, slots) rows into blocks, deterministically partitioned and sorted by row_id."""
        bin_edges = _compute_bin_thresholds(rows)
        slot_bounds = [*encoder.first_slots, encoder.width]

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batch_list := list(batches):
                yield pa.record_batch(
                    {
                        "block": [
                            pickle.dumps(
                                _build_block(
                                    pa.Table.from_batches(batch_list),
                                    bin_edges,
                                    slot_bounds,
                                )
                            )
                        ]
                    }
                )

        sorted_rows = rows.repartition(num_blocks, "row_id").sortWithinPartitions(
            "row_id"
        )
        with_block_id = sorted_rows.select(
            F.spark_partition_id().alias("block"), "label", "numbers", "slots"
        )
        thresholds_by_slot = [
            *bin_edges,
            *[[0.5]] * (encoder.width - len(NUMERIC_FEATURES)),
        ]
        slots = np.repeat(
            np.arange(encoder.width),
            [len(slot_thresholds) for slot_thresholds in thresholds_by_slot],
        )
        return cls(
            materialize(with_block_id.mapInArrow(pack_partition, "block binary")),
            encoder,
            slots,
            np.hstack(thresholds_by_slot),
        )

    @property
    def width(self) -> int:
        return self.encoder.width

    def blocks(self, max_tasks: int | None = None) -> RDD:
        """Return an RDD with one block per partition, coalesced to at most ``max_tasks`` partitions if given."""
        packed = self.packed.coalesce(max_tasks) if max_tasks else self.packed
        return packed.rdd.map(lambda row: pickle.loads(row.block))


def goes_right(block: Block, split: int) -> np.ndarray:
    """Return a mask of the rows that ``split`` sends right. Unlike indexing, ``translate`` does not upcast the codes."""
    return np.frombuffer(
        block.codes[block.groups[split]]
        .tobytes()
        .translate(block.sides[split].tobytes()),
        bool,
    )


def compute_right_child_sums(
    block: Block, codes: np.ndarray, cell_ids: np.ndarray, num_cells: int, weights: list
) -> np.ndarray:
    """Sum each weight array over the rows that go right, returning an array indexed by (weight, cell, split).

    The last split column holds the total over all of a cell's rows. ``codes`` covers a subset of the block's rows, and
    ``cell_ids`` must be less than ``num_cells``. An entry of None in ``weights`` counts rows.
    """
    sums = np.zeros((len(weights), len(block.sides), num_cells))
    histogram_idx = np.empty_like(cell_ids)
    for bundle, (bundle_codes, num_codes) in enumerate(
        zip(codes, block.sizes, strict=True)
    ):
        splits = np.flatnonzero(block.groups == bundle)
        split_masks = (
            block.sides[splits, :num_codes] | (splits == len(block.sides) - 1)[:, None]
        ).astype(float)
        np.multiply(
            bundle_codes, num_cells, out=histogram_idx, dtype=histogram_idx.dtype
        )
        histogram_idx += cell_ids
        for weight_sums, weight in zip(sums, weights, strict=True):
            weight_sums[splits] = split_masks @ np.bincount(
                histogram_idx, weight, num_codes * num_cells
            ).reshape(num_codes, num_cells)
    return sums.transpose(0, 2, 1)
