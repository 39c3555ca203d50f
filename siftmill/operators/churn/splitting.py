"""Stratified splits and folds of exact size, without sorting or shuffling the rows."""

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftmill.functions.columns import case_when
from siftmill.runtime import collect_bounded

SEED = 42
FOLDS = 5
RADIX_BITS_PER_PASS = 12
MAX_CUT_POINTS = 256


def _compute_histograms(
    df: DataFrame, prefix: Column
) -> dict[int, list[tuple[int, int]]]:
    counts_df = df.groupBy("label", prefix.alias("prefix")).count()
    histograms = defaultdict(list)
    for label, *bucket in sorted(
        collect_bounded(
            counts_df, MAX_CUT_POINTS << RADIX_BITS_PER_PASS, "histogram buckets"
        )
    ):
        histograms[label].append(bucket)
    return histograms


def _locate(histogram: list[tuple[int, int]], rank: int) -> tuple[int, int]:
    """Return the prefix of the bucket containing ``rank`` and the offset within that bucket."""
    for prefix, count in histogram:
        if rank < count:
            return prefix, rank
        rank -= count
    raise ValueError("The rows changed while they were being split.")


def _find_cut_points(
    df: DataFrame, row_hash: Column, get_cut_ranks: Callable[[int], list[int]]
) -> dict[int, list[int]]:
    """Find each label's cut points, with exactly the requested number of row hashes below each one.

    Uses radix selection: each pass refines the buckets containing a cut point by twelve more leading
    bits. Two passes are enough for millions of rows, and four for a trillion.
    """
    shift = 64 - RADIX_BITS_PER_PASS
    cuts = {
        label: [
            _locate(histogram, rank)
            for rank in get_cut_ranks(sum(count for _, count in histogram))
        ]
        for label, histogram in _compute_histograms(
            df, F.shiftright(row_hash, shift)
        ).items()
    }
    while shift and any(
        offset for positions in cuts.values() for _, offset in positions
    ):
        in_cut_bucket = F.shiftright(row_hash, shift).isin(
            [prefix for positions in cuts.values() for prefix, _ in positions]
        )
        num_bits = min(RADIX_BITS_PER_PASS, shift)
        shift -= num_bits
        histograms = _compute_histograms(
            df.where(in_cut_bucket), F.shiftright(row_hash, shift)
        )
        cuts = {
            label: [
                _locate(
                    [b for b in histograms[label] if b[0] >> num_bits == prefix], rank
                )
                for prefix, rank in positions
            ]
            for label, positions in cuts.items()
        }
    return {
        label: [prefix << shift for prefix, _ in positions]
        for label, positions in cuts.items()
    }


def split(
    customers_df: DataFrame,
    seed: int = SEED,
    test_share: float = 0.2,
    validation_share: float = 0.25,
    folds: int = FOLDS,
) -> DataFrame:
    """Return the labelled rows with a ``split_name`` and, for training rows, a zero-based ``fold``.

    Within each label, test gets ``test_share`` of the rows and validation gets ``validation_share`` of
    the rest. Assignment is based on a hash of the seed and row_id, so it is independent of row order
    and partitioning.
    """
    if not (0 <= test_share < 1 and 0 <= validation_share < 1 and folds >= 2):
        raise ValueError(
            "Shares must be at least 0 and below 1, and there must be two folds or more."
        )

    def get_cut_ranks(size: int) -> list[int]:
        test_size = round(size * test_share)
        holdout_size = test_size + round((size - test_size) * validation_share)
        fold_starts = (
            holdout_size + (size - holdout_size) * fold // folds
            for fold in range(folds)
        )
        return [min(rank, size - 1) for rank in (test_size, *fold_starts)]

    labelled_df = customers_df.where(F.col("label").isNotNull())
    row_hash = F.xxhash64(F.lit(seed), F.col("row_id"))
    cuts = _find_cut_points(labelled_df, row_hash, get_cut_ranks)
    segment_expr = F.coalesce(
        *(
            F.when(
                F.col("label") == label,
                sum((row_hash >= cut).cast("int") for cut in cuts[label]),
            )
            for label in cuts
        ),
        F.lit(0),
    )
    segment = F.col("fold")
    return labelled_df.withColumn("fold", segment_expr).withColumns(
        {
            "split_name": case_when(
                [(segment == 0, "test"), (segment == 1, "validation")], "train"
            ),
            "fold": F.when(segment >= 2, segment - 2),
        }
    )


def filter_splits(df: DataFrame, *split_names: str) -> DataFrame:
    """Keep the rows that belong to the given splits."""
    return df.where(F.col("split_name").isin(*split_names))
