"""Skew-resistant per-group operations that stay parallel when one group holds much of the data."""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from siftmill.functions.columns import typed_literal, isin_with_pushdown
from siftmill.runtime import (
    collect_arrow_if_small,
    materialize,
    shuffle_partition_count,
)

MAX_HOT_KEYS = 1000
MAX_FILTER_HASHES = 1_000_000
MAX_LISTED_VALUES = 2000
FILTER_WORD_BITS = 20
SALTS_PER_PARTITION = 4
MIN_ROWS_PER_SALT = 100
FIRST = Window.unboundedPreceding
LAST = Window.unboundedFollowing


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank``.

    The literal limit lets each task prune its groups before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= limit)


def add_up(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all non-key columns."""
    return parts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in parts.columns if name not in keys)
    )


def apply_bloom_filter(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose keys occur in ``wanted``, plus some false positives, without shuffling ``rows``.

    The Bloom filter is broadcast as at most 2^FILTER_WORD_BITS words; each key sets three bits in a single word.
    The false positive rate is 1 in 500 with a million keys in ``wanted``, and 1 in 17 with ten million.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.shiftrightunsigned(key_hash, 64 - FILTER_WORD_BITS)
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    mask = reduce(
        lambda left, right: left.bitwiseOR(right),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_df = wanted.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bloom_df),
        (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) == mask),
        "semi",
    )


def collect_filter_values(rows: DataFrame, name: str) -> list | None:
    """Collect the distinct values of a non-null column, or return None if there are too many for an IN filter."""
    distinct_values = collect_arrow_if_small(
        rows.select(name).distinct(), MAX_LISTED_VALUES
    )
    return None if distinct_values is None else distinct_values[name].to_pylist()


def build_key_filter(wanted: DataFrame, name: str) -> Callable[[DataFrame], DataFrame]:
    """Build a filter for rows whose column ``name`` occurs in ``wanted``. Small key sets are pushed down to the scan."""
    filter_values = collect_filter_values(wanted, name)
    if filter_values is None:
        return lambda rows: apply_bloom_filter(rows, wanted, [name]).join(
            wanted.select(name).distinct(), name, "semi"
        )
    return lambda rows: rows.where(isin_with_pushdown(name, filter_values))


def look_up(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str,
) -> DataFrame:
    """Inner or left join ``rows`` to a ``lookup_df`` that may be too large to broadcast, salting skewed keys.

    A first pass estimates the most frequent keys. Their rows are salted by ``salt_cols`` into buckets
    much smaller than a partition, and only the matching lookup rows are replicated per salt.
    If ``rows`` is small, its key hashes prefilter ``lookup_df``, so unmatched lookup rows are never shuffled.
    """
    key_hash = F.xxhash64(*keys)
    frequent_keys, row_count = rows.agg(
        F.call_function("approx_top_k", key_hash, F.lit(MAX_HOT_KEYS)), F.count("*")
    ).first()
    if row_count <= MAX_FILTER_HASHES:
        key_hashes_df = rows.select(key_hash.alias("_wanted")).distinct()
        lookup_df = lookup_df.join(
            F.broadcast(key_hashes_df), key_hash == F.col("_wanted"), "semi"
        )
    rows_per_salt = max(
        row_count / (SALTS_PER_PARTITION * shuffle_partition_count(rows)),
        MIN_ROWS_PER_SALT,
    )
    hot_keys = [
        {"key": item, "salts": math.ceil(count / rows_per_salt)}
        for item, count in frequent_keys
        if count > rows_per_salt
    ]
    if not hot_keys:
        return rows.join(lookup_df, list(keys), how)
    num_salts = F.coalesce(
        F.map_from_entries(
            typed_literal(hot_keys, "array<struct<key bigint, salts int>>")
        )[key_hash],
        F.lit(1),
    )
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(*salt_cols), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def with_group_minimum(
    rows: DataFrame, key: str, value: Column, name: str, row_id: str
) -> DataFrame:
    """Add column ``name`` with the minimum ``value`` among the rows that share the same non-null key.

    Rows are salted by ``row_id``, so the per-key window only processes one partial minimum per salt.
    """
    salted_df = rows.withColumn(
        "_salt",
        F.pmod(
            F.xxhash64(row_id),
            F.lit(SALTS_PER_PARTITION * shuffle_partition_count(rows)),
        ),
    )
    partial_min_df = salted_df.groupBy(key, "_salt").agg(F.min(value).alias(name))
    group_min_df = partial_min_df.withColumn(
        name, F.min(name).over(Window.partitionBy(key))
    )
    return salted_df.join(group_min_df, [key, "_salt"]).drop("_salt")


def _window_sums(sum_cols: Sequence[str], window: WindowSpec) -> dict[str, Column]:
    running_sums = {
        f"running_{name}": F.sum(name).over(window.rowsBetween(FIRST, 0))
        for name in sum_cols
    }
    return running_sums | {
        f"total_{name}": F.sum(name).over(window.rowsBetween(FIRST, LAST))
        for name in sum_cols
    }


def _compute_slice_offsets(
    sliced_df: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Compute per-slice sum offsets for groups that span several slices: at most two rows per slice boundary."""
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets = (
        (value - F.col(name.partition("_")[2])).alias(name)
        for name, value in _window_sums(sum_cols, slice_window).items()
    )
    spans_slices = F.count("*").over(slice_window.rowsBetween(FIRST, LAST)) > 1
    return (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *keys, "_slice", F.when(spans_slices, F.struct(*offsets)).alias("_others")
        )
        .where(F.col("_others").isNotNull())
    )


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order: Column, sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``running_<col>`` and ``total_<col>`` per group, without moving a whole group to one task.

    ``rows`` must have non-null keys and one row per group and value of ``order``. It is range-partitioned
    into evenly sized slices, which are summed independently and then offset by the group's other slices.
    Range boundaries come from a sample, so the slices are materialized before two plan branches read them.
    """
    sliced_df = materialize(
        rows.repartitionByRange(*keys, order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_count = max(sliced_df.rdd.getNumPartitions(), 1)
    local_sums = _window_sums(
        sum_cols, Window.partitionBy("_slice", *keys).orderBy(order)
    )
    summed_df = sliced_df.repartitionById(slice_count, "_slice").withColumns(local_sums)
    if slice_count == 1:
        return summed_df.drop("_slice")
    return (
        summed_df.join(
            F.broadcast(_compute_slice_offsets(sliced_df, keys, sum_cols)),
            [*keys, "_slice"],
            "left",
        )
        .withColumns(
            {
                name: F.col(name) + F.coalesce(f"_others.{name}", F.lit(0))
                for name in local_sums
            }
        )
        .drop("_slice", "_others")
    )


def exact_quantile(value: str, count_col: str, q: float) -> Column:
    """Aggregate value counts from ``with_running_totals`` to the linearly interpolated quantile.

    Unlike ``percentile``, it never holds a group's distinct values in one buffer.
    """
    position = (F.col(f"total_{count_col}") - 1) * q
    lower, upper = (
        F.min(F.when(F.col(f"running_{count_col}") > index, F.col(value)))
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))
