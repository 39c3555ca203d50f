"""Join helpers that salt skewed keys and avoid shuffling wide rows that have no match."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siftmill.runtime import broadcast_if_small, materialize, shuffle_partition_count

MAX_SALTED_KEYS = 10_000
MIN_ROWS_PER_SALT = 100
BITMAP_WORDS = 1 << 20


def row_key() -> Column:
    """Return a composite key of ``doc_id`` and the ``text`` hash, usable even when ids are null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def compute_salt_counts(groups: DataFrame, key: str) -> DataFrame:
    """Return the largest keys by ``size`` and their salt counts (``_salts``), with a broadcast hint.

    At most ``MAX_SALTED_KEYS`` keys are returned, so a key cut off by that limit holds no more than
    1 / ``MAX_SALTED_KEYS`` of all rows.
    """
    salt_count = F.least(
        F.ceil(F.col("size") / MIN_ROWS_PER_SALT),
        F.lit(shuffle_partition_count(groups)),
    )
    hot_keys = (
        groups.where(F.col("size") > MIN_ROWS_PER_SALT)
        .select(key, "size")
        .orderBy(F.desc("size"), key)
    )
    return F.broadcast(
        hot_keys.limit(MAX_SALTED_KEYS).select(key, salt_count.alias("_salts"))
    )


def salted_join(
    rows: DataFrame, groups: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``groups``, salting the hot keys with a hash of the ``salt_by`` column.

    ``groups`` must have one row per key, with that key's row count in ``size``. It is read twice, so it should be
    materialized.
    """
    hot_keys = compute_salt_counts(groups, key)
    salt_count = F.coalesce("_salts", F.lit(1))
    salted = rows.join(hot_keys, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), salt_count)
    )
    replicated = groups.join(hot_keys, key, "left").withColumn(
        "_salt", explode_block_ids(salt_count)
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def join_skewed_keys(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Run an inner ``salted_join`` against a ``lookup`` table with one row per key and no ``size`` column.

    ``rows`` is read twice.
    """
    key_counts = rows.groupBy(key).agg(F.count("*").alias("size"))
    return salted_join(
        rows, materialize(key_counts.join(lookup, key)), key, salt_by
    ).drop("size")


def broadcast_or_salted_join(
    rows: DataFrame, groups: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Broadcast ``groups`` if its measured size is small, to avoid shuffling ``rows``; otherwise use ``salted_join``."""
    maybe_broadcast = broadcast_if_small(groups)
    return (
        salted_join(rows, materialize(groups), key, salt_by, how)
        if maybe_broadcast is groups
        else rows.join(maybe_broadcast, key, how)
    )


def explode_block_ids(blocks: Column) -> Column:
    """Replicate a row once per block id, from 0 to ``blocks`` - 1."""
    return F.explode(F.sequence(F.lit(0), blocks - 1))


def split_by_key_bitmap(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those whose key may be in ``lookup`` and those whose key is not.

    Membership is tested against a broadcast bitmap (a single-hash Bloom filter) of at most ``BITMAP_WORDS`` words.
    As the bitmap fills up, the first result contains more false positives.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    with_bits = rows.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    is_set = F.coalesce(F.getbit("_bits", bit_index), F.lit(0)) == 1
    return with_bits.where(is_set).drop("_word", "_bits"), with_bits.where(
        ~is_set
    ).drop("_word", "_bits")


def prefiltered_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join that shuffles only the wide ``rows`` that may have a match in ``lookup``."""
    candidates, unmatched = split_by_key_bitmap(rows, lookup, key)
    joined = candidates.join(lookup, key, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )


def apply_in_blocks(
    rows: DataFrame,
    shared: DataFrame,
    key: str,
    row_id: str,
    block_size: int,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``function`` to blocks of about ``block_size`` rows per key, each with all ``shared`` rows for that key.

    ``shared`` must be bounded per key; ``rows`` need not be. Keys missing from either side are skipped.
    """
    key_counts = materialize(
        rows.groupBy(key).agg(F.count("*").alias("size")).join(shared, key, "semi")
    )
    num_blocks = F.ceil(F.col("size") / block_size)
    maybe_broadcast = broadcast_if_small(key_counts)
    with_counts = (
        salted_join(rows, key_counts, key, row_id)
        if maybe_broadcast is key_counts
        else rows.join(maybe_broadcast, key)
    )
    left = with_counts.withColumn("_block", F.pmod(F.xxhash64(row_id, key), num_blocks))
    right = shared.join(maybe_broadcast, key).withColumn(
        "_block", explode_block_ids(num_blocks)
    )
    num_partitions = shuffle_partition_count(rows)
    empty_result = to_arrow_schema(schema).empty_table()

    def apply_to_block(block: pa.Table, shared_rows: pa.Table) -> pa.Table:
        return function(block, shared_rows) if len(block) else empty_result

    # Both sides may derive from the same DataFrame, so re-alias their columns to avoid ambiguous references.
    left, right = (
        side.toDF(*side.columns).repartition(num_partitions, key, "_block")
        for side in (left, right)
    )
    return (
        left.groupBy(key, "_block")
        .cogroup(right.groupBy(key, "_block"))
        .applyInArrow(apply_to_block, schema)
    )
