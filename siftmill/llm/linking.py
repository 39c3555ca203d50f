"""Build spanning edges within groups of any size, without enumerating all pairs or sending a large group to one task.

Each group is split into blocks of bounded load, and its most central member, the pivot, is replicated to every block.
Most groups fit in one block. In a large group of near-duplicates, almost all members connect to the pivot within
their own block, which takes linear work. Only the remaining members are then compared against all other blocks, in
tiles. As a result, every pair is either compared or already connected.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftmill.llm.joins import explode_block_ids, broadcast_or_salted_join
from siftmill.runtime import materialize, shuffle_partition_count

# Takes member sketches and returns a matcher, which maps a probe index and candidate indices to the matching indices.
MatcherFactory = Callable[[pa.StructArray], Callable[[int, np.ndarray], np.ndarray]]


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch rows sorted by ``keys`` so that no tile spans two batches, and yield each batch with its tile offsets."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        key_changed = np.any(
            [np.diff(rows[key].to_numpy()) != 0 for key in keys], axis=0
        )
        offsets = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
        if len(offsets) > 1:
            yield rows[: offsets[-1]], offsets
        pending = rows[offsets[-1] :]
    if pending is not None:
        yield pending, [0, len(pending)]


def _merge_tile(
    roots: np.ndarray, is_probe: np.ndarray, offset: int, matcher: Callable
) -> None:
    """Merge the components of matching members, updating ``roots`` in place.

    Each probe is compared once with each member that it is not yet connected to.
    """
    unvisited = np.ones(len(roots), np.bool_)
    for probe in np.flatnonzero(is_probe):
        unvisited[probe] = False
        candidates = np.flatnonzero(unvisited & (roots != roots[probe]))
        matches = (
            matcher(offset + probe, offset + candidates) - offset
            if len(candidates)
            else candidates
        )
        if len(matches):
            roots_to_merge = np.append(roots[matches], roots[probe])
            roots[(roots[:, None] == roots_to_merge).any(axis=1)] = roots_to_merge.min()


def _merge_tiles(
    tiles: DataFrame, keys: Sequence[str], matcher_factory: MatcherFactory
) -> DataFrame:
    """Merge matching members within each tile, adding the ``merged`` and ``anchored`` columns.

    ``merged`` is the smallest ``root`` a member is connected to in its tile. ``anchored`` is true if the member is
    connected to the pivot.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets in _align_batches_to_tiles(batches, keys):
            matcher = matcher_factory(rows["sketch"])
            roots = rows["root"].to_numpy().copy()
            is_probe = rows["probe"].to_numpy(zero_copy_only=False)
            reaches_pivot = rows["node"].to_numpy() == rows["pivot"].to_numpy()
            for tile in (slice(*span) for span in pairwise(offsets)):
                _merge_tile(roots[tile], is_probe[tile], tile.start, matcher)
                reaches_pivot[tile] = (
                    roots[tile, None] == roots[tile][reaches_pivot[tile]]
                ).any(axis=1)
            yield rows.append_column("merged", pa.array(roots)).append_column(
                "anchored", pa.array(reaches_pivot)
            )

    schema = tiles.withColumns(
        {"merged": F.col("root"), "anchored": F.col("probe")}
    ).schema.toNullable()
    return (
        tiles.repartition(shuffle_partition_count(tiles), *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(merge_partition, schema)
    )


def _link_across_blocks(
    members: DataFrame, matcher_factory: MatcherFactory
) -> DataFrame:
    """Compare members not connected to the pivot against every block of their group, in strips of bounded load."""
    num_strips = F.ceil(F.sum(F.when(~F.col("anchored"), F.col("load"))))
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"), num_strips.alias("strips")
    )
    rows = broadcast_or_salted_join(
        members, group_stats.where(F.col("strips") > 0), "group", "node"
    ).withColumn(
        "root", F.when(F.col("anchored"), F.col("pivot")).otherwise(F.col("merged"))
    )
    targets = rows.withColumns(
        {"probe": F.lit(False), "strip": explode_block_ids(F.col("strips"))}
    )
    probes = rows.where(~F.col("anchored")).withColumns(
        {
            "probe": F.lit(True),
            "strip": F.pmod(F.hash("node"), "strips"),
            "block": explode_block_ids(F.col("blocks")),
        }
    )
    merged = _merge_tiles(
        targets.unionByName(probes).drop("merged", "anchored"),
        ("group", "block", "strip"),
        matcher_factory,
    )
    return merged.select(F.col("root").alias("a"), F.col("merged").alias("b"))


def link_within_groups(
    members: DataFrame, matcher_factory: MatcherFactory
) -> DataFrame:
    """Return edges (a, b) that connect two nodes if and only if a path of within-group matches connects them.

    ``members`` has one row per ``group`` and ``node`` (both bigint), with a ``centrality`` score, the ``sketch``
    struct passed to ``matcher_factory``, and a ``load``: the fraction of one block's capacity that the member uses.
    """
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.ceil(F.sum("load")).alias("blocks"),
        F.max(F.struct("centrality", "node"))["node"].alias("pivot"),
    )
    is_split = F.col("blocks") > 1
    with_stats = broadcast_or_salted_join(
        members, group_stats.where(is_split), "group", "node", "left"
    ).fillna({"blocks": 1, "pivot": -1})
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    hashed_block = F.array(F.pmod(F.xxhash64("node"), "blocks"))
    block_members = with_stats.select(
        *("group", "node", "load", "sketch", "blocks", "pivot"),
        F.col("node").alias("root"),
        F.lit(True).alias("probe"),
        F.explode(
            F.when(F.col("node") == F.col("pivot"), all_blocks).otherwise(hashed_block)
        ).alias("block"),
    )
    merged = _merge_tiles(block_members, ("group", "block"), matcher_factory).where(
        is_split | (F.col("merged") != F.col("node"))
    )
    merged = materialize(merged.withColumn("sketch", F.when(is_split, F.col("sketch"))))
    edges = merged.select(F.col("node").alias("a"), F.col("merged").alias("b"))
    if merged.where(is_split & ~F.col("anchored")).count() == 0:
        return edges
    return edges.unionByName(
        _link_across_blocks(merged.where(is_split), matcher_factory)
    )
