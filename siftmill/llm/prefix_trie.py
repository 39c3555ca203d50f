"""Build a prefix trie over conversation turns to measure what prefix sharing saves in training or serving.

Each conversation is represented as a path of turn digests, so no text is shuffled. The paths are range-partitioned
and sorted, so the conversations under any node are contiguous rows. A node whose rows cross a shard boundary lies on
the path of that boundary's splitter. The trie of these splitter paths (the splitter trie, or skeleton) is broadcast.
Each shard computes all other nodes locally and emits partial sums for splitter trie nodes, which a single aggregation
combines. Ranges can split rows that share a first turn or even a whole conversation, so no node has to fit in one task.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from siftmill.llm.sharing import settle, broadcast_by_value
from siftmill.runtime import shuffle_partition_count

DIGEST_BYTES = 16
TURNS_PER_SHARD = 1 << 20
MAX_SKELETON_TURNS = 1 << 19
ROWS_PER_BATCH = 10_000
ROOT_SLOT = 0

NODE_KEY_COLUMNS = ("conv_id", "depth")
SUM_COLUMNS = ("n_convs", "n_ends", "n_children", "n_leaves", "saved")
# A node's per-shard aggregate. ``slot`` is set for splitter trie nodes, and ``parent_slot`` for their children.
PARTIAL_NODE_SCHEMA = pa.schema(
    dict.fromkeys(
        [*NODE_KEY_COLUMNS, *SUM_COLUMNS, "slot", "parent_slot", "parent_conv_id"],
        pa.int64(),
    )
    | {"ends": pa.list_(pa.int64())}
)
DIGEST_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
)


def _coalesce_text(name: str) -> Column:
    return F.coalesce(name, F.lit(""))


def _turn_digest() -> Column:
    """Return the truncated SHA-256 digest of a turn's role and text."""
    role = _coalesce_text("role")
    serialized = F.concat(
        F.octet_length(role).cast("string"), F.lit(":"), role, _coalesce_text("text")
    )
    return F.unhex(F.substring(F.sha2(serialized, 256), 1, 2 * DIGEST_BYTES)).alias(
        "step"
    )


def _rows_to_batches(
    rows: Iterable[Iterable], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, ROWS_PER_BATCH):
        yield pa.RecordBatch.from_arrays(list(zip(*chunk, strict=True)), schema=schema)


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )


class SplitterTrie:
    """The trie of the splitter paths. Assigns each node an integer ID (its slot) and records the last shard it spans."""

    def __init__(self, splitters: Iterable[tuple[int, list[bytes]]]):
        self.slots: dict[tuple[int, bytes], int] = {}
        self.last_shard = {}
        for shard, path in sorted(splitters):
            slot, self.last_shard[ROOT_SLOT] = ROOT_SLOT, shard
            for digest in path:
                slot = self.slots.setdefault((slot, digest), len(self.slots) + 1)
                self.last_shard[slot] = shard


@dataclass(slots=True)
class _OpenNode:
    """A node on the current row's path, with its running totals for this shard."""

    step: bytes
    cost: int
    slot: int | None
    conv_id: int
    depth: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)
    children: list["_OpenNode"] = field(default_factory=list)

    def part(self, parent: "_OpenNode | None") -> tuple:
        sums = (
            self.n_convs,
            len(self.ends),
            self.n_children,
            self.n_leaves,
            self.saved,
        )
        parent_ids = (parent.slot, parent.conv_id) if parent else (None, None)
        return self.conv_id, self.depth, *sums, self.slot, *parent_ids, self.ends


def _traverse_shard(
    shard: int, conversations: Iterable[tuple], splitter_trie: SplitterTrie
) -> Iterator[tuple]:
    """Yield a ``PARTIAL_NODE_SCHEMA`` row for every node on the paths of the sorted (conv_id, path, costs) rows.

    Once-per-node contributions (counting it as a child or a leaf, and excluding its first conversation from ``saved``)
    are applied by the shard that holds its last conversation, so all ``SUM_COLUMNS`` are additive across shards.
    """
    stack: list[_OpenNode] = []

    def close_node() -> Iterator[tuple]:
        node = stack.pop()
        is_last_shard = (
            node.slot is None or splitter_trie.last_shard[node.slot] == shard
        )
        node.n_convs += len(node.ends)
        node.n_leaves += is_last_shard and not node.children
        node.saved += (node.n_convs - is_last_shard) * node.cost
        yield from (child.part(node) for child in node.children)
        node.children = []
        if not stack:
            yield node.part(None)
            return
        parent = stack[-1]
        parent.children.append(node)
        parent.conv_id = min(parent.conv_id, node.conv_id)
        parent.n_convs += node.n_convs
        parent.n_children += is_last_shard
        parent.n_leaves += node.n_leaves
        parent.saved += node.saved

    for conv_id, path, costs in conversations:
        if not stack:
            stack.append(_OpenNode(b"", 0, ROOT_SLOT, conv_id, 0))
        prefix_length = 0
        while (
            prefix_length < min(len(path), len(stack) - 1)
            and stack[prefix_length + 1].step == path[prefix_length]
        ):
            prefix_length += 1
        while len(stack) > prefix_length + 1:
            yield from close_node()
        for digest, cost in zip(
            path[prefix_length:], costs[prefix_length:], strict=True
        ):
            stack.append(
                _OpenNode(
                    digest,
                    cost,
                    splitter_trie.slots.get((stack[-1].slot, digest)),
                    conv_id,
                    len(stack),
                )
            )
        stack[-1].ends.append(conv_id)
    while stack:
        yield from close_node()


def _build_paths(turns: DataFrame, also: DataFrame | None, cost: Column) -> DataFrame:
    """Return one row per conversation, with its ordered turn digests (``path``) and their ``costs``."""
    entry = F.struct(
        "turn", _turn_digest(), F.coalesce(cost.cast("bigint"), F.lit(0)).alias("cost")
    )
    entries = turns.select("conv_id", entry.alias("entry"))
    if also is not None:
        entries = entries.unionByName(also.select("conv_id"), allowMissingColumns=True)
    sorted_entries = F.sort_array(F.collect_list("entry"))
    conversations = entries.where(F.isnotnull("conv_id")).groupBy(
        F.col("conv_id").cast("bigint").alias("conv_id")
    )
    return conversations.agg(
        sorted_entries["step"].alias("path"), sorted_entries["cost"].alias("costs")
    )


def _build_splitter_trie(shards: DataFrame) -> SplitterTrie | None:
    """Build the splitter trie of the sorted shards, or return None if it exceeds ``MAX_SKELETON_TURNS`` turns.

    A splitter is the longest common prefix of a shard's first path and the previous shard's last path.
    """
    # The window sees only one row per shard. Spark cannot fold this constant key, so it logs no single-partition warning.
    global_window = Window.partitionBy(F.col("shard") < 0)
    matches = F.zip_with("first", "before", lambda left, right: left.eqNullSafe(right))
    prefix_length = F.coalesce(
        F.array_position(F.array_append(matches, False), False) - 1, F.lit(0)
    ).cast("int")
    within_limit = F.sum(F.size("path")).over(global_window) <= MAX_SKELETON_TURNS
    splitters = (
        shards.groupBy("shard")
        .agg(F.min("path").alias("first"), F.max("path").alias("last"))
        .withColumn("before", F.lag("last").over(global_window.orderBy("shard")))
        .groupBy(F.slice("first", 1, prefix_length).alias("path"))
        .agg(F.max("shard").alias("shard"))
        .select("shard", F.when(within_limit, F.col("path")).alias("path"))
        .toArrow()
    )
    return (
        None
        if splitters["path"].null_count
        else SplitterTrie(_batches_to_rows(splitters.to_batches()))
    )


def _range_partition_paths(
    paths: DataFrame, count: int
) -> tuple[DataFrame, SplitterTrie]:
    """Range-partition the paths into ``count`` shards, halving it until the splitter trie is small enough to broadcast."""
    partitioned = paths.repartitionByRange(
        count, "path", "conv_id"
    ).sortWithinPartitions("path", "conv_id")
    shards = settle(
        partitioned.select(
            F.spark_partition_id().alias("shard"), "conv_id", "path", "costs"
        )
    )
    splitter_trie = _build_splitter_trie(shards)
    return (
        (shards, splitter_trie)
        if splitter_trie
        else _range_partition_paths(shards.drop("shard"), count // 2)
    )


@dataclass(frozen=True)
class PrefixTrie:
    """A trie's ``nodes`` and ``endings``: the IDs of the conversations that end at each node, in sorted chunks.

    A node is keyed by its ``depth`` and the smallest ``conv_id`` under it; ``parent_conv_id`` identifies its parent the
    same way. ``n_convs`` conversations pass through it, ``n_ends`` of them end there, and it has ``n_children``
    children. For its subtree, itself included, ``n_leaves`` is the number of leaves and ``saved`` is the cost saved by
    processing each node once rather than once per conversation.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_last_turns(self, turns: DataFrame) -> DataFrame:
        """Return the nodes with their last turn's ``role`` and ``text``. ``turns`` must be the trie's original input."""
        depth = (
            F.row_number()
            .over(Window.partitionBy("conv_id").orderBy("turn", _turn_digest()))
            .alias("depth")
        )
        turn_contents = turns.select(
            "conv_id",
            depth,
            *(_coalesce_text(name).alias(name) for name in ("role", "text")),
        )
        return self.nodes.join(turn_contents, list(NODE_KEY_COLUMNS), "left")

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the digest of the sorted, comma-joined conv_ids that end at each.

        SHA-256 is sequential, so a node's chunks are streamed through a single task, one chunk at a time.
        """

        def hash_chunks(chunks: Iterable[tuple]) -> str:
            hasher = hashlib.sha256()
            for index, (*_, joined_ids) in enumerate(chunks):
                hasher.update(b"," + joined_ids if index else joined_ids)
            return hasher.hexdigest()

        def compute_digests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            by_node = groupby(
                _batches_to_rows(batches), lambda row: row[: len(NODE_KEY_COLUMNS)]
            )
            return _rows_to_batches(
                ((*node_key, hash_chunks(chunks)) for node_key, chunks in by_node),
                DIGEST_SCHEMA,
            )

        sorted_endings = self.endings.repartition(
            *NODE_KEY_COLUMNS
        ).sortWithinPartitions(*NODE_KEY_COLUMNS, F.col("ends")[0])
        serialized = sorted_endings.select(
            *NODE_KEY_COLUMNS,
            F.array_join(F.col("ends").cast("array<string>"), ",").cast("binary"),
        )
        digests = serialized.mapInArrow(
            compute_digests, from_arrow_schema(DIGEST_SCHEMA)
        )
        return self.nodes.join(digests, list(NODE_KEY_COLUMNS), "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def build_prefix_trie(
    turns: DataFrame,
    also: DataFrame | None = None,
    cost: Column | None = None,
    shards: int | None = None,
) -> PrefixTrie:
    """Build a trie from (conv_id, turn, role, text) rows, with one node per distinct prefix, including the empty root.

    ``also`` lists conv_ids to count under the root even if they have no turns. ``cost`` is a turn's processing cost,
    such as its token count; it must depend only on role and text, and defaults to the text's length in UTF-8 bytes.
    The number of ``shards`` is derived from the input size by default and does not affect the result.

    Turns are ordered by ``turn``, nulls first, with ties broken by digest. Duplicate rows count as separate turns. A
    null role or text is treated as empty, and texts are never truncated. Each conversation is held in one row, at 24
    bytes per turn. Rows with a null conv_id are dropped and other columns are ignored. Empty input gives no nodes, not
    even a root.
    """
    num_shards = shards or max(
        shuffle_partition_count(turns), turns.count() // TURNS_PER_SHARD
    )
    sharded_paths, splitter_trie = _range_partition_paths(
        _build_paths(turns, also, F.octet_length("text") if cost is None else cost),
        num_shards,
    )
    trie_broadcast = broadcast_by_value(turns.sparkSession, splitter_trie)

    def traverse_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_batches_to_rows(batches), lambda row: row[0]):
            yield from _rows_to_batches(
                _traverse_shard(shard, (row[1:] for row in rows), trie_broadcast.value),
                PARTIAL_NODE_SCHEMA,
            )

    partial_nodes = settle(
        sharded_paths.mapInArrow(
            traverse_shards, from_arrow_schema(PARTIAL_NODE_SCHEMA)
        )
    )
    splitter_nodes = (
        partial_nodes.where(F.isnotnull("slot"))
        .groupBy("slot", "parent_slot", "depth")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in SUM_COLUMNS),
        )
    )
    parents = splitter_nodes.select("slot", "conv_id").toDF(
        "parent_slot", "skeleton_conv_id"
    )
    nodes = (
        partial_nodes.where(F.isnull("slot"))
        .unionByName(splitter_nodes, allowMissingColumns=True)
        .join(F.broadcast(parents), "parent_slot", "left")
        .select(
            *NODE_KEY_COLUMNS,
            F.coalesce("skeleton_conv_id", "parent_conv_id").alias("parent_conv_id"),
            *SUM_COLUMNS,
        )
    )
    endings = (
        partial_nodes.where(F.col("n_ends") > 0)
        .join(
            F.broadcast(parents.withColumnRenamed("parent_slot", "slot")),
            "slot",
            "left",
        )
        .select(
            F.coalesce("skeleton_conv_id", "conv_id").alias("conv_id"), "depth", "ends"
        )
    )
    return PrefixTrie(nodes, endings)
