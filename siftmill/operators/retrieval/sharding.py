"""Exact top-k search for many queries over collections of any size.

Collections are split into shards. A task scores one shard against a block of queries in NumPy and
emits only each query's top-k passages, which a window function then merges. Pairs outside a shard's
top k never become rows, and task size is unaffected by key skew. Duplicate queries are scored once,
and duplicate passages are capped at the number that can be returned.

A query batch that is measured to be small is broadcast, which avoids shuffling the passages.
Larger batches are deduplicated and split into blocks. Blocks and shards are materialized once. Each task scores
one block against a stripe (a partition of many shards), one shard at a time, then emits one top-k list per query.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftmill.functions.columns import tie_key
from siftmill.functions.selection import Pairs, top_k_per_group, group_indices_by_value
from siftmill.operators.groups import look_up, top_n_per_group
from siftmill.runtime import (
    collect_arrow_if_small,
    materialize,
    get_parallelism,
    shuffle_partition_count,
)

# A SearchFn returns each query's top-k pairs in one shard. A SearchFactory builds one from the shard's passages.
SearchFn = Callable[[pa.Table, int], Pairs]
SearchFactory = Callable[[pa.Table], SearchFn]

MAX_BROADCAST_QUERIES = 4096
SHARD_PASSAGES = 1 << 14
SHARDS_PER_SORT = 4
SORTS_PER_STRIPE = 16
STEP_QUERIES = 1 << 10
MIN_BLOCK_QUERIES = 1 << 9
MAX_BLOCK_QUERIES = 1 << 14
TASKS_PER_CORE = 4

QUERY_FIELDS = ["query_id", "strategy", "depth"]
MATCH_SCHEMA = "query_id bigint, strategy string, depth int, chunk_id string, doc_id string, score double"


def _limit_duplicates(table: pa.Table, limit: int) -> pa.Table:
    """Keep the first ``limit`` rows per fingerprint, preserving row order."""
    fingerprints = table["fingerprint"].to_numpy()
    return table.take(
        np.sort(
            top_k_per_group(
                fingerprints, np.argsort(fingerprints, kind="stable"), limit
            )
        )
    ).combine_chunks()


def _split_by_collection(table: pa.Table) -> Iterator[tuple[str, pa.Table]]:
    encoded = table["collection"].combine_chunks().dictionary_encode()
    for code, row_indices in group_indices_by_value(encoded.indices.to_numpy()).items():
        yield encoded.dictionary[code].as_py(), table.take(row_indices)


def _search_shard(
    queries: pa.Table, passages: pa.Table, search_factory: SearchFactory
) -> pa.Table:
    distinct_queries = _limit_duplicates(queries, 1)
    indices_by_depth = group_indices_by_value(distinct_queries["depth"].to_numpy())
    passages = _limit_duplicates(
        passages.sort_by("chunk_id"), max(indices_by_depth, default=0)
    )
    results = []
    if passages.num_rows:
        search = search_factory(passages)
        for depth, query_indices in indices_by_depth.items():
            pairs = search(
                distinct_queries.take(query_indices), min(depth, passages.num_rows)
            )
            results.append(pairs._replace(rows=query_indices[pairs.rows]))
    rows, columns, scores = Pairs.concatenate(results)
    passage_ids = {
        name: passages[name].take(columns) for name in ("chunk_id", "doc_id")
    }
    matches = pa.table(
        {
            "fingerprint": distinct_queries["fingerprint"].take(rows),
            **passage_ids,
            "score": scores,
        }
    )
    joined = matches.join(
        queries.select(["fingerprint", *QUERY_FIELDS]), "fingerprint", use_threads=False
    )
    return joined.select([*QUERY_FIELDS, *passage_ids, "score"])


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered = []
    for batch in batches:
        buffered.append(batch)
        while sum(map(len, buffered)) >= SHARD_PASSAGES:
            table = pa.Table.from_batches(buffered)
            yield table.slice(0, SHARD_PASSAGES)
            buffered = table.slice(SHARD_PASSAGES).to_batches()
    if any(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def _broadcast_search(
    queries: pa.Table, passages: DataFrame, search_factory: SearchFactory
) -> DataFrame:
    broadcast_queries = passages.sparkSession.sparkContext.broadcast(queries)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries_by_collection = dict(_split_by_collection(broadcast_queries.value))
        for shard in _iter_shards(batches):
            for collection, collection_passages in _split_by_collection(shard):
                if collection in queries_by_collection:
                    yield from _search_shard(
                        queries_by_collection[collection],
                        collection_passages,
                        search_factory,
                    ).to_batches()

    # Each task emits one top-k list per query, so the merge scales with cluster size rather than data volume.
    return passages.coalesce(
        TASKS_PER_CORE * shuffle_partition_count(passages)
    ).mapInArrow(search_partition, MATCH_SCHEMA)


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _partition_shards(passages: DataFrame) -> DataFrame:
    """Return (collection, serialized shard) rows sorted by collection and chunk_id, with one stripe per partition."""

    def serialize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for collection, shard in chain.from_iterable(
            map(_split_by_collection, _iter_shards(batches))
        ):
            yield pa.record_batch(
                {
                    "collection": [collection],
                    "shard": [_serialize_table(shard.drop_columns("collection"))],
                }
            )

    sort_keys = ["collection", "chunk_id"]
    num_sort_partitions = (
        math.ceil(passages.count() / (SHARDS_PER_SORT * SHARD_PASSAGES)) or 1
    )
    num_stripes = math.ceil(num_sort_partitions / SORTS_PER_STRIPE)
    stripe_id = (F.spark_partition_id() / num_sort_partitions * num_stripes).cast("int")
    shards = (
        passages.repartitionByRange(num_sort_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(serialize_shards, "collection string, shard binary")
        .withColumns({"stripe": stripe_id, "place": F.monotonically_increasing_id()})
    )
    return materialize(
        shards.repartitionById(num_stripes, "stripe")
        .sortWithinPartitions("place")
        .drop("stripe", "place")
    )


def _blocks(queries: DataFrame, num_stripes: int) -> DataFrame:
    """Serialize queries into one block per partition, listing the few collections it searches in ``wanted``."""

    def serialize_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            block = pa.Table.from_batches(buffered)
            yield pa.record_batch(
                {
                    "wanted": [block["collection"].unique().to_pylist()],
                    "block": [_serialize_table(block)],
                }
            )

    num_queries = queries.count()
    num_blocks = math.ceil(
        max(
            num_queries / MAX_BLOCK_QUERIES,
            min(
                num_queries / MIN_BLOCK_QUERIES, get_parallelism(queries) / num_stripes
            ),
        )
    )
    partitioned = queries.repartitionByRange(num_blocks or 1, "collection", "query_id")
    return materialize(
        partitioned.mapInArrow(serialize_block, "wanted array<string>, block binary")
    )


def _search_shard_partition(
    queries: pa.Table, shards: Iterator[pa.Table], search_factory: SearchFactory
) -> Iterator[pa.Table]:
    """Yield each query's top-k passages across ``shards``, which must be sorted by chunk_id."""
    indices_by_depth = group_indices_by_value(queries["depth"].to_numpy())
    query_batches = [
        (queries.take(query_indices[start : start + STEP_QUERIES]), depth)
        for depth, query_indices in indices_by_depth.items()
        for start in range(0, len(query_indices), STEP_QUERIES)
    ]
    top_pairs = [Pairs.concatenate([])] * len(query_batches)
    passage_ids = []
    for shard in shards:
        shard = _limit_duplicates(shard, max(indices_by_depth))
        search = search_factory(shard)
        offset = sum(map(len, passage_ids))
        for i, (query_batch, depth) in enumerate(query_batches):
            pairs = search(query_batch, min(depth, shard.num_rows))
            top_pairs[i] = top_pairs[i].merge(
                pairs._replace(columns=pairs.columns + offset), depth
            )
        passage_ids.append(shard.select(["chunk_id", "doc_id"]))
        del search, shard
    passage_ids = pa.concat_tables(passage_ids).combine_chunks()
    for (query_batch, _), (rows, columns, scores) in zip(
        query_batches, top_pairs, strict=True
    ):
        arrays = [
            *query_batch.select(QUERY_FIELDS).take(rows).columns,
            *passage_ids.take(columns).columns,
            scores,
        ]
        yield pa.table(arrays, [*QUERY_FIELDS, *passage_ids.column_names, "score"])


def _tiled_search(
    queries: DataFrame, passages: DataFrame, search_factory: SearchFactory
) -> DataFrame:
    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries_by_collection = {}

        def deserialize_shards() -> Iterator[tuple[str, pa.Table]]:
            for batch in batches:
                if not queries_by_collection:
                    queries_by_collection.update(
                        _split_by_collection(
                            _deserialize_table(batch["block"][0].as_py())
                        )
                    )
                for collection, shard in zip(
                    batch["collection"].to_pylist(), batch["shard"], strict=True
                ):
                    yield collection, _deserialize_table(shard.as_py())

        for collection, group in groupby(deserialize_shards(), lambda pair: pair[0]):
            for matches in _search_shard_partition(
                queries_by_collection[collection],
                (shard for _, shard in group),
                search_factory,
            ):
                yield from matches.to_batches()

    stripes = _partition_shards(passages)
    blocks = _blocks(queries, max(stripes.rdd.getNumPartitions(), 1))
    # The Cartesian join runs one task per (stripe, block) pair and reads the materialized partitions without a shuffle.
    tiles = stripes.hint("shuffle_replicate_nl").join(
        blocks, F.array_contains("wanted", F.col("collection"))
    )
    return tiles.drop("wanted").mapInArrow(search_tile, MATCH_SCHEMA)


def _ranked(matches: DataFrame, deepest: int) -> DataFrame:
    order_by = [tie_key(F.col("score")).desc(), F.col("chunk_id")]
    return top_n_per_group(matches, ["query_id", "strategy"], order_by, deepest).where(
        F.col("rank") <= F.col("depth")
    )


def find_top_matches(
    queries: DataFrame,
    passages: DataFrame,
    search_factory: SearchFactory,
    match_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each query's top ``depth`` passages as (query_id, strategy, rank, chunk_id, doc_id, score).

    ``queries`` must have query_id, strategy and depth; ``passages`` must have strategy, chunk_id and doc_id.
    Both also need the columns that ``search_factory`` reads. A query only searches passages with the same
    strategy and ``match_columns`` values. Scores equal to nine decimal places tie, and the smaller chunk_id ranks first.
    """

    def add_collection_and_fingerprint(df: DataFrame) -> DataFrame:
        content_columns = [
            name
            for name in df.columns
            if name not in ("query_id", "chunk_id", "doc_id")
        ]
        return df.withColumns(
            {
                "collection": F.to_json(F.struct("strategy", *match_columns)),
                "fingerprint": F.xxhash64(*content_columns),
            }
        )

    casts = {
        "query_id": F.col("query_id").cast("bigint"),
        "depth": F.col("depth").cast("int"),
    }
    queries = add_collection_and_fingerprint(
        queries.where(F.col("depth") > 0).withColumns(casts)
    )
    passages = add_collection_and_fingerprint(passages).drop("strategy", *match_columns)
    collected_queries = collect_arrow_if_small(queries, MAX_BROADCAST_QUERIES)
    result_columns = ("strategy", "rank", "chunk_id", "doc_id", "score")
    if collected_queries is not None:
        matches = _broadcast_search(collected_queries, passages, search_factory)
        return _ranked(matches, pc.max(collected_queries["depth"]).as_py() or 1).select(
            "query_id", *result_columns
        )
    queries = materialize(queries)
    distinct_queries = materialize(
        queries.withColumn("query_id", F.col("fingerprint")).distinct()
    )
    max_depth = distinct_queries.agg(F.max("depth")).first()[0]
    top_matches = _ranked(
        _tiled_search(distinct_queries, passages, search_factory), max_depth
    ).withColumnRenamed("query_id", "fingerprint")
    matches = look_up(
        queries.select("query_id", "fingerprint"),
        top_matches,
        ["fingerprint"],
        ["query_id"],
        "inner",
    )
    # A query may search several collections, so rank again to merge their results.
    return _ranked(matches, max_depth).select("query_id", *result_columns)
