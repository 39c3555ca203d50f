"""Approximate nearest neighbor search using a centroid tree over quantized vectors, with exact reranking.

Each query is routed through the tree to its nearest regions and scans the codes of a few leaves in each. Only its
shortlist, slightly longer than the result, is joined to the full-precision vectors. ``probes`` controls how much is
scanned: that many leaves in the nearest region, half as many in the second, a third in the third, and so on until too
few remain to justify a visit. ``index_audit`` measures how many probes each strategy needs, and the index stores that
setting.
"""

import math
import uuid
from dataclasses import asdict, dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from siftmill.functions.columns import typed_literal, isin_with_pushdown
from siftmill.functions.vectors import (
    EMBEDDING_DIM,
    cosine_similarity,
    to_normalized_matrix,
    is_valid_vector,
)
from siftmill.operators.groups import look_up, top_n_per_group
from siftmill.operators.retrieval import sharding
from siftmill.operators.retrieval.centroid_tree import MAX_REGIONS, CentroidTree
from siftmill.operators.retrieval.search_store import MAX_STRATEGIES
from siftmill.operators.retrieval.vector_codes import (
    LEAF_SCHEMA,
    QuantizedShard,
    encode_leaves,
    leaf_count,
)
from siftmill.runtime import (
    collect_bounded,
    run_concurrently,
    materialize,
    get_parallelism,
    shuffle_partition_count,
    create_local_df,
)
from siftmill.sources.files import read_json, read_state, write_json
from siftmill.sources.outputs import load, save

MANIFEST_FILE = "cluster_index.json"
REGIONS_PER_SHARD = 4
MIN_LEAVES_PER_VISIT = 4
SEARCH_COLUMNS = ["query_id", "strategy", "probes"]
CANDIDATES_SCHEMA = """
    query_id bigint, strategy string, probes bigint, depth int,
    key bigint, lower double, upper double, compared bigint"""


@dataclass(frozen=True)
class ClusteringConfig:
    """Clustering parameters for building an index.

    Regions hold about ``region_size`` vectors, and a shard of n vectors has ``leaf_factor`` * sqrt(n) leaves.
    Each k-means runs for ``passes`` iterations. The index is deterministic regardless of input partitioning.
    """

    region_size: int = 1 << 14
    leaf_factor: float = 4.0
    passes: int = 8


@dataclass(frozen=True)
class Manifest:
    """Points to the active ``build``. Written last, so an interrupted rebuild leaves the previous index intact.

    ``sizes`` is the passage count per strategy and ``shards`` the shard count per region. ``exhaustive`` is the probe
    count that makes a search exact. ``audits`` holds each strategy's probe count and its measured recall and cost.
    """

    build: str
    dimension: int
    height: int
    sizes: dict[str, int]
    shards: list[int]
    exhaustive: int
    audits: dict[str, dict] = field(default_factory=dict)


def _encode(
    assigned: DataFrame, shard_counts: list[int], clustering: ClusteringConfig
) -> DataFrame:
    """Quantize the vectors of each region and shard into ``LEAF_SCHEMA`` rows."""

    def encode_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("key")
        vectors = to_normalized_matrix(shard["embedding"])
        leaves = encode_leaves(
            shard["key"].to_numpy(), vectors, clustering.leaf_factor, clustering.passes
        )
        for name in ("region", "shard"):
            leaves = leaves.append_column(name, shard[name][: len(leaves)])
        return leaves

    shard_id = F.pmod(
        F.xxhash64("key"),
        typed_literal(shard_counts, "array<bigint>")[F.col("region").cast("int")],
    )
    num_tasks = max(
        min(
            sum(shard_counts),
            sharding.TASKS_PER_CORE * shuffle_partition_count(assigned),
        ),
        1,
    )
    sharded = assigned.withColumn("shard", shard_id).withColumn(
        "task", (F.col("region") + F.col("shard")).cast("int")
    )
    grouped = sharded.repartitionById(num_tasks, "task").groupBy(
        "task", "region", "shard"
    )
    return grouped.applyInArrow(
        encode_shard,
        from_arrow_schema(LEAF_SCHEMA).add("region", "long").add("shard", "long"),
    )


def _scan_tile(visits: pa.Table, leaves: pa.Table) -> pa.Table:
    """Scan one shard for a block of queries and return ``CANDIDATES_SCHEMA`` rows.

    ``compared`` holds the number of codes compared on each query's first row and 0 on the rest, so it can be summed.
    """
    if not len(visits) or not len(leaves):
        return pa.table({})
    shard = QuantizedShard(leaves)
    vectors = to_normalized_matrix(visits["embedding"]).astype(np.float32)
    leaves_to_probe = -(-visits["probes"].to_numpy() // visits["nearness"].to_numpy())
    (rows, columns, estimates), compared = shard.shortlist(
        vectors, leaves_to_probe, visits["depth"].to_numpy()
    )
    errors = shard.errors[columns]
    row_counts = np.zeros(len(rows), np.int64)
    query_indices, first_rows = np.unique(rows, return_index=True)
    row_counts[first_rows] = compared[query_indices]
    candidates = {
        "key": shard.keys[columns],
        "lower": estimates - errors,
        "upper": estimates + errors,
    }
    return pa.table(
        {name: visits[name].take(rows) for name in (*SEARCH_COLUMNS, "depth")}
        | candidates
        | {"compared": row_counts}
    )


def _prune_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose upper bound can reach their search's top ``depth``, and sum ``compared`` across shards."""
    search_window = Window.partitionBy(*SEARCH_COLUMNS)
    is_top_k = F.row_number().over(search_window.orderBy(F.desc("lower"))) <= F.col(
        "depth"
    )
    aggregates = {
        "floor": F.min("floor").over(search_window),
        "compared": F.sum("compared").over(search_window),
    }
    repartitioned = candidates.repartition(
        shuffle_partition_count(candidates), *SEARCH_COLUMNS
    )
    with_threshold = repartitioned.withColumn(
        "floor", F.when(is_top_k, F.col("lower"))
    ).withColumns(aggregates)
    return with_threshold.where(F.col("upper") >= F.col("floor")).select(
        *SEARCH_COLUMNS, "depth", "key", "compared"
    )


@dataclass(frozen=True)
class ClusterIndex:
    """A persisted vector index.

    Identical vectors within a strategy share a ``key`` and are encoded once, so duplicates do not inflate any leaf.
    """

    folder: str
    manifest: Manifest
    tree: CentroidTree
    leaves: DataFrame
    passages: DataFrame

    @classmethod
    def build(
        cls,
        passages: DataFrame,
        folder: str,
        clustering: ClusteringConfig = ClusteringConfig(),
        dimension: int = EMBEDDING_DIM,
    ) -> "ClusterIndex":
        """Index the passages with valid embeddings and save to ``folder``. Search is exhaustive until audited."""
        spark = passages.sparkSession
        build_dir = f"cluster_index/{uuid.uuid4().hex}"
        valid = passages.where(is_valid_vector(F.col("embedding"), dimension))
        key = F.xxhash64("strategy", "embedding").alias("key")
        keyed = valid.select("strategy", key, "chunk_id", "doc_id", "embedding")
        deduped = keyed.groupBy("strategy", "key").agg(
            F.first("embedding").alias("embedding"), F.count("*").alias("n")
        )
        saved_passages, points = run_concurrently(
            spark,
            lambda: save(keyed, f"{folder}/{build_dir}/passages"),
            lambda: materialize(deduped),
        )
        counts_df = points.groupBy("strategy").agg(
            F.count("*").alias("points"), F.sum("n").alias("passages")
        )
        counts = sorted(collect_bounded(counts_df, MAX_STRATEGIES, "strategies"))
        distinct_counts = {row.strategy: row.points for row in counts}
        tree, region_sizes = CentroidTree.fit(
            points, distinct_counts, clustering.region_size, clustering.passes
        )
        tree.save(f"{folder}/{build_dir}/tree")
        shard_counts = [
            math.ceil(size / (REGIONS_PER_SHARD * clustering.region_size)) or 1
            for size in region_sizes
        ]
        leaves = save(
            _encode(tree.file(points), shard_counts, clustering),
            f"{folder}/{build_dir}/leaves",
        )
        max_leaves = max(
            leaf_count(max(region_sizes, default=0), clustering.leaf_factor),
            MIN_LEAVES_PER_VISIT,
        )
        sizes = {row.strategy: row.passages for row in counts}
        manifest = Manifest(
            build_dir,
            dimension,
            len(tree.levels),
            sizes,
            shard_counts,
            tree.region_count * max_leaves,
        )
        return cls(folder, manifest, tree, leaves, saved_passages).with_audits({})

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        return bool(read_state(spark, f"{folder}/{MANIFEST_FILE}"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ClusterIndex":
        manifest = Manifest(**read_json(spark, f"{folder}/{MANIFEST_FILE}"))
        build_dir = f"{folder}/{manifest.build}"
        tree = CentroidTree.load(
            spark, f"{build_dir}/tree", list(manifest.sizes), manifest.height
        )
        return cls(
            folder,
            manifest,
            tree,
            load(spark, f"{build_dir}/leaves"),
            load(spark, f"{build_dir}/passages"),
        )

    def with_audits(self, audits: dict[str, dict]) -> "ClusterIndex":
        """Merge ``audits`` into the saved manifest. Unaudited strategies get null recall and exhaustive probes."""
        default_audit = {"probes": self.manifest.exhaustive, "queries": 0}
        default_audit |= dict.fromkeys(("recall", "compared_share", "scored_share"))
        existing_audits = (
            dict.fromkeys(self.manifest.sizes, default_audit) | self.manifest.audits
        )
        manifest = replace(self.manifest, audits=existing_audits | audits)
        write_json(self.tree.spark, f"{self.folder}/{MANIFEST_FILE}", asdict(manifest))
        return replace(self, manifest=manifest)

    def search(self, queries: DataFrame) -> DataFrame:
        """Rank the nearest passages for queries of (query_id, strategy, depth, embedding).

        Each query uses its strategy's audited probe count, scaled up proportionally if its depth exceeds the audit's.
        Negative cosine scores are clamped to 0.
        """
        audit = typed_literal(
            self.manifest.audits, "map<string, struct<probes bigint, depth int>>"
        )[F.col("strategy")]
        probes = F.ceil(
            audit["probes"] * F.greatest(F.col("depth") / audit["depth"], F.lit(1))
        )
        hits = self.probe(queries, F.least(probes, F.lit(self.manifest.exhaustive)))
        clamped_score = F.greatest("score", F.lit(0.0)).alias("score")
        return hits.select(
            "query_id", "strategy", "rank", "chunk_id", "doc_id", clamped_score
        )

    def probe(self, queries: DataFrame, probes: Column) -> DataFrame:
        """Like ``search``, but with explicit ``probes`` and unclamped cosine scores.

        Each row also reports how many codes its search ``compared`` and how many passages it ``scored`` exactly.
        """
        valid = queries.where(
            is_valid_vector(F.col("embedding"), self.manifest.dimension)
            & (F.col("depth") > 0)
        )
        casts = {
            "query_id": F.col("query_id").cast("bigint"),
            "probes": probes.cast("bigint"),
        }
        searches = valid.withColumns(casts).select(
            *SEARCH_COLUMNS, F.col("depth").cast("int"), "embedding"
        )
        visits = materialize(
            self.tree.route(
                searches.withColumn(
                    "beam", F.ceil(F.col("probes") / MIN_LEAVES_PER_VISIT)
                )
            )
        )
        by_region = visits.groupBy("region").agg(
            F.count("*").alias("visits"), F.max("depth").alias("depth")
        )
        regions = sorted(collect_bounded(by_region, MAX_REGIONS, "regions"))
        shortlist = materialize(
            _prune_candidates(
                self._scan(visits, {row.region: row.visits for row in regions})
            )
        )

        max_depth = max((row.depth for row in regions), default=1)
        passages_by_key = top_n_per_group(
            self.passages, ["strategy", "key"], [F.col("chunk_id")], max_depth
        )
        pairs = look_up(
            shortlist, passages_by_key, ["strategy", "key"], SEARCH_COLUMNS, "inner"
        ).where(F.col("rank") <= F.col("depth"))
        query_vectors = visits.where("nearness = 1").select(
            *SEARCH_COLUMNS, F.col("embedding").alias("query")
        )
        search_window = Window.partitionBy(*SEARCH_COLUMNS)
        score = cosine_similarity(F.col("query"), F.col("embedding")).alias("score")
        joined = pairs.repartition(
            shuffle_partition_count(pairs), *SEARCH_COLUMNS
        ).join(query_vectors, SEARCH_COLUMNS)
        scored = joined.select(
            *SEARCH_COLUMNS, "depth", "compared", "chunk_id", "doc_id", score
        )
        rank = F.row_number().over(search_window.orderBy(F.desc("score"), "chunk_id"))
        ranked = scored.withColumns(
            {"rank": rank, "scored": F.count("*").over(search_window)}
        )
        return ranked.where(F.col("rank") <= F.col("depth")).drop("depth")

    def _scan(self, visits: DataFrame, visit_counts: dict[int, int]) -> DataFrame:
        """Cogroup each shard of a visited region with each block of its queries. Other regions are not read."""
        shard_counts = self.manifest.shards
        grid = []
        num_tiles = 0
        cores_per_shard = get_parallelism(visits) / max(
            sum(shard_counts[region] for region in visit_counts), 1
        )
        for region, count in visit_counts.items():
            parallel_blocks = min(count / sharding.MIN_BLOCK_QUERIES, cores_per_shard)
            blocks = math.ceil(max(count / sharding.MAX_BLOCK_QUERIES, parallel_blocks))
            grid.append(
                {
                    "region": region,
                    "shards": shard_counts[region],
                    "blocks": blocks,
                    "first_tile": num_tiles,
                }
            )
            num_tiles += shard_counts[region] * blocks
        num_tasks = max(
            min(num_tiles, sharding.TASKS_PER_CORE * shuffle_partition_count(visits)), 1
        )

        def group_by_tile(df: DataFrame, shard: Column, block: Column) -> GroupedData:
            grid_df = create_local_df(
                df.sparkSession,
                grid,
                "region bigint, shards int, blocks int, first_tile int",
            )
            assigned = (
                df.join(F.broadcast(grid_df), "region")
                .withColumn("shard", shard)
                .withColumn("block", block)
            )
            tile = (
                F.col("first_tile") + F.col("shard") * F.col("blocks") + F.col("block")
            )
            return (
                assigned.withColumn("tile", tile.cast("int"))
                .repartitionById(num_tasks, "tile")
                .groupBy("tile")
            )

        def explode_range(count_col: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

        blocks = group_by_tile(
            visits,
            explode_range("shards"),
            F.pmod(F.xxhash64(*SEARCH_COLUMNS), "blocks"),
        )
        leaf_groups = group_by_tile(
            self.leaves.where(isin_with_pushdown("region", visit_counts)),
            F.col("shard"),
            explode_range("blocks"),
        )
        return blocks.cogroup(leaf_groups).applyInArrow(_scan_tile, CANDIDATES_SCHEMA)
