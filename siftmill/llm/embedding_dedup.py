"""Near-duplicate embedding detection using range search on a robust-pruned flat graph.

1. Deduplicate identical vectors into nodes and partition the nodes into overlapping cluster shards.
2. Build a graph per shard, then merge each node's adjacency lists across shards.
3. Search each node's nearby shards, starting from the medoids, and verify every match in double precision.
4. Audit recall by brute force. Retry labels below the target with a wider search, then fall back to exact search.

Links are counted and merged into components within each task, so dense clusters are never expanded into pair rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from siftmill.functions.columns import finite_or_null
from siftmill.llm import flat_graph
from siftmill.llm.components import connected_components
from siftmill.llm.joins import (
    apply_in_blocks,
    explode_block_ids,
    broadcast_or_salted_join,
    salted_join,
)
from siftmill.llm.sharing import interim_store, settle
from siftmill.llm.texts import sizes_to_offsets, lookup_sorted
from siftmill.llm.vector_shards import (
    HOME,
    VISITOR,
    decode_vectors,
    build_overlapping_shards,
    normalize_rows,
)
from siftmill.operators.groups import look_up
from siftmill.runtime import materialize, shuffle_partition_count

FLOAT32_TOLERANCE = 1e-4
MAX_WIDENINGS = 3
MIN_EXPANDED_REACH = 0.5
# If the audit covers fewer than AUDITED_GROUPS linked groups, redraw the extra sample up to MAX_AUDIT_GROWTH times larger.
AUDITED_GROUPS, MAX_AUDIT_GROWTH = 200, 16
AUDIT_SAMPLE_MODULUS = 100
EXACT_TILE_ROWS = 1 << 14
MIN_SHARD_SIZE = 16
# A shard is replicated to each of its query blocks, so blocks are several times the shard size to amortize the cost.
QUERIES_PER_SHARD_ROW = 4
REPLICAS_PER_WAVE = 2
QUERY_COLUMNS = ["node", "weight", "home", "vector"]
SEARCH_RESULT_SCHEMA = pa.schema(
    {"node": pa.int64(), "links": pa.int64(), "partner": pa.int64()}
)


@dataclass(frozen=True)
class GraphSearchConfig:
    """Similarity threshold and settings for graph construction, search and the recall audit.

    No setting caps the number of links per vector. The audit queries every vector whose id is divisible by 100,
    plus an extra sample of about ``audit_queries`` vectors.
    """

    min_cosine: float = 0.93
    shard_size: int = 2048
    degree: int = 16
    alpha: float = 1.2
    medoids: int = 8
    beam: int = 8
    reach: float = 1.0
    audit_queries: int = 1000
    min_recall: float = 0.95

    def __post_init__(self):
        if self.shard_size < MIN_SHARD_SIZE or not 0 < self.min_cosine < 1:
            raise ValueError(
                f"Shards hold at least {MIN_SHARD_SIZE} vectors, and min_cosine lies between 0 and 1."
            )


def _build_neighbour_graph(
    assignments: DataFrame, settings: GraphSearchConfig
) -> DataFrame:
    """Return one row per node with its ``home`` cell, ``places`` (cell, role, is_medoid) and merged ``neighbours``."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        vectors = normalize_rows(decode_vectors(shard["vector"])).astype(np.float32)
        adjacency = flat_graph.build_graph(vectors, settings.degree, settings.alpha)
        targets = shard["node"].to_numpy()[flat_graph.nonzero_indices(adjacency)[1]]
        neighbours = pa.ListArray.from_arrays(
            pa.array(sizes_to_offsets(adjacency.sum(axis=1)), pa.int32()), targets
        )
        is_medoid = np.isin(
            np.arange(len(shard)), flat_graph.medoids(vectors, settings.medoids)
        )
        shard_graph = shard.select(["cell", "node", "role"]).append_column(
            "neighbours", neighbours
        )
        return shard_graph.append_column("is_medoid", pa.array(is_medoid))

    indexed = assignments.where(F.col("role") != VISITOR).withColumn(
        "draw", F.xxhash64("draw", "cell")
    )
    schema = "cell bigint, node bigint, role int, neighbours array<bigint>, is_medoid boolean"
    shard_graphs = (
        indexed.repartition(shuffle_partition_count(assignments), "cell")
        .groupBy("cell")
        .applyInArrow(build_shard_graph, schema)
    )
    visitors = assignments.where(F.col("role") == VISITOR).select(
        "cell", "node", "role"
    )
    by_node = shard_graphs.unionByName(visitors, allowMissingColumns=True).groupBy(
        "node"
    )
    return by_node.agg(
        F.max(F.when(F.col("role") == HOME, F.col("cell"))).alias("home"),
        F.collect_list(F.struct("cell", "role", "is_medoid")).alias("places"),
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"),
    )


def _explode_lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent row index and value of every element in a list column."""
    lists = column.combine_chunks()
    return pc.list_parent_indices(lists).to_numpy(), lists.flatten().to_numpy()


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply union-find to the given pairs in place, pointing every entry at the smallest index in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left, right = left[disjoint], right[disjoint]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(compressed := roots[roots], roots):
            roots[:] = compressed


def _iter_verified_matches(
    queries: pa.Table, shard: pa.Table, settings: GraphSearchConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of matching (query, shard) row indices, considering only shard rows with the ``HOME`` role."""
    nodes = shard["node"].to_numpy()
    exact_vectors = normalize_rows(decode_vectors(shard["vector"]))
    query_ids = queries["node"].to_numpy()
    vectors = exact_vectors.astype(np.float32)
    exact_queries = normalize_rows(decode_vectors(queries["vector"]))
    sources, neighbours = _explode_lists(shard["neighbours"])
    targets, in_shard = lookup_sorted(nodes, neighbours)
    adjacency = flat_graph.pack_adjacency(
        len(nodes), sources[in_shard], targets[in_shard]
    )
    is_home = shard["role"].to_numpy() == HOME
    is_medoid = shard["is_medoid"].to_numpy()
    radius = 1 - settings.min_cosine + FLOAT32_TOLERANCE
    for start in range(0, len(queries), flat_graph.BLOCK_ROWS):
        batch = slice(start, start + flat_graph.BLOCK_ROWS)
        is_self = query_ids[batch, None] == nodes
        batch_vectors = exact_queries[batch]
        entry_points = is_medoid | is_self
        distances = flat_graph.range_search(
            vectors,
            adjacency,
            batch_vectors.astype(np.float32),
            entry_points,
            radius,
            settings.beam,
        )
        query_rows, shard_rows = flat_graph.nonzero_indices(
            (distances <= radius) & is_home & ~is_self
        )
        verified = (
            flat_graph.paired_dot_products(
                batch_vectors, query_rows, exact_vectors, shard_rows
            )
            >= settings.min_cosine
        )
        yield start + query_rows[verified], shard_rows[verified]


def _attach_query_vectors(queries: pa.Table, shard: pa.Table) -> pa.Table:
    """Fill in missing query vectors from the shard. Only ``VISITOR`` queries carry their own vectors."""
    visitors = queries.filter(pc.is_valid(queries["vector"]))
    indexed = shard.filter(pc.is_in(shard["node"], queries["node"].combine_chunks()))
    return pa.concat_tables(
        [table.select(QUERY_COLUMNS) for table in (indexed, visitors)],
        promote_options="default",
    )


def _search_shard(
    queries: pa.Table, shard: pa.Table, settings: GraphSearchConfig
) -> pa.Table:
    """Search a shard with one query block, returning each node's link count and local component root (``partner``).

    Two nodes may each query the other's home shard. In that case only the search from the smaller node id records
    the link, so it is counted exactly once for each endpoint.
    """
    shard = shard.sort_by("node")
    queries = _attach_query_vectors(queries, shard)
    endpoint_ids = [table["node"].to_numpy() for table in (queries, shard)]
    nodes, node_index = np.unique(np.concatenate(endpoint_ids), return_inverse=True)
    home_cells, home_index = np.unique(queries["home"].to_numpy(), return_inverse=True)
    visit_rows, cells = _explode_lists(shard["visits"])
    cell_index, is_home = lookup_sorted(home_cells, cells)
    visits_home = np.zeros((len(shard), len(home_cells)), np.bool_)
    visits_home[visit_rows[is_home], cell_index[is_home]] = True
    weights = np.zeros(len(nodes), np.int64)
    links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    weights[node_index] = np.concatenate(
        [table["weight"].to_numpy() for table in (queries, shard)]
    )
    for query_rows, shard_rows in _iter_verified_matches(queries, shard, settings):
        owned = (
            endpoint_ids[0][query_rows] < endpoint_ids[1][shard_rows]
        ) | ~visits_home[shard_rows, home_index[query_rows]]
        left = node_index[query_rows[owned]]
        right = node_index[len(queries) + shard_rows[owned]]
        np.add.at(links, left, weights[right])
        np.add.at(links, right, weights[left])
        _union_pairs(roots, left, right)
    return pa.table([nodes, links, nodes[roots]], SEARCH_RESULT_SCHEMA).filter(
        links > 0
    )


def _search_cells(places: DataFrame, settings: GraphSearchConfig) -> DataFrame:
    """Search the cells in ``places``, which has one row per node-to-cell assignment."""
    is_visitor = F.col("role") == VISITOR
    queries = places.withColumn("vector", F.when(is_visitor, F.col("vector"))).select(
        "cell", *QUERY_COLUMNS
    )
    search = partial(_search_shard, settings=settings)
    schema = from_arrow_schema(SEARCH_RESULT_SCHEMA)
    block_size = QUERIES_PER_SHARD_ROW * settings.shard_size
    return settle(
        apply_in_blocks(
            queries,
            places.where(~is_visitor),
            "cell",
            "node",
            block_size,
            search,
            schema,
        )
    )


def _search(nodes: DataFrame, settings: GraphSearchConfig) -> DataFrame:
    """Build the graph and search it for all nodes. Each exact vector is stored once and replicated only for search.

    Cells are searched in waves, each of which releases its shuffle files. This limits disk usage to about
    ``REPLICAS_PER_WAVE`` copies of a vector at a time, even when deep splits assign it to many cells.
    """
    spark = nodes.sparkSession
    distance = math.sqrt(2 - 2 * settings.min_cosine)
    with interim_store(spark) as store_graph:
        with interim_store(spark) as store_adjacency:
            with interim_store(spark) as store_shards:
                assignments = build_overlapping_shards(
                    nodes, settings.shard_size, distance, settings.reach, store_shards
                )
                adjacency = store_adjacency(
                    _build_neighbour_graph(assignments, settings)
                )
            graph = store_graph(nodes.drop("cell").join(adjacency, "node"))
        places = graph.select(
            *QUERY_COLUMNS,
            "neighbours",
            F.col("places.cell").alias("visits"),
            F.inline("places"),
        )
        num_waves = (
            graph.agg(F.ceil(F.avg(F.size("places")) / REPLICAS_PER_WAVE)).first()[0]
            or 1
        )
        results = [
            _search_cells(
                places.where(F.pmod("cell", F.lit(num_waves)) == wave), settings
            )
            for wave in range(num_waves)
        ]
        return reduce(DataFrame.unionByName, results)


def _brute_force_tile(
    rows: pa.Table, queries: pa.Table, min_cosine: float, connect: bool
) -> pa.Table:
    """Compare all pairs across two blocks, returning query link counts and, with ``connect``, local component roots."""
    query_vectors, row_vectors = (
        normalize_rows(decode_vectors(table["vector"])) for table in (queries, rows)
    )
    nodes, node_index = np.unique(
        np.append(queries["node"].to_numpy(), rows["node"].to_numpy()),
        return_inverse=True,
    )
    (query_index, row_index), weights = (
        np.split(node_index, [len(queries)]),
        rows["weight"].to_numpy(),
    )
    links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for start in range(0, len(queries), flat_graph.BLOCK_ROWS):
        batch = slice(start, start + flat_graph.BLOCK_ROWS)
        left, right = flat_graph.nonzero_indices(
            (query_vectors[batch] @ row_vectors.T >= min_cosine)
            & (query_index[batch, None] != row_index)
        )
        np.add.at(links, query_index[batch][left], weights[right])
        if connect:
            _union_pairs(roots, query_index[batch][left], row_index[right])
    return pa.table([nodes, links, nodes[roots]], SEARCH_RESULT_SCHEMA).filter(
        (links > 0) | (nodes[roots] != nodes)
    )


def _search_exactly(
    queries: DataFrame, nodes: DataFrame, settings: GraphSearchConfig, connect: bool
) -> DataFrame:
    """Compare each query with every node in its cell by brute force, using tiles of bounded size."""
    block_counts = queries.groupBy("cell").agg(
        F.ceil(F.count("*") / EXACT_TILE_ROWS).alias("blocks")
    )
    cell_stats = materialize(
        nodes.groupBy("cell").agg(F.count("*").alias("size")).join(block_counts, "cell")
    )

    def assign_tiles(rows: DataFrame, block_id: Column) -> DataFrame:
        with_block = broadcast_or_salted_join(
            rows, cell_stats, "cell", "node"
        ).withColumn("block", block_id)
        return with_block.select(
            F.xxhash64("cell", "block").alias("tile"), "node", "weight", "vector"
        )

    node_tiles = assign_tiles(nodes, explode_block_ids(F.col("blocks")))
    query_tiles = assign_tiles(queries, F.pmod(F.xxhash64("node"), "blocks"))
    compare = partial(
        _brute_force_tile, min_cosine=settings.min_cosine, connect=connect
    )
    return settle(
        apply_in_blocks(
            node_tiles,
            query_tiles,
            "tile",
            "node",
            EXACT_TILE_ROWS,
            compare,
            from_arrow_schema(SEARCH_RESULT_SCHEMA),
        )
    )


def _compute_ground_truth(
    nodes: DataFrame, share: float, settings: GraphSearchConfig
) -> DataFrame:
    """Return exact link counts (node, cell, expected) for audited nodes and a sampled fraction ``share`` of the rest.

    Nodes without links are omitted.
    """
    queries = nodes.where(
        F.col("is_audited") | (F.xxhash64("vector", "cell") / 2.0**64 + 0.5 <= share)
    )
    by_node = _search_exactly(queries, nodes, settings, connect=False).groupBy("node")
    return materialize(
        by_node.agg(F.sum("links").alias("expected")).join(
            queries.select("node", "cell"), "node"
        )
    )


def _group_weight() -> Column:
    """Weight an audited node by the inverse size of its group (itself plus its matches), so each group sums to one."""
    return 1 / (F.col("expected") + 1)


def _build_audit_sample(nodes: DataFrame, settings: GraphSearchConfig) -> DataFrame:
    """Compute the audit's ground truth, enlarging the sample if links are rare or concentrated in a few groups."""
    fraction = settings.audit_queries / max(nodes.count(), 1)
    ground_truth = _compute_ground_truth(nodes, fraction, settings)
    num_groups = ground_truth.agg(F.sum(_group_weight())).first()[0] or 0
    if num_groups >= AUDITED_GROUPS or not 0 < fraction < 1:
        return ground_truth
    return _compute_ground_truth(
        nodes,
        fraction
        * min(math.ceil(AUDITED_GROUPS / max(num_groups, 1)), MAX_AUDIT_GROWTH),
        settings,
    )


def _estimate_recall() -> Column:
    """Estimate recall on the audited nodes as the minimum of the per-node, per-group and per-link averages.

    A dense group is easy to find and may account for most links and linked nodes, but counts only once in the
    per-group average. The result is rounded so that it does not depend on floating-point summation order.
    """
    node_recall = F.coalesce("links", F.lit(0)) / F.col("expected")
    means = (
        F.sum(weight * node_recall) / F.sum(weight)
        for weight in (F.lit(1), _group_weight(), F.col("expected"))
    )
    return F.round(F.least(*means), 9).alias("recall")


def _search_with_recall_audit(
    nodes: DataFrame, settings: GraphSearchConfig
) -> tuple[DataFrame, float | None]:
    """Return the search results and their recall. Every link is verified, so counts alone reveal how many were missed.

    While overall recall is below the target, cells measured to meet it keep their results and the rest are retried.
    """
    ground_truth = _build_audit_sample(nodes, settings)
    pending = nodes.drop("is_audited")
    accepted_results = []

    def measure_recall(
        new_results: DataFrame,
    ) -> tuple[DataFrame, DataFrame, float | None]:
        results = reduce(DataFrame.unionByName, accepted_results, new_results)
        link_counts = ground_truth.join(
            results.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        return results, link_counts, link_counts.agg(_estimate_recall()).first()[0]

    for _ in range(MAX_WIDENINGS + 1):
        new_results = _search(pending, settings)
        results, link_counts, recall = measure_recall(new_results)
        if recall is None or recall >= settings.min_recall:
            return results, recall
        passing_cells = (
            link_counts.groupBy("cell")
            .agg(_estimate_recall())
            .where(F.col("recall") >= settings.min_recall)
        )
        with_recall = materialize(
            look_up(pending, passing_cells, ["cell"], ["node"], "left")
        )
        accepted_results.append(
            new_results.join(with_recall.where(F.isnotnull("recall")), "node", "semi")
        )
        pending = with_recall.where(F.isnull("recall")).drop("recall")
        settings = replace(
            settings,
            beam=2 * settings.beam,
            reach=max(2 * settings.reach, MIN_EXPANDED_REACH),
        )
    results, _, recall = measure_recall(
        _search_exactly(pending, pending, settings, connect=True)
    )
    return results, recall


def find_near_duplicate_vectors(
    embeddings: DataFrame, settings: GraphSearchConfig = GraphSearchConfig()
) -> DataFrame:
    """Return one row per vector: ``vec_id``, ``n_links``, ``component_id``, ``kept`` and the run's ``audited_recall``.

    Vectors with the same ``label`` and dimension are linked if their cosine similarity is at least ``min_cosine``.
    Each connected component is identified by its smallest id, and that vector is kept. Recall is null if no audited
    vector has links other than to exact duplicates.

    A row has no links if its label is null, or if its ``embedding`` is null, empty, all zeros or contains a null or
    non-finite value. Duplicate rows are linked like any other exact duplicates, and each produces an output row.
    Null ids sort last. Other columns are ignored. Empty input produces empty output.
    """
    vector = F.col("embedding")
    is_valid = F.forall(
        vector, lambda value: finite_or_null(value).isNotNull()
    ) & F.exists(vector, lambda value: value != 0)
    point = F.when(
        F.col("label").isNotNull() & is_valid, F.struct("label", vector.alias("vector"))
    )
    rows = embeddings.select("vec_id", point.alias("point"))
    digest = F.struct(
        F.xxhash64("point").alias("low"),
        F.xxhash64(F.size("point.vector"), "point").alias("high"),
    )
    rows = rows.withColumn("digest", F.when(F.col("point").isNotNull(), digest))
    has_point = F.isnotnull("digest")
    row_digests = materialize(rows.select("vec_id", "digest"))
    deduplicated = (
        rows.where(has_point)
        .groupBy("digest")
        .agg(
            *(
                F.count("*").alias("weight"),
                F.min("vec_id").alias("first"),
                F.first("point").alias("point"),
            ),
            F.bool_or(F.col("vec_id") % AUDIT_SAMPLE_MODULUS == 0).alias("is_audited"),
        )
    )
    cell = F.xxhash64("point.label", F.size("point.vector")).alias("cell")
    # Checkpoint so the nondeterministic node ids stay stable.
    node = F.monotonically_increasing_id().alias("node")
    nodes = settle(
        deduplicated.select(
            cell, node, "weight", "point.vector", "digest", "first", "is_audited"
        )
    )
    results, recall = _search_with_recall_audit(nodes.drop("digest", "first"), settings)
    components = connected_components(
        results.select(F.col("node").alias("a"), F.col("partner").alias("b"))
    )
    linked_nodes = nodes.select("node", "first").join(components, "node")
    representatives = materialize(
        linked_nodes.groupBy("root").agg(
            F.count("*").alias("size"), F.min("first").alias("leader")
        )
    )
    digest_stats = (
        nodes.join(
            salted_join(components, representatives, "root", "node").select(
                "node", "leader"
            ),
            "node",
            "left",
        )
        .join(
            results.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .select(
            "digest",
            F.col("weight").alias("size"),
            "links",
            F.coalesce("leader", "first").alias("leader"),
        )
    )
    invalid_rows = row_digests.where(~has_point).withColumns(
        {"size": F.lit(1), "leader": F.col("vec_id")}
    )
    valid_rows = salted_join(
        row_digests.where(has_point), materialize(digest_stats), "digest", "vec_id"
    )
    return valid_rows.unionByName(invalid_rows, allowMissingColumns=True).select(
        "vec_id",
        (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.col("leader").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.col("leader")).alias("kept"),
        F.lit(recall).cast("double").alias("audited_recall"),
    )
