"""Tests for embedding deduplication against a brute-force all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from siftmill import runtime
from siftmill.llm import embedding_dedup, flat_graph, vector_shards
from siftmill.llm.embedding_dedup import GraphSearchConfig, find_near_duplicate_vectors
from siftmill.llm.jobs import find_near_vectors
from siftmill.llm.sharing import settle
from siftmill.llm.vector_shards import (
    GUEST,
    HOME,
    VISITOR,
    quantize_vector,
    build_overlapping_shards,
    normalize_rows,
)
from tests.llm.support import (
    sort_rows,
    connected_component_roots,
    table,
    collect_sorted_tuples,
)
from tests.support import rows, read_table_rows


def make_embeddings_df(spark, records):
    return table(
        spark,
        "embeddings",
        [dict(zip(("vec_id", "embedding", "label"), record)) for record in records],
    )


def make_similar_pairs(
    rng: np.random.Generator, count: int, cosine: float
) -> np.ndarray:
    """Return random unit vectors where rows i and ``count`` + i have the given cosine similarity."""
    base = normalize_rows(rng.normal(size=(count, 64)))
    orthogonal = rng.normal(size=(count, 64))
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )
    return np.vstack([base, cosine * base + (1 - cosine**2) ** 0.5 * orthogonal])


def test_robust_prune_drops_neighbour_reachable_via_closer_neighbour():
    angles = np.radians([0, 10, 12, -40])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = flat_graph.robust_prune(
        vectors, np.array([0]), np.array([[3, 2, 1, 0, 1]]), degree=3, alpha=1.2
    )
    assert neighbours.tolist() == [[1, 3, 0]]


def test_range_search_finds_entire_dense_cluster_without_full_scan():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2000, 64))
    vectors[:301] = vectors[0] + 0.1 * rng.normal(size=(301, 64))
    query, *indexed = normalize_rows(vectors).astype(np.float32)
    indexed = rng.permutation(indexed)
    adjacency = flat_graph.pack_adjacency(
        1999, *np.nonzero(flat_graph.build_graph(indexed, 16, 1.2))
    )
    entry_mask = np.isin(np.arange(1999), flat_graph.medoids(indexed, 8))[None]
    [distances] = flat_graph.range_search(
        indexed, adjacency, query[None], entry_mask, radius=0.07, beam=8
    )
    assert np.sum(distances <= 0.07) == 300 and np.isinf(distances).sum() > 300


def reference_greedy_search(
    distances: np.ndarray,
    adjacency_matrix: np.ndarray,
    entry_points: set[int],
    radius: float,
    beam: int,
) -> set[int]:
    """Return the nodes visited by a greedy beam search that expands one frontier at a time."""
    visited, expanded = set(entry_points), set()
    while (
        frontier := (
            set(sorted(visited, key=distances.item)[:beam])
            | {node for node in visited if distances[node] <= radius}
        )
        - expanded
    ):
        expanded |= frontier
        visited |= {
            int(target)
            for node in frontier
            for target in np.flatnonzero(adjacency_matrix[node])
        }
    return visited


@pytest.mark.parametrize(
    ("size", "beam", "radius"),
    [(1, 8, 0.07), (5, 8, 0.07), (64, 1, 0.07), (700, 4, 0.4)],
)
def test_range_search_matches_reference_greedy_search(size, beam, radius):
    unit_vectors = normalize_rows(
        np.random.default_rng(size).normal(size=(size + 40, 12))
    ).astype(np.float32)
    indexed, queries = np.split(unit_vectors, [size])
    adjacency_matrix = flat_graph.build_graph(indexed, 4, 1.2)
    entry_points = flat_graph.medoids(indexed, 3)
    adjacency = flat_graph.pack_adjacency(size, *np.nonzero(adjacency_matrix))
    entry_mask = np.tile(np.isin(np.arange(size), entry_points), (len(queries), 1))
    results = flat_graph.range_search(
        indexed, adjacency, queries, entry_mask, radius, beam
    )
    for distances, exact in zip(results, 1 - queries @ indexed.T, strict=True):
        visited = sorted(
            reference_greedy_search(
                exact, adjacency_matrix, set(entry_points.tolist()), radius, beam
            )
        )
        assert np.flatnonzero(
            np.isfinite(distances)
        ).tolist() == visited and np.allclose(
            distances[visited], exact[visited], atol=1e-5
        )


@pytest.mark.parametrize(
    "broadcast_rows",
    [runtime.MAX_BROADCAST_ROWS, 0],
    ids=["few_cells", "too_many_to_broadcast"],
)
def test_recall_across_shards_when_cluster_exceeds_shard_size(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 32))
    vectors[:400] = vectors[0] + 0.1 * rng.normal(size=(400, 32))
    vectors[400:700] = vectors[700:1000] + rng.uniform(0.1, 0.5, (300, 1)) * rng.normal(
        size=(300, 32)
    )
    vectors[1000:1200] = (
        vectors[1000].astype(np.float32) * 2.0 ** np.arange(-100, 100)[:, None]
    )
    vectors = rng.permutation(vectors).astype(np.float32)
    unit_vectors = normalize_rows(vectors.astype(np.float64))
    is_linked = (unit_vectors @ unit_vectors.T >= 0.93) & ~np.eye(1500, dtype=bool)
    df = make_embeddings_df(
        spark, [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    )
    results = rows(
        find_near_duplicate_vectors(df, GraphSearchConfig(shard_size=128)), "vec_id"
    )
    link_counts = np.array([row["n_links"] for row in results])
    expected = is_linked.sum(axis=1)
    assert (
        (link_counts <= expected).all()
        and link_counts.sum() % 2 == 0
        and results[0]["audited_recall"] >= 0.95
    )
    for mask in (expected == 1, expected > 1, np.arange(1500) % 100 == 0):
        assert link_counts[mask].sum() >= 0.95 * expected[mask].sum() > 0
    roots = connected_component_roots(range(1500), zip(*np.nonzero(is_linked)))
    assert all(roots[row["component_id"]] == roots[row["vec_id"]] for row in results)
    assert (
        np.mean([row["component_id"] == roots[row["vec_id"]] for row in results])
        >= 0.99
    )


def test_pairs_near_threshold_share_a_shard_after_multiple_splits(spark, monkeypatch):
    monkeypatch.setattr(vector_shards, "MAX_BRANCHES", 8)
    vectors = make_similar_pairs(np.random.default_rng(3), 3000, 0.935)
    nodes_df = spark.createDataFrame(
        pa.table({"cell": [0] * 6000, "node": range(6000), "vector": list(vectors)})
    )
    assignments = collect_sorted_tuples(
        build_overlapping_shards(nodes_df, 128, 0.14**0.5, 1.0, settle),
        "node",
        "cell",
        "role",
    )
    node_cells = {(node, cell) for node, cell, _ in assignments}
    colocated_pairs = {
        node % 3000
        for node, cell, role in assignments
        if role == HOME and ((node + 3000) % 6000, cell) in node_cells
    }
    assert len(colocated_pairs) >= 0.97 * 3000


def test_quantization_preserves_direction_at_any_dimension_and_scale(spark):
    rng = np.random.default_rng(7)
    vectors = [
        scale * rng.normal(size=dim)
        for dim in (1, 2, 64, 1536)
        for scale in (1e-30, 1, 1e30)
    ]
    df = make_embeddings_df(
        spark, [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    )
    for vec_id, code in (
        df.coalesce(1).select("vec_id", quantize_vector("embedding")).collect()
    ):
        exact, quantized = normalize_rows(
            np.array([vectors[vec_id], np.frombuffer(code, np.int8)])
        )
        assert (
            np.linalg.norm(exact - quantized) < vector_shards.QUANTIZATION_TOLERANCE / 2
        )


def test_identically_quantized_vectors_are_split_into_bounded_shards(spark):
    vectors = [1.0, 0.0, -1.0] + 1e-6 * np.random.default_rng(8).normal(size=(2000, 3))
    nodes_df = spark.createDataFrame(
        pa.table({"cell": [0] * 2000, "node": range(2000), "vector": list(vectors)})
    )
    assignments = build_overlapping_shards(
        nodes_df, 512, 0.14**0.5, 1.0, settle
    ).toPandas()
    assert len(set(map(bytes, assignments.vector))) == 1
    assert sorted(assignments.node[assignments.role == HOME]) == list(range(2000))
    assert assignments.cell[assignments.role != VISITOR].value_counts().max() <= 512


def test_dense_cluster_does_not_inflate_audited_recall(spark):
    rng = np.random.default_rng(4)
    vectors = np.vstack(
        [
            make_similar_pairs(rng, 500, 0.935),
            rng.normal(size=64) + 0.1 * rng.normal(size=(300, 64)),
        ]
    )
    df = make_embeddings_df(
        spark, [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    )
    low_reach_config = GraphSearchConfig(shard_size=64, reach=0.25, audit_queries=100)
    results = rows(find_near_duplicate_vectors(df, low_reach_config), "vec_id")
    recall = np.mean([row["n_links"] for row in results[:1000]])
    assert recall >= 0.95 and results[0]["audited_recall"] == pytest.approx(
        recall, abs=0.02
    )


def test_guest_and_visitor_roles_search_both_cells_at_a_boundary():
    assignments = pa.table(
        {
            "cell": [0, 0],
            "node": [1, 2],
            "role": [GUEST, VISITOR],
            "vector": [[1.0, 0.99]] * 2,
        }
    )
    assert vector_shards._assign_roles(
        assignments, np.eye(2), 0.14**0.5, 1.0
    ).tolist() == [[GUEST, VISITOR], [VISITOR, VISITOR]]


def test_handles_labels_similarity_threshold_and_edge_case_rows(spark):
    def vector_with_cosine(cosine: float) -> list[float]:
        return [cosine, (1 - cosine**2) ** 0.5]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ] * 2
    records = [(5, [1.0, 0.0], 1), (5, [1.0, 0.0], 1), (None, [3.0, 0.0], 1)]
    records += [(4, vector_with_cosine(0.9301), 1), (3, vector_with_cosine(0.8), 1)]
    records += [
        (6, [1.0, 0.0], 2),
        (7, vector_with_cosine(0.9299), 2),
        (8, [1.0, 0.0, 0.0], 2),
        (1, [1.0], None),
        (2, [1.0], None),
    ]
    records += [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, 20)
    ]
    linked = [
        (5, 3, 3, False),
        (5, 3, 3, False),
        (None, 3, 3, False),
        (4, 4, 3, False),
        (3, 1, 3, True),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in records[5:]]
    assert collect_sorted_tuples(
        find_near_duplicate_vectors(make_embeddings_df(spark, records)).drop(
            "audited_recall"
        )
    ) == sort_rows(linked + singletons)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []


def brute_force_dedup(
    ids: list[int], vectors: np.ndarray, labels: np.ndarray
) -> list[tuple]:
    unit_vectors = normalize_rows(np.array(vectors, np.float32).astype(np.float64))
    is_linked = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = connected_component_roots(
        ids, [(ids[i], ids[j]) for i, j in zip(*np.nonzero(is_linked))]
    )
    return sort_rows(
        (vec_id, int(n_links), roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, n_links in zip(ids, is_linked.sum(axis=1))
    )


def test_falls_back_to_exact_search_only_for_labels_below_min_recall(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "MAX_WIDENINGS", 0)
    monkeypatch.setattr(embedding_dedup, "EXACT_TILE_ROWS", 200)
    original_exact_search = embedding_dedup._search_exactly
    query_counts = []

    def exact_search_spy(queries, *args, connect):
        query_counts.append(queries.count())
        return original_exact_search(queries, *args, connect=connect)

    monkeypatch.setattr(embedding_dedup, "_search_exactly", exact_search_spy)
    rng = np.random.default_rng(5)
    vectors = np.vstack(
        [make_similar_pairs(rng, 300, 0.935), make_similar_pairs(rng, 5, 0.99)]
    )
    labels = np.repeat([1, 2], [600, 10])
    df = make_embeddings_df(spark, zip(range(610), vectors.tolist(), labels.tolist()))
    # The graph search could find every pair by chance, so exclude one vector of the first label to force a miss.
    original_search = embedding_dedup._search
    is_included = F.col("vector")[0] != float(np.float32(vectors[0, 0]))
    monkeypatch.setattr(
        embedding_dedup,
        "_search",
        lambda nodes, config: original_search(nodes.where(is_included), config),
    )
    result_df = find_near_duplicate_vectors(
        df, GraphSearchConfig(shard_size=128, reach=0, min_recall=1.0)
    )
    assert collect_sorted_tuples(result_df) == [
        (*row, 1.0) for row in brute_force_dedup(list(range(610)), vectors, labels)
    ]
    assert query_counts == [610, 600]


@pytest.mark.parametrize(("first_id", "recall"), [(1, None), (99, 1.0)])
def test_audits_every_hundredth_id_and_reports_null_for_unmeasured_recall(
    spark, first_id, recall
):
    vectors = make_similar_pairs(np.random.default_rng(6), 3, 0.99).tolist()
    df = make_embeddings_df(
        spark, [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors, first_id)]
    )
    assert set(
        collect_sorted_tuples(
            find_near_duplicate_vectors(df, GraphSearchConfig(audit_queries=0)),
            "n_links",
            "audited_recall",
        )
    ) == {(1, recall)}


def test_job_matches_brute_force(spark, tables, small_data):
    input_rows = read_table_rows(small_data, "embeddings")
    near_duplicates = [
        row | {"vec_id": -1 - row["vec_id"], "embedding": [0.0, *row["embedding"][1:]]}
        for row in input_rows[::7]
    ]
    tables.add("embeddings", pa.Table.from_pylist([*input_rows, *near_duplicates]))
    ids, vectors, labels = (
        [row[name] for row in [*input_rows, *near_duplicates]]
        for name in ("vec_id", "embedding", "label")
    )
    assert collect_sorted_tuples(
        find_near_vectors(spark, tables.folder).drop("audited_recall")
    ) == brute_force_dedup(ids, vectors, np.array(labels))
