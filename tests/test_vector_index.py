"""Test the approximate vector index against brute-force search: quantization, centroid tree, recall audit and scaling."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from siftmill.functions.vectors import to_list_array, normalize_rows
from siftmill.operators.retrieval import centroid_tree
from siftmill.operators.retrieval.cluster_index import ClusterIndex, ClusteringConfig
from siftmill.operators.retrieval.index_audit import (
    RecallTarget,
    sample_audit_queries,
    tune_probes,
    with_exact_cutoffs,
)
from siftmill.operators.retrieval.vector_codes import QuantizedShard, encode_leaves
from siftmill.plans.retrieval import search
from tests.support import read_unit_embeddings, rows


def random_unit_vectors(seed: int, count: int, dimension: int = 64) -> np.ndarray:
    return normalize_rows(np.random.default_rng(seed).normal(size=(count, dimension)))


def clustered_unit_vectors(centroids: np.ndarray, seed: int, count: int) -> np.ndarray:
    return normalize_rows(
        centroids[np.random.default_rng(seed).integers(len(centroids), size=count)]
        + 0.4 * random_unit_vectors(seed, count)
    )


def make_passage_table(vectors: np.ndarray, strategy: str = "fixed") -> pa.Table:
    ids = [f"{i:06d}" for i in range(len(vectors))]
    embeddings = to_list_array(vectors.astype(np.float32))
    return pa.table(
        {
            "strategy": [strategy] * len(ids),
            "chunk_id": ids,
            "doc_id": ids,
            "embedding": embeddings,
        }
    )


def make_query_table(vectors: np.ndarray) -> pa.Table:
    count = len(vectors)
    embeddings = to_list_array(vectors.astype(np.float32))
    return pa.table(
        {
            "query_id": range(count),
            "strategy": ["fixed"] * count,
            "depth": [10] * count,
            "embedding": embeddings,
        }
    )


def compute_recall(
    results: list[dict], queries: np.ndarray, vectors: np.ndarray
) -> float:
    exact_neighbors = np.argpartition(-queries @ vectors.T, 10, axis=1)[:, :10]
    return (
        sum(int(row["chunk_id"]) in exact_neighbors[row["query_id"]] for row in results)
        / exact_neighbors.size
    )


@settings(deadline=None, database=None, max_examples=40)
@given(st.integers(1, 300), st.integers(1, 40), st.sampled_from([1e-6, 0.01, 10.0]))
def test_shortlist_contains_exact_neighbors_when_probing_all_leaves(
    count, depth, noise_scale
):
    vectors = normalize_rows(
        random_unit_vectors(0, 1, 8)
        + noise_scale * random_unit_vectors(count, count, 8)
    )
    queries = random_unit_vectors(depth, 5, 8)
    shard = QuantizedShard(
        encode_leaves(np.arange(count), vectors, leaf_factor=1.0, passes=3)
    )
    candidates, comparison_counts = shard.shortlist(
        queries.astype(np.float32), np.full(5, count), np.full(5, depth)
    )
    assert comparison_counts.tolist() == [count] * 5
    for query_idx, query in enumerate(queries):
        assert set(np.argsort(-vectors @ query)[:depth]) <= set(
            shard.keys[candidates.columns[candidates.rows == query_idx]]
        )


@pytest.mark.parametrize(
    "region_size", [ClusteringConfig.region_size, 150], ids=["one_region", "two_levels"]
)
def test_full_search_log_meets_recall_target_on_unclustered_vectors(
    spark, tables, output, region_size
):
    vectors = random_unit_vectors(1, 6000)
    queries = random_unit_vectors(2, 1000)
    tables.add("passages", make_passage_table(vectors))
    tables.add("passages", make_passage_table(random_unit_vectors(3, 50), "unasked"))
    data = tables.add("search_log", make_query_table(queries))
    clustering = ClusteringConfig(region_size)
    recall = compute_recall(
        rows(
            search.vector_search_approx(
                spark, data, output=output, clustering=clustering
            )
        ),
        queries,
        vectors,
    )
    manifest = ClusterIndex.load(spark, output).manifest
    audit = manifest.audits["fixed"]
    unqueried_audit = manifest.audits["unasked"]
    assert (
        recall >= 0.9
        and audit["recall"] == pytest.approx(recall, abs=0.025)
        and audit["queries"] == 210
    )
    assert audit["scored_share"] < 20 / 6000 and audit["compared_share"] < 0.7
    assert (unqueried_audit["recall"], unqueried_audit["probes"]) == (
        None,
        manifest.exhaustive,
    )
    assert manifest.height == (2 if region_size == 150 else 0)


def test_compared_share_decreases_as_clustered_dataset_grows(spark, output):
    compared_shares = []
    for size in (2000, 10_000, 50_000):
        centroids = random_unit_vectors(size, size // 100)
        vectors = clustered_unit_vectors(centroids, 1, size)
        queries = clustered_unit_vectors(centroids, 2, 200)
        passages_df = spark.createDataFrame(make_passage_table(vectors))
        queries_df = spark.createDataFrame(make_query_table(queries))
        index, _ = tune_probes(
            ClusterIndex.build(passages_df, output, ClusteringConfig(4000)),
            with_exact_cutoffs(queries_df, passages_df),
            0.9,
        )
        assert index.manifest.audits["fixed"]["recall"] >= 0.9
        compared_shares.append(index.manifest.audits["fixed"]["compared_share"])
    holdout_queries = clustered_unit_vectors(centroids, 3, 200)
    results = rows(
        ClusterIndex.load(spark, output).search(
            spark.createDataFrame(make_query_table(holdout_queries))
        )
    )
    assert compute_recall(results, holdout_queries, vectors) >= 0.9
    assert (
        compared_shares[0] > 1.5 * compared_shares[1] > 1.5**2 * compared_shares[2]
        and compared_shares[2] < 0.01
    )


def test_unaudited_index_is_exact_with_max_regions_and_duplicate_vectors(
    spark, output, monkeypatch
):
    monkeypatch.setattr(centroid_tree, "MAX_REGIONS", 3)
    vectors = random_unit_vectors(4, 900)
    vectors[::3] = vectors[0]
    index = ClusterIndex.build(
        spark.createDataFrame(make_passage_table(vectors)),
        output,
        ClusteringConfig(region_size=15),
    )
    assert len(index.manifest.shards) == 3 and min(index.manifest.shards) > 1
    assert index.leaves.agg(F.sum(F.size("keys"))).first()[0] == 601
    results = rows(
        index.search(spark.createDataFrame(make_query_table(vectors[:40]))),
        "query_id",
        "rank",
    )
    exact_neighbors = np.argsort(
        -(vectors[:40] @ vectors.T).round(9), axis=1, kind="stable"
    )[:, :10]
    assert [int(row["chunk_id"]) for row in results] == exact_neighbors.ravel().tolist()


def test_every_hundredth_query_is_audited(spark):
    sample_df = sample_audit_queries(
        spark.createDataFrame(make_query_table(random_unit_vectors(5, 450))),
        RecallTarget(min_audited=7),
    )
    ids = [row["query_id"] for row in rows(sample_df)]
    assert len(set(ids)) == len(ids) == 12 and set(ids) >= {0, 100, 200, 300, 400}


def test_audit_matches_brute_force_and_increases_probes_without_rebuilding(
    spark, any_data, output
):
    report = rows(search.audit_vector_index(spark, any_data, output=output))
    passages = read_unit_embeddings(any_data, "passages")
    question_vectors = {
        row["question_no"]: vector
        for row, vector in read_unit_embeddings(any_data, "eval_questions")
    }
    assert len(report) == 3 * len(question_vectors)
    for row in report:
        strategy_records = {
            passage["chunk_id"]: vector
            for passage, vector in passages
            if passage["strategy"] == row["strategy"]
        }
        similarities = dict(
            zip(
                strategy_records,
                np.array(list(strategy_records.values()))
                @ question_vectors[row["question_no"]],
                strict=True,
            )
        )
        cutoff, retrieved_scores = sorted(similarities.values())[-10], [
            similarities[chunk_id] for chunk_id in row["found_ids"]
        ]
        assert (row["passages"], row["expected"], row["cutoff"]) == (
            len(strategy_records),
            10,
            pytest.approx(cutoff),
        )
        assert retrieved_scores == pytest.approx(
            sorted(retrieved_scores, reverse=True)
        ) and len(retrieved_scores) <= row["scored"] <= len(strategy_records)
        assert (
            row["matched"]
            == round(10 * row["recall"])
            == sum(round(score, 9) >= round(cutoff, 9) for score in retrieved_scores)
        )
    initial_manifest = ClusterIndex.load(spark, output).manifest
    for strategy, audit in initial_manifest.audits.items():
        strategy_records = [row for row in report if row["strategy"] == strategy]
        assert (
            0.9
            <= audit["recall"]
            == strategy_records[0]["strategy_recall"]
            == pytest.approx(np.mean([row["recall"] for row in strategy_records]))
        )
        assert strategy_records[0]["scored_share"] == pytest.approx(
            np.mean([row["scored"] / row["passages"] for row in strategy_records])
        )
    assert {
        row["recall"]
        for row in rows(
            search.audit_vector_index(spark, any_data, output=output, min_recall=1)
        )
    } == {1}
    retuned_manifest = ClusterIndex.load(spark, output).manifest
    assert retuned_manifest.build == initial_manifest.build
    assert all(
        retuned_manifest.audits[name]["probes"] > audit["probes"]
        for name, audit in initial_manifest.audits.items()
    )
