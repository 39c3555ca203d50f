"""Tests for batched exact search: task output size and agreement with brute-force search."""

import numpy as np
import pytest

from siftmill.operators.retrieval import sharding
from siftmill.operators.retrieval.vector_search import rank_by_cosine
from siftmill.runtime import create_local_df
from tests.support import rows


@pytest.mark.parametrize("sorts_per_stripe", [100, 3])
def test_shard_stripe_emits_one_exact_top_k_list_per_query(
    spark, monkeypatch, sorts_per_stripe
):
    limits = {
        "MAX_BROADCAST_QUERIES": 0,
        "SHARD_PASSAGES": 10,
        "STEP_QUERIES": 4,
        "SORTS_PER_STRIPE": sorts_per_stripe,
    }
    for name, value in (limits | {"MAX_BLOCK_QUERIES": 12}).items():
        monkeypatch.setattr(sharding, name, value)
    original_ranked = sharding._ranked
    candidate_dfs = []
    monkeypatch.setattr(
        sharding,
        "_ranked",
        lambda df, max_depth: candidate_dfs.append(df)
        or original_ranked(df, max_depth),
    )
    # Each vector is repeated in several shards to force tie-breaking across shards.
    vectors = (
        np.random.default_rng(1).normal(size=(45, 64)).astype(np.float32).astype(float)
    )
    passages = [
        {
            "strategy": "ab"[n % 2],
            "chunk_id": f"{n:03d}",
            "doc_id": "d",
            "embedding": vectors[n % 45].tolist(),
        }
        for n in reversed(range(400))
    ]
    queries = [
        {
            "query_id": n,
            "strategy": "ab"[n % 2],
            "depth": 7,
            "embedding": vectors[n].tolist(),
        }
        for n in range(30)
    ]
    ranked_df = rank_by_cosine(
        create_local_df(
            spark,
            queries,
            "query_id bigint, strategy string, depth int, embedding array<float>",
        ),
        create_local_df(
            spark,
            passages,
            "strategy string, chunk_id string, doc_id string, embedding array<float>",
        ),
    )
    similarity = vectors @ vectors.T / np.linalg.norm(vectors, axis=1)
    expected = [
        sorted((-similarity[query_id, n % 45], n) for n in range(query_id % 2, 400, 2))[
            :7
        ]
        for query_id in range(30)
    ]
    actual_ids = [int(row["chunk_id"]) for row in rows(ranked_df, "query_id", "rank")]
    assert actual_ids == [chunk_id for top_hits in expected for _, chunk_id in top_hits]
    assert candidate_dfs[0].count() <= 30 * 7 * (1 if sorts_per_stripe == 100 else 3)
