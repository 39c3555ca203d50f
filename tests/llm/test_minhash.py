"""Tests for MinHash deduplication against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from siftmill.llm.jobs import find_near_duplicates
from siftmill.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    sort_rows,
    generate_text,
    connected_component_roots,
    collect_sorted_tuples,
    split_words,
)
from tests.support import read_table_rows


def brute_force_dedup(texts: dict[int, str | None], width: int) -> list[tuple]:
    def extract_shingles(text: str | None) -> set[tuple]:
        words = split_words(ascii_lower(text or ""))
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap
        >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    roots = connected_component_roots(shingle_sets, edges)
    return sort_rows(
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    )


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def test_estimates_are_unbiased_despite_hash_collisions():
    config = MinHashConfig(shingle_words=1)
    for shift, similarity in [(0, 1.0), (10, 0.8), (30, 0.5), (90, 0.0)]:
        starts = (
            base + offset for base in range(0, 20_000, 200) for offset in (0, shift)
        )
        texts = [make_numbered_words(start, start + 90) for start in starts]
        signatures = config.signatures(
            config.minima(config.shingle_sets(pa.array(texts)))
        )
        estimates = config.estimate(signatures[::2], signatures[1::2])
        assert (
            np.mean(estimates) == pytest.approx(similarity, abs=0.015)
            and np.std(estimates) < 0.05
        )
        assert signatures[0].nbytes == 64


def test_large_clusters_chains_and_threshold_cases_match_brute_force(spark):
    rng = random.Random(4)
    original_words = generate_text(1, 120).split()
    variants = [
        " ".join(
            f"new{i}" if rng.random() < mutation_rate else word
            for word in original_words
        )
        for i, mutation_rate in enumerate([0, 0.01, 0.03, 0.06, 0.09] * 24)
    ]
    chain = [
        make_numbered_words(start, start + 91)
        for start in (1000, 1010, 1020, 1030, 1041)
    ]
    texts = [
        *variants,
        *chain,
        "One",
        "ONE\n",
        "É a",
        "é a",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(2, 40_000),
    ]
    texts_by_id = dict(zip(rng.sample(range(-50, 950), len(texts)), texts))
    result_df = cluster_near_duplicates(
        documents(spark, texts_by_id.items()),
        MinHashConfig(shingle_words=2, block_nodes=12),
    )
    assert collect_sorted_tuples(result_df) == brute_force_dedup(texts_by_id, 2)


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(5, 300)
    other_text = generate_text(6, 300)
    docs = [
        (7, text),
        (7, text),
        (9, f"{text} more"),
        (None, text),
        (9, other_text),
        (3, None),
        (4, ""),
        (None, "a b"),
    ]
    deduped_df = drop_near_duplicates(documents(spark, docs))
    expected = [(7, text), (9, other_text), (3, None), (4, ""), (None, "a b")]
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "row") == sort_rows(
        (*doc, "extra") for doc in expected
    )


def test_clustering_preserves_duplicate_rows_and_null_ids(spark):
    text = make_numbered_words(0, 104)
    other_text = make_numbered_words(200, 254)
    docs = [
        (7, text),
        (7, text),
        (9, f"{text} more"),
        (None, text),
        (9, other_text),
        (None, "a b"),
        (None, None),
    ]
    linked = [
        (7, 100, 7, True),
        (7, 100, 7, True),
        (9, 101, 7, False),
        (None, 100, 7, False),
    ]
    singletons = [(9, 50, 9, True), (None, 1, None, True), (None, 0, None, True)]
    assert collect_sorted_tuples(
        cluster_near_duplicates(documents(spark, docs))
    ) == sort_rows(linked + singletons)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, small_data):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_data, "documents")
    }
    assert collect_sorted_tuples(
        find_near_duplicates(spark, small_data)
    ) == brute_force_dedup(texts, 2)
