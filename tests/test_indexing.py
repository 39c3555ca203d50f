"""Test chunk embedding and building, resuming, refreshing and repairing the stored indexes."""

import math
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from siftmill.operators.retrieval.chunk_store import ChunkStore
from siftmill.operators.retrieval.embedding import (
    make_hashing_encoder,
    make_model_encoder,
)
from siftmill.operators.retrieval.search_store import SearchStore
from siftmill.plans.retrieval import indexing
from siftmill.sources.outputs import PartitionedTable, load
from siftmill.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_by_key,
    rows,
    run_reference_query,
    read_table_rows,
)


def versions(output, table_name):
    return len(list(Path(output, table_name).iterdir()))


def test_embeddings_are_normalized_and_more_similar_within_documents(spark, any_data):
    chunks = rows(indexing.embed_chunks(spark, any_data))
    vectors, doc_ids = (
        np.array([chunk[name] for chunk in chunks]) for name in ("embedding", "doc_id")
    )
    has_tokens = {
        row["chunk_id"]: row["token_count"] > 0
        for row in run_reference_query(any_data, "index_documents_stream")
    }
    assert vectors.shape == (len(has_tokens), 64)
    assert np.allclose(
        np.linalg.norm(vectors, axis=1),
        [has_tokens[chunk["chunk_id"]] for chunk in chunks],
    )
    cosines = vectors @ vectors.T
    same_doc = doc_ids[:, None] == doc_ids
    assert (
        cosines[same_doc & ~np.eye(len(chunks), dtype=bool)].mean()
        > cosines[~same_doc].mean() + 0.05
    )


def test_hashing_encoder_is_deterministic_across_batches(spark):
    texts = ["alpha beta beta", None, "the a été", "gamma beta", "alpha beta beta"]
    df = spark.createDataFrame(enumerate(texts), "id int, text string").repartition(3)
    vectors = collect_by_key(
        df.withColumn("vector", make_hashing_encoder(["the"])(F.col("text"))),
        "id",
        "vector",
    )
    assert vectors[0] == vectors[4] != vectors[3]
    assert vectors[1] == vectors[2] == [0.0] * 64


def test_embed_chunks_supports_external_model(spark, small_data):
    encoder = make_model_encoder(
        lambda: lambda texts: np.array([[3.0, 4.0]] * len(texts)), batch_size=4
    )
    for chunk in rows(indexing.embed_chunks(spark, small_data, encoder=encoder)):
        assert (chunk["dimension"], chunk["embedding"]) == (
            2,
            pytest.approx([0.6, 0.8]),
        )


def expected_vector_status(vector):
    if vector is None or len(vector) != 64:
        return "missing" if vector is None else "wrong_dimension"
    if not all(value is not None and math.isfinite(value) for value in vector):
        return "not_finite"
    return "stored" if any(vector) else "zero"


def test_vector_collections_round_trip(spark, tables, any_data, output):
    edge_cases = [
        [None] + [1.0] * 63,
        [-math.inf] * 64,
        [-0.0] * 64,
        [3e38] * 64,
        [-1e-44] * 64,
        [],
    ]
    common = {"strategy": "fixed", "doc_id": "d", "chunk_index": 0}
    tables.add(
        "passages",
        [
            common | {"chunk_id": str(n), "embedding": vector}
            for n, vector in enumerate(edge_cases)
        ],
    )
    data = tables.copy(any_data, "passages")
    indexing.write_vector_collections(spark, data, output=output)
    actual = rows(
        indexing.write_vector_collections(spark, data, output=output),
        "strategy",
        "chunk_id",
    )
    passages = sorted(
        read_table_rows(data, "passages"),
        key=lambda row: (row["strategy"], row["chunk_id"]),
    )
    for row, passage in zip(actual, passages, strict=True):
        assert row["status"] == expected_vector_status(passage["embedding"])
        if row["status"] == "stored":
            meta = (passage["metadata"] or {}) | {
                name: passage[name] for name in ("doc_id", "chunk_index")
            }
            assert row["metadata"] == ";".join(
                f"{key}={meta[key]}" for key in sorted(meta) if meta[key] is not None
            )
            assert row["input_norm"] == pytest.approx(
                np.linalg.norm(passage["embedding"]), rel=1e-12, abs=0
            )
            assert np.allclose(
                row["embedding"], np.array(passage["embedding"]) / row["input_norm"]
            )
        else:
            assert row["input_norm"] is row["embedding"] is row["metadata"] is None
    report = rows(load(spark, f"{output}/collection_report", "json"))
    assert sum(row["vector_count"] for row in report) == sum(
        row["status"] == "stored" for row in actual
    )


def test_index_stats_match_chunks(spark, any_data):
    stop_words = {row["word"] for row in read_table_rows(any_data, "stop_words")}
    chunks_by_strategy = {
        "fixed": indexing.chunk_fixed(spark, any_data),
        "semantic": indexing.chunk_semantic(spark, any_data).where(
            "method = 'sentence'"
        ),
        "hierarchical": indexing.chunk_hierarchical(spark, any_data),
    }
    expected = []
    for strategy, chunks_df in chunks_by_strategy.items():
        texts = [chunk["content"] for chunk in rows(chunks_df)]
        chunk_tokens = [
            [
                w
                for w in re.findall(r"\w\w+", text.lower())
                if w.isascii() and w not in stop_words
            ]
            for text in texts
        ]
        expected.append(
            {
                "strategy": strategy,
                "doc_count": len(
                    {row["doc_id"] for row in read_table_rows(any_data, "parsed_docs")}
                ),
                "chunk_count": len(texts),
                "vector_count": len(texts),
                "dimension": 64,
                "mean_words": np.mean([len(text.split()) for text in texts]),
                "term_count": len(set().union(*chunk_tokens)),
                "posting_count": sum(len(set(tokens)) for tokens in chunk_tokens),
                "token_count": sum(map(len, chunk_tokens)),
            }
        )
    assert_same_rows(indexing.build_search_index(spark, any_data), expected)


def test_indexing_resumes_after_interruption(spark, small_data, output, monkeypatch):
    def build_index(**options):
        return rows(
            indexing.build_search_index(spark, small_data, output=output, **options),
            "strategy",
        )

    def raise_interrupted(*_):
        raise InterruptedError

    expected = rows(indexing.build_search_index(spark, small_data), "strategy")
    assert build_index(strategies=["fixed"]) == expected[:1]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SearchStore, "write_keywords", raise_interrupted)
        build_index()
    assert build_index() == build_index() == expected
    assert (versions(output, "collections"), versions(output, "postings")) == (2, 2)
    assert build_index(force=True) == expected
    assert (versions(output, "collections"), versions(output, "postings")) == (3, 3)
    PartitionedTable(spark, f"{output}/term_weights", "strategy").drop("semantic")
    assert build_index() == expected
    assert (versions(output, "collections"), versions(output, "postings")) == (3, 4)
    with pytest.raises(ValueError, match="Unknown strategy"):
        build_index(strategies=["sliding"])
    with pytest.raises(ValueError, match="another analyzer"):
        build_index(strategies=["fixed"], force=True, stem=True)


def test_keyword_index_loads_single_strategy_partition(spark, small_data, output):
    postings = rows(
        indexing.keyword_postings(spark, small_data, output=output).where(
            "strategy = 'semantic'"
        )
    )
    assert_same_rows(
        SearchStore(spark, output).keywords().inverted().where("strategy = 'semantic'"),
        postings,
    )
    assert len(list(Path(output).glob("postings/*/strategy=*"))) == 3


def test_repair_rebuilds_only_damaged_collections(spark, small_data, output):
    def run_repair():
        report = rows(
            indexing.repair_vector_collections(spark, small_data, output=output),
            "strategy",
        )
        assert [row["final_count"] for row in report] == [
            count for _, count in sorted(expected_counts)
        ]
        return [row["finding"] for row in report]

    store = SearchStore(spark, output)
    passages_df = read_table(spark, small_data, "passages")
    expected_counts = (
        store.write_collections(passages_df).groupBy("strategy").count().collect()
    )
    store.collections.drop("fixed")
    store.collections.replace(
        ["semantic"], passages_df.where("strategy = 'semantic'").limit(1)
    )
    assert run_repair() == ["missing", "complete", "count_mismatch"]
    assert len(list(Path(output).glob("collections/*/strategy=hierarchical"))) == 1
    assert run_repair() == ["complete"] * 3
    for path in Path(output).glob("collections/*/strategy=hierarchical/*.parquet"):
        path.write_text("made-up damage")
    assert run_repair() == ["complete", "missing", "complete"]
    Path(output, "state.json").write_text("made-up damage")
    assert run_repair() == ["unrecorded"] * 3


def test_interrupted_merge_can_be_retried(spark, data, output, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    store = ChunkStore(spark, output)
    revisions_df = read_table(spark, data, "parsed_docs")
    store.merge(revisions_df.where(F.xxhash64("saved_at") > 0))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.documents, "upsert", raise_interrupted)
        store.merge(revisions_df)
    store.merge(revisions_df)
    expected = run_reference_query(data, "chunk_fixed")
    assert_same_rows(store.chunks.read().select(*expected[0]), expected)
    assert {
        row["action"]
        for row in rows(indexing.refresh_search_index(spark, data, output=output))
    } == {"unchanged"}
    assert spark.read.parquet(str(max(Path(output, "chunks").iterdir()))).isEmpty()
