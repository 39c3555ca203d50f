"""Tests for the fitted text encoder: agreement with dense SVD, invariants, recall, and replacing the built-in one."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from siftmill.operators.retrieval import latent_encoder
from siftmill.operators.retrieval.embedding import (
    hash_term_vectors,
    make_weighted_sum_encoder,
)
from siftmill.operators.retrieval.latent_encoder import (
    VECTOR_SCALE,
    LatentEncoder,
    SvdConfig,
)
from siftmill.plans.retrieval import indexing, search
from siftmill.plans.retrieval.encoder_training import train_text_encoder
from siftmill.plans.retrieval.inputs import Collection
from siftmill.plans.retrieval.search_log import SearchSettings
from siftmill.runtime import create_local_df
from siftmill.sources.outputs import load
from tests.support import collect_by_key, rows, read_table_rows


def make_content_df(spark, texts):
    records = [{"id": i, "content": text} for i, text in enumerate(texts)]
    return create_local_df(spark, records, "id int, content string").repartition(3)


def encode(spark, model: LatentEncoder, texts) -> np.ndarray:
    encoded_df = make_content_df(spark, texts).withColumn(
        "vector", model.encoder(spark)(F.col("content"))
    )
    return np.array([row["vector"] for row in rows(encoded_df, "id")])


def test_fitted_components_match_leading_singular_vectors(spark, monkeypatch):
    monkeypatch.setattr(latent_encoder, "BAND_TERMS", 7)
    rng = np.random.default_rng(1)
    docs = [
        Counter(f"w{word_id}" for word_id in rng.integers(12, size=15) + 10 * (i % 4))
        for i in range(200)
    ]
    corpus_df = make_content_df(spark, [" ".join(doc.elements()) for doc in docs])
    model = LatentEncoder.fit(
        corpus_df, [], SvdConfig(max_terms=40, oversampling=8, passes=6), dimension=4
    )
    counts = np.array([[doc[term] for term in model.terms.to_pylist()] for doc in docs])
    idf = np.log(201 / ((counts > 0).sum(axis=0) + 0.5))
    tfidf = (counts > 0) * (1 + np.log(counts.clip(1))) * idf
    singular_vectors = np.linalg.svd(
        tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True)
    ).Vh[:4]
    assert len(model.terms) == 40
    assert np.abs(
        singular_vectors @ (model.vectors / VECTOR_SCALE / idf[:, None])
    ) == pytest.approx(np.eye(4), abs=1e-3)


@pytest.mark.parametrize(
    "corpus", [[], ["the", None], ["ant bee", "bee cat the", None]], ids=len
)
def test_text_with_tokens_encodes_to_same_unit_vector_after_reload(
    spark, output, corpus
):
    model = LatentEncoder.fit(make_content_df(spark, corpus), ["the"])
    model.save(spark, output)
    texts = [
        "ant bee bee",
        "never seen",
        "Bee, ant, BEE the",
        "cat " * 50_000,
        "the été",
        None,
    ]
    vectors = encode(spark, model, texts)
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(
        [1, 1, 1, 1, 0, 0]
    ) and vectors.shape == (6, 64)
    assert np.array_equal(vectors[0], vectors[2])
    assert np.array_equal(
        encode(spark, LatentEncoder.load(spark, output), texts[::-1])[::-1], vectors
    )


def test_fitting_improves_recall_for_every_strategy(spark, any_data, output):
    stop_words = {row["word"] for row in read_table_rows(any_data, "stop_words")}
    questions = {
        row["question_no"]: row for row in read_table_rows(any_data, "eval_questions")
    }
    rankings = defaultdict(list)
    for row in rows(train_text_encoder(spark, any_data, output=output), "rank"):
        rankings[row["encoder"], row["strategy"], row["question_no"]].append(row)
    words_by_question = {
        question_no: re.findall(r"\w\w+", (row["question"] or "").lower())
        for question_no, row in questions.items()
    }
    assert len(rankings) == 6 * sum(
        any(word.isascii() for word in set(words) - stop_words)
        for words in words_by_question.values()
    )
    recalls, mean_recalls = defaultdict(list), {}
    for (encoder, strategy, question_no), hits in rankings.items():
        relevant_ids = set(questions[question_no]["relevant_doc_ids"] or []) - {None}
        matched_ids = relevant_ids.intersection(
            list(dict.fromkeys(hit["doc_id"] for hit in hits))[:10]
        )
        assert [hit["rank"] for hit in hits] == list(range(1, 21))
        assert {hit["recall_10"] for hit in hits} == {
            len(matched_ids) / (len(relevant_ids) or 1)
        }
        recalls[encoder, strategy].append(hits[0]["recall_10"])
        mean_recalls[encoder, strategy] = hits[0]["mean_recall_10"]
    assert mean_recalls == pytest.approx(
        {key: np.mean(values) for key, values in recalls.items()}
    )
    for strategy, row in collect_by_key(
        load(spark, f"{output}/encoder_recall", "json"), "strategy"
    ).items():
        assert (
            pytest.approx(mean_recalls["fitted", strategy])
            == row["fitted"]
            > max(1.5 * row["unfitted"], 0.3)
        )


def test_saved_encoder_replaces_built_in_encoder(spark, small_data, output):
    LatentEncoder.fit(indexing.chunk_fixed(spark, small_data), []).save(spark, output)
    indexing.build_search_index(
        spark, small_data, output=output, strategies=["fixed"], saved_encoder=output
    )
    chunk = (
        indexing.chunk_fixed(spark, small_data)
        .where("word_count > 30")
        .orderBy("word_count")
        .first()
    )
    settings = SearchSettings(ask=[chunk.content], search_mode="semantic", top_k=1)
    [top_hit] = rows(
        search.search_batch(
            spark,
            small_data,
            collection=Collection(output, saved_encoder=output),
            settings=settings,
        )
    )
    assert (top_hit["chunk_id"], top_hit["score"]) == (chunk.chunk_id, pytest.approx(1))


def test_large_batch_is_encoded_in_sub_batches_without_changing_vectors(spark):
    def hash_with_size_check(terms):
        assert len(terms) < 150_000
        return hash_term_vectors(terms, 8)

    def encode_texts(texts):
        encoder = make_weighted_sum_encoder([], hash_with_size_check)
        encoded_df = (
            make_content_df(spark, texts)
            .repartition(1)
            .select("id", encoder(F.col("content")).alias("vector"))
        )
        return [row["vector"] for row in rows(encoded_df, "id")]

    texts = [
        None,
        *(
            " ".join(f"t{text_id}w{word_id}" for word_id in range(3000))
            for text_id in range(100)
        ),
        "",
    ]
    assert encode_texts(texts)[::10] == encode_texts(texts[::10])
