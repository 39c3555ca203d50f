"""Test the fitted reranker's features, convergence, held-out gain and integration with search jobs."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from siftmill.functions.stemming import stem
from siftmill.operators.retrieval import fitted_reranker
from siftmill.operators.retrieval.fitted_reranker import (
    FittedReranker,
    build_training_lists,
    with_features,
)
from siftmill.operators.retrieval.latent_encoder import SvdConfig
from siftmill.operators.retrieval.list_model import (
    ListwiseFitConfig,
    fit_listwise_weights,
)
from siftmill.operators.retrieval.pair_signals import PairSignals
from siftmill.operators.retrieval.reranking import rerank
from siftmill.plans.retrieval import evaluation, search
from siftmill.plans.retrieval.reranker_training import METRICS, train_reranker
from siftmill.plans.retrieval.search_log import SearchSettings
from siftmill.runtime import create_local_df
from siftmill.sources.outputs import load
from tests.support import (
    assert_same_rows,
    collect_by_key,
    rows,
    run_reference_query,
    read_table_rows,
)

KEYS = ["query_id", "strategy"]
TEXTS = [
    "Scaling features: scale the features",
    "the tree",
    "trees of trees, été",
    "fit " * 30_000 + "scale",
    "",
    None,
]
QUERIES = ["scaled features", "tree tree unseen", "fit the été", "the", None]
WEIGHTS = [0.5, 2.0, -1.0, 0.25, 0.1, -0.7]
MAX_TERMS = 3


@pytest.fixture(scope="module")
def passages(spark):
    records = [
        {"strategy": "s", "chunk_id": str(i), "content": text}
        for i, text in enumerate(TEXTS)
    ]
    return create_local_df(
        spark, records, "strategy string, chunk_id string, content string"
    )


@pytest.fixture(scope="module")
def signals(passages):
    return PairSignals.fit(passages, ["the", "of"], SvdConfig(max_terms=MAX_TERMS))


@pytest.fixture(scope="module")
def searches(spark):
    records = [
        {"query_id": query_id, "strategy": "s", "text": text}
        for query_id, text in enumerate(QUERIES)
    ]
    return create_local_df(
        spark, records, "query_id bigint, strategy string, text string"
    )


@pytest.fixture(scope="module")
def ranked(searches):
    """Return hits for each search: all passages in order, followed by a chunk ID with no matching passage."""
    hits_df = searches.select(
        *KEYS, F.explode(F.lit(list(range(1, len(TEXTS) + 2)))).alias("rank")
    )
    return hits_df.withColumn("chunk_id", (F.col("rank") - 1).cast("string"))


@pytest.fixture(scope="module")
def inputs(ranked, searches, passages, signals):
    feature_rows = rows(with_features(ranked, searches, KEYS, passages, signals))
    return {(row["query_id"], row["rank"]): row["inputs"] for row in feature_rows}


def words(text):
    return [
        word
        for word in re.findall(r"\w\w+", (text or "").lower())
        if word.isascii() and word not in ("the", "of")
    ]


def test_features_match_python_reference(spark, signals, inputs):
    texts_df = create_local_df(
        spark, [{"text": text} for text in {*TEXTS, *QUERIES}], "text string"
    )
    vectors = collect_by_key(
        texts_df.withColumn("vector", signals.latent.encoder(spark)(F.col("text"))),
        "text",
        "vector",
    )
    doc_freqs = Counter(term for text in TEXTS for term in set(map(stem, words(text))))
    min_freq = doc_freqs.most_common(MAX_TERMS)[-1][1]
    mean_length = np.mean([len(words(text)) for text in TEXTS])

    def compute_expected_features(query, text, rank):
        query_words = set(words(query))
        passage_words = words(text)
        idf = {
            stem(w): math.log(
                (len(TEXTS) + 1) / (max(doc_freqs[stem(w)], min_freq) + 0.5)
            )
            for w in query_words
        }
        tf = Counter(map(stem, passage_words))
        length_norm = 1.5 * (0.25 + 0.75 * len(passage_words) / mean_length)
        return [
            len(query_words.intersection(passage_words)) / len(query_words),
            sum(idf[term] for term in idf if tf[term]) / sum(idf.values()),
            sum(idf[term] * tf[term] / (tf[term] + length_norm) for term in idf)
            / sum(idf.values()),
            np.dot(vectors[query], vectors[text]),
            math.log(1 + len(passage_words)),
            math.log(rank),
        ]

    assert inputs == {
        (query_id, rank): (
            pytest.approx(compute_expected_features(query, text, rank), abs=1e-6)
            if words(query)
            else None
        )
        for query_id, query in enumerate(QUERIES)
        for rank, text in enumerate([*TEXTS, None], 1)
    }


def test_loaded_model_scores_with_training_features(
    spark, output, signals, passages, searches, ranked, inputs, monkeypatch
):
    FittedReranker(signals, WEIGHTS).save(spark, output)
    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(fitted_reranker, "save")
        FittedReranker(
            PairSignals(signals.common[:1], 99, 1.0, signals.latent), WEIGHTS[::-1]
        ).save(spark, output)
    scorer = FittedReranker.load(spark, output).scorer(spark)
    candidates_df = ranked.join(
        searches.select(*KEYS, scorer.prepare(F.col("text")).alias("query")), KEYS
    )
    actual = rows(rerank(candidates_df, KEYS, passages, scorer))
    assert {(row["query_id"], row["old_rank"]): row["score"] for row in actual} == {
        key: features and pytest.approx(np.dot(features, WEIGHTS))
        for key, features in inputs.items()
    }
    assert all(
        row["rank"] == row["old_rank"] and not row["reranked"]
        for row in actual
        if row["score"] is None
    )


def test_training_targets_weight_relevant_documents_equally(spark):
    cases = {
        1: (["a", "x", "b", "a", None, "a"], ["b", "a", "a", None, "not found"], [1.0]),
        2: (["x", None], ["a", None], [1.0]),
        3: (["a"], None, [1.0]),
        4: (["a"], ["a"], None),
    }
    records = [
        {
            "query_id": qid,
            "fold": 0,
            "rank": rank,
            "doc_id": doc_id,
            "relevant_doc_ids": relevant,
            "inputs": features,
        }
        for qid, (retrieved, relevant, features) in cases.items()
        for rank, doc_id in enumerate(retrieved, 1)
    ]
    schema = "query_id bigint, fold int, rank int, doc_id string, relevant_doc_ids array<string>, inputs array<double>"
    training_df = build_training_lists(
        create_local_df(spark, records[::-1], schema), ["query_id"]
    )
    assert collect_by_key(training_df, "query_id", "targets") == {
        1: pytest.approx([1 / 6, 0, 1 / 2, 1 / 6, 0, 1 / 6])
    }


@pytest.mark.parametrize("noise", [1.0, 0.0], ids=["noisy", "separable"])
def test_each_model_minimizes_loss_on_its_training_folds(spark, noise):
    rng = np.random.default_rng(5)
    config = ListwiseFitConfig(folds=3, penalty=0.5)
    records = []
    for i in range(90):
        features = rng.normal(size=(1 + i % 7, 3)) * [1, 30, 0] + [0, 0, i]
        label = np.argmax(
            features @ [2, -0.05, 0] + noise * rng.gumbel(size=len(features))
        )
        records.append(
            {
                "fold": i % 3,
                "inputs": features.tolist(),
                "targets": np.eye(len(features))[label].tolist(),
            }
        )
    df = create_local_df(
        spark, records, "fold int, inputs array<array<double>>, targets array<double>"
    ).repartition(4)

    def objective(weights, held_out_fold):
        scores = [
            (np.dot(row["inputs"], weights), row["targets"])
            for row in records
            if row["fold"] != held_out_fold
        ]
        loss = sum(
            math.log(np.exp(logits).sum()) - logits @ targets
            for logits, targets in scores
        )
        return loss + config.penalty * weights @ weights / 2

    models = fit_listwise_weights(df, 3, config)
    assert (
        models.shape == (4, 3) and (models[:, 0] > 1).all() and (models[:, 1] < 0).all()
    )
    for fold, weights in enumerate(models):
        central_diffs = [
            objective(weights + step, fold) - objective(weights - step, fold)
            for step in 1e-6 * np.eye(3)
        ]
        assert np.abs(central_diffs).max() / 2e-6 < 1e-4


@pytest.fixture(scope="module")
def trained(spark, any_data, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("reranker"))
    return model_dir, rows(
        train_reranker(spark, any_data, output=model_dir), "question_no"
    )


def test_baseline_rankers_match_reference_query(any_data, trained):
    expected = run_reference_query(any_data, "unfitted_rerankings")
    actual = [
        {name: row[name] for name in expected[0]}
        for row in trained[1]
        if row["ranker"] != "fitted"
    ]
    assert_same_rows(actual, expected)
    assert len(trained[1]) == len(expected) * 3 / 2


def test_fitted_reranker_beats_baselines_on_held_out_questions(
    spark, any_data, trained
):
    model_dir, results = trained
    questions = {
        row["question_no"]: row["question"]
        for row in read_table_rows(any_data, "eval_questions")
    }
    folds, ndcg = defaultdict(set), defaultdict(list)
    for row in results:
        folds[" ".join(questions[row["question_no"]].lower().split())].add(row["fold"])
        ndcg[row["strategy"], row["ranker"]].append(row["ndcg_10"])
    assert set(map(tuple, folds.values())) == {(fold,) for fold in range(5)}
    comparison = rows(load(spark, f"{model_dir}/reranker_comparison", "json"))
    assert len(comparison) == 9
    for entry in comparison:
        scores, fused, fitted = (
            np.array(ndcg[entry["strategy"], name])
            for name in (entry["ranker"], "fused", "fitted")
        )
        expected = (
            scores.mean(),
            (scores - fused).mean(),
            (scores - fused).std(ddof=1) / math.sqrt(len(scores)),
        )
        assert (
            entry["ndcg_10"],
            entry["ndcg_gain"],
            entry["gain_error"],
        ) == pytest.approx(expected)
        assert entry["ranker"] == "fitted" or fitted.mean() > scores.mean()


def test_search_jobs_use_saved_reranker(spark, any_data, trained):
    model_dir, results = trained
    sweep_df = evaluation.overfetch_sweep(
        spark, any_data, settings=[50], saved_reranker=model_dir
    )
    means = collect_by_key(sweep_df, "metric", "mean_value")
    held_out = [
        row
        for row in results
        if (row["ranker"], row["strategy"]) == ("fitted", "fixed")
    ]
    for metric in METRICS:
        assert means[metric] == pytest.approx(
            np.mean([row[metric] for row in held_out]), abs=0.02
        )
    hits = rows(
        search.search_batch(
            spark, any_data, settings=SearchSettings(saved_reranker=model_dir)
        )
    )
    reranked_hits = rows(search.rerank_hits(spark, any_data, saved_reranker=model_dir))
    # Word overlap scores lie in [0, 1], so a negative score must come from the fitted reranker.
    assert min(row["score"] or 0 for row in hits if row["search_mode"] == "hybrid") < 0
    assert min(row["score"] or 0 for row in reranked_hits) < 0
