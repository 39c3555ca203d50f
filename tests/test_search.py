"""Edge-case tests for ranking: sharding, ties, stemming, approximate search, stored indexes and external models."""

import math
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from siftmill.catalog import JOBS
from siftmill.functions import selection
from siftmill.functions.selection import top_k_per_row
from siftmill.functions.stemming import stem
from siftmill.operators.retrieval import keyword_search, sharding
from siftmill.operators.retrieval.cluster_index import ClusterIndex, ClusteringConfig
from siftmill.operators.retrieval.keyword_search import (
    Analyzer,
    KeywordIndex,
    postings_of,
)
from siftmill.operators.retrieval.reranking import model_scorer
from siftmill.operators.retrieval.search_store import SearchStore
from siftmill.plans.retrieval import indexing, search
from siftmill.plans.retrieval.inputs import Collection
from siftmill.plans.retrieval.search_log import SearchSettings
from siftmill.sources.outputs import load
from siftmill.sources.tables import read_stop_words, read_table
from tests.support import (
    InputTables,
    assert_same_rows,
    timestamp_at,
    collect_by_key,
    read_unit_embeddings,
    rows,
    run_reference_query,
    read_table_rows,
)

# Words and their stems, from the examples in Porter's paper.
STEMMING_CASES = """
    caresses:caress ponies:poni ties:ti cats:cat feed:feed agreed:agre plastered:plaster bled:bled motoring:motor
    sing:sing conflated:conflat troubled:troubl sized:size hopping:hop tanned:tan falling:fall hissing:hiss
    failing:fail filing:file happy:happi sky:sky relational:relat conditional:condit rational:ration
    conformabli:conform vietnamization:vietnam decisiveness:decis hopefulness:hope triplicate:triplic formative:form
    electrical:electr revival:reviv allowance:allow airliner:airlin replacement:replac adjustment:adjust
    adoption:adopt communism:commun probate:probat rate:rate cease:ceas controll:control roll:roll
    generalizations:gener oscillators:oscil"""


def make_passage(passage_no, content, embedding=None, strategy="fixed"):
    ids = {
        "chunk_id": f"c{passage_no}",
        "doc_id": f"d{passage_no}",
        "chunk_index": 0,
        "strategy": strategy,
    }
    return ids | {
        "content": content,
        "embedding": embedding,
        "metadata": {"doc_type": "api"},
    }


def make_logged_query(query_id, text, reply=None, **options):
    return {
        "query_id": query_id,
        "asked_at": timestamp_at(minutes=query_id),
        "query_text": text,
        "rewrite_reply": reply,
        **options,
    }


@pytest.fixture
def tiny_tiles(monkeypatch):
    limits = {
        "MAX_BROADCAST_QUERIES": 0,
        "SHARD_PASSAGES": 50,
        "MIN_BLOCK_QUERIES": 8,
        "MAX_BLOCK_QUERIES": 40,
    }
    for name, value in limits.items():
        monkeypatch.setattr(sharding, name, value)
    monkeypatch.setattr(selection, "MATRIX_CELLS", 300)
    monkeypatch.setattr(keyword_search, "MATRIX_CELLS", 300)
    monkeypatch.setattr(keyword_search, "MAX_LISTED_TERMS", 0)


@pytest.fixture
def copies(tables, data):
    """Build a dataset where a third of the passages share a text and embedding, and "common" has a negative IDF."""
    vectors = np.random.default_rng(3).normal(size=(300, 64)).tolist()
    passages = [
        (
            make_passage(n, "common twin", vectors[0])
            if n % 3 == 0
            else make_passage(n, f"common w{n % 7}", vectors[n])
        )
        for n in range(300)
    ]
    tables.add(
        "passages",
        [
            *passages,
            make_passage(0, "common", vectors[1], "lone"),
            make_passage(0, None, None, "void"),
        ],
    )
    queries = [
        make_logged_query(
            len(mode) * 100 + n,
            text,
            embedding=vectors[n],
            search_mode=mode,
            doc_type="api",
            **options,
        )
        for mode in ("keyword", "semantic", "hybrid")
        for n, (text, options) in enumerate(
            [
                ("twin twin common", {"top_k": 70}),
                (
                    "w1 common",
                    {
                        "top_k": 2**31 - 1,
                        "alpha": float("nan"),
                        "min_similarity": float("nan"),
                    },
                ),
                ("the", {"top_k": -1, "alpha": 7.0}),
                ("common", {"strategy": "lone"}),
                ("common", {"strategy": "void"}),
            ]
        )
    ]
    tables.add("search_log", queries)
    return tables.copy(data, "stop_words")


@settings(deadline=None, database=None)
@given(
    arrays(
        float,
        (4, 9),
        elements=st.sampled_from([-np.inf, -1, 0, 0.5, 0.5 + 2e-10, 0.5 + 9e-10, 3e6]),
    ),
    st.integers(1, 12),
)
def test_top_k_per_row_selects_highest_scores(scores, k):
    expected = {
        (row, column)
        for row, values in enumerate(scores)
        for column in sorted(
            np.flatnonzero(values > -np.inf), key=lambda c, v=values: -round(v[c], 9)
        )[:k]
    }
    assert set(zip(*top_k_per_row(scores, k)[:2], strict=True)) == expected


@pytest.mark.parametrize(
    "name", ["hybrid_search", "vector_search_filtered", "search_batch"]
)
def test_tiled_search_matches_reference(spark, data, tiny_tiles, name):
    assert_same_rows(JOBS[name](spark, data), run_reference_query(data, name))


@pytest.mark.parametrize("name", ["vector_search_filtered", "search_batch"])
@pytest.mark.parametrize("tiled", [False, True])
def test_search_handles_duplicate_passages_and_out_of_range_options(
    spark, copies, request, tiled, name
):
    if tiled:
        request.getfixturevalue("tiny_tiles")
    assert_same_rows(JOBS[name](spark, copies), run_reference_query(copies, name))


@pytest.mark.parametrize("others", [3, 98])
def test_bm25_matches_manual_calculation_for_common_and_rare_terms(
    spark, tables, others
):
    texts = ["cat cat dog dog", "cat bird", *["fish fish fish"] * others]
    tables.add("passages", [make_passage(n, text) for n, text in enumerate(texts)])
    tables.add("eval_questions", [{"question_no": 1, "question": "Cat, cat or dog?"}])
    scores = collect_by_key(
        search.keyword_search(spark, tables.add("stop_words", [{"word": "or"}])),
        "chunk_id",
        "score",
    )
    # The average passage length is 3, so the length normalization factors are 1.875 and 1.125.
    cat_idf = math.log((others + 0.5) / 2.5)
    dog_idf = math.log((others + 1.5) / 1.5)
    assert scores == pytest.approx(
        {"c0": (2 * cat_idf + dog_idf) * 5 / 3.875, "c1": 2 * cat_idf * 2.5 / 2.125}
    )


@pytest.mark.parametrize("listed", [0, 10])
def test_postings_are_filtered_to_query_terms(spark, tables, monkeypatch, listed):
    monkeypatch.setattr(keyword_search, "MAX_LISTED_TERMS", listed)
    data = tables.add(
        "passages",
        [
            make_passage(0, "cat cat dog"),
            make_passage(1, "fish"),
            make_passage(2, None),
        ],
    )
    index = KeywordIndex.build(read_table(spark, data, "passages"), Analyzer([]))
    [row] = rows(
        postings_of(
            index.postings,
            spark.sql("SELECT explode(array('cat', 'cat', 'owl')) AS term"),
        )
    )
    assert (row["chunk_id"], row["chunk_length"], row["postings"]) == (
        "c0",
        3,
        [{"term": "cat", "tf": 2}],
    )


def test_stemmer_matches_porter_examples():
    expected = dict(pair.split(":") for pair in STEMMING_CASES.split()) | {
        "is": "is",
        "x_2s": "x_2",
        "analogi": "analogi",
    }
    assert {word: stem(word) for word in expected} == expected
    assert stem("normalizing") == stem("normalized") == stem("normalization")


def test_stemmed_search_equals_plain_search_of_stemmed_texts(spark, tables, any_data):
    stop_words = read_stop_words(spark, any_data)

    def stem_text(text):
        words = re.findall(r"\w\w+", (text or "").lower())
        return " ".join(
            stem(word) for word in words if word.isascii() and word not in stop_words
        )

    for table, column in (("passages", "content"), ("eval_questions", "question")):
        tables.add(
            table,
            [
                row | {column: stem_text(row[column])}
                for row in read_table_rows(any_data, table)
            ],
        )
    expected = run_reference_query(tables.add("stop_words", []), "keyword_search")
    assert_same_rows(search.keyword_search_stemmed(spark, any_data), expected)


def test_rank_fusion_weights_semantic_and_keyword_ranks(spark, small_data):
    fused_hit = (
        search.hybrid_search(spark, small_data)
        .where("semantic_rank = 1 AND keyword_rank = 3")
        .first()
    )
    assert fused_hit.score == pytest.approx(0.016237, abs=1e-6)
    with pytest.raises(ValueError, match="alpha"):
        search.hybrid_search(spark, small_data, alpha=1.5)


@pytest.mark.parametrize("tiled", [False, True])
def test_approximate_search_meets_recall_target(
    spark, any_data, output, request, tiled
):
    if tiled:
        request.getfixturevalue("tiny_tiles")
    passages, cosines, top_10_cutoffs = (
        read_unit_embeddings(any_data, "passages"),
        {},
        {},
    )
    for query, query_vector in read_unit_embeddings(any_data, "search_log"):
        strategy = "fixed" if query["strategy"] is None else query["strategy"]
        query_cosines = {
            row["chunk_id"]: max(vector @ query_vector, 0)
            for row, vector in passages
            if row["strategy"] == strategy
        }
        cosines |= {
            (query["query_id"], chunk_id): cosine
            for chunk_id, cosine in query_cosines.items()
        }
        top_10_cutoffs |= {
            query["query_id"]: cosine
            for cosine in sorted(query_cosines.values())[-10:-9]
        }
    hits = rows(
        search.vector_search_approx(
            spark,
            any_data,
            output=output,
            clustering=ClusteringConfig(70 if tiled else 999),
        )
    )
    assert all(
        row["score"] == pytest.approx(cosines[row["query_id"], row["chunk_id"]])
        for row in hits
    )
    assert max(Counter(row["query_id"] for row in hits).values()) == 10
    assert sum(
        row["score"] >= top_10_cutoffs[row["query_id"]] - 1e-9 for row in hits
    ) >= 0.9 * 10 * len(top_10_cutoffs)
    assert ClusterIndex.load(spark, output).passages.count() == len(passages)


def test_cluster_index_handles_duplicates_and_single_passage_collection(spark, copies):
    hit_counts = Counter(
        row["query_id"] for row in rows(search.vector_search_approx(spark, copies))
    )
    assert [hit_counts[query_id] for query_id in range(600, 605)] == [10, 10, 10, 1, 0]


def test_batch_search_with_cluster_index_meets_recall_target(spark, data, output):
    def get_semantic_hits(results):
        return {
            (row["query_id"], row["chunk_id"])
            for row in results
            if row["search_mode"] == "semantic"
        }

    search.vector_search_approx(spark, data, output=output)
    exact_hits = get_semantic_hits(run_reference_query(data, "search_batch"))
    approx_hits = get_semantic_hits(
        rows(
            search.search_batch(
                spark, data, settings=SearchSettings(cluster_index=output)
            )
        )
    )
    assert len(approx_hits & exact_hits) >= 0.9 * len(exact_hits)


def test_batch_search_uses_stored_indexes_and_falls_back_to_semantic(
    spark, data, output
):
    store = SearchStore(spark, f"{output}/index")
    passages_df = read_table(spark, data, "passages")
    store.write_collections(passages_df)
    collection = Collection(index=store.folder)
    assert {
        row["search_mode"]
        for row in rows(search.search_batch(spark, data, collection=collection))
    } == {"semantic"}
    store.write_keywords(passages_df, Analyzer(read_stop_words(spark, data)), ["fixed"])
    hits = rows(search.search_batch(spark, data, output=output, collection=collection))
    fixed_query_ids = {
        row["query_id"]
        for row in read_table_rows(data, "search_log")
        if row["strategy"] in (None, "fixed")
    }
    expected = [
        row
        for row in run_reference_query(data, "search_batch")
        if row["query_id"] in fixed_query_ids
    ]
    assert_same_rows(
        [row for row in hits if row["query_id"] in fixed_query_ids], expected
    )
    assert {
        row["search_mode"] for row in hits if row["query_id"] not in fixed_query_ids
    } == {"semantic"}
    saved, rejected = (
        rows(load(spark, f"{output}/{name}", "json"))
        for name in ("search_results", "rejected_searches")
    )
    assert rejected and len(saved) + len(rejected) == len(
        read_table_rows(data, "search_log")
    )
    assert sum(len(row["hits"]) for row in saved) == len(hits)


@pytest.mark.parametrize("mode", ["keyword", "semantic", "hybrid"])
def test_ad_hoc_query_on_built_index_ranks_matching_chunk_first(
    spark, small_data, output, mode
):
    indexing.build_search_index(
        spark, small_data, output=output, strategies=["fixed"], stem=True
    )
    chunk = (
        indexing.chunk_fixed(spark, small_data)
        .where("word_count > 30")
        .orderBy("word_count")
        .first()
    )
    search_settings = SearchSettings(
        ask=[chunk.content], search_mode=mode, top_k=3, rerank=False
    )
    hits = rows(
        search.search_batch(
            spark, small_data, collection=Collection(output), settings=search_settings
        ),
        "rank",
    )
    assert len(hits) == 3 and hits[0]["chunk_id"] == chunk.chunk_id


def test_scorer_failure_is_isolated_to_one_answer(spark, tables):
    def score_by_length(query, texts):
        if query == "fail":
            raise RuntimeError("made-up outage")
        return [len(text) for text in texts]

    hits = [{"chunk_id": chunk_id} for chunk_id in ("c1", "gone", "c3")]
    tables.add("passages", [make_passage(n, "x" * n) for n in (1, 3)])
    tables.add(
        "eval_questions",
        [
            {"question_no": 1, "question": "fine"},
            {"question_no": 2, "question": "fail"},
        ],
    )
    tables.add(
        "answer_log",
        [
            {"answer_id": n, "question_no": n, "strategy": "fixed", "hits": hits}
            for n in (1, 2, 3)
        ],
    )
    results = rows(
        search.rerank_hits(
            spark, tables.folder, top_k=2, scorer=model_scorer(lambda: score_by_length)
        ),
        "answer_id",
        "rank",
    )
    assert [(row["old_rank"], row["score"], row["reranked"]) for row in results] == [
        (3, 3.0, True),
        (1, 1.0, True),
        *[(1, None, False), (2, None, False)] * 2,
    ]


def test_live_model_is_called_only_on_cache_misses(spark, tables, tmp_path, output):
    call_log_path = tmp_path / "calls.txt"

    def fake_model(prompt):
        text = prompt.split("\n")[-2]
        with open(call_log_path, "a") as call_log:
            call_log.write(f"{text}\n")
        if text == "FLAKY":
            raise TimeoutError
        return f'"{text} rewritten"'

    seed_data = InputTables(tmp_path / "earlier").add(
        "search_log", [make_logged_query(0, "known", "stored rewrite")]
    )
    search.rewrite_cache_merge(spark, seed_data, output=output)
    texts = ["new", " NEW", "FLAKY", "flaky", "Flaky", "Known", " "]
    data = tables.add(
        "search_log",
        [make_logged_query(n, text, "unused") for n, text in enumerate(texts)],
    )
    results = (
        search.rewrite_queries(spark, data, model=lambda: fake_model, cache=output)
        .orderBy("query_id")
        .collect()
    )
    assert [tuple(row)[1:] for row in results] == [
        ("new rewritten", False, False),
        ("new rewritten", True, False),
        ("FLAKY", False, True),
        ("flaky rewritten", False, False),
        ("flaky rewritten", True, False),
        ("stored rewrite", True, False),
    ]
    assert sorted(Path(call_log_path).read_text().split()) == ["FLAKY", "flaky", "new"]
    skipped = rows(search.rewrite_queries(spark, data, rewrite=False), "query_id")
    assert [(row["rewritten"], row["rewrite_skipped"]) for row in skipped] == [
        (text, True) for text in texts[:-1]
    ]


def test_live_model_is_retried_after_repeated_failures(spark, tables):
    def fake_model(prompt):
        return "recovered" if prompt.split("\n")[-2] == "flaky" else "''"

    texts = ["FLAKY"] * 22 + ["flaky", "FLAKY"]
    data = tables.add(
        "search_log",
        [
            make_logged_query(n, text, fake_model(f"{text}\n"))
            for n, text in enumerate(texts)
        ],
    )
    live_results = rows(
        search.rewrite_queries(spark, data, model=lambda: fake_model), "query_id"
    )
    assert [row["rewritten"] for row in live_results] == ["FLAKY"] * 22 + [
        "recovered"
    ] * 2
    assert_same_rows(search.rewrite_queries(spark, data), live_results)


def test_rewrite_cache_reports_daily_stats_and_can_be_cleared(spark, tables, output):
    queries = [
        (0, "a b", "x"),
        (0, " A B", "y"),
        (0, "c", None),
        (1, " ", "x"),
        (3, "a  b", "x"),
        (4, "c", "x"),
    ]
    search_log = [
        make_logged_query(n, text, reply)
        | {"asked_at": timestamp_at(days=day, hours=23)}
        for n, (day, text, reply) in enumerate(queries)
    ]
    data = tables.add("search_log", search_log)
    search.rewrite_cache_merge(spark, data, output=output, size=2)
    daily_stats = (
        search.rewrite_cache_stats(spark, data, output=output, size=2)
        .orderBy("day")
        .collect()
    )
    assert [(row.day.day, *row[1:]) for row in daily_stats] == [
        (3, 2, 1, 1, 2, 0.5),
        (4, 0, 1, 1, 2, 0.5),
        (6, 1, 2, 2, 2, 1.0),
        (7, 1, 3, 2, 2, 1.0),
    ]
    assert tuple(load(spark, f"{output}/rewrite_cache_state", "json").first()) == (
        2,
        2,
        1.0,
    )
    search.rewrite_cache_stats(spark, data, output=output, size=2, clear=True)
    assert tuple(load(spark, f"{output}/rewrite_cache_state", "json").first()) == (
        0,
        2,
        0.0,
    )
    assert not collect_by_key(
        search.rewrite_queries(spark, data, cache=output), "query_id", "from_cache"
    )[5]


def test_rewrite_cache_merge_is_order_independent_and_idempotent(
    spark, data, tmp_path, output
):
    search_log = read_table_rows(data, "search_log")
    for batch_no, batch in enumerate(
        [search_log[2::3], search_log[::3], search_log[1::3], search_log[::3]]
    ):
        cache_df = search.rewrite_cache_merge(
            spark,
            InputTables(tmp_path / str(batch_no)).add("search_log", batch),
            output=output,
        )
    assert_same_rows(cache_df, run_reference_query(data, "rewrite_cache_merge"))


def test_excerpt_truncation_boundaries(spark, tables):
    cases = [
        ("\U0001f331" * 1000, "none"),
        ("x" * 700 + ". " + "y" * 400, "word"),
        ("x" * 701 + ". " + "y" * 400, "sentence"),
        ("x" * 998 + ". y", "sentence"),
        ("x" * 999 + ". y", "hard"),
        (" " + "x\u00a0" * 600, "hard"),
    ]
    data = tables.add(
        "passages", [make_passage(n, text) for n, (text, _) in enumerate(cases)]
    )
    assert collect_by_key(search.passage_excerpts(spark, data), "chunk_id", "cut") == {
        f"c{n}": case[1] for n, case in enumerate(cases)
    }
    assert_same_rows(
        search.passage_excerpts(spark, data),
        run_reference_query(data, "passage_excerpts"),
    )
