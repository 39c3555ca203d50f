"""Test incrementally updated indexes against reference SQL queries over a full rebuild."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from siftmill.operators import groups
from siftmill.operators.retrieval import live_index
from siftmill.operators.retrieval.chunking import to_passages
from siftmill.operators.retrieval.embedding import (
    make_hashing_encoder,
    make_model_encoder,
)
from siftmill.operators.retrieval.keyword_search import Analyzer
from siftmill.operators.retrieval.live_index import LiveIndex
from siftmill.plans.retrieval import live_search, search
from siftmill.plans.retrieval.inputs import Collection, read_current_documents
from siftmill.plans.retrieval.search_log import SearchSettings
from siftmill.runtime import create_local_df
from siftmill.sources.tables import SCHEMAS, read_stop_words, read_table
from siftmill.streaming.feeds import StreamSource
from siftmill.streaming.retrieval import search_index_stream
from tests.support import (
    InputTables,
    assert_same_rows,
    timestamp_at,
    rows,
    run_reference_query,
    read_table_rows,
)

DEFAULT_ANALYZER_AND_ENCODER = (Analyzer([]), make_hashing_encoder([]))


def rebuild_input_tables(spark, data: str, target_dir: Path) -> str:
    """Write input tables with the current chunks as passages, using the built-in encoder for passages and questions."""
    tables = InputTables(target_dir)
    encoder = make_hashing_encoder(read_stop_words(spark, data))
    chunks_df = to_passages(read_current_documents(spark, data))
    questions_df = read_table(spark, data, "eval_questions")
    tables.add(
        "passages",
        chunks_df.withColumn("embedding", encoder(F.col("content"))).toArrow(),
    )
    tables.add(
        "eval_questions",
        questions_df.withColumn("embedding", encoder(F.col("question"))).toArrow(),
    )
    return tables.copy(data, "stop_words")


def assert_same_ranking(actual: list[dict], rebuilt_data: str) -> None:
    for mode in ("keyword", "vector"):
        columns = {name: name for name in ("question_no", "strategy", "rank")}
        columns |= {name: f"{mode}_{name}" for name in ("chunk_id", "score")}
        hits = [
            {name: row[source] for name, source in columns.items()}
            for row in actual
            if row[f"{mode}_chunk_id"]
        ]
        expected = run_reference_query(rebuilt_data, f"{mode}_search")
        assert_same_rows(
            hits,
            [
                {name: row[name] for name in columns}
                for row in expected
                if row["rank"] <= 20
            ],
        )


def revisions(spark, minute: int, **contents: str | None):
    records = [
        {"doc_id": doc_id, "content": text, "saved_at": timestamp_at(minutes=minute)}
        for doc_id, text in contents.items()
    ]
    return create_local_df(spark, records, SCHEMAS["parsed_docs"])


def texts(index: LiveIndex) -> list[str]:
    return sorted(
        row["content"] for row in rows(index.passages().where("strategy = 'fixed'"))
    )


def test_refreshed_index_ranking_matches_full_rebuild(
    spark, any_data, tmp_path, output
):
    actual = rows(live_search.search_refreshed_index(spark, any_data, output=output))
    rebuilt_data = rebuild_input_tables(spark, any_data, tmp_path)
    assert_same_ranking(actual, rebuilt_data)
    counts = {
        row["strategy"]: row["passage_count"]
        for row in run_reference_query(rebuilt_data, "keyword_index_stats")
    }
    assert {(row["strategy"], row["chunk_count"]) for row in actual} == set(
        counts.items()
    )
    assert len(actual) == 3 * 20 * sum(
        any(row["embedding"]) for row in read_table_rows(rebuilt_data, "eval_questions")
    )
    rerun_df = live_search.merge_document_revisions(spark, any_data, output=output)
    assert_same_rows(rerun_df, run_reference_query(rebuilt_data, "keyword_index_stats"))
    assert LiveIndex(spark, output).commit.number == 2


def test_stream_handles_out_of_order_revisions_with_compaction(
    spark, data, tables, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(live_index, "MAX_SEGMENTS", 2)
    records = read_table_rows(data, "parsed_docs")
    random.Random(1).shuffle(records)
    for batch in (records[:80], records[80:95], records[90:]):
        tables.add("parsed_docs", batch)
    stats_df = search_index_stream(
        spark,
        tables.copy(data, "stop_words"),
        output=output,
        feed=StreamSource(files_per_batch=1),
    )
    rebuilt_data = rebuild_input_tables(spark, data, tmp_path / "whole")
    index = LiveIndex(spark, output)
    assert_same_rows(stats_df, run_reference_query(rebuilt_data, "keyword_index_stats"))
    assert (
        len(index.commit.segments),
        index.commit.number,
        len(index.superseded()),
    ) == (2, 4, 1)
    assert_same_rows(
        index.keywords().weights,
        run_reference_query(rebuilt_data, "keyword_term_weights"),
    )
    assert_same_ranking(
        rows(live_search.search_refreshed_index(spark, data, output=output)),
        rebuilt_data,
    )
    index.compact()
    assert_same_rows(
        index.keywords().inverted(),
        run_reference_query(rebuilt_data, "keyword_postings"),
    )


@pytest.mark.parametrize("listed", [0, 100], ids=["joined", "listed"])
def test_only_changed_documents_are_encoded(
    spark, output, tmp_path, monkeypatch, listed
):
    monkeypatch.setattr(groups, "MAX_LISTED_VALUES", listed)
    log_path = tmp_path / "encoded.txt"
    index = LiveIndex(spark, output)

    def spy_model(batch: list[str]) -> np.ndarray:
        with open(log_path, "a") as file:
            file.write("".join(f"{text}\n" for text in batch))
        return np.ones((len(batch), 2))

    def merge(minute: int, **contents: str | None) -> set[str]:
        log_path.write_text("")
        index.merge(
            revisions(spark, minute, **contents),
            Analyzer([]),
            make_model_encoder(lambda: spy_model),
        )
        return set(log_path.read_text().splitlines()) - {live_index.PROBE_TEXT}

    assert merge(1, a="ant bee", b="bee cat", c="cat") == {"ant bee", "bee cat", "cat"}
    assert merge(3, a="ant bee", b="bee dog", c=" ", d="eel") == {"bee dog", "eel"}
    assert merge(2, a="late", c="late") == set()
    assert texts(index) == ["ant bee", "bee dog", "eel"]
    term_weights = rows(index.keywords().weights.where("strategy = 'fixed'"), "term")
    assert [(row["term"], row["df"]) for row in term_weights] == [
        ("ant", 1),
        ("bee", 2),
        ("dog", 1),
        ("eel", 1),
    ]
    merge(4, a=None, b="", d="")
    assert texts(index) == index.commit.totals == []


def test_interrupted_merge_leaves_index_searchable_and_can_be_retried(
    spark, small_data, output, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    LiveIndex(spark, output).merge(
        revisions(spark, 1, a="old", b="bee", c="cat"), *DEFAULT_ANALYZER_AND_ENCODER
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(live_index, "publish_text", raise_interrupted)
        LiveIndex(spark, output).merge(
            revisions(spark, 2, a="fresh"), *DEFAULT_ANALYZER_AND_ENCODER
        )
    index = LiveIndex(spark, output)
    assert texts(index) == ["bee", "cat", "old"] and len(index.superseded()) == 1
    index.merge(revisions(spark, 2, a="fresh"), *DEFAULT_ANALYZER_AND_ENCODER)
    settings = SearchSettings(ask=["old", "fresh"], search_mode="keyword", rerank=False)
    hits = rows(
        search.search_batch(
            spark, small_data, collection=Collection(output), settings=settings
        )
    )
    assert [(row["query_id"], row["doc_id"]) for row in hits] == [(2, "a")]
    with pytest.raises(ValueError, match="another analyzer"):
        index.merge(
            revisions(spark, 3),
            Analyzer([], stem=True),
            DEFAULT_ANALYZER_AND_ENCODER[1],
        )
    with pytest.raises(ValueError, match="another encoder"):
        index.merge(
            revisions(spark, 3),
            DEFAULT_ANALYZER_AND_ENCODER[0],
            make_hashing_encoder(["the"]),
        )
