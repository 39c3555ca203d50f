"""Block pruning on a stored keyword index returns the same results while reading a small fraction of its bytes."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from siftmill.functions.columns import isin_with_pushdown
from siftmill.operators import groups
from siftmill.operators.retrieval import keyword_search
from siftmill.operators.retrieval.evaluation import build_queries
from siftmill.operators.retrieval.keyword_search import Analyzer
from siftmill.operators.retrieval.search_store import SearchStore
from siftmill.runtime import create_local_df
from siftmill.sources.tables import read_stop_words, read_table
from tests.support import assert_same_rows, rows, run_reference_query


@pytest.fixture(scope="module")
def library(spark, tmp_path_factory):
    """Index 60,000 synthetic passages with Zipf-like term frequencies, three of which contain 'needle'."""
    ranks = np.exp(
        np.random.default_rng(1).uniform(0, math.log(50_000), (60_000, 40))
    ).astype(int)
    token_lists = [
        [f"w{rank}" for rank in row[: 20 + i % 21]]
        for i, row in enumerate(ranks.tolist())
    ]
    for i in (7, 31_000, 59_000):
        token_lists[i].append("needle")
    ids = [f"{i:05d}" for i in range(len(token_lists))]
    table = pa.table(
        {
            "strategy": ["fixed"] * len(ids),
            "chunk_id": ids,
            "doc_id": ids,
            "content": map(" ".join, token_lists),
        }
    )
    store = SearchStore(spark, str(tmp_path_factory.mktemp("library")))
    store.write_keywords(spark.createDataFrame(table).repartition(2), Analyzer([]))
    return store, [Counter(tokens) for tokens in token_lists]


def reference_bm25(
    term_counts: list[Counter], query: str, depth: int
) -> list[tuple[str, float]]:
    mean_length = np.mean([counts.total() for counts in term_counts])
    scores = Counter()
    for term in query.split():
        postings = [
            (i, counts[term], counts.total())
            for i, counts in enumerate(term_counts)
            if term in counts
        ]
        idf = math.log((len(term_counts) - len(postings) + 0.5) / (len(postings) + 0.5))
        for i, tf, length in postings:
            scores[f"{i:05d}"] += (
                idf * tf * 2.5 / (tf + 1.5 * (0.25 + 0.75 * length / mean_length))
            )
    top_hits = sorted(scores.items(), key=lambda pair: (-round(pair[1], 9), pair[0]))[
        :depth
    ]
    return [(chunk_id, pytest.approx(score)) for chunk_id, score in top_hits]


def ask(store: SearchStore, query: str, depth: int) -> list[tuple[str, float]]:
    record = {"query_id": 1, "strategy": "fixed", "depth": depth, "text": query}
    query_df = create_local_df(
        store.spark,
        [record],
        "query_id bigint, strategy string, depth int, text string",
    )
    return [
        (row["chunk_id"], row["score"])
        for row in rows(store.keywords().search(query_df), "rank")
    ]


@pytest.fixture
def bytes_read(spark):
    """Yield a function that returns the number of bytes the session has read from files.

    Vectored reads would bypass the counter, and the default read-ahead is a large fraction of files this small.
    """
    file_system_class = spark._jvm.org.apache.hadoop.fs.FileSystem
    local_fs_conf = file_system_class.getLocal(
        spark._jsc.hadoopConfiguration()
    ).getConf()
    original_buffer_size = local_fs_conf.get("io.file.buffer.size")
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    local_fs_conf.set("io.file.buffer.size", "512")
    yield lambda: sum(
        stats.getBytesRead() for stats in file_system_class.getAllStatistics()
    )
    local_fs_conf.set("io.file.buffer.size", original_buffer_size)
    spark.conf.unset("parquet.hadoop.vectored.io.enabled")


def test_rare_term_query_reads_small_fraction_of_index(
    library, bytes_read, monkeypatch
):
    store, term_counts = library

    def measure_query_bytes() -> int:
        bytes_before = bytes_read()
        assert ask(store, "needle", 10) == reference_bm25(term_counts, "needle", 10)
        return bytes_read() - bytes_before

    index_bytes = sum(
        path.stat().st_size for path in Path(store.folder).rglob("*.parquet")
    )
    pruned_scan_bytes = measure_query_bytes()
    monkeypatch.setattr(groups, "MAX_LISTED_VALUES", 0)
    full_scan_bytes = measure_query_bytes()
    assert (
        pruned_scan_bytes < 0.04 * index_bytes
        and pruned_scan_bytes < 0.1 * full_scan_bytes
    )


@pytest.mark.parametrize(
    ("query", "depth", "most_blocks"),
    [("needle w5 w6", 3, 3), ("w5", 10, 20), ("w5 w6 w6 w9", 25, 470)],
)
def test_score_bounds_prune_blocks_without_losing_results(
    library, monkeypatch, query, depth, most_blocks
):
    (store, term_counts), original_promising_blocks, block_counts = (
        library,
        keyword_search.promising_blocks,
        [],
    )

    def promising_blocks_spy(*args):
        blocks_df = original_promising_blocks(*args)
        block_counts.append(blocks_df.count())
        return blocks_df

    monkeypatch.setattr(keyword_search, "promising_blocks", promising_blocks_spy)
    assert ask(store, query, depth) == reference_bm25(term_counts, query, depth)
    assert 0 < block_counts[0] <= most_blocks


@pytest.mark.parametrize(
    ("per_bound", "listed"),
    [(0, 2000), (10**6, 2000), (0, 0)],
    ids=["bounds", "all_blocks", "scan"],
)
def test_all_index_access_paths_match_reference_ranking(
    spark, any_data, output, monkeypatch, per_bound, listed
):
    monkeypatch.setattr(keyword_search, "MIN_POSTINGS_PER_BOUND", per_bound)
    monkeypatch.setattr(groups, "MAX_LISTED_VALUES", listed)
    analyzer = Analyzer(read_stop_words(spark, any_data))
    passages_df = read_table(spark, any_data, "passages")
    index = SearchStore(spark, output).write_keywords(
        passages_df.repartition(16), analyzer
    )
    queries_df = build_queries(
        read_table(spark, any_data, "eval_questions"),
        ["fixed", "semantic", "hierarchical"],
        3,
    )
    expected = [
        row
        for row in run_reference_query(any_data, "keyword_search")
        if row["rank"] <= 3
    ]
    assert_same_rows(
        index.search(queries_df).withColumnRenamed("query_id", "question_no"), expected
    )


@pytest.mark.parametrize("count", [0, 35, 300])
def test_isin_with_pushdown_handles_special_characters(spark, count):
    special_values = ["it's", "a\\", "') OR true --", "é\n", "", "${x}"]
    values = [*special_values, *map(str, range(count))][:count]
    df = create_local_df(
        spark, [{"term": term} for term in [*values, "other"]], "term string"
    )
    assert sorted(
        row["term"] for row in rows(df.where(isin_with_pushdown("term", values)))
    ) == sorted(values)
