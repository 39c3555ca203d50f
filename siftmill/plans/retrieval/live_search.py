"""Jobs for live indexes, which are updated incrementally from document revisions and stay searchable during updates."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.functions.clock import timestamp_literal
from siftmill.operators.retrieval.embedding import Encoder
from siftmill.operators.retrieval.evaluation import build_queries
from siftmill.operators.retrieval.keyword_search import Analyzer
from siftmill.operators.retrieval.live_index import LiveIndex
from siftmill.operators.retrieval.vector_search import nearest_passages
from siftmill.plans.retrieval.indexing import DEFAULT_REFRESH_DATE
from siftmill.plans.retrieval.inputs import resolve_encoder
from siftmill.runtime import run_concurrently, materialize, resolve_output_folder
from siftmill.sources.tables import read_stop_words, read_table


@dataclass(frozen=True)
class TextModels:
    """Text analyzer and encoder settings. ``saved_encoder`` is an output folder of ``train_text_encoder``."""

    stem: bool = False
    encoder: Encoder | None = None
    saved_encoder: str | None = None

    def load(self, spark: SparkSession, data: str) -> tuple[Analyzer, Encoder]:
        analyzer = Analyzer(read_stop_words(spark, data), self.stem)
        return analyzer, resolve_encoder(spark, data, self.encoder, self.saved_encoder)


def merge_document_revisions(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    models: TextModels = TextModels(),
    compact: bool = False,
) -> DataFrame:
    """Merge the revisions in ``data`` into the search indexes in ``output``, and return the index size per strategy.

    Only new and changed documents are chunked and embedded. Any search job can use ``output`` as its ``index``.
    ``compact`` also rewrites the index to remove passages superseded by later revisions.
    """
    index = LiveIndex(spark, resolve_output_folder(spark, output))
    index.merge(read_table(spark, data, "parsed_docs"), *models.load(spark, data))
    if compact:
        index.compact()
    return index.totals()


def _compare_keyword_and_vector_rankings(
    index: LiveIndex, questions: DataFrame, encoder: Encoder, top_k: int
) -> DataFrame:
    """Join keyword and vector results by rank for each question with search terms, using only the index."""
    keyword_index = index.keywords()
    strategies = [stats["strategy"] for stats in index.commit.totals]
    searchable = questions.select("question_no", "question").where(
        F.size(keyword_index.analyzer(F.col("question"))) > 0
    )
    queries = build_queries(
        materialize(searchable.withColumn("embedding", encoder(F.col("question")))),
        strategies,
        top_k,
    )
    join_keys = ["query_id", "strategy", "rank"]

    def make_search_task(
        prefix: str, search: Callable[[], DataFrame]
    ) -> Callable[[], DataFrame]:
        return lambda: search().select(
            *join_keys,
            *(F.col(name).alias(f"{prefix}_{name}") for name in ("chunk_id", "score")),
        )

    keyword_hits, vector_hits = run_concurrently(
        index.spark,
        make_search_task("keyword", lambda: keyword_index.search(queries)),
        make_search_task(
            "vector",
            lambda: nearest_passages(
                queries, index.passages(), dimension=len(index.commit.probe)
            ),
        ),
    )
    ranks = F.explode(
        F.sequence(F.lit(1), F.least("passage_count", "depth").cast("int"))
    ).alias("rank")
    queries_with_totals = queries.join(keyword_index.totals, "strategy").where(
        "depth > 0"
    )
    rank_spine = queries_with_totals.select(
        "query_id", "strategy", ranks, F.col("passage_count").alias("chunk_count")
    )
    return rank_spine.join(keyword_hits, join_keys, "left").join(
        vector_hits, join_keys, "left"
    )


def search_refreshed_index(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    since: str = DEFAULT_REFRESH_DATE,
    top_k: int = 20,
    models: TextModels = TextModels(),
) -> DataFrame:
    """Merge revisions saved on or after ``since`` into the indexes, then search them with every test question.

    If the index does not exist yet, it is first bootstrapped from the earlier revisions. Keyword and vector results
    are joined by rank and match those of a full rebuild. A search's columns are null at ranks beyond its last hit.
    """
    index = LiveIndex(spark, resolve_output_folder(spark, output))
    revisions = read_table(spark, data, "parsed_docs")
    analyzer, encoder = models.load(spark, data)
    if not index.exists():
        index.merge(
            revisions.where(F.col("saved_at") < timestamp_literal(since)),
            analyzer,
            encoder,
        )
    index.merge(
        revisions.where(F.col("saved_at") >= timestamp_literal(since)),
        analyzer,
        encoder,
    )
    rankings = _compare_keyword_and_vector_rankings(
        index, read_table(spark, data, "eval_questions"), encoder, top_k
    )
    return rankings.withColumnRenamed("query_id", "question_no")
