"""Job that fits a text encoder on the corpus and compares its recall with an unfitted baseline."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.operators.retrieval.embedding import Encoder, make_hashing_encoder
from siftmill.operators.retrieval.evaluation import build_queries, with_ranking_metrics
from siftmill.operators.retrieval.hit_lists import collect_hits, explode_hits
from siftmill.operators.retrieval.latent_encoder import LatentEncoder, SvdConfig
from siftmill.operators.retrieval.search_store import count_by_strategy
from siftmill.operators.retrieval.vector_search import nearest_passages
from siftmill.plans.retrieval.inputs import Collection
from siftmill.runtime import (
    broadcast_if_small,
    run_concurrently,
    materialize,
    resolve_output_folder,
)
from siftmill.sources.outputs import save
from siftmill.sources.tables import read_stop_words, read_table

FITTED, UNFITTED = "fitted", "unfitted"


def _evaluate_encoder(
    passages: DataFrame, questions: DataFrame, name: str, encoder: Encoder
) -> DataFrame:
    """Return the encoder's ``hits`` and ``recall_10`` for each question and strategy that has results."""

    def embed(df: DataFrame, text_column: str) -> DataFrame:
        return materialize(
            df.withColumn("embedding", encoder(F.col(text_column))).drop(text_column)
        )

    keys = ["query_id", "strategy"]
    ranked_df = nearest_passages(
        embed(questions.select(*keys, "depth", "text"), "text"),
        embed(passages, "content"),
    )
    hits_with_judgments = collect_hits(
        ranked_df, keys, ["chunk_id", "doc_id", "score"]
    ).join(questions, keys)
    return materialize(
        with_ranking_metrics(hits_with_judgments, [10]).select(
            F.lit(name).alias("encoder"), *keys, "hits", "recall_10"
        )
    )


def train_text_encoder(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    index: str | None = None,
    top_k: int = 20,
    reduction: SvdConfig = SvdConfig(),
) -> DataFrame:
    """Fit and save a text encoder on all passages, then compare its test-set rankings with the unfitted baseline.

    Passages are read from the input table, or from the indexing job output at ``index``. Questions and relevance
    judgments are used only for evaluation. Pass ``output`` as ``saved_encoder`` to the indexing and search jobs.
    Recall per strategy for both encoders is also saved under ``output``.
    """
    folder = resolve_output_folder(spark, output)
    stop_words = read_stop_words(spark, data)
    collection = Collection(index)
    passages = collection.texts(spark, data)
    strategies = sorted(count_by_strategy(collection.passages(spark, data)))
    questions = build_queries(
        read_table(spark, data, "eval_questions"), strategies, top_k
    )
    evaluate = partial(_evaluate_encoder, passages, questions)

    def fit_and_evaluate() -> DataFrame:
        LatentEncoder.fit(passages, stop_words, reduction).save(spark, folder)
        return evaluate(FITTED, LatentEncoder.load(spark, folder).encoder(spark))

    fitted_df, unfitted_df = run_concurrently(
        spark,
        fit_and_evaluate,
        lambda: evaluate(UNFITTED, make_hashing_encoder(stop_words)),
    )
    rankings = fitted_df.unionByName(unfitted_df).withColumnRenamed(
        "query_id", "question_no"
    )
    mean_recall = broadcast_if_small(
        rankings.groupBy("encoder", "strategy").agg(
            F.avg("recall_10").alias("mean_recall_10")
        )
    )
    recall_pivot = (
        rankings.groupBy("strategy")
        .pivot("encoder", [FITTED, UNFITTED])
        .avg("recall_10")
    )
    save(recall_pivot, f"{folder}/encoder_recall", "json")
    hits = explode_hits(rankings, ["encoder", "question_no", "strategy", "recall_10"])
    return hits.join(mean_recall, ["encoder", "strategy"]).select(
        "encoder",
        "question_no",
        "strategy",
        "rank",
        "chunk_id",
        "doc_id",
        "score",
        "recall_10",
        "mean_recall_10",
    )
