"""Jobs that evaluate retrieval against the test set to select chunking strategies, search modes and settings."""

import time
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.functions.columns import total
from siftmill.operators.groups import top_n_per_group
from siftmill.operators.retrieval import evaluation, grading
from siftmill.operators.retrieval.answers import answer_questions
from siftmill.operators.retrieval.chunking import DEFAULT_STRATEGY, STRATEGIES
from siftmill.operators.retrieval.fusion import (
    SEARCH_KEY,
    fuse_ranks,
    fuse_at_depths,
    combine_ranks,
)
from siftmill.operators.retrieval.hit_lists import (
    attach_hits,
    enrich_hits,
    with_passage_content,
)
from siftmill.operators.retrieval.language_models import ModelLoader, recorded_call
from siftmill.operators.retrieval.reranking import PairScorer, rerank
from siftmill.operators.retrieval.serving import OVERFETCH_FACTOR
from siftmill.operators.retrieval.vector_search import nearest_passages
from siftmill.plans.retrieval.inputs import Collection, resolve_scorer
from siftmill.runtime import (
    broadcast_if_small,
    run_concurrently,
    materialize,
    resolve_output_folder,
    create_local_df,
)
from siftmill.sources import question_sets
from siftmill.sources.files import write_json
from siftmill.sources.outputs import save
from siftmill.sources.reports import write_report
from siftmill.sources.tables import SCHEMAS, read_stop_words, read_table

RETRIEVAL_DEPTH = max(evaluation.CUTOFFS)
HIT_FIELDS = ("chunk_id", "doc_id", "score", "content", "text_length")


def read_searchable_questions(
    spark: SparkSession, data: str, collection: Collection
) -> DataFrame:
    """Return the complete test questions that have text and a valid embedding."""
    is_valid = evaluation.question_error(collection.dimension).isNull()
    return collection.questions(spark, data).where(
        question_sets.is_complete() & is_valid
    )


def paired_ranks(
    queries: DataFrame, data: str, collection: Collection, strategies: Sequence[str]
) -> DataFrame:
    """Run vector and keyword search for each query and return the passages found by either, with both ranks."""
    spark = queries.sparkSession
    passages = collection.passages(spark, data, strategies)
    semantic_hits, keyword_hits = run_concurrently(
        spark,
        lambda: nearest_passages(queries, passages, dimension=collection.dimension),
        lambda: collection.keywords(spark, data, strategies).search(queries),
    )
    return combine_ranks(semantic_hits, keyword_hits)


def _with_judgments(spark: SparkSession, data: str, answers: DataFrame) -> DataFrame:
    judgments = read_table(spark, data, "eval_questions").select(
        "question_no", "relevant_doc_ids", "expected_topics"
    )
    return answers.join(broadcast_if_small(judgments), "question_no", "left")


def _answers_with_texts(spark: SparkSession, data: str, *hit_fields: str) -> DataFrame:
    answers = enrich_hits(
        read_table(spark, data, "answer_log"),
        read_table(spark, data, "passages"),
        hit_fields,
    )
    return _with_judgments(spark, data, answers)


def _retrieve_passages(
    questions: DataFrame, data: str, collection: Collection, strategies: Sequence[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Search the complete questions and return the queries (with a nullable ``error``), ranked hits and passages."""
    error = evaluation.question_error(collection.dimension)
    complete_questions = questions.where(question_sets.is_complete()).withColumn(
        "error", error
    )
    queries = evaluation.build_queries(complete_questions, strategies, RETRIEVAL_DEPTH)
    passages = collection.passages(questions.sparkSession, data, strategies)
    ranked = nearest_passages(
        queries.where(F.col("error").isNull()), passages, dimension=collection.dimension
    )
    return queries, ranked, passages


def _latest_logged_replies(answer_log: DataFrame) -> DataFrame:
    """Return the latest logged ``call`` and ``judge_replies`` for each question and strategy."""
    keys = ["question_no", "strategy"]
    newest_first = [F.desc("answered_at"), F.desc("answer_id")]
    latest = top_n_per_group(answer_log, keys, newest_first, 1)
    return latest.select(
        *keys,
        recorded_call(F.col("reply"), F.col("error_text")).alias("call"),
        "judge_replies",
    )


def _question_results(
    questions: DataFrame, data: str, collection: Collection, strategies: Sequence[str]
) -> DataFrame:
    queries, ranked, passages = _retrieve_passages(
        questions, data, collection, strategies
    )
    success = F.col("error").isNull()
    return evaluation.evaluate_searches(queries, ranked, SEARCH_KEY, passages).select(
        "strategy",
        "question_no",
        "category",
        "difficulty",
        success.alias("success"),
        F.when(success, F.size("hits")).alias("retrieved_count"),
        *(
            F.when(success, F.col(name)).alias(name)
            for name in (*evaluation.RANKING_METRICS, "topic_coverage")
        ),
        "error",
        F.array_distinct("hits.doc_id").alias("retrieved_doc_ids"),
    )


def _answer_results(rows: DataFrame) -> DataFrame:
    success = F.col("error").isNull()
    grades = F.col("grades")
    grades_by_criterion = F.map_from_arrays(
        F.lit(list(grading.CRITERIA)), grades
    ).alias("grades")
    error = F.coalesce("error", "error_text").alias("error")
    return rows.select(
        *("strategy", "question_no", success.alias("success")),
        F.when(success, F.size("hits")).alias("retrieved_count"),
        *("failed", "chunks_used", "answer", "sources"),
        *(
            grades[index]["score"].alias(name)
            for index, name in enumerate(grading.CRITERIA)
        ),
        (total(grades["score"]) / len(grading.CRITERIA)).alias("average_score"),
        F.struct("question", "citations", grades_by_criterion, error).alias("details"),
    )


def ranking_metrics(spark: SparkSession, data: str) -> DataFrame:
    """Compute recall, precision, NDCG and MRR for each logged ranking against its question's relevance judgments."""
    answers = _with_judgments(spark, data, read_table(spark, data, "answer_log"))
    return evaluation.with_ranking_metrics(answers).select(
        "answer_id", "retrieved_docs", *evaluation.RANKING_METRICS
    )


def topic_coverage(spark: SparkSession, data: str) -> DataFrame:
    """Compute the fraction of a question's expected topics mentioned in each logged ranking's passages."""
    coverage = evaluation.with_topic_coverage(
        _answers_with_texts(spark, data, "content")
    )
    return coverage.select("answer_id", "topics", "topics_found", "topic_coverage")


def evaluate_retrieval(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    test_set: str | None = None,
    strategies: Sequence[str] = STRATEGIES,
    collection: Collection = Collection(),
) -> DataFrame:
    """Run vector search for every test question and strategy, and compute retrieval metrics.

    ``test_set`` is a folder of test questions to use instead of those in ``data``. A question that cannot
    be searched does not fail the job; its error is recorded in the saved results. Incomplete questions and the
    test set's validation findings are written as reports.
    """
    output_dir = resolve_output_folder(spark, output)
    questions = collection.questions(spark, data, test_set)
    skipped = questions.where(~question_sets.is_complete()).select(
        "question_no", question_sets.missing_fields().alias("missing_fields")
    )
    findings = question_sets.validate_table(questions, test_set or data)
    results, *_ = run_concurrently(
        spark,
        lambda: save(
            _question_results(questions, data, collection, strategies),
            f"{output_dir}/question_results",
        ),
        lambda: save(skipped, f"{output_dir}/skipped_questions", "json"),
        lambda: save(findings, f"{output_dir}/test_set_findings", "json"),
    )
    return results.drop("error", "retrieved_doc_ids")


def evaluate_answers(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    test_set: str | None = None,
    strategies: Sequence[str] = STRATEGIES,
    model: ModelLoader | None = None,
    judge_model: ModelLoader | None = None,
    judge: bool = True,
    calls_per_task: int = 1,
    collection: Collection = Collection(),
) -> DataFrame:
    """Evaluate answer quality on the test set: retrieve, answer, grade and summarize for every strategy.

    If ``model`` or ``judge_model`` is omitted, its latest logged replies for each question are replayed instead. A
    question without hits is not answered, an empty answer is not graded, and a failed grading call scores 3. The
    saved results also include citations, explanations and errors, and a per-strategy summary is saved alongside them.
    """
    output_dir = resolve_output_folder(spark, output)
    queries, ranked, passages = _retrieve_passages(
        collection.questions(spark, data, test_set), data, collection, strategies
    )
    hits = with_passage_content(materialize(ranked), SEARCH_KEY, passages)
    requests = attach_hits(
        queries.select(*SEARCH_KEY, "question_no", "question", "error"),
        hits,
        SEARCH_KEY,
        HIT_FIELDS,
    )
    if model is None or judge_model is None:
        needs_log = model is None or judge
        answer_log = (
            read_table(spark, data, "answer_log")
            if needs_log
            else create_local_df(spark, [], SCHEMAS["answer_log"])
        )
        requests = requests.join(
            _latest_logged_replies(answer_log), ["question_no", "strategy"], "left"
        )
    requests = materialize(requests)
    has_hits = F.size("hits") > 0
    should_grade = F.lit(judge) & (F.col("answer") != "")
    answered = materialize(
        answer_questions(requests.where(has_hits), model, calls_per_task=calls_per_task)
    )
    rows = (
        grading.with_grades(answered.where(should_grade), judge_model, calls_per_task)
        .unionByName(answered.where(~should_grade), allowMissingColumns=True)
        .unionByName(requests.where(~has_hits), allowMissingColumns=True)
    )
    results = save(_answer_results(rows), f"{output_dir}/answer_results")
    scores = results.withColumnRenamed("average_score", "average").unpivot(
        "strategy", [*grading.CRITERIA, "average"], "criterion", "score"
    )
    summary = save(grading.summarize_grades(scores), f"{output_dir}/answer_summary")
    averages = summary.where(F.col("criterion") == "average")
    strategy_scores = averages.select(
        "strategy", F.col("mean_score").alias("strategy_score")
    )
    return results.drop("details").join(broadcast_if_small(strategy_scores), "strategy")


def evaluation_report(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    strategies: Sequence[str] = STRATEGIES,
    collection: Collection = Collection(),
) -> DataFrame:
    """Report each strategy's mean retrieval metrics: overall, by question category and by difficulty."""
    output_dir = resolve_output_folder(spark, output)
    results = _question_results(
        collection.questions(spark, data), data, collection, strategies
    )
    summary = save(
        evaluation.summarize_by_group(results),
        f"{output_dir}/evaluation_summary",
        "json",
    )
    headings = {
        "Overall": "all",
        "By category": "category",
        "By difficulty": "difficulty",
    }
    tables = {
        heading: summary.where(F.col("dimension") == dimension)
        .drop("dimension")
        .orderBy("group_value", "strategy")
        for heading, dimension in headings.items()
    }
    write_report(
        spark, f"{output_dir}/evaluation_report.md", "Retrieval quality", tables
    )
    return summary


def compare_strategies(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Compare the chunking strategies on the answer log and report the best one for each metric."""
    output_dir = resolve_output_folder(spark, output)
    answers = _answers_with_texts(spark, data, "doc_id", "content")
    metrics = evaluation.with_topic_coverage(evaluation.with_ranking_metrics(answers))
    comparison = save(
        evaluation.side_by_side(metrics), f"{output_dir}/strategy_comparison"
    )
    winners = comparison.where(F.col("best_strategy").isNotNull()).take(
        len(evaluation.SELECTION_METRICS)
    )
    findings = [
        f"- {row.best_strategy} has the best {row.metric}, {row.best_value:.4f}."
        for row in winners
    ]
    has_clear_winner = winners and winners[0].clear_winner
    findings.append(
        f"- {winners[0].best_strategy if has_clear_winner else 'No strategy'} is best in all deciding metrics."
    )
    sections = {
        "Means": comparison.drop("clear_winner"),
        "Findings": "\n".join(findings),
    }
    write_report(
        spark, f"{output_dir}/strategy_comparison.md", "Chunking strategies", sections
    )
    return comparison


def compare_search_modes(
    spark: SparkSession,
    data: str,
    *,
    strategies: Sequence[str] = STRATEGIES,
    collection: Collection = Collection(),
) -> DataFrame:
    """Evaluate keyword, vector and hybrid search on the test set, querying each index once for all three modes."""
    overfetch_k = OVERFETCH_FACTOR * RETRIEVAL_DEPTH
    queries = evaluation.build_queries(
        read_searchable_questions(spark, data, collection), strategies, overfetch_k
    )
    fused = fuse_ranks(
        paired_ranks(queries, data, collection, strategies), 2 * overfetch_k
    )
    modes = {"keyword_rank": "keyword", "semantic_rank": "semantic", "rank": "hybrid"}
    ranked = (
        fused.withColumnsRenamed(modes)
        .unpivot([*SEARCH_KEY, "doc_id"], list(modes.values()), "search_mode", "rank")
        .where(F.col("rank") <= RETRIEVAL_DEPTH)
    )
    queries_by_mode = queries.withColumn(
        "search_mode", F.explode(F.lit(list(modes.values())))
    )
    mean_metrics = (
        evaluation.evaluate_searches(
            queries_by_mode, ranked, [*SEARCH_KEY, "search_mode"]
        )
        .groupBy("strategy", "search_mode")
        .agg(
            F.count("*").alias("questions"),
            F.count_if(F.size("hits") == 0).alias("unanswered"),
            *evaluation.mean_aggregates(["recall_10", "ndcg_10", "mrr"]),
        )
    )
    grid_rows = [
        {"strategy": name, "search_mode": mode}
        for name in dict.fromkeys(strategies)
        for mode in modes.values()
    ]
    grid_df = create_local_df(spark, grid_rows, "strategy string, search_mode string")
    return grid_df.join(mean_metrics, grid_df.columns, "left").fillna(
        0, ["questions", "unanswered"]
    )


def overfetch_sweep(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    settings: Sequence[int] = (30, 50, 60),
    strategy: str = DEFAULT_STRATEGY,
    scorer: PairScorer | None = None,
    saved_reranker: str | None = None,
    collection: Collection = Collection(),
) -> DataFrame:
    """Evaluate hybrid search at each overfetch setting to tune how many candidates to fetch before reranking.

    The indexes are searched once at the largest setting, since the smaller settings' rankings are prefixes of it.
    Each setting is then reranked and timed separately, so the saved timings show the cost of fetching more candidates.
    """
    output_dir = resolve_output_folder(spark, output)
    settings = sorted(set(settings))
    scorer = resolve_scorer(spark, read_stop_words(spark, data), scorer, saved_reranker)
    queries = evaluation.build_queries(
        read_searchable_questions(spark, data, collection), [strategy], settings[-1]
    )
    texts = collection.texts(spark, data, [strategy])
    keys = [*SEARCH_KEY, "overfetch_k"]

    start_time = time.perf_counter()
    fused = fuse_at_depths(
        paired_ranks(queries, data, collection, [strategy]), settings, "overfetch_k"
    )
    prepared_queries = queries.select(
        *SEARCH_KEY, scorer.prepare(F.col("text")).alias("query")
    )
    candidates = materialize(fused.join(prepared_queries, list(SEARCH_KEY)))
    timings = {"search_seconds": time.perf_counter() - start_time, "rerank_seconds": {}}
    reranked = []
    for setting in settings:
        start_time = time.perf_counter()
        reranked.append(
            materialize(
                rerank(
                    candidates.where(F.col("overfetch_k") == setting),
                    keys,
                    texts,
                    scorer,
                )
            )
        )
        timings["rerank_seconds"][setting] = time.perf_counter() - start_time

    queries_by_setting = queries.withColumn("overfetch_k", F.explode(F.lit(settings)))
    metrics = evaluation.evaluate_searches(
        queries_by_setting, reduce(DataFrame.unionByName, reranked), keys, texts
    )
    results = metrics.select(
        "overfetch_k", "question_no", *evaluation.SELECTION_METRICS
    )
    per_question = save(results, f"{output_dir}/overfetch_questions")
    write_json(
        spark, f"{output_dir}/overfetch_timings.json", {"settings": settings, **timings}
    )
    return save(
        evaluation.compare_settings(per_question, "overfetch_k", settings),
        f"{output_dir}/overfetch_comparison",
    )
