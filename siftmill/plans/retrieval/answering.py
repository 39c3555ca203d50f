"""Jobs that generate answers from retrieved passages, resolve their citations and grade them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.operators.retrieval import answers, grading
from siftmill.operators.retrieval.hit_lists import enrich_hits
from siftmill.operators.retrieval.language_models import ModelLoader, recorded_call
from siftmill.operators.retrieval.offline_models import (
    extractive_answerer,
    overlap_grader,
)
from siftmill.plans.retrieval.inputs import Collection
from siftmill.plans.retrieval.search_log import SearchSettings, serve_search_log
from siftmill.runtime import broadcast_if_small, resolve_output_folder
from siftmill.sources.outputs import load, save
from siftmill.sources.tables import read_table


def _read_logged_answers(spark: SparkSession, data: str, *hit_fields: str) -> DataFrame:
    return enrich_hits(
        read_table(spark, data, "answer_log"),
        read_table(spark, data, "passages"),
        hit_fields,
    )


def _answers_with_sources(spark: SparkSession, data: str, budget: int) -> DataFrame:
    return answers.with_context_budget(
        _read_logged_answers(spark, data, "chunk_id", "doc_id", "score", "text_length"),
        budget,
    )


def _with_questions(spark: SparkSession, data: str, logged: DataFrame) -> DataFrame:
    questions = read_table(spark, data, "eval_questions").select(
        "question_no", "question"
    )
    return logged.join(broadcast_if_small(questions), "question_no", "left")


def _read_gradable_answers(spark: SparkSession, data: str) -> DataFrame:
    gradable_df = grading.filter_gradable_answers(read_table(spark, data, "answer_log"))
    return _with_questions(
        spark,
        data,
        enrich_hits(gradable_df, read_table(spark, data, "passages"), ["content"]),
    )


def build_prompts(
    spark: SparkSession,
    data: str,
    *,
    template: str = answers.ANSWER_TEMPLATE,
    budget: int = answers.CONTEXT_BUDGET,
) -> DataFrame:
    """Build a prompt for each logged question from as many numbered passages as fit the context budget.

    ``template`` contains the placeholders {context} and {question}.
    """
    questions = _with_questions(
        spark,
        data,
        _read_logged_answers(spark, data, "doc_id", "content", "text_length"),
    )
    prompts = answers.with_prompts(questions, template, budget)
    return prompts.select(
        "answer_id", "chunks_used", "context_length", "context", "prompt"
    )


def resolve_citations(
    spark: SparkSession, data: str, *, budget: int = answers.CONTEXT_BUDGET
) -> DataFrame:
    """Resolve each citation number in a logged answer to its passage, if that passage was in the prompt."""
    return _answers_with_sources(spark, data, budget).select(
        "answer_id", F.inline(answers.extract_citations())
    )


def format_answers(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    budget: int = answers.CONTEXT_BUDGET,
) -> DataFrame:
    """Format logged replies as final answers with a list of cited sources, and save them as JSON."""
    formatted_df = answers.with_final_answers(
        _answers_with_sources(spark, data, budget)
    )
    output_df = formatted_df.select(
        "answer_id", "failed", "answer", "sources", "reply", "citations"
    )
    return save(
        output_df, f"{resolve_output_folder(spark, output)}/formatted_answers", "json"
    ).drop("reply", "citations")


def generate_answers(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    model: ModelLoader | None = extractive_answerer,
    calls_per_task: int = 1,
    template: str = answers.ANSWER_TEMPLATE,
    budget: int = answers.CONTEXT_BUDGET,
    collection: Collection = Collection(),
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Retrieve passages for every logged search and generate an answer from them, with citations.

    A failed model call produces an error row. The default model is an extractive stub that needs no
    weights; pass a real one as ``model``, or ``None`` to replay the search_replies table.
    """
    _, searches = serve_search_log(spark, data, collection, settings)
    if model is None:
        call = recorded_call(
            F.col("reply"),
            F.col("error_text"),
            (F.col("prompt_tokens"), F.col("generated_tokens")),
        )
        replies = read_table(spark, data, "search_replies").select(
            "query_id", call.alias("call")
        )
        searches = searches.join(replies, "query_id", "left")
    answers_df = answers.answer_questions(
        searches.withColumnRenamed("query_text", "question"),
        model,
        template,
        budget,
        calls_per_task,
    )
    output_df = answers_df.select(
        "query_id",
        "strategy",
        "question",
        "failed",
        "answer",
        "sources",
        F.size("hits").alias("chunks_retrieved"),
        "chunks_used",
        "prompt_tokens",
        "generated_tokens",
        "error_text",
        "reply",
        "citations",
        "hits",
    )
    return save(
        output_df, f"{resolve_output_folder(spark, output)}/answers", "json"
    ).drop("reply", "citations", "hits")


def build_judge_prompts(spark: SparkSession, data: str) -> DataFrame:
    """Build one grading prompt, with rubric and examples, per logged answer and criterion."""
    return grading.build_grading_prompts(_read_gradable_answers(spark, data)).drop(
        "strategy"
    )


def judge_answers(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    generated: str | None = None,
    model: ModelLoader = overlap_grader,
    calls_per_task: int = 1,
) -> DataFrame:
    """Grade each logged answer on four criteria with a judge model; a failed call defaults to a score of 3.

    ``generated`` is an output folder of ``generate_answers`` to grade instead of the answer log.
    The default model is a word-overlap stub that needs no weights; pass a real one as ``model``.
    """
    if generated:
        gradable_df = grading.filter_gradable_answers(
            load(spark, f"{generated}/answers", "json").withColumnRenamed(
                "query_id", "answer_id"
            )
        )
    else:
        gradable_df = _read_gradable_answers(spark, data)
    grades = grading.grade_prompts(
        grading.build_grading_prompts(gradable_df), model, calls_per_task
    )
    return save(grades, f"{resolve_output_folder(spark, output)}/grades")


def parse_judgments(spark: SparkSession, data: str) -> DataFrame:
    """Parse a score and an explanation from each free-form verdict in the answer log."""
    return grading.parse_verdicts(read_table(spark, data, "answer_log"))


def judgment_summary(
    spark: SparkSession, data: str, *, graded: str | None = None
) -> DataFrame:
    """Summarize the recorded answer grades per strategy and criterion.

    ``graded`` is an output folder of ``judge_answers`` to summarize instead of the answer log.
    """
    if graded:
        return grading.summarize_grades(load(spark, f"{graded}/grades"))
    return grading.summarize_verdicts(read_table(spark, data, "answer_log"))
