"""Build prompts with numbered sources, generate answers and resolve their citations to those sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftmill.functions.columns import let_bind, case_when
from siftmill.functions.text import render_template, coalesce_text, format_two_decimals
from siftmill.operators.retrieval.language_models import (
    ModelLoader,
    call_model,
    fill_missing_call,
)
from siftmill.runtime import shuffle_partition_count

CONTEXT_BUDGET = 2000
CITATION_PATTERN = r"\[([0-9]{1,9})\]"

# Fixed text and templates for source headers and final answers.
SOURCE_HEADER = "[{number}] (Source: {doc_id})\n"
SOURCES_HEADING = "\n\nSources:"
SOURCE_LINE = "\n[%d] %s (strategy: %s, relevance: %s)"
ERROR_PREFIX = "Error: Failed to generate answer. "
UNKNOWN_DOCUMENT = "unknown"

ANSWER_TEMPLATE = """Below are numbered passages from a software manual, then a user's question.

<sources>
{context}
</sources>

<question>
{question}
</question>

Answer from these passages alone. Cite the passage behind each statement by its number, like [1].
If they do not settle the question, say so."""


def _document_name(hit: Column) -> Column:
    return F.coalesce(hit.doc_id, F.lit(UNKNOWN_DOCUMENT))


def _source_header(hit: Column, index: Column) -> Column:
    return render_template(
        SOURCE_HEADER, number=(index + 1).cast("string"), doc_id=_document_name(hit)
    )


def with_context_budget(df: DataFrame, budget: int = CONTEXT_BUDGET) -> DataFrame:
    """Add chunks_used and context_length for the leading hits that fit the budget, headers included.

    Hits must have doc_id and text_length. Selection stops at the first hit that does not fit.
    """

    def make_state(count: Column, length: Column, is_open: bool) -> Column:
        return F.struct(
            count.alias("chunks_used"),
            length.alias("context_length"),
            F.lit(is_open).alias("open"),
        )

    def add_hit(acc: Column, length: Column) -> Column:
        fits_budget = acc.open & (length <= budget - acc.context_length)
        return F.when(
            fits_budget,
            make_state(acc.chunks_used + 1, acc.context_length + length, True),
        ).otherwise(make_state(acc.chunks_used, acc.context_length, False))

    lengths = F.transform(
        "hits",
        lambda hit, index: F.length(_source_header(hit, index)) + hit.text_length,
    )
    budget_usage = F.aggregate(lengths, make_state(F.lit(0), F.lit(0), True), add_hit)
    return df.select("*", F.inline(F.array(budget_usage))).drop("open")


def with_prompts(
    df: DataFrame, template: str = ANSWER_TEMPLATE, budget: int = CONTEXT_BUDGET
) -> DataFrame:
    """Add context, prompt and the ``with_context_budget`` columns. Requires question and hits with content."""
    passages = F.transform(
        F.slice("hits", 1, F.col("chunks_used")),
        lambda hit, index: F.concat(_source_header(hit, index), hit.content),
    )
    return (
        with_context_budget(df, budget)
        .withColumn("context", F.array_join(passages, "\n\n"))
        .withColumn(
            "prompt",
            render_template(
                template, context=F.col("context"), question=F.col("question")
            ),
        )
    )


def extract_citations() -> Column:
    """Return a reply's distinct citations in first-seen order, each with its hit if that hit was in the prompt.

    Reads reply, error_text, hits and chunks_used. A failed call has no citations.
    """
    reply = coalesce_text(F.when(F.col("error_text").isNull(), F.col("reply")))

    def resolve_citations(cited_numbers: Column) -> Column:
        def build_citation(number: Column, index: Column) -> Column:
            is_known = (number >= 1) & (number <= F.col("chunks_used"))
            hit = F.when(is_known, F.get("hits", number - 1))
            return F.struct(
                number.alias("citation_no"),
                (index + 1).alias("first_seen"),
                (
                    F.size(cited_numbers)
                    - F.size(F.array_remove(cited_numbers, number))
                ).alias("mentions"),
                is_known.alias("known"),
                *(hit[field].alias(field) for field in ("chunk_id", "doc_id", "score")),
            )

        return F.transform(F.array_distinct(cited_numbers), build_citation)

    return let_bind(
        F.regexp_extract_all(reply, F.lit(CITATION_PATTERN), 1).cast("array<int>"),
        resolve_citations,
    )


def with_final_answers(df: DataFrame) -> DataFrame:
    """Add citations, failed, sources and answer. The answer is the reply plus its cited sources, or an error message."""
    citations = F.col("citations")
    failed = F.col("error_text").isNotNull()
    known_citations = F.filter(citations, lambda citation: citation.known)

    def format_source_line(citation: Column) -> Column:
        score = format_two_decimals(F.coalesce(citation.score, F.lit(0.0)))
        return F.format_string(
            SOURCE_LINE,
            citation.citation_no,
            _document_name(citation),
            "strategy",
            score,
        )

    source_list = F.concat(
        F.lit(SOURCES_HEADING),
        F.array_join(F.transform(known_citations, format_source_line), ""),
    )
    answer = case_when(
        [
            (failed, F.concat(F.lit(ERROR_PREFIX), "error_text")),
            (
                (F.col("chunks_used") > 0) & (F.size(citations) > 0),
                F.concat("reply", source_list),
            ),
        ],
        coalesce_text(F.col("reply")),
    )
    return df.withColumn("citations", extract_citations()).withColumns(
        {"failed": failed, "answer": answer, "sources": F.size(known_citations)}
    )


def answer_questions(
    questions_df: DataFrame,
    model: ModelLoader | None,
    template: str = ANSWER_TEMPLATE,
    budget: int = CONTEXT_BUDGET,
    calls_per_task: int = 1,
) -> DataFrame:
    """Generate answers for rows of (query_id, strategy, question, hits). A failed model call produces an error row.

    If ``model`` is None, the recorded call in the ``call`` column is replayed, and rows without one are marked failed.
    """
    if model is None:
        responses_df = with_context_budget(questions_df, budget).withColumn(
            "call", fill_missing_call(F.col("call"))
        )
    else:
        prompts_df = with_prompts(
            questions_df.repartition(shuffle_partition_count(questions_df), "query_id"),
            template,
            budget,
        )
        responses_df = prompts_df.withColumn(
            "call", call_model(model, F.col("prompt"), calls_per_task)
        )
    call_fields = F.inline(F.array("call")).alias(
        "reply", "prompt_tokens", "generated_tokens", "error_text"
    )
    return with_final_answers(responses_df.select("*", call_fields).drop("call"))
