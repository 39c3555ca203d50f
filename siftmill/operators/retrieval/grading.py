"""LLM-as-a-judge grading of generated answers: prompt building, verdict parsing and score aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftmill.functions.columns import case_when, total
from siftmill.functions.text import (
    WHITESPACE_PATTERN,
    WORD_CHAR_PATTERN,
    render_template,
    has_text,
    strip,
)
from siftmill.operators.retrieval.language_models import (
    ModelLoader,
    call_model,
    fill_missing_call,
    recorded_call,
)
from siftmill.runtime import shuffle_partition_count

MAX_CONTEXT_HITS = 10
MAX_CONTEXT_LENGTH = 1500
LOWEST_SCORE = 1.0
NEUTRAL_SCORE = 3.0
HIGHEST_SCORE = 5.0
MIN_EXPLANATION_LENGTH = 10

# Fallback explanations for blank verdicts and failed calls.
EMPTY_VERDICT_MESSAGE = "Empty LLM response"
FAILED_CALL_PREFIX = "Error during judgment: "

RUBRICS = {
    "faithfulness": """Do the sources back what the answer states?
5: They back every statement.
4: They back all but a minor detail.
3: They back the main point, but not several others.
2: They back little of it.
1: The answer is invented or contradicts them.
Calibration examples, for sources saying that a cache holds 64 entries:
"The cache holds 64 entries." earns 5.
"The cache holds 64 entries and is saved every hour." earns 3.
"The cache has no limit." earns 1.""",
    "relevance": """Does the answer address what was asked?
5: All of it does.
4: It does, with a short digression.
3: About half of it does.
2: It only touches the subject.
1: It is about something else.
Calibration examples, for the question of how to empty a cache:
"Call clear() on the cache." earns 5.
"Caches speed up reads, and can be resized or emptied." earns 3.
"Logging is off by default." earns 1.""",
    "completeness": """Does the answer give all that the sources offer on the question?
5: Nothing is left out.
4: A minor point is left out.
3: The core is there, but an important point is not.
2: Most of what matters is left out.
1: Nothing usable is given.
Calibration examples, for sources listing the steps open, write and close:
"Open the file, write to it, then close it." earns 5.
"Open the file and write to it." earns 3.
"It takes a few steps." earns 1.""",
    "overall": """How well would the answer serve the person who asked?
5: It is right, whole and clear.
4: It is right, with small flaws.
3: It helps, but needs checking or more reading.
2: It confuses more than it helps.
1: It is wrong or useless.
Calibration examples, for the question of which setting limits retries:
"Set max_retries; the default is 3 [1]." earns 5.
"One of the client's settings does." earns 3.
"Reinstall the library." earns 1.""",
}
CRITERIA = tuple(RUBRICS)

GRADING_TEMPLATE = """Grade an answer that was written from passages of a software manual.

<question>
{question}
</question>

<sources>
{context}
</sources>

<answer>
{reply}
</answer>

<criterion>
{criterion}
</criterion>

{rubric}

Reply with exactly these two lines:
Score: a whole number from 1 to 5
Explanation: one or two sentences"""

NUMBER_PATTERN = r"([0-9]+(?:\.[0-9]+)?)"
SEPARATOR_PATTERN = rf"[:{WHITESPACE_PATTERN}]++"
# Patterns for extracting a score from a verdict, most explicit first.
SCORE_PATTERNS = {
    "score": rf"(?i)score{SEPARATOR_PATTERN}{NUMBER_PATTERN}",
    "fraction": rf"(?i)(?<![0-9]){NUMBER_PATTERN}{WHITESPACE_PATTERN}*(?:/|out of){WHITESPACE_PATTERN}*5",
    "rating": rf"(?i)(?:rate|rating){SEPARATOR_PATTERN}{NUMBER_PATTERN}",
    "digit": rf"(?<!{WORD_CHAR_PATTERN})([1-5])(?!{WORD_CHAR_PATTERN})",
}
LABELLED_EXPLANATION_PATTERN = rf"(?is)explanation{SEPARATOR_PATTERN}(.*?)(?:\n\n|\z)"
TEXT_AFTER_SCORE_PATTERN = rf"(?is)score{SEPARATOR_PATTERN}[0-9]++(.*)"


def filter_gradable_answers(answers: DataFrame) -> DataFrame:
    """Keep error-free answers that have a reply and hits, truncating the hits to ``MAX_CONTEXT_HITS``."""
    gradable_df = answers.where(
        F.col("error_text").isNull() & (F.size("hits") > 0) & (F.col("reply") != "")
    )
    return gradable_df.withColumn("hits", F.slice("hits", 1, MAX_CONTEXT_HITS))


def _grading_context() -> Column:
    return F.substring(
        F.array_join(F.slice("hits.content", 1, MAX_CONTEXT_HITS), "\n\n"),
        1,
        MAX_CONTEXT_LENGTH,
    )


def build_grading_prompts(answers: DataFrame) -> DataFrame:
    """Build one prompt per answer and criterion.

    Expects the output of ``filter_gradable_answers``, enriched with the question and each hit's content.
    """
    rubrics = F.create_map(*(F.lit(text) for pair in RUBRICS.items() for text in pair))
    template_fields = {
        name: F.col(name)
        for name in ("question", "context", "reply", "criterion", "rubric")
    }
    return (
        answers.withColumn("context", _grading_context())
        .select("*", F.explode(rubrics).alias("criterion", "rubric"))
        .withColumn("prompt", render_template(GRADING_TEMPLATE, **template_fields))
        .select("answer_id", "strategy", "criterion", "context", "prompt")
    )


def parse_score(verdict: Column) -> Column:
    """Parse a verdict into a struct of its ``score``, clamped to [1, 5], and the ``rule`` that matched."""

    def build_score_struct(score: Column, rule: str) -> Column:
        clamped_score = F.least(
            F.greatest(score, F.lit(LOWEST_SCORE)), F.lit(HIGHEST_SCORE)
        )
        return F.struct(clamped_score.alias("score"), F.lit(rule).alias("rule"))

    return case_when(
        [
            (
                verdict.rlike(pattern),
                build_score_struct(
                    F.regexp_extract(verdict, pattern, 1).cast("double"), rule
                ),
            )
            for rule, pattern in SCORE_PATTERNS.items()
        ],
        build_score_struct(F.lit(NEUTRAL_SCORE), "default"),
    )


def parse_explanation(verdict: Column) -> Column:
    """Extract a verdict's explanation, falling back to the full text if it is missing or too short."""
    patterns = (LABELLED_EXPLANATION_PATTERN, TEXT_AFTER_SCORE_PATTERN)
    extracted = strip(
        case_when(
            (verdict.rlike(pattern), F.regexp_extract(verdict, pattern, 1))
            for pattern in patterns
        )
    )
    return case_when(
        [
            (~has_text(verdict), EMPTY_VERDICT_MESSAGE),
            (F.length(extracted) >= MIN_EXPLANATION_LENGTH, extracted),
        ],
        strip(verdict),
    )


def parse_verdicts(answers: DataFrame) -> DataFrame:
    """Parse each recorded verdict in judge_replies into a row of (answer_id, criterion, score, rule, explanation)."""
    verdict = F.col("verdict")
    return (
        answers.select("answer_id", "judge_replies.*")
        .unpivot("answer_id", list(CRITERIA), "criterion", "verdict")
        .where(verdict.isNotNull())
        .select(
            "answer_id",
            "criterion",
            F.inline(F.array(parse_score(verdict))),
            parse_explanation(verdict).alias("explanation"),
        )
    )


def _parse_grade(call: Column) -> Column:
    """Parse a call result into a struct of (score, explanation, failed). Failed calls get the neutral score."""
    return F.struct(
        parse_score(call.text)["score"].alias("score"),
        F.coalesce(
            F.concat(F.lit(FAILED_CALL_PREFIX), call.error),
            parse_explanation(call.text),
        ).alias("explanation"),
        call.error.isNotNull().alias("failed"),
    )


def grade_prompts(
    prompts: DataFrame, model: ModelLoader, calls_per_task: int = 1
) -> DataFrame:
    """Send the output of ``build_grading_prompts`` to the judge model. Failed calls get the neutral score."""
    return (
        prompts.repartition(shuffle_partition_count(prompts), "answer_id")
        .withColumn("call", call_model(model, F.col("prompt"), calls_per_task))
        .select(
            "answer_id",
            "strategy",
            "criterion",
            F.inline(F.array(_parse_grade(F.col("call")))),
        )
    )


def with_grades(
    answers: DataFrame, model: ModelLoader | None, calls_per_task: int = 1
) -> DataFrame:
    """Add a ``grades`` array, in ``CRITERIA`` order, to rows that have a question, an answer and hits with content.

    If ``model`` is None, the verdicts recorded in judge_replies are used, and a missing one counts as a failed call.
    """

    def call_judge(criterion: str) -> Column:
        if model is None:
            verdict = F.col("judge_replies")[criterion]
            return fill_missing_call(
                F.when(verdict.isNotNull(), recorded_call(verdict, F.lit(None)))
            )
        template_fields = {
            "question": F.col("question"),
            "context": _grading_context(),
            "reply": F.col("answer"),
        }
        prompt = render_template(
            GRADING_TEMPLATE,
            **template_fields,
            criterion=F.lit(criterion),
            rubric=F.lit(RUBRICS[criterion]),
        )
        return call_model(model, prompt, calls_per_task)

    responses_df = answers.withColumn("grades", F.array(*map(call_judge, CRITERIA)))
    return responses_df.withColumn("grades", F.transform("grades", _parse_grade))


def summarize_grades(grades: DataFrame) -> DataFrame:
    """Compute the answer count and the mean, min and max ``score`` per strategy and criterion."""
    return grades.groupBy("strategy", "criterion").agg(
        F.count("score").alias("answers"),
        F.avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def summarize_verdicts(answers: DataFrame) -> DataFrame:
    """Compute the mean, min and max score per strategy and criterion, over answers with at least one verdict.

    A missing verdict counts as 0 for its criterion, but is excluded from the answer's 'average'.
    """
    verdicts = [F.col("judge_replies")[criterion] for criterion in CRITERIA]
    scores = F.transform(
        F.array(*verdicts),
        lambda text: F.when(text.isNull(), 0.0).otherwise(parse_score(text).score),
    )
    average = total(F.col("scores")) / F.size(F.array_remove("scores", 0.0))
    scores_by_criterion = F.map_from_arrays(
        F.lit([*CRITERIA, "average"]), F.array_append("scores", average)
    )
    scores_df = answers.where(F.coalesce(*verdicts).isNotNull()).select(
        "strategy", scores.alias("scores")
    )
    return summarize_grades(
        scores_df.select(
            "strategy", F.explode(scores_by_criterion).alias("criterion", "score")
        )
    )
