"""Retrieval evaluation sets: JSON files of questions with their relevance judgments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftmill.functions.columns import case_when, evaluate_once
from siftmill.functions.json_values import STRICT_JSON_OPTIONS, json_object, decode_utf8
from siftmill.functions.text import has_text

ITEM_SCHEMA = """
    id string, question string, expected_topics array<string>, relevant_doc_ids array<string>,
    difficulty string, category string"""
REQUIRED_FIELDS = (
    "question_id",
    "question",
    "expected_topics",
    "relevant_doc_ids",
    "difficulty",
    "category",
)


def missing_fields() -> Column:
    """Return the names of a question's required fields that are null."""
    return F.array_compact(
        F.array(*(F.when(F.col(name).isNull(), name) for name in REQUIRED_FIELDS))
    )


def is_complete() -> Column:
    """Return whether a question has all the required fields."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS))


def read_items(files_df: DataFrame) -> DataFrame:
    """Parse the files into one row per item, including incomplete items, with a 1-based ``item_no``.

    A file without items yields one row with a null ``item_no``. If the file is malformed, its
    ``file_fault`` is 'unreadable' or 'no_questions'.
    """
    envelope = F.col("envelope")
    file_error = case_when(
        [
            (envelope.isNull(), "unreadable"),
            (envelope.questions.isNull(), "no_questions"),
        ]
    )
    # Keep items as JSON strings at first, so a malformed item affects only its own row.
    parsed = json_object(decode_utf8(F.col("content")), "questions array<string>")
    return (
        files_df.select("file_path", evaluate_once(parsed).alias("envelope"))
        .select(
            "file_path",
            file_error.alias("file_fault"),
            F.posexplode_outer(envelope.questions),
        )
        .select(
            "file_path",
            "file_fault",
            (F.col("pos") + 1).alias("item_no"),
            F.inline(F.array(F.from_json("col", ITEM_SCHEMA, STRICT_JSON_OPTIONS))),
        )
        .withColumnRenamed("id", "question_id")
    )


def filter_questions(
    questions_df: DataFrame,
    category: str | None = None,
    difficulty: str | None = None,
    question_id: str | None = None,
) -> DataFrame:
    """Return the questions that match all the given filters."""
    for name, value in (
        ("category", category),
        ("difficulty", difficulty),
        ("question_id", question_id),
    ):
        if value is not None:
            questions_df = questions_df.where(F.col(name) == value)
    return questions_df


def count_questions(questions_df: DataFrame) -> DataFrame:
    """Count the questions per category and per difficulty."""
    unpivoted_df = questions_df.unpivot(
        [], ["category", "difficulty"], "dimension", "group_value"
    )
    return unpivoted_df.groupBy("dimension", "group_value").agg(
        F.count("*").alias("questions")
    )


def validate_sets(items_df: DataFrame) -> DataFrame:
    """Validate the output of ``read_items`` and return one summary row per file.

    A set is invalid if it is empty or has duplicate IDs or blank questions. Questions without topics or
    relevant documents are counted but do not fail validation.
    """
    complete = is_complete()
    metrics = {
        "questions": F.count_if(complete),
        "skipped": F.count_if(F.col("item_no").isNotNull() & ~complete),
        "duplicate_ids": F.count_if(complete)
        - F.count_distinct(F.when(complete, F.col("question_id"))),
        "blank_questions": F.count_if(complete & ~has_text(F.col("question"))),
        "no_topics": F.count_if(complete & (F.size("expected_topics") == 0)),
        "no_relevant": F.count_if(complete & (F.size("relevant_doc_ids") == 0)),
    }
    status = case_when(
        [
            (F.col("file_fault").isNotNull(), F.col("file_fault")),
            (F.col("questions") == 0, "empty"),
            (F.col("duplicate_ids") > 0, "duplicate_ids"),
            (F.col("blank_questions") > 0, "blank_question"),
        ],
        "valid",
    )
    return (
        items_df.groupBy("file_path", "file_fault")
        .agg(*(count.cast("int").alias(name) for name, count in metrics.items()))
        .select("file_path", status.alias("status"), *metrics)
    )


def validate_table(questions_df: DataFrame, name: str) -> DataFrame:
    """Run ``validate_sets`` on a table of questions, treating it as a single file called ``name``."""
    source_columns = {
        "file_path": F.lit(name),
        "file_fault": F.lit(None).cast("string"),
        "item_no": F.col("question_no"),
    }
    return validate_sets(questions_df.withColumns(source_columns))
