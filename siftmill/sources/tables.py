"""Input table schemas and readers. Each table is a file or folder at ``<folder>/<name>.parquet``."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.runtime import collect_bounded
from siftmill.sources.files import to_arrow_uri, exists, list_files, with_contents

MAX_STOP_WORDS = 100_000

SCHEMAS = {
    "data_files": "file_path string, content binary, modified_at timestamp",
    "parsed_docs": """
        doc_id string, source_path string, title string, content string, doc_type string,
        metadata struct<file_name string, file_size bigint, sections array<string>>, saved_at timestamp""",
    "passages": """
        chunk_id string, strategy string, doc_id string, chunk_index int, content string,
        metadata struct<source_path string, doc_type string, title string, section_heading string, overlap int>,
        embedding array<float>""",
    "stop_words": "word string",
    "eval_questions": """
        question_no bigint, question_id string, question string, expected_topics array<string>,
        relevant_doc_ids array<string>, difficulty string, category string, embedding array<float>""",
    "search_log": """
        query_id bigint, asked_at timestamp, query_text string, strategy string, search_mode string, top_k int,
        alpha double, doc_type string, min_similarity double, embedding array<float>, rewrite_reply string""",
    "search_replies": "query_id bigint, reply string, error_text string, prompt_tokens int, generated_tokens int",
    "answer_log": """
        answer_id bigint, question_no bigint, strategy string, answered_at timestamp,
        hits array<struct<chunk_id string, doc_id string, score double>>, reply string, error_text string,
        judge_replies struct<faithfulness string, relevance string, completeness string, overall string>""",
    "subscribers": """
        row_id bigint, customer_id string, gender string, senior_citizen int, partner string, dependents string,
        tenure int, phone_service string, multiple_lines string, internet_service string, online_security string,
        online_backup string, device_protection string, tech_support string, streaming_tv string,
        streaming_movies string, contract string, paperless_billing string, payment_method string,
        monthly_charges double, total_charges string, churn string""",
    "posted_records": "record_id bigint, batch_id bigint, endpoint string, posted_at timestamp, body string",
    "holdout_scores": "score_id bigint, run_id string, split_name string, y int, p double",
    "model_versions": """
        run_id string, model_name string, model_version int, stage string, created_at timestamp,
        description string, threshold double, intercept double,
        terms array<struct<feature string, category string, weight double, fill double>>,
        stage_requests array<struct<requested_at timestamp, stage string>>""",
    "service_log": """
        log_id bigint, ts timestamp, logged_at timestamp, client_ip string, endpoint string, status_code int,
        error_type string, duration_s double, preprocess_s double, inference_s double, model_name string,
        probability double, predicted_class string,
        drift struct<numeric_features int, categorical_features int, prediction boolean>""",
}


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    return exists(spark, f"{folder}/{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a file stream that also picks up files added later."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a folder; the glob {name.parquet} also matches a single file.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def _list_data_files(
    spark: SparkSession, data: str, top_folder: str, skip_folder: Column | bool = False
) -> DataFrame:
    """List the files under ``top_folder`` with their ``size``, from ``data_files`` if it exists, else the file system."""
    if not has_table(spark, data, "data_files"):
        return list_files(spark, to_arrow_uri(spark, data), top_folder, skip_folder)
    files_df = read_table(spark, data, "data_files").where(
        F.col("file_path").startswith(f"{top_folder}/")
    )
    return files_df.withColumn("size", F.length("content").cast("bigint"))


def file_sizes(spark: SparkSession, data: str, top_folder: str) -> DataFrame:
    """Return (file_path, size) for every file under ``top_folder``. A file system listing opens no files."""
    return _list_data_files(spark, data, top_folder).select("file_path", "size")


def read_files(
    spark: SparkSession,
    data: str,
    top_folder: str,
    suffix: str = "",
    keep: Column | bool = True,
    skip_folder: Column | bool = False,
) -> DataFrame:
    """Read the files under ``top_folder`` from the ``data_files`` table if it exists, else directly from ``data``.

    Only files that end in ``suffix`` and whose ``file_path`` satisfies ``keep`` are opened. ``skip_folder`` is an
    optional predicate on the same column that prunes folders known to contain no matching files.
    """
    files_df = _list_data_files(spark, data, top_folder, skip_folder).where(
        F.col("file_path").endswith(suffix) & F.lit(keep)
    )
    contents_df = (
        files_df
        if "content" in files_df.columns
        else with_contents(files_df, to_arrow_uri(spark, data))
    )
    return contents_df.select("file_path", "content", "modified_at")


def read_stop_words(spark: SparkSession, folder: str) -> list[str]:
    """Read the stop words for keyword search, falling back to MLlib's English list if the table is missing."""
    if not has_table(spark, folder, "stop_words"):
        return sorted(StopWordsRemover.loadDefaultStopWords("english"))
    rows = collect_bounded(
        read_table(spark, folder, "stop_words").dropna(), MAX_STOP_WORDS, "stop words"
    )
    return sorted(row.word for row in rows)
