"""Jobs that parse a site's files into documents and load documents and test sets from files."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.operators.retrieval import corpus
from siftmill.operators.retrieval.corpus import SiteConfig
from siftmill.plans.retrieval.inputs import (
    read_test_set_items,
    page_store,
    read_stored_documents,
)
from siftmill.runtime import (
    run_concurrently,
    resolve_output_folder,
    repartition_if_needed,
)
from siftmill.sources import question_sets
from siftmill.sources.documents import read_documents
from siftmill.sources.files import read_state, write_json
from siftmill.sources.outputs import save
from siftmill.sources.tables import file_sizes, read_files, read_table

log = logging.getLogger(__name__)


def _read_pages(
    spark: SparkSession, data: str, site: SiteConfig, **pruning: Column
) -> DataFrame:
    files = read_files(spark, data, corpus.CORPUS_FOLDER, ".html", **pruning)
    return corpus.parse_pages(
        repartition_if_needed(corpus.with_source_path(files)), site
    )


def prune_corpus_paths(
    spark: SparkSession, data: str, *, site: SiteConfig = SiteConfig()
) -> DataFrame:
    """Classify each site file as kept or pruned based on its path. No file is opened or modified."""
    reason = corpus.prune_reason(F.col("source_path"), site)
    return corpus.with_source_path(
        file_sizes(spark, data, corpus.CORPUS_FOLDER)
    ).select(
        "source_path",
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        F.col("size").alias("size_bytes"),
    )


def extract_page_text(
    spark: SparkSession, data: str, *, site: SiteConfig = SiteConfig()
) -> DataFrame:
    """Extract each HTML page's main text, without menus, scripts and other boilerplate."""
    return _read_pages(spark, data, site).select("source_path", "container", "content")


def extract_page_outline(
    spark: SparkSession, data: str, *, site: SiteConfig = SiteConfig()
) -> DataFrame:
    """Extract each HTML page's title and its section headings, one per line."""
    return _read_pages(spark, data, site).select(
        "source_path",
        "title",
        F.size("sections").alias("section_count"),
        F.array_join("sections", "\n").alias("sections"),
    )


def preprocess_corpus(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    force: bool = False,
    site: SiteConfig = SiteConfig(),
) -> DataFrame:
    """Prune, parse and filter the site's pages into a JSON document store partitioned by outcome and document type.

    Pruned files are never opened. Pages that are too short or cannot be parsed are counted and quarantined. Unless
    ``force`` is set, the store is not rebuilt if its page counts match the saved state.
    """
    folder = resolve_output_folder(spark, output)
    store = page_store(spark, folder)
    state_path = f"{folder}/preprocessing_state.json"

    def compute_state() -> dict:
        outcomes = {
            "documents": corpus.STORED,
            "short_pages": "too_short",
            "failed_pages": "failed",
        }
        counts = (
            F.count_if(F.col("outcome") == outcome).alias(name)
            for name, outcome in outcomes.items()
        )
        return {"completed": True, **store.read().agg(*counts).first().asDict()}

    if force or not store.exists() or read_state(spark, state_path) != compute_state():
        path = corpus.corpus_relative_path()
        keep_condition = corpus.prune_reason(path, site).isNull()
        skip_condition = corpus.is_pruned_folder(path, site)
        store.write(
            corpus.to_documents(
                _read_pages(
                    spark, data, site, keep=keep_condition, skip_folder=skip_condition
                )
            ),
            ["outcome", "doc_type"],
        )
        state = compute_state()
        write_json(spark, state_path, state)
        log.info("Preprocessed the corpus: %s", state)
    return read_stored_documents(spark, folder).select(
        "source_path",
        "doc_id",
        "doc_type",
        "title",
        "content",
        "metadata.file_name",
        "metadata.file_size",
        F.size("metadata.sections").alias("section_count"),
    )


def load_document_store(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Load a folder of JSON documents into a table, quarantining corrupt files in the status=failed partition."""
    documents = read_documents(read_files(spark, data, "processed", ".json"))
    return save(
        documents,
        f"{resolve_output_folder(spark, output)}/loaded_documents",
        partition_by=["status"],
    ).select(
        "file_path",
        "status",
        "doc_id",
        "title",
        "doc_type",
        F.length("content").alias("content_length"),
        "metadata.file_size",
        F.array_size("metadata.sections").alias("section_count"),
    )


def corpus_stats(spark: SparkSession, data: str) -> DataFrame:
    """Count the current documents and their words per document type."""
    return corpus.count_by_type(read_table(spark, data, "parsed_docs"))


def load_test_sets(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    category: str | None = None,
    difficulty: str | None = None,
    question_id: str | None = None,
) -> DataFrame:
    """Load the complete questions from all test-set files, optionally filtered by category, difficulty or ID.

    Rejected files, skipped items and the question counts are written as reports.
    """
    folder = resolve_output_folder(spark, output)
    items = save(read_test_set_items(spark, data), f"{folder}/test_set_items")
    questions = items.where(question_sets.is_complete())
    rejected_df = items.where(~question_sets.is_complete()).select(
        "file_path",
        "file_fault",
        "item_no",
        F.when(F.col("item_no").isNotNull(), question_sets.missing_fields()).alias(
            "missing_fields"
        ),
    )
    run_concurrently(
        spark,
        lambda: save(
            rejected_df.dropna("all", subset=["file_fault", "item_no"]),
            f"{folder}/set_aside",
            "json",
        ),
        lambda: save(
            question_sets.count_questions(questions),
            f"{folder}/question_counts",
            "json",
        ),
    )
    return question_sets.filter_questions(
        questions, category, difficulty, question_id
    ).select(
        "file_path",
        "item_no",
        "question_id",
        "question",
        "difficulty",
        "category",
        F.size("expected_topics").alias("topic_count"),
        F.size("relevant_doc_ids").alias("relevant_count"),
    )


def count_test_questions(spark: SparkSession, data: str) -> DataFrame:
    """Count the complete questions in all test sets by category and by difficulty, to show their distribution."""
    return question_sets.count_questions(
        read_test_set_items(spark, data).where(question_sets.is_complete())
    )


def validate_test_sets(spark: SparkSession, data: str) -> DataFrame:
    """Check for empty test-set files, duplicate IDs, blank questions and missing relevance judgments."""
    return question_sets.validate_sets(read_test_set_items(spark, data))
