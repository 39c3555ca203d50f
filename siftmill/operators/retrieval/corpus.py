"""Filter the pages of a documentation site and parse them into documents."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftmill.functions.columns import case_when, evaluate_once
from siftmill.functions.markup import parse_html
from siftmill.functions.text import WHITESPACE_PATTERN, tidy, word_count
from siftmill.operators.groups import apply_bloom_filter, top_n_per_group

CORPUS_FOLDER = "corpus"
MIN_CONTENT_LENGTH = 50
MAX_HEADING_LENGTH = 199
UNTITLED = "Untitled Document"
STORED = "stored"


@dataclass(frozen=True)
class SiteConfig:
    """Layout of a documentation site: which folders to include and which markup is boilerplate."""

    name: str = "zorvik"
    # Top-level folders to exclude: assets, sources and project news.
    dropped_folders: tuple[str, ...] = (
        "_images",
        "_static",
        "_sphinx_design_static",
        "_downloads",
        "_sources",
        "lite",
        "developers",
        "datasets",
        "computing",
        "notebooks",
        "testimonials",
        "tutorial",
        "whats_new",
        "binder",
    )
    # Topics whose examples and generated API pages are included.
    example_topics: tuple[str, ...] = (
        "preprocessing",
        "model_selection",
        "linear_model",
        "impute",
    )
    api_modules: tuple[str, ...] = (*example_topics, "metrics")
    # CSS selectors for the elements to remove, and for the main content container in priority order.
    boilerplate: tuple[str, ...] = (
        "nav",
        "header.page-header",
        "footer",
        "div.sidebar",
        "div.sphinxsidebar",
        "div.related",
        "div.navigation",
        "script",
        "style",
        "noscript",
        ".headerlink",
        ".viewcode-link",
        "div.admonition.sphx-glr-download-link-note",
    )
    containers: tuple[str, ...] = ("div.body", "div.document", "main", "article")


def corpus_relative_path() -> Column:
    """Return ``file_path`` relative to the corpus folder."""
    return F.substr("file_path", F.lit(len(CORPUS_FOLDER) + 2))


def with_source_path(files: DataFrame) -> DataFrame:
    return files.withColumn("source_path", corpus_relative_path())


def prune_reason(source_path: Column, site: SiteConfig = SiteConfig()) -> Column:
    """Return the reason a file is excluded from the corpus, or null if it is included."""

    def any_of(names: tuple[str, ...]) -> str:
        return f"(?:{'|'.join(map(re.escape, names))})"

    api_page_pattern = rf"{re.escape(site.name)}\.{any_of(site.api_modules)}\.[^/]*\z"
    return case_when(
        [
            (source_path.rlike(f"^{any_of(site.dropped_folders)}/"), "top_level"),
            (
                source_path.rlike(f"^auto_examples/(?!{any_of(site.example_topics)}/)"),
                "examples",
            ),
            (
                source_path.rlike(f"^modules/generated/(?!{api_page_pattern})"),
                "generated",
            ),
        ]
    )


def is_pruned_folder(source_path: Column, site: SiteConfig = SiteConfig()) -> Column:
    """Return whether ``prune_reason`` excludes everything under a folder, so listing it can be skipped."""
    is_partly_included = source_path.isin("auto_examples", "modules/generated")
    return (
        prune_reason(F.concat(source_path, F.lit("/")), site).isNotNull()
        & ~is_partly_included
    )


def doc_id(source_path: Column) -> Column:
    """Derive a document ID by dropping the path's .html extension and replacing its separators with '__'."""
    return F.regexp_replace(
        F.regexp_replace(source_path, r"\.html\z", ""), r"[/\\]", "__"
    )


def doc_type(source_path: Column) -> Column:
    """Classify a page as 'api', 'guide', 'example' or 'other' based on its path segments."""

    def has_segment(segment: str) -> Column:
        return F.concat(F.lit("/"), source_path, F.lit("/")).contains(f"/{segment}/")

    return case_when(
        [
            (
                has_segment("api")
                | (has_segment("modules") & has_segment("generated")),
                "api",
            ),
            (has_segment("modules"), "guide"),
            (has_segment("auto_examples"), "example"),
        ],
        "other",
    )


def parse_pages(files: DataFrame, site: SiteConfig = SiteConfig()) -> DataFrame:
    """Parse HTML files into one row per page: source_path, file_size, container, content, title, sections, error."""
    page = F.col("page")
    site_suffix = rf"(?is)[—|]{WHITESPACE_PATTERN}*{re.escape(site.name)}.*"
    title = F.coalesce(
        page.first_h1, F.regexp_replace(page.title, site_suffix, ""), F.lit(UNTITLED)
    )
    sections = F.filter(
        F.transform(page.headings, tidy),
        lambda text: F.length(text).between(1, MAX_HEADING_LENGTH),
    )
    return files.select(
        "source_path",
        F.length("content").cast("bigint").alias("file_size"),
        evaluate_once(
            parse_html(F.col("content"), site.boilerplate, site.containers)
        ).alias("page"),
    ).select(
        "source_path",
        "file_size",
        "page.container",
        tidy(page.text).alias("content"),
        tidy(title).alias("title"),
        sections.alias("sections"),
        "page.error",
    )


def to_documents(pages: DataFrame) -> DataFrame:
    """Convert parsed pages to the document store schema and add an ``outcome`` column.

    The outcome is ``STORED``, 'failed' (with the parser's error) or 'too_short' for stubs not worth indexing.
    """
    path = F.col("source_path")
    reject_rules = [
        (F.col("error").isNotNull(), "failed"),
        (F.length("content") < MIN_CONTENT_LENGTH, "too_short"),
    ]
    return pages.select(
        doc_id(path).alias("doc_id"),
        path,
        "title",
        "content",
        doc_type(path).alias("doc_type"),
        F.struct(
            F.substring_index(path, "/", -1).alias("file_name"), "file_size", "sections"
        ).alias("metadata"),
        case_when(reject_rules, STORED).alias("outcome"),
        "error",
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each document by ``saved_at``."""
    return top_n_per_group(revisions, ["doc_id"], [F.desc("saved_at")], 1).drop("rank")


def get_newer_revisions(
    revisions: DataFrame, existing: DataFrame | None, indexed_cols: Sequence[str]
) -> DataFrame:
    """Return each document's latest revision, unless ``existing`` already has one at least as recent.

    ``existing`` has the columns (doc_id, saved_at, fingerprint). The result adds ``fingerprint``, a hash of
    ``indexed_cols``, and ``changed``, which is true if that differs from the existing fingerprint.
    """
    latest = get_latest_revisions(revisions.select("doc_id", "saved_at", *indexed_cols))
    latest = latest.withColumn(
        "fingerprint", F.sha2(F.to_json(F.struct(*indexed_cols)), 256)
    )
    if existing is None:
        return latest.withColumn("changed", F.lit(True))
    existing_by_doc = apply_bloom_filter(existing, revisions, ["doc_id"]).groupBy(
        "doc_id"
    )
    return (
        latest.join(
            existing_by_doc.agg(
                F.max(F.struct("saved_at", "fingerprint")).alias("known")
            ),
            "doc_id",
            "left",
        )
        .where(F.col("known").isNull() | (F.col("saved_at") > F.col("known.saved_at")))
        .withColumn(
            "changed", ~F.col("fingerprint").eqNullSafe(F.col("known.fingerprint"))
        )
        .drop("known")
    )


def count_by_type(revisions: DataFrame) -> DataFrame:
    """Count current documents and their words per type. Words are counted first to avoid shuffling the text."""
    word_counts = revisions.select(
        "doc_id",
        "saved_at",
        F.coalesce("doc_type", F.lit("other")).alias("doc_type"),
        word_count(F.col("content")).alias("words"),
    )
    return (
        get_latest_revisions(word_counts)
        .groupBy("doc_type")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(F.col("words") == 0).alias("blank_documents"),
            F.sum("words").alias("words"),
            F.max("words").alias("max_words"),
            F.max("saved_at").alias("last_saved_at"),
        )
    )
