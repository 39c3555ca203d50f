"""Line-level deduplication of boilerplate shared by many documents, such as menus, notices and licence lines."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftmill.llm.joins import (
    salted_join,
    prefiltered_join,
    row_key,
    split_by_key_bitmap,
)
from siftmill.llm.texts import WHITESPACE
from siftmill.runtime import materialize


def _lines(text_col: str) -> Column:
    return F.split(F.coalesce(text_col, F.lit("")), "\n")


def _extract_long_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Return (row, position, key) for each line of at least ``min_length`` after trimming; key is a 128-bit hash."""
    trimmed = F.btrim(F.col("line"), F.lit(WHITESPACE))
    line_hash = F.unhex(F.md5(F.translate(trimmed, ascii_uppercase, ascii_lowercase)))
    return (
        documents.select(row_key().alias("row"), "text")
        .select("row", F.posexplode(_lines("text")).alias("position", "line"))
        .where(F.length(trimmed) >= min_length)
        .select("row", "position", line_hash.alias("key"))
    )


def _find_positions_to_drop(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return (row, dropped) for each document with lines to remove, where ``dropped`` holds their positions."""
    counts_per_doc = lines.groupBy("key", "row.doc_id").agg(F.count("*").alias("size"))
    line_stats = counts_per_doc.groupBy("key").agg(
        F.sum("size").alias("size"),
        F.count("*").alias("documents"),
        F.max("doc_id").alias("keeper"),
    )
    frequent_lines = materialize(line_stats.where(F.col("documents") >= min_documents))
    candidates, _ = split_by_key_bitmap(lines, frequent_lines, "key")
    duplicates = salted_join(candidates, frequent_lines, "key", "row").where(
        ~F.col("row.doc_id").eqNullSafe(F.col("keeper"))
    )
    return duplicates.groupBy("row").agg(F.collect_set("position").alias("dropped"))


def drop_repeated_lines(
    documents: DataFrame, *, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove frequent lines from ``text`` and add ``n_lines`` (the count before removal) and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A normalized line of at least
    ``min_length`` code points that occurs in at least ``min_documents`` documents is kept only in the document with
    the largest ``doc_id``. Only hashes, positions and the texts with lines to remove are shuffled.

    A null or empty text counts as one empty line and is left unchanged. Texts and lines are never truncated. Rows
    with the same ``doc_id`` count as one document, but each produces an output row; null ids count as a single id
    that sorts first. Other columns pass through unless their names collide with an output column. Empty input
    returns an empty DataFrame.
    """
    drop_positions = materialize(
        _find_positions_to_drop(
            materialize(_extract_long_lines(documents, min_length)), min_documents
        )
    )
    keyed_docs = documents.select(
        row_key().alias("row"), F.struct("*").alias("document")
    )
    with_lines = prefiltered_join(keyed_docs, drop_positions, "row", "left").withColumn(
        "lines", _lines("document.text")
    )
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(keep_positions, lambda position: F.col("lines")[position]), "\n"
    )
    result = (
        F.col("document")
        .withField(
            "text",
            F.when(F.col("dropped").isNull(), F.col("document.text")).otherwise(
                cleaned_text
            ),
        )
        .withField("n_lines", F.size("lines").cast("bigint"))
        .withField(
            "n_dropped", F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint")
        )
    )
    return with_lines.select(F.inline(F.array(result)))
