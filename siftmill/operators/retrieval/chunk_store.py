"""Incrementally updated store of document chunks and, optionally, their postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.functions.columns import case_when, total
from siftmill.functions.text import term_frequencies
from siftmill.operators.retrieval.chunking import DOCUMENT_COLUMNS, chunk_fixed_size
from siftmill.operators.retrieval.corpus import get_newer_revisions
from siftmill.operators.retrieval.keyword_search import Analyzer
from siftmill.runtime import run_concurrently, materialize, repartition_if_needed
from siftmill.sources.outputs import UpsertTable


class ChunkStore:
    """Stores fixed-size chunks of each document's latest revision.

    The ``documents`` table tracks the latest revision. Its row is kept even when a document has no chunks, so a
    late-arriving older revision cannot restore text that a newer, blank revision deleted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, analyzer: Analyzer | None = None
    ):
        self.spark, self.analyzer = spark, analyzer
        self.documents, self.chunks, self.postings = (
            UpsertTable(spark, f"{folder}/{name}", ["doc_id"])
            for name in ("documents", "chunks", "postings")
        )

    def merge(self, revisions: DataFrame) -> None:
        """Upsert revisions arriving in any order, re-chunking only documents whose content or metadata changed.

        The ``documents`` table is written last, so retrying an interrupted merge repeats the same work.
        """
        existing = self.documents.read() if self.documents.exists() else None
        newer = materialize(
            get_newer_revisions(revisions, existing, ("content", *DOCUMENT_COLUMNS))
        )
        changed = repartition_if_needed(newer).where("changed")
        chunks = chunk_fixed_size(changed)
        writes = [lambda: self.chunks.upsert(chunks, clearing=changed)]
        if self.analyzer:
            postings = term_frequencies(self.analyzer(F.col("content"))).alias(
                "postings"
            )
            writes.append(
                lambda: self.postings.upsert(
                    chunks.select("doc_id", "chunk_index", postings), changed
                )
            )
        run_concurrently(self.spark, *writes)
        self.documents.upsert(newer.select("doc_id", "saved_at", "fingerprint"))

    def describe(self) -> DataFrame:
        """Return every stored chunk with its revision timestamp and its term and token counts."""
        posting_stats = self.postings.read().select(
            "doc_id",
            "chunk_index",
            F.size("postings").alias("term_count"),
            total(F.col("postings.tf"), 0).alias("token_count"),
        )
        return (
            self.chunks.read()
            .join(self.documents.read(), "doc_id")
            .join(posting_stats, ["doc_id", "chunk_index"])
            .select(
                "doc_id",
                "chunk_index",
                "chunk_id",
                "content",
                "saved_at",
                "term_count",
                "token_count",
            )
        )


def diff_chunks(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots by content hash, labeling each chunk inserted, deleted, updated or unchanged."""

    def hash_chunks(chunks: DataFrame, hash_col: str) -> DataFrame:
        return chunks.select(
            "chunk_id", "doc_id", F.sha2("content", 256).alias(hash_col)
        )

    old = F.col("old_sha256")
    new = F.col("content_sha256")
    action = case_when(
        [
            (old.isNull(), "inserted"),
            (new.isNull(), "deleted"),
            (old != new, "updated"),
        ],
        "unchanged",
    )
    joined = hash_chunks(before, "old_sha256").join(
        hash_chunks(after, "content_sha256"), ["chunk_id", "doc_id"], "full"
    )
    return joined.select("chunk_id", "doc_id", action.alias("action"), new)
