"""Incremental vector and keyword indexes that stay searchable while documents are added, updated or emptied.

Each merge appends one immutable segment containing the new passages with their embeddings and postings, tombstones for
the passages they replace, and per-term document frequency (DF) deltas. BM25 also needs the mean IDF over all terms,
which is derived from a small DF histogram that is updated from the changed terms only. The cost of a merge therefore
scales with its own documents, and search results match those of a full rebuild.

A segment becomes visible only once a commit references it. An interrupted merge has no visible effect and can be rerun.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.operators.groups import add_up, build_key_filter, apply_bloom_filter
from siftmill.operators.retrieval.chunking import DOCUMENT_COLUMNS, to_passages
from siftmill.operators.retrieval.corpus import (
    get_latest_revisions,
    get_newer_revisions,
)
from siftmill.operators.retrieval.embedding import Encoder
from siftmill.operators.retrieval.keyword_search import (
    COLLECTION_STATS_SCHEMA,
    Analyzer,
    KeywordIndex,
    compute_collection_stats,
    count_terms,
    term_weights,
    with_postings,
)
from siftmill.operators.retrieval.search_store import MAX_STRATEGIES
from siftmill.operators.retrieval.term_blocks import (
    DATA_SKIPPING_OPTIONS,
    build_term_blocks,
    assign_block_slots,
)
from siftmill.runtime import (
    collect_bounded,
    run_concurrently,
    materialize,
    create_local_df,
    repartition_if_needed,
)
from siftmill.sources.files import list_names, publish_text, read_json

MAX_SEGMENTS = 8
TERM = ["strategy", "term"]
TOMBSTONE = ["block", "slot"]
# The embedding of this text serves as a fingerprint of the encoder.
PROBE_TEXT = (
    "Scale the features, fit the model and predict with the default parameters."
)


@dataclass(frozen=True)
class Commit:
    """An index snapshot: its ``segments`` (name, first_block, size), oldest first, and their aggregate statistics.

    ``histogram`` names the segment with the current DF histogram. ``analyzer`` and ``probe`` record how text was indexed.
    """

    number: int = 0
    segments: list[dict] = field(default_factory=list)
    histogram: str | None = None
    next_block: int = 0
    totals: list[dict] = field(default_factory=list)
    schemas: dict[str, str] = field(default_factory=dict)
    analyzer: dict | None = None
    probe: list[float] | None = None


class LiveIndex:
    """The index in a folder, as of its latest commit. Returned DataFrames are snapshots, unaffected by later merges."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = f"{folder}/live_search_index"
        commit_files = [
            name
            for name in list_names(spark, f"{self.folder}/commits")
            if name.endswith(".json")
        ]
        self.commit = (
            Commit(**read_json(spark, f"{self.folder}/commits/{commit_files[-1]}"))
            if commit_files
            else Commit()
        )
        self._schemas = dict(self.commit.schemas)

    def exists(self) -> bool:
        return bool(self.commit.segments)

    def passages(self) -> DataFrame:
        """Return the current chunks of all strategies, with their text, metadata and embeddings."""
        return self._live(self.commit.segments).drop(
            *TOMBSTONE, "chunk_length", "postings"
        )

    def totals(self) -> DataFrame:
        """Return collection statistics for each strategy that has chunks."""
        return F.broadcast(
            create_local_df(self.spark, self.commit.totals, COLLECTION_STATS_SCHEMA)
        )

    def keywords(self) -> KeywordIndex:
        segments = self.commit.segments
        totals = self.totals()
        postings = self._live(segments).select(
            "strategy", "chunk_id", "doc_id", "chunk_length", "postings", *TOMBSTONE
        )
        weights = term_weights(add_up(self._read("terms", segments), TERM), totals)
        return KeywordIndex(
            Analyzer(**self.commit.analyzer),
            postings,
            weights,
            totals,
            self._read("blocks", segments),
        )

    def merge(self, revisions: DataFrame, analyzer: Analyzer, encoder: Encoder) -> None:
        """Upsert revisions in any order, reindexing only documents whose text, headings or labels changed.

        Revisions that are not newer than the indexed one are ignored. ``analyzer`` and ``encoder`` must match those
        used in the first merge.
        """
        existing_docs = (
            self._read("documents", self.commit.segments) if self.exists() else None
        )
        incoming = revisions.withColumn("metadata", F.struct("metadata.sections"))
        index_config, updates = run_concurrently(
            self.spark,
            lambda: self._checked_recipe(analyzer, encoder),
            lambda: materialize(
                get_newer_revisions(
                    incoming, existing_docs, ("content", "metadata", *DOCUMENT_COLUMNS)
                )
            ),
        )
        if self.exists() and updates.isEmpty():
            return
        name = uuid.uuid4().hex
        changed_docs = repartition_if_needed(updates).where("changed")
        encoded = with_postings(to_passages(changed_docs), analyzer).withColumn(
            "embedding", encoder(F.col("content"))
        )
        added, stale, _ = run_concurrently(
            self.spark,
            lambda: self._write(
                name, "passages", assign_block_slots(encoded, self.commit.next_block)
            ),
            lambda: self._stale(changed_docs) if self.exists() else None,
            lambda: self._write(
                name,
                "documents",
                updates.select("doc_id", "saved_at", "fingerprint"),
                "doc_id",
            ),
        )
        stale = added.limit(0) if stale is None else stale
        totals, segment_fields, *_ = run_concurrently(
            self.spark,
            lambda: self._write_statistics(name, added, stale),
            lambda: self._extent(name, added, self.commit.segments),
            lambda: self._write(name, "blocks", build_term_blocks(added)),
            lambda: self._write(name, "tombstones", stale.select(*TOMBSTONE)),
        )
        self._publish(histogram=name, totals=totals, **segment_fields, **index_config)
        if len(self.commit.segments) > MAX_SEGMENTS:
            sizes = [segment["size"] for segment in self.commit.segments]
            compaction_starts = (
                i for i in range(len(sizes) - 1) if sizes[i] <= sum(sizes[i + 1 :])
            )
            self.compact(next(compaction_starts, len(sizes) - 2))

    def compact(self, first: int = 0) -> None:
        """Compact the segments from index ``first`` onward into one, dropping deleted passages without re-encoding.

        ``merge`` compacts automatically, rewriting a large segment only once the later ones together reach its size.
        """
        name = uuid.uuid4().hex
        retained = self.commit.segments[:first]
        to_compact = self.commit.segments[first:]
        passages = self._write(
            name,
            "passages",
            assign_block_slots(
                self._live(to_compact).drop(*TOMBSTONE), self.commit.next_block
            ),
        )
        retained_tombstones = self._read("tombstones", to_compact).where(
            F.col("block") < to_compact[0]["first_block"]
        )
        segment_fields, *_ = run_concurrently(
            self.spark,
            lambda: self._extent(name, passages, retained),
            lambda: self._write(name, "blocks", build_term_blocks(passages)),
            lambda: self._write(name, "tombstones", retained_tombstones),
            lambda: self._write(
                name,
                "terms",
                add_up(self._read("terms", to_compact), TERM).where("df != 0"),
                "term",
            ),
            lambda: self._write(
                name,
                "documents",
                get_latest_revisions(self._read("documents", to_compact)),
                "doc_id",
            ),
        )
        self._publish(**segment_fields)

    def superseded(self) -> list[str]:
        """List the segment folders that the current commit does not reference. Do not call during a merge."""
        referenced = {
            self.commit.histogram,
            *(segment["name"] for segment in self.commit.segments),
        }
        folder = f"{self.folder}/segments"
        return [
            f"{folder}/{name}"
            for name in list_names(self.spark, folder)
            if name not in referenced
        ]

    def _checked_recipe(self, analyzer: Analyzer, encoder: Encoder) -> dict:
        probe = (
            self.spark.range(1, numPartitions=1)
            .select(encoder(F.lit(PROBE_TEXT)))
            .first()[0]
        )
        expected_probe = self.commit.probe or probe
        if self.exists() and analyzer.settings() != self.commit.analyzer:
            raise ValueError(f"{self.folder} was indexed with another analyzer.")
        if len(expected_probe) != len(probe) or not np.allclose(
            expected_probe, probe, atol=1e-3
        ):
            raise ValueError(f"{self.folder} was indexed with another encoder.")
        return {"analyzer": analyzer.settings(), "probe": expected_probe}

    def _stale(self, changed_docs: DataFrame) -> DataFrame:
        """Return the block, slot and postings of the currently indexed passages of the changed documents."""
        affected_passages = build_key_filter(changed_docs, "doc_id")(
            self._live(self.commit.segments)
        )
        return materialize(affected_passages.select("strategy", *TOMBSTONE, "postings"))

    def _write_statistics(
        self, name: str, added: DataFrame, stale: DataFrame
    ) -> list[dict]:
        """Write the per-term DF deltas and the updated DF histogram, and return the new collection statistics."""
        doc_freq = F.col("df")
        removed = count_terms(stale)
        negated = removed.withColumns(
            {column: -F.col(column) for column in removed.columns if column not in TERM}
        )
        term_deltas = materialize(add_up(count_terms(added).unionByName(negated), TERM))
        freq_deltas = term_deltas.where(doc_freq != 0).select(*TERM, doc_freq)
        previous = (
            apply_bloom_filter(
                self._read("terms", self.commit.segments), freq_deltas, TERM
            )
            if self.exists()
            else freq_deltas.limit(0)
        )
        counts = add_up(
            freq_deltas.withColumn("before", F.lit(0)).unionByName(
                previous.withColumn("before", doc_freq)
            ),
            TERM,
        )
        bin_deltas = F.stack(
            F.lit(2), F.col("before"), F.lit(-1), doc_freq, F.lit(1)
        ).alias("df", "terms")
        bin_rows = counts.select("strategy", bin_deltas).where(doc_freq > 0)
        bin_rows = bin_rows.unionByName(
            term_deltas.drop("term").withColumn("df", F.lit(0)),
            allowMissingColumns=True,
        )
        if self.exists():
            bin_rows = bin_rows.unionByName(
                self._read("histogram", [{"name": self.commit.histogram}])
            )
        bins = add_up(bin_rows.fillna(0), ["strategy", "df"]).where(
            (doc_freq == 0) | (F.col("terms") > 0)
        )
        histogram, _ = run_concurrently(
            self.spark,
            lambda: self._write(name, "histogram", bins),
            lambda: self._write(name, "terms", freq_deltas, "term"),
        )
        totals = compute_collection_stats(histogram).where("passage_count > 0")
        return [
            row.asDict()
            for row in collect_bounded(totals, MAX_STRATEGIES, "strategies")
        ]

    def _extent(
        self, name: str, passages: DataFrame, prior_segments: list[dict]
    ) -> dict:
        """Return the ``segments`` and ``next_block`` commit fields after appending a segment to ``prior_segments``."""
        first_block, (size, last_block) = (
            self.commit.next_block,
            passages.agg(F.count("*"), F.max("block")).first(),
        )
        segment = {"name": name, "first_block": first_block, "size": size}
        return {
            "segments": [*prior_segments, segment],
            "next_block": last_block + 1 if size else first_block,
        }

    def _live(self, segments: Sequence[dict]) -> DataFrame:
        """Read passages from ``segments``, which must be the newest ones, excluding tombstoned passages."""
        passages = self._read("passages", segments)
        return (
            passages.join(self._read("tombstones", segments[1:]), TOMBSTONE, "anti")
            if segments[1:]
            else passages
        )

    def _read(self, table: str, segments: Sequence[dict]) -> DataFrame:
        folders = (
            f"{self.folder}/segments/{segment['name']}/{table}" for segment in segments
        )
        return self.spark.read.schema(self._schemas[table]).parquet(*folders)

    def _write(
        self, name: str, table: str, rows: DataFrame, sort_by: str | None = None
    ) -> DataFrame:
        output_df = rows.sortWithinPartitions(sort_by) if sort_by else rows
        output_df.write.options(**DATA_SKIPPING_OPTIONS).parquet(
            f"{self.folder}/segments/{name}/{table}"
        )
        self._schemas[table] = rows.schema.toNullable().toDDL()
        return self._read(table, [{"name": name}])

    def _publish(self, **changes: object) -> None:
        commit = replace(
            self.commit,
            number=self.commit.number + 1,
            schemas=dict(self._schemas),
            **changes,
        )
        publish_text(
            self.spark,
            f"{self.folder}/commits/{commit.number:09d}.json",
            json.dumps(asdict(commit)),
        )
        self.commit = commit
