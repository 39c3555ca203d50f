"""Persistent search indexes: one vector collection and one keyword index per strategy, plus their build state."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.functions.vectors import (
    EMBEDDING_DIM,
    l2_norm,
    l2_normalize,
    vector_validation_error,
)
from siftmill.operators.retrieval.keyword_search import (
    Analyzer,
    KeywordIndex,
    build_postings,
    compute_term_weights,
)
from siftmill.operators.retrieval.term_blocks import (
    DATA_SKIPPING_OPTIONS,
    build_term_blocks,
    assign_block_slots,
)
from siftmill.runtime import collect_bounded, run_concurrently, create_local_df
from siftmill.sources.files import read_json, read_state, write_json
from siftmill.sources.outputs import PartitionedTable

MAX_STRATEGIES = 1000
VECTORS = "vectors"
KEYWORDS = "keywords"
DOCUMENTS = "documents"
TABLES = {
    VECTORS: ["collections"],
    KEYWORDS: ["postings", "term_blocks", "term_weights", "keyword_totals"],
}
KEYWORD_SIZES = ("term_count", "posting_count", "token_count")


def count_by_strategy(df: DataFrame) -> dict[str, int]:
    """Return the row count for each strategy."""
    return dict(
        collect_bounded(df.groupBy("strategy").count(), MAX_STRATEGIES, "strategies")
    )


def filter_by_strategies(df: DataFrame, strategies: Sequence[str] | None) -> DataFrame:
    """Filter to the given strategies, or return all rows if ``strategies`` is None."""
    return (
        df if strategies is None else df.where(F.col("strategy").isin(list(strategies)))
    )


def flatten_metadata(passages: DataFrame) -> Column:
    """Build a string map of doc_id, chunk_index and the ``metadata`` fields, sorted by key and omitting nulls."""
    values = {
        name: F.col("metadata")[name]
        for name in passages.schema["metadata"].dataType.names
    }
    values |= {name: F.col(name) for name in ("doc_id", "chunk_index")}
    entries = (
        F.struct(F.lit(key).alias("key"), values[key].cast("string").alias("value"))
        for key in sorted(values)
    )
    return F.map_filter(
        F.map_from_entries(F.array(*entries)), lambda _, value: value.isNotNull()
    )


def split_valid_vectors(
    passages: DataFrame, dimension: int = EMBEDDING_DIM
) -> tuple[DataFrame, DataFrame]:
    """Split passages into valid rows (L2-normalized, with flattened metadata) and invalid rows (with a ``fault``)."""
    vector = F.col("embedding")
    validation_error = vector_validation_error(vector, dimension)
    valid_df = passages.where(validation_error.isNull()).withColumns(
        {
            "input_norm": l2_norm(vector),
            "embedding": l2_normalize(vector),
            "metadata": flatten_metadata(passages),
        }
    )
    return valid_df, passages.where(validation_error.isNotNull()).withColumn(
        "fault", validation_error
    )


def _collection_size_aggregates(row_count_alias: str) -> list[Column]:
    return [
        F.count("*").alias(row_count_alias),
        F.count("embedding").alias("vector_count"),
        F.max(F.array_size("embedding")).alias("dimension"),
    ]


def describe_collections(passages: DataFrame) -> DataFrame:
    """Return the passage count, vector count and dimension of each collection."""
    return passages.groupBy("strategy").agg(
        *_collection_size_aggregates("passage_count")
    )


class SearchStore:
    """A folder of search indexes, partitioned so that each strategy can be read, rebuilt or dropped independently.

    The state file records each index's row count after it is written. ``check`` validates the store
    against those counts after a restart.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        [self.collections] = self._outputs(VECTORS)
        self._postings, self._blocks, self._weights, self._totals = self._outputs(
            KEYWORDS, **DATA_SKIPPING_OPTIONS
        )

    def note_documents(self, strategies: Sequence[str], doc_count: int) -> None:
        """Record the source document count for the given strategies, including documents with no chunks."""
        state = self._state()
        counts = state.get(DOCUMENTS, {}) | dict.fromkeys(strategies, doc_count)
        write_json(self.spark, f"{self.folder}/state.json", state | {DOCUMENTS: counts})

    def write_collections(
        self, passages: DataFrame, strategies: Sequence[str] | None = None
    ) -> DataFrame:
        """Overwrite the collections of the given strategies (all if None) and return all stored passages."""
        self._store(self.collections, passages, strategies)
        self._record(VECTORS, strategies)
        return self.collections.read()

    def write_keywords(
        self,
        passages: DataFrame,
        analyzer: Analyzer,
        strategies: Sequence[str] | None = None,
    ) -> KeywordIndex:
        """Rebuild the keyword indexes of the given strategies (all if None) and return all stored indexes."""
        settings = analyzer.settings()
        other_strategies = strategies is not None and self._state().get(
            KEYWORDS, {}
        ).keys() - set(strategies)
        if (
            other_strategies
            and read_state(self.spark, f"{self.folder}/analyzer.json") != settings
        ):
            raise ValueError(
                f"{sorted(other_strategies)} were indexed with another analyzer; rebuild all strategies."
            )
        postings = self._store(
            self._postings,
            assign_block_slots(build_postings(passages, analyzer)),
            strategies,
        )
        (weights, totals), _ = run_concurrently(
            self.spark,
            lambda: compute_term_weights(postings),
            lambda: self._store(self._blocks, build_term_blocks(postings), strategies),
        )
        run_concurrently(
            self.spark,
            lambda: self._store(
                self._weights,
                weights.sortWithinPartitions("strategy", "term"),
                strategies,
            ),
            lambda: self._store(self._totals, totals, strategies),
        )
        write_json(self.spark, f"{self.folder}/analyzer.json", settings)
        self._record(KEYWORDS, strategies)
        return self.keywords()

    def passages(self) -> DataFrame:
        return self.collections.read()

    def keywords(self) -> KeywordIndex | None:
        """Return the stored keyword indexes, or None if there are none."""
        if not self._totals.exists():
            return None
        analyzer = Analyzer(**read_json(self.spark, f"{self.folder}/analyzer.json"))
        tables = (self._postings, self._weights, self._totals, self._blocks)
        return KeywordIndex(analyzer, *(table.read() for table in tables))

    def describe(self, strategies: Sequence[str]) -> DataFrame:
        """Return one row per strategy with its collection and keyword index sizes, computed from the stored data."""
        doc_counts = self._state().get(DOCUMENTS, {})
        strategy_rows = [
            {"strategy": name, "doc_count": doc_counts.get(name)}
            for name in dict.fromkeys(strategies)
        ]
        grouped_chunks = self.collections.read().groupBy("strategy")
        vector_stats = grouped_chunks.agg(
            *_collection_size_aggregates("chunk_count"),
            F.avg("word_count").alias("mean_words"),
        )
        keyword_stats = self._totals.read().select("strategy", *KEYWORD_SIZES)
        return (
            create_local_df(
                self.spark, strategy_rows, "strategy string, doc_count bigint"
            )
            .join(vector_stats, "strategy", "left")
            .join(keyword_stats, "strategy", "left")
            .fillna(0, ["chunk_count", "vector_count", *KEYWORD_SIZES])
            .fillna(EMBEDDING_DIM, ["dimension"])
        )

    def check(self, kind: str, strategies: Sequence[str]) -> list[dict]:
        """Compare the recorded and actual row counts of each strategy's VECTORS or KEYWORDS index.

        Each result's ``finding`` is 'complete', 'missing', 'count_mismatch' or, with no recorded count, 'unrecorded'.
        """
        recorded_counts = self._state().get(kind, {})
        actual_counts = self._count(kind, strategies)

        def get_status(strategy: str) -> str:
            if strategy not in recorded_counts:
                return "unrecorded"
            if actual_counts.get(strategy, 0) == recorded_counts[strategy]:
                return "complete"
            return "count_mismatch" if strategy in actual_counts else "missing"

        return [
            {
                "strategy": name,
                "recorded_count": recorded_counts.get(name),
                "found_count": actual_counts.get(name),
                "finding": get_status(name),
            }
            for name in strategies
        ]

    def pending(self, kind: str, strategies: Sequence[str]) -> list[str]:
        """Return the strategies whose index of this kind needs to be built or rebuilt."""
        return [
            row["strategy"]
            for row in self.check(kind, strategies)
            if row["finding"] != "complete"
        ]

    def forget(self, strategies: Sequence[str]) -> None:
        """Mark the strategies as not indexed. Their stored rows stay readable until they are replaced."""
        state = {
            kind: {
                name: count for name, count in counts.items() if name not in strategies
            }
            for kind, counts in self._state().items()
        }
        write_json(self.spark, f"{self.folder}/state.json", state)

    def _state(self) -> dict[str, dict[str, int]]:
        state = read_state(self.spark, f"{self.folder}/state.json")
        return {
            kind: counts for kind, counts in state.items() if isinstance(counts, dict)
        }

    def _outputs(self, kind: str, **options: str) -> list[PartitionedTable]:
        folders = (f"{self.folder}/{name}" for name in TABLES[kind])
        return [
            PartitionedTable(self.spark, folder, "strategy", **options)
            for folder in folders
        ]

    def _count(self, kind: str, strategies: Sequence[str] | None) -> dict[str, int]:
        """Count readable rows per strategy across all tables of the given index kind."""
        tables = [
            output.read()
            for output in self._outputs(kind, ignoreCorruptFiles="true")
            if output.exists()
        ]
        if not tables:
            return {}
        return count_by_strategy(
            filter_by_strategies(
                reduce(DataFrame.union, (df.select("strategy") for df in tables)),
                strategies,
            )
        )

    def _record(self, kind: str, strategies: Sequence[str] | None) -> None:
        state = self._state()
        base_counts = (
            {}
            if strategies is None
            else state.get(kind, {}) | dict.fromkeys(strategies, 0)
        )
        write_json(
            self.spark,
            f"{self.folder}/state.json",
            state | {kind: base_counts | self._count(kind, strategies)},
        )

    @staticmethod
    def _store(
        output: PartitionedTable, df: DataFrame, strategies: Sequence[str] | None
    ) -> DataFrame:
        if strategies is None:
            return output.write(df)
        output.replace(strategies, df)
        return filter_by_strategies(output.read(), strategies)


def repair_collections(store: SearchStore, passages: DataFrame) -> DataFrame:
    """Rebuild the collections that fail validation from ``passages``, and return a report on every one checked."""
    check_results = store.check(VECTORS, sorted(count_by_strategy(passages)))
    failed_strategies = [
        row["strategy"] for row in check_results if row["finding"] != "complete"
    ]
    if failed_strategies:
        store.write_collections(passages, failed_strategies)
    schema = (
        "strategy string, recorded_count bigint, found_count bigint, finding string"
    )
    stored_passages = store.collections.read() if check_results else passages
    final_counts = stored_passages.groupBy("strategy").agg(
        F.count("*").alias("final_count"), F.count_distinct("doc_id").alias("doc_count")
    )
    report_df = create_local_df(store.spark, check_results, schema).withColumn(
        "rebuilt", F.col("finding") != "complete"
    )
    return report_df.join(final_counts, "strategy")
