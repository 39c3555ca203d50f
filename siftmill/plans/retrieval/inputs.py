"""Load documents, passages and questions for retrieval jobs from source tables or upstream job outputs."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.functions.vectors import EMBEDDING_DIM
from siftmill.operators.groups import top_n_per_group
from siftmill.operators.retrieval.corpus import STORED, get_latest_revisions
from siftmill.operators.retrieval.embedding import Encoder, make_hashing_encoder
from siftmill.operators.retrieval.fitted_reranker import FittedReranker
from siftmill.operators.retrieval.keyword_search import Analyzer, KeywordIndex
from siftmill.operators.retrieval.latent_encoder import LatentEncoder
from siftmill.operators.retrieval.live_index import LiveIndex
from siftmill.operators.retrieval.reranking import PairScorer, overlap_scorer
from siftmill.operators.retrieval.search_store import SearchStore, filter_by_strategies
from siftmill.runtime import materialize, repartition_if_needed
from siftmill.sources import question_sets
from siftmill.sources.outputs import OutputTable
from siftmill.sources.tables import has_table, read_files, read_stop_words, read_table


def page_store(spark: SparkSession, output_dir: str) -> OutputTable:
    """Return the JSON table of pages in the preprocessing output folder, partitioned by outcome and type."""
    return OutputTable(spark, f"{output_dir}/processed", "json")


def read_stored_documents(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the pages in ``page_store`` that were stored as documents."""
    return page_store(spark, output_dir).read().where(F.col("outcome") == STORED)


def read_current_documents(
    spark: SparkSession, data: str, preprocessed_dir: str | None = None
) -> DataFrame:
    """Return one row per ``doc_id``: its latest revision, or its page in the ``preprocess_corpus`` output if given."""
    if preprocessed_dir is None:
        return get_latest_revisions(read_table(spark, data, "parsed_docs"))
    pages = read_stored_documents(spark, preprocessed_dir)
    return top_n_per_group(pages, ["doc_id"], [F.col("source_path")], 1).drop("rank")


def read_test_set_items(spark: SparkSession, data: str) -> DataFrame:
    """Read the items from all test set files."""
    return question_sets.read_items(read_files(spark, data, "evaluation", ".json"))


def resolve_encoder(
    spark: SparkSession, data: str, encoder: Encoder | None, saved_encoder: str | None
) -> Encoder:
    """Return ``encoder``, falling back to the one saved by ``train_text_encoder``, then to the hashing encoder."""
    if encoder:
        return encoder
    if saved_encoder:
        return LatentEncoder.load(spark, saved_encoder).encoder(spark)
    return make_hashing_encoder(read_stop_words(spark, data))


def resolve_scorer(
    spark: SparkSession,
    stop_words: Sequence[str],
    scorer: PairScorer | None,
    saved_reranker: str | None,
) -> PairScorer:
    """Return ``scorer``, falling back to the one saved by ``train_reranker``, then to the word overlap scorer."""
    if scorer:
        return scorer
    if saved_reranker:
        return FittedReranker.load(spark, saved_reranker).scorer(spark)
    return overlap_scorer(stop_words)


@dataclass(frozen=True)
class Collection:
    """The passages a job searches, and the settings for embedding queries in the same vector space.

    ``index`` is the output folder of an indexing job; if unset, the ``passages`` table is indexed
    on the fly. Queries use their existing embeddings unless they have none or ``encode_queries`` is set.
    In that case they are embedded with ``encoder`` or ``saved_encoder``, which must match the index's encoder.
    """

    index: str | None = None
    encode_queries: bool = False
    encoder: Encoder | None = None
    saved_encoder: str | None = None
    dimension: int = EMBEDDING_DIM

    def passages(
        self, spark: SparkSession, data: str, strategies: Sequence[str] | None = None
    ) -> DataFrame:
        return filter_by_strategies(
            (
                self._store(spark).passages()
                if self.index
                else read_table(spark, data, "passages")
            ),
            strategies,
        )

    def _store(self, spark: SparkSession) -> LiveIndex | SearchStore:
        live_index = LiveIndex(spark, self.index)
        return live_index if live_index.exists() else SearchStore(spark, self.index)

    def texts(
        self, spark: SparkSession, data: str, strategies: Sequence[str] | None = None
    ) -> DataFrame:
        """Return passage IDs and text, repartitioned if needed so that tokenization uses all cores."""
        return repartition_if_needed(
            self.passages(spark, data, strategies).select(
                "strategy", "chunk_id", "doc_id", "content"
            )
        )

    def keywords(
        self,
        spark: SparkSession,
        data: str,
        strategies: Sequence[str] | None = None,
        stem: bool = False,
    ) -> KeywordIndex:
        """Load or build the keyword index. A stored index uses its own analyzer and may lack some or all strategies."""
        if self.index and (stored_index := self._store(spark).keywords()):
            return replace(
                stored_index,
                postings=filter_by_strategies(stored_index.postings, strategies),
            )
        texts_to_index = self.texts(spark, data, [] if self.index else strategies)
        return KeywordIndex.build(
            texts_to_index, Analyzer(read_stop_words(spark, data), stem)
        )

    def embed(self, queries: DataFrame, text_col: str, data: str) -> DataFrame:
        """Compute ``embedding`` from ``text_col`` if the queries lack that column or ``encode_queries`` is set."""
        if "embedding" in queries.columns and not self.encode_queries:
            return queries
        encoder = resolve_encoder(
            queries.sparkSession, data, self.encoder, self.saved_encoder
        )
        return materialize(queries.withColumn("embedding", encoder(F.col(text_col))))

    def questions(
        self, spark: SparkSession, data: str, test_set: str | None = None
    ) -> DataFrame:
        """Read test questions from ``test_set`` (default ``data``), preferring ``eval_questions`` to the JSON files."""
        input_dir = test_set or data
        if has_table(spark, input_dir, "eval_questions"):
            return self.embed(
                read_table(spark, input_dir, "eval_questions"), "question", data
            )
        items = read_test_set_items(spark, input_dir).where(
            F.col("item_no").isNotNull()
        )
        return self.embed(
            items.withColumn("question_no", F.xxhash64("file_path", "item_no")),
            "question",
            data,
        )
