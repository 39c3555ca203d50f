"""Streaming jobs that index document revisions."""

from pyspark.sql import DataFrame, SparkSession

from siftmill.operators.retrieval.chunk_store import ChunkStore
from siftmill.operators.retrieval.keyword_search import Analyzer
from siftmill.operators.retrieval.live_index import LiveIndex
from siftmill.plans.retrieval.live_search import TextModels
from siftmill.runtime import resolve_output_folder
from siftmill.sources.tables import read_stop_words
from siftmill.streaming.feeds import StreamSource


def index_documents_stream(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Incrementally update the chunk store and its postings as document revisions arrive, even out of order."""
    folder = f"{resolve_output_folder(spark, output)}/live_index"
    store = ChunkStore(spark, folder, Analyzer(read_stop_words(spark, data)))
    feed.run(
        feed.read(spark, data, "parsed_docs"),
        folder,
        lambda batch_df, _: store.merge(batch_df),
    )
    return store.describe()


def search_index_stream(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    feed: StreamSource = StreamSource(),
    models: TextModels = TextModels(),
) -> DataFrame:
    """Merge incoming document revisions into the vector and keyword search indexes and return the index sizes.

    Search jobs that use ``output`` as their ``index`` see each micro-batch applied atomically.
    """
    index, (analyzer, encoder) = LiveIndex(
        spark, resolve_output_folder(spark, output)
    ), models.load(spark, data)
    revisions_df = feed.read(spark, data, "parsed_docs")
    feed.run(
        revisions_df,
        index.folder,
        lambda batch_df, _: index.merge(batch_df, analyzer, encoder),
    )
    return index.totals()
