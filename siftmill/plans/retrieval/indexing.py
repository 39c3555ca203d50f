"""Jobs that chunk and embed documents, and build and maintain the search indexes."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.functions.clock import timestamp_literal
from siftmill.functions.vectors import is_valid_vector
from siftmill.operators.retrieval import chunking
from siftmill.operators.retrieval.chunk_store import ChunkStore, diff_chunks
from siftmill.operators.retrieval.corpus import SiteConfig
from siftmill.operators.retrieval.embedding import Encoder
from siftmill.operators.retrieval.keyword_search import (
    Analyzer,
    build_postings,
    compute_term_weights,
)
from siftmill.operators.retrieval.search_store import (
    KEYWORDS,
    VECTORS,
    SearchStore,
    describe_collections,
    repair_collections,
    split_valid_vectors,
    filter_by_strategies,
)
from siftmill.plans.retrieval.corpus import preprocess_corpus
from siftmill.plans.retrieval.inputs import (
    Collection,
    resolve_encoder,
    read_current_documents,
    page_store,
)
from siftmill.runtime import (
    run_concurrently,
    resolve_output_folder,
    repartition_if_needed,
)
from siftmill.sources.files import read_state, write_json
from siftmill.sources.outputs import save
from siftmill.sources.tables import read_stop_words, read_table

DEFAULT_REFRESH_DATE = "2025-03-24"


def _postings(spark: SparkSession, data: str, stem: bool) -> DataFrame:
    return build_postings(
        Collection().texts(spark, data), Analyzer(read_stop_words(spark, data), stem)
    )


def chunk_fixed(
    spark: SparkSession, data: str, *, size: int = 384, overlap: int = 37
) -> DataFrame:
    """Split the current documents into overlapping chunks with a fixed number of words."""
    return chunking.chunk_fixed_size(
        read_current_documents(spark, data), size, overlap
    ).select(
        "doc_id",
        "chunk_index",
        "chunk_id",
        "content",
        "word_count",
        "char_count",
        *chunking.DOCUMENT_COLUMNS,
    )


def chunk_semantic(
    spark: SparkSession, data: str, *, max_words: int = chunking.MAX_CHUNK_WORDS
) -> DataFrame:
    """Chunk the current documents with both semantic methods: on sentence and on paragraph boundaries."""
    documents = read_current_documents(spark, data)
    columns = (
        "doc_id",
        "chunk_index",
        "chunk_id",
        "content",
        "unit_count",
        "word_count",
    )
    chunks_by_method = (
        chunking.semantic_chunks(documents, method, max_words).select(
            F.lit(method).alias("method"), *columns
        )
        for method in chunking.UNIT_SPLITTERS
    )
    return reduce(DataFrame.unionByName, chunks_by_method)


def chunk_hierarchical(
    spark: SparkSession,
    data: str,
    *,
    max_words: int = chunking.MAX_CHUNK_WORDS,
    keep_preamble: bool = False,
) -> DataFrame:
    """Split the current documents at section headings, then split long sections by paragraph."""
    chunks = chunking.hierarchical_chunks(
        read_current_documents(spark, data), max_words, keep_preamble
    )
    return chunks.drop(*chunking.DOCUMENT_COLUMNS)


def embed_chunks(
    spark: SparkSession,
    data: str,
    *,
    encoder: Encoder | None = None,
    saved_encoder: str | None = None,
) -> DataFrame:
    """Embed each fixed-size chunk as a unit vector. The default encoder needs no external model."""
    encoder = resolve_encoder(spark, data, encoder, saved_encoder)
    return (
        chunking.chunk_fixed_size(read_current_documents(spark, data))
        .withColumn("embedding", encoder(F.col("content")))
        .select(
            "chunk_id", "doc_id", F.size("embedding").alias("dimension"), "embedding"
        )
    )


def write_vector_collections(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Write embedded passages to one collection per strategy, and quarantine those with invalid vectors."""
    output_dir = resolve_output_folder(spark, output)
    valid_df, invalid_df = split_valid_vectors(read_table(spark, data, "passages"))
    stored, quarantined = run_concurrently(
        spark,
        lambda: SearchStore(spark, output_dir).write_collections(valid_df),
        lambda: save(invalid_df, f"{output_dir}/faulty_vectors"),
    )
    save(describe_collections(stored), f"{output_dir}/collection_report", "json")
    metadata_pairs = F.transform(
        F.map_entries("metadata"),
        lambda entry: F.concat_ws("=", entry.key, entry.value),
    )
    return stored.select(
        "strategy",
        "chunk_id",
        F.lit("stored").alias("status"),
        "input_norm",
        "embedding",
        F.array_join(metadata_pairs, ";").alias("metadata"),
    ).unionByName(
        quarantined.select("strategy", "chunk_id", F.col("fault").alias("status")),
        allowMissingColumns=True,
    )


def collection_stats(
    spark: SparkSession, data: str, *, collection: Collection = Collection()
) -> DataFrame:
    """Return the passage, document and valid vector counts and the mean text length for each strategy."""
    return (
        collection.passages(spark, data)
        .groupBy("strategy")
        .agg(
            F.count("*").alias("passage_count"),
            F.count_distinct("doc_id").alias("doc_count"),
            F.count_if(is_valid_vector(F.col("embedding"), collection.dimension)).alias(
                "usable_vectors"
            ),
            F.avg(F.length("content")).alias("mean_length"),
        )
    )


def keyword_postings(
    spark: SparkSession, data: str, *, output: str | None = None, stem: bool = False
) -> DataFrame:
    """Build and save each strategy's keyword index, and return its postings."""
    store = SearchStore(spark, resolve_output_folder(spark, output))
    analyzer = Analyzer(read_stop_words(spark, data), stem)
    return store.write_keywords(Collection().texts(spark, data), analyzer).inverted()


def keyword_term_weights(
    spark: SparkSession, data: str, *, stem: bool = False
) -> DataFrame:
    """Compute the BM25 term weights and collection statistics for each strategy."""
    weights, _ = compute_term_weights(_postings(spark, data, stem))
    return weights


def keyword_index_stats(
    spark: SparkSession, data: str, *, stem: bool = False
) -> DataFrame:
    """Count the passages, distinct terms, postings and tokens in each strategy's keyword index."""
    _, totals = compute_term_weights(_postings(spark, data, stem))
    return totals


def build_search_index(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    preprocessed: str | None = None,
    strategies: Sequence[str] = chunking.STRATEGIES,
    force: bool = False,
    stem: bool = False,
    encoder: Encoder | None = None,
    saved_encoder: str | None = None,
) -> DataFrame:
    """Chunk and embed the current documents, building a vector collection and a keyword index per strategy.

    ``preprocessed`` is an output folder of ``preprocess_corpus`` to index instead of ``parsed_docs``, and
    ``saved_encoder`` is an output folder of ``train_text_encoder``. Unless ``force`` is set, an index whose row count
    still matches its recorded count is not rebuilt.
    """
    chunking.validate_strategies(strategies)
    store = SearchStore(spark, resolve_output_folder(spark, output))
    stop_words = read_stop_words(spark, data)
    if pending := list(strategies) if force else store.pending(VECTORS, strategies):
        documents = read_current_documents(spark, data, preprocessed)
        store.forget(pending)
        store.note_documents(pending, documents.count())
        embedding = resolve_encoder(spark, data, encoder, saved_encoder)(
            F.col("content")
        )
        store.write_collections(
            chunking.to_passages(documents, pending).withColumn("embedding", embedding),
            pending,
        )
    if pending := store.pending(KEYWORDS, strategies):
        store.write_keywords(
            repartition_if_needed(
                filter_by_strategies(store.collections.read(), pending)
            ),
            Analyzer(stop_words, stem),
            pending,
        )
    return store.describe(strategies)


def index_documentation_site(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    force: bool = False,
    site: SiteConfig = SiteConfig(),
    stem: bool = False,
    encoder: Encoder | None = None,
    saved_encoder: str | None = None,
) -> DataFrame:
    """Index a raw site end to end: prune, parse, store, chunk with all three strategies, embed and index.

    Each stage records its counts, and a restart reruns only the stages whose output falls short of them. If the
    documents had to be rewritten, they are reindexed. Returns every chunk as stored in the indexes.
    """
    output_dir = resolve_output_folder(spark, output)
    store = SearchStore(spark, output_dir)
    state_path = f"{output_dir}/indexed_documents.json"
    preprocess_corpus(spark, data, output=output_dir, force=force, site=site)
    settings = {"stem": stem, "saved_encoder": saved_encoder}
    current_state = settings | {
        "version": page_store(spark, output_dir).newest_folder().rpartition("/")[2]
    }
    if read_state(spark, state_path) != current_state:
        store.forget(chunking.STRATEGIES)
        write_json(spark, state_path, current_state)
    build_search_index(
        spark,
        data,
        output=output_dir,
        preprocessed=output_dir,
        encoder=encoder,
        **settings,
    )
    token_counts = store.keywords().postings.select(
        "strategy", "chunk_id", F.col("chunk_length").alias("token_count")
    )
    return (
        store.passages()
        .join(token_counts, ["strategy", "chunk_id"])
        .select(
            *(
                "strategy",
                "chunk_id",
                "doc_id",
                "chunk_index",
                "metadata.section_heading",
                "content",
                "word_count",
            ),
            *(f"metadata.{name}" for name in chunking.DOCUMENT_COLUMNS),
            *("token_count", "embedding"),
        )
    )


def refresh_search_index(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    since: str = DEFAULT_REFRESH_DATE,
) -> DataFrame:
    """Merge revisions saved on or after ``since`` into the chunk store, and return each chunk's change status.

    If the store does not exist yet, it is first bootstrapped from the earlier revisions.
    """
    store = ChunkStore(spark, resolve_output_folder(spark, output))
    revisions = read_table(spark, data, "parsed_docs")
    if not store.documents.exists():
        store.merge(revisions.where(F.col("saved_at") < timestamp_literal(since)))
    previous_chunks = store.chunks.read()
    store.merge(revisions.where(F.col("saved_at") >= timestamp_literal(since)))
    return diff_chunks(previous_chunks, store.chunks.read())


def repair_vector_collections(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Validate the collections in ``output`` against their recorded counts and rebuild only the corrupted ones."""
    return repair_collections(
        SearchStore(spark, resolve_output_folder(spark, output)),
        read_table(spark, data, "passages"),
    )
