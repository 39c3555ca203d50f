"""Jobs that run each corpus operator on a full table with production settings, given a session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.llm.alignment import TokenAligner, load_sentencepiece_model
from siftmill.llm.chunked_bpe import decode_token_ids, encode_documents
from siftmill.llm.embedding_dedup import find_near_duplicate_vectors
from siftmill.llm.fingerprints import format_fingerprint, with_fingerprint
from siftmill.llm.line_dedup import drop_repeated_lines
from siftmill.llm.minhash import MinHashConfig, cluster_near_duplicates
from siftmill.llm.ngram_model import CorpusSize, NgramConfig, fit_ngram_model
from siftmill.llm.packing import pack_documents
from siftmill.llm.prefix_trie import build_prefix_trie
from siftmill.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    with_quality,
)
from siftmill.llm.quality_rules import apply_quality_rules
from siftmill.llm.sharing import settle
from siftmill.llm.tables import read_corpus_table
from siftmill.llm.token_counts import with_token_counts
from siftmill.llm.toxicity import ToxicityModel, fit_toxicity_model, with_toxicity
from siftmill.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_url_rules,
    create_rules_df,
)
from siftmill.llm.vocabulary import load_vocabulary
from siftmill.runtime import repartition_if_needed

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
WINDOW, END_ID = 2048, 1
TOXICITY_THRESHOLD = 0.5
JUNK, TAINTED, CLEAN = 0, 1, 2
NUM_FOLDS = 5
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def _read_documents(spark: SparkSession, data: str) -> DataFrame:
    return read_corpus_table(spark, data, "documents")


def _is_holdout() -> Column:
    """Flag the 20% of documents whose labels are held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0).alias("held_out")


def _read_training_labels(spark: SparkSession, data: str) -> DataFrame:
    return read_corpus_table(spark, data, "labels").where(~_is_holdout())


def toxicity_model(spark: SparkSession, data: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    return fit_toxicity_model(
        _read_documents(spark, data), _read_training_labels(spark, data)
    )


def quality_model(spark: SparkSession, data: str) -> QualityModel:
    """Train the quality model on three grades: junk, well-formed but toxic, and clean."""
    well_formed_grade = F.when(F.col("toxic") > 0, TAINTED).otherwise(CLEAN)
    grade = F.when(F.col("quality") > 0, well_formed_grade).when(
        F.col("quality").isNotNull(), JUNK
    )
    return fit_quality_model(
        _read_documents(spark, data),
        _read_training_labels(spark, data).withColumn("grade", grade),
    )


def pack_windows(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Return document segments packed into windows of 2,048 byte-level tokens, each matching the corpus's source mix."""
    vocabulary = load_vocabulary(documents.sparkSession, BYTE_VOCABULARY, tokenizers)
    return pack_documents(
        documents, vocabulary, end_id=END_ID, window=WINDOW
    ).withColumn("ids_crc32", F.crc32("ids"))


def dedup_lines(spark: SparkSession, data: str) -> DataFrame:
    """Drop long lines shared by five or more documents; return line counts and a digest of the remaining text."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return drop_repeated_lines(_read_documents(spark, data)).select(
        "doc_id", "n_lines", "n_dropped", digest
    )


def score_toxicity(spark: SparkSession, data: str) -> DataFrame:
    """Score every document for toxicity and return the spans of the offending sentences."""
    scored = with_toxicity(
        _read_documents(spark, data),
        toxicity_model(spark, data),
        threshold=TOXICITY_THRESHOLD,
    )
    predicted = (
        (F.col("toxicity.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    spans = F.transform(
        "toxicity.offending", lambda span: span.dropFields("sentence")
    ).alias("offending")
    return scored.select("doc_id", _is_holdout(), "toxicity.score", predicted, spans)


def count_tokens(
    spark: SparkSession, data: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in every document, and flag documents that exceed the context window."""
    token_counts = with_token_counts(
        _read_documents(spark, data),
        load_vocabulary(spark, WORD_VOCABULARY, tokenizers),
    )
    num_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    )
    return token_counts.select(
        "doc_id",
        num_bytes,
        "n_tokens",
        (F.col("n_tokens") > WINDOW).alias("over_limit"),
    )


def find_near_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Cluster documents whose word bigrams overlap by at least 80%, and keep the first in each cluster."""
    return cluster_near_duplicates(
        _read_documents(spark, data), MinHashConfig(shingle_words=2)
    )


def pack_sequences(
    spark: SparkSession, data: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into training windows; return each segment's position and a checksum of its token ids."""
    columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )
    return pack_windows(_read_documents(spark, data), tokenizers).select(*columns)


def find_near_vectors(spark: SparkSession, data: str) -> DataFrame:
    """Cluster same-label embeddings with a cosine similarity of at least 0.93, and keep the first in each cluster."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data, "embeddings"))


def grade_quality(spark: SparkSession, data: str) -> DataFrame:
    """Predict every document's expected grade, and mark those more than 50% likely to be above junk as kept."""
    scored = with_quality(
        _read_documents(spark, data), quality_model(spark, data), min_grade=TAINTED
    )
    return scored.select("doc_id", "quality.*")


def check_quality_rules(spark: SparkSession, data: str) -> DataFrame:
    """Reject documents that are short or repetitive, or whose perplexity is unusual for their language."""
    documents = _read_documents(spark, data)
    corpus_size = CorpusSize.of(documents)
    return apply_quality_rules(
        documents,
        fit_ngram_model(documents, NgramConfig(word_bits=30), corpus_size),
        size=corpus_size,
    )


def filter_urls(spark: SparkSession, data: str) -> DataFrame:
    """Allow or block every page according to the URL rules, and block aliases of blocked pages."""
    return apply_url_rules(
        read_corpus_table(spark, data, "pages"), create_rules_df(spark, URL_RULES)
    )


def encode_and_decode(
    spark: SparkSession, data: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Round-trip every document through the tokenizer; return digests of the token ids and the decoded text."""
    vocabulary = load_vocabulary(spark, BYTE_VOCABULARY, tokenizers)
    return encode_documents(_read_documents(spark, data), vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode_token_ids(spark, "ids", vocabulary), 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def align_tokenizers(
    spark: SparkSession, data: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Align every document's byte-level and SentencePiece tokens, and weight the alignment links by corpus frequency."""
    vocabularies = load_vocabulary(
        spark, BYTE_VOCABULARY, tokenizers
    ), load_sentencepiece_model(spark, PIECE_MODEL, tokenizers)
    aligner = TokenAligner(spark, *vocabularies)
    aligned = aligner.with_alignment(
        repartition_if_needed(_read_documents(spark, data).select("doc_id", "text"))
    )
    summarized = aligned.select(
        "doc_id", aligner.summary(F.col("alignment")).alias("summary")
    )
    summaries = settle(summarized.select("doc_id", "summary.*"))
    with_support = aligner.with_link_support(summaries, aligner.count_links(summaries))
    return with_support.select(
        "doc_id", "n_a", "n_b", "n_groups", "support.*", "groups_sha256"
    )


def share_prefixes(spark: SparkSession, data: str) -> DataFrame:
    """Return every distinct conversation prefix, with its last turn and the bytes saved by processing it only once."""
    turns = read_corpus_table(spark, data, "conversations")
    return build_prefix_trie(turns).with_last_turns(turns)


def fingerprint_documents(spark: SparkSession, data: str) -> DataFrame:
    """Compute a FracMinHash fingerprint for every document, for estimating its containment in other texts."""
    num_hashes = F.size("fingerprint.hashes").alias("n_hashes")
    hex_fingerprint = format_fingerprint(F.col("fingerprint")).alias("fingerprint")
    return with_fingerprint(_read_documents(spark, data)).select(
        "doc_id", num_hashes, hex_fingerprint
    )
