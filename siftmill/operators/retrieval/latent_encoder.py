"""A text encoder fitted on the corpus: TF-IDF weights reduced by truncated singular value decomposition (SVD).

This is latent semantic analysis. Co-occurring terms get similar vectors, so a query can match a passage
with little term overlap. The SVD uses randomized subspace iteration (Halko, Martinsson and Tropp, 2011):
each pass multiplies a basis by the corpus's term-by-term Gram matrix, which is never materialized. Each task
computes a partial product from its own passages, and the partial products are summed per band (range of terms).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.functions.columns import evaluate_once
from siftmill.functions.text import term_frequencies, tokenize
from siftmill.functions.vectors import EMBEDDING_DIM, to_list_array, to_matrix
from siftmill.operators.retrieval.embedding import (
    Encoder,
    hash_term_vectors,
    make_weighted_sum_encoder,
)
from siftmill.runtime import materialize, shuffle_partition_count
from siftmill.sources.outputs import load, save

TABLE_NAME = "text_encoder"
BAND_TERMS = 2048
# Term vectors are quantized to integers at this scale, so a term's hashed vector contributes only a few percent.
VECTOR_SCALE = 1 << 18


@dataclass(frozen=True)
class SvdConfig:
    """Settings for the randomized SVD.

    Only the top ``max_terms`` terms by document frequency are fitted, which bounds model size for any corpus.
    The basis has ``oversampling`` columns beyond the vector dimension and is refined in ``passes`` corpus scans.
    """

    max_terms: int = 50_000
    oversampling: int = 32
    passes: int = 3
    seed: int = 42


def _multiply_by_gram_matrix(
    postings_df: DataFrame, terms: pa.Array, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where A has one L2-normalized row of sublinear TF-IDF weights per passage."""
    model_broadcast = postings_df.sparkSession.sparkContext.broadcast(
        (terms, idf, np.asfortranarray(basis, np.float32))
    )

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        terms, idf, basis = model_broadcast.value
        product = np.zeros_like(basis)
        for batch in batches:
            postings = pc.list_flatten(batch["postings"])
            columns = (
                pc.index_in(postings.field("term"), terms).fill_null(-1).to_numpy()
            )
            rows, counts = (
                pc.list_parent_indices(batch["postings"]).to_numpy(),
                postings.field("tf").to_numpy(),
            )
            rows, counts, columns = (
                values[columns >= 0] for values in (rows, counts, columns)
            )
            weights = (1 + np.log(counts)) * idf[columns]
            weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
            # Process one basis vector at a time to avoid allocating another basis-sized matrix per task.
            for basis_vector, sums in zip(basis.T, product.T, strict=True):
                projected = np.bincount(
                    rows, weights * basis_vector[columns], len(batch)
                )
                sums += np.bincount(columns, weights * projected[rows], len(terms))
        for band, start in enumerate(range(0, len(terms), BAND_TERMS)):
            yield pa.RecordBatch.from_pydict(
                {
                    "band": [band],
                    "sums": [product[start : start + BAND_TERMS].tobytes()],
                }
            )

    def sum_partial_products(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            np.frombuffer(buffer, np.float32)
            for batch in batches
            for buffer in batch["sums"].to_pylist()
        )
        total = sum(partial.astype(np.float64) for partial in partials).astype(
            np.float32
        )
        yield pa.RecordBatch.from_pydict(
            {"band": [key[0].as_py()], "sums": [total.tobytes()]}
        )

    schema = "band bigint, sums binary"
    partials_df = postings_df.coalesce(shuffle_partition_count(postings_df)).mapInArrow(
        multiply_partition, schema
    )
    band_sums = (
        partials_df.groupBy("band")
        .applyInArrow(sum_partial_products, schema)
        .toArrow()
        .sort_by("band")
    )
    model_broadcast.destroy()
    return np.frombuffer(b"".join(band_sums["sums"].to_pylist()), np.float32).reshape(
        basis.shape
    )


@dataclass(frozen=True)
class LatentEncoder:
    """A fitted LSA model: the vocabulary ``terms``, their ``vectors`` and the stop words."""

    terms: pa.Array
    vectors: np.ndarray
    stop_words: Sequence[str]

    @classmethod
    def fit(
        cls,
        passages: DataFrame,
        stop_words: Sequence[str],
        svd_config: SvdConfig = SvdConfig(),
        dimension: int = EMBEDDING_DIM,
    ) -> "LatentEncoder":
        """Fit on the full ``content`` of all passages. With fewer terms than dimensions, vectors are zero-padded."""
        postings = evaluate_once(
            term_frequencies(tokenize(F.col("content"), stop_words))
        ).alias("postings")
        postings_df = materialize(
            passages.select(postings).where(F.size("postings") > 0)
        )
        doc_freqs = (
            postings_df.select(F.explode("postings.term").alias("term"))
            .groupBy("term")
            .count()
        )
        vocabulary = (
            doc_freqs.orderBy(F.desc("count"), "term")
            .limit(svd_config.max_terms)
            .toArrow()
        )
        terms = vocabulary["term"].combine_chunks()
        vectors = np.zeros((len(vocabulary), dimension), np.int32)
        if len(terms):
            idf = np.log(
                (postings_df.count() + 1) / (vocabulary["count"].to_numpy() + 0.5)
            )
            basis = np.random.default_rng(svd_config.seed).normal(
                size=(len(terms), dimension + svd_config.oversampling)
            )
            for _ in range(svd_config.passes):
                basis = np.linalg.svd(
                    _multiply_by_gram_matrix(postings_df, terms, idf, basis),
                    full_matrices=False,
                ).U
            vectors[:, : basis.shape[1]] = np.rint(
                VECTOR_SCALE * idf[:, None] * basis[:, :dimension]
            )
        return cls(terms, vectors, list(stop_words))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write a row per fitted term, a null-vector row per stop word, and a zero vector for out-of-vocabulary terms."""
        term_vectors = pa.table(
            {"term": self.terms, "vector": to_list_array(self.vectors)}
        )
        extra_rows = [
            {"vector": [0] * self.vectors.shape[1]},
            *({"term": word} for word in self.stop_words),
        ]
        table = pa.concat_tables(
            [term_vectors, pa.Table.from_pylist(extra_rows, term_vectors.schema)]
        ).combine_chunks()
        save(spark.createDataFrame(table), f"{folder}/{TABLE_NAME}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LatentEncoder":
        table = load(spark, f"{folder}/{TABLE_NAME}").toArrow().sort_by("term")
        term_vectors = table.filter(pc.is_valid(table["vector"]))
        stop_word_rows = table.filter(pc.is_null(table["vector"]))
        vectors = to_matrix(term_vectors["vector"], np.int32)[:-1]
        return cls(
            term_vectors["term"].combine_chunks()[:-1],
            vectors,
            stop_word_rows["term"].to_pylist(),
        )

    def encoder(self, spark: SparkSession) -> Encoder:
        """Return the encoder for indexing and search.

        Each token also adds its hashed vector, so out-of-vocabulary tokens still contribute.
        """
        model_broadcast = spark.sparkContext.broadcast((self.terms, self.vectors))

        def embed_tokens(tokens: pa.Array) -> np.ndarray:
            terms, vectors = model_broadcast.value
            embeddings = hash_term_vectors(tokens, vectors.shape[1])
            term_ids = pc.index_in(tokens, terms).fill_null(-1).to_numpy()
            embeddings[term_ids >= 0] += vectors[term_ids[term_ids >= 0]]
            return embeddings

        return make_weighted_sum_encoder(self.stop_words, embed_tokens)
