"""Text encoders. An encoder is a function from a text column to a column of unit vectors.

Passages and queries must be embedded with the same encoder.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from siftmill.functions.text import coalesce_text, tokenize
from siftmill.functions.vectors import (
    EMBEDDING_DIM,
    sparse_dense_matmul,
    to_list_array,
    normalize_rows,
)

Encoder = Callable[[Column], Column]

TOKENS_PER_BATCH = 1 << 17


def _split_token_batches(token_lists: pa.Array) -> list[pa.Array]:
    """Split whole texts into batches of about ``TOKENS_PER_BATCH`` tokens to bound memory usage."""
    batch_ids = (
        np.cumsum(pc.list_value_length(token_lists).fill_null(0).to_numpy())
        // TOKENS_PER_BATCH
    )
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(batch_ids)) + 1).tolist(),
        len(token_lists),
    ]
    return [token_lists[start:end] for start, end in pairwise(boundaries)]


def make_weighted_sum_encoder(
    stop_words: Sequence[str], embed_terms: Callable[[pa.Array], np.ndarray]
) -> Encoder:
    """Create an encoder that sums the vectors of a text's distinct terms, weighted by log-scaled term frequency.

    The vectors from ``embed_terms`` and the weights are integer-valued, so summation order cannot affect the result.
    """

    def project(token_lists: pa.Array) -> pa.Array:
        tokens = pc.list_flatten(token_lists).dictionary_encode()
        vocab_size = max(len(tokens.dictionary), 1)
        flat_indices = (
            pc.list_parent_indices(token_lists).to_numpy() * vocab_size
            + tokens.indices.to_numpy()
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        weights = np.rint(16 * (1 + np.log(counts)))
        sums = sparse_dense_matmul(
            *np.divmod(flat_indices, vocab_size),
            weights,
            embed_terms(tokens.dictionary),
            len(token_lists)
        )
        return to_list_array(
            normalize_rows(np.ascontiguousarray(sums)).astype(np.float32)
        )

    def encode(token_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [project(batch) for batch in _split_token_batches(token_lists)]
        )

    return lambda text: F.arrow_udf(encode, "array<float>")(tokenize(text, stop_words))


def hash_term_vectors(terms: pa.Array, dimension: int) -> np.ndarray:
    """Derive a deterministic pseudorandom vector for each term from its hash."""
    digests = b"".join(
        hashlib.shake_128(term.encode()).digest(dimension) for term in terms.to_pylist()
    )
    return np.frombuffer(digests, np.uint8).reshape(-1, dimension) * 2.0 - 255


def make_hashing_encoder(
    stop_words: Sequence[str], dimension: int = EMBEDDING_DIM
) -> Encoder:
    """Create a model-free encoder that applies a random projection to a text's token counts.

    It needs no fitting, stored state or shuffle. Texts that share tokens get similar embeddings.
    """
    return make_weighted_sum_encoder(
        stop_words, lambda terms: hash_term_vectors(terms, dimension)
    )


def make_model_encoder(
    load_model: Callable[[], Callable[[list[str]], np.ndarray]], batch_size: int = 32
) -> Encoder:
    """Create an encoder that loads an external model once per task and runs batched inference."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for texts in batches:
            outputs = [
                model(texts[start : start + batch_size].to_pylist())
                for start in range(0, len(texts), batch_size)
            ]
            yield to_list_array(normalize_rows(np.vstack(outputs)).astype(np.float32))

    return lambda text: F.arrow_udf(encode, "array<float>")(coalesce_text(text))
