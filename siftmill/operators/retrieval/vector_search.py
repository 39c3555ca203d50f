"""Exact nearest neighbor search over passages by cosine similarity."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftmill.functions.selection import Pairs, top_k_per_row_batched
from siftmill.functions.vectors import (
    EMBEDDING_DIM,
    is_valid_vector,
    to_matrix,
    normalize_rows,
)
from siftmill.operators.retrieval.sharding import SearchFn, find_top_matches

SCORE_DECIMALS = 4


def _build_cosine_search(passages: pa.Table) -> SearchFn:
    passage_vectors = normalize_rows(to_matrix(passages["embedding"]))

    def search(queries: pa.Table, depth: int) -> Pairs:
        query_vectors = normalize_rows(to_matrix(queries["embedding"]))
        top_pairs = top_k_per_row_batched(
            lambda rows: query_vectors[rows] @ passage_vectors.T,
            len(query_vectors),
            len(passage_vectors),
            depth,
        )
        rounded_scores = (
            np.floor(np.maximum(top_pairs.scores, 0) * 10**SCORE_DECIMALS + 0.5)
            / 10**SCORE_DECIMALS
        )
        return top_pairs.where(
            rounded_scores >= queries["minimum"].to_numpy()[top_pairs.rows]
        )

    return search


def rank_by_cosine(
    queries: DataFrame,
    passages: DataFrame,
    match_columns: Sequence[str] = (),
    dimension: int = EMBEDDING_DIM,
    min_score: Column | float = 0.0,
) -> DataFrame:
    """Rank passages by cosine similarity for queries of (query_id, strategy, depth, embedding). See ``find_top_matches``.

    Rows with an invalid embedding are excluded. Passages whose score, clamped at 0 and rounded to four decimal places,
    is below the query's ``min_score`` are filtered out inside the scoring task.
    """
    has_valid_embedding = is_valid_vector(F.col("embedding"), dimension)
    threshold = F.lit(min_score).alias("minimum")
    return find_top_matches(
        queries.where(has_valid_embedding).select(
            "query_id", "strategy", "depth", "embedding", threshold, *match_columns
        ),
        passages.where(has_valid_embedding).select(
            "strategy", "chunk_id", "doc_id", "embedding", *match_columns
        ),
        _build_cosine_search,
        match_columns,
    )


def nearest_passages(
    queries: DataFrame, passages: DataFrame, *args, **kwargs
) -> DataFrame:
    """Run ``rank_by_cosine`` and clamp negative scores to 0 for display, preserving their ranks."""
    return rank_by_cosine(queries, passages, *args, **kwargs).withColumn(
        "score", F.greatest("score", F.lit(0.0))
    )


def nearest_passages_by_doc_type(
    queries: DataFrame, passages: DataFrame, dimension: int = EMBEDDING_DIM
) -> DataFrame:
    """Run ``nearest_passages``, keeping only passages that match each query's doc_type and meet its min_similarity."""
    passages_with_type = passages.where(
        F.col("metadata.doc_type").isNotNull()
    ).withColumn("doc_type", F.col("metadata.doc_type"))
    min_score = F.coalesce(F.nanvl("min_similarity", F.lit(0.0)), F.lit(0.0))
    return nearest_passages(
        queries, passages_with_type, ["doc_type"], dimension, min_score
    )
