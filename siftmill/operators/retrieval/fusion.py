"""Weighted reciprocal rank fusion (RRF) of vector and keyword search rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftmill.functions.columns import tie_key
from siftmill.operators.groups import top_n_per_group

RRF_RANK_OFFSET = 60
DEFAULT_ALPHA = 0.7
SEARCH_KEY = ("query_id", "strategy")


def combine_ranks(semantic_df: DataFrame, keyword_df: DataFrame) -> DataFrame:
    """Merge both rankings into one row per search and passage, with semantic_rank and keyword_rank.

    The result is partitioned by search key, so rank fusion needs no additional shuffle.
    """
    unioned_df = semantic_df.withColumnRenamed("rank", "semantic_rank").unionByName(
        keyword_df.withColumnRenamed("rank", "keyword_rank"), allowMissingColumns=True
    )
    return (
        unioned_df.repartition(*SEARCH_KEY)
        .groupBy(*SEARCH_KEY, "chunk_id", "doc_id")
        .agg(
            F.min("semantic_rank").alias("semantic_rank"),
            F.min("keyword_rank").alias("keyword_rank"),
        )
    )


def fuse_ranks(
    ranks_df: DataFrame,
    limit: int,
    alpha: Column | float = DEFAULT_ALPHA,
    keys: Sequence[str] = SEARCH_KEY,
) -> DataFrame:
    """Add the fused ``score`` and ``rank``, and keep the top ``limit`` rows per group.

    ``alpha`` is the weight of the vector ranking. A constant must be in [0, 1]; a column is clamped to that range,
    with nulls and NaNs replaced by the default.
    """
    if isinstance(alpha, Column):
        filled_alpha = F.coalesce(F.nanvl(alpha, F.lit(None)), F.lit(DEFAULT_ALPHA))
        alpha = F.least(F.greatest(filled_alpha, F.lit(0.0)), F.lit(1.0))
    elif not 0 <= alpha <= 1:
        raise ValueError("alpha must lie between 0 and 1.")

    def rrf_score(weight: Column | float, rank_col: str) -> Column:
        return F.coalesce(weight / (RRF_RANK_OFFSET + F.col(rank_col)), F.lit(0.0))

    scored_df = ranks_df.withColumn(
        "score",
        rrf_score(alpha, "semantic_rank") + rrf_score(1 - alpha, "keyword_rank"),
    )
    return top_n_per_group(
        scored_df, keys, [tie_key(F.col("score")).desc(), F.col("chunk_id")], limit
    )


def fuse_at_depths(
    ranks_df: DataFrame, depths: Sequence[int], depth_col: str
) -> DataFrame:
    """Fuse the rankings at each depth, truncating both inputs and the result. ``depth_col`` stores the depth."""
    depth = F.col(depth_col)
    rank_cols = ["semantic_rank", "keyword_rank"]
    truncated_df = (
        ranks_df.withColumn(depth_col, F.explode(F.lit(list(depths))))
        .withColumns(
            {
                rank_col: F.when(F.col(rank_col) <= depth, F.col(rank_col))
                for rank_col in rank_cols
            }
        )
        .dropna("all", subset=rank_cols)
    )
    return fuse_ranks(truncated_df, max(depths), keys=[*SEARCH_KEY, depth_col]).where(
        F.col("rank") <= depth
    )
