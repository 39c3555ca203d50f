"""Conversions between ranked rows and ``hits``, an array of one search's results in rank order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftmill.functions.columns import coalesce_array
from siftmill.operators.groups import look_up

PASSAGE_KEY = ("strategy", "chunk_id")


def collect_hits(
    ranked_df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Collect the given fields into one ``hits`` array per search. Its size is bounded by the search depth."""
    ranked_hit = F.struct("rank", F.struct(*fields).alias("hit"))
    return ranked_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(ranked_hit))["hit"].alias("hits")
    )


def attach_hits(
    searches: DataFrame,
    ranked_df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    """Left join ``hits`` onto each search. Searches with no results get an empty array."""
    hits_df = collect_hits(ranked_df, keys, fields)
    return (
        searches.drop("hits")
        .join(hits_df, list(keys), "left")
        .withColumn("hits", coalesce_array(F.col("hits")))
    )


def explode_hits(searches: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per hit, with the search's ``columns``, the hit's 1-based ``rank`` and its fields."""
    exploded_df = searches.select(*columns, F.posexplode("hits"))
    return exploded_df.select(*columns, (F.col("pos") + 1).alias("rank"), "col.*")


def with_passage_content(
    ranked_df: DataFrame, keys: Sequence[str], passages: DataFrame
) -> DataFrame:
    """Add each passage's ``content`` and ``text_length``. Unmatched passages get an empty string and 0.

    ``ranked_df`` is read twice, so materialize it first if it is expensive to compute.
    """
    content_df = passages.select(
        *PASSAGE_KEY, "content", F.length("content").alias("text_length")
    )
    return look_up(ranked_df, content_df, PASSAGE_KEY, keys, "left").fillna(
        {"content": "", "text_length": 0}
    )


def enrich_hits(
    answers: DataFrame, passages: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Rebuild each answer's hits from ``fields``, which may also include content and text_length.

    Only the requested fields are shuffled, so a job that only needs lengths does not shuffle passage text.
    """
    ranked_df = with_passage_content(
        explode_hits(answers, ["answer_id", "strategy"]), ["answer_id"], passages
    )
    return attach_hits(answers, ranked_df, ["answer_id"], fields)
