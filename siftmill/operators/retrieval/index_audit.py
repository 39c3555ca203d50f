"""Measure the approximate index's recall against exact search and tune its probe count to meet a recall target."""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from siftmill.functions.columns import typed_literal, coalesce_array, tie_key
from siftmill.functions.vectors import EMBEDDING_DIM, is_valid_vector
from siftmill.operators.groups import top_n_per_group
from siftmill.operators.retrieval.cluster_index import SEARCH_COLUMNS, ClusterIndex
from siftmill.operators.retrieval.vector_search import rank_by_cosine
from siftmill.runtime import collect_bounded, materialize

QUERY_KEY = ["query_id", "strategy"]
INITIAL_PROBES = 4
PROBE_GROWTH_FACTOR = 4 / 3
PROBE_COUNTS_PER_PASS = 10
# The audited queries are only a sample, so their recall must exceed the target by this many standard errors.
SAFETY_MARGIN = 3


@dataclass(frozen=True)
class RecallTarget:
    """The minimum nearest-neighbour recall, and how to sample the query log to measure it.

    The sample is every query whose id is divisible by ``audit_every``, plus ``min_audited`` more per strategy,
    selected by hash.
    """

    min_recall: float = 0.9
    audit_every: int = 100
    min_audited: int = 200


def sample_audit_queries(
    queries: DataFrame, target: RecallTarget, dimension: int = EMBEDDING_DIM
) -> DataFrame:
    valid_df = queries.where(is_valid_vector(F.col("embedding"), dimension))
    in_modulo_sample = F.col("query_id") % target.audit_every == 0
    hash_sample_df = top_n_per_group(
        valid_df.where(~in_modulo_sample),
        ["strategy"],
        [F.xxhash64("query_id")],
        target.min_audited,
    )
    return valid_df.where(in_modulo_sample).unionByName(hash_sample_df.drop("rank"))


def with_exact_cutoffs(
    queries: DataFrame, passages: DataFrame, dimension: int = EMBEDDING_DIM
) -> DataFrame:
    """Add each query's exact neighbour count (``expected``) and their lowest cosine similarity (``cutoff``).

    Queries with no neighbours are dropped.
    """
    queries_df = materialize(queries.select(*QUERY_KEY, "depth", "embedding"))
    neighbours_by_query = rank_by_cosine(
        queries_df, passages, dimension=dimension
    ).groupBy(*QUERY_KEY)
    cutoffs_df = neighbours_by_query.agg(
        F.count("*").cast("int").alias("expected"), F.min("score").alias("cutoff")
    )
    return materialize(queries_df.join(cutoffs_df, QUERY_KEY))


def measure_recall(
    index: ClusterIndex, ground_truth_df: DataFrame, probe_counts: dict[str, list[int]]
) -> DataFrame:
    """Measure recall for each query from ``with_exact_cutoffs`` at each of its strategy's ``probe_counts``.

    A retrieved passage is ``matched`` if its cosine similarity reaches the cutoff at nine decimals, so ties count.
    """
    strategy = F.col("strategy")
    trials_df = ground_truth_df.withColumn(
        "probes",
        F.explode(typed_literal(probe_counts, "map<string, array<bigint>>")[strategy]),
    )
    results_by_search = index.probe(trials_df, F.col("probes")).groupBy(
        *SEARCH_COLUMNS, "compared", "scored"
    )
    hits_df = results_by_search.agg(
        F.sort_array(F.collect_list(F.struct("rank", "chunk_id", "score"))).alias(
            "hits"
        )
    )
    match_count = F.size(
        F.filter(
            coalesce_array(F.col("hits.score")),
            lambda score: tie_key(score) >= tie_key(F.col("cutoff")),
        )
    )
    return (
        trials_df.join(hits_df, SEARCH_COLUMNS, "left")
        .fillna(0, ["compared", "scored"])
        .select(
            *SEARCH_COLUMNS,
            typed_literal(index.manifest.sizes, "map<string, bigint>")[strategy].alias(
                "passages"
            ),
            *("depth", "expected", "cutoff", "compared", "scored"),
            coalesce_array(F.col("hits.chunk_id")).alias("found_ids"),
            match_count.alias("matched"),
            (match_count / F.col("expected")).alias("recall"),
        )
    )


def _collect_recall_summaries(recall_df: DataFrame, max_rows: int) -> list[Row]:
    summary_df = recall_df.groupBy("strategy", "probes").agg(
        F.count("*").alias("queries"),
        F.max("depth").alias("depth"),
        F.avg("recall").alias("recall"),
        F.coalesce(F.stddev("recall") / F.sqrt(F.count("*")), F.lit(0.0)).alias(
            "recall_error"
        ),
        *(
            F.avg(F.col(name) / F.col("passages")).alias(f"{name}_share")
            for name in ("compared", "scored")
        ),
    )
    return sorted(collect_bounded(summary_df, max_rows, "audited widths"))


def _candidate_probe_counts(start: int, max_probes: int) -> list[int]:
    return sorted(
        {
            min(math.ceil(start * PROBE_GROWTH_FACTOR**step), max_probes)
            for step in range(PROBE_COUNTS_PER_PASS)
        }
    )


def tune_probes(
    index: ClusterIndex, ground_truth_df: DataFrame, min_recall: float
) -> tuple[ClusterIndex, DataFrame]:
    """Find the smallest probe count per strategy that reaches ``min_recall``, and save it with the index.

    Tuning starts from the previous audit's probe count, if any, and is capped at exhaustive search.
    Returns the index and the ``measure_recall`` rows for the selected probe counts.
    """
    max_probes = index.manifest.exhaustive
    audits = {}
    recall_dfs = []
    start_probes = {
        strategy: audit["probes"] if audit["queries"] else INITIAL_PROBES
        for strategy, audit in index.manifest.audits.items()
    }
    while start_probes or not recall_dfs:
        probe_counts = {
            strategy: _candidate_probe_counts(start, max_probes)
            for strategy, start in start_probes.items()
        }
        recall_df, start_probes = (
            materialize(measure_recall(index, ground_truth_df, probe_counts)),
            {},
        )
        recall_dfs.append(recall_df)
        for row in _collect_recall_summaries(
            recall_df, len(probe_counts) * PROBE_COUNTS_PER_PASS
        ):
            if row.strategy in audits:
                continue
            start_probes[row.strategy] = math.ceil(row.probes * PROBE_GROWTH_FACTOR)
            if (
                row.recall - SAFETY_MARGIN * row.recall_error >= min_recall
                or row.probes == max_probes
            ):
                audits[row.strategy] = {
                    name: value
                    for name, value in row.asDict().items()
                    if name != "strategy"
                }
                del start_probes[row.strategy]
    selected_probes = typed_literal(
        {strategy: audit["probes"] for strategy, audit in audits.items()},
        "map<string, bigint>",
    )
    report_df = reduce(DataFrame.unionByName, recall_dfs).where(
        F.col("probes") == selected_probes[F.col("strategy")]
    )
    return index.with_audits(audits), report_df
