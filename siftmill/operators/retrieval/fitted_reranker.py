"""A linear reranker, trained on relevance judgments, that combines query-passage signals with first-stage rank."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.functions.columns import typed_literal, total
from siftmill.operators.groups import look_up
from siftmill.operators.retrieval.hit_lists import PASSAGE_KEY, collect_hits
from siftmill.operators.retrieval.pair_signals import SIGNALS, PairSignals
from siftmill.operators.retrieval.reranking import PairScorer
from siftmill.runtime import materialize, create_local_df
from siftmill.sources.outputs import load, save

FEATURES = (*SIGNALS, "log_rank")
MANIFEST_SCHEMA = "parts string, weights map<string, double>"


def weighted_sum(inputs: Column, weights: Column) -> Column:
    return total(F.zip_with(inputs, weights, lambda value, weight: value * weight))


def with_features(
    ranked: DataFrame,
    searches: DataFrame,
    keys: Sequence[str],
    passages: DataFrame,
    signals: PairSignals,
) -> DataFrame:
    """Join ranked candidates to their searches and add the feature vector as ``inputs``.

    ``inputs`` is null if the search's ``text`` has no tokens. Each text is preprocessed once, regardless of how many
    candidate lists contain it.
    """
    prepare = signals.preparer(ranked.sparkSession)
    queries = materialize(
        searches.withColumn("query", prepare(F.col("text"))).drop("text")
    )
    prepared_passages = passages.select(
        *PASSAGE_KEY, prepare(F.col("content")).alias("passage")
    )
    pairs = look_up(
        materialize(ranked), prepared_passages, PASSAGE_KEY, keys, "left"
    ).join(queries, list(keys))
    features = F.array_append(
        signals.between(F.col("query"), F.col("passage")), F.log("rank")
    )
    return pairs.withColumn("inputs", features).drop("query", "passage")


def build_training_lists(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the training lists for ``fit_listwise_weights``, keeping those with features and a relevant passage.

    Judgments (``relevant_doc_ids``) are document-level. Each relevant document in a list gets an equal share of the
    target, split among its passages in that list, so long documents carry no more weight than short ones.
    """
    is_relevant = F.array_contains("relevant_doc_ids", F.col("doc_id"))
    labeled = candidates.where(F.isnotnull("inputs")).withColumn(
        "wanted", F.when(is_relevant, F.col("doc_id"))
    )
    relevant_ids = F.col("hits.wanted")
    num_relevant_docs = F.col("documents")

    def target_weight(doc_id: Column) -> Column:
        num_passages = F.size(F.filter(relevant_ids, lambda other: other == doc_id))
        return F.when(
            doc_id.isNotNull(), 1 / (num_relevant_docs * num_passages)
        ).otherwise(0.0)

    return (
        collect_hits(labeled, [*keys, "fold"], ["inputs", "wanted"])
        .withColumn(
            "documents", F.size(F.array_distinct(F.array_compact(relevant_ids)))
        )
        .where(num_relevant_docs > 0)
        .select(
            *keys,
            "fold",
            "hits.inputs",
            F.transform(relevant_ids, target_weight).alias("targets"),
        )
    )


@dataclass(frozen=True)
class FittedReranker:
    """A trained reranker, holding the pair signals and one weight per entry in ``FEATURES``."""

    signals: PairSignals
    weights: Sequence[float]

    def scorer(self, spark: SparkSession) -> PairScorer:
        """Return a scorer for ``rerank``. Like the built-in scorer, it fails on queries with no tokens."""
        *signal_weights, rank_weight = self.weights
        weights = typed_literal(signal_weights, "array<double>")
        return PairScorer(
            prepare=self.signals.preparer(spark),
            score=lambda query, passage: weighted_sum(
                self.signals.between(query, passage), weights
            ),
            prior=lambda rank: rank_weight * F.log(rank),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the signals to a new folder, then the manifest, so an interrupted save keeps the previous model."""
        manifest = {
            "parts": uuid.uuid4().hex,
            "weights": dict(zip(FEATURES, self.weights, strict=True)),
        }
        self.signals.save(spark, f"{folder}/reranker_parts/{manifest['parts']}")
        save(
            create_local_df(spark, [manifest], MANIFEST_SCHEMA),
            f"{folder}/reranker",
            "json",
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FittedReranker":
        parts_id, weights = load(spark, f"{folder}/reranker", "json").first()
        return cls(
            PairSignals.load(spark, f"{folder}/reranker_parts/{parts_id}"),
            [weights[name] for name in FEATURES],
        )
