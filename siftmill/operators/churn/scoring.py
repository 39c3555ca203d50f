"""Score customers with a model from the registry."""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from siftmill.functions.columns import typed_literal, case_when, total
from siftmill.operators.churn.customers import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
)
from siftmill.operators.churn.metrics import DEFAULT_THRESHOLD
from siftmill.operators.churn.models import ChurnModel
from siftmill.operators.churn.registry import MODEL_NAME, PRODUCTION
from siftmill.sources.checksums import MANIFEST_SUFFIX
from siftmill.sources.files import read_state

# Minimum probability for each risk level.
RISK_LEVELS = {"High": 0.7, "Medium": 0.4, "Low": 0.0}
PREDICTION_COLUMNS = ("probability", "prediction", "risk_level", "model_version")


def _logit(intercept: float, terms: list[Row]) -> Column:
    """Build a single logit expression from a registry entry's terms, with one lookup per feature.

    A term uses its fill value if its feature is null, unknown or of the wrong type (numeric vs. categorical).
    """
    coefs_by_feature = {
        feature: {"if_missing": 0.0, "slope": 0.0, "by_level": Counter()}
        for feature in FEATURES
    }
    for term in terms:
        if term is None or term.weight is None:
            continue
        fill_contribution = term.weight * (term.fill or 0.0)
        if term.feature not in (
            NUMERIC_FEATURES if term.category is None else CATEGORICAL_FEATURES
        ):
            intercept += fill_contribution
            continue
        coefs = coefs_by_feature[term.feature]
        coefs["if_missing"] += fill_contribution
        if term.category is None:
            coefs["slope"] += term.weight
        else:
            coefs["by_level"][term.category] += term.weight

    def compute_contributions(
        features: tuple[str, ...], contribution_fn: Callable[[Column, Column], Column]
    ) -> Column:
        schema = "array<struct<if_missing double, slope double, by_level map<string, double>>>"
        return F.zip_with(
            F.array(*features),
            typed_literal([coefs_by_feature[feature] for feature in features], schema),
            lambda value, coefs: F.when(value.isNull(), coefs.if_missing).otherwise(
                contribution_fn(value, coefs)
            ),
        )

    numeric_terms = compute_contributions(
        NUMERIC_FEATURES, lambda value, coefs: value * coefs.slope
    )
    categorical_terms = compute_contributions(
        CATEGORICAL_FEATURES,
        lambda value, coefs: F.coalesce(coefs.by_level[value], F.lit(0.0)),
    )
    return total(F.concat(numeric_terms, categorical_terms), intercept)


@dataclass(frozen=True)
class ServingModel:
    """A model loaded for scoring. If no registered version matches, ``version`` and all scores are null."""

    version: int | None
    threshold: float
    score: Callable[[DataFrame], DataFrame]
    exists: bool = True

    @classmethod
    def load(
        cls,
        versions_df: DataFrame,
        model_name: str = MODEL_NAME,
        stage: str = PRODUCTION,
    ) -> "ServingModel":
        """Load a model's highest version in a stage from its artifact, falling back to its registry entry's terms."""
        candidates_df = versions_df.where(
            (F.col("model_name") == model_name) & (F.col("stage") == stage)
        )
        entry = (
            candidates_df.drop("created_at", "stage_requests")
            .orderBy(F.desc("model_version"), F.desc("run_id"))
            .first()
        )
        if entry is None:
            null_score = F.lit(None).cast("double")
            return cls(
                None,
                DEFAULT_THRESHOLD,
                lambda df: df.withColumn("probability", null_score),
                exists=False,
            )
        threshold = DEFAULT_THRESHOLD if entry.threshold is None else entry.threshold
        if artifact := entry.asDict().get("artifact"):
            return cls(
                entry.model_version,
                threshold,
                ChurnModel.load(versions_df.sparkSession, artifact).score,
            )
        probability = 1 / (1 + F.exp(-_logit(entry.intercept, entry.terms)))
        return cls(
            entry.model_version,
            threshold,
            lambda df: df.withColumn("probability", probability),
        )

    @classmethod
    def from_path(cls, spark: SparkSession, path: str) -> "ServingModel":
        """Load a saved model with the threshold from its manifest. The result has no version."""
        threshold = read_state(spark, path + MANIFEST_SUFFIX).get(
            "threshold", DEFAULT_THRESHOLD
        )
        return cls(None, threshold, ChurnModel.load(spark, path).score)

    def predict(self, customers_df: DataFrame) -> DataFrame:
        """Add probability, prediction, risk_level and model_version to rows with typed features."""
        p = F.col("probability")
        return self.score(customers_df).withColumns(
            {
                "prediction": case_when(
                    [(p >= self.threshold, "Yes"), (p.isNotNull(), "No")]
                ),
                "risk_level": case_when(
                    (p >= lower_bound, level)
                    for level, lower_bound in RISK_LEVELS.items()
                ),
                "model_version": F.lit(self.version).cast("int"),
            }
        )

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return a response for each validated request, with status 'scored', 'rejected' or 'no_model'.

        Only scored requests have a prediction, and only unscored requests keep their body.
        """
        is_scored = F.col("status") == "scored"
        status = F.when(
            F.col("valid"), "scored" if self.exists else "no_model"
        ).otherwise("rejected")
        return self.predict(requests_df.withColumn("status", status)).select(
            "record_id",
            "posted_at",
            "status",
            "reasons",
            *(
                F.when(is_scored, F.col(name)).alias(name)
                for name in PREDICTION_COLUMNS
            ),
            F.when(~is_scored, F.col("body")).alias("body"),
        )
