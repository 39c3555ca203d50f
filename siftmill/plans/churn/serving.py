"""Jobs that manage the model registry and score customers with registered models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.functions.columns import count_true
from siftmill.operators.churn import requests
from siftmill.operators.churn.customers import FEATURES, breaks_rule
from siftmill.operators.churn.registry import (
    MIN_DEPLOYABLE_AUC,
    MODEL_NAME,
    VERSION_KEY,
    ModelRegistry,
    get_latest_per_stage,
    get_rejected_requests,
)
from siftmill.operators.churn.scoring import PREDICTION_COLUMNS, ServingModel
from siftmill.operators.churn.thresholds import ThresholdConfig, select_top_k
from siftmill.plans.churn.inputs import (
    ModelSelector,
    read_customers,
    model_versions,
    posted_records,
)
from siftmill.plans.churn.training_run import TrainingSettings, run_training
from siftmill.runtime import resolve_output_folder
from siftmill.sources.checksums import MANIFEST_SUFFIX, verify_files
from siftmill.sources.outputs import save
from siftmill.sources.tables import read_files, read_table

log = logging.getLogger(__name__)


def _score_customers(
    spark: SparkSession, data: str, choice: ModelSelector
) -> DataFrame:
    model = choice.load(spark, data)
    return model.predict(read_customers(spark, data)).where(F.lit(model.exists))


def _score_requests(
    spark: SparkSession, data: str, model: ServingModel, folder: str
) -> DataFrame:
    outcomes = model.answer(
        requests.validate(posted_records(spark, data, requests.PREDICT))
    )
    saved_df = save(outcomes, f"{folder}/request_outcomes", partition_by=["status"])
    return saved_df.where(F.col("status") == "scored").select(
        "record_id", *PREDICTION_COLUMNS
    )


def registry_latest(
    spark: SparkSession, data: str, *, registry: str | None = None
) -> DataFrame:
    """List the latest version of every model in each stage.

    ``registry`` is the output folder of a job that updated the registry. If omitted, the input table is read.
    """
    return get_latest_per_stage(model_versions(spark, data, registry))


def registry_versions(
    spark: SparkSession,
    data: str,
    *,
    model_name: str = MODEL_NAME,
    registry: str | None = None,
) -> DataFrame:
    """List one model's versions, newest first, with their stage, run and threshold."""
    versions = model_versions(spark, data, registry).where(
        F.col("model_name") == model_name
    )
    detail_columns = ("stage", "run_id", "created_at", "threshold", "description")
    return versions.select(*VERSION_KEY, *detail_columns).orderBy(
        F.desc("model_version")
    )


def registry_promote(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    model_name: str = MODEL_NAME,
    version: int | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Apply pending stage transitions to a saved copy of the registry, archiving the versions they replace.

    Rejected requests are written to a report. Pass ``version`` and ``stage`` to request an additional transition.
    """
    folder = resolve_output_folder(spark, output)
    registry = ModelRegistry(read_table(spark, data, "model_versions"), folder)
    save(
        get_rejected_requests(registry.versions()),
        f"{folder}/rejected_stage_requests",
        "json",
    )
    return registry.promote(model_name, version, stage).select(
        *VERSION_KEY,
        "old_stage",
        F.col("stage").alias("new_stage"),
        "accepted",
        "rejected",
    )


def verify_model_checksums(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Check every saved model file against its manifest, logging mismatches and unverified files."""
    report_path = f"{resolve_output_folder(spark, output)}/checksum_report"
    model_files = read_files(
        spark, data, "models", keep=~F.col("file_path").endswith(MANIFEST_SUFFIX)
    )
    report_df = save(
        verify_files(model_files, read_files(spark, data, "models", MANIFEST_SUFFIX)),
        report_path,
    )
    log_levels = {"mismatch": logging.ERROR, "unverified": logging.WARNING}
    counts = report_df.agg(
        *(F.count_if(F.col("status") == status).alias(status) for status in log_levels)
    ).first()
    for status, level in log_levels.items():
        if counts[status]:
            log.log(
                level,
                "%d model files have the status %r; see %s.",
                counts[status],
                status,
                report_path,
            )
    return report_df


def score_requests(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    model: ModelSelector = ModelSelector(),
) -> DataFrame:
    """Validate posted prediction requests and score the valid ones with the production model.

    Predictions are written to the status=scored partition. Invalid requests and their rejection reasons are
    written to status=rejected.
    """
    return _score_requests(
        spark, data, model.load(spark, data), resolve_output_folder(spark, output)
    )


def release_model(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
    goals: ThresholdConfig = ThresholdConfig(),
    model_name: str = MODEL_NAME,
    min_auc: float = MIN_DEPLOYABLE_AUC,
) -> DataFrame:
    """Train and register a model, promote it if its validation ROC AUC is above ``min_auc``, and score the requests.

    Scoring loads the current production model from the updated registry, the same way ``score_requests`` does.
    """
    folder = resolve_output_folder(spark, output)
    run = run_training(spark, data, folder, settings, goals)
    registry = ModelRegistry(read_table(spark, data, "model_versions"), folder)
    version = run.register(registry, model_name)
    auc = run.assessment.results.agg(
        F.max(F.when(F.col("split_name") == "validation", F.col("roc_auc")))
    ).first()[0]
    if promoted := auc is not None and auc > min_auc:
        registry.deploy(model_name, version)
    serving_model = ModelSelector(model_name, registry=folder).load(spark, data)
    return _score_requests(spark, data, serving_model, folder).select(
        *(
            "record_id",
            "probability",
            F.lit(serving_model.threshold).alias("threshold"),
        ),
        *("prediction", "risk_level", "model_version"),
        F.lit(version).alias("new_version"),
        F.lit(auc).cast("double").alias("roc_auc"),
        F.lit(promoted).alias("promoted"),
    )


def score_subscribers(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    model: ModelSelector = ModelSelector(),
) -> DataFrame:
    """Score all customers, counting the imputed values and validation warnings in each row."""
    scored_df = _score_customers(spark, data, model).select(
        "row_id",
        "probability",
        "prediction",
        "risk_level",
        count_true(map(F.isnull, FEATURES)).alias("imputed"),
        count_true(map(breaks_rule, FEATURES)).alias("warnings"),
        "model_version",
    )
    return save(scored_df, f"{resolve_output_folder(spark, output)}/customer_scores")


def flag_top_risk(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    count: int | None = None,
    share: float | None = None,
    model: ModelSelector = ModelSelector(),
) -> DataFrame:
    """List the customers with the highest churn probability, for a retention campaign with a fixed budget.

    The budget is either a number of customers (``count``) or a fraction of all customers (``share``).
    """
    flagged_df = select_top_k(_score_customers(spark, data, model), count, share)
    columns = ("row_id", "customer_id", "probability", "risk_level", "threshold")
    return save(
        flagged_df.select(*columns), f"{resolve_output_folder(spark, output)}/top_risk"
    )


def flag_top_fifth(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    model: ModelSelector = ModelSelector(),
) -> DataFrame:
    """List the top 20% of customers by churn probability, which is the standard campaign budget."""
    return flag_top_risk(
        spark, data, output=output, share=ThresholdConfig.top_share, model=model
    )
