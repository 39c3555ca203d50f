"""Jobs that compute the training baseline, check posted batches for drift against it and retrain on drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.functions.clock import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    timestamp_literal,
)
from siftmill.operators.churn import baseline, drift, requests
from siftmill.operators.churn.customers import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
)
from siftmill.operators.churn.drift import DriftThresholds
from siftmill.operators.churn.registry import (
    MODEL_NAME,
    PRODUCTION,
    UNSTAGED,
    ModelRegistry,
)
from siftmill.operators.churn.splitting import filter_splits
from siftmill.operators.churn.thresholds import ThresholdConfig
from siftmill.plans.churn.inputs import ModelSelector, read_customers, posted_records
from siftmill.plans.churn.training_run import TrainingSettings, run_training
from siftmill.runtime import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    create_local_df,
)
from siftmill.sources.outputs import save
from siftmill.sources.tables import read_table

BATCH_KEY = ["batch_id"]
RETRAINING_COOLDOWN = SECONDS_PER_DAY
REPORT_TIME = "2025-04-07"
RETRAINING_OUTCOME_SCHEMA = """
    model_name string, last_trained_at timestamp, drifted_batches bigint, trigger_batch_id bigint,
    retrained boolean, new_version int, new_stage string, production_version int, roc_auc double"""


def _read_drift_batches(
    spark: SparkSession, data: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    return posted_records(spark, data, requests.DRIFT, features).where(
        requests.is_json_object()
    )


def baseline_numeric(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Compute and save the numeric features' exact moments and quartiles, for drift checks."""
    statistics = baseline.numeric_statistics(read_customers(spark, data))
    return save(statistics, f"{resolve_output_folder(spark, output)}/baseline/numeric")


def baseline_categorical(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Compute and save the categorical features' distributions, for drift checks."""
    distributions = baseline.category_shares(read_customers(spark, data))
    return save(
        distributions, f"{resolve_output_folder(spark, output)}/baseline/categorical"
    )


def baseline_quantiles_approx(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the numeric features' quartiles in one pass, with a rank error of at most 0.1%."""
    return baseline.approximate_quartiles(read_customers(spark, data))


def drift_baseline_info(
    spark: SparkSession,
    data: str,
    *,
    model_name: str = MODEL_NAME,
    as_of: str = REPORT_TIME,
) -> DataFrame:
    """Summarize the baseline in one row, including the age of the most recently trained model at ``as_of``."""
    versions = read_table(spark, data, "model_versions").where(
        F.col("model_name") == model_name
    )
    latest_version = versions.agg(
        F.max(F.struct("created_at", "model_version", "run_id"))
    ).scalar()
    trained_at = F.col("newest.created_at")
    age_days = F.floor(
        (F.unix_micros(timestamp_literal(as_of)) - F.unix_micros(trained_at))
        / (SECONDS_PER_DAY * MICROS_PER_SECOND)
    )
    return (
        baseline.target_statistics(read_customers(spark, data))
        .withColumn("newest", latest_version)
        .withColumns(
            {
                "run_id": F.col("newest.run_id"),
                "trained_at": trained_at,
                "age_days": age_days.cast("int"),
            }
        )
        .drop("newest")
    )


def drift_numeric(
    spark: SparkSession, data: str, *, limits: DriftThresholds = DriftThresholds()
) -> DataFrame:
    """Flag numeric features whose mean or spread in a posted batch deviates from the baseline by more than ``limits``."""
    profiles = drift.profile_batches(
        _read_drift_batches(spark, data, NUMERIC_FEATURES), BATCH_KEY, NUMERIC_FEATURES
    )
    return drift.compute_numeric_drift(
        profiles,
        BATCH_KEY,
        baseline.compute_numeric_moments(read_customers(spark, data)),
        limits,
    )


def drift_categorical(
    spark: SparkSession, data: str, *, limits: DriftThresholds = DriftThresholds()
) -> DataFrame:
    """Measure each posted batch's categorical drift using the population stability index (PSI)."""
    profiles = drift.profile_batches(
        _read_drift_batches(spark, data, CATEGORICAL_FEATURES),
        BATCH_KEY,
        CATEGORICAL_FEATURES,
    )
    return drift.compute_categorical_drift(
        profiles,
        BATCH_KEY,
        baseline.category_shares(read_customers(spark, data)),
        limits,
    )


def _ks_report(
    spark: SparkSession, data: str, limits: DriftThresholds, exact: bool
) -> DataFrame:
    population = read_customers(spark, data)
    numeric_records = materialize(
        _read_drift_batches(spark, data, NUMERIC_FEATURES).select(
            *BATCH_KEY, *NUMERIC_FEATURES
        )
    )
    profiles = drift.profile_batches(numeric_records, BATCH_KEY, NUMERIC_FEATURES)
    moment_drift = drift.compute_numeric_drift(
        profiles, BATCH_KEY, baseline.compute_numeric_moments(population), limits
    )
    return drift.combine_drift_tests(
        moment_drift,
        drift.ks_test(numeric_records, BATCH_KEY, population, exact),
        BATCH_KEY,
        limits,
    )


def drift_ks_test(
    spark: SparkSession, data: str, *, limits: DriftThresholds = DriftThresholds()
) -> DataFrame:
    """Test each posted batch's numeric features against all subscribers with the Kolmogorov-Smirnov test.

    This detects changes in distribution shape that leave the mean and spread unchanged.
    """
    return _ks_report(spark, data, limits, exact=False)


def drift_ks_exact(
    spark: SparkSession, data: str, *, limits: DriftThresholds = DriftThresholds()
) -> DataFrame:
    """Like ``drift_ks_test``, with exact p-values for batches of up to 10,000 values.

    The asymptotic p-value is too high for small batches, so their drift can go undetected. Ties make both tests conservative.
    """
    return _ks_report(spark, data, limits, exact=True)


def drift_prediction(
    spark: SparkSession,
    data: str,
    *,
    model: ModelSelector = ModelSelector(),
    limits: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Flag posted batches whose predicted churn rate deviates from the training churn rate by more than ``limits``."""
    serving_model, churn_rate_row = run_concurrently(
        spark,
        lambda: model.load(spark, data),
        read_customers(spark, data).agg(F.avg("label")).first,
    )
    scored = serving_model.score(_read_drift_batches(spark, data)).where(
        F.lit(serving_model.exists)
    )
    return scored.groupBy(*BATCH_KEY).agg(
        *drift.prediction_drift_aggregates(churn_rate_row[0], limits)
    )


def drift_report(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    saved_baseline: str | None = None,
    model: ModelSelector = ModelSelector(),
    limits: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Check every posted batch for numeric, categorical and prediction drift, and save the summary and details.

    ``saved_baseline`` is a folder containing a baseline, such as a training run's output. If it is omitted, the
    baseline is computed from all subscribers and saved. Records with unparseable bodies are quarantined.
    """
    output_dir = resolve_output_folder(spark, output)

    def load_or_build_baseline() -> baseline.Baseline:
        if saved_baseline:
            return baseline.Baseline.load(spark, saved_baseline)
        return baseline.Baseline.build(read_customers(spark, data), output_dir)

    def score_and_save_records() -> DataFrame:
        records = model.load(spark, data).score(
            posted_records(spark, data, requests.DRIFT)
        )
        return save(
            requests.redact_raw_values(records),
            f"{output_dir}/drift_records",
            partition_by=["readable"],
        )

    baseline_stats, records = run_concurrently(
        spark, load_or_build_baseline, score_and_save_records
    )
    readable_records = records.where("readable")
    profiles = materialize(drift.profile_batches(readable_records, BATCH_KEY))
    feature_drift = drift.compute_feature_drift(
        profiles, BATCH_KEY, baseline_stats.numeric, baseline_stats.categorical, limits
    )
    details, target_stats = run_concurrently(
        spark,
        lambda: save(feature_drift, f"{output_dir}/drift_details"),
        baseline_stats.target.first,
    )
    summary = drift.summarize_batches(
        readable_records, BATCH_KEY, details, target_stats.positive_rate, limits
    )
    return save(summary, f"{output_dir}/drift_summary")


def retrain_on_drift(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    model_name: str = MODEL_NAME,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Retrain if a batch drifted more than a day after the last training run, and register the model without deploying it.

    The new version is added to the registry copy in ``output`` only after training succeeds. Its creation
    timestamp prevents a rerun from retraining again.
    """
    output_dir = resolve_output_folder(spark, output)
    registry = ModelRegistry(read_table(spark, data, "model_versions"), output_dir)
    versions = registry.versions().where(F.col("model_name") == model_name)
    trained_micros, production_version = versions.agg(
        F.max(F.unix_micros("created_at")),
        F.max(F.when(F.col("stage") == PRODUCTION, F.col("model_version"))),
    ).first()
    is_after_cooldown = (
        F.lit(True)
        if trained_micros is None
        else F.unix_micros("posted_at")
        > trained_micros + RETRAINING_COOLDOWN * MICROS_PER_SECOND
    )
    first_eligible_batch = F.min(
        F.when(is_after_cooldown, F.struct("posted_at", "batch_id"))
    )["batch_id"]
    report = drift_report(
        spark,
        data,
        output=output_dir,
        model=ModelSelector(model_name, registry=output_dir),
    )
    drifted_batch_count, trigger_batch_id = (
        report.where("overall_drift").agg(F.count("*"), first_eligible_batch).first()
    )
    outcome = {
        "model_name": model_name,
        "last_trained_at": trained_micros,
        "drifted_batches": drifted_batch_count,
        "trigger_batch_id": trigger_batch_id,
        "retrained": trigger_batch_id is not None,
        "production_version": production_version,
    }
    if trigger_batch_id is not None:
        run = run_training(spark, data, output_dir, settings, ThresholdConfig())
        outcome["roc_auc"] = (
            filter_splits(run.assessment.results, "validation")
            .agg(F.max("roc_auc"))
            .first()[0]
        )
        outcome |= {
            "new_version": run.register(registry, model_name),
            "new_stage": UNSTAGED,
        }
    return create_local_df(spark, [outcome], RETRAINING_OUTCOME_SCHEMA)
