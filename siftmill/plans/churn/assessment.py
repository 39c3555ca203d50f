"""Jobs that evaluate training runs on their holdout scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.operators.churn import metrics, registry
from siftmill.operators.churn.thresholds import (
    CHOSEN_STRATEGY,
    ThresholdConfig,
    best_f1_threshold,
    compare_thresholds,
)
from siftmill.operators.groups import top_n_per_group
from siftmill.runtime import broadcast_if_small, resolve_output_folder
from siftmill.sources.outputs import save
from siftmill.sources.tables import read_table

RUN_SPLIT_KEY = ["run_id", "split_name"]
SPLIT_PREFIXES = {"validation": "val", "test": "test"}


def _load_score_counts(spark: SparkSession, data: str, *split_names: str) -> DataFrame:
    scores = read_table(spark, data, "holdout_scores")
    if split_names:
        scores = scores.where(F.col("split_name").isin(*split_names))
    return metrics.compute_threshold_counts(scores, RUN_SPLIT_KEY)


def diagnostics_report(
    spark: SparkSession, data: str, *, threshold: float = metrics.DEFAULT_THRESHOLD
) -> DataFrame:
    """Report the confusion matrix, derived rates, ROC AUC and average precision per run and split."""
    return metrics.evaluate_classifier(
        _load_score_counts(spark, data), RUN_SPLIT_KEY, threshold
    ).drop("threshold", "f1_default")


def score_curves(spark: SparkSession, data: str) -> DataFrame:
    """Compute ROC, precision-recall and F1 curves per run and split, with a point at every distinct score."""
    return metrics.compute_curves(_load_score_counts(spark, data), RUN_SPLIT_KEY)


def threshold_report(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    goals: ThresholdConfig = ThresholdConfig(),
) -> DataFrame:
    """Tune each run's threshold on the validation split using four strategies, and compare them with the default of 0.5."""
    comparison = compare_thresholds(
        _load_score_counts(spark, data, "validation"), ["run_id"], goals
    )
    report = comparison.withColumn("chosen", F.col("strategy") == CHOSEN_STRATEGY)
    return save(report, f"{resolve_output_folder(spark, output)}/thresholds").drop(
        "chosen"
    )


def _evaluate_held_out(spark: SparkSession, data: str) -> DataFrame:
    """Evaluate each run's validation split at 0.5, and its test split at the threshold that maximizes validation F1."""
    score_counts = _load_score_counts(spark, data, *SPLIT_PREFIXES)
    is_test = F.col("split_name") == "test"
    tuned_thresholds = (
        score_counts.where(~is_test)
        .groupBy("run_id")
        .agg(best_f1_threshold().alias("tuned"))
    )
    threshold = F.coalesce(
        F.when(is_test, F.col("tuned")), F.lit(metrics.DEFAULT_THRESHOLD)
    )
    return metrics.evaluate_classifier(
        score_counts.join(broadcast_if_small(tuned_thresholds), "run_id", "left"),
        RUN_SPLIT_KEY,
        threshold,
    )


def holdout_test_evaluation(spark: SparkSession, data: str) -> DataFrame:
    """Evaluate each run on its test split, at the threshold that maximizes validation F1."""
    results = _evaluate_held_out(spark, data).where(F.col("split_name") == "test")
    return results.select(
        "run_id",
        "threshold",
        "n",
        *metrics.CONFUSION_COLUMNS,
        *metrics.RATE_METRICS,
        "f1_default",
        "roc_auc",
    )


def registry_version_metrics(
    spark: SparkSession,
    data: str,
    *,
    model_name: str | None = None,
    version: int | None = None,
    stage: str | None = None,
) -> DataFrame:
    """List the registered versions with the validation and test metrics of their training runs.

    ``model_name`` and ``version`` filter the list; ``stage`` keeps only each model's latest version in that stage.
    """
    versions = read_table(spark, data, "model_versions")
    for name, value in {
        "model_name": model_name,
        "model_version": version,
        "stage": stage,
    }.items():
        versions = versions if value is None else versions.where(F.col(name) == value)
    if stage is not None:
        versions = top_n_per_group(
            versions, ["model_name"], [F.desc("model_version")], 1
        )
    metric_columns = (
        F.max(F.when(F.col("split_name") == split_name, F.col(name))).alias(
            f"{prefix}_{name}"
        )
        for split_name, prefix in SPLIT_PREFIXES.items()
        for name in (
            "n",
            "threshold",
            *metrics.RATE_METRICS,
            "roc_auc",
            "avg_precision",
        )
    )
    run_metrics = (
        _evaluate_held_out(spark, data)
        .groupBy("run_id")
        .agg(*metric_columns)
        .drop("val_threshold")
    )
    version_info = versions.select(
        "run_id", *registry.VERSION_KEY, "stage", "created_at", "description"
    )
    return version_info.join(run_metrics, "run_id", "left").fillna(
        0, ["val_n", "test_n"]
    )


def deployment_gate(
    spark: SparkSession, data: str, *, min_auc: float = registry.MIN_DEPLOYABLE_AUC
) -> DataFrame:
    """Use validation ROC AUC to check whether each scored version is deployable and outperforms production."""
    validation_auc = metrics.evaluate_classifier(
        _load_score_counts(spark, data, "validation"), ["run_id"]
    ).select("run_id", "n", "roc_auc")
    return registry.evaluate_deployment_gate(
        read_table(spark, data, "model_versions"),
        broadcast_if_small(validation_auc),
        min_auc,
    )
