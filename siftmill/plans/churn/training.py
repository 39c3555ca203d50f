"""Jobs that fit, tune and compare churn models."""

import logging
import time
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.operators.churn import metrics
from siftmill.operators.churn.ledger import ResultCache
from siftmill.operators.churn.model_store import ModelStore
from siftmill.operators.churn.models import (
    BOOSTED,
    FAMILIES,
    FOREST,
    FULL_PARAM_GRIDS,
    LOGISTIC,
    TREE_MODELS,
    build_param_grid,
)
from siftmill.operators.churn.registry import MODEL_NAME, ModelRegistry
from siftmill.operators.churn.splitting import FOLDS, SEED, filter_splits, split
from siftmill.operators.churn.thresholds import ThresholdConfig
from siftmill.operators.churn.training import (
    NEWTON,
    TrainingSet,
    select_best_trial,
    cross_validate,
    fit_model,
    tune,
)
from siftmill.plans.churn.inputs import read_customers, read_labelled_customers
from siftmill.plans.churn.training_run import (
    TrainingSettings,
    score_held_out,
    run_training,
)
from siftmill.runtime import run_concurrently, resolve_output_folder, create_local_df
from siftmill.sources.outputs import save
from siftmill.sources.reports import write_report
from siftmill.sources.tables import read_table

FAMILY_COMPARISON_SCHEMA = """
    model_type string, status string, cv_roc_auc double, roc_auc double, avg_precision double, accuracy double,
    precision double, recall double, f1 double, seconds double, best_auc boolean, best_f1 boolean, fastest boolean,
    combinations int, seconds_per_combination double"""
LOGISTIC_TRIALS_SCHEMA = "penalty string, c double, folds int, mean_auc double, std_auc double, is_best boolean"
TREE_TRIALS_SCHEMA = """
    model_type string, setting_no int, trees int, max_depth int, min_leaf int, min_split int, learning_rate double,
    row_share double, feature_share double, folds int, mean_auc double, std_auc double, is_best boolean,
    validation_auc double"""

log = logging.getLogger(__name__)


def _evaluate_family(
    training: TrainingSet,
    validation: DataFrame,
    family: str,
    search_space: dict | None,
    seed: int,
    solver: str,
) -> dict:
    """Tune and evaluate a model family, and return its row of the comparison table."""
    try:
        start_time = time.perf_counter()
        tuning = tune(
            training, family, build_param_grid(family, search_space), seed, solver
        )
        seconds = time.perf_counter() - start_time
        threshold_counts = metrics.compute_threshold_counts(
            score_held_out(tuning.model, validation), ["split_name"]
        )
        validation_metrics = (
            metrics.evaluate_classifier(threshold_counts, ["split_name"])
            .first()
            .asDict()
        )
    except Exception:
        log.exception("Training %s failed.", family)
        return {"model_type": family, "status": "failed"}
    num_trials = len(tuning.trials)
    timings = {
        "seconds": seconds,
        "combinations": num_trials,
        "seconds_per_combination": seconds / num_trials,
    }
    return {
        "model_type": family,
        "status": "ok",
        "cv_roc_auc": tuning.best.mean_auc,
        **timings,
        **validation_metrics,
    }


def _flag_best_families(lines: list[dict]) -> list[dict]:
    successful_rows = [row for row in lines if row["status"] == "ok"]
    best_by_flag = {
        "best_auc": max(
            successful_rows, key=lambda row: row["roc_auc"] or 0, default=None
        ),
        "best_f1": max(successful_rows, key=lambda row: row["f1"], default=None),
        "fastest": min(successful_rows, key=lambda row: row["seconds"], default=None),
    }
    return [
        row | {flag: row is best_row for flag, best_row in best_by_flag.items()}
        for row in lines
    ]


def train_churn_model(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
    goals: ThresholdConfig = ThresholdConfig(),
    register: bool = False,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Train the churn model end to end: split, cross-validate, fit, tune the threshold, test and save.

    The validation split is evaluated at a threshold of 0.5, and the test split at the threshold with the best
    validation F1. If ``register`` is set, the model is also registered as a new version of ``model_name``.
    """
    folder = resolve_output_folder(spark, output)
    run = run_training(spark, data, folder, settings, goals)
    if register:
        run.register(
            ModelRegistry(read_table(spark, data, "model_versions"), folder), model_name
        )
    columns = (
        "split_name",
        "n",
        "threshold",
        *metrics.CONFUSION_COLUMNS,
        *metrics.RATE_METRICS,
        "roc_auc",
        "avg_precision",
    )
    return run.assessment.results.select(*columns)


def compare_model_families(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    seed: int = SEED,
    grids: dict | None = None,
    solver: str = NEWTON,
) -> DataFrame:
    """Cross-validate and fit three model families on the same split, and compare their metrics and training time.

    Families run sequentially so that their timings are comparable. A family that fails is marked as failed and
    does not stop the others. ``grids`` overrides the parameter grid per family. The saved table and the report
    also include the number of parameter combinations and the time per combination.
    """
    folder = resolve_output_folder(spark, output)
    split_df = split(read_customers(spark, data), seed)
    training = TrainingSet.of(filter_splits(split_df, "train"), FOLDS)
    validation, grids = filter_splits(split_df, "validation"), grids or {}
    results = [
        _evaluate_family(training, validation, family, grids.get(family), seed, solver)
        for family in FAMILIES
    ]
    comparison_df = save(
        create_local_df(spark, _flag_best_families(results), FAMILY_COMPARISON_SCHEMA),
        f"{folder}/model_comparison",
    )
    write_report(
        spark,
        f"{folder}/model_comparison.md",
        "Model families",
        {"Validation results": comparison_df},
    )
    return comparison_df.drop("combinations", "seconds_per_combination")


def fit_logistic(
    spark: SparkSession, data: str, *, output: str | None = None, solver: str = NEWTON
) -> DataFrame:
    """Fit and save an L2-regularized logistic regression on all labelled customers, and score all customers."""
    customers = read_customers(spark, data)
    training = TrainingSet.of(read_labelled_customers(spark, data))
    if not training.has_both_labels:
        return customers.select(
            "row_id", "label", F.lit(None).cast("double").alias("probability")
        ).limit(0)
    model = fit_model(training, LOGISTIC, solver=solver)
    ModelStore(spark, resolve_output_folder(spark, output)).save(model)
    return model.score(customers).select("row_id", "label", "probability")


def fit_boosted_trees(
    spark: SparkSession, data: str, *, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Fit and save gradient-boosted trees on the training split, and score all labelled customers."""
    split_df = split(read_customers(spark, data), seed)
    model = fit_model(
        TrainingSet.of(filter_splits(split_df, "train")), BOOSTED, seed=seed
    )
    ModelStore(spark, resolve_output_folder(spark, output)).save(model)
    return model.score(split_df).select("row_id", "label", "split_name", "probability")


def grid_search_logistic(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    seed: int = SEED,
    solver: str = NEWTON,
) -> DataFrame:
    """Cross-validate the logistic model's penalty and regularization strength, then refit and save the best model."""
    training = TrainingSet.of(
        filter_splits(split(read_customers(spark, data), seed), "train"), FOLDS
    )
    tuning = tune(
        training,
        LOGISTIC,
        build_param_grid(LOGISTIC, FULL_PARAM_GRIDS[LOGISTIC]),
        seed,
        solver,
    )
    ModelStore(spark, resolve_output_folder(spark, output)).save(tuning.model)
    records = [record | {"folds": FOLDS} for record in tuning.records()]
    return create_local_df(spark, records, LOGISTIC_TRIALS_SCHEMA)


def _grid_search_family(
    training: TrainingSet,
    validation: DataFrame,
    family: str,
    grid: list[dict],
    seed: int,
    folder: str,
    ledger: ResultCache,
) -> list[dict]:
    """Run the grid search for one model family and return records matching ``TREE_TRIALS_SCHEMA``.

    Each family's Spark jobs run in a separate scheduler pool, so neither family starves the other.
    """
    spark = validation.sparkSession
    spark.sparkContext.setLocalProperty("spark.scheduler.pool", family)
    trials = cross_validate(training, family, grid, seed, ledger)
    best_trial = select_best_trial(trials)
    cache_key = {"model_type": family, "fold": None, **best_trial.settings}
    if not (refit_result := ledger.find(cache_key)):
        model = fit_model(training, family, best_trial.settings, seed)
        threshold_counts = metrics.compute_threshold_counts(
            score_held_out(model, validation), ["split_name"]
        )
        run_id = ModelStore(spark, f"{folder}/{family}").save(model)
        refit_result = ledger.record(
            cache_key,
            run_id=run_id,
            roc_auc=threshold_counts.agg(metrics.roc_auc()).first()[0],
        )
    return [
        {
            **trial.asked,
            "model_type": family,
            "setting_no": trial_no,
            "folds": FOLDS,
            "mean_auc": trial.mean_auc,
            "std_auc": trial.std_auc,
            "is_best": trial is best_trial,
            "validation_auc": refit_result["roc_auc"] if trial is best_trial else None,
        }
        for trial_no, trial in enumerate(trials, 1)
    ]


def grid_search_trees(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    seed: int = SEED,
    model_types: Sequence[str] = (FOREST, BOOSTED),
    grids: dict | None = None,
) -> DataFrame:
    """Tune the random forest and gradient-boosted trees by cross-validation, then refit and save the best of each.

    The full grids require 255 ensemble fits. Each fold's ROC AUC is cached under ``output`` as soon as it is computed,
    along with the effective hyperparameters, so a rerun fits only the missing entries. ``grids`` overrides the
    parameter grid per family.
    """
    if not model_types or set(model_types) - TREE_MODELS.keys():
        raise ValueError(f"Choose model types from {list(TREE_MODELS)}.")
    folder = resolve_output_folder(spark, output)
    split_df = split(read_customers(spark, data), seed)
    search_spaces = FULL_PARAM_GRIDS | (grids or {})
    search = partial(
        _grid_search_family,
        TrainingSet.of(filter_splits(split_df, "train"), FOLDS),
        filter_splits(split_df, "validation"),
    )
    common_kwargs = {
        "seed": seed,
        "folder": folder,
        "ledger": ResultCache(folder, split_df, seed),
    }
    searches = (
        partial(
            search,
            family,
            build_param_grid(family, search_spaces[family]),
            **common_kwargs,
        )
        for family in dict.fromkeys(model_types)
    )
    records = [
        record
        for family_records in run_concurrently(spark, *searches)
        for record in family_records
    ]
    return save(
        create_local_df(spark, records, TREE_TRIALS_SCHEMA), f"{folder}/tree_trials"
    )


def feature_importance(
    spark: SparkSession, data: str, *, seed: int = SEED, solver: str = NEWTON
) -> DataFrame:
    """Rank the encoded features by their importance in a logistic model and in a random forest."""
    training = TrainingSet.of(read_labelled_customers(spark, data))
    logistic_model, forest_model = run_concurrently(
        spark,
        lambda: fit_model(training, LOGISTIC, solver=solver),
        lambda: fit_model(training, FOREST, seed=seed),
    )
    return logistic_model.importances(spark).unionByName(
        forest_model.importances(spark)
    )
