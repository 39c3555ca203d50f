"""End-to-end training pipeline shared by the on-demand and drift-triggered training jobs."""

from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.operators.churn import metrics
from siftmill.operators.churn.baseline import Baseline
from siftmill.operators.churn.customers import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    prepare,
)
from siftmill.operators.churn.encoding import MAX_LEVELS
from siftmill.operators.churn.model_store import ModelStore
from siftmill.operators.churn.models import (
    FOREST,
    FULL_PARAM_GRIDS,
    ChurnModel,
    build_param_grid,
)
from siftmill.operators.churn.registry import ModelRegistry
from siftmill.operators.churn.splitting import FOLDS, SEED, filter_splits, split
from siftmill.operators.churn.thresholds import (
    CHOSEN_STRATEGY,
    ThresholdConfig,
    compare_thresholds,
)
from siftmill.operators.churn.training import NEWTON, TrainingSet, tune
from siftmill.plans.churn.inputs import read_arff_lines, read_customers
from siftmill.runtime import collect_bounded, run_concurrently, materialize
from siftmill.sources.files import write_json
from siftmill.sources.outputs import save
from siftmill.sources.reports import write_report


@dataclass(frozen=True)
class TrainingSettings:
    """Model and input data configuration for a training run.

    ``grid`` maps each hyperparameter to its candidate values; ``full_grid`` searches the model family's full grid.
    ``solver`` is the logistic regression solver: 'newton', or 'lbfgs' for high-dimensional data.
    ``from_arff`` reads the ARFF exports instead of the subscribers table.
    """

    model_type: str = FOREST
    grid: dict | None = None
    full_grid: bool = False
    folds: int = FOLDS
    seed: int = SEED
    solver: str = NEWTON
    from_arff: bool = False

    def to_try(self) -> list[dict]:
        """Return the hyperparameter combinations to cross-validate."""
        fallback_grid = (
            FULL_PARAM_GRIDS.get(self.model_type) if self.full_grid else None
        )
        return build_param_grid(self.model_type, self.grid or fallback_grid)


@dataclass(frozen=True)
class ModelEvaluation:
    """A model's selected threshold, the comparison of threshold strategies, and its metrics per split."""

    threshold: float
    thresholds: DataFrame
    results: DataFrame


@dataclass(frozen=True)
class TrainingRun:
    """The run ID, model artifact path and evaluation of a completed training run."""

    run_id: str
    artifact: str
    assessment: ModelEvaluation

    def register(self, registry: ModelRegistry, model_name: str) -> int:
        """Register the run's model and return its version number."""
        return registry.register(
            model_name,
            self.run_id,
            self.artifact,
            self.assessment.threshold,
            datetime.now(UTC),
        )


def score_held_out(model: ChurnModel, df: DataFrame) -> DataFrame:
    """Score held-out rows, returning the label ``y`` and predicted probability ``p`` that the metrics expect."""
    return model.score(df).select(
        "row_id",
        "split_name",
        F.col("label").alias("y"),
        F.col("probability").alias("p"),
    )


def _load_training_data(spark: SparkSession, data: str, from_arff: bool) -> DataFrame:
    if not from_arff:
        return read_customers(spark, data)
    valid_lines = materialize(
        read_arff_lines(spark, data).where(F.col("status") == "ok")
    )
    return prepare(valid_lines.withColumn("row_id", F.xxhash64("file_path", "line_no")))


def _evaluate_model(
    model: ChurnModel,
    split_df: DataFrame,
    threshold_config: ThresholdConfig,
    folder: str,
) -> ModelEvaluation:
    """Tune the threshold on the validation split and evaluate the test split at that threshold."""
    scores = save(
        score_held_out(model, filter_splits(split_df, "validation", "test")),
        f"{folder}/scores",
    )
    threshold_counts = metrics.compute_threshold_counts(scores, ["split_name"])
    comparison_df = save(
        compare_thresholds(
            filter_splits(threshold_counts, "validation"),
            ["split_name"],
            threshold_config,
        ),
        f"{folder}/thresholds",
    )
    selected_row = comparison_df.where(F.col("strategy") == CHOSEN_STRATEGY).first()
    threshold = selected_row.threshold if selected_row else metrics.DEFAULT_THRESHOLD
    split_threshold = F.when(F.col("split_name") == "test", threshold).otherwise(
        metrics.DEFAULT_THRESHOLD
    )
    results = save(
        metrics.evaluate_classifier(threshold_counts, ["split_name"], split_threshold),
        f"{folder}/diagnostics",
    )
    return ModelEvaluation(threshold, comparison_df, results)


def _collect_as_dicts(df: DataFrame) -> list[dict]:
    return [
        row.asDict()
        for row in collect_bounded(df, 2 * MAX_LEVELS, "rows of run metadata")
    ]


def run_training(
    spark: SparkSession,
    data: str,
    folder: str,
    settings: TrainingSettings,
    threshold_config: ThresholdConfig,
) -> TrainingRun:
    """Tune, evaluate and save a model, writing its scores, reports, baseline and metadata to ``runs/<run_id>``."""
    grid = settings.to_try()
    split_df = split(
        _load_training_data(spark, data, settings.from_arff),
        settings.seed,
        folds=settings.folds,
    )
    training = TrainingSet.of(filter_splits(split_df, "train"), settings.folds)
    tuning = tune(training, settings.model_type, grid, settings.seed, settings.solver)
    store = ModelStore(spark, folder)
    run_id = store.save(tuning.model)
    run_folder = f"{folder}/runs/{run_id}"
    evaluation, importances, baseline = run_concurrently(
        spark,
        lambda: _evaluate_model(tuning.model, split_df, threshold_config, run_folder),
        lambda: save(
            tuning.model.importances(spark), f"{run_folder}/feature_importances"
        ),
        lambda: Baseline.build(filter_splits(split_df, "train"), run_folder),
    )
    store.note_threshold(run_id, evaluation.threshold)

    sections = {
        "Results": evaluation.results,
        "Thresholds": evaluation.thresholds,
        "Features": importances.sort("rank"),
    }
    write_report(
        spark, f"{run_folder}/diagnostics.md", f"Training run {run_id}", sections
    )
    metadata = {
        "run_id": run_id,
        "settings": asdict(settings) | {"best": tuning.best.settings},
        "cross_validation": tuning.records(),
        "metrics": _collect_as_dicts(evaluation.results),
        "features": {"numeric": NUMERIC_FEATURES, "categorical": CATEGORICAL_FEATURES},
        "baseline": {
            name: _collect_as_dicts(df) for name, df in vars(baseline).items()
        },
        "thresholds": {"chosen": CHOSEN_STRATEGY}
        | {row["strategy"]: row for row in _collect_as_dicts(evaluation.thresholds)},
        "checksum": store.manifest(run_id)["checksum"],
    }
    write_json(spark, f"{run_folder}/metadata.json", metadata)
    return TrainingRun(run_id, store.path(run_id), evaluation)
