"""Model training and hyperparameter tuning with stratified cross-validation."""

import json
import math
import statistics
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftmill.functions.columns import typed_literal
from siftmill.operators.churn import ensembles, logistic
from siftmill.operators.churn.binning import BinnedRows
from siftmill.operators.churn.customers import FEATURES, NUMERIC_FEATURES
from siftmill.operators.churn.encoding import NO_FOLD, FeatureEncoder, fit_encoders
from siftmill.operators.churn.ledger import ResultCache
from siftmill.operators.churn.metrics import roc_auc, compute_threshold_counts
from siftmill.operators.churn.models import (
    BOOSTED,
    LOGISTIC,
    ChurnModel,
    to_mllib_params,
    build_estimator,
    build_param_grid,
    with_vectors,
)
from siftmill.operators.churn.splitting import SEED
from siftmill.runtime import collect_bounded, run_concurrently, materialize

# Newton's method fits all folds and parameter sets in about ten shared passes, but needs a Hessian per model.
# MLlib's quasi-Newton solver reaches the same minimum for any feature count, but takes hundreds of passes per model.
NEWTON, QUASI_NEWTON = SOLVERS = ("newton", "lbfgs")
MAX_NEWTON_WIDTH = 4096
MAX_ROWS_PER_TASK = 1_000_000
MIN_ROWS_PER_TASK = 2_500
# Boosting runs hundreds of small jobs, so more tasks would only add overhead.
MIN_ROWS_PER_BOOSTING_TASK = 5_000
MAX_LIGHT_TASKS = 16
# MLlib uses kilobytes of memory per row when training trees. Above this row count, trees are trained on binned rows.
MAX_MLLIB_TREE_ROWS = 50_000
ROWS_PER_BLOCK = 250_000


def _get_task_count(rows: int, min_rows: int = MIN_ROWS_PER_TASK) -> int:
    """Derive the task count from the row count alone: MLlib samples per partition, and seeded fits must reproduce."""
    return max(
        math.ceil(rows / MAX_ROWS_PER_TASK),
        min(math.ceil(rows / min_rows), MAX_LIGHT_TASKS),
        1,
    )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows, materialized once in ``stored`` with their category ``levels`` indexed, and shared by all fits.

    A fit is identified by the fold it holds out, or NO_FOLD for the final fit. Each has its own
    encoder, so held-out rows leak into neither the model nor its feature transform.
    """

    stored: DataFrame
    encoders: dict[int, FeatureEncoder]
    sizes: dict[int, int]
    has_both_labels: bool

    @classmethod
    def of(cls, labelled_df: DataFrame, folds: int = 0) -> "TrainingSet":
        """Prepare the final fit and, if ``folds`` is given, one fit per value of the ``fold`` column."""
        source_df = labelled_df.select(
            "row_id",
            "label",
            (F.col("fold") if folds else F.lit(0)).alias("fold"),
            *FEATURES,
        )
        fit_ids = [*range(folds), NO_FOLD]
        counts, encoders = run_concurrently(
            source_df.sparkSession,
            lambda: collect_bounded(
                source_df.groupBy("fold", "label").count(),
                2 * len(fit_ids),
                "folds and labels",
            ),
            lambda: dict(zip(fit_ids, fit_encoders(source_df, fit_ids), strict=True)),
        )
        sizes = {
            fit: sum(count for fold, _, count in counts if fold != fit)
            for fit in fit_ids
        }
        levels = encoders[NO_FOLD].unfilled_slots().alias("levels")
        repartitioned_df = source_df.repartition(
            _get_task_count(sum(sizes.values())), "row_id"
        )
        stored_df = materialize(
            repartitioned_df.select(
                "row_id", "label", "fold", *NUMERIC_FEATURES, levels
            )
        )
        return cls(
            stored_df, encoders, sizes, len({label for _, label, _ in counts}) == 2
        )

    def _encoding(self, fit: int) -> list[Column]:
        encoder = self.encoders[fit]
        slots = encoder.slots_from(self.encoders[NO_FOLD], F.col("levels"))
        return [
            F.lit(fit).alias("fit"),
            encoder.numbers().alias("numbers"),
            slots.alias("slots"),
        ]

    def encoded(self, fit: int, held_out: bool = False) -> DataFrame:
        """Return a fit's training rows, or its held-out rows, transformed by its encoder."""
        return self.stored.where((F.col("fold") == fit) == held_out).select(
            "row_id", "label", *self._encoding(fit)
        )

    @cached_property
    def rows(self) -> DataFrame:
        """Every row encoded once per fit, for solvers that train all fits in shared passes."""
        encodings = F.array(*(F.struct(*self._encoding(fit)) for fit in self.encoders))
        encoded_df = self.stored.select("row_id", "label", "fold", F.inline(encodings))
        return materialize(
            encoded_df.withColumn("held_out", F.col("fold") == F.col("fit"))
        )

    @property
    def folds(self) -> list[int]:
        return [fit for fit in self.encoders if fit != NO_FOLD]


@dataclass(frozen=True)
class Trial:
    """Requested (``asked``) and effective (``settings``) hyperparameters, with the ROC AUC per fold with both labels.

    ``is_repeat`` is true if an earlier trial had the same effective hyperparameters; its results are then reused.
    """

    settings: dict
    aucs: list[float]
    asked: dict
    is_repeat: bool

    @property
    def mean_auc(self) -> float | None:
        return statistics.fmean(self.aucs) if self.aucs else None

    @property
    def std_auc(self) -> float | None:
        return statistics.pstdev(self.aucs) if self.aucs else None


@dataclass(frozen=True)
class TuningResult:
    """All trials in grid order, the best trial, and its model refitted on all rows."""

    trials: list[Trial]
    best: Trial
    model: ChurnModel

    def records(self) -> list[dict]:
        """Return one flat record per trial, with its hyperparameters both as separate fields and as JSON."""
        return [
            {
                **trial.settings,
                "model_type": self.model.family,
                "settings": json.dumps(trial.settings),
                "asked": json.dumps(trial.asked),
                "is_repeat": trial.is_repeat,
                "mean_auc": trial.mean_auc,
                "std_auc": trial.std_auc,
                "is_best": trial is self.best,
            }
            for trial in self.trials
        ]


def select_best_trial(trials: list[Trial]) -> Trial:
    return max(trials, key=lambda trial: trial.mean_auc or 0)


def _require_both_labels(training: TrainingSet) -> None:
    if not training.has_both_labels:
        raise ValueError("Training needs customers who left and customers who stayed.")


def _uses_newton_solver(training: TrainingSet, family: str, solver: str) -> bool:
    _require_both_labels(training)
    if solver not in SOLVERS:
        raise ValueError(f"Unknown solver {solver!r}; choose from {list(SOLVERS)}.")
    use_newton = family == LOGISTIC and solver == NEWTON
    if use_newton and training.encoders[NO_FOLD].width > MAX_NEWTON_WIDTH:
        raise ValueError(
            f"A model of over {MAX_NEWTON_WIDTH} slots needs the solver {QUASI_NEWTON!r}."
        )
    return use_newton


def _fit_logistic_weights(
    training: TrainingSet, fit_ids: list[int], grid: list[dict]
) -> dict[int, list[np.ndarray]]:
    problems = [
        logistic.Problem(fit, training.encoders[fit].width, **settings)
        for fit in fit_ids
        for settings in grid
    ]
    weights = iter(logistic.solve(training.rows.where(~F.col("held_out")), problems))
    return {fit: [next(weights) for _ in grid] for fit in fit_ids}


def _vectors(training: TrainingSet, family: str, fit: int) -> DataFrame:
    """Return a fit's rows as MLlib vectors, in a fixed order so that a retried task draws the same bootstrap sample."""
    encoded_df = training.encoded(fit)
    min_rows = MIN_ROWS_PER_BOOSTING_TASK if family == BOOSTED else MIN_ROWS_PER_TASK
    sorted_df = encoded_df.repartition(
        _get_task_count(training.sizes[fit], min_rows), "row_id"
    ).sortWithinPartitions("row_id")
    return materialize(
        with_vectors(sorted_df, training.encoders[fit]).select("label", "features")
    )


def _fit_with_mllib(
    training: TrainingSet,
    vectors: DataFrame,
    family: str,
    settings: dict,
    seed: int,
    fit: int,
) -> ChurnModel:
    encoder = training.encoders[fit]
    mllib_model = build_estimator(family, settings, seed, training.sizes[fit]).fit(
        vectors
    )
    if family == LOGISTIC:
        return ChurnModel(
            family,
            settings,
            encoder,
            np.append(mllib_model.coefficients.toArray(), mllib_model.intercept),
        )
    # Copying drops the training summary, which references the session and can break task serialization.
    return ChurnModel(family, settings, encoder, mllib_model.copy())


def _prepare_inputs(
    training: TrainingSet, family: str, fit: int
) -> DataFrame | BinnedRows:
    """Prepare a fit's rows for reuse across parameter sets. All folds and the final fit use the same format."""
    if family == LOGISTIC or training.sizes[NO_FOLD] <= MAX_MLLIB_TREE_ROWS:
        return _vectors(training, family, fit)
    return BinnedRows.of(
        training.encoded(fit),
        training.encoders[fit],
        math.ceil(training.sizes[fit] / ROWS_PER_BLOCK),
    )


def _fit(
    training: TrainingSet,
    inputs: DataFrame | BinnedRows,
    family: str,
    settings: dict,
    seed: int,
    fit: int,
) -> ChurnModel:
    if not isinstance(inputs, BinnedRows):
        return _fit_with_mllib(training, inputs, family, settings, seed, fit)
    fit_ensemble = ensembles.fit_boosted if family == BOOSTED else ensembles.fit_forest
    return ChurnModel(
        family, settings, training.encoders[fit], *fit_ensemble(inputs, settings, seed)
    )


def fit_model(
    training: TrainingSet,
    family: str,
    settings: dict | None = None,
    seed: int = SEED,
    solver: str = NEWTON,
) -> ChurnModel:
    """Fit a model on all rows with ``settings`` or the family's defaults. ``solver`` applies to logistic models."""
    settings = to_mllib_params(family, settings or build_param_grid(family)[0])
    if _uses_newton_solver(training, family, solver):
        weights = _fit_logistic_weights(training, [NO_FOLD], [settings])[NO_FOLD][0]
        return ChurnModel(family, settings, training.encoders[NO_FOLD], weights)
    return _fit(
        training,
        _prepare_inputs(training, family, NO_FOLD),
        family,
        settings,
        seed,
        NO_FOLD,
    )


def _compute_fold_aucs(
    scored: DataFrame, max_results: int
) -> dict[tuple[int, int], float]:
    counts_df = compute_threshold_counts(
        scored.withColumnsRenamed({"label": "y", "probability": "p"}),
        ["setting", "fit"],
    )
    rows = collect_bounded(
        counts_df.groupBy("setting", "fit").agg(roc_auc()).dropna(),
        max_results,
        "fold results",
    )
    return {(grid_index, fit): auc for grid_index, fit, auc in rows}


def _build_trials(
    family: str, grid: list[dict], aucs: dict[tuple[int, int], float]
) -> list[Trial]:
    """Build one trial per grid entry. ``aucs`` is keyed by (grid index, fold); duplicates use the first one's index."""
    effective_grid = [to_mllib_params(family, params) for params in grid]

    def build_trial(index: int) -> Trial:
        first_index = effective_grid.index(effective_grid[index])
        fold_aucs = [
            auc
            for (grid_index, _), auc in sorted(aucs.items())
            if grid_index == first_index
        ]
        return Trial(effective_grid[index], fold_aucs, grid[index], first_index < index)

    return [build_trial(index) for index in range(len(grid))]


def _tune_with_newton(training: TrainingSet, grid: list[dict]) -> TuningResult:
    weights = _fit_logistic_weights(training, list(training.encoders), grid)
    weights_by_fold = [
        [model_weights.tolist() for model_weights in weights[fit]]
        for fit in training.folds
    ]
    fold_weights = typed_literal(weights_by_fold, "array<array<array<double>>>")[
        F.col("fit")
    ]
    scored_df = training.rows.where("held_out").select(
        "fit",
        "label",
        F.posexplode(F.transform(fold_weights, logistic.probability)).alias(
            "setting", "probability"
        ),
    )
    trials = _build_trials(
        LOGISTIC, grid, _compute_fold_aucs(scored_df, len(grid) * len(training.folds))
    )
    best = select_best_trial(trials)
    final_weights = weights[NO_FOLD][trials.index(best)]
    return TuningResult(
        trials,
        best,
        ChurnModel(LOGISTIC, best.settings, training.encoders[NO_FOLD], final_weights),
    )


def _group_nested_params(family: str, grid: list[dict]) -> list[dict[int, dict]]:
    """Group the distinct effective parameter sets that differ only in tree count. Groups are keyed by grid index."""
    effective_grid = [to_mllib_params(family, params) for params in grid]
    groups = {}
    for settings in effective_grid:
        groups.setdefault(tuple((settings | {"trees": None}).items()), {})[
            effective_grid.index(settings)
        ] = settings
    return list(groups.values())


def cross_validate(
    training: TrainingSet,
    family: str,
    grid: list[dict],
    seed: int = SEED,
    ledger: ResultCache | None = None,
) -> list[Trial]:
    """Evaluate every parameter set in ``grid`` on every fold. If given, ``ledger`` caches results to avoid refitting.

    Each fold is prepared once. Ensembles that differ only in tree count are scored by truncating the largest one.
    """
    _require_both_labels(training)
    spark = training.stored.sparkSession
    inputs = run_concurrently(
        spark,
        *(partial(_prepare_inputs, training, family, fit) for fit in training.folds),
    )

    def fit_and_score(
        param_group: dict[int, dict], fit: int
    ) -> dict[tuple[int, int], float]:
        held_out_df = training.encoded(fit, held_out=True)
        largest = max(
            param_group.values(), key=lambda settings: settings.get("trees", 0)
        )
        full_model = _fit(training, inputs[fit], family, largest, seed, fit)
        models = {
            index: (
                full_model
                if params == largest
                else full_model.first_trees(params["trees"])
            )
            for index, params in param_group.items()
        }
        scored_dfs = (
            model.score_encoded(held_out_df).withColumn("setting", F.lit(index))
            for index, model in models.items()
        )
        return _compute_fold_aucs(
            reduce(DataFrame.unionByName, scored_dfs), len(param_group)
        )

    def fit_and_score_cached(
        param_group: dict[int, dict], fit: int
    ) -> dict[tuple[int, int], float]:
        cache_keys = {
            (index, fit): {"model_type": family, "fold": fit, **params}
            for index, params in param_group.items()
        }
        records = {key: ledger.find(cache_key) for key, cache_key in cache_keys.items()}
        if not all(records.values()):
            aucs = fit_and_score(param_group, fit)
            records = {
                key: records[key] or ledger.record(cache_key, roc_auc=aucs.get(key))
                for key, cache_key in cache_keys.items()
            }
        return {
            key: record["roc_auc"]
            for key, record in records.items()
            if record["roc_auc"] is not None
        }

    evaluate = fit_and_score_cached if ledger else fit_and_score
    jobs = (
        partial(evaluate, param_group, fit)
        for param_group in _group_nested_params(family, grid)
        for fit in training.folds
    )
    return _build_trials(
        family,
        grid,
        {
            key: auc
            for result in run_concurrently(spark, *jobs)
            for key, auc in result.items()
        },
    )


def tune(
    training: TrainingSet,
    family: str,
    grid: list[dict],
    seed: int = SEED,
    solver: str = NEWTON,
) -> TuningResult:
    """Cross-validate every parameter set in ``grid`` by ROC AUC and refit the best. Ties go to the first."""
    if _uses_newton_solver(training, family, solver):
        return _tune_with_newton(training, grid)
    # With a single parameter set, the final fit can run concurrently with cross-validation.
    model, trials = run_concurrently(
        training.stored.sparkSession,
        lambda: (
            fit_model(training, family, grid[0], seed, solver)
            if len(grid) == 1
            else None
        ),
        lambda: cross_validate(training, family, grid, seed),
    )
    best = select_best_trial(trials)
    return TuningResult(
        trials, best, model or fit_model(training, family, best.settings, seed, solver)
    )
