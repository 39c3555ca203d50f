"""Model fitting: optimality conditions, held-out quality, saved artifacts and retraining."""

import json
from pathlib import Path

import numpy as np
import pytest

from siftmill.operators.churn import training as fitting
from siftmill.operators.churn.ledger import ResultCache
from siftmill.operators.churn.model_store import ModelStore
from siftmill.operators.churn.models import (
    BOOSTED,
    FOREST,
    FULL_PARAM_GRIDS,
    LOGISTIC,
    to_mllib_params,
    build_param_grid,
)
from siftmill.operators.churn.splitting import split
from siftmill.operators.churn.training import TrainingSet, fit_model
from siftmill.plans.churn import serving, training
from siftmill.plans.churn.inputs import (
    ModelSelector,
    read_customers,
    read_labelled_customers,
)
from siftmill.plans.churn.training_run import TrainingSettings
from siftmill.sources.checksums import ChecksumMismatch
from siftmill.sources.outputs import load
from tests.support import collect_by_key, rows, run_reference_query, read_table_rows


def auc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def reference_design_matrix(data):
    """Return IDs, features and labels of the labelled rows, encoded by the reference SQL rather than the library."""
    labels = {
        row["row_id"]: row["label"]
        for row in run_reference_query(data, "prepare_subscribers")
    }
    encoded_rows = [
        row
        for row in run_reference_query(data, "encode_features")
        if labels[row["row_id"]] is not None
    ]
    features = np.zeros((len(encoded_rows), encoded_rows[0]["width"] + 1))
    for feature_vector, row in zip(features, encoded_rows, strict=True):
        feature_vector[:4] = list(row.values())[1:5]
        feature_vector[[*map(int, row["active_slots"].split(",")), -1]] = 1
    return (
        [row["row_id"] for row in encoded_rows],
        features,
        np.array([labels[row["row_id"]] for row in encoded_rows]),
    )


def test_logistic_fit_minimizes_loss(spark, any_data, output):
    scores = collect_by_key(
        training.fit_logistic(spark, any_data, output=output), "row_id", "probability"
    )
    row_ids, features, labels = reference_design_matrix(any_data)
    weights = ModelStore(spark, output).load().predictor
    probabilities = 1 / (1 + np.exp(-features @ weights))
    assert (
        np.abs((probabilities - labels) @ features + np.append(weights[:-1], 0)).max()
        < 1e-4
    )
    assert np.allclose([scores[row_id] for row_id in row_ids], probabilities)
    assert len(scores) == len(read_table_rows(any_data, "subscribers"))


@pytest.mark.parametrize("c", [0.05, 100.0])
def test_lasso_fit_minimizes_loss(spark, data, c):
    weights = fit_model(
        TrainingSet.of(read_labelled_customers(spark, data)),
        LOGISTIC,
        {"penalty": "l1", "c": c},
    ).predictor
    _, features, labels = reference_design_matrix(data)
    *gradients, intercept_gradient = (
        c * (1 / (1 + np.exp(-features @ weights)) - labels) @ features
    )
    assert (
        abs(intercept_gradient) < 1e-3
        and np.abs(gradients).max() < 1.001
        and (weights == 0).any()
    )
    assert np.allclose(
        gradients * np.abs(np.sign(weights[:-1])), -np.sign(weights[:-1]), atol=1e-3
    )


def test_solvers_agree_and_feature_count_does_not_switch_solver(
    spark, small_data, monkeypatch
):
    training_set = TrainingSet.of(read_labelled_customers(spark, small_data))
    newton_weights = fit_model(training_set, LOGISTIC).predictor
    monkeypatch.setattr(fitting.logistic, "MAX_COLLECTED_BYTES", 0)
    assert np.allclose(fit_model(training_set, LOGISTIC).predictor, newton_weights)
    monkeypatch.setattr(fitting, "MAX_NEWTON_WIDTH", 0)
    assert np.allclose(
        fit_model(training_set, LOGISTIC, solver="lbfgs").predictor,
        newton_weights,
        atol=0.01,
    )
    with pytest.raises(ValueError, match="lbfgs"):
        fit_model(training_set, LOGISTIC)


def test_newton_solver_caps_partitions_per_task(spark, small_data, monkeypatch):
    training_set = TrainingSet.of(read_labelled_customers(spark, small_data))
    solver = fitting.logistic
    model = fit_model(training_set, LOGISTIC)
    original_one_pass = solver._one_pass
    task_counts = set()

    def one_pass_spy(encoded, num_tasks, problems):
        task_counts.add(num_tasks)
        return original_one_pass(encoded, num_tasks, problems)

    monkeypatch.setattr(solver, "_one_pass", one_pass_spy)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    [weights] = solver.solve(
        training_set.rows.repartition(12),
        [solver.Problem(fitting.NO_FOLD, model.encoder.width)],
    )
    assert task_counts == {6} and np.allclose(weights, model.predictor)


def test_seeded_forest_is_deterministic_across_core_counts(spark, data, monkeypatch):
    monkeypatch.setattr(fitting, "MIN_ROWS_PER_TASK", 500)

    def fit_and_score(num_cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
        labelled_df = read_labelled_customers(spark, data).repartition(num_cores)
        forest = fit_model(
            TrainingSet.of(labelled_df),
            FOREST,
            build_param_grid(FOREST, {"trees": [3], "max_depth": [4]})[0],
        )
        return collect_by_key(forest.score(labelled_df), "row_id", "probability")

    assert fit_and_score(2) == fit_and_score(5)


@pytest.mark.parametrize("family", [FOREST, BOOSTED])
def test_truncated_ensemble_is_a_standalone_model(spark, small_data, family):
    labelled_df = read_labelled_customers(spark, small_data)
    training_set = TrainingSet.of(labelled_df)
    grid = build_param_grid(family, {"trees": [2, 4], "max_depth": [2]})
    small_model, large_model = (
        fit_model(training_set, family, params) for params in grid
    )
    truncated_model = large_model.first_trees(2)
    truncated_trees, all_trees = (
        [tree.toDebugString for tree in model.predictor.trees]
        for model in (truncated_model, large_model)
    )
    assert truncated_trees == all_trees[:2]
    probabilities = [
        collect_by_key(model.score(labelled_df), "row_id", "probability")
        for model in (truncated_model, small_model, large_model)
    ]
    assert (
        truncated_model.settings == small_model.settings
        and probabilities[0] != probabilities[2]
    )
    assert family == FOREST or probabilities[0] == probabilities[1]


def test_single_class_input_produces_no_logistic_model(spark, tables):
    data = tables.add(
        "subscribers", [{"row_id": i, "churn": "No", "tenure": i} for i in range(5)]
    )
    assert training.fit_logistic(spark, data).isEmpty()


def test_logistic_grid_search(spark, data, output):
    trials = rows(training.grid_search_logistic(spark, data, output=output))
    [best_trial] = [trial for trial in trials if trial["is_best"]]
    assert (
        len(trials) == 10
        and best_trial["mean_auc"] == max(trial["mean_auc"] for trial in trials) >= 0.8
    )
    params = ModelStore(spark, output).load().settings
    assert params == {"c": best_trial["c"], "penalty": best_trial["penalty"]}
    train_df = split(read_customers(spark, data)).where("split_name = 'train'")
    aucs = []
    for fold in range(5):
        model = fit_model(
            TrainingSet.of(train_df.where(train_df.fold != fold)), LOGISTIC, params
        )
        aucs.append(
            auc(
                *model.score(train_df.where(train_df.fold == fold))
                .select("label", "probability")
                .toArrow()
            )
        )
    assert (best_trial["mean_auc"], best_trial["std_auc"]) == pytest.approx(
        (np.mean(aucs), np.std(aucs)), abs=1e-5
    )


def test_training_end_to_end(spark, data, output):
    results = collect_by_key(
        training.train_churn_model(spark, data, output=output, register=True),
        "split_name",
    )
    [run_dir] = Path(output, "runs").iterdir()
    scores = load(spark, f"{run_dir}/scores").toPandas()
    for split_name, result in results.items():
        y, p = (
            scores[scores.split_name == split_name][column].to_numpy()
            for column in "yp"
        )
        assert (
            result["roc_auc"] == pytest.approx(auc(y, p)) and result["roc_auc"] >= 0.78
        )
        assert (result["n"], result["tp"]) == (
            len(y),
            y[p >= result["threshold"]].sum(),
        )
        if split_name == "validation":
            best_threshold = max(
                sorted(set(p)),
                key=lambda threshold, y=y, p=p: 2
                * y[p >= threshold].sum()
                / ((p >= threshold).sum() + y.sum()),
            )
            assert (result["threshold"], results["test"]["threshold"]) == (
                0.5,
                best_threshold,
            )

    metadata = json.loads((run_dir / "metadata.json").read_text())
    store = ModelStore(spark, output)
    assert (
        metadata["checksum"] == store.manifest()["checksum"]
        and len(metadata["thresholds"]) == 6
    )
    assert (
        metadata["baseline"]["target"][0]["n_samples"] + len(scores)
        == read_labelled_customers(spark, data).count()
    )

    version = 1 + max(
        row["model_version"]
        for row in read_table_rows(data, "model_versions")
        if row["model_name"] == "churn_model"
    )
    serving.registry_promote(
        spark, data, output=output, version=version, stage="Production"
    )
    predictions = collect_by_key(
        serving.score_subscribers(spark, data, model=ModelSelector(registry=output)),
        "row_id",
    )
    assert [predictions[row_id]["probability"] for row_id in scores.row_id] == list(
        scores.p
    )
    assert {row["model_version"] for row in predictions.values()} == {version}

    Path(store.path(run_dir.name), "added.txt").write_text("made-up tampering")
    with pytest.raises(ChecksumMismatch):
        store.load()


def test_training_from_arff_exports(spark, data):
    settings = TrainingSettings(
        LOGISTIC, grid={"c": [0.1, 1.0]}, folds=3, from_arff=True
    )
    assert all(
        row["roc_auc"] > 0.7
        for row in rows(training.train_churn_model(spark, data, settings=settings))
    )
    with pytest.raises(ValueError, match="Unknown model type"):
        training.train_churn_model(spark, data, settings=TrainingSettings("guesswork"))


def test_boosted_trees_generalize(spark, data):
    scores = training.fit_boosted_trees(spark, data).toPandas()
    assert scores.probability.between(0, 1).all()
    for split_name in ("validation", "test"):
        assert (
            auc(
                *(
                    scores[scores.split_name == split_name][column]
                    for column in ("label", "probability")
                )
            )
            >= 0.75
        )


def test_comparison_continues_when_one_model_family_fails(spark, small_data, output):
    grids = {FOREST: {"trees": [5]}, BOOSTED: {"max_depth": [99]}}
    results = collect_by_key(
        training.compare_model_families(spark, small_data, output=output, grids=grids),
        "model_type",
    )
    assert [results[family]["status"] for family in (FOREST, BOOSTED, LOGISTIC)] == [
        "ok",
        "failed",
        "ok",
    ]
    assert results[BOOSTED]["roc_auc"] is None
    for flag, metric, sign in (
        ("best_auc", "roc_auc", 1),
        ("best_f1", "f1", 1),
        ("fastest", "seconds", -1),
    ):
        [best_result] = [row for row in results.values() if row[flag]]
        assert all(
            sign * best_result[metric] >= sign * results[family][metric]
            for family in (FOREST, LOGISTIC)
        )
    assert "random_forest" in Path(output, "model_comparison.md").read_text()


def test_every_model_family_meets_minimum_auc(spark, data, output):
    grids = {
        FOREST: {"trees": [10, 20], "max_depth": [6]},
        BOOSTED: {"trees": [8], "max_depth": [3]},
    }
    results = rows(
        training.compare_model_families(spark, data, output=output, grids=grids)
    )
    assert len(results) == 3 and all(
        row["status"] == "ok" and row["roc_auc"] >= 0.75 for row in results
    )
    saved_result = collect_by_key(
        load(spark, f"{output}/model_comparison"), "model_type"
    )[FOREST]
    assert (saved_result["combinations"], saved_result["seconds_per_combination"]) == (
        2,
        saved_result["seconds"] / 2,
    )
    assert "combinations" not in results[0]


def test_release_promotes_new_model_only_if_min_auc_is_met(spark, data, output):
    def release(min_auc):
        settings = TrainingSettings(LOGISTIC)
        released_df = serving.release_model(
            spark, data, output=output, settings=settings, min_auc=min_auc
        )
        return collect_by_key(released_df, "record_id")

    baseline = collect_by_key(serving.score_requests(spark, data), "record_id")
    not_promoted = release(0.99)
    promoted = release(0.8)
    assert all(
        not_promoted[key].items() >= row.items() and not not_promoted[key]["promoted"]
        for key, row in baseline.items()
    )
    assert promoted.keys() == not_promoted.keys() == baseline.keys()
    assert (
        np.corrcoef(
            [
                [results[key]["probability"] for key in baseline]
                for results in (baseline, promoted)
            ]
        )[0, 1]
        >= 0.85
    )
    version = next(iter(not_promoted.values()))["new_version"] + 1
    for row in promoted.values():
        assert (row["model_version"], row["new_version"], row["promoted"]) == (
            version,
            version,
            True,
        )
        assert (row["prediction"] == "Yes") == (
            row["probability"] >= row["threshold"]
        ) and row["threshold"] != 0.5
    latest_df = serving.registry_latest(spark, data, registry=output)
    [production_entry] = rows(
        latest_df.where("model_name = 'churn_model' AND stage = 'Production'")
    )
    assert (production_entry["versions"], production_entry["model_version"]) == (
        1,
        version,
    )
    path_selector = ModelSelector(
        model_path=ModelStore(spark, output).path(production_entry["run_id"])
    )
    path_predictions = collect_by_key(
        serving.score_requests(spark, data, model=path_selector),
        "record_id",
        "prediction",
    )
    assert path_predictions == {key: row["prediction"] for key, row in promoted.items()}


def test_full_param_grids_vary_last_parameter_fastest():
    forest_grid, boosted_grid, logistic_grid = (
        build_param_grid(family, FULL_PARAM_GRIDS[family])
        for family in (FOREST, BOOSTED, LOGISTIC)
    )
    assert [len(forest_grid), len(boosted_grid), len(logistic_grid)] == [81, 72, 10]
    assert forest_grid[55] == {
        "trees": 200,
        "max_depth": None,
        "min_split": 2,
        "min_leaf": 1,
    }
    assert boosted_grid[1] == {
        "trees": 100,
        "max_depth": 3,
        "learning_rate": 0.01,
        "row_share": 1.0,
        "feature_share": 0.8,
    }


def test_tree_grid_search_resumes_without_refitting(
    spark, small_data, output, monkeypatch
):
    grids = {
        FOREST: {
            "max_depth": [None],
            "min_leaf": [4],
            "min_split": [2, 5],
            "trees": [1, 20],
        },
        BOOSTED: {"trees": [3], "max_depth": [2], "feature_share": [0.8, 1.0]},
    }
    original_fit = fitting._fit_with_mllib
    fit_calls = []
    failing_folds = [3]

    def fit_spy(*args):
        if args[-1] in failing_folds:
            raise InterruptedError
        fit_calls.append(
            (
                spark.sparkContext.getLocalProperty("spark.scheduler.pool"),
                json.dumps(args[3:]),
            )
        )
        return original_fit(*args)

    def run_grid_search(**kwargs):
        return rows(
            training.grid_search_trees(
                spark, small_data, output=output, grids=grids, **kwargs
            ),
            "setting_no",
        )

    monkeypatch.setattr(fitting, "_fit_with_mllib", fit_spy)
    with pytest.raises(InterruptedError):
        run_grid_search(model_types=[BOOSTED])
    assert fit_calls and failing_folds.pop()
    trials = run_grid_search()
    assert run_grid_search(model_types=[FOREST]) == [
        trial for trial in trials if trial["model_type"] == FOREST
    ]
    assert len(fit_calls) == len(set(fit_calls)) == 3 * 5 + 2 and {
        pool for pool, _ in fit_calls
    } == {FOREST, BOOSTED}
    for family in grids:
        family_trials, grid = [
            trial for trial in trials if trial["model_type"] == family
        ], build_param_grid(family, grids[family])
        best_trial = max(family_trials, key=lambda trial: trial["mean_auc"])
        assert all(
            params.items() <= trial.items()
            for params, trial in zip(grid, family_trials, strict=True)
        )
        assert (
            [trial for trial in family_trials if trial["is_best"]]
            == [trial for trial in family_trials if trial["validation_auc"]]
            == [best_trial]
        )
        assert ModelStore(
            spark, f"{output}/{family}"
        ).load().settings == to_mllib_params(family, grid[best_trial["setting_no"] - 1])
    forest_aucs = [
        trial["mean_auc"] for trial in trials if trial["model_type"] == FOREST
    ]
    assert forest_aucs[:2] == forest_aucs[2:]


def test_result_cache_misses_when_data_or_seed_changes(spark, output):
    ResultCache(output, spark.range(5), 1).record({"fold": 0}, roc_auc=0.8)
    cached_results = [
        ResultCache(output, spark.range(size), seed).find({"fold": 0})
        for size, seed in ((5, 1), (6, 1), (5, 2))
    ]
    assert cached_results == [{"fold": 0, "roc_auc": 0.8}, {}, {}]


def test_feature_importance(spark, data):
    ranked_rows = rows(training.feature_importance(spark, data), "model_type", "rank")
    logistic_rows, forest_rows = (
        [row for row in ranked_rows if row["model_type"] == family]
        for family in (LOGISTIC, FOREST)
    )
    assert (
        len(logistic_rows)
        == len(forest_rows)
        == run_reference_query(data, "encode_features")[0]["width"]
    )
    assert forest_rows == sorted(
        forest_rows, key=lambda row: (-row["importance"], row["feature"])
    )
    assert sum(row["importance"] for row in forest_rows) == pytest.approx(1)
    assert {"tenure", "contract=Month-to-month"} <= {
        row["feature"] for row in forest_rows[:5]
    }
