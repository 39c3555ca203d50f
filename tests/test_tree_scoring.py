"""Tests for the training and scoring jobs using tree models fitted on binned features."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from siftmill.operators.churn import models
from siftmill.operators.churn import training as fitting
from siftmill.operators.churn.model_store import ModelStore
from siftmill.operators.churn.splitting import filter_splits, split
from siftmill.operators.churn.tree_walk import ROWS_PER_TRAVERSAL
from siftmill.plans.churn import monitoring, serving, training
from siftmill.plans.churn.inputs import read_customers, read_labelled_customers
from siftmill.plans.churn.training_run import TrainingSettings
from siftmill.runtime import materialize
from siftmill.sources.outputs import load
from tests.support import collect_by_key, rows

SMALL_FOREST = TrainingSettings(grid={"trees": [20], "max_depth": [6]}, folds=2)


@pytest.fixture(autouse=True)
def binned_rows_only(monkeypatch):
    monkeypatch.setattr(fitting, "MAX_MLLIB_TREE_ROWS", 0)
    monkeypatch.setattr(fitting, "_vectors", None)


def test_binned_forest_saved_scores_match_reloaded_model(spark, data, output):
    results = rows(
        training.train_churn_model(spark, data, output=output, settings=SMALL_FOREST)
    )
    [run_dir] = Path(output, "runs").iterdir()
    saved_scores = collect_by_key(load(spark, f"{run_dir}/scores"), "row_id", "p")
    reloaded_scores = collect_by_key(
        ModelStore(spark, output).load().score(read_customers(spark, data)),
        "row_id",
        "probability",
    )
    assert saved_scores.items() <= reloaded_scores.items() and len(saved_scores) == sum(
        row["n"] for row in results
    )
    assert min(row["roc_auc"] for row in results) >= 0.78


def test_binned_forest_is_released_and_serves_requests(spark, data):
    release_scores = (
        serving.release_model(spark, data, settings=SMALL_FOREST)
        .toPandas()
        .set_index("record_id")
    )
    baseline_scores = (
        serving.score_requests(spark, data).toPandas().set_index("record_id")
    )
    assert (
        release_scores.promoted.all()
        and (release_scores.model_version == release_scores.new_version).all()
    )
    assert (
        len(release_scores) == len(baseline_scores)
        and release_scores.probability.corr(baseline_scores.probability) >= 0.85
    )


def test_reloaded_forest_batch_scores_match_mllib_exactly(
    spark, data, output, monkeypatch
):
    training_set = fitting.TrainingSet.of(read_labelled_customers(spark, data))
    store = ModelStore(spark, output)
    customers_df = read_customers(spark, data)
    store.save(fitting.fit_model(training_set, models.FOREST, SMALL_FOREST.to_try()[0]))
    reloaded_model = store.load()
    mllib_scores = collect_by_key(
        replace(reloaded_model, probability=None).score(customers_df),
        "row_id",
        "probability",
    )
    monkeypatch.setattr(models, "with_vectors", None)
    assert (
        collect_by_key(reloaded_model.score(customers_df), "row_id", "probability")
        == mllib_scores
    )
    assert reloaded_model.score(customers_df.where("row_id % 2 = 2")).collect() == []
    # Give a single task more rows than fit in one tree traversal batch.
    copy_index = F.explode(
        F.sequence(F.lit(0), F.lit(ROWS_PER_TRAVERSAL // len(mllib_scores)))
    )
    replicated_scores_df = reloaded_model.score(
        customers_df.coalesce(1).withColumn("copy", copy_index)
    ).select("row_id", "probability")
    assert sorted(replicated_scores_df.distinct().collect()) == sorted(
        mllib_scores.items()
    )


def test_binned_forest_feature_importance(spark, data):
    forest_rows = rows(
        training.feature_importance(spark, data).where("model_type = 'random_forest'"),
        "rank",
    )
    assert (
        sum(row["importance"] for row in forest_rows) == pytest.approx(1)
        and forest_rows[-1]["importance"] >= 0
    )
    assert {"tenure", "contract=Month-to-month"} <= {
        row["feature"] for row in forest_rows[:5]
    }


def test_drift_triggers_binned_forest_retraining(spark, data):
    [result] = rows(monitoring.retrain_on_drift(spark, data, settings=SMALL_FOREST))
    assert (
        result["retrained"]
        and result["new_stage"] == "None"
        and result["roc_auc"] >= 0.78
    )


def test_retraining_materializes_training_rows_once_for_all_folds(
    spark, data, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(fitting, "materialize", materialize_spy)
    settings = TrainingSettings(grid={"trees": [2], "max_depth": [2]}, folds=2)
    assert monitoring.retrain_on_drift(spark, data, settings=settings).first().retrained
    assert [df.count() for df in materialized_dfs] == [
        filter_splits(split(read_customers(spark, data)), "train").count()
    ]


def test_binned_boosting_completes_all_rounds_and_generalizes(spark, data, output):
    scores = training.fit_boosted_trees(spark, data, output=output).toPandas()
    assert ModelStore(spark, output).load().predictor.treeWeights == [1.0] + [0.1] * 99
    for _, split_scores in scores.groupby("split_name"):
        negative_scores, positive_scores = (
            split_scores.probability[split_scores.label == label].to_numpy()
            for label in (0, 1)
        )
        assert (positive_scores[:, None] > negative_scores).mean() >= 0.75


def test_boosted_tree_batch_scores_match_mllib_before_and_after_reload(
    spark, data, output, monkeypatch
):
    training_set = fitting.TrainingSet.of(read_labelled_customers(spark, data))
    [params] = models.build_param_grid(models.BOOSTED, {"trees": [5], "max_depth": [4]})
    store = ModelStore(spark, output)
    customers_df = read_customers(spark, data)
    store.save(fitted_model := fitting.fit_model(training_set, models.BOOSTED, params))
    mllib_scores = collect_by_key(
        replace(fitted_model, probability=None).score(customers_df),
        "row_id",
        "probability",
    )
    monkeypatch.setattr(models, "with_vectors", None)
    fitted_scores, reloaded_scores = (
        collect_by_key(model.score(customers_df), "row_id", "probability")
        for model in (fitted_model, store.load())
    )
    assert (
        fitted_scores
        == reloaded_scores
        == pytest.approx(mllib_scores, rel=0, abs=1e-14)
    )
