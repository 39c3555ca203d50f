"""Test tree ensembles on binned rows: MLlib parity, determinism across core counts and use in training jobs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from siftmill.operators.churn import ensembles
from siftmill.operators.churn import training as fitting
from siftmill.operators.churn.binning import BinnedRows
from siftmill.operators.churn.customers import prepare
from siftmill.operators.churn.encoding import NO_FOLD
from siftmill.operators.churn.models import (
    BOOSTED,
    FOREST,
    ChurnModel,
    build_estimator,
    build_param_grid,
)
from siftmill.operators.churn.training import TrainingSet, tune


def make_synthetic_customers(spark, num_rows, methods=3):
    def hash_bucket(salt, num_buckets):
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(num_buckets))

    risk = (
        70
        - 2 * hash_bucket(1, 20)
        - 15 * hash_bucket(3, 3)
        + hash_bucket(2, 10**9) / 5e7
        + 60 * (hash_bucket(4, methods) == 99).cast("int")
    )
    raw_df = spark.range(num_rows).select(
        F.col("id").alias("row_id"),
        hash_bucket(0, 2).cast("int").alias("fold"),
        F.when(hash_bucket(6, 50) > 0, hash_bucket(1, 20)).alias("tenure"),
        (hash_bucket(2, 10**9) / 1e7).alias("monthly_charges"),
        hash_bucket(3, 3).cast("string").alias("contract"),
        hash_bucket(4, methods).cast("string").alias("payment_method"),
        F.when(hash_bucket(5, 100) < risk, "Yes").otherwise("No").alias("churn"),
    )
    return prepare(raw_df)


@pytest.fixture(scope="module")
def prepared(spark):
    """Return a training set small enough for MLlib to bin without sampling, with more categories than fit in a byte."""
    return TrainingSet.of(make_synthetic_customers(spark, 8000, methods=300))


@pytest.fixture(scope="module")
def binned(prepared):
    return BinnedRows.of(prepared.rows, prepared.encoders[NO_FOLD], 3)


def predict_probabilities(prepared, family, predictor):
    scored_df = ChurnModel(
        family, {}, prepared.encoders[NO_FOLD], predictor
    ).score_encoded(prepared.rows)
    return (
        scored_df.select("row_id", "probability")
        .toArrow()
        .sort_by("row_id")["probability"]
        .to_numpy()
    )


def assert_same_model(prepared, family, actual, expected):
    assert predict_probabilities(prepared, family, actual) == pytest.approx(
        predict_probabilities(prepared, family, expected), abs=1e-6
    )
    assert actual.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray(), abs=1e-6
    )
    assert actual.totalNumNodes == expected.totalNumNodes


def test_boosted_trees_match_mllib(prepared, binned, monkeypatch):
    monkeypatch.setattr(ensembles, "ROUNDS_PER_CHECKPOINT", 2)
    [params] = build_param_grid(BOOSTED, {"trees": [5], "max_depth": [3]})
    expected = build_estimator(BOOSTED, params, 1, 8000).fit(
        fitting._vectors(prepared, BOOSTED, NO_FOLD)
    )
    assert_same_model(
        prepared, BOOSTED, ensembles.fit_boosted(binned, params, 1).model, expected
    )


def test_single_tree_forest_matches_mllib_without_bootstrap(
    prepared, binned, monkeypatch
):
    monkeypatch.setattr(
        ensembles, "_bootstrap_counts", lambda: np.ones(ensembles.DRAW_RANGE, np.uint8)
    )
    monkeypatch.setattr(ensembles, "NODES_PER_PASS", 7)
    [params] = build_param_grid(
        FOREST, {"trees": [1], "max_depth": [5], "min_leaf": [4]}
    )
    estimator = build_estimator(FOREST, params, 1, 8000).setBootstrap(False)
    expected = estimator.fit(fitting._vectors(prepared, FOREST, NO_FOLD)).copy()
    assert_same_model(
        prepared, FOREST, ensembles.fit_forest(binned, params, 1).model, expected
    )


def test_bootstrap_counts_follow_poisson_distribution():
    counts = ensembles._bootstrap_counts()
    assert (counts.mean(), counts.var(), (counts == 0).mean()) == pytest.approx(
        (1, 1, np.exp(-1)), abs=1e-3
    )


@pytest.mark.parametrize("family", [FOREST, BOOSTED])
def test_sampling_depends_on_seed_not_parallelism(
    spark, prepared, binned, family, monkeypatch
):
    sampling_rates = (
        {"row_share": [0.8], "feature_share": [0.8]} if family == BOOSTED else {}
    )
    [params] = build_param_grid(
        family,
        {"trees": [2 if sampling_rates else 30], "max_depth": [2]} | sampling_rates,
    )
    fit_ensemble = ensembles.fit_boosted if family == BOOSTED else ensembles.fit_forest

    def fit_and_predict(parallelism, seed):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        return predict_probabilities(
            prepared, family, fit_ensemble(binned, params, seed).model
        ).tolist()

    assert fit_and_predict(1, 1) == fit_and_predict(3, 1) != fit_and_predict(3, 2)


def test_cross_validates_large_dataset_without_mllib_feature_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(fitting, "_vectors", None)
    training_set = TrainingSet.of(make_synthetic_customers(spark, 60_000), folds=2)
    for family, num_trees in ((FOREST, 10), (BOOSTED, 2)):
        tuning_result = tune(
            training_set,
            family,
            build_param_grid(family, {"trees": [num_trees], "max_depth": [3]}),
        )
        assert len(tuning_result.best.aucs) == 2 and min(tuning_result.best.aucs) > 0.65
        assert len(tuning_result.model.predictor.trees) == num_trees


def test_training_rows_are_stored_once_and_match_per_fold_encoding(spark):
    # Synthetic data: each fold has a different contract mode, and one contract value occurs in only one fold.
    contract_col = F.when(F.col("row_id") == 1, "rare").when(
        F.col("row_id") % 7 > 0, F.col("fold").cast("string")
    )
    customers_df = make_synthetic_customers(spark, 300).withColumn(
        "contract", contract_col
    )
    training_set = TrainingSet.of(customers_df, folds=2)
    assert training_set.stored.count() == 300
    for fold, encoder in training_set.encoders.items():
        for held_out in (False, True):
            expected_df = encoder.encode(
                customers_df.where(
                    F.col("fold") == fold if held_out else F.col("fold") != fold
                )
            )
            actual_df = training_set.encoded(fold, held_out).drop("fit")
            assert sorted(actual_df.collect()) == sorted(
                expected_df.select(actual_df.columns).collect()
            )


def test_histogram_passes_below_root_aggregate_at_most_half_the_rows(binned):
    blocks = binned.blocks().collect()
    config = ensembles._Growth(
        binned.slots, binned.width, binned.width, max_depth=4, min_leaf=1, seed=1
    )
    tree, parent_sums, rows_per_pass = ensembles._create_root(), 0, []
    while tree["open"].any():
        rows_per_pass.append(
            sum(
                len(
                    ensembles._select_histogram_rows(
                        tree, block, ensembles._make_split_bitset_lookup(block), True
                    )[0]
                )
                for block in blocks
            )
        )
        sums = sum(
            ensembles._residual_sums(config, 1, 0, tree, (block, 0, block.labels))
            for block in blocks
        )
        tree, parent_sums = config.grow(0, tree, sums, parent_sums)
    assert (
        len(rows_per_pass) == 4
        and rows_per_pass[0] == 8000
        and max(rows_per_pass[1:]) <= 4000
    )


def test_trees_exceeding_bitset_depth_assign_rows_to_correct_leaves(
    prepared, binned, monkeypatch
):
    monkeypatch.setattr(
        ensembles, "_bootstrap_counts", lambda: np.ones(ensembles.DRAW_RANGE, np.uint8)
    )
    [params] = build_param_grid(FOREST, {"trees": [3], "max_depth": [13]})
    model, probability = ensembles.fit_forest(binned, params, 1)
    predictions = (
        prepared.rows.select("row_id", "label", probability.alias("p"))
        .toArrow()
        .sort_by("row_id")
    )
    assert max(tree.depth for tree in model.trees) > ensembles.BITSET_DEPTH + 1
    assert (
        predictions["p"].to_pylist()
        == predict_probabilities(prepared, FOREST, model).tolist()
    )
    assert predictions["p"].to_numpy().sum() == pytest.approx(
        predictions["label"].to_numpy().sum(), abs=1e-6
    )
