"""Detect numeric, categorical and prediction drift between batches of records and the baseline.

A batch is a group of records with the same ``keys``. Each batch is first reduced to a profile by partial
aggregation, so the cost of the checks does not depend on its size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftmill.functions.columns import case_when
from siftmill.operators.churn.baseline import unpivot_numeric_features
from siftmill.operators.churn.customers import CATEGORICAL_FEATURES, FEATURES
from siftmill.operators.churn.metrics import DEFAULT_THRESHOLD
from siftmill.operators.churn.lattice_paths import ks_exact_p_value
from siftmill.operators.groups import look_up, with_running_totals
from siftmill.runtime import (
    broadcast_if_small,
    run_concurrently,
    materialize,
    shuffle_partition_count,
)

MISSING_CATEGORY_SHARE = 0.0001
PSI_BANDS = {"stable": 0.1, "moderate_drift": 0.25}
MIN_BATCH_RECORDS, MAX_BATCH_RECORDS = 100, 1000
EPSILON = 1e-10
KS_SERIES_TERMS = 100
KS_SERIES_MIN_DISTANCE = 0.1
MIN_P_VALUE = 1e-12
RELATIVE_CHANGE_REASON = "drift_detected_by_relative_change"


@dataclass(frozen=True)
class DriftThresholds:
    """Thresholds for flagging a change as drift.

    Changes are relative to the signed baseline, so a negative mean never drifts unless ``by_magnitude`` is set.
    """

    relative_change: float = 0.2
    psi: float = PSI_BANDS["moderate_drift"]
    rate_change: float = 0.1
    p_value: float = 0.05
    by_magnitude: bool = False


def profile_batches(
    records_df: DataFrame, keys: Sequence[str], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute moments per batch and numeric feature, and counts per batch, categorical feature and category.

    ``present`` is true if any record in the group contained the feature's key. It is read from the
    ``fields`` column of parsed records, and is always true for table rows.
    """
    is_parsed = "fields" in records_df.columns

    def build_feature_struct(feature: str) -> Column:
        numeric_value, category = (
            (F.lit(None), F.col(feature))
            if feature in CATEGORICAL_FEATURES
            else (F.col(feature), F.lit(None))
        )
        return F.struct(
            F.lit(feature).alias("feature"),
            (
                F.col(f"fields.{feature}").isNotNull() if is_parsed else F.lit(True)
            ).alias("present"),
            numeric_value.cast("double").alias("number"),
            category.cast("string").alias("category"),
        )

    return (
        records_df.select(
            *keys, F.inline(F.array(*map(build_feature_struct, features)))
        )
        .groupBy(*keys, "feature", "category")
        .agg(
            F.count("*").alias("records"),
            F.bool_or("present").alias("present"),
            F.count("number").alias("n"),
            F.avg("number").alias("current_mean"),
            F.stddev_samp("number").alias("current_std"),
        )
    )


def merge_profiles(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial profiles by pooling their counts and moments. ``keys`` must include feature and category."""
    n = F.col("n")
    mean = F.col("current_mean")
    window = Window.partitionBy(*keys)
    pooled_df = parts.withColumn(
        "pooled_mean", F.try_divide(F.sum(n * mean).over(window), F.sum(n).over(window))
    )
    within_sum_squares = F.coalesce((n - 1) * F.col("current_std") ** 2, F.lit(0.0))
    total_sum_squares = F.sum(
        within_sum_squares + n * (mean - F.col("pooled_mean")) ** 2
    )
    return pooled_df.groupBy(*keys).agg(
        F.sum("records").alias("records"),
        F.bool_or("present").alias("present"),
        F.sum(n).alias("n"),
        F.max("pooled_mean").alias("current_mean"),
        F.sqrt(F.try_divide(total_sum_squares, F.sum(n) - 1)).alias("current_std"),
    )


def compute_numeric_drift(
    profiles_df: DataFrame,
    keys: Sequence[str],
    moments_df: DataFrame,
    thresholds: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Compute the relative change from the baseline in each batch's means and standard deviations."""

    def relative_change(stat_name: str) -> Column:
        scale = F.abs(stat_name) if thresholds.by_magnitude else F.col(stat_name)
        return F.try_divide(
            F.abs(F.col(f"current_{stat_name}") - F.col(stat_name)), scale + EPSILON
        )

    drifted = F.coalesce(
        F.greatest(relative_change("mean"), relative_change("std"))
        > thresholds.relative_change,
        F.lit(False),
    )
    reason = case_when(
        [(F.col("n") == 0, "insufficient_data"), (drifted, RELATIVE_CHANGE_REASON)],
        "stable",
    )
    # Safe to broadcast: one row per numeric feature, regardless of data size.
    baseline_df = F.broadcast(moments_df.select("feature", "mean", "std"))
    return (
        profiles_df.where("present")
        .join(baseline_df, "feature")
        .select(
            *keys,
            "feature",
            "n",
            "current_mean",
            "current_std",
            relative_change("mean").alias("mean_change"),
            relative_change("std").alias("std_change"),
            drifted.alias("drifted"),
            reason.alias("reason"),
        )
    )


def compute_categorical_drift(
    profiles_df: DataFrame,
    keys: Sequence[str],
    shares_df: DataFrame,
    thresholds: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Compute the population stability index (PSI) per batch and feature: the sum of (a - e) ln(a / e) over categories.

    Baseline categories missing from a batch are never materialized as rows. The sum starts by assuming
    that all are missing, then corrects the term of each observed category. Since a = count / n, the sum
    is decomposed into aggregates that do not depend on n, which avoids a second pass.
    """
    share = F.col("share")
    term_if_absent = (MISSING_CATEGORY_SHARE - share) * F.log(
        MISSING_CATEGORY_SHARE / share
    )
    baseline_df = broadcast_if_small(
        shares_df.select("feature", F.array("category").alias("level"), share)
    )
    # Safe to broadcast: one row per categorical feature, regardless of data size.
    all_absent_df = baseline_df.groupBy("feature").agg(
        F.sum(term_if_absent).alias("all_absent")
    )

    count = F.col("records")
    expected = F.coalesce(share, F.lit(MISSING_CATEGORY_SHARE))
    log_ratio = F.log(count / expected)
    n = F.sum(count)
    observed_terms = (
        F.sum(count * log_ratio) / n
        - F.sum(expected * log_ratio)
        - (1 - F.sum(expected)) * F.log(n)
    )
    psi = F.greatest(
        F.col("correction") + F.coalesce("all_absent", F.lit(0.0)), F.lit(0.0)
    )
    reason = case_when(
        [(psi < bound, name) for name, bound in PSI_BANDS.items()], "significant_drift"
    )
    return (
        profiles_df.where(F.col("feature").isin(*CATEGORICAL_FEATURES))
        .withColumn("level", F.array("category"))
        .join(baseline_df, ["feature", "level"], "left")
        .groupBy(*keys, "feature")
        .agg(
            n.alias("n"),
            F.bool_or("present").alias("present"),
            (observed_terms - F.coalesce(F.sum(term_if_absent), F.lit(0.0))).alias(
                "correction"
            ),
        )
        .where("present")
        .join(F.broadcast(all_absent_df), "feature", "left")
        .select(
            *keys,
            "feature",
            "n",
            psi.alias("psi"),
            (psi >= thresholds.psi).alias("drifted"),
            reason.alias("reason"),
        )
    )


def compute_feature_drift(
    profiles_df: DataFrame,
    keys: Sequence[str],
    moments_df: DataFrame,
    shares_df: DataFrame,
    thresholds: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Return numeric and categorical drift in one schema. ``statistic`` is the larger relative change, or the PSI."""
    columns = (*keys, "feature", "records", "statistic", "drifted", "reason")
    numeric_df = compute_numeric_drift(
        profiles_df, [*keys, "records"], moments_df, thresholds
    )
    categorical_df = compute_categorical_drift(profiles_df, keys, shares_df, thresholds)
    return (
        numeric_df.withColumn("statistic", F.greatest("mean_change", "std_change"))
        .select(*columns)
        .unionByName(
            categorical_df.withColumnsRenamed(
                {"n": "records", "psi": "statistic"}
            ).select(*columns)
        )
    )


def summarize_drifted_features(
    feature_drift_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the count and sorted names of the drifted features in each batch."""
    drifted_names = F.sort_array(
        F.collect_list(F.when(F.col("drifted"), F.col("feature")))
    )
    return feature_drift_df.groupBy(*keys).agg(
        F.size(drifted_names).alias("n_features_drifted"),
        F.array_join(drifted_names, ",").alias("drifted_features"),
    )


def prediction_drift_aggregates(
    baseline_rate: float | None, thresholds: DriftThresholds = DriftThresholds()
) -> list[Column]:
    """Return aggregate expressions that compare a scored batch's predicted churn rate with the baseline rate."""
    positive_rate = F.avg((F.col("probability") > DEFAULT_THRESHOLD).cast("int"))
    expected_rate = F.lit(baseline_rate).cast("double")
    absolute_change = F.abs(positive_rate - expected_rate)
    return [
        F.count("*").alias("n"),
        positive_rate.alias("positive_rate"),
        expected_rate.alias("baseline_rate"),
        absolute_change.alias("absolute_change"),
        F.coalesce(
            F.round(absolute_change, 9) > thresholds.rate_change, F.lit(False)
        ).alias("drifted"),
    ]


def summarize_batches(
    scored_df: DataFrame,
    keys: Sequence[str],
    feature_drift_df: DataFrame,
    baseline_rate: float | None,
    thresholds: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Summarize drift per scored batch from its predictions and the output of ``compute_feature_drift``.

    Batches outside the expected size range are flagged but still evaluated.
    """
    batch_size = F.col("n")
    size_status = case_when(
        [
            (batch_size < MIN_BATCH_RECORDS, "too_small"),
            (batch_size > MAX_BATCH_RECORDS, "too_large"),
        ],
        "ok",
    )
    return (
        scored_df.groupBy(*keys)
        .agg(
            F.min("posted_at").alias("posted_at"),
            *prediction_drift_aggregates(baseline_rate, thresholds),
        )
        .join(summarize_drifted_features(feature_drift_df, keys), list(keys), "left")
        .fillna({"n_features_drifted": 0, "drifted_features": ""})
        .select(
            *keys,
            "posted_at",
            batch_size.alias("records"),
            size_status.alias("size_status"),
            "n_features_drifted",
            "drifted_features",
            F.col("drifted").alias("prediction_drift"),
            (F.col("drifted") | (F.col("n_features_drifted") > 0)).alias(
                "overall_drift"
            ),
        )
    )


def _ks_p_value(scaled_distance: Column) -> Column:
    def add_term(acc: Column, k: Column) -> Column:
        return acc + F.pow(-1.0, k - 1) * F.exp(-2 * F.pow(k * scaled_distance, 2))

    series = 2 * F.aggregate(
        F.sequence(F.lit(1), F.lit(KS_SERIES_TERMS)), F.lit(0.0), add_term
    )
    clamped = F.least(F.greatest(series, F.lit(MIN_P_VALUE)), F.lit(1.0))
    return F.when(scaled_distance < KS_SERIES_MIN_DISTANCE, 1.0).otherwise(clamped)


def ks_test(
    records_df: DataFrame,
    keys: Sequence[str],
    population_df: DataFrame,
    exact: bool = False,
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov statistic per batch and numeric feature against the population.

    The largest gap between the two empirical CDFs occurs at, or just before, one of the batch's values.
    The population CDF is therefore computed once and joined on those values, not replicated per batch.
    The p-value is asymptotic by default. With ``exact``, it is exact unless both samples are large.
    """
    batch_counts_df = (
        unpivot_numeric_features(records_df, tuple(keys))
        .dropna()
        .groupBy(*keys, "feature", "value")
        .count()
    )
    population_counts_df = (
        unpivot_numeric_features(population_df)
        .withColumn("known", F.lit(1))
        .unionByName(unpivot_numeric_features(records_df).withColumn("known", F.lit(0)))
        .groupBy("feature", "value")
        .agg(F.sum("known").alias("known"))
        .dropna()
    )
    batch_cumulative_df, population_cumulative_df = run_concurrently(
        records_df.sparkSession,
        lambda: with_running_totals(
            batch_counts_df, [*keys, "feature"], F.col("value"), ["count"]
        ),
        lambda: with_running_totals(
            population_counts_df, ["feature"], F.col("value"), ["known"]
        ),
    )
    n, m = F.col("total_count"), F.col("total_known")

    def cdf_gap(batch_count: Column, population_count: Column) -> Column:
        return F.abs(batch_count / n - population_count / m)

    gap_at_value = cdf_gap(F.col("running_count"), F.col("running_known"))
    gap_before_value = cdf_gap(
        F.col("running_count") - F.col("count"), F.col("running_known") - F.col("known")
    )
    p_value = _ks_p_value(F.col("ks_statistic") * F.sqrt(n / (n + m) * m))
    statistics_df = (
        look_up(
            batch_cumulative_df,
            population_cumulative_df.where(m > 0),
            ["feature", "value"],
            keys,
            "inner",
        )
        .groupBy(*keys, "feature", n, m)
        .agg(F.max(F.greatest(gap_at_value, gap_before_value)).alias("ks_statistic"))
    )
    if exact:
        statistics_df = statistics_df.repartition(
            shuffle_partition_count(statistics_df), *keys, "feature"
        )
        p_value = F.greatest(
            F.coalesce(ks_exact_p_value(F.col("ks_statistic"), n, m), p_value),
            F.lit(MIN_P_VALUE),
        )
    return statistics_df.withColumn("p_value", p_value).drop(
        "total_count", "total_known"
    )


def combine_drift_tests(
    relative_drift_df: DataFrame,
    ks_results_df: DataFrame,
    keys: Sequence[str],
    thresholds: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Join ``ks_test`` and relative-change results, with both drift flags and a reason naming the methods that fired."""
    has_ks_drift = F.col("p_value") < thresholds.p_value
    has_relative_drift = F.col("drifted")
    reason = case_when(
        [
            (has_ks_drift & has_relative_drift, "drift_detected_by_both_methods"),
            (has_ks_drift, "drift_detected_by_ks_test"),
            (has_relative_drift, RELATIVE_CHANGE_REASON),
        ],
        "stable",
    )
    return ks_results_df.join(relative_drift_df, [*keys, "feature"]).select(
        *keys,
        "feature",
        "n",
        "ks_statistic",
        "p_value",
        has_ks_drift.alias("ks_drift"),
        has_relative_drift.alias("relative_drift"),
        reason.alias("reason"),
    )


def check_drift_scenarios(
    scenarios_df: DataFrame, moments_df: DataFrame, shares_df: DataFrame
) -> DataFrame:
    """Check that drift detection flags exactly the ``altered`` features of each ``scenario``.

    ``altered`` is a comma-separated list of feature names in alphabetical order.
    """
    keys = ["scenario", "altered"]
    detected_df = summarize_drifted_features(
        compute_feature_drift(
            materialize(profile_batches(scenarios_df, keys)),
            keys,
            moments_df,
            shares_df,
        ),
        keys,
    )
    return detected_df.withColumn(
        "passed", F.col("drifted_features") == F.col("altered")
    ).drop("altered")
