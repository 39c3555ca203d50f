"""Baseline statistics of the training population, used as the reference for drift detection."""

from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.operators.churn.customers import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from siftmill.operators.groups import exact_quantile, with_running_totals
from siftmill.runtime import run_concurrently
from siftmill.sources import outputs

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}
# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2500


def unpivot_numeric_features(
    customers: DataFrame, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Unpivot the numeric features into one (keys, feature, value) row per input row and feature."""
    return customers.unpivot(list(keys), list(NUMERIC_FEATURES), "feature", "value")


def compute_numeric_moments(customers: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and missing rate for each numeric feature with non-null values."""
    return (
        unpivot_numeric_features(customers)
        .groupBy("feature")
        .agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg(F.col("value").isNull().cast("int")).alias("missing_rate"),
        )
        .where(F.col("n") > 0)
    )


def numeric_statistics(customers: DataFrame) -> DataFrame:
    """Return the output of ``compute_numeric_moments`` with exact quartiles added."""
    value_counts = (
        unpivot_numeric_features(customers).groupBy("feature", "value").count().dropna()
    )
    quartiles = (
        with_running_totals(value_counts, ["feature"], F.col("value"), ["count"])
        .groupBy("feature")
        .agg(
            *(
                exact_quantile("value", "count", q).alias(name)
                for name, q in QUARTILES.items()
            )
        )
    )
    columns = (
        "feature",
        "n",
        "mean",
        "std",
        "min_value",
        "max_value",
        *QUARTILES,
        "missing_rate",
    )
    return (
        compute_numeric_moments(customers).join(quartiles, "feature").select(*columns)
    )


def approximate_quartiles(
    customers: DataFrame, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Estimate each numeric feature's quartiles in a single pass using mergeable sketches."""
    estimates = F.percentile_approx("value", list(QUARTILES.values()), accuracy)
    return (
        unpivot_numeric_features(customers)
        .groupBy("feature")
        .agg(
            F.count("value").alias("n"),
            *(estimates[index].alias(name) for index, name in enumerate(QUARTILES)),
        )
        .where(F.col("n") > 0)
    )


def category_shares(customers: DataFrame) -> DataFrame:
    """Compute each categorical feature's distribution, treating null as a separate category."""
    category_counts = (
        customers.unpivot([], list(CATEGORICAL_FEATURES), "feature", "category")
        .groupBy("feature", "category")
        .agg(F.count("*").alias("n"))
    )
    feature_totals = category_counts.groupBy("feature").agg(
        F.sum("n").alias("rows"),
        F.count("category").alias("n_unique"),
        F.sum(F.when(F.col("category").isNull(), F.col("n")).otherwise(0)).alias(
            "missing"
        ),
    )
    # Safe to broadcast: one row per entry in CATEGORICAL_FEATURES, regardless of input size.
    return category_counts.join(F.broadcast(feature_totals), "feature").select(
        "feature",
        "category",
        "n",
        (F.col("n") / F.col("rows")).alias("share"),
        "n_unique",
        (F.col("missing") / F.col("rows")).alias("missing_rate"),
    )


def target_statistics(customers: DataFrame) -> DataFrame:
    """Return a single row with the population size, churn rate and number of features in the baseline."""
    return customers.agg(
        F.count("*").alias("n_samples"),
        F.count("label").alias("n_labelled"),
        F.avg("label").alias("positive_rate"),
        sum((F.count(name) > 0).cast("int") for name in NUMERIC_FEATURES).alias(
            "n_numeric_features"
        ),
        F.lit(len(CATEGORICAL_FEATURES)).alias("n_categorical_features"),
    )


@dataclass(frozen=True)
class Baseline:
    """The outputs of ``numeric_statistics``, ``category_shares`` and ``target_statistics`` for one population."""

    numeric: DataFrame
    categorical: DataFrame
    target: DataFrame

    @classmethod
    def build(cls, customers: DataFrame, directory: str) -> "Baseline":
        """Compute the baseline for prepared customers, save it under ``directory`` and return the reloaded copy."""

        def compute_and_save(name: str, stats_fn) -> DataFrame:
            return outputs.save(stats_fn(customers), f"{directory}/baseline/{name}")

        stats_fns = {
            "numeric": numeric_statistics,
            "categorical": category_shares,
            "target": target_statistics,
        }
        return cls(
            *run_concurrently(
                customers.sparkSession,
                *(partial(compute_and_save, *item) for item in stats_fns.items()),
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Baseline":
        return cls(
            *(
                outputs.load(spark, f"{directory}/baseline/{field.name}")
                for field in fields(cls)
            )
        )
