"""Imputation, standard scaling and one-hot encoding of the customer features."""

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from siftmill.functions.columns import typed_literal
from siftmill.operators.churn.customers import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from siftmill.operators.groups import exact_quantile, with_running_totals
from siftmill.runtime import collect_bounded, run_concurrently

MAX_LEVELS = 100_000
LEVELS_PER_BUCKET = 8
NO_FOLD = -1


def _build_hash_table(levels: Sequence[str], first_slot: int) -> list[dict]:
    """Bucket levels and their slots by CRC-32, because Spark scans array and map literals linearly."""
    buckets = [
        {"levels": [], "slots": []} for _ in range(len(levels) // LEVELS_PER_BUCKET + 1)
    ]
    for slot, level in enumerate(levels, first_slot):
        bucket = buckets[zlib.crc32(level.encode()) % len(buckets)]
        bucket["levels"].append(level)
        bucket["slots"].append(slot)
    return buckets


@dataclass(frozen=True)
class FeatureEncoder:
    """Fitted feature statistics: median, mean and standard deviation in ``scales``; mode and levels in ``vocabularies``.

    A slot is an index into the feature vector. Slots 0 to 3 hold the scaled numeric features, followed by
    the categorical levels ordered by feature and then by value.
    """

    scales: list[dict]
    vocabularies: list[dict]

    @property
    def slot_names(self) -> list[str]:
        """The name of each slot: the feature name if numeric, otherwise 'feature=level'."""
        feature_vocabularies = zip(CATEGORICAL_FEATURES, self.vocabularies, strict=True)
        return [
            *NUMERIC_FEATURES,
            *(
                f"{name}={level}"
                for name, vocab in feature_vocabularies
                for level in vocab["levels"]
            ),
        ]

    @property
    def width(self) -> int:
        return len(self.slot_names)

    @property
    def first_slots(self) -> list[int]:
        """The slot of each categorical feature's first level."""
        return list(
            accumulate(
                (len(vocab["levels"]) for vocab in self.vocabularies[:-1]),
                initial=len(NUMERIC_FEATURES),
            )
        )

    def numbers(self) -> Column:
        """Return the imputed and scaled numeric features, with 0 for any feature that had no values to fit on."""

        def impute_and_scale(name: str, scaler: dict) -> Column:
            if not scaler:
                return F.lit(0.0)
            return (
                F.coalesce(name, F.lit(float(scaler["median"]))) - scaler["mean"]
            ) / scaler["deviation"]

        return F.array(*map(impute_and_scale, NUMERIC_FEATURES, self.scales))

    def slots(self) -> Column:
        """Return the slot of each categorical value after imputation, or -1 for a value not seen during fitting."""
        lookup_tables = [
            {
                "mode": vocab["mode"],
                "buckets": _build_hash_table(vocab["levels"], first_slot),
            }
            for vocab, first_slot in zip(
                self.vocabularies, self.first_slots, strict=True
            )
        ]

        def look_up_slot(value: Column, lookup_table: Column) -> Column:
            level = F.coalesce(value, lookup_table["mode"])
            buckets = lookup_table["buckets"]
            bucket = F.get(buckets, (F.crc32(level) % F.size(buckets)).cast("int"))
            position = F.array_position(bucket["levels"], level).cast("int")
            return F.coalesce(F.get(bucket["slots"], position - 1), F.lit(-1))

        schema = "array<struct<mode string, buckets array<struct<levels array<string>, slots array<int>>>>>"
        return F.zip_with(
            F.array(*CATEGORICAL_FEATURES),
            typed_literal(lookup_tables, schema),
            look_up_slot,
        )

    def unfilled_slots(self) -> Column:
        """Return ``slots`` without imputation, so nulls also map to -1."""
        return replace(
            self, vocabularies=[vocab | {"mode": None} for vocab in self.vocabularies]
        ).slots()

    def slots_from(
        self, superset_encoder: "FeatureEncoder", source_slots: Column
    ) -> Column:
        """Derive ``slots`` from the ``unfilled_slots`` of an encoder fitted on all values, avoiding a second lookup."""
        mode_slots = []
        slot_mapping = [-1] * len(NUMERIC_FEATURES)
        for vocab, first_slot, superset_vocab in zip(
            self.vocabularies,
            self.first_slots,
            superset_encoder.vocabularies,
            strict=True,
        ):
            slot_by_level = {
                level: slot for slot, level in enumerate(vocab["levels"], first_slot)
            }
            mode_slots.append(slot_by_level.get(vocab["mode"], -1))
            slot_mapping += [
                slot_by_level.get(level, -1) for level in superset_vocab["levels"]
            ]
        mode_slots_col = typed_literal(mode_slots, "array<int>")
        slot_mapping_col = typed_literal(slot_mapping, "array<int>")
        return F.transform(
            source_slots,
            lambda slot, index: F.coalesce(
                F.get(slot_mapping_col, slot), mode_slots_col[index]
            ),
        )

    def encode(self, customers_df: DataFrame) -> DataFrame:
        """Add the ``numbers`` and ``slots`` columns, the compact feature representation that the models read."""
        return customers_df.withColumns(
            {"numbers": self.numbers(), "slots": self.slots()}
        )


def _fit_scaler(fold_moments: list[Row], median: float | None) -> dict:
    """Pool per-fold moments into scaler parameters, imputing nulls with the median."""
    if median is None:
        return {}
    groups = [
        (stats.n, stats.mean, stats.variance) for stats in fold_moments if stats.n
    ]
    if min(stats.low for stats in fold_moments if stats.n) == max(
        stats.high for stats in fold_moments if stats.n
    ):
        return {"median": median, "mean": median, "deviation": 1.0}
    groups.append((sum(stats.rows - stats.n for stats in fold_moments), median, 0.0))
    row_count = sum(n for n, _, _ in groups)
    mean = sum(n * group_mean for n, group_mean, _ in groups) / row_count
    variance = (
        sum(
            n * (group_variance + (group_mean - mean) * (group_mean - mean))
            for n, group_mean, group_variance in groups
        )
        / row_count
    )
    return {"median": median, "mean": mean, "deviation": math.sqrt(variance) or 1.0}


def _fit_vocabulary(level_counts: list[Row]) -> dict:
    most_frequent = min(
        level_counts, key=lambda level: (-level.n, level.value), default=None
    )
    return {
        "mode": most_frequent and most_frequent.value,
        "levels": sorted(level.value for level in level_counts),
    }


def fit_encoders(df: DataFrame, holdout_folds: Sequence[int]) -> list[FeatureEncoder]:
    """Fit one encoder per entry of ``holdout_folds``, using the rows from every other ``fold``.

    Rows are aggregated once per fold, and only the aggregates are replicated for each encoder.
    Medians are exact.
    """
    fit_id = F.explode(F.array_remove(F.lit(list(holdout_folds)), F.col("fold"))).alias(
        "fit"
    )
    numeric_df = df.unpivot("fold", list(NUMERIC_FEATURES), "feature", "value")

    def count_values(unpivoted_df: DataFrame) -> DataFrame:
        fold_counts_df = (
            unpivoted_df.dropna().groupBy("fold", "feature", "value").count()
        )
        return (
            fold_counts_df.select("*", fit_id)
            .groupBy("fit", "feature", "value")
            .agg(F.sum("count").alias("n"))
        )

    def compute_medians() -> list[Row]:
        cumulative_df = with_running_totals(
            count_values(numeric_df), ["fit", "feature"], F.col("value"), ["n"]
        )
        medians_df = cumulative_df.groupBy("fit", "feature").agg(
            exact_quantile("value", "n", 0.5)
        )
        return collect_bounded(
            medians_df, len(holdout_folds) * len(NUMERIC_FEATURES), "medians"
        )

    fold_moments_df = numeric_df.groupBy("fold", "feature").agg(
        F.count("*").alias("rows"),
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    level_counts_df = count_values(
        df.unpivot("fold", list(CATEGORICAL_FEATURES), "feature", "value")
    )
    median_rows, moment_rows, level_rows = run_concurrently(
        df.sparkSession,
        compute_medians,
        lambda: collect_bounded(
            fold_moments_df, len(holdout_folds) * len(NUMERIC_FEATURES), "moments"
        ),
        lambda: collect_bounded(
            level_counts_df,
            len(holdout_folds) * MAX_LEVELS,
            "levels; is a feature an identifier?",
        ),
    )
    medians = {(fold, feature): median for fold, feature, median in median_rows}

    def fit_fold_scaler(fold: int, feature: str) -> dict:
        training_moments = [
            stats
            for stats in moment_rows
            if stats.feature == feature and stats.fold != fold
        ]
        return _fit_scaler(training_moments, medians.get((fold, feature)))

    def fit_fold_vocabulary(fold: int, feature: str) -> dict:
        return _fit_vocabulary(
            [
                level
                for level in level_rows
                if level.feature == feature and level.fit == fold
            ]
        )

    return [
        FeatureEncoder(
            [fit_fold_scaler(fold, name) for name in NUMERIC_FEATURES],
            [fit_fold_vocabulary(fold, name) for name in CATEGORICAL_FEATURES],
        )
        for fold in holdout_folds
    ]


def fit_encoder(df: DataFrame) -> FeatureEncoder:
    """Fit an encoder on all rows of ``df``."""
    return fit_encoders(df.withColumn("fold", F.lit(0)), [NO_FOLD])[0]
