"""Service level objectives (SLOs) for latency, error rate and availability, and compliance reporting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftmill.functions.clock import period_start, utc_day, utc_week_start
from siftmill.functions.columns import case_when, evaluate_once
from siftmill.operators.service.calls import (
    HEALTH,
    PREDICT,
    WINDOW,
    is_server_error,
    meets_error_objective,
)
from siftmill.operators.service.latency import (
    MEASURE_COLUMNS,
    PERCENTILES,
    bucket_quantile,
    histogram_aggregates,
)

# Exclusive upper limits in seconds, by measure and percentile.
LATENCY_TARGETS = {
    "request": {50: 0.05, 95: 0.2, 99: 0.5},
    "inference": {50: 0.01, 95: 0.05, 99: 0.1},
    "preprocess": {50: 0.005, 95: 0.025},
}
AVAILABILITY_TARGET_PER_MILLE = 995
AVAILABILITY_DAYS = 30


def _probe_counts() -> list[Column]:
    is_probe = F.col("endpoint") == HEALTH
    is_up = is_probe & (F.col("status_code") == 200)
    return [F.count_if(is_probe).alias("probes"), F.count_if(is_up).alias("probes_up")]


def weekly_compliance(calls: DataFrame) -> DataFrame:
    """Count total and passed checks per week and SLO, from a single aggregation by five-minute window.

    Each window with predictions counts as one check of the latency and error rate SLOs. Each health
    probe counts as one availability check.
    """
    is_prediction = F.col("endpoint") == PREDICT

    def build_check_counts(
        objective: str, checks: Column, checks_met: Column
    ) -> Column:
        return F.struct(
            F.lit(objective).alias("objective"),
            checks.cast("bigint").alias("checks"),
            checks_met.cast("bigint").alias("met"),
        )

    def build_window_check(objective: str, passed: Column) -> Column:
        return build_check_counts(objective, passed.isNotNull(), passed)

    prediction_count = F.nullif(F.col("predictions"), F.lit(0))
    check_counts = [
        *(
            build_window_check(
                f"{measure}_p{percentile}",
                F.round(bucket_quantile(F.col(measure), measure, percentile), 9)
                < target,
            )
            for measure, targets in LATENCY_TARGETS.items()
            for percentile, target in targets.items()
        ),
        build_window_check(
            "error_rate",
            meets_error_objective(F.col("server_errors"), prediction_count),
        ),
        build_check_counts("availability", F.col("probes"), F.col("probes_up")),
    ]
    return (
        calls.where(F.col("endpoint").isin(PREDICT, HEALTH))
        .withColumns(
            {
                name: F.when(is_prediction, F.col(name))
                for name in MEASURE_COLUMNS.values()
            }
        )
        .groupBy(period_start(F.col("ts"), WINDOW).alias("window_start"))
        .agg(
            *histogram_aggregates(),
            *_probe_counts(),
            F.count_if(is_prediction).alias("predictions"),
            F.count_if(is_prediction & is_server_error()).alias("server_errors"),
        )
        .select(
            utc_week_start(F.col("window_start")).alias("week_start"),
            F.inline(F.array(*check_counts)),
        )
        .where(F.col("checks") > 0)
        .groupBy("week_start", "objective")
        .agg(F.sum("checks").alias("checks"), F.sum("met").alias("checks_met"))
        .withColumn("share_met", F.col("checks_met") / F.col("checks"))
    )


def sketched_latency(windows: DataFrame) -> DataFrame:
    """Estimate percentiles for each ``window_sketches`` row and flag whether all meet the measure's latency targets."""
    ranks = F.array(*(F.lit(percentile / 100) for percentile in PERCENTILES))
    estimates = (
        F.col("estimates")[i].alias(f"p{percentile}")
        for i, percentile in enumerate(PERCENTILES)
    )
    objectives_met = case_when(
        (
            F.col("measure") == measure,
            F.least(
                *(
                    F.round(f"p{percentile}", 9) < target
                    for percentile, target in targets.items()
                )
            ),
        )
        for measure, targets in LATENCY_TARGETS.items()
    )
    return (
        windows.withColumn(
            "estimates",
            evaluate_once(F.kll_sketch_get_quantile_double("sketch", ranks)),
        )
        .select("span", "window_start", "measure", "n", "max_s", *estimates)
        .withColumn("objectives_met", objectives_met)
    )


def rolling_availability(calls: DataFrame, days: int = AVAILABILITY_DAYS) -> DataFrame:
    """Compute availability over the trailing ``days`` and the remaining downtime budget for each day with a probe."""
    window_hours = 24 * days
    probes = F.col("probes")
    probes_up = F.col("probes_up")
    downtime_hours = window_hours * (probes - probes_up) / probes
    return (
        calls.where(F.col("endpoint") == HEALTH)
        .groupBy(utc_day(F.col("ts")).alias("probed_on"))
        .agg(*_probe_counts())
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("probed_on", "age").alias("day"))
        .agg(
            F.sum(probes).alias("probes"),
            F.sum(probes_up).alias("probes_up"),
            F.min("age").alias("age"),
        )
        .where(F.col("age") == 0)
        .select(
            "day",
            probes,
            probes_up,
            (100 * probes_up / probes).alias("availability_pct"),
            (1000 * probes_up >= AVAILABILITY_TARGET_PER_MILLE * probes).alias(
                "target_met"
            ),
            downtime_hours.alias("downtime_hours"),
            F.round(
                window_hours * (1000 - AVAILABILITY_TARGET_PER_MILLE) / 1000
                - downtime_hours,
                6,
            ).alias("budget_left_hours"),
        )
    )
