"""Alerts on sustained conditions, evaluated per endpoint at 15-second intervals (ticks).

Calls are first aggregated per tick. After that, cost scales with the time range rather than with
traffic volume, and each task is bounded to one day of one endpoint.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftmill.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
)
from siftmill.functions.columns import case_when
from siftmill.operators.service.calls import WINDOW, is_drift_detection
from siftmill.operators.service.latency import (
    BUCKET_EDGES,
    bucket_counts,
    bucket_quantile,
)
from siftmill.runtime import get_parallelism

TICK_SECONDS = 15
TICKS_PER_DAY = SECONDS_PER_DAY // TICK_SECONDS
BUCKET_COLUMNS = [
    f"bucket_{index}" for index in range(len(BUCKET_EDGES["request"]) + 1)
]
# Maps each lookback window, in seconds, to the count columns summed over it.
LOOKBACK_COLUMNS = {
    WINDOW: ["calls", "errors", *BUCKET_COLUMNS],
    SECONDS_PER_HOUR: ["detections"],
}


class AlertRule(NamedTuple):
    """An alert fires once its condition has held for ``wait`` seconds."""

    condition: Column
    wait: int
    severity: str


def alert_rules() -> dict[str, AlertRule]:
    """Return the alert rules by name. Conditions are evaluated on the rolling sums of the counts."""

    def latency_percentile(percentile: int) -> Column:
        return F.round(bucket_quantile(F.col("histogram"), "request", percentile), 9)

    return {
        "high_p99": AlertRule(
            latency_percentile(99) > 1.0, 5 * SECONDS_PER_MINUTE, "critical"
        ),
        "elevated_p95": AlertRule(
            latency_percentile(95) > 0.3, 10 * SECONDS_PER_MINUTE, "warning"
        ),
        "high_error_rate": AlertRule(
            100 * F.col("errors") > F.col("calls"), 5 * SECONDS_PER_MINUTE, "critical"
        ),
        "drift_detected": AlertRule(F.col("detections") > 0, 0, "warning"),
    }


def count_by_tick(calls: DataFrame) -> DataFrame:
    """Aggregate counts per endpoint and ``tick``, the index of the first evaluation that includes a call."""
    # Tick intervals are (start, end], so offset the window by one microsecond.
    tick_window = F.window("ts", f"{TICK_SECONDS} seconds", startTime="1 microsecond")
    return (
        calls.groupBy("endpoint", tick_window)
        .agg(
            F.count("*").alias("calls"),
            F.count("error_type").alias("errors"),
            F.count_if(is_drift_detection()).alias("detections"),
            *(
                count.alias(name)
                for name, count in zip(
                    BUCKET_COLUMNS, bucket_counts("request"), strict=True
                )
            ),
        )
        .withColumn(
            "tick",
            F.floor(F.unix_micros("window.end") / (TICK_SECONDS * MICROS_PER_SECOND)),
        )
        .drop("window")
    )


def _tick_to_day(tick: Column) -> Column:
    return F.floor(tick / TICKS_PER_DAY)


def affected_endpoint_days(ticks: DataFrame) -> DataFrame:
    """Return the (endpoint, day) pairs with an evaluation whose lookback window includes any of ``ticks``."""
    tick = F.col("tick")
    days = F.sequence(
        _tick_to_day(tick),
        _tick_to_day(tick + max(LOOKBACK_COLUMNS) // TICK_SECONDS - 1),
    )
    return ticks.select("endpoint", F.explode(days).alias("day")).distinct()


def _lookback_deltas(ticks: DataFrame) -> DataFrame:
    """Compute signed deltas where each tick's counts enter and exit a lookback window, for every day it overlaps."""
    tick = F.col("tick")
    length = F.col("length")
    day = F.col("day")
    enter_event = F.struct(
        F.greatest(tick, day * TICKS_PER_DAY).alias("first"), F.lit(1).alias("sign")
    )
    exit_event = F.struct(
        F.least(tick + length, (day + 1) * TICKS_PER_DAY).alias("first"),
        F.lit(-1).alias("sign"),
    )
    signed_sums = (
        F.sum(
            F.when(
                length == seconds // TICK_SECONDS, F.col("sign") * F.col(name)
            ).otherwise(0)
        ).alias(name)
        for seconds, names in LOOKBACK_COLUMNS.items()
        for name in names
    )
    lookback_lengths = (
        F.when(F.col(names[0]) > 0, seconds // TICK_SECONDS)
        for seconds, names in LOOKBACK_COLUMNS.items()
    )
    return (
        ticks.withColumn("length", F.explode(F.array(*lookback_lengths)))
        .withColumn(
            "day",
            F.explode(F.sequence(_tick_to_day(tick), _tick_to_day(tick + length - 1))),
        )
        .repartition(get_parallelism(ticks), "endpoint", "day")
        .select("*", F.inline(F.array(enter_event, exit_event)))
        .groupBy("endpoint", "day", "first")
        .agg(*signed_sums)
    )


def _merge_adjacent_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge contiguous [first, until) spans within each group (gaps and islands)."""
    window_spec = Window.partitionBy(*keys).orderBy("first")
    is_run_start = ~F.col("first").eqNullSafe(F.lag("until").over(window_spec))
    return (
        spans.withColumn("run", F.count_if(is_run_start).over(window_spec))
        .groupBy(*keys, "run")
        .agg(F.min("first").alias("first"), F.max("until").alias("until"))
        .drop("run")
    )


def find_breach_spans(ticks: DataFrame) -> DataFrame:
    """Return the [first, until) tick spans in which the alert condition holds, per alert, endpoint and day.

    Rolling sums change only when a tick enters or exits a lookback window, so conditions are evaluated only at those points.
    """
    window_spec = Window.partitionBy("endpoint", "day").orderBy("first")
    rolling_sums = {
        name: F.sum(name).over(window_spec)
        for names in LOOKBACK_COLUMNS.values()
        for name in names
    }
    breached_alerts = F.array(
        *(F.when(rule.condition, alert) for alert, rule in alert_rules().items())
    )
    spans = (
        _lookback_deltas(ticks)
        .withColumns({**rolling_sums, "until": F.lead("first").over(window_spec)})
        .withColumn("histogram", F.array(*BUCKET_COLUMNS))
        .select(
            F.explode(breached_alerts).alias("alert"),
            "endpoint",
            "day",
            "first",
            "until",
        )
        .dropna()
    )
    return _merge_adjacent_spans(spans, ["alert", "endpoint", "day"])


def find_alert_episodes(spans: DataFrame) -> DataFrame:
    """Merge spans from ``find_breach_spans`` across day boundaries and keep those that lasted long enough to fire."""
    alert = F.col("alert")
    wait_seconds = case_when(
        (alert == name, rule.wait) for name, rule in alert_rules().items()
    )
    started_at = F.col("first") * TICK_SECONDS
    last_true_at = (F.col("until") - 1) * TICK_SECONDS
    return (
        _merge_adjacent_spans(spans, ["alert", "endpoint"])
        .where(started_at + wait_seconds <= last_true_at)
        .select(
            alert,
            "endpoint",
            F.timestamp_seconds(started_at).alias("started_at"),
            F.timestamp_seconds(started_at + wait_seconds).alias("fired_at"),
            F.timestamp_seconds(last_true_at).alias("last_true_at"),
            case_when(
                (alert == name, rule.severity) for name, rule in alert_rules().items()
            ).alias("severity"),
        )
    )


def overlaps_or_borders_days(first_day: int, last_day: int) -> Column:
    """Return whether an episode overlaps or is adjacent to the day range, so re-evaluating those days can change it."""
    lower_bound, upper_bound = (
        F.timestamp_seconds(F.lit(epoch_seconds))
        for epoch_seconds in (
            first_day * SECONDS_PER_DAY - TICK_SECONDS,
            (last_day + 1) * SECONDS_PER_DAY,
        )
    )
    return (F.col("last_true_at") >= lower_bound) & (F.col("started_at") <= upper_bound)


def recompute_episodes(
    stale_episodes: DataFrame, spans: DataFrame, first_day: int, last_day: int
) -> DataFrame:
    """Recompute the episodes that overlap or border a range of days whose ``spans`` changed.

    ``stale_episodes`` holds the previous episodes for that range. Outside the range, a run is either part of a stale
    episode or was too short to fire, and so is shorter than a day. Spans beyond those bounds are not read.
    """
    stale_bounds = stale_episodes.agg(
        F.unix_seconds(F.min("started_at")), F.unix_seconds(F.max("last_true_at"))
    ).first()
    boundary_days = [
        first_day - 1,
        last_day + 1,
        *(
            epoch_seconds // SECONDS_PER_DAY
            for epoch_seconds in stale_bounds
            if epoch_seconds is not None
        ),
    ]
    return find_alert_episodes(
        spans.where(F.col("day").between(min(boundary_days), max(boundary_days)))
    ).where(overlaps_or_borders_days(first_day, last_day))
