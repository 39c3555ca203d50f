"""Detect outages (gaps between successful health probes that exceed a maximum length) and compute their downtime.

Time is bucketed into slots as long as the maximum gap, so no outage fits inside a single slot. Each slot is aggregated
into a *segment*: its first and last call, its first and last successful probe, and its failed probe counts in total
(``failed``), up to the first successful probe (``failed_until``) and before the last one (``failed_before``). Merging
consecutive segments yields a larger segment and the outages between them. Slots roll up into days and days into the
full log, so a late-arriving call only requires recomputing its own day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftmill.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    period_start,
    utc_day,
)
from siftmill.operators.service.calls import HEALTH
from siftmill.operators.service.objectives import (
    AVAILABILITY_DAYS,
    AVAILABILITY_TARGET_PER_MILLE,
)

# Equivalent to three missed health checks.
MAX_GAP_SECONDS = 90
BUDGET_WINDOW_MICROS = AVAILABILITY_DAYS * SECONDS_PER_DAY * MICROS_PER_SECOND
SLOT_KEY = ["day", "slot_start"]
TIME_BOUND_AGGREGATES = {
    "first_call": F.min,
    "last_call": F.max,
    "first_good": F.min,
    "last_good": F.max,
}


def is_successful_probe() -> Column:
    return (F.col("endpoint") == HEALTH) & (F.col("status_code") == 200)


def _assign_slots(calls: DataFrame, max_gap: int) -> DataFrame:
    slot_start = period_start(F.col("ts"), max_gap)
    return calls.withColumns({"slot_start": slot_start, "day": utc_day(slot_start)})


def _time_bound_columns() -> list[Column]:
    return [
        agg_func(name).alias(name) for name, agg_func in TIME_BOUND_AGGREGATES.items()
    ]


def merge_time_bounds(time_bounds: DataFrame) -> DataFrame:
    """Aggregate to one row per slot using ``TIME_BOUND_AGGREGATES``. Duplicate input rows do not affect the result."""
    return time_bounds.groupBy(*SLOT_KEY).agg(*_time_bound_columns())


def slot_time_bounds(calls: DataFrame, max_gap: int) -> DataFrame:
    ts = F.col("ts")
    success_ts = F.when(is_successful_probe(), F.col("ts"))
    bound_columns = {
        "first_call": ts,
        "last_call": ts,
        "first_good": success_ts,
        "last_good": success_ts,
    }
    return merge_time_bounds(_assign_slots(calls, max_gap).withColumns(bound_columns))


def failed_probes(calls: DataFrame, max_gap: int) -> DataFrame:
    failures = calls.where((F.col("endpoint") == HEALTH) & ~is_successful_probe())
    return _assign_slots(failures, max_gap).select(*SLOT_KEY, "log_id", "ts")


def build_slot_segments(time_bounds: DataFrame, failures: DataFrame) -> DataFrame:
    """Build one segment per slot from its time bounds and all of its failed probes. Probes are deduplicated."""
    ts = F.col("ts")
    return (
        time_bounds.join(failures.distinct(), SLOT_KEY, "left")
        .groupBy(*time_bounds.columns)
        .agg(
            F.count(ts).alias("failed"),
            F.count_if(ts <= F.col("first_good")).alias("failed_until"),
            F.count_if(ts < F.col("last_good")).alias("failed_before"),
        )
    )


def _outage_struct(
    start: Column,
    end: Column,
    failed_count: Column,
    max_gap: int,
    ongoing: Column | bool = False,
) -> Column:
    """Return the interval as an outage struct if it is longer than ``max_gap`` seconds, otherwise null."""
    fields = {
        "started_at": start,
        "ended_at": end,
        "ongoing": F.lit(ongoing),
        "failed_probes": failed_count,
    }
    exceeds_max_gap = (
        F.unix_micros(end) - F.unix_micros(start) > max_gap * MICROS_PER_SECOND
    )
    return F.when(
        exceeds_max_gap,
        F.struct(*(value.alias(name) for name, value in fields.items())),
    )


def _merge_segments(
    segments: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Merge segments into one per key, collecting the ``outages`` between their successful probes."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("first_call")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.when(
        F.col("first_good").isNotNull(),
        F.coalesce(F.sum("failed").over(preceding), F.lit(0)),
    )
    cumulative = segments.withColumns(
        {name: offset + F.col(name) for name in ("failed_until", "failed_before")}
    )
    failed_between = F.col("failed_until") - F.max("failed_before").over(preceding)
    outage = _outage_struct(
        F.max("last_good").over(preceding), F.col("first_good"), failed_between, max_gap
    )
    return (
        cumulative.withColumn("outage", outage)
        .groupBy(*keys)
        .agg(
            *_time_bound_columns(),
            F.sum("failed").alias("failed"),
            F.min("failed_until").alias("failed_until"),
            F.max("failed_before").alias("failed_before"),
            F.collect_list("outage").alias("outages"),
        )
    )


def build_day_segments(slot_segments: DataFrame, max_gap: int) -> DataFrame:
    """Build one segment per day with its intraday ``outages``. The length of a day bounds the slot and outage counts."""
    return _merge_segments(slot_segments, ["day"], max_gap)


def find_all_outages(day_segments: DataFrame, max_gap: int) -> DataFrame:
    """Find outages within days, across days, and at both ends of the log. The global merge reads only one row per day."""
    log_segment = _merge_segments(
        day_segments.drop("outages").withColumn("whole", F.col("day").isNull()),
        ["whole"],
        max_gap,
    )
    first_call = F.col("first_call")
    last_call = F.col("last_call")
    failed_count = F.col("failed")
    leading_outage = _outage_struct(
        first_call, F.col("first_good"), F.col("failed_until"), max_gap
    )
    trailing_start = F.coalesce("last_good", first_call)
    trailing_outage = _outage_struct(
        trailing_start,
        last_call,
        failed_count - F.coalesce("failed_before", F.lit(0)),
        max_gap,
        ongoing=True,
    )
    boundary_outages = F.concat(
        "outages", F.array_compact(F.array(leading_outage, trailing_outage))
    )
    return day_segments.select(F.inline("outages")).unionByName(
        log_segment.select(F.inline(boundary_outages))
    )


def with_downtime(outages: DataFrame) -> DataFrame:
    """Add each outage's duration and kind, and the total downtime over the 30 days up to its end."""
    start = F.unix_micros("started_at")
    end = F.unix_micros("ended_at")
    end_period = F.floor(end / BUDGET_WINDOW_MICROS)
    trailing_window = (
        Window.partitionBy("period").orderBy(end).rangeBetween(-BUDGET_WINDOW_MICROS, 0)
    )
    downtime_before_window = F.greatest(
        end - BUDGET_WINDOW_MICROS - F.min(start).over(trailing_window), F.lit(0)
    )
    return (
        outages.withColumn("period", F.explode(F.array(end_period, end_period + 1)))
        .withColumn(
            "down", F.sum(end - start).over(trailing_window) - downtime_before_window
        )
        .where(F.col("period") == end_period)
        .select(
            *("started_at", "ended_at"),
            ((end - start) / MICROS_PER_SECOND).alias("duration_s"),
            *("ongoing", "failed_probes"),
            F.when(F.col("failed_probes") > 0, "failing")
            .otherwise("silent")
            .alias("kind"),
            (F.col("down") / (SECONDS_PER_HOUR * MICROS_PER_SECOND)).alias(
                "downtime_hours"
            ),
            (
                1000 * F.col("down")
                <= (1000 - AVAILABILITY_TARGET_PER_MILLE) * BUDGET_WINDOW_MICROS
            ).alias("budget_met"),
        )
    )
