"""Heartbeat monitoring: a timeout that fires when no successful health check has arrived for too long.

An outage during which nothing is logged only shows up in the log once it ends. The watchdog uses processing time
instead, so its alerts are provisional: the calls may simply be arriving late.
"""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from siftmill.operators.service.outages import is_successful_probe

ALERT_TIME_COLUMNS = ("silent_since", "raised_at", "cleared_at")


def _extract_heartbeats(calls_df: DataFrame) -> DataFrame:
    """Reduce each Arrow batch to its first call and last successful probe to keep the single state group small."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heartbeat = {
                "first_call": pc.min(batch["time"]),
                "last_good": pc.max(batch["good"]),
                "service": pa.scalar(0),
            }
            yield pa.RecordBatch.from_pydict(
                {name: pa.repeat(value, 1) for name, value in heartbeat.items()}
            )

    timestamps_df = calls_df.select(
        F.unix_micros("ts").alias("time"),
        F.when(is_successful_probe(), F.unix_micros("ts")).alias("good"),
    )
    return timestamps_df.mapInArrow(
        aggregate_batches, "first_call bigint, last_good bigint, service bigint"
    )


def silence_alerts(calls_df: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Return a stream of (silent_since, raised_at, cleared_at) alerts for a stream of calls.

    An alert is raised after ``max_gap_seconds`` of processing time without a newer successful probe, even if no rows
    arrive. It is re-emitted with ``cleared_at`` set once such a probe arrives. The timeout survives a restart.
    """

    def update_state(
        _: tuple, heartbeats: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        now_ms = state.getCurrentProcessingTimeMs()
        time_bounds = [
            (pdf.first_call.min(), pdf.last_good.max())
            for pdf in heartbeats
            if len(pdf)
        ]
        silent_since, last_seen_ms, raised_at = (
            state.get if state.exists else (int(min(time_bounds)[0]), now_ms, None)
        )
        latest_success = max(
            (int(ts) for _, ts in time_bounds if pd.notna(ts)), default=silent_since
        )
        alerts = []
        if latest_success > silent_since:
            alerts = [(silent_since, raised_at, 1000 * now_ms)] if raised_at else []
            silent_since = latest_success
            last_seen_ms = now_ms
            raised_at = None
        elif not raised_at and now_ms - last_seen_ms >= 1000 * max_gap_seconds:
            raised_at = 1000 * now_ms
            alerts = [(silent_since, raised_at, None)]
        state.update((silent_since, last_seen_ms, raised_at))
        if not raised_at:
            state.setTimeoutDuration(last_seen_ms + 1000 * max_gap_seconds - now_ms)
        yield pd.DataFrame(alerts, columns=ALERT_TIME_COLUMNS, dtype="Int64")

    output_schema = ", ".join(f"{name} bigint" for name in ALERT_TIME_COLUMNS)
    state_schema = "since bigint, heard_at bigint, raised_at bigint"
    grouped_heartbeats = _extract_heartbeats(calls_df).groupBy("service")
    alerts_df = grouped_heartbeats.applyInPandasWithState(
        update_state,
        output_schema,
        state_schema,
        "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    )
    return alerts_df.select(
        *(F.timestamp_micros(name).alias(name) for name in ALERT_TIME_COLUMNS)
    )


def with_alert_status(alerts_df: DataFrame, outages_df: DataFrame) -> DataFrame:
    """Add ``status``: 'confirmed' if an outage began at ``silent_since``, else 'withdrawn' if cleared, else 'provisional'."""
    outage_starts_df = outages_df.select(
        F.col("started_at").alias("silent_since"), F.lit("confirmed").alias("status")
    )
    fallback_status = F.when(F.col("cleared_at").isNull(), "provisional").otherwise(
        "withdrawn"
    )
    return alerts_df.join(outage_starts_df, "silent_since", "left").withColumn(
        "status", F.coalesce("status", fallback_status)
    )
