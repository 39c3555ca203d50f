"""Streaming jobs that monitor service level objectives (SLOs): latency percentiles, outages and the downtime budget."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.operators.service import latency, objectives, outages
from siftmill.operators.service.calls import PREDICT
from siftmill.runtime import (
    collect_bounded,
    run_concurrently,
    materialize,
    resolve_output_folder,
    create_local_df,
)
from siftmill.sources.outputs import UpsertTable, OutputTable
from siftmill.streaming import watchdog
from siftmill.streaming.feeds import StreamSource
from siftmill.streaming.history import BATCH, MAX_DAYS_PER_BATCH, DailyLog
from siftmill.streaming.service import maintain_window_aggregates, read_call_stream


def latency_objectives_stream(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Incrementally update five-minute and daily prediction latency percentiles and check them against the SLOs.

    Each window stores a KLL sketch. Micro-batches merge their sketches into it, so raw latencies are never reread.
    """
    predictions_df = read_call_stream(
        spark,
        data,
        feed,
        *latency.MEASURE_COLUMNS.values(),
        wanted=F.col("endpoint") == PREDICT,
    )
    folder = f"{resolve_output_folder(spark, output)}/latency_objectives"
    steps = (
        latency.window_sketches,
        objectives.sketched_latency,
        latency.merge_sketches,
    )
    return maintain_window_aggregates(
        feed, predictions_df, folder, latency.SKETCH_KEYS, *steps
    )


class OutageStore:
    """Stores the outages for one gap threshold, their intermediate state and the watchdog alerts."""

    def __init__(
        self, spark: SparkSession, output: str, max_gap: int = outages.MAX_GAP_SECONDS
    ):
        if max_gap < 1:
            raise ValueError("The longest allowed gap must be a second at least.")
        self.spark = spark
        self.max_gap = max_gap
        self.folder = f"{output}/outages_over_{max_gap}s"
        self.table = OutputTable(spark, f"{self.folder}/table")
        self._alerts = UpsertTable(
            spark, f"{self.folder}/silence_alerts", ["silent_since"]
        )
        self._slots = UpsertTable(spark, f"{self.folder}/slots", outages.SLOT_KEY)
        self._days = UpsertTable(spark, f"{self.folder}/days", ["day"])
        self._failed = DailyLog(
            f"{self.folder}/failed",
            outages.SLOT_KEY,
            F.col("day"),
            F.unix_seconds("slot_start"),
        )

    def add(self, calls: DataFrame, batch_no: int) -> None:
        """Process a micro-batch. Every step ignores duplicates, so no full call history is needed for deduplication."""
        bounds_df, failed_df = run_concurrently(
            self.spark,
            lambda: materialize(outages.slot_time_bounds(calls, self.max_gap)),
            lambda: materialize(outages.failed_probes(calls, self.max_gap)),
        )
        days = collect_bounded(
            bounds_df.select("day").distinct(),
            MAX_DAYS_PER_BATCH,
            "days in a micro-batch",
        )
        is_affected_day = F.col("day").isin([row.day for row in days])
        previous_failed_df = self._failed.earlier(bounds_df, batch_no, like=failed_df)
        self._failed.append(failed_df, batch_no)
        if previous_failed_df is not None:
            failed_df = failed_df.unionByName(previous_failed_df.drop(BATCH))
        if self._slots.exists():
            existing_df = (
                self._slots.read()
                .where(is_affected_day)
                .join(bounds_df, outages.SLOT_KEY, "semi")
                .select(*bounds_df.columns)
            )
            bounds_df = outages.merge_time_bounds(bounds_df.unionByName(existing_df))
        self._slots.upsert(outages.build_slot_segments(bounds_df, failed_df))
        self._days.upsert(
            outages.build_day_segments(
                self._slots.read().where(is_affected_day), self.max_gap
            )
        )
        self.table.write(
            outages.with_downtime(
                outages.find_all_outages(self._days.read(), self.max_gap)
            )
        )

    def add_alerts(self, batch_df: DataFrame, _: int) -> None:
        alerts_df = materialize(batch_df)
        if not alerts_df.isEmpty():
            self._alerts.upsert(alerts_df)

    def alerts(self) -> DataFrame:
        """Return the watchdog alerts, each with a ``status`` based on the calls processed so far."""
        if not (self._alerts.exists() and self.table.exists()):
            return create_local_df(
                self.spark,
                [],
                "".join(f"{name} timestamp, " for name in watchdog.ALERT_TIME_COLUMNS)
                + "status string",
            )
        return watchdog.with_alert_status(self._alerts.read(), self.table.read())


def outage_episodes_stream(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    feed: StreamSource = StreamSource(),
    max_gap_seconds: int = outages.MAX_GAP_SECONDS,
) -> DataFrame:
    """Maintain a table of outages, detected from failed or missing health checks, with the 30-day downtime budget.

    An outage is a period longer than ``max_gap_seconds`` without a successful check. Late-arriving calls can shorten,
    split or retract it. In polling mode, a timer also raises a provisional alert when no successful check arrives:
    see ``OutageStore.alerts``.
    """
    store = OutageStore(spark, resolve_output_folder(spark, output), max_gap_seconds)
    calls_df = read_call_stream(spark, data, feed, "endpoint", "status_code")
    watchdog_query = None
    if feed.poll_seconds:
        watchdog_query = feed.start(
            watchdog.silence_alerts(calls_df, max_gap_seconds),
            f"{store.folder}/watchdog",
            store.add_alerts,
        )
    feed.run(calls_df, store.folder, store.add, companion=watchdog_query)
    return store.table.read()
