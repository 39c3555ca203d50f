"""Streams over the service log: rates, errors, slow calls, rate limits, alerts and retraining triggers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.operators.groups import add_up
from siftmill.operators.service import alerts, calls, triggers
from siftmill.runtime import resolve_output_folder
from siftmill.sources.outputs import UpsertTable
from siftmill.streaming.feeds import StreamSource
from siftmill.streaming.history import MergeFn, RunningAggregates, TransformFn

DEDUP_KEY = ("log_id", "ts")


def read_call_stream(
    spark: SparkSession,
    data: str,
    feed: StreamSource,
    *columns: str | Column,
    wanted: Column | bool = True,
) -> DataFrame:
    """Stream the calls that match ``wanted``. Filtering happens first, so no state is stored for other calls."""
    return (
        feed.read(spark, data, "service_log")
        .where(F.lit(wanted))
        .select(*DEDUP_KEY, *columns)
    )


def maintain_window_aggregates(
    feed: StreamSource,
    calls_df: DataFrame,
    folder: str,
    keys: list[str],
    count: TransformFn,
    finalize: TransformFn,
    merge: MergeFn = add_up,
) -> DataFrame:
    """Aggregate each micro-batch with ``count``, merge it into the running totals, apply ``finalize`` and upsert.

    The first column in ``keys`` is the window start.
    """
    totals = RunningAggregates(folder, keys, F.col(keys[0]), merge)
    table = UpsertTable(calls_df.sparkSession, f"{folder}/table", keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(finalize(totals.add(count(batch_df), batch_id)))

    feed.run_once_each(calls_df, folder, *DEDUP_KEY, process_batch)
    return table.read()


def request_rate_stream(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Maintain the five-minute request rate and mean latency for each endpoint and status."""
    calls_df = read_call_stream(
        spark, data, feed, "endpoint", "status_code", "duration_s"
    )
    folder = f"{resolve_output_folder(spark, output)}/request_rates"
    keys = ["window_start", "endpoint", "status"]
    return maintain_window_aggregates(
        feed, calls_df, folder, keys, calls.request_counts, calls.request_rates
    )


def error_rate_stream(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Track the rolling five-minute server-error rate of predictions against the 0.1% SLO."""
    predictions_df = read_call_stream(
        spark, data, feed, "status_code", wanted=F.col("endpoint") == calls.PREDICT
    )
    folder = f"{resolve_output_folder(spark, output)}/error_rates"
    return maintain_window_aggregates(
        feed,
        predictions_df,
        folder,
        ["window_start"],
        calls.rolling_error_counts,
        calls.error_rates,
    )


def slow_requests_stream(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    feed: StreamSource = StreamSource(),
    seconds: float = calls.SLOW_SECONDS,
) -> DataFrame:
    """Write calls that exceed the latency threshold to a table as they arrive."""
    folder = f"{resolve_output_folder(spark, output)}/slow_requests"
    columns = ("endpoint", "client_ip", "status_code")
    slow_calls_df = read_call_stream(
        spark, data, feed, *columns, "duration_s", wanted=calls.is_slow(seconds)
    )
    table = UpsertTable(spark, f"{folder}/table", ["log_id"])
    feed.run_once_each(
        slow_calls_df, folder, *DEDUP_KEY, lambda batch_df, _: table.upsert(batch_df)
    )
    return table.read()


def over_limit_clients_stream(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Record the clients that exceed an endpoint's per-minute rate limit. The limit is not enforced."""
    client_calls_df = read_call_stream(
        spark,
        data,
        feed,
        "client_ip",
        "endpoint",
        wanted=F.col("client_ip").isNotNull(),
    )
    folder = f"{resolve_output_folder(spark, output)}/clients_over_limit"
    keys = ["minute_start", "client_ip", "endpoint"]
    return maintain_window_aggregates(
        feed,
        client_calls_df,
        folder,
        keys,
        calls.client_counts,
        calls.clients_over_limit,
    )


def alert_episodes_stream(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Maintain a table of alert episodes for sustained high latency, sustained errors and detected drift.

    Each micro-batch re-evaluates only the days affected by its calls, so a late-arriving call can still
    start, extend, split or cancel an episode. Only episodes that overlap or border those days are rewritten.
    """
    folder = f"{resolve_output_folder(spark, output)}/alerts"
    ticks = UpsertTable(spark, f"{folder}/ticks", ["endpoint", "tick"])
    totals = RunningAggregates(
        folder, ticks.keys, F.timestamp_seconds(F.col("tick") * alerts.TICK_SECONDS)
    )
    spans = UpsertTable(spark, f"{folder}/true_spans", ["endpoint", "day"])
    episodes = UpsertTable(
        spark, f"{folder}/table", ["alert", "endpoint", "started_at"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_days_df = alerts.affected_endpoint_days(
            ticks.upsert(totals.add(alerts.count_by_tick(batch_df), batch_id))
        )
        first_day, last_day = (
            day or 0 for day in affected_days_df.agg(F.min("day"), F.max("day")).first()
        )
        in_range = F.col("tick").between(
            (first_day - 1) * alerts.TICKS_PER_DAY,
            (last_day + 1) * alerts.TICKS_PER_DAY,
        )
        spans.upsert(
            alerts.find_breach_spans(ticks.read().where(in_range)).join(
                affected_days_df, spans.keys, "semi"
            ),
            clearing=affected_days_df,
        )
        if episodes.exists():
            stale_df = episodes.read().where(
                alerts.overlaps_or_borders_days(first_day, last_day)
            )
            episodes.upsert(
                alerts.recompute_episodes(stale_df, spans.read(), first_day, last_day),
                clearing=stale_df,
            )
        else:
            episodes.upsert(alerts.find_alert_episodes(spans.read()))

    calls_df = read_call_stream(
        spark, data, feed, "endpoint", "error_type", "duration_s", "drift"
    )
    feed.run_once_each(calls_df, folder, *DEDUP_KEY, process_batch)
    return episodes.read()


def retrain_triggers_stream(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Maintain a table of the drift detections that trigger retraining: at most one per model in 24 hours.

    Detections are stored too, because a late-arriving one can shift every subsequent trigger.
    """
    folder = f"{resolve_output_folder(spark, output)}/retrain_triggers"
    detections = UpsertTable(
        spark, f"{folder}/detections", ["model_name", "ts", "log_id"]
    )
    table = UpsertTable(spark, f"{folder}/table", ["model_name", "trigger_no"])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_detections_df = detections.upsert(batch_df)
        if table.exists():
            table.upsert(
                triggers.recompute_triggers(
                    table.read(), detections.read(), new_detections_df
                )
            )
        else:
            table.upsert(triggers.find_triggers(detections.read()))

    calls_df = read_call_stream(
        spark,
        data,
        feed,
        calls.coalesce_unknown("model_name"),
        wanted=calls.is_drift_detection(),
    )
    feed.run_once_each(calls_df, folder, *DEDUP_KEY, process_batch)
    return table.read()
