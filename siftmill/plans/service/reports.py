"""Traffic, latency and SLO reports. Calls are deduplicated and counted by event time, regardless of arrival order."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.functions.clock import timestamp_literal
from siftmill.operators.service import calls, latency, objectives
from siftmill.runtime import resolve_output_folder
from siftmill.sources.outputs import PartitionedTable
from siftmill.sources.tables import read_table


def _read_deduplicated_calls(
    spark: SparkSession, data: str, *columns: str
) -> DataFrame:
    """Read and deduplicate the service log. Duplicates are exact copies, so only the selected columns need shuffling."""
    return read_table(spark, data, "service_log").select("log_id", *columns).distinct()


def trailing_request_totals(spark: SparkSession, data: str) -> DataFrame:
    """Compute each endpoint's call, error and prediction totals over the trailing hour, day and week."""
    return calls.trailing_totals(
        _read_deduplicated_calls(
            spark, data, "ts", "endpoint", "status_code", "predicted_class"
        )
    )


def error_breakdown(spark: SparkSession, data: str) -> DataFrame:
    """Count failed calls, including timeouts, by day, endpoint and error type."""
    return calls.errors_by_kind(
        _read_deduplicated_calls(
            spark, data, "ts", "endpoint", "status_code", "error_type", "client_ip"
        )
    )


def prediction_distribution(spark: SparkSession, data: str) -> DataFrame:
    """Count each model's daily predictions by class and probability bucket."""
    return calls.predictions_by_bucket(
        _read_deduplicated_calls(
            spark, data, "ts", "model_name", "probability", "predicted_class"
        )
    )


def drift_weekly_counts(spark: SparkSession, data: str) -> DataFrame:
    """Count drift detections per week and model, and check them against the SLO of fewer than two."""
    return calls.weekly_detections(
        _read_deduplicated_calls(spark, data, "ts", "model_name", "drift")
    )


def latency_histogram(spark: SparkSession, data: str) -> DataFrame:
    """Build each endpoint's daily cumulative histograms of request, inference and preprocessing time."""
    return latency.daily_histograms(
        _read_deduplicated_calls(
            spark, data, "ts", "endpoint", *latency.MEASURE_COLUMNS.values()
        )
    )


def latency_bucket_quantiles(
    spark: SparkSession, data: str, *, endpoint: str = calls.PREDICT
) -> DataFrame:
    """Estimate an endpoint's p50, p95 and p99 per five-minute window from histogram buckets, as dashboards do."""
    calls_df = _read_deduplicated_calls(
        spark, data, "ts", "endpoint", *latency.MEASURE_COLUMNS.values()
    )
    return latency.window_quantiles(calls_df.where(F.col("endpoint") == endpoint))


def latency_percentiles(spark: SparkSession, data: str) -> DataFrame:
    """Compute each endpoint's exact daily latency percentiles and failure rate, and check the release gate."""
    return latency.daily_percentiles(
        _read_deduplicated_calls(
            spark, data, "ts", "endpoint", "status_code", "duration_s"
        )
    )


def latency_percentiles_approx(spark: SparkSession, data: str) -> DataFrame:
    """Estimate latency percentiles per client and endpoint, with a rank error of at most 0.1%."""
    return latency.client_percentiles(
        _read_deduplicated_calls(spark, data, "client_ip", "endpoint", "duration_s")
    )


def availability_budget(spark: SparkSession, data: str) -> DataFrame:
    """Track rolling 30-day availability against the 99.5% SLO, and the remaining downtime budget."""
    return objectives.rolling_availability(
        _read_deduplicated_calls(spark, data, "ts", "endpoint", "status_code")
    )


def slo_weekly_report(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    weeks: Sequence[str] = (),
) -> DataFrame:
    """Write the weekly compliance report for the latency, error-rate and availability SLOs.

    Pass ``weeks`` (ISO dates of Mondays) to recompute and overwrite only those partitions, e.g. for late-arriving data.
    """
    report = PartitionedTable(
        spark, f"{resolve_output_folder(spark, output)}/weekly_objectives", "week_start"
    )
    calls_df = _read_deduplicated_calls(
        spark, data, "ts", "endpoint", "status_code", *latency.MEASURE_COLUMNS.values()
    )
    if not weeks:
        return report.write(objectives.weekly_compliance(calls_df))
    week_starts = sorted(map(date.fromisoformat, weeks))
    if any(day.weekday() for day in week_starts):
        raise ValueError("Name each week by its Monday.")
    start = timestamp_literal(str(week_starts[0]))
    end = timestamp_literal(str(week_starts[-1] + timedelta(weeks=1)))
    calls_in_range = calls_df.where((F.col("ts") >= start) & (F.col("ts") < end))
    report.replace(map(str, week_starts), objectives.weekly_compliance(calls_in_range))
    return report.read()
