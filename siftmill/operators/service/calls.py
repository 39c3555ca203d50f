"""Column expressions and traffic aggregations for the service call log.

Aggregations expect deduplicated calls. Time-windowed counts are additive, so a stream can update them per micro-batch.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from siftmill.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    period_index,
    utc_day,
    utc_week_start,
)
from siftmill.functions.columns import finite_or_null, case_when
from siftmill.runtime import materialize

PREDICT = "/predict"
DRIFT = "/drift"
HEALTH = "/health"
METRICS = "/metrics"
WINDOW = 5 * SECONDS_PER_MINUTE
SLOW_SECONDS = 1.0
GATEWAY_TIMEOUT = 504
CALLS_PER_ALLOWED_ERROR = 1000
MAX_WEEKLY_DETECTIONS = 1
PROBABILITY_BUCKETS = 10

# Maximum calls per client per minute.
RATE_LIMITS = {PREDICT: 100, DRIFT: 20}
DEFAULT_RATE_LIMIT = 200


def is_success() -> Column:
    return F.col("status_code").between(200, 399)


def is_server_error() -> Column:
    return F.col("status_code") >= 500


def valid_seconds(name: str = "duration_s") -> Column:
    """Return the duration if it is finite and non-negative, otherwise null."""
    return F.when(F.col(name) >= 0, finite_or_null(F.col(name)))


def coalesce_unknown(name: str) -> Column:
    return F.coalesce(name, F.lit("unknown")).alias(name)


def is_drift_detection() -> Column:
    """Return whether the call was a drift check that detected drift."""
    drift = F.col("drift")
    return F.coalesce(
        (drift.numeric_features > 0)
        | (drift.categorical_features > 0)
        | drift.prediction,
        F.lit(False),
    )


def is_slow(threshold_seconds: float = SLOW_SECONDS) -> Column:
    """Return whether a call exceeded the latency threshold. Scrapes of the metrics endpoint are excluded."""
    duration = F.col("duration_s")
    return (
        (duration > threshold_seconds)
        & (duration < float("inf"))
        & (F.col("endpoint") != METRICS)
    )


def meets_error_objective(server_errors: Column, calls: Column) -> Column:
    """Return whether the server error rate is below 0.1%, using integer arithmetic."""
    return server_errors * CALLS_PER_ALLOWED_ERROR < calls


def _group_by_window(
    calls: DataFrame, window: Column, *keys: str | Column, name: str = "window_start"
) -> GroupedData:
    return calls.withColumn("window", window).groupBy(
        F.col("window.start").alias(name), *keys
    )


def request_counts(calls: DataFrame) -> DataFrame:
    """Aggregate call count, valid duration count and total duration per five-minute window, endpoint and status."""
    status = F.when(is_success(), "success").otherwise("error").alias("status")
    return _group_by_window(
        calls, F.window("ts", f"{WINDOW} seconds"), "endpoint", status
    ).agg(
        F.count("*").alias("calls"),
        F.count(valid_seconds()).alias("timed"),
        F.sum(valid_seconds()).alias("seconds"),
    )


def request_rates(counts: DataFrame) -> DataFrame:
    """Compute the request rate and mean duration from ``request_counts``."""
    rates = {
        "rate_per_s": F.col("calls") / WINDOW,
        "mean_duration_s": F.try_divide("seconds", "timed"),
    }
    return counts.withColumns(rates).drop("timed", "seconds")


def rolling_error_counts(calls: DataFrame) -> DataFrame:
    """Count calls and errors in five-minute sliding windows with a one-minute slide."""
    return _group_by_window(calls, F.window("ts", f"{WINDOW} seconds", "1 minute")).agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("status_code").between(400, 499)).alias("client_errors"),
        F.count_if(is_server_error()).alias("server_errors"),
    )


def error_rates(counts: DataFrame) -> DataFrame:
    """Compute the server error rate from ``rolling_error_counts``. Client errors do not count against the SLO."""
    errors = F.col("server_errors")
    calls = F.col("calls")
    return counts.withColumns(
        {
            "error_rate": errors / calls,
            "objective_met": meets_error_objective(errors, calls),
        }
    )


def client_counts(calls: DataFrame) -> DataFrame:
    """Count calls per minute, client and endpoint."""
    grouped = _group_by_window(
        calls, F.window("ts", "1 minute"), "client_ip", "endpoint", name="minute_start"
    )
    return grouped.agg(F.count("*").alias("calls"))


def clients_over_limit(counts: DataFrame) -> DataFrame:
    """Return the ``client_counts`` rows that exceed their endpoint's rate limit."""
    limit = case_when(
        [
            (F.col("endpoint") == endpoint, max_calls)
            for endpoint, max_calls in RATE_LIMITS.items()
        ],
        DEFAULT_RATE_LIMIT,
    )
    return counts.where(F.col("calls") > limit).withColumns(
        {"call_limit": limit, "excess": F.col("calls") - limit}
    )


def trailing_totals(calls: DataFrame) -> DataFrame:
    """Compute each endpoint's trailing 1-hour, 24-hour and 7-day totals for every hour with traffic.

    The window functions run over hourly aggregates, so their input scales with the time range rather than with traffic.
    """

    def trailing_sum(name: str, hours: int) -> Column:
        return F.sum(name).over(
            Window.partitionBy("endpoint").orderBy("hour").rangeBetween(1 - hours, 0)
        )

    hourly = calls.groupBy(
        "endpoint", period_index(F.col("ts"), SECONDS_PER_HOUR).alias("hour")
    ).agg(
        F.count("*").alias("calls_1h"),
        F.count_if(~is_success()).alias("errors"),
        F.count("predicted_class").alias("predictions"),
    )
    return hourly.select(
        "endpoint",
        F.timestamp_seconds((F.col("hour") + 1) * SECONDS_PER_HOUR).alias("hour_end"),
        "calls_1h",
        trailing_sum("calls_1h", 24).alias("calls_24h"),
        trailing_sum("calls_1h", 7 * 24).alias("calls_7d"),
        trailing_sum("errors", 24).alias("errors_24h"),
        trailing_sum("predictions", 24).alias("predictions_24h"),
    )


def errors_by_kind(calls: DataFrame) -> DataFrame:
    """Count failed calls and distinct affected clients per day, endpoint and error kind."""
    fallback_kind = F.when(
        F.col("status_code") == GATEWAY_TIMEOUT, "timeout"
    ).otherwise("other")
    error_kind = F.when(~is_success(), F.coalesce("error_type", fallback_kind)).alias(
        "error_kind"
    )
    counts_by_kind = materialize(
        calls.groupBy(utc_day(F.col("ts")).alias("day"), "endpoint", error_kind).agg(
            F.count("*").alias("errors"),
            F.count_if(is_server_error()).alias("server_errors"),
            F.count_distinct(F.when(~is_success(), F.col("client_ip"))).alias(
                "clients"
            ),
        )
    )
    totals = counts_by_kind.groupBy("day", "endpoint").agg(
        F.sum("errors").alias("calls")
    )
    error_counts = counts_by_kind.where(F.col("error_kind").isNotNull()).join(
        totals, ["day", "endpoint"]
    )
    return error_counts.withColumn("share", F.col("errors") / F.col("calls")).drop(
        "calls"
    )


def predictions_by_bucket(calls: DataFrame) -> DataFrame:
    """Count each model's daily predictions in ten probability buckets, including empty buckets."""
    probability = F.col("probability")
    bucket_numbers = range(1, PROBABILITY_BUCKETS + 1)
    bucket = case_when(
        (probability <= number / PROBABILITY_BUCKETS, number)
        for number in bucket_numbers
    )
    counts = F.struct(
        F.count("*").alias("predictions"),
        F.count_if(F.col("predicted_class") == "Yes").alias("predicted_yes"),
        F.count_if(F.col("predicted_class") == "No").alias("predicted_no"),
    )
    cumulative_window = Window.partitionBy("day", "model_name").orderBy("bucket_no")
    return (
        calls.where(probability.between(0, 1))
        .groupBy(
            utc_day(F.col("ts")).alias("day"),
            coalesce_unknown("model_name"),
            bucket.alias("bucket_no"),
        )
        .agg(counts.alias("counts"))
        .groupBy("day", "model_name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bucket_no", "counts"))).alias(
                "buckets"
            )
        )
        .withColumn("bucket_no", F.explode(F.lit(list(bucket_numbers))))
        .withColumn("counts", F.try_element_at("buckets", "bucket_no"))
        .select("day", "model_name", "bucket_no", "counts.*")
        .fillna(0)
        .withColumn("cumulative_count", F.sum("predictions").over(cumulative_window))
    )


def weekly_detections(calls: DataFrame) -> DataFrame:
    """Count drift checks and detections per week and model, broken down by drift type."""
    numeric_drifts, categorical_drifts = (
        F.coalesce(F.when(is_drift_detection(), F.col("drift")[name]), F.lit(0)).cast(
            "bigint"
        )
        for name in ("numeric_features", "categorical_features")
    )
    detections = F.count_if(is_drift_detection())
    return (
        calls.where(F.col("drift").isNotNull())
        .groupBy(
            utc_week_start(F.col("ts")).alias("week_start"),
            coalesce_unknown("model_name"),
        )
        .agg(
            F.count("*").alias("checks"),
            detections.alias("detections"),
            F.sum(numeric_drifts).alias("numeric_drifts"),
            F.sum(categorical_drifts).alias("categorical_drifts"),
            F.count_if("drift.prediction").alias("prediction_drifts"),
            F.coalesce(
                F.max(
                    F.when(is_drift_detection(), numeric_drifts + categorical_drifts)
                ),
                F.lit(0),
            ).alias("max_features_drifted"),
            (detections <= MAX_WEEKLY_DETECTIONS).alias("objective_met"),
        )
    )
