"""Latency histograms, histogram-based quantiles, and exact and approximate percentiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftmill.functions.clock import SECONDS_PER_DAY, period_start, utc_day
from siftmill.functions.columns import let_bind, typed_literal
from siftmill.operators.groups import exact_quantile, with_running_totals
from siftmill.operators.service.calls import WINDOW, coalesce_unknown, valid_seconds

# The log column for each measure, and the upper bounds of its histogram buckets in seconds.
MEASURE_COLUMNS = {
    "request": "duration_s",
    "inference": "inference_s",
    "preprocess": "preprocess_s",
}
BUCKET_EDGES = {
    "request": (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0),
    "inference": (0.001, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0),
    "preprocess": (0.001, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5),
}
PERCENTILES = (50, 95, 99)

# Daily metrics must stay below these limits to pass the release gate.
RELEASE_GATE = {"p95": 0.5, "p99": 1.0, "failure_rate": 0.01}
# The relative rank error of an approximate percentile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2500
# A stored KLL sketch is exact up to this many values. Above that, it retains at most three times as many, and its
# rank error is below 0.04% with 99% confidence.
KLL_SIZE = 8192
WINDOW_DURATIONS = {"five_minutes": WINDOW, "day": SECONDS_PER_DAY}
SKETCH_KEYS = ["window_start", "span", "measure"]


def bucket_counts(measure: str) -> list[Column]:
    """Return aggregates for a measure's cumulative bucket counts, followed by its total. Counts are additive across groups."""
    value = valid_seconds(MEASURE_COLUMNS[measure])
    return [
        *(F.count_if(value <= edge) for edge in BUCKET_EDGES[measure]),
        F.count(value),
    ]


def histogram_aggregates() -> list[Column]:
    """Return one array of ``bucket_counts`` aggregates per measure, aliased to the measure name."""
    return [
        F.array(*bucket_counts(measure)).alias(measure) for measure in MEASURE_COLUMNS
    ]


def bucket_quantile(histogram: Column, measure: str, percentile: int) -> Column:
    """Estimate a quantile by linear interpolation within its bucket, capped at the last edge. Null for an empty histogram."""
    edges = typed_literal([0.0, *BUCKET_EDGES[measure]], "array<double>")
    num_buckets = len(BUCKET_EDGES[measure])
    rank_in_hundredths = histogram[num_buckets] * percentile

    def interpolate(bucket: Column) -> Column:
        count_below = F.coalesce(F.get(histogram, bucket - 1), F.lit(0))
        fraction = (rank_in_hundredths - 100 * count_below) / (
            100 * (histogram[bucket] - count_below)
        )
        interpolated = edges[bucket] + (edges[bucket + 1] - edges[bucket]) * fraction
        return F.when(bucket < num_buckets, interpolated).otherwise(
            BUCKET_EDGES[measure][-1]
        )

    bucket_index = F.size(
        F.filter(histogram, lambda count: 100 * count < rank_in_hundredths)
    )
    return F.when(rank_in_hundredths > 0, let_bind(bucket_index, interpolate))


def daily_histograms(calls: DataFrame) -> DataFrame:
    """Return one row per day, endpoint, non-empty measure and bucket. The last bucket has no upper bound."""
    edges = typed_literal(
        {measure: [*edges, None] for measure, edges in BUCKET_EDGES.items()},
        "map<string, array<double>>",
    )
    return (
        calls.groupBy(utc_day(F.col("ts")).alias("day"), "endpoint")
        .agg(*histogram_aggregates())
        .unpivot(["day", "endpoint"], list(MEASURE_COLUMNS), "measure", "histogram")
        .where(F.element_at("histogram", -1) > 0)
        .select(
            "day",
            "endpoint",
            "measure",
            F.posexplode("histogram").alias("bucket", "cumulative_count"),
        )
        .select(
            "day",
            "endpoint",
            "measure",
            (F.col("bucket") + 1).alias("bucket_no"),
            edges[F.col("measure")][F.col("bucket")].alias("upper_edge"),
            "cumulative_count",
        )
    )


def window_quantiles(calls: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 from histogram buckets for each five-minute window and non-empty measure."""

    def build_summary(measure: str) -> Column:
        quantiles = (
            bucket_quantile(F.col(measure), measure, percentile).alias(f"p{percentile}")
            for percentile in PERCENTILES
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.element_at(measure, -1).alias("n"),
            *quantiles,
        )

    histograms = calls.groupBy(
        period_start(F.col("ts"), WINDOW).alias("window_start")
    ).agg(*histogram_aggregates())
    return histograms.select(
        "window_start", F.inline(F.array(*map(build_summary, MEASURE_COLUMNS)))
    ).where(F.col("n") > 0)


def daily_percentiles(calls: DataFrame) -> DataFrame:
    """Compute exact percentiles and the failure rate per day and endpoint, and check them against the release gate."""
    keys = ["day", "endpoint"]
    seconds = F.col("seconds")
    call_count = F.sum("n")
    duration_counts = (
        calls.where(valid_seconds().isNotNull())
        .groupBy(
            utc_day(F.col("ts")).alias("day"),
            "endpoint",
            F.col("duration_s").alias("seconds"),
        )
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("status_code") >= 400).alias("failures"),
        )
    )
    summary = (
        with_running_totals(duration_counts, keys, seconds, ["n"])
        .groupBy(*keys)
        .agg(
            call_count.alias("calls"),
            (F.sum("failures") / call_count).alias("failure_rate"),
            (F.sum(seconds * F.col("n")) / call_count).alias("mean_s"),
            *(
                exact_quantile("seconds", "n", percentile / 100).alias(f"p{percentile}")
                for percentile in PERCENTILES
            ),
            F.max(seconds).alias("max_s"),
        )
    )
    return summary.withColumn(
        "gate_passed",
        F.least(*(F.round(name, 9) < limit for name, limit in RELEASE_GATE.items())),
    )


def client_percentiles(calls: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Estimate percentiles per client and endpoint with mergeable sketches, whose size does not grow with call volume."""
    estimates = F.percentile_approx(
        "duration_s", [percentile / 100 for percentile in PERCENTILES], accuracy
    )
    return (
        calls.where(valid_seconds().isNotNull())
        .groupBy(coalesce_unknown("client_ip"), "endpoint")
        .agg(
            F.count("*").alias("calls"),
            *(
                estimates[i].alias(f"p{percentile}")
                for i, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def merge_sketches(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Merge partial ``n``, ``max_s`` and ``sketch`` aggregates by key. The first two stay exact, and rank error does not grow."""
    merged_sketch = F.kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch")
    return parts.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.max("max_s").alias("max_s"), merged_sketch
    )


def window_sketches(calls: DataFrame) -> DataFrame:
    """Compute ``n``, ``max_s`` and a KLL ``sketch`` per measure and window for all ``WINDOW_DURATIONS`` in a single pass."""
    start = period_start(F.col("ts"), WINDOW).alias("start")
    durations = calls.select(
        start,
        *(
            valid_seconds(column).alias(measure)
            for measure, column in MEASURE_COLUMNS.items()
        ),
    )
    unpivoted = durations.unpivot(
        "start", list(MEASURE_COLUMNS), "measure", "seconds"
    ).dropna()
    sketch = F.kll_sketch_agg_double("seconds", KLL_SIZE).alias("sketch")
    base_sketches = unpivoted.groupBy("start", "measure").agg(
        F.count("*").alias("n"), F.max("seconds").alias("max_s"), sketch
    )
    windows = (
        F.struct(
            F.lit(span).alias("span"),
            period_start(F.col("start"), seconds).alias("window_start"),
        )
        for span, seconds in WINDOW_DURATIONS.items()
    )
    return merge_sketches(
        base_sketches.select("*", F.inline(F.array(*windows))), SKETCH_KEYS
    )
