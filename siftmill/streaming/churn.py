"""Streaming jobs for posted customer records: scoring and daily drift monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.functions.clock import SECONDS_PER_DAY, utc_day
from siftmill.operators.churn import drift, requests
from siftmill.operators.churn.baseline import Baseline
from siftmill.operators.churn.drift import DriftThresholds
from siftmill.plans.churn.inputs import ModelSelector, read_customers
from siftmill.runtime import materialize, resolve_output_folder
from siftmill.sources.outputs import UpsertTable
from siftmill.streaming.feeds import StreamSource
from siftmill.streaming.history import RunningAggregates

DEDUP_KEY = ("record_id", "posted_at")


def score_requests_stream(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    feed: StreamSource = StreamSource(),
    model: ModelSelector = ModelSelector(),
) -> DataFrame:
    """Validate and score prediction requests as they arrive, processing each exactly once.

    Predictions are written to scored/ and all other requests to rejected/, with their rejection reasons. The model
    is reloaded each time the job starts.
    """
    folder = f"{resolve_output_folder(spark, output)}/answered_requests"
    serving_model = model.load(spark, data)
    scored_table, rejected_table = (
        UpsertTable(spark, f"{folder}/{name}", ["record_id"])
        for name in ("scored", "rejected")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        results_df = materialize(
            serving_model.answer(requests.validate(requests.parse_records(batch_df)))
        )
        scored_table.upsert(results_df.where(F.col("status") == "scored"))
        rejected_table.upsert(results_df.where(F.col("status") != "scored"))

    requests_df = feed.read(spark, data, "posted_records").where(
        F.col("endpoint") == requests.PREDICT
    )
    feed.run_once_each(requests_df, folder, *DEDUP_KEY, process_batch)
    return scored_table.read().unionByName(rejected_table.read()).drop("body")


def drift_monitor_stream(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    feed: StreamSource = StreamSource(),
    saved_baseline: str | None = None,
    limits: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Incrementally update daily feature drift over all incoming records.

    ``saved_baseline`` is the folder of an existing baseline, e.g. from a training run. If omitted, the baseline is
    computed from all subscribers on the first run and reloaded on later runs.
    """
    folder = f"{resolve_output_folder(spark, output)}/daily_drift"
    try:
        baseline = Baseline.load(spark, saved_baseline or folder)
    except FileNotFoundError:
        if saved_baseline:
            raise
        baseline = Baseline.build(read_customers(spark, data), folder)
    profile_table = UpsertTable(
        spark, f"{folder}/profiles", ["day", "feature", "category"]
    )
    day_start = F.timestamp_seconds(F.unix_date("day").cast("bigint") * SECONDS_PER_DAY)
    totals = RunningAggregates(
        folder, profile_table.keys, day_start, drift.merge_profiles
    )
    drift_table = UpsertTable(spark, f"{folder}/table", ["day", "feature"])

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        records_df = requests.parse_records(batch_df).where(requests.is_json_object())
        profiles_df = drift.profile_batches(
            records_df.withColumn("day", utc_day(F.col("posted_at"))), ["day"]
        )
        min_day, max_day = (
            profile_table.upsert(totals.add(profiles_df, batch_no))
            .agg(F.min("day"), F.max("day"))
            .first()
        )
        affected_df = profile_table.read().where(
            F.col("day").between(F.lit(min_day), F.lit(max_day))
        )
        drift_table.upsert(
            drift.compute_feature_drift(
                affected_df, ["day"], baseline.numeric, baseline.categorical, limits
            )
        )

    feed.run_once_each(
        feed.read(spark, data, "posted_records"), folder, *DEDUP_KEY, process_batch
    )
    return drift_table.read()
