"""Streaming jobs match the batch result regardless of arrival order, micro-batch boundaries and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from siftmill.catalog import JOBS
from siftmill.sources.outputs import UpsertTable
from siftmill.streaming import service
from siftmill.streaming.feeds import StreamSource
from tests.support import (
    assert_same_rows,
    timestamp_at,
    rows,
    run_reference_query,
    read_table_rows,
)

SOURCE_TABLE_BY_JOB = {
    "request_rate_stream": "service_log",
    "error_rate_stream": "service_log",
    "slow_requests_stream": "service_log",
    "over_limit_clients_stream": "service_log",
    "alert_episodes_stream": "service_log",
    "retrain_triggers_stream": "service_log",
    "outage_episodes_stream": "service_log",
    "score_requests_stream": "posted_records",
    "drift_monitor_stream": "posted_records",
    "index_documents_stream": "parsed_docs",
}
ONE_FILE_PER_BATCH = StreamSource(files_per_batch=1)


def make_service_log_row(log_id, ts, **fields):
    return {
        "log_id": log_id,
        "ts": ts,
        "endpoint": "/predict",
        "status_code": 200,
        "duration_s": 0.01,
    } | fields


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_JOB)
def test_out_of_order_and_duplicate_rows_match_batch_across_restart(
    spark, tables, data, output, name
):
    source_rows = read_table_rows(data, SOURCE_TABLE_BY_JOB[name])
    source_rows += source_rows[::7]
    random.Random(2).shuffle(source_rows)
    tables.copy(data, "stop_words", "subscribers", "model_versions")
    JOBS[name](
        spark, tables.add(SOURCE_TABLE_BY_JOB[name], source_rows[::3]), output=output
    )
    for batch in (source_rows[1::3], [], source_rows[2::3]):
        tables.add(SOURCE_TABLE_BY_JOB[name], batch)
    assert_same_rows(
        JOBS[name](spark, tables.folder, output=output, feed=ONE_FILE_PER_BATCH),
        run_reference_query(data, name),
    )


@pytest.mark.parametrize(
    "name",
    [
        "request_rate_stream",
        "alert_episodes_stream",
        "retrain_triggers_stream",
        "outage_episodes_stream",
    ],
)
def test_batch_replay_is_idempotent_after_post_write_failure(
    spark, small_data, output, monkeypatch, name
):
    original_upsert = UpsertTable.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise InterruptedError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        JOBS[name](spark, small_data, output=output)
    assert_same_rows(
        JOBS[name](spark, small_data, output=output),
        run_reference_query(small_data, name),
    )


def test_polling_job_runs_until_stopped(spark, tables, output):
    data = tables.add("service_log", [make_service_log_row(1, timestamp_at())])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            service.request_rate_stream,
            spark,
            data,
            output=output,
            feed=StreamSource(poll_seconds=1),
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            tables.add(
                "service_log",
                [
                    make_service_log_row(1, timestamp_at()),
                    make_service_log_row(2, timestamp_at(seconds=1)),
                ],
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert [row["calls"] for row in rows(future.result())] == [2]


def test_late_events_extend_and_retract_episode_across_midnight(spark, tables, output):
    def ingest_and_get_episodes(log_rows):
        episodes = rows(
            service.alert_episodes_stream(
                spark, tables.add("service_log", log_rows), output=output
            )
        )
        assert_same_rows(
            episodes, run_reference_query(tables.folder, "alert_episodes_stream")
        )
        return [
            (row["started_at"], row["fired_at"], row["last_true_at"])
            for row in episodes
        ]

    assert (
        ingest_and_get_episodes(
            [make_service_log_row(1, timestamp_at(minutes=-2), error_type="boom")]
        )
        == []
    )
    assert ingest_and_get_episodes(
        [
            make_service_log_row(
                2, timestamp_at(minutes=-2, microseconds=1), error_type="boom"
            )
        ]
    ) == [(timestamp_at(minutes=-2), timestamp_at(minutes=3), timestamp_at(minutes=3))]
    assert (
        ingest_and_get_episodes(
            [
                make_service_log_row(log_id, timestamp_at(minutes=1))
                for log_id in range(3, 201)
            ]
        )
        == []
    )


def test_late_event_merges_multi_day_episodes_without_rewriting_others(
    spark, tables, output
):
    def ingest_and_get_episodes(hours):
        log_rows = [
            make_service_log_row(
                hour, timestamp_at(hours=hour), drift={"prediction": True}
            )
            for hour in hours
        ]
        episodes = rows(
            service.alert_episodes_stream(
                spark, tables.add("service_log", log_rows), output=output
            )
        )
        return sorted((row["started_at"], row["last_true_at"]) for row in episodes)

    def make_intervals(*hour_ranges):
        return [
            (timestamp_at(hours=start), timestamp_at(hours=end, seconds=-15))
            for start, end in hour_ranges
        ]

    assert ingest_and_get_episodes(
        [*range(108), *range(109, 240), 900]
    ) == make_intervals((0, 108), (109, 240), (900, 901))
    assert ingest_and_get_episodes([108]) == make_intervals((0, 240), (900, 901))
    latest_version_df = spark.read.parquet(
        str(max(Path(output).glob("alerts/table/output_version=*")))
    )
    assert {row["started_at"] for row in rows(latest_version_df)} == {
        timestamp_at(),
        timestamp_at(hours=109),
    }


def test_late_drift_detection_shifts_subsequent_triggers(spark, tables, output):
    def ingest_and_get_triggers(ts_by_log_id):
        log_rows = [
            make_service_log_row(log_id, ts, drift={"prediction": True})
            for log_id, ts in ts_by_log_id.items()
        ]
        triggers = rows(
            service.retrain_triggers_stream(
                spark, tables.add("service_log", log_rows), output=output
            ),
            "trigger_no",
        )
        assert_same_rows(
            triggers, run_reference_query(tables.folder, "retrain_triggers_stream")
        )
        return [(row["log_id"], row["suppressed"]) for row in triggers]

    assert ingest_and_get_triggers(
        {
            2: timestamp_at(),
            1: timestamp_at(),
            3: timestamp_at(days=1),
            4: timestamp_at(days=1, microseconds=1),
        }
    ) == [(1, 2), (4, 0)]
    assert ingest_and_get_triggers({5: timestamp_at(seconds=-1)}) == [(5, 2), (3, 1)]
    rng = random.Random(4)
    for first_id, days in ((100, range(3, 30)), (10_000, range(20, 40))):
        ingest_and_get_triggers(
            {
                first_id
                + n: timestamp_at(days=rng.choice(days), seconds=rng.uniform(-200, 200))
                for n in range(1500)
            }
        )


@pytest.mark.parametrize(
    "name", [name for name in SOURCE_TABLE_BY_JOB if name != "index_documents_stream"]
)
def test_deduplicates_rows_arriving_a_month_late(spark, tables, small_data, name):
    source_rows = read_table_rows(small_data, SOURCE_TABLE_BY_JOB[name])
    for batch in (source_rows[5:], source_rows[: len(source_rows) // 10]):
        tables.add(SOURCE_TABLE_BY_JOB[name], batch)
    data = tables.copy(small_data, "subscribers", "model_versions")
    assert_same_rows(
        JOBS[name](spark, data, feed=ONE_FILE_PER_BATCH),
        run_reference_query(small_data, name),
    )


def test_batch_reads_only_affected_day_partitions(spark, tables, output):
    def ingest_and_get_rates(log_rows):
        rates_df = service.request_rate_stream(
            spark, tables.add("service_log", log_rows), output=output
        )
        windows = rows(rates_df, "window_start")
        return [(row["calls"], row["mean_duration_s"]) for row in windows]

    assert ingest_and_get_rates(
        [
            make_service_log_row(1, timestamp_at(), duration_s=1.0),
            make_service_log_row(2, timestamp_at(days=30), duration_s=5.0),
        ]
    ) == [(1, 1.0), (1, 5.0)]
    other_day_files = list(
        Path(output).glob(
            f"*/*/event_day={int(timestamp_at(days=30).timestamp()) // 86_400}/*/*.parquet"
        )
    )
    for file in other_day_files:
        file.write_bytes(b"corrupted for this test")
    assert len(other_day_files) == 2
    assert ingest_and_get_rates(
        [
            make_service_log_row(1, timestamp_at(), duration_s=1.0),
            make_service_log_row(3, timestamp_at(), duration_s=2.0),
        ]
    ) == [(2, 1.5), (1, 5.0)]
