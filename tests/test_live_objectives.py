"""Test streaming percentiles against exact ranks, and outage detection with late or missing events."""

import math
import random
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pytest

from siftmill.operators.service.latency import (
    KLL_SIZE,
    MEASURE_COLUMNS,
    PERCENTILES,
    WINDOW_DURATIONS,
)
from siftmill.operators.service.objectives import LATENCY_TARGETS
from siftmill.streaming.feeds import StreamSource
from siftmill.streaming.objectives import (
    OutageStore,
    latency_objectives_stream,
    outage_episodes_stream,
)
from tests.support import (
    assert_same_rows,
    timestamp_at,
    rows,
    run_reference_query,
    read_table_rows,
)

ONE_FILE_PER_BATCH = StreamSource(files_per_batch=1)


def assert_within_rank_error(actual: list[dict], calls: list[dict]) -> None:
    windows = defaultdict(list)
    for call in {
        call["log_id"]: call for call in calls if call["endpoint"] == "/predict"
    }.values():
        for measure, value in (
            (measure, call.get(column)) for measure, column in MEASURE_COLUMNS.items()
        ):
            for span, seconds in (
                WINDOW_DURATIONS.items()
                if value is not None and 0 <= value < math.inf
                else ()
            ):
                windows[
                    span,
                    datetime.fromtimestamp(
                        call["ts"].timestamp() // seconds * seconds, UTC
                    ),
                    measure,
                ].append(value)
    assert len(actual) == len(windows)
    for row in actual:
        values = np.array(windows[row["span"], row["window_start"], row["measure"]])
        assert (row["n"], row["max_s"]) == (len(values), values.max())
        assert values.min() <= row["p50"] <= row["p95"] <= row["p99"] <= values.max()
        for percentile in PERCENTILES:
            assert (values < row[f"p{percentile}"]).sum() <= (
                percentile / 100 + 0.001
            ) * len(values) + 1
            assert (values <= row[f"p{percentile}"]).sum() >= (
                percentile / 100 - 0.001
            ) * len(values) - 1
        targets = LATENCY_TARGETS[row["measure"]].items()
        assert row["objectives_met"] == all(
            round(row[f"p{percentile}"], 9) < limit for percentile, limit in targets
        )


def test_percentiles_are_within_rank_error_for_every_window(spark, any_data):
    assert_within_rank_error(
        rows(latency_objectives_stream(spark, any_data)),
        read_table_rows(any_data, "service_log"),
    )


def test_rank_error_bound_holds_across_batches_duplicates_and_restart(
    spark, tables, output
):
    rng = np.random.default_rng(1)
    count = 30 * KLL_SIZE
    times = pa.array(
        int(timestamp_at().timestamp()) * 10**6
        + rng.integers(-(10**8), 5 * 10**8, count),
        pa.timestamp("us", "UTC"),
    )
    durations = np.sort(rng.lognormal(-3, 1, count))
    calls = pa.table(
        {
            "log_id": range(count),
            "ts": times,
            "endpoint": ["/predict"] * count,
            "duration_s": durations,
        }
    )
    latency_objectives_stream(
        spark, tables.add("service_log", calls[: count // 3]), output=output
    )
    for batch in (
        calls[count // 2 :],
        calls[:10],
        calls[count // 4 : count // 2 + 999],
    ):
        tables.add("service_log", batch)
    actual = rows(
        latency_objectives_stream(
            spark, tables.folder, output=output, feed=ONE_FILE_PER_BATCH
        )
    )
    assert_within_rank_error(actual, calls.to_pylist())
    totals_df = spark.read.parquet(f"{output}/latency_objectives/totals")
    assert totals_df.selectExpr("max(length(sketch))").first()[0] < 8 * 3.1 * KLL_SIZE


def probe(
    log_id: int, seconds: float, status: int = 200, endpoint: str = "/health"
) -> dict:
    return {
        "log_id": log_id,
        "ts": timestamp_at(seconds=seconds),
        "endpoint": endpoint,
        "status_code": status,
    }


def test_late_events_shorten_split_and_retract_outages(spark, tables, output):
    def run_batch(*calls: dict) -> list[tuple]:
        actual = rows(
            outage_episodes_stream(
                spark, tables.add("service_log", list(calls)), output=output
            ),
            "started_at",
        )
        assert_same_rows(
            actual, run_reference_query(tables.folder, "outage_episodes_stream")
        )
        return [
            (
                (row["started_at"] - timestamp_at()).total_seconds(),
                *list(row.values())[2:6],
            )
            for row in actual
        ]

    assert run_batch(probe(1, -100, endpoint="/predict"), probe(2, 300, 503)) == [
        (-100, 400, True, 1, "failing")
    ]
    assert run_batch(
        probe(3, 100), probe(4, 100, 500), probe(2, 300, 503), probe(5, -95)
    ) == [
        (-95, 195, False, 1, "failing"),
        (100, 200, True, 2, "failing"),
    ]
    assert run_batch(probe(6, 10), probe(7, 190), probe(8, 210)) == [
        (-95, 105, False, 0, "silent")
    ]


def test_handles_out_of_order_probes_and_downtime_over_a_month(spark, tables, output):
    rng, day_seconds = random.Random(3), 86_400
    offsets = [
        day * day_seconds + 15 * rng.randrange(-200, 200)
        for day in (0, 1, 29, 30, 31, 95)
        for _ in range(200)
    ]
    calls = [
        probe(log_id, seconds, rng.choice([200, 503]))
        for log_id, seconds in enumerate(offsets)
    ]
    shuffled_calls = rng.sample(
        [*calls, *calls[::5], probe(-1, 50 * day_seconds, 500)], len(calls) * 6 // 5 + 1
    )
    for start in range(3):
        tables.add("service_log", shuffled_calls[start::3])
    actual = rows(
        outage_episodes_stream(
            spark, tables.folder, output=output, feed=ONE_FILE_PER_BATCH
        )
    )
    assert_same_rows(
        actual, run_reference_query(tables.folder, "outage_episodes_stream")
    )
    assert max(row["downtime_hours"] for row in actual) == 720 and any(
        row["budget_met"] for row in actual
    )
    long_gaps = rows(
        outage_episodes_stream(spark, tables.folder, output=output, max_gap_seconds=210)
    )
    assert {row["started_at"] for row in long_gaps} == {
        row["started_at"] for row in actual if row["duration_s"] > 210
    }


def test_idle_stream_raises_alert_that_later_events_withdraw_or_confirm(
    spark, tables, output
):
    store = OutageStore(spark, output, 3)
    data = tables.add("service_log", [probe(1, 0)])

    def wait_for_alerts(*statuses: str) -> None:
        deadline = time.monotonic() + 120
        while (
            tuple(row["status"] for row in rows(store.alerts(), "silent_since"))
            != statuses
        ):
            assert time.monotonic() < deadline and (
                not future.done() or future.result() is None
            )
            time.sleep(0.5)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            outage_episodes_stream,
            spark,
            data,
            output=output,
            feed=StreamSource(poll_seconds=1),
            max_gap_seconds=3,
        )
        try:
            wait_for_alerts("provisional")
            tables.add("service_log", [probe(2, 2)])
            wait_for_alerts("withdrawn", "provisional")
            tables.add("service_log", [probe(3, 60)])
            wait_for_alerts("withdrawn", "confirmed", "provisional")
        finally:
            for query in spark.streams.active[:1]:
                query.stop()
    assert [row["duration_s"] for row in rows(future.result())] == [
        58
    ] and not spark.streams.active


def test_max_gap_must_be_positive(spark, output):
    with pytest.raises(ValueError, match="gap"):
        OutageStore(spark, output, 0)
