"""Test drift statistics against known values, sketch rank error bounds, and weekly report reruns."""

import json
import math
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from siftmill.catalog import JOBS
from siftmill.operators.churn.drift import DriftThresholds
from siftmill.plans.churn import monitoring
from siftmill.plans.service import reports
from siftmill.sources.outputs import load
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_by_key,
    rows,
    run_reference_query,
)


def add_posted_batches(tables, batches):
    bodies = [
        (batch, body) for batch, records in enumerate(batches) for body in records
    ]
    common = {"endpoint": "/drift", "posted_at": timestamp_at()}
    records = [
        common | {"record_id": n, "batch_id": batch, "body": json.dumps(body)}
        for n, (batch, body) in enumerate(bodies)
    ]
    return tables.add("posted_records", records)


def test_population_stability_index_matches_known_values(spark, tables):
    tables.add(
        "subscribers",
        [{"row_id": row_id, "gender": value} for row_id, value in enumerate("AAAAB")],
    )
    data = add_posted_batches(
        tables,
        [
            [{"gender": value} for value in batch]
            for batch in ("AAAAB", "ABBBB", "A", ["A", None])
        ],
    )
    actual = collect_by_key(monitoring.drift_categorical(spark, data), "batch_id")
    assert (actual[0]["psi"], actual[0]["reason"]) == (
        pytest.approx(0, abs=1e-12),
        "stable",
    )
    assert (actual[1]["psi"], actual[1]["drifted"]) == (
        pytest.approx(1.2 * math.log(4)),
        True,
    )
    assert actual[2]["psi"] == pytest.approx(
        0.2 * math.log(1 / 0.8) + (0.0001 - 0.2) * math.log(0.0001 / 0.2)
    )
    assert_same_rows(
        list(actual.values()), run_reference_query(data, "drift_categorical")
    )


def test_negative_mean_drift_is_detected_only_by_magnitude(spark, tables):
    tables.add("subscribers", [{"row_id": 1, "tenure": -10}])
    data = add_posted_batches(tables, [[{"tenure": -20}]])
    assert not monitoring.drift_numeric(spark, data).first().drifted
    assert (
        monitoring.drift_numeric(spark, data, limits=DriftThresholds(by_magnitude=True))
        .first()
        .drifted
    )


def test_saved_baseline_works_without_source_table(spark, tables, small_data, output):
    expected = rows(monitoring.drift_report(spark, small_data, output=output))
    data = tables.copy(small_data, "posted_records", "model_versions")
    assert_same_rows(
        monitoring.drift_report(spark, data, saved_baseline=output), expected
    )
    drifted_count = load(spark, f"{output}/drift_details").where("drifted").count()
    assert drifted_count == sum(row["n_features_drifted"] for row in expected)


def assert_within_rank_error(values, estimates):
    for q, estimate in estimates.items():
        assert (np.array(values) < estimate).sum() <= (q + 0.001) * len(values) + 1
        assert (np.array(values) <= estimate).sum() >= (q - 0.001) * len(values) - 1


def test_approx_quartiles_are_within_rank_error(spark, tables):
    values = np.random.default_rng(1).lognormal(3, 1, 60_000)
    for batch in np.split(np.sort(values), 6):
        tables.add(
            "subscribers",
            [{"monthly_charges": value} for value in [*batch, math.nan, math.inf]],
        )
    [actual] = rows(monitoring.baseline_quantiles_approx(spark, tables.folder))
    assert actual["n"] == len(values)
    assert_within_rank_error(
        values, {0.25: actual["q25"], 0.5: actual["median"], 0.75: actual["q75"]}
    )


def test_approx_latency_percentiles_are_within_rank_error(spark, data_root):
    data = str(data_root / "sf0.1")
    durations = defaultdict(list)
    for call in run_reference_query(data, "distinct_calls"):
        if call["seconds"] is not None:
            durations[call["client_ip"] or "unknown", call["endpoint"]].append(
                call["seconds"]
            )
    actual = rows(reports.latency_percentiles_approx(spark, data))
    assert {(row["client_ip"], row["endpoint"]): row["calls"] for row in actual} == {
        k: len(v) for k, v in durations.items()
    }
    for row in actual:
        estimates = {0.5: row["p50"], 0.95: row["p95"], 0.99: row["p99"]}
        assert_within_rank_error(
            durations[row["client_ip"], row["endpoint"]], estimates
        )


@pytest.mark.parametrize(
    "name",
    [
        "latency_histogram",
        "latency_bucket_quantiles",
        "latency_percentiles",
        "prediction_distribution",
        "slo_weekly_report",
    ],
)
def test_bucket_and_window_boundaries_match_reference_query(spark, tables, name):
    values = [
        0.0,
        -0.0,
        0.005,
        0.1,
        0.3,
        0.1 + 0.2,
        1.0,
        10.0,
        11.0,
        -1.0,
        math.inf,
        math.nan,
        None,
    ]
    timestamps = [
        timestamp_at(microseconds=-1),
        timestamp_at(),
        timestamp_at(minutes=5),
    ]
    calls = [
        {"ts": ts, "duration_s": value, "probability": value}
        for ts in timestamps
        for value in values
    ]
    calls += [
        {"ts": timestamp_at(hours=i + 1), "inference_s": value}
        for i, value in enumerate(values)
    ]
    common = {"endpoint": "/predict", "status_code": 200}
    data = tables.add(
        "service_log",
        [call | common | {"log_id": log_id} for log_id, call in enumerate(calls)] * 2,
    )
    assert_same_rows(JOBS[name](spark, data), run_reference_query(data, name))


def test_weekly_rerun_overwrites_only_requested_partition(
    spark, tables, small_data, output
):
    reports.slo_weekly_report(
        spark, tables.copy(small_data, "service_log"), output=output
    )
    late_call = {
        "log_id": -1,
        "ts": timestamp_at(days=8),
        "endpoint": "/health",
        "status_code": 503,
    }
    expected = run_reference_query(
        tables.add("service_log", [late_call]), "slo_weekly_report"
    )
    tables.add("service_log", [late_call | {"log_id": -2, "ts": timestamp_at(days=1)}])
    assert_same_rows(
        reports.slo_weekly_report(
            spark, tables.folder, output=output, weeks=["2025-03-10"]
        ),
        expected,
    )
    latest_version_dir = max(Path(output, "weekly_objectives").iterdir())
    assert [path.name for path in latest_version_dir.glob("week_start=*")] == [
        "week_start=2025-03-10"
    ]
    with pytest.raises(ValueError, match="Monday"):
        reports.slo_weekly_report(
            spark, tables.folder, output=output, weeks=["2025-03-11"]
        )
