"""Edge-case tests for the model registry, checksums, scoring and thresholds."""

import hashlib
import json
import random

import pytest

from siftmill import runtime
from siftmill.catalog import JOBS
from siftmill.operators.churn.registry import ModelRegistry
from siftmill.plans.churn import assessment, serving
from siftmill.sources.outputs import load
from siftmill.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_by_key,
    rows,
    run_reference_query,
    read_table_rows,
)

STAGES = ["None", "Staging", "Production", "Archived"]


def replay_registry_requests(versions):
    """Return the expected registry state after applying the stage requests sequentially."""
    state, transitions = {}, []
    for row in versions:
        key, requests = (row["model_name"], row["model_version"]), row[
            "stage_requests"
        ] or []
        valid_requests = [
            (request["requested_at"], key, position, request["stage"])
            for position, request in enumerate(requests)
            if request and request["requested_at"] and request["stage"] in STAGES
        ]
        stages = {"old_stage": row["stage"], "new_stage": row["stage"]}
        counts = {
            "accepted": len(valid_requests),
            "rejected": len(requests) - len(valid_requests),
        }
        state[key] = {"model_name": key[0], "model_version": key[1], **stages, **counts}
        transitions += valid_requests
    for _, key, _, stage in sorted(transitions):
        for entry in state.values():
            if (
                stage == entry["new_stage"] == "Production"
                and entry["model_name"] == key[0]
            ):
                entry["new_stage"] = "Archived"
        state[key]["new_stage"] = stage
    return list(state.values())


def version(version_no, name="churn_model", stage="Production", **overrides):
    ids = {
        "run_id": f"{name}-{version_no}",
        "model_name": name,
        "model_version": version_no,
    }
    return (
        ids
        | {"stage": stage, "created_at": timestamp_at(), "intercept": 0.0, "terms": []}
        | overrides
    )


def test_promotions_match_sequential_replay(spark, tables, any_data, output):
    rng = random.Random(5)
    candidate_requests = [
        None,
        *(
            {"requested_at": requested_at, "stage": stage}
            for requested_at in (None, timestamp_at(), timestamp_at(days=1))
            for stage in (*STAGES, "production", None)
        ),
    ]
    tables.add(
        "model_versions",
        [
            version(
                n % 4,
                f"m{n // 4}",
                rng.choice(STAGES),
                stage_requests=rng.choices(candidate_requests, k=n % 5),
            )
            for n in range(400)
        ],
    )
    data = tables.copy(any_data, "model_versions")
    expected = replay_registry_requests(read_table_rows(data, "model_versions"))
    assert_same_rows(serving.registry_promote(spark, data, output=output), expected)
    assert load(spark, f"{output}/rejected_stage_requests", "json").count() == sum(
        row["rejected"] for row in expected
    )
    expected_on_rerun = [
        row | {"old_stage": row["new_stage"], "accepted": 0, "rejected": 0}
        for row in expected
    ]
    assert_same_rows(
        serving.registry_promote(spark, data, output=output), expected_on_rerun
    )
    with pytest.raises(ValueError, match="stages"):
        serving.registry_promote(spark, data, output=output, version=1, stage="Live")


def test_deleted_version_is_excluded_and_its_number_is_not_reused(
    spark, tables, output
):
    data = tables.add("model_versions", [version(1), version(2)])
    registry = ModelRegistry(read_table(spark, data, "model_versions"), output)
    registry.delete("churn_model", 2)
    assert registry.promote().count() == 1
    assert registry.register("churn_model", "run", "folder", 0.3, timestamp_at()) == 3
    latest_by_stage = collect_by_key(
        serving.registry_latest(spark, data, registry=output), "stage", "model_version"
    )
    assert latest_by_stage == {"Production": 1, "None": 3}
    assert [
        row["model_version"]
        for row in rows(serving.registry_versions(spark, data, registry=output))
    ] == [3, 1]
    with pytest.raises(ValueError, match="no version 2"):
        registry.delete("churn_model", 2)


@pytest.mark.parametrize(
    "broadcast_rows", [runtime.MAX_BROADCAST_ROWS, 1], ids=["few_older_digests", "many"]
)
def test_checksum_statuses(spark, tables, caplog, monkeypatch, broadcast_rows):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", broadcast_rows)
    content = b"made-up model bytes"
    sha256 = hashlib.sha256(content).hexdigest()
    md5 = hashlib.md5(content).hexdigest()
    cases = [
        ({"checksum": sha256, "algorithm": None, "size_bytes": "wrong"}, "ok"),
        ({"checksum": md5, "algorithm": "md5"}, "ok"),
        ({"checksum": hashlib.sha1(content).hexdigest(), "algorithm": "sha1"}, "ok"),
        ({"checksum": md5, "algorithm": "sha1"}, "mismatch"),
        ({"checksum": md5}, "mismatch"),
        ({"checksum": sha256.upper()}, "mismatch"),
        ({"checksum": sha256, "algorithm": "SHA256"}, "unverified"),
        ({"checksum": 7}, "unverified"),
        ([{"checksum": sha256}], "unverified"),
    ]
    manifests = {
        f"models/{n}.sha256": json.dumps(manifest)
        for n, (manifest, _) in enumerate(cases)
    }
    expected = {f"models/{n}": status for n, (_, status) in enumerate(cases)} | {
        "models/alone": "unverified"
    }
    data = tables.add_files(
        dict.fromkeys(expected, content) | manifests | {"models/orphan.sha256": "{}"}
    )
    assert sorted(
        map(tuple, serving.verify_model_checksums(spark, data).collect())
    ) == [(path, len(content), sha256, status) for path, status in expected.items()]
    assert [
        record.levelname for record in caplog.records if "model files" in record.message
    ] == ["ERROR", "WARNING"]


def test_checksums_in_folder_with_and_without_manifests(spark, tmp_path):
    (tmp_path / "models").mkdir()
    (tmp_path / "models/a.bin").write_bytes(content := b"made-up model bytes")
    assert [
        row["status"]
        for row in rows(serving.verify_model_checksums(spark, str(tmp_path)))
    ] == ["unverified"]
    manifest = {"checksum": hashlib.md5(content).hexdigest(), "algorithm": "md5"}
    (tmp_path / "models/a.bin.sha256").write_text(json.dumps(manifest))
    assert [
        row["status"]
        for row in rows(serving.verify_model_checksums(spark, str(tmp_path)))
    ] == ["ok"]


SCORING_JOBS = [
    "score_subscribers",
    "score_requests",
    "score_requests_stream",
    "flag_top_fifth",
    "drift_prediction",
    "drift_report",
]


def test_flag_top_risk_requires_either_valid_count_or_share(spark, small_data):
    assert serving.flag_top_risk(spark, small_data, count=7).count() == 7
    for invalid_kwargs in (
        {},
        {"count": 7, "share": 0.2},
        {"share": 1.0},
        {"count": 0},
        {"count": 300},
    ):
        with pytest.raises(ValueError):
            serving.flag_top_risk(spark, small_data, **invalid_kwargs)


@pytest.fixture
def odd_scores(tables):
    runs = {
        "perfect": [(1, 0.9), (1, 0.8), (0, 0.3), (0, 0.2), (0, 0.0)],
        "backwards": [
            (0, 1.0),
            (0, 0.8),
            (1, 0.1),
            (2, 0.5),
            (None, 0.5),
            (1, 1.5),
            (1, float("nan")),
        ],
        "all_tied": [(1, 0.5), (0, 0.5)] * 4,
        "no_positives": [(0, 0.7), (0, -0.0), (0, 0.0)],
        "near_ties": [(1, 0.6), (0, 0.6 - 5e-11), (0, 0.1), (1, 0.1), (0, 0.1)],
    }
    scores = [
        {"run_id": run_id, "split_name": split_name, "y": label, "p": probability}
        for run_id in runs
        for label, probability in runs[run_id]
        for split_name in ("validation", "test")
    ]
    return tables.add(
        "holdout_scores",
        [*scores, {"run_id": "untuned", "split_name": "test", "y": 1, "p": 0.5}],
    )


@pytest.mark.parametrize(
    "name", ["diagnostics_report", "threshold_report", "holdout_test_evaluation"]
)
def test_degenerate_runs_match_reference(spark, many_partitions, odd_scores, name):
    assert_same_rows(
        JOBS[name](spark, odd_scores), run_reference_query(odd_scores, name)
    )


def test_thresholds_and_roc_auc_match_known_values(spark, odd_scores):
    auc_by_run = collect_by_key(
        assessment.holdout_test_evaluation(spark, odd_scores), "run_id", "roc_auc"
    )
    assert [
        auc_by_run[run_id]
        for run_id in ("perfect", "backwards", "all_tied", "no_positives")
    ] == [1, 0, 0.5, None]
    report = {
        (row["run_id"], row["strategy"]): row
        for row in rows(assessment.threshold_report(spark, odd_scores))
    }
    assert report["perfect", "f1_maximization"]["threshold"] == 0.8
    assert report["backwards", "precision_constrained_recall"]["threshold"] is None
    assert report["near_ties", "top_k"]["flagged"] == 2
