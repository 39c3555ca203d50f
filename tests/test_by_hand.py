"""Test reports on small inputs against hand-calculated results for edge cases."""

import json
import math
from datetime import date
from hashlib import md5
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from siftmill.catalog import JOBS
from siftmill.operators.churn.baseline import category_shares, compute_numeric_moments
from siftmill.operators.churn.drift import check_drift_scenarios
from siftmill.plans.churn.inputs import read_customers
from tests.support import timestamp_at, rows

EAST = [1.0] + [0.0] * 63
NORTH = [0.0] * 63 + [1.0]


@pytest.fixture
def run(spark, tables):
    """Return a helper that adds input tables, runs a job and returns its sorted rows, rounded to six decimals.

    Each table is a list holding the space-separated column names followed by the rows.
    """

    def run_job(name: str, options: dict | None = None, **inputs: list) -> list[tuple]:
        for table, (columns, *records) in inputs.items():
            tables.add(
                table,
                [dict(zip(columns.split(), record, strict=True)) for record in records],
            )
        result_df = JOBS[name](spark, tables.folder, **options or {})
        sorted_rows = rows(result_df, *result_df.columns)
        return [
            tuple(round(v, 6) if isinstance(v, float) else v for v in row.values())
            for row in sorted_rows
        ]

    return run_job


def test_corpus_stats_deduplicate_to_latest_revision(run):
    revisions = [
        ("a", "one two three", "api", timestamp_at()),
        *[("a", "one two", None, timestamp_at(days=1))] * 2,
    ]
    revisions += [
        ("b", " \n", "other", timestamp_at(days=2)),
        ("c", None, "API", timestamp_at()),
    ]
    assert run(
        "corpus_stats", parsed_docs=["doc_id content doc_type saved_at", *revisions]
    ) == [
        ("API", 1, 1, 0, 0, timestamp_at()),
        ("other", 2, 1, 2, 2, timestamp_at(days=2)),
    ]


def test_collection_and_keyword_statistics(run):
    passages = [
        ("1", "s", "a", "The cat, cat dog", EAST),
        ("2", "s", "a", "cat é dog x", [0.0] * 64),
    ]
    passages += [("3", "s", "b", "cat owl", EAST[:9]), ("4", "s", "b", None, NORTH)]
    inputs = {
        "passages": ["chunk_id strategy doc_id content embedding", *passages],
        "stop_words": ["word", ["the"]],
    }
    assert run("collection_stats", **inputs) == [("s", 4, 2, 2, 11.333333)]
    assert run("keyword_index_stats") == [("s", 4, 3, 6, 7, 0.0)]
    assert run("keyword_term_weights") == [
        ("s", "cat", 3, -0.847298, 0.0, 4, 1.75),
        ("s", "dog", 2, 0.0, 0.0, 4, 1.75),
        ("s", "owl", 1, 0.847298, 0.847298, 4, 1.75),
    ]
    single_passage_row = run(
        "keyword_term_weights",
        passages=["chunk_id strategy content", ("1", "t", "cat")],
    )[-1]
    assert single_passage_row == ("t", "cat", 1, -1.098612, -0.274653, 1, 1.0)


def test_query_normalization(run):
    texts = [None, " \t", " Éa   B\n", "x" * 1000, "x" * 999 + "  y"]
    keys = [md5(text.encode()).hexdigest() for text in ("éa   b", *texts[3:])]
    assert run(
        "normalize_queries", search_log=["query_id query_text", *enumerate(texts)]
    ) == [
        (0, False, None, None, None),
        (1, False, None, None, None),
        (2, True, "Éa B", False, keys[0]),
        (3, True, "x" * 1000, False, keys[1]),
        (4, True, "x" * 999 + " ", True, keys[2]),
    ]


def test_missing_criterion_scores_zero_but_is_excluded_from_average(run):
    judge_replies = [
        {"faithfulness": "Score: 5", "overall": "Score: 2"},
        {"overall": "4/5"},
        {},
        None,
    ]
    assert run(
        "judgment_summary",
        answer_log=[
            "strategy judge_replies",
            *(("s", replies) for replies in judge_replies),
        ],
    ) == [
        ("s", "average", 2, 3.75, 3.5, 4),
        ("s", "completeness", 2, 0, 0, 0),
        ("s", "faithfulness", 2, 2.5, 0, 5),
        ("s", "overall", 2, 3, 2, 4),
        ("s", "relevance", 2, 0, 0, 0),
    ]


def test_ranking_metrics_and_strategy_comparison(run):
    rankings = {
        "fixed": ["x", "x", "", "A", "y", "z", "w", "B"],
        "semantic": ["A"],
        "other": ["A", "B"],
    }
    answers = [
        (n, 1, name, [{"chunk_id": d, "doc_id": d} for d in rankings[name]])
        for n, name in enumerate(rankings)
    ]
    actual = run(
        "ranking_metrics",
        answer_log=["answer_id question_no strategy hits", *answers],
        eval_questions=[
            "question_no relevant_doc_ids expected_topics",
            (1, ["A", "B", "B", None], ["CAT", "dog"]),
        ],
        passages=[
            "chunk_id strategy content",
            ("A", "fixed", "a cat"),
            ("A", "semantic", "Dogs"),
        ],
    )
    # NDCG@5 = (1 / log2(3)) / (1 + 1 / log2(3)). For k >= 10, the DCG gains another 1 / log2(7).
    assert actual[0] == (
        0,
        6,
        0.5,
        0.5,
        1,
        1,
        0.2,
        0.333333,
        0.333333,
        0.386853,
        0.60526,
        0.60526,
    )
    assert run("compare_strategies") == [
        ("mrr", 0.5, 1, None, "semantic", 1, False),
        ("ndcg_10", 0.60526, 0.613147, None, "semantic", 0.613147, False),
        ("recall_10", 1, 0.5, None, "fixed", 1, False),
        ("recall_20", 1, 0.5, None, None, None, False),
        ("recall_5", 0.5, 0.5, None, None, None, False),
        ("topic_coverage", 0.5, 0.5, None, "fixed", 0.5, False),
    ]


def test_larger_overfetch_retrieves_top_reranked_passage(run, output):
    passages = [
        ("near", "fixed", "near", "nothing", EAST),
        ("far", "fixed", "far", "scaler", NORTH),
    ]
    question = (1, "q", "scaler", ["scal"], ["far"], "easy", "factual", EAST)
    columns = "question_no question_id question expected_topics relevant_doc_ids difficulty category embedding"
    actual = run(
        "overfetch_sweep",
        {"settings": [1, 2, 3], "output": output},
        passages=["chunk_id strategy doc_id content embedding", *passages],
        eval_questions=[columns, question],
        stop_words=["word"],
    )
    metrics = ("mrr", "ndcg_10", "recall_10", "topic_coverage")
    assert actual == [
        (k, metric, 1, float(k > 1), k == 2) for k in (1, 2, 3) for metric in metrics
    ]
    rerank_seconds = json.loads(Path(output, "overfetch_timings.json").read_text())[
        "rerank_seconds"
    ]
    assert list(rerank_seconds) == ["1", "2", "3"] and min(rerank_seconds.values()) > 0


def test_skipped_index_build_reports_previously_indexed_documents(run, output):
    columns = "doc_id content saved_at"
    options = {"output": output, "strategies": ["fixed"]}
    initial_stats = run(
        "build_search_index",
        options,
        parsed_docs=[columns, ("a", "one one two", timestamp_at())],
        stop_words=["word"],
    )
    assert initial_stats == [("fixed", 1, 1, 1, 64, 3.0, 2, 2, 3)]
    assert (
        run(
            "build_search_index",
            options,
            parsed_docs=[
                columns,
                ("b", "six", timestamp_at()),
                ("c", None, timestamp_at()),
            ],
        )
        == initial_stats
    )
    assert run("build_search_index", options | {"force": True}) == [
        ("fixed", 3, 2, 2, 64, 2.0, 3, 3, 4)
    ]


def test_subscriber_range_and_category_validation(run):
    subscribers = [
        (1, 0, 0.0, " -1e0 ", "male", 2),
        (2, -1, math.nan, "minus one", "Male", None),
    ]
    subscribers.append((3, None, 0.01, "0", None, 1))
    columns = "row_id tenure monthly_charges total_charges gender senior_citizen"
    assert run("validate_subscribers", subscribers=[columns, *subscribers]) == [
        (1, "gender", "invalid_category", "male", None),
        (1, "monthly_charges", "invalid_range", None, 0),
        (1, "senior_citizen", "invalid_category", None, 2),
        (1, "total_charges", "invalid_range", None, -1),
        (2, "tenure", "invalid_range", None, -1),
    ]


def test_baseline_statistics(run):
    subscribers = [
        (1, 1, "x", "Male", "Yes"),
        (2, 2, "2.5", "Male", "No"),
        (3, 3, None, "", "No"),
        (4, 10, " ", None, "no"),
    ]
    input_table = [
        "row_id tenure total_charges gender churn",
        *subscribers,
        (5, None, None, "Male", "No"),
    ]
    assert run("baseline_numeric", subscribers=input_table) == [
        ("tenure", 4, 4, 4.082483, 1, 10, 1.75, 2.5, 4.75, 0.2),
        ("total_charges", 1, 2.5, None, 2.5, 2.5, 2.5, 2.5, 2.5, 0.8),
    ]
    assert [row[1:] for row in run("baseline_categorical") if row[0] == "gender"] == [
        (None, 1, 0.2, 2, 0.2),
        ("", 1, 0.2, 2, 0.2),
        ("Male", 3, 0.6, 2, 0.2),
    ]
    versions = [
        ("a", "churn_model", 1, timestamp_at(seconds=1)),
        ("b", "churn_model", 2, timestamp_at(seconds=1)),
    ]
    versions += [
        ("c", "churn_model", 3, timestamp_at()),
        ("d", "other", 9, timestamp_at(days=9)),
    ]
    actual = run(
        "drift_baseline_info",
        model_versions=["run_id model_name model_version created_at", *versions],
    )
    assert actual == [(5, 4, 0.25, 2, 15, "b", timestamp_at(seconds=1), 34)]


def test_score_curves_deployment_gate_and_version_metrics(run):
    scores = [
        ("a", "validation", y, p) for y, p in [(1, 0.9), (1, 0.4), (0, 0.4), (0, 0.1)]
    ]
    scores += [("a", "validation", None, 0.2), ("a", "validation", 1, math.nan)]
    scores += [
        ("b", "validation", y, p) for y, p in [(1, 0.5), (0, 0.6), *[(0, 0.3)] * 4]
    ]
    scores += [
        ("a", "test", 1, 0.4),
        ("a", "test", 1, 0.3),
        ("unregistered", "test", 1, 0.5),
    ]
    versions = [
        ("a", "m", 1, "Staging"),
        ("b", "m", 2, "Production"),
        ("c", "m", 3, "Staging"),
    ]
    curves = run(
        "score_curves",
        holdout_scores=["run_id split_name y p", *scores],
        model_versions=["run_id model_name model_version stage", *versions],
    )
    assert [row[2:] for row in curves if row[:2] == ("a", "validation")] == [
        (0.1, 2, 2, 4, 0.5, 1, 1, 0.666667),
        (0.4, 2, 1, 3, 0.666667, 1, 0.5, 0.8),
        (0.9, 1, 0, 1, 1, 0.5, 0, 0.666667),
    ]
    assert run("deployment_gate") == [
        ("m", 1, "Staging", 4, 0.875, True, 2, 0.8, True),
        ("m", 2, "Production", 6, 0.8, False, 2, 0.8, False),
    ]
    assert [(row[0], *row[6:]) for row in run("registry_version_metrics")] == [
        (
            "a",
            4,
            0.75,
            1,
            0.5,
            0.666667,
            0.875,
            0.833333,
            2,
            0.4,
            0.5,
            1,
            0.5,
            0.666667,
            None,
            1,
        ),
        ("b", 6, 0.833333, 0.5, 1, 0.666667, 0.8, 0.5, 0, *[None] * 7),
        ("c", 0, *[None] * 6, 0, *[None] * 7),
    ]
    assert [
        row[0]
        for row in run(
            "registry_version_metrics", {"model_name": "m", "stage": "Staging"}
        )
    ] == ["c"]


def test_trailing_windows_include_hours_without_requests(run):
    requests = [
        (1, timestamp_at(), 500, None),
        (1, timestamp_at(), 500, None),
        (2, timestamp_at(hours=23, minutes=59), 399, "No"),
    ]
    requests += [
        (3, timestamp_at(hours=24), 200, None),
        (4, timestamp_at(hours=168), 400, None),
    ]
    log = [
        "endpoint log_id ts status_code predicted_class",
        *(("/e", *request) for request in requests),
    ]
    assert [row[1:] for row in run("trailing_request_totals", service_log=log)] == [
        (timestamp_at(hours=1), 1, 1, 1, 1, 0),
        (timestamp_at(hours=24), 1, 2, 2, 1, 1),
        (timestamp_at(hours=25), 1, 2, 3, 0, 1),
        (timestamp_at(hours=169), 1, 1, 3, 1, 0),
    ]


def test_error_breakdown_by_type(run):
    requests = [
        (1, 504, None, "a"),
        (1, 504, None, "a"),
        (2, 504, "slow", None),
        (3, 422, "slow", "a"),
    ]
    requests += [(4, 199, None, "a"), (5, 200, "ignored", "b")]
    log = [
        "ts endpoint log_id status_code error_type client_ip",
        *((timestamp_at(hours=23), "/e", *request) for request in requests),
    ]
    assert run("error_breakdown", service_log=log) == [
        (date(2025, 3, 3), "/e", "other", 1, 0, 1, 0.2),
        (date(2025, 3, 3), "/e", "slow", 2, 1, 1, 0.4),
        (date(2025, 3, 3), "/e", "timeout", 1, 1, 1, 0.2),
    ]


def test_drift_detections_by_week(run):
    checks = [(1, timestamp_at(), {"numeric_features": 2, "categorical_features": 3})]
    checks += [(2, timestamp_at(days=7, seconds=-1), {"prediction": True})]
    checks += [
        (3, timestamp_at(days=1), {"numeric_features": 0}),
        (4, timestamp_at(days=7), {"prediction": False}),
        (5, timestamp_at(days=14), None),
    ]
    assert run(
        "drift_weekly_counts", service_log=["log_id ts drift", *checks, checks[0]]
    ) == [
        (date(2025, 3, 3), "unknown", 3, 2, 2, 3, 1, 5, False),
        (date(2025, 3, 10), "unknown", 1, 0, 0, 0, 0, 0, True),
    ]


def test_availability_at_target_and_thirty_day_window_boundary(run):
    probes = [
        (log_id, timestamp_at(), "/health", 200 if log_id else 204)
        for log_id in range(200)
    ]
    probes += [
        (200, timestamp_at(days=29), "/health", 500),
        (201, timestamp_at(days=30), "/health", 200),
        (202, timestamp_at(), "/predict", 500),
    ]
    assert run(
        "availability_budget", service_log=["log_id ts endpoint status_code", *probes]
    ) == [
        (date(2025, 3, 3), 200, 199, 99.5, True, 3.6, 0),
        (date(2025, 4, 1), 201, 199, 99.004975, False, 7.164179, -3.564179),
        (date(2025, 4, 2), 2, 1, 50, False, 360, -356.4),
    ]


def test_nested_object_with_duplicate_keys_is_reported_as_wrong_type(run):
    duplicate_key_fields = (
        '"gender": {"a": 1, "a": 2}, "tenure": [{"b": {"c": 1, "c": 1}, "d": 0}]'
    )
    body = f'{{{duplicate_key_fields}, "partner": null, "contract": "null"}}'
    posted_records = [
        "record_id batch_id endpoint posted_at body",
        (1, 1, "/predict", timestamp_at(), body),
    ]
    posted_records.append((2, 2, "/drift", timestamp_at(), body))
    baseline = ["row_id tenure gender", (1, 5, "Male")]
    [(_, _, reasons)] = run(
        "validate_requests", posted_records=posted_records, subscribers=baseline
    )
    assert {"gender:type", "tenure:type", "partner:missing", "contract:value"} <= set(
        reasons.split(",")
    )
    assert {"wrong_type", "missing_value"} <= {
        row[2] for row in run("data_quality_counts")
    }
    assert [row[:3] for row in run("drift_numeric")] == [(2, "tenure", 0)]
    assert [row[1] for row in run("drift_categorical")] == [
        "contract",
        "gender",
        "partner",
    ]


def test_drift_scenario_passes_only_when_flagged_features_match_altered(spark, tables):
    customers_df = read_customers(
        spark,
        tables.add("subscribers", [{"row_id": n, "tenure": n} for n in (10, 20, 30)]),
    )
    cases = F.expr(
        "inline(array(('large', 'tenure', 1.5D), ('slight', 'tenure', 1.1D), ('none', '', 1D)))"
    )
    scenarios_df = customers_df.select(
        "*", cases.alias("scenario", "altered", "factor")
    )
    shifted_df = scenarios_df.withColumn("tenure", F.col("tenure") * F.col("factor"))
    result_df = check_drift_scenarios(
        shifted_df, compute_numeric_moments(customers_df), category_shares(customers_df)
    )
    assert sorted(map(tuple, result_df.collect())) == [
        ("large", 1, "tenure", True),
        ("none", 0, "", True),
        ("slight", 0, "", False),
    ]
