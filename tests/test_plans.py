"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from siftmill.catalog import JOBS
from siftmill.operators.churn.splitting import split
from siftmill.operators.groups import look_up
from siftmill.operators.retrieval.chunking import to_passages
from siftmill.operators.retrieval.search_store import SearchStore
from siftmill.plans.churn.inputs import read_customers
from siftmill.plans.retrieval.inputs import read_current_documents
from siftmill.sources.outputs import UpsertTable
from siftmill.sources.tables import read_table


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan_text):
    return re.findall(r"(?m)^\(\d+\) (\w+)", plan_text)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("prepare_subscribers", 0),
        ("ranking_metrics", 0),
        ("parse_judgments", 0),
        ("chunk_hierarchical", 1),
        ("embed_chunks", 1),
        ("vector_search", 1),
        ("latency_bucket_quantiles", 2),
    ],
)
def test_jobs_have_no_unnecessary_shuffles(spark, small_data, plan, name, shuffles):
    plan_operators = operators(plan(JOBS[name](spark, small_data)))
    assert plan_operators.count("Exchange") == shuffles
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"} & set(
        plan_operators
    )


@pytest.mark.parametrize("name", ["chunk_fixed", "vector_search", "keyword_search"])
def test_window_group_limit_runs_before_shuffle(spark, small_data, plan, name):
    plan_operators = operators(plan(JOBS[name](spark, small_data)))
    assert plan_operators.index("WindowGroupLimit") < plan_operators.index("Exchange")


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data, plan):
    plan_text = plan(JOBS["availability_budget"](spark, small_data))
    assert "EqualTo(endpoint,/health)" in plan_text
    assert (
        "ReadSchema: struct<log_id:bigint,ts:timestamp,endpoint:string,status_code:int>"
        in plan_text
    )


def test_reading_one_collection_uses_partition_pruning(spark, small_data, output, plan):
    collections_df = SearchStore(spark, output).write_collections(
        read_table(spark, small_data, "passages")
    )
    assert re.search(
        "PartitionFilters: .*fixed",
        plan(collections_df.where(F.col("strategy") == "fixed")),
    )


def test_split_does_not_shuffle(spark, small_data, plan):
    assert "Exchange" not in operators(plan(split(read_customers(spark, small_data))))


def test_small_lookup_applies_semi_join_before_shuffle(spark, plan):
    large_df = spark.range(10**12).withColumn("value", -F.col("id"))
    plan_text = plan(look_up(spark.range(10), large_df, ["id"], ["id"], "left"))
    assert plan_text.index("LeftSemi", plan_text.index("(1) ")) < plan_text.rindex(
        ") Exchange"
    )


def test_upsert_table_read_shuffles_only_deltas(spark, output, plan):
    table = UpsertTable(spark, output, ["id"])
    table.upsert(spark.range(1000))
    table.upsert(spark.range(3))
    plan_operators = operators(plan(table.read()))
    assert (
        plan_operators.count("Exchange") == 1 and "BroadcastHashJoin" in plan_operators
    )


def test_chunking_strategies_share_one_scan_and_one_shuffle(spark, small_data, plan):
    plan_operators = operators(
        plan(to_passages(read_current_documents(spark, small_data)))
    )
    assert (plan_operators.count("Scan"), plan_operators.count("Exchange")) == (1, 1)
