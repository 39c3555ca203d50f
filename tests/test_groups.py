"""Test running totals, exact quantiles and salted minima with a skewed group spanning many partitions."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from siftmill.operators.groups import (
    exact_quantile,
    look_up,
    with_running_totals,
    with_group_minimum,
)
from tests.support import collect_by_key, rows


@pytest.fixture
def counts():
    rng = random.Random(1)
    sizes = {"hot": 3000, "pair": 2, "single": 1}
    return [
        (group, rng.lognormvariate(0, 4), rng.randint(1, 9))
        for group, size in sizes.items()
        for _ in range(size)
    ]


def test_running_totals_match_python_reference(spark, many_partitions, counts):
    df = spark.createDataFrame(counts, "name string, value double, n long")
    actual = rows(with_running_totals(df, ["name"], F.desc("value"), ["n"]))
    for group in ("hot", "pair", "single"):
        group_rows = sorted(
            (row for row in actual if row["name"] == group),
            key=lambda row: -row["value"],
        )
        assert [row["running_n"] for row in group_rows] == list(
            accumulate(row["n"] for row in group_rows)
        )
        assert {row["total_n"] for row in group_rows} == {
            sum(n for name, _, n in counts if name == group)
        }


@pytest.mark.parametrize("q", [0, 0.25, 0.5, 0.99, 1])
def test_quantiles_match_numpy(spark, many_partitions, counts, q):
    cumulative_df = with_running_totals(
        spark.createDataFrame(counts, "name string, value double, n long"),
        ["name"],
        F.col("value"),
        ["n"],
    )
    for group, actual in collect_by_key(
        cumulative_df.groupBy("name").agg(exact_quantile("value", "n", q).alias("q")),
        "name",
        "q",
    ).items():
        assert actual == pytest.approx(
            np.quantile(
                [v for name, v, n in counts if name == group for _ in range(n)], q
            )
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_distributes_skewed_key_and_matches_plain_join(
    spark, many_partitions, how
):
    fact_df = spark.range(9000).withColumn(
        "key", F.when(F.col("id") < 4000, 0).when(F.col("id") < 8990, F.col("id"))
    )
    lookup_df = (
        spark.range(8000)
        .select(F.col("id").alias("key"), (-F.col("id")).alias("value"))
        .hint("merge")
    )
    joined_df = look_up(fact_df, lookup_df, ["key"], ["id"], how)
    assert collect_by_key(joined_df, "id", "value") == collect_by_key(
        fact_df.join(lookup_df, "key", how), "id", "value"
    )
    assert (
        max(
            row["count"]
            for row in rows(joined_df.groupBy(F.spark_partition_id()).count())
        )
        < 3000
    )


def test_group_minimum_is_added_to_every_row(spark):
    df = spark.range(500).withColumn(
        "name", F.when(F.col("id") < 400, "hot").otherwise("void")
    )
    result_df = with_group_minimum(
        df, "name", F.when(F.col("id").between(123, 399), F.col("id")), "least", "id"
    )
    assert collect_by_key(result_df, "id", "least") == {
        row_id: 123 if row_id < 400 else None for row_id in range(500)
    }
