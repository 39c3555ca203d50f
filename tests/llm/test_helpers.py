"""Tests for salted joins, connected components, tiled linking and sorted arrays."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from siftmill import runtime
from siftmill.llm import joins, sorted_arrays
from siftmill.llm.components import connected_components
from siftmill.llm.linking import link_within_groups
from siftmill.runtime import create_local_df
from tests.llm.support import (
    sort_rows,
    connected_component_roots,
    collect_sorted_tuples,
)


def test_salted_join_spreads_hot_key_across_partitions(spark, many_partitions):
    skewed_df = spark.range(6000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id"))
    )
    key_counts_df = (
        skewed_df.groupBy("key").agg(F.count("*").alias("size")).hint("merge")
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined_rows = (
            joins.salted_join(skewed_df, key_counts_df, "key", "id")
            .select("key", "size", F.spark_partition_id())
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    hot_key_partitions = [
        partition for key, size, partition in joined_rows if (key, size) == (-1, 3000)
    ]
    assert (
        len(joined_rows) == 6000
        and len(hot_key_partitions) == 3000
        and len(set(hot_key_partitions)) > 3
    )


def test_prefiltered_join_is_correct_with_saturated_bitmap(spark, monkeypatch):
    monkeypatch.setattr(joins, "BITMAP_WORDS", 1)
    right_df = spark.range(0, 300, 7).withColumn("value", F.col("id") * 2)
    joined_df = joins.prefiltered_join(spark.range(300), right_df, "id", "left")
    assert collect_sorted_tuples(joined_df) == sort_rows(
        (key, None if key % 7 else key * 2) for key in range(300)
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(40)] + [
        (500, leaf) for leaf in range(100, 300)
    ]
    edges += [(rng.randrange(600, 800), rng.randrange(800, 900)) for _ in range(150)]
    records = [{"a": a, "b": b} for a, b in [*edges, *edges[:5], (999, 999), (None, 3)]]
    result_df = connected_components(
        create_local_df(spark, records, "a bigint, b bigint")
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        connected_component_roots(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_tiling_preserves_components_when_most_members_do_not_match_pivot(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", broadcast_rows)

    def make_distance_matcher(sketches):
        positions = sketches.field("place").to_numpy()
        return lambda query, candidates: candidates[
            abs(positions[candidates] - positions[query]) <= 2
        ]

    positions = dict(enumerate(random.Random(2).sample(range(160), 80)))
    records = [
        {
            "group": node // 70,
            "node": node,
            "centrality": 0,
            "load": 1 / 8,
            "sketch": {"place": position},
        }
        for node, position in positions.items()
    ]
    schema = "group bigint, node bigint, centrality bigint, load double, sketch struct<place bigint>"
    actual_edges = collect_sorted_tuples(
        link_within_groups(
            create_local_df(spark, records, schema), make_distance_matcher
        )
    )
    expected_edges = [
        (a, b)
        for a, b in combinations(positions, 2)
        if a // 70 == b // 70 and abs(positions[a] - positions[b]) <= 2
    ]
    assert connected_component_roots(
        positions, actual_edges
    ) == connected_component_roots(positions, expected_edges)


def test_partitioned_arrays_round_trip():
    rng = np.random.default_rng(3)
    low_cardinality_values = rng.integers(1 << 62, size=4)[rng.integers(4, size=500)]
    entries = np.stack(
        [
            rng.integers(1 << 63, size=500),
            rng.integers(-9999, 9999, size=500),
            low_cardinality_values,
        ]
    )
    parts = list(
        sorted_arrays.read_parts([sorted_arrays.partition_entries(entries, 7)], 7)
    )
    assert all(
        (np.diff(part[0]) >= 0).all() and len(set(part[0] % 7)) == 1 for part in parts
    )
    assert sorted(np.concatenate(parts, axis=1).T.tolist()) == sorted(
        entries.T.tolist()
    )
