"""Tests for the conversation prefix trie against brute-force prefix enumeration. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from siftmill.llm import jobs, prefix_trie
from siftmill.llm.prefix_trie import build_prefix_trie
from tests.llm.plain_trie import members_by_prefix, reference_nodes
from tests.llm.support import sort_rows, table, collect_sorted_tuples
from tests.support import assert_same_rows, rows, read_table_rows

TURNS = [("user", "hi"), ("user", "héllo"), ("assistant", "hi"), ("", "")]


def make_conversations_df(spark, conversations):
    records = [
        {"conv_id": conv_id, "turn": 10 * i, "role": role, "text": text}
        for conv_id, turns in conversations.items()
        for i, (role, text) in enumerate(turns)
    ]
    colliding_columns = dict.fromkeys(
        ["path", "costs", "shard", "slot", "depth", "entry", "step"], F.lit("extra")
    )
    return table(spark, "conversations", records).withColumns(colliding_columns)


def build_trie_from_conversations(spark, conversations, **options):
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id bigint"
    )
    return build_prefix_trie(
        make_conversations_df(spark, conversations), also=ids_df, **options
    )


def random_conversations(seed, count):
    rng = random.Random(seed)
    ids = rng.sample(range(-50, 5000), count)
    return {
        conv_id: rng.choices(TURNS, [6, 2, 1, 1], k=rng.randrange(7)) for conv_id in ids
    }


@pytest.mark.parametrize("shards", [1, 5, 60])
def test_trie_matches_reference_for_any_shard_count(spark, shards):
    conversations = random_conversations(shards, 240)
    result_df = build_trie_from_conversations(
        spark, conversations, shards=shards
    ).with_ending_digests()
    assert_same_rows(result_df, reference_nodes(conversations))


def test_duplicate_conversations_are_split_across_range_shards(spark):
    conversations = random_conversations(3, 200) | dict.fromkeys(
        range(6000, 6200), [TURNS[1], *TURNS]
    )
    trie = build_trie_from_conversations(spark, conversations, shards=16)
    assert_same_rows(trie.with_ending_digests(), reference_nodes(conversations))
    ids_per_shard = [row["ends"] for row in rows(trie.endings.where("conv_id = 6000"))]
    assert sum(sorted(ids_per_shard), []) == list(range(6000, 6200))
    assert max(map(len, ids_per_shard)) < 60


def test_falls_back_to_fewer_shards_when_skeleton_exceeds_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(prefix_trie, "MAX_SKELETON_TURNS", 6)
    conversations = random_conversations(4, 120)
    assert_same_rows(
        build_trie_from_conversations(
            spark, conversations, shards=12
        ).with_ending_digests(),
        reference_nodes(conversations),
    )


def test_handles_nulls_duplicate_rows_and_long_conversations(spark):
    records = [
        (1, 5, "user", "b"),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", "b"),
        (2, 1, "user", "b"),
        (3, 0, "us", "erb"),
        (4, 0, "user", "b"),
        (None, 0, "user", "lost"),
        *((conv_id, 0, "user", "é" * 300_000) for conv_id in (5, 6)),
        *(
            (conv_id, turn, "user", "again")
            for conv_id in (7, 8)
            for turn in range(300 + conv_id)
        ),
    ]
    input_df = table(
        spark,
        "conversations",
        [dict(zip(("conv_id", "turn", "role", "text"), row)) for row in records],
    )
    user_turn = ("user", "b")
    conversations = {
        1: [("", ""), user_turn],
        2: [("", ""), user_turn, user_turn],
        3: [("us", "erb")],
        4: [user_turn],
    }
    conversations |= dict.fromkeys((5, 6), [("user", "é" * 300_000)])
    conversations |= {
        conv_id: [("user", "again")] * (300 + conv_id) for conv_id in (7, 8)
    }
    assert_same_rows(
        build_prefix_trie(input_df).with_ending_digests(),
        reference_nodes(conversations),
    )


def test_turn_tie_breaking_is_independent_of_row_order(spark):
    row_orders = {1: "abc", 2: "cab", 3: "bca"}
    records = [
        {"conv_id": conv_id, "turn": 0, "text": text}
        for conv_id, texts in row_orders.items()
        for text in texts
    ]
    nodes_df = build_prefix_trie(
        table(spark, "conversations", records), cost=F.lit(7)
    ).nodes
    assert collect_sorted_tuples(nodes_df, "depth", "n_convs", "saved") == [
        (0, 3, 42),
        (1, 3, 42),
        (2, 3, 28),
        (3, 3, 14),
    ]


def test_empty_input_yields_no_nodes_and_empty_conversations_yield_root(spark):
    assert not rows(build_trie_from_conversations(spark, {}).with_ending_digests())
    assert_same_rows(
        build_trie_from_conversations(spark, {9: [], 10: []}).with_ending_digests(),
        reference_nodes({9: [], 10: []}),
    )


def test_job_reports_last_turn_of_every_node(spark, small_data):
    conversations = {}
    for row in sorted(
        read_table_rows(small_data, "conversations"), key=lambda row: row["turn"]
    ):
        conversations.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    expected = [
        (ids[0], len(prefix), len(ids), *(prefix[-1] if prefix else (None, None)))
        for prefix, ids in members_by_prefix(conversations).items()
    ]
    result_df = jobs.share_prefixes(spark, small_data)
    assert collect_sorted_tuples(
        result_df, "conv_id", "depth", "n_convs", "role", "text"
    ) == sort_rows(expected)
