"""Tests for micro-batch cost as a day's stream history grows."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from siftmill.operators import groups
from siftmill.runtime import create_local_df
from siftmill.streaming import history
from tests.support import timestamp_at, rows


@pytest.fixture(autouse=True)
def short_segments(monkeypatch):
    monkeypatch.setattr(history, "BATCHES_PER_SEGMENT", 3)
    monkeypatch.setattr(history, "MIN_FILES_TO_MERGE", 2)


def calls(spark, start_id: int, end_id: int, days: int = 0):
    return spark.range(start_id, end_id, numPartitions=2).withColumn(
        "ts", F.lit(timestamp_at(days=days))
    )


def get_shuffle_write_bytes(spark) -> int:
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_shuffle_bytes_do_not_grow_with_daily_history(spark, output):
    deduplicator = history.StreamDeduplicator(output, "id", "ts")
    shuffle_bytes = []
    batch_size = 50_000
    for batch_no in range(11):
        duplicates_df = calls(spark, 0, batch_no * batch_size).where(
            F.col("id") % (100 * max(batch_no, 1)) == 0
        )
        batch_df = calls(
            spark, batch_no * batch_size, (batch_no + 1) * batch_size
        ).union(duplicates_df)
        deduplicator.seen.earlier(batch_df, batch_no)
        bytes_before = get_shuffle_write_bytes(spark)
        new_df = deduplicator.among(batch_df, batch_no)
        deduplicator.remember(new_df, batch_no)
        shuffle_bytes.append(get_shuffle_write_bytes(spark) - bytes_before)
        assert new_df.count() == batch_size
    assert 0 < max(shuffle_bytes) < 1.1 * shuffle_bytes[1]


def test_deduplicating_late_data_reads_only_segments_that_may_contain_duplicates(
    spark, output
):
    def deduplicate_batch(batch_no: int, batch_df) -> list[int]:
        deduplicator = history.StreamDeduplicator(output, "id", "ts")
        new_df = deduplicator.among(batch_df, batch_no)
        deduplicator.remember(new_df, batch_no)
        return [row["id"] for row in rows(new_df, "id")]

    for batch_no in (0, 1, 3, 4, 6):
        deduplicate_batch(batch_no, calls(spark, 10 * batch_no, 10 * batch_no + 5))
    assert deduplicate_batch(7, calls(spark, 100, 102, days=30)) == [100, 101]
    pruned_files = list(Path(output).glob(f"*/*/{history.SEGMENT}=1/**/*.parquet"))
    for file in pruned_files:
        file.write_bytes(b"corrupted for this test")
    late_df = (
        calls(spark, 3, 7)
        .union(calls(spark, 64, 66))
        .union(calls(spark, 101, 103, days=30))
    )
    assert len(pruned_files) == 3 and deduplicate_batch(200_000, late_df) == [
        5,
        6,
        65,
        102,
    ]


def test_closed_segment_is_compacted_to_one_file_of_latest_totals(spark, output):
    aggregates = history.RunningAggregates(output, ["start"], F.col("start"))
    batch_df = create_local_df(
        spark, [{"start": timestamp_at(), "calls": 1}], "start timestamp, calls bigint"
    )
    batch_nos_with_replays = [0, 1, 2, 2, 3, 3, 6, 7]
    assert [
        aggregates.add(batch_df, batch_no).first().calls
        for batch_no in batch_nos_with_replays
    ] == [1, 2, 3, 3, 4, 4, 5, 6]
    history_df = aggregates.log.earlier(batch_df, 8)
    files = history_df.inputFiles()
    assert [
        "_merged/" in file for file in files if f"{history.SEGMENT}=0/" in file
    ] == [True]
    assert len(files) == 4 and [row["calls"] for row in rows(history_df, "calls")] == [
        3,
        4,
        5,
        6,
    ]


@pytest.mark.parametrize(
    ("word_bits", "most"), [(1, 100_000), (groups.FILTER_WORD_BITS, 1010)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, word_bits, most
):
    monkeypatch.setattr(groups, "FILTER_WORD_BITS", word_bits)
    keys_df = spark.range(100_000).select(F.nullif("id", F.lit(0)).alias("id"))
    matched_ids = {
        row["id"]
        for row in rows(
            groups.apply_bloom_filter(
                keys_df, keys_df.where("id IS NULL OR id % 100 = 0"), ["id"]
            )
        )
    }
    assert matched_ids >= {None, *range(100, 100_000, 100)} and len(matched_ids) <= most
