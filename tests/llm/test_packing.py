"""Tests for sequence packing against a round-robin simulation and the tokenizer's output."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from siftmill import runtime
from siftmill.llm import packing
from siftmill.llm.jobs import pack_sequences
from siftmill.llm.packing import PHASE_STEPS, assemble_sequences, pack_documents
from tests.llm.support import (
    documents,
    generate_text,
    table,
    collect_sorted_tuples,
    with_edge_case_rows,
)
from tests.support import rows, read_table_rows


def simulate_round_robin(
    token_counts: dict[str, int], phases: dict[str, float], window: int, min_turn: int
) -> list[str]:
    """Simulate deficit round-robin weighted by source size and return the source of each token in order."""
    packet_sizes = {
        source: math.ceil(count / max(count // min_turn, 1))
        for source, count in sorted(token_counts.items())
    }
    deficits = {
        source: (1 - phases[source]) * packet_size
        for source, packet_size in packet_sizes.items()
    }
    remaining = dict(token_counts)
    schedule = []
    total_tokens = sum(token_counts.values())
    while len(schedule) < total_tokens:
        for source, packet_size in packet_sizes.items():
            deficits[source] += window * token_counts[source] / total_tokens
            while deficits[source] > packet_size and remaining[source]:
                schedule += [source] * min(packet_size, remaining[source])
                remaining[source] -= min(packet_size, remaining[source])
                deficits[source] -= packet_size
    return schedule


def assert_gapless(segments: list[dict], window: int) -> None:
    position = 0
    for segment in sorted(
        segments, key=lambda segment: (segment["sequence_id"], segment["offset"])
    ):
        assert (segment["sequence_id"], segment["offset"]) == divmod(position, window)
        assert 0 < segment["length"] <= window - segment["offset"]
        position += segment["length"]


@pytest.mark.parametrize("sources", [20, 250, 260, 5000])
def test_matches_simulated_round_robin_for_any_source_count(
    spark, byte_vocabulary, many_partitions, monkeypatch, sources
):
    monkeypatch.setattr(packing, "STRETCH_TOKENS", 10_000)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0 if sources == 5000 else 10_000)
    source_names = ["hot"] * 2500 + [f"s{i % sources}" for i in range(5000)]
    corpus_df = table(
        spark,
        "documents",
        [
            {"doc_id": i, "text": generate_text(i, 9, 99), "source": name}
            for i, name in enumerate(source_names)
        ],
    )
    segments = rows(
        pack_documents(corpus_df, byte_vocabulary, end_id=1, window=512, min_turn=16),
        "sequence_id",
        "offset",
    )
    assert_gapless(segments, 512)
    schedule = [
        segment["source"] for segment in segments for _ in range(segment["length"])
    ]
    token_counts = Counter(schedule)
    source_hashes = (
        corpus_df.select("source", F.xxhash64("source", F.lit(0))).distinct().collect()
    )
    assert schedule == simulate_round_robin(
        token_counts,
        {
            name: (hash_value % PHASE_STEPS + 0.5) / PHASE_STEPS
            for name, hash_value in source_hashes
        },
        512,
        16,
    )
    assert len(schedule) / len(segments) > 8
    emitted = Counter()
    for source in schedule:
        emitted[source] += 1
        assert (
            abs(
                emitted[source]
                - token_counts[source] * emitted["hot"] / token_counts["hot"]
            )
            <= 2 * 16 + 512 / sources
        )


def test_sources_missing_from_mixture_are_packed_last(spark, byte_vocabulary):
    records = [
        {"doc_id": i, "text": generate_text(i, 60), "source": name}
        for i, name in enumerate(["web", None, "code"] * 3)
    ]
    packed_df = pack_documents(
        table(spark, "documents", records),
        byte_vocabulary,
        end_id=1,
        mixture={"web": 0.5, "absent": 0.5},
    )
    in_mixture = [
        segment["source"] == "web"
        for segment in rows(packed_df, "sequence_id", "offset")
    ]
    assert (
        in_mixture == sorted(in_mixture, reverse=True)
        and packed_df.where("start = 0").count() == 9
    )


def test_every_window_matches_target_mixture_until_a_source_is_exhausted(
    spark, byte_vocabulary, many_partitions
):
    sources = random.Random(1).choices(["web", "code", "books"], [6, 3, 1], k=90)
    records = [
        {"doc_id": i, "text": generate_text(i, 30), "source": name}
        for i, name in enumerate(sources)
    ]
    corpus_df = table(spark, "documents", records)
    mixture = {"web": 0.3, "code": 0.45, "books": 0.25}
    segments = rows(
        pack_documents(
            corpus_df, byte_vocabulary, end_id=1, window=64, mixture=mixture, min_turn=1
        )
    )
    assert_gapless(segments, 64)
    token_counts = defaultdict(Counter)
    for segment in segments:
        token_counts[segment["sequence_id"]][segment["source"]] += segment["length"]
    mixed_seq_ids = range(
        max(seq_id for seq_id in token_counts if token_counts[seq_id]["books"])
    )
    assert len(mixed_seq_ids) > 20 and sum(
        map(Counter.total, token_counts.values())
    ) > 64 * (len(mixed_seq_ids) + 20)
    for source, weight in mixture.items():
        assert all(
            abs(token_counts[seq_id][source] - 64 * weight) < 3
            for seq_id in mixed_seq_ids
        )
        assert (
            abs(
                sum(token_counts[seq_id][source] for seq_id in mixed_seq_ids)
                - 64 * weight * len(mixed_seq_ids)
            )
            < 3
        )


def test_edge_case_rows_are_packed_intact_and_independent_of_partitioning(
    spark, byte_vocabulary, byte_tokenizer
):
    docs = with_edge_case_rows([generate_text(1, 40), generate_text(2, 30_000)])
    packed_df = pack_documents(
        documents(spark, docs), byte_vocabulary, end_id=50256, window=100
    )
    stream = b"".join(
        row["ids"]
        for row in rows(
            assemble_sequences(packed_df, pad_id=70_000, window=100), "sequence_id"
        )
    )
    token_ids = [
        [*byte_tokenizer.encode(text or "", add_special_tokens=False).ids, 50256]
        for _, text in docs
    ]
    remainder = sum(map(len, token_ids)) % 100
    padding = [70_000] * (100 - remainder if remainder.bit_count() > 1 else 0)
    assert Counter(np.frombuffer(stream, "<u4").tolist()) == Counter(
        sum(token_ids, padding)
    )
    assert all(
        np.array(doc_tokens, "<u4").tobytes() in stream for doc_tokens in token_ids
    )
    expected = collect_sorted_tuples(packed_df)
    spark.conf.set("spark.sql.shuffle.partitions", "19")
    try:
        repacked_df = pack_documents(
            documents(spark, docs[::-1]).coalesce(1),
            byte_vocabulary,
            end_id=50256,
            window=100,
        )
        assert collect_sorted_tuples(repacked_df) == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    columns = ["sequence_id", "offset", "length", "ids"]
    packed_df = spark.createDataFrame(
        [(0, 0, 4, bytes(16)), (1, 0, 3, bytes(12))], columns
    )
    assert [
        len(row["ids"])
        for row in rows(
            assemble_sequences(packed_df, pad_id=9, window=8), "sequence_id"
        )
    ] == [16, 32]


def test_accepts_empty_input_and_rejects_invalid_mixture(spark, byte_vocabulary):
    assert (
        pack_documents(documents(spark, []), byte_vocabulary, end_id=1).collect() == []
    )
    with pytest.raises(ValueError, match="mixture"):
        pack_documents(
            documents(spark, []),
            byte_vocabulary,
            end_id=1,
            mixture={"web": 0.7, "code": 0.7},
        )


def test_job_assigns_each_token_to_exactly_one_segment(
    spark, small_data, byte_tokenizer
):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_data, "documents")
    }
    token_ids = {
        doc_id: [*byte_tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    segments = rows(pack_sequences(spark, small_data), "doc_id", "start")
    packed_counts = Counter()
    assert_gapless(segments, 2048)
    for segment in segments:
        doc_tokens, start = (
            token_ids[segment["doc_id"]],
            packed_counts[segment["doc_id"]],
        )
        checksum = zlib.crc32(
            np.array(doc_tokens[start : start + segment["length"]], "<u4").tobytes()
        )
        assert (segment["start"], segment["doc_tokens"], segment["ids_crc32"]) == (
            start,
            len(doc_tokens),
            checksum,
        )
        packed_counts[segment["doc_id"]] += segment["length"]
    assert packed_counts == {
        doc_id: len(doc_tokens) for doc_id, doc_tokens in token_ids.items()
    }
