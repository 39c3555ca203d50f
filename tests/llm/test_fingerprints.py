"""Tests for scaled sketches against a pure-Python reference and exact set operations."""

import math
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from siftmill.llm import jobs
from siftmill.llm.fingerprints import (
    ScaledSketchConfig,
    compare_texts,
    compute_merged_containment,
    merge_fingerprints,
    estimate_jaccard,
    with_fingerprint,
)
from tests.llm.support import (
    ascii_lower,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_edge_case_rows,
    split_words,
)
from tests.support import collect_by_key, rows, read_table_rows


def normalize_text(text):
    return " ".join(split_words(ascii_lower(text or ""))).encode()


def shingles(text, width=16):
    normalized = normalize_text(text)
    return {
        normalized[start : start + width]
        for start in range(max(len(normalized) - width, 0) + 1)
    } - {b""}


def reference_hash(shingle, width):
    if len(shingle) < width:
        return xxhash.xxh3_64_intdigest(shingle) >> 1
    value = 0x9E3779B97F4A7C15
    for start in range(0, width, 8):
        value ^= int.from_bytes(shingle[start : start + 8], "little")
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        value ^= value >> 31
    return value >> 1


def reference_sketch(text, config=ScaledSketchConfig()):
    hashes = (
        reference_hash(shingle, config.shingle_bytes)
        for shingle in shingles(text, config.shingle_bytes)
    )
    return sorted(value for value in hashes if value < 2**63 // config.scale)


def compare_text_pairs(spark, pairs, config=ScaledSketchConfig()):
    input_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)], "n int, text string, o string"
    )
    jaccard = estimate_jaccard(F.col("fingerprint"), F.col("o_fingerprint")).alias(
        "jaccard"
    )
    return rows(
        compare_texts(input_df, ["o"], config).select("n", "near_o", jaccard), "n"
    )


@pytest.mark.parametrize(
    "sketch",
    [ScaledSketchConfig(), ScaledSketchConfig(5, 1), ScaledSketchConfig(19, 3)],
)
def test_keeps_every_hash_below_threshold(spark, sketch):
    docs = with_edge_case_rows(
        [
            generate_text(1, 200),
            generate_text(2, 25_000),
            "sixteen bytes ok",
            "fifteen bytes o",
        ]
    )
    input_df = documents(spark, docs).withColumn("fingerprint", F.lit("extra"))
    result_df = with_fingerprint(input_df, sketch)
    assert result_df.columns == input_df.columns
    expected = sort_rows(
        (doc_id, reference_sketch(text, sketch)) for doc_id, text in docs
    )
    assert collect_sorted_tuples(result_df, "doc_id", "fingerprint.hashes") == expected


def test_containment_detects_excerpt_in_much_longer_text(spark):
    excerpt = generate_text(1, 120)
    unrelated_text = generate_text(2, 120)
    long_text = f"{generate_text(3, 60_000)} {excerpt} {generate_text(4, 60_000)}"
    contained, unrelated, reverse = compare_text_pairs(
        spark, [(excerpt, long_text), (unrelated_text, long_text), (long_text, excerpt)]
    )
    assert (
        contained["near_o"] == 1
        and contained["jaccard"] < 0.01
        and reverse["near_o"] < 0.01
    )
    assert unrelated["near_o"] < 0.4


def test_estimates_are_within_error_bound_and_exact_at_scale_one(spark):
    text = generate_text(5, 3000)
    pairs = [
        (text, text[: len(text) * tenths // 10] + generate_text(6, 5000))
        for tenths in range(11)
    ]
    text_shingles = shingles(text)
    for (_, other), estimate, exact in zip(
        pairs,
        compare_text_pairs(spark, pairs),
        compare_text_pairs(spark, pairs, ScaledSketchConfig(scale=1)),
    ):
        assert exact["near_o"] == pytest.approx(
            len(text_shingles & shingles(other)) / len(text_shingles)
        )
        assert exact["jaccard"] == pytest.approx(
            len(text_shingles & shingles(other)) / len(text_shingles | shingles(other))
        )
        assert abs(estimate["near_o"] - exact["near_o"]) < 3 / (
            2 * math.sqrt(len(reference_sketch(text)))
        )


def test_empty_sketches_match_only_when_normalized_texts_are_equal(spark):
    assert not reference_sketch("one")
    pairs = [
        (None, ""),
        (" \n", None),
        ("one", " ONE\n"),
        ("one", "two"),
        ("", generate_text(1, 99)),
        (generate_text(1, 99), None),
    ]
    results = compare_text_pairs(spark, pairs)
    assert (
        [row["near_o"] for row in results]
        == [row["jaccard"] for row in results]
        == [1, 1, 1, 0, 0, 0]
    )


def test_coarsened_fingerprint_matches_direct_computation(spark):
    coarse_config = ScaledSketchConfig(scale=100)
    fine_df = with_fingerprint(
        documents(spark, [(1, generate_text(1, 2000))]), ScaledSketchConfig(scale=4)
    )
    derived, direct = fine_df.select(
        coarse_config.coarsen(F.col("fingerprint")), coarse_config("text")
    ).first()
    assert derived == direct and direct.hashes


def test_merged_fingerprints_measure_containment_in_corpus(spark):
    corpus = [generate_text(seed, 300) for seed in range(6)]
    merged_df = merge_fingerprints(
        with_fingerprint(documents(spark, enumerate(corpus)))
    )
    corpus_hashes = {value for text in corpus for value in reference_sketch(text)}
    assert sorted(value for (value,) in collect_sorted_tuples(merged_df)) == sorted(
        corpus_hashes
    )
    query_docs = with_edge_case_rows(
        [f"{corpus[0]} {corpus[3]} {generate_text(9, 600)}", *[corpus[1]] * 250]
    )
    sketches = [(doc_id, set(reference_sketch(text))) for doc_id, text in query_docs]
    expected = sort_rows(
        (doc_id, len(hashes & corpus_hashes) / len(hashes) if hashes else None)
        for doc_id, hashes in sketches
    )
    assert (
        collect_sorted_tuples(
            compute_merged_containment(
                with_fingerprint(documents(spark, query_docs)), merged_df
            )
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = with_fingerprint(documents(spark, []))
    assert not rows(empty_df) and not rows(
        compute_merged_containment(empty_df, merge_fingerprints(empty_df))
    )


def test_job_outputs_fingerprint_for_every_document(spark, small_data):
    fingerprints = collect_by_key(
        jobs.fingerprint_documents(spark, small_data), "doc_id", "fingerprint"
    )
    hashes = {
        doc_id: [int(part, 16) for part in re.findall(r"\w+", serialized)[1:]]
        for doc_id, serialized in fingerprints.items()
    }
    assert hashes == {
        row["doc_id"]: reference_sketch(row["text"])
        for row in read_table_rows(small_data, "documents")
    }
