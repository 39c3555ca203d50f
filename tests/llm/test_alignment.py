"""Tests for token alignment, using a reference that encodes with both libraries and intersects the token end offsets."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from siftmill.llm import distinct_words, jobs
from siftmill.llm.alignment import (
    ALIGNMENT_FIELDS,
    TokenAligner,
    SentencePieceModel,
    TokenizerPair,
    load_sentencepiece_model,
    find_shared_boundaries,
)
from siftmill.llm.distinct_words import DistinctWords
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_FRAGMENTS,
    documents,
    sort_rows,
    generate_text,
    tricky_texts,
    collect_sorted_tuples,
    with_edge_case_rows,
)
from tests.support import rows, read_table_rows

PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(value): value for value in PRINTABLE_BYTES}
CHAR_TO_BYTE |= {
    chr(256 + index): value
    for index, value in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}
# Synthetic inputs: the SentencePiece space marker, literal special and byte-fallback tokens,
# and long runs with no shared token boundary.
TOKENIZER_EDGE_CASES = [
    "a▁b",
    "<s>x</s><unk><0x41>",
    " ",
    "\r\n\r\n",
    "-" * 3001,
    "q" + "ab" * 2000,
    "1234567890" * 300,
]


@pytest.fixture(scope="module")
def aligner(spark, byte_vocabulary):
    return TokenAligner(
        spark, byte_vocabulary, load_sentencepiece_model(spark, jobs.PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def plain_alignment():
    a_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{jobs.BYTE_VOCABULARY}"
    )
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{jobs.PIECE_MODEL}"
    )

    def piece_to_bytes(piece_id):
        piece = b_tokenizer.id_to_piece(piece_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )

    def align(text):
        empty_alignment = {name: [] for name in ALIGNMENT_FIELDS}
        if not text:
            return empty_alignment
        a_ids = a_tokenizer.encode(" " + text, add_special_tokens=False).ids
        b_ids = b_tokenizer.encode(text)
        tokenizations = [
            bytes(map(CHAR_TO_BYTE.get, a_tokenizer.id_to_token(token_id)))
            for token_id in a_ids
        ], list(map(piece_to_bytes, b_ids))
        if any(b"".join(tokens) != b" " + text.encode() for tokens in tokenizations):
            return empty_alignment
        a_ends, b_ends = (
            {end: count for count, end in enumerate(accumulate(map(len, tokens)), 1)}
            for tokens in tokenizations
        )
        boundaries = sorted(a_ends.keys() & b_ends.keys())
        return dict(
            zip(
                ALIGNMENT_FIELDS,
                (
                    a_ids,
                    b_ids,
                    [a_ends[offset] for offset in boundaries],
                    [b_ends[offset] for offset in boundaries],
                    boundaries,
                ),
            )
        )

    return align


def align_texts(tokenizer_pair, texts):
    return pa.concat_arrays(
        tokenizer_pair.align(pa.array(texts, pa.string()))
    ).to_pylist()


def alignment_groups(alignment):
    a_groups, b_groups = (
        [
            alignment[f"{side}_ids"][start:end]
            for start, end in pairwise([0, *alignment[f"{side}_cuts"]])
        ]
        for side in "ab"
    )
    return list(zip(a_groups, b_groups, strict=True))


def reference_report(pairs, align):
    doc_groups = [(doc_id, alignment_groups(align(text))) for doc_id, text in pairs]
    counts = Counter((a[-1], b[-1]) for _, groups in doc_groups for a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    report = []
    for doc_id, groups in doc_groups:
        links = [(a[-1], b[-1]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        sizes = (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
        )
        support = sum(counts[link] == max_counts[link[1]] for link in links), sum(
            counts[link] for link in links
        )
        report.append(
            (
                doc_id,
                *sizes,
                *support,
                hashlib.sha256(serialized.encode()).hexdigest() if groups else "",
            )
        )
    return sort_rows(report), sort_rows(
        (a, b, count, count == max_counts[b]) for (a, b), count in counts.items()
    )


@given(
    *[strategies.sets(strategies.integers(1, 120))] * 2,
    strategies.lists(strategies.integers(0, 121), max_size=4),
)
def test_shared_boundaries_equal_intersection_of_token_ends(
    a_inner, b_inner, text_boundaries
):
    text_offsets = [0, *sorted(text_boundaries), 121]
    a_ends, b_ends = (
        np.array(sorted({*inner, *text_offsets})) for inner in (a_inner, b_inner)
    )
    a_indices, b_indices = find_shared_boundaries(
        a_ends, b_ends, np.searchsorted(a_ends, text_offsets)
    )
    assert (
        a_ends[a_indices].tolist()
        == b_ends[b_indices].tolist()
        == sorted((a_inner & b_inner | set(text_offsets)) - {0})
    )


@settings(deadline=None)
@given(texts=strategies.lists(tricky_texts, min_size=1, max_size=4))
def test_alignment_matches_reference_on_tricky_texts(aligner, plain_alignment, texts):
    assert align_texts(aligner.pair, texts) == list(map(plain_alignment, texts))


def test_distinct_words_deduplicates_and_ends_lines_at_trailing_whitespace():
    texts = ["to be or not to be", "", "not  to be ", "be\u00a0 or\n", " ", "so"]
    words = DistinctWords([text.encode() for text in texts])
    assert words.lines == ["to be or not  to be ", "be\u00a0 or\n", " ", "so"]


@pytest.mark.parametrize("words_per_line", [1, 7, 256])
def test_deduplicated_word_encoding_matches_full_text_encoding(
    aligner, plain_alignment, monkeypatch, words_per_line
):
    monkeypatch.setattr(distinct_words, "WORDS_PER_LINE", words_per_line)
    rng = random.Random(words_per_line)
    whitespace = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    fragments = [
        *TEXT_FRAGMENTS,
        *whitespace,
        *" " * 30,
        "\u180e",
        "\u200b",
        "\ufeff",
        "\x7f",
        "漢",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)
    ] + [*TOKENIZER_EDGE_CASES, None]
    assert aligner.pair.b.keeps_words_apart
    assert align_texts(aligner.pair, texts) == list(map(plain_alignment, texts))


def test_falls_back_to_full_text_encoding_when_a_piece_spans_words(
    aligner, plain_alignment, monkeypatch
):
    multiword_model = SentencePieceModel(aligner.pair.b.definition)
    multiword_model.token_bytes = pa.array(
        [b" of the", *multiword_model.token_bytes.to_pylist()[1:]], pa.large_binary()
    )
    monkeypatch.delattr(DistinctWords, "assemble")
    texts = [generate_text(1, 50), *EDGE_CASE_TEXTS]
    assert align_texts(TokenizerPair(aligner.pair.a, multiword_model), texts) == list(
        map(plain_alignment, texts)
    )


def test_with_alignment_preserves_columns_and_aligns_edge_case_rows(
    spark, aligner, plain_alignment
):
    pairs = with_edge_case_rows(
        [generate_text(1, 80), generate_text(2, 60_000), *TOKENIZER_EDGE_CASES]
    )
    input_df = documents(spark, pairs).withColumn("alignment", F.lit("extra"))
    aligned_df = aligner.with_alignment(input_df)
    assert aligned_df.columns == input_df.columns
    actual = [
        (row["doc_id"], row["text"], row["alignment"]) for row in rows(aligned_df)
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, text, plain_alignment(text)) for doc_id, text in pairs
    )
    assert not any(plain_alignment("a▁b").values())


def test_invalid_utf8_produces_no_tokens(spark, aligner):
    # Synthetic bytes that are deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(F.lit(b"ab\xff").cast("string").alias("text"))
    assert not any(aligner.with_alignment(invalid_df).select("alignment.*").first())


def test_counts_links_across_all_rows_with_ties_and_duplicates(
    spark, aligner, plain_alignment
):
    pairs = with_edge_case_rows(
        [
            *(generate_text(seed, 40) for seed in range(20)),
            *[generate_text(7, 30)] * 12,
            *TOKENIZER_EDGE_CASES,
        ]
    )
    aligned_df = aligner.with_alignment(documents(spark, pairs))
    summaries_df = aligned_df.select(
        "doc_id", aligner.summary(F.col("alignment")).alias("s")
    ).select("doc_id", "s.*")
    counts_df = aligner.count_links(summaries_df)
    support_df = aligner.with_link_support(summaries_df, counts_df)
    expected_report, expected_counts = reference_report(pairs, plain_alignment)
    assert collect_sorted_tuples(counts_df) == expected_counts
    assert (
        collect_sorted_tuples(
            support_df, "doc_id", "n_a", "n_b", "n_groups", "support.*", "groups_sha256"
        )
        == expected_report
    )
    assert len(expected_counts) < aligner.pair.possible_links() < 1_000_000


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS[:2]])
def test_job_handles_tables_without_tokens(spark, tmp_path, texts):
    documents(spark, enumerate(texts)).drop("a.b").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in range(len(texts))]
    assert (
        collect_sorted_tuples(jobs.align_tokenizers(spark, str(tmp_path))) == expected
    )


def test_job_matches_reference_on_full_table(spark, small_data, plain_alignment):
    pairs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_data, "documents")
    ]
    assert (
        collect_sorted_tuples(jobs.align_tokenizers(spark, small_data))
        == reference_report(pairs, plain_alignment)[0]
    )
