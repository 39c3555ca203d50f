"""Test token counting, encoding and decoding against the ``tokenizers`` library."""

import hashlib
import json
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings, strategies

from siftmill.llm.chunked_bpe import (
    Chunking,
    decode_token_ids,
    encode_documents,
    repair_chunk_boundaries,
)
from siftmill.llm.jobs import count_tokens, encode_and_decode
from siftmill.llm.token_counts import TokenCounter, with_token_counts
from siftmill.llm.vocabulary import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    tricky_texts,
    collect_sorted_tuples,
    with_edge_case_rows,
)
from tests.support import read_table_rows

thorough_settings = settings(max_examples=400, deadline=None, database=None)


def encode_token_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@thorough_settings
@given(texts=strategies.lists(tricky_texts, min_size=1, max_size=4))
@example(texts=["a\n\n<|endoftext|>"])
def test_token_counts_match_reference_tokenizer(
    word_vocabulary, word_tokenizer, byte_vocabulary, byte_tokenizer, texts
):
    for vocabulary, tokenizer in (
        (word_vocabulary, word_tokenizer),
        (byte_vocabulary, byte_tokenizer),
    ):
        expected = [len(encode_token_ids(tokenizer, text)) for text in texts]
        assert TokenCounter(vocabulary).count(pa.array(texts)).tolist() == expected


@thorough_settings
@given(text=tricky_texts, split_offsets=strategies.sets(strategies.integers(1, 60)))
@example(text="the\x0bZ<=\n\n<|endoftext|>", split_offsets={3, 6, 12, 15})
def test_repairs_arbitrary_chunk_boundaries(
    byte_vocabulary, byte_tokenizer, text, split_offsets
):
    char_offsets = [
        0,
        *sorted(offset for offset in split_offsets if offset < len(text)),
        len(text),
    ]
    chunk_token_ids = np.concatenate(
        [
            byte_vocabulary.encode(text[start:end])
            for start, end in pairwise(char_offsets)
        ]
    )
    byte_offsets = [len(text[:offset].encode()) for offset in char_offsets[1:-1]]
    assert repair_chunk_boundaries(
        byte_vocabulary, text.encode(), chunk_token_ids, byte_offsets
    ).tolist() == encode_token_ids(byte_tokenizer, text)


@thorough_settings
@given(
    ids=strategies.lists(
        strategies.integers(0, 300) | strategies.integers(50_200, 50_256)
    )
)
def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    byte_vocabulary, byte_tokenizer, ids
):
    assert byte_vocabulary.decode(np.array(ids, np.uint32)) == byte_tokenizer.decode(
        ids, skip_special_tokens=False
    )


def test_whole_token_lookup_excludes_entries_unreachable_by_merges(byte_vocabulary):
    spec = json.loads(byte_vocabulary.definition)
    spec["model"]["merges"].remove(["Ġt", "he"])
    modified_vocabulary = Vocabulary(json.dumps(spec))
    assert (
        "Ġthe" in byte_vocabulary.whole_tokens
        and "Ġthe" not in modified_vocabulary.whole_tokens
    )
    assert (
        TokenCounter(modified_vocabulary).count(pa.array([" the"])).tolist()
        == [len(modified_vocabulary.encode(" the"))]
        == [2]
    )


def test_rejects_tokenizer_without_pre_tokenizer(byte_vocabulary):
    with pytest.raises(ValueError, match="cut into parts"):
        Vocabulary(
            json.dumps(json.loads(byte_vocabulary.definition) | {"pre_tokenizer": None})
        )


def test_counts_tokens_in_edge_case_rows(spark, word_vocabulary, word_tokenizer):
    input_rows = with_edge_case_rows([generate_text(1, 50), generate_text(2, 250_000)])
    result_df = with_token_counts(documents(spark, input_rows), word_vocabulary)
    expected = [
        (doc_id, len(encode_token_ids(word_tokenizer, text)))
        for doc_id, text in input_rows
    ]
    assert collect_sorted_tuples(result_df, "doc_id", "n_tokens") == sort_rows(expected)


def test_shared_passages_are_reused_and_round_trip(
    spark, byte_vocabulary, byte_tokenizer
):
    passage = " ".join(
        [generate_text(3, 300), *EDGE_CASE_TEXTS[2:], generate_text(4, 300)]
    )
    overlapping_texts = [
        f"{generate_text(seed, 9 * seed)}{passage}{generate_text(-seed, 7)}"
        for seed in range(6)
    ]
    input_rows = with_edge_case_rows([*overlapping_texts, generate_text(9, 200_000)])
    encoded_df = encode_documents(
        documents(spark, input_rows),
        byte_vocabulary,
        Chunking(size_bits=4, min_shared_bytes=8),
    )
    results = encoded_df.withColumn(
        "text", decode_token_ids(spark, "ids", byte_vocabulary)
    ).collect()
    expected = [
        (doc_id, packed(encode_token_ids(byte_tokenizer, text)), text or "")
        for doc_id, text in input_rows
    ]
    assert sort_rows((row.doc_id, row.ids, row.text) for row in results) == sort_rows(
        expected
    )
    assert all(
        row.reused_bytes > 0.9 * len(passage)
        for row in results
        if row.doc_id in range(2, 6)
    )


def test_empty_input_returns_no_rows(spark, byte_vocabulary):
    assert encode_documents(documents(spark, []), byte_vocabulary).collect() == []
    assert with_token_counts(documents(spark, []), byte_vocabulary).collect() == []


def test_jobs_match_reference_tokenizer(
    spark, small_data, byte_tokenizer, word_tokenizer
):
    expected_counts, expected_digests = [], []
    for row in read_table_rows(small_data, "documents"):
        token_count = len(encode_token_ids(word_tokenizer, row["text"]))
        ids = encode_token_ids(byte_tokenizer, row["text"])
        expected_counts.append(
            (row["doc_id"], len(row["text"].encode()), token_count, token_count > 2048)
        )
        payloads = (
            packed(ids),
            byte_tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected_digests.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted_tuples(count_tokens(spark, small_data)) == sort_rows(
        expected_counts
    )
    assert collect_sorted_tuples(
        encode_and_decode(spark, small_data).drop("reused_bytes")
    ) == sort_rows(expected_digests)
