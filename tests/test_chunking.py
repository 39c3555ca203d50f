"""Test chunking against pure Python reference implementations on the same documents."""

import random
import re

import pytest

from siftmill.plans.retrieval import indexing
from tests.support import (
    assert_same_rows,
    timestamp_at,
    rows,
    run_reference_query,
    read_table_rows,
)


def make_document(doc_id, content, sections=None, day=0):
    return {
        "doc_id": doc_id,
        "content": content,
        "metadata": {"sections": sections},
        "saved_at": timestamp_at(days=day),
    }


def current(data_dir):
    revisions = sorted(
        read_table_rows(data_dir, "parsed_docs"), key=lambda row: row["saved_at"]
    )
    return {row["doc_id"]: row for row in revisions}.values()


def packed(text, method, max_words):
    pattern = r"(?<=[.!?])\s+(?=[A-Z])" if method == "sentence" else r"\n\s*\n"
    groups = []
    for unit in filter(None, map(str.strip, re.split(pattern, text or ""))):
        if groups and len(" ".join([*groups[-1], unit]).split()) <= max_words:
            groups[-1].append(unit)
        else:
            groups.append([unit])
    return groups


def ids(row, index):
    return {
        "doc_id": row["doc_id"],
        "chunk_index": index,
        "chunk_id": f"{row['doc_id']}__chunk_{index}",
    }


def expected_semantic_chunks(data_dir, max_words):
    return [
        {
            "method": method,
            **ids(row, index),
            "content": text,
            "unit_count": len(units),
            "word_count": len(text.split()),
        }
        for row in current(data_dir)
        for method in ("sentence", "paragraph")
        for index, units in enumerate(packed(row["content"], method, max_words))
        for text in [" ".join(units)]
    ]


def split_section_texts(row, max_words):
    content = row["content"] or ""
    headings = [
        heading
        for heading in (row["metadata"] or {}).get("sections") or []
        if heading is not None
    ]
    if not headings or not content.strip():
        yield from (
            (None, "\n\n".join(units))
            for units in packed(content, "paragraph", max_words)
        )
        return
    offsets = [content.find(heading) for heading in headings]
    for heading, start, end in zip(headings, offsets, [*offsets[1:], -1], strict=True):
        text = content[start : end if end >= 0 else None].strip()
        if start >= 0:
            groups = (
                packed(text, "paragraph", max_words)
                if len(text.split()) > max_words
                else [[text]]
            )
            yield from ((heading, "\n\n".join(units)) for units in groups)


def expected_hierarchical_chunks(data_dir, max_words):
    return [
        {
            **ids(row, index),
            "section_heading": heading,
            "content": text,
            "word_count": len(text.split()),
        }
        for row in current(data_dir)
        for index, (heading, text) in enumerate(split_section_texts(row, max_words))
    ]


@pytest.fixture
def jumbled(tables):
    rng = random.Random(7)
    fragments = [
        "Aa",
        "b",
        "(c+)",
        "É",
        "\U0001f331",
        ".",
        "!",
        " ",
        " ",
        "\u00a0",
        "\n",
        "\r\n",
        "\n \n",
        "\u2003",
        ". Z",
    ]
    headings = ["Aa", "b", "(c+)", "absent", "", None, "\U0001f331"]
    documents = [
        make_document(
            f"d{i}",
            "".join(rng.choices(fragments, k=i % 60)),
            rng.choices(headings, k=i % 5),
        )
        for i in range(400)
    ]
    return tables.add(
        "parsed_docs",
        [*documents, make_document("d50", None, ["b"], day=1), documents[70]],
    )


def test_semantic_and_hierarchical_chunks_match_reference(spark, any_data):
    assert_same_rows(
        indexing.chunk_semantic(spark, any_data),
        expected_semantic_chunks(any_data, 1000),
    )
    assert_same_rows(
        indexing.chunk_hierarchical(spark, any_data),
        expected_hierarchical_chunks(any_data, 1000),
    )


def test_chunking_matches_reference_on_random_text(spark, jumbled):
    assert_same_rows(
        indexing.chunk_semantic(spark, jumbled, max_words=4),
        expected_semantic_chunks(jumbled, 4),
    )
    assert_same_rows(
        indexing.chunk_hierarchical(spark, jumbled, max_words=4),
        expected_hierarchical_chunks(jumbled, 4),
    )
    assert_same_rows(
        indexing.chunk_fixed(spark, jumbled),
        run_reference_query(jumbled, "chunk_fixed"),
    )


def test_fixed_chunk_size_boundaries(spark, tables):
    expected = {
        0: [],
        1: [1],
        384: [384],
        385: [384, 38],
        731: [384, 384],
        732: [384, 384, 38],
    }
    data_dir = tables.add(
        "parsed_docs",
        [make_document(str(num_words), "w " * num_words) for num_words in expected],
    )
    chunks = rows(indexing.chunk_fixed(spark, data_dir), "chunk_index")
    assert {
        num_words: [c["word_count"] for c in chunks if c["doc_id"] == str(num_words)]
        for num_words in expected
    } == expected


def test_keep_preamble_retains_text_before_first_heading(spark, tables):
    data_dir = tables.add(
        "parsed_docs",
        [
            make_document("a", "intro Use it", ["Use"]),
            make_document("b", "all of it", ["absent"]),
        ],
    )
    assert [
        row["content"] for row in rows(indexing.chunk_hierarchical(spark, data_dir))
    ] == ["Use it"]
    chunks_with_preamble = rows(
        indexing.chunk_hierarchical(spark, data_dir, keep_preamble=True), "chunk_id"
    )
    assert [row["content"] for row in chunks_with_preamble] == [
        "intro",
        "Use it",
        "all of it",
    ]


def test_overlap_must_be_less_than_chunk_size(spark, small_data):
    with pytest.raises(ValueError, match="overlap"):
        indexing.chunk_fixed(spark, small_data, size=10, overlap=10)
