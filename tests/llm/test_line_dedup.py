"""Tests for line deduplication against a pure-Python reference."""

import hashlib
from collections import defaultdict

from siftmill.llm.jobs import dedup_lines
from siftmill.llm.line_dedup import drop_repeated_lines
from tests.llm.support import (
    ascii_lower,
    documents,
    sort_rows,
    collect_sorted_tuples,
    with_edge_case_rows,
)
from tests.support import read_table_rows

BOILERPLATE_LINE = "This notice is exactly forty points long"


def reference_line_dedup(docs: list[tuple]) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(-1 if doc_id is None else doc_id)
    max_doc_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    results = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if max_doc_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                text and "\n".join(retained_lines),
            )
        )
    return sort_rows(results)


def test_keeps_frequent_line_only_in_document_with_largest_id(spark):
    texts = [
        BOILERPLATE_LINE,
        f"a\n\t{BOILERPLATE_LINE.upper()}\r\n",
        f"{BOILERPLATE_LINE}\nb\n{BOILERPLATE_LINE}",
        f"\n{BOILERPLATE_LINE}",
        f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}",
    ]
    result_df = drop_repeated_lines(documents(spark, enumerate(texts)))
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_lines", "n_dropped", "text", "`a.b`"
    ) == [
        (0, 1, 1, "", "extra"),
        (1, 3, 1, "a\n", "extra"),
        (2, 3, 2, "b", "extra"),
        (3, 2, 1, "", "extra"),
        (4, 2, 0, texts[4], "extra"),
    ]


def test_handles_thresholds_case_folding_and_edge_case_rows(spark):
    short = "é" * 39
    accented = "É" * 40
    rare = "Only four documents hold this line of text"
    texts = [f"{rare}\n{short}\n{accented}\n{BOILERPLATE_LINE}"] * 4 + [
        f"{short}\n{accented.lower()}\n\u00a0{BOILERPLATE_LINE}"
    ] * 2
    docs = [
        *with_edge_case_rows(
            [*texts, f"{BOILERPLATE_LINE}\nown\n" * 20_000, BOILERPLATE_LINE]
        ),
        (None, BOILERPLATE_LINE),
    ]
    result_df = drop_repeated_lines(documents(spark, docs))
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_lines", "n_dropped", "text"
    ) == reference_line_dedup(docs)


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_job_reports_text_digest_for_every_document(spark, data):
    expected = reference_line_dedup(
        [(row["doc_id"], row["text"]) for row in read_table_rows(data, "documents")]
    )
    assert sum(n_dropped for _, _, n_dropped, _ in expected) > 0
    digests = [
        (*fields, hashlib.sha256((text or "").encode()).hexdigest())
        for *fields, text in expected
    ]
    assert collect_sorted_tuples(dedup_lines(spark, data)) == sort_rows(digests)
