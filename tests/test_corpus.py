"""Test HTML extraction, document loading and evaluation test sets. The malformed files are synthetic."""

import json
from collections import Counter
from pathlib import Path

from siftmill.plans.retrieval import corpus
from siftmill.sources.outputs import OutputTable, load
from tests.support import (
    assert_same_rows,
    collect_by_key,
    rows,
    run_reference_query,
    read_table_rows,
)

LONG_SENTENCE = "This sentence is long enough for its page to stay in the corpus."

PAGE_TEXT_CASES = {
    "priority": (
        "<article>a</article><main>m<div class='wide body'>b</div></main>",
        "div.body",
        "b",
    ),
    "first": ("<MAIN>one</MAIN><main>two</main>", "main", "one"),
    "removed_container": (
        "<body><nav><main>menu</main></nav><article>a</article></body>",
        "article",
        "a",
    ),
    "whole_words": (
        "<main><div class=sidebar-wide>a</div><div class='x sidebar'>b</div><p class=sidebar>c",
        "main",
        "a c",
    ),
    "both_classes": (
        "<main><div class=admonition>a</div><div class='sphx-glr-download-link-note admonition'>b",
        "main",
        "a",
    ),
    "nested": ("<main><div class=related><div>x</div>y</div>z</main>", "main", "z"),
    "unclosed": ("<main><section><nav>menu</section>text<p>more", "main", "text more"),
    "breaks": (
        "<main>a<!-- <b>x</b> -->b<script>if (a < 2) f('<p>')</script>c<br>d</i>e</main>",
        "main",
        "a b c d e",
    ),
    "entities": (
        "<main>&nbsp;caf&eacute; &amp; 1 < 2&#8212;x&nbsp;</main>",
        "main",
        "café & 1 < 2—x",
    ),
    "spacing": ("<main><pre>a    b\n\n\n\n\tc</pre></main>", "main", "a b\n\n\tc"),
    "attribute": ('<main><a title="x > y">link</a></main>', "main", "link"),
    "invalid_bytes": (b"<main>a\xffb</main>", "main", "ab"),
    "body": (
        "<head><title>t</title></head><body><p>text</p><footer>f</footer></body>",
        "body",
        "text",
    ),
    "implied_body": ("<title>t</title>bare <b>text</b>", "body", "bare text"),
    "empty": ("", "body", ""),
}
OUTLINE_CASES = {
    "link_mark": (
        "<h1>Fit <b>it</b><a class=headerlink>#</a></h1>",
        "Fit it#",
        "Fit it",
    ),
    "menu": (
        "<nav><h1>Menu</h1></nav><main><h2> A  b </h2></main><h3>Out</h3><h2>Out</h2><h4>x</h4>",
        "Menu",
        "A b\nOut\nOut",
    ),
    "empty_h1": ("<title>t</title><h1> </h1>", "", ""),
    "suffix": ("<title>A | b &#8212; ZORVIK 1.0 | docs</title>", "A | b", ""),
    "lengths": (
        f"<h2>{'x' * 199}</h2><h2>{'y' * 200}</h2>",
        "Untitled Document",
        "x" * 199,
    ),
}


def add_pages(tables, cases):
    return tables.add_files(
        {f"corpus/{name}.html": case[0] for name, case in cases.items()}
    )


def test_extracts_page_text(spark, tables):
    actual = rows(corpus.extract_page_text(spark, add_pages(tables, PAGE_TEXT_CASES)))
    assert {
        row["source_path"][:-5]: (row["container"], row["content"]) for row in actual
    } == {name: case[1:] for name, case in PAGE_TEXT_CASES.items()}


def test_extracts_page_outline(spark, tables):
    actual = rows(corpus.extract_page_outline(spark, add_pages(tables, OUTLINE_CASES)))
    assert {
        row["source_path"][:-5]: (row["title"], row["sections"]) for row in actual
    } == {name: case[1:] for name, case in OUTLINE_CASES.items()}
    assert all(
        row["section_count"] == len(row["sections"].splitlines()) for row in actual
    )


def test_path_pruning_edge_cases(spark, tables):
    expected_reasons = {
        "lite": None,
        "Lite/a.html": None,
        "api/lite/a.html": None,
        "lite/deep/a.png": "top_level",
        "auto_examples/impute": "examples",
        "auto_examples/other/impute/a.html": "examples",
        "auto_examples/impute/deep/a.html": None,
        "modules/generated/zorvik.metrics.f.html": None,
        "modules/generated/zorvik.metrics_f.html": "generated",
        "modules/generated/zorvik.metrics.f/a.html": "generated",
    }
    data_dir = tables.add_files({f"corpus/{path}": "" for path in expected_reasons})
    assert (
        collect_by_key(
            corpus.prune_corpus_paths(spark, data_dir), "source_path", "reason"
        )
        == expected_reasons
    )
    assert_same_rows(
        corpus.prune_corpus_paths(spark, data_dir),
        run_reference_query(data_dir, "prune_corpus_paths"),
    )


def test_preprocessing_classifies_filters_and_counts_pages(spark, tables, output):
    page = f"<main><h1>T</h1>{LONG_SENTENCE}</main>"
    doc_types = {
        "x/api/a.html": "api",
        "generated/modules/a.html": "api",
        "modules/a.html": "guide",
        "auto_examples/impute/a.html": "example",
        "apis/a.html.html": "other",
        "apis\\a.html.html": "other",
    }
    files = {f"corpus/{path}": page for path in [*doc_types, "lite/a.html", "a.HTML"]}
    files |= {
        "corpus/short.html": f"<main>{'x' * 49}</main>",
        "corpus/broken.html": f"<![bogus[ x ]]>{page}",
    }
    documents = collect_by_key(
        corpus.preprocess_corpus(spark, tables.add_files(files), output=output),
        "source_path",
    )
    state = json.loads(Path(output, "preprocessing_state.json").read_text())
    assert (
        state["short_pages"] == 1
        and state["documents"] == len(documents) == 7 - state["failed_pages"]
    )
    assert {path: documents[path]["doc_type"] for path in doc_types} == doc_types
    assert (
        documents["apis/a.html.html"]["doc_id"]
        == documents["apis\\a.html.html"]["doc_id"]
        == "apis__a.html"
    )
    assert {
        path.name for path in Path(output).glob("processed/*/outcome=stored/doc_type=*")
    } == {f"doc_type={t}" for t in doc_types.values()}


def test_preprocessing_skips_complete_output_and_rebuilds_incomplete_output(
    spark, small_data, output
):
    def run_preprocessing(**options):
        documents = rows(
            corpus.preprocess_corpus(spark, small_data, output=output, **options),
            "source_path",
        )
        return documents, len(list(Path(output, "processed").iterdir()))

    documents, _ = run_preprocessing()
    assert run_preprocessing() == (documents, 1)
    assert run_preprocessing(force=True) == (documents, 2)
    output_table = OutputTable(spark, f"{output}/processed", "json")
    output_table.write(output_table.read().limit(1))
    assert run_preprocessing() == (documents, 4)


def test_stored_documents_match_extracted_pages(spark, data):
    is_retained = collect_by_key(
        corpus.prune_corpus_paths(spark, data), "source_path", "kept"
    )
    extracted_texts = collect_by_key(
        corpus.extract_page_text(spark, data), "source_path", "content"
    )
    stored_texts = collect_by_key(
        corpus.preprocess_corpus(spark, data), "source_path", "content"
    )
    assert stored_texts == {
        path: text
        for path, text in extracted_texts.items()
        if is_retained[path] and len(text) >= 50
    }


def read_json_files(data_dir, prefix):
    for file in read_table_rows(data_dir, "data_files"):
        if file["file_path"].startswith(prefix) and file["file_path"].endswith(".json"):
            try:
                parsed = json.loads(file["content"].decode())
            except ValueError:
                parsed = None
            yield file["file_path"], parsed if isinstance(parsed, dict) else None


def test_document_store_matches_python_json_parsing(spark, tables, data):
    edge_cases = [
        "{}",
        '{"doc_id": "a"} x',
        '{"doc_id": "a"}{}',
        "[{}]",
        "null",
        "{'doc_id': 'a'}",
        '{"title": "a", "title": "b"}',
    ]
    edge_cases += [
        '{"content": "\\ud83c\\udf31", "metadata": {"sections": null}, "more": {"a": 1, "a": 2}}',
        '{"doc_id": "a",',
        "{},{}",
    ]
    tables.add_files(
        {f"processed/odd/{i}.json": text for i, text in enumerate(edge_cases)}
    )
    expected = []
    for path, document in read_json_files(
        tables.copy(data, "data_files"), "processed/"
    ):
        fields = document or {}
        metadata = fields.get("metadata") or {}
        expected.append(
            {
                "file_path": path,
                "status": "failed" if document is None else "loaded",
                **{name: fields.get(name) for name in ("doc_id", "title", "doc_type")},
                "content_length": (
                    None if fields.get("content") is None else len(fields["content"])
                ),
                "file_size": metadata.get("file_size"),
                "section_count": (
                    None
                    if metadata.get("sections") is None
                    else len(metadata["sections"])
                ),
            }
        )
    assert_same_rows(corpus.load_document_store(spark, tables.folder), expected)


def item(**overrides):
    list_fields = {"expected_topics": ["t"], "relevant_doc_ids": ["d"]}
    return {
        "id": "a",
        "question": "Why?",
        **list_fields,
        "difficulty": "easy",
        "category": "factual",
    } | overrides


def test_loaded_test_sets_match_python_json_parsing(spark, any_data, output):
    expected = [
        {
            "file_path": path,
            "item_no": item_no,
            "question_id": entry["id"],
            **{name: entry[name] for name in ("question", "difficulty", "category")},
            "topic_count": len(entry["expected_topics"]),
            "relevant_count": len(entry["relevant_doc_ids"]),
        }
        for path, payload in read_json_files(any_data, "evaluation/")
        if payload and isinstance(payload.get("questions"), list)
        for item_no, entry in enumerate(payload["questions"], 1)
        if entry and all(entry.get(name) is not None for name in item())
    ]
    assert_same_rows(corpus.load_test_sets(spark, any_data, output=output), expected)
    expected_counts = Counter(
        (name, row[name]) for row in expected for name in ("category", "difficulty")
    )
    for counts_df in (
        load(spark, f"{output}/question_counts", "json"),
        corpus.count_test_questions(spark, any_data),
    ):
        assert {
            (dimension, value): count for dimension, value, count in counts_df.collect()
        } == expected_counts
    assert (
        corpus.load_test_sets(spark, any_data, difficulty="easy").count()
        == expected_counts["difficulty", "easy"]
    )


def test_validates_test_sets(spark, tables, output):
    cases = {
        "unreadable": ([], [0, 0, 0, 0, 0, 0]),
        "no_questions": ({"questions": {"id": "a"}, "version": 1}, [0, 0, 0, 0, 0, 0]),
        "empty": ({"questions": [None, 7, item(category=None)]}, [0, 3, 0, 0, 0, 0]),
        "duplicate_ids": (
            {"questions": [item(), item(question=""), item(id="A")]},
            [3, 0, 1, 1, 0, 0],
        ),
        "blank_question": (
            {"questions": [item(question="\u00a0\n")]},
            [1, 0, 0, 1, 0, 0],
        ),
        "valid": (
            {"questions": [item(expected_topics=[], relevant_doc_ids=[]), {}]},
            [1, 1, 0, 0, 1, 1],
        ),
    }
    data_dir = tables.add_files(
        {
            f"evaluation/{status}.json": json.dumps(payload)
            for status, (payload, _) in cases.items()
        }
    )
    assert sorted(
        map(list, corpus.validate_test_sets(spark, data_dir).collect())
    ) == sorted(
        [f"evaluation/{status}.json", status, *counts]
        for status, (_, counts) in cases.items()
    )
    corpus.load_test_sets(spark, data_dir, output=output)
    assert load(spark, f"{output}/set_aside", "json").count() == 6
