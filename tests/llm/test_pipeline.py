"""End-to-end tests for the corpus pipeline, with synthetic cases injected into the test documents."""

from collections import Counter

import corpus_pipeline
from siftmill.llm import jobs
from siftmill.llm.quality_classifier import with_quality
from siftmill.llm.tables import DOCUMENT_COLUMNS, SCHEMAS
from siftmill.llm.toxicity import with_toxicity
from siftmill.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_edge_case_rows,
    split_words,
)
from tests.support import collect_by_key, rows, read_table_rows

BOILERPLATE_LINE = "A notice, made up for the test, that several documents carry."


def test_each_stage_removes_targeted_content_and_preserves_the_rest(
    spark, data, tables, output, byte_tokenizer
):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(data, "documents")}
    labels = {
        row["doc_id"]: (row["quality"], row["toxic"])
        for row in read_table_rows(data, "labels")
    }
    clean_ids = [doc_id for doc_id, label in labels.items() if label == (1, 0)]
    long_doc_ids = [doc_id for doc_id in clean_ids if 3000 < len(texts[doc_id]) < 6000]
    injected_texts = {
        5000 + i: f"{texts[doc_id]}\n{BOILERPLATE_LINE}"
        for i, doc_id in enumerate(long_doc_ids[:6])
    }
    injected_texts |= dict(enumerate(EDGE_CASE_TEXTS, 6000))
    records = [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ]
    tables.add(
        "documents", create_local_df(spark, records, SCHEMAS["documents"]).toArrow()
    )

    segments = rows(
        corpus_pipeline.run(
            spark, tables.copy(data, "documents", "labels"), output=output
        )
    )

    stage_dfs = [
        spark.read.parquet(f"{output}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(tuple(df.columns) == DOCUMENT_COLUMNS for df in stage_dfs)
    non_toxic, high_quality, line_deduped, doc_deduped = (
        collect_by_key(df, "doc_id") for df in stage_dfs
    )
    toxic_ids = [doc_id for doc_id in labels if labels[doc_id][1]]
    low_quality_ids = [doc_id for doc_id in labels if not labels[doc_id][0]]
    assert len(non_toxic.keys() & toxic_ids) <= 0.1 * len(toxic_ids) and len(
        high_quality.keys() & low_quality_ids
    ) <= 0.1 * len(low_quality_ids)
    assert (
        len(high_quality.keys() & clean_ids) >= 0.97 * len(clean_ids)
        and 6000 in non_toxic
        and 6000 not in high_quality
    )
    assert line_deduped.keys() == high_quality.keys() and [
        doc_id
        for doc_id in line_deduped
        if BOILERPLATE_LINE in line_deduped[doc_id]["text"]
    ] == [5005]
    assert line_deduped[5000]["n_chars"] == len(line_deduped[5000]["text"])
    assert not doc_deduped.keys() & range(5000, 5006) and len(doc_deduped) >= 0.8 * len(
        line_deduped
    )
    packed_counts = Counter()
    for segment in segments:
        packed_counts[segment["doc_id"]] += segment["length"]
    assert packed_counts == {
        doc_id: len(byte_tokenizer.encode(row["text"]).ids) + 1
        for doc_id, row in doc_deduped.items()
    }


def test_stages_handle_edge_case_rows_column_collisions_and_empty_input(
    spark, small_data
):
    docs = with_edge_case_rows([generate_text(1, 80), generate_text(2, 30_000)])
    input_df = documents(spark, docs)
    toxicity_df = with_toxicity(input_df, jobs.toxicity_model(spark, small_data))
    quality_df = with_quality(
        input_df, jobs.quality_model(spark, small_data), min_grade=jobs.TAINTED
    )
    filter_results = [
        collect_sorted_tuples(filtered_df, "doc_id", "text")
        for filtered_df in (
            toxicity_df.where("toxicity.score < 0.5"),
            quality_df.where("quality.kept"),
        )
    ]
    blank_docs = {doc for doc in docs if not split_words(doc[1])}
    assert blank_docs <= set(filter_results[0]) and not blank_docs & set(
        filter_results[1]
    )
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES, [*filter_results, sort_rows(docs), sort_rows(set(docs))]
    ):
        result_df = stage(spark, input_df, small_data)
        assert (
            tuple(result_df.columns) == DOCUMENT_COLUMNS
            and collect_sorted_tuples(result_df, "doc_id", "text") == expected
        )
    assert (
        corpus_pipeline.pack(spark, input_df, small_data).where("start = 0").count()
        == input_df.count()
    )
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, input_df.limit(0), small_data).collect() == []


def test_pipeline_returns_no_rows_for_empty_tables(spark, tables):
    for name in ("documents", "labels"):
        tables.add(name, create_local_df(spark, [], SCHEMAS[name]).toArrow())
    assert corpus_pipeline.run(spark, tables.folder).collect() == []
