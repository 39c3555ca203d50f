"""Test the pipeline end to end, from HTML pages and a JSON test set to retrieval metrics and graded answers."""

import json
from pathlib import Path

from siftmill.plans.retrieval import answering, corpus, evaluation, indexing
from siftmill.plans.retrieval.inputs import Collection
from siftmill.plans.retrieval.search_log import SearchSettings
from siftmill.sources.outputs import load
from tests.support import rows

# Synthetic documentation pages, each with one evaluation question.
PAGES = {
    "scaler": (
        "The scaler centers numeric columns on their mean.",
        "Which scaler centers numeric columns?",
    ),
    "imputer": (
        "The imputer fills missing cells with a median.",
        "What fills missing cells?",
    ),
    "splitter": (
        "The splitter shuffles samples into folds.",
        "How are samples shuffled into folds?",
    ),
}


def write_sample_site(site_dir: Path) -> str:
    for subdir in ("corpus/api", "evaluation"):
        (site_dir / subdir).mkdir(parents=True)
    questions = [{"id": "incomplete"}]
    for name, (sentence, question) in PAGES.items():
        (site_dir / f"corpus/api/{name}.html").write_text(
            f"<nav>menu</nav><main><h1>{name}</h1>{sentence} {sentence}"
        )
        labels = {"expected_topics": [name], "relevant_doc_ids": [f"api__{name}"]}
        questions.append(
            {
                "id": name,
                "question": question,
                "difficulty": "easy",
                "category": "factual",
                **labels,
            }
        )
    (site_dir / "evaluation/set.json").write_text(json.dumps({"questions": questions}))
    return str(site_dir)


def test_pipeline_from_html_pages_to_graded_answers(spark, tmp_path, output):
    site = write_sample_site(tmp_path / "site")
    collection = Collection(index=output)
    corpus.preprocess_corpus(spark, site, output=output)
    index_stats = rows(
        indexing.build_search_index(
            spark, site, preprocessed=output, output=output, stem=True
        )
    )
    assert [row["chunk_count"] for row in index_stats] == [3, 3, 3]

    metrics = rows(
        evaluation.evaluate_retrieval(spark, site, output=output, collection=collection)
    )
    assert [(row["mrr"], row["topic_coverage"]) for row in metrics] == [(1, 1)] * 9
    assert load(spark, f"{output}/skipped_questions", "json").count() == 1
    assert load(spark, f"{output}/test_set_findings", "json").first().status == "valid"
    assert {
        row["mrr"]
        for row in rows(
            evaluation.compare_search_modes(spark, site, collection=collection)
        )
    } == {1}
    evaluation.evaluation_report(spark, site, output=output, collection=collection)
    assert (
        "| fixed | easy | 3 | 1.0000 |"
        in Path(output, "evaluation_report.md").read_text()
    )

    settings = SearchSettings(ask=[PAGES["imputer"][1]])
    [answer] = rows(
        answering.generate_answers(
            spark, site, output=output, collection=collection, settings=settings
        )
    )
    assert (
        f"{PAGES['imputer'][0]} [1]" in answer["answer"]
        and "\n[1] api__imputer (" in answer["answer"]
    )
    grades = {
        row["criterion"]: row["score"]
        for row in rows(answering.judge_answers(spark, site, generated=output))
    }
    assert len(grades) == 4 and grades["faithfulness"] == 5
