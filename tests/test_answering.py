"""Test prompt building, answer generation and LLM judging. All model and judge replies are synthetic."""

import re

import pytest

from siftmill.catalog import JOBS
from siftmill.plans.retrieval import answering, evaluation
from siftmill.sources.outputs import load
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_by_key,
    rows,
    run_reference_query,
    read_table_rows,
)

JUDGE_REPLY_CASES = {
    "Score: 4\nExplanation: It follows the text.\n\nMore.": (
        4,
        "score",
        "It follows the text.",
    ),
    "subSCORE\u00a0:: 4.5 because it is well put": (
        4.5,
        "score",
        ".5 because it is well put",
    ),
    "Rating 2, or 3.5 out of 5": (3.5, "fraction", "Rating 2, or 3.5 out of 5"),
    "10/50": (5, "fraction", "10/50"),
    "accurate 0": (1, "rating", "accurate 0"),
    "v2 é3 6 (4)": (4, "digit", "v2 é3 6 (4)"),
    " Score: 2\nExplanation: Thin. ": (2, "score", "Score: 2\nExplanation: Thin."),
    "No idea.": (3, "default", "No idea."),
    "\u2003\n": (3, "default", "Empty LLM response"),
}


def test_parses_judge_reply_formats(spark, tables):
    log_rows = [
        {"answer_id": answer_id, "judge_replies": {"overall": text}}
        for answer_id, text in enumerate(JUDGE_REPLY_CASES)
    ]
    judgments = (
        answering.parse_judgments(spark, tables.add("answer_log", log_rows))
        .orderBy("answer_id")
        .collect()
    )
    assert [tuple(row)[2:] for row in judgments] == list(JUDGE_REPLY_CASES.values())


def test_prompts_contain_context_then_question(spark, any_data):
    prompts_df = answering.build_prompts(spark, any_data)
    assert_same_rows(
        prompts_df.drop("prompt"), run_reference_query(any_data, "prompt_contexts")
    )
    questions = {
        row["answer_id"]: row["question"] or ""
        for row in run_reference_query(any_data, "answer_searches")
    }
    for row in rows(prompts_df):
        assert (
            questions[row["answer_id"]]
            in row["prompt"][
                row["prompt"].index(row["context"]) + len(row["context"]) :
            ]
        )
    for row in rows(
        answering.build_prompts(
            spark, any_data, template="{{{question}}} 100% {context}"
        )
    ):
        assert (
            row["prompt"] == f"{{{questions[row['answer_id']]}}} 100% {row['context']}"
        )
    with pytest.raises(ValueError, match="Unknown template field"):
        answering.build_prompts(spark, any_data, template="{query}")


def test_judge_prompts_contain_question_context_and_reply(spark, any_data):
    prompts_df = answering.build_judge_prompts(spark, any_data)
    assert_same_rows(
        prompts_df.drop("prompt"), run_reference_query(any_data, "grading_contexts")
    )
    answers = {
        row["answer_id"]: row
        for row in run_reference_query(any_data, "answer_searches")
    }
    criterion_suffixes = set()
    for row in rows(prompts_df):
        remainder = row["prompt"]
        answer = answers[row["answer_id"]]
        for part in (
            answer["question"] or "",
            row["context"],
            answer["reply"],
            "</answer>",
        ):
            remainder = remainder[remainder.index(part) + len(part) :]
        assert "Score:" in remainder and "Explanation:" in remainder
        criterion_suffixes.add((row["criterion"], remainder))
    assert (
        len(criterion_suffixes)
        == len({suffix for _, suffix in criterion_suffixes})
        == 4
    )


@pytest.mark.parametrize(
    "name",
    [
        "resolve_citations",
        "format_answers",
        "ranking_metrics",
        "topic_coverage",
        "rerank_hits",
    ],
)
def test_edge_case_hits_and_citations_match_reference(spark, tables, data, name):
    texts = {"a": "x" * 1966 + " Spans", "b": "two", "c": None, "long": "y" * 3000}
    tables.add(
        "passages",
        [
            {"chunk_id": chunk_id, "strategy": "s", "content": text}
            for chunk_id, text in texts.items()
        ],
    )
    ground_truth = {
        "expected_topics": ["spans TWO", "", None, "two", "two"],
        "relevant_doc_ids": ["D", "D", None, "", "E"],
    }
    tables.add(
        "eval_questions",
        [{"question_no": 1, "question": "two two spans", **ground_truth}],
    )
    a, b, c, long = (
        {"chunk_id": chunk_id, "doc_id": "D", "score": 0.745} for chunk_id in texts
    )
    hit_lists = [
        None,
        [],
        [None, b],
        [a, b, c],
        [long, b],
        [b | {"doc_id": ""}, {"chunk_id": "gone", "doc_id": "E"}, b, b],
    ]
    replies = [
        (None, None),
        ("[02][1] [1, 2] [0] [2] [1234567890] [3]", None),
        ("[1]", ""),
    ]
    log_rows = [
        {
            "answer_id": 10 * i + j,
            "question_no": 1 + j // 2,
            "strategy": "s",
            "hits": hits,
            "reply": text,
            "error_text": error,
        }
        for i, hits in enumerate(hit_lists)
        for j, (text, error) in enumerate(replies)
    ]
    tables.add("answer_log", log_rows)
    assert_same_rows(
        JOBS[name](spark, tables.copy(data, "stop_words")),
        run_reference_query(tables.folder, name),
    )


def test_every_query_is_answered_from_its_retrieved_sources(spark, data):
    answers = collect_by_key(answering.generate_answers(spark, data), "query_id")
    assert answers.keys() == {
        row["query_id"] for row in run_reference_query(data, "rewrite_queries")
    }
    retrieved_sources = {
        (row["query_id"], str(row["rank"]), row["doc_id"])
        for row in run_reference_query(data, "search_batch")
    }
    for query_id, row in answers.items():
        cited_sources = re.findall(r"\n\[(\d+)\] (\S+) \(strategy", row["answer"])
        assert (
            len(cited_sources)
            == row["sources"]
            <= row["chunks_used"]
            <= row["chunks_retrieved"]
        )
        assert all((query_id, *source) in retrieved_sources for source in cited_sources)
        assert (
            not row["failed"]
            and row["prompt_tokens"] > 0
            and row["generated_tokens"] > 0
        )
    assert sum(row["sources"] > 0 for row in answers.values()) > len(answers) / 3


def make_flaky_model():
    def complete(prompt):
        if len(prompt) % 2:
            raise ConnectionError("no route")
        return "Score: 5\nExplanation: Nothing is amiss."

    return lambda: complete


def test_failed_model_call_returns_error_row(spark, small_data):
    answers = rows(
        answering.generate_answers(
            spark, small_data, model=make_flaky_model(), calls_per_task=4
        )
    )
    assert {(row["failed"], row["answer"]) for row in answers} == {
        (True, "Error: Failed to generate answer. no route"),
        (False, "Score: 5\nExplanation: Nothing is amiss."),
    }


def test_failed_judge_call_defaults_to_score_three(spark, small_data):
    judgments = rows(
        answering.judge_answers(spark, small_data, model=make_flaky_model())
    )
    assert len(judgments) == len(run_reference_query(small_data, "grading_contexts"))
    assert {(row["failed"], row["score"], row["explanation"]) for row in judgments} == {
        (True, 3, "Error during judgment: no route"),
        (False, 5, "Nothing is amiss."),
    }


def test_default_judge_prefers_grounded_answer(spark, tables):
    tables.add(
        "passages",
        [
            {
                "chunk_id": "c",
                "strategy": "s",
                "content": "The cache holds sixty entries.",
            }
        ],
    )
    tables.add("eval_questions", [{"question_no": 1, "question": "cache entries"}])
    base_row = {"question_no": 1, "strategy": "s", "hits": [{"chunk_id": "c"}]}
    replies_by_score = {
        5: "The cache holds sixty entries.",
        1: "Bananas ripen quickly.",
    }
    tables.add(
        "answer_log",
        [
            base_row | {"answer_id": score, "reply": reply}
            for score, reply in replies_by_score.items()
        ],
    )
    judgments = rows(answering.judge_answers(spark, tables.folder))
    assert len(judgments) == 8 and all(
        row["score"] == row["answer_id"] for row in judgments
    )


def test_uses_recorded_replies_when_model_is_none(spark, small_data):
    recorded_calls = {
        row["query_id"]: row for row in read_table_rows(small_data, "search_replies")
    }
    for row in rows(answering.generate_answers(spark, small_data, model=None)):
        call = recorded_calls.get(
            row["query_id"], {"error_text": "no recorded reply", "prompt_tokens": None}
        )
        assert (row["error_text"], row["prompt_tokens"]) == (
            call["error_text"],
            call["prompt_tokens"],
        )


@pytest.fixture
def asked(tables):
    """Write five evaluation questions (the last one blank) and one passage that matches all of them."""
    embedding = [1.0] + [0.0] * 63
    texts = ["good", "failing", "silent", "unlogged", " "]
    passage = {
        "chunk_id": "c",
        "doc_id": "d",
        "strategy": "fixed",
        "content": "Facts.",
        "embedding": embedding,
    }
    tables.add("passages", [passage])
    base_row = {
        "question_id": "q",
        "expected_topics": [],
        "relevant_doc_ids": [],
        "difficulty": "easy",
        "category": "x",
    }
    questions = [
        base_row | {"question_no": n, "question": text, "embedding": embedding}
        for n, text in enumerate(texts)
    ]
    return tables.add("eval_questions", questions)


def test_evaluate_answers_uses_latest_recorded_replies(spark, tables, asked, output):
    judge_replies = {
        "faithfulness": "Score: 5",
        "relevance": "4/5",
        "completeness": "Score: 2",
    }
    calls = [
        {"question_no": 0, "reply": "stale", "answered_at": timestamp_at(days=1)},
        {
            "question_no": 0,
            "reply": "Yes [1][2].",
            "answered_at": timestamp_at(days=1),
            "judge_replies": judge_replies,
        },
        {"question_no": 0, "reply": "older"},
        {
            "question_no": 1,
            "error_text": "boom",
            "judge_replies": {"overall": "Score: 1"},
        },
        {"question_no": 2, "judge_replies": judge_replies},
    ]
    base_row = {"strategy": "fixed", "answered_at": timestamp_at()}
    tables.add(
        "answer_log",
        [
            base_row | {"answer_id": answer_id} | call
            for answer_id, call in enumerate(calls)
        ],
    )
    result_df = evaluation.evaluate_answers(
        spark, asked, output=output, strategies=["fixed", "semantic"]
    )
    cited_answer = "Yes [1][2].\n\nSources:\n[1] d (strategy: fixed, relevance: 1.00)"
    error_prefix = "Error: Failed to generate answer. "
    assert [
        tuple(row)[2:] for row in result_df.orderBy("strategy", "question_no").collect()
    ] == [
        (True, 1, False, 1, cited_answer, 1, 5, 4, 2, 3, 3.5, 3.0),
        (True, 1, True, 1, f"{error_prefix}boom", 0, 3, 3, 3, 1, 2.5, 3.0),
        (True, 1, False, 1, "", 0, *[None] * 5, 3.0),
        (True, 1, True, 1, f"{error_prefix}no recorded reply", 0, 3, 3, 3, 3, 3.0, 3.0),
        (False, *[None] * 10, 3.0),
        *[(True, 0, *[None] * 10)] * 4,
        (False, *[None] * 11),
    ]
    summary = collect_by_key(
        load(spark, f"{output}/answer_summary").where("strategy = 'fixed'"), "criterion"
    )
    assert list(summary["faithfulness"].values())[2:] == [3, 11 / 3, 3, 5]


def test_evaluate_answers_with_stub_models(spark, asked, output):
    def answer_stub(prompt):
        return {"good": "From [1].", "silent": ""}[
            prompt.split("<question>\n")[1].split("\n")[0]
        ]

    def judge_stub(prompt):
        if "<criterion>\noverall" in prompt:
            raise TimeoutError("too slow")
        return f"Score: {5 if 'Facts.' in prompt and 'From [1].' in prompt else 1}\nExplanation: It is scripted."

    options = {"output": output, "strategies": ["fixed"], "model": lambda: answer_stub}
    judged_rows = rows(
        evaluation.evaluate_answers(
            spark, asked, judge_model=lambda: judge_stub, **options
        ),
        "question_no",
    )
    assert [(row["failed"], row["average_score"]) for row in judged_rows[:3]] == [
        (False, 4.5),
        (True, 1.5),
        (False, None),
    ]
    judgments = dict(
        collect_by_key(load(spark, f"{output}/answer_results"), "question_no")[0][
            "details"
        ]["grades"]
    )
    assert [
        judgments[criterion]["explanation"] for criterion in ("relevance", "overall")
    ] == [
        "It is scripted.",
        "Error during judgment: too slow",
    ]
    unjudged_rows = rows(
        evaluation.evaluate_answers(spark, asked, judge=False, **options), "question_no"
    )
    assert [(row["answer"], row["strategy_score"]) for row in unjudged_rows] == [
        (row["answer"], None) for row in judged_rows
    ]
