"""Tests for the toxicity and quality classifiers on held-out documents."""

import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from siftmill.llm import quality_classifier
from siftmill.llm import toxicity as toxicity_module
from siftmill.llm.fitting import SampleLimits, collect_labelled_sample
from siftmill.llm.jobs import grade_quality, score_toxicity
from siftmill.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    with_quality,
)
from siftmill.llm.texts import TextBuffer
from siftmill.llm.toxicity import fit_toxicity_model, with_toxicity
from siftmill.runtime import create_local_df
from tests.llm.support import documents, generate_text, with_edge_case_rows
from tests.support import collect_by_key, rows, read_table_rows

# Made-up placeholders for offensive words.
TOXIC_WORDS = ("zorgblat", "Wuxfiend", "grömbly")


def labels(spark, label_column: str, labels_by_id: dict):
    records = [
        {"doc_id": doc_id, label_column: label}
        for doc_id, label in labels_by_id.items()
    ]
    return create_local_df(spark, records, f"doc_id bigint, {label_column} int")


def make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 80).split(" ")
    words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def make_garbled_text(seed: int, noise_rate: float) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"{word.upper()}##" if rng.random() < noise_rate else word
        for word in generate_text(seed, 150).split()
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    texts = {
        doc_id: (
            make_toxic_text(doc_id) if doc_id % 4 == 0 else generate_text(doc_id, 80)
        )
        for doc_id in range(400)
    }
    labels_by_id = {doc_id: int(doc_id % 4 == 0) for doc_id in texts} | {
        1: None,
        None: 1,
        999: 1,
    }
    return fit_toxicity_model(
        documents(spark, texts.items()), labels(spark, "toxic", labels_by_id)
    )


def test_model_trained_on_document_labels_locates_toxic_sentence(spark, toxicity):
    prefix = f"İé 🙂 {generate_text(700, 3000)}. "
    toxic_sentence = "Ka “GRÖMBLY” lo mi!"
    texts = {
        1: f"{prefix}{toxic_sentence}\n{generate_text(701, 50)}",
        2: f"{prefix}{generate_text(701, 50)}",
    }
    actual = collect_by_key(
        with_toxicity(documents(spark, texts.items()), toxicity), "doc_id", "toxicity"
    )
    assert (
        actual[1]["score"] > 0.8
        and actual[2]["score"] < 0.3
        and actual[2]["offending"] == []
    )
    [span] = actual[1]["offending"]
    assert (span["start"], span["end"], span["sentence"]) == (
        len(prefix),
        len(prefix + toxic_sentence),
        toxic_sentence,
    )


def test_document_score_is_noisy_or_of_sentence_scores(spark, toxicity):
    sentences = ["Ka zorg lo.", "Mi wuxfie ne?", "Pu ra so"]
    scored_df = with_toxicity(
        documents(spark, enumerate([*sentences, " ".join(sentences)])), toxicity
    )
    *sentence_scores, document_score = (
        row["toxicity"]["score"] for row in rows(scored_df, "doc_id")
    )
    assert document_score == pytest.approx(1 - np.prod(1 - np.array(sentence_scores)))


def reference_toxicity(model, text: str) -> float:
    """Compute the noisy-OR of the sentence scores, using regex splitting and per-word feature extraction."""
    weights = dict(zip(model.features.tolist(), model.weights))
    clean_probability = 1.0
    for sentence in re.split(r"\n|(?<=[.!?])[ \t-\r]", text.lower()):
        features = set()
        for word in re.findall(
            r"[^\x00-/:-`{-\x7f\u2000-\u203f\u3000-\u303f]+", sentence
        ):
            word_buffer, word_bytes = TextBuffer(pa.array([word])), word.encode()
            features.add(int(word_buffer.hashes(word_buffer.words())[0]))
            features |= {
                int.from_bytes(word_bytes[:size], "little")
                for size in range(4, min(len(word_bytes), 8) + 1)
            }
        odds = math.exp(
            model.bias + sum(weights.get(feature, 0) for feature in features)
        )
        clean_probability *= (1 + math.exp(model.bias)) / (1 + odds)
    return 1 - clean_probability


def test_toxicity_scores_match_reference(spark, toxicity):
    rng = random.Random(1)
    fragments = [
        "ka",
        "zorg",
        "Wuxfie",
        "GRÖMBLY",
        "7",
        ". ",
        "!",
        "?\t",
        "\n",
        " ",
        " ",
        "_",
        "—",
    ]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(300)]
    actual = [
        row["toxicity"]["score"]
        for row in rows(
            with_toxicity(documents(spark, enumerate(texts)), toxicity), "doc_id"
        )
    ]
    assert (
        actual == pytest.approx([reference_toxicity(toxicity, text) for text in texts])
        and len(set(actual)) > 20
    )


def test_grades_match_cumulative_link_model(spark):
    weights = np.random.default_rng(1).normal(size=1 << quality_classifier.FEATURE_BITS)
    model = QualityModel(np.array([1, 2, 4, 9]), np.array([-1.0, 0.2, 0.5]), weights)
    texts = [make_garbled_text(n, n / 9) for n in range(9)]
    scored_rows = rows(
        with_quality(documents(spark, enumerate(texts)), model, min_grade=3), "doc_id"
    )
    for text, row in zip(texts, scored_rows, strict=True):
        score = sum(
            weights[feature]
            for feature in quality_classifier._extract_features(pa.array([text]))[
                0
            ].flat
        ) / len(text.split())
        cdf = [
            0,
            *(1 / (1 + math.exp(score - threshold)) for threshold in model.thresholds),
            1,
        ]
        probabilities = dict(zip(model.grades, np.diff(cdf), strict=True))
        assert row["quality"]["expected_grade"] == pytest.approx(
            sum(grade * probabilities[grade] for grade in probabilities)
        )
        assert row["quality"]["tail_probability"] == pytest.approx(
            probabilities[4] + probabilities[9]
        )


@pytest.mark.parametrize(
    ("module", "targets"),
    [
        (toxicity_module, np.arange(40) % 4 == 0),
        (quality_classifier, np.arange(40) % 4),
    ],
)
def test_gradients_match_finite_differences(monkeypatch, module, targets):
    minimize_calls = []
    monkeypatch.setattr(
        module,
        "minimize",
        lambda objective, start, _: minimize_calls.append((objective, start)) or start,
    )
    module._fit(
        pa.array(
            [
                generate_text(seed, 80) if seed % 4 else make_toxic_text(seed)
                for seed in range(40)
            ]
        ),
        targets,
        0.1,
        1,
    )
    [(objective, start)], rng = minimize_calls, np.random.default_rng(2)
    point = start + 0.5 * rng.normal(size=len(start))
    for step in 1e-5 * np.vstack(
        [rng.normal(size=(3, len(start))), np.eye(3, len(start), len(start) - 3)]
    ):
        central_difference = (
            objective(point + step)[0] - objective(point - step)[0]
        ) / 2
        assert objective(point)[1] @ step == pytest.approx(central_difference, rel=1e-4)


def test_length_alone_does_not_make_text_toxic(spark, toxicity):
    clean_text = "Ka lo mi.\n" * 200_000
    scored_df = with_toxicity(
        documents(spark, enumerate([clean_text, f"{clean_text}Ka {TOXIC_WORDS[0]}."])),
        toxicity,
    )
    clean, toxic = (
        row["toxicity"]
        for row in rows(scored_df.select("doc_id", "toxicity"), "doc_id")
    )
    assert clean["score"] < 0.01 and toxic["score"] > 0.5
    assert [span["start"] for span in toxic["offending"]] == [len(clean_text)]


def test_toxicity_handles_edge_case_rows(spark, toxicity):
    pairs = with_edge_case_rows([make_toxic_text(800), generate_text(801, 300_000)])
    actual = rows(with_toxicity(documents(spark, pairs), toxicity))
    assert len(actual) == len(pairs) and all(
        0 <= row["toxicity"]["score"] <= 1 for row in actual
    )
    assert {
        row["toxicity"]["score"] for row in actual if not (row["text"] or "").strip()
    } == {0}
    assert [row["toxicity"]["score"] > 0.5 for row in actual if row["doc_id"] == 0] == [
        True,
        True,
    ]


def test_quality_model_learns_non_consecutive_ordinal_grades(spark):
    noise_rates = {1: 0.9, 2: 0.6, 4: 0.3, 7: 0.0}
    grades = {doc_id: list(noise_rates)[doc_id % 4] for doc_id in range(240)}
    corpus_df = documents(
        spark,
        [
            (doc_id, make_garbled_text(doc_id, noise_rates[grade]))
            for doc_id, grade in grades.items()
        ],
    )
    model = fit_quality_model(
        corpus_df,
        labels(
            spark,
            "grade",
            {doc_id: grades[doc_id] for doc_id in range(160)} | {0: None},
        ),
    )
    assert (
        model.grades.tolist() == [1, 2, 4, 7] and (np.diff(model.thresholds) > 0).all()
    )
    held_out = collect_by_key(
        with_quality(corpus_df.where("doc_id >= 160"), model, min_grade=3),
        "doc_id",
        "quality",
    )
    assert (
        np.mean(
            [
                abs(prediction["expected_grade"] - grades[doc_id])
                for doc_id, prediction in held_out.items()
            ]
        )
        < 0.2
    )
    assert all(
        prediction["kept"] == (grades[doc_id] >= 3)
        for doc_id, prediction in held_out.items()
    )
    pairs = with_edge_case_rows([generate_text(1, 99), generate_text(2, 300_000)])
    edge_case_rows = rows(with_quality(documents(spark, pairs), model, min_grade=3))
    assert len(edge_case_rows) == len(pairs) and all(
        row["quality"]["kept"]
        for row in edge_case_rows
        if row["doc_id"] in (0, 1, None)
    )
    lowest_quality = {"expected_grade": 1.0, "tail_probability": 0.0, "kept": False}
    assert [
        row["quality"] for row in edge_case_rows if not (row["text"] or "").strip()
    ] == [lowest_quality] * 3


@pytest.mark.parametrize("known, expected_grade", [({}, None), ({1: 0}, 0.0)])
def test_rejects_nothing_with_empty_or_single_class_labels(
    spark, known, expected_grade
):
    corpus_df = documents(spark, [(1, generate_text(1, 200))])
    empty_df = documents(spark, [])
    toxicity_model = fit_toxicity_model(corpus_df, labels(spark, "toxic", known))
    quality_model = fit_quality_model(corpus_df, labels(spark, "grade", known))
    [row] = rows(
        with_quality(
            with_toxicity(corpus_df, toxicity_model), quality_model, min_grade=0
        )
    )
    assert row["toxicity"]["score"] < 0.1 and row["quality"]["kept"]
    assert row["quality"]["expected_grade"] == expected_grade
    assert (
        with_quality(
            with_toxicity(empty_df, toxicity_model), quality_model, min_grade=0
        ).collect()
        == []
    )


def test_sample_respects_limits_without_truncating_texts(spark):
    corpus_df = documents(
        spark,
        [(doc_id, f"{doc_id:010d}") for doc_id in range(50)] * 2 + [(50, "x" * 999)],
    )
    labels_df = labels(spark, "label", {doc_id: doc_id for doc_id in range(51)})
    for limits, expected_size in [
        (SampleLimits(max_documents=7, max_bytes=500), 7),
        (SampleLimits(max_bytes=125), 12),
    ]:
        texts, sampled_labels = collect_labelled_sample(corpus_df, labels_df, limits)
        assert len(set(sampled_labels)) == expected_size and texts.to_pylist() == [
            f"{label:010d}" for label in sampled_labels
        ]


@pytest.mark.parametrize(
    "job, verdict, label, floor",
    [
        (score_toxicity, "predicted", "toxic", 0.85),
        (grade_quality, "kept", "quality", 0.95),
    ],
)
def test_jobs_meet_minimum_recall_per_class_on_held_out_data(
    spark, data_root, job, verdict, label, floor
):
    folder = str(data_root / "sf0.1")
    predictions = collect_by_key(job(spark, folder), "doc_id")
    held_out = [
        row
        for row in read_table_rows(folder, "labels")
        if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
    ]
    for true_class in (0, 1):
        assert (
            np.mean(
                [
                    predictions[row["doc_id"]][verdict] == true_class
                    for row in held_out
                    if row[label] == true_class
                ]
            )
            >= floor
        )


def test_held_out_labels_do_not_affect_scores(spark, small_data, tables):
    baseline = collect_by_key(score_toxicity(spark, small_data), "doc_id")
    label_rows = read_table_rows(small_data, "labels")
    flipped_rows = [
        row | {"toxic": row["toxic"] ^ baseline[row["doc_id"]]["held_out"]}
        for row in label_rows
    ]
    tables.add(
        "labels",
        create_local_df(
            spark, flipped_rows, "doc_id bigint, quality int, toxic int"
        ).toArrow(),
    )
    assert (
        collect_by_key(
            score_toxicity(spark, tables.copy(small_data, "documents")), "doc_id"
        )
        == baseline
    )
