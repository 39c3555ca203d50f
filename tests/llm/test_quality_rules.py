"""Test the n-gram model against textbook Kneser-Ney and the quality rules against a pure-Python reference."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from siftmill.llm.jobs import check_quality_rules
from siftmill.llm.ngram_model import (
    NgramConfig,
    estimate_discounts,
    fit_ngram_model,
    compute_perplexities,
)
from siftmill.llm.quality_rules import COUNT_COLUMNS, apply_quality_rules
from siftmill.llm.tables import DOCUMENT_COLUMNS
from tests.llm.support import (
    ascii_lower,
    documents,
    sort_rows,
    generate_text,
    table,
    collect_sorted_tuples,
    with_edge_case_rows,
    split_words,
)
from tests.support import collect_by_key, rows, read_table_rows


class ReferenceKneserNey:
    def __init__(self, texts: list[str], settings: NgramConfig):
        self.settings = settings
        highest_order_counts = Counter(
            ngram for text in set(texts) for ngram in self.grams(text)
        )
        self.counts = {settings.order: highest_order_counts}
        raw_counts = Counter(highest_order_counts)
        for order in range(settings.order - 1, 0, -1):
            self.counts[order] = Counter(ngram[1:] for ngram in self.counts[order + 1])
            raw_counts.update(
                ngram[-order:] for ngram in highest_order_counts.elements()
            )
        self.totals = Counter()
        self.kept = defaultdict(dict)
        for counts in self.counts.values():
            discounts = estimate_discounts(
                *(list(counts.values()).count(frequency) for frequency in (1, 2, 3, 4))
            )
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                if raw_counts[ngram] >= settings.min_count:
                    self.kept[ngram[:-1]][ngram[-1]] = (
                        count - discounts[min(count, 3) - 1]
                    )

    def grams(self, text: str) -> list[tuple]:
        padding = [None] * (self.settings.order - 1)
        words = [*padding, *split_words(ascii_lower(text)), *padding]
        return list(zip(*(words[start:] for start in range(self.settings.order))))

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (2**self.settings.word_bits - 1)
        total = self.totals[ngram[:-1]] or 1
        discounted_counts = self.kept[ngram[:-1]]
        return (
            discounted_counts.get(ngram[-1], 0)
            + (total - sum(discounted_counts.values())) * self.chance(ngram[1:])
        ) / total

    def perplexity(self, text: str) -> float:
        return math.exp(
            -sum(math.log(self.chance(ngram)) for ngram in self.grams(text))
            / len(self.grams(text))
        )


def reference_quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_word_count = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * repeated_word_count > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


def random_gibberish(seed: int) -> str:
    """Generate synthetic gibberish of 60 distinct random words."""
    return " ".join(
        f"n{number}" for number in random.Random(seed).sample(range(10**6), 60)
    )


def count_kept_by_kind(spark, **texts_by_kind: list[str]) -> dict[str, int]:
    """Filter all texts as a single-language corpus and count the retained texts of each kind."""
    labeled_texts = [
        (kind, text) for kind, texts in texts_by_kind.items() for text in texts
    ]
    corpus_df = documents(spark, enumerate(text for _, text in labeled_texts))
    kept_by_id = collect_by_key(
        apply_quality_rules(corpus_df, fit_ngram_model(corpus_df)), "doc_id", "kept"
    )
    kept_counts = Counter(
        kind for doc_id, (kind, _) in enumerate(labeled_texts) if kept_by_id[doc_id]
    )
    return {kind: kept_counts[kind] for kind in texts_by_kind}


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts(100, 0, 20, 10)
        == estimate_discounts(100, 1, 90, 1)
        == (0.5, 1.0, 1.5)
    )


@pytest.mark.parametrize(
    "settings",
    [
        NgramConfig(order=2, word_bits=30, min_count=3, head_entries=40),
        NgramConfig(order=3, word_bits=21, min_count=1, waves=3),
    ],
)
def test_perplexities_match_reference_model(spark, settings):
    texts = [generate_text(seed, 70, vocabulary=90) for seed in range(40)] + [
        "",
        generate_text(0, 70, vocabulary=90),
    ]
    model = fit_ngram_model(documents(spark, enumerate(texts)), settings)
    reference_model = ReferenceKneserNey(texts, settings)
    assert len(model.head.value) == settings.head_entries and not model.tail.isEmpty()
    eval_texts = [*texts, "Never SEEN ka words", "KA"]
    perplexities = collect_by_key(
        compute_perplexities(
            documents(spark, enumerate(eval_texts)), model, F.struct("doc_id")
        ),
        "doc_id",
        "perplexity",
    )
    assert perplexities.pop(eval_texts.index("")) is None
    assert perplexities == pytest.approx(
        {
            doc_id: reference_model.perplexity(eval_texts[doc_id])
            for doc_id in perplexities
        },
        rel=1e-3,
    )


def test_quality_counts_match_reference_for_edge_cases_and_thresholds(spark):
    distinct_words = [f"w{i}" for i in range(60)]
    repetition_cases = [
        " ".join(distinct_words[:45] + distinct_words[:15]),
        " ".join(distinct_words[:44] + distinct_words[:16]),
    ]
    multiline_text = "a #b\n \na #b\n \nA #b\na #b \n<é>|\n\n\na #b"
    length_cases = [" ".join(distinct_words[:49]), " ".join(distinct_words[:50])]
    input_rows = with_edge_case_rows(
        [
            *length_cases,
            *repetition_cases,
            multiline_text,
            "a a a a",
            generate_text(1, 250_000),
        ]
    )
    corpus_df = documents(spark, input_rows)
    result_df = apply_quality_rules(corpus_df, fit_ngram_model(corpus_df))
    assert collect_sorted_tuples(
        result_df, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == sort_rows(
        (doc_id, *reference_quality_counts(text)) for doc_id, text in input_rows
    )
    for row in rows(result_df):
        expected_kept = (
            not row["base_failed"]
            and row["min_perplexity"] <= row["perplexity"] <= row["max_perplexity"]
        )
        assert row["kept"] == expected_kept


def test_perplexity_bounds_center_on_median_and_shrink_toward_corpus_statistics(spark):
    def compute_median_and_mad(group_rows: list[dict]) -> np.ndarray:
        scores = np.log([row["perplexity"] for row in group_rows]).round(2)
        return np.array([np.median(scores), np.median(abs(scores - np.median(scores)))])

    records = [
        {"doc_id": n, "lang": "ab"[n < 4], "text": generate_text(n, 80, 100 + 400 * n)}
        for n in range(30)
    ]
    corpus_df = table(spark, "documents", records)
    results = rows(apply_quality_rules(corpus_df, fit_ngram_model(corpus_df)), "doc_id")
    for language_rows in (results[:4], results[4:]):
        median, deviation = (
            len(language_rows) * compute_median_and_mad(language_rows)
            + compute_median_and_mad(results)
        ) / (len(language_rows) + 1)
        expected = np.exp(median + 7 * max(deviation, 0.125) * np.array([-1, 1]))
        assert [
            language_rows[0]["min_perplexity"],
            language_rows[0]["max_perplexity"],
        ] == pytest.approx(expected)


def test_bounds_are_per_language_with_shrinkage_for_small_samples(spark):
    template = " ".join(f"t{i}" for i in range(60))
    cases = [("plain", generate_text(seed, 120), True) for seed in range(600)]
    cases += [(None, random_gibberish(seed), True) for seed in range(20)]
    cases += [
        ("plain", random_gibberish(99), False),
        *[("plain", template, False)] * 5,
        ("alone", random_gibberish(98), False),
    ]
    cases += [
        ("three", random_gibberish(97), False),
        *(("three", generate_text(seed, 120), True) for seed in (700, 701)),
    ]
    cases += [("babble", random_gibberish(seed), False) for seed in (94, 95, 96)]
    records = [
        {"doc_id": doc_id, "lang": lang, "text": text}
        for doc_id, (lang, text, _) in enumerate(cases)
    ]
    corpus_df = table(spark, "documents", records)
    kept_by_id = collect_by_key(
        apply_quality_rules(corpus_df, fit_ngram_model(corpus_df)), "doc_id", "kept"
    )
    assert kept_by_id == {
        doc_id: expected_kept for doc_id, (*_, expected_kept) in enumerate(cases)
    }


@pytest.mark.parametrize(
    ("ending", "count"), [("", 310), (" v{}", 310), ("", 6000), (" v{}", 1200)]
)
def test_rejects_noise_despite_many_exact_or_near_duplicates(spark, ending, count):
    clean_texts = [generate_text(seed, 120) for seed in range(600)]
    duplicates = [clean_texts[0] + ending.format(i) for i in range(count)]
    kept_counts = count_kept_by_kind(
        spark,
        clean=clean_texts,
        copies=duplicates,
        noise=[random_gibberish(seed) for seed in range(20)],
    )
    assert (kept_counts["clean"] >= 599, kept_counts["noise"]) == (True, 0)


@pytest.mark.parametrize("percent", [5, 30, 45])
def test_rejects_variants_of_common_template(spark, percent):
    # Synthetic template whose variants differ by one word.
    template = " ".join(f"t{i}" for i in range(60))
    variants = [
        f"{template} v{i}" for i in range(math.ceil(600 * percent / (100 - percent)))
    ]
    clean_texts = [generate_text(seed, 120) for seed in range(600)]
    assert count_kept_by_kind(spark, clean=clean_texts, variants=variants) == {
        "clean": 600,
        "variants": 0,
    }


def test_near_duplicates_do_not_skew_perplexity_of_clean_text(spark):
    clean_texts = [generate_text(seed, 120) for seed in range(1500)]
    cluster_sizes = (10, 90, 110, 1000)
    near_duplicates = [
        (doc_id, f"{clean_texts[doc_id]} v{i}")
        for doc_id, size in enumerate(cluster_sizes)
        for i in range(size)
    ]
    corpus_df = documents(spark, [*enumerate(clean_texts), *near_duplicates])
    results = rows(apply_quality_rules(corpus_df, fit_ngram_model(corpus_df)))
    baseline_model = ReferenceKneserNey(clean_texts, NgramConfig())
    assert all(row["kept"] for row in results)
    for doc_id in range(len(cluster_sizes)):
        scores = [row["perplexity"] for row in results if row["doc_id"] == doc_id]
        assert np.median(scores) == pytest.approx(
            baseline_model.perplexity(f"{clean_texts[doc_id]} v"), rel=0.02
        )


def test_rejects_boilerplate_and_noise_at_forty_percent_of_a_language(spark):
    # Synthetic boilerplate phrases, in a different order in each text.
    boilerplate = [
        " ".join(f"a{n} b{n} c{n}" for n in random.Random(seed).sample(range(100), 30))
        for seed in range(200)
    ]
    clean_texts = [generate_text(seed, 120) for seed in range(600)]
    kept_counts = count_kept_by_kind(
        spark,
        clean=clean_texts,
        stock=boilerplate,
        noise=[random_gibberish(seed) for seed in range(200)],
    )
    assert kept_counts == {"clean": 600, "stock": 0, "noise": 0}


def test_exact_duplicates_do_not_change_perplexities_or_bounds(spark):
    def collect_distinct_results(texts: list[str]) -> set[tuple]:
        corpus_df = documents(spark, enumerate(texts))
        return set(
            collect_sorted_tuples(
                apply_quality_rules(corpus_df, fit_ngram_model(corpus_df)).drop(
                    "doc_id"
                )
            )
        )

    clean_texts = [generate_text(seed, 120) for seed in range(100)]
    assert collect_distinct_results(
        clean_texts + clean_texts[:1] * 500
    ) == collect_distinct_results(clean_texts)


def test_empty_input_returns_no_rows(spark):
    corpus_df = documents(spark, [])
    assert apply_quality_rules(corpus_df, fit_ngram_model(corpus_df)).collect() == []


def test_job_keeps_high_quality_documents(spark, data):
    results_by_id = collect_by_key(check_quality_rules(spark, data), "doc_id")
    for row in read_table_rows(data, "documents"):
        assert tuple(
            results_by_id[row["doc_id"]][name]
            for name in (*COUNT_COLUMNS, "base_failed")
        ) == reference_quality_counts(row["text"])
    high_quality_rows = [
        results_by_id[row["doc_id"]]
        for row in read_table_rows(data, "labels")
        if row["quality"]
    ]
    assert sum(row["kept"] for row in high_quality_rows) >= 0.97 * sum(
        not row["base_failed"] for row in high_quality_rows
    )


def test_job_avoids_hash_collision_between_rare_and_common_words(spark, tmp_path):
    words = [f"w{i}" for i in range(5000)]
    keys, offsets = NgramConfig(word_bits=20).ngrams(pa.array(words))
    words_by_hash = defaultdict(list)
    for word, key in zip(words, keys[offsets[:-1]]):
        words_by_hash[key].append(word)
    common_word, rare_word, *_ = max(words_by_hash.values(), key=len)
    texts = [
        rare_word,
        "unheard",
        *(
            f"{common_word} {generate_text(seed, 20)} {common_word}"
            for seed in range(30)
        ),
    ]
    documents(spark, enumerate(texts)).select(*DOCUMENT_COLUMNS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    perplexities = collect_by_key(
        check_quality_rules(spark, str(tmp_path)), "doc_id", "perplexity"
    )
    assert perplexities[0] == perplexities[1]
