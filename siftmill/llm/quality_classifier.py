"""Ordinal regression quality classifier with one weight per hashed text feature, shared across all grades.

With s the mean weight of a text's words, P(grade >= k) = sigmoid(s - threshold k), where thresholds increase with k.
This gives each text an expected grade for ranking and a tail probability for filtering.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftmill.llm.fitting import (
    SampleLimits,
    collect_labelled_sample,
    minimize,
    sigmoid,
)
from siftmill.llm.texts import (
    HASH_MULTIPLIER,
    TextBuffer,
    sizes_to_offsets,
    repeated_ngram_mask,
    mix64,
    segment_sums,
    iter_text_slices,
)

FEATURE_BITS = 16
MAX_SHAPE_LENGTH = 15
REPEAT_NGRAM_SIZE = 3
THRESHOLD_PRECISION = 1e-3

QUALITY_SCHEMA = "struct<expected_grade double, tail_probability double>"


def _classify_char(char: str) -> int:
    """Return the character class index: non-ASCII, lowercase, uppercase, digit, prose punctuation or other ASCII."""
    checks = (not char.isascii(), char.islower(), char.isupper(), char.isdigit())
    return (*checks, char in ".,;:?'\"()-", True).index(True)


CHAR_CLASSES = np.array([_classify_char(chr(value)) for value in range(256)], np.uint64)


def _extract_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a (3, n_words) matrix of hashed feature indices and the word count of each text.

    The rows encode the word, its shape (length, and character classes of its first and last two bytes), and whether
    it is part of a repeated n-gram.
    """
    buffer = TextBuffer(column)
    words = buffer.words()
    hashes = buffer.hashes(words)
    last_positions = words.starts + words.lengths - 1
    word_shapes = np.minimum(words.lengths, MAX_SHAPE_LENGTH).astype(np.uint64)
    for positions in (
        words.starts,
        np.maximum(last_positions - 1, words.starts),
        last_positions,
    ):
        word_shapes = word_shapes << 3 | CHAR_CLASSES[buffer.bytes[positions]]
    is_repeated = repeated_ngram_mask(hashes, words.bounds, REPEAT_NGRAM_SIZE).astype(
        np.uint64
    )
    features = (
        np.stack([hashes, mix64(word_shapes), mix64(is_repeated + HASH_MULTIPLIER)])
        >> 64 - FEATURE_BITS
    )
    return features.astype(np.min_scalar_type((1 << FEATURE_BITS) - 1)), np.diff(
        words.bounds
    )


def _compute_scores(
    weights: np.ndarray, features: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    return segment_sums(
        weights.take(features).sum(axis=0), sizes_to_offsets(sizes)
    ) / np.maximum(sizes, 1)


def _to_ordered_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters (the first threshold, then pre-softplus increments) to increasing thresholds."""
    return np.cumsum(
        np.concatenate([raw_thresholds[:1], np.logaddexp(0, raw_thresholds[1:])])
    )


@dataclass(frozen=True)
class QualityModel:
    """The sorted ``grades`` seen in training, the thresholds between them, and a fixed-size weight vector."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def rate(self, column: pa.Array, min_grade: float) -> pa.StructArray:
        """Return each text's expected grade and the probability that its grade is at least ``min_grade``."""
        field_names = ["expected_grade", "tail_probability"]
        if not len(self.grades):
            return pa.StructArray.from_arrays(
                [pa.nulls(len(column), pa.float64())] * 2, field_names
            )
        features, sizes = _extract_features(column)
        scores = np.where(
            sizes > 0, _compute_scores(self.weights, features, sizes), -np.inf
        )
        probs_above = sigmoid(scores[:, None] - self.thresholds)
        tail_probs = np.column_stack(
            [np.ones(len(column)), probs_above, np.zeros(len(column))]
        )
        expected_grades = self.grades[0] + probs_above @ np.diff(self.grades)
        return pa.StructArray.from_arrays(
            [expected_grades, tail_probs[:, np.searchsorted(self.grades, min_grade)]],
            field_names,
        )


def _fit(
    texts: pa.Array, ratings: np.ndarray, ridge: float, steps: int
) -> QualityModel:
    """Fit by maximum likelihood, where a rating's likelihood is the probability of a score between its thresholds."""
    grades, grade_idx = np.unique(ratings, return_inverse=True)
    num_features = 1 << FEATURE_BITS
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), np.zeros(num_features))
    chunks = [
        (text_slice, *_extract_features(texts[text_slice]))
        for text_slice in iter_text_slices(texts)
    ]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        raw_thresholds = params[num_features:]
        scores = np.concatenate(
            [_compute_scores(weights, features, sizes) for _, features, sizes in chunks]
        )
        edges = np.concatenate(
            [[-np.inf], _to_ordered_thresholds(raw_thresholds), [np.inf]]
        )
        lower_margin = scores - edges[grade_idx]
        upper_margin = edges[grade_idx + 1] - scores
        gap = np.diff(edges)[grade_idx] + 1e-12
        loss = np.sum(
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(-np.expm1(-gap))
        )
        prob_below = sigmoid(-lower_margin)
        prob_above = sigmoid(-upper_margin)
        gap_term = np.exp(-gap) / -np.expm1(-gap)
        grad_weights = 2 * ridge * weights
        for text_slice, features, sizes in chunks:
            grad_words = np.repeat(
                (prob_above[text_slice] - prob_below[text_slice])
                / np.maximum(sizes, 1),
                sizes,
            )
            grad_weights += sum(
                np.bincount(row, grad_words, num_features) for row in features
            )
        lower_terms = np.bincount(grade_idx, prob_below + gap_term, len(grades))[1:]
        upper_terms = np.bincount(grade_idx, prob_above + gap_term, len(grades))[:-1]
        grad_raw_thresholds = np.cumsum((lower_terms - upper_terms)[::-1])[
            ::-1
        ] * np.concatenate([[1], sigmoid(raw_thresholds[1:])])
        loss += (
            ridge * weights @ weights
            + THRESHOLD_PRECISION * raw_thresholds @ raw_thresholds
        )
        return loss, np.concatenate(
            [
                grad_weights,
                grad_raw_thresholds + 2 * THRESHOLD_PRECISION * raw_thresholds,
            ]
        )

    params = minimize(objective, np.zeros(num_features + len(grades) - 1), steps)
    return QualityModel(
        grades, _to_ordered_thresholds(params[num_features:]), params[:num_features]
    )


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    *,
    bound: SampleLimits = SampleLimits(),
    ridge: float = 0.02,
    steps: int = 80,
) -> QualityModel:
    """Train on ``ratings`` (doc_id, grade), where higher is better, using a sample limited by ``bound``.

    Grades can be any numbers and need not be consecutive. Null grades are ignored. Features come from ``text`` only.
    """
    texts, grades = collect_labelled_sample(
        documents, ratings.select("doc_id", F.col("grade").alias("label")), bound
    )
    return _fit(texts, grades, ridge, steps)


def with_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    min_grade: float,
    min_chance: float = 0.5,
) -> DataFrame:
    """Add a ``quality`` struct: ``expected_grade``, ``tail_probability`` (of grade >= ``min_grade``) and ``kept``.

    A document is kept if its tail probability is at least ``min_chance``. Null texts and texts without words get the
    lowest grade. A model trained on a single grade always predicts it; one trained on none returns nulls and keeps
    every document. Rows are scored independently without a shuffle, so duplicates are preserved and empty input gives
    empty output. Other columns pass through; an existing ``quality`` column is overwritten. Texts are never truncated:
    the score is the mean over all words.
    """

    @F.arrow_udf(QUALITY_SCHEMA)
    def predict_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    model.rate(texts[text_slice], min_grade)
                    for text_slice in iter_text_slices(texts)
                ]
            )

    is_kept = F.coalesce(F.col("quality.tail_probability") >= min_chance, F.lit(True))
    return documents.withColumn("quality", predict_quality("text")).withColumn(
        "quality", F.col("quality").withField("kept", is_kept)
    )
