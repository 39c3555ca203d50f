"""Toxicity classifier using multiple-instance learning: a document is toxic if any of its sentences is.

A sentence's probability is a logistic function of its words and word prefixes. The document's probability is their
noisy-or, 1 - prod(1 - p), so document-level labels are enough to learn which sentences are toxic. Weights are
non-negative, so benign words around an insult cannot lower its score.

During training, every sentence has a small background probability to account for labels that no known word explains.
Scoring excludes it; otherwise a benign text would be flagged for its length alone.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftmill.llm.fitting import (
    SampleLimits,
    collect_labelled_sample,
    minimize,
    sigmoid,
)
from siftmill.llm.sharing import broadcast_by_value
from siftmill.llm.texts import (
    UTF8_START_MASK,
    NON_WHITESPACE_MASK,
    TextBuffer,
    build_byte_mask,
    lookup_sorted,
    offsets_to_segment_ids,
    segment_sums,
    iter_text_slices,
)

PREFIX_LENGTHS = (4, 5, 6, 7, 8)
MIN_TOXIC_OCCURRENCES = 2
MIN_ENRICHMENT = 2.0
MIN_WEIGHT = 1e-3
BIAS_PRIOR, BIAS_PRECISION = -8.0, 0.1
WORD_BYTE_MASK = build_byte_mask(
    value for value in range(256) if value >= 0x80 or chr(value).isalnum()
)
SENTENCE_END_MASK = build_byte_mask(b".!?")
# UTF-8 lead bytes of general and CJK punctuation, which are three-byte sequences with 0x80 as the second byte.
MULTIBYTE_PUNCT_LEAD_MASK = build_byte_mask([0xE2, 0xE3])

TOXICITY_SCHEMA = "struct<score double, offending array<struct<start bigint, end bigint, score double, sentence string>>>"


class SentenceFeatures:
    """Sentences of a batch of texts, with parallel arrays of ``features`` and their sentence indices (``holders``).

    A sentence ends at a newline, or at whitespace after '.', '!' or '?'. Sentences without words are skipped.
    """

    def __init__(self, column: pa.Array):
        self.texts = buffer = TextBuffer(pc.utf8_lower(column))
        word_mask = buffer.where(WORD_BYTE_MASK).copy()
        lead_positions = np.flatnonzero(buffer.where(MULTIBYTE_PUNCT_LEAD_MASK))
        word_mask[
            lead_positions[buffer.bytes[lead_positions + 1] == 0x80, None]
            + np.arange(3)
        ] = False
        words = buffer.words(word_mask)
        is_break = buffer.bytes == ord("\n")
        is_break[1:] |= (
            buffer.where(SENTENCE_END_MASK)[:-1]
            & ~buffer.where(NON_WHITESPACE_MASK)[1:]
        )
        breaks = np.concatenate([[-1], np.flatnonzero(is_break)])
        word_counts = np.diff(np.searchsorted(words.starts, breaks))
        non_empty = np.flatnonzero(word_counts)
        self.starts = breaks[non_empty] + 1
        self.ends = breaks[non_empty + 1]
        self.bounds = np.searchsorted(self.starts, buffer.bounds)
        word_sentence_ids = np.repeat(np.arange(len(non_empty)), word_counts[non_empty])
        features = [buffer.hashes(words)]
        sentence_ids = [word_sentence_ids]
        for prefix_length in PREFIX_LENGTHS:
            eligible_words = np.flatnonzero(words.lengths >= prefix_length)
            features.append(
                buffer.leading_bytes(words.starts[eligible_words], prefix_length)
            )
            sentence_ids.append(word_sentence_ids[eligible_words])
        self.features = np.concatenate(features)
        self.holders = np.concatenate(sentence_ids)

    def spans(self, chosen: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Return a row of start offsets and a row of end offsets for the ``chosen`` sentences within their ``text``.

        Offsets are in code points, which lowercasing preserves.
        """
        char_starts = np.flatnonzero(self.texts.where(UTF8_START_MASK))
        char_offsets = np.searchsorted(
            char_starts, [self.starts[chosen], self.ends[chosen]]
        )
        return char_offsets - np.searchsorted(char_starts, self.texts.bounds[text])

    def holding(self, known_features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, feature index) pairs for matches in the sorted ``known_features``."""
        positions, found = lookup_sorted(known_features, self.features)
        return np.divmod(
            np.unique(self.holders[found] * len(known_features) + positions[found]),
            max(len(known_features), 1),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted features and their weights. The model size is bounded by the size of the training sample."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def judge(self, column: pa.Array, threshold: float) -> pa.StructArray:
        """Return each text's score and, if it is at least ``threshold``, the offending sentences."""
        sentences = SentenceFeatures(column)
        sentence_ids, feature_ids = sentences.holding(self.features)
        logits = self.bias + np.bincount(
            sentence_ids, self.weights[feature_ids], len(sentences.starts)
        )
        hazards = np.logaddexp(0, logits) - np.logaddexp(0, self.bias)
        scores = -np.expm1(-segment_sums(hazards, sentences.bounds))
        text_ids = offsets_to_segment_ids(sentences.bounds)
        sentence_probs = -np.expm1(-hazards)
        max_probs = np.zeros(len(column))
        np.maximum.at(max_probs, text_ids, sentence_probs)
        flagged = np.flatnonzero(
            (scores[text_ids] >= threshold)
            & (sentence_probs >= np.minimum(max_probs[text_ids], threshold))
        )
        spans = sentences.spans(flagged, text_ids[flagged])
        original_texts = {
            text_id: column[text_id].as_py() for text_id in np.unique(text_ids[flagged])
        }
        excerpts = [
            original_texts[text_id][start:end]
            for text_id, start, end in zip(text_ids[flagged], *spans)
        ]
        flagged_structs = pa.StructArray.from_arrays(
            [*spans, sentence_probs[flagged], pa.array(excerpts, pa.string())],
            ["start", "end", "score", "sentence"],
        )
        offending = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(flagged, sentences.bounds), pa.int32()),
            flagged_structs,
        )
        return pa.StructArray.from_arrays([scores, offending], ["score", "offending"])


def _select_candidate_features(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Return the features that occur repeatedly in toxic texts, at a clearly higher rate than in clean texts."""

    def iter_features(chosen: np.ndarray) -> Iterator[np.ndarray]:
        return (
            SentenceFeatures(texts[text_slice].filter(chosen[text_slice])).features
            for text_slice in iter_text_slices(texts)
        )

    features, toxic_counts = np.unique(
        np.concatenate(list(iter_features(toxic))), return_counts=True
    )
    toxic_total = toxic_counts.sum()
    is_frequent = toxic_counts >= MIN_TOXIC_OCCURRENCES
    features = features[is_frequent]
    toxic_counts = toxic_counts[is_frequent]
    clean_counts = np.zeros(len(features))
    clean_total = 0
    for clean_features in iter_features(~toxic):
        positions, found = lookup_sorted(features, clean_features)
        clean_counts += np.bincount(positions[found], minlength=len(features))
        clean_total += len(clean_features)
    return features[
        toxic_counts * clean_total >= MIN_ENRICHMENT * clean_counts * toxic_total
    ]


def _fit(
    texts: pa.Array, toxic: np.ndarray, sparsity: float, steps: int
) -> ToxicityModel:
    """Maximize the noisy-or likelihood. Weights are squared parameters, so L2 on the parameters is L1 on weights."""
    features = _select_candidate_features(texts, toxic)
    pairs, offsets = [], [np.zeros(1, np.int64)]
    for text_slice in iter_text_slices(texts):
        sentences = SentenceFeatures(texts[text_slice])
        sentence_ids, feature_ids = sentences.holding(features)
        pairs.append((sentence_ids + offsets[-1][-1], feature_ids))
        offsets.append(sentences.bounds[1:] + offsets[-1][-1])
    (sentence_ids, feature_ids), offsets = np.concatenate(
        pairs, axis=1
    ), np.concatenate(offsets)
    text_ids = offsets_to_segment_ids(offsets)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        sqrt_weights, bias_shift = params[:-1], params[-1]
        logits = (
            BIAS_PRIOR
            + bias_shift
            + np.bincount(sentence_ids, (sqrt_weights**2)[feature_ids], len(text_ids))
        )
        text_hazards = segment_sums(np.logaddexp(0, logits), offsets) + 1e-12
        text_probs = -np.expm1(-text_hazards)
        loss = (
            np.where(toxic, -np.log(text_probs), text_hazards).sum()
            + sparsity * sqrt_weights @ sqrt_weights
            + BIAS_PRECISION * bias_shift**2
        )
        grad_logits = np.where(toxic, 1 - 1 / text_probs, 1.0)[text_ids] * sigmoid(
            logits
        )
        grad_sqrt_weights = (
            2
            * sqrt_weights
            * (
                np.bincount(feature_ids, grad_logits[sentence_ids], len(sqrt_weights))
                + sparsity
            )
        )
        return loss, np.append(
            grad_sqrt_weights, grad_logits.sum() + 2 * BIAS_PRECISION * bias_shift
        )

    params = minimize(objective, np.append(np.full(len(features), 0.1), 0.0), steps)
    weights = params[:-1] ** 2
    return ToxicityModel(
        features[weights >= MIN_WEIGHT],
        weights[weights >= MIN_WEIGHT],
        BIAS_PRIOR + params[-1],
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    bound: SampleLimits = SampleLimits(),
    sparsity: float = 0.2,
    steps: int = 300,
) -> ToxicityModel:
    """Train on ``labels`` (doc_id, toxic 0 or 1) using a sample limited by ``bound``. Features come from ``text`` only.

    Null labels are ignored. A model trained without toxic examples flags almost nothing.
    """
    texts, toxic = collect_labelled_sample(
        documents, labels.select("doc_id", F.col("toxic").alias("label")), bound
    )
    return _fit(texts, toxic > 0, sparsity, steps)


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, *, threshold: float = 0.5
) -> DataFrame:
    """Add a ``toxicity`` struct: the document-level ``score``, from 0 to 1, and the ``offending`` sentences.

    For texts scoring at least ``threshold``, ``offending`` lists every sentence that also meets it, or the
    highest-scoring if none does, with spans in code points. Null texts and texts without words score 0. Rows are
    scored independently without a shuffle, so duplicates are preserved and empty input gives empty output. Other
    columns pass through; an existing ``toxicity`` column is overwritten.
    """
    broadcast_model = broadcast_by_value(documents.sparkSession, model)

    @F.arrow_udf(TOXICITY_SCHEMA)
    def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    broadcast_model.value.judge(texts[text_slice], threshold)
                    for text_slice in iter_text_slices(texts)
                ]
            )

    return documents.withColumn("toxicity", predict_toxicity(F.make_valid_utf8("text")))
