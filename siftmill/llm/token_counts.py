"""Token counting that skips BPE merges for pre-tokens already known to be a single token."""

import re
from collections.abc import Iterator
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftmill.llm.sharing import broadcast_by_value
from siftmill.llm.texts import (
    segments_to_binary,
    sizes_to_offsets,
    segment_sums,
    iter_text_slices,
    to_utf8_bytes,
)
from siftmill.llm.vocabulary import Vocabulary

MAX_CACHED_SEGMENTS = 600_000
MAX_CACHED_SEGMENT_BYTES = 48


class TokenCounter:
    """Counts tokens segment by segment, with a bounded cache of the counts for short segments."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[bytes, int] = {}

    @cached_property
    def _added(self) -> re.Pattern:
        longest_first = sorted(self.vocabulary.added, key=len, reverse=True)
        return re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    @cached_property
    def _stages(self) -> tuple:
        tokenizer = self.vocabulary.tokenizer
        normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        return (
            normalize,
            tokenizer.pre_tokenizer.pre_tokenize_str,
            tokenizer.model.tokenize,
        )

    def _count_segment(self, segment: bytes) -> int:
        normalize, pre_tokenize, tokenize = self._stages
        whole_tokens = self.vocabulary.whole_tokens
        chunks = self._added.split(segment.decode(errors="replace"))
        count = len(chunks) - 1
        for chunk in chunks:
            for pre_token, _ in pre_tokenize(normalize(chunk)):
                count += 1 if pre_token in whole_tokens else len(tokenize(pre_token))
        if len(segment) <= MAX_CACHED_SEGMENT_BYTES:
            self.known[segment] = count
        return count

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return each text's token count. Each distinct segment between safe split points is processed only once."""
        if len(self.known) > MAX_CACHED_SEGMENTS:
            # Frequent segments are seen early, so keep the oldest entries and evict the rest.
            self.known = dict(islice(self.known.items(), MAX_CACHED_SEGMENTS // 2))
        encoded_texts = to_utf8_bytes(texts)
        raw = b"".join(encoded_texts)
        text_offsets = sizes_to_offsets([len(text) for text in encoded_texts])
        split_mask = np.append(self.vocabulary.safe_cuts(raw), True)
        # Discard splits before a text's last byte: they were based on the first byte of the next text.
        split_mask[text_offsets[text_offsets > 0] - 1] = False
        split_mask[text_offsets] = True
        segment_offsets = np.flatnonzero(split_mask)
        segments = segments_to_binary(
            np.frombuffer(raw, np.uint8), segment_offsets
        ).dictionary_encode()
        get_cached = self.known.get
        counts = np.array(
            [
                get_cached(segment) or self._count_segment(segment)
                for segment in segments.dictionary.to_pylist()
            ],
            int,
        )
        return segment_sums(
            counts[segments.indices.to_numpy()],
            np.searchsorted(segment_offsets, text_offsets),
            np.int64,
        )


def with_token_counts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``: the number of ids ``tokenizers`` produces for the full ``text``, without adding special tokens.

    A special token that appears literally in a text counts as one token. Null and empty texts have zero tokens. Rows
    are counted independently without a shuffle, so duplicates are preserved and empty input gives empty output. Other
    columns pass through, including nulls; an existing ``n_tokens`` column is overwritten.
    """
    broadcast_counter = broadcast_by_value(
        documents.sparkSession, TokenCounter(vocabulary)
    )

    @F.arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        broadcast_counter.value.count(texts[text_slice])
                        for text_slice in iter_text_slices(texts)
                    ]
                )
            )

    return documents.withColumn("n_tokens", count_tokens("text"))
