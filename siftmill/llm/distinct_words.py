"""Dictionary-encode the words in a batch of texts so that each distinct word is tokenized only once."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from siftmill.llm.texts import segments_to_binary, sizes_to_offsets, segment_sums

SPACE_BYTE = 0x20
WORDS_PER_LINE = 256


def _follows_non_whitespace(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag offsets that definitely do not follow whitespace. Non-ASCII whitespace starts with C2 or E1 to E3 in UTF-8."""
    prev1, prev2, prev3 = (data.take(offsets - lag, mode="clip") for lag in (1, 2, 3))
    return (prev1 > SPACE_BYTE) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))


class DistinctWords:
    """Splits UTF-8 texts into words and deduplicates them.

    Each text is prefixed with a space and split before every space that follows a visible character. An empty text has
    no words. The distinct words are concatenated into ``lines``, which split back into the same words under this rule.
    A tokenizer that never merges across these boundaries encodes a word identically in a line and in its source text.
    """

    def __init__(self, texts: Sequence[bytes]):
        prefixed = [b" " + text if text else b"" for text in texts]
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        text_offsets = sizes_to_offsets([len(text) for text in prefixed])
        space_offsets = np.flatnonzero(data == SPACE_BYTE)
        is_boundary = np.zeros(len(data) + 1, np.bool_)
        is_boundary[space_offsets[_follows_non_whitespace(data, space_offsets)]] = True
        # Keep a trailing space attached to its word; on its own it would produce an empty line.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = segments_to_binary(data, boundaries).dictionary_encode()
        self._codes = words.indices.to_numpy()
        self._texts = np.searchsorted(boundaries, text_offsets)
        self._sizes = pc.binary_length(words.dictionary).to_numpy()

        word_offsets = sizes_to_offsets(self._sizes)
        dictionary_bytes = words.dictionary.buffers()[2].to_pybytes()
        # A word that ends in whitespace must be the last one on its line.
        is_line_end = ~_follows_non_whitespace(
            np.frombuffer(dictionary_bytes, np.uint8), word_offsets[1:]
        )
        is_line_end[::-WORDS_PER_LINE] = True
        self._lines = np.append(0, np.flatnonzero(is_line_end) + 1)
        self.lines = [
            dictionary_bytes[start + 1 : end].decode()
            for start, end in pairwise(word_offsets[self._lines])
        ]

    def assemble(
        self, line_ids: Sequence[np.ndarray], token_lengths: np.ndarray
    ) -> list[np.ndarray | None]:
        """Rebuild each text's token ids from ``line_ids``, the encoding of each line with a leading space.

        If a line has no ids, the result is None for every text that contains one of its words.
        """
        is_encoded = np.repeat(
            np.array([len(ids) > 0 for ids in line_ids], np.bool_), np.diff(self._lines)
        )
        ids = np.concatenate([np.empty(0, np.int32), *line_ids], dtype=np.int32)
        word_offsets = np.searchsorted(
            sizes_to_offsets(token_lengths[ids]),
            sizes_to_offsets(self._sizes * is_encoded),
        )
        ids_per_word = pa.ListArray.from_arrays(
            pa.array(word_offsets, pa.int32()), ids
        ).take(self._codes)
        flat_ids = ids_per_word.values.to_numpy()
        text_offsets = ids_per_word.offsets.to_numpy()[self._texts]
        missing_counts = segment_sums(~is_encoded[self._codes], self._texts, np.int64)
        return [
            None if num_missing else flat_ids[start:end]
            for num_missing, (start, end) in zip(
                missing_counts, pairwise(text_offsets), strict=True
            )
        ]
