"""Load and validate BPE vocabularies in the ``tokenizers`` JSON format, and encode and decode text with them."""

import json
import os
from contextlib import suppress
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from siftmill.llm.texts import WHITESPACE, build_byte_mask
from siftmill.sources.files import read_text

# Pre-tokenization patterns for byte-level BPE and for BPE with an end-of-word suffix. The non-capturing group lets
# tiktoken match all the lookahead-free alternatives in one step.
BYTE_LEVEL_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Normalizer and pre-tokenizer steps that never operate across a ``safe_cuts`` split point.
LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
BYTE_LEVEL_STEPS = [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]
WORD_END_STEPS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_END_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]

# UTF-8 lead bytes of non-ASCII whitespace characters.
MULTIBYTE_SPACE_LEAD_BYTES = {0xC2, 0xE1, 0xE2, 0xE3}
SPACE = build_byte_mask(WHITESPACE.encode())
NON_SPACE_BYTES = set(range(0x21, 256)) - MULTIBYTE_SPACE_LEAD_BYTES
LETTER = build_byte_mask(value for value in range(128) if chr(value).isalpha())
CLAUSE_PUNCTUATION = build_byte_mask(b".,;:!?")


def _get_stage_steps(stage: dict | None, key: str) -> list[dict]:
    steps = stage.get(key, [stage]) if stage else []
    return [
        {name: value for name, value in step.items() if name != "trim_offsets"}
        for step in steps
    ]


def _build_symbol_to_byte_map() -> dict[str, int]:
    """Map byte-level symbols to bytes. Visible Latin-1 bytes map to themselves; the rest use code points from 256."""
    remapped_bytes = [
        value for value in range(256) if value == 0x20 or not chr(value).isprintable()
    ]
    return {
        chr(
            256 + remapped_bytes.index(value) if value in remapped_bytes else value
        ): value
        for value in range(256)
    }


class Vocabulary:
    """A tokenizer definition meant to be broadcast. Each Python worker builds the encoders once, on first use."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        pre_tokenizers = _get_stage_steps(spec["pre_tokenizer"], "pretokenizers")
        normalizers = _get_stage_steps(spec["normalizer"], "normalizers")
        self.definition = definition
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.size = max([*model["vocab"].values(), *self.added.values()]) + 1
        self.word_end = model.get("end_of_word_suffix") or ""
        self.is_byte_level = (
            pre_tokenizers == BYTE_LEVEL_STEPS and not normalizers and not self.word_end
        )
        has_word_ends = pre_tokenizers == WORD_END_STEPS and all(
            step in LOCAL_NORMALIZERS for step in normalizers
        )
        is_plain_bpe = (
            model["type"] == "BPE"
            and not model["dropout"]
            and not model["continuing_subword_prefix"]
        )
        self.plain_start = build_byte_mask(
            NON_SPACE_BYTES - {token.encode()[0] for token in self.added}
        )
        has_unsafe_added_tokens = any(
            self.safe_cuts(token["content"].encode()).any()
            or token["content"][-1] in WHITESPACE
            or any(
                token[option]
                for option in ("lstrip", "rstrip", "single_word", "normalized")
            )
            for token in spec["added_tokens"]
        )
        if (
            not is_plain_bpe
            or has_unsafe_added_tokens
            or not (self.is_byte_level or has_word_ends)
        ):
            raise ValueError(
                "Only byte-level BPE and BPE with word ends can be cut into parts safely."
            )
        self.whole_tokens = self._prove_whole_tokens(model["vocab"])
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merged_ids = [model["vocab"][left + right] for left, right in merge_pairs]
        # If every token encodes to itself, adjacent tokens that concatenate to a token are always in the merge list.
        self.merges_by_id = merged_ids == sorted(merged_ids) and set(
            model["vocab"]
        ) <= self.whole_tokens | set(self.added)

    def safe_cuts(self, text: bytes) -> np.ndarray:
        """Return a mask of the bytes before which ``text`` can be split without changing its token ids.

        Split points are the last whitespace before a visible character, and clause punctuation after a letter.
        Characters that may start an added token are excluded, since whitespace before such a token stays in one piece.
        """
        lookup_tables = (SPACE, self.plain_start, LETTER, CLAUSE_PUNCTUATION)
        is_space, is_visible, is_letter, is_punctuation = (
            np.frombuffer(text.translate(table), np.bool_) for table in lookup_tables
        )
        split_mask = np.zeros(len(text), np.bool_)
        split_mask[:-1] = is_space[:-1] & is_visible[1:]
        split_mask[1:] |= is_letter[:-1] & is_punctuation[1:]
        return split_mask

    def _prove_whole_tokens(self, vocab: dict[str, int]) -> frozenset[str]:
        """Return the pre-tokens that encode to a single token. Being in the vocabulary does not guarantee this."""
        model = Tokenizer.from_str(self.definition).model
        pre_tokens = {token.removesuffix(self.word_end) for token in vocab}
        return frozenset(
            pre_token for pre_token in pre_tokens if len(model.tokenize(pre_token)) == 1
        )

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not hasattr(type(self), name)
        }

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The raw bytes of each token in a byte-level vocabulary, indexed by token id."""
        if not self.is_byte_level:
            raise ValueError(
                "Only the ids of a byte-level vocabulary stand for the bytes of a text."
            )
        symbol_to_byte = _build_symbol_to_byte_map()
        bytes_by_id = [b""] * self.size
        for token, token_id in (
            json.loads(self.definition)["model"]["vocab"] | self.added
        ).items():
            bytes_by_id[token_id] = (
                token.encode()
                if token in self.added
                else bytes(map(symbol_to_byte.__getitem__, token))
            )
        return pa.array(bytes_by_id, pa.large_binary())

    @cached_property
    def token_lengths(self) -> np.ndarray:
        return np.array([len(token) for token in self.token_bytes.to_pylist()])

    @cached_property
    def _ranked(self) -> tiktoken.Encoding:
        added_ids = set(self.added.values())
        ranks = {
            token: token_id
            for token_id, token in enumerate(self.token_bytes.to_pylist())
            if token_id not in added_ids
        }
        return tiktoken.Encoding(
            "ranks",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.added,
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` to the same ids as ``tokenizers`` with ``add_special_tokens=False``.

        Uses the faster ``tiktoken`` when merging in token id order is known to be equivalent to the merge list.
        """
        if self.is_byte_level and self.merges_by_id:
            try:
                return self._ranked.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                pass  # tiktoken's regex engine fails on runs of about a million characters of the same class.
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _plain_tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.tokenizer.to_str())
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode_plain(self, text: str) -> np.ndarray:
        """Like ``encode``, but treat special token strings as plain text."""
        if self.is_byte_level and self.merges_by_id:
            with suppress(ValueError):
                return self._ranked.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._plain_tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode byte-level token ids to text, including special tokens. Invalid UTF-8 is replaced with U+FFFD."""
        tokens = self.token_bytes.take(ids)
        return (
            tokens.buffers()[2][: tokens.total_values_length]
            .to_pybytes()
            .decode(errors="replace")
        )


def load_vocabulary(
    spark: SparkSession, name: str, directory: str | None = None
) -> Vocabulary:
    """Load a tokenizer definition from ``directory``, a local path or URI that defaults to ``$TOKENIZER_DIR``."""
    path = f"{directory or os.environ['TOKENIZER_DIR']}/{name}"
    definition = (
        read_text(spark, path)
        if "://" in path
        else Path(path).read_text(encoding="utf-8")
    )
    if definition is None:
        raise FileNotFoundError(path)
    return Vocabulary(definition)
