"""Porter stemmer, based on M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix replacement rules from the paper, grouped by step.
PLURAL_SUFFIXES = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
STEP_2_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
STEP_3_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
STEP_4_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)


def _cv_pattern(word: str) -> str:
    """Map each vowel to 'v' and any other character to 'c'. A 'y' after a consonant counts as a vowel."""
    pattern = []
    for letter in word:
        pattern.append(
            "v"
            if letter in "aeiou" or (letter == "y" and pattern[-1:] == ["c"])
            else "c"
        )
    return "".join(pattern)


def _measure(word: str) -> int:
    return _cv_pattern(word).count("vc")


def _is_short(word: str) -> bool:
    return (
        _measure(word) == 1
        and _cv_pattern(word).endswith("cvc")
        and word[-1] not in "wxy"
    )


def _replace_suffix(word: str, replacements: dict[str, str], min_measure: int) -> str:
    suffix = max(filter(word.endswith, replacements), key=len, default="")
    base = word.removesuffix(suffix)
    if (
        not suffix
        or _measure(base) < min_measure
        or (suffix == "ion" and not base.endswith(("s", "t")))
    ):
        return word
    return base + replacements[suffix]


def _strip_participle(word: str) -> str:
    if word.endswith("eed"):
        return _replace_suffix(word, {"eed": "ee"}, 1)
    base = _replace_suffix(word, {"ed": "", "ing": ""}, 0)
    if base == word or "v" not in _cv_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base[-2:] == base[-1] * 2 and _cv_pattern(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if _is_short(base) else base


def stem(word: str) -> str:
    """Return the stem of a lowercase word. Words of one or two letters are returned unchanged."""
    if len(word) <= 2:
        return word
    word = _strip_participle(_replace_suffix(word, PLURAL_SUFFIXES, 0))
    if word.endswith("y") and "v" in _cv_pattern(word[:-1]):
        word = word[:-1] + "i"
    for replacements, min_measure in (
        (STEP_2_SUFFIXES, 1),
        (STEP_3_SUFFIXES, 1),
        (STEP_4_SUFFIXES, 2),
    ):
        word = _replace_suffix(word, replacements, min_measure)
    if word.endswith("e") and _measure(word[:-1]) > 0 and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _stem_token_lists(token_lists: pa.Array) -> pa.Array:
    encoded_tokens = pc.list_flatten(token_lists).dictionary_encode()
    stems = pa.array(
        [stem(word) for word in encoded_tokens.dictionary.to_pylist()], pa.string()
    )
    offsets = pc.subtract(token_lists.offsets, token_lists.offsets[0])
    return pa.ListArray.from_arrays(offsets, stems.take(encoded_tokens.indices))


def stem_tokens(tokens: Column) -> Column:
    """Stem a non-null token array, dropping single-character stems.

    Each distinct word is stemmed once per Arrow batch, which avoids a join and the skew from frequent words.
    """
    return F.filter(
        F.arrow_udf(_stem_token_lists, "array<string>")(tokens),
        lambda word: F.length(word) > 1,
    )
