"""Text expressions for whitespace handling, word and sentence splitting, tokenization and excerpts."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from siftmill.functions.columns import (
    let_bind,
    finite_or_null,
    case_when,
    coalesce_array,
)

# Unicode White_Space characters, as a literal string and as Java regex character classes.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}"
WORD_CHAR_PATTERN = r"[\p{L}\p{N}_]"

SENTENCE_BREAK_PATTERN = rf"(?<=[.!?]){WHITESPACE_PATTERN}++(?=[A-Z])"
PARAGRAPH_BREAK_PATTERN = rf"\n{WHITESPACE_PATTERN}*\n"


def coalesce_text(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def strip(text: Column, characters: str = WHITESPACE_CHARS) -> Column:
    """Remove leading and trailing ``characters`` (whitespace by default)."""
    return F.btrim(text, F.lit(characters))


def has_text(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character. Returns false for null."""
    return coalesce_text(text).rlike(NON_WHITESPACE_PATTERN)


def words(text: Column) -> Column:
    """Split text into whitespace-delimited words."""
    return F.regexp_extract_all(
        coalesce_text(text), F.lit(f"{NON_WHITESPACE_PATTERN}+"), 0
    )


def word_count(text: Column) -> Column:
    return F.size(words(text))


def sentences(text: Column) -> Column:
    """Split text into trimmed sentences. A boundary is '.', '!' or '?' followed by whitespace and a capital A-Z."""
    return _split_and_strip(text, SENTENCE_BREAK_PATTERN)


def paragraphs(text: Column) -> Column:
    """Split text on blank lines into trimmed paragraphs."""
    return _split_and_strip(text, PARAGRAPH_BREAK_PATTERN)


def _split_and_strip(text: Column, separator: str) -> Column:
    return F.array_remove(
        F.transform(F.split(coalesce_text(text), separator), lambda part: strip(part)),
        "",
    )


def tidy(text: Column) -> Column:
    """Trim text, collapsing consecutive spaces to one and consecutive newlines to at most two."""
    return strip(
        F.regexp_replace(F.regexp_replace(text, " {2,}", " "), r"\n{3,}", "\n\n")
    )


def tokenize(text: Column, stop_words: Sequence[str]) -> Column:
    """Extract lowercase ASCII tokens of two or more characters for keyword search, excluding stop words.

    Underscores are word characters, so identifiers are not split. Words with non-ASCII characters are dropped.
    """
    candidates = F.regexp_extract_all(
        F.lower(text), F.lit(f"{WORD_CHAR_PATTERN}{{2,}}"), 0
    )

    def is_valid_token(word: Column) -> Column:
        return (F.octet_length(word) == F.length(word)) & ~word.isin(list(stop_words))

    return coalesce_array(F.filter(candidates, is_valid_token))


def term_frequencies(terms: Column) -> Column:
    """Count the occurrences of each term in an array without a shuffle, returning sorted (term, tf) pairs."""

    def run_length_encode(sorted_terms: Column) -> Column:
        end_indices = F.transform(
            sorted_terms,
            lambda term, i: F.when(~term.eqNullSafe(F.get(sorted_terms, i + 1)), i),
        )
        return let_bind(
            F.array_compact(end_indices),
            lambda run_ends: F.transform(
                run_ends,
                lambda end, run_idx: F.struct(
                    sorted_terms[end].alias("term"),
                    (end - F.coalesce(F.get(run_ends, run_idx - 1), F.lit(-1))).alias(
                        "tf"
                    ),
                ),
            ),
        )

    return let_bind(F.sort_array(terms), run_length_encode)


def build_excerpt(text: Column, max_length: int = 1000) -> Column:
    """Truncate text for display, returning a struct of ``excerpt`` and ``cut`` (the type of boundary used).

    Prefers a sentence boundary in the last 30% of ``max_length``, then a word boundary.
    """
    prefix = F.substring(text, 1, max_length)

    def last_index_of(delimiter: str) -> Column:
        offset_from_end = F.instr(F.reverse(prefix), delimiter[::-1])
        return F.when(
            offset_from_end > 0, max_length + 1 - len(delimiter) - offset_from_end
        )

    def truncate_at(length: Column, cut_type: str) -> Column:
        return F.struct(
            F.concat(F.left(text, length), F.lit("...")).alias("excerpt"),
            F.lit(cut_type).alias("cut"),
        )

    untruncated = F.struct(text.alias("excerpt"), F.lit("none").alias("cut"))
    sentence_end = last_index_of(". ")
    word_end = last_index_of(" ")
    return case_when(
        [
            (F.length(coalesce_text(text)) <= max_length, untruncated),
            (sentence_end * 10 > max_length * 7, truncate_at(sentence_end, "sentence")),
            (word_end > 0, truncate_at(word_end, "word")),
        ],
        truncate_at(F.lit(max_length), "hard"),
    )


def format_two_decimals(number: Column) -> Column:
    """Format a double like C's '%.2f'. Java's '%.2f' differs because it rounds the shortest decimal representation."""
    non_finite_text = case_when(
        [(F.isnan(number), "nan"), (number > 0, "inf"), (number < 0, "-inf")]
    )
    return F.coalesce(
        F.call_function("format_number", finite_or_null(number), F.lit("0.00")),
        non_finite_text,
    )


def render_template(template: str, **fields: Column) -> Column:
    """Substitute columns into a template's ``{name}`` placeholders. Nulls render as empty strings."""
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            if name not in fields:
                raise ValueError(
                    f"Unknown template field {name!r}; choose from {sorted(fields)}."
                )
            parts.append(coalesce_text(fields[name]))
    return F.concat(*parts)
