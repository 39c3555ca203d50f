"""Strict parsing of JSON strings that may be malformed or contain values of the wrong type."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from siftmill.functions.columns import let_bind

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
STRING_MARK, JSON_NULL = "'", "null"
JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'

# A flat object has no nested values, escapes or exponents, so every double quote is a string delimiter.
SPACE = r"[ \t\r\n]*"
PLAIN_STRING = r'"[^"\\\x00-\x1f]*"'
SIMPLE_VALUE_PATTERN = rf"(?:{PLAIN_STRING}|(?:0|-?[1-9][0-9]{{0,14}})(?:\.[0-9]{{1,20}})?|true|false|null)"
SIMPLE_MEMBER_PATTERN = (
    f"{SPACE}{PLAIN_STRING}{SPACE}:{SPACE}{SIMPLE_VALUE_PATTERN}{SPACE}"
)
FLAT_OBJECT_PATTERN = (
    rf"\A{SPACE}\{{{SIMPLE_MEMBER_PATTERN}(?:,{SIMPLE_MEMBER_PATTERN})*\}}{SPACE}\z"
)
# Longer inputs fall back to Spark's parser to keep the Arrow batches small.
MAX_FLAT_BYTES = 2048


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(content.cast("string"))


def json_object(text: Column, fields: str) -> Column:
    """Parse JSON into a struct of the given fields, returning null unless the input is exactly one object.

    ``from_json`` ignores trailing content after the first value. To detect it, the input is wrapped in an
    array whose second element is a sentinel containing the input's hash, which trailing content cannot forge.
    """
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), checksum.cast("string"), F.lit("}]")
    )

    def unwrap_if_valid(items: Column) -> Column:
        return F.when(
            (F.size(items) == 2) & (F.get(items, 1)["_seal"] == checksum),
            items[0].dropFields("_seal"),
        )

    return let_bind(
        F.from_json(
            wrapped, f"array<struct<{fields}, _seal bigint>>", STRICT_JSON_OPTIONS
        ),
        unwrap_if_valid,
    )


def _extract_flat_literals(text: Column, names: Sequence[str]) -> Column:
    """Vectorized fast path for ``json_spellings``: split flat objects on quotes, and return null for other input."""

    def extract_batch(texts: pa.Array) -> pa.Array:
        is_flat = pc.match_substring_regex(texts, FLAT_OBJECT_PATTERN).fill_null(False)
        split_texts = pc.split_pattern(pc.if_else(is_flat, texts, ""), '"')
        parts = split_texts.flatten()
        row_idx = pc.list_parent_indices(split_texts).to_numpy()
        colon_idx = np.flatnonzero(pc.match_substring(parts, ":"))
        # Ignore colons inside strings: each row has an odd number of parts, and every second part is a string.
        colon_idx = colon_idx[(colon_idx + row_idx[colon_idx]) % 2 == 0]
        literals = pc.ascii_trim(parts.take(colon_idx), " \t\r\n:,}")
        strings = pc.binary_replace_slice(
            parts.take(np.minimum(colon_idx + 1, len(parts) - 1)), 0, 0, STRING_MARK
        )
        values = pc.if_else(pc.equal(literals, ""), strings, literals)
        key_idx = (
            pc.index_in(parts.take(colon_idx - 1), pa.array(names))
            .fill_null(len(names))
            .to_numpy()
        )
        last_value_idx = np.full((len(names) + 1, len(texts)), -1)
        np.maximum.at(
            last_value_idx, (key_idx, row_idx[colon_idx]), np.arange(len(colon_idx))
        )
        columns = [
            values.take(pa.array(indices, mask=indices < 0))
            for indices in last_value_idx[:-1]
        ]
        return pa.StructArray.from_arrays(columns, names, mask=pc.invert(is_flat))

    short_text = F.when(F.octet_length(text) <= MAX_FLAT_BYTES, decode_utf8(text))
    return F.arrow_udf(
        extract_batch, StructType([StructField(name, StringType()) for name in names])
    )(short_text)


def _extract_parsed_literals(text: Column, names: Sequence[str]) -> Column:
    """Fallback for ``json_spellings`` that handles any input using Spark's parser.

    Prefixing strings with a marker lets a single parse recover both type and value, even for objects with
    duplicate keys, which the variant type rejects.
    """
    marked_text = F.regexp_replace(text, JSON_STRING_PATTERN, f'"{STRING_MARK}$1')
    fields = ", ".join(f"`{STRING_MARK}{name}` string" for name in names)

    def extract_literals(parsed: Column) -> Column:
        literals = {name: parsed[STRING_MARK + name] for name in names}
        has_null = F.exists(F.array(*literals.values()), lambda value: value.isNull())

        def fill_explicit_nulls(keys: Column) -> Column:
            nulls = {
                name: F.when(F.array_contains(keys, name), JSON_NULL) for name in names
            }
            return F.struct(
                *(F.coalesce(literals[name], nulls[name]).alias(name) for name in names)
            )

        return F.when(
            parsed.isNotNull(),
            let_bind(F.when(has_null, F.json_object_keys(text)), fill_explicit_nulls),
        )

    return let_bind(
        let_bind(marked_text, lambda payload: json_object(payload, fields)),
        extract_literals,
    )


def json_spellings(text: Column, names: Sequence[str]) -> Column:
    """Extract the JSON literals for the given keys as a struct, or null unless the input is exactly one object.

    Strings are returned as their content prefixed with ``STRING_MARK``, other values as JSON text, and missing keys
    as null. For duplicate keys, the last value is used.
    """
    return F.coalesce(
        _extract_flat_literals(text, names), _extract_parsed_literals(text, names)
    )


def is_json_string(value: Column) -> Column:
    """Check whether a variant is a JSON string."""
    return F.schema_of_variant(value) == "STRING"
