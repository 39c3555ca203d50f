"""General-purpose column expressions: safe arithmetic, CASE WHEN chains and single evaluation."""

import json
import re
from collections.abc import Callable, Iterable
from itertools import batched

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
# Parquet pushdown checks pages against each value of an IN list up to this size; longer lists use only min/max.
VALUES_PER_LIST, MAX_SEPARATE_VALUES = 10, 200


def finite_or_null(number: Column) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    value = number.cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is malformed or not finite."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def tie_key(score: Column) -> Column:
    """Quantize a score to units of 1e-9, giving a sort key in which floating-point error does not break ties."""
    return F.rint(score * 1e9)


def case_when(
    branches: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    (condition, value), *rest = branches
    case_expr = F.when(condition, value)
    for condition, value in rest:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true.

    Using a higher-order function keeps a long condition list out of the whole-stage codegen method,
    which the JVM will not JIT-compile once it exceeds 8,000 bytes.
    """
    return F.size(F.filter(F.array(*conditions), lambda condition: condition))


def total(numbers: Column, initial_value: Column | float = 0.0) -> Column:
    """Sum the elements of an array."""
    return F.aggregate(numbers, F.lit(initial_value), lambda acc, x: acc + x)


def coalesce_array(items: Column) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(items, F.array())


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a single literal of the given type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result instead of recomputing it."""
    return F.explode(F.array(value))


def sql_literal(value: str | int) -> str:
    """Format a string or integer as a SQL literal. Strings with special characters are hex-encoded."""
    if not isinstance(value, str):
        return f"{value:d}"
    return (
        f"'{value}'"
        if re.fullmatch(r"[\w .-]*", value)
        else f"CAST(X'{value.encode().hex()}' AS STRING)"
    )


def isin_with_pushdown(col_name: str, values: Iterable[str | int]) -> Column:
    """Build an IN predicate that allows Parquet page skipping when the table is sorted by the column."""
    literals = [sql_literal(value) for value in sorted(values)]
    batch_size = (
        VALUES_PER_LIST if len(literals) <= MAX_SEPARATE_VALUES else len(literals)
    )
    predicates = [
        f"{col_name} IN ({', '.join(batch)})" for batch in batched(literals, batch_size)
    ] or ["false"]
    while len(predicates) > 1:
        predicates = [f"({' OR '.join(pair)})" for pair in batched(predicates, 2)]
    return F.expr(predicates[0])
