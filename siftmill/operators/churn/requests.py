"""Parsing, validation and feature schema alignment for customer records posted to the service as JSON."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftmill.functions.columns import (
    typed_literal,
    count_true,
    case_when,
    evaluate_once,
)
from siftmill.functions.json_values import JSON_NULL, STRING_MARK, json_spellings
from siftmill.operators.churn.customers import (
    FEATURES,
    CATEGORY_LEVELS,
    NUMERIC_FEATURES,
    breaks_rule,
    get_issue_name,
)

PREDICT, DRIFT = "/predict", "/drift"
MAX_CHARGE_RATIO = 1.2
MAX_MISSING_FEATURES = 5


def parse_records(
    requests_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Parse each request body into typed feature columns and ``fields``, its raw values from ``json_spellings``.

    ``fields`` is null if the body is not a JSON object. A feature is null unless its key holds a value
    of the expected JSON type.
    """

    def parse_feature(name: str) -> Column:
        raw_value = F.col(f"fields.{name}")
        if name in NUMERIC_FEATURES:
            return raw_value.try_cast("double")
        return F.when(raw_value.startswith(STRING_MARK), F.substr(raw_value, F.lit(2)))

    parsed_df = requests_df.withColumn(
        "fields", evaluate_once(json_spellings(F.col("body"), features))
    )
    return parsed_df.withColumns({name: parse_feature(name) for name in features})


def _has_value(feature: str) -> Column:
    """Check that the feature's key is present in a parsed record and is not JSON null."""
    return F.coalesce(F.col(f"fields.{feature}") != JSON_NULL, F.lit(False))


def is_json_object() -> Column:
    """Check whether a parsed record's body was a JSON object."""
    return F.col("fields").isNotNull()


def redact_raw_values(records_df: DataFrame) -> DataFrame:
    """Redact parsed records for storage: reduce ``fields`` to presence flags and keep ``body`` only if malformed."""
    presence_flags = (
        F.when(F.col(f"fields.{name}").isNotNull(), True).alias(name)
        for name in FEATURES
    )
    return records_df.withColumns(
        {
            "readable": is_json_object(),
            "fields": F.when(is_json_object(), F.struct(*presence_flags)),
            "body": F.when(~is_json_object(), F.col("body")),
        }
    )


def _validation_error(feature: str) -> Column:
    value = F.col(feature)
    is_wrong_type = (
        value.isNull() | (value != F.rint(value))
        if feature == "tenure"
        else value.isNull()
    )
    is_invalid = (
        ~value.isin(*CATEGORY_LEVELS[feature])
        if feature in CATEGORY_LEVELS
        else breaks_rule(feature)
    )
    rules = [
        (~_has_value(feature), "missing"),
        (is_wrong_type, "type"),
        (is_invalid, "value"),
    ]
    if feature == "total_charges":
        inputs_valid = (
            _validation_error("tenure").isNull()
            & _validation_error("monthly_charges").isNull()
        )
        rules.append(
            (
                inputs_valid
                & (
                    value
                    > F.col("tenure") * F.col("monthly_charges") * MAX_CHARGE_RATIO
                ),
                "too_high",
            )
        )
    return case_when((condition, f"{feature}:{code}") for condition, code in rules)


def validate(records_df: DataFrame) -> DataFrame:
    """Validate parsed requests against the strict schema, adding ``reasons`` ('feature:code' errors) and ``valid``."""
    errors = F.array_join(
        F.array_compact(F.array(*map(_validation_error, sorted(FEATURES)))), ","
    )
    reasons = F.when(is_json_object(), errors).otherwise("body:malformed")
    return records_df.withColumn("reasons", evaluate_once(reasons)).withColumn(
        "valid", F.col("reasons") == ""
    )


def with_key_checks(records_df: DataFrame) -> DataFrame:
    """Add the ``missing`` and ``extra`` keys of each parsed body, and whether its features are ``reordered``."""
    expected = typed_literal(FEATURES, "array<string>")
    keys = F.col("keys")
    missing = F.array_except(expected, keys)
    return records_df.withColumn("keys", F.json_object_keys("body")).withColumns(
        {
            "missing": F.sort_array(missing),
            "extra": F.sort_array(F.array_except(keys, expected)),
            "reordered": F.concat(F.array_intersect(keys, expected), missing)
            != expected,
        }
    )


def align(records_df: DataFrame) -> DataFrame:
    """Align well-formed records to the model's feature schema and report the adjustments made to each."""
    missing = F.array_join("missing", ",")
    extra = F.array_join("extra", ",")
    is_degraded = F.size("missing") > MAX_MISSING_FEATURES
    warning_rules = [
        (
            F.size("missing") > 0,
            F.concat(F.lit("Missing features are left null: "), missing),
        ),
        (
            F.size("extra") > 0,
            F.concat(
                F.lit("Unexpected fields are dropped: "),
                F.regexp_replace(extra, r"\R", " "),
            ),
        ),
        (F.col("reordered"), F.lit("The features were put into the expected order.")),
        (
            is_degraded,
            F.lit(
                f"Over {MAX_MISSING_FEATURES} features are missing, so a prediction may be poor."
            ),
        ),
    ]
    return with_key_checks(records_df.where(is_json_object())).select(
        "record_id",
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        "reordered",
        is_degraded.alias("degraded"),
        sum(condition.cast("int") for condition, _ in warning_rules).alias(
            "warning_count"
        ),
        F.concat_ws(
            "\n", *(F.when(condition, message) for condition, message in warning_rules)
        ).alias("warnings"),
        *FEATURES,
    )


def count_issues(records_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count and fraction of parsed records affected by each issue type, per group."""

    def has_violation(issue: str) -> Column:
        return (
            count_true(
                breaks_rule(name) for name in FEATURES if get_issue_name(name) == issue
            )
            > 0
        )

    issues = {
        "missing_columns": F.size("missing") > 0,
        "extra_columns": F.size("extra") > 0,
        "reordered_columns": F.col("reordered"),
        "missing_value": count_true(
            F.col(f"fields.{name}") == JSON_NULL for name in FEATURES
        )
        > 0,
        "wrong_type": count_true(F.isnull(name) & _has_value(name) for name in FEATURES)
        > 0,
        "invalid_range": has_violation("invalid_range"),
        "invalid_category": has_violation("invalid_category"),
    }
    flags = {
        "malformed": ~is_json_object(),
        **{name: is_json_object() & condition for name, condition in issues.items()},
    }
    return (
        with_key_checks(records_df)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("total"),
            *(F.count_if(flag).alias(name) for name, flag in flags.items()),
        )
        .unpivot([*keys, "total"], list(flags), "issue", "records")
        .where(F.col("records") > 0)
        .select(
            *keys,
            "issue",
            "records",
            (F.col("records") / F.col("total")).alias("share"),
        )
    )
