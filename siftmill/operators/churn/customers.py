"""Customer feature schema, allowed values and validation rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftmill.functions.columns import finite_or_null, case_when, parse_number
from siftmill.runtime import create_local_df

NUMERIC_FEATURES = ("senior_citizen", "tenure", "monthly_charges", "total_charges")

# Categorical features in column order, with their known values.
YES_NO = ("Yes", "No")
INTERNET_ADD_ON_LEVELS = ("Yes", "No", "No internet service")
CATEGORY_LEVELS = {
    "gender": ("Male", "Female"),
    "partner": YES_NO,
    "dependents": YES_NO,
    "phone_service": YES_NO,
    "multiple_lines": ("Yes", "No", "No phone service"),
    "internet_service": ("DSL", "Fiber optic", "No"),
    "online_security": INTERNET_ADD_ON_LEVELS,
    "online_backup": INTERNET_ADD_ON_LEVELS,
    "device_protection": INTERNET_ADD_ON_LEVELS,
    "tech_support": INTERNET_ADD_ON_LEVELS,
    "streaming_tv": INTERNET_ADD_ON_LEVELS,
    "streaming_movies": INTERNET_ADD_ON_LEVELS,
    "contract": ("Month-to-month", "One year", "Two year"),
    "paperless_billing": YES_NO,
    "payment_method": (
        "Electronic check",
        "Mailed check",
        "Bank transfer (automatic)",
        "Credit card (automatic)",
    ),
}
CATEGORICAL_FEATURES = tuple(CATEGORY_LEVELS)
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Schema of the raw export, in which total_charges is still a string.
EXPORT_COLUMNS = {
    "customer_id": "string",
    **dict.fromkeys(NUMERIC_FEATURES, "double"),
    "total_charges": "string",
    **dict.fromkeys(CATEGORICAL_FEATURES, "string"),
    "churn": "string",
}
RANGE_CHECKED_FEATURES = ("tenure", "monthly_charges", "total_charges")


def prepare(raw_df: DataFrame) -> DataFrame:
    """Cast the features of a raw export and add ``label``: 1 for churn 'Yes', 0 for 'No', otherwise null.

    Unparseable or non-finite numeric values become null, and missing feature columns are added as nulls.
    """
    dtypes = dict(raw_df.dtypes)

    def column_or_null(name: str) -> Column:
        return F.col(name) if name in dtypes else F.lit(None).cast("string")

    def to_numeric(name: str) -> Column:
        return (
            parse_number(column_or_null(name))
            if dtypes.get(name, "string") == "string"
            else finite_or_null(column_or_null(name))
        )

    return raw_df.withColumns(
        {
            **{name: to_numeric(name) for name in NUMERIC_FEATURES},
            **{
                name: column_or_null(name)
                for name in CATEGORICAL_FEATURES
                if name not in dtypes
            },
            "label": case_when(
                [
                    (column_or_null("churn") == "Yes", 1),
                    (column_or_null("churn") == "No", 0),
                ]
            ),
        }
    )


def breaks_rule(feature: str) -> Column:
    """Return whether a prepared feature is outside its allowed range or values, or null if the value is null.

    ``payment_method`` accepts any value.
    """
    value = F.col(feature)
    if feature == "payment_method":
        return F.lit(False)
    if feature in RANGE_CHECKED_FEATURES:
        return value <= 0 if feature == "monthly_charges" else value < 0
    return ~value.isin(*CATEGORY_LEVELS.get(feature, (0, 1)))


def get_issue_name(feature: str) -> str:
    """Return the issue name reported when this feature fails validation."""
    return "invalid_range" if feature in RANGE_CHECKED_FEATURES else "invalid_category"


def find_rule_violations(raw_df: DataFrame) -> DataFrame:
    """Return one (row_id, feature, issue, bad_text, bad_number) row per value that fails validation.

    Each missing feature column is reported once as 'missing_column', with a null row_id.
    """

    def build_violation(feature: str) -> Column:
        bad_text, bad_number = (
            (F.lit(None), F.col(feature))
            if feature in NUMERIC_FEATURES
            else (F.col(feature), F.lit(None))
        )
        violation = F.struct(
            F.lit(feature).alias("feature"),
            F.lit(get_issue_name(feature)).alias("issue"),
            bad_text.cast("string").alias("bad_text"),
            bad_number.cast("double").alias("bad_number"),
        )
        return F.when(breaks_rule(feature), violation)

    check_results = prepare(raw_df).select(
        "row_id", F.inline(F.array(*map(build_violation, FEATURES)))
    )
    violations = check_results.where(F.col("feature").isNotNull())
    missing_columns = [
        {"feature": name, "issue": "missing_column"}
        for name in FEATURES
        if name not in raw_df.columns
    ]
    return violations.unionByName(
        create_local_df(
            raw_df.sparkSession, missing_columns, "feature string, issue string"
        ),
        allowMissingColumns=True,
    )
