"""Jobs that load, validate, split and encode customer data."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.functions.clock import utc_day
from siftmill.operators.churn import requests
from siftmill.operators.churn.customers import (
    FEATURES,
    NUMERIC_FEATURES,
    find_rule_violations,
)
from siftmill.operators.churn.encoding import fit_encoder
from siftmill.operators.churn.splitting import SEED, split
from siftmill.plans.churn.inputs import (
    read_arff_lines,
    read_customers,
    read_labelled_customers,
    posted_records,
)
from siftmill.runtime import resolve_output_folder
from siftmill.sources.files import write_json
from siftmill.sources.outputs import save
from siftmill.sources.tables import read_table


def load_arff_files(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Load ARFF customer exports into one typed table, parsing each file according to its own header.

    Valid rows are written to the status=ok partition. Malformed lines are quarantined in the same table with their raw text.
    """
    output_dir = resolve_output_folder(spark, output)
    return save(
        read_arff_lines(spark, data), f"{output_dir}/arff_rows", partition_by=["status"]
    ).drop("bad_line")


def prepare_subscribers(spark: SparkSession, data: str) -> DataFrame:
    """Convert the raw customer export into typed features and a 0/1 label."""
    return read_customers(spark, data).select("row_id", *FEATURES, "label")


def split_stratified(
    spark: SparkSession, data: str, *, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Split labelled customers 60/20/20 into train, validation and test sets, stratified by label."""
    splits = split(read_customers(spark, data), seed).select(
        "row_id", *FEATURES, "label", "fold", "split_name"
    )
    saved = save(
        splits,
        f"{resolve_output_folder(spark, output)}/splits",
        partition_by=["split_name"],
    )
    return saved.select("row_id", "label", "split_name")


def encode_features(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Fit imputation, scaling and one-hot encoding on labelled customers, save the encoder and apply it to all customers."""
    encoder = fit_encoder(read_labelled_customers(spark, data))
    write_json(
        spark, f"{resolve_output_folder(spark, output)}/encoder.json", asdict(encoder)
    )
    return encoder.encode(read_customers(spark, data)).select(
        "row_id",
        *(F.col("numbers")[i].alias(name) for i, name in enumerate(NUMERIC_FEATURES)),
        F.array_join(F.array_remove("slots", -1).cast("array<string>"), ",").alias(
            "active_slots"
        ),
        F.lit(encoder.width).alias("width"),
    )


def validate_subscribers(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """List every customer value that violates a validation rule, and save the counts per feature and issue."""
    output_dir = resolve_output_folder(spark, output)
    violations = save(
        find_rule_violations(read_table(spark, data, "subscribers")),
        f"{output_dir}/rule_failures",
    )
    save(
        violations.groupBy("feature", "issue").count(),
        f"{output_dir}/rule_failure_counts",
        "json",
    )
    return violations


def validate_requests(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Validate prediction requests against the strict schema and report all rejection reasons.

    Valid requests are written as typed rows to the valid=true partition, and invalid ones with their raw body to valid=false.
    """
    validated = requests.validate(posted_records(spark, data, requests.PREDICT)).select(
        "record_id",
        "valid",
        "reasons",
        *FEATURES,
        F.when(~F.col("valid"), F.col("body")).alias("body"),
    )
    saved = save(
        validated,
        f"{resolve_output_folder(spark, output)}/checked_requests",
        partition_by=["valid"],
    )
    return saved.select("record_id", "valid", "reasons")


def align_records(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Save posted records in the model's feature order, and report missing, extra and reordered fields."""
    aligned = requests.align(posted_records(spark, data))
    return save(
        aligned, f"{resolve_output_folder(spark, output)}/aligned_records"
    ).drop(*FEATURES)


def data_quality_counts(spark: SparkSession, data: str) -> DataFrame:
    """Count malformed bodies, schema mismatches and invalid values in posted records per day and endpoint."""
    records = posted_records(spark, data).withColumn("day", utc_day(F.col("posted_at")))
    return requests.count_issues(records, ["day", "endpoint"])
