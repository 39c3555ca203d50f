"""Input readers shared by the churn jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.operators.churn.customers import EXPORT_COLUMNS, FEATURES, prepare
from siftmill.operators.churn.registry import MODEL_NAME, PRODUCTION, ModelRegistry
from siftmill.operators.churn.requests import parse_records
from siftmill.operators.churn.scoring import ServingModel
from siftmill.runtime import shuffle_partition_count
from siftmill.sources.arff import scan_arff_files, read_arff
from siftmill.sources.tables import read_table


def model_versions(
    spark: SparkSession, data: str, registry_dir: str | None
) -> DataFrame:
    """Read the model versions table, including any updates that jobs wrote to ``registry_dir``."""
    versions = read_table(spark, data, "model_versions")
    return (
        ModelRegistry(versions, registry_dir).versions() if registry_dir else versions
    )


@dataclass(frozen=True)
class ModelSelector:
    """Selects the scoring model: the latest version of ``model_name`` in ``stage``, or the model saved at ``model_path``.

    ``registry`` is the output folder of jobs that updated the registry. If it is unset, the input table is used.
    """

    model_name: str = MODEL_NAME
    stage: str = PRODUCTION
    registry: str | None = None
    model_path: str | None = None

    def load(self, spark: SparkSession, data: str) -> ServingModel:
        if self.model_path:
            return ServingModel.from_path(spark, self.model_path.rstrip("/"))
        return ServingModel.load(
            model_versions(spark, data, self.registry), self.model_name, self.stage
        )


def read_customers(spark: SparkSession, data: str) -> DataFrame:
    """Read all subscribers with their typed features and label."""
    return prepare(read_table(spark, data, "subscribers"))


def read_labelled_customers(spark: SparkSession, data: str) -> DataFrame:
    return read_customers(spark, data).where(F.col("label").isNotNull())


def read_arff_lines(spark: SparkSession, data: str) -> DataFrame:
    """Read the data lines of all ARFF customer exports, including malformed ones."""
    return read_arff(scan_arff_files(spark, data, "dataset"), EXPORT_COLUMNS)


def posted_records(
    spark: SparkSession,
    data: str,
    endpoint: str | None = None,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Read, deduplicate and parse posted records, optionally filtered to one endpoint.

    Range partitioning co-locates a batch's records unless the batch is too large for one task. Otherwise every task
    would hold part of every batch, and partial aggregation by batch would barely reduce the shuffle size.
    """
    records = read_table(spark, data, "posted_records")
    if endpoint:
        records = records.where(F.col("endpoint") == endpoint)
    partitioned = records.repartitionByRange(
        shuffle_partition_count(records), "batch_id", "record_id"
    )
    return parse_records(partitioned.distinct(), features)
