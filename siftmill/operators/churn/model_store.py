"""File-based model store with one version per training run and a 'latest' alias for the newest."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from siftmill.operators.churn.models import ChurnModel
from siftmill.sources.checksums import MANIFEST_SUFFIX
from siftmill.sources.files import read_json, write_json

LATEST_ALIAS = "latest"


class ModelStore:
    """Stores immutable model versions. The 'latest' alias is a separate manifest that points to one of them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = f"{folder}/models"

    def path(self, run_id: str) -> str:
        return f"{self.folder}/{run_id}"

    def manifest(self, run_id: str = LATEST_ALIAS) -> dict:
        return read_json(self.spark, self.path(run_id) + MANIFEST_SUFFIX)

    def save(self, model: ChurnModel) -> str:
        """Save a new version, point 'latest' to it and return its run ID."""
        run_id = f"{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
        model.save(self.spark, self.path(run_id))
        write_json(
            self.spark, self.path(LATEST_ALIAS) + MANIFEST_SUFFIX, self.manifest(run_id)
        )
        return run_id

    def note_threshold(self, run_id: str, threshold: float) -> None:
        """Record a version's tuned decision threshold in its manifest."""
        write_json(
            self.spark,
            self.path(run_id) + MANIFEST_SUFFIX,
            self.manifest(run_id) | {"threshold": threshold},
        )

    def load(self, run_id: str = LATEST_ALIAS) -> ChurnModel:
        """Load a version (the latest by default) after verifying it against its manifest."""
        return ChurnModel.load(
            self.spark,
            self.path(self.manifest()["file"] if run_id == LATEST_ALIAS else run_id),
        )
