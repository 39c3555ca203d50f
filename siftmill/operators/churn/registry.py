"""Model registry: versions, stage transitions and the production deployment gate."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftmill.functions.columns import coalesce_array
from siftmill.operators.churn.metrics import DEFAULT_THRESHOLD
from siftmill.operators.groups import top_n_per_group, with_group_minimum
from siftmill.runtime import create_local_df
from siftmill.sources.outputs import OutputTable

MODEL_NAME = "churn_model"
UNSTAGED = "None"
PRODUCTION = "Production"
ARCHIVED = "Archived"
STAGES = (UNSTAGED, "Staging", PRODUCTION, ARCHIVED)
MIN_DEPLOYABLE_AUC = 0.8
VERSION_KEY = ["model_name", "model_version"]


def get_latest_per_stage(versions_df: DataFrame) -> DataFrame:
    """Return the highest version and the version count for each model and stage."""
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD)).alias("threshold")
    details = F.struct(
        "model_version", "run_id", "created_at", "description", threshold
    )
    return (
        versions_df.groupBy("model_name", "stage")
        .agg(F.count("*").alias("versions"), F.max(details).alias("latest"))
        .select("model_name", "stage", "versions", "latest.*")
    )


def _is_valid_request(request: Column) -> Column:
    return request.requested_at.isNotNull() & F.coalesce(
        request.stage.isin(*STAGES), F.lit(False)
    )


def _empty_requests() -> Column:
    return F.array().cast("array<struct<requested_at: timestamp, stage: string>>")


def get_rejected_requests(versions_df: DataFrame) -> DataFrame:
    """Return the stage requests that lack a timestamp or a valid stage."""
    return versions_df.select(
        *VERSION_KEY,
        F.inline(
            F.filter("stage_requests", lambda request: ~_is_valid_request(request))
        ),
    )


def apply_stage_requests(versions_df: DataFrame) -> DataFrame:
    """Set each version's stage as if its model's requests were applied in chronological order.

    Each version ends in its last requested stage, except that a model's latest promotion to Production
    archives its other Production versions. This avoids replaying the requests one by one. Adds
    ``old_stage`` and the ``accepted`` and ``rejected`` request counts.
    """
    requests = coalesce_array(F.col("stage_requests"))

    def to_sortable_request(request: Column, index: Column) -> Column:
        sortable = F.struct(
            request.requested_at.alias("at"), index, request.stage.alias("stage")
        )
        return F.when(_is_valid_request(request), sortable)

    valid_requests = F.col("own")
    promoted_at = F.array_max(
        F.filter(valid_requests, lambda request: request.stage == PRODUCTION)
    )["at"]
    latest_first = F.struct(
        -F.unix_micros(promoted_at),
        -F.col("model_version").cast("bigint"),
        "model_version",
    )
    ranked_df = with_group_minimum(
        versions_df.withColumn(
            "own", F.array_compact(F.transform(requests, to_sortable_request))
        ),
        "model_name",
        F.when(promoted_at.isNotNull(), latest_first),
        "promotion",
        "model_version",
    )
    target_stage = F.coalesce(F.array_max(valid_requests)["stage"], "stage")
    is_superseded = (target_stage == PRODUCTION) & (
        F.col("promotion.model_version") != F.col("model_version")
    )
    return ranked_df.withColumns(
        {
            "old_stage": F.col("stage"),
            "stage": F.when(is_superseded, ARCHIVED).otherwise(target_stage),
            "accepted": F.size(valid_requests),
            "rejected": F.size(requests) - F.size(valid_requests),
        }
    ).drop("own", "promotion")


def evaluate_deployment_gate(
    versions_df: DataFrame,
    validation_df: DataFrame,
    min_auc: float = MIN_DEPLOYABLE_AUC,
) -> DataFrame:
    """Compare each version that has validation metrics (run_id, n, roc_auc) to ``min_auc`` and to production."""
    metrics_df = versions_df.select(*VERSION_KEY, "stage", "run_id").join(
        validation_df, "run_id", "left"
    )
    deployed_df = top_n_per_group(
        metrics_df.where(F.col("stage") == PRODUCTION),
        ["model_name"],
        [F.desc("model_version")],
        1,
    )
    production_df = deployed_df.select(
        "model_name",
        F.col("model_version").alias("production_version"),
        F.col("roc_auc").alias("production_auc"),
    )
    auc = F.col("roc_auc")
    return (
        metrics_df.where(F.col("n").isNotNull())
        .join(production_df, "model_name", "left")
        .select(
            *VERSION_KEY,
            "stage",
            "n",
            auc,
            F.coalesce(auc > min_auc, F.lit(False)).alias("deployable"),
            "production_version",
            "production_auc",
            (auc > F.col("production_auc")).alias("beats_production"),
        )
    )


class ModelRegistry:
    """A writable copy of a read-only table of model versions.

    Models trained by this project are registered with their ``artifact``, the folder they were saved to.
    The copy tracks processed requests, so versions and requests added to the source later are
    picked up without any being applied twice.
    """

    def __init__(self, source: DataFrame, folder: str):
        self.source = source.withColumns(
            {
                "handled": _empty_requests(),
                "artifact": F.lit(None).cast("string"),
                "deleted": F.lit(False),
            }
        )
        self.copy = OutputTable(source.sparkSession, f"{folder}/registry")

    def versions(self) -> DataFrame:
        """Return all non-deleted versions with their current stage and pending ``stage_requests``."""
        return self._entries().where(~F.col("deleted"))

    def promote(
        self,
        model_name: str = MODEL_NAME,
        version: int | None = None,
        stage: str | None = None,
    ) -> DataFrame:
        """Apply all pending requests, then transition ``version`` to ``stage`` if they are given."""
        versions_df = self.versions()
        requests = coalesce_array(F.col("stage_requests"))
        if version is not None or stage is not None:
            if stage not in STAGES:
                raise ValueError(f"Name one of the stages {list(STAGES)}.")
            request = F.struct(
                F.current_timestamp().alias("requested_at"), F.lit(stage).alias("stage")
            )
            updated_requests = F.when(
                self._find(model_name, version), F.array_append(requests, request)
            )
            versions_df = versions_df.withColumn(
                "stage_requests", updated_requests.otherwise(requests)
            )
        handled = F.concat(coalesce_array(F.col("handled")), requests)
        updated_df = apply_stage_requests(versions_df).withColumns(
            {"handled": handled, "stage_requests": _empty_requests()}
        )
        return self._write(updated_df)

    def deploy(self, model_name: str, version: int) -> None:
        """Move a version to Production and archive the model's other Production versions. Requests stay pending."""
        is_production = (F.col("model_name") == model_name) & (
            F.col("stage") == PRODUCTION
        )
        stage = (
            F.when(self._find(model_name, version), PRODUCTION)
            .when(is_production, ARCHIVED)
            .otherwise(F.col("stage"))
        )
        self._write(self.versions().withColumn("stage", stage))

    def delete(self, model_name: str, version: int) -> None:
        """Soft-delete a version. Its version number is never reused and its files are kept."""
        self._write(
            self.versions().withColumn("deleted", self._find(model_name, version))
        )

    def register(
        self,
        model_name: str,
        run_id: str,
        artifact: str,
        threshold: float,
        created_at: datetime,
    ) -> int:
        """Register a saved model as the next version, unstaged, and return its version number."""
        entries_df = self._entries()
        max_version = (
            entries_df.where(F.col("model_name") == model_name)
            .agg(F.max("model_version"))
            .first()[0]
        )
        record = {
            "run_id": run_id,
            "model_name": model_name,
            "model_version": (max_version or 0) + 1,
            "stage": UNSTAGED,
            "created_at": created_at,
            "threshold": threshold,
            "artifact": artifact,
            "deleted": False,
        }
        new_entry_df = create_local_df(
            entries_df.sparkSession, [record], entries_df.schema.toNullable().toDDL()
        )
        self.copy.write(entries_df.unionByName(new_entry_df))
        return record["model_version"]

    def _entries(self) -> DataFrame:
        if not self.copy.exists():
            return self.source
        stored_df = self.copy.read().select(*self.source.columns)
        handled = coalesce_array(F.col("handled"))
        pending = F.filter(
            "stage_requests",
            lambda request: ~F.exists(handled, lambda x: x.eqNullSafe(request)),
        )
        return (
            stored_df.drop("stage_requests")
            .join(self.source.select("run_id", "stage_requests"), "run_id", "left")
            .withColumn("stage_requests", pending)
            .unionByName(self.source.join(stored_df, "run_id", "anti"))
        )

    def _write(self, versions_df: DataFrame) -> DataFrame:
        entries_df = versions_df.unionByName(
            self._entries().where("deleted"), allowMissingColumns=True
        )
        return self.copy.write(entries_df).where(~F.col("deleted"))

    def _find(self, model_name: str, version: int | None) -> Column:
        is_match = (F.col("model_name") == model_name) & (
            F.col("model_version") == version
        )
        if self.versions().where(is_match).isEmpty():
            raise ValueError(f"{model_name} has no version {version}.")
        return is_match
