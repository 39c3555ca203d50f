"""Versioned job outputs that are safe to rerun.

Every write goes to a new version folder and is committed only once its marker file exists. A job that
fails midway therefore leaves the last committed output in place, and a job may read the output that it
is overwriting. Nothing is ever deleted; ``superseded`` lists the folders a retention policy may expire.
Concurrent writes to the same output are not supported.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftmill.sources.files import (
    list_names,
    publish_text,
    read_state,
    read_text,
    write_json,
)

VERSION_COLUMN = "output_version"
COMMIT_MARKER = "_complete.json"
TOMBSTONE_COLUMN = "output_removed"
MAX_PENDING_VERSIONS = 32
# From this version on, a pointer file records the last version started, so writes need not list every folder.
POINTER, POINTER_FROM = "_last_begun.json", 32


@dataclass(frozen=True)
class VersionManifest:
    """Commit marker contents: the version's folder name, schema, parent versions and overwritten partitions."""

    name: str
    schema: dict
    builds_on: list[str] = field(default_factory=list)
    partitions: list[str] = field(default_factory=list)


def _version_folder_name(number: int) -> str:
    return f"{VERSION_COLUMN}={number:09d}"


class OutputTable:
    """A versioned table that is fully overwritten by each write."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        **options: str,
    ):
        self.spark = spark
        self.folder = folder
        self.file_format = file_format
        self.options = options

    def write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``rows`` as a new version and return them read back from storage."""
        return self._load(self._add_version(rows, partition_by))

    def exists(self) -> bool:
        return bool(self._versions())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been written to {self.folder}.")
        return self._combine(versions)

    def newest_folder(self) -> str:
        """Return the folder of the latest committed version."""
        return f"{self.folder}/{self._versions()[0].name}"

    def superseded(self) -> list[str]:
        """List the version folders that new readers no longer use."""
        active = {version.name for version in self._versions()}
        return [
            f"{self.folder}/{name}"
            for name in self._names()
            if name not in active and name < max(active, default="")
        ]

    def _names(self) -> list[str]:
        return [
            name
            for name in list_names(self.spark, self.folder)
            if name.startswith(VERSION_COLUMN)
        ]

    def _last_begun(self) -> int:
        pointer_version = read_state(self.spark, f"{self.folder}/{POINTER}").get(
            "number"
        )
        return pointer_version or max(
            (int(name.partition("=")[2]) for name in self._names()), default=0
        )

    def _marker(self, name: str) -> VersionManifest | None:
        text = read_text(self.spark, f"{self.folder}/{name}/{COMMIT_MARKER}")
        return VersionManifest(**json.loads(text)) if text else None

    def _versions(self) -> list[VersionManifest]:
        """Return the latest committed version and its parent versions, newest first."""
        manifests = (
            self._marker(_version_folder_name(number))
            for number in range(self._last_begun(), 0, -1)
        )
        latest = next(filter(None, manifests), None)
        return [latest, *map(self._marker, latest.builds_on)] if latest else []

    def _add_version(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        builds_on: Sequence[VersionManifest] = (),
        partitions: Sequence[str] = (),
    ) -> VersionManifest:
        number = self._last_begun() + 1
        if number >= POINTER_FROM:
            write_json(self.spark, f"{self.folder}/{POINTER}", {"number": number})
        schema = rows.schema.toNullable().jsonValue()
        version = VersionManifest(
            _version_folder_name(number),
            schema,
            [parent.name for parent in builds_on],
            list(partitions),
        )
        rows.write.save(
            f"{self.folder}/{version.name}",
            self.file_format,
            partitionBy=list(partition_by),
            **self.options,
        )
        publish_text(
            self.spark,
            f"{self.folder}/{version.name}/{COMMIT_MARKER}",
            json.dumps(asdict(version)),
        )
        return version

    def _load(self, version: VersionManifest) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        reader = (
            self.spark.read.format(self.file_format)
            .options(**self.options)
            .schema(schema)
        )
        return reader.load(f"{self.folder}/{version.name}").select(*schema.names)

    def _combine(self, versions: list[VersionManifest]) -> DataFrame:
        return self._load(versions[0])


class PartitionedTable(OutputTable):
    """A table partitioned by a non-null column, whose partitions can be overwritten individually."""

    def __init__(self, spark: SparkSession, folder: str, column: str, **options: str):
        super().__init__(spark, folder, **options)
        self.column = column

    def write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        return super().write(rows, [self.column, *partition_by])

    def replace(self, partitions: Iterable[str], rows: DataFrame) -> None:
        """Overwrite ``partitions`` with the matching ``rows``. A partition with no matching rows is dropped."""
        partitions = sorted(partitions)
        retained = [
            parent
            for parent in self._versions()
            if not parent.partitions or set(parent.partitions) - set(partitions)
        ]
        self._add_version(
            rows.where(F.col(self.column).isin(partitions)),
            [self.column],
            retained,
            partitions,
        )

    def drop(self, value: str) -> None:
        self.replace([value], self.read().limit(0))

    def _load(self, version: VersionManifest) -> DataFrame:
        # Spark reads an empty-string partition value back as null.
        return super()._load(version).fillna("", [self.column])

    def _combine(self, versions: list[VersionManifest]) -> DataFrame:
        overwritten, version_dfs = set(), []
        for version in versions:
            df = self._load(version)
            version_dfs.append(
                df.where(~F.col(self.column).isin(sorted(overwritten)))
                if overwritten
                else df
            )
            overwritten.update(version.partitions)
        return reduce(DataFrame.unionByName, version_dfs)


class UpsertTable(OutputTable):
    """A merge-on-read table stored as a base version plus deltas. An upsert writes only its own rows."""

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]):
        super().__init__(spark, folder)
        self.keys = list(keys)

    def upsert(self, rows: DataFrame, clearing: DataFrame | None = None) -> DataFrame:
        """Replace all stored rows for the keys in ``rows``, and delete those for the keys in ``clearing``.

        Upserts are idempotent, so a retried job or micro-batch creates no duplicates.
        Returns ``rows`` read back from storage.
        """
        versions = self._versions()
        if not versions:
            return self.write(rows)
        if len(versions) >= MAX_PENDING_VERSIONS:
            versions = self._compact(versions)
        delta_df = rows.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        if clearing is not None:
            tombstones_df = clearing.select(
                *self.keys, F.lit(True).alias(TOMBSTONE_COLUMN)
            )
            delta_df = delta_df.unionByName(tombstones_df, allowMissingColumns=True)
        return self._present(
            self._load(self._add_version(delta_df, builds_on=versions))
        )

    def _compact(self, versions: list[VersionManifest]) -> list[VersionManifest]:
        """Compact the deltas into one version. Rewrite the base only if that version has more rows than the base."""
        *deltas, base = versions
        versions = [self._add_version(self._latest(deltas), builds_on=[base]), base]
        if self._load(versions[0]).count() > self._load(base).count():
            return [self._add_version(self._combine(versions))]
        return versions

    def _load_all(self, deltas: list[VersionManifest]) -> DataFrame:
        schema = StructType.fromJson(deltas[0].schema).add(VERSION_COLUMN, "long")
        paths = [f"{self.folder}/{version.name}" for version in deltas]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )

    def _latest(self, deltas: list[VersionManifest]) -> DataFrame:
        """Return each key's rows and tombstones from the latest delta that contains the key."""
        rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(VERSION_COLUMN))
        )
        return (
            self._load_all(deltas)
            .withColumn(VERSION_COLUMN, rank)
            .where(F.col(VERSION_COLUMN) == 1)
            .drop(VERSION_COLUMN)
        )

    def _combine(self, versions: list[VersionManifest]) -> DataFrame:
        *deltas, base = versions
        if not deltas:
            return self._load(base)
        join_key = F.struct(*self.keys)
        changed_keys_df = self._load_all(deltas).select(join_key.alias("changed"))
        unchanged_df = self._load(base).join(
            changed_keys_df, join_key == F.col("changed"), "anti"
        )
        return unchanged_df.unionByName(self._present(self._latest(deltas)))

    @staticmethod
    def _present(delta_df: DataFrame) -> DataFrame:
        return delta_df.where(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)


def save(
    rows: DataFrame,
    folder: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the output in ``folder`` with ``rows`` and return them read back from storage."""
    return OutputTable(rows.sparkSession, folder, file_format).write(rows, partition_by)


def load(spark: SparkSession, folder: str, file_format: str = "parquet") -> DataFrame:
    """Read the latest output that ``save`` wrote to ``folder``."""
    return OutputTable(spark, folder, file_format).read()
