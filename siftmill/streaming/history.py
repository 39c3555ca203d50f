"""Streaming state stored in files partitioned by event day instead of in the executors' state store.

A micro-batch reads only the day partitions its rows belong to, so late data is never dropped and state never has to
expire. Within those partitions, segments are pruned by min/max range, and rows are prefiltered with a Bloom filter of
the batch's keys. Shuffle volume therefore scales with the batch size, regardless of the partition size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftmill.functions.clock import utc_day
from siftmill.functions.columns import typed_literal
from siftmill.operators.groups import add_up, apply_bloom_filter
from siftmill.runtime import collect_bounded, materialize
from siftmill.sources.files import exists, list_names, read_state, write_json
from siftmill.sources.outputs import OutputTable

DAY = "event_day"
SEGMENT = "log_segment"
BATCH = "micro_batch"
POSITION = "log_position"
MAX_DAYS_PER_BATCH = 100_000
BATCHES_PER_SEGMENT = 64
MIN_FILES_TO_MERGE = 8

TransformFn = Callable[[DataFrame], DataFrame]
# Merges rows into a single row per key.
MergeFn = Callable[[DataFrame, list[str]], DataFrame]


class DailyLog:
    """Append-only log partitioned by the date ``day``. ``keys`` must determine both ``day`` and ``position``.

    A replayed batch appends its rows again. Reads return only rows from earlier batches, so a replay sees the same
    state as the original attempt.

    Consecutive batches share a segment within each day. Once a segment is closed, its small files are compacted with
    the ``thin`` transform applied, and reads use the compacted copy: at four batches a minute, this reduces a day
    from 5,760 files to about 150. The segment's min/max positions are stored alongside it. Positions are integers
    that should increase over time.
    """

    def __init__(
        self,
        folder: str,
        keys: Sequence[str],
        day: Column,
        position: Column,
        thin: TransformFn = lambda rows: rows,
    ):
        self.folder = folder
        self.keys = list(keys)
        self.thin = thin
        self.day = F.unix_date(day).alias(DAY)
        self.position = position.cast("bigint")
        self._closed: dict[str, dict] = {}

    def append(self, rows: DataFrame, batch_no: int) -> None:
        batch_cols = (
            F.lit(batch_no // BATCHES_PER_SEGMENT).alias(SEGMENT),
            F.lit(batch_no).cast("bigint").alias(BATCH),
        )
        log_df = rows.select("*", self.day, self.position.alias(POSITION), *batch_cols)
        log_df.hint("rebalance", DAY).write.partitionBy(DAY, SEGMENT).parquet(
            self.folder, mode="append"
        )

    def earlier(
        self, rows: DataFrame, batch_no: int, like: DataFrame | None = None
    ) -> DataFrame | None:
        """Return records from earlier batches matching the keys of ``rows``, or None if no file can contain a match.

        The result may include Bloom filter false positives. It has the ``BATCH`` column and the columns of ``like``,
        which defaults to ``rows``. Note that ``rows`` is evaluated several times.
        """
        spark = rows.sparkSession
        if not exists(spark, self.folder):
            return None
        schema = (
            (rows if like is None else like)
            .schema.toNullable()
            .add(BATCH, "long")
            .add(POSITION, "long")
        )
        ranges_df = rows.groupBy(self.day).agg(
            F.min(self.position).alias("low"), F.max(self.position).alias("high")
        )
        day_ranges = collect_bounded(
            ranges_df, MAX_DAYS_PER_BATCH, "days in a micro-batch"
        )
        paths = (
            f"{DAY}={day}/{name}"
            for day, *_ in day_ranges
            for name in list_names(spark, f"{self.folder}/{DAY}={day}")
        )
        folders = self._reached(
            rows,
            [
                self._locate(spark, path, schema, batch_no)
                for path in paths
                if SEGMENT in path
            ],
        )
        if not folders:
            return None
        in_range = F.col(POSITION).between(
            min(row.low for row in day_ranges), max(row.high for row in day_ranges)
        )
        history_df = (
            spark.read.schema(schema)
            .parquet(*folders)
            .where((F.col(BATCH) < batch_no) & in_range)
        )
        return apply_bloom_filter(history_df, rows, self.keys).drop(POSITION)

    def _reached(self, rows: DataFrame, segments: list[dict]) -> list[str]:
        """Return the folders of segments that have no position range yet or whose range contains an input row."""
        folders = [segment["folder"] for segment in segments if "low" not in segment]
        if compacted_segments := [segment for segment in segments if "low" in segment]:
            ranges = typed_literal(
                compacted_segments,
                "array<struct<folder string, low bigint, high bigint>>",
            )
            matching_folders = F.filter(
                ranges, lambda segment: self.position.between(segment.low, segment.high)
            )["folder"]
            folder_rows = collect_bounded(
                rows.select(F.explode(matching_folders)).distinct(),
                len(compacted_segments),
                "segments",
            )
            folders += [folder for (folder,) in folder_rows]
        return folders

    def _locate(
        self, spark: SparkSession, segment: str, schema: StructType, batch_no: int
    ) -> dict:
        """Return the ``folder`` to read a segment from, plus its ``low`` and ``high`` positions if compacted."""
        if int(segment.rpartition("=")[2]) >= batch_no // BATCHES_PER_SEGMENT:
            return {"folder": f"{self.folder}/{segment}"}
        if segment not in self._closed:
            self._closed[segment] = self._close(spark, segment, schema)
        return self._closed[segment]

    def _close(self, spark: SparkSession, segment: str, schema: StructType) -> dict:
        source_path = f"{self.folder}/{segment}"
        compacted_table = OutputTable(spark, f"{self.folder}_merged/{segment}")
        range_path = f"{compacted_table.folder}/range.json"
        if not (position_range := read_state(spark, range_path)):
            if (
                sum(
                    name.endswith(".parquet") for name in list_names(spark, source_path)
                )
                < MIN_FILES_TO_MERGE
            ):
                return {"folder": source_path}
            segment_df = self.thin(spark.read.schema(schema).parquet(source_path))
            compacted_df = compacted_table.write(
                segment_df.hint("rebalance").sortWithinPartitions(POSITION)
            )
            position_range = (
                compacted_df.agg(
                    F.min(POSITION).alias("low"), F.max(POSITION).alias("high")
                )
                .first()
                .asDict()
            )
            write_json(spark, range_path, position_range)
        return {"folder": compacted_table.newest_folder(), **position_range}


class StreamDeduplicator:
    """Deduplicates rows across batches by an integer ``key``. Duplicates must share their event ``time`` and day."""

    def __init__(self, folder: str, key: str, time: str):
        self.key, self.time = key, time
        self.seen = DailyLog(f"{folder}/seen", [key], utc_day(F.col(time)), F.col(key))

    def among(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        """Return the distinct rows whose key did not appear in an earlier batch."""
        distinct_df = materialize(batch_df.distinct())
        seen_df = self.seen.earlier(distinct_df, batch_no, distinct_df.select(self.key))
        return (
            distinct_df
            if seen_df is None
            else materialize(distinct_df.join(seen_df, self.key, "anti"))
        )

    def remember(self, new_df: DataFrame, batch_no: int) -> None:
        self.seen.append(new_df.select(self.key, self.time), batch_no)


class RunningAggregates:
    """Maintains running aggregates by ``keys`` across batches. ``time`` is the timestamp associated with each key.

    Each batch appends the updated totals for its keys, so later batches need only the latest row per key.
    """

    def __init__(
        self, folder: str, keys: Sequence[str], time: Column, merge: MergeFn = add_up
    ):
        self.keys, self.merge = list(keys), merge
        self.log = DailyLog(
            f"{folder}/totals", keys, utc_day(time), F.unix_seconds(time), self._latest
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        value_struct = F.struct(
            *(name for name in rows.columns if name not in self.keys)
        )
        return (
            rows.groupBy(*self.keys)
            .agg(F.max_by(value_struct, BATCH).alias("latest"))
            .select(*self.keys, "latest.*")
        )

    def add(self, part: DataFrame, batch_no: int) -> DataFrame:
        """Merge a batch's partial aggregates (one row per key) and return the updated totals for those keys."""
        totals_df = materialize(part)
        join_key = F.struct(*self.keys)
        if (history_df := self.log.earlier(totals_df, batch_no)) is not None:
            previous_df = self._latest(history_df).join(
                totals_df.select(join_key.alias("own")),
                join_key == F.col("own"),
                "semi",
            )
            merged_df = self.merge(
                previous_df.drop(BATCH).unionByName(totals_df), self.keys
            )
            totals_df = materialize(merged_df.to(part.schema.toNullable()))
        self.log.append(totals_df, batch_no)
        return totals_df
