"""Spark runtime helpers for shared scratch storage, checkpointing and size-checked collects and broadcasts."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20
MAX_CONCURRENT_ACTIONS = 8


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="siftmill-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a unique path under the shared folder."""
    return (
        output.rstrip("/")
        if output
        else f"{get_shared_folder(spark)}/siftmill-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def get_parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism."""
    return df.sparkSession.sparkContext.defaultParallelism


def shuffle_partition_count(df: DataFrame) -> int:
    """Return the shuffle partition count for compute-heavy stages, which must not be coalesced by data size."""
    return max(
        get_parallelism(df),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions across all cores before expensive per-row work.

    Large inputs already have enough partitions and are not shuffled.
    """
    parallelism = get_parallelism(df)
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows of a small DataFrame. Raise ValueError rather than truncate if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows} {description}.")
    return rows


def collect_arrow_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it exceeds ``max_rows`` or ``MAX_BROADCAST_BYTES``.

    Row sizes are estimated map-side from their JSON length. The task that sums the sizes receives a row's data only if
    it is within an equal share of the byte limit. If some rows are larger but the total fits, ``df`` is read again.
    """
    row, size = F.col("row"), F.col("size")
    struct_df = df.select(F.struct("*").cast(df.schema.toNullable()).alias("row"))
    sized_df = struct_df.withColumn("size", F.octet_length(F.to_json(row)))
    limited_df = sized_df.withColumn(
        "row", F.when(size <= MAX_BROADCAST_BYTES // (max_rows + 1), row)
    ).limit(max_rows + 1)
    # Global window over the limited rows. A non-foldable constant key avoids Spark's unpartitioned window warning.
    global_window = Window.partitionBy(F.spark_partition_id() < 0)
    within_limits = (F.count("*").over(global_window) <= max_rows) & (
        F.sum(size).over(global_window) <= MAX_BROADCAST_BYTES
    )
    table = (
        limited_df.withColumn("fits", within_limits)
        .select(F.when(F.col("fits"), row).alias("row"), "fits")
        .toArrow()
    )
    if not table["row"].null_count:
        return table.select(["row"]).flatten().rename_columns(df.columns)
    return df.toArrow() if table["fits"][0].as_py() else None


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Collect ``df`` and add a broadcast hint if it is small enough; otherwise return it unchanged for a shuffle join."""
    table = collect_arrow_if_small(df, MAX_BROADCAST_ROWS)
    if table is None:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(table, df.schema))


def create_local_df(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from a few records, embedded in the plan as a local relation. Missing fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in argument order."""
    pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
