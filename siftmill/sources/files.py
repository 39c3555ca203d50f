"""File scans and I/O for small text files, such as job state and reports, on any file system Spark supports."""

import json
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from siftmill.functions.selection import group_indices_by_value
from siftmill.runtime import materialize, get_parallelism, create_local_df

BYTES_PER_TASK = 128 << 20
BYTES_PER_BATCH = 16 << 20
ENTRIES_PER_BATCH = 10_000
LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str | Iterable[str]) -> None:
    """Write a string or an iterable of string chunks to ``path``, overwriting any existing file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        for chunk in [text] if isinstance(text, str) else text:
            stream.write(chunk.encode())
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    fs, hadoop_path = _locate(spark, temp_path)
    if not fs.rename(hadoop_path, _locate(spark, path)[1]):
        raise OSError(f"Could not publish {path}.")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: dict) -> None:
    write_text(spark, path, json.dumps(value, indent=2, default=str))


def read_json(spark: SparkSession, path: str) -> dict:
    text = read_text(spark, path)
    if text is None:
        raise FileNotFoundError(path)
    return json.loads(text)


def read_state(spark: SparkSession, path: str) -> dict:
    """Read a job's state file. Return an empty dict, meaning no completed work, if it is missing or unreadable."""
    try:
        state = read_json(spark, path)
    except (FileNotFoundError, ValueError, Py4JJavaError):
        return {}
    return state if isinstance(state, dict) else {}


def to_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Convert a folder path to a fully qualified URI for Arrow's file systems."""
    fs, hadoop_path = _locate(spark, folder)
    return re.sub(
        "^s3[an]:", "s3:", fs.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def list_files(
    spark: SparkSession,
    uri: str,
    top_folder: str = "",
    skip_folder: Column | bool = False,
) -> DataFrame:
    """Recursively list the files under ``top_folder`` as (file_path, size, modified_at), without opening them.

    Paths are relative to ``uri``. Tasks list folders breadth-first, pruning those whose ``file_path`` satisfies
    ``skip_folder``. They use Arrow's file systems because Spark's own scans skip empty files and names that start with
    '_' or '.'. A file system that Arrow does not support raises an error rather than returning a partial result.
    """

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        entries = (
            (
                posixpath.join(folder, file_info.base_name),
                not file_info.is_file,
                file_info.size,
                file_info.mtime,
            )
            for batch in batches
            for folder in batch["file_path"].to_pylist()
            for file_info in fs.get_file_info(
                FileSelector(posixpath.join(root, folder))
            )
            if file_info.type in (FileType.File, FileType.Directory)
        )
        for entry_batch in batched(entries, ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_arrays(
                list(zip(*entry_batch, strict=True)), schema=LISTING_SCHEMA
            )

    folders = create_local_df(spark, [{"file_path": top_folder}], "file_path string")
    folder_count = 1
    listings = []
    while folder_count:
        partitioned_folders = folders.repartition(
            min(folder_count, get_parallelism(folders)), "file_path"
        )
        listings.append(
            materialize(
                partitioned_folders.mapInArrow(
                    list_folders, from_arrow_schema(LISTING_SCHEMA)
                )
            )
        )
        folders = listings[-1].where(F.col("is_folder") & ~F.lit(skip_folder))
        folder_count = folders.count()
    return (
        reduce(DataFrame.union, listings).where(~F.col("is_folder")).drop("is_folder")
    )


def with_contents(files: DataFrame, uri: str) -> DataFrame:
    """Add a binary ``content`` column to rows from ``list_files``, reading only the files in those rows."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)

        def read_bytes(path: str) -> bytes:
            with fs.open_input_stream(
                posixpath.join(root, path), compression=None
            ) as stream:
                return stream.readall()

        for batch in batches:
            for row_indices in group_indices_by_value(
                batch["size"].to_numpy().cumsum() // BYTES_PER_BATCH
            ).values():
                sub_batch = batch.take(row_indices)
                yield sub_batch.append_column(
                    "content",
                    pa.array(
                        map(read_bytes, sub_batch["file_path"].to_pylist()), pa.binary()
                    ),
                )

    num_partitions = max(
        get_parallelism(files),
        (files.agg(F.sum("size")).first()[0] or 0) // BYTES_PER_TASK,
    )
    return files.repartition(num_partitions, "file_path").mapInArrow(
        read_batches, files.schema.toNullable().add("content", "binary")
    )


def scan_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a Spark output folder as (file_path, content, modified_at), excluding marker and checksum files."""
    fs, hadoop_path = _locate(spark, folder)
    root = fs.makeQualified(hadoop_path).toUri().getPath().rstrip("/")
    path = F.regexp_replace("path", r"^[^/]*:(?://[^/]*)?", "")
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(
            F.substr(path, F.lit(len(root) + 2)).alias("file_path"),
            "content",
            F.col("modificationTime").alias("modified_at"),
        )
    )
