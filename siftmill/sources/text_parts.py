"""Read arbitrarily large text files that start with a header as independently parsable splits."""

import io
import posixpath
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftmill.runtime import materialize, get_parallelism
from siftmill.sources.files import BYTES_PER_TASK, to_arrow_uri, list_files

PART_BYTES = 16 << 20


def _read_parts(
    batches: Iterator[pa.RecordBatch], uri: str, last_header_line: re.Pattern, size: int
) -> Iterator[tuple[dict, bytes, bytes]]:
    """Yield each row with its file's header and the data lines that start within ``size`` bytes after its offset."""
    filesystem, root = FileSystem.from_uri(uri)
    for row in (row for batch in batches for row in batch.to_pylist()):
        with io.BufferedReader(
            filesystem.open_input_file(posixpath.join(root, row["file_path"]))
        ) as file:
            if not any(map(last_header_line.match, file)):
                continue
            header_size = file.tell()
            file.seek(0)
            header = file.read(header_size)
            file.seek(max(row["offset"], header_size) - 1)
            file.readline()
            lines = file.read(max(row["offset"] + size - file.tell(), 0))
            yield row, header, (
                lines + file.readline()
                if lines and not lines.endswith(b"\n")
                else lines
            )


def scan_text_parts(
    spark: SparkSession, folder: str, suffix: str, last_header_line: re.Pattern
) -> DataFrame:
    """Return one (file_path, content, lines_before) row per split.

    ``content`` is the header followed by the split's complete lines; ``lines_before`` counts the lines skipped between
    the two. A file without a matching header yields no splits. Only multi-split files are read twice, to count lines.
    """
    uri = to_arrow_uri(spark, folder)
    split_size = PART_BYTES

    def count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, _, lines in _read_parts(batches, uri, last_header_line, split_size):
            yield pa.RecordBatch.from_pylist(
                [
                    row
                    | {
                        "offset": row["offset"] + split_size,
                        "lines": lines.count(b"\n"),
                    }
                ]
            )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, header, lines in _read_parts(
            batches, uri, last_header_line, split_size
        ):
            split = {
                "file_path": row["file_path"],
                "content": header + lines,
                "lines_before": row["lines"] or 0,
            }
            yield pa.RecordBatch.from_pylist([split])

    files_df = list_files(spark, uri).where(F.col("file_path").endswith(suffix))
    keys = ["file_path", "offset"]
    num_partitions = max(
        get_parallelism(files_df),
        (files_df.agg(F.sum("size")).first()[0] or 0) // BYTES_PER_TASK,
    )
    splits_df = files_df.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), "size", F.lit(split_size)))
    )
    non_final_df = (
        splits_df.where(F.col("offset") + split_size <= F.col("size"))
        .select(*keys)
        .repartition(num_partitions, *keys)
    )
    line_counts_df = non_final_df.mapInArrow(
        count_lines, "file_path string, offset bigint, lines bigint"
    )
    cumulative_df = line_counts_df.withColumn(
        "lines", F.sum("lines").over(Window.partitionBy("file_path").orderBy("offset"))
    )
    offsets_df = (
        splits_df.select(*keys)
        .join(materialize(cumulative_df), keys, "left")
        .repartition(num_partitions, *keys)
    )
    return offsets_df.mapInArrow(
        read_splits, "file_path string, content binary, lines_before bigint"
    )
