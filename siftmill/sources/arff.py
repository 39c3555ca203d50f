"""Reader for ARFF files, which contain a header of attribute declarations followed by comma-separated rows."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.functions.columns import case_when, evaluate_once, parse_number
from siftmill.functions.text import strip
from siftmill.runtime import shuffle_partition_count
from siftmill.sources.tables import has_table, read_files
from siftmill.sources.text_parts import scan_text_parts

LINES_PER_BLOCK = 1000
WHITESPACE_CHARS = " \t"

QUOTED_PATTERN = r"'(?:[^'\\]++|\\.)*+'"
VALUE_PATTERN = rf"(?s)\G[ \t]*+({QUOTED_PATTERN}(?=[ \t]*,)|[^,]*+)[ \t]*,"
ATTRIBUTE = (
    rf"(?is)^[ \t]*@attribute[ \t]+({QUOTED_PATTERN}|[^ \t{{]+)[ \t]*(.*?)[ \t]*\z"
)
DATA_MARKER_PATTERN = r"(?imd)^[ \t]*@data[ \t]*\r?$"
DATA_MARKER_BYTES_PATTERN = re.compile(rb"(?i)(?:\xef\xbb\xbf)?[ \t]*@data[ \t]*\r?$")
IGNORED_LINE_PATTERN = r"^\s*(?:%|\z)"
NUMERIC_TYPE_PATTERN = r"(?i)^(?:numeric|real|integer)\z"


def _unquote(token: Column) -> Column:
    unquoted = F.substr(token, F.lit(2), F.length(token) - 2)
    unescaped = F.when(
        token.contains("\\"), F.regexp_replace(unquoted, r"(?s)\\(.)", "$1")
    ).otherwise(unquoted)
    return F.when(token.like("'%'"), unescaped).when(token != "?", token)


def _parse_values(line: Column) -> Column:
    """Parse a comma-separated line into unquoted values. A bare '?' becomes null."""
    tokens = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(VALUE_PATTERN), 1)
    return F.transform(
        F.transform(tokens, lambda token: strip(token, WHITESPACE_CHARS)), _unquote
    )


def _parse_attribute(line: Column) -> Column:
    attribute_type = F.regexp_extract(line, ATTRIBUTE, 2)
    return F.struct(
        _unquote(F.regexp_extract(line, ATTRIBUTE, 1)).alias("name"),
        attribute_type.rlike(NUMERIC_TYPE_PATTERN).alias("numeric"),
        F.when(
            attribute_type.startswith("{"),
            F.array_compact(_parse_values(strip(attribute_type, "{}"))),
        ).alias("levels"),
    )


def _is_invalid_value(value: Column, attribute: Column) -> Column:
    is_invalid_number = attribute["numeric"] & parse_number(value).isNull()
    return value.isNotNull() & (
        is_invalid_number | ~F.array_contains(attribute["levels"], value)
    )


def _split_into_line_blocks(files: DataFrame) -> DataFrame:
    """Split data lines into blocks, each with its file's attributes, so large files can be parsed in parallel."""
    header, lines = F.col("header"), F.col("lines")
    block_offsets = F.sequence(F.lit(0), F.size(lines) - 1, F.lit(LINES_PER_BLOCK))
    blocks = F.transform(
        block_offsets,
        lambda offset: F.struct(
            (F.size(header) + F.col("lines_before") + offset)
            .cast("int")
            .alias("first_line_no"),
            F.slice(lines, offset + 1, LINES_PER_BLOCK).alias("block"),
        ),
    )
    attributes = F.transform(
        F.filter(header, lambda line: line.rlike(ATTRIBUTE)), _parse_attribute
    )
    text = F.ltrim(F.make_valid_utf8(F.col("content").cast("string")), F.lit("\ufeff"))
    return (
        files.select(
            "file_path",
            "lines_before",
            evaluate_once(F.split(text, DATA_MARKER_PATTERN, 2)).alias("halves"),
        )
        .where(F.size("halves") == 2)
        .select(
            *("file_path", "lines_before"),
            F.split(F.get("halves", 0), r"\r?\n").alias("header"),
            F.split(F.get("halves", 1), r"\r?\n").alias("lines"),
        )
        .withColumn("attributes", attributes)
        .select("file_path", "attributes", F.inline(blocks))
    )


def scan_arff_files(spark: SparkSession, data: str, top_folder: str) -> DataFrame:
    """Scan the ARFF files in ``top_folder`` for ``read_arff``. Files on disk are read in splits, so can be any size."""
    if has_table(spark, data, "data_files"):
        return read_files(spark, data, top_folder, ".arff").withColumn(
            "lines_before", F.lit(0)
        )
    splits = scan_text_parts(
        spark, f"{data}/{top_folder}", ".arff", DATA_MARKER_BYTES_PATTERN
    )
    return splits.withColumn(
        "file_path", F.concat(F.lit(f"{top_folder}/"), "file_path")
    )


def read_arff(files: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Parse ARFF files into one row per data line: file_path, line_no, status, the requested ``columns`` and bad_line.

    ``columns`` maps attribute names to 'string' or 'double'. Column positions are resolved from each file's
    header. status is 'ok', 'bad_field_count' or 'bad_value'; a malformed line has null columns and its raw text
    in bad_line.
    """
    attributes = F.col("attributes")
    values = F.col("values")
    positions = F.transform(
        F.lit(list(columns)),
        lambda name: F.array_position(attributes["name"], name).cast("int") - 1,
    )
    status = case_when(
        [
            (F.size(values) != F.size(attributes), "bad_field_count"),
            (
                F.array_contains(
                    F.zip_with(values, attributes, _is_invalid_value), True
                ),
                "bad_value",
            ),
        ],
        "ok",
    )
    is_ok = F.col("status") == "ok"

    def parse_column(index: int, data_type: str) -> Column:
        text = F.when(is_ok, F.get(values, F.col("places")[index]))
        return parse_number(text) if data_type == "double" else text

    return (
        _split_into_line_blocks(files)
        .repartition(shuffle_partition_count(files), "file_path", "first_line_no")
        .withColumn("places", positions)
        .select(
            "file_path",
            "attributes",
            "places",
            "first_line_no",
            F.posexplode("block").alias("offset", "line"),
        )
        .where(~F.col("line").rlike(IGNORED_LINE_PATTERN))
        .withColumn("values", _parse_values(F.col("line")))
        .withColumn("status", status)
        .select(
            "file_path",
            (F.col("first_line_no") + F.col("offset")).alias("line_no"),
            "status",
            *(
                parse_column(index, data_type).alias(name)
                for index, (name, data_type) in enumerate(columns.items())
            ),
            F.when(~is_ok, F.col("line")).alias("bad_line"),
        )
    )
