"""Tests for reading posted records: batched parsing of flat JSON bodies and partitioning by posted batch."""

import json
import random
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from siftmill.functions import json_values
from siftmill.operators.churn.requests import DRIFT, parse_records
from siftmill.plans.churn.inputs import posted_records
from siftmill.runtime import shuffle_partition_count

FIELD_NAMES = ("tenure", "gender", "contract")


def make_synthetic_bodies(count: int) -> list[str]:
    """Generate synthetic JSON objects, about a third of them deliberately corrupted at one position."""
    rng = random.Random(7)
    keys = [*FIELD_NAMES, "Tenure", "'gender", "_seal", "", "a:b", r"gender"]
    strings = [
        "Male",
        "",
        "tenure",
        "null",
        "12",
        ": ",
        "a, b}",
        "'",
        "é😀",
        r"a\"b",
        "\t",
    ]
    literals = [
        "0",
        "-0",
        "52",
        "-3",
        "65.25",
        "01",
        "1.",
        "1e2",
        "NaN",
        "true",
        "null",
        "[1]",
        '{"tenure": 1}',
    ]
    values = [*(f'"{string}"' for string in strings), *literals]

    def pad() -> str:
        return rng.choice(["", "", " ", "\n\t\r"])

    def make_body() -> str:
        members = (
            f'{pad()}"{rng.choice(keys)}"{pad()}:{pad()}{rng.choice(values)}{pad()}'
            for _ in range(9)
        )
        text = pad() + "{" + ",".join(list(members)[: rng.randrange(5)]) + "}" + pad()
        pos = rng.randrange(len(text))
        return (
            text
            if rng.random() < 2 / 3
            else text[:pos] + rng.choice(["", *'",:{}\\ 1']) + text[pos + 1 :]
        )

    return [make_body() for _ in range(count)]


def test_flat_json_parser_matches_spark_parser(spark):
    oversized_body = json.dumps({"gender": "x" * json_values.MAX_FLAT_BYTES})
    bodies_df = spark.createDataFrame(
        pa.table({"body": [None, "", oversized_body, *make_synthetic_bodies(20_000)]})
    )
    parsers = (
        json_values.json_spellings,
        json_values._extract_parsed_literals,
        json_values._extract_flat_literals,
    )
    results = bodies_df.select(
        *(parse(F.col("body"), FIELD_NAMES) for parse in parsers)
    ).collect()
    assert [row for row in results if row[0] != row[1]] == []
    assert sum(flat is not None for _, _, flat in results) > 3000
    assert (
        sum(flat is None and parsed is not None for _, parsed, flat in results) > 3000
    )


def test_flat_bodies_skip_per_row_parsing(spark, monkeypatch):
    monkeypatch.setattr(
        json_values,
        "json_object",
        lambda _, fields: F.lit(None).cast(f"struct<{fields}>"),
    )
    bodies = pa.table(
        {
            "body": [
                '{"gender": "Male", "tenure": 1, "other": true, "tenure": 2.5}',
                None,
            ]
        }
    )
    parsed_df = parse_records(spark.createDataFrame(bodies), FIELD_NAMES).select(
        *FIELD_NAMES
    )
    assert list(map(tuple, parsed_df.collect())) == [
        (2.5, "Male", None),
        (None, None, None),
    ]


def test_small_batches_are_colocated_and_skewed_batch_is_split(
    spark, tmp_path, many_partitions
):
    num_small_batches, skewed_batch_id = 100, -1
    record_ids = [*range(8000), *range(0, 8000, 7)]
    columns = {
        "record_id": record_ids,
        "batch_id": [
            i % num_small_batches if i < 4000 else skewed_batch_id for i in record_ids
        ],
        "endpoint": [DRIFT] * len(record_ids),
        "posted_at": [datetime(2025, 3, 3, tzinfo=UTC)] * len(record_ids),
        "body": ['{"tenure": 1}'] * len(record_ids),
    }
    pq.write_table(pa.table(columns), tmp_path / "posted_records.parquet")
    records_df = posted_records(spark, str(tmp_path), DRIFT, FIELD_NAMES)
    assignments_pdf = records_df.select(
        "record_id", "batch_id", F.spark_partition_id().alias("task")
    ).toPandas()
    task_counts = assignments_pdf.groupby("batch_id").task.nunique()
    assert sorted(assignments_pdf.record_id) == list(range(8000))
    assert (
        task_counts.drop(skewed_batch_id).sum()
        < num_small_batches + shuffle_partition_count(records_df)
        and task_counts[skewed_batch_id] > 2
    )
