"""Helpers for building input tables and comparing results row by row."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siftmill.sources.tables import SCHEMAS
from siftmill.statements import load_statement

MONDAY = datetime(2025, 3, 3, tzinfo=UTC)


def timestamp_at(**offset) -> datetime:
    """Return the timestamp at the given offset from ``MONDAY``."""
    return MONDAY + timedelta(**offset)


class InputTables:
    """A directory of input tables. Each ``add`` call appends one Parquet file, simulating streaming input."""

    def __init__(self, path: Path):
        self.path, self.folder = path, str(path)

    def add(self, table_name: str, rows: list[dict] | pa.Table) -> str:
        table = (
            rows
            if isinstance(rows, pa.Table)
            else pa.Table.from_pylist(rows, arrow_schema(table_name))
        )
        table_dir = self.path / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        temp_path = table_dir / f"_part-{len(list(table_dir.iterdir())):03d}.parquet"
        pq.write_table(table, temp_path)
        temp_path.rename(table_dir / temp_path.name.lstrip("_"))
        return self.folder

    def add_files(self, files: dict[str, str | bytes]) -> str:
        contents = {
            path: text.encode() if isinstance(text, str) else text
            for path, text in files.items()
        }
        return self.add(
            "data_files",
            [{"file_path": path, "content": data} for path, data in contents.items()],
        )

    def copy(self, source_dir: str, *table_names: str) -> str:
        for table_name in table_names:
            self.add(table_name, pq.read_table(f"{source_dir}/{table_name}.parquet"))
        return self.folder


def arrow_schema(table_name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_unit_embeddings(
    data_dir: str, table_name: str
) -> list[tuple[dict, np.ndarray]]:
    """Return a (row, L2-normalized embedding) pair for each row with a valid embedding."""
    vectors = (
        (row, np.array(row["embedding"] or [], float))
        for row in read_table_rows(data_dir, table_name)
    )
    return [
        (row, v / np.linalg.norm(v))
        for row, v in vectors
        if len(v) == 64 and np.isfinite(v).all() and v.any()
    ]


def rows(df: DataFrame, *sort_columns: str) -> list[dict]:
    return (df.orderBy(*sort_columns) if sort_columns else df).toArrow().to_pylist()


def collect_by_key(
    df: DataFrame, key_column: str, value_column: str | None = None
) -> dict:
    records = rows(df)
    assert len({row[key_column] for row in records}) == len(
        records
    ), f"{key_column} repeats"
    return {
        row[key_column]: row[value_column] if value_column else row for row in records
    }


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(query).to_arrow_table()


def run_reference_query(data_dir: str, query_name: str) -> list[dict]:
    return run_sql(data_dir, load_statement(query_name)).to_pylist()


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and tolerating floating-point rounding error."""
    actual = rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    if not actual:
        return
    assert list(actual[0]) == list(expected[0])
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }

    def normalize_and_sort(records: list[dict]) -> list[dict]:
        def sort_key(row: dict) -> tuple:
            exact_values = [
                repr(value) for name, value in row.items() if name not in float_columns
            ]
            return exact_values, [
                round(value or 0, 11)
                for name, value in row.items()
                if name in float_columns
            ]

        return sorted(
            (
                {name: _normalize_value(value) for name, value in row.items()}
                for row in records
            ),
            key=sort_key,
        )

    for actual_row, expected_row in zip(
        normalize_and_sort(actual), normalize_and_sort(expected), strict=True
    ):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {actual_row}"
