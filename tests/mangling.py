"""Fuzz the input tables by injecting nulls and edge-case values into unprotected columns, at any nesting depth.

All edge-case values are synthetic.
"""

import math
import random

import pyarrow as pa

from siftmill.sources.tables import SCHEMAS
from tests.support import InputTables, arrow_schema, read_table_rows

# Columns excluded from fuzzing because the jobs require them to be populated.
PROTECTED_COLUMNS = {
    "data_files": "file_path content modified_at",
    "parsed_docs": "doc_id saved_at",
    "passages": "chunk_id chunk_index doc_id strategy",
    "stop_words": "word",
    "eval_questions": "question_no",
    "search_log": "query_id asked_at",
    "search_replies": "query_id",
    "answer_log": "answer_id answered_at question_no strategy",
    "subscribers": "row_id",
    "posted_records": "record_id batch_id endpoint posted_at",
    "holdout_scores": "score_id run_id split_name",
    "model_versions": "run_id model_name model_version stage created_at intercept terms",
    "service_log": "log_id ts logged_at endpoint status_code",
}
EDGE_CASE_STRINGS = [
    "",
    " ",
    "\n\n",
    "\N{IDEOGRAPHIC SPACE}",
    "null",
    "a'b\"c\\",
    "%s {0} ${x} $1",
    "\0",
    "\N{SEEDLING}",
    "[1] 5",
]
EDGE_CASE_FLOATS = [math.nan, math.inf, -math.inf, -0.0, -1.0, 1e-30, 1e9]
EDGE_CASE_INTEGERS = [0, -1, 2**31 - 1, -(2**31)]


def _fuzz_value(
    value: object, data_type: pa.DataType, rng: random.Random, rate: float
) -> object:
    if value is None or rng.random() < rate:
        return None
    if pa.types.is_struct(data_type):
        return {
            field.name: _fuzz_value(value[field.name], field.type, rng, rate)
            for field in data_type
        }
    if pa.types.is_list(data_type):
        return [
            _fuzz_value(item, data_type.value_type, rng, min(rate, 0.1 / len(value)))
            for item in value
        ]
    edge_cases = {
        pa.string(): EDGE_CASE_STRINGS,
        pa.float64(): EDGE_CASE_FLOATS,
        pa.float32(): EDGE_CASE_FLOATS,
        pa.int32(): EDGE_CASE_INTEGERS,
    }
    return (
        rng.choice(edge_cases[data_type])
        if data_type in edge_cases and rng.random() < rate
        else value
    )


def write_fuzzed_copy(
    source_dir: str, tables: InputTables, seed: int = 0, rate: float = 0.05
) -> str:
    """Write a fuzzed copy of every table. The RNG is seeded from each row's contents, so duplicates stay identical."""
    for table_name in SCHEMAS:
        fuzzable_fields = [
            field
            for field in arrow_schema(table_name)
            if field.name not in PROTECTED_COLUMNS[table_name].split()
        ]
        fuzzed_rows = []
        for row in read_table_rows(source_dir, table_name):
            rng = random.Random(f"{seed} {row}")
            fuzzed_rows.append(
                row
                | {
                    f.name: _fuzz_value(row[f.name], f.type, rng, rate)
                    for f in fuzzable_fields
                }
            )
        tables.add(table_name, fuzzed_rows)
    return tables.folder
