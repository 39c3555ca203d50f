"""Test loading, validating, splitting and encoding customer data. The malformed inputs are synthetic."""

import csv
import json
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from siftmill.operators.churn.customers import (
    CATEGORICAL_FEATURES,
    EXPORT_COLUMNS,
    FEATURES,
    CATEGORY_LEVELS,
    find_rule_violations,
)
from siftmill.operators.churn.encoding import FeatureEncoder, fit_encoder, fit_encoders
from siftmill.operators.churn.splitting import split
from siftmill.plans.churn import preparation
from siftmill.plans.churn.inputs import read_customers
from siftmill.sources import arff
from siftmill.sources.outputs import load
from siftmill.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_by_key,
    rows,
    run_reference_query,
    read_table_rows,
)

VALID_RECORD = {
    "senior_citizen": 0,
    "tenure": 10,
    "monthly_charges": 50.0,
    "total_charges": 500,
} | {name: levels[0] for name, levels in CATEGORY_LEVELS.items()}


def make_request_body(**overrides):
    return json.dumps(VALID_RECORD | overrides)


REQUEST_CASES = {
    make_request_body(): "",
    make_request_body(tenure=12.0, senior_citizen=1.0, note={"tenure": -1}): "",
    json.dumps(dict(reversed(VALID_RECORD.items()))): "",
    make_request_body(total_charges=600): "",
    make_request_body(total_charges=600.01): "total_charges:too_high",
    make_request_body(total_charges=1e9, tenure=1.5): "tenure:type",
    make_request_body(total_charges=1e9, monthly_charges=0): "monthly_charges:value",
    make_request_body(
        tenure="12", gender=7, partner=True, contract=["One year"]
    ): "contract:type,gender:type,partner:type,tenure:type",
    make_request_body(
        senior_citizen=True, monthly_charges="NaN"
    ): "monthly_charges:type,senior_citizen:type",
    make_request_body(
        gender="male", payment_method="Cash", senior_citizen=2
    ): "gender:value,payment_method:value,senior_citizen:value",
    make_request_body(gender=None).replace(
        '"partner"', '"Partner"'
    ): "gender:missing,partner:missing",
    **dict.fromkeys(
        [
            None,
            "",
            "null",
            "7",
            f"[{make_request_body()}]",
            make_request_body()[:-1],
            make_request_body() + "x",
            make_request_body() * 2,
        ],
        "body:malformed",
    ),
    make_request_body().replace('"', "'"): "body:malformed",
    make_request_body() + ',{"_seal": 0}]': "body:malformed",
}


def add_posted_records(tables, bodies):
    common_fields = {"batch_id": 1, "endpoint": "/predict", "posted_at": timestamp_at()}
    records = [
        common_fields | {"record_id": record_id, "body": body}
        for record_id, body in enumerate(bodies)
    ]
    return tables.add("posted_records", records + records[:2])


def test_request_validation_reports_rejection_reasons(spark, tables, output):
    duplicate_key_cases = {
        make_request_body(tenure=-1)[:-1] + ', "tenure": 10}': "",
        make_request_body()[:-1] + ', "tenure": null}': "tenure:missing",
    }
    cases = (
        REQUEST_CASES
        | duplicate_key_cases
        | {make_request_body(tenure=float("nan")): "body:malformed"}
    )
    actual = rows(
        preparation.validate_requests(
            spark, add_posted_records(tables, cases), output=output
        ),
        "record_id",
    )
    assert [(row["reasons"], row["valid"]) for row in actual] == [
        (reasons, not reasons) for reasons in cases.values()
    ]
    stored_rows = rows(load(spark, f"{output}/checked_requests"), "record_id")
    assert {name: stored_rows[0][name] for name in FEATURES} == VALID_RECORD
    assert [row["body"] for row in stored_rows] == [
        body if reasons else None for body, reasons in cases.items()
    ]


def test_alignment_and_data_quality_counts_for_edge_case_requests(spark, tables):
    data_dir = add_posted_records(
        tables, [*REQUEST_CASES, "{}", '{"senior_citizen": 0, "": 1, "a\\nb": 2}']
    )
    assert_same_rows(
        preparation.align_records(spark, data_dir).drop("warnings"),
        run_reference_query(data_dir, "record_alignment"),
    )
    assert_same_rows(
        preparation.data_quality_counts(spark, data_dir),
        run_reference_query(data_dir, "data_quality_counts"),
    )


def test_alignment_emits_one_warning_per_issue(spark, any_data, output):
    report_df = preparation.align_records(spark, any_data, output=output)
    assert_same_rows(
        report_df.drop("warnings"), run_reference_query(any_data, "record_alignment")
    )
    assert all(
        len(row["warnings"].splitlines()) == row["warning_count"]
        for row in rows(report_df)
    )
    assert (
        tuple(load(spark, f"{output}/aligned_records").columns[-len(FEATURES) :])
        == FEATURES
    )


def test_parses_total_charges_from_strings(spark, tables):
    cases = {" 12.5 ": 12.5, "-3": -3, "+.5e1": 5, "7.": 7}
    cases |= dict.fromkeys(
        [
            "",
            " ",
            "NaN",
            "inf",
            "1,000",
            "$5",
            "1e999",
            "0x1p3",
            "5d",
            "5\n",
            "\t5",
            "\u0665",
            None,
        ]
    )
    data_dir = tables.add(
        "subscribers",
        [
            {"row_id": row_id, "total_charges": text}
            for row_id, text in enumerate(cases)
        ],
    )
    assert [
        row["total_charges"]
        for row in rows(preparation.prepare_subscribers(spark, data_dir), "row_id")
    ] == [*cases.values()]


def test_missing_columns_are_reported_as_separate_violations(spark, small_data):
    violations_df = find_rule_violations(
        read_table(spark, small_data, "subscribers").drop("tenure", "gender")
    )
    schema_issues = collect_by_key(
        violations_df.where(F.col("row_id").isNull()), "feature", "issue"
    )
    assert schema_issues == {"tenure": "missing_column", "gender": "missing_column"}


SAMPLE_ARFF = """% a comment that mentions @data
@RELATION r
@ATTRIBUTE 'agent\\'s note' STRING
@attribute tenure Numeric
@attribute 'contract' {'One year', Month-to-month , '?'}
@attribute customer_id string

@Data
x, 1.5e1 , 'One year' , 'a, \\'b\\' \\\\'

% skipped
?,?,?,'?'
,'3','?',
x,1,One year,it's
x,1,Month-to-month
x,1,Month-to-month,c,
x,many,Month-to-month,c
x,1,month-to-month,c"""


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_arff_quoting_and_malformed_lines(spark, tables, output, monkeypatch, line_end):
    monkeypatch.setattr(arff, "LINES_PER_BLOCK", 3)
    data_dir = tables.add_files(
        {
            "dataset/a.arff": SAMPLE_ARFF.replace("\n", line_end),
            "dataset/b.arff": "@relation r",
            "dataset/c.arff": "",
        }
    )
    result_df = preparation.load_arff_files(spark, data_dir, output=output).orderBy(
        "line_no"
    )
    assert list(
        map(
            tuple,
            result_df.select(
                "line_no", "status", "tenure", "contract", "customer_id"
            ).collect(),
        )
    ) == [
        (9, "ok", 15, "One year", "a, 'b' \\"),
        (12, "ok", None, None, "?"),
        (13, "ok", 3, "?", ""),
        (14, "ok", 1, "One year", "it's"),
        (15, "bad_field_count", None, None, None),
        (16, "bad_field_count", None, None, None),
        (17, "bad_value", None, None, None),
        (18, "bad_value", None, None, None),
    ]
    assert (
        collect_by_key(load(spark, f"{output}/arff_rows"), "line_no", "bad_line")[18]
        == "x,1,month-to-month,c"
    )


def parse_arff_line(line):
    return next(
        csv.reader(
            [line.strip()], quotechar="'", escapechar="\\", skipinitialspace=True
        )
    )


def test_valid_arff_lines_round_trip(spark, any_data):
    files = {
        row["file_path"]: row["content"]
        for row in read_table_rows(any_data, "data_files")
    }
    actual = rows(preparation.load_arff_files(spark, any_data))
    assert {row["status"] for row in actual} == {"ok", "bad_field_count", "bad_value"}
    for row in actual:
        lines = files[row["file_path"]].decode().split("\n")
        names = [
            line.split()[1].strip("'")
            for line in lines
            if line.lower().startswith("@attribute")
        ]
        values = parse_arff_line(lines[row["line_no"] - 1])
        assert (row["status"] == "bad_field_count") == (len(names) != len(values))
        raw_fields = (
            dict(zip(names, values, strict=True)) if row["status"] == "ok" else {}
        )
        for name, data_type in EXPORT_COLUMNS.items():
            text = raw_fields.get(name, "?").strip()
            value = row[name].strip() if isinstance(row[name], str) else row[name]
            assert value == (
                None if text == "?" else float(text) if data_type == "double" else text
            )


@pytest.mark.parametrize("size", [0, 1, 7, 50_001])
def test_splits_and_folds_have_exact_sizes(spark, size):
    labelled_df = spark.range(size).select(
        F.col("id").alias("row_id"), (F.col("id") % 4 == 1).cast("int").alias("label")
    )
    counts = Counter(
        map(tuple, split(labelled_df).select("label", "split_name", "fold").collect())
    )
    assert counts.total() == size
    for label in (0, 1):
        total = sum(n for key, n in counts.items() if key[0] == label)
        test_size = counts[label, "test", None]
        fold_sizes = [counts[label, "train", fold] for fold in range(5)]
        assert (
            abs(test_size - 0.2 * total) <= 0.5
            and abs(counts[label, "validation", None] - 0.25 * (total - test_size))
            <= 0.5
        )
        assert max(fold_sizes) - min(fold_sizes) <= 1


def test_split_depends_only_on_rows_and_seed(spark, tables, data):
    def get_split_assignments(data_dir, **options):
        return collect_by_key(
            preparation.split_stratified(spark, data_dir, **options),
            "row_id",
            "split_name",
        )

    subscribers = read_table_rows(data, "subscribers")
    for batch in (subscribers[::-2], subscribers[-2::-2]):
        tables.add("subscribers", batch)
    baseline = get_split_assignments(data)
    assert baseline.keys() == {
        row["row_id"] for row in subscribers if row["churn"] in ("Yes", "No")
    }
    assert (
        baseline
        == get_split_assignments(tables.folder)
        != get_split_assignments(data, seed=1)
    )
    assert (
        abs(
            np.corrcoef(list(baseline), [name == "test" for name in baseline.values()])[
                0, 1
            ]
        )
        < 0.06
    )


def test_encoding_handles_nulls_constant_columns_and_unseen_categories(spark, tables):
    common_fields = {"monthly_charges": 0.1, "churn": "No"}
    subscribers = [
        common_fields | {"gender": gender, "tenure": tenure}
        for gender, tenure in [("b", 1), ("", 2), (None, None)]
    ]
    subscribers.append(
        {
            "gender": "unseen",
            "partner": "Yes",
            "senior_citizen": 1,
            "monthly_charges": 2.1,
        }
    )
    data_dir = tables.add(
        "subscribers",
        [row | {"row_id": row_id} for row_id, row in enumerate(subscribers)],
    )
    actual = rows(preparation.encode_features(spark, data_dir), "row_id")
    assert [row["active_slots"] for row in actual] == ["5", "4", "4", ""]
    assert (
        actual[3]["senior_citizen"],
        actual[3]["monthly_charges"],
        actual[3]["width"],
    ) == (0, 2, 6)
    assert_same_rows(actual, run_reference_query(data_dir, "encode_features"))


def test_high_cardinality_categories_map_to_correct_feature_indices(spark):
    large_vocabulary = {
        "mode": "é7",
        "levels": [f"é{number}" for number in range(50_000)],
    }
    encoder = FeatureEncoder(
        [],
        [
            large_vocabulary,
            *[{"mode": None, "levels": []}] * (len(CATEGORICAL_FEATURES) - 1),
        ],
    )
    level = F.when(F.col("id") >= 0, F.concat(F.lit("é"), "id"))
    encoded_df = (
        spark.range(-1, 50_001)
        .withColumns(dict.fromkeys(CATEGORICAL_FEATURES, level))
        .withColumn("slots", encoder.slots())
    )
    feature_indices = np.array(
        [row["slots"] for row in rows(encoded_df.select("id", "slots"), "id")]
    )
    assert (
        feature_indices[:, 0].tolist() == [11, *range(4, 50_004), -1]
        and (feature_indices[:, 1:] == -1).all()
    )


def test_fold_encoder_excludes_held_out_fold(spark, small_data):
    train_df = split(read_customers(spark, small_data)).where("split_name = 'train'")
    actual = fit_encoders(train_df, range(5))[3]
    expected = fit_encoder(train_df.where("fold <> 3"))
    assert actual.vocabularies == expected.vocabularies
    assert actual.scales == [pytest.approx(scale) for scale in expected.scales]
