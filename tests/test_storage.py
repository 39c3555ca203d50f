"""Tests for output tables, file access and the size checks that guard collects and broadcasts."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from siftmill import runtime
from siftmill.catalog import JOBS
from siftmill.sources import outputs, text_parts
from siftmill.sources.files import read_state
from siftmill.sources.outputs import UpsertTable, OutputTable, PartitionedTable
from siftmill.sources.reports import markdown_lines, write_report
from siftmill.sources.tables import read_files
from tests.support import assert_same_rows, collect_by_key, rows, read_table_rows

FILE_JOBS = [
    "prune_corpus_paths",
    "extract_page_text",
    "extract_page_outline",
    "preprocess_corpus",
    "load_document_store",
    "load_test_sets",
    "validate_test_sets",
    "load_arff_files",
    "verify_model_checksums",
]


def make_key_value_df(spark, *records):
    return spark.createDataFrame(list(records), "key string, value int")


def read_sorted_rows(output):
    return sorted(map(tuple, output.read().collect()), key=str)


def test_failed_write_preserves_last_committed_version(spark, output):
    table = OutputTable(spark, output)
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(make_key_value_df(spark, ("a", 1)))
    with pytest.raises(Exception, match="stopped"):
        table.write(
            make_key_value_df(spark, ("b", 2)).withColumn(
                "value", F.raise_error("stopped").cast("int")
            )
        )
    assert read_sorted_rows(table) == [("a", 1)]
    table.write(table.read().withColumn("value", F.col("value") + 1))
    assert read_sorted_rows(table) == [("a", 2)]
    assert table.superseded() and all(
        Path(version_dir).is_dir() for version_dir in table.superseded()
    )


def test_partitions_are_replaced_and_dropped_independently(spark, output):
    table = PartitionedTable(spark, output, "key")
    table.write(make_key_value_df(spark, ("a", 1), ("b/c=d", 2), ("e", 3), ("", 4)))
    table.replace(["b/c=d"], make_key_value_df(spark, ("b/c=d", 20), ("a", 10)))
    table.drop("e")
    assert read_sorted_rows(table) == [("", 4), ("a", 1), ("b/c=d", 20)]


def test_upserts_replace_all_rows_per_key_and_survive_compaction(
    spark, output, monkeypatch
):
    monkeypatch.setattr(outputs, "MAX_PENDING_VERSIONS", 3)
    table = UpsertTable(spark, output, ["key"])
    table.upsert(make_key_value_df(spark, ("a", 1), ("a", 2), ("b", 3), (None, 4)))
    for _ in range(4):
        table.upsert(
            make_key_value_df(spark, ("a", 5), (None, 6)),
            clearing=make_key_value_df(spark, ("a", 0), ("b", 0)),
        )
        assert read_sorted_rows(table) == [("a", 5), (None, 6)]
    base_version_dir = str(min(Path(output).iterdir()))
    assert table.superseded() and base_version_dir not in table.superseded()
    for key in "vwxyz":
        table.upsert(make_key_value_df(spark, (key, 0)))
    assert len(read_sorted_rows(table)) == 7 and base_version_dir in table.superseded()


def test_read_files_from_folder_matches_file_table_format(spark, tmp_path):
    names = [
        "corpus/a b+c%20.html",
        "corpus/api/café.html",
        "corpus/_static/.x.html",
        "corpus/empty.html",
    ]
    for name in [*names, "corpus/notes.txt", "models/m.html"]:
        path = tmp_path / "my data" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("" if "empty" in name else name)
    content_by_path = collect_by_key(
        read_files(spark, str(tmp_path / "my data"), "corpus", ".html"),
        "file_path",
        "content",
    )
    assert content_by_path == {
        name: b"" if "empty" in name else name.encode() for name in names
    }


@pytest.fixture(scope="module")
def files_on_disk(data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("files")
    for row in read_table_rows(data, "data_files"):
        (data_dir / row["file_path"]).parent.mkdir(parents=True, exist_ok=True)
        (data_dir / row["file_path"]).write_bytes(row["content"])
    return str(data_dir)


@pytest.mark.parametrize("name", FILE_JOBS)
def test_file_jobs_return_same_rows_from_folder_and_table(
    spark, data, files_on_disk, name
):
    assert_same_rows(JOBS[name](spark, files_on_disk), rows(JOBS[name](spark, data)))


def test_reading_arff_in_splits_preserves_lines_and_line_numbers(
    spark, data, files_on_disk, monkeypatch
):
    monkeypatch.setattr(text_parts, "PART_BYTES", 101)
    assert_same_rows(
        JOBS["load_arff_files"](spark, files_on_disk),
        rows(JOBS["load_arff_files"](spark, data)),
    )


def test_empty_model_file_is_checksum_mismatch(spark, tmp_path):
    (tmp_path / "models").mkdir()
    (tmp_path / "models/m.bin").touch()
    (tmp_path / "models/m.bin.sha256").write_text('{"checksum": "made up"}')
    assert collect_by_key(
        JOBS["verify_model_checksums"](spark, str(tmp_path)), "file_path", "status"
    ) == {"models/m.bin": "mismatch"}


def test_pointer_file_avoids_listing_long_version_history(spark, output, monkeypatch):
    monkeypatch.setattr(outputs, "POINTER_FROM", 2)
    table = OutputTable(spark, output)
    for value in (1, 2):
        table.write(make_key_value_df(spark, ("a", value)))
    with monkeypatch.context() as patch:
        patch.delattr(outputs, "list_names")
        table.write(make_key_value_df(spark, ("a", 3)))
        assert read_sorted_rows(table) == [("a", 3)]
    Path(output, outputs.POINTER).unlink()
    assert read_sorted_rows(table) == [("a", 3)]


@pytest.mark.parametrize("content", [b"", b'{"cut": ', b"[1]", b"\xff\xfe"])
def test_corrupt_state_file_is_read_as_empty_state(spark, tmp_path, content):
    # Each payload is deliberately corrupted for this test.
    (tmp_path / "state.json").write_bytes(content)
    assert read_state(spark, str(tmp_path / "state.json")) == {}


def test_only_small_dataframes_are_collected_or_broadcast(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 5)
    small_df = spark.range(5)
    large_df = spark.range(6)
    assert runtime.broadcast_if_small(large_df) is large_df
    assert runtime.broadcast_if_small(small_df).collect() == small_df.collect()
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 1000)
    assert (
        runtime.collect_arrow_if_small(small_df.withColumn("text", F.lit("x" * 300)), 5)
        is None
    )
    assert len(runtime.collect_bounded(small_df, 5, "numbers")) == 5
    with pytest.raises(ValueError, match="at most 5 numbers"):
        runtime.collect_bounded(large_df, 5, "numbers")


@pytest.mark.parametrize(
    ("lengths", "fit"),
    [([], True), ([0, 9], True), ([0, 700, 9], True), ([700, 700], False)],
)
def test_wide_rows_are_collected_only_within_total_byte_limit(
    spark, monkeypatch, lengths, fit
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 1000)
    records = [
        {"row": "x" * length or None, "size": length or None} for length in lengths
    ]
    arrow_table = runtime.collect_arrow_if_small(
        runtime.create_local_df(spark, records, "row string, size int").repartition(2),
        5,
    )
    assert (
        (sorted(arrow_table.to_pylist(), key=str) == sorted(records, key=str))
        if fit
        else arrow_table is None
    )


def test_temporary_output_folders_are_unique_and_under_checkpoint_dir(spark):
    first_dir, second_dir = (
        runtime.resolve_output_folder(spark, None) for _ in range(2)
    )
    assert first_dir != second_dir and first_dir.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_markdown_cells_escape_pipes_and_replace_newlines(spark):
    assert (
        list(markdown_lines(make_key_value_df(spark, ("a|b\nc", None))))[2]
        == r"| a\|b c |  |"
    )


def test_report_includes_all_rows(spark, tmp_path):
    write_report(
        spark,
        str(tmp_path / "report.md"),
        "Numbers",
        {"All": spark.range(2600), "Note": "The end."},
    )
    lines = (tmp_path / "report.md").read_text().splitlines()
    assert lines[6:] == [
        *(f"| {number} |" for number in range(2600)),
        "",
        "## Note",
        "",
        "The end.",
    ]
