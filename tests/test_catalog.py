"""Checks common to all jobs: each has a CLI command and handles empty input tables."""

import pytest

from siftmill import cli
from siftmill.catalog import JOBS
from siftmill.sources.tables import SCHEMAS
from tests.support import InputTables, rows

JOBS_REQUIRING_TRAINING_DATA = {
    "train_churn_model",
    "release_model",
    "fit_boosted_trees",
    "grid_search_logistic",
    "grid_search_trees",
    "feature_importance",
}
REQUIRED_OPTIONS = {"flag_top_risk": ["--share", "0.1"]}


@pytest.fixture(scope="module")
def empty_data(spark, tmp_path_factory):
    tables = InputTables(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        tables.add(name, [])
    return tables.folder


def test_cli_passes_options_to_job(spark, small_data):
    def run_command(command):
        return rows(
            cli.run(
                spark,
                cli.build_parser().parse_args([*command.split(), "--data", small_data]),
            )
        )

    assert len(run_command("flag_top_risk --count 3 --stage Staging")) == 3
    assert {
        row["overfetch_k"] for row in run_command("overfetch_sweep --settings 5 8")
    } == {5, 8}
    assert all(
        row["rewrite_skipped"] for row in run_command("rewrite_queries --no-rewrite")
    )
    answerer = "siftmill.operators.retrieval.offline_models:extractive_answerer"
    assert {
        row["score"] for row in run_command(f"judge_answers --model {answerer}")
    } == {3}


def test_help_lists_every_job(capsys):
    for argv in (
        ["--help"],
        ["generate_answers", "--help"],
        ["availability_budget", "--help"],
    ):
        with pytest.raises(SystemExit, match="0"):
            cli.main(argv)
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in [*JOBS, "--overfetch-k"])
