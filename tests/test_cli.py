"""Tests for CLI job dispatch, option parsing and README coverage of the job catalog."""

import re
from pathlib import Path

import pytest

from tests.support import read_output_rows
from tillwatch import cli
from tillwatch.catalog import JOBS


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_passes_options_to_batch_job(small_data, tmp_path):
    cli.main(
        [
            "top_fraud_merchants_per_state",
            small_data,
            "--places=1",
            f"--save={tmp_path}/top",
        ]
    )
    assert {row["place"] for row in read_output_rows(tmp_path / "top")} == {1}


def test_passes_options_to_streaming_job(small_data, tmp_path, capsys):
    options = [f"--output-dir={tmp_path}", "--max-files=1", "--alerting-class=0"]
    cli.main(["route_results_stream", small_data, *options])
    assert (
        len(read_output_rows(tmp_path / "alerts"))
        > len(read_output_rows(tmp_path / "results")) / 2
    )
    assert "destination" in capsys.readouterr().out


def test_parses_list_options_to_element_type():
    arguments = ["tune_logistic_regression", "data", "--penalties", "0.5", "2"]
    assert cli.build_parser().parse_args(arguments).penalties == [0.5, 2.0]


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    job_names = {job.__name__ for jobs in JOBS.values() for job in jobs}
    assert job_names <= set(re.findall(r"`(\w+)`", readme))
