"""Tests for the command-line interface."""

import re
from datetime import datetime
from pathlib import Path

import pytest

from starsmith import cli
from starsmith.jobs import discover_jobs


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_documented_jobs_match_discovered_jobs():
    jobs_doc = Path(__file__).parents[1].joinpath("docs/jobs.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE)) == set(
        discover_jobs()
    )


def test_result_is_printed(odd_source, capsys):
    cli.main(["silver_categories", odd_source])
    assert "Kayaks" in capsys.readouterr().out


def test_parses_typed_options_and_writes_result(spark, odd_source, target, tmp_path):
    options = [
        "--target",
        target,
        "--table",
        "erp_loc_a101",
        "--load-time",
        "2027-02-03T04:05",
    ]
    cli.main(
        ["reload_silver_table", odd_source, *options, "--output", f"{tmp_path}/result"]
    )
    assert spark.read.parquet(f"{tmp_path}/result").first()[-1] == datetime(
        2027, 2, 3, 4, 5
    )
