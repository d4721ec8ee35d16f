"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from ledgerloom import cli
from ledgerloom.queries.listing import all_queries
from ledgerloom.sources.table_folder import TableFolder
from tests.support import day, collect_sorted_rows


def test_run_writes_table_and_show_prints_it(spark, odd_folder, tmp_path, capsys):
    folder_args = ["--ledger-folder", odd_folder, "--output-folder", str(tmp_path)]
    cli.main(["run", "report", *folder_args, "--report-date", "2025-03-01"])
    cli.main(["show", "statement_lines", "--folder", f"{tmp_path}/report/2025-03-01"])
    assert ": Income: " in capsys.readouterr().out


def test_query_accepts_options_and_saves_result(spark, odd_folder, tmp_path):
    output_path = str(tmp_path / "rates")
    options = ["--folder", odd_folder, "--as-of", "1990-01-01", "--save", output_path]
    cli.main(["query", "latest_rates", *options])
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        ("EUR", 1, day("1990-01-01"))
    ]


def test_stream_processes_available_data_and_stops(spark, odd_folder, tmp_path):
    cli.main(
        [
            "stream",
            "rates",
            "--rate-folder",
            odd_folder,
            "--output-folder",
            str(tmp_path),
        ]
    )
    assert not TableFolder(spark, str(tmp_path))["current_rates"].isEmpty()


@pytest.mark.parametrize("command", ["run", "stream", "query"])
def test_help_lists_choices(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0
    assert "sync" in capsys.readouterr().out


def test_error_names_missing_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "sync", "--feed-folder", "feeds"])
    assert "--ledger-folder" in capsys.readouterr().err


def test_documented_queries_match_available_queries():
    docs_text = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE)) == sorted(
        all_queries()
    )
