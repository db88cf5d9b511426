"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from tests import examples
from tests.support import read_text, write_text
from wordlean.cli import JOBS, main

pytestmark = pytest.mark.usefixtures("spark")


def test_clean_count_and_lookup_commands(tmp_path, capsys, monkeypatch):
    raw_path = write_text(tmp_path / "raw.csv", examples.RAW)
    assert main(["clean", raw_path, str(tmp_path / "cleaned"), "--show", "0"]) == 0
    monkeypatch.setenv("SENTIMENT_DATASET", str(tmp_path / "cleaned"))
    monkeypatch.setenv("SENTIMENT_OUTPUT", str(tmp_path / "counts"))
    assert main(["count"]) == 0
    assert read_text(tmp_path / "counts") == examples.COUNTS
    assert capsys.readouterr().out.splitlines()[2:] == ["Preview:", *examples.COUNTS]

    assert main(["lookup", str(tmp_path / "counts"), " Best", "best!"]) == 0
    assert capsys.readouterr().out.splitlines() == [
        "best",
        "Positive: 66.67% (2 occurrences)",
        "Negative: 33.33% (1 occurrences)",
        "word not found",
    ]


def test_passes_options_to_job_and_saves_results(tmp_path):
    raw_path = write_text(tmp_path / "raw.csv", examples.RAW)
    assert (
        main(["raw-top-words", raw_path, "--k", "1", "--save", str(tmp_path / "top")])
        == 0
    )
    assert sorted(pq.read_table(tmp_path / "top")["word"].to_pylist()) == [
        "best",
        "lag",
    ]


def test_lookup_reads_requests_from_table(awkward_folder, tmp_path):
    requests_path = f"{awkward_folder}/lookup_requests.parquet"
    counts_path = f"{awkward_folder}/count_lines.parquet"
    assert (
        main(
            [
                "lookup",
                counts_path,
                "--requests",
                requests_path,
                "--save",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert len(pq.read_table(tmp_path)) == len(
        pq.read_table(requests_path)["request_id"].unique()
    )


def test_runs_named_query_on_folder(awkward_folder, capsys):
    assert main(["query", "tag_polarity", awkward_folder]) == 0
    assert "@bob_1" in capsys.readouterr().out


def test_reports_errors_with_nonzero_exit_code(tmp_path, capsys):
    raw_path = write_text(tmp_path / "raw.csv", examples.RAW)
    assert main(["polarity", str(tmp_path / "missing.csv")]) == 1
    assert "input not found" in capsys.readouterr().err
    assert main(["raw-polarity", raw_path, "--save", str(tmp_path)]) == 1
    assert "equals or contains" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["lookup", raw_path])


@pytest.mark.parametrize("command", [*JOBS, "query"])
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0
    assert f"wordlean {command}" in capsys.readouterr().out
