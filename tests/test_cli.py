"""Tests for the command-line interface. All people in the test data are fictional."""

import shutil

import pytest

from kithlens import catalog
from kithlens.cli import build_parser, main
from tests.networks import write_text
from tests.support import query_duckdb, to_multiset, collect_multiset, read_text_lines


def test_every_command_prints_help(capsys):
    parser = build_parser()
    for args in [[], ["query"], *([name] for name in catalog.jobs())]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*args, "--help"])
        assert exc_info.value.code == 0
        assert "usage: kithlens" in capsys.readouterr().out


def test_report_accepts_parameters_and_rejects_existing_output(spark, tmp_path, capsys):
    files = [
        write_text(tmp_path / f"{name}.csv", [f"1,{name},French,33,chess"])
        for name in ("Dee", "Eli")
    ]
    command = [
        "users_by_nationality",
        "--profile-files",
        *files,
        "--output-path",
        str(tmp_path / "out"),
    ]
    assert main([*command, "--nationality", "French", "--strict"]) == 0
    assert main(command) == 1
    assert "already exists" in capsys.readouterr().err
    assert sorted(read_text_lines(tmp_path / "out")) == [
        "French\tDee, chess",
        "French\tEli, chess",
    ]


def test_analytics_job_saves_result(spark, small_dataset, tmp_path):
    log_path = f"{small_dataset}/access_log.parquet"
    output_path = str(tmp_path / "out")
    assert (
        main(
            [
                "trending_pages",
                "--access-log",
                log_path,
                "--k",
                "2",
                "--save",
                output_path,
            ]
        )
        == 0
    )
    expected = [
        row
        for row in query_duckdb(
            small_dataset, catalog.sql_definitions()["trending_pages"]
        )
        if row[1] <= 2
    ]
    assert collect_multiset(spark.read.parquet(output_path)) == to_multiset(expected)


def test_streaming_job_processes_available_files(spark, small_dataset, tmp_path):
    input_dir = tmp_path / "inbox"
    output_path = str(tmp_path / "out")
    input_dir.mkdir()
    shutil.copy(f"{small_dataset}/access_log.parquet", input_dir)
    command = [
        "stream_inactive_users",
        "--access-log",
        str(input_dir),
        "--table-path",
        str(tmp_path / "table"),
    ]
    assert main([*command, "--save", output_path]) == 0
    expected = query_duckdb(
        small_dataset, catalog.sql_definitions()["stream_inactive_users"]
    )
    assert collect_multiset(spark.read.parquet(output_path)) == to_multiset(expected)


def test_named_query_prints_result(spark, small_dataset, capsys):
    assert main(["query", "--name", "mean_degree", "--dataset", small_dataset]) == 0
    assert "friendship_rows" in capsys.readouterr().out
