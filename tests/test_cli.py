"""Tests for the command-line interface."""

import shlex
from pathlib import Path

import pytest

from tests.building import collect_sorted_rows, utc
from wattloom.cli import COMMANDS, build_parser, main
from wattloom.sources.tables import VersionedTable


@pytest.mark.parametrize("command", [[], *([name] for name in COMMANDS)], ids=" ".join)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([*command, "--help"])
    assert exc_info.value.code == 0
    assert "usage: wattloom" in capsys.readouterr().out


def test_readme_commands_are_valid():
    lines = (
        (Path(__file__).parents[1] / "README.md")
        .read_text()
        .replace("\\\n", " ")
        .splitlines()
    )
    commands = [
        shlex.split(line)[3:]
        for line in lines
        if line.startswith("python -m wattloom ")
    ]
    assert commands
    for arguments in commands:
        build_parser().parse_args(arguments)


def test_end_to_end_from_backfill_to_dashboard(spark, small_dir, tmp_path, capsys):
    table_args = f"--history-path {tmp_path}/load_history --predictions-path {tmp_path}/predictions"
    for command in (
        f"first-run --replies-path {small_dir}/backfill_payloads.parquet --work-path {tmp_path}",
        f"ingest-readings --readings-path {small_dir}/readings.parquet --history-path {tmp_path}/load_history",
        f"refresh-cycle --polls-path {small_dir}/poll_payloads.parquet {table_args} --headline-path {tmp_path}/headline"
        f" --report-path {tmp_path}/reports --now 2030-01-01T01:00+01:00 --model-name profile"
        " --hold-back-tail --max-hours-behind 100000"
        " --series-model wattloom.operators.forecasting:hour_of_day_profile",
        f"compact-table --table-path {tmp_path}/predictions",
        f"publish-dashboard {table_args} --periods-path {small_dir}/backtest_periods.parquet"
        f" --output-path {tmp_path}/board",
        f"show-table --table-path {tmp_path}/board/headline",
    ):
        main(shlex.split(command))
    assert "mape_label" in capsys.readouterr().out
    profile_predictions_df = (
        VersionedTable.open(spark, f"{tmp_path}/predictions")
        .read()
        .where("model_name = 'profile'")
    )
    assert collect_sorted_rows(
        profile_predictions_df.select("prediction_date").distinct()
    ) == [(utc("2030-01-01"),)]


def test_runs_built_in_query_by_name(spark, small_dir, tmp_path):
    main(
        [
            "query",
            "--name",
            "features.holiday_calendar",
            "--data-dir",
            small_dir,
            "--output-path",
            str(tmp_path),
        ]
    )
    assert VersionedTable.open(spark, str(tmp_path)).read().columns == [
        "holiday_date",
        "history_rows",
    ]
