from datetime import timedelta

import pytest

from sunledger import cli
from sunledger.plans import dashboard
from sunledger.sources.warehouse import Warehouse
from tests.helpers import at, rows


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command: cli.main(command.split())


def parsed(command):
    return cli.build_parser().parse_args(command.split())


def test_options_are_converted_to_parameter_types():
    run_times = "2023-01-20T12:00 2023-01-20T14:05+02:00"
    options = parsed(
        f"refresh_power_rollup here --run-times {run_times} --retention 2d"
    )
    assert options.run_times == [at("2023-01-20T12:00"), at("2023-01-20T12:05")]
    assert (options.retention, options.start_offset) == (
        timedelta(days=2),
        timedelta(hours=3),
    )
    assert parsed("live_panels_stream here --now none").now is None
    assert parsed("recover_rejected_messages here --no-repair").repair is False


@pytest.mark.parametrize(
    "command", ["no_such_query here", "daily_series here --span 3weeks"]
)
def test_rejects_invalid_command(command):
    with pytest.raises(SystemExit):
        parsed(command)


def test_saved_output_matches_query_result(spark, run, awkward_dir, out):
    run(
        f"energy_today {awkward_dir} --now 2023-01-18T01:00 --tz Europe/Berlin --save {out}"
    )
    expected_df = dashboard.energy_today(
        spark, awkward_dir, at("2023-01-18T01:00"), "Europe/Berlin"
    )
    assert rows(spark.read.parquet(out)) == rows(expected_df) != []


def test_stream_command_writes_and_prints_table(spark, run, awkward_dir, out, capsys):
    run(f"ingest_state_stream {awkward_dir} --output-dir {out} --files-per-batch 1")
    assert "alarm_state" in capsys.readouterr().out
    assert not Warehouse(spark, out).table("states").read().isEmpty()
