"""Test CLI commands, from data generation to reporting, and their exit codes."""

import subprocess
import sys
from pathlib import Path

import pytest

import tallyhouse
from tallyhouse import cli

pytestmark = pytest.mark.usefixtures("spark")


def test_reports_run_on_synthesized_tables(tmp_path, capsys):
    size_args = ["--customers", "50", "--products", "20", "--orders", "1234"]
    assert cli.main(["synthesize", str(tmp_path), "--prefix", "", *size_args]) == 0
    assert {path.name for path in tmp_path.iterdir()} == {
        "customers.parquet",
        "products.parquet",
        "orders.parquet",
    }
    assert "|orders   |1234     |1234 " in capsys.readouterr().out
    assert cli.main(["report", str(tmp_path), "--prefix", "", "--top", "3"]) == 0
    assert "Monthly revenue trend" in capsys.readouterr().out
    assert cli.main(["run", "dimension_audit", str(tmp_path)]) == 0
    assert "|products " in capsys.readouterr().out


def test_run_accepts_job_options_and_saves_full_result(spark, messy_store, tmp_path):
    options = ["--set", "cutoff=2025-03-01", "--set", "horizon_days=3", "--rows", "1"]
    assert (
        cli.main(
            [
                "run",
                "category_revenue_forecast",
                messy_store,
                *options,
                "--save",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    days = {
        str(day)
        for (day,) in spark.read.parquet(str(tmp_path / "out"))
        .select("order_day")
        .collect()
    }
    assert days == {"2025-03-01", "2025-03-02", "2025-03-03"}


def test_synthetic_table_sizes_are_configurable(messy_store, capsys):
    assert cli.main(["run", "synth_star_run", messy_store, "--set", "orders=1234"]) == 0
    assert "|orders   |1234     |1234 " in capsys.readouterr().out


def test_lists_every_job_with_description(capsys):
    assert cli.main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.get_all_jobs())
    assert all(line.endswith(".") for line in lines)


def test_interrupt_returns_interrupted_exit_code_despite_connection_error(
    monkeypatch, tmp_path
):
    def simulate_interrupt(*_):
        try:
            raise KeyboardInterrupt
        finally:
            raise ConnectionError

    monkeypatch.setattr(cli, "land_star", simulate_interrupt)
    assert cli.main(["synthesize", str(tmp_path)]) == cli.EXIT_INTERRUPTED


def test_process_exits_with_error_code_on_failure(tmp_path):
    command = [
        sys.executable,
        "-m",
        "tallyhouse",
        "report",
        str(tmp_path),
        "--master",
        "local[1]",
    ]
    root = Path(tallyhouse.__file__).parents[1]
    result = subprocess.run(
        command, cwd=root, capture_output=True, text=True, timeout=300
    )
    assert result.returncode == cli.EXIT_FAILED
    assert "there is no table at" in result.stderr
