"""Tests for the nightly pipeline and its CLI."""

import json
from dataclasses import replace

import pytest

from meterworks import cli


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out)

    return run_cli


def test_cli_loads_repairs_purges_and_exports(command, warehouse, messy_dir, tmp_path):
    settings_file = tmp_path / "settings.txt"
    sql_file = tmp_path / "facts.sql"
    settings_file.write_text(
        f"--warehouse={warehouse.database}\n--run-time=2024-01-30T19:00-05:00\n"
    )
    sql_file.write_text(
        f"SELECT r.consumption FROM {warehouse.qualified('reads_hourly')} r"
    )
    load_counts = command(
        "nightly",
        f"@{settings_file}",
        "--input-folder",
        messy_dir,
        "--next-read",
        "--hourly-b",
    )
    assert list(load_counts) == ["hourly_b", "next_read"]
    assert command(
        "repair", f"@{settings_file}", "--input-folder", messy_dir, "--feed", "b"
    ) == {"meter_days_changed": 0}
    purge_counts = command("purge", f"@{settings_file}")
    assert (
        sum(purge_counts.values())
        == load_counts["hourly_b"]
        > purge_counts["kept"]
        == warehouse.reads_hourly.read().count()
    )
    assert command("export", sql_file, tmp_path / "csv") == {"header": ["consumption"]}


def test_alerts_require_authorization_file(command):
    with pytest.raises(ValueError, match="authorization-file"):
        command(
            "nightly", "--input-folder", "unused", "--warehouse", "unused", "--leaks"
        )


def test_negative_look_back_is_parsed_as_option_value(command, warehouse):
    args = (
        "--input-folder",
        "unused",
        "--warehouse",
        warehouse.database,
        "--daily-look-back-a",
        -62,
    )
    assert command("nightly", *args) == {}
