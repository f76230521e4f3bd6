"""Tests for the command-line interface."""

import pytest

from aircast import cli
from aircast.catalog import get_all_jobs
from aircast.sources.tables import read_table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job(spark, tiny, tmp_path, capsys):
    options = [
        "--window",
        "2",
        "--alert-threshold",
        "3",
        "--save-result",
        f"{tmp_path}/result",
        "--show",
        "1",
    ]
    assert (
        cli.main(
            ["feature_table", "--data-dir", tiny, "--out-dir", str(tmp_path), *options]
        )
        == 0
    )
    features_df = read_table(spark, f"{tmp_path}/features")
    assert (
        features_df.filter("high_pollution_alert = 1").count()
        == features_df.filter("aqi > 3").count()
        > 0
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == features_df.count()
    assert "humidity_squared" in capsys.readouterr().out


def test_known_error_prints_message_and_returns_nonzero_exit_code(tmp_path, capsys):
    assert cli.main(["resolve_locations", "--data-dir", str(tmp_path), "--strict"]) == 1
    assert capsys.readouterr().err.startswith(
        "aircast: The input table stations was not found"
    )
