"""Tests that a store logs a warning when the input to its one-time initial load later changes."""

from aircast.plans.hourly import append_feature_store
from tests.support import append_input_file, write_inputs


def line(line_id):
    return {
        "line_id": line_id,
        "station_id": 1,
        "line": f"{line_id * 3600},3" + ",1.0" * 9,
    }


def test_warns_only_when_input_changes(spark, tmp_path, caplog):
    data_dir = write_inputs(tmp_path / "data", store_lines=[line(1)])
    out_dir = f"{tmp_path}/out"
    for _ in range(2):
        append_feature_store(spark, data_dir, out_dir)
    assert "has changed" not in caplog.text
    append_input_file(data_dir, "store_lines", [line(2)])
    append_feature_store(spark, data_dir, out_dir)
    assert "store_lines has changed" in caplog.text
