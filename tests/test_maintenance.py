"""Tests for importing saved files and listing superseded folders. All input files are synthetic."""

import json

import pytest

from aircast.functions.time import SECONDS_PER_WEEK
from aircast.plans import maintenance
from aircast.plans.history import read_observations
from aircast.sources.inputs import create_small_dataframe
from aircast.sources.stores import KeyedStore
from aircast.sources.versions import Versions
from tests.support import collect_sorted_tuples


def save(folder, station_id: int, filename: str, text: str) -> None:
    (folder / f"station_id={station_id}").mkdir(parents=True)
    (folder / f"station_id={station_id}" / filename).write_text(text, newline="")


def test_latest_imported_snapshot_supersedes_earlier_ones(spark, tmp_path):
    def make_snapshot(dt: int, aqi: int) -> dict:
        return {
            "aqi": {"coord": {}, "list": [{"dt": dt, "main": {"aqi": aqi}}]},
            "weather": {"location": {}},
        }

    save(
        tmp_path / "saved",
        1,
        "history.json",
        json.dumps([make_snapshot(0, 1), make_snapshot(3600, 2), make_snapshot(0, 3)]),
    )
    save(
        tmp_path / "saved",
        2,
        "history.json",
        json.dumps([make_snapshot(0, 5), {"aqi": {"list": []}}], indent=1),
    )
    assert (
        maintenance.import_history_files(
            spark, f"{tmp_path}/saved", str(tmp_path)
        ).count()
        == 3 + 2
    )
    observations_df = read_observations(spark, str(tmp_path)).select(
        "station_id", "timestamp", "aqi"
    )
    assert collect_sorted_tuples(observations_df) == [
        (1, 0, 3),
        (1, 3600, 2),
        (2, 0, 5),
    ]


def test_history_import_reads_all_json_lines_and_rejects_malformed_files(
    spark, tmp_path
):
    lines = [json.dumps({"aqi": {"list": [{"dt": dt}]}}) for dt in range(5)]
    save(
        tmp_path / "lines",
        1,
        "history.json",
        "\r\n".join([*lines, f"[{lines[0]},\n{lines[1]}]", ""]),
    )
    imported_df = maintenance.import_history_files(
        spark, f"{tmp_path}/lines", f"{tmp_path}/whole"
    )
    assert [
        row.aqi.list[0].dt for row in imported_df.orderBy("snapshot_id").collect()
    ] == [0, 1, 2, 3, 4, 0, 1]
    save(tmp_path / "run_together", 2, "history.json", " ".join(lines))
    with pytest.raises(Exception, match="station 2 is not well-formed"):
        maintenance.import_history_files(
            spark, f"{tmp_path}/run_together", f"{tmp_path}/refused"
        )


def test_store_import_preserves_line_content_and_order(spark, tmp_path):
    save(tmp_path / "saved", 7, "store.csv", "timestamp,aqi\n2,4\r\n\n1,cut\n")
    lines_df = maintenance.import_store_files(spark, f"{tmp_path}/saved", str(tmp_path))
    assert [row[1:] for row in collect_sorted_tuples(lines_df)] == [
        (7, "timestamp,aqi"),
        (7, "2,4\r"),
        (7, ""),
        (7, "1,cut"),
    ]


def test_only_folders_unreferenced_by_current_version_are_superseded(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), "time", ["time"])
    version_log = Versions(spark, str(tmp_path))
    store.replace(
        create_small_dataframe(
            spark, [(0, 0), (SECONDS_PER_WEEK, 0)], "time BIGINT, revision INT"
        )
    )
    for revision in (1, 2):
        store.replace(
            create_small_dataframe(
                spark, [(SECONDS_PER_WEEK, revision)], "time BIGINT, revision INT"
            ),
            {1},
        )
    for revision in (3, 4):
        store.upsert(
            create_small_dataframe(
                spark, [(SECONDS_PER_WEEK, revision)], "time BIGINT, revision INT"
            ),
            ["revision"],
        )
    spark.range(1).write.parquet(version_log.draft().path)
    assert collect_sorted_tuples(maintenance.superseded_folders(spark, store.path)) == [
        (f"{tmp_path}/{version_log.manifest(1)['folder']}/period=1",),
        (f"{tmp_path}/{version_log.manifest(2)['folder']}",),
    ]
