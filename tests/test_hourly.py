"""Tests for the hourly pipeline and other jobs that validate raw text. All payloads and CSV lines are synthetic."""

import json
from pathlib import Path

import pytest

from aircast.errors import InvalidDataError, MissingTableError
from aircast.operators.hourly import parse_hourly_snapshots, parse_store_lines
from aircast.operators.locations import resolve_locations
from aircast.plans import hourly, stations
from aircast.sources.inputs import read_input, create_small_dataframe
from aircast.sources.schemas import INPUT_SCHEMAS
from aircast.sources.tables import read_table, table_exists
from aircast.streaming.snapshots import ingest_stream
from tests.awkward_data import CHUNK_BOUNDARY, epoch_to_datetime
from tests.support import (
    append_input_file,
    run_specification,
    collect_sorted_tuples,
    write_inputs,
)

AIR_JSON = '{"main": {"aqi": 4}, "components": {"co": 900, "no2": 3e1, "o3": 45.5, "pm2_5": 60, "pm10": -1}}'
WEATHER_JSON = '{"day": {"avgtemp_c": 20.1, "avghumidity": 50, "maxwind_kph": 12.5, "totalprecip_mm": 0}}'
VALID_BODY = f'{{"timestamp": 7200, "aqi": {{"list": [{AIR_JSON}]}}, "weather": {{"forecast": {{"forecastday": [{WEATHER_JSON}]}}}}}}'
EXPECTED_VALUES = (7200, 4, 900, 30, 45.5, 60, -1, 20.1, 50, 12.5, 0)

BODIES_BY_REASON = {
    None: [
        VALID_BODY,
        f"\n {json.dumps(json.loads(VALID_BODY), indent=3, sort_keys=True)}\r\n",
        VALID_BODY.replace(AIR_JSON, AIR_JSON + ', 5, "text", {"main": []}'),
        VALID_BODY.replace(WEATHER_JSON, WEATHER_JSON + ', [], {"day": "none"}'),
        VALID_BODY.replace(AIR_JSON, f"{AIR_JSON}, 5").replace(
            '{"timestamp"', '{"note": 1, "note": "\\"}", "timestamp"'
        ),
        *(
            VALID_BODY.replace(AIR_JSON, AIR_JSON + suffix).replace(
                '{"timestamp"', '{"timestamp": 1, "timestamp"'
            )
            for suffix in ("", ', {"main": 1, "main": 2}')
        ),
        VALID_BODY.replace(
            '{"timestamp"',
            '{"rejected": "x", "closed": 1, "note": "'
            + "x" * 200_000
            + '", "timestamp"',
        ),
    ],
    "empty": [None, "", " \t\r\n"],
    "malformed": [
        VALID_BODY[:-1],
        VALID_BODY + "}",
        VALID_BODY + "]}",
        VALID_BODY + " x",
        VALID_BODY + '],"x":[1',
        VALID_BODY + '],"closed":true} junk',
        VALID_BODY + ',"x":1',
        '1,"document":' + VALID_BODY,
        VALID_BODY + VALID_BODY,
        f"{VALID_BODY},{VALID_BODY}",
        f"[{VALID_BODY}]",
        json.dumps(VALID_BODY),
        VALID_BODY.replace('"', "'"),
        VALID_BODY.replace("900", "NaN"),
        VALID_BODY.replace("900", "0900"),
        VALID_BODY[:-1] + ",}",
        "null",
        "7",
        "\f",
    ],
    "no_timestamp": [
        "{}",
        VALID_BODY.replace("timestamp", "Timestamp"),
        *(
            VALID_BODY.replace("7200", text)
            for text in ("7200.0", "72e2", '"7200"', "null", "true", "9" * 30)
        ),
    ],
    "no_reading": [
        VALID_BODY.replace(f"[{AIR_JSON}]", text)
        for text in ("[]", "null", AIR_JSON, '"[1]"')
    ],
    "incomplete_air": [
        *(
            VALID_BODY.replace(AIR_JSON, text)
            for text in ("null", "3", f"{{}}, {AIR_JSON}")
        ),
        *(
            VALID_BODY.replace('"aqi": 4', f'"aqi": {text}')
            for text in ("4.0", '"4"', "4000000000")
        ),
        *(
            VALID_BODY.replace("900", text)
            for text in ('"900"', "null", "true", "[900]", '{"value": 900}', '""')
        ),
    ],
    "incomplete_weather": [
        VALID_BODY.replace(WEATHER_JSON, ""),
        VALID_BODY.replace(WEATHER_JSON, json.dumps(WEATHER_JSON)),
        VALID_BODY.replace('"forecast"', '"error"'),
        VALID_BODY.replace("12.5", '"calm"'),
    ],
}


def test_snapshots_are_parsed_or_rejected_with_first_matching_reason(spark):
    cases = [
        (reason, body) for reason, bodies in BODIES_BY_REASON.items() for body in bodies
    ]
    rows = [
        (snapshot_id, 1, epoch_to_datetime(0), body)
        for snapshot_id, (_, body) in enumerate(cases)
    ]
    parsed_df = parse_hourly_snapshots(
        create_small_dataframe(spark, rows * 2, INPUT_SCHEMAS["hourly_snapshots"])
    ).orderBy("snapshot_id")
    for (reason, body), row in zip(cases, parsed_df.collect(), strict=True):
        assert row.reason == reason, body
        assert row.body == body if reason else row[3:14] == EXPECTED_VALUES


def test_store_lines_are_classified_as_ok_blank_header_or_malformed(spark):
    line = "7200,4.0,900,3e1,45.5,60,-1,20.1,50,12.5,0"
    cases = {
        "ok": [line, line + "\r", "1" + "," * 10],
        "blank": ["", "\r"],
        "header": ["timestamp,", "timestamp,aqi\r"],
        "malformed": [
            " ",
            "timestamp",
            line + "\r\r",
            line + "\n",
            line + ",",
            line[4:],
            "1" * 7 + line,
        ]
        + [
            line.replace("900", text)
            for text in ("1e999", "inf", "NaN", "9.", ".9", "+9", " 9", "9f", "٩")
        ],
    }
    lines_df = create_small_dataframe(
        spark,
        [(0, 1, text) for lines in cases.values() for text in lines],
        INPUT_SCHEMAS["store_lines"],
    )
    parsed = {row.line: row for row in parse_store_lines(lines_df).collect()}
    assert {text: row.status for text, row in parsed.items()} == {
        t: s for s, lines in cases.items() for t in lines
    }
    assert parsed[line + "\r"][4:] == EXPECTED_VALUES
    assert all(set(row[4:]) == {None} for row in parsed.values() if row.status != "ok")


def test_strict_mode_raises_only_on_invalid_snapshot(spark, tmp_path):
    valid_snapshot = {
        "snapshot_id": 1,
        "station_id": 1,
        "landed_at": epoch_to_datetime(0),
        "body": VALID_BODY,
    }
    clean_dir = write_inputs(tmp_path / "clean", hourly_snapshots=[valid_snapshot])
    assert collect_sorted_tuples(
        hourly.hourly_features(spark, clean_dir, strict=True)
    ) == [(1, 1, *EXPECTED_VALUES)]

    dirty_dir = write_inputs(
        tmp_path / "dirty",
        hourly_snapshots=[
            valid_snapshot,
            valid_snapshot | {"snapshot_id": 2, "body": VALID_BODY[:-1]},
        ],
    )
    with pytest.raises(InvalidDataError, match="Snapshot 2 of station 1: malformed"):
        hourly.hourly_features(spark, dirty_dir, str(tmp_path), strict=True)
    assert not table_exists(spark, f"{tmp_path}/hourly_features")


def test_strict_mode_raises_on_unresolved_station(spark, awkward, tmp_path):
    with pytest.raises(InvalidDataError, match="has no location"):
        stations.resolve_locations(spark, awkward, str(tmp_path), strict=True)
    assert not table_exists(spark, f"{tmp_path}/locations")


def test_quarantine_preserves_raw_text_and_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        hourly.quarantine_hourly_snapshots(spark, awkward, str(tmp_path))
    quarantine_df = read_table(spark, f"{tmp_path}/snapshot_quarantine").select(
        "snapshot_id", "body"
    )
    assert quarantine_df.count() == len(
        run_specification(awkward, "quarantine_hourly_snapshots")
    )
    assert quarantine_df.exceptAll(
        read_input(spark, awkward, "hourly_snapshots").select(*quarantine_df.columns)
    ).isEmpty()

    malformed_df = hourly.import_store_csv(spark, awkward, str(tmp_path)).filter(
        "status = 'malformed'"
    )
    expected_df = read_input(spark, awkward, "store_lines").join(
        malformed_df, "line_id", "left_semi"
    )
    assert collect_sorted_tuples(
        read_table(spark, f"{tmp_path}/line_quarantine")
    ) == collect_sorted_tuples(expected_df)


def test_append_creates_store_matches_columns_by_name_and_keeps_duplicates(
    spark, tmp_path
):
    csv_path = tmp_path / "rows.csv"
    store_path = f"{tmp_path}/store"
    with pytest.raises(MissingTableError, match="rows.csv"):
        hourly.append_features(spark, str(csv_path), store_path)
    header = "precipitation,wind_speed,humidity,temperature,pm10,pm2_5,o3,no2,co,aqi,timestamp,station_id"
    csv_path.write_text(
        f"{header}\n{','.join(map(str, reversed(EXPECTED_VALUES)))},1\n"
    )
    hourly.append_features(spark, str(csv_path), store_path)
    assert (
        collect_sorted_tuples(hourly.append_features(spark, str(csv_path), store_path))
        == [(1, *EXPECTED_VALUES, epoch_to_datetime(0).date())] * 2
    )


def test_fetched_snapshots_are_landed_and_ingested_into_store(spark, awkward, tmp_path):
    output_dir = str(tmp_path)
    fetch_time = CHUNK_BOUNDARY - 10
    fetched_rows = hourly.current_hour_snapshots(
        spark, awkward, output_dir, instant=fetch_time
    ).collect()
    saved_rows = [row for row in fetched_rows if row.outcome == "saved"]
    readings = run_specification(awkward, "current_readings").query(
        f"{fetch_time} <= dt < {fetch_time + 3600}"
    )
    first_dt_by_station = readings.groupby("station_id").dt.min()
    assert {row.timestamp for row in fetched_rows} == {fetch_time}
    assert saved_rows and all(
        row.dt == first_dt_by_station[row.station_id] for row in saved_rows
    )

    lines = [
        line
        for file in Path(output_dir, "landing").glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert sorted(json.loads(line)["station_id"] for line in lines) == sorted(
        row.station_id for row in saved_rows
    )

    Path(output_dir, "landing", "cut.json").write_text(
        '{"station_id": 77, "timestamp": 1'
    )
    store_df = ingest_stream(spark, f"{output_dir}/landing", output_dir)
    required_columns = "aqi co no2 o3 pm2_5 pm10 avgtemp_c avghumidity maxwind_kph totalprecip_mm".split()
    rows = [
        (row.station_id, fetch_time, *(row[name] for name in required_columns))
        for row in saved_rows
    ]
    assert collect_sorted_tuples(store_df.drop("snapshot_id", "store_date")) == sorted(
        row for row in rows if None not in row
    )
    quarantine_df = spark.read.parquet(f"{output_dir}/landing_ingest/quarantine")
    assert (77, "malformed") in collect_sorted_tuples(
        quarantine_df.select("station_id", "reason")
    )


def test_geocoding_response_must_be_single_json_array(spark):
    valid_body = '[{"lat":1,"lon":2}]'
    outcome_by_body = {
        valid_body + '],"x":[1': "malformed",
        valid_body + ",[]": "malformed",
        valid_body[:-2] + ',"a":1,"a":2},5]': "resolved",
    }
    stations_df = create_small_dataframe(
        spark,
        [(index, "city", None) for index in range(len(outcome_by_body))],
        INPUT_SCHEMAS["stations"],
    )
    responses = [
        (index, index, epoch_to_datetime(0), 200, body)
        for index, body in enumerate(outcome_by_body)
    ]
    locations_df = resolve_locations(
        stations_df,
        create_small_dataframe(spark, responses, INPUT_SCHEMAS["geocode_responses"]),
    )
    assert [
        row.outcome for row in locations_df.orderBy("station_id").collect()
    ] == list(outcome_by_body.values())


def test_append_deduplicates_by_snapshot_id_not_body(spark, tmp_path):
    snapshot = {
        "snapshot_id": 1,
        "station_id": 1,
        "landed_at": epoch_to_datetime(0),
        "body": VALID_BODY,
    }
    line = {"line_id": 1, "station_id": 1, "line": ",".join(map(str, EXPECTED_VALUES))}
    data_dir = write_inputs(
        tmp_path / "in", hourly_snapshots=[snapshot], store_lines=[line]
    )
    assert [
        hourly.append_feature_store(spark, data_dir, f"{tmp_path}/out").count()
        for _ in range(2)
    ] == [2, 2]
    append_input_file(
        data_dir, "hourly_snapshots", [snapshot, snapshot | {"snapshot_id": 2}]
    )
    assert hourly.append_feature_store(spark, data_dir, f"{tmp_path}/out").count() == 3
