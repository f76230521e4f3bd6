"""Station coordinates from stored geocoding responses."""

from pyspark.sql import DataFrame

from aircast.columns import STATION_COL
from aircast.errors import InvalidDataError
from aircast.functions.strict_json import json_number, parse_json_column
from aircast.operators.fetches import OK, THROTTLED
from aircast.operators.revisions import keep_latest
from aircast.sources.schemas import GEOCODE_BODY_SCHEMA


def resolve_locations(stations: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each station's geocoding `outcome`, with the first candidate's `lat` and `lon` if it is 'resolved'.

    Only the latest non-throttled response per station is parsed and used. The other outcomes are
    'pending' (no response), 'failed' (non-success status), 'not_found' (no candidates) and 'malformed'.
    """
    unthrottled = responses.filter(f"status IS DISTINCT FROM {THROTTLED}")
    latest = keep_latest(unthrottled, [STATION_COL], ["requested_at", "response_id"])
    outcomes = parse_json_column(
        latest, "body", GEOCODE_BODY_SCHEMA, "candidates"
    ).selectExpr(
        STATION_COL,
        f"{json_number('get(candidates, 0).lat')} AS lat",
        f"{json_number('get(candidates, 0).lon')} AS lon",
        f"""CASE WHEN status IS DISTINCT FROM {OK} THEN 'failed'
                 WHEN array_size(candidates) = 0 THEN 'not_found'
                 WHEN lat IS NOT NULL AND lon IS NOT NULL THEN 'resolved'
                 ELSE 'malformed' END AS outcome""",
    )
    return stations.join(outcomes, STATION_COL, "left").selectExpr(
        STATION_COL,
        "city",
        "coalesce(outcome, 'pending') AS outcome",
        "if(outcome = 'resolved', lat, NULL) AS lat",
        "if(outcome = 'resolved', lon, NULL) AS lon",
    )


def require_coordinates(locations: DataFrame) -> None:
    """Raise `InvalidDataError` if any station has no coordinates."""
    unresolved = locations.filter("outcome != 'resolved'").first()
    if unresolved:
        raise InvalidDataError(
            f"Station {unresolved.station_id} ({unresolved.city}) has no location: {unresolved.outcome}."
        )
