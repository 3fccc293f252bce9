"""Fare quote schemas for each layer.

A *quote* is the price of one itinerary (`legid`) as seen on one search day. An itinerary is one
or more flights, its *segments*; the `segments...` fields hold one value per segment.
"""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

# The fields of an exported quote with their declared types, in file order.
BRONZE_SCHEMA: Schema = {
    "legid": "string",
    "searchdate": "string",
    "flightdate": "string",
    "startingairport": "string",
    "destinationairport": "string",
    "farebasiscode": "string",
    "travelduration": "string",
    "elapseddays": "int",
    "isbasiceconomy": "boolean",
    "isrefundable": "boolean",
    "isnonstop": "boolean",
    "basefare": "float",
    "totalfare": "float",
    "seatsremaining": "int",
    "totaltraveldistance": "int",
    "segmentsdeparturetimeepochseconds": "bigint",
    "segmentsdeparturetimeraw": "string",
    "segmentsarrivaltimeepochseconds": "bigint",
    "segmentsarrivaltimeraw": "string",
    "segmentsarrivalairportcode": "string",
    "segmentsdepartureairportcode": "string",
    "segmentsairlinename": "string",
    "segmentsairlinecode": "string",
    "segmentsequipmentdescription": "string",
    "segmentsdurationinseconds": "int",
    "segmentsdistance": "int",
    "segmentscabincode": "string",
}

# The four fields converted in silver, mapped to their silver column names.
DATE_FIELDS = {"searchdate": "search_date", "flightdate": "flight_date"}
EPOCH_FIELDS = {
    "segmentsdeparturetimeepochseconds": "departure_time",
    "segmentsarrivaltimeepochseconds": "arrival_time",
}


def _to_silver_column(field: str) -> tuple[str, str]:
    if field in DATE_FIELDS:
        return DATE_FIELDS[field], "date"
    if field in EPOCH_FIELDS:
        return EPOCH_FIELDS[field], "string"
    return field, BRONZE_SCHEMA[field]


SILVER_SCHEMA: Schema = dict(map(_to_silver_column, BRONZE_SCHEMA))

# A quote split into string fields, before type casting.
RAW_SCHEMA: Schema = dict.fromkeys(BRONZE_SCHEMA, "string")

# Feed records: raw fields plus the ID and timestamp assigned on arrival.
FEED_SCHEMA: Schema = {"record_id": "bigint", "landed_at": "timestamp", **RAW_SCHEMA}
ARRIVAL_ORDER = ("landed_at", "record_id")

# An archive of export files, one row per line.
LINES_SCHEMA: Schema = {
    "file_id": "bigint",
    "line_no": "bigint",
    "landed_at": "timestamp",
    "line_text": "string",
}

AIRPORTS_SCHEMA: Schema = {
    "airport_code": "string",
    "city": "string",
    "latitude": "double",
    "longitude": "double",
    "time_zone": "string",
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers and CREATE TABLE."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
