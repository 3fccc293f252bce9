"""Explode the per-segment lists of each quote into one typed row per flight segment.

Silver parses each list as a scalar, so it loses the epoch times, durations and distances of
multi-segment itineraries. Exploding the raw fields recovers them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.lists import null_if_empty, read_list
from farehouse.functions.values import parse_as
from farehouse.schema import BRONZE_SCHEMA
from farehouse.sources.table import Table

# Maps each segment column to the raw list field that holds its values.
SEGMENT_FIELDS = {
    "departure_epoch": "segmentsdeparturetimeepochseconds",
    "arrival_epoch": "segmentsarrivaltimeepochseconds",
    "departure_raw": "segmentsdeparturetimeraw",
    "arrival_raw": "segmentsarrivaltimeraw",
    "departure_airport": "segmentsdepartureairportcode",
    "arrival_airport": "segmentsarrivalairportcode",
    "airline_name": "segmentsairlinename",
    "airline_code": "segmentsairlinecode",
    "equipment": "segmentsequipmentdescription",
    "duration_seconds": "segmentsdurationinseconds",
    "distance": "segmentsdistance",
    "cabin": "segmentscabincode",
}
SEGMENT_TYPES = {
    column: BRONZE_SCHEMA[field] for column, field in SEGMENT_FIELDS.items()
}


def segment_table(spark: SparkSession, folder: str) -> Table:
    """Return the silver segment table, whose rows reference their source record and itinerary."""
    schema = {
        "record_id": "bigint",
        "segment_no": "int",
        "legid": "string",
        **SEGMENT_TYPES,
    }
    options = {"orc.column.encoding.direct": "legid,departure_raw,arrival_raw"}
    return Table(spark, folder, schema, "orc", write_options=options)


def explode_segments(
    quotes_df: DataFrame,
    columns: Iterable[str] = tuple(SEGMENT_FIELDS),
    keep: Iterable[str] = (),
) -> DataFrame:
    """Return one row per segment, with the quote columns in `keep`, `segment_no` and `columns`.

    Lists are zipped by position and never repaired. Each quote yields as many rows as its longest
    selected list has elements. Missing, empty or unparseable elements become null.
    """
    array_columns = {
        column: read_list(SEGMENT_FIELDS[column]).alias(column) for column in columns
    }
    segments = F.posexplode(F.arrays_zip(*array_columns.values())).alias(
        "index", "segment"
    )
    typed_columns = (
        parse_as(
            null_if_empty(F.col(f"segment.{column}")), SEGMENT_TYPES[column]
        ).alias(column)
        for column in array_columns
    )
    return quotes_df.select("*", segments).select(
        *keep, (F.col("index") + 1).alias("segment_no"), *typed_columns
    )
