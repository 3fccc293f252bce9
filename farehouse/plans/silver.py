"""The silver layer: every bronze row, with parsed dates and formatted times, stored as ORC."""

from __future__ import annotations

import logging
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.times import format_epoch_seconds
from farehouse.functions.values import parse_date
from farehouse.plans.bronze import cast_fields
from farehouse.plans.inspection import log_table
from farehouse.schema import DATE_FIELDS, EPOCH_FIELDS, SILVER_SCHEMA, Schema
from farehouse.sources.catalog import register_table
from farehouse.sources.snapshot import Snapshot
from farehouse.sources.table import Layout, Table

log = logging.getLogger(__name__)

SILVER_TABLE_NAME = "silver_itineraries"

BY_SEARCH_DATE = Layout("search_date", "search_date")
BY_SEARCH_WEEK = Layout("search_week", "search_date", "week")
BY_FLIGHT_MONTH = Layout("flight_month", "flight_date", "month")

# Long, high-cardinality string columns. Disabling dictionary encoding for them makes ORC writes
# about a third faster, at the cost of files that are about a quarter larger.
_DIRECT_ENCODED_COLUMNS = [
    "legid",
    "departure_time",
    "segmentsdeparturetimeraw",
    "arrival_time",
    "segmentsarrivaltimeraw",
]
ORC_OPTIONS = {"orc.column.encoding.direct": ",".join(_DIRECT_ENCODED_COLUMNS)}


def silver_table(
    spark: SparkSession,
    folder: str,
    layout: Layout | None = None,
    schema: Schema = SILVER_SCHEMA,
) -> Table:
    """Return the silver ORC table at `folder`, which need not exist yet."""
    return Table(spark, folder, schema, "orc", layout, ORC_OPTIONS)


def silver_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """Like `silver_table`, but for a silver table that is only ever written by full refresh."""
    return Snapshot(spark, folder, SILVER_SCHEMA, "orc", ORC_OPTIONS)


@cache
def _conversion_expressions(time_zone: str | None) -> dict[str, Column]:
    date_exprs = {name: parse_date(F.col(name)) for name in DATE_FIELDS}
    return date_exprs | {
        name: format_epoch_seconds(F.col(name), time_zone) for name in EPOCH_FIELDS
    }


def to_silver(bronze_df: DataFrame, time_zone: str | None = None) -> DataFrame:
    """Parse the dates and format the epoch times of bronze rows, preserving the row count.

    Times are formatted in `time_zone`, which defaults to UTC. Extra columns are passed through.
    """
    converted_df = bronze_df.withColumns(_conversion_expressions(time_zone))
    return converted_df.withColumnsRenamed(DATE_FIELDS | EPOCH_FIELDS)


def raw_to_silver(raw_df: DataFrame) -> DataFrame:
    """Convert raw string records, such as those in the feed, directly to silver rows."""
    return to_silver(cast_fields(raw_df))


def build_silver(
    bronze_df: DataFrame,
    table: Snapshot,
    refresh: bool = False,
    time_zone: str | None = None,
) -> int:
    """Build the silver table from `bronze_df`, register it and return its row count.

    An existing table, even an empty one, is overwritten only if `refresh` is set. Files left by an
    interrupted write do not count as an existing table.
    """
    if refresh or not table.exists:
        table.replace(to_silver(bronze_df, time_zone))
    else:
        log.info("Keeping the silver table at %s", table.path)
    register_table(table, SILVER_TABLE_NAME)
    return log_table(SILVER_TABLE_NAME, table.read())
