"""Expire old quotes from silver, archiving daily totals for long-term trend analysis."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.quotes import ROUTE_KEY, first_carrier, with_report_columns
from farehouse.plans.silver import BY_SEARCH_DATE
from farehouse.sources.table import Table

log = logging.getLogger(__name__)

ARCHIVE_SCHEMA = {
    "search_date": "date",
    "starting_airport": "string",
    "destination_airport": "string",
    "airline_code": "string",
    "flight_count": "bigint",
    "fare_count": "bigint",
    "fare_sum": "double",
    "min_price": "double",
    "max_price": "double",
}


def archive_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of archived daily totals.

    Late-arriving quotes append extra rows for a date, so readers must re-aggregate.
    """
    return Table(spark, folder, ARCHIVE_SCHEMA)


def daily_totals(silver: DataFrame) -> DataFrame:
    """Compute fare counts, sum, minimum and maximum per search date, route and first carrier."""
    return (
        with_report_columns(silver)
        .groupBy("search_date", *ROUTE_KEY, first_carrier().alias("airline_code"))
        .agg(
            F.count("*").alias("flight_count"),
            F.count("fare").alias("fare_count"),
            F.sum("fare").alias("fare_sum"),
            F.min("fare").alias("min_price"),
            F.max("fare").alias("max_price"),
        )
    )


def archive_expired_days(silver: Table, archive: Table, before: date) -> int:
    """Archive totals for search dates earlier than `before`, then drop those partitions from silver.

    The archive tracks the folders it has processed, so a retry after a failure between the two
    steps does not double count. No files are rewritten. The dropped folders are hidden from all
    readers, but those written by an earlier process are not deleted. Returns the number of bytes
    that they still occupy.
    """
    silver.require_layout(BY_SEARCH_DATE)
    expired_dates = {
        day for day in silver.version.partitions if day is not None and day < before
    }
    expired_version = silver.version.only(expired_dates)
    unarchived_folders = [
        folder for folder in expired_version.folders if not archive.has_applied(folder)
    ]
    totals_df = daily_totals(
        silver.scan(replace(expired_version, folders=unarchived_folders))
    )
    archive.append(totals_df, batches=dict.fromkeys(unarchived_folders, 0))
    silver.commit(silver.version.without(expired_dates))
    silver.prune()
    unused_bytes = sum(map(silver.storage.size, silver.unused_folders()))
    log.info(
        "Retired %d search days of %s; %d unused bytes remain",
        len(expired_dates),
        silver.path,
        unused_bytes,
    )
    return unused_bytes
