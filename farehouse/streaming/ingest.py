"""Streaming jobs that ingest, deduplicate and upsert quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.quotes import (
    with_report_columns,
    has_legid,
    all_not_null,
    row_digest,
)
from farehouse.functions.values import parse_date
from farehouse.operators.merge import upsert
from farehouse.operators.ranking import first_per_group
from farehouse.plans.silver import BY_SEARCH_WEEK, ORC_OPTIONS, raw_to_silver
from farehouse.schema import ARRIVAL_ORDER, FEED_SCHEMA, RAW_SCHEMA
from farehouse.sources.delimited import is_header, split_fields
from farehouse.sources.table import Batches, Table
from farehouse.streaming.batches import Stream, append_files, update_table

UNIQUE_QUOTES_SCHEMA = {**FEED_SCHEMA, "search_date": "date", "digest": "binary"}
CURRENT_FARES_SCHEMA = {
    "legid": "string",
    "record_id": "bigint",
    "search_date": "date",
    "flight_date": "date",
    "fare": "double",
    "seats_remaining": "int",
    "quote_count": "bigint",
}


def ingest_silver(lines: DataFrame, folder: str) -> Stream:
    """Parse each non-header line into a silver row and append it to the ORC table in `folder`."""
    quotes = split_fields(lines.filter(~is_header(F.col("line_text"))))
    return append_files(raw_to_silver(quotes), folder, "orc", **ORC_OPTIONS)


def deduplicate(feed: DataFrame, folder: str) -> Stream:
    """Append only the first occurrence of each record, however late its duplicates arrive.

    Duplicates can arrive weeks later, so no watermark could safely expire state. The output table
    serves as the state instead. Duplicates share a search date, so each batch is anti-joined only
    against the digests in the weekly partitions that it touches.
    """
    table = Table(
        feed.sparkSession, folder, UNIQUE_QUOTES_SCHEMA, layout=BY_SEARCH_WEEK
    )

    def append_new_records(batch_df: DataFrame, batch_ids: Batches) -> None:
        hashed_df = batch_df.withColumn("digest", row_digest(RAW_SCHEMA))
        deduped_df = first_per_group(hashed_df, ["digest"], ARRIVAL_ORDER)
        table.append(
            deduped_df.join(table.read_beside(batch_df), "digest", "left_anti"),
            batch_ids,
        )

    dated_feed = feed.withColumn("search_date", parse_date(F.col("searchdate")))
    return update_table(dated_feed, table, append_new_records)


def keep_current_fares(feed: DataFrame, folder: str) -> Stream:
    """Upsert each itinerary's latest quote by search date; an older search never overwrites it.

    The table is the only state. Each batch is reduced to one row per itinerary and upserted under
    its batch ID. The upsert scans the stored keys and rewrites only the files with a matching key,
    so weekly partitions containing only itineraries no longer on sale are never rewritten.
    """
    schema = {**CURRENT_FARES_SCHEMA, "landed_at": "timestamp"}
    table = Table(feed.sparkSession, folder, schema, layout=BY_SEARCH_WEEK)
    quotes = (
        with_report_columns(raw_to_silver(feed))
        .filter(has_legid() & all_not_null("search_date"))
        .withColumns(
            {"seats_remaining": F.col("seatsremaining"), "quote_count": F.lit(1)}
        )
        .select(*schema)
    )

    def upsert_batch(batch_df: DataFrame, batch_ids: Batches) -> None:
        upsert(
            table,
            _get_latest_quotes(batch_df),
            ["legid"],
            _get_latest_quotes,
            batch_ids,
        )

    return update_table(
        quotes, table, upsert_batch, lambda: table.read().select(*CURRENT_FARES_SCHEMA)
    )


def _get_latest_quotes(quotes: DataFrame) -> DataFrame:
    quote = F.struct(
        "search_date", *ARRIVAL_ORDER, "flight_date", "fare", "seats_remaining"
    )
    return (
        quotes.groupBy("legid")
        .agg(F.max(quote).alias("newest"), F.sum("quote_count").alias("quote_count"))
        .select("legid", "newest.*", "quote_count")
    )
