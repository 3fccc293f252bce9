"""Streaming jobs that incrementally update gold tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.quotes import ROUTE_KEY, with_report_columns, all_not_null
from farehouse.functions.times import utc_date
from farehouse.functions.values import parse_date
from farehouse.plans import gold, gold_updates
from farehouse.plans.silver import raw_to_silver
from farehouse.schema import FEED_SCHEMA
from farehouse.sources.scratch import materialized
from farehouse.sources.table import Batches, Layout, Table
from farehouse.streaming.batches import STREAM_KEY, Stream, update_table

ROUTE_WEEKS_SCHEMA = {
    "starting_airport": "string",
    "destination_airport": "string",
    "week_start": "date",
    "flight_count": "bigint",
    "late_count": "bigint",
    "min_price": "double",
    "avg_price": "double",
}
_WEEKLY_SUM_COLUMNS = ("flight_count", "late_count", "fare_count", "fare_sum")


def keep_airline_prices(feed: DataFrame, folder: str) -> Stream:
    """Merge each batch into the airline summary, which stores running totals for its averages."""
    table = gold_updates.airline_totals_table(feed.sparkSession, folder)
    quotes = raw_to_silver(feed).select(
        "segmentsairlinecode", "segmentsairlinename", "totalfare"
    )
    merge_batch = partial(gold_updates.add_to_airlines, table)
    columns = list(gold.AIRLINE_PRICES.schema)
    return update_table(
        quotes, table, merge_batch, lambda: table.read().select(columns)
    )


def keep_frequent_routes(feed: DataFrame, folder: str) -> Stream:
    """Overwrite the top routes after each batch, using stored running counts for all routes."""
    spark = feed.sparkSession
    schema = gold.FREQUENT_ROUTES.schema
    top_routes = Table(spark, folder, {**schema, "route_rank": "int"})
    counts = Table(spark, f"{folder}/_checkpoint/routes", schema)

    def merge_batch(batch_df: DataFrame, batch_ids: Batches) -> None:
        if not counts.has_applied(STREAM_KEY, batch_ids[STREAM_KEY]):
            combined_df = gold.route_frequencies(batch_df).union(counts.read())
            counts.replace(
                combined_df.groupBy(*ROUTE_KEY).agg(
                    F.sum("frequency").alias("frequency")
                ),
                batch_ids,
            )
            counts.prune()
        top_routes.replace(gold.rank_routes(counts.read()), batch_ids)

    quotes = raw_to_silver(feed).select(
        "startingairport", "destinationairport", "totalfare"
    )
    return update_table(quotes, top_routes, merge_batch)


def keep_route_weeks(feed: DataFrame, folder: str, grace_days: int = 2) -> Stream:
    """Maintain fare aggregates per route and search week in the `weeks` table.

    A week's prices are final `grace_days` after it ends. Later records are counted and written to
    the `late` table, but do not affect prices. Lateness is based on each record's `landed_at`
    rather than a watermark, so results do not depend on micro-batch boundaries.
    """
    spark = feed.sparkSession
    schema = {**ROUTE_WEEKS_SCHEMA, "fare_count": "bigint", "fare_sum": "double"}
    weekly_table = Table(
        spark, f"{folder}/weeks", schema, layout=Layout("week_start", "week_start")
    )
    late_table = Table(spark, f"{folder}/late", {**FEED_SCHEMA, "week_start": "date"})
    days_since_week_start = F.datediff(
        utc_date(F.unix_seconds("landed_at")), "week_start"
    )
    records = (
        feed.withColumn("week_start", F.trunc(parse_date(F.col("searchdate")), "week"))
        .filter(all_not_null("startingairport", "destinationairport", "week_start"))
        .withColumn("is_late", days_since_week_start >= 7 + grace_days)
    )

    def merge_batch(batch_df: DataFrame, batch_ids: Batches) -> None:
        if not late_table.has_applied(STREAM_KEY, batch_ids[STREAM_KEY]):
            late_table.append(batch_df.filter("is_late"), batch_ids)
        with materialized(_aggregate_weekly_totals(batch_df)) as batch_totals:
            existing_totals = weekly_table.read_beside(batch_totals).select(
                batch_totals.columns
            )
            weekly_table.replace_partitions(
                _merge_totals(batch_totals.union(existing_totals)), batches=batch_ids
            )

    return update_table(
        records,
        weekly_table,
        merge_batch,
        read=lambda: weekly_table.read().select(*ROUTE_WEEKS_SCHEMA),
    )


def _aggregate_weekly_totals(records: DataFrame) -> DataFrame:
    on_time_fare = F.when(~F.col("is_late"), F.col("fare"))
    return (
        with_report_columns(raw_to_silver(records))
        .groupBy(*ROUTE_KEY, "week_start")
        .agg(
            F.count_if(~F.col("is_late")).alias("flight_count"),
            F.count_if("is_late").alias("late_count"),
            F.min(on_time_fare).alias("min_price"),
            F.count(on_time_fare).alias("fare_count"),
            F.sum(on_time_fare).alias("fare_sum"),
        )
    )


def _merge_totals(totals: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _WEEKLY_SUM_COLUMNS)
    min_price = F.min("min_price").alias("min_price")
    return gold.with_avg_price(
        totals.groupBy(*ROUTE_KEY, "week_start").agg(min_price, *sums)
    )
