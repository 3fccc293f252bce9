"""Entry points that run the streaming jobs against a data directory.

Each replays its input table as several file deliveries. The job processes one delivery as a
micro-batch, stops, and resumes from its checkpoint for the next. The final output is returned.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farehouse.schema import ARRIVAL_ORDER, RAW_SCHEMA
from farehouse.sources.dataset import read_feed, read_history, read_lines
from farehouse.sources.replay import (
    ExportReplay,
    FeedReplay,
    Replay,
    compute_delivery_cutoffs,
)
from farehouse.sources.scratch import create_scratch_dir
from farehouse.streaming import alerts, ingest, summaries
from farehouse.streaming.batches import StreamJob, watch_exports, watch_feed

NUM_DELIVERIES = 3
_AIRPORT_COLUMNS = ["startingairport", "destinationairport"]


def _run_stream(deliveries: Replay, stream_df: DataFrame, job: StreamJob) -> DataFrame:
    stream = job(stream_df, create_scratch_dir(stream_df.sparkSession, "stream"))
    for _ in deliveries:
        stream.catch_up()
    return stream.read()


def _replay_feed(
    feed: DataFrame, job: StreamJob, columns: Iterable[str] = RAW_SCHEMA
) -> DataFrame:
    """Replay the feed through `job`, writing only `columns` and the arrival order to files."""
    cutoffs = compute_delivery_cutoffs(feed, NUM_DELIVERIES)
    with FeedReplay(feed.select(*ARRIVAL_ORDER, *columns), cutoffs) as deliveries:
        return _run_stream(
            deliveries, watch_feed(feed.sparkSession, deliveries.inbox), job
        )


def stream_silver_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest exports into the silver table as they land in a watched directory.

    Quotes can be queried minutes after they arrive instead of after the next daily run.
    """
    lines = read_lines(spark, data_dir)
    with ExportReplay(
        lines, compute_delivery_cutoffs(lines, NUM_DELIVERIES)
    ) as deliveries:
        return _run_stream(
            deliveries, watch_exports(spark, deliveries.inbox), ingest.ingest_silver
        )


def stream_deduplicate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping the first occurrence of each record.

    The source resends records with new IDs, which would inflate every count.
    """
    deduped_df = _replay_feed(read_feed(spark, data_dir), ingest.deduplicate)
    return deduped_df.select("record_id", "legid", "searchdate", "totalfare")


def stream_current_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each itinerary's latest quote by search date.

    This is the price to show travellers; late records from older searches do not overwrite it.
    """
    columns = ["legid", "searchdate", "flightdate", "totalfare", "seatsremaining"]
    return _replay_feed(read_feed(spark, data_dir), ingest.keep_current_fares, columns)


def stream_avg_price_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the average fare and quote count per airline after each delivery.

    This is the streaming counterpart of the airline gold table.
    """
    columns = ["segmentsairlinecode", "segmentsairlinename", "totalfare"]
    return _replay_feed(
        read_feed(spark, data_dir), summaries.keep_airline_prices, columns
    )


def stream_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the top 100 routes by quote count after each delivery.

    This is the streaming counterpart of the routes gold table.
    """
    return _replay_feed(
        read_feed(spark, data_dir), summaries.keep_frequent_routes, _AIRPORT_COLUMNS
    )


def stream_route_week_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain weekly fare aggregates per route, writing late records to a separate table.

    A week's prices are final and can be published two days after the week ends.
    """
    return _replay_feed(read_feed(spark, data_dir), summaries.keep_route_weeks)


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an alert for each record that sets a new minimum fare for its itinerary.

    Intended for travellers who track one itinerary and only want to be notified of new lows.
    """
    columns = ["legid", "totalfare"]
    return _replay_feed(
        read_feed(spark, data_dir), alerts.alert_on_price_drops, columns
    )


def stream_bargain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an alert for each record below the 10th percentile of its route's historical fares.

    Intended for travellers with flexible dates who are looking for a low fare on a route.
    """
    job = partial(alerts.alert_on_bargains, silver=read_history(spark, data_dir))
    return _replay_feed(
        read_feed(spark, data_dir), job, [*_AIRPORT_COLUMNS, "totalfare"]
    )
