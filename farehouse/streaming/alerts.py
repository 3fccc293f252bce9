"""Streaming jobs that generate price-drop and bargain alerts for travellers."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.quotes import (
    ROUTE_KEY,
    has_legid,
    all_not_null,
    filter_priced_quotes,
)
from farehouse.operators import quantiles
from farehouse.plans.silver import raw_to_silver
from farehouse.sources.table import Table
from farehouse.streaming.batches import STREAM_KEY, BatchStep, Stream, append_files

THRESHOLDS_SCHEMA = {
    "starting_airport": "string",
    "destination_airport": "string",
    "threshold": "double",
}
PRICE_DROPS_SCHEMA = {
    "record_id": "bigint",
    "legid": "string",
    "fare": "double",
    "previous_low": "double",
    "alert_no": "int",
}
# State table: each itinerary's current minimum fare, plus intermediate lows from the last batch.
_LOWS_SCHEMA = {**PRICE_DROPS_SCHEMA, "is_standing": "boolean"}


def alert_on_price_drops(feed: DataFrame, folder: str) -> Stream:
    """Append each record whose fare is lower than all earlier fares for its itinerary.

    A state table in the checkpoint directory stores each itinerary's minimum fare and alert count.
    Every micro-batch overwrites it and includes its own alerts in the same commit, so a batch
    replayed after a restart emits the same alerts. The job never reads its appended output back.
    """
    state_table = Table(feed.sparkSession, f"{folder}/_checkpoint/lows", _LOWS_SCHEMA)
    quotes = filter_priced_quotes(raw_to_silver(feed)).where(has_legid())
    quotes = quotes.select(
        "legid", F.unix_micros("landed_at").alias("landed"), "record_id", "fare"
    )

    def detect_price_drops(batch_df: DataFrame, batch_id: int) -> DataFrame:
        if not state_table.has_applied(STREAM_KEY, batch_id):
            state_table.replace(
                _track_running_min(state_table.read(), batch_df), {STREAM_KEY: batch_id}
            )
            state_table.prune()
        return (
            state_table.read()
            .where(all_not_null("previous_low"))
            .select(*PRICE_DROPS_SCHEMA)
        )

    candidates = quotes.mapInArrow(_filter_candidate_lows, quotes.schema)
    return append_files(
        candidates, folder, "parquet", BatchStep(detect_price_drops, PRICE_DROPS_SCHEMA)
    )


def _filter_candidate_lows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep only each itinerary's new lows per Arrow batch, so hot keys shuffle fewer rows."""
    for batch in batches:
        batch = batch.sort_by([("landed", "ascending"), ("record_id", "ascending")])
        quotes = batch.select(["legid", "fare"]).to_pandas()
        previous_min = (
            quotes.groupby("legid").fare.cummin().groupby(quotes.legid).shift()
        )
        yield batch.filter((quotes.fare < previous_min.fillna(math.inf)).to_numpy())


def _track_running_min(state_df: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each itinerary's stored minimum (or first quote) and each quote that sets a new low.

    Only new lows have a `previous_low`. All window functions share one shuffle and one sort.
    """
    current_lows = state_df.where("is_standing").select(
        "legid", "fare", F.col("alert_no").alias("raised")
    )
    # `raised` is null for incoming quotes, so the stored minimum sorts first.
    arrival_window = Window.partitionBy("legid").orderBy(
        *map(F.asc_nulls_last, ["raised", "landed", "record_id"])
    )
    preceding_window = arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_alert_count = F.coalesce(F.first("raised").over(arrival_window), F.lit(0))
    return (
        current_lows.unionByName(quotes, allowMissingColumns=True)
        .withColumn("previous_low", F.min("fare").over(preceding_window))
        .where(~all_not_null("previous_low") | (F.col("fare") < F.col("previous_low")))
        .withColumns(
            {
                "alert_no": prior_alert_count + F.row_number().over(arrival_window) - 1,
                "is_standing": F.lead("fare").over(arrival_window).isNull(),
            }
        )
    )


def compute_bargain_thresholds(silver: DataFrame, min_quotes: int = 20) -> DataFrame:
    """Compute the 10th percentile fare for each route with at least `min_quotes` quotes."""
    return (
        quantiles.rank_values(
            filter_priced_quotes(silver, *ROUTE_KEY), ROUTE_KEY, "fare"
        )
        .where(F.col("total") >= min_quotes)
        .groupBy(*ROUTE_KEY)
        .agg(quantiles.nearest_rank_quantile(1, 10).alias("threshold"))
    )


def alert_on_bargains(feed: DataFrame, folder: str, silver: DataFrame) -> Stream:
    """Append each record priced below its route's threshold to the Parquet table in `folder`.

    Thresholds are computed from `silver` on the first run and persisted, so restarts reuse them.
    """
    thresholds = Table(
        silver.sparkSession, f"{folder}/_checkpoint/thresholds", THRESHOLDS_SCHEMA
    )
    if not thresholds.exists:
        thresholds.replace(compute_bargain_thresholds(silver))
    bargains = (
        filter_priced_quotes(raw_to_silver(feed))
        .join(thresholds.read(), ROUTE_KEY)
        .where(F.col("fare") < F.col("threshold"))
        .select("record_id", *ROUTE_KEY, "fare", "threshold")
    )
    return append_files(bargains, folder, "parquet")
