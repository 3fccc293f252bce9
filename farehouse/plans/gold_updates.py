"""Incremental updates to the gold layer as new batches arrive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.quotes import ROUTE_KEY, with_report_columns
from farehouse.plans import gold
from farehouse.sources.table import Batches, Table

log = logging.getLogger(__name__)

_AIRLINE_TOTAL_COLUMNS = ["flight_count", "fare_count", "fare_sum"]


def airline_totals_table(spark: SparkSession, path: str) -> Table:
    """Return the airline summary table, with the sums and counts needed for incremental updates."""
    schema = {
        **gold.AIRLINE_PRICES.schema,
        "fare_count": "bigint",
        "fare_sum": "double",
    }
    return Table(spark, path, schema)


def merge_airline_batch(table: Table, silver: DataFrame, batch_id: str) -> None:
    """Merge a batch of quotes into the airline summary, unless `batch_id` was already applied."""
    if table.has_applied(batch_id):
        log.info("Batch %s is already in %s", batch_id, table.path)
    else:
        add_to_airlines(table, silver, {batch_id: 0})


def add_to_airlines(table: Table, silver: DataFrame, batches: Batches) -> None:
    """Add quotes to the airline summary, and record `batches` in the same commit."""
    totals_df = (
        gold.airline_totals(silver)
        .unionByName(table.read().drop("avg_price"))
        .groupBy(*gold.AIRLINE_KEYS)
        .agg(*(F.sum(name).alias(name) for name in _AIRLINE_TOTAL_COLUMNS))
    )
    table.replace(gold.with_avg_price(totals_df), batches)


def route_rank_changes(
    silver: DataFrame, incoming_df: DataFrame, limit: int = gold.TOP_ROUTES_LIMIT
) -> DataFrame:
    """Compare the top routes before and after appending `incoming_df` to `silver`."""

    def tag_routes(df: DataFrame, is_old: bool) -> DataFrame:
        return with_report_columns(df).select(*ROUTE_KEY, F.lit(is_old).alias("is_old"))

    counts_df = (
        tag_routes(silver, True)
        .union(tag_routes(incoming_df, False))
        .groupBy(*ROUTE_KEY)
        .agg(
            F.count_if("is_old").alias("old_frequency"),
            F.count("*").alias("new_frequency"),
        )
    )

    def get_top_routes(prefix: str) -> DataFrame:
        frequency_col = f"{prefix}_frequency"
        ranked_df = gold.rank_routes(
            counts_df.filter(F.col(frequency_col) > 0), frequency_col, limit
        )
        return ranked_df.withColumnRenamed("route_rank", f"{prefix}_rank")

    movement = (
        F.when(F.col("old_rank").isNull(), "entered")
        .when(F.col("new_rank").isNull(), "left")
        .otherwise("stayed")
    )
    return (
        get_top_routes("old")
        .unionByName(get_top_routes("new"), allowMissingColumns=True)
        .groupBy(*counts_df.columns)
        .agg(F.max("old_rank").alias("old_rank"), F.max("new_rank").alias("new_rank"))
        .withColumn("movement", movement)
    )
