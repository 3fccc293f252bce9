"""SCD Type 2 history of each itinerary's daily minimum fare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farehouse.functions.quotes import has_legid, filter_priced_quotes
from farehouse.operators.merge import upsert
from farehouse.sources.scratch import materialized
from farehouse.sources.table import Layout, Table

PERIOD_SCHEMA = {
    "legid": "string",
    "valid_from": "date",
    "valid_to": "date",
    "fare": "double",
    "observed_days": "bigint",
}


def period_table(spark: SparkSession, path: str) -> Table:
    """Return the table of fare validity periods.

    Each period stores its observed `days`, because a late-arriving quote may split it between two
    of them. The table is partitioned by the month of the itinerary's `first_seen` date, so a merge
    does not rewrite partitions that only hold itineraries no longer on sale.
    """
    schema = {**PERIOD_SCHEMA, "days": "array<date>", "first_seen": "date"}
    return Table(
        spark, path, schema, layout=Layout("first_month", "first_seen", "month")
    )


def daily_fares(silver: DataFrame) -> DataFrame:
    """Return the minimum positive fare per itinerary and search date."""
    return _min_fare_per_day(
        filter_priced_quotes(silver, "search_date").filter(has_legid())
    )


def _min_fare_per_day(fares_df: DataFrame) -> DataFrame:
    return fares_df.groupBy("legid", "search_date").agg(F.min("fare").alias("fare"))


def to_periods(daily_fares_df: DataFrame) -> DataFrame:
    """Collapse consecutive observations of the same fare into validity periods.

    Each itinerary's latest period has a null `valid_to`.
    """
    day_window = Window.partitionBy("legid").orderBy("search_date")
    period_window = Window.partitionBy("legid").orderBy("valid_from")
    fare_changed = ~F.col("fare").eqNullSafe(F.lag("fare").over(day_window))
    return (
        daily_fares_df.withColumn(
            "change_day", F.when(fare_changed, F.col("search_date"))
        )
        .withColumn("valid_from", F.max("change_day").over(day_window))
        .groupBy("legid", "valid_from", "fare")
        .agg(F.sort_array(F.collect_list("search_date")).alias("days"))
        .withColumns(
            {
                "valid_to": F.lead("valid_from").over(period_window),
                "first_seen": F.first("valid_from").over(period_window),
                "observed_days": F.size("days").cast("bigint"),
            }
        )
    )


def merge_fares(table: Table, silver: DataFrame) -> None:
    """Merge new or late-arriving quotes into the history, with the same result as a full rebuild.

    Only itineraries present in `silver` are exploded into daily fares and recomputed.
    """
    if not table.exists:
        table.replace(to_periods(daily_fares(silver)))
        return
    with materialized(daily_fares(silver)) as incoming_df:
        affected_df = table.read().join(incoming_df, "legid", "left_semi")
        existing_df = affected_df.select(
            "legid", F.explode("days").alias("search_date"), "fare"
        )
        upsert(
            table,
            to_periods(_min_fare_per_day(existing_df.unionByName(incoming_df))),
            ["legid"],
        )
