"""Route and market reports: travel times, distances and fares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.geo import great_circle_miles
from farehouse.functions.quotes import (
    ROUTE_KEY,
    with_report_columns,
    all_not_null,
    filter_priced_quotes,
)
from farehouse.functions.times import parse_duration_minutes
from farehouse.operators import quantiles


def with_airports(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Left join the airport lookup to add `origin` and `destination` struct columns.

    The struct is null for unmatched airports. Spark auto-broadcasts the lookup based on file size.
    """
    for join_key, struct_name in zip(ROUTE_KEY, ("origin", "destination")):
        lookup = airports.select(
            F.col("airport_code").alias(join_key), F.struct("*").alias(struct_name)
        )
        df = df.join(lookup, join_key, "left")
    return df


def aggregate_travel_times(silver: DataFrame) -> DataFrame:
    """Compute the minimum, mean and 90th-percentile trip duration per route, in minutes."""
    # Pre-aggregate so each distinct duration string is parsed once per route, not once per quote.
    duration_counts = (
        with_report_columns(silver)
        .filter(all_not_null(*ROUTE_KEY))
        .groupBy(*ROUTE_KEY, "travelduration")
        .count()
        .withColumn("value", parse_duration_minutes(F.col("travelduration")))
    )
    return (
        quantiles.rank_counts(duration_counts, ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(
            F.sum("count").alias("flight_count"),
            (F.sum("count") - quantiles.value_count()).alias("unreadable_count"),
            F.min("value").alias("min_minutes"),
            quantiles.mean().alias("avg_minutes"),
            quantiles.nearest_rank_quantile(9, 10).alias("p90_minutes"),
        )
    )


def aggregate_route_metrics(silver: DataFrame) -> DataFrame:
    """Compute mean fare, mean distance and nonstop share per route.

    Only quotes with both a fare and a positive distance are included.
    """
    return (
        filter_priced_quotes(silver, *ROUTE_KEY)
        .filter(F.col("totaltraveldistance") > 0)
        .groupBy(*ROUTE_KEY)
        .agg(
            F.count("*").alias("flight_count"),
            F.avg("fare").alias("avg_price"),
            F.avg("totaltraveldistance").alias("avg_miles"),
            (F.count_if("isnonstop") / F.count("*")).alias("nonstop_share"),
        )
    )


def fare_per_mile(silver: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute each route's fare per mile flown and its ratio of flown to great-circle distance."""
    direct_miles = great_circle_miles(F.col("origin"), F.col("destination"))
    return with_airports(aggregate_route_metrics(silver), airports).select(
        *ROUTE_KEY,
        "flight_count",
        "avg_miles",
        (F.col("avg_price") / F.col("avg_miles")).alias("fare_per_mile"),
        direct_miles.alias("direct_miles"),
        F.try_divide("avg_miles", direct_miles).alias("detour_ratio"),
    )


def aggregate_city_pair_markets(silver: DataFrame, airports: DataFrame) -> DataFrame:
    """Aggregate routes into city-pair markets, across all airports and both directions."""
    route_totals = (
        with_report_columns(silver)
        .groupBy(*ROUTE_KEY)
        .agg(
            F.count("*").alias("quotes"),
            F.count("fare").alias("fare_count"),
            F.sum("fare").alias("fare_sum"),
        )
    )
    from_city = F.col("origin.city")
    to_city = F.col("destination.city")
    return (
        with_airports(route_totals, airports)
        .filter(from_city != to_city)
        .groupBy(
            F.least(from_city, to_city).alias("city_a"),
            F.greatest(from_city, to_city).alias("city_b"),
        )
        .agg(
            F.sum("quotes").alias("flight_count"),
            F.sum(F.when(from_city < to_city, F.col("quotes")).otherwise(0)).alias(
                "a_to_b_count"
            ),
            F.count("*").alias("route_count"),
            F.try_divide(F.sum("fare_sum"), F.sum("fare_count")).alias("avg_price"),
        )
    )
