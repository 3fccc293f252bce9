"""Fare reports: distributions, outliers and prices by ticket conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.lists import get_element, read_list
from farehouse.functions.quotes import (
    ROUTE_KEY,
    first_carrier,
    with_report_columns,
    all_not_null,
    filter_priced_quotes,
)
from farehouse.functions.times import parse_local_hour
from farehouse.operators import quantiles
from farehouse.sources.scratch import materialize

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def compute_monthly_fare_distribution(silver: DataFrame) -> DataFrame:
    """Compute the min, max, mean and exact interpolated quartiles of fares per calendar month."""
    quotes = with_report_columns(silver).withColumn(
        "flight_month", F.trunc("flight_date", "month")
    )
    return (
        quantiles.rank_values(quotes, ["flight_month"], "fare")
        .groupBy("flight_month")
        .agg(
            F.min("value").alias("min_price"),
            quantiles.interpolated_quantile(0.25).alias("q1_price"),
            quantiles.interpolated_quantile(0.5).alias("median_price"),
            quantiles.interpolated_quantile(0.75).alias("q3_price"),
            F.max("value").alias("max_price"),
            quantiles.mean().alias("avg_price"),
            F.sum("count").alias("flight_count"),
        )
    )


def find_fare_outliers(
    silver: DataFrame, iqr_multiplier: float = 3.0, min_quotes: int = 20
) -> DataFrame:
    """Return quotes priced more than `iqr_multiplier` IQRs below their route's Q1 or above Q3."""
    quotes = with_report_columns(silver).filter(all_not_null(*ROUTE_KEY, "totalfare"))
    quartiles = materialize(
        quantiles.rank_values(quotes, ROUTE_KEY, "fare")
        .filter(F.col("total") >= min_quotes)
        .groupBy(*ROUTE_KEY)
        .agg(
            quantiles.nearest_rank_quantile(1, 4).alias("q1_price"),
            quantiles.nearest_rank_quantile(3, 4).alias("q3_price"),
        )
    )
    fare = F.col("fare")
    q1 = F.col("q1_price")
    q3 = F.col("q3_price")
    margin = iqr_multiplier * (q3 - q1)
    outlier_side = F.when(fare < q1 - margin, "low").when(fare > q3 + margin, "high")
    return (
        quotes.join(quartiles, ROUTE_KEY)
        .select(
            *ROUTE_KEY, "legid", "search_date", fare, q1, q3, outlier_side.alias("side")
        )
        .filter(all_not_null("side"))
    )


def aggregate_fares_by_product(silver: DataFrame) -> DataFrame:
    """Aggregate mean fares and the base fare share by carrier, cabin and ticket conditions."""
    product_key = ["airline_code", "cabin", "isbasiceconomy", "isrefundable"]
    totals_by_raw_cabin = (
        silver.filter(
            (F.col("basefare") > 0) & (F.col("totalfare") >= F.col("basefare"))
        )
        .withColumns(
            {"airline_code": first_carrier(), "cabin": F.col("segmentscabincode")}
        )
        .groupBy(*product_key)
        .agg(
            F.count("*").alias("quotes"),
            F.sum("basefare").alias("base_sum"),
            F.sum("totalfare").alias("fare_sum"),
        )
    )
    cabins = F.array_distinct(F.array_remove(read_list("cabin"), ""))
    return (
        totals_by_raw_cabin.withColumn(
            "cabin",
            F.when(F.size(cabins) > 1, "mixed").otherwise(get_element(cabins, 1)),
        )
        .groupBy(*product_key)
        .agg(
            F.sum("quotes").alias("flight_count"),
            (F.sum("base_sum") / F.sum("quotes")).alias("avg_base_fare"),
            (F.sum("fare_sum") / F.sum("quotes")).alias("avg_price"),
            (F.sum("base_sum") / F.sum("fare_sum")).alias("base_share"),
        )
    )


def pivot_fares_by_hour_and_weekday(silver: DataFrame) -> DataFrame:
    """Compute mean fares per origin and local departure hour, pivoted by weekday."""
    weekday_averages = (
        F.avg(F.when(F.weekday("flight_date") == day_index, F.col("fare"))).alias(
            f"{day}_price"
        )
        for day_index, day in enumerate(WEEKDAYS)
    )
    return (
        filter_priced_quotes(silver, "starting_airport", "flight_date")
        .withColumn(
            "departure_hour", parse_local_hour(F.col("segmentsdeparturetimeraw"))
        )
        .filter(all_not_null("departure_hour"))
        .groupBy("starting_airport", "departure_hour")
        .agg(F.count("*").alias("flight_count"), *weekday_averages)
    )
