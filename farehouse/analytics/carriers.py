"""Per-carrier reports. Unlike the gold table, these split multi-segment airline strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.lists import SEPARATOR, get_element, read_list
from farehouse.functions.quotes import (
    ROUTE_KEY,
    SEARCH_KEY,
    first_carrier,
    with_report_columns,
    all_not_null,
    filter_priced_quotes,
)


def aggregate_fares_by_carrier(silver: DataFrame) -> DataFrame:
    """Return the quote count, mean fare and most frequent name of each carrier on any segment.

    Quotes are pre-aggregated by airline string, so only the few distinct strings need splitting.
    """
    airline_totals = silver.groupBy("segmentsairlinecode", "segmentsairlinename").agg(
        F.count("*").alias("quotes"),
        F.count("totalfare").alias("fare_count"),
        F.sum("totalfare").alias("fare_sum"),
    )
    codes = read_list("segmentsairlinecode")
    position = F.col("index") + 1
    is_single_carrier = F.size(F.array_distinct(F.array_remove(codes, ""))) == 1

    def sum_once_per_quote(amount: Column) -> Column:
        return F.sum(
            F.when(F.array_position(codes, F.col("airline_code")) == position, amount)
        )

    totals_by_name = (
        airline_totals.select("*", F.posexplode(codes).alias("index", "airline_code"))
        .filter(F.col("airline_code") != "")
        .groupBy(
            "airline_code",
            get_element(read_list("segmentsairlinename"), position).alias("name"),
        )
        .agg(
            F.sum("quotes").alias("segments"),
            sum_once_per_quote(F.col("quotes")).alias("quotes"),
            sum_once_per_quote(
                F.when(is_single_carrier, F.col("quotes")).otherwise(0)
            ).alias("sole_quotes"),
            sum_once_per_quote(F.col("fare_count")).alias("fare_count"),
            sum_once_per_quote(F.col("fare_sum")).alias("fare_sum"),
        )
    )
    name_sort_key = F.struct(F.col("name").isNull(), -F.col("segments"), "name")
    return totals_by_name.groupBy("airline_code").agg(
        F.min_by("name", name_sort_key).alias("airline_name"),
        F.sum("quotes").alias("flight_count"),
        F.sum("sole_quotes").alias("sole_carrier_count"),
        F.try_divide(F.sum("fare_sum"), F.sum("fare_count")).alias("avg_price"),
    )


def aggregate_interline_pairs(silver: DataFrame) -> DataFrame:
    """Aggregate counts and mean fares for pairs of different carriers on consecutive segments."""
    codes = F.col("codes")

    def build_interline_pair(code: Column, index: Column) -> Column:
        next_code = get_element(codes, index + 2)
        pair = F.struct(code.alias("from_carrier"), next_code.alias("to_carrier"))
        return F.when((code != "") & (code != next_code), pair)

    from_carrier_total = F.sum("flight_count").over(Window.partitionBy("from_carrier"))
    return (
        silver.filter(F.col("segmentsairlinecode").contains(SEPARATOR))
        .withColumn("codes", read_list("segmentsairlinecode"))
        .select(
            "*",
            F.inline(
                F.array_distinct(
                    F.array_compact(F.transform(codes, build_interline_pair))
                )
            ),
        )
        .groupBy("from_carrier", "to_carrier")
        .agg(
            F.count("*").alias("flight_count"),
            F.count_distinct("legid").alias("itinerary_count"),
            F.avg("totalfare").alias("avg_price"),
        )
        .withColumn("partner_share", F.col("flight_count") / from_carrier_total)
    )


def compute_route_market_shares(silver: DataFrame) -> DataFrame:
    """Compute each first carrier's share of a route's quotes and the route's Herfindahl index."""
    route_window = Window.partitionBy(*ROUTE_KEY)
    shares = (
        with_report_columns(silver)
        .withColumn("airline_code", first_carrier())
        .filter(all_not_null(*ROUTE_KEY, "airline_code"))
        .groupBy(*ROUTE_KEY, "airline_code")
        .agg(F.count("*").alias("flight_count"), F.avg("fare").alias("avg_price"))
        .withColumn(
            "route_share",
            F.col("flight_count") / F.sum("flight_count").over(route_window),
        )
    )
    return shares.select(
        *ROUTE_KEY,
        "airline_code",
        "flight_count",
        "route_share",
        F.rank().over(route_window.orderBy(F.desc("flight_count"))).alias("share_rank"),
        "avg_price",
        F.sum(F.col("route_share") ** 2).over(route_window).alias("concentration"),
    )


def compare_carrier_fares(silver: DataFrame) -> DataFrame:
    """Compare the lowest fares of each carrier pair across the searches where both appear.

    Only single-carrier trips are included. `fare_ratio` is the geometric mean of the fare of
    `carrier_a` (the lower code) divided by that of `carrier_b`. Each search is reduced to one row
    per carrier before the self-join, so the number of pairs does not grow with the quote count.
    """
    carriers = F.array_distinct(F.array_remove(read_list("segmentsairlinecode"), ""))
    min_fares = (
        filter_priced_quotes(silver, *SEARCH_KEY)
        .filter(F.size(carriers) == 1)
        .groupBy(*SEARCH_KEY, F.get(carriers, 0))
        .agg(F.min("fare"))
    )
    pair_key = ["carrier_a", "carrier_b"]
    fare_a = F.col("fare_a")
    fare_b = F.col("fare_b")
    route_comparisons = (
        min_fares.toDF(*SEARCH_KEY, "carrier_a", "fare_a")
        .join(min_fares.toDF(*SEARCH_KEY, "carrier_b", "fare_b"), SEARCH_KEY)
        .filter(F.col("carrier_a") < F.col("carrier_b"))
        .groupBy(*pair_key, *ROUTE_KEY)
        .agg(
            F.count("*").alias("searches"),
            F.count_if(fare_a < fare_b).alias("a_cheaper"),
            F.count_if(fare_b < fare_a).alias("b_cheaper"),
            F.sum(F.log(fare_a / fare_b)).alias("log_ratio"),
        )
    )
    return route_comparisons.groupBy(*pair_key).agg(
        F.sum("searches").alias("search_count"),
        F.count("*").alias("route_count"),
        F.sum("a_cheaper").alias("a_cheaper_count"),
        F.sum("b_cheaper").alias("b_cheaper_count"),
        F.exp(F.sum("log_ratio") / F.sum("searches")).alias("fare_ratio"),
    )
