"""Data quality checks on the quotes already in silver."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.quotes import (
    QUOTE_KEY,
    ROUTE_KEY,
    with_report_columns,
    all_not_null,
    row_digest,
)
from farehouse.functions.values import tidy_code
from farehouse.schema import SILVER_SCHEMA

_NUMERIC_TYPES = ("int", "float", "double")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, null count, exact distinct count, and range or maximum length.

    All columns are unpivoted together and equal values are pre-aggregated before the shuffle, so
    the table is scanned once regardless of the number of columns.
    """
    columns = [
        (column_no, name, dtype)
        for column_no, (name, dtype) in enumerate(df.dtypes, start=1)
    ]

    def build_stack_row(column_no: int, name: str, dtype: str) -> str:
        if dtype in _NUMERIC_TYPES:
            return f"{column_no}, cast(null AS string), cast({name} AS double)"
        return f"{column_no}, cast({name} AS string), cast(null AS double)"

    stack_args = ", ".join(build_stack_row(*column) for column in columns)
    is_null = F.col("text").isNull() & F.col("number").isNull()
    stats_df = (
        df.selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (column_no, text, number)"
        )
        .groupBy("column_no", "text", "number")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.max(F.length("text")).alias("max_length"),
        )
    )
    schema_df = df.sparkSession.createDataFrame(
        pa.table(list(zip(*columns)), names=["column_no", "column_name", "data_type"]),
        "column_no int, column_name string, data_type string",
    )
    return schema_df.join(stats_df, "column_no", "left").select(
        "column_name",
        "column_no",
        "data_type",
        F.zeroifnull("null_count").alias("null_count"),
        F.zeroifnull("distinct_count").alias("distinct_count"),
        "min_value",
        "max_value",
        F.when(F.col("data_type") == "string", F.col("max_length")).alias("max_length"),
    )


def find_conflicting_quotes(silver: DataFrame) -> DataFrame:
    """Find itineraries with multiple rows on a search day; `version_count` 1 means exact duplicates."""
    versions_df = (
        with_report_columns(silver)
        .filter(all_not_null(*QUOTE_KEY))
        .groupBy(*QUOTE_KEY, "fare", row_digest(SILVER_SCHEMA))
        .count()
    )
    return (
        versions_df.groupBy(*QUOTE_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("version_count"),
            F.min("fare").alias("min_price"),
            F.max("fare").alias("max_price"),
        )
        .filter(F.col("row_count") > 1)
    )


def find_search_day_gaps(silver: DataFrame) -> DataFrame:
    """Find the date ranges with no quotes between consecutive search days of each route.

    `outage_days` counts the days in a gap on which no route has a quote. It is derived by numbering
    the distinct search dates, so gaps are never exploded into individual days.
    """
    route_days_df = (
        with_report_columns(silver)
        .select(*ROUTE_KEY, "search_date")
        .filter(all_not_null(*ROUTE_KEY, "search_date"))
    ).distinct()
    search_days_df = route_days_df.select("search_date").distinct()
    date_window = Window.orderBy("search_date")
    numbered_days_df = search_days_df.withColumn(
        "day_no", F.row_number().over(date_window)
    )

    def lag_by_route(column: str) -> Column:
        return F.lag(column).over(Window.partitionBy(*ROUTE_KEY).orderBy("search_date"))

    days_since_previous = F.datediff("search_date", lag_by_route("search_date"))
    return (
        route_days_df.join(numbered_days_df, "search_date")
        .select(
            *ROUTE_KEY,
            F.date_add(lag_by_route("search_date"), 1).alias("gap_start"),
            F.date_sub("search_date", 1).alias("gap_end"),
            (days_since_previous - 1).alias("gap_days"),
            (days_since_previous - (F.col("day_no") - lag_by_route("day_no"))).alias(
                "outage_days"
            ),
        )
        .filter(F.col("gap_days") > 0)
    )


def find_unlisted_airports(silver: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Find airport codes in quotes that are missing from the lookup table, and suggest a match.

    These codes form separate routes in the gold tables and are excluded from reports by city.
    `likely_code` is the lookup code that matches after trimming and ASCII uppercasing, if any.
    """
    route_counts_df = with_report_columns(silver).groupBy(*ROUTE_KEY).count()
    airport_counts_df = (
        route_counts_df.selectExpr(
            "stack(2, starting_airport, count, 0L, destination_airport, 0L, count)"
        )
        .toDF("airport_code", "as_start", "as_destination")
        .filter(all_not_null("airport_code"))
        .groupBy("airport_code")
        .agg(
            F.sum("as_start").alias("start_count"),
            F.sum("as_destination").alias("end_count"),
        )
    )
    known_codes_df = airports_df.select(F.col("airport_code").alias("likely_code"))
    return airport_counts_df.join(airports_df, "airport_code", "left_anti").join(
        known_codes_df, tidy_code(F.col("airport_code")) == F.col("likely_code"), "left"
    )
