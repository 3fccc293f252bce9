"""Impute missing trip distances in the silver layer from per-segment distances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.geo import great_circle_miles
from farehouse.functions.lists import list_length, null_if_empty, read_list
from farehouse.functions.quotes import all_not_null
from farehouse.operators.quantiles import nearest_rank_quantile, rank_values
from farehouse.plans.silver import silver_table
from farehouse.schema import SILVER_SCHEMA
from farehouse.sources.scratch import materialize
from farehouse.sources.table import Table

# A path is identified by the departure and arrival airports of an itinerary's segments.
_PATH_COLUMNS = ["segmentsdepartureairportcode", "segmentsarrivalairportcode"]


def filled_distances_table(spark: SparkSession, path: str) -> Table:
    """Return a silver table extended with the two columns added by `fill_distances`."""
    schema = {**SILVER_SCHEMA, "filled_miles": "double", "basis": "string"}
    return silver_table(spark, path, schema=schema)


def fill_distances(silver: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Return all silver rows, adding `filled_miles` and `basis` for null or non-positive distances.

    `basis` is `quotes` if every segment has a quoted distance, and `coordinates` if any falls back
    to the great-circle distance. It is `unknown`, with null miles, if a segment has neither or the
    airport lists are inconsistent. Each distinct path is estimated once, and rows that already have
    a distance are never shuffled.
    """
    distance = F.col("totaltraveldistance")
    missing_df = silver.filter(distance.isNull() | (distance <= 0))
    estimates_df = _estimate_path_miles(
        missing_df.select(*_PATH_COLUMNS).distinct(), quoted_miles(silver), airports_df
    )
    filled_df = missing_df.join(
        materialize(estimates_df), _PATH_COLUMNS, "left"
    ).fillna({"basis": "unknown"})
    return silver.filter(distance > 0).unionByName(filled_df, allowMissingColumns=True)


def quoted_miles(silver: DataFrame) -> DataFrame:
    """Return the lower median distance of single-segment itineraries per airport `pair`."""
    is_single_segment = (list_length(_PATH_COLUMNS[0]) == 1) & (
        list_length(_PATH_COLUMNS[1]) == 1
    )
    flights_df = silver.filter(is_single_segment & (F.col("segmentsdistance") > 0))
    ranked_df = rank_values(
        flights_df.withColumn("pair", _airport_pair_key(*_PATH_COLUMNS)),
        ["pair"],
        "segmentsdistance",
    )
    return ranked_df.groupBy("pair").agg(
        nearest_rank_quantile(1, 2).alias("quoted_miles")
    )


def _airport_pair_key(origin_col: str, destination_col: str) -> Column:
    return F.sort_array(F.array(origin_col, destination_col))


def _estimate_path_miles(
    paths_df: DataFrame, quoted_miles_df: DataFrame, airports_df: DataFrame
) -> DataFrame:
    """Return `filled_miles` and `basis` for paths where every segment distance can be estimated."""

    def get_coordinates(endpoint: str) -> DataFrame:
        code = null_if_empty(F.col("airport_code"))
        position = F.struct("latitude", "longitude")
        return airports_df.select(
            code.alias(endpoint), position.alias(f"{endpoint}_position")
        )

    fallback_miles = great_circle_miles(F.col("start_position"), F.col("end_position"))
    all_quoted = F.every(all_not_null("quoted_miles"))
    return (
        paths_df.select(
            *_PATH_COLUMNS,
            F.inline(F.arrays_zip(*map(read_list, _PATH_COLUMNS))).alias(
                "start", "end"
            ),
        )
        .withColumn("pair", _airport_pair_key("start", "end"))
        .join(quoted_miles_df, "pair", "left")
        .join(get_coordinates("start"), "start", "left")
        .join(get_coordinates("end"), "end", "left")
        .withColumn("miles", F.coalesce("quoted_miles", fallback_miles))
        .groupBy(*_PATH_COLUMNS)
        .agg(
            F.when(F.every(all_not_null("miles")), F.sum("miles")).alias(
                "filled_miles"
            ),
            F.when(all_quoted, "quotes").otherwise("coordinates").alias("basis"),
        )
        .filter(all_not_null("filled_miles"))
    )
