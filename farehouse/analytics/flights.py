"""Flight reports: timetable, aircraft usage, local times and layovers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.analytics.routes import with_airports
from farehouse.functions import times
from farehouse.functions.lists import (
    SEPARATOR,
    get_element,
    get_first_element,
    null_if_empty,
    read_list,
)
from farehouse.functions.quotes import has_legid, all_not_null
from farehouse.functions.values import parse_as
from farehouse.operators import quantiles
from farehouse.plans.segments import explode_segments
from farehouse.schema import ARRIVAL_ORDER

FLIGHT_KEY = ["airline_code", "departure_airport", "arrival_airport", "departure_epoch"]
_MILLIS_PER_MINUTE = 60_000
_SCHEDULE_FIELDS = {
    "departure_times": "segmentsdeparturetimeraw",
    "stops": "segmentsarrivalairportcode",
    "aircraft": "segmentsequipmentdescription",
}


def build_timetable(feed: DataFrame) -> DataFrame:
    """Return one row per flight, with the arrival time and aircraft from its latest record."""
    detail_columns = ["arrival_epoch", "equipment"]
    latest_record = F.max(F.struct(*ARRIVAL_ORDER, "segment_no", *detail_columns))
    return (
        explode_segments(
            feed, FLIGHT_KEY + detail_columns, keep=[*ARRIVAL_ORDER, "legid"]
        )
        .filter(all_not_null(*FLIGHT_KEY))
        .groupBy(*FLIGHT_KEY)
        .agg(
            *(latest_record[name].alias(name) for name in detail_columns),
            F.count("*").alias("sighting_count"),
            F.count_distinct("legid").alias("itinerary_count"),
        )
    )


def aggregate_aircraft_usage(flights: DataFrame) -> DataFrame:
    """Aggregate the output of `build_timetable` by carrier and aircraft type.

    Duration metrics only include flights that last between one second and one day.
    """
    duration_seconds = F.try_subtract("arrival_epoch", "departure_epoch")
    block_seconds = F.when(
        duration_seconds.between(1, times.SECONDS_PER_DAY), duration_seconds
    )
    carrier_flight_count = F.sum("flight_count").over(
        Window.partitionBy("airline_code")
    )
    return (
        flights.groupBy("airline_code", "equipment")
        .agg(
            F.count("*").alias("flight_count"),
            F.count_distinct("departure_airport", "arrival_airport").alias(
                "airport_pair_count"
            ),
            (F.sum(block_seconds) / times.SECONDS_PER_HOUR).alias("block_hours"),
            (F.avg(block_seconds) / 60).alias("avg_minutes"),
        )
        .withColumn("fleet_share", F.col("flight_count") / carrier_flight_count)
    )


def find_peak_hours(flights: DataFrame) -> DataFrame:
    """Find the 60-minute window with the most departures per airport and UTC day.

    Takes the output of `build_timetable`. `peak_epoch` is the departure time that starts the
    earliest peak window. A window can cross midnight, so the first hour of each day is also copied
    into the previous day's partition, making each partition self-contained.
    """
    departure = F.col("departure_epoch")
    lookahead_seconds = times.SECONDS_PER_HOUR - 1
    partition_dates = F.array_distinct(
        F.array(
            times.utc_date(departure), times.utc_date(departure - lookahead_seconds)
        )
    )
    hour_window = (
        Window.partitionBy("airport", "utc_date")
        .orderBy(departure)
        .rangeBetween(0, lookahead_seconds)
    )
    return (
        flights.filter((departure > 0) & (departure < times.START_OF_YEAR_2100))
        .groupBy(F.col("departure_airport").alias("airport"), departure)
        .count()
        .withColumn("utc_date", F.explode(partition_dates))
        .withColumn("in_hour", F.sum("count").over(hour_window))
        .filter(F.col("utc_date") == times.utc_date(departure))
        .groupBy("airport", "utc_date")
        .agg(
            F.sum("count").alias("departure_count"),
            F.max("in_hour").alias("peak_count"),
            F.min_by(departure, F.struct(-F.col("in_hour"), departure)).alias(
                "peak_epoch"
            ),
        )
    )


def detect_schedule_changes(silver: DataFrame) -> DataFrame:
    """Detect changes to an itinerary's departure times, stops or aircraft between search dates.

    Each aspect is compared with its last known value. Dates on which an itinerary's quotes have
    no value or conflicting values for an aspect are ignored for that aspect.
    """
    itinerary_window = Window.partitionBy("legid").orderBy("search_date")
    preceding_window = itinerary_window.rowsBetween(Window.unboundedPreceding, -1)

    def get_unique_value(field: str) -> Column:
        value = null_if_empty(F.col(field))
        return F.when(F.min(value) == F.max(value), F.min(value))

    changes = (
        F.struct(
            F.lit(aspect).alias("aspect"),
            F.last(aspect, ignorenulls=True).over(preceding_window).alias("old_value"),
            F.col(aspect).alias("new_value"),
        )
        for aspect in _SCHEDULE_FIELDS
    )
    return (
        silver.filter(has_legid() & all_not_null("search_date"))
        .groupBy("legid", "search_date")
        .agg(
            *(
                get_unique_value(field).alias(aspect)
                for aspect, field in _SCHEDULE_FIELDS.items()
            )
        )
        .withColumn("changes", F.array(*changes))
        .select("legid", "search_date", F.inline("changes"))
        .filter(F.col("old_value") != F.col("new_value"))
    )


def compute_local_times(feed: DataFrame, airports: DataFrame) -> DataFrame:
    """Convert each record's departure and arrival to its origin and destination time zones."""

    def null_if_out_of_range(name: str) -> Column:
        return F.when(F.col(name).between(0, times.START_OF_YEAR_2100 - 1), F.col(name))

    epoch_columns = ("departure", "arrival")
    trips = (
        feed.select(
            "record_id",
            F.col("startingairport").alias("starting_airport"),
            F.col("destinationairport").alias("destination_airport"),
            get_first_element("segmentsdeparturetimeepochseconds").alias("departure"),
            get_element(read_list("segmentsarrivaltimeepochseconds"), -1).alias(
                "arrival"
            ),
        )
        .withColumns({name: parse_as(F.col(name), "bigint") for name in epoch_columns})
        .withColumns({name: null_if_out_of_range(name) for name in epoch_columns})
    )
    valid_tz_airports = airports.filter(
        times.is_iana_zone(feed.sparkSession, F.col("time_zone"))
    )
    departure = F.col("departure")
    arrival = F.col("arrival")
    return with_airports(trips, valid_tz_airports).select(
        "record_id",
        times.format_epoch_seconds(departure, F.col("origin.time_zone")).alias(
            "departure_local"
        ),
        times.format_epoch_seconds(arrival, F.col("destination.time_zone")).alias(
            "arrival_local"
        ),
        (arrival - departure).alias("trip_seconds"),
    )


def _extract_layovers(silver: DataFrame) -> DataFrame:
    """Return the `airport` and `minutes` of each same-airport layover between adjacent segments.

    `minutes` is null if either timestamp cannot be parsed or the departure precedes the arrival.
    """
    inbound_position = F.col("onward") - 1
    outbound_position = F.col("onward")
    arrival = F.col("lands")
    departure = F.col("leaves")
    layover_millis = F.col("waiting")
    return (
        silver.filter(F.col("segmentsdepartureairportcode").contains(SEPARATOR))
        .select(
            read_list("segmentsarrivalairportcode").alias("stops"),
            read_list("segmentsdepartureairportcode").alias("origins"),
            read_list("segmentsarrivaltimeraw").alias("arrivals"),
            read_list("segmentsdeparturetimeraw").alias("departures"),
        )
        .withColumn("onward", F.explode(F.sequence(F.lit(2), F.size("origins"))))
        .filter(
            get_element("stops", inbound_position)
            == get_element("origins", outbound_position)
        )
        .withColumn("lands", get_element("arrivals", inbound_position))
        .withColumn("leaves", get_element("departures", outbound_position))
        .withColumn(
            "waiting",
            times.parse_epoch_millis(departure) - times.parse_epoch_millis(arrival),
        )
        .select(
            get_element("stops", inbound_position).alias("airport"),
            F.when(layover_millis >= 0, layover_millis / _MILLIS_PER_MINUTE).alias(
                "minutes"
            ),
            (F.substring(arrival, 1, 10) != F.substring(departure, 1, 10)).alias(
                "overnight"
            ),
        )
    )


def aggregate_layovers(silver: DataFrame) -> DataFrame:
    """Compute the count, mean duration and exact median duration of layovers per airport."""
    is_overnight = F.col("overnight") & all_not_null("value")
    return (
        quantiles.rank_values(
            _extract_layovers(silver), ["airport"], "minutes", "overnight"
        )
        .groupBy("airport")
        .agg(
            quantiles.value_count().alias("connection_count"),
            quantiles.mean().alias("avg_minutes"),
            quantiles.nearest_rank_quantile(1, 2).alias("median_minutes"),
            F.sum(F.when(is_overnight, F.col("count")).otherwise(0)).alias(
                "overnight_count"
            ),
        )
        .filter(F.col("connection_count") > 0)
    )
