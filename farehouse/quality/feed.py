"""Data quality checks on feed records before they are loaded."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.lists import (
    SEPARATOR,
    get_element,
    list_length,
    null_if_empty,
    read_list,
)
from farehouse.functions.quotes import QUOTE_KEY, all_not_null
from farehouse.functions.times import utc_date
from farehouse.functions.values import parse_as, parse_boolean, parse_date
from farehouse.plans.segments import SEGMENT_FIELDS
from farehouse.plans.silver import raw_to_silver
from farehouse.schema import BRONZE_SCHEMA, DATE_FIELDS


def count_coercion_losses(raw_df: DataFrame) -> DataFrame:
    """Count the missing, parseable, multi-segment and malformed values of each typed field.

    Multi-segment and malformed values silently become null in silver.
    """

    def build_field_counts(field: str, data_type: str) -> Column:
        text = F.col(field)
        non_empty_count = F.count_if(text != "")
        parsed_count = F.count(parse_as(text, data_type))
        # Only a date can contain the separator and still parse, if it occurs in the time suffix.
        is_list = text.contains(SEPARATOR)
        list_count = F.count_if(
            is_list & parse_date(text).isNull() if data_type == "date" else is_list
        )
        return F.struct(
            F.lit(field).alias("field_name"),
            (F.count("*") - non_empty_count).alias("missing_count"),
            parsed_count.alias("readable_count"),
            list_count.alias("multi_segment_count"),
            (non_empty_count - parsed_count - list_count).alias("malformed_count"),
        )

    field_types = {**BRONZE_SCHEMA, **dict.fromkeys(DATE_FIELDS, "date")}
    field_counts = [
        build_field_counts(field, dtype)
        for field, dtype in field_types.items()
        if dtype != "string"
    ]
    return raw_df.agg(F.array(field_counts).alias("fields")).select(F.inline("fields"))


def summarise_late_arrivals(
    feed_df: DataFrame, expected_delay_days: int = 1
) -> DataFrame:
    """Summarise record delays and the number of search days affected per UTC landing date."""
    landing_date = utc_date(F.unix_seconds("landed_at")).alias("landing_date")
    date_counts_df = feed_df.groupBy(
        landing_date, parse_date(F.col("searchdate")).alias("search_date")
    ).count()
    delay_days = F.datediff("landing_date", "search_date")

    def count_records_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return date_counts_df.groupBy("landing_date").agg(
        F.sum("count").alias("record_count"),
        count_records_if(delay_days.isNull()).alias("undated_count"),
        count_records_if(delay_days > expected_delay_days).alias("late_count"),
        F.max(delay_days).alias("max_delay_days"),
        F.count("search_date").alias("search_days"),
    )


def reconcile(feed_df: DataFrame, silver: DataFrame) -> DataFrame:
    """Count silver-only, feed-only, same-fare and changed-fare itineraries per search day.

    The inputs are unioned and aggregated once, which avoids a join and tolerates duplicate rows.
    """

    def tag_source(df: DataFrame, is_stored: bool) -> DataFrame:
        tagged_df = df.select(
            *QUOTE_KEY, "totalfare", F.lit(is_stored).alias("is_stored")
        )
        return tagged_df.filter(all_not_null(*QUOTE_KEY))

    is_stored = F.col("is_stored")
    comparison_df = (
        tag_source(silver, True)
        .union(tag_source(raw_to_silver(feed_df), False))
        .groupBy(*QUOTE_KEY)
        .agg(
            F.bool_or(is_stored).alias("in_silver"),
            F.bool_or(~is_stored).alias("in_feed"),
            F.min(F.when(is_stored, F.col("totalfare")))
            .eqNullSafe(F.min(F.when(~is_stored, F.col("totalfare"))))
            .alias("fares_agree"),
        )
    )
    in_both = F.col("in_silver") & F.col("in_feed")
    return comparison_df.groupBy("search_date").agg(
        F.count_if(~F.col("in_feed")).alias("silver_only"),
        F.count_if(~F.col("in_silver")).alias("feed_only"),
        F.count_if(in_both & F.col("fares_agree")).alias("same_fare"),
        F.count_if(in_both & ~F.col("fares_agree")).alias("changed_fare"),
    )


def find_segment_inconsistencies(feed_df: DataFrame) -> DataFrame:
    """Return one row for each segment consistency check that a record fails."""

    def any_pair_matches(
        left: Column, predicate: Callable[[Column, Column], Column], right: Column
    ) -> Column:
        return F.array_contains(F.zip_with(left, right, predicate), True)

    def codes_differ(left: Column, right: Column) -> Column:
        return null_if_empty(left) != null_if_empty(right)

    def drop_first(values: Column) -> Column:
        return F.slice(values, 2, F.size(values))

    def parse_epochs(column: str) -> Column:
        return F.transform(
            read_list(SEGMENT_FIELDS[column]), lambda text: parse_as(text, "bigint")
        )

    segment_arrays = {
        "origins": read_list(SEGMENT_FIELDS["departure_airport"]),
        "stops": read_list(SEGMENT_FIELDS["arrival_airport"]),
        "departures": parse_epochs("departure_epoch"),
        "arrivals": parse_epochs("arrival_epoch"),
    }
    # Exports omit unknown aircraft, so the equipment list may be shorter than the others.
    lengths = [
        list_length(field)
        for name, field in SEGMENT_FIELDS.items()
        if name != "equipment"
    ]
    origins, stops, departures, arrivals = map(F.col, segment_arrays)
    is_nonstop = parse_boolean(F.col("isnonstop"))
    failure_conditions = {
        "uneven_lists": F.size(F.array_distinct(F.array(lengths))) > 1,
        "wrong_endpoints": (get_element(origins, 1) != F.col("startingairport"))
        | (get_element(stops, -1) != F.col("destinationairport")),
        "broken_chain": any_pair_matches(stops, codes_differ, drop_first(origins)),
        "time_order": any_pair_matches(arrivals, operator.le, departures)
        | any_pair_matches(arrivals, operator.gt, drop_first(departures)),
        "nonstop_flag": (is_nonstop & (F.size(origins) > 1))
        | (~is_nonstop & (F.size(origins) == 1)),
    }
    failed_checks = F.array(
        [F.when(condition, name) for name, condition in failure_conditions.items()]
    )
    return (
        feed_df.withColumns(segment_arrays)
        .withColumn("found", failed_checks)
        .select("record_id", F.explode_outer("found").alias("problem"))
        .filter(all_not_null("problem"))
    )
