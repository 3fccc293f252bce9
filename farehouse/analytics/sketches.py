"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.quotes import (
    ROUTE_KEY,
    with_report_columns,
    has_legid,
    all_not_null,
    filter_priced_quotes,
)

PERCENTILES = (10, 50, 90, 99)
# Number of intermediate groups that map-side sketches are merged into before the final merge.
_MERGE_GROUPS = 256


def estimate_distinct_itineraries(
    silver: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct itineraries by origin and search month, with subtotals and a grand total.

    Totals are unions of the per-group HyperLogLog sketches, so an itinerary that appears in
    several months is counted once. With 14 precision bits, the standard error is 0.8 percent.
    """
    group_keys = ["starting_airport", "search_month"]
    return (
        with_report_columns(silver)
        .filter(has_legid() & all_not_null("starting_airport", "search_date"))
        .withColumn("search_month", F.trunc("search_date", "month"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("quotes"),
            F.hll_sketch_agg("legid", precision_bits).alias("seen"),
        )
        .cube(*group_keys)
        .agg(
            F.sum("quotes").alias("flight_count"),
            F.hll_sketch_estimate(F.hll_union_agg("seen")).alias("itinerary_estimate"),
        )
    )


def estimate_route_fare_quantiles(silver: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate fare percentiles per route, with a relative rank error of at most 1 / `accuracy`."""
    fare_quantiles = F.percentile_approx(
        "fare", [percentile / 100 for percentile in PERCENTILES], accuracy
    )
    price_columns = (
        fare_quantiles[i].alias(f"p{percentile}_price")
        for i, percentile in enumerate(PERCENTILES)
    )
    return (
        filter_priced_quotes(silver, *ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(F.count("*").alias("flight_count"), *price_columns)
    )


def find_frequent_fare_codes(silver: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all fare codes with at least `min_share` of the quotes, and none with under half that.

    A frequent-items sketch discards the long tail of rare codes instead of shuffling it. The
    sketch is sized to overestimate a code's share by less than `min_share` / 5.
    """
    max_items_tracked = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        silver.filter(F.col("farebasiscode") != "")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(farebasiscode, {max_items_tracked})"
            ).alias("sketch"),
            F.count("*").alias("quotes"),
        )
        # Group by a constant so empty input returns no rows; a global aggregate would make Spark
        # fail on the missing sketch.
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("quotes").alias("total_count"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (fare_basis_code, estimated_count)",
            "total_count",
        )
        .filter(F.col("estimated_count") >= 0.75 * min_share * F.col("total_count"))
    )
