"""Detect distribution drift between incoming quotes and those already stored.

A changed export format, a missing carrier or fares in another currency can pass every
record-level check. They show up as a shift in the distribution of a feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.lists import get_first_element, list_length
from farehouse.functions.quotes import days_ahead, first_carrier
from farehouse.sources.scratch import materialize

# Conventional population stability index (PSI) thresholds for moderate and significant drift.
SHIFTED_FROM, CHANGED_FROM = 0.1, 0.25
# Minimum expected itinerary count in the smaller sample for a level to get its own bin.
_MIN_ITINERARIES_PER_LEVEL = 20


def _drift_features() -> dict[str, Column]:
    def bucketize(value: Column, width: int, num_buckets: int) -> Column:
        return F.width_bucket(value, F.lit(0), F.lit(width * num_buckets), num_buckets)

    return {
        "origin": F.col("startingairport"),
        "destination": F.col("destinationairport"),
        "carrier": first_carrier(),
        "cabin": get_first_element("segmentscabincode"),
        "segments": list_length("segmentsdepartureairportcode"),
        "basic_economy": F.col("isbasiceconomy"),
        "refundable": F.col("isrefundable"),
        "seats": bucketize(F.col("seatsremaining"), 1, 10),
        "days_ahead": bucketize(days_ahead(), 7, 9),
        "distance": bucketize(F.col("totaltraveldistance"), 250, 16),
        "fare": bucketize(F.col("totalfare"), 100, 20),
    }


def _unpivot_features(silver: DataFrame, is_stored: bool) -> DataFrame:
    """Unpivot to one row per quote and feature (`trait`), hashing values to a common `level` type."""
    hashed_features = {
        feature: F.when(value.isNotNull(), F.xxhash64(value))
        for feature, value in _drift_features().items()
    }
    unpivoted_df = silver.withColumns(hashed_features).unpivot(
        [], list(hashed_features), "trait", "level"
    )
    return unpivoted_df.withColumn("is_stored", F.lit(is_stored))


def _count_itineraries(silver: DataFrame) -> int:
    """Return the effective sample size, since quotes of one itinerary share most feature values."""
    return silver.select("legid").distinct().count()


def measure_drift(baseline_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) and a verdict per feature of two silver samples.

    Null is treated as a regular level. Rare levels are pooled into one bin, and the PSI expected
    from sampling noise at these itinerary counts is subtracted. Each count is smoothed by 0.5, so
    a level missing from one sample has a finite weight. The index and the verdict are null if
    either sample is empty.
    """
    sample_sizes = [max(_count_itineraries(df), 1) for df in (baseline_df, incoming_df)]
    counts_df = materialize(
        _unpivot_features(baseline_df, True)
        .union(_unpivot_features(incoming_df, False))
        .groupBy("trait", "level")
        .agg(
            F.count_if("is_stored").alias("old"),
            F.count_if(~F.col("is_stored")).alias("new"),
        )
    )
    totals_df = (
        counts_df.groupBy("trait").sum("old", "new").toDF("trait", "all_old", "all_new")
    )
    old_share = F.try_divide("old", "all_old")
    new_share = F.try_divide("new", "all_new")
    is_common = (old_share + new_share) / 2 * min(
        sample_sizes
    ) >= _MIN_ITINERARIES_PER_LEVEL
    is_null = F.col("level").isNull().cast("int")
    metrics = {
        "new_levels": F.count_if(F.col("old") == 0),
        "lost_levels": F.count_if(F.col("new") == 0),
        "stored_null_share": F.sum(is_null * old_share),
        "delivered_null_share": F.sum(is_null * new_share),
    }
    bins_df = (
        counts_df.join(totals_df, "trait")
        .groupBy("trait", F.when(is_common, F.struct("level")))
        .agg(
            F.sum("old").alias("old"),
            F.sum("new").alias("new"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )

    # PSI is the sum of (q - p) * ln(q / p), rearranged so that no bin needs the smoothed totals.
    old_smoothed = F.col("old") + 0.5
    new_smoothed = F.col("new") + 0.5
    log_ratio = F.log(new_smoothed / old_smoothed)
    raw_psi = F.sum(new_smoothed * log_ratio) / F.sum(new_smoothed) - F.sum(
        old_smoothed * log_ratio
    ) / F.sum(old_smoothed)
    sampling_bias = (F.count("*") - 1) * (1 / sample_sizes[0] + 1 / sample_sizes[1])
    adjusted_psi = F.greatest(raw_psi - sampling_bias, F.lit(0.0))
    stability_index = F.col("stability_index")
    verdict = (
        F.when(stability_index >= CHANGED_FROM, "changed")
        .when(stability_index >= SHIFTED_FROM, "shifted")
        .when(stability_index.isNotNull(), "stable")
    )
    return (
        bins_df.groupBy("trait")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.when((F.sum("old") > 0) & (F.sum("new") > 0), adjusted_psi).alias(
                "stability_index"
            ),
        )
        .withColumn("verdict", verdict)
    )
