"""Descriptive models: per-airline fare regression and route clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.analytics.routes import aggregate_route_metrics
from farehouse.functions.quotes import (
    days_ahead,
    first_carrier,
    all_not_null,
    filter_priced_quotes,
)
from farehouse.operators.regression import fit_ols_per_group
from farehouse.sources.scratch import materialize

# A standard deviation below this is floating-point noise around a constant.
_MIN_STDDEV = 1e-12


def fit_airline_fare_factors(silver: DataFrame, min_quotes: int = 30) -> DataFrame:
    """Regress fare on distance, days booked in advance and the nonstop flag, per first carrier."""
    quotes_df = (
        filter_priced_quotes(silver, "isnonstop")
        .withColumn("airline_code", first_carrier())
        .filter(
            all_not_null("airline_code")
            & (F.col("totaltraveldistance") > 0)
            & (days_ahead() >= 0)
        )
    )
    features = {
        "per_mile": F.col("totaltraveldistance"),
        "per_day_ahead": days_ahead(),
        "nonstop_extra": F.col("isnonstop"),
    }
    return (
        fit_ols_per_group(quotes_df, ["airline_code"], features, F.col("fare"))
        .filter(F.col("count") >= min_quotes)
        .withColumnRenamed("count", "flight_count")
    )


def cluster_routes(
    silver: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster routes by k-means on their standardised log fare, log distance and nonstop share."""
    routes_df = materialize(aggregate_route_metrics(silver).drop("flight_count"))
    if routes_df.isEmpty():
        return routes_df.withColumn("cluster_id", F.lit(0))
    features = [F.log("avg_price"), F.log("avg_miles"), F.col("nonstop_share")]
    features_df = routes_df.withColumn(
        "features", array_to_vector(F.array(_standardise_features(routes_df, features)))
    )
    # The default solver fails when there are fewer points than clusters.
    kmeans = KMeans(
        k=num_clusters, seed=seed, tol=0.01, solver="row", predictionCol="cluster_id"
    )
    return (
        kmeans.fit(features_df)
        .transform(features_df)
        .select(*routes_df.columns, "cluster_id")
    )


def _standardise_features(df: DataFrame, features: list[Column]) -> list[Column]:
    moments = df.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]
