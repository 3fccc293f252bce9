"""Predict the probability that an itinerary's fare rises the next day, for buy-or-wait decisions."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.analytics.trends import get_cheapest_daily_quotes
from farehouse.functions.quotes import days_ahead, all_not_null
from farehouse.sources.scratch import materialize

# Maximum level of each daily itinerary feature. Advance-purchase fares expire on specific days
# and the last few seats sell out, so features are one-hot encoded to give each level its own weight.
_FEATURE_CAPS = {"days_ahead": 60, "seats": 10, "last_move": 2}


def _build_examples(silver: DataFrame) -> DataFrame:
    """Return one row per itinerary and day, with label `rose` and `traits` such as `seats=3`."""

    def format_feature(name: str, value: Column) -> Column:
        level = F.when(value >= 0, F.least(value, F.lit(_FEATURE_CAPS[name])))
        return F.concat_ws("=", F.lit(name), level.cast("int"))

    fare = F.col("fare")
    prev_fare = F.lag(fare).over(Window.partitionBy("legid").orderBy("search_date"))
    feature_tokens = F.array(
        format_feature("days_ahead", days_ahead()),
        format_feature("seats", F.col("seats_remaining")),
        format_feature("last_move", F.signum(fare - prev_fare) + 1),
    )
    return get_cheapest_daily_quotes(silver, "flight_date").select(
        "legid",
        "search_date",
        (F.col("next_fare") > fare).alias("rose"),
        feature_tokens.alias("traits"),
    )


def _one_hot_encode(df: DataFrame) -> DataFrame:
    """One-hot encode `traits` into `features`. Each feature also has a slot for missing values."""
    levels = [
        f"{name}={level}"
        for name, cap in _FEATURE_CAPS.items()
        for level in range(cap + 1)
    ]
    encoder = CountVectorizerModel.from_vocabulary(
        [*_FEATURE_CAPS, *levels], "traits", "features"
    )
    return encoder.transform(df)


def predict_rises(silver: DataFrame, since: date) -> DataFrame:
    """Train on the days before `since` and predict `rise_probability` for each day from then on.

    Rows with the same features and label are aggregated into one weighted example, so the logistic
    regression iterates over a few thousand rows regardless of history length. With no training
    data, the probability is 0.5.
    """
    examples_df = materialize(_build_examples(silver))
    history_df = examples_df.filter(
        (F.col("search_date") < since) & all_not_null("rose")
    )
    training_df = materialize(
        history_df.groupBy("traits", F.col("rose").cast("int").alias("label")).count()
    )
    scoring_df = examples_df.filter(F.col("search_date") >= since)
    probability = F.lit(0.5)
    if not training_df.isEmpty():
        estimator = LogisticRegression(
            family="binomial", weightCol="count", regParam=1e-3, tol=1e-4
        )
        scoring_df = estimator.fit(_one_hot_encode(training_df)).transform(
            _one_hot_encode(scoring_df)
        )
        probability = vector_to_array(F.col("probability"))[1]
    return scoring_df.select(
        "legid", "search_date", "rose", probability.alias("rise_probability")
    )
