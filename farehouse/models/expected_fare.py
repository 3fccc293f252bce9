"""Predict the expected fare of a quote and score how anomalous its actual fare is.

Fare effects are multiplicative, such as a business class premium or an advance-purchase discount,
so the model is additive in log fare. Cabin and carrier effects and per-route residuals are stored
in tables and joined at scoring time, so there is no limit on their
cardinality.
"""

from __future__ import annotations

import json
import logging
import math
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.lists import get_first_element
from farehouse.functions.quotes import (
    ROUTE_KEY,
    days_ahead,
    first_carrier,
    with_report_columns,
    filter_priced_quotes,
)
from farehouse.operators.effects import (
    Effects,
    Factors,
    add_table_effects,
    fit_effect_table,
    fit_effects,
)
from farehouse.sources.scratch import materialized
from farehouse.sources.storage import Storage

log = logging.getLogger(__name__)

# Shrinkage: a route's level and dispersion outweigh the global prior beyond this many quotes.
_LEVEL_PRIOR_WEIGHT = 10
_DISPERSION_PRIOR_WEIGHT = 100
_MIN_DISPERSION = 0.05
_MAX_BOOKING_DAYS = 60
_DISTANCE_BINS_PER_DOUBLING = 4
# Ratio of standard deviation to median absolute deviation (MAD) for a normal distribution.
_MAD_SCALE_FACTOR = 1.4826
_MEDIAN_ACCURACY = 200

# Distance cannot explain the fare of quotes that lack it, so they get a separate level per route.
_MARKET_KEYS = [*ROUTE_KEY, "has_distance"]

MISTAKE_REPORT_COLUMNS = [
    "record_id",
    "legid",
    *ROUTE_KEY,
    "fare",
    "expected_fare",
    "mistake_score",
    "verdict",
]


def _high_cardinality_factors() -> Factors:
    return {"cabin": get_first_element("segmentscabincode"), "carrier": first_carrier()}


def _low_cardinality_factors() -> Factors:
    """Return the low-cardinality factors, which have fewer than 250 levels in total.

    Fares, fare code and itinerary id are deliberately excluded.
    """
    lead_days = days_ahead()
    return {
        "conditions": F.struct("isbasiceconomy", "isrefundable", "isnonstop"),
        "distance": F.floor(
            F.log2("totaltraveldistance") * _DISTANCE_BINS_PER_DOUBLING
        ),
        "days_ahead": F.when(
            lead_days >= 0, F.least(lead_days, F.lit(_MAX_BOOKING_DAYS))
        ),
        "month": F.month("flight_date"),
        "weekday": F.weekday("flight_date"),
    }


def _with_global_prediction(
    quotes: DataFrame, effects: Effects, code_effects: DataFrame
) -> DataFrame:
    has_distance = F.zeroifnull("totaltraveldistance") > 0
    prediction = effects.predict(_low_cardinality_factors())
    quotes = quotes.withColumns({"general": prediction, "has_distance": has_distance})
    return add_table_effects(
        quotes, code_effects, _high_cardinality_factors(), to="general"
    )


def _write_market_stats(residuals: DataFrame, path: str) -> None:
    """Write each market's shrunken mean residual (`level`) and the MAD around it (`miss`).

    The MAD depends on the level, so it is computed in a second pass.
    """
    level = F.sum("error") / (F.count("*") + _LEVEL_PRIOR_WEIGHT)
    mad = F.percentile_approx(
        F.abs(F.col("error") - F.col("level")), 0.5, _MEDIAN_ACCURACY
    )
    with materialized(
        residuals.groupBy(*_MARKET_KEYS).agg(level.alias("level"))
    ) as levels:
        by_market = residuals.join(levels, _MARKET_KEYS).groupBy(*_MARKET_KEYS, "level")
        by_market.agg(F.count("*").alias("quotes"), mad.alias("miss")).write.parquet(
            path
        )


def train(silver: DataFrame, model_dir: str) -> None:
    """Fit the model on all quotes with a positive fare and save it to a new `model_dir`.

    If there are no such quotes, the model predicts one dollar and flags no fare as anomalous.
    """
    spark = silver.sparkSession
    quotes = filter_priced_quotes(silver)
    effects = fit_effects(quotes, _low_cardinality_factors(), F.log("fare"))
    partial_residual = F.log("fare") - effects.predict(_low_cardinality_factors())
    fit_effect_table(
        quotes, _high_cardinality_factors(), partial_residual
    ).write.parquet(f"{model_dir}/codes")
    predictions = _with_global_prediction(
        quotes, effects, spark.read.parquet(f"{model_dir}/codes")
    )
    residual = (F.log("fare") - F.col("general")).alias("error")
    with materialized(predictions.select(*_MARKET_KEYS, residual)) as residuals:
        _write_market_stats(residuals, f"{model_dir}/markets")
    markets = spark.read.parquet(f"{model_dir}/markets")
    global_mad = markets.selectExpr("sum(miss * quotes) / sum(quotes)").first()[0]
    if global_mad is None:
        log.warning("The model in %s had no fares to learn from", model_dir)
        global_mad = math.inf
    # Write model.json last, so that any model that can be loaded is complete.
    model_json = json.dumps(
        {"effects": asdict(effects), "usual_miss": global_mad}, indent=1
    )
    Storage(spark, model_dir).publish(f"{model_dir}/model.json", model_json.encode())


@dataclass(frozen=True)
class FareModel:
    """An expected-fare model saved by `train`."""

    effects: Effects
    usual_miss: float
    codes: DataFrame
    markets: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> FareModel:
        params = json.loads(Storage(spark, model_dir).read(f"{model_dir}/model.json"))
        tables = (
            spark.read.parquet(f"{model_dir}/{name}") for name in ("codes", "markets")
        )
        return cls(Effects(**params["effects"]), params["usual_miss"], *tables)

    def score(self, silver: DataFrame) -> DataFrame:
        """Add `expected_fare` (always positive) and `scatter`, the robust std. dev. of log fare."""
        quotes = with_report_columns(silver)
        quote_count = F.zeroifnull("quotes")
        weighted_mad_sum = (
            quote_count * F.zeroifnull("miss")
            + _DISPERSION_PRIOR_WEIGHT * self.usual_miss
        )
        dispersion = (
            _MAD_SCALE_FACTOR
            * weighted_mad_sum
            / (quote_count + _DISPERSION_PRIOR_WEIGHT)
        )
        return (
            _with_global_prediction(quotes, self.effects, self.codes)
            .join(self.markets, _MARKET_KEYS, "left")
            .select(
                *quotes.columns,
                F.exp(F.col("general") + F.zeroifnull("level")).alias("expected_fare"),
                F.greatest(dispersion, F.lit(_MIN_DISPERSION)).alias("scatter"),
            )
        )


def score_mistakes(
    model: FareModel, silver: DataFrame, min_score: float = 5.0, min_factor: float = 3.0
) -> DataFrame:
    """Add `mistake_score` and `verdict` columns to quotes.

    The score is the absolute robust z-score of the log fare. A quote is `too_low` or `too_high` if
    it scores at least `min_score` and also differs from the expected fare by at least a factor of
    `min_factor`. Otherwise it is `normal`, or `no_fare` if the fare is null. Fares of zero or less
    are scored as one cent.
    """
    fare = F.col("fare")
    log_ratio = F.log(
        F.when(fare <= 0.01, 0.01).otherwise(fare) / F.col("expected_fare")
    )
    score = F.abs(log_ratio) / F.col("scatter")
    verdict = (
        F.when(fare.isNull(), "no_fare")
        .when((score < min_score) | (F.exp(F.abs(log_ratio)) < min_factor), "normal")
        .when(log_ratio < 0, "too_low")
        .otherwise("too_high")
    )
    return model.score(silver).withColumns({"mistake_score": score, "verdict": verdict})
