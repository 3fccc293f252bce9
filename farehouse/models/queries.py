"""Entry points that run the models on a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farehouse.models import expected_fare, fare_rise, forecast, markets
from farehouse.plans.silver import raw_to_silver
from farehouse.sources.dataset import read_feed, read_history
from farehouse.sources.scratch import create_scratch_dir


def _train_and_load_fare_model(
    spark: SparkSession, data_dir: str
) -> expected_fare.FareModel:
    model_dir = create_scratch_dir(spark, "model")
    expected_fare.train(read_history(spark, data_dir), model_dir)
    return expected_fare.FareModel.load(spark, model_dir)


def fare_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a fare model on the history, then predict the fare of each feed record.

    The difference between the actual and predicted fare shows whether a quote is good value.
    """
    scored_df = _train_and_load_fare_model(spark, data_dir).score(
        raw_to_silver(read_feed(spark, data_dir))
    )
    return scored_df.selectExpr(
        "record_id", "fare AS actual_fare", "expected_fare AS predicted_fare"
    )


def mistake_fare_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feed record and flag whether it is a mistake fare.

    Errors such as a misplaced decimal point should be caught before a fare is shown or averaged.
    """
    quotes_df = raw_to_silver(read_feed(spark, data_dir))
    scored_df = expected_fare.score_mistakes(
        _train_and_load_fare_model(spark, data_dir), quotes_df
    )
    return scored_df.select(*expected_fare.MISTAKE_REPORT_COLUMNS)


def fare_rise_prediction(
    spark: SparkSession, data_dir: str, test_start: date = date(2023, 12, 1)
) -> DataFrame:
    """Return the probability of a next-day fare rise and the outcome, per itinerary and day.

    The model is trained only on days before `test_start`, so the outcomes are out of sample.
    """
    return fare_rise.predict_rises(read_history(spark, data_dir), test_start)


def route_fare_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 2, 1)
) -> DataFrame:
    """Forecast each route's daily mean fare for the 28 days from `start`.

    Actual prices are included so that forecast accuracy can be evaluated.
    """
    return forecast.forecast_routes(read_history(spark, data_dir), start)


def fare_drivers_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each airline's fares on distance, days until departure and the nonstop flag.

    The coefficients are in dollars and summarise the airline's pricing.
    """
    return markets.fit_airline_fare_factors(read_history(spark, data_dir))


def route_price_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the routes into five clusters by fare, distance and nonstop share.

    Routes in the same cluster can be benchmarked against each other.
    """
    return markets.cluster_routes(read_history(spark, data_dir))
