"""Forecast each route's daily mean fare.

A route's price fluctuates with the itineraries on sale and reverts to its long-run mean as they
depart. The forecast is that mean plus exponentially decaying terms for the latest deviations from
it. The weights of those terms are fitted across all routes, using every historical day as a
forecast origin.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.quotes import ROUTE_KEY, filter_priced_quotes
from farehouse.operators.ranking import first_per_group
from farehouse.operators.regression import ridge_prediction
from farehouse.sources.scratch import materialize

_RECENT_DAYS = 14
_HALF_LIVES_DAYS = (4, 28)


def forecast_routes(
    silver: DataFrame, start: date, horizon_days: int = 28, min_days: int = 14
) -> DataFrame:
    """Return `forecast_price` for `horizon_days` from `start`, with `actual_price` where known.

    Only quotes searched before `start` are used for the forecast. Routes with fewer than
    `min_days` daily prices by then are excluded.
    """
    daily_prices_df = materialize(
        filter_priced_quotes(silver, *ROUTE_KEY, "search_date")
        .groupBy(*ROUTE_KEY, "search_date")
        .agg(F.avg("fare").alias("actual_price"))
    )
    route_window = Window.partitionBy(*ROUTE_KEY).orderBy("day")
    log_price = F.col("log_price")
    history_df = (
        daily_prices_df.filter(F.col("search_date") < start)
        .selectExpr(
            *ROUTE_KEY, "unix_date(search_date) AS day", "ln(actual_price) AS log_price"
        )
        .withColumns(
            {
                "level": F.avg(log_price).over(route_window),
                "recent": F.avg(log_price).over(
                    route_window.rangeBetween(1 - _RECENT_DAYS, 0)
                ),
                "days_known": F.count("*").over(route_window),
                "sequel": F.collect_list(F.struct("day", log_price)).over(
                    route_window.rangeBetween(1, horizon_days)
                ),
            }
        )
        .filter(F.col("days_known") >= min_days)
    )
    decays = [
        0.5 ** ((F.col("target_day") - F.col("day")) / half_life)
        for half_life in _HALF_LIVES_DAYS
    ]
    # The constant term captures the rise in listed fares as departure approaches.
    signals = [log_price - F.col("level"), F.col("recent") - F.col("level"), F.lit(1.0)]
    deviation = ridge_prediction(
        history_df.select("*", F.inline("sequel").alias("target_day", "outcome")),
        features=[signal * decay for signal in signals for decay in decays],
        label=F.col("outcome") - F.col("level"),
    )
    forecast_dates = F.sequence(
        F.lit(start), F.lit(start + timedelta(horizon_days - 1))
    )
    return (
        first_per_group(history_df, ROUTE_KEY, [F.desc("day")])
        .withColumn("search_date", F.explode(forecast_dates))
        .withColumn("target_day", F.unix_date("search_date"))
        .withColumn("forecast_price", F.exp(F.col("level") + deviation))
        .join(
            daily_prices_df.filter(F.col("search_date") >= start),
            [*ROUTE_KEY, "search_date"],
            "left",
        )
        .select(*ROUTE_KEY, "search_date", "actual_price", "forecast_price")
    )
