"""Airport graph analytics: PageRank, cheapest ticket chains and earliest arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.analytics.routes import with_airports
from farehouse.functions.quotes import ROUTE_KEY, all_not_null, filter_priced_quotes
from farehouse.functions.times import SECONDS_PER_DAY, START_OF_YEAR_2100
from farehouse.operators.graphs import shortest_paths, relax_until_converged, pagerank
from farehouse.plans.segments import SEGMENT_FIELDS, explode_segments
from farehouse.sources.scratch import materialize

_EDGE_COLUMNS = ["departure_airport", "arrival_airport"]


def compute_airport_pagerank(silver: DataFrame) -> DataFrame:
    """Compute each airport's quoted departure and arrival counts and its weighted PageRank."""
    routing_counts = silver.groupBy(
        *(SEGMENT_FIELDS[name] for name in _EDGE_COLUMNS)
    ).count()
    edges = materialize(
        explode_segments(routing_counts, _EDGE_COLUMNS, keep=["count"])
        .filter(F.col("departure_airport") != F.col("arrival_airport"))
        .groupBy(*_EDGE_COLUMNS)
        .sum("count")
        .toDF("source", "target", "weight")
    )
    traffic = (
        edges.selectExpr("stack(2, source, weight, 0L, target, 0L, weight)")
        .toDF("airport", "leaving", "landing")
        .groupBy("airport")
        .agg(F.sum("leaving").alias("departures"), F.sum("landing").alias("arrivals"))
    )
    return traffic.join(pagerank(edges).toDF("airport", "hub_score"), "airport")


def find_cheapest_ticket_chains(silver: DataFrame, airports: DataFrame) -> DataFrame:
    """Find the cheapest chain of separate tickets per flight month and pair of known airports.

    `direct_fare` is the cheapest single ticket for the pair, or null if none was quoted.
    """
    min_fares = (
        filter_priced_quotes(silver, "flight_date")
        .filter(F.col(ROUTE_KEY[0]) != F.col(ROUTE_KEY[1]))
        .groupBy(F.trunc("flight_date", "month").alias("flight_month"), *ROUTE_KEY)
        .agg(F.min("fare").alias("direct_fare"))
    )
    matched_routes = with_airports(min_fares, airports).filter(
        all_not_null("origin", "destination")
    )
    direct_fares = materialize(matched_routes.select(*min_fares.columns))
    edges = direct_fares.toDF("flight_month", "source", "target", "weight")
    chain_fares = shortest_paths(edges, "flight_month").toDF(
        "flight_month", *ROUTE_KEY, "chain_fare"
    )
    return chain_fares.join(direct_fares, ["flight_month", *ROUTE_KEY], "left")


def find_busiest_origin(feed: DataFrame) -> str | None:
    """Return the origin airport with the most records, breaking ties by lowest code."""
    counts = (
        feed.filter(F.col("startingairport") != "").groupBy("startingairport").count()
    )
    busiest = counts.orderBy(F.desc("count"), "startingairport").first()
    return busiest and busiest.startingairport


def compute_earliest_arrivals(
    feed: DataFrame,
    origin: str | None,
    min_connection_seconds: int = 2700,
    horizon_days: int = 3,
) -> DataFrame:
    """Compute the earliest arrival at each airport for each UTC departure date from `origin`.

    A journey can combine flights from any records, needs `min_connection_seconds` between flights,
    and must end within `horizon_days` of the beginning of its start day. All days are searched
    together: each iteration expands the frontier of airports whose arrival time just improved.
    Each flight joins at most one frontier row per day, so the timetable size bounds each iteration.
    """
    flights = materialize(_explode_flights_by_start_day(feed, origin, horizon_days))
    departure = F.col("departure_epoch")

    def find_connecting_flights(arrivals: DataFrame) -> DataFrame:
        frontier = arrivals.select(
            "start_day",
            F.col("airport").alias("departure_airport"),
            (F.col("arrival_epoch") + min_connection_seconds).alias("ready_at"),
        )
        candidate_flights = flights.join(frontier, ["start_day", "departure_airport"])
        return candidate_flights.filter(departure >= F.col("ready_at"))

    departs_on_start_day = F.floor(departure / SECONDS_PER_DAY) == F.col("start_day")
    initial_flights = flights.filter(
        (F.col("departure_airport") == origin) & departs_on_start_day
    )
    return relax_until_converged(
        initial_flights,
        ["start_day", "airport"],
        "arrival_epoch",
        find_connecting_flights,
    ).select(
        F.lit(origin).cast("string").alias("origin"),
        F.date_from_unix_date(F.col("start_day").cast("int")).alias("start_date"),
        "airport",
        "arrival_epoch",
    )


def _explode_flights_by_start_day(
    feed: DataFrame, origin: str | None, horizon_days: int
) -> DataFrame:
    """Return one row per distinct flight to an `airport` and possible journey start day."""
    departure = F.col("departure_epoch")
    arrival = F.col("arrival_epoch")
    first_day = F.ceil(arrival / SECONDS_PER_DAY) - horizon_days
    last_day = F.floor(departure / SECONDS_PER_DAY)
    return (
        explode_segments(feed, [*_EDGE_COLUMNS, "departure_epoch", "arrival_epoch"])
        .filter(
            all_not_null("departure_airport") & (F.col("arrival_airport") != origin)
        )
        .filter(
            (departure > 0) & (departure < arrival) & (arrival < START_OF_YEAR_2100)
        )
        .groupBy(
            "departure_airport", F.col("arrival_airport").alias("airport"), departure
        )
        .agg(F.min(arrival).alias("arrival_epoch"))
        .filter(first_day <= last_day)
        .withColumn("start_day", F.explode(F.sequence(first_day, last_day)))
    )
