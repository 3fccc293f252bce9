"""Entry points that run the analytics reports against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.analytics import (
    carriers,
    fares,
    flights,
    network,
    routes,
    sketches,
    trends,
)
from farehouse.sources.dataset import read_airports, read_feed, read_history


def price_distribution_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and exact quartiles of fares by year and month.

    Unlike the monthly gold table, this supports year-over-year comparisons.
    """
    return fares.compute_monthly_fare_distribution(read_history(spark, data_dir))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes priced more than three interquartile ranges outside their route's quartiles.

    Even a few outliers can skew the means in the gold tables.
    """
    return fares.find_fare_outliers(read_history(spark, data_dir))


def fare_product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total and base fares by airline, cabin and ticket conditions.

    Shows the premium for higher cabins and refundable tickets, and the share of taxes and fees.
    """
    return fares.aggregate_fares_by_product(read_history(spark, data_dir))


def departure_hour_weekday_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean fare by origin, local departure hour and weekday.

    Identifies the cheapest departure times of the week.
    """
    return fares.pivot_fares_by_hour_and_weekday(read_history(spark, data_dir))


def route_seasonal_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year fare ratios per route.

    The first ratio captures seasonality; the second shows the trend without seasonal effects.
    """
    return trends.compute_seasonal_fare_ratios(read_history(spark, data_dir))


def monthly_fare_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the monthly change in mean fare into price, route mix and route turnover effects.

    The mean can rise even when every route gets cheaper, if quotes shift toward expensive routes.
    """
    return trends.decompose_monthly_fare_change(read_history(spark, data_dir))


def route_rolling_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and trailing seven-day fare statistics per route and search date.

    The rolling values are stable enough to chart even for routes with few quotes.
    """
    return trends.compute_rolling_fares(read_history(spark, data_dir))


def booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fares by airline and days until departure.

    Each fare is also compared with its itinerary's mean to isolate the effect of booking lead time.
    """
    return trends.booking_curve(read_history(spark, data_dir))


def fare_moves_by_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count day-over-day fare increases and decreases by seats remaining.

    Shows whether low seat availability predicts a fare increase.
    """
    return trends.aggregate_fare_changes_by_seats(read_history(spark, data_dir))


def fare_waiting_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and size of savings from booking later, by days until departure.

    Supports buy-or-wait recommendations.
    """
    return trends.compute_waiting_outcomes(read_history(spark, data_dir))


def fare_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long a newly quoted fare stays valid, by weeks until departure.

    Indicates how often a search must be refreshed to keep its fares current.
    """
    return trends.compute_fare_lifetimes(read_history(spark, data_dir))


def matched_fare_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained price index per origin from daily fare changes of matched itineraries.

    Unlike a simple mean, the index is unaffected by changes in the mix of flights on sale.
    """
    return trends.compute_chained_price_index(read_history(spark, data_dir))


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, mean and 90th-percentile trip duration per route.

    The export stores durations as strings, so they cannot be sorted or averaged directly in silver.
    """
    return routes.aggregate_travel_times(read_history(spark, data_dir))


def route_fare_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's fare per mile and detour ratio relative to the great-circle distance.

    Normalizing by distance makes routes of different lengths comparable.
    """
    return routes.fare_per_mile(
        read_history(spark, data_dir), read_airports(spark, data_dir)
    )


def city_pair_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate routes by city pair, across all airports and both directions.

    Travellers choose between cities, so airlines compete at the city-pair level.
    """
    return routes.aggregate_city_pair_markets(
        read_history(spark, data_dir), read_airports(spark, data_dir)
    )


def avg_price_by_single_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quote count and mean fare for each carrier that flies any segment.

    The airline gold table splits one carrier across multiple keys, such as `Q0` and `Q0||Q0`.
    """
    return carriers.aggregate_fares_by_carrier(read_history(spark, data_dir))


def interline_carrier_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and mean fares for itineraries that connect from one carrier to another.

    Identifies interline partnerships and how much each carrier depends on them.
    """
    return carriers.aggregate_interline_pairs(read_history(spark, data_dir))


def route_airline_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the airlines on each route by share of quotes, and include their mean fares.

    `concentration` approaches 1 when a single airline dominates the route.
    """
    return carriers.compute_route_market_shares(read_history(spark, data_dir))


def airline_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fares for each airline pair across the searches where both appear.

    Overall mean fares are not comparable because each airline flies a different network.
    """
    return carriers.compare_carrier_fares(read_history(spark, data_dir))


def flight_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated flights with their latest known arrival time and aircraft.

    A flight appears in many itineraries and searches, so quote counts overstate traffic.
    """
    return flights.build_timetable(read_feed(spark, data_dir))


def aircraft_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct flight counts and block hours by carrier and aircraft type.

    Shows each carrier's fleet mix and which aircraft operate the longer segments.
    """
    return flights.aggregate_aircraft_usage(flight_timetable(spark, data_dir))


def airport_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 60-minute window with the most departures per airport and day.

    A sharp peak indicates a hub that schedules its flights around connections.
    """
    return flights.find_peak_hours(flight_timetable(spark, data_dir))


def itinerary_schedule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List changes to the departure times, routing or aircraft of itineraries on sale.

    For travellers tracking an itinerary, schedule changes matter as much as fare changes.
    """
    return flights.detect_schedule_changes(read_history(spark, data_dir))


def local_flight_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local departure and arrival times of each trip in the feed.

    Silver stores times in UTC, whereas tickets show local times.
    """
    return flights.compute_local_times(
        read_feed(spark, data_dir), read_airports(spark, data_dir)
    )


def layovers_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the layover count and the mean and median layover duration per airport.

    Shows which airports have short connections and which tend to require overnight layovers.
    """
    return flights.aggregate_layovers(read_history(spark, data_dir))


def approx_distinct_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct itinerary counts per origin, by search month and overall.

    Itineraries are requoted daily, so quote counts are a poor measure of how many are on offer.
    """
    return sketches.estimate_distinct_itineraries(read_history(spark, data_dir))


def approx_route_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th fare percentiles per route.

    Takes a single pass over the quotes and is accurate enough to classify a fare as low or high.
    """
    return sketches.estimate_route_fare_quantiles(read_history(spark, data_dir))


def approx_frequent_fare_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fare basis codes that account for at least 0.2 percent of quotes.

    Most codes are rare, so counting the long tail exactly would dominate the cost.
    """
    return sketches.find_frequent_fare_codes(read_history(spark, data_dir))


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's quoted departure and arrival counts and its PageRank.

    The score reflects the importance of the airports that feed it as well as flight volume.
    """
    return network.compute_airport_pagerank(read_history(spark, data_dir))


def cheapest_ticket_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest fare per airport pair and month, allowing chains of separate tickets.

    Compare with `direct_fare` to see where separate tickets undercut a through fare.
    """
    return network.find_cheapest_ticket_chains(
        read_history(spark, data_dir), read_airports(spark, data_dir)
    )


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest arrival at each airport from the busiest origin, per departure date.

    Flights can be combined across itineraries, so results include connections that are not on sale.
    """
    feed = read_feed(spark, data_dir)
    return network.compute_earliest_arrivals(feed, network.find_busiest_origin(feed))
