"""How fares move: over the seasons, from day to day, and as departure nears."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.quotes import (
    ROUTE_KEY,
    days_ahead,
    first_carrier,
    has_legid,
    all_not_null,
    filter_priced_quotes,
)


def compute_seasonal_fare_ratios(silver: DataFrame) -> DataFrame:
    """Each route's mean fare per flight month, against the month before and a year before."""
    month_no = F.year("flight_month") * 12 + F.month("flight_month")
    by_month = Window.partitionBy(*ROUTE_KEY).orderBy(month_no)

    def ratio_to(months_back: int) -> Column:
        that_month = by_month.rangeBetween(-months_back, -months_back)
        return F.col("avg_price") / F.max("avg_price").over(that_month)

    return (
        filter_priced_quotes(silver, *ROUTE_KEY, "flight_date")
        .groupBy(*ROUTE_KEY, F.trunc("flight_date", "month").alias("flight_month"))
        .agg(F.count("*").alias("flight_count"), F.avg("fare").alias("avg_price"))
        .withColumns({"month_ratio": ratio_to(1), "year_ratio": ratio_to(12)})
    )


def decompose_monthly_fare_change(silver: DataFrame) -> DataFrame:
    """Each flight month's mean fare over that of the month before, as a product of three ratios.

    On the routes that both months have, `price_ratio` is the change at the earlier month's numbers
    of quotes, and `mix_ratio` what the shift of quotes between these routes adds. `turnover_ratio`
    is the rest, owed to routes that came or went. A month that follows a gap has no row.
    """
    # A route's month takes part in two comparisons: as the later one, and as the earlier one.
    roles = (
        filter_priced_quotes(silver, *ROUTE_KEY, "flight_date")
        .groupBy(*ROUTE_KEY, F.trunc("flight_date", "month").alias("month"))
        .agg(F.count("*").alias("quotes"), F.avg("fare").alias("fare"))
        .withColumn("lag", F.explode(F.lit([0, 1])))
    )
    routes = roles.groupBy(
        *ROUTE_KEY, F.add_months("month", "lag").alias("flight_month")
    ).agg(
        *(
            F.max(F.when(F.col("lag") == lag, F.col(figure))).alias(f"{role}_{figure}")
            for lag, role in enumerate(["later", "earlier"])
            for figure in ("quotes", "fare")
        )
    )
    shared = all_not_null("earlier_quotes", "later_quotes")

    def mean(fares_of: str, quotes_of: str, among: Column = F.lit(True)) -> Column:
        weight = F.when(among, F.col(f"{quotes_of}_quotes"))
        return F.sum(weight * F.col(f"{fares_of}_fare")) / F.sum(weight)

    repriced = mean("later", "earlier", shared)
    total = mean("later", "later") / mean("earlier", "earlier")
    price = F.coalesce(repriced / mean("earlier", "earlier", shared), F.lit(1.0))
    mix = F.coalesce(mean("later", "later", shared) / repriced, F.lit(1.0))
    return (
        routes.groupBy("flight_month")
        .agg(
            F.count_if(shared).alias("shared_routes"),
            total.alias("total_ratio"),
            price.alias("price_ratio"),
            mix.alias("mix_ratio"),
            (total / (price * mix)).alias("turnover_ratio"),
        )
        .filter(all_not_null("total_ratio"))
    )


def compute_rolling_fares(silver: DataFrame) -> DataFrame:
    """Each route's fares per search day and over the seven calendar days that end on it."""
    daily = (
        filter_priced_quotes(silver, *ROUTE_KEY, "search_date")
        .groupBy(*ROUTE_KEY, "search_date")
        .agg(
            F.count("*").alias("flight_count"),
            F.sum("fare").alias("fare_sum"),
            F.min("fare").alias("lowest"),
        )
    )
    week = (
        Window.partitionBy(*ROUTE_KEY)
        .orderBy(F.unix_date("search_date"))
        .rangeBetween(-6, 0)
    )
    week_count = F.sum("flight_count").over(week)
    return daily.select(
        *ROUTE_KEY,
        "search_date",
        "flight_count",
        (F.col("fare_sum") / F.col("flight_count")).alias("avg_price"),
        week_count.alias("week_count"),
        (F.sum("fare_sum").over(week) / week_count).alias("week_avg_price"),
        F.min("lowest").over(week).alias("week_min_price"),
    )


def booking_curve(silver: DataFrame) -> DataFrame:
    """Fares by carrier and days before departure, also relative to each itinerary's own mean.

    The relative price shows the effect of timing alone, free of which flights are on sale.
    """
    point = ["airline_code", "days_ahead"]
    itinerary = Window.partitionBy("legid")
    own_mean = F.sum("fare_sum").over(itinerary) / F.sum("quotes").over(itinerary)
    return (
        filter_priced_quotes(silver)
        .filter(has_legid() & (days_ahead() >= 0))
        .withColumns({"airline_code": first_carrier(), "days_ahead": days_ahead()})
        .groupBy("legid", *point)
        .agg(F.count("*").alias("quotes"), F.sum("fare").alias("fare_sum"))
        .withColumn("relative_sum", F.col("fare_sum") / own_mean)
        .groupBy(*point)
        .agg(
            F.sum("quotes").alias("flight_count"),
            (F.sum("fare_sum") / F.sum("quotes")).alias("avg_price"),
            (F.sum("relative_sum") / F.sum("quotes")).alias("avg_relative_price"),
        )
    )


def get_cheapest_daily_quotes(silver: DataFrame, *details: str) -> DataFrame:
    """The cheapest quote of each itinerary and search day, with the `next_fare` a day later.

    Ties go to the fewest `seats_remaining`, unknown last, and then to the lowest `details`.
    """
    seats = F.col("seatsremaining")
    cheapest = F.min(
        F.struct("fare", seats.isNull(), seats.alias("seats_remaining"), *details)
    )
    by_day = Window.partitionBy("legid").orderBy("search_date")
    quoted_tomorrow = F.datediff(F.lead("search_date").over(by_day), "search_date") == 1
    return (
        filter_priced_quotes(silver, "search_date")
        .filter(has_legid())
        .groupBy("legid", "search_date")
        .agg(
            *(
                cheapest[name].alias(name)
                for name in ("fare", "seats_remaining", *details)
            )
        )
        .withColumn("next_fare", F.when(quoted_tomorrow, F.lead("fare").over(by_day)))
    )


def aggregate_fare_changes_by_seats(silver: DataFrame) -> DataFrame:
    """How often a fare rises or falls by the next day, by the seats that were left at it."""
    fare = F.col("fare")
    next_fare = F.col("next_fare")
    return (
        get_cheapest_daily_quotes(silver)
        .filter(all_not_null("next_fare"))
        .groupBy("seats_remaining")
        .agg(
            F.count("*").alias("move_count"),
            F.count_if(next_fare > fare).alias("rise_count"),
            F.count_if(next_fare < fare).alias("fall_count"),
            F.avg(next_fare / fare).alias("avg_ratio"),
        )
    )


def _get_fares_before_departure(silver: DataFrame) -> DataFrame:
    """The lowest `fare` of each itinerary and flight day on each search day up to the flight."""
    return (
        filter_priced_quotes(silver)
        .filter(has_legid() & (days_ahead() >= 0))
        .groupBy("legid", "flight_date", "search_date")
        .agg(F.min("fare").alias("fare"))
    )


def compute_waiting_outcomes(silver: DataFrame) -> DataFrame:
    """By days before departure: how a fare compared with the later ones of the same itinerary.

    `cheaper_later_share` is how often any later fare was lower. `avg_best_ratio` is the lowest
    later fare and `avg_last_ratio` the last one seen, each over the fare of the day.
    """
    # Looking back from the last day keeps the window linear in the number of days.
    later = (
        Window.partitionBy("legid", "flight_date")
        .orderBy(F.desc("search_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fare = F.col("fare")
    best = F.col("best_later")
    last = F.col("last_seen")
    return (
        _get_fares_before_departure(silver)
        .withColumn("best_later", F.min(fare).over(later))
        .withColumn("last_seen", F.first(fare).over(later))
        .filter(all_not_null("best_later"))
        .groupBy(days_ahead().alias("days_ahead"))
        .agg(
            F.count("*").alias("quote_count"),
            (F.count_if(best < fare) / F.count("*")).alias("cheaper_later_share"),
            F.avg(best / fare).alias("avg_best_ratio"),
            F.avg(last / fare).alias("avg_last_ratio"),
        )
    )


def compute_fare_lifetimes(silver: DataFrame) -> DataFrame:
    """How long a new fare stands, by the whole weeks before departure at which it appeared.

    This tells how often a search has to be repeated to stay current. `unchanged_share` is the
    Kaplan-Meier estimate of the fares that outlast `age_days`, in which a fare that was still
    standing when its itinerary was last seen counts for as long as it was watched.
    """
    itinerary = Window.partitionBy("legid", "flight_date")
    by_day = itinerary.orderBy("search_date")
    ages = (
        _get_fares_before_departure(silver)
        .withColumn("is_new", ~F.col("fare").eqNullSafe(F.lag("fare").over(by_day)))
        .withColumn("last_seen", F.max("search_date").over(itinerary))
        .filter("is_new")
        .withColumn("replaced_on", F.lead("search_date").over(by_day))
        .groupBy(
            F.floor(days_ahead() / 7).cast("int").alias("weeks_ahead"),
            F.datediff(F.coalesce("replaced_on", "last_seen"), "search_date").alias(
                "age_days"
            ),
        )
        .agg(F.count("*").alias("fares"), F.count("replaced_on").alias("changed_count"))
        .filter(F.col("age_days") > 0)
    )
    lead_time = Window.partitionBy("weeks_ahead")
    watched = F.sum("fares").over(lead_time.orderBy(F.desc("age_days")))
    unchanged = F.product(1 - F.col("changed_count") / F.col("watched_count"))
    return ages.select(
        "weeks_ahead", "age_days", watched.alias("watched_count"), "changed_count"
    ).withColumn("unchanged_share", unchanged.over(lead_time.orderBy("age_days")))


def compute_chained_price_index(silver: DataFrame) -> DataFrame:
    """A chained price index per origin, 100 on its first search day.

    Each link is the geometric mean change of the itineraries quoted both on a day and on the
    origin's previous search day, so a change in the mix of flights does not move the index.
    """
    itinerary = Window.partitionBy("starting_airport", "legid").orderBy("search_date")
    origin = Window.partitionBy("starting_airport").orderBy("search_date")
    steps = (
        filter_priced_quotes(silver, "starting_airport", "search_date")
        .filter(has_legid())
        .groupBy("starting_airport", "legid", "search_date")
        .agg(F.min("fare").alias("fare"))
        .withColumns(
            {
                "since": F.lag("search_date").over(itinerary),
                "change": F.log(F.col("fare") / F.lag("fare").over(itinerary)),
            }
        )
        .groupBy("starting_airport", "search_date", "since")
        .agg(F.count("*").alias("itineraries"), F.avg("change").alias("change"))
    )
    # Of the steps that end on a day, only the shortest can have begun on the previous search day.
    days = steps.groupBy("starting_airport", "search_date").agg(
        F.max(F.struct("since", "itineraries", "change")).alias("step")
    )
    link = F.when(
        F.col("step.since") == F.lag("search_date").over(origin), F.col("step")
    )
    change = F.zeroifnull("link.change")
    return days.withColumn("link", link).select(
        "starting_airport",
        "search_date",
        F.zeroifnull("link.itineraries").alias("matched_count"),
        F.exp(change).alias("link_ratio"),
        (100 * F.exp(F.sum(change).over(origin))).alias("index_value"),
    )
