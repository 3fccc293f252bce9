"""Gold layer: small Parquet aggregates of the silver layer for dashboards.

Each summary reads two or three columns and uses map-side aggregation, so shuffle size scales with
the number of groups rather than the number of quotes. String keys are grouped without
normalization, and null keys form their own groups.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import product

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.quotes import ROUTE_KEY, first_carrier, with_report_columns
from farehouse.operators.ranking import top_n
from farehouse.plans.inspection import log_table
from farehouse.schema import Schema
from farehouse.sources.catalog import register_table
from farehouse.sources.snapshot import Snapshot

AIRLINE_KEYS = ["airline_code", "airline_name"]
TOP_ROUTES_LIMIT = 100
# The approximate median has a relative rank error of at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 10_000


def airline_totals(silver: DataFrame) -> DataFrame:
    """Return sums and counts per raw airline key; unlike averages, these add up across batches."""
    return silver.groupBy(
        F.col("segmentsairlinecode").alias("airline_code"),
        F.col("segmentsairlinename").alias("airline_name"),
    ).agg(
        F.count("*").alias("flight_count"),
        F.count("totalfare").alias("fare_count"),
        F.sum("totalfare").alias("fare_sum"),
    )


def with_avg_price(totals_df: DataFrame) -> DataFrame:
    """Add `avg_price`, computed from `fare_sum` and `fare_count`."""
    return totals_df.withColumn("avg_price", F.try_divide("fare_sum", "fare_count"))


def avg_price_by_airline(silver: DataFrame) -> DataFrame:
    """Return the mean fare and quote count per raw airline key; `Q0||Q0` is distinct from `Q0`."""
    return with_avg_price(airline_totals(silver)).select(
        *AIRLINE_KEYS, "avg_price", "flight_count"
    )


def route_frequencies(silver: DataFrame) -> DataFrame:
    """Count quotes per route."""
    return (
        with_report_columns(silver)
        .groupBy(*ROUTE_KEY)
        .agg(F.count("*").alias("frequency"))
    )


def rank_routes(
    counts_df: DataFrame, count_col: str = "frequency", limit: int = TOP_ROUTES_LIMIT
) -> DataFrame:
    """Return the top routes by count with `route_rank`, breaking ties by ascending airport code."""
    return top_n(counts_df, [F.desc(count_col), *ROUTE_KEY], limit, "route_rank")


def frequent_routes(silver: DataFrame, limit: int = TOP_ROUTES_LIMIT) -> DataFrame:
    """Return the most quoted routes in descending order of frequency."""
    return rank_routes(route_frequencies(silver), limit=limit).drop("route_rank")


def price_distribution_by_month(
    silver: DataFrame, accuracy: int = MEDIAN_ACCURACY
) -> DataFrame:
    """Return the min, max, mean and approximate median fare per flight month, across all years."""
    return (
        with_report_columns(silver)
        .groupBy(F.month("flight_date").alias("month"))
        .agg(
            F.min("fare").alias("min_price"),
            F.max("fare").alias("max_price"),
            F.avg("fare").alias("avg_price"),
            F.percentile_approx("fare", 0.5, accuracy).alias("median_price"),
            F.count("*").alias("flight_count"),
        )
        # There are at most 13 rows, so use a single partition to write one sorted file.
        .repartition(1)
        .sortWithinPartitions("month")
    )


def fare_cube(silver: DataFrame) -> DataFrame:
    """Aggregate fares by first carrier, route and flight month, including all subtotals.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 for carrier, 2 for route, 1 for month.
    Quotes are pre-aggregated at the finest grain to avoid expanding each into eight grouping sets.
    """
    base_agg_df = (
        with_report_columns(silver)
        .withColumns({"airline_code": first_carrier(), "month": F.month("flight_date")})
        .groupBy("airline_code", *ROUTE_KEY, "month")
        .agg(
            F.count("*").alias("quotes"),
            F.count("fare").alias("fare_count"),
            F.sum("fare").alias("fare_sum"),
            F.min("fare").alias("lowest"),
            F.max("fare").alias("highest"),
        )
    )
    dimension_combos = product((["airline_code"], []), (ROUTE_KEY, []), (["month"], []))
    grouping_sets = [
        airline + route + month for airline, route, month in dimension_combos
    ]
    grouping_id = (
        4 * F.grouping("airline_code")
        + 2 * F.grouping(ROUTE_KEY[0])
        + F.grouping("month")
    )
    return (
        base_agg_df.groupingSets(grouping_sets, "airline_code", *ROUTE_KEY, "month")
        .agg(
            grouping_id.alias("rolled_up"),
            F.sum("quotes").alias("flight_count"),
            F.min("lowest").alias("min_price"),
            F.max("highest").alias("max_price"),
            F.try_divide(F.sum("fare_sum"), F.sum("fare_count")).alias("avg_price"),
        )
        .select(*FARE_CUBE.schema)
    )


@dataclass(frozen=True)
class SummarySpec:
    """Definition of a gold table: its name, schema and transformation from silver."""

    name: str
    schema: Schema
    compute: Callable[[DataFrame], DataFrame]

    def table(self, spark: SparkSession, gold_dir: str) -> Snapshot:
        return Snapshot(spark, f"{gold_dir}/{self.name}", self.schema)

    def refresh(self, silver: DataFrame, gold_dir: str) -> DataFrame:
        """Overwrite the table, register it in the catalog and return the stored rows."""
        table = self.table(silver.sparkSession, gold_dir)
        table.replace(self.compute(silver))
        register_table(table, self.name)
        return table.read()


AIRLINE_PRICES = SummarySpec(
    "gold_avg_price_by_airline",
    {
        "airline_code": "string",
        "airline_name": "string",
        "avg_price": "double",
        "flight_count": "bigint",
    },
    avg_price_by_airline,
)
FREQUENT_ROUTES = SummarySpec(
    "gold_frequent_routes",
    {
        "starting_airport": "string",
        "destination_airport": "string",
        "frequency": "bigint",
    },
    frequent_routes,
)
MONTHLY_PRICES = SummarySpec(
    "gold_price_distribution_by_month",
    {
        "month": "int",
        "min_price": "double",
        "max_price": "double",
        "avg_price": "double",
        "median_price": "double",
        "flight_count": "bigint",
    },
    price_distribution_by_month,
)
FARE_CUBE = SummarySpec(
    "gold_fare_cube",
    {
        "rolled_up": "int",
        "airline_code": "string",
        "starting_airport": "string",
        "destination_airport": "string",
        "month": "int",
        "flight_count": "bigint",
        "min_price": "double",
        "max_price": "double",
        "avg_price": "double",
    },
    fare_cube,
)
DAILY_SUMMARIES = (AIRLINE_PRICES, FREQUENT_ROUTES, MONTHLY_PRICES)


def build_gold(silver: DataFrame, gold_dir: str) -> dict[str, int]:
    """Rebuild the three daily summaries concurrently, log them and return their row counts."""

    @inheritable_thread_target(silver.sparkSession)
    def rebuild_summary(spec: SummarySpec) -> tuple[str, int]:
        return spec.name, log_table(spec.name, spec.refresh(silver, gold_dir))

    with ThreadPoolExecutor(len(DAILY_SUMMARIES)) as pool:
        return dict(pool.map(rebuild_summary, DAILY_SUMMARIES))
