"""Keys, derived columns and quote filters shared by the reports."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.lists import get_first_element
from farehouse.schema import Schema

# A route is an ordered pair of airports; a search is keyed by route, flight date and search date.
ROUTE_KEY = ["starting_airport", "destination_airport"]
SEARCH_KEY = [*ROUTE_KEY, "flight_date", "search_date"]
QUOTE_KEY = ["legid", "search_date"]


def with_report_columns(silver: DataFrame) -> DataFrame:
    """Add the `ROUTE_KEY` columns and `fare`, the total fare cast to double, to silver rows."""
    return silver.withColumns(
        {
            "starting_airport": F.col("startingairport"),
            "destination_airport": F.col("destinationairport"),
            "fare": F.col("totalfare").cast("double"),
        }
    )


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null, in a form that supports predicate pushdown."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def has_legid() -> Column:
    """Check that the quote has a non-empty itinerary ID."""
    return F.col("legid") != ""


def filter_priced_quotes(silver: DataFrame, *required_cols: str) -> DataFrame:
    """Add the report columns and keep rows with a positive fare and no nulls in `required_cols`."""
    return with_report_columns(silver).filter(
        all_not_null("totalfare", *required_cols) & (F.col("totalfare") > 0)
    )


def first_carrier() -> Column:
    """Return the airline code of the first segment."""
    return get_first_element("segmentsairlinecode")


def days_ahead() -> Column:
    """Return the number of days from the search date to the flight date."""
    return F.datediff("flight_date", "search_date")


def row_digest(schema: Schema) -> Column:
    """Return a 32-byte hash of the columns in `schema` that matches only for duplicate rows.

    The hash is shuffled in place of the full row, at a tenth of the size. JSON encoding
    distinguishes null from the empty string and preserves field boundaries, and SHA-256 makes
    accidental collisions negligible at any scale.
    """
    # Adding zero normalizes -0.0 to 0.0, so that equal values get the same hash.
    normalized_exprs = (
        f"{name} + 0" if data_type == "float" else name
        for name, data_type in schema.items()
    )
    casts_sql = ", ".join(f"cast({expr} as string)" for expr in normalized_exprs)
    return F.unhex(F.sha2(F.to_json(F.expr(f"array({casts_sql})")), 256))
