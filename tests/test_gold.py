"""Tests for gold aggregates, including refreshes and incremental updates."""

from __future__ import annotations

import math

import pytest

from farehouse.plans import gold
from farehouse.plans.queries import gold_price_distribution_by_month
from tests.builders import silver


def airline(code: str | None, fare: float | None) -> dict:
    return {"segmentsairlinecode": code, "segmentsairlinename": None, "totalfare": fare}


def route(origin: str | None, destination: str | None) -> dict:
    return {"startingairport": origin, "destinationairport": destination}


def test_frequent_routes_breaks_ties_by_airport_code_ascending_nulls_first(spark):
    routes = [("B", "A"), ("A", "B"), ("A", None), (None, "Z"), ("Z", "Z"), ("Z", "Z")]
    top_routes_df = gold.frequent_routes(
        silver(spark, *(route(*airports) for airports in routes)), limit=3
    )
    assert top_routes_df.collect() == [("Z", "Z", 2), (None, "Z", 1), ("A", None, 1)]
