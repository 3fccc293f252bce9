"""Tests for silver loads, merges and compaction, including reruns and interruptions.

The invalid records are synthetic.
"""

from __future__ import annotations

import re

import pytest

from farehouse.plans import loads
from farehouse.plans.bronze import cast_fields
from farehouse.plans.queries import silver_compaction, silver_sample_rows
from farehouse.plans.silver import (
    BY_FLIGHT_MONTH,
    BY_SEARCH_DATE,
    build_silver,
    silver_snapshot,
    silver_table,
)
from farehouse.sources.catalog import register_table
from farehouse.sources.dataset import read_history
from tests.builders import HEADER, feed, line, march_date, silver, write_export


def make_quote(legid: str | None, day: int | None, fare: float | None) -> dict:
    return {"legid": legid, "search_date": day and march_date(day), "totalfare": fare}


def test_loads_single_file_idempotently(spark, tmp_path):
    export_path = str(write_export(tmp_path / "a.csv", HEADER, line()))
    table = loads.incremental_table(spark, str(tmp_path / "silver"))
    assert [loads.load_new_files(table, export_path) for _ in range(2)] == [
        ["a.csv"],
        [],
    ]
