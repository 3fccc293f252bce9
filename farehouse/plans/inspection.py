"""Helpers for inspecting a table's schema, sample rows and size."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.sources.storage import Storage

log = logging.getLogger(__name__)

SAMPLE_ROWS = 10


def sample_rows(table_name: str, df: DataFrame, limit: int = SAMPLE_ROWS) -> DataFrame:
    """Return up to `limit` arbitrary rows. An empty table logs a warning instead of raising."""
    if df.isEmpty():
        log.warning("%s is empty", table_name)
    return df.limit(limit)


def log_table(table_name: str, df: DataFrame, row_count: int | None = None) -> int:
    """Log a table's columns, sample rows and row count, and return the count."""
    row_count = df.count() if row_count is None else row_count
    sample = "".join(f"\n  {tuple(row)}" for row in df.take(SAMPLE_ROWS))
    log.info(
        "%s has %d rows of (%s)%s", table_name, row_count, ", ".join(df.columns), sample
    )
    if row_count == 0:
        log.warning("%s is empty", table_name)
    return row_count


def union_tables_by_name(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables with a leading `table_name` column, filling missing columns with null."""
    tagged_dfs = (
        df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def measure_table_size(df: DataFrame, path: str) -> DataFrame:
    """Return one row with the row count, file count and size in bytes of the table at `path`."""
    size_bytes = Storage(df.sparkSession, path).size(path)
    return df.agg(
        F.count("*").alias("row_count"),
        F.lit(len(df.inputFiles())).cast("bigint").alias("file_count"),
        F.lit(size_bytes).cast("bigint").alias("size_bytes"),
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, name, type, row count and non-null count."""
    column_stats = (
        F.struct(
            F.lit(position).alias("column_no"),
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(name).alias("filled_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
