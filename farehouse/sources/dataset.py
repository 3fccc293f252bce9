"""Readers for the Parquet tables in a data directory, the inputs of the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.schema import (
    AIRPORTS_SCHEMA,
    FEED_SCHEMA,
    LINES_SCHEMA,
    SILVER_SCHEMA,
    Schema,
    to_ddl,
)
from farehouse.sources.snapshot import Snapshot


def _read_parquet(
    spark: SparkSession, data_dir: str, table_name: str, schema: Schema
) -> DataFrame:
    return spark.read.schema(to_ddl(schema)).parquet(f"{data_dir}/{table_name}.parquet")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV exports, one row per line."""
    return _read_parquet(spark, data_dir, "itinerary_lines", LINES_SCHEMA)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read newly delivered quotes, split into string fields."""
    return _read_parquet(spark, data_dir, "itinerary_feed", FEED_SCHEMA)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read previously loaded silver rows. `data_dir` may also be the daily job's output directory."""
    silver = Snapshot(spark, f"{data_dir}/silver", SILVER_SCHEMA, "orc")
    return (
        silver.read()
        if silver.exists
        else _read_parquet(spark, data_dir, "itinerary_history", SILVER_SCHEMA)
    )


def read_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table of airport cities, coordinates and time zones."""
    return _read_parquet(spark, data_dir, "airports", AIRPORTS_SCHEMA)
