"""The bronze layer: unmodified export files, exposed as a typed table (schema-on-read)."""

from __future__ import annotations

import logging
from collections.abc import Set
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.values import parse_as, parse_as_sql
from farehouse.plans.inspection import log_table
from farehouse.schema import BRONZE_SCHEMA, RAW_SCHEMA
from farehouse.sources import delimited
from farehouse.sources.catalog import register_if_absent
from farehouse.sources.storage import Storage
from farehouse.sources.table import Table
from farehouse.sources.transfer import FileInfo, copy_files, list_files

log = logging.getLogger(__name__)

BRONZE_VIEW_NAME = "bronze_itineraries"
LINES_TABLE_NAME = "bronze_itinerary_lines"
PREVIEW_BYTES = 1024
REJECTED_LINES_SCHEMA = {"source_file": "string", "line_text": "string"}


@cache
def _cast_expressions() -> dict[str, Column]:
    return {
        name: parse_as(F.col(name), dtype)
        for name, dtype in BRONZE_SCHEMA.items()
        if dtype != "string"
    }


def cast_fields(raw_df: DataFrame) -> DataFrame:
    """Cast raw string fields to the bronze schema. Invalid values never raise or drop a row."""
    return raw_df.withColumns(_cast_expressions())


def read_exports(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read one bronze row per line, with its `source_file`, skipping each file's first line."""
    return cast_fields(delimited.split_fields(delimited.read_data_lines(spark, paths)))


def read_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Read the files currently in `bronze_dir` as the bronze table."""
    return read_exports(spark, bronze_dir).drop("source_file")


def require_source(spark: SparkSession, source: str) -> str:
    """Return the full URI of `source`, or raise FileNotFoundError if it does not exist."""
    storage = Storage(spark, source)
    if not storage.exists(source):
        raise FileNotFoundError(f"The source of the exports is missing: {source}")
    return storage.resolve(source)


def find_exports(spark: SparkSession, source: str) -> dict[str, FileInfo]:
    """List the exports in `source`, a directory or a single file, keyed by relative path."""
    return list_files(require_source(spark, source))


def land_exports(
    spark: SparkSession,
    source: str,
    bronze_dir: str,
    excluded_files: Set[str] = frozenset(),
) -> list[str]:
    """Copy new exports into `bronze_dir` unmodified and return their names.

    Exports named in `excluded_files` are skipped.
    """
    exports = find_exports(spark, source)
    storage = Storage(spark, bronze_dir)
    storage.make_folder(bronze_dir)
    bronze_dir = storage.resolve(bronze_dir)
    new_files = sorted(exports.keys() - list_files(bronze_dir).keys() - excluded_files)
    copy_files(spark, {f"{bronze_dir}/{name}": exports[name].uri for name in new_files})
    log.info("Landed %d of %d files in %s", len(new_files), len(exports), bronze_dir)
    return new_files


def register_bronze(spark: SparkSession, bronze_dir: str) -> None:
    """Put the typed `bronze_itineraries` over `folder` into the catalog, if it is absent.

    It is a view on an external table of the plain lines, so it shows the files that land later.
    """
    register_if_absent(spark, LINES_TABLE_NAME, {"value": "string"}, "text", bronze_dir)
    spark.catalog.refreshTable(LINES_TABLE_NAME)
    spark.catalog.dropTempView(BRONZE_VIEW_NAME)
    if spark.catalog.tableExists(BRONZE_VIEW_NAME):
        return
    columns = ", ".join(
        parse_as_sql(f"nullif(get(fields, {index}), r'{delimited.NULL_MARKER}')", dtype)
        + f" {name}"
        for index, (name, dtype) in enumerate(BRONZE_SCHEMA.items())
    )
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {BRONZE_VIEW_NAME} AS SELECT {columns} "
        f"FROM (SELECT split(value, ',') AS fields FROM ({delimited.data_lines_sql(LINES_TABLE_NAME)}))"
    )


def build_bronze(spark: SparkSession, source: str, bronze_dir: str) -> int:
    """Land the exports, register the bronze table over them and return its row count."""
    landed_files = land_exports(spark, source, bronze_dir)
    storage = Storage(spark, bronze_dir)
    if preview_file := next(
        iter(landed_files or find_exports(spark, bronze_dir)), None
    ):
        preview = storage.read(f"{bronze_dir}/{preview_file}", PREVIEW_BYTES).decode(
            errors="ignore"
        )
        log.info("%s begins with:\n%s", preview_file, preview)
    register_bronze(spark, storage.resolve(bronze_dir))
    row_count = delimited.count_data_lines(spark, bronze_dir)
    return log_table(BRONZE_VIEW_NAME, read_bronze(spark, bronze_dir), row_count)


def ingest_quoted_csv(
    spark: SparkSession, source: str, output_dir: str
) -> tuple[Table, Table]:
    """Ingest exports with optionally double-quoted values; return the accepted and rejected tables.

    Header lines are dropped wherever they appear. Every other line is parsed into raw fields, or
    quarantined if it has malformed quoting or the wrong number of fields.
    """
    line = F.col("line_text")
    lines_df = delimited.read_all_lines(spark, require_source(spark, source))
    lines_df = lines_df.filter(~delimited.is_header(line))
    is_well_formed = delimited.is_quoted_csv(line)
    accepted_table = Table(spark, f"{output_dir}/accepted", RAW_SCHEMA)
    rejected_table = Table(spark, f"{output_dir}/quarantine", REJECTED_LINES_SCHEMA)
    rejected_table.replace(lines_df.filter(~is_well_formed))
    accepted_table.replace(
        delimited.split_quoted_fields(lines_df.filter(is_well_formed))
    )
    return accepted_table, rejected_table
