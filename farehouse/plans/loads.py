"""Strategies for loading new quotes into a silver table without a full rebuild."""

from __future__ import annotations

import logging
import posixpath
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.quotes import QUOTE_KEY, has_legid, all_not_null, row_digest
from farehouse.functions.times import utc_date
from farehouse.functions.values import parse_date
from farehouse.operators.balancing import (
    MIN_ROWS_PER_FILE,
    count_by_period,
    repartition_scattered_periods,
)
from farehouse.operators.merge import upsert
from farehouse.operators.ranking import first_per_group
from farehouse.plans.bronze import read_exports, require_source
from farehouse.plans.silver import (
    BY_SEARCH_DATE,
    BY_SEARCH_WEEK,
    raw_to_silver,
    silver_table,
    to_silver,
)
from farehouse.schema import ARRIVAL_ORDER, FEED_SCHEMA, SILVER_SCHEMA
from farehouse.sources.scratch import materialized
from farehouse.sources.storage import Storage, literal
from farehouse.sources.table import Layout, RowCountMismatch, Table

log = logging.getLogger(__name__)

DUPLICATE_REASON = "duplicate"
_AIRPORT_CODE_PATTERN = r"\A[A-Z]{3}\z"
_MAX_ROWS_PER_FILE = 2_000_000
# Batch key under which a table and its file ledger record their latest load number.
_LOADS_KEY = "loads"


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of rejected raw feed records, each with its rejection `reason`."""
    schema = {**FEED_SCHEMA, "reason": "string", "landed_on": "date"}
    return Table(
        spark, path, schema, layout=Layout("landed_month", "landed_on", "month")
    )


def validated_table(spark: SparkSession, path: str) -> Table:
    """Return a silver table partitioned by search week, with `record_id` and a dedup `digest`."""
    schema = {"record_id": "bigint", **SILVER_SCHEMA, "digest": "binary"}
    return silver_table(spark, path, BY_SEARCH_WEEK, schema)


def file_ledger_table(table: Table) -> Table:
    """Return the ledger of export files registered for `table`, by `name` and load number."""
    return Table(
        table.spark, f"{table.path}/_ledger", {"name": "string", "load_no": "int"}
    )


def incremental_table(spark: SparkSession, path: str) -> Table:
    """Return a silver table partitioned by search date, with each row's `source_file`."""
    return silver_table(
        spark, path, BY_SEARCH_DATE, {**SILVER_SCHEMA, "source_file": "string"}
    )


def bulk_load(table: Table, silver: DataFrame) -> None:
    """Populate a partitioned table with silver rows read directly from columnar files.

    Counting rows up front costs a single-column scan and lets skewed partitions be split exactly.
    Only partitions that are skewed, or scattered across the input, are shuffled.
    """
    partition_col = table.layout.partition()
    row_counts = count_by_period(silver, partition_col)
    rows_per_core = (
        sum(row_counts.values()) / table.spark.sparkContext.defaultParallelism
    )
    rows_per_file = min(max(rows_per_core, MIN_ROWS_PER_FILE), _MAX_ROWS_PER_FILE)
    repartitioned_df = repartition_scattered_periods(
        silver, partition_col, row_counts, rows_per_file
    )
    table.commit(table.stage_as_divided(repartitioned_df, table.layout))


def _first_failed_rule(rules: dict[str, Column]) -> Column:
    """Return the name of the first rule that evaluates to false or null, or null if all pass."""
    return F.coalesce(
        *(F.when(~rule.eqNullSafe(True), name) for name, rule in rules.items())
    )


def rejection_reason() -> Column:
    """Return the reason a silver row fails validation, or null if it is valid."""
    origin = F.col("startingairport")
    destination = F.col("destinationairport")
    has_valid_codes = origin.rlike(_AIRPORT_CODE_PATTERN) & destination.rlike(
        _AIRPORT_CODE_PATTERN
    )
    fare = F.col("totalfare")
    base_fare = F.col("basefare")
    return _first_failed_rule(
        {
            "missing_id": has_legid(),
            "bad_date": F.col("flight_date") >= F.col("search_date"),
            "bad_route": has_valid_codes & (origin != destination),
            "bad_fare": (fare > 0) & (base_fare.isNull() | (fare >= base_fare)),
        }
    )


def load_validated(feed_df: DataFrame, target: Table, quarantine: Table) -> None:
    """Append the first occurrence of each valid quote to `target` and the rest to `quarantine`.

    Records already in either table are skipped, so the load is idempotent. The feed is validated
    once, as a narrow projection, and compared with the ids and digests of only the partitions it
    touches. Neither table is committed unless their row counts reconcile with the feed.
    """
    feed_df = _with_landing_date(feed_df)
    quotes_df = raw_to_silver(feed_df).withColumn("digest", row_digest(SILVER_SCHEMA))
    check_cols = [*ARRIVAL_ORDER, "landed_on", "search_date", "digest"]
    with (
        materialized(
            quotes_df.select(*check_cols, rejection_reason().alias("fault"))
        ) as checked_df,
        materialized(
            _find_excluded_records(checked_df, target, quarantine)
        ) as excluded_df,
    ):
        staged_valid = target.stage(
            quotes_df.join(excluded_df, "record_id", "left_anti")
        )
        staged_rejected = quarantine.stage(
            feed_df.join(excluded_df.filter(~F.col("is_loaded")), "record_id")
        )
        output_count = _union_record_ids(
            target.scan(staged_valid),
            quarantine.scan(staged_rejected),
            excluded_df.filter("is_loaded"),
        ).count()
    if output_count != (input_count := feed_df.count()):
        raise RowCountMismatch(f"Read {input_count} records but placed {output_count}")
    quarantine.commit(quarantine.version.plus(staged_rejected))
    target.commit(target.version.plus(staged_valid))


def _with_landing_date(feed_df: DataFrame) -> DataFrame:
    return feed_df.withColumn("landed_on", utc_date(F.unix_seconds("landed_at")))


def _union_record_ids(*dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, (df.select("record_id") for df in dfs))


def _find_excluded_records(
    checked_df: DataFrame, target: Table, quarantine: Table
) -> DataFrame:
    """Return `record_id`, `reason` and `is_loaded` for every record that is not a new valid quote.

    Deduplication aggregates by digest, which avoids skew: a million duplicates of one quote cost no
    more than a million distinct quotes.
    """
    existing_df = target.read_beside(checked_df)
    new_quotes_df = (
        checked_df.filter(~all_not_null("fault"))
        .groupBy("digest")
        .agg(F.min(F.struct(*ARRIVAL_ORDER))["record_id"].alias("record_id"))
        .join(existing_df, "digest", "left_anti")
    )
    loaded_ids_df = _union_record_ids(
        existing_df, quarantine.read_beside(checked_df)
    ).withColumn("found", F.lit(True))
    reason = F.coalesce("fault", F.lit(DUPLICATE_REASON)).alias("reason")
    excluded_df = checked_df.join(new_quotes_df, "record_id", "left_anti").join(
        loaded_ids_df, "record_id", "left"
    )
    return excluded_df.select(
        "record_id", reason, all_not_null("found").alias("is_loaded")
    )


def load_new_files(table: Table, source: str) -> list[str]:
    """Append the export files in `source` that have not been loaded yet, and return their names.

    The ledger acts as a write-ahead log: new file names are recorded under the next load number,
    which is then committed with the rows. If the ledger is ahead of the table, the pending load is
    completed first, so each file is loaded exactly once. Late-arriving quotes are appended to the
    existing partition for their search date.
    """
    source = require_source(table.spark, source)
    ledger = file_ledger_table(table)
    source_dir = (
        source
        if Storage(table.spark, source).is_folder(source)
        else posixpath.dirname(source)
    )
    loaded_files = _complete_pending_load(table, ledger, source_dir)

    load_no = ledger.version.batches.get(_LOADS_KEY, -1) + 1
    files_df = table.spark.read.load(
        literal(source), "binaryFile", recursiveFileLookup=True
    )
    names_df = files_df.select(_relative_path(source_dir, F.col("path")).alias("name"))
    new_files_df = names_df.join(ledger.read(), "name", "left_anti").withColumn(
        "load_no", F.lit(load_no)
    )
    if not new_files_df.isEmpty():
        ledger.append(new_files_df.hint("rebalance"), {_LOADS_KEY: load_no})
        loaded_files += _complete_pending_load(table, ledger, source_dir)
    log.info("Loaded %d files into %s", len(loaded_files), table.path)
    return loaded_files


def _relative_path(base_dir: str, path: Column) -> Column:
    return F.substr(path, F.lit(len(base_dir) + 2))


def _complete_pending_load(table: Table, ledger: Table, source_dir: str) -> list[str]:
    """Append the files from the ledger's latest load, unless it was already applied to the table.

    The table schema may include `source_file` (a full URI) or `export_name` (the ledger name).
    """
    load_no = ledger.version.batches.get(_LOADS_KEY, -1)
    if table.has_applied(_LOADS_KEY, load_no):
        return []
    file_names = sorted(
        row.name for row in ledger.read().filter(F.col("load_no") == load_no).collect()
    )
    exports_df = read_exports(
        table.spark, [f"{source_dir}/{name}" for name in file_names]
    )
    decoded_path = F.expr("url_decode(replace(source_file, '+', '%2B'))")
    exports_df = exports_df.withColumn(
        "export_name", _relative_path(source_dir, decoded_path)
    )
    table.append(to_silver(exports_df), {_LOADS_KEY: load_no})
    return file_names


def get_backfill_rows(feed_df: DataFrame, start_date: date) -> DataFrame:
    """Convert the feed to silver rows and keep those searched on or after `start_date`."""
    return raw_to_silver(feed_df).filter(F.col("search_date") >= start_date)


def overwrite_search_days(table: Table, df: DataFrame) -> set[date | None]:
    """Overwrite only the search date partitions present in `df`, and return their dates."""
    table.require_layout(BY_SEARCH_DATE)
    return table.replace_partitions(df)


def upsert_quotes(table: Table, feed_df: DataFrame, quarantine: Table) -> None:
    """Upsert the feed's latest record, by arrival order, for each itinerary and search date.

    Records without an itinerary id or a parseable search date are quarantined, once each.
    """
    has_valid_date = parse_date(F.col("searchdate")).isNotNull()
    reason = _first_failed_rule({"missing_id": has_legid(), "bad_date": has_valid_date})
    feed_df = feed_df.withColumn("reason", reason)
    rejected_df = _with_landing_date(feed_df.filter(all_not_null("reason")))
    quarantine.append(
        rejected_df.join(quarantine.read_beside(rejected_df), "record_id", "left_anti")
    )
    latest_first = [F.desc(name) for name in ARRIVAL_ORDER]
    valid_df = raw_to_silver(feed_df.filter(~all_not_null("reason")))
    upsert(table, first_per_group(valid_df, QUOTE_KEY, latest_first), QUOTE_KEY)
