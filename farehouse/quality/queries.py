"""Named data quality queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.plans.silver import raw_to_silver
from farehouse.quality import drift, exports, feed, history
from farehouse.sources.dataset import read_airports, read_feed, read_history, read_lines
from farehouse.sources.scratch import materialize, create_scratch_dir


def raw_file_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the size and first bytes of each export file.

    A wrong delimiter, encoding or header is visible in the first kilobyte.
    """
    return exports.preview_files(read_lines(spark, data_dir))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the headers and malformed lines of each export, and identify duplicate files.

    Bronze ingests files without validation, so a missing header or a resent file would go unnoticed.
    """
    return exports.audit_files(read_lines(spark, data_dir))


def sample_csv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of 1,000 export lines and write it as one CSV file.

    The daily job can then be run locally on data with the same defects as the full exports.
    """
    sample_df = materialize(exports.sample_lines(read_lines(spark, data_dir)))
    exports.write_sample(sample_df, create_scratch_dir(spark, "sample"))
    return sample_df


def coercion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, parseable, multi-segment and malformed values of each typed field.

    Multi-segment and malformed values silently become null in silver.
    """
    return feed.count_coercion_losses(read_feed(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record delays and the number of search days affected per landing date.

    Use it to size the grace period for late data and to see how many days of silver a load rewrites.
    """
    return feed.summarise_late_arrivals(read_feed(spark, data_dir))


def feed_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the itineraries that the feed would insert, duplicate or update per search day.

    Acts as a dry run for a merge: many changed fares on an old date should be investigated first.
    """
    return feed.reconcile(read_feed(spark, data_dir), read_history(spark, data_dir))


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the feed's airport, carrier and fare distributions relative to silver.

    Detects upstream changes that record-level validation misses.
    """
    incoming_df = raw_to_silver(read_feed(spark, data_dir))
    return drift.measure_drift(read_history(spark, data_dir), incoming_df)


def segment_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the segment consistency checks that each feed record fails.

    Flight reports align the segment lists by position, so they are incorrect for these records.
    """
    return feed.find_segment_inconsistencies(read_feed(spark, data_dir))


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, null count, distinct count and range of each silver column.

    A useful starting point before writing a report or validation rule for the table.
    """
    return history.profile_columns(read_history(spark, data_dir))


def conflicting_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the itineraries with multiple rows on a search day, and count their distinct versions.

    Exact duplicates can simply be dropped, whereas conflicting versions need a precedence rule.
    """
    return history.find_conflicting_quotes(read_history(spark, data_dir))


def search_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing date ranges between the search days of each route.

    `outage_days` distinguishes a full collection outage from a single skipped route.
    """
    return history.find_search_day_gaps(read_history(spark, data_dir))


def unlisted_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the airport codes in quotes that are missing from the lookup table, with likely matches.

    Each is either an airport to add to the lookup table or a misspelling to fix.
    """
    return history.find_unlisted_airports(
        read_history(spark, data_dir), read_airports(spark, data_dir)
    )
