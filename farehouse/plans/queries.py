"""Medallion layer jobs that run on a data directory. Each builds its tables in a new scratch directory."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.plans import (
    bronze,
    fare_periods,
    gold,
    gold_updates,
    loads,
    segments,
    silver,
)
from farehouse.plans.compaction import TARGET_FILE_BYTES, compact
from farehouse.plans.daily import DailyJob, LayerFailed, Layers, RowCounts
from farehouse.plans.distances import fill_distances, filled_distances_table
from farehouse.plans.inspection import (
    describe_columns,
    measure_table_size,
    sample_rows,
    union_tables_by_name,
)
from farehouse.plans.recovery import recover
from farehouse.plans.retention import archive_table, daily_totals, archive_expired_days
from farehouse.plans.star import StarSchema
from farehouse.plans.withdrawal import TracedLayers
from farehouse.quality.exports import audit_files
from farehouse.sources.catalog import new_session_for_database, work_database
from farehouse.sources.dataset import read_airports, read_feed, read_history, read_lines
from farehouse.sources.replay import ExportReplay, parse_file_id
from farehouse.sources.scratch import materialize, create_scratch_dir
from farehouse.sources.storage import literal

log = logging.getLogger(__name__)


def _create_daily_job(spark: SparkSession, source: str) -> DailyJob:
    """Create a daily job with a short retry delay, suitable for interactive runs."""
    return DailyJob(
        source, Layers(spark, create_scratch_dir(spark, "daily")), retry_delay_seconds=5
    )


def _build_layers(spark: SparkSession, data_dir: str) -> tuple[Layers, RowCounts]:
    with ExportReplay(read_lines(spark, data_dir)) as replay:
        job = _create_daily_job(spark, replay.deliver())
        return job.layers, job.run()


def daily_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job on the archived exports and summarise each table.

    Returns one row each for bronze and silver, followed by every gold row with its grouping keys
    in `key1` and `key2`.
    """
    layers, row_counts = _build_layers(spark, data_dir)
    table_reports = {
        name: spark.range(1, numPartitions=1).selectExpr(
            f"{row_counts[name]}L AS row_count"
        )
        for name in (bronze.BRONZE_VIEW_NAME, silver.SILVER_TABLE_NAME)
    }
    gold_select_exprs = {
        gold.AIRLINE_PRICES.name: [
            "airline_code AS key1",
            "airline_name AS key2",
            "flight_count AS row_count",
            "avg_price",
        ],
        gold.FREQUENT_ROUTES.name: [
            "starting_airport AS key1",
            "destination_airport AS key2",
            "frequency AS row_count",
        ],
        gold.MONTHLY_PRICES.name: [
            "cast(month AS string) AS key1",
            "flight_count AS row_count",
            "avg_price",
        ],
    }
    for summary in gold.DAILY_SUMMARIES:
        table_reports[summary.name] = (
            layers.gold(summary).read().selectExpr(*gold_select_exprs[summary.name])
        )
    return union_tables_by_name(table_reports).select(
        "table_name", "key1", "key2", "row_count", "avg_price"
    )


def daily_etl_rerun(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Report row counts after an initial run, a rerun with new files and a silver refresh.

    On a rerun, new files are ingested into bronze immediately, but reach silver and gold only on a
    refresh.
    """

    def run_and_collect_metrics(run_no: int, job: DailyJob) -> dict[str, int]:
        row_counts = job.run()
        airlines_df = job.layers.gold(gold.AIRLINE_PRICES).read()
        return {
            "run_no": run_no,
            "bronze_rows": row_counts[bronze.BRONZE_VIEW_NAME],
            "silver_rows": row_counts[silver.SILVER_TABLE_NAME],
            "airline_rows": row_counts[gold.AIRLINE_PRICES.name],
            "gold_quotes": airlines_df.agg(F.sum("flight_count")).first()[0] or 0,
        }

    with ExportReplay(read_lines(spark, data_dir), [first_run_at]) as replay:
        job = _create_daily_job(spark, replay.deliver())
        run_metrics = [run_and_collect_metrics(1, job)]
        replay.deliver()
        run_metrics += [
            run_and_collect_metrics(2, job),
            run_and_collect_metrics(3, replace(job, refresh_silver=True)),
        ]
    report_df = spark.createDataFrame(pa.Table.from_pylist(run_metrics))
    return report_df.withColumn("run_no", F.col("run_no").cast("int"))


class _InterruptedSilverLayers(DailyJob):
    """Daily job that simulates a crash by staging part of silver and failing before the commit."""

    def run_silver(self) -> RowCounts:
        spark = self.layers.spark
        export_files = list(
            bronze.find_exports(spark, self.layers.bronze_folder).values()
        )
        if export_files:
            self.layers.silver().stage(
                silver.to_silver(bronze.read_exports(spark, export_files[0].uri))
            )
        raise InterruptedError("stopped for a restart drill")


def daily_etl_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the daily job during the silver write, restart it and return the monthly fares.

    Verifies crash recovery: the results must match those of an uninterrupted run.
    """
    with ExportReplay(read_lines(spark, data_dir)) as replay:
        job = _create_daily_job(spark, replay.deliver())
        try:
            _InterruptedSilverLayers(job.source, job.layers, retries=0).run()
        except LayerFailed as exc:
            log.warning("Restarting the daily job. %s", exc)
        job.run()
    return job.layers.gold(gold.MONTHLY_PRICES).read().drop("median_price")


def _measure_published_tables(spark: SparkSession, output_dir: str) -> DataFrame:
    """Materialize current metrics for the daily job's four output folders, read by path and format only."""

    def compute_metrics(
        folder: str, file_format: str, quote_count_expr: str, price_expr: str
    ) -> DataFrame:
        return spark.read.load(
            literal(f"{output_dir}/{folder}"), file_format
        ).selectExpr(
            "count(*) AS row_count",
            f"coalesce(sum({quote_count_expr}), 0) AS quote_total",
            f"max(cast({price_expr} AS double)) AS top_price",
        )

    folder_metrics = {"silver": compute_metrics("silver", "orc", "1", "totalfare")}
    for name, quote_count_expr, price_expr in (
        ("avg_price_by_airline", "flight_count", "avg_price"),
        ("frequent_routes", "frequency", "null"),
        ("price_distribution_by_month", "flight_count", "avg_price"),
    ):
        folder_metrics[name] = compute_metrics(
            f"gold/gold_{name}", "parquet", quote_count_expr, price_expr
        )
    return materialize(
        union_tables_by_name(folder_metrics).withColumnRenamed("table_name", "folder")
    )


def published_folders_read(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Run the daily job twice, and read silver and gold as plain files after each run.

    Shows that external readers of the published paths see only the output of the latest run.
    """
    output_dir = create_scratch_dir(spark, "daily")
    run_metrics = []
    with ExportReplay(read_lines(spark, data_dir), [first_run_at]) as replay:
        for run_no, inbox in enumerate(replay, start=1):
            DailyJob(
                inbox,
                Layers(spark, output_dir),
                refresh_silver=True,
                retry_delay_seconds=5,
            ).run()
            run_metrics.append(
                _measure_published_tables(spark, output_dir).select(
                    F.lit(run_no).alias("run_no"), "*"
                )
            )
    return reduce(DataFrame.union, run_metrics)


def loaded_file_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all exports, withdraw headerless and duplicate files, and compare the monthly fares.

    A bad load is rolled back in all three layers without reloading the valid files.
    """
    lines = read_lines(spark, data_dir)
    layers = TracedLayers(spark, create_scratch_dir(spark, "traced"))
    with ExportReplay(lines) as replay:
        names_by_file_id = {
            parse_file_id(name): name for name in layers.load(replay.deliver())
        }
    monthly_table = layers.gold(gold.MONTHLY_PRICES)
    before_df = materialize(monthly_table.read().select("month", "flight_count")).toDF(
        "old_month", "loaded"
    )
    invalid_files_df = audit_files(lines).filter(
        "NOT has_header OR duplicate_of IS NOT NULL"
    )
    layers.withdraw(
        [
            names_by_file_id[row.file_id]
            for row in invalid_files_df.select("file_id").collect()
        ]
    )
    remaining_count = F.zeroifnull("flight_count")
    return before_df.join(
        monthly_table.read(), F.expr("old_month <=> month"), "left"
    ).select(
        F.col("old_month").alias("month"),
        (F.col("loaded") - remaining_count).alias("removed_count"),
        remaining_count.alias("flight_count"),
        "min_price",
        "max_price",
        "avg_price",
    )


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, file count and size in bytes of each table of the daily job.

    Bronze and silver row counts must match. The sizes show each layer's storage cost, from CSV
    through to Parquet.
    """
    layers, _ = _build_layers(spark, data_dir)
    tables = layers.tables()
    locations = layers.locations()
    return union_tables_by_name(
        {name: measure_table_size(df, locations[name]) for name, df in tables.items()}
    )


def layer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the daily job's five tables, with row and value counts.

    A column that is populated in bronze but not in silver indicates a failed conversion.
    """
    layers, _ = _build_layers(spark, data_dir)
    return union_tables_by_name(
        {name: describe_columns(df) for name, df in layers.tables().items()}
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the exports into a bronze folder and read them back with the declared schema.

    The files are stored unmodified, so every downstream layer can be rebuilt from them.
    """
    folder = create_scratch_dir(spark, "bronze")
    with ExportReplay(read_lines(spark, data_dir)) as replay:
        bronze.build_bronze(spark, replay.deliver(), folder)
    return bronze.read_bronze(spark, folder)


def bronze_catalog_query(
    spark: SparkSession,
    data_dir: str,
    first_stage_at: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Ingest the exports in two stages, and query bronze by name from a new session after each.

    Analysts need neither the path nor this library, and see new files without re-registering the view.
    """

    def aggregate_by_ticket_conditions(
        stage: int, analyst_session: SparkSession
    ) -> DataFrame:
        metrics_df = (
            analyst_session.table(bronze.BRONZE_VIEW_NAME)
            .withColumn("stage", F.lit(stage))
            .groupBy("stage", "isbasiceconomy", "isrefundable", "isnonstop")
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(F.col("legid") == "").alias("empty_id_count"),
                F.avg("totalfare").alias("avg_price"),
                F.sum("seatsremaining").alias("seat_total"),
                F.max("segmentsdeparturetimeepochseconds").alias("max_departure_epoch"),
            )
        )
        # Collect the result (at most 27 rows) into the main session before more files arrive.
        return spark.createDataFrame(metrics_df.toArrow(), metrics_df.schema)

    folder = create_scratch_dir(spark, "bronze")
    stage_metrics = []
    with (
        work_database(spark) as database,
        ExportReplay(read_lines(spark, data_dir), [first_stage_at]) as replay,
    ):
        for stage, inbox in enumerate(replay, start=1):
            bronze.build_bronze(
                new_session_for_database(spark, database), inbox, folder
            )
            stage_metrics.append(
                aggregate_by_ticket_conditions(
                    stage, new_session_for_database(spark, database)
                )
            )
    return reduce(DataFrame.union, stage_metrics)


def bronze_quoted_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exports as quoted CSV, quarantine malformed lines and return the accepted rows.

    Use this for sources with commas inside values, which the plain reader would treat as delimiters.
    """
    with ExportReplay(read_lines(spark, data_dir)) as replay:
        folder = create_scratch_dir(spark, "bronze")
        accepted_table, _ = bronze.ingest_quoted_csv(spark, replay.deliver(), folder)
    return accepted_table.read()


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the feed records to their declared types and write them to the ORC silver table.

    Strings are parsed once here, so reports can read individual typed date and numeric columns.
    """
    table = silver.silver_snapshot(
        spark, f"{create_scratch_dir(spark, 'build')}/silver"
    )
    silver.build_silver(bronze.cast_fields(read_feed(spark, data_dir)), table)
    return table.read()


def silver_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary silver rows, unchanged.

    A quick sanity check that a load has put sensible values in the right columns.
    """
    return sample_rows(silver.SILVER_TABLE_NAME, read_history(spark, data_dir))


def silver_incremental_load(
    spark: SparkSession,
    data_dir: str,
    early_runs_at: tuple[datetime, ...] = (
        datetime(2023, 9, 1, tzinfo=UTC),
        datetime(2024, 2, 1, tzinfo=UTC),
    ),
) -> DataFrame:
    """Load the exports incrementally, rerun the last load, and summarise each search date.

    Each load reads only the new files, so its cost does not grow with the table.
    """
    table = loads.incremental_table(spark, create_scratch_dir(spark, "silver"))
    with ExportReplay(read_lines(spark, data_dir), early_runs_at) as replay:
        for inbox in replay:
            loads.load_new_files(table, inbox)
        loads.load_new_files(table, replay.inbox)
    return (
        table.read()
        .groupBy("search_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("source_file").alias("file_count"),
            F.avg("totalfare").alias("avg_price"),
        )
    )


def silver_restate_days(
    spark: SparkSession, data_dir: str, since: date = date(2024, 2, 23)
) -> DataFrame:
    """Backfill silver's search date partitions from the feed, and summarise each search date.

    Use this for dates that the source has resent in full: their existing rows are overwritten.
    """
    table = silver.silver_table(
        spark, create_scratch_dir(spark, "silver"), silver.BY_SEARCH_DATE
    )
    loads.bulk_load(table, read_history(spark, data_dir))
    restated_dates = loads.overwrite_search_days(
        table, loads.get_backfill_rows(read_feed(spark, data_dir), since)
    )
    table.prune()
    return (
        table.read()
        .groupBy("search_date")
        .agg(
            F.col("search_date")
            .isin(restated_dates)
            .eqNullSafe(True)
            .alias("restated"),
            F.count("*").alias("row_count"),
            F.avg("totalfare").alias("avg_price"),
        )
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into silver, keeping the latest record per itinerary and search date.

    Use this to correct individual quotes. Returns the full table after the upsert.
    """
    folder = create_scratch_dir(spark, "upsert")
    table = silver.silver_table(spark, f"{folder}/silver", silver.BY_SEARCH_WEEK)
    loads.bulk_load(table, read_history(spark, data_dir))
    quarantine = loads.quarantine_table(spark, f"{folder}/quarantine")
    loads.upsert_quotes(table, read_feed(spark, data_dir), quarantine)
    table.prune()
    return table.read()


def silver_compaction(
    spark: SparkSession,
    data_dir: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
    files_per_core: int = 8,
) -> DataFrame:
    """Write silver as many small files, compact it by flight month and summarise each month.

    Frequent loads produce small files that cost more to open than to read.
    """
    history_df = read_history(spark, data_dir)
    table = silver.silver_table(spark, create_scratch_dir(spark, "silver"))
    num_cores = spark.sparkContext.defaultParallelism
    rows_per_file = history_df.count() // (files_per_core * num_cores) + 1
    table.commit(
        table.stage_as_divided(history_df, None, maxRecordsPerFile=rows_per_file)
    )
    compact(table, silver.BY_FLIGHT_MONTH, target_file_bytes)
    table.prune()
    return (
        table.read(with_period=True)
        .withColumn("file", F.input_file_name())
        .groupBy("flight_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("legid").alias("itinerary_count"),
            F.avg("totalfare").alias("avg_price"),
            F.count_distinct("file").alias("file_count"),
        )
    )


def silver_retention(
    spark: SparkSession, data_dir: str, keep_from: date = date(2023, 12, 1)
) -> DataFrame:
    """Archive silver's expired search dates as daily totals, and summarise both tables by month.

    Queries on silver then scan only recent partitions, while the monthly aggregates are unchanged.
    """
    folder = create_scratch_dir(spark, "retention")
    table = silver.silver_table(spark, f"{folder}/silver", silver.BY_SEARCH_DATE)
    loads.bulk_load(table, read_history(spark, data_dir))
    archive = archive_table(spark, f"{folder}/archive")
    archive_expired_days(table, archive, before=keep_from)

    def count_quotes(table_name: str) -> Column:
        counts = F.when(
            F.col("table_name") == table_name, F.col("flight_count")
        ).otherwise(0)
        return F.sum(counts).alias(f"{table_name}_count")

    return (
        union_tables_by_name(
            {"kept": daily_totals(table.read()), "retired": archive.read()}
        )
        .groupBy(F.trunc("search_date", "month").alias("search_month"))
        .agg(
            count_quotes("kept"),
            count_quotes("retired"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            F.try_divide(F.sum("fare_sum"), F.sum("fare_count")).alias("avg_price"),
        )
    )


def silver_distance_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver with missing distances imputed in a separate column, and return the estimates.

    Price-per-mile reports can then include quotes that they would otherwise drop.
    """
    table = filled_distances_table(spark, create_scratch_dir(spark, "silver"))
    table.replace(
        fill_distances(read_history(spark, data_dir), read_airports(spark, data_dir))
    )
    imputed_df = table.read().filter(F.col("basis").isNotNull())
    return imputed_df.select("legid", "search_date", "filled_miles", "basis")


def itinerary_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one typed row per flight segment of each itinerary in the feed.

    In silver, the times, durations and distances of multi-segment itineraries are null.
    """
    table = segments.segment_table(spark, create_scratch_dir(spark, "segments"))
    table.replace(
        segments.explode_segments(
            read_feed(spark, data_dir), keep=["record_id", "legid"]
        )
    )
    return table.read()


def fare_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each itinerary's fare validity periods from history, then merge the feed into them.

    The periods support point-in-time fare lookups with far fewer rows than the quotes.
    """
    table = fare_periods.period_table(spark, create_scratch_dir(spark, "periods"))
    fare_periods.merge_fares(table, read_history(spark, data_dir))
    fare_periods.merge_fares(table, silver.raw_to_silver(read_feed(spark, data_dir)))
    return table.read().select(*fare_periods.PERIOD_SCHEMA)


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three gold tables, rebuild them in place and report their columns and row counts.

    `quote_total` is the number of quotes aggregated in each table, and shows that a rebuild is
    idempotent.
    """
    history_df = read_history(spark, data_dir)
    folder = create_scratch_dir(spark, "gold")
    gold.build_gold(history_df, folder)
    gold.build_gold(history_df, folder)

    def compute_metrics(summary: gold.SummarySpec) -> DataFrame:
        gold_df = summary.table(spark, folder).read()
        count_column = (
            "frequency" if summary is gold.FREQUENT_ROUTES else "flight_count"
        )
        return gold_df.agg(
            F.lit(",".join(gold_df.columns)).alias("column_names"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(count_column)).alias("quote_total"),
        )

    return union_tables_by_name(
        {summary.name: compute_metrics(summary) for summary in gold.DAILY_SUMMARIES}
    )


def gold_avg_price_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the average fare and quote count per airline.

    Backs the dashboard's airline comparison. The carrier list of a multi-segment itinerary is
    grouped as a single string.
    """
    return gold.AIRLINE_PRICES.refresh(
        read_history(spark, data_dir), create_scratch_dir(spark, "gold")
    )


def gold_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top 100 routes by quote count.

    Backs the dashboard's view of the most offered routes. Each direction is a separate route.
    """
    return gold.FREQUENT_ROUTES.refresh(
        read_history(spark, data_dir), create_scratch_dir(spark, "gold")
    )


def gold_price_distribution_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the minimum, maximum, average and approximate median fare per flight month.

    Backs the dashboard's seasonality view, so each calendar month is aggregated across years.
    """
    return gold.MONTHLY_PRICES.refresh(
        read_history(spark, data_dir), create_scratch_dir(spark, "gold")
    )


def fare_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cube of fare aggregates by carrier, route and month, with subtotals and a grand total.

    Dashboards can then filter on any of the three dimensions without querying silver.
    """
    return gold.FARE_CUBE.refresh(
        read_history(spark, data_dir), create_scratch_dir(spark, "gold")
    )


def gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history and then the feed into a star schema, and return the denormalized facts.

    Reporting tools join on stable surrogate keys, and reloading a batch is idempotent.
    """
    star = StarSchema(spark, create_scratch_dir(spark, "star"))
    feed_df = silver.raw_to_silver(read_feed(spark, data_dir))
    star.load(read_history(spark, data_dir), "history")
    star.load(feed_df, "feed")
    star.load(feed_df, "feed")
    return star.quotes()


def gold_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    first_merge_at: datetime = datetime(2024, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Build the airline table from history, merge the feed in two batches and replay the last.

    Each merge updates the stored totals instead of rescanning silver, and a batch that was already
    applied is skipped.
    """
    table = gold_updates.airline_totals_table(spark, create_scratch_dir(spark, "gold"))
    feed_df = silver.raw_to_silver(read_feed(spark, data_dir))
    is_early = F.col("landed_at") < first_merge_at
    gold_updates.merge_airline_batch(table, read_history(spark, data_dir), "history")
    gold_updates.merge_airline_batch(
        table, feed_df.filter(is_early), "early deliveries"
    )
    gold_updates.merge_airline_batch(
        table, feed_df.filter(~is_early), "later deliveries"
    )
    gold_updates.merge_airline_batch(
        table, feed_df.filter(~is_early), "later deliveries"
    )
    return table.read().select(*gold.AIRLINE_PRICES.schema)


def frequent_routes_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the routes that would enter, leave or change rank in the top 100 if the feed were loaded.

    Previews the impact of a load on consumers of the routes table.
    """
    feed_df = silver.raw_to_silver(read_feed(spark, data_dir))
    return gold_updates.route_rank_changes(read_history(spark, data_dir), feed_df)
