"""Balance rows across tasks while keeping each period in as few partitions as possible."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

PeriodCounts = Mapping[date | None, int]
# Run several tasks per core, largest first, so that all cores finish at about the same time.
_TASKS_PER_CORE = 3
MIN_ROWS_PER_FILE = 10_000
# To avoid a shuffle, a period may be written to this many more files than its row count warrants.
_MAX_EXTRA_FILES = 4
# Scanning columnar files this many times costs about as much as shuffling their rows once.
_MAX_SCANS = 6


def count_by_period(df: DataFrame, period: Column) -> PeriodCounts:
    """Collect the row count per period. Periods are dates, so the result size is bounded."""
    return dict(df.groupBy(period).count().collect())


def in_periods(period: Column, start_dates: Collection[date | None]) -> Column:
    """Return a never-null predicate for `period` being in `start_dates`; None matches null."""
    # Compare epoch days, since date literals for early years reach Spark via a different calendar.
    epoch_days = [(start - date(1970, 1, 1)).days for start in start_dates if start]
    return F.when(period.isNull(), None in start_dates).otherwise(
        F.unix_date(period).isin(epoch_days)
    )


def repartition_by_period(
    df: DataFrame, period: Column, counts: PeriodCounts, max_rows: float
) -> DataFrame:
    """Split periods larger than `max_rows` across partitions and pack small periods together.

    Rows are assigned round-robin by position, so duplicates are distributed too. `df` must come
    directly from a file scan; otherwise positions are not deterministic across task retries.
    """
    total_rows = sum(counts.values())
    if len(counts) <= 1:
        return df.repartition(max(math.ceil(total_rows / max_rows), 1))
    spark = df.sparkSession
    rows_per_task = min(
        max_rows, total_rows / spark.sparkContext.defaultParallelism / _TASKS_PER_CORE
    )
    assignments, tasks_allocated = [], 0.0
    for start, count in sorted(counts.items(), key=lambda item: -item[1]):
        num_splits = math.ceil(count / max_rows)
        assignments.append(
            {
                "_period": start,
                "_first_task": int(tasks_allocated),
                "_parts": num_splits,
            }
        )
        tasks_allocated += (
            num_splits if count > rows_per_task else count / rows_per_task
        )
    assignments_df = spark.createDataFrame(
        pa.Table.from_pylist(assignments), "_period date, _first_task int, _parts int"
    )
    partition_id = F.col("_first_task") + F.col("_position") % F.col("_parts")
    return (
        df.withColumn(
            "_position", F.monotonically_increasing_id() + F.spark_partition_id()
        )
        .join(assignments_df, period.eqNullSafe(F.col("_period")))
        .repartitionById(math.ceil(tasks_allocated), partition_id.cast("int"))
        .select(*df.columns)
    )


def repartition_scattered_periods(
    df: DataFrame, period: Column, counts: PeriodCounts, max_rows: float
) -> DataFrame:
    """Like `repartition_by_period`, with the same task size, but don't shuffle co-located periods."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(num_cores * _TASKS_PER_CORE, sum(counts.values()) / max_rows)
    scans, scattered_periods = plan_shuffle_free_scans(df, period, num_tasks)
    scattered_df = df.filter(in_periods(period, scattered_periods))
    shuffled_df = repartition_by_period(
        scattered_df,
        period,
        {start: counts[start] for start in scattered_periods},
        max_rows,
    )
    return reduce(DataFrame.union, scans, shuffled_df)


def plan_shuffle_free_scans(
    df: DataFrame, period: Column, num_tasks: float
) -> tuple[list[DataFrame], set[date | None]]:
    """Return scans of the periods that need no shuffle to write, and the periods that need one.

    `df` should come directly from a file scan. A period stays in its input partitions unless that
    would create many small files or overload a task. A task sorts everything it writes, so periods
    are split round-robin over enough scans to limit each task to about 1 / `num_tasks` of the rows.
    """
    period_stats = _get_period_distribution(df, period)
    rows_per_task = max(
        sum(stats.rows for stats in period_stats) / num_tasks, MIN_ROWS_PER_FILE
    )
    scans_needed = {
        stats.start: math.ceil(stats.largest_task / rows_per_task)
        for stats in period_stats
        if stats.start
        and stats.pieces <= stats.rows / MIN_ROWS_PER_FILE + _MAX_EXTRA_FILES
        and stats.largest_piece <= rows_per_task
        and stats.largest_task <= rows_per_task * _MAX_SCANS
    }
    scattered_periods = {stats.start for stats in period_stats}.difference(scans_needed)
    colocated_df = df.filter(~in_periods(period, scattered_periods))
    num_scans = max(scans_needed.values(), default=0)
    epoch_day = F.unix_date(period)
    return [
        colocated_df.filter(F.pmod(epoch_day, num_scans) == i) for i in range(num_scans)
    ], scattered_periods


def _get_period_distribution(df: DataFrame, period: Column) -> list[Row]:
    """Collect one row per period with statistics on its distribution across input partitions."""
    partition_counts_df = df.groupBy(
        F.spark_partition_id().alias("task"), period.alias("start")
    ).count()
    return (
        partition_counts_df.withColumn(
            "in_task", F.sum("count").over(Window.partitionBy("task"))
        )
        .groupBy("start")
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("pieces"),
            F.max("count").alias("largest_piece"),
            F.max("in_task").alias("largest_task"),
        )
        .collect()
    )
