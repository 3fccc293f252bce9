"""Compact the small files that incremental loads or micro-batches leave in a table."""

from __future__ import annotations

import logging

from pyspark.sql import functions as F

from farehouse.operators.balancing import count_by_period, repartition_by_period
from farehouse.sources.table import Layout, RowCountMismatch, Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact(
    table: Table,
    layout: Layout | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Rewrite the table into files of about `target_file_bytes`, optionally with a new `layout`.

    Readers see the old files until the new ones pass a row count check and are committed.
    """
    df, layout = table.read(), layout or table.layout
    period = layout.partition() if layout else F.lit(None).cast("date")
    period_counts = count_by_period(df, period)
    row_count = sum(period_counts.values())
    rows_per_file = row_count * target_file_bytes / table.size() if row_count else 1
    staged = table.stage_as_divided(
        repartition_by_period(df, period, period_counts, rows_per_file), layout
    )
    staged_count = table.scan(staged).count()
    if staged_count != row_count:
        raise RowCountMismatch(
            f"{table.path} has {row_count} rows but its rewrite {staged_count}"
        )
    table.commit(staged)
    log.info("Compacted the %d rows of %s", row_count, table.path)
