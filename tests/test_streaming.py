"""Tests for streaming jobs under worst-case failures, restarts and different micro-batch boundaries."""

from __future__ import annotations

import os
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farehouse.registry import load_sql
from farehouse.schema import FEED_SCHEMA
from farehouse.sources.dataset import read_history
from farehouse.streaming import alerts, ingest, summaries
from farehouse.streaming.batches import watch_exports, watch_feed
from tests.builders import make_arrow_table, line, records, silver

JOBS = {
    "stream_deduplicate_quotes": ingest.deduplicate,
    "stream_current_fares": ingest.keep_current_fares,
    "stream_avg_price_by_airline": summaries.keep_airline_prices,
    "stream_frequent_routes": summaries.keep_frequent_routes,
    "stream_route_week_prices": summaries.keep_route_weeks,
    "stream_price_drop_alerts": alerts.alert_on_price_drops,
    "stream_bargain_alerts": alerts.alert_on_bargains,
}


def deliver(input_dir: Path, table: pa.Table) -> None:
    """Write a Parquet file with a later modification time than the existing input files."""
    input_dir.mkdir(exist_ok=True)
    file_number = len(list(input_dir.iterdir())) + 1
    pq.write_table(table, input_dir / f"{file_number}.parquet")
    os.utime(input_dir / f"{file_number}.parquet", (file_number, file_number))


def uncommit_last_batch(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the last batch was written."""
    commit_file = max(output_dir.rglob("_checkpoint/commits/[0-9]*"))
    commit_file.unlink()
    commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job",
    [
        summaries.keep_airline_prices,
        summaries.keep_frequent_routes,
        ingest.keep_current_fares,
    ],
)
def test_job_with_table_backed_state_creates_no_state_store(spark, tmp_path, job):
    deliver(tmp_path / "inbox", make_arrow_table(FEED_SCHEMA, records({})))
    stream = job(watch_feed(spark, str(tmp_path / "inbox")), str(tmp_path / "output"))
    stream.catch_up()
    assert (
        stream.read().count() == 1
        and not (tmp_path / "output/_checkpoint/state").exists()
    )
