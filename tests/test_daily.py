"""Test the daily job: layers, reruns, retries and the exclusive lease on its output."""

from __future__ import annotations

import logging
import os
import time
from dataclasses import replace
from pathlib import Path

import pytest

from farehouse.plans import daily, gold
from farehouse.plans.daily import DailyJob, LayerFailed, Layers
from farehouse.plans.lease import RunInProgress, exclusive_run
from farehouse.plans.queries import layer_columns, layer_row_counts
from farehouse.registry import load_sql
from farehouse.schema import BRONZE_SCHEMA, SILVER_SCHEMA
from tests.builders import HEADER, line, write_export

SCHEMAS = {
    "bronze_itineraries": BRONZE_SCHEMA,
    "silver_itineraries": SILVER_SCHEMA,
    **{summary.name: summary.schema for summary in gold.DAILY_SUMMARIES},
}


@pytest.fixture
def job(spark, tmp_path) -> DailyJob:
    quotes = [
        line(),
        line(totalfare="300"),
        line(flightdate="never", startingairport="CCC"),
    ]
    write_export(tmp_path / "source" / "a.csv", HEADER, *quotes)
    layers = Layers(spark, str(tmp_path / "output"))
    return DailyJob(str(tmp_path / "source"), layers, retry_delay_seconds=0)


def test_missing_source_fails_before_any_write(job):
    with pytest.raises(FileNotFoundError):
        replace(job, source=job.source + "-typo").run()
    assert not Path(job.layers.folder).exists()


def test_failed_layer_retries_three_times_then_skips_downstream_layers(
    job, monkeypatch
):
    retry_delays = []

    def failing_build(*args):
        raise OSError("made-up outage")

    monkeypatch.setattr(daily, "build_silver", failing_build)
    monkeypatch.setattr(daily, "sleep", retry_delays.append)
    with pytest.raises(
        LayerFailed, match="silver layer failed after 4 .* made-up outage"
    ):
        DailyJob(job.source, job.layers).run()
    assert retry_delays == [300] * 3
    assert not Path(job.layers.gold_folder).exists()


def test_rejects_concurrent_run(spark, job):
    with exclusive_run(spark, job.layers.folder), pytest.raises(RunInProgress):
        job.run()
    with exclusive_run(spark, job.layers.folder) as run_no:
        assert run_no == 2


def test_long_run_renews_lease(spark, tmp_path):
    with exclusive_run(spark, str(tmp_path), lease_seconds=2):
        time.sleep(2.5)
        with pytest.raises(RunInProgress), exclusive_run(
            spark, str(tmp_path), lease_seconds=2
        ):
            pass


def test_lease_of_killed_run_expires(spark, tmp_path):
    marker = write_export(tmp_path / "_runs" / "0000000007.started")
    with pytest.raises(RunInProgress), exclusive_run(spark, str(tmp_path)):
        pass
    os.utime(marker, (0, time.time() - 3600))
    with exclusive_run(spark, str(tmp_path)) as run_no:
        assert run_no == 8
