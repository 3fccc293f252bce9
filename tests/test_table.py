"""Tests for atomic table updates and for shared scratch storage and its cleanup."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest

from farehouse.operators.merge import delete
from farehouse.sources import scratch
from farehouse.sources.catalog import register_table
from tests import builders

SCHEMA = {"id": "int", "day": "date"}


@pytest.fixture
def frame(spark):
    return lambda *rows: builders.make_df(spark, SCHEMA, rows)


def test_cluster_without_shared_checkpoint_dir_raises():
    # Stub a Spark session that reports a cluster master.
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
