"""Test ingesting and reading export files in the bronze layer. Corrupt lines are synthetic."""

from __future__ import annotations

import gzip
import logging
from pathlib import Path

import pytest

from farehouse.plans import bronze
from farehouse.sources.dataset import read_lines
from farehouse.sources.delimited import count_data_lines, read_data_lines
from tests.builders import HEADER, make_df, line, write_export


@pytest.fixture
def source(tmp_path) -> Path:
    return tmp_path / "source"


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "bronze"


def test_missing_source_fails_before_any_write(spark, source, folder):
    with pytest.raises(FileNotFoundError, match="source of the exports is missing"):
        bronze.build_bronze(spark, str(source), str(folder))
    assert not folder.exists()


def test_registers_table_and_logs_sample(spark, database, source, folder, caplog):
    write_export(source / "day" / "a.csv", HEADER, *[line()] * 12)
    with caplog.at_level(logging.INFO, "farehouse"):
        assert bronze.build_bronze(spark, str(source), str(folder)) == 12
    preview, sample = caplog.messages[-2:]
    assert (
        preview.partition("\n")[2].encode()
        == (source / "day" / "a.csv").read_bytes()[:1024]
    )
    assert (
        sample.startswith("bronze_itineraries has 12 rows") and sample.count("\n") == 10
    )
    assert spark.sql("SELECT sum(totalFare) FROM bronze_itineraries").first()[0] == 1200
    assert spark.table(bronze.LINES_TABLE_NAME).count() == 13


def test_logs_when_table_is_empty(spark, source, folder, caplog):
    write_export(source / "a.csv", HEADER)
    assert bronze.build_bronze(spark, str(source), str(folder)) == 0
    assert "bronze_itineraries is empty" in caplog.messages
