"""Tests for withdrawing ingested files from the lakehouse layers, using synthetic exports."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from farehouse.plans import gold
from farehouse.plans.withdrawal import TracedLayers
from tests.builders import HEADER, line, write_export

# Spark URL-encodes some of these characters when it reports a row's source file path.
BAD_FILE_PATH = "late one/50% + ü.csv"


@pytest.fixture
def source(tmp_path) -> Path:
    write_export(tmp_path / "source" / "a.csv", HEADER, line())
    write_export(
        tmp_path / "source" / BAD_FILE_PATH,
        HEADER,
        line(),
        line(flightdate="2024-04-01"),
    )
    return tmp_path / "source"


@pytest.fixture
def layers(spark, source, tmp_path, new_process) -> TracedLayers:
    layers = TracedLayers(spark, str(tmp_path / "lake"))
    assert layers.load(str(source)) == ["a.csv", BAD_FILE_PATH]
    new_process()
    return layers


def test_withdrawal_aborts_if_any_file_was_never_ingested(layers):
    with pytest.raises(FileNotFoundError, match="never landed: ../../source/a.csv"):
        layers.withdraw([BAD_FILE_PATH, "../../source/a.csv"])
    assert layers.withdrawn() == set() and layers.silver().read().count() == 3
