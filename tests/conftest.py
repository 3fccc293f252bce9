from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pytest

from farehouse.session import local_session
from farehouse.sources import storage


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(
        8,
        {
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def database(spark) -> Iterator[str]:
    """Create an empty database and make it the current database for the test."""
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    spark.catalog.setCurrentDatabase(name)
    yield name
    spark.catalog.setCurrentDatabase("default")


@pytest.fixture
def new_process(monkeypatch) -> Callable[[], None]:
    """Return a callable that simulates a new process by resetting the set of written folders."""
    return lambda: monkeypatch.setattr(storage, "_own_folders", set())
