"""Register stored tables in the Spark catalog so they can be queried by name."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from farehouse.schema import Schema, to_ddl
from farehouse.sources.scratch import create_scratch_dir
from farehouse.sources.snapshot import Snapshot
from farehouse.sources.table import Table, WrongKindOfTable


def register_if_absent(
    spark: SparkSession, name: str, schema: Schema, file_format: str, location: str
) -> None:
    """Create an external table at `location` unless a table with this name already exists."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(schema)}) "
        f"USING {file_format} OPTIONS (recursiveFileLookup true) LOCATION {_quote_sql_string(location)}"
    )


def register_table(table: Snapshot | Table, name: str) -> None:
    """Register the table's current data as `name` in the current database.

    A `Snapshot` becomes an external table visible to other sessions. An existing table is
    repointed only if it is external and has the same schema and format. A `Table` becomes a
    session-scoped temp view, in which filtering on the partition column prunes partitions.
    """
    if isinstance(table, Table):
        table.read(with_period=True).createOrReplaceTempView(name)
        return
    spark = table.spark
    location = table.storage.resolve(table.path)
    spark.catalog.dropTempView(name)
    if not spark.catalog.tableExists(name):
        register_if_absent(spark, name, table.schema, table.file_format, location)
        return
    metadata = {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    }
    existing_definition = (
        metadata["Type"],
        metadata.get("Provider", "").lower(),
        spark.table(name).dtypes,
    )
    if existing_definition != (
        "EXTERNAL",
        table.file_format,
        list(table.schema.items()),
    ):
        raise WrongKindOfTable(
            f"The catalog already has another kind of table called {name}"
        )
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(location)}")


@contextmanager
def work_database(spark: SparkSession) -> Iterator[str]:
    """Create an empty temporary database, yield its name and drop it on exit."""
    name = f"farehouse_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {_quote_sql_string(create_scratch_dir(spark, 'database'))}"
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


def new_session_for_database(spark: SparkSession, database: str) -> SparkSession:
    """Create an isolated session that shares the catalog with `spark` and defaults to `database`."""
    session = spark.newSession()
    session.catalog.setCurrentDatabase(database)
    return session


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
