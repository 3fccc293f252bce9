"""Full-refresh tables, stored as plain files at a fixed path.

Any ORC or Parquet reader can read the directory. Each build is written to a staging directory and
then swapped in with two renames, so the table directory either holds one complete build or,
briefly between the renames, does not exist::

    gold/gold_frequent_routes/part-....parquet
    gold/_builds/gold_frequent_routes/5f0c.../part-....parquet    (incomplete or superseded)
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from farehouse.schema import Schema, to_ddl
from farehouse.sources.storage import Storage, literal
from farehouse.sources.table import Table, WrongKindOfTable, as_declared, no_rows

_METADATA_FILE = "_build.json"


class Snapshot:
    """A full-refresh table at `path`, which need not exist yet."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        file_format: str = "parquet",
        write_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.file_format = file_format
        self.write_options = write_options or {}
        self.storage = Storage(spark, self.path)
        parent, name = posixpath.split(self.path)
        self._builds = posixpath.join(parent, "_builds", name)

    @property
    def exists(self) -> bool:
        """Whether a build has been committed, even an empty one."""
        return self.storage.exists(f"{self.path}/{_METADATA_FILE}")

    def read(self) -> DataFrame:
        if not self.exists:
            return no_rows(self.spark, self.schema)
        return self.spark.read.load(
            literal(self.path), self.file_format, to_ddl(self.schema)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        self.commit(self.stage(df))

    def stage(self, df: DataFrame) -> str:
        """Stage a build and return its directory. Readers do not see it until `commit`."""
        build_dir = self.storage.new_folder(self._builds, "")
        with self.storage.removed_on_failure(build_dir):
            as_declared(df, self.schema).write.save(
                build_dir, self.file_format, **self.write_options
            )
        metadata = {
            "build": posixpath.basename(build_dir),
            "schema": self.schema,
            "as": self.file_format,
        }
        self.storage.publish(
            f"{build_dir}/{_METADATA_FILE}", json.dumps(metadata).encode()
        )
        return build_dir

    def commit(self, build_dir: str) -> None:
        """Swap in a staged build. The old one is archived, or deleted if this process wrote it."""
        if self.exists:
            archive_dir = (
                f"{self._builds}/{_read_metadata(self.storage, self.path)['build']}"
            )
        elif self.storage.names(self.path):
            raise WrongKindOfTable(
                f"{self.path} holds files that are not a build of this table"
            )
        else:
            archive_dir = f"{build_dir}-before"
        if self.storage.exists(self.path):
            self.storage.move(self.path, archive_dir)
        self.storage.move(build_dir, self.path)
        self.storage.remove_if_own(archive_dir)

    def unused_folders(self) -> list[str]:
        """List superseded and incomplete build directories for a retention job to expire."""
        return [f"{self._builds}/{name}" for name in self.storage.names(self._builds)]


def open_table_or_snapshot(spark: SparkSession, path: str) -> Snapshot | Table:
    """Open `path` for reading, detecting whether it holds a `Snapshot` or a `Table`."""
    storage = Storage(spark, path)
    if not storage.exists(f"{path}/{_METADATA_FILE}"):
        return Table.open(spark, path)
    metadata = _read_metadata(storage, path)
    return Snapshot(spark, path, metadata["schema"], metadata["as"])


def _read_metadata(storage: Storage, path: str) -> dict:
    return json.loads(storage.read(f"{path}/{_METADATA_FILE}"))
