"""Scratch space on shared storage that all executors can access and that survives executor loss."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from farehouse.sources.storage import Storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="farehouse-"))
    return context.getCheckpointDir()


def _create_temp_dir(spark: SparkSession, purpose: str) -> tuple[Storage, str]:
    parent = get_checkpoint_dir(spark).rstrip("/")
    storage = Storage(spark, parent)
    return storage, storage.new_folder(parent, f"farehouse-{purpose}-")


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a new shared scratch directory, kept until process exit since DataFrames are lazy."""
    storage, folder = _create_temp_dir(spark, purpose)
    atexit.register(_cleanup_temp_dir, storage, folder)
    return folder


def _cleanup_temp_dir(storage: Storage, folder: str) -> None:
    with suppress(Py4JError, ConnectionError):
        storage.remove_if_own(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to shared storage and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so a join broadcasts the rows if they are below Spark's broadcast
    threshold. Otherwise, adaptive query execution can split the join's skewed partitions, which it
    does not do when one side comes directly from an aggregation or a cache.
    """
    return _write_and_reload(create_scratch_dir(rows.sparkSession, "rows"), rows)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the `with` block exits."""
    storage, folder = _create_temp_dir(rows.sparkSession, "rows")
    try:
        yield _write_and_reload(folder, rows)
    finally:
        storage.remove_if_own(folder)


class IterationCheckpointer:
    """Checkpoints the results of an iterative algorithm, retaining only the latest iteration."""

    def __init__(self, spark: SparkSession):
        self._folder = create_scratch_dir(spark, "steps")
        self._storage = Storage(spark, self._folder)
        self._step = 0

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, then delete the previous iteration's checkpoint."""
        self._step += 1
        checkpointed_df = _write_and_reload(f"{self._folder}/{self._step}", rows)
        self._storage.remove_if_own(f"{self._folder}/{self._step - 1}")
        return checkpointed_df


def _write_and_reload(folder: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
