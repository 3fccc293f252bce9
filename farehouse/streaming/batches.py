"""Sources and sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from farehouse.schema import FEED_SCHEMA, Schema, to_ddl
from farehouse.sources.storage import Storage
from farehouse.sources.table import Batches, Table

# The key under which a table records the ID of its last committed micro-batch.
STREAM_KEY = "stream"


@dataclass(frozen=True)
class Stream:
    """A streaming job that is ready to start. `read` returns the output written so far."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job with one of Spark's triggers, such as `processingTime`."""
        return self.writer.trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()


@dataclass(frozen=True)
class BatchStep:
    """A micro-batch transformation for operations unsupported on streams, such as window functions.

    `run` takes a micro-batch and its ID and returns rows matching `schema`. It must be idempotent.
    """

    run: Callable[[DataFrame, int], DataFrame]
    schema: Schema


# Builds a streaming job from a streaming DataFrame and an output directory.
StreamJob = Callable[[DataFrame, str], Stream]


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def watch_feed(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream records from the Parquet files that land in `folder`, oldest file first."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(to_ddl(FEED_SCHEMA))
        .parquet(folder)
    )


def watch_exports(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the raw lines of the CSV files that land in `folder` as a `line_text` column."""
    return _create_stream_reader(spark, files_per_batch).text(folder).toDF("line_text")


def append_files(
    rows: DataFrame,
    folder: str,
    file_format: str,
    step: BatchStep | None = None,
    **options: str,
) -> Stream:
    """Append each micro-batch to a plain directory exactly once, applying `step` first if given.

    Spark's file sink tracks batches in its metadata log but cannot run a step. With a step, output
    goes to a hidden staging directory that is renamed to `batch=<id>`, unless that already exists.
    """
    spark = rows.sparkSession
    writer = rows.writeStream.option("checkpointLocation", f"{folder}/_checkpoint")
    if step is None:
        writer = writer.format(file_format).options(path=folder, **options)
        return Stream(writer, lambda: spark.read.load(folder, file_format, rows.schema))
    storage = Storage(spark, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not storage.exists(target := f"{folder}/batch={batch_id}"):
            staging_dir = storage.new_folder(folder, "_staged-")
            with storage.removed_on_failure(staging_dir):
                step.run(batch_df, batch_id).write.save(
                    staging_dir, file_format, **options
                )
                storage.move(staging_dir, target)

    def read() -> DataFrame:
        return spark.read.load(folder, file_format, to_ddl(step.schema)).select(
            *step.schema
        )

    return Stream(writer.foreachBatch(write_batch), read)


def update_table(
    rows: DataFrame,
    table: Table,
    apply_batch: Callable[[DataFrame, Batches], None],
    read: Callable[[], DataFrame] | None = None,
) -> Stream:
    """Call `apply_batch` with each micro-batch and a batch ID marker it must commit to `table`.

    A batch replayed after a restart is skipped if the table has already committed its ID.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_applied(STREAM_KEY, batch_id):
            # Pruning one batch late gives readers of the superseded version time to finish.
            table.prune()
            apply_batch(batch_df, {STREAM_KEY: batch_id})

    checkpoint_dir = f"{table.path}/_checkpoint"
    writer = rows.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return Stream(writer, read or table.read)
