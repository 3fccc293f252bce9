"""Replay archived lines and records as files to simulate their arrival for a job."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime
from pathlib import PurePosixPath
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.sources.scratch import create_scratch_dir
from farehouse.sources.storage import Storage
from farehouse.sources.transfer import concat_parts, write_parts

_MIN_RECORDS_PER_FILE = 5000


class Replay:
    """Stage files and move them to the `inbox` directory one delivery at a time.

    `cutoffs` must be ascending. The first delivery holds the data that landed before the first
    cutoff, and so on; the last holds the rest. Use as a context manager to delete the files on exit.
    """

    def __init__(self, spark: SparkSession, cutoffs: Sequence[datetime]):
        self._folder = create_scratch_dir(spark, "replay")
        self._storage = Storage(spark, self._folder)
        self._cutoffs = cutoffs
        self._depot = f"{self._folder}/waiting"
        self._waiting = [f"delivery={index}" for index in range(len(cutoffs) + 1)]
        self.inbox = f"{self._folder}/inbox"
        self._storage.make_folder(self.inbox)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._storage.remove_if_own(self._folder)

    def __iter__(self) -> Iterator[str]:
        """Move each remaining delivery to the inbox, yielding the inbox path after each one."""
        while self._waiting:
            yield self.deliver()

    def deliver(self) -> str:
        """Move the next delivery to the inbox with a single directory rename."""
        partition_dir = self._waiting.pop(0)
        if self._storage.exists(f"{self._depot}/{partition_dir}"):
            self._storage.move(
                f"{self._depot}/{partition_dir}", f"{self.inbox}/{partition_dir}"
            )
        return self.inbox

    def _delivery(self, landed_at: Column) -> Column:
        return sum(
            ((landed_at >= cutoff).cast("int") for cutoff in self._cutoffs), F.lit(0)
        )


class ExportReplay(Replay):
    """Replay archived lines as one UTF-8 CSV file per `file_id`, in `line_no` order.

    A file's landing time is that of its earliest line. Lines are range-partitioned evenly,
    regardless of file size, then sorted and streamed to part files. The task that writes a file
    only concatenates its parts, so Python memory usage does not depend on file size.
    """

    def __init__(self, lines: DataFrame, cutoffs: Sequence[datetime] = ()):
        super().__init__(lines.sparkSession, cutoffs)
        sorted_df = (
            lines.select("file_id", "line_no", "line_text")
            .repartitionByRange("file_id", "line_no")
            .sortWithinPartitions("file_id", "line_no")
        )
        file_name = F.format_string(
            "delivery=%d/%d.csv", self._delivery(F.min("landed_at")), "file_id"
        )
        file_names_df = lines.groupBy("file_id").agg(file_name.alias("name"))
        parts_dir = f"{self._folder}/parts"
        self._storage.make_folder(parts_dir)
        self._storage.make_folder(self._depot)
        parts_df = write_parts(sorted_df, self._storage.resolve(parts_dir))
        sorted_parts = F.sort_array(F.collect_list(F.struct("line_no", "part")))["part"]
        files_df = (
            parts_df.groupBy("file_id")
            .agg(sorted_parts.alias("parts"))
            .join(file_names_df, "file_id")
        )
        concat_parts(files_df, self._storage.resolve(self._depot))
        self._storage.remove_if_own(parts_dir)


def parse_file_id(path: str) -> int:
    """Parse the `file_id` from the path of a file written by `ExportReplay`."""
    return int(PurePosixPath(path).stem)


class FeedReplay(Replay):
    """Replay feed records as Parquet files, split into deliveries in arrival order."""

    def __init__(self, feed: DataFrame, cutoffs: Sequence[datetime] = ()):
        super().__init__(feed.sparkSession, cutoffs)
        delivery_index = self._delivery(F.col("landed_at"))
        # Target one file per core in each delivery, unless that would produce small files.
        target_file_count = (
            len(cutoffs) + 1
        ) * feed.sparkSession.sparkContext.defaultParallelism
        (
            feed.withColumn("delivery", delivery_index)
            .write.option(
                "maxRecordsPerFile",
                max(feed.count() // target_file_count, _MIN_RECORDS_PER_FILE),
            )
            .parquet(self._depot, partitionBy="delivery")
        )


def compute_delivery_cutoffs(df: DataFrame, num_deliveries: int) -> list[datetime]:
    """Return the `landed_at` cutoffs that split `df` into deliveries of roughly equal size."""
    quantiles = [index / num_deliveries for index in range(1, num_deliveries)]
    return (
        df.agg(F.percentile_approx("landed_at", quantiles, accuracy=100)).first()[0]
        or []
    )
