"""List, copy and write export files, preserving their names. All paths are fully qualified URIs.

Spark's writers generate their own file names and re-encode the content, but an export must keep
both its name and its exact bytes, so these tasks write through Arrow's file systems instead. Each
file is written under a hidden temporary name and then renamed. This makes writes atomic and
idempotent, so retried or duplicate tasks are safe.
"""

from __future__ import annotations

import posixpath
import shutil
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import chain, groupby, pairwise
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from farehouse.sources.storage import is_hidden

_BUFFER_BYTES = 8 * 1024 * 1024
_PART_COMPRESSION = "zstd"

Batches = Iterator[pa.RecordBatch]


class FileInfo(NamedTuple):
    uri: str
    size: int


def list_files(uri: str) -> dict[str, FileInfo]:
    """Recursively list non-hidden files under `uri`, or the file itself, keyed by relative path."""
    file_system, path = _resolve_uri(uri)
    root = file_system.get_file_info(path)
    if root.is_file:
        return {root.base_name: FileInfo(uri, root.size)}
    entries = file_system.get_file_info(fs.FileSelector(path, recursive=True))
    sizes = {
        posixpath.relpath(entry.path, path): entry.size
        for entry in entries
        if entry.is_file
    }
    return {
        name: FileInfo(f"{uri}/{name}", size)
        for name, size in sorted(sizes.items())
        if not any(map(is_hidden, name.split("/")))
    }


def copy_files(spark: SparkSession, source_by_target: Mapping[str, str]) -> None:
    """Copy each source file to its target, byte for byte, on the executors."""

    def copy_partition(batches: Batches) -> None:
        for batch in batches:
            for row in batch.to_pylist():
                _copy_file(**row)

    if source_by_target:
        manifest = pa.table(
            {
                "target": list(source_by_target),
                "source": list(source_by_target.values()),
            }
        )
        _run(spark.createDataFrame(manifest), copy_partition)


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write each `line_text`, followed by a line feed, to the file `name` in `folder`.

    A file's lines must be contiguous within one partition. They are streamed, not held in memory.
    """

    def write_partition(batches: Batches) -> None:
        chunks = (
            chunk for batch in batches for chunk in split_batch_by_key(batch, "name")
        )
        for name, group in groupby(chunks, lambda chunk: chunk["name"][0].as_py()):
            with _open_atomic_output(f"{folder}/{name}") as sink:
                sink.writelines(
                    b"\n".join([*chunk["line_text"].to_pylist(), b""])
                    for chunk in group
                )

    _run(lines.selectExpr("name", "cast(line_text AS binary)"), write_partition)


def write_parts(lines: DataFrame, folder: str) -> DataFrame:
    """Stream each sorted partition to one part file per `file_id` in `folder`, which must exist.

    Return the `file_id`, first `line_no` and URI of each `part`. Every evaluation of the result
    writes the parts under new names, so it never references a partial file from a failed task.
    """

    def write_partition(batches: Batches) -> Batches:
        chunks = (
            chunk for batch in batches for chunk in split_batch_by_key(batch, "file_id")
        )
        for _, group in groupby(chunks, lambda chunk: chunk["file_id"][0].as_py()):
            first_chunk = next(group)
            part_uri = f"{folder}/{uuid.uuid4().hex}"
            _write_part(chain([first_chunk], group), part_uri)
            yield first_chunk.take([0]).set_column(2, "part", pa.array([part_uri]))

    binary_lines = lines.selectExpr("file_id", "line_no", "cast(line_text AS binary)")
    return binary_lines.mapInArrow(
        write_partition, "file_id long, line_no long, part string"
    )


def concat_parts(files: DataFrame, folder: str) -> None:
    """Concatenate each row's `parts` into the file `name` in `folder`, using a small buffer."""

    def concat_partition(batches: Batches) -> None:
        for batch in batches:
            for row in batch.to_pylist():
                _concat_files(row["parts"], f"{folder}/{row['name']}")

    # The rows are tiny regardless of file size, so Spark would otherwise put them all in one task.
    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    _run(files.select("name", "parts").repartition(num_partitions), concat_partition)


def split_batch_by_key(batch: pa.RecordBatch, key: str) -> Batches:
    """Split a batch into slices of consecutive rows with the same `key` value."""
    for start, end in pairwise(
        [0, *pc.run_end_encode(batch[key]).run_ends.to_pylist()]
    ):
        yield batch[start:end]


def _run(df: DataFrame, partition_fn: Callable[[Batches], None]) -> None:
    def run_partition(batches: Batches) -> Batches:
        partition_fn(batches)
        return iter(())

    df.mapInArrow(run_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()


def _copy_file(source: str, target: str) -> None:
    file_system, path = _resolve_uri(source)
    with file_system.open_input_stream(
        path, compression=None
    ) as file, _open_atomic_output(target) as sink:
        shutil.copyfileobj(file, sink, _BUFFER_BYTES)


def _write_part(batches: Batches, uri: str) -> None:
    file_system, path = _resolve_uri(uri)
    with file_system.open_output_stream(path, compression=_PART_COMPRESSION) as sink:
        for batch in batches:
            line_list = pa.ListArray.from_arrays([0, len(batch)], batch["line_text"])
            sink.writelines([pc.binary_join(line_list, b"\n")[0].as_buffer(), b"\n"])


def _concat_files(part_uris: list[str], target: str) -> None:
    with _open_atomic_output(target) as sink:
        for file_system, path in map(_resolve_uri, part_uris):
            with file_system.open_input_stream(
                path, compression=_PART_COMPRESSION
            ) as part:
                shutil.copyfileobj(part, sink)


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[pa.NativeFile]:
    file_system, path = _resolve_uri(uri)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path, compression=None) as sink:
        yield sink
    file_system.move(temp_path, path)


def _resolve_uri(hadoop_uri: str) -> tuple[fs.FileSystem, str]:
    """Convert a Hadoop-style URI (unescaped, `s3a` for S3) to an Arrow file system and path."""
    scheme, _, rest = hadoop_uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
