"""Copy-on-write upserts and deletes by key, rewriting only the files with a matching key."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from farehouse.operators.balancing import in_periods, plan_shuffle_free_scans
from farehouse.sources.scratch import materialized
from farehouse.sources.table import Batches, Table, Version


def upsert(
    table: Table,
    source_df: DataFrame,
    keys: list[str],
    merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    batches: Batches | None = None,
) -> None:
    """Upsert `source_df` into `table` in one commit, replacing all rows with matching keys.

    If `merge_fn` is given, it is applied to the union of the matched and incoming rows, and its
    result is written instead. Unmatched incoming rows are appended without rewriting any file.
    Existing rows with a null in their key never match and are retained.
    """
    with materialized(source_df.select(*table.schema)) as incoming_df:
        matched_files = _find_matching_files(table, incoming_df, keys)
        existing_df, upserts_df, shuffle_free_scans = (
            table.scan(matched_files),
            incoming_df,
            [],
        )
        if merge_fn:
            upserts_df = merge_fn(
                existing_df.join(incoming_df, keys, "left_semi").unionByName(
                    incoming_df
                )
            )
        elif table.layout:
            # Large periods need no shuffle. They keep the size of the tasks that wrote `incoming_df`.
            period = table.layout.partition().cast("date")
            shuffle_free_scans, scattered_periods = plan_shuffle_free_scans(
                incoming_df, period, len(incoming_df.inputFiles())
            )
            upserts_df = incoming_df.filter(in_periods(period, scattered_periods))
        unchanged_df = existing_df.join(
            _filter_merge_candidates(incoming_df, matched_files, keys),
            keys,
            "left_anti",
        )
        staged = table.stage(unchanged_df.unionByName(upserts_df))
        if shuffle_free_scans:
            colocated_df = reduce(DataFrame.union, shuffle_free_scans)
            staged = staged.plus(table.stage_as_divided(colocated_df, table.layout))
        table.commit(table.without_files(matched_files).plus(staged), batches)


def delete(
    table: Table, source_df: DataFrame, keys: list[str], batches: Batches | None = None
) -> None:
    """Delete the rows of `table` whose keys appear in `source_df`, in one commit."""
    matched_files = _find_matching_files(table, source_df, keys)
    staged = table.stage(table.scan(matched_files).join(source_df, keys, "left_anti"))
    table.commit(table.without_files(matched_files).plus(staged), batches)


def _find_matching_files(
    table: Table, source_df: DataFrame, keys: list[str]
) -> Version:
    """Find files with matching keys, reading only key columns and pruning partitions if possible."""
    layout = table.layout
    candidate_files = table.version
    if candidate_files.folders and layout and layout.column in keys:
        candidate_files = candidate_files.only(layout.partitions_of(source_df))
    if not candidate_files.folders:
        return candidate_files
    source_df = _filter_merge_candidates(source_df, candidate_files, keys)
    # Path relative to the table: write directory, partition (if there is a layout) and file name.
    file_path_expr = (
        f"substring_index(_metadata.file_path, '/', {-3 if layout else -2}) AS _file"
    )
    matches_df = (
        table.scan(candidate_files)
        .selectExpr(*keys, file_path_expr)
        .join(source_df, keys, "left_semi")
    )
    return Version(
        layout,
        sorted(row[0] for row in matches_df.select("_file").distinct().collect()),
    )


def _filter_merge_candidates(
    source_df: DataFrame, version: Version, keys: list[str]
) -> DataFrame:
    """Filter `source_df` to the partitions of `version` if the partition column is a join key."""
    if version.layout and version.layout.column in keys:
        return source_df.filter(
            in_periods(version.layout.partition().cast("date"), version.partitions)
        )
    return source_df
