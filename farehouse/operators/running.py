"""Running totals within groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.sources.scratch import materialize


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    weight: Column,
    weight_limit: int | None = None,
) -> DataFrame:
    """Add `before`, the exclusive running sum of `weight` per group, and `total`, the group sum.

    A plain window would shuffle a whole group to one task. Instead, `block` splits each group into
    ranges of `order_col` and must be non-decreasing in it. Rows are summed only within their block,
    then offset by a running sum over the block totals. Null keys form a group like any other.

    If `weight_limit` is set, only rows with `before` below it are returned. The few blocks that
    contain them are identified first, so rows in the other blocks need not be shuffled.
    """
    df = df.withColumns(
        {
            "_slot": F.struct(*keys, block.alias("block")),
            "_weight": weight.cast("bigint"),
        }
    )

    def sum_preceding_weight(window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("_weight").over(running_window) - F.col("_weight")

    group_window = Window.partitionBy(*(f"_slot.{key}" for key in keys))
    block_offsets_df = (
        df.groupBy("_slot")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            "_slot",
            sum_preceding_weight(group_window.orderBy("_slot.block")).alias("before"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    within_limit = F.lit(True)
    if weight_limit is not None:
        within_limit = F.col("before") < weight_limit
        block_offsets_df = materialize(block_offsets_df.filter(within_limit))
        last_block = block_offsets_df.agg(F.max("_slot.block")).first()[0]
        df = df.filter(block.isNull() | (block <= last_block))
    offset_in_block = sum_preceding_weight(
        Window.partitionBy("_slot").orderBy(order_col)
    )
    return (
        df.join(block_offsets_df, "_slot")
        .withColumn("before", F.col("before") + offset_in_block)
        .filter(within_limit)
        .drop("_slot", "_weight")
    )
