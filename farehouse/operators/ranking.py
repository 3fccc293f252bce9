"""Top-N rows overall or per group. The limit is applied map-side, before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]


def top_n(df: DataFrame, order_by: SortOrder, limit: int, rank_col: str) -> DataFrame:
    """Return the first `limit` rows sorted by `order_by`, numbered from 1 in `rank_col`."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the limit in every map task, so a hot key shuffles `limit` rows per task.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")
