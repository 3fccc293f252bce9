"""Exact quantiles per group, without shuffling all of a group's values to a single task.

`rank_values` pre-aggregates equal values before the shuffle and computes each value's rank range.
The other functions are aggregates over its result::

    rank_values(quotes, ["month"], "fare").groupBy("month").agg(nearest_rank_quantile(9, 10), mean())
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.operators.running import with_running_total

# Values are ranked within log-scale bins, with this many bins per power of two.
_BINS_PER_DOUBLING = 4


def rank_values(
    df: DataFrame, keys: Sequence[str], value_col: str, *flag_cols: str
) -> DataFrame:
    """Return one ranked row per group, `value` and combination of `flag_cols`, with its `count`."""
    return rank_counts(
        df.groupBy(*keys, F.col(value_col).alias("value"), *flag_cols).count(), keys
    )


def rank_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank pre-aggregated rows of `value` and `count`. Null values are kept but not ranked."""
    value = F.col("value")
    bin_id = F.floor(
        F.signum(value) * F.log2(F.abs(value.cast("double")) + 1) * _BINS_PER_DOUBLING
    )
    weight = F.when(value.isNotNull(), F.col("count")).otherwise(0)
    return with_running_total(counts_df, keys, "value", bin_id, weight)


def _value_at_rank(rank: Column) -> Column:
    contains_rank = rank.between(F.col("before") + 1, F.col("before") + F.col("count"))
    return F.max(F.when(contains_rank, F.col("value")))


def nearest_rank_quantile(numerator: int, denominator: int) -> Column:
    """Return the value at ascending rank ceil(n * numerator / denominator), using integer math."""
    return _value_at_rank(
        F.expr(f"(total * {numerator} + {denominator - 1}) div {denominator}")
    )


def interpolated_quantile(fraction: float) -> Column:
    """Return the linearly interpolated value at position 1 + fraction * (n - 1)."""
    position = 1 + fraction * (F.col("total") - 1)
    lower = _value_at_rank(F.floor(position))
    upper = _value_at_rank(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def value_count() -> Column:
    """Return the number of non-null input values."""
    return F.max("total")


def mean() -> Column:
    """Return the mean of the input values, or null if there are none."""
    return F.try_divide(F.sum(F.col("value") * F.col("count")), value_count())
