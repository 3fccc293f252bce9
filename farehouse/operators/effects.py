"""An additive model of categorical factors: a prediction is the sum of one effect per factor.

Low-cardinality factors, such as the weekday, have a small, fixed set of levels. Least squares on
those needs only the level co-occurrence counts and the label sum per level, both computed in one
aggregation. High-cardinality factors, such as codes, can have any number of levels. Their effects
are fitted by backfitting grouped means and kept in a table that is joined at prediction time.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Factors = Mapping[str, Column]
# (level, effect or index) pairs. A level is the hash of a factor value, so a factor may have any
# type and null is a valid level.
LevelEffects = list[tuple[int, float]]


def _lookup_effect(level: Column, level_effects: LevelEffects) -> Column:
    entries_json = json.dumps(
        [{"level": key, "number": value} for key, value in level_effects]
    )
    entries = F.from_json(
        F.lit(entries_json), "array<struct<level: bigint, number: double>>"
    )
    return F.try_element_at(F.map_from_entries(entries), level)


@dataclass(frozen=True)
class Effects:
    """An intercept (`baseline`) and the additive effect of each level of each factor."""

    baseline: float
    by_factor: dict[str, LevelEffects]

    def predict(self, factors: Factors) -> Column:
        effects = (
            _lookup_effect(F.xxhash64(factors[name]), levels)
            for name, levels in self.by_factor.items()
        )
        return sum(map(F.zeroifnull, effects), F.lit(self.baseline))


def fit_effects(
    df: DataFrame, factors: Factors, label: Column, penalty: float = 1.0
) -> Effects:
    """Fit a ridge regression of `label` on low-cardinality factors, in two passes."""
    df = df.select(*map(F.xxhash64, factors.values()), label).toDF(*factors, "label")
    levels = sorted(
        df.unpivot([], list(factors), "factor", "level").distinct().collect()
    )
    if not levels:
        return Effects(0.0, {})

    # Index 0 is reserved for the intercept, which applies to every row.
    level_indices: dict[str, LevelEffects] = {name: [] for name in factors}
    for index, (factor, level) in enumerate(levels, start=1):
        level_indices[factor].append((level, index))
    indexed_df = df.withColumns(
        {name: _lookup_effect(F.col(name), level_indices[name]) for name in factors}
    )
    gram_matrix, label_sums = _build_normal_equations(
        indexed_df, list(factors), size=len(levels) + 1
    )
    penalty_matrix = np.diag([0.0] + [penalty] * len(levels))
    weights = np.linalg.solve(gram_matrix + penalty_matrix, label_sums).tolist()
    by_factor = {
        name: [(level, weights[index]) for level, index in level_indices[name]]
        for name in factors
    }
    return Effects(weights[0], by_factor)


def fit_effect_table(
    df: DataFrame,
    factors: Factors,
    label: Column,
    penalty: float = 0.1,
    num_iterations: int = 2,
) -> DataFrame:
    """Fit the `effect` of every `factor` and `level` by backfitting, at any cardinality.

    Each factor in turn is fitted to the mean residual of the others. If two factors are collinear,
    the effect is attributed to the one listed first. Only the first step scans the input; later
    steps work on one row per combination of levels.
    """
    levels = [F.xxhash64(value).alias(name) for name, value in factors.items()]
    grouped_df = df.groupBy(*levels).agg(
        F.count("*").alias("rows"), F.sum(label).alias("left")
    )
    grouped_df = grouped_df.withColumns({f"of_{name}": F.lit(0.0) for name in factors})
    for name in list(factors) * num_iterations:
        level_window = Window.partitionBy(name)
        effect_col = f"of_{name}"
        partial_residual = F.col("left") + F.col("rows") * F.col(effect_col)
        effect = F.sum(partial_residual).over(level_window) / (
            F.sum("rows").over(level_window) + penalty
        )
        grouped_df = grouped_df.withColumns(
            {effect_col: effect, "left": partial_residual - F.col("rows") * effect}
        )
    stack_args = ", ".join(f"'{name}', {name}, of_{name}" for name in factors)
    return grouped_df.selectExpr(
        f"stack({len(factors)}, {stack_args}) AS (factor, level, effect)"
    ).distinct()


def add_table_effects(
    df: DataFrame, effects_df: DataFrame, factors: Factors, to: str
) -> DataFrame:
    """Add each row's effects from `fit_effect_table` to the column `to`. Unseen levels add zero."""
    for name, value in factors.items():
        lookup_df = effects_df.filter(F.col("factor") == name).selectExpr(
            "level _level", "effect _effect"
        )
        df = (
            df.join(lookup_df, F.xxhash64(value) == F.col("_level"), "left")
            .withColumn(to, F.col(to) + F.zeroifnull("_effect"))
            .drop("_level", "_effect")
        )
    return df


def _build_normal_equations(
    df: DataFrame, factors: list[str], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix of level co-occurrence counts and the `label` sum per level index."""
    cell_exprs = (
        f"int({a} * {size} + {b})" for a, b in [(0, 0), *combinations([0, *factors], 2)]
    )
    cell_totals = (
        df.selectExpr(f"explode(array({', '.join(cell_exprs)})) AS cell", "label")
        .groupBy("cell")
        .agg(F.count("*").alias("rows"), F.sum("label").alias("label"))
        .filter(F.col("cell").isNotNull())
        .toArrow()
    )
    row_idx, col_idx = np.divmod(cell_totals["cell"].to_numpy(), size)
    gram_matrix = np.zeros((size, size))
    label_sums = np.zeros((size, size))
    gram_matrix[row_idx, col_idx] = gram_matrix[col_idx, row_idx] = cell_totals[
        "rows"
    ].to_numpy()
    np.fill_diagonal(gram_matrix, gram_matrix[0])
    label_sums[row_idx, col_idx] = cell_totals["label"].to_numpy()
    return gram_matrix, label_sums[0]
