"""Single-pass least squares from aggregated moments, shuffling only a few values per group."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A feature is collinear if the others leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_ols_per_group(
    df: DataFrame, keys: Sequence[str], features: Mapping[str, Column], label: Column
) -> DataFrame:
    """Fit ordinary least squares per group. The features and label must not contain nulls.

    Returns `count`, `intercept`, a coefficient column named after each feature, and `r_squared`.
    All but the count are null if the solution is not unique or the label is constant.
    """
    variables = [column.cast("double") for column in (*features.values(), label)]
    label_idx = len(features)
    indices = range(len(variables))
    all_non_constant = reduce(
        operator.and_, (F.min(column) < F.max(column) for column in variables)
    )

    def covariance(i: int, j: int) -> Column:
        return F.when(
            all_non_constant, F.covar_pop(variables[min(i, j)], variables[max(i, j)])
        )

    def cell(i: int, j: int) -> Column:
        return F.col(f"cell_{i}_{j}")

    matrix_df = df.groupBy(*keys).agg(
        F.count("*").alias("count"),
        *(F.avg(variables[i]).alias(f"mean_{i}") for i in indices),
        *(covariance(i, i).alias(f"variance_{i}") for i in indices),
        *(covariance(i, j).alias(f"cell_{i}_{j}") for i in indices for j in indices),
    )
    # Gauss-Jordan elimination leaves the coefficients and residual variance in the last column.
    for step in range(label_idx):
        residual_variance = cell(step, step)
        pivot = F.when(
            residual_variance > _COLLINEARITY_TOLERANCE * F.col(f"variance_{step}"),
            residual_variance,
        )
        updated_cells = {}
        for j in indices[step + 1 :]:
            scaled = cell(step, j) / pivot
            for i in indices:
                reduced = cell(i, j) - cell(i, step) * scaled
                updated_cells[f"cell_{i}_{j}"] = scaled if i == step else reduced
        matrix_df = matrix_df.withColumns(updated_cells)
    mean_contribution = sum(
        cell(i, label_idx) * F.col(f"mean_{i}") for i in range(label_idx)
    )
    return matrix_df.select(
        *keys,
        "count",
        (F.col(f"mean_{label_idx}") - mean_contribution).alias("intercept"),
        *(cell(i, label_idx).alias(name) for i, name in enumerate(features)),
        (1 - cell(label_idx, label_idx) / F.col(f"variance_{label_idx}")).alias(
            "r_squared"
        ),
    )


def ridge_prediction(
    df: DataFrame, features: Sequence[Column], label: Column, penalty: float = 1.0
) -> Column:
    """Fit a ridge regression of `label` on all rows and return the prediction as an expression.

    The L2 `penalty` keeps the solution well defined when there are few or no rows.
    """
    cross_products = (
        F.zeroifnull(F.sum(x * y)) for x in features for y in (*features, label)
    )
    moments = np.reshape(df.agg(*cross_products).first(), (len(features), -1))
    weights = np.linalg.solve(
        moments[:, :-1] + penalty * np.eye(len(features)), moments[:, -1]
    )
    return sum(float(weight) * feature for weight, feature in zip(weights, features))
