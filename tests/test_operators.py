"""Test generic operators against brute-force results on small datasets with hot keys, ties and nulls."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from farehouse.operators import quantiles
from farehouse.operators.effects import Effects, fit_effects
from farehouse.operators.regression import ridge_prediction
from tests.builders import make_df

EDGES_SCHEMA = {"source": "string", "target": "string", "weight": "double"}


def test_quantiles_match_brute_force(spark):
    rng = random.Random(1)
    groups = {
        "hot": [rng.choice([99.5, rng.lognormvariate(5, 2)]) for _ in range(900)],
        "signs": [-1e30, -3.0, -0.0, 0.0, 1e-30, 2.0, 1e30, None],
        None: [5.0],
        "no values": [None, None],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = make_df(spark, {"k": "string", "v": "double"}, rows)
    ranked_df = quantiles.rank_values(df, ["k"], "v")
    stats = ranked_df.groupBy("k").agg(
        quantiles.nearest_rank_quantile(9, 10),
        quantiles.interpolated_quantile(0.25),
        quantiles.value_count(),
    )
    stats_by_key = {key: rest for key, *rest in stats.collect()}
    assert stats_by_key.pop("no values") == [None, None, 0]
    for key, stats in stats_by_key.items():
        values = sorted(value for value in groups[key] if value is not None)
        p90 = values[math.ceil(len(values) * 9 / 10) - 1]
        assert stats == pytest.approx([p90, np.quantile(values, 0.25), len(values)])


def test_ridge_recovers_coefficients_and_predicts_zero_without_training_data(spark):
    train_df = spark.range(1000).selectExpr("sin(id) AS a", "cos(id) AS b")
    features = [F.col("a"), F.col("b")]
    label = F.expr("3 * a - b")
    residual = ridge_prediction(train_df, features, label, penalty=1e-9) - label
    assert train_df.agg(F.max(F.abs(residual))).first()[0] < 1e-9
    assert (
        train_df.select(ridge_prediction(train_df.limit(0), features, label)).first()[0]
        == 0
    )


def test_effects_are_additive_and_zero_for_unseen_levels(spark):
    schema = {"colour": "string", "size": "int", "price": "double"}
    colour_effects = {"red": 1.0, "it's blue": 4.0, None: -2.0}
    size_effects = {1: 10.0, 2: 30.0}
    train_rows = [
        (c, s, colour_effects[c] + size_effects[s])
        for c in colour_effects
        for s in size_effects
    ]
    factors = {"colour": F.col("colour"), "size": F.col("size")}
    effects = fit_effects(
        make_df(spark, schema, train_rows * 3), factors, F.col("price"), penalty=1e-6
    )
    test_df = make_df(
        spark, schema, [*train_rows, ("green", 2, 31.0), ("green", 9, 21.0)]
    )
    for price, predicted in test_df.select("price", effects.predict(factors)).collect():
        assert predicted == pytest.approx(price, abs=1e-4)
    assert fit_effects(test_df.limit(0), factors, F.col("price")) == Effects(0.0, {})
