"""Test source mixing: hand-computed targets, sampling and independence from partitioning."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from farehouse.llm import mixing
from farehouse.llm.mixing import plan_mix
from tests.llm.corpora import EDGE_CASE_ROWS, documents


def build_corpus() -> list[tuple]:
    rng = random.Random(1)
    sources = ["hot"] * 3 + ["a", "B", "é", None]
    docs = [
        (doc_id, "word " * rng.randint(0, 80), rng.choice(sources))
        for doc_id in range(1500)
    ]
    return docs + [(*row, "a") for row in EDGE_CASE_ROWS]


def test_sampling_rates_match_inclusion_probabilities(spark):
    docs_df = documents(
        spark, [(doc_id, "w " * (1 + doc_id % 2 * 3), "only") for doc_id in range(8000)]
    )
    mix_df = plan_mix(docs_df, {"only": 1}, share=0.34, preference=lambda size: size)
    sampling_rates = dict(mix_df.groupBy("size").agg(F.avg("copies")).collect())
    assert sampling_rates == pytest.approx({1: 0.1, 4: 0.4}, abs=0.02)
