"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from farehouse.llm.arrays import pack_binary
from farehouse.llm.jaccard_join import (
    choose_size_boundary,
    similar_pairs,
)
from farehouse.llm.shingle_sets import SignatureScheme, count_overlaps
from farehouse.llm.words import mix64
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    ascii_lower,
    sort_rows,
    random_words,
    words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id")


def shingle_set(text: str | None, width: int) -> frozenset:
    tokens = words(ascii_lower(text))
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def brute_force_components(
    docs: list[tuple], threshold_percent: int, width: int
) -> list[tuple]:
    shingle_sets = [shingle_set(text, width) for _, text in docs]
    components = [{row} for row in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_percent * len(shingle_sets[a] | shingle_sets[b]):
            for row in (merged := components[a] | components[b]):
                components[row] = merged
    component_ids = [
        min({docs[row][0] for row in members} - {None}, default=None)
        for members in components
    ]
    return sort_rows(
        (doc[0], len(shingles), component_id)
        for doc, shingles, component_id in zip(docs, shingle_sets, component_ids)
    )


def build_corpus() -> list[tuple]:
    """Build a corpus with a large near-duplicate cluster, a chain of successive edits,
    short small-vocabulary texts and texts that share a passage.
    """
    rng = random.Random(2)
    base = random_words(rng, 70)
    passage = random_words(rng, 40)
    edit_chain = [random_words(rng, 60)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [
        apply_random_edits(rng, base, rng.randrange(4), 3) for _ in range(150)
    ] + edit_chain
    texts += [random_words(rng, rng.randrange(1, 14), 2) for _ in range(150)]
    texts += [passage + random_words(rng, rng.randrange(20)) for _ in range(40)]
    rng.shuffle(texts)
    return [*enumerate(map(" ".join, texts)), *EDGE_CASE_ROWS]


def test_size_boundary_selects_subset_signatures_for_long_posting_lists(spark):
    schema = {"size": "bigint", "prefix": "bigint", "list_entries": "bigint"}
    long_list_stats = [(4, 1, 5), (12, 3, 90_000), (900, 181, 400_000)]
    assert choose_size_boundary(make_df(spark, schema, long_list_stats)) == 13
    assert choose_size_boundary(make_df(spark, schema, [(4, 1, 5), (12, 3, 6)])) == 5


@given(
    st.lists(
        st.frozensets(st.integers(1, 12), min_size=1),
        min_size=2,
        max_size=2,
        unique=True,
    ),
    st.integers(0, 14),
)
def test_similar_sets_share_signature_for_any_size_boundary(pair, boundary):
    left, right = pair
    if left & right:
        sizes = np.array([len(left), len(right)])
        shared = pack_binary(mix64(np.array(sorted(left) + sorted(right))), sizes)
        scheme = SignatureScheme(
            Fraction(len(left & right), len(left | right)), boundary
        )
        signatures, row_indices = scheme.of(pa.table({"size": sizes, "shared": shared}))
        assert set(signatures[row_indices == 0]) & set(signatures[row_indices == 1])


def test_count_overlaps_handles_long_and_short_posting_lists():
    rng = np.random.default_rng(3)
    probabilities = np.where(np.arange(5000) < 2500, 0.3, 0.005)
    left, right = (rng.random((count, 5000)) < probabilities for count in (120, 90))
    postings = [
        (mix64(np.nonzero(side)[1]), np.nonzero(side)[0]) for side in (left, right)
    ]
    assert (
        count_overlaps(*postings, shape=(120, 90)) == left.astype(int) @ right.T
    ).all()
