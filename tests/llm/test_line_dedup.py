"""Test line deduplication against a brute-force all-pairs edit distance comparison."""

from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from farehouse.llm.line_dedup import is_within_edit_distance
from tests.llm.corpora import words


def distance(left: list, right: list) -> int:
    costs = list(range(len(right) + 1))
    for row, a in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, b in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (a != b),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def brute_force_dedup(
    docs: list[tuple], max_edits: int, min_words: int, min_chars: int = 20
) -> list:
    def is_duplicate(left: list[str], right: list[str]) -> bool:
        is_long = max(len(left), len(right)) >= min_words
        if not is_long:
            left = list(" ".join(left))
            right = list(" ".join(right))
            is_long = max(len(left), len(right)) >= min_chars
        return left == right or is_long and distance(left, right) <= max_edits

    seen_lines, result = [], []
    for doc_id, text in sorted(docs):
        lines = text.split("\n") if text else []
        kept_lines = []
        for line in lines:
            if not (
                words(line)
                and any(
                    is_duplicate(words(line), seen_line) for seen_line in seen_lines
                )
            ):
                kept_lines.append(line)
            seen_lines.append(words(line))
        result.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return result


@given(st.text("ab", max_size=7), st.text("ab", max_size=7), st.integers(0, 3))
def test_is_within_edit_distance_matches_levenshtein_distance(left, right, max_edits):
    assert is_within_edit_distance(list(left), list(right), max_edits) == (
        distance(left, right) <= max_edits
    )
