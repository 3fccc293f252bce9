"""Test that sequence packing round-trips token IDs exactly and leaves little unused capacity."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from farehouse.llm.packing import pack_best_fit, assemble_sequences
from farehouse.llm.queries import get_tokenizer_path
from tests.builders import make_df

ITEMS_SCHEMA = {"item": "int", "length": "int", "offset": "string", "bin": "string"}


def count_sequences(placements: list[tuple], capacity: int) -> int:
    """Count sequences in `(sequence_id, offset, length)` rows, asserting each fits without gaps."""
    chunks_by_sequence = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        chunks_by_sequence[sequence_id].append((offset, length))
    for chunks in chunks_by_sequence.values():
        offsets, lengths = zip(*chunks)
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= capacity
    return len(chunks_by_sequence)


def test_best_fit_chooses_fullest_bin_that_fits():
    assert pack_best_fit([5, 7, 3, 5, 4], 10) == ([0, 1, 1, 0, 4], [0, 0, 7, 5, 0])
