"""Test array helpers, frequency counts and connected components against plain Python."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from farehouse.llm.arrays import SLICE_BYTES, pack_binary, split_batches, unpack_binary
from farehouse.llm.components import find_connected_components
from farehouse.llm.words import WordIndex, mix64, reduce_sliding_windows
from tests.builders import make_df
from tests.llm.corpora import words


@given(st.lists(st.text("ab \t\n\x0b\x00é 😀", max_size=30), max_size=6))
def test_word_index_splits_and_fingerprints_words(texts):
    word_index = WordIndex(pa.array(["sliced away", *texts])[1:])
    expected = [words(text) for text in texts]
    joined = word_index.join(np.arange(len(word_index.starts)), word_index.counts)
    assert joined.to_pylist() == [" ".join(doc_words) for doc_words in expected]
    all_words = [word for doc_words in expected for word in doc_words]
    fingerprints = word_index.fingerprints().tolist()
    assert (
        len(set(all_words))
        == len(set(fingerprints))
        == len(set(zip(all_words, fingerprints, strict=True)))
    )


@given(st.lists(st.integers(0, 3), max_size=20), st.integers(1, 9))
def test_reduce_sliding_windows_covers_every_window(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    array = np.array(values, np.uint64)
    assert reduce_sliding_windows(array, width, np.minimum).tolist() == list(
        map(min, windows)
    )
    fingerprints = reduce_sliding_windows(mix64(array + 1), width).tolist()
    assert (
        len(set(windows))
        == len(set(fingerprints))
        == len(set(zip(windows, fingerprints, strict=True)))
    )


def test_pack_binary_round_trips():
    packed = pack_binary(np.arange(5, dtype=np.uint32), np.array([2, 0, 3]))
    values, lengths = unpack_binary(packed[1:], np.uint32)
    assert (values.tolist(), lengths.tolist()) == ([2, 3, 4], [0, 3])


def test_split_batches_splits_by_size_on_row_boundaries():
    batch = pa.record_batch({"text": ["", "x" * 3 * SLICE_BYTES, "y", "z"]})
    assert [len(part) for part in split_batches([batch, batch[:0]])] == [2, 2]
