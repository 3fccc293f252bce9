"""Vectorized pre-tokenization for byte-level BPE tokenizers.

These tokenizers split text into runs of letters, digits, symbols and whitespace. Pre-tokenizing
every text with the `tokenizers` library would cost far more than encoding the distinct pre-tokens,
so the library is used only to classify each distinct character.
"""

from __future__ import annotations

import codecs
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from farehouse.llm.arrays import (
    StringArrayLike,
    lengths_to_offsets,
    array_from_offsets,
    concat_ranges,
    unpack_binary,
)

_LETTER, _DIGIT, _SIGN, _BLANK = range(4)
_CHAR_CLASS_SAMPLES = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}
# Contraction suffixes, which form a separate pre-token together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"m", b"d", b"re", b"ve", b"ll")
_SPACE, _APOSTROPHE = ord(" "), ord("'")

# Byte-level alphabet: printable bytes map to themselves, the rest to code points from U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_ALPHABET = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def to_byte_level_alphabet(pre_tokens: StringArrayLike) -> list[str]:
    """Map pre-tokens to the model's byte-level alphabet, which has one character per byte."""
    data, lengths = unpack_binary(pre_tokens)
    mapped_text, _ = codecs.charmap_decode(data, "strict", _ALPHABET)
    return [
        mapped_text[start:end]
        for start, end in pairwise(lengths_to_offsets(lengths).tolist())
    ]


class ByteLevelSplitter:
    """Batch pre-tokenizer. Matches of `added_token_pattern`, such as end-of-text, are never split."""

    def __init__(self, added_token_pattern: re.Pattern):
        self._added = re.compile(added_token_pattern.pattern.encode())
        self._library = ByteLevel(add_prefix_space=False)
        self._kinds: dict[str, int] = {}
        self._ascii_kinds = bytes(self._kind(chr(code)) for code in range(128)) + bytes(
            128
        )

    def split(self, texts: StringArrayLike) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pre-tokens of all texts and the pre-token count per text."""
        data, lengths = unpack_binary(texts)
        offsets = lengths_to_offsets(lengths)
        boundaries = np.flatnonzero(self._cuts(data, offsets))
        return array_from_offsets(data, boundaries), np.diff(
            np.searchsorted(boundaries, offsets)
        )

    def _kind(self, character: str) -> int:
        """Classify a character by the class sample with which it forms a single pre-token."""
        if character not in self._kinds:
            pre_tokenize = self._library.pre_tokenize_str
            matching_classes = (
                char_class
                for char_class, sample in _CHAR_CLASS_SAMPLES.items()
                if len(pre_tokenize(sample + character)) == 1
            )
            self._kinds[character] = next(matching_classes, _BLANK)
        return self._kinds[character]

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        byte_classes = np.frombuffer(
            bytearray(data).translate(self._ascii_kinds), np.uint8
        )
        non_ascii_indices = np.flatnonzero(data >= 0x80)
        offsets = np.append(
            np.flatnonzero(data[non_ascii_indices] >= 0xC0), len(non_ascii_indices)
        )
        characters = array_from_offsets(
            data[non_ascii_indices], offsets
        ).dictionary_encode()
        char_classes = np.array(
            [self._kind(char) for char in characters.dictionary.to_pylist()], np.uint8
        )
        byte_classes[non_ascii_indices] = np.repeat(
            char_classes[characters.indices.to_numpy()], np.diff(offsets)
        )
        return byte_classes

    def _added_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of added tokens, such as end-of-text, matched per text."""
        spans = []
        if self._added.search(raw_bytes := data.tobytes()):
            for start, end in zip(offsets[:-1], offsets[1:]):
                spans += [
                    match.span()
                    for match in self._added.finditer(raw_bytes, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a pre-token, plus a trailing true for the end."""
        byte_classes = self._byte_kinds(data)
        added_spans = self._added_spans(data, offsets)
        is_hard_boundary = np.zeros(len(data) + 3, bool)
        is_hard_boundary[offsets] = is_hard_boundary[added_spans.ravel()] = True
        is_boundary = is_hard_boundary[: len(data) + 1].copy()
        is_boundary[1:-1] |= byte_classes[1:] != byte_classes[:-1]

        # Split off the last whitespace character before a word; if it is a space, prefix the word.
        is_whitespace = byte_classes == _BLANK
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1 : len(data)]
        )
        is_boundary[last_whitespace + 1] = data[last_whitespace] != _SPACE
        for _ in range(3):
            last_whitespace -= data[last_whitespace] & 0xC0 == 0x80
        is_boundary[last_whitespace] = True

        apostrophes = np.flatnonzero((data == _APOSTROPHE) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for i, byte in enumerate(suffix, 1):
                matches = matches[~is_hard_boundary[matches + i]]
                matches = matches[data[matches + i] == byte]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )

        is_boundary[
            concat_ranges(
                added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1
            )
        ] = False
        return is_boundary
