"""Two-stage tokenization: split text into pre-tokens, then encode each pre-token.

Subword pieces never cross pre-token boundaries, so a pre-token has the same token ids in any
context and the tokenizer library only needs to encode the distinct pre-tokens.
"""

from __future__ import annotations

import json
import re
from abc import ABC, abstractmethod
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from farehouse.llm.arrays import (
    StringArrayLike,
    lengths_to_offsets,
    concat_ranges,
    sum_by_row,
    unpack_binary,
)
from farehouse.llm.byte_level import ByteLevelSplitter, to_byte_level_alphabet

_PRE_TOKEN_CACHE_SIZE = 200_000
# Serialised protobuf `normalizer_spec { add_dummy_prefix: false remove_extra_whitespaces: false }`.
# Appending it to a SentencePiece model overrides those two settings.
_PRESERVE_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"


def distribute_tokenizer(spark: SparkSession, path: str) -> Callable[[], PreTokenizer]:
    """Broadcast a `.json` or SentencePiece `.model` file and return a tokenizer factory for tasks.

    Raises ValueError if the tokenizer does not encode each pre-token independently.
    """
    content = Path(path).read_bytes()
    tokenizer_cls = (
        _SentencePiecePreTokenizer
        if path.endswith(".model")
        else _select_json_tokenizer_class(json.loads(content))
    )
    tokenizer_cls(content)
    content_broadcast = spark.sparkContext.broadcast(content)
    return lambda: tokenizer_cls(content_broadcast.value)


class PreTokenizer(ABC):
    """A per-task tokenizer. `encode_fn` encodes one pre-token given in the model's alphabet."""

    def __init__(self, encode_fn: Callable[[str], list[int]]):
        self._ids_of = encode_fn
        memoize = lru_cache(_PRE_TOKEN_CACHE_SIZE)
        self._packed_ids_of = memoize(
            lambda pre_token: array("I", encode_fn(pre_token)).tobytes()
        )

    def split(self, texts: StringArrayLike) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return distinct pre-tokens, each occurrence's dictionary index, and counts per text."""
        pre_tokens, counts = self._pre_tokens(texts)
        encoded = pre_tokens.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy(), counts

    def piece_counts(self, pre_tokens: StringArrayLike) -> np.ndarray:
        """Return the number of subword pieces in each pre-token."""
        return np.fromiter(
            map(len, map(self._ids_of, self._spellings(pre_tokens))), np.int64
        )

    def encode(self, texts: StringArrayLike) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the token count for each text."""
        dictionary, indices, counts = self.split(texts)
        packed_ids = pa.array(
            map(self._packed_ids_of, self._spellings(dictionary)), pa.binary()
        )
        ids, lengths = unpack_binary(packed_ids, np.uint32)
        piece_counts = lengths[indices]
        return ids[
            concat_ranges(lengths_to_offsets(lengths)[indices], piece_counts)
        ], sum_by_row(piece_counts, counts)

    @abstractmethod
    def _pre_tokens(self, texts: StringArrayLike) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of pre-tokens and the pre-token count for each text."""

    def _spellings(self, pre_tokens: StringArrayLike) -> list[str]:
        return pre_tokens.to_pylist()


class _JsonPreTokenizer(PreTokenizer):
    """Generic pre-tokenizer that delegates splitting each text to the `tokenizers` library."""

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        added_texts = [token.content for token in added_tokens.values()]
        longest_first = sorted(added_texts, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        added_pre_tokens = self._spellings(pa.array(added_texts, pa.string()))
        added_token_ids = {
            pre_token: [token_id]
            for pre_token, token_id in zip(added_pre_tokens, added_tokens)
        }
        tokenize = self._tokenizer.model.tokenize
        super().__init__(
            lambda text: added_token_ids.get(text)
            or [piece.id for piece in tokenize(text)]
        )

    def _pre_tokens(self, texts: StringArrayLike) -> tuple[pa.Array, np.ndarray]:
        return _flatten_rows(list(self._cut(text)) for text in texts.to_pylist())

    def _cut(self, text: str) -> Iterable[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        for index, part in enumerate(self._added.split(text)):
            if index % 2:
                yield part
            elif part := normalizer.normalize_str(part) if normalizer else part:
                yield from (
                    pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(part)
                )


class _ByteLevelPreTokenizer(_JsonPreTokenizer):
    """Fast path that splits whole batches for standard byte-level tokenizers with no normalizer."""

    def __init__(self, content: bytes):
        super().__init__(content)
        self._splitter = ByteLevelSplitter(self._added)

    def _pre_tokens(self, texts: StringArrayLike) -> tuple[pa.Array, np.ndarray]:
        return self._splitter.split(texts)

    def _spellings(self, pre_tokens: StringArrayLike) -> list[str]:
        return to_byte_level_alphabet(pre_tokens)


class _SentencePiecePreTokenizer(PreTokenizer):
    """Pre-tokenizer that splits normalised text into words with their leading space markers."""

    def __init__(self, content: bytes):
        self._normalise = SentencePieceProcessor(model_proto=content).normalize
        encoder = SentencePieceProcessor(
            model_proto=content + _PRESERVE_WHITESPACE_SPEC
        )
        if any(
            "▁" in piece.lstrip("▁")
            for piece in encoder.id_to_piece(list(range(len(encoder))))
        ):
            raise ValueError("The tokenizer has pieces that reach across words")
        super().__init__(encoder.encode)

    def _pre_tokens(self, texts: StringArrayLike) -> tuple[pa.Array, np.ndarray]:
        split_words = re.compile("▁+[^▁]*|[^▁]+").findall
        return _flatten_rows(
            split_words(self._normalise(text)) for text in texts.to_pylist()
        )


def _flatten_rows(rows: Iterable[list[str]]) -> tuple[pa.Array, np.ndarray]:
    rows = list(rows)
    return pa.array(chain.from_iterable(rows), pa.string()), np.fromiter(
        map(len, rows), np.int64
    )


def _select_json_tokenizer_class(config: dict) -> type[_JsonPreTokenizer]:
    pre_tokenizer = config.get("pre_tokenizer")
    has_normalizer = bool(config.get("normalizer"))
    context_sensitive_options = ["single_word", "lstrip", "rstrip"] + [
        "normalized"
    ] * has_normalizer
    if (
        not pre_tokenizer
        or pre_tokenizer.get("prepend_scheme") == "first"
        or config["model"].get("dropout")
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in context_sensitive_options
        )
    ):
        raise ValueError("The tokenizer does not encode each pre-token by itself")
    byte_level_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    return (
        _ByteLevelPreTokenizer
        if byte_level_config.items() <= pre_tokenizer.items() and not has_normalizer
        else _JsonPreTokenizer
    )
