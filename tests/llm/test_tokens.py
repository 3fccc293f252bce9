"""Test pre-tokenization and token counts against the reference tokenizer's full-text encoding."""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from farehouse.llm.arrays import to_list_array
from farehouse.llm.byte_level import ByteLevelSplitter
from farehouse.llm.pretokens import PreTokenizer, distribute_tokenizer
from farehouse.llm.queries import get_tokenizer_path
from farehouse.llm.token_counts import count_tokens
from tests.llm.corpora import documents

FRAGMENTS = [
    *" '\n\t\x1c\x85 　stmdrevlS1٣²!é́語😀",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|",
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
TEXT_BATCHES = st.lists(EDGE_CASE_TEXT | st.text(max_size=20), max_size=4)


@pytest.fixture(
    scope="module",
    params=["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"],
)
def path(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def whole_text_ids(path) -> Callable[[str], list[int]]:
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    reference_tokenizer = Tokenizer.from_file(path)
    return lambda text: reference_tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer(spark, path) -> PreTokenizer:
    return distribute_tokenizer(spark, path)()


@settings(max_examples=500)
@given(TEXT_BATCHES)
def test_pre_token_encoding_matches_full_text_encoding(
    whole_text_ids, tokenizer, texts
):
    encoded = to_list_array(*tokenizer.encode(pa.array(["sliced away", *texts])[1:]))
    assert encoded.to_pylist() == list(map(whole_text_ids, texts))


@settings(max_examples=500)
@given(TEXT_BATCHES)
def test_byte_level_splitter_matches_reference_pre_tokenizer(texts):
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    actual = to_list_array(
        *ByteLevelSplitter(re.compile("(?!)")).split(pa.array(texts, pa.string()))
    )
    assert actual.to_pylist() == [
        [text[start:end] for _, (start, end) in pre_tokenize(text)] for text in texts
    ]


def test_rejects_tokenizer_with_bpe_dropout(spark, tmp_path):
    dropout_tokenizer = Tokenizer.from_file(get_tokenizer_path())
    dropout_tokenizer.model.dropout = 0.1
    dropout_tokenizer.save(str(tmp_path / "dropout.json"))
    with pytest.raises(ValueError, match="each pre-token by itself"):
        count_tokens(documents(spark, []), str(tmp_path / "dropout.json"))
