"""Test word boundary detection in the labeling functions. The insults are synthetic test data."""

from __future__ import annotations

import pyarrow as pa
import pytest

from farehouse.llm.voters import TermFingerprints, LabelingFunctions


def get_triggered_voters(text: str) -> list[str]:
    labeling_functions = LabelingFunctions.built_in({})
    texts = pa.array([text])
    return [
        name
        for name, vote in zip(
            labeling_functions.names,
            labeling_functions.vote(texts, TermFingerprints(texts))[0],
        )
        if vote
    ]


@pytest.mark.parametrize(
    "text",
    [
        "¡idiota!",
        "¿Estúpido?",
        "«connard»",
        "abruti !",
        "„Trottel“",
        "idiota🤡",
        "merde。",
    ],
)
def test_non_ascii_punctuation_and_symbols_are_word_boundaries(text):
    assert get_triggered_voters(text) == ["other_languages"]


@pytest.mark.parametrize(
    "text", ["", "¡", "🤡", "idiotañ", "жidiota", "idiotaの", "idiota𠀀"]
)
def test_non_ascii_letters_are_not_word_boundaries(text):
    assert get_triggered_voters(text) == []
