"""Test the label model on simulated labeling functions and the classifier on synthetic texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from farehouse.llm.label_model import fit_label_model
from tests.builders import make_df
from tests.llm.corpora import random_words

LABELS_SCHEMA = {"doc_id": "bigint", "toxic": "int"}


def text(rng: random.Random, insults: list[str]) -> str:
    tokens = random_words(rng, 80, 300) + [f"{insult}," for insult in insults]
    return " ".join(rng.sample(tokens, len(tokens)))


def test_label_model_estimates_accuracies_and_correlations_from_few_labels():
    rng = np.random.default_rng(1)
    true_labels = rng.random(60_000) < 0.2
    vote_probabilities = np.where(
        true_labels[:, None], [0.8, 0.7, 0.6, 0.7, 0.3], [0.01, 0.02, 0.01, 0.05, 0.3]
    )
    votes = rng.random(vote_probabilities.shape) < vote_probabilities
    votes = np.column_stack((votes, votes[:, 4], votes[:, 4]))
    observed_labels = np.where(np.arange(len(true_labels)) < 200, true_labels, 2)
    patterns, counts = np.unique(
        np.column_stack((votes, observed_labels)), axis=0, return_counts=True
    )
    pattern_votes = patterns[:, :-1] > 0
    labels = np.where(patterns[:, -1] < 2, patterns[:, -1], np.nan)
    model = fit_label_model(pattern_votes, counts, labels, pattern_votes.mean(axis=1))
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [true_labels[vote].mean() for vote in votes.T], abs=0.05
    )
    assert (
        model.correlations[4, 6] == pytest.approx(1)
        and abs(model.correlations[0, 4]) < 0.05
    )
    assert ((model.posterior(votes) > 0.5) == true_labels).mean() > 0.97
