"""Generative label model for noisy labelling functions (LFs), fitted by expectation maximisation.

Each LF either fires or abstains. Given the latent class of a text, an LF depends on at most one
other LF: its parent in a forest that maximises conditional mutual information (Chow and Liu, 1968).
This avoids double-counting correlated LFs and down-weights those that fire on harmless texts.

Class 0 corresponds to label 0. Label 1 may be split into several latent classes, so that a category
that only one LF detects, such as abuse in a rare language, is not outweighed by the rest abstaining.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Pseudo-count, in texts, that shrinks an LF's conditional rates towards its overall rate, so that
# an LF with very few observed votes is uninformative.
_PRIOR_WEIGHT = 1.0
# Weaker correlations are not modelled: if any two LFs could be linked, their agreement could be
# explained without the label.
_CORRELATION_THRESHOLD = 0.4
# Inclusive vote count cutoffs that initialise the positive classes; the last class takes the rest.
_FEW_VOTES = (2, 4)
_TOLERANCE, _TINY = 1e-6, 1e-12


@dataclass(frozen=True)
class LabelModel:
    """`rates[class, parent vote, lf]` is the probability that an LF fires; roots have parent -1."""

    shares: np.ndarray
    parents: np.ndarray
    rates: np.ndarray
    # P(label 1 | LF fires), and the within-class correlations between LFs.
    accuracies: np.ndarray
    correlations: np.ndarray

    @property
    def prior(self) -> float:
        """The prior probability of label 1."""
        return 1 - self.shares[0]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of boolean votes."""
        joint = self.joint(votes)
        return 1 - joint[0] / joint.sum(axis=0)

    def joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint probability of each class and each row of votes."""
        joint = np.outer(self.shares, np.ones(len(votes)))
        for lf, parent in enumerate(self.parents):
            fire_prob = self.rates[
                :, (votes[:, parent] & (parent >= 0)).astype(int), lf
            ]
            joint *= np.where(votes[:, lf], fire_prob, 1 - fire_prob)
        return joint


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    initial_probs: np.ndarray,
    max_iter: int = 200,
) -> LabelModel:
    """Fit the model on distinct rows of `votes`, weighted by their `counts`.

    `labels` is NaN for unlabelled rows, which are initialised from `initial_probs`. Labelled rows
    are upweighted to at least the total weight of the unlabelled rows, so that no class drifts
    away from its label. Label 1 is split into several classes only if it has labelled examples.
    """
    is_labelled = ~np.isnan(labels)
    counts = counts * np.where(
        is_labelled,
        max(counts[~is_labelled].sum() / max(counts[is_labelled].sum(), 1), 1),
        1,
    )
    cutoffs = _FEW_VOTES if (labels == 1).any() else ()
    subclass_masks = (
        np.searchsorted(cutoffs, votes.sum(axis=1))
        == np.arange(len(cutoffs) + 1)[:, None]
    )
    positive_probs = np.where(is_labelled, labels, initial_probs)
    posteriors = np.vstack((1 - positive_probs, subclass_masks * positive_probs))
    allowed_classes = np.vstack((labels != 1, *[labels != 0] * len(subclass_masks)))
    for _ in range(max_iter):
        model = _estimate_parameters(votes, counts * posteriors)
        joint = model.joint(votes) * allowed_classes
        prev_posteriors = posteriors
        posteriors = joint / joint.sum(axis=0)
        if np.abs(posteriors - prev_posteriors).max(initial=0) < _TOLERANCE:
            break
    return model


def _estimate_parameters(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Estimate the model parameters from per-class row weights (the M-step)."""
    totals = weights.sum(axis=1, keepdims=True)
    pair_counts = np.stack([(votes.T * weight) @ votes for weight in weights])
    fire_counts = np.diagonal(pair_counts, axis1=1, axis2=2)
    parents, correlations = _learn_dependencies(
        pair_counts, fire_counts, totals[:, None]
    )

    overall_rates = (fire_counts.sum(axis=0) + 0.5) / (totals.sum() + 1)
    class_rates = (fire_counts + _PRIOR_WEIGHT * overall_rates) / (
        totals + _PRIOR_WEIGHT
    )
    counts_with_parent = pair_counts[:, parents, np.arange(len(parents))] * (
        parents >= 0
    )
    parent_counts = fire_counts[:, parents] * (parents >= 0)
    successes = np.stack((fire_counts - counts_with_parent, counts_with_parent), axis=1)
    trials = np.stack((totals - parent_counts, parent_counts), axis=1)
    rates = (successes + _PRIOR_WEIGHT * class_rates[:, None]) / (
        trials + _PRIOR_WEIGHT
    )
    return LabelModel(
        shares=(totals[:, 0] + _TINY) / (totals + _TINY).sum(),
        parents=parents,
        rates=np.clip(rates, _TINY, 1 - _TINY),
        accuracies=fire_counts[1:].sum(axis=0)
        / np.maximum(fire_counts.sum(axis=0), _TINY),
        correlations=correlations,
    )


def _learn_dependencies(
    pair_counts: np.ndarray, fire_counts: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each LF's parent and the correlation matrix from per-class co-occurrence counts."""
    counts_i = fire_counts[:, :, None]
    counts_j = fire_counts[:, None, :]
    covariance = (pair_counts - counts_i * counts_j / np.maximum(totals, _TINY)).sum(
        axis=0
    )
    std = np.sqrt(np.maximum(np.diagonal(covariance), _TINY))
    correlations = covariance / np.outer(std, std)
    mutual_info = sum(
        cell
        * np.log(
            np.maximum(cell * totals, _TINY) / np.maximum(row_total * col_total, _TINY)
        )
        for cell, row_total, col_total in (
            (pair_counts, counts_i, counts_j),
            (counts_i - pair_counts, counts_i, totals - counts_j),
            (counts_j - pair_counts, totals - counts_i, counts_j),
            (
                totals - counts_i - counts_j + pair_counts,
                totals - counts_i,
                totals - counts_j,
            ),
        )
    )
    is_correlated = correlations >= _CORRELATION_THRESHOLD
    parents = _build_max_spanning_tree(mutual_info.sum(axis=0) * is_correlated)
    return (
        np.where(is_correlated[parents, np.arange(len(parents))], parents, -1),
        correlations,
    )


def _build_max_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0."""
    parents = np.full(len(weights), -1)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
