"""Score texts for toxicity by weak supervision.

1. Build twenty labeling functions: built-in lexicons and patterns, plus lexicons of predictive
   words and stems mined from any labelled documents.
2. Apply them to the whole corpus. A label model estimates their accuracies and correlations from
   the counts of their vote patterns, anchored by the known labels.
3. Train a logistic regression on words, stems and patterns using the posterior labels. This
   classifier generalises to terms that no labeling function covers, and it alone gives the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import (
    to_list_array,
    lengths_to_row_indices,
    find_runs,
    split_batches,
    count_values,
)
from farehouse.llm.corpus import sample_by_hash, stored, texts, text_or_empty
from farehouse.llm.label_model import LabelModel, fit_label_model
from farehouse.llm.voters import (
    PATTERNS,
    TermFingerprints,
    LabelingFunctions,
    meets_frequency_threshold,
    match_patterns,
)
from farehouse.llm.words import mix64

_MINED_LEXICONS = 5
# A term is predictive if most texts containing it are toxic, and the log-likelihood ratio of that
# rate against the base rate is high enough to rule out chance. Far fewer stems than words are used.
_MIN_PRECISION = 0.6
_WORD_EVIDENCE, _STEM_EVIDENCE = 8.0, 6.0
_RIDGE, _DESCENT_STEPS = 0.3, 1500


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over `terms`, with the labeling functions and label model it came from."""

    voters: LabelingFunctions
    label_model: LabelModel
    terms: np.ndarray
    weights: np.ndarray

    def scores(self, batch: pa.Array) -> np.ndarray:
        row_idx, feature_idx, values = _extract_features(batch, self.terms)
        return _sigmoid(
            np.bincount(row_idx, values * self.weights[feature_idx], len(batch))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    max_training_rows: int = 50_000,
) -> ToxicityModel:
    """Fit a toxicity model on a corpus and optional `labels` with columns `doc_id, toxic`.

    Lexicons are mined from at most `max_training_rows` labelled ids, and the classifier is fitted
    on at most that many texts with posterior labels; both are sampled by hash. Every predictive
    term in either sample becomes a feature, so model size grows with their vocabulary.
    The label model uses the votes of all rows. Label rows containing a null are ignored, and
    multiple labels for one id are averaged. An empty corpus gives a model that flags nothing.
    """
    corpus_df = _with_labels(docs, labels, max_training_rows)
    mined_terms = _rank_predictive_terms(corpus_df.filter(F.col("label").isNotNull()))
    labeling_functions = LabelingFunctions.built_in(
        {
            f"mined_{kind}_{i}": mined_terms[mined_terms & 1 == is_stem][
                i::_MINED_LEXICONS
            ]
            for is_stem, kind in enumerate(("words", "stems"))
            for i in range(_MINED_LEXICONS)
        }
    )
    label_model = _fit_on_votes(corpus_df, labeling_functions)
    sample_df = sample_by_hash(corpus_df, "text", max_training_rows)
    deduplicated_df = sample_df.groupBy("text").agg(F.avg("label").alias("label"))
    training_df = stored(
        _with_posteriors(deduplicated_df, labeling_functions, label_model)
    )
    vocabulary = np.union1d(
        labeling_functions.terms, _rank_predictive_terms(training_df)
    )
    return ToxicityModel(
        labeling_functions,
        label_model,
        vocabulary,
        _fit_classifier(training_df, vocabulary),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id, score` for every row, including duplicates and rows with a null id.

    The score is between 0 and 1 and depends only on the text. Null or empty text scores lowest.
    """
    return docs.select(
        "doc_id", _make_scoring_udf(model)(text_or_empty()).alias("score")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return docs.filter(_make_scoring_udf(model)(text_or_empty()) < threshold)


def _make_scoring_udf(model: ToxicityModel):
    def score(column: pa.Array) -> pa.Array:
        batch_scores = [
            model.scores(batch["text"])
            for batch in split_batches([pa.record_batch({"text": column})])
        ]
        return pa.array(np.concatenate([np.zeros(0), *batch_scores]))

    return F.arrow_udf(score, "double")


def _with_labels(docs: DataFrame, labels: DataFrame | None, limit: int) -> DataFrame:
    """Return all rows as `text, label`, with `label` populated for at most `limit` ids."""
    if labels is None:
        return docs.select(text_or_empty(), F.lit(None).cast("double").alias("label"))
    sample_df = sample_by_hash(
        labels.select("doc_id", "toxic").dropna(), "doc_id", limit
    )
    mean_labels = stored(
        sample_df.groupBy("doc_id").agg(F.expr("avg(double(toxic)) AS label"))
    )
    return (
        texts(docs)
        .join(F.broadcast(mean_labels), "doc_id", "left")
        .select("text", "label")
    )


def _rank_predictive_terms(df: DataFrame) -> np.ndarray:
    """Return all terms associated with a high `label`, by descending log-likelihood ratio."""

    def aggregate_term_labels(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            terms = TermFingerprints(batch["text"])
            row_term_keys = terms.prints + mix64(np.arange(len(batch)))[terms.row]
            order = np.argsort(row_term_keys)
            starts, counts = find_runs(row_term_keys[order])
            unique_idx = order[starts]
            frequent_idx = unique_idx[
                meets_frequency_threshold(
                    counts,
                    terms.word_counts[terms.row[unique_idx]],
                    terms.prints[unique_idx] & 1,
                )
            ]
            table = pa.table(
                {
                    "term": terms.prints[frequent_idx].view(np.int64),
                    "label": batch["label"].take(terms.row[frequent_idx]),
                }
            )
            partial_aggs = table.group_by("term", use_threads=False).aggregate(
                [("label", "sum"), ("label", "count")]
            )
            yield from partial_aggs.select(
                ["term", "label_sum", "label_count"]
            ).to_batches()

    base_rate = df.agg(F.avg("label")).first()[0] or 0
    if not 0 < base_rate < 1:
        return np.zeros(0, np.uint64)
    toxic_count = F.sum("label_sum")
    doc_count = F.sum("label_count")
    log_likelihood_ratio = sum(
        F.coalesce(observed * F.log(observed / (doc_count * expected_rate)), F.lit(0.0))
        for observed, expected_rate in (
            (toxic_count, base_rate),
            (doc_count - toxic_count, 1 - base_rate),
        )
    )
    is_word = F.col("term") % 2 == 0
    predictive_terms = (
        df.mapInArrow(
            aggregate_term_labels, "term long, label_sum double, label_count long"
        )
        .groupBy("term")
        .agg(
            (toxic_count / doc_count).alias("precision"),
            F.round(log_likelihood_ratio, 6).alias("evidence"),
        )
        .filter(F.col("precision") >= max(_MIN_PRECISION, base_rate))
        .filter(
            F.col("evidence")
            >= F.when(is_word, _WORD_EVIDENCE).otherwise(_STEM_EVIDENCE)
        )
        .select("term", "evidence")
        .toArrow()
        .sort_by([("evidence", "descending"), ("term", "ascending")])
    )
    return predictive_terms["term"].to_numpy().view(np.uint64)


def _fit_on_votes(df: DataFrame, labeling_functions: LabelingFunctions) -> LabelModel:
    """Fit the label model on vote pattern counts over all rows (at most 2 ** 20 patterns)."""
    bit_masks = 1 << np.arange(len(labeling_functions.names))

    def encode_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            votes = labeling_functions.vote(
                batch["text"], TermFingerprints(batch["text"])
            )
            yield pa.record_batch(
                {"pattern": votes @ bit_masks, "label": pc.round(batch["label"])}
            )

    grouped = df.mapInArrow(encode_votes, "pattern long, label double").groupBy(
        "pattern", "label"
    )
    table = (
        grouped.count()
        .toArrow()
        .sort_by([("pattern", "ascending"), ("label", "ascending")])
    )
    patterns, labels, counts = (column.to_numpy() for column in table.columns)
    votes = patterns[:, None] & bit_masks > 0
    initial_posterior = 1 - 0.2 ** votes[:, : len(labeling_functions.lexicons)].sum(
        axis=1
    )
    return fit_label_model(votes, counts, labels, initial_posterior)


def _with_posteriors(
    df: DataFrame, labeling_functions: LabelingFunctions, label_model: LabelModel
) -> DataFrame:
    def fill_missing_labels(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            posterior = label_model.posterior(
                labeling_functions.vote(batch["text"], TermFingerprints(batch["text"]))
            )
            yield batch.set_column(1, "label", pc.coalesce(batch["label"], posterior))

    return df.mapInArrow(fill_missing_labels, "text string, label double")


def _extract_features(
    batch: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-zero features in COO format: row indices, feature indices and values.

    Feature 0 is the intercept, followed by the patterns. Each term then has two features: its
    density, which saturates at one word in a hundred, and its log count, which is independent of
    text length.
    """
    terms = TermFingerprints(batch)
    row_idx, term_idx = terms.among(vocabulary)
    row_term_keys, counts = count_values(row_idx << 32 | term_idx)
    row_idx = row_term_keys >> 32
    density_idx = 1 + len(PATTERNS) + 2 * (row_term_keys & 0xFFFFFFFF)
    density = np.minimum(100 * counts / (terms.word_counts[row_idx] + 50), 1)
    indicator_rows, indicator_idx = np.nonzero(
        np.column_stack((np.ones(len(batch)), match_patterns(batch)))
    )
    return (
        np.concatenate((indicator_rows, row_idx, row_idx)),
        np.concatenate((indicator_idx, density_idx, density_idx + 1)),
        np.concatenate((np.ones(len(indicator_idx)), density, np.log1p(counts) / 4)),
    )


def _fit_classifier(training_df: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            row_idx, feature_idx, values = _extract_features(batch["text"], vocabulary)
            order = np.argsort(row_idx, kind="stable")
            counts = np.bincount(row_idx)
            feature_lists = to_list_array(feature_idx[order], counts)
            value_lists = to_list_array(values[order], counts)
            yield pa.record_batch(
                {
                    "label": batch["label"],
                    "features": feature_lists,
                    "values": value_lists,
                }
            )

    examples = (
        training_df.mapInArrow(
            featurise, "label double, features array<long>, values array<double>"
        )
        .groupBy("features", "values")
        .agg(F.count("*").alias("texts"), F.sum("label").alias("toxic"))
        .toArrow()
    )
    return _fit_logistic_regression(
        lengths_to_row_indices(pc.list_value_length(examples["features"]).to_numpy()),
        *(
            pc.list_flatten(examples[name]).to_numpy()
            for name in ("features", "values")
        ),
        *(examples[name].to_numpy() for name in ("texts", "toxic")),
        width=1 + len(PATTERNS) + 2 * len(vocabulary),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic_regression(
    row_idx: np.ndarray,
    feature_idx: np.ndarray,
    values: np.ndarray,
    trials: np.ndarray,
    successes: np.ndarray,
    width: int,
) -> np.ndarray:
    """Fit ridge logistic regression on a sparse matrix by accelerated projected gradient descent.

    Only the intercept may be negative, so adversarial padding with chosen words cannot cancel out
    toxic terms.
    """
    prior_mean = np.zeros(width)
    prior_mean[0] = np.log(
        (successes.sum() + 0.1) / (trials.sum() - successes.sum() + 0.9)
    )
    row_totals = np.bincount(row_idx, values, len(trials))
    curvature = (
        np.bincount(feature_idx, values * (row_totals * trials)[row_idx], width) / 4
        + _RIDGE
    )
    weights = lookahead = prior_mean
    for step in range(_DESCENT_STEPS):
        probabilities = _sigmoid(
            np.bincount(row_idx, values * lookahead[feature_idx], len(trials))
        )
        errors = trials * probabilities - successes
        gradient = np.bincount(
            feature_idx, values * errors[row_idx], width
        ) + _RIDGE * (lookahead - prior_mean)
        prev_weights = weights
        weights = lookahead - gradient / curvature
        weights[1:] = np.maximum(weights[1:], 0)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
