"""Mix sources to target weights by Pareto order sampling, using only DataFrame functions.

A source whose target is 2.4 times its size contributes two guaranteed copies of every document. The
remaining 0.4 is sampled without replacement: each document has an inclusion probability and is
ranked by the odds of a uniform random number divided by the odds of that probability (Rosén, 1997).
The remaining word budget determines the sample size: the sample is the longest prefix of the
ranking that fits the budget, plus the one document whose size best closes the gap.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.llm.corpus import (
    row_identity_columns,
    select_rows_by_identity,
    stored,
    text_or_empty,
)
from farehouse.llm.words import WORD_PATTERN
from farehouse.operators.running import with_running_total

Weights = Mapping[str | None, float] | Sequence[float]

# Number of rank buckets for each source's running total, so that no task sorts an entire source.
_RANK_BUCKETS = 4096


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    preference: Callable[[Column], Column] = F.log1p,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each `doc_id, text, source` row to include in the mix.

    Returns `doc_id, row_key, source, size, source_size, target, copies, taken`; sizes are in words.

    `weights` is either a mapping from source to weight, defaulting to 0, or a sequence assigned
    round-robin to the sources in code point order, nulls last. The targets sum to `share` of the
    total word count. Each is capped at `max_copies` times its source's size, and the excess is
    redistributed by weight. Within a source, inclusion probabilities are proportional to
    `preference(size)`, which by default slightly favours full documents over fragments.

    Each source's word count is within half a document of its target. Null is treated as a regular
    source. A text without words gets only the guaranteed copies, and a source without words has
    target 0. Duplicate rows count as separate documents. The sample depends only on `seed` and the
    row values.
    """
    doc_sizes = stored(
        docs.select(
            *row_identity_columns("source"),
            F.struct("source").alias("origin"),
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
        )
    ).withColumn("appeal", preference(F.col("size")))
    # Decimal sums are exact, so the sample does not depend on the order in which tasks finish.
    weighted_size = (F.col("appeal") * F.col("size")).cast("decimal(28, 6)")
    sources = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"),
        F.sum(weighted_size).cast("double").alias("appeal_words"),
    )
    targets = _with_targets(
        sources.withColumn("weight", _weight(weights)), share, max_copies
    )
    guaranteed_copies = F.coalesce(
        F.floor(F.try_divide("target", "source_size")), F.lit(0)
    )
    quotas = stored(
        targets.withColumn("certain", guaranteed_copies).withColumn(
            "lacking", F.col("target") - F.col("certain") * F.col("source_size")
        )
    )
    ranked = doc_sizes.join(quotas, "origin").withColumn(
        "place", F.struct(_pareto_rank(seed).alias("rank"), "doc_id", "row_key")
    )
    rank_bucket = F.floor(F.col("place.rank") * _RANK_BUCKETS)
    running_totals = stored(
        with_running_total(ranked, ["origin"], "place", rank_bucket, F.col("size"))
    )
    copies = F.col("certain") + F.col("drawn").cast("long")
    return _with_sample_flag(running_totals).select(
        "doc_id",
        "row_key",
        "origin.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Resample `docs`, returning the number of copies of each row that `plan_mix` assigns."""
    plan = plan_mix(docs, weights, **options)
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return select_rows_by_identity(
        docs, plan.select("doc_id", "row_key", exploded_copies), "source"
    )


def _weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("weights must be given and must not be negative")
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        cases = (
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    source_idx = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return F.get(F.lit([float(value) for value in values]), source_idx % len(values))


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Allocate the word budget by weight under per-source caps, by non-iterative water-filling.

    Sources reach their caps in order of cap / weight. For each source, assuming that all preceding
    sources are capped gives a candidate level of words per unit weight for the rest. The true
    level is the maximum of these. The windows run over only one row per source.
    """
    weight = F.col("weight")
    cap = (
        F.when(weight > 0, F.col("source_size") * max_copies)
        .otherwise(0)
        .cast("double")
    )
    window = Window.orderBy(F.try_divide(cap, weight), "origin")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(column: Column) -> Column:
        return F.coalesce(F.sum(column).over(preceding_window), F.lit(0))

    level = F.try_divide(
        share * F.sum("source_size").over(full_window) - sum_preceding(cap),
        F.sum(weight).over(full_window) - sum_preceding(weight),
    )
    return sources.withColumn("level", level).withColumn(
        "target", F.least(cap, F.max("level").over(full_window) * weight)
    )


def _with_sample_flag(df: DataFrame) -> DataFrame:
    """Flag sampled documents as `drawn`, using the per-source running word count in `before`."""
    size = F.col("size")
    within_budget = F.col("before") + size <= F.col("lacking")
    over_budget_docs = df.filter(~within_budget & (size > 0))
    gaps = over_budget_docs.groupBy("origin").agg(
        (F.max("lacking") - F.min("before")).alias("gap")
    )
    abs_error = F.abs(size - F.col("gap"))
    best_fit_docs = (
        over_budget_docs.join(stored(gaps), "origin")
        .filter(abs_error < F.col("gap"))
        .groupBy("origin")
        .agg(F.min(F.struct(abs_error, "before"))["before"].alias("closer"))
    )
    is_sampled = (size > 0) & (
        within_budget | F.col("before").eqNullSafe(F.col("closer"))
    )
    return df.join(stored(best_fit_docs), "origin", "left").withColumn(
        "drawn", is_sampled
    )


def _pareto_rank(seed: int) -> Column:
    """Return the odds ratio q scaled to q / (1 + q), which preserves order and lies in [0, 1].

    Documents with an inclusion probability of at least 1 sort first, with ranks between -1 and 0.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "row_key"), 12)
    uniform = (bits + 0.5) / 2.0**52
    inclusion_prob = F.coalesce(
        F.try_divide(F.col("lacking") * F.col("appeal"), F.col("appeal_words")),
        F.lit(0.0),
    )
    numerator = uniform * (1 - inclusion_prob)
    return (
        F.when(inclusion_prob >= 1, -uniform)
        .when(inclusion_prob <= 0, 1 + uniform)
        .otherwise(numerator / (numerator + (1 - uniform) * inclusion_prob))
    )
