"""Estimate an interpolated modified Kneser-Ney n-gram model with aggregations and joins.

Each text is tokenized into a start token, its ASCII-lowercased words, and an end token. N-grams of
the highest order, and those at the start of a text, use raw counts; the others use continuation
counts (the number of distinct preceding words). With three discounts D per order, estimated
following Chen and Goodman,

    p(w | c) = (count(c w) - D) / count(c *) + backoff(c) p(w | c without its first word)

where backoff(c) is the probability mass discounted from context c. Unigrams back off to the uniform
distribution over the vocabulary plus one unknown word.

The model is stored so that scoring takes one join and one sum. An n-gram's weight is its log
probability gain over backing off, plus its own log backoff weight, which applies to the next token.
N-grams missing from the model have zero weight.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    least,
    lit,
    log10,
    sequence,
    size,
    split,
    substring_index,
    transform,
    when,
)

from pitchpace.functions.sql import let
from pitchpace.llm.texts import END, START, ascii_lower, text_or_empty, split_words
from pitchpace.scratch import saved, spilled

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

PersistFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class NgramModel:
    """A trained model. ``weights`` holds each space-joined ``gram``, its ``weight`` and ``occurrences``.

    A text's log10 probability is ``unknown_log10`` for each word and the end token, plus the weights
    of all its n-grams up to length ``order``, including the start and end tokens.
    """

    order: int
    unknown_log10: float
    weights: DataFrame


def train_ngram_model(train_df: DataFrame, order: int = 3) -> NgramModel:
    """Train on the ``text`` of all rows. If the input is empty, every text has probability 1."""
    if order < 1:
        raise ValueError("order must be at least 1")
    with ExitStack() as stack:

        def persist(df: DataFrame) -> DataFrame:
            return stack.enter_context(spilled(df))

        counts = _compute_adjusted_counts(train_df, order, persist)
        unknown_prob, lower_order = _estimate_unigrams(counts[1])
        weight_dfs = [_compute_weights(lower_order)]
        for length in range(2, order + 1):
            ngrams = counts[length].withColumn(
                "discount", _estimate_discount(counts[length])
            )
            contexts = persist(_aggregate_contexts(ngrams, length))
            lower_order = persist(
                _interpolate_probabilities(ngrams, length, contexts, lower_order)
            )
            backoffs = contexts.select("context", log10("backoff"), lit(0))
            weight_dfs += [_compute_weights(lower_order), backoffs]
        aggregates = [F.sum(name).alias(name) for name in ("weight", "occurrences")]
        weights = saved(
            reduce(DataFrame.union, weight_dfs).groupBy("gram").agg(*aggregates)
        )
    return NgramModel(order, math.log10(unknown_prob), weights)


def discounts(counts_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return FALLBACK_DISCOUNTS
    base = n[1] / (n[1] + 2 * n[2])
    estimated = tuple(k - (k + 1) * base * n[k + 1] / n[k] for k in (1, 2, 3))
    return estimated if min(estimated) > 0 else FALLBACK_DISCOUNTS


def _compute_adjusted_counts(
    train_df: DataFrame, order: int, persist: PersistFn
) -> dict[int, DataFrame]:
    """Return each ``gram`` with its Kneser-Ney ``count`` and raw ``occurrences``, keyed by length."""

    def extract_longest_ngrams(tokens: Column) -> Column:
        def get_ngram_ending_at(end: Column) -> Column:
            length = least(end, lit(order))
            return concat_ws(" ", F.slice(tokens, end - length + 1, length))

        return transform(sequence(lit(2), size(tokens)), get_ngram_ending_at)

    tokens = concat(lit([START]), split_words(ascii_lower(text_or_empty())), lit([END]))
    ngrams = train_df.select(explode(let(tokens, extract_longest_ngrams)).alias("gram"))
    ngrams = persist(ngrams.groupBy("gram").count()).withColumn(
        "occurrences", col("count")
    )
    n_tokens = size(split("gram", " "))
    counts = {order: ngrams.filter(n_tokens == order)}
    for length in range(order - 1, 0, -1):
        continuation_counts = (
            counts[length + 1]
            .groupBy(substring_index("gram", " ", -length).alias("gram"))
            .agg(F.count("*").alias("count"), F.sum("occurrences").alias("occurrences"))
        )
        counts[length] = persist(
            continuation_counts.unionByName(ngrams.filter(n_tokens == length))
        )
    return counts


def _estimate_discount(counts: DataFrame) -> Column:
    count = col("count")
    counts_of_counts = (
        counts.filter(count <= 4)
        .groupBy("count")
        .agg(F.count("*").alias("n"))
        .collect()
    )
    d1, d2, d3_plus = discounts(dict(counts_of_counts))
    return when(count == 1, d1).when(count == 2, d2).otherwise(d3_plus)


def _estimate_unigrams(counts: DataFrame) -> tuple[float, DataFrame]:
    """Return the unknown-word probability and the unigrams in ``_interpolate_probabilities`` format."""
    discount = _estimate_discount(counts)
    vocab_size, total, total_discount = counts.agg(
        F.count("*"), F.sum("count"), F.sum(discount)
    ).first()
    unknown_prob = total_discount / total / (vocab_size + 1) if vocab_size else 1.0
    discounted_prob = (col("count") - discount) / (total or 1)
    prob_columns = {"own": discounted_prob, "inherited": lit(unknown_prob)}
    return unknown_prob, counts.withColumns(prob_columns)


def _aggregate_contexts(ngrams: DataFrame, length: int) -> DataFrame:
    backoff = (F.sum("discount") / F.sum("count")).alias("backoff")
    by_context = ngrams.groupBy(
        substring_index("gram", " ", length - 1).alias("context")
    )
    return by_context.agg(F.sum("count").alias("total"), backoff)


def _interpolate_probabilities(
    ngrams: DataFrame, length: int, contexts: DataFrame, lower_order: DataFrame
) -> DataFrame:
    """Return each n-gram's probability as a discounted term (``own``) and backoff term (``inherited``)."""
    suffix_probs = lower_order.select(
        col("gram").alias("suffix"), _probability().alias("shorter")
    )
    return (
        ngrams.join(
            contexts, substring_index("gram", " ", length - 1) == col("context")
        )
        .join(suffix_probs, substring_index("gram", " ", 1 - length) == col("suffix"))
        .select(
            "gram",
            "occurrences",
            ((col("count") - col("discount")) / col("total")).alias("own"),
            (col("backoff") * col("shorter")).alias("inherited"),
        )
    )


def _compute_weights(ngrams: DataFrame) -> DataFrame:
    log_gain = log10(_probability() / col("inherited"))
    return ngrams.select("gram", log_gain.alias("weight"), "occurrences")


def _probability() -> Column:
    return col("own") + col("inherited")
