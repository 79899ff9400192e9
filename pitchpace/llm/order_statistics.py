"""Exact ranks and k-th smallest values within groups, without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, monotonically_increasing_id

from pitchpace.operators.joins import broadcast_if_small
from pitchpace.operators.ranking import Order, with_list_rank
from pitchpace.scratch import saved

# Each histogram splits the bucket selected by the previous one into 256 sub-buckets.
_BUCKETS_PER_DOUBLING = (1 << 3, 1 << 11, 1 << 19)


def rank_with_ties(df: DataFrame, order: Order, by: Sequence[str]) -> DataFrame:
    """Apply ``with_list_rank`` with a tiebreaker, so tied rows are also distributed across tasks.

    The tiebreaker ids are materialized first, so a retried task sees the same values.
    """
    with_tiebreaker = saved(df.withColumn("tie_number", monotonically_increasing_id()))
    return with_list_rank(with_tiebreaker, [*order, "tie_number"], by).drop(
        "tie_number"
    )


def value_at_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, rank: Column
) -> DataFrame:
    """Return only the ``keys`` and ``cutoff`` columns of ``find_rank_cutoff``."""
    return find_rank_cutoff(df, keys, value_col, rank).select(*keys, "cutoff")


def find_rank_cutoff(
    df: DataFrame, keys: Sequence[str], value_col: str, rank: Column
) -> DataFrame:
    """Return ``keys`` and ``cutoff``, the value at ``rank``, for each group with enough rows.

    ``n_tied`` counts the rows equal to the cutoff, and ``n_within`` counts how many of those fall
    within the rank.

    ``rank`` is a 1-based expression over the keys and ``n_values``, the group size. Keys must be
    non-null and values positive. Successively finer log-scale histograms narrow the search, so only
    distinct values within about one part per million of the cutoff are sorted at the end. Each step
    aggregates before it shuffles. ``df`` is scanned four times, so it should be narrow and
    materialized.
    """
    window = Window.partitionBy(*keys)
    below = col("below")
    count = col("count")
    preceding_count = F.sum(count).over(window.orderBy("bucket")) - count

    def find_target_bucket(histogram: DataFrame) -> DataFrame:
        rank_in_bucket = col("wanted") - below
        matched = histogram.withColumn("below", preceding_count).filter(
            rank_in_bucket.between(1, count)
        )
        return matched.select(
            *keys, "bucket", rank_in_bucket.alias("wanted"), count.alias("n_tied")
        )

    df = df.select(*keys, value_col)
    bucket_exprs = [
        *(floor(log2(value_col) * n) for n in _BUCKETS_PER_DOUBLING),
        col(value_col),
    ]
    coarse_histogram = df.groupBy(*keys, bucket_exprs[0].alias("bucket")).count()
    with_group_size = coarse_histogram.withColumn("n_values", F.sum(count).over(window))
    selected = find_target_bucket(with_group_size.withColumn("wanted", rank))
    for coarser, finer in pairwise(bucket_exprs):
        candidates = df.withColumn("bucket", coarser).join(
            broadcast_if_small(saved(selected)), [*keys, "bucket"]
        )
        selected = find_target_bucket(
            candidates.groupBy(*keys, "wanted", finer.alias("bucket")).count()
        )
    return selected.withColumnsRenamed({"bucket": "cutoff", "wanted": "n_within"})
