"""Exact order statistics of speeds, for groups of any size.

Spark's exact ``percentile`` holds all of a group's values in one task's memory. Instead, a first
pass builds a histogram per group to locate the bucket containing each target rank. A second pass
counts each distinct speed in only those buckets. Both passes aggregate before the shuffle, so a
task's input is bounded by the number of buckets and the number of 32-bit floats in a bucket, not
by the number of frames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists, floor, greatest, lit, log2, when

from pitchpace.functions.numbers import integer_divide
from pitchpace.operators.joins import join_onto_frames
from pitchpace.scratch import materialize

_SMALLEST_NORMAL_FLOAT = 2.0**-126


def nearest_rank(quantile: Fraction, count: Column) -> Column:
    """Return the 1-based nearest rank, ``ceil(quantile * count)``, using integer arithmetic."""
    return integer_divide(
        count * quantile.numerator + (quantile.denominator - 1), quantile.denominator
    )


def speeds_at_ranks(
    speeds: DataFrame, keys: Sequence[str], ranks: Mapping[str, Column]
) -> DataFrame:
    """Return each group's number of speeds (``frame_count``) and its speed at each named rank.

    Ranks are 1-based, ascending and expressed in terms of ``frame_count``. Null speeds are
    ignored, and keys must not be null. ``speeds`` is read twice, so cache or store it.
    """
    speeds = speeds.filter(col("speed_kmh").isNotNull())
    bucket = _bucket_of(col("speed_kmh"))
    histogram = speeds.groupBy(*keys, bucket.alias("bucket")).count()
    return speeds_in_buckets(
        speeds, bucket, find_rank_buckets(histogram, keys, ranks), keys, ranks
    )


def find_rank_buckets(
    histogram: DataFrame, keys: Sequence[str], ranks: Mapping[str, Column]
) -> DataFrame:
    """First pass: find the buckets with a target rank, from each group's ``count`` per ``bucket``.

    The materialized result includes ``frame_count`` and ``slower``, the count in lower buckets.
    """
    group_window = Window.partitionBy(*keys)
    offset = col("slower")
    count = col("count")
    target_ranks = array(*ranks.values())
    totals = {
        "frame_count": F.sum("count").over(group_window),
        "slower": F.sum("count").over(group_window.orderBy("bucket")) - count,
    }
    contains_rank = exists(
        target_ranks, lambda rank: (rank > offset) & (rank <= offset + count)
    )
    return materialize(
        histogram.withColumns(totals).filter(contains_rank).drop("count")
    )


def speeds_in_buckets(
    speeds: DataFrame,
    bucket: Column,
    target_buckets: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, Column],
) -> DataFrame:
    """Second pass: find the speed at each rank. Only speeds in ``target_buckets`` are required."""
    speed = col("speed_kmh")
    # Avoid an equality predicate: Spark would use it as a join key and shuffle the frames on it.
    in_bucket = bucket.between(col("bucket"), col("bucket"))
    bucket_window = Window.partitionBy(*keys, "bucket").orderBy("speed_kmh")
    rank_aggs = [
        F.min(when(col("last_rank") >= rank, speed)).alias(name)
        for name, rank in ranks.items()
    ]
    return (
        join_onto_frames(speeds, target_buckets, keys)
        .filter(in_bucket)
        .groupBy(*keys, "frame_count", "bucket", "slower", "speed_kmh")
        .count()
        .repartition(*keys)
        .withColumn("last_rank", col("slower") + F.sum("count").over(bucket_window))
        .groupBy(*keys, "frame_count")
        .agg(*rank_aggs)
    )


def speeds_at_per_milles(
    speeds: DataFrame, keys: Sequence[str], per_milles: Sequence[int]
) -> DataFrame:
    """Return the observed ``speed_kmh`` at each quantile, one row per group and ``per_mille``."""
    count = col("frame_count")
    ranks = {
        str(level): nearest_rank(Fraction(level, 1000), count) for level in per_milles
    }
    return (
        speeds_at_ranks(speeds, keys, ranks)
        .unpivot([*keys, "frame_count"], list(ranks), "per_mille", "speed_kmh")
        .select(*keys, col("per_mille").cast("int"), "frame_count", "speed_kmh")
    )


def _bucket_of(speed: Column) -> Column:
    """Bucket by 1 km/h, or by log2 below 1 km/h, so no bucket exceeds 2^23 distinct floats."""
    log_bucket = floor(log2(greatest(speed, lit(_SMALLEST_NORMAL_FLOAT / 2))))
    return when(speed >= 1, floor(speed)).otherwise(log_bucket)
