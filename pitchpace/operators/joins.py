"""Skew-aware joins between large tables and dimension tables with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from pitchpace.operators.blocks import BLOCK, BLOCK_KEY, with_block

# Lookup rows hold IDs and a few numbers, so this limit amounts to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def join_dimension(
    rows: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join so that Spark broadcasts ``dimension`` if it is small, or else splits skewed partitions.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A dimension just aggregated on the join key does not, so a rebalance is added.
    """
    return rows.join(dimension.hint("rebalance"), list(on), how)


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Apply a null-safe semi or anti join on all ``keys`` columns. See ``join_dimension``."""
    aliased_keys = keys.toDF(*[f"wanted_{name}" for name in keys.columns])
    join_conditions = [
        col(name).eqNullSafe(col(f"wanted_{name}")) for name in keys.columns
    ]
    return rows.join(aliased_keys.hint("rebalance"), join_conditions, how)


def is_small(lookup_df: DataFrame) -> bool:
    """Return whether ``lookup_df`` is small enough to broadcast. Triggers a count."""
    return lookup_df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``lookup_df`` if its row count is within the broadcast limit.

    It should be stored or materialized, so that the count is cheap and a skewed join can be split.
    """
    return broadcast(lookup_df) if is_small(lookup_df) else lookup_df


def join_onto_frames(
    frames: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-player or per-team values onto frames while avoiding skew on the join key.

    ``lookup_df`` is counted, so it should be stored or materialized. A small lookup is broadcast.
    A large one is first expanded to the distinct blocks, then joined by block. Frames already
    partitioned by block are not reshuffled, and a hot key is spread across many tasks.
    """
    if is_small(lookup_df):
        return frames.join(broadcast(lookup_df), list(on), how)
    blocked_df = with_block(frames)
    join_keys = list(dict.fromkeys([*BLOCK_KEY, *on]))
    block_lookup_df = blocked_df.select(*join_keys).distinct().join(lookup_df, list(on))
    joined_df = blocked_df.join(block_lookup_df, join_keys, how)
    return joined_df if BLOCK in frames.columns else joined_df.drop(BLOCK)
