"""Block partitioning for frame-level processing.

A *series* is one player's frames in one game, and a *block* is a fixed range of frame ids within a
series. Windows over frames are partitioned by block, never by player, game or series, so their size
is bounded regardless of data skew. Frames are shuffled into blocks once, to derive speeds;
tagging and run detection reuse that partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright

# 2,048 frames, or 82 seconds at 25 Hz: small enough for Spark's in-memory window buffer.
BLOCK_BITS = 11
BLOCK_FRAMES = 1 << BLOCK_BITS

BLOCK = "frame_block"
SERIES_KEY = ["player_id", "game_id"]
BLOCK_KEY = [*SERIES_KEY, BLOCK]

# Column holding a block's partition id, present on frames that have been partitioned by game.
SHARD = "block_share"

# About 100 MB in a sort. Shuffled frames compress tenfold, so shuffle bytes are a poor size metric.
ROWS_PER_TASK = 500_000

_MIN_ROWS_PER_TASK = 50_000


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Choose enough partitions to sort in memory, and to use all cores if there is enough data."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK
    )
    return max(math.ceil(n_rows / ROWS_PER_TASK), parallelism, 1)


def get_block_key(frames: DataFrame) -> list[str]:
    """Return ``BLOCK_KEY``, plus ``SHARD`` if present so that Spark avoids another shuffle.

    With ``SHARD``, ``game_id`` comes first, so the window sort also orders the frames for writing.
    """
    return (
        ["game_id", "player_id", BLOCK, SHARD] if SHARD in frames.columns else BLOCK_KEY
    )


def block_of(frame_id: Column) -> Column:
    return shiftright(frame_id, BLOCK_BITS)


def offset_in_block(frame_id: Column) -> Column:
    return frame_id.bitwiseAND(BLOCK_FRAMES - 1)


def is_in_own_block() -> Column:
    """Return false for overlap rows copied from an adjacent block as boundary context."""
    return col(BLOCK) == block_of(col("frame_id"))


def with_block(frames: DataFrame) -> DataFrame:
    """Add the block column if it is missing, preserving any existing partitioning by block."""
    if BLOCK in frames.columns:
        return frames
    return frames.withColumn(BLOCK, block_of(col("frame_id")))
