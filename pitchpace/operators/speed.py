"""Compute speed from the displacement between consecutive frames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, explode, lag, lit, nanvl, sqrt, when

from pitchpace.config import ANALYSIS, KMH_PER_METRE_PER_SECOND, MetricConfig
from pitchpace.functions.numbers import clip_upper
from pitchpace.operators.blocks import (
    BLOCK,
    BLOCK_FRAMES,
    BLOCK_KEY,
    get_block_key,
    block_of,
    is_in_own_block,
    offset_in_block,
    with_block,
)
from pitchpace.operators.frames import (
    ball_in_play,
    build_deduplicated_blocks,
    is_player,
    live_player_frames,
    normalise_frames,
)
from pitchpace.schemas import require_columns

# The only columns required for top speeds and run detection.
MOTION_COLUMNS = [*BLOCK_KEY, "frame_id", "period_id", "x", "y", "speed_kmh"]


def player_speeds(
    frames: DataFrame, config: MetricConfig = ANALYSIS, by_game: bool = False
) -> DataFrame:
    """Apply ``with_speed`` to player rows, keeping only in-play frames if ``ball_state`` exists."""
    require_columns(frames, "player_id")
    in_play = ball_in_play() if "ball_state" in frames.columns else None
    return with_speed(frames.filter(is_player()), config, keep=in_play, by_game=by_game)


def player_motion(
    frames: DataFrame,
    config: MetricConfig = ANALYSIS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Project ``player_speeds`` to ``MOTION_COLUMNS`` and ``extra_columns`` for caching.

    Frames that already have ``speed_kmh`` are cleaned in the same way, but keep their speeds.
    """
    require_columns(frames, "game_id", "frame_id", "player_id", "period_id", "x", "y")
    if "speed_kmh" not in frames.columns:
        return player_speeds(frames, config).select(*MOTION_COLUMNS, *extra_columns)
    cleaned_df = live_player_frames(frames)
    speed = nanvl(col("speed_kmh").cast("float"), lit(None).cast("float"))
    return (
        with_block(cleaned_df)
        .withColumn("speed_kmh", speed)
        .select(*MOTION_COLUMNS, *extra_columns)
    )


def with_speed(
    frames: DataFrame,
    config: MetricConfig = ANALYSIS,
    keep: Column | None = None,
    by_game: bool = False,
) -> DataFrame:
    """Add ``speed_kmh`` and ``follows_previous``, leaving the result partitioned by block.

    Speed is based on the x/y distance from the previous frame, capped and unsmoothed. It is null
    after a gap in the series (``follows_previous`` is false) or if either frame lacks a coordinate.

    If ``ingested_at`` is present, only each frame's latest row is used; otherwise, frames must be
    unique. The ``keep`` predicate is applied after deduplication, and dropped rows leave gaps. With
    ``by_game``, a game's blocks are co-located, as described in ``build_deduplicated_blocks``.
    """
    require_columns(frames, "game_id", "frame_id", "player_id", "x", "y")
    df = normalise_frames(frames).withColumn(
        "kept", lit(True) if keep is None else keep
    )
    df = build_deduplicated_blocks(df, _replicate_boundary_frames, by_game)
    return speeds_within_blocks(df.filter("kept").drop("kept"), config).filter(
        is_in_own_block()
    )


def speeds_within_blocks(
    blocked_df: DataFrame, config: MetricConfig = ANALYSIS
) -> DataFrame:
    """Compute ``speed_kmh`` and ``follows_previous`` from the previous row in the same block."""
    block_window = Window.partitionBy(*get_block_key(blocked_df)).orderBy("frame_id")
    deltas = {
        f"d{axis}": col(axis).cast("double") - lag(axis).over(block_window)
        for axis in "xy"
    }
    is_consecutive = (lag("frame_id").over(block_window) + 1).eqNullSafe(
        col("frame_id")
    )
    distance_m = sqrt(col("dx") * col("dx") + col("dy") * col("dy"))
    speed = clip_upper(
        distance_m * config.frame_rate_hz * KMH_PER_METRE_PER_SECOND,
        config.speed_cap_kmh,
    )
    return (
        blocked_df.withColumns({**deltas, "follows_previous": is_consecutive})
        .withColumn("speed_kmh", when(col("follows_previous"), speed.cast("float")))
        .drop(*deltas)
    )


def _replicate_boundary_frames(frames: DataFrame) -> DataFrame:
    """Assign rows to blocks, copying each block's last frame into the next block for ``lag``."""
    frame_id = col("frame_id")
    block_id = block_of(frame_id)
    is_last = offset_in_block(frame_id) == BLOCK_FRAMES - 1
    block_ids = when(is_last, array(block_id, block_id + 1)).otherwise(array(block_id))
    return frames.withColumn(BLOCK, explode(block_ids))
