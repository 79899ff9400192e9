"""Compute each player's top speed and personal threshold, and flag high-speed frames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, floor, lit, struct

from pitchpace.config import ANALYSIS, MetricConfig
from pitchpace.functions.numbers import round_half_away
from pitchpace.operators.frames import is_player
from pitchpace.operators.joins import join_onto_frames
from pitchpace.operators.quantiles import nearest_rank, speeds_at_ranks
from pitchpace.operators.speed_sketches import approximate_speeds
from pitchpace.schemas import require_columns
from pitchpace.scratch import materialize


def top_speeds(speeds: DataFrame, config: MetricConfig = ANALYSIS) -> DataFrame:
    """Compute the top speed of each player with speed data, per game if ``config.vmax_per_game``.

    Returns ``vmax_kmh``, ``frame_count``, ``low_confidence`` and ``speed_threshold_kmh``. Players
    with too few frames are kept and flagged as low confidence. The exact methods read ``speeds``
    twice, so cache or store it. The result is materialized because every downstream step uses it.
    """
    keys = config.vmax_keys
    require_columns(speeds, *keys, "speed_kmh")
    valid_df = speeds.filter(is_player() & col("speed_kmh").isNotNull())
    if config.vmax_method == "approximate":
        return top_speeds_from_ranks(
            approximate_speeds(valid_df, keys, config.vmax_share), config
        )
    return top_speeds_from_ranks(
        speeds_at_ranks(valid_df, keys, top_speed_ranks(config)), config
    )


def top_speed_ranks(config: MetricConfig) -> dict[str, Column]:
    """Return the ranks, among ``frame_count`` ascending speeds, needed to compute the top speed."""
    if config.vmax_method == "interpolated":
        position = _quantile_position(config)
        return {"speed_kmh": floor(position) + 1, "next_kmh": ceil(position) + 1}
    return {"speed_kmh": nearest_rank(config.vmax_share, col("frame_count"))}


def top_speeds_from_ranks(rank_speeds_df: DataFrame, config: MetricConfig) -> DataFrame:
    """Build the ``top_speeds`` result from each player's speeds at the ``top_speed_ranks``."""
    vmax = col("speed_kmh")
    if config.vmax_method == "interpolated":
        position = _quantile_position(config)
        lower = vmax.cast("double")
        vmax = (lower + (col("next_kmh") - lower) * (position - floor(position))).cast(
            "float"
        )
    return materialize(
        rank_speeds_df.select(
            *config.vmax_keys,
            vmax.alias("vmax_kmh"),
            "frame_count",
            (col("frame_count") < config.min_vmax_frames).alias("low_confidence"),
            personal_threshold(vmax, config).alias("speed_threshold_kmh"),
        )
    )


def personal_threshold(vmax_kmh: Column, config: MetricConfig) -> Column:
    """Return the high-speed threshold for a player with the given top speed."""
    threshold = vmax_kmh.cast("double") * config.threshold_pct
    if config.threshold_decimals is None:
        return threshold.cast("float")
    return round_half_away(threshold, config.threshold_decimals)


def select_trusted_top_speeds(top_speeds_df: DataFrame) -> DataFrame:
    """Drop low-confidence top speeds and return one row per player.

    If top speeds are per game, the player's highest is kept.
    """
    trusted_df = top_speeds_df.filter(~col("low_confidence"))
    if "game_id" not in top_speeds_df.columns:
        return trusted_df
    value_columns = ["vmax_kmh", "frame_count", "low_confidence", "speed_threshold_kmh"]
    max_record = F.max(struct(*value_columns)).alias("best")
    return trusted_df.groupBy("player_id").agg(max_record).select("player_id", "best.*")


def tag_relative_frames(speeds: DataFrame, top_speeds_df: DataFrame) -> DataFrame:
    """Add the player's top speed, threshold and the ``is_high_speed`` flag to each frame.

    The flag is never null: it is false if the speed or a trusted top speed is missing. Per-game
    top speeds apply only to their own game.
    """
    join_keys = [
        name for name in ("player_id", "game_id") if name in top_speeds_df.columns
    ]
    lookup_columns = ["vmax_kmh", "speed_threshold_kmh", "low_confidence"]
    joined_df = join_onto_frames(
        speeds.drop(*lookup_columns),
        top_speeds_df.select(*join_keys, *lookup_columns),
        join_keys,
        "left",
    )
    return flag_high_speed(joined_df)


def flag_high_speed(frames: DataFrame) -> DataFrame:
    """Set ``is_high_speed`` on frames that have ``speed_threshold_kmh`` and ``low_confidence``."""
    is_high_speed = (col("speed_kmh") >= col("speed_threshold_kmh")) & ~col(
        "low_confidence"
    )
    return frames.withColumn("is_high_speed", coalesce(is_high_speed, lit(False)))


def reaches_flat_threshold(config: MetricConfig = ANALYSIS) -> Column:
    """Return whether a player frame meets the absolute threshold, regardless of confidence."""
    speed = col("speed_kmh")
    return speed.isNotNull() & (speed >= config.absolute_threshold_kmh) & is_player()


def _quantile_position(config: MetricConfig) -> Column:
    return (col("frame_count") - 1) * float(config.vmax_share)
