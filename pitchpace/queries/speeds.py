"""Queries on frames, speeds and top speeds."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pitchpace import schemas
from pitchpace.config import ANALYSIS, TOURNAMENT
from pitchpace.operators import frames, quality
from pitchpace.operators.dimensions import position_groups
from pitchpace.operators.speed import player_motion, player_speeds
from pitchpace.operators.speed_summaries import top_speeds_from_summaries
from pitchpace.operators.top_speed import top_speeds
from pitchpace.plans.analysis import measure
from pitchpace.plans.silver import store_speed_summaries
from pitchpace.queries.inputs import Inputs
from pitchpace.scratch import materialize
from pitchpace.studies import top_speed as studies


def live_player_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per player and frame while the ball is in play."""
    live_frames = frames.live_player_frames(Inputs(spark, data_dir).frames)
    return live_frames.select(*schemas.POSITION_ROW.names)


def frame_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's speed in every in-play frame."""
    speeds = player_speeds(Inputs(spark, data_dir).frames)
    return speeds.select(
        "game_id", "frame_id", "player_id", "period_id", "x", "y", "speed_kmh"
    )


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last tracked frame of each period."""
    return quality.period_bounds(frames.current_rows(Inputs(spark, data_dir).frames))


def game_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count in-play rows and tracked players per game."""
    return quality.game_coverage(Inputs(spark, data_dir).frames)


def tracking_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each game's tracking for duplicates, late rows, missing positions, gaps and jumps."""
    return quality.tracking_quality(Inputs(spark, data_dir).frames)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row data quality profile of the silver layer."""
    with measure(Inputs(spark, data_dir).frames, TOURNAMENT) as measurements:
        return materialize(quality.silver_profile(measurements.tagged))


def frame_definition_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-speed frames under the absolute and relative thresholds."""
    with measure(Inputs(spark, data_dir).frames, TOURNAMENT) as measurements:
        return materialize(quality.frame_definition_share(measurements.tagged))


def vmax_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's top speed as the interpolated 99.5th percentile of all their speeds."""
    with measure(Inputs(spark, data_dir).frames) as measurements:
        return measurements.top_speeds.drop("speed_threshold_kmh")


def vmax_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the interpolated 99.5th percentile speed per player and game."""
    with measure(
        Inputs(spark, data_dir).frames, replace(ANALYSIS, vmax_per_game=True)
    ) as measurements:
        return measurements.top_speeds.drop("speed_threshold_kmh")


def silver_vmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top speeds (observed 99.9th percentile) and 80% thresholds for silver and gold."""
    with measure(Inputs(spark, data_dir).frames, TOURNAMENT) as measurements:
        return measurements.top_speeds


def vmax_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silver top speeds in one pass using a bounded-size quantile sketch."""
    speeds = player_motion(Inputs(spark, data_dir).frames)
    return top_speeds(speeds, replace(TOURNAMENT, vmax_method="approximate"))


def vmax_from_game_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a small speed histogram per player and game, and derive top speeds from those alone."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    store_speed_summaries(inputs.frames, warehouse)
    return top_speeds_from_summaries(warehouse.speed_summaries.read())


def vmax_topk_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare top-speed estimates across players: the mean of the 5, 10 or 25 fastest frames."""
    return studies.compare_top_k_estimates(
        player_motion(Inputs(spark, data_dir).frames)
    )


def vmax_percentile_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare top-speed estimates across players: 99.5th percentile, 99.9th percentile and max."""
    with measure(Inputs(spark, data_dir).frames) as measurements:
        return studies.compare_percentile_estimates(measurements.speeds)


def speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed quantiles for each team and position group."""
    inputs = Inputs(spark, data_dir)
    with measure(inputs.frames, also=["team_id"]) as measurements:
        position_lookup = position_groups(inputs.rosters)
        return materialize(
            studies.compute_speed_quantiles(measurements.speeds, position_lookup)
        )
