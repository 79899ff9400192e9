"""Match context for each run: possession, direction, and distance to the ball and opponents.

The tracking table is filtered to run start and end frames before any shuffle. Runs are then joined
to the other rows in the same frame, so each join key matches at most one frame's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, max_by, sqrt, struct, when

from pitchpace.operators.dimensions import distinct_matches
from pitchpace.operators.frames import (
    OBSERVATION_KEY,
    ball_in_play,
    is_player,
    normalise_frames,
)
from pitchpace.operators.joins import broadcast_if_small, join_dimension
from pitchpace.scratch import saved

RUN_KEY = ["player_id", "game_id", "period_id", "run_id"]

_RUN_ENDPOINTS = ("start", "end")


def build_run_context(
    runs: DataFrame, frames: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return one row per stored or materialized run, using the latest in-play rows of ``frames``.

    ``team_id`` and ``possession`` ('in', 'out' or 'unknown') describe the runner at the start
    frame. Ball distance is measured at both the start and end frames. The opponent is the nearest
    player on another known team at the start frame, with ties broken by lowest id.
    ``forward_m`` is the displacement towards the goal that the runner's team attacks. Untracked
    or unknown values are null.
    """
    endpoint_frames = saved(_get_endpoint_frames(runs, frames))
    start_key = ["game_id", "start_frame_id"]
    start_frames = endpoint_frames.withColumnRenamed("frame_id", "start_frame_id")
    runs_with_team = runs.join(
        start_frames.drop("x", "y"), [*start_key, "player_id"], "left"
    )
    enriched_runs = runs_with_team.join(
        _find_nearest_opponents(runs_with_team, start_frames), RUN_KEY, "left"
    )
    for endpoint in _RUN_ENDPOINTS:
        ball_positions = endpoint_frames.filter(~is_player()).select(
            "game_id", col("frame_id").alias(f"{endpoint}_frame_id"), "x", "y"
        )
        enriched_runs = (
            enriched_runs.join(
                ball_positions, ["game_id", f"{endpoint}_frame_id"], "left"
            )
            .withColumn(f"ball_distance_{endpoint}_m", _distance_from_runner(endpoint))
            .drop("x", "y")
        )

    team = col("team_id")
    possession_team = col("ball_owning_team_id")
    dx = col("end_x").cast("double") - col("start_x").cast("double")
    attack_direction = when(team == col("home_team_id"), 1).when(
        team == col("away_team_id"), -1
    )
    possession = (
        when(possession_team == team, "in")
        .when(possession_team != team, "out")
        .otherwise("unknown")
    )
    match_teams = distinct_matches(
        matches.select("game_id", "home_team_id", "away_team_id")
    )
    return join_dimension(enriched_runs, match_teams, ["game_id"]).select(
        *RUN_KEY,
        "team_id",
        possession.alias("possession"),
        "ball_distance_start_m",
        "ball_distance_end_m",
        "nearest.opponent_id",
        "nearest.opponent_distance_m",
        (dx * attack_direction).alias("forward_m"),
    )


def _get_endpoint_frames(runs: DataFrame, frames: DataFrame) -> DataFrame:
    """Return the latest rows at run endpoints, keeping only in-play rows with coordinates."""
    frame_ids = explode(
        array(*[f"{endpoint}_frame_id" for endpoint in _RUN_ENDPOINTS])
    ).alias("frame_id")
    endpoint_keys = broadcast_if_small(runs.select("game_id", frame_ids))
    value_columns = ["team_id", "ball_owning_team_id", "ball_state", "x", "y"]
    return (
        normalise_frames(frames)
        .join(endpoint_keys, ["game_id", "frame_id"], "left_semi")
        .groupBy(*OBSERVATION_KEY)
        .agg(max_by(struct(*value_columns), "ingested_at").alias("current"))
        .select(*OBSERVATION_KEY, "current.*")
        .filter(ball_in_play())
        .dropna(subset=["x", "y"])
        .drop("ball_state")
    )


def _find_nearest_opponents(
    runs_with_team: DataFrame, start_frames: DataFrame
) -> DataFrame:
    player_positions = start_frames.filter(is_player()).withColumnsRenamed(
        {"player_id": "opponent_id", "team_id": "opponent_team_id"}
    )
    candidate = struct(
        _distance_from_runner("start").alias("opponent_distance_m"), "opponent_id"
    )
    return (
        runs_with_team.join(
            player_positions.drop("ball_owning_team_id"), ["game_id", "start_frame_id"]
        )
        .filter(col("opponent_team_id") != col("team_id"))
        .groupBy(*RUN_KEY)
        .agg(F.min(candidate).alias("nearest"))
    )


def _distance_from_runner(endpoint: str) -> Column:
    """Return the Euclidean distance from the run's start or end position to (``x``, ``y``)."""
    dx, dy = (
        col(axis).cast("double") - col(f"{endpoint}_{axis}").cast("double")
        for axis in "xy"
    )
    return sqrt(dx * dx + dy * dy)
