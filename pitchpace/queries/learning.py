"""Queries that fit small ML models to frame-level or player-level data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from pitchpace.config import TOURNAMENT
from pitchpace.models.position_groups import held_out_accuracy, predict_position_groups
from pitchpace.models.running_profiles import cluster_players
from pitchpace.models.sparse_top_speed import estimate_top_speeds
from pitchpace.models.speed_bands import fit_speed_bands
from pitchpace.operators.dimensions import position_groups
from pitchpace.operators.speed import player_motion, player_speeds
from pitchpace.plans.analysis import measure
from pitchpace.queries.inputs import Inputs
from pitchpace.scratch import materialize

logger = logging.getLogger(__name__)


def speed_band_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five speed bands to the tracking frames."""
    return fit_speed_bands(player_motion(Inputs(spark, data_dir).frames))


def player_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into four running profiles."""
    with Inputs(spark, data_dir).gold() as gold:
        summary = gold.player_summary
    return cluster_players(summary)


def position_group_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict position groups for players with enough data, training on other players' movement."""
    predictions = _predict_groups(Inputs(spark, data_dir))
    logger.info(
        "held-out accuracy: %s", held_out_accuracy(predictions).first().asDict()
    )
    return predictions


def position_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accuracy of position group predictions on held-out players."""
    return held_out_accuracy(_predict_groups(Inputs(spark, data_dir)))


def sparse_player_vmax_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top speed and resulting runs for each player with sparse tracking data."""
    inputs = Inputs(spark, data_dir)
    with measure(inputs.frames, TOURNAMENT) as measurements:
        player_positions = position_groups(inputs.rosters)
        return materialize(
            estimate_top_speeds(
                measurements.speeds, measurements.top_speeds, player_positions
            )
        )


def _predict_groups(inputs: Inputs) -> DataFrame:
    return predict_position_groups(
        player_speeds(inputs.frames), inputs.rosters, inputs.matches
    )
