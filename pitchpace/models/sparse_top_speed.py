"""Estimate top speeds for players with too little tracking data to measure one.

Frames of well-tracked players are split into short segments, comparable to a substitute's data. A
linear regression is trained to predict true top speed from a segment and the position group, then
applied to all available data for each sparsely tracked player. It is evaluated on held-out players
against two baselines: the mean top speed of the player's position group (the primary baseline) and
the observed peak speed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from pitchpace.config import TOURNAMENT, MetricConfig
from pitchpace.functions.labels import POSITION_GROUPS, UNKNOWN_GROUP
from pitchpace.functions.numbers import clip_upper, round_half_away
from pitchpace.operators.blocks import BLOCK_KEY, with_block
from pitchpace.operators.joins import join_dimension
from pitchpace.operators.runs import relative_runs
from pitchpace.operators.top_speed import personal_threshold, tag_relative_frames
from pitchpace.scratch import materialize

# A segment is up to 128 frames, about five seconds.
SEGMENT_BITS = 7
# One in this many well-tracked players is held out for evaluation.
FOLDS = 5
RIDGE_PENALTY = 0.05

_GROUP_FLAGS = {f"is_{group.lower()}": group for group in POSITION_GROUPS}
_FEATURES = ["observed_peak_kmh", "mean_kmh", "log_frames", *_GROUP_FLAGS]


class HeldOutError(NamedTuple):
    """Mean absolute errors in km/h; None if there were too few players to hold any out."""

    model_kmh: float | None
    group_mean_kmh: float | None
    observed_peak_kmh: float | None


def estimate_top_speeds(
    speeds: DataFrame,
    top_speeds: DataFrame,
    groups: DataFrame,
    config: MetricConfig = TOURNAMENT,
) -> DataFrame:
    """Estimate the top speed, speed threshold and run totals for each low-confidence player.

    The estimate is never below the observed peak, and falls back to it if there is no training
    data. Capped speeds are tracking artefacts and are excluded from both features and labels.
    """
    players = top_speeds.join(
        groups.select("player_id", "position_group"), "player_id", "left"
    )
    players = players.fillna(UNKNOWN_GROUP, "position_group")
    segments = materialize(_aggregate_segments(speeds, config))

    has_valid_label = ~col("low_confidence") & (col("vmax_kmh") < config.speed_cap_kmh)
    labelled = join_dimension(
        segments, players.filter(has_valid_label), ["player_id"], "inner"
    )
    examples = materialize(_with_features(labelled))
    error = held_out_error(examples)

    player_totals = segments.groupBy("player_id").agg(
        F.sum("n_speeds").alias("n_speeds"),
        F.sum("speed_sum").alias("speed_sum"),
        F.max("observed_peak_kmh").alias("observed_peak_kmh"),
    )
    sparse_players = players.filter("low_confidence").join(
        player_totals, "player_id", "left"
    )
    estimate = round_half_away(
        clip_upper(_fit_model(examples), config.speed_cap_kmh), 2
    )
    estimates = materialize(
        _with_features(sparse_players).select(
            "player_id",
            "position_group",
            "frame_count",
            "observed_peak_kmh",
            estimate.alias("estimated_vmax_kmh"),
            personal_threshold(estimate, config).alias("speed_threshold_kmh"),
        )
    )
    error_cols = {
        "held_out_error_kmh": lit(error.model_kmh).cast("double"),
        "group_mean_error_kmh": lit(error.group_mean_kmh).cast("double"),
        "observed_peak_error_kmh": lit(error.observed_peak_kmh).cast("double"),
    }
    runs = _estimate_run_totals(estimates, speeds, config)
    with_runs = estimates.join(runs, "player_id", "left").fillna(
        0, ["n_runs", "total_distance_m"]
    )
    return with_runs.withColumns(error_cols)


def held_out_error(examples: DataFrame) -> HeldOutError:
    """Hold out one fold of players, fit on the rest, and evaluate the model and baselines."""
    is_held_out = pmod(xxhash64("player_id"), lit(FOLDS)) == 0
    training = examples.filter(~is_held_out)
    predictions = [
        _fit_model(training),
        _group_mean(training),
        col("observed_peak_kmh"),
    ]
    errors = [F.round(avg(F.abs(pred - col("vmax_kmh"))), 2) for pred in predictions]
    return HeldOutError(*examples.filter(is_held_out).agg(*errors).first())


def _aggregate_segments(speeds: DataFrame, config: MetricConfig) -> DataFrame:
    return (
        with_block(speeds)
        .filter(col("speed_kmh") < config.speed_cap_kmh)
        .groupBy(*BLOCK_KEY, shiftright("frame_id", SEGMENT_BITS))
        .agg(
            count("*").alias("n_speeds"),
            F.sum("speed_kmh").alias("speed_sum"),
            F.max("speed_kmh").alias("observed_peak_kmh"),
        )
        .select("player_id", "n_speeds", "speed_sum", "observed_peak_kmh")
    )


def _with_features(segments: DataFrame) -> DataFrame:
    group = col("position_group")
    flags = {
        flag: (group == name).cast("double") for flag, name in _GROUP_FLAGS.items()
    }
    mean = col("speed_sum") / col("n_speeds")
    return segments.withColumns(
        {"mean_kmh": mean, "log_frames": log("n_speeds"), **flags}
    )


def _fit_model(examples: DataFrame) -> Column:
    """Fit the regression and return its prediction as a column expression over the features."""
    peak = col("observed_peak_kmh")
    mean_vmax = examples.agg(avg("vmax_kmh")).first()[0]
    if mean_vmax is None:
        return peak.cast("double")
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        examples
    )
    regression = LinearRegression(
        labelCol="vmax_kmh", regParam=RIDGE_PENALTY, solver="normal"
    )
    model = regression.fit(vectors)
    weights = zip(_FEATURES, model.coefficients.toArray().tolist(), strict=True)
    predicted = sum(
        (col(name) * weight for name, weight in weights), lit(model.intercept)
    )
    return greatest(coalesce(predicted, lit(mean_vmax)), peak)


def _group_mean(examples: DataFrame) -> Column:
    """Return the mean top speed of the row's position group, falling back to the overall mean."""
    means = dict(examples.rollup("position_group").agg(avg("vmax_kmh")).collect())
    overall_mean = lit(means.pop(None, None)).cast("double")
    group_means = [
        when(col("position_group") == group, mean) for group, mean in means.items()
    ]
    return coalesce(*group_means, overall_mean)


def _estimate_run_totals(
    estimates: DataFrame, speeds: DataFrame, config: MetricConfig
) -> DataFrame:
    top_speeds = estimates.withColumns(
        {
            "vmax_kmh": col("estimated_vmax_kmh").cast("float"),
            "low_confidence": lit(False),
        }
    )
    return (
        relative_runs(tag_relative_frames(speeds, top_speeds), config)
        .groupBy("player_id")
        .agg(count("*").alias("n_runs"), F.sum("distance_m").alias("total_distance_m"))
    )
