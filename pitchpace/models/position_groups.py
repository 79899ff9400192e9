"""Predict a player's position group from location and movement features.

The model is Gaussian naive Bayes. Its sufficient statistics (count, sum and sum of squares per
group and feature) come from one aggregation, and subtracting a player's contribution gives exactly
the model trained without them. Prediction and evaluation are leave-one-out for labelled players.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from pitchpace.config import TOURNAMENT, MetricConfig
from pitchpace.functions.labels import UNKNOWN_GROUP
from pitchpace.models.features import standardise
from pitchpace.operators.dimensions import distinct_matches, position_groups
from pitchpace.operators.joins import join_dimension
from pitchpace.scratch import materialize

FEATURES = ["depth_m", "depth_in_team_m", "from_halfway_m", "width_m", "mean_speed_kmh"]


def movement_features(speeds: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` per player. Both depths are null if the home/away side is never known.

    Depth is x in the player's direction of attack. It is also computed relative to the team mean in
    the same game, to control for the whole team playing deep or high up the pitch.
    """
    x, y = col("x"), col("y")
    player_games = materialize(
        speeds.groupBy("player_id", "game_id", "team_id").agg(
            count("*").alias("n_frames"),
            count("speed_kmh").alias("n_speeds"),
            avg(x).alias("mean_x"),
            avg(F.abs(x)).alias("from_halfway_m"),
            avg(F.abs(y)).alias("width_m"),
            avg("speed_kmh").alias("mean_speed_kmh"),
        )
    )
    team_key = ["game_id", "team_id"]
    teams = player_games.groupBy(*team_key).agg(
        _frame_weighted_mean("mean_x").alias("team_x")
    )
    sides = distinct_matches(matches.select("game_id", "home_team_id", "away_team_id"))
    team = col("team_id")
    direction = when(team == col("home_team_id"), 1).when(
        team == col("away_team_id"), -1
    )
    depths = {
        "depth_m": direction * col("mean_x"),
        "depth_in_team_m": direction * (col("mean_x") - col("team_x")),
    }
    return (
        join_dimension(
            join_dimension(player_games, teams, team_key), sides, ["game_id"]
        )
        .withColumns(depths)
        .groupBy("player_id")
        .agg(
            F.sum("n_speeds").alias("n_speeds"),
            *[_frame_weighted_mean(name).alias(name) for name in FEATURES],
        )
    )


def predict_position_groups(
    speeds: DataFrame,
    rosters: DataFrame,
    matches: DataFrame,
    config: MetricConfig = TOURNAMENT,
) -> DataFrame:
    """Return the roster group, ``predicted_group`` and ``confidence`` per well-tracked player."""
    roster_groups = position_groups(rosters).select("player_id", "position_group")
    players = (
        movement_features(speeds, matches)
        .filter(col("n_speeds") >= config.min_vmax_frames)
        .join(roster_groups, "player_id", "left")
        .fillna(UNKNOWN_GROUP, "position_group")
    )
    return classify(standardise(materialize(players), FEATURES))


def classify(players: DataFrame) -> DataFrame:
    """Predict each player's group from standardised ``FEATURES`` and the other players' labels."""
    labelled = players.filter(col("position_group") != UNKNOWN_GROUP)
    totals = [
        struct(
            count(name).alias("n"),
            zeroifnull(F.sum(name)).alias("total"),
            zeroifnull(F.sum(col(name) * col(name))).alias("squares"),
        ).alias(name)
        for name in FEATURES
    ]
    model = (
        labelled.groupBy("position_group").agg(count("*").alias("n"), *totals).collect()
    )

    scores = array(*[_log_posterior(group) for group in sorted(model)])
    scored = players.withColumn(
        "scores", scores.cast("array<struct<score:double,name:string>>")
    )
    candidates = F.filter("scores", lambda x: x["score"].isNotNull())
    best = array_max(candidates)
    normaliser = aggregate(
        candidates, lit(0.0), lambda acc, x: acc + exp(x["score"] - best["score"])
    )
    return scored.select(
        "player_id",
        "position_group",
        best["name"].alias("predicted_group"),
        F.round(zeroifnull(try_divide(lit(1.0), normaliser)), 6).alias("confidence"),
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy on labelled players and the majority-class baseline."""
    is_correct = col("predicted_group") == col("position_group")
    group_counts = (
        predictions.filter(col("position_group") != UNKNOWN_GROUP)
        .groupBy("position_group")
        .agg(count("*").alias("n"), count_if(is_correct).alias("n_right"))
    )
    return group_counts.agg(
        zeroifnull(F.sum("n")).alias("labelled_players"),
        (F.sum("n_right") / F.sum("n")).alias("accuracy"),
        (F.max("n") / F.sum("n")).alias("largest_group_share"),
    )


def _frame_weighted_mean(name: str) -> Column:
    weight = when(col(name).isNotNull(), col("n_frames"))
    return F.sum(col(name) * weight) / F.sum(weight)


def _log_posterior(group: Row) -> Column:
    """Compute the row's unnormalised log posterior for ``group``; null with no other members."""
    is_member = (col("position_group") == group.position_group).cast("int")
    score = log(group.n - is_member)
    for name in FEATURES:
        value, totals = col(name), group[name]
        # One pseudo-observation with mean 0 and variance 1 prevents overconfidence in small groups.
        n = totals.n - is_member + 1
        mean = (totals.total - is_member * value) / n
        variance = (totals.squares - is_member * value * value + 1) / n - mean * mean
        log_likelihood = -(log(variance) + F.pow(value - mean, 2) / variance) / 2
        score += when(value.isNotNull(), log_likelihood).otherwise(0.0)
    return struct(score.alias("score"), lit(group.position_group).alias("name"))
