"""Alternative top speed estimators, and speed distributions by team and position group."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    when,
)

from pitchpace.concurrency import run_concurrently
from pitchpace.config import TOURNAMENT, MetricConfig
from pitchpace.functions.labels import UNKNOWN_GROUP
from pitchpace.operators.joins import join_onto_frames
from pitchpace.operators.quantiles import speeds_at_per_milles
from pitchpace.operators.ranking import RANK_COLUMN, top_n, with_list_rank
from pitchpace.scratch import materialize


def compare_top_k_estimates(
    speeds: DataFrame, k_values: Sequence[int] = (5, 10, 25)
) -> DataFrame:
    """Average each player's k highest speeds, then summarise across players for each k.

    Players with fewer than k speeds are excluded for that k.
    """
    valid_speeds = speeds.select("player_id", "speed_kmh").dropna()
    estimates = (
        top_n(valid_speeds, [desc("speed_kmh")], max(k_values), by=["player_id"])
        .withColumn("k", explode(lit(list(k_values))))
        .filter(col(RANK_COLUMN) <= col("k"))
        .groupBy("player_id", "k")
        .agg(avg("speed_kmh").alias("estimate"), count("*").alias("n_speeds"))
        .filter(col("n_speeds") == col("k"))
    )
    aggregates = [
        avg("estimate").alias("avg_kmh"),
        F.max("middle").alias("median_kmh"),
        F.min("estimate").alias("min_kmh"),
        F.max("estimate").alias("max_kmh"),
    ]
    return _aggregate_across_players(estimates, "k", k_values, aggregates)


def compare_percentile_estimates(
    speeds: DataFrame,
    per_milles: Sequence[int] = (995, 999, 1000),
    config: MetricConfig = TOURNAMENT,
) -> DataFrame:
    """Summarise top speed estimates at each percentile for players with enough tracked frames."""
    estimates = (
        speeds_at_per_milles(speeds, ["player_id"], per_milles)
        .filter(col("frame_count") >= config.min_vmax_frames)
        .withColumn("estimate", col("speed_kmh").cast("double"))
    )
    estimate = col("estimate")
    aggregates = [
        avg(estimate).alias("avg_vmax_kmh"),
        F.max("middle").alias("median_vmax_kmh"),
        count_if(estimate < config.absolute_threshold_kmh).alias("players_below_20"),
        count_if(estimate >= config.speed_cap_kmh).alias("players_at_cap"),
    ]
    summary = _aggregate_across_players(estimates, "per_mille", per_milles, aggregates)
    return summary.fillna(0, ["players_below_20", "players_at_cap"])


def compute_speed_quantiles(
    speeds: DataFrame,
    position_groups: DataFrame,
    per_milles: Sequence[int] = (500, 900, 990, 999),
) -> DataFrame:
    """Compute exact speed quantiles for each team and each group in ``position_groups``.

    An approximate quantile sketch would save a pass, but every task would send its sketch to the
    single task that merges a position group.
    """
    position_lookup = materialize(position_groups.select("player_id", "position_group"))
    speeds_with_group = join_onto_frames(speeds, position_lookup, ["player_id"], "left")

    def compute_group_quantiles(
        group_kind: str, frames: DataFrame, group_value: Column
    ) -> DataFrame:
        keyed_frames = frames.withColumn("group_value", group_value).dropna(
            subset="group_value"
        )
        quantiles = speeds_at_per_milles(keyed_frames, ["group_value"], per_milles)
        return quantiles.select(lit(group_kind).alias("group_kind"), *quantiles.columns)

    position_group = coalesce("position_group", lit(UNKNOWN_GROUP))
    team_quantiles, position_quantiles = run_concurrently(
        speeds.sparkSession,
        [
            partial(compute_group_quantiles, "team", speeds, col("team_id")),
            partial(
                compute_group_quantiles, "position", speeds_with_group, position_group
            ),
        ],
    )
    return team_quantiles.unionByName(position_quantiles)


def _aggregate_across_players(
    estimates: DataFrame,
    variant_key: str,
    variant_values: Sequence[int],
    aggregates: list[Column],
) -> DataFrame:
    """Aggregate ``estimate`` to one row per variant, including variants with no players.

    ``aggregates`` may reference the ``middle`` column, which is null except at the lower median.
    """
    ranked_estimates = with_list_rank(
        estimates.select(variant_key, "player_id", "estimate"),
        ["estimate", "player_id"],
        by=[variant_key],
    )
    player_counts = ranked_estimates.groupBy(variant_key).agg(
        count("*").alias("n_players")
    )
    lower_median = when(col(RANK_COLUMN) == ceil(col("n_players") / 2), col("estimate"))
    estimates_with_median = ranked_estimates.join(
        player_counts, variant_key
    ).withColumn("middle", lower_median)
    variants = estimates.sparkSession.range(1).select(
        explode(lit(list(variant_values))).alias(variant_key)
    )
    summary = estimates_with_median.groupBy(variant_key, "n_players").agg(*aggregates)
    return variants.join(summary, variant_key, "left").fillna(0, "n_players")
