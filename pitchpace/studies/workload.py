"""Per-player high-speed load over time, for planning training and rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, regexp_substr, unix_date

from pitchpace.config import TOURNAMENT, MetricConfig
from pitchpace.operators.blocks import SERIES_KEY
from pitchpace.operators.dimensions import distinct_matches
from pitchpace.operators.joins import join_dimension

SECONDS_PER_MATCH = 90 * 60


def compute_player_workload(
    silver: DataFrame,
    runs: DataFrame,
    matches: DataFrame,
    config: MetricConfig = TOURNAMENT,
    window_days: Sequence[int] = (7, 28),
) -> DataFrame:
    """Compute workload for each player and game with a non-null speed, even if it has no runs.

    Each ``run_distance_<n>d_m`` is a rolling n-day sum that includes the whole match day, and
    ``rest_days`` counts the days since the player's previous match day. Games without a valid date
    have nulls in these columns and do not contribute to those of other games.
    """
    tracked_time = (
        silver.filter(col("speed_kmh").isNotNull())
        .groupBy(*SERIES_KEY, "low_confidence")
        .agg((count("*") / config.frame_rate_hz).alias("tracked_sec"))
    )
    run_totals = runs.groupBy(*SERIES_KEY).agg(
        count("*").alias("n_runs"), F.sum("distance_m").alias("run_distance_m")
    )
    match_days = distinct_matches(matches.select("game_id", _parse_match_day()))
    loads = tracked_time.join(run_totals, SERIES_KEY, "left").fillna(
        0, ["n_runs", "run_distance_m"]
    )
    loads = join_dimension(loads, match_days, ["game_id"])
    rolling_loads = _compute_rolling_loads(loads, window_days)
    return join_dimension(loads, rolling_loads, ["player_id", "match_day"]).select(
        *SERIES_KEY,
        "low_confidence",
        "tracked_sec",
        "n_runs",
        "run_distance_m",
        (col("n_runs") * SECONDS_PER_MATCH / col("tracked_sec")).alias(
            "runs_per_90_min"
        ),
        *rolling_loads.drop("player_id").columns,
    )


def _compute_rolling_loads(loads: DataFrame, window_days: Sequence[int]) -> DataFrame:
    """Compute rolling loads from daily totals, so each window has at most one row per date."""
    player_window = Window.partitionBy("player_id").orderBy("day")
    rolling_distances = [
        F.sum("metres")
        .over(player_window.rangeBetween(1 - days, 0))
        .alias(f"run_distance_{days}d_m")
        for days in window_days
    ]
    rest_days = (col("day") - lag("day").over(player_window)).alias("rest_days")
    return (
        loads.dropna(subset="match_day")
        .groupBy("player_id", "match_day")
        .agg(F.sum("run_distance_m").alias("metres"))
        .withColumn("day", unix_date("match_day"))
        .select("player_id", "match_day", *rolling_distances, rest_days)
    )


def _parse_match_day() -> Column:
    date_string = regexp_substr("match_date", lit(r"^(?!0000)\d{4}-\d{2}-\d{2}"))
    return date_string.try_cast("date").alias("match_day")
