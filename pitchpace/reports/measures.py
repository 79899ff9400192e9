"""Aggregate expressions shared across reports, keyed by output column name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from pitchpace.config import SLIDER_DEFAULT
from pitchpace.functions.sql import sql_columns

# Aggregations over run-level rows.
_RUN_MEASURES = {
    "n_runs": "count(*)",
    "total_runs": "count(*)",
    "n_games": "count(DISTINCT game_id)",
    "n_players": "count(DISTINCT player_id)",
    "total_distance_m": "sum(distance_m)",
    "avg_distance_m": "avg(distance_m)",
    "avg_duration_sec": "avg(duration_sec)",
    "avg_peak_speed_kmh": "avg(peak_speed_kmh)",
    "max_peak_speed_kmh": "max(peak_speed_kmh)",
    "avg_intensity_pct": "100 * avg(pct_of_vmax)",
}

# Unweighted means across players: output column -> source column in the player summary.
_PLAYER_MEANS = {
    "avg_vmax_kmh": "vmax_kmh",
    "avg_threshold_kmh": "threshold_kmh",
    "avg_distance_per_game_m": "distance_per_game_m",
    "avg_intensity_pct": "mean_pct_of_vmax_pct",
    "avg_peak_speed_kmh": "tournament_peak_speed_kmh",
}

TEAM_COLUMNS = ["team_name", "team_short"]


def run_measures(*names: str) -> list[Column]:
    return sql_columns(**{name: _RUN_MEASURES[name] for name in names})


def player_means(*names: str) -> list[Column]:
    return sql_columns(**{name: f"avg({_PLAYER_MEANS[name]})" for name in names})


def count_players_in_category(category: str) -> Column:
    """Count the players in ``category`` (gained, lost or unchanged)."""
    return count_if(col("category") == category)


def filter_runs_by_threshold(
    runs: DataFrame, threshold_pct: float = SLIDER_DEFAULT, game_id: str | None = None
) -> DataFrame:
    """Filter to runs that peak at ``threshold_pct`` of top speed or more, optionally for one game.

    Runs are not re-segmented, so a threshold below the one used to detect them adds no runs.
    """
    filtered_runs = runs.filter(col("pct_of_vmax") >= threshold_pct)
    return (
        filtered_runs
        if game_id is None
        else filtered_runs.filter(col("game_id") == game_id)
    )
