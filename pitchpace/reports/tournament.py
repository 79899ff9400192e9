"""Tournament-wide reports on the stored player tables: leaderboards, positions and teams.

Dashboard settings do not apply. Players with a null team or position form a separate group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, desc, explode, lit

from pitchpace.config import SLIDER_PERCENTS, TOURNAMENT
from pitchpace.functions.labels import GAINED, LOST
from pitchpace.functions.numbers import percentage
from pitchpace.operators.ranking import RANK_COLUMN, top_n
from pitchpace.operators.top_speed import select_trusted_top_speeds
from pitchpace.reports.measures import (
    TEAM_COLUMNS,
    player_means,
    count_players_in_category,
)


def fastest_players(top_speeds: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` players with the highest trusted top speed."""
    columns = ["vmax_kmh", "frame_count", "speed_threshold_kmh"]
    return _top_n_players(
        select_trusted_top_speeds(top_speeds), [desc("vmax_kmh")], n, columns
    )


def top_players(
    summary: DataFrame, n: int = 20, by: str = "runs_per_game"
) -> DataFrame:
    """Return the top ``n`` players, ranked by the summary column ``by``."""
    columns = [
        "player_name",
        "team_name",
        "position_code",
        "jersey_number",
        "vmax_kmh",
        "threshold_kmh",
        "games_appeared",
        "total_runs",
        "runs_per_game",
        "distance_per_game_m",
        "mean_pct_of_vmax_pct",
        "tournament_peak_speed_kmh",
    ]
    return _top_n_players(summary, [desc(by)], n, columns)


def most_affected_players(comparison: DataFrame, n: int = 30) -> DataFrame:
    """Return the players whose run counts differ most between the two threshold definitions."""
    columns = [
        "player_name",
        "team_name",
        "position_code",
        "vmax_kmh",
        "threshold_kmh",
        "runs_absolute",
        "runs_relative",
        "run_delta",
        "pct_change",
        "category",
    ]
    return _top_n_players(comparison, [F.abs("run_delta").desc()], n, columns)


def fewest_absolute_runs(absolute_counts: DataFrame, n: int = 10) -> DataFrame:
    """Return the players with the fewest absolute-threshold runs, among those with at least one."""
    columns = ["runs_absolute", "n_games_absolute"]
    return _top_n_players(absolute_counts, [asc("runs_absolute")], n, columns)


def squad_list(players: DataFrame, n: int = 20) -> DataFrame:
    """Return the first ``n`` rows of the player lookup, ordered by team and position."""
    columns = [
        "player_name",
        *TEAM_COLUMNS,
        "position_code",
        "jersey_number",
        "is_starter",
    ]
    return _top_n_players(players, [asc("team_name"), asc("position_code")], n, columns)


def category_counts(comparison: DataFrame) -> DataFrame:
    """Count players who gain runs, lose runs or are unchanged under their personal threshold."""
    return (
        comparison.groupBy("category")
        .agg(count("*").alias("n_players"))
        .orderBy("category")
    )


def position_report(summary: DataFrame) -> DataFrame:
    """Average player metrics by detailed position code, ordered by runs per game descending."""
    positions = summary.groupBy("position_code").agg(
        avg("runs_per_game").alias("avg_runs_per_game"),
        *player_means(
            "avg_vmax_kmh",
            "avg_threshold_kmh",
            "avg_distance_per_game_m",
            "avg_intensity_pct",
        ),
        count("*").alias("n_players"),
    )
    return positions.orderBy(desc("avg_runs_per_game"), "position_code")


def team_report(summary: DataFrame) -> DataFrame:
    """Compute player averages and total runs by team, highest average runs per game first."""
    teams = summary.groupBy(*TEAM_COLUMNS).agg(
        avg("runs_per_game").alias("avg_runs_per_game_per_player"),
        F.sum("total_runs").alias("total_team_runs"),
        *player_means("avg_vmax_kmh", "avg_distance_per_game_m", "avg_peak_speed_kmh"),
        count("*").alias("n_players_tracked"),
    )
    return teams.orderBy(desc("avg_runs_per_game_per_player"), *TEAM_COLUMNS)


def team_outperformance(comparison: DataFrame) -> DataFrame:
    """Rank teams by how much the absolute threshold undercounts their runs, as a percentage."""
    teams = comparison.groupBy(*TEAM_COLUMNS).agg(
        F.sum("runs_relative").alias("total_runs_relative"),
        F.sum("runs_absolute").alias("total_runs_absolute"),
        F.sum("run_delta").alias("total_run_delta"),
        percentage(F.sum("run_delta"), F.sum("runs_absolute")).alias(
            "pct_outperformance"
        ),
        count_players_in_category(GAINED).alias("players_who_gained"),
        count_players_in_category(LOST).alias("players_who_lost"),
        count("*").alias("n_players"),
    )
    return teams.orderBy(desc("pct_outperformance"), *TEAM_COLUMNS)


def threshold_vs_standard(
    players: DataFrame,
    percents: Sequence[int] = SLIDER_PERCENTS,
    standard_kmh: float = TOURNAMENT.absolute_threshold_kmh,
) -> DataFrame:
    """Compare each player's threshold at every slider position with the absolute threshold."""
    percent = col("threshold_percent")
    threshold = col("vmax_kmh") * percent / 100
    return players.withColumn("threshold_percent", explode(lit(list(percents)))).select(
        percent,
        "player_id",
        "vmax_kmh",
        threshold.alias("threshold_at_pct"),
        (threshold <= standard_kmh).alias("at_or_below_standard"),
        (threshold - standard_kmh).alias("new_threshold_vs_20"),
        (standard_kmh * 100 / percent).alias("break_even_vmax_kmh"),
    )


def _top_n_players(
    players: DataFrame, order: list[Column], n: int, columns: list[str]
) -> DataFrame:
    return top_n(players, [*order, "player_id"], n).select(
        RANK_COLUMN, "player_id", *columns
    )
