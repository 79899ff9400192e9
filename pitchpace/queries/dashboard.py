"""Queries for the dashboard charts, each evaluated for all saved filter settings at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchpace.queries.inputs import Inputs


def qualifying_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold runs that meet each setting's threshold, flagging those that match its filters."""
    with Inputs(spark, data_dir).dashboard() as dashboard:
        return dashboard.qualifying_runs.select(
            "filter_id",
            "player_id",
            "game_id",
            "period_id",
            "run_id",
            "team_short",
            "position_group",
            "is_selected",
            "pct_of_vmax",
            "peak_speed_kmh",
            "duration_sec",
            "distance_m",
            "start_x",
            "start_y",
        )


def dynamic_player_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players for each setting, with run counts recomputed."""
    with Inputs(spark, data_dir).dashboard() as dashboard:
        return dashboard.players


def dynamic_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each setting's players by the difference in run count between the run definitions."""
    with Inputs(spark, data_dir).dashboard() as dashboard:
        return dashboard.ranked_comparison()


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for each setting."""
    with Inputs(spark, data_dir).dashboard() as dashboard:
        return dashboard.kpis()


def player_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ranked player table for each setting."""
    with Inputs(spark, data_dir).dashboard() as dashboard:
        return dashboard.player_table()


def player_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a player card for every named player selected by each setting."""
    with Inputs(spark, data_dir).dashboard() as dashboard:
        return dashboard.player_cards()


def dynamic_top_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 players by runs per game for each setting."""
    with Inputs(spark, data_dir).dashboard() as dashboard:
        return dashboard.top_players()


def speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for plotting top speed against running volume and threshold."""
    with Inputs(spark, data_dir).dashboard() as dashboard:
        return dashboard.speed_profile()


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered options for the team and player filters."""
    with Inputs(spark, data_dir).dashboard() as dashboard:
        return dashboard.filter_options()


def team_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running profile per setting and team."""
    with Inputs(spark, data_dir).dashboard() as dashboard:
        return dashboard.team_profile()


def top_teams_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 16 teams by high-speed distance per player per game for each setting."""
    with Inputs(spark, data_dir).dashboard() as dashboard:
        return dashboard.top_teams_by_distance()


def position_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running profile per setting and position group."""
    with Inputs(spark, data_dir).dashboard() as dashboard:
        return dashboard.position_profile()


def position_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five running metrics, normalized to 0-100 across position groups."""
    with Inputs(spark, data_dir).dashboard() as dashboard:
        return dashboard.position_radar()


def run_delta_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of per-player run count deltas."""
    with Inputs(spark, data_dir).dashboard() as dashboard:
        return dashboard.run_delta_histogram()


def dynamic_team_outperformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much each team's selected players outperform the flat threshold."""
    with Inputs(spark, data_dir).dashboard() as dashboard:
        return dashboard.team_outperformance()


def zone_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a nine-zone heatmap of run start locations for each setting."""
    with Inputs(spark, data_dir).dashboard() as dashboard:
        return dashboard.zone_grid()


def phase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare running metrics between the group stage and the knockout phase."""
    with Inputs(spark, data_dir).dashboard() as dashboard:
        return dashboard.phase_summary()


def phase_position_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs per match by position group and tournament phase."""
    with Inputs(spark, data_dir).dashboard() as dashboard:
        return dashboard.phase_position_breakdown()
