"""Tournament-level queries: lookups, leaderboards, and team, position, zone and match reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchpace.config import TOURNAMENT
from pitchpace.operators import dimensions
from pitchpace.operators.runs import absolute_run_counts
from pitchpace.operators.speed import player_motion
from pitchpace.operators.summaries import published_top_speeds
from pitchpace.plans.analysis import measure
from pitchpace.queries.inputs import Inputs
from pitchpace.reports import matches, tournament, zones
from pitchpace.reports.measures import filter_runs_by_threshold


def team_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team, built from the home and away teams of all matches."""
    return dimensions.team_lookup(Inputs(spark, data_dir).matches)


def player_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rostered player, with name, team, shirt number and position."""
    inputs = Inputs(spark, data_dir)
    return dimensions.player_lookup(inputs.rosters, inputs.matches)


def position_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each rostered player's position code to its position group."""
    return dimensions.position_groups(Inputs(spark, data_dir).rosters)


def squad_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 players, ordered by team and position."""
    return tournament.squad_list(player_lookup(spark, data_dir))


def match_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all matches by date, with their phase and selector label."""
    return matches.match_list(Inputs(spark, data_dir).matches)


def fastest_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 players with the highest top speed, excluding low-confidence estimates."""
    with measure(Inputs(spark, data_dir).frames, TOURNAMENT) as measurements:
        return tournament.fastest_players(measurements.top_speeds)


def threshold_vs_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's threshold at every slider value with the absolute 20 km/h threshold."""
    with measure(Inputs(spark, data_dir).frames, TOURNAMENT) as measurements:
        return tournament.threshold_vs_standard(
            published_top_speeds(measurements.top_speeds)
        )


def fewest_absolute_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 players with the fewest runs at 20 km/h or more."""
    run_counts = absolute_run_counts(player_motion(Inputs(spark, data_dir).frames))
    return tournament.fewest_absolute_runs(run_counts)


def top_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 players with the most runs per game."""
    with Inputs(spark, data_dir).gold() as gold:
        return tournament.top_players(gold.player_summary)


def most_affected_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 players whose relative and absolute run counts differ most."""
    with Inputs(spark, data_dir).gold() as gold:
        return tournament.most_affected_players(gold.comparison)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the players who gain runs, lose runs or are unchanged under a relative threshold."""
    with Inputs(spark, data_dir).gold() as gold:
        return tournament.category_counts(gold.comparison)


def position_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare positions by runs per game."""
    with Inputs(spark, data_dir).gold() as gold:
        return tournament.position_report(gold.player_summary)


def team_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare teams by runs per player per game."""
    with Inputs(spark, data_dir).gold() as gold:
        return tournament.team_report(gold.player_summary)


def team_outperformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare teams by how much the absolute threshold undercounts their runs."""
    with Inputs(spark, data_dir).gold() as gold:
        return tournament.team_outperformance(gold.comparison)


def zone_position_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate run volume and intensity by position and starting pitch third."""
    with Inputs(spark, data_dir).gold() as gold:
        return zones.zone_position_report(gold.runs)


def thirds_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate run counts and metrics by starting pitch third."""
    with Inputs(spark, data_dir).gold() as gold:
        return zones.thirds_summary(gold.runs)


def thirds_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs by pitch third and position group."""
    with Inputs(spark, data_dir).gold() as gold:
        return zones.thirds_by_position(gold.runs)


def player_zone_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 30-zone heat map of run starts for each player."""
    with Inputs(spark, data_dir).gold() as gold:
        return zones.player_zone_grid(filter_runs_by_threshold(gold.runs))


def player_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three zones in which each player most often starts a run."""
    return zones.player_top_zones(player_zone_grid(spark, data_dir))


def match_zone_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 9-zone heat map of run starts for each match."""
    with Inputs(spark, data_dir).gold() as gold:
        return zones.match_zone_grid(filter_runs_by_threshold(gold.runs))


def match_team_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate run metrics by match and team."""
    with Inputs(spark, data_dir).gold() as gold:
        return matches.match_team_comparison(filter_runs_by_threshold(gold.runs))


def match_position_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate run metrics by match and position group."""
    with Inputs(spark, data_dir).gold() as gold:
        return matches.match_position_breakdown(filter_runs_by_threshold(gold.runs))


def match_top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by run count within each match."""
    with Inputs(spark, data_dir).gold() as gold:
        return matches.match_top_performers(filter_runs_by_threshold(gold.runs))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate run volume and intensity by tournament week."""
    with Inputs(spark, data_dir).gold() as gold:
        return matches.weekly_trend(filter_runs_by_threshold(gold.runs))
