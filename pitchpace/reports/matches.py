"""Reports by match, week and tournament phase. Match reports cover all matches in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    desc,
    lit,
    substring,
    upper,
)

from pitchpace.operators.dimensions import (
    distinct_matches,
    with_match_round,
    with_position_group,
)
from pitchpace.operators.ranking import RANK_COLUMN, with_list_rank
from pitchpace.reports.measures import run_measures


def match_list(matches: DataFrame) -> DataFrame:
    """List all matches by date, with their phase and the label shown in the match selector."""
    label = concat(
        "home_team_short",
        lit(" vs "),
        "away_team_short",
        lit("  ·  W"),
        col("match_week").cast("string"),
        lit("  ("),
        upper(substring("match_round", 1, 2)),
        lit(")"),
    )
    display_df = with_match_round(distinct_matches(matches)).select(
        "game_id",
        "match_date",
        substring("match_date", 1, 10).alias("match_day"),
        "match_week",
        "match_round",
        label.alias("match_label"),
        "home_team_name",
        "away_team_name",
        "stadium_name",
    )
    ranked = with_list_rank(display_df, [asc_nulls_last("match_date"), "game_id"])
    return ranked.select(
        "game_id", RANK_COLUMN, *display_df.drop("game_id", "match_date").columns
    )


def match_team_comparison(runs: DataFrame) -> DataFrame:
    """Aggregate run metrics by match and team."""
    measures = run_measures(
        "total_runs",
        "total_distance_m",
        "avg_peak_speed_kmh",
        "max_peak_speed_kmh",
        "avg_intensity_pct",
        "n_players",
    )
    return (
        runs.dropna(subset="team_short").groupBy("game_id", "team_short").agg(*measures)
    )


def match_position_breakdown(runs: DataFrame) -> DataFrame:
    """Aggregate run metrics by match and position group, across both teams."""
    measures = run_measures("total_runs", "avg_intensity_pct", "avg_peak_speed_kmh")
    return with_position_group(runs).groupBy("game_id", "position_group").agg(*measures)


def match_top_performers(runs: DataFrame, n_charted: int = 15) -> DataFrame:
    """Rank players by run count within each match and flag the top ``n_charted``.

    Players with a null name or team are excluded.
    """
    label_cols = ["player_name", "team_short", "position_group"]
    measures = [
        "total_runs",
        "total_distance_m",
        "max_peak_speed_kmh",
        "avg_peak_speed_kmh",
        "avg_intensity_pct",
    ]
    valid_runs = with_position_group(runs).dropna(subset=["player_name", "team_short"])
    players = valid_runs.groupBy("game_id", "player_id", *label_cols).agg(
        *run_measures(*measures)
    )
    ranked = with_list_rank(players, [desc("total_runs"), "player_id"], by=["game_id"])
    is_charted = (col(RANK_COLUMN) <= n_charted).alias("is_charted")
    return ranked.select(
        "game_id", "player_id", RANK_COLUMN, is_charted, *label_cols, *measures
    )


def weekly_trend(runs: DataFrame) -> DataFrame:
    """Aggregate runs by week. The rate is per match with at least one run, not per player."""
    measures = ["avg_peak_speed_kmh", "avg_intensity_pct"]
    by_week = with_match_round(runs.dropna(subset="match_week")).groupBy(
        "match_week", "match_round"
    )
    totals = by_week.agg(*run_measures("total_runs", "n_games", *measures))
    return _with_rate(totals, ["match_week", "match_round"], measures).orderBy(
        "match_week"
    )


def attach_phase(runs: DataFrame, matches: DataFrame) -> DataFrame:
    """Join ``match_round`` onto runs, dropping those whose match has no known phase."""
    return runs.drop("match_round").join(_get_game_phases(matches), "game_id")


def phase_summary(runs: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate runs by filter setting and phase.

    ``runs_per_game`` divides by all matches in the phase, including those without tracking data.
    """
    measures = [
        "avg_intensity_pct",
        "avg_peak_speed_kmh",
        "avg_distance_m",
        "avg_duration_sec",
    ]
    return _aggregate_by_phase(runs, matches, ["filter_id", "match_round"], measures)


def phase_position_breakdown(runs: DataFrame, matches: DataFrame) -> DataFrame:
    """Break down the ``phase_summary`` run counts by position group."""
    return _aggregate_by_phase(
        runs, matches, ["filter_id", "match_round", "position_group"], []
    )


def _get_game_phases(matches: DataFrame) -> DataFrame:
    return (
        with_match_round(matches).select("game_id", "match_round").dropna().distinct()
    )


def _aggregate_by_phase(
    runs: DataFrame, matches: DataFrame, keys: list[str], measures: list[str]
) -> DataFrame:
    totals = (
        attach_phase(runs, matches)
        .groupBy(*keys)
        .agg(*run_measures("total_runs", *measures))
    )
    game_counts = (
        _get_game_phases(matches)
        .groupBy("match_round")
        .agg(count("*").alias("n_games"))
    )
    return _with_rate(totals.join(game_counts, "match_round"), keys, measures)


def _with_rate(totals: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    runs_per_game = (col("total_runs") / col("n_games")).alias("runs_per_game")
    return totals.select(*keys, "total_runs", "n_games", runs_per_game, *measures)
