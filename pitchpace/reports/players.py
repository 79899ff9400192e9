"""Tables for the dashboard's player, team and position tabs, for each filter setting.

``dynamic_player_summary`` re-aggregates the stored runs; the other functions consume its output.
Columns ending in ``_dynamic`` reflect the filter setting; the rest keep tournament-level values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, concat, count, desc, lit

from pitchpace.functions.numbers import clip_upper, round_half_away
from pitchpace.operators.ranking import RANK_COLUMN, top_n, with_list_rank
from pitchpace.operators.summaries import run_totals
from pitchpace.reports.measures import TEAM_COLUMNS, player_means
from pitchpace.reports.settings import cross_join_settings, filter_players

RADAR_METRICS = [
    "avg_runs_per_game",
    "avg_vmax_kmh",
    "avg_distance_per_game_m",
    "avg_intensity_pct",
    "avg_peak_speed_kmh",
]
# Added to a metric's range to avoid division by zero when all groups are equal (they score 0).
RADAR_EPSILON = 1e-9

_PLAYER_KEY = ["filter_id", "player_id"]


def dynamic_player_summary(
    summary: DataFrame, qualifying_runs: DataFrame, settings: DataFrame
) -> DataFrame:
    """Aggregate ``qualifying_runs`` per filter setting and player, keeping players with no runs."""
    run_metrics = run_totals(qualifying_runs, *_PLAYER_KEY).select(
        *_PLAYER_KEY,
        col("total_runs").alias("total_runs_dynamic"),
        col("n_games").alias("games_with_runs"),
        round_half_away(col("runs_per_game"), 2).alias("runs_per_game_dynamic"),
        (col("mean_pct_of_vmax") * 100).alias("mean_pct_dynamic"),
        col("mean_duration_sec").alias("mean_duration_dynamic"),
        col("total_distance_m").alias("total_distance_dynamic"),
        col("mean_peak_speed_kmh").alias("mean_peak_dynamic"),
    )
    high_confidence_players = summary.filter(~col("low_confidence"))
    players = filter_players(
        high_confidence_players, settings, "games_appeared"
    ).select(
        *_PLAYER_KEY,
        "player_name",
        *TEAM_COLUMNS,
        "position_code",
        "position_group",
        "games_appeared",
        "vmax_kmh",
        "threshold_kmh",
        "distance_per_game_m",
        "mean_pct_of_vmax_pct",
        "tournament_peak_speed_kmh",
        (col("vmax_kmh") * col("threshold_pct")).alias("threshold_at_pct"),
    )
    zero_fill_cols = [
        "total_runs_dynamic",
        "runs_per_game_dynamic",
        "mean_peak_dynamic",
    ]
    return players.join(run_metrics, _PLAYER_KEY, "left").fillna(0, zero_fill_cols)


def player_table(players: DataFrame) -> DataFrame:
    """Rank players by runs per game within each filter setting, with intensity capped at 100%."""
    display_df = players.select(
        *_PLAYER_KEY,
        "player_name",
        "team_name",
        "position_group",
        "position_code",
        "games_appeared",
        "vmax_kmh",
        "threshold_at_pct",
        "total_runs_dynamic",
        "runs_per_game_dynamic",
        "distance_per_game_m",
        "mean_peak_dynamic",
        clip_upper(col("mean_pct_of_vmax_pct"), 100.0).alias("capped_intensity_pct"),
        "tournament_peak_speed_kmh",
    )
    ranked = with_list_rank(display_df, _run_rate_sort_order(), by=["filter_id"])
    return ranked.select(
        *_PLAYER_KEY, RANK_COLUMN, *display_df.drop(*_PLAYER_KEY).columns
    )


def dynamic_top_players(players: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` players by runs per game for each filter setting, with chart labels."""
    label = concat("player_name", lit(" ("), "team_short", lit(")"))
    return top_n(players, _run_rate_sort_order(), n, by=["filter_id"]).select(
        *_PLAYER_KEY,
        RANK_COLUMN,
        label.alias("player_label"),
        "position_group",
        "runs_per_game_dynamic",
    )


def player_cards(players: DataFrame, player_id: str | None = None) -> DataFrame:
    """Return the heat map summary card for ``player_id``, or for every player with a name."""
    has_name = col("player_name").isNotNull()
    return players.filter(
        has_name if player_id is None else col("player_id") == player_id
    ).select(
        *_PLAYER_KEY,
        "player_name",
        "team_name",
        "position_code",
        "vmax_kmh",
        "total_runs_dynamic",
        "runs_per_game_dynamic",
    )


def filter_options(
    summary: DataFrame, players: DataFrame, settings: DataFrame
) -> DataFrame:
    """Build the team and player selector options for each filter setting.

    Lists all team codes alphabetically, and the setting's players with a name by runs per game.
    """
    team_codes = summary.select("team_short").dropna().distinct()
    team_options = cross_join_settings(team_codes, settings).select(
        "filter_id",
        lit("team").alias("option_kind"),
        col("team_short").alias("option_value"),
        col("team_short").alias("option_label"),
    )
    player_options = players.filter(col("player_name").isNotNull()).select(
        "filter_id",
        lit("player").alias("option_kind"),
        col("player_id").alias("option_value"),
        col("player_name").alias("option_label"),
        "runs_per_game_dynamic",
    )
    options = team_options.unionByName(player_options, allowMissingColumns=True)
    sort_order = [desc("runs_per_game_dynamic"), "option_value"]
    ranked = with_list_rank(options, sort_order, by=["filter_id", "option_kind"])
    return ranked.drop("runs_per_game_dynamic")


def team_profile(players: DataFrame) -> DataFrame:
    """Aggregate player metrics by filter setting and team, excluding null team names."""
    return (
        players.filter(col("team_name").isNotNull())
        .groupBy("filter_id", *TEAM_COLUMNS)
        .agg(
            avg("runs_per_game_dynamic").alias("avg_runs_per_game"),
            F.sum("total_runs_dynamic").alias("total_team_runs"),
            *player_means(
                "avg_vmax_kmh",
                "avg_peak_speed_kmh",
                "avg_distance_per_game_m",
                "avg_intensity_pct",
            ),
            count("player_name").alias("n_players"),
        )
    )


def top_teams_by_distance(teams: DataFrame, n: int = 16) -> DataFrame:
    """Return each setting's top ``n`` ``team_profile`` rows by distance per player per game."""
    distance_col = "avg_distance_per_game_m"
    # Round so that floating-point summation order does not affect tie-breaking.
    sort_order = [F.round(distance_col, 6).desc(), *TEAM_COLUMNS]
    return top_n(teams, sort_order, n, by=["filter_id"]).select(
        "filter_id", *TEAM_COLUMNS, RANK_COLUMN, distance_col
    )


def position_profile(players: DataFrame) -> DataFrame:
    """Average player metrics by filter setting and position group."""
    return players.groupBy("filter_id", "position_group").agg(
        avg("runs_per_game_dynamic").alias("avg_runs_per_game"),
        *player_means(
            "avg_vmax_kmh",
            "avg_threshold_kmh",
            "avg_distance_per_game_m",
            "avg_intensity_pct",
            "avg_peak_speed_kmh",
        ),
        count("player_name").alias("n_players"),
    )


def position_radar(positions: DataFrame) -> DataFrame:
    """Min-max scale five ``position_profile`` metrics to 0-100 within each filter setting."""
    metric_window = Window.partitionBy("filter_id", "metric")
    value = col("metric_value")
    low = F.min(value).over(metric_window)
    high = F.max(value).over(metric_window)
    score = F.round(100 * (value - low) / (high - low + RADAR_EPSILON), 1)
    id_cols = ["filter_id", "position_group"]
    metrics = positions.unpivot(id_cols, RADAR_METRICS, "metric", "metric_value")
    return metrics.withColumn("score", score)


def _run_rate_sort_order() -> list[Column]:
    return [desc("runs_per_game_dynamic"), asc("player_id")]
