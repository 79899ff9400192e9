"""Dashboard tables that combine data from several tabs: KPIs and scatter plots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from pitchpace.config import TOURNAMENT
from pitchpace.functions.labels import GAINED, LOST, UNCHANGED
from pitchpace.functions.numbers import percentage
from pitchpace.reports.measures import TEAM_COLUMNS, count_players_in_category

_POINT_COLUMNS = ("player_id", "vmax_kmh", "y_value", "point_size", "point_group")


def kpis(
    players: DataFrame,
    comparison: DataFrame,
    settings: DataFrame,
    absolute_threshold_kmh: float = TOURNAMENT.absolute_threshold_kmh,
) -> DataFrame:
    """Return one row of KPIs per filter setting, including settings that match no players."""
    n_below_threshold = count_if(col("threshold_at_pct") < absolute_threshold_kmh)
    player_kpis = players.groupBy("filter_id").agg(
        count("*").alias("n_players"),
        avg("vmax_kmh").alias("avg_vmax_kmh"),
        avg("runs_per_game_dynamic").alias("avg_runs_per_game"),
        F.max("tournament_peak_speed_kmh").alias("top_speed_kmh"),
        n_below_threshold.alias("players_below_20"),
        percentage(n_below_threshold, count("*")).alias("pct_below_20"),
    )
    category_exprs = {
        f"players_{name}": count_players_in_category(name)
        for name in (GAINED, LOST, UNCHANGED)
    }
    agg_exprs = [expr.alias(name) for name, expr in category_exprs.items()]
    category_counts = comparison.groupBy("filter_id").agg(*agg_exprs)
    return (
        settings.select("filter_id")
        .join(player_kpis, "filter_id", "left")
        .join(category_counts, "filter_id", "left")
        .fillna(0, ["n_players", "players_below_20", "pct_below_20", *category_exprs])
    )


def speed_profile(
    players: DataFrame, teams: DataFrame, comparison: DataFrame
) -> DataFrame:
    """Build the points for the three scatter plots of top speed against run volume or threshold."""
    player_points = _to_chart_points(
        players,
        "players",
        player_id="player_id",
        vmax_kmh="vmax_kmh",
        y_value="runs_per_game_dynamic",
        point_size="games_appeared",
        point_group="position_group",
    )
    team_points = _to_chart_points(
        teams,
        "teams",
        vmax_kmh="avg_vmax_kmh",
        y_value="avg_runs_per_game",
        point_size="n_players",
    )
    threshold_points = _to_chart_points(
        comparison,
        "comparison",
        player_id="player_id",
        vmax_kmh="vmax_kmh",
        y_value="threshold_kmh",
        point_group="category",
    )
    return player_points.unionByName(team_points).unionByName(threshold_points)


def _to_chart_points(df: DataFrame, chart: str, **source_cols: str) -> DataFrame:
    """Project ``df`` onto the chart point schema, filling unmapped columns with null."""
    point_cols = [
        (col(source_cols[name]) if name in source_cols else lit(None)).alias(name)
        for name in _POINT_COLUMNS
    ]
    return df.select("filter_id", lit(chart).alias("chart"), *TEAM_COLUMNS, *point_cols)
