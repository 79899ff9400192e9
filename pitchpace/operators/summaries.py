"""Per-player run summaries, and comparisons of relative and absolute run counts.

A player's game count includes only games with a relative run, not every game they played.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, desc, lit

from pitchpace import schemas
from pitchpace.functions.labels import change_category
from pitchpace.functions.numbers import at_least_one, percentage, round_half_away
from pitchpace.functions.sql import sql_columns
from pitchpace.operators.top_speed import select_trusted_top_speeds


def run_totals(runs: DataFrame, *keys: str) -> DataFrame:
    """Aggregate unrounded run volume and intensity metrics per group."""
    agg_exprs = sql_columns(
        total_runs="count(*)",
        n_games="count(DISTINCT game_id)",
        runs_per_game="count(*) / count(DISTINCT game_id)",
        total_distance_m="sum(distance_m)",
        mean_duration_sec="avg(duration_sec)",
        mean_pct_of_vmax="avg(pct_of_vmax)",
        mean_peak_speed_kmh="avg(peak_speed_kmh)",
        max_peak_speed_kmh="max(peak_speed_kmh)",
    )
    return runs.groupBy(*keys).agg(*agg_exprs)


def summarise_players(runs: DataFrame, top_speeds_df: DataFrame) -> DataFrame:
    """Return unrounded metrics and top speed per player with a run, by descending run count."""
    return (
        run_totals(runs, "player_id")
        .join(select_trusted_top_speeds(top_speeds_df), "player_id", "left")
        .select(
            "player_id",
            "total_runs",
            "n_games",
            "runs_per_game",
            "total_distance_m",
            "mean_duration_sec",
            "mean_pct_of_vmax",
            "mean_peak_speed_kmh",
            "vmax_kmh",
            coalesce("low_confidence", lit(True)).alias("low_confidence"),
        )
        .orderBy(desc("total_runs"), "player_id")
    )


def published_top_speeds(top_speeds_df: DataFrame) -> DataFrame:
    """Round trusted top speeds to two decimals and add ``threshold_kmh`` for the gold layer."""
    return select_trusted_top_speeds(top_speeds_df).withColumns(
        {
            "vmax_kmh": round_half_away(col("vmax_kmh"), 2),
            "threshold_kmh": col("speed_threshold_kmh").cast("double"),
        }
    )


def player_summary(
    runs: DataFrame, top_speeds_df: DataFrame, players: DataFrame
) -> DataFrame:
    """Build the gold summary of attributes and rounded metrics per trusted player with a run."""
    distance = col("total_distance_m")
    output_columns = {
        "games_appeared": col("n_games"),
        "runs_per_game": round_half_away(col("runs_per_game"), 2),
        "total_distance_m": round_half_away(distance, 1),
        "distance_per_game_m": round_half_away(distance / col("n_games"), 1),
        "mean_duration_sec": round_half_away(col("mean_duration_sec"), 2),
        "mean_pct_of_vmax_pct": round_half_away(col("mean_pct_of_vmax") * 100, 1),
        "tournament_peak_speed_kmh": round_half_away(col("max_peak_speed_kmh"), 2),
        "mean_peak_speed_kmh": round_half_away(col("mean_peak_speed_kmh"), 2),
    }
    return (
        run_totals(runs, "player_id")
        .withColumns(output_columns)
        .join(published_top_speeds(top_speeds_df), "player_id")
        .join(players, "player_id", "left")
        .select(*schemas.GOLD_PLAYER_SUMMARY.names)
    )


def compare_run_counts(
    top_speeds_df: DataFrame, runs: DataFrame, absolute_counts: DataFrame
) -> DataFrame:
    """Compare relative and absolute run counts for every trusted player, including zero counts."""
    relative_counts = runs.groupBy("player_id").agg(
        count("*").alias("runs_relative"), count_distinct("game_id").alias("n_games")
    )
    delta = col("runs_relative") - col("runs_absolute")
    return (
        select_trusted_top_speeds(top_speeds_df)
        .join(relative_counts, "player_id", "left")
        .join(absolute_counts.select("player_id", "runs_absolute"), "player_id", "left")
        .fillna(0, ["runs_relative", "runs_absolute", "n_games"])
        .withColumns(
            {
                "run_delta": delta,
                "pct_change": round_half_away(
                    percentage(delta, col("runs_absolute")), 1
                ),
                "category": change_category(delta),
            }
        )
    )


def comparison_table(
    top_speeds_df: DataFrame,
    runs: DataFrame,
    absolute_counts: DataFrame,
    players: DataFrame,
) -> DataFrame:
    """Build the gold comparison: ``compare_run_counts`` plus player attributes and per-game rates."""
    n_games = at_least_one(col("n_games"))
    rates = {
        f"runs_per_game_{kind}": round_half_away(col(f"runs_{kind}") / n_games, 2)
        for kind in ("absolute", "relative")
    }
    return (
        compare_run_counts(published_top_speeds(top_speeds_df), runs, absolute_counts)
        .withColumns(rates)
        .join(players, "player_id", "left")
        .select(*schemas.GOLD_COMPARISON.names)
    )
