"""Dashboard comparison of the relative and absolute run definitions for each filter setting.

``dynamic_comparison`` recomputes relative run counts; the other functions consume its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, zeroifnull

from pitchpace.functions.labels import GAINED, LOST, change_category
from pitchpace.functions.numbers import at_least_one, percentage, integer_divide
from pitchpace.operators.ranking import RANK_COLUMN, with_list_rank
from pitchpace.reports.measures import TEAM_COLUMNS, count_players_in_category
from pitchpace.reports.settings import filter_players

_PLAYER_KEY = ["filter_id", "player_id"]


def dynamic_comparison(
    comparison: DataFrame,
    qualifying_runs: DataFrame,
    settings: DataFrame,
    absolute_counts: DataFrame | None = None,
) -> DataFrame:
    """Compare qualifying and absolute run counts per filter setting and player.

    Absolute counts default to the stored tournament totals, even when a setting selects one match.
    Pass ``absolute_counts`` to override them, for example with that match's counts.
    """
    if absolute_counts is not None:
        overrides = absolute_counts.select("player_id", "runs_absolute")
        comparison = comparison.drop("runs_absolute").join(
            overrides, "player_id", "left"
        )
    relative_counts = qualifying_runs.groupBy(*_PLAYER_KEY).agg(
        count("*").alias("recounted")
    )
    relative = zeroifnull("recounted")
    absolute = zeroifnull("runs_absolute")
    return (
        filter_players(comparison, settings, "n_games")
        .join(relative_counts, _PLAYER_KEY, "left")
        .select(
            *_PLAYER_KEY,
            "player_name",
            *TEAM_COLUMNS,
            "position_group",
            "vmax_kmh",
            "threshold_kmh",
            "runs_relative",
            absolute.alias("runs_absolute_dynamic"),
            relative.alias("runs_relative_dynamic"),
            (relative - absolute).alias("run_delta"),
            percentage(relative - absolute, at_least_one(absolute)).alias("pct_change"),
            change_category(relative - absolute).alias("category"),
        )
    )


def rank_by_change(comparison: DataFrame) -> DataFrame:
    """Rank players within each filter setting by descending magnitude of ``run_delta``."""
    sort_order = [F.abs("run_delta").desc(), "player_id"]
    ranked = with_list_rank(comparison, sort_order, by=["filter_id"])
    return ranked.select(
        *_PLAYER_KEY, RANK_COLUMN, *comparison.drop(*_PLAYER_KEY).columns
    )


def run_delta_histogram(comparison: DataFrame, bins: int = 30) -> DataFrame:
    """Count players per category in equal-width bins over each setting's ``run_delta`` range."""
    # Pre-aggregate so the window processes one row per distinct delta instead of one per player.
    delta_counts = comparison.groupBy("filter_id", "run_delta", "category").count()
    setting_window = Window.partitionBy("filter_id")
    bounds = {
        "range_low": F.min("run_delta").over(setting_window),
        "range_high": F.max("run_delta").over(setting_window),
    }
    low = col("range_low")
    high = col("range_high")
    bin_index = integer_divide(
        (col("run_delta") - low) * bins, at_least_one(high - low)
    )
    return (
        delta_counts.withColumns(bounds)
        .withColumn("bin_index", least(bin_index, lit(bins - 1)).cast("int"))
        .groupBy("filter_id", "bin_index", "category", *bounds)
        .agg(F.sum("count").alias("n_players"))
        .select("filter_id", "bin_index", "category", "n_players", *bounds)
    )


def dynamic_team_outperformance(
    comparison: DataFrame, recounted_totals: bool = False
) -> DataFrame:
    """Compare relative and absolute run totals per setting and team, excluding null team names.

    Totals and the percentage use the stored relative counts unless ``recounted_totals`` is set.
    The run delta and category counts always reflect the filter setting.
    """
    relative = F.sum("runs_relative_dynamic" if recounted_totals else "runs_relative")
    absolute = F.sum("runs_absolute_dynamic")
    return (
        comparison.filter(col("team_name").isNotNull())
        .groupBy("filter_id", *TEAM_COLUMNS)
        .agg(
            relative.alias("total_runs_relative"),
            absolute.alias("total_runs_absolute"),
            F.sum("run_delta").alias("total_run_delta"),
            percentage(relative - absolute, at_least_one(absolute)).alias(
                "pct_outperformance"
            ),
            count_players_in_category(GAINED).alias("players_gained"),
            count_players_in_category(LOST).alias("players_lost"),
            count("player_name").alias("n_players"),
        )
    )
