"""Dashboard settings and the run and player filters they define.

A setting is a row of ``schemas.REPORT_SETTING``: a threshold, teams, position groups, a minimum
number of games and an optional match. Reports take a DataFrame of settings and evaluate all of them
in one job, keyed by ``filter_id``. Every row is compared with every setting, so the settings are
counted and broadcast to avoid shuffling runs and players.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, bool_and, coalesce, col, lit

from pitchpace import schemas
from pitchpace.config import SLIDER_DEFAULT
from pitchpace.functions.labels import POSITION_GROUPS
from pitchpace.operators.dimensions import with_position_group
from pitchpace.operators.joins import broadcast_if_small


def report_setting(
    spark: SparkSession,
    threshold_pct: float = SLIDER_DEFAULT,
    teams: Sequence[str] | None = None,
    positions: Sequence[str] = tuple(POSITION_GROUPS),
    min_games: int = 2,
    game_id: str | None = None,
    filter_id: int = 1,
) -> DataFrame:
    """Build a single-row settings DataFrame. Defaults match the dashboard; ``None`` means all."""
    values = {
        "filter_id": filter_id,
        "threshold_pct": threshold_pct,
        "teams": None if teams is None else list(teams),
        "positions": list(positions),
        "min_games": min_games,
        "game_id": game_id,
    }
    schema = schemas.REPORT_SETTING
    return spark.range(1).select(
        *[
            lit(values[field.name]).cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def qualifying_runs(runs: DataFrame, settings: DataFrame) -> DataFrame:
    """Return one row per setting and run that meets its threshold and optional match filter.

    ``is_selected`` flags runs that also pass the setting's team and position group filters.
    """
    matches_game = col("only_game").isNull() | (col("only_game") == col("game_id"))
    meets_threshold = col("pct_of_vmax") >= col("threshold_pct")
    is_selected = coalesce(_matches_team_and_position(), lit(False)).alias(
        "is_selected"
    )
    runs = with_position_group(_prune_to_selected_games(runs, settings))
    filters = broadcast_if_small(settings.withColumnRenamed("game_id", "only_game"))
    return runs.join(filters, matches_game & meets_threshold).select(
        "filter_id", *runs.columns, is_selected
    )


def selected_runs(runs: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the runs passing each setting's threshold, team and position filters, in any match."""
    return _filter_by_settings(
        runs, settings, col("pct_of_vmax") >= col("threshold_pct")
    )


def filter_players(
    players: DataFrame, settings: DataFrame, games_column: str
) -> DataFrame:
    """Return the players passing each setting's team, position and minimum games filters."""
    return _filter_by_settings(players, settings, col(games_column) >= col("min_games"))


def cross_join_settings(df: DataFrame, settings: DataFrame) -> DataFrame:
    """Cross join ``df`` with every ``filter_id``, for results that are independent of settings."""
    return df.join(broadcast_if_small(settings.select("filter_id")))


def _prune_to_selected_games(runs: DataFrame, settings: DataFrame) -> DataFrame:
    """Prune the scan to the settings' ``game_id`` range if every setting specifies a match."""
    game_id = col("game_id")
    all_have_game_id, min_game_id, max_game_id = settings.agg(
        bool_and(game_id.isNotNull()), F.min(game_id), F.max(game_id)
    ).first()
    return (
        runs.filter(game_id.between(min_game_id, max_game_id))
        if all_have_game_id
        else runs
    )


def _filter_by_settings(
    df: DataFrame, settings: DataFrame, condition: Column
) -> DataFrame:
    filters = broadcast_if_small(settings.drop("game_id"))
    matched = with_position_group(df).join(
        filters, _matches_team_and_position() & condition
    )
    return matched.drop("teams", "positions", "min_games")


def _matches_team_and_position() -> Column:
    """Return a predicate for the setting's team and position group filters."""
    team = col("team_short")
    matches_team = team.isNotNull() & (
        col("teams").isNull() | array_contains("teams", team)
    )
    return matches_team & array_contains("positions", col("position_group"))
