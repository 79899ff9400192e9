"""Match, team and player dimension tables for enriching runs and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, min_by, struct

from pitchpace import schemas
from pitchpace.functions.labels import match_round, position_group
from pitchpace.operators.joins import join_dimension


def distinct_matches(matches: DataFrame) -> DataFrame:
    """Deduplicate matches by ``game_id``. Rows with the same id are assumed to be identical."""
    return matches.dropDuplicates(["game_id"])


def team_lookup(matches: DataFrame) -> DataFrame:
    """Return one row per team, with names from its lowest ``game_id`` (home before away)."""
    sides = [
        struct(
            lit(order).alias("side"),
            col(f"{side}_team_id").alias("team_id"),
            col(f"{side}_team_name").alias("team_name"),
            col(f"{side}_team_short").alias("team_short"),
        )
        for order, side in enumerate(("home", "away"))
    ]
    first_entry = min_by(struct("team_name", "team_short"), struct("game_id", "side"))
    return (
        matches.select("game_id", inline(array(*sides)))
        .filter(col("team_id").isNotNull())
        .groupBy("team_id")
        .agg(first_entry.alias("first"))
        .select("team_id", "first.*")
    )


def player_lookup(rosters: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per player, from their roster entry with the lowest ``game_id``."""
    roster_cols = ["jersey_number", "position_code", "is_starter"]
    players = _first_roster_entries(rosters, "player_name", "team_id", *roster_cols)
    return join_dimension(players, team_lookup(matches), ["team_id"]).select(
        "player_id", "player_name", "team_id", "team_name", "team_short", *roster_cols
    )


def position_groups(rosters: DataFrame) -> DataFrame:
    """Return each rostered player's position code (as in ``player_lookup``) and position group."""
    return with_position_group(_first_roster_entries(rosters, "position_code"))


def with_position_group(df: DataFrame) -> DataFrame:
    """Add ``position_group``, defaulting to unknown if there is no ``position_code`` column."""
    code = (
        col("position_code")
        if "position_code" in df.columns
        else lit(None).cast("string")
    )
    return df.withColumn("position_group", position_group(code))


def with_match_round(df: DataFrame) -> DataFrame:
    """Derive ``match_round`` from ``match_week``, unless the column already exists."""
    if "match_round" in df.columns:
        return df
    return df.withColumn("match_round", match_round(col("match_week")))


def enrich_runs(runs: DataFrame, players: DataFrame, matches: DataFrame) -> DataFrame:
    """Join player and match labels onto runs. Labels are null for an unknown player or match."""
    player_labels = players.select("player_id", *schemas.PLAYER_LABELS.names)
    match_labels = distinct_matches(
        matches.select("game_id", *schemas.MATCH_LABELS.names)
    )
    with_player = join_dimension(runs, player_labels, ["player_id"])
    return join_dimension(with_player, match_labels, ["game_id"]).select(
        *schemas.GOLD_RUN.names
    )


def backfill_run_labels(runs: DataFrame, summary: DataFrame) -> DataFrame:
    """Backfill any player label columns missing from ``runs`` using the player summary."""
    missing_cols = [
        name for name in schemas.PLAYER_LABELS.names if name not in runs.columns
    ]
    if not missing_cols:
        return runs
    labels = summary.select("player_id", *missing_cols).dropDuplicates(["player_id"])
    return join_dimension(runs, labels, ["player_id"])


def _first_roster_entries(rosters: DataFrame, *columns: str) -> DataFrame:
    first_entry = min_by(struct(*columns), "game_id").alias("first")
    return rosters.groupBy("player_id").agg(first_entry).select("player_id", "first.*")
