"""Refresh labels in the stored gold tables after roster or match metadata corrections.

Player labels come from the player's first roster entry and team labels from the team's first match.
A single redelivered document can therefore relabel players outside its game, and all their runs.
No metric depends on a label, so no frames are read. Stored labels are compared with current ones,
and only the buckets and game partitions that differ are rewritten, under a single commit marker.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from pitchpace import schemas
from pitchpace.operators.dimensions import distinct_matches, enrich_runs, player_lookup
from pitchpace.operators.joins import join_dimension
from pitchpace.scratch import materialize, saved, scratch_scope
from pitchpace.sources.buckets import BucketedTable
from pitchpace.sources.commits import StagedWrite, write_atomically
from pitchpace.sources.warehouse import Warehouse

_ROSTER_LABELS = [*schemas.PLAYER_LABELS.names, "jersey_number", "is_starter"]


def refresh_labels(
    warehouse: Warehouse,
    rosters: DataFrame,
    matches: DataFrame,
    metadata_game_ids: DataFrame | None = None,
) -> DataFrame:
    """Update the stored gold labels to match a full rebuild from all ``rosters`` and ``matches``.

    ``metadata_game_ids`` holds the ``game_id`` of each game whose match metadata may have changed.
    If omitted, runs from all games are checked. The refresh is idempotent: rerun it after an
    interruption. Nothing is written if no labels differ.

    Returns one row per changed label with ``subject`` ('player' or 'game'), ``subject_id``, the
    ``label`` name, and ``old_value`` and ``new_value`` as strings.
    """
    player_tables = [warehouse.gold_comparison, warehouse.gold_player_summary]
    if not all([table.recover() for table in (warehouse.gold_runs, *player_tables)]):
        raise FileNotFoundError(
            f"build gold at {warehouse.root} before refreshing its labels"
        )

    with scratch_scope(warehouse.spark):
        players = saved(player_lookup(rosters, matches))
        diffs = [
            _find_label_changes("player", table.read(), players, _ROSTER_LABELS)
            for table in player_tables
        ]
        player_changes = saved(reduce(DataFrame.union, diffs).distinct())
        stale_players = _get_changed_keys(player_changes, "player_id")

        match_labels = schemas.MATCH_LABELS.names
        candidate_runs = _read_affected_runs(
            warehouse, stale_players, metadata_game_ids
        )
        runs = saved(
            candidate_runs.select("game_id", "player_id", *match_labels).distinct()
        )
        game_changes = saved(
            _find_label_changes("game", runs, distinct_matches(matches), match_labels)
        )
        changes = materialize(player_changes.union(game_changes))
        if changes.isEmpty():
            return changes

        run_label_changes = player_changes.filter(
            col("label").isin(schemas.PLAYER_LABELS.names)
        )
        stale_runs = join_dimension(
            runs,
            _get_changed_keys(run_label_changes, "player_id"),
            ["player_id"],
            "left_semi",
        )
        game_ids = stale_runs.select("game_id").union(
            _get_changed_keys(game_changes, "game_id")
        )
        stale_games = saved(game_ids.distinct())
        unlabelled_runs = warehouse.gold_runs.read_matching(stale_games).select(
            *schemas.RUN.names
        )
        relabelled_runs = enrich_runs(unlabelled_runs, players, matches)
        write_atomically(
            warehouse.spark,
            [
                partial(
                    warehouse.gold_runs.stage_partitions, relabelled_runs, stale_games
                )
            ]
            + [
                partial(_stage_players, table, stale_players, players)
                for table in player_tables
            ],
        )
    return changes


def _find_label_changes(
    subject: str, stored: DataFrame, current: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Diff ``stored`` against ``current`` on the ``labels`` columns present in ``stored``.

    Keys missing from ``current`` are compared against nulls.
    """
    join_key, labels = f"{subject}_id", [
        name for name in labels if name in stored.columns
    ]
    old_labels = stored.select(join_key, struct(*labels).alias("old")).distinct()
    new_labels = current.select(join_key, struct(*labels).alias("new"))
    label_structs = [
        struct(
            lit(name).alias("label"),
            col("old")[name].cast("string").alias("old_value"),
            col("new")[name].cast("string").alias("new_value"),
        )
        for name in labels
    ]
    subject_columns = lit(subject).alias("subject"), col(join_key).alias("subject_id")
    comparison = old_labels.join(new_labels, join_key, "left").select(
        *subject_columns, inline(array(*label_structs))
    )
    return comparison.filter(~col("old_value").eqNullSafe(col("new_value")))


def _get_changed_keys(changes: DataFrame, key_column: str) -> DataFrame:
    return changes.select(col("subject_id").alias(key_column)).distinct()


def _read_affected_runs(
    warehouse: Warehouse, stale_players: DataFrame, metadata_game_ids: DataFrame | None
) -> DataFrame:
    if metadata_game_ids is None or not warehouse.appearances.recover():
        return warehouse.gold_runs.read()
    player_game_ids = warehouse.appearances.read_matching(stale_players).select(
        "game_id"
    )
    game_ids = player_game_ids.union(metadata_game_ids.select("game_id")).distinct()
    return warehouse.gold_runs.read_matching(game_ids)


def _stage_players(
    table: BucketedTable, stale_players: DataFrame, players: DataFrame
) -> StagedWrite:
    metrics = table.read_matching(stale_players).drop(*_ROSTER_LABELS)
    return table.stage_keys(metrics.join(players, "player_id", "left"), stale_players)
