"""Detect new and changed files in a landing folder for incremental loads.

The warehouse keeps a ledger of processed files, keyed by path, size and modification time. The
folder listing is anti-joined to the ledger, and only games with a new or changed file are read.
Timestamps are compared only for equality, so clock skew has no effect and files restored with an
older timestamp are still detected. Deleting a file never removes its game from the warehouse.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, when

from pitchpace import schemas
from pitchpace.scratch import saved
from pitchpace.sources.documents import parse_metadata
from pitchpace.sources.landing import (
    LandingBatch,
    discover_games,
    list_landing_folder,
    open_landing_batch,
    read_named_files,
)

_FILE_VERSION_KEY = ["file_path", "modified_at", "size"]


class PendingDelivery(NamedTuple):
    """The ``delivery`` to load, and the ledger ``entries`` to store once it has been loaded."""

    delivery: LandingBatch
    entries: DataFrame


def find_pending_delivery(
    spark: SparkSession, folder: str, ledger: DataFrame
) -> PendingDelivery | None:
    """Return the delivery not yet recorded in ``ledger``, or None if nothing is new or changed.

    All of a game's files are included if any of them is new or changed. A failed game is therefore
    retried only when its missing or corrected file arrives.
    """
    listing = list_landing_folder(spark, folder)
    changed_paths = saved(
        listing.join(ledger, _FILE_VERSION_KEY, "left_anti").select("file_path")
    )
    if changed_paths.isEmpty():
        return None
    game_paths = saved(game_files(listing))
    changed_games = game_paths.join(changed_paths, "file_path", "left_semi").select(
        "game_id"
    )
    related_paths = game_paths.join(changed_games, "game_id", "left_semi").select(
        "file_path"
    )
    files = read_named_files(folder, changed_paths.union(related_paths).distinct())
    entries = saved(ledger_entries(files))
    conflicting_files = read_named_files(
        folder, _find_conflicting_metadata(entries, ledger)
    )
    return PendingDelivery(
        open_landing_batch(folder, files.union(conflicting_files)), entries
    )


def ledger_entries(files: DataFrame) -> DataFrame:
    """Build ledger rows for landed files, setting ``described_game`` for valid metadata files."""
    metadata_games = parse_metadata(files).select(
        "file_path", col("document.id").alias("described_game")
    )
    return files.join(metadata_games, "file_path", "left").select(
        *schemas.LEDGER_ENTRY.names
    )


def game_files(files: DataFrame) -> DataFrame:
    """Return one row per ``game_id`` and input ``file_path``, with the ``is_complete`` flag."""
    paths = array_compact(array("tracking_path", "metadata_path", "roster_path"))
    return discover_games(files).select(
        "game_id", "is_complete", explode(paths).alias("file_path")
    )


def compute_backlog(files: DataFrame, loads: DataFrame) -> DataFrame:
    """Compute each landed game's load state from ``ingested_at`` in ``loads``, without a ledger.

    ``landed_at`` is the latest file modification time and ``loaded_at`` is the latest load time.
    ``state`` is 'loaded' if no file is newer than that load. Otherwise it is 'incomplete' if a file
    is missing, 'new' if the game was never loaded, and 'resent' if it was.
    """
    landed = (
        game_files(files)
        .join(files.select("file_path", "modified_at"), "file_path")
        .groupBy("game_id", "is_complete")
        .agg(F.max("modified_at").alias("landed_at"))
    )
    loaded = loads.groupBy("game_id").agg(F.max("ingested_at").alias("loaded_at"))
    state = (
        when(col("landed_at") <= col("loaded_at"), "loaded")
        .when(~col("is_complete"), "incomplete")
        .when(col("loaded_at").isNull(), "new")
        .otherwise("resent")
    )
    return landed.join(loaded, "game_id", "left").select(
        "game_id", state.alias("state"), "landed_at", "loaded_at"
    )


def _find_conflicting_metadata(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find other metadata files for the matches that ``entries`` describe or previously described.

    If a match has several metadata files, the first path takes precedence, regardless of arrival
    order.
    """
    old_entries = ledger.join(entries, "file_path", "left_semi")
    games = (
        entries.select("described_game")
        .union(old_entries.select("described_game"))
        .dropna()
    )
    related_entries = ledger.join(games, "described_game", "left_semi")
    return related_entries.join(entries, "file_path", "left_anti").select("file_path")
