"""Read the landing folder, where each game arrives as three files::

tracking_data/<game_id>.jsonl.bz2                         one JSON frame per line
metadata/<game_id>.json                                   match metadata
rosters/<game_id>.json or rosters/<game_id>_rosters.json  both team rosters
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    format_string,
    lit,
    map_from_arrays,
    nullif,
    regexp_extract,
    shiftright,
    struct,
    when,
)

from pitchpace.filesystem import SharedPath
from pitchpace.sources.listing import list_files, look_up
from pitchpace.sources.packed_lines import check_compressed_files, read_compressed_lines

TRACKING_FOLDER = "tracking_data"
METADATA_FOLDER = "metadata"
ROSTER_FOLDER = "rosters"
FOLDERS = (TRACKING_FOLDER, METADATA_FOLDER, ROSTER_FOLDER)

# Lines are shuffled from decompression tasks to parsing tasks in chunks of 64.
_LINE_CHUNK_BITS = 6

# Candidate paths for a game's metadata and roster files.
_COMPANION_PATH_TEMPLATES = {
    "metadata_path": f"{METADATA_FOLDER}/%s.json",
    "plain_roster": f"{ROSTER_FOLDER}/%s.json",
    "suffixed_roster": f"{ROSTER_FOLDER}/%s_rosters.json",
}

_DOCUMENT_PATH_PATTERN = rf"^({METADATA_FOLDER}|{ROSTER_FOLDER})/[^/]+\.json\z"
_TRACKING_PATH_PATTERN = rf"^{TRACKING_FOLDER}/([^/]+)\.jsonl\.bz2\z"


@dataclass(frozen=True)
class LandingBatch:
    """The contents of a landing folder, read directly or from an archive.

    Attributes:
        files: One row per file, with ``file_path`` relative to the folder and, for JSON documents,
            ``file_text``.
        lines: One row per line of a tracking file: ``file_path``, ``line_no`` and ``line_text``.
            A null ``line_text`` means that the file could not be fully decompressed.
    """

    files: DataFrame
    lines: DataFrame


def extract_tracking_game_id(file_path: Column) -> Column:
    """Extract the game ID from a tracking file path. Returns null for any other file."""
    return nullif(regexp_extract(file_path, _TRACKING_PATH_PATTERN, 1), lit(""))


def list_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file_path``, ``modified_at`` and ``size`` for all landing files, even empty ones."""
    return _list_landing_files(spark, folder).drop("file_text")


def read_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the landing files, including the contents of JSON documents."""
    return _list_landing_files(spark, folder, text_suffix=".json")


def read_named_files(folder: str, paths: DataFrame) -> DataFrame:
    """Like ``read_landing_files``, but read the given ``file_path`` rows without listing folders."""
    return (
        look_up(folder, paths, text_suffix=".json")
        .filter("NOT is_folder")
        .drop("is_folder")
    )


def read_landing_folder(spark: SparkSession, folder: str) -> LandingBatch:
    """Read an entire landing folder as one batch."""
    return open_landing_batch(folder, read_landing_files(spark, folder))


def open_landing_batch(folder: str, files: DataFrame) -> LandingBatch:
    """Build a batch from ``files``, a subset of the rows returned by ``read_landing_files``.

    Corruption anywhere in a tracking file is attributed to that file, regardless of its size. Lines
    are repartitioned across all tasks because parsing is more expensive than decompression.
    """
    lines = read_compressed_lines(folder, _filter_tracking_files(files))
    return LandingBatch(
        files, lines.repartition("file_path", shiftright("line_no", _LINE_CHUNK_BITS))
    )


def check_tracking_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate tracking files before loading: ``file_path``, ``is_intact`` and, if so, ``n_lines``."""
    return check_compressed_files(
        folder, _filter_tracking_files(list_landing_folder(spark, folder))
    )


def discover_games(files: DataFrame) -> DataFrame:
    """Return one row per tracking file, joined by file name to its metadata and roster files.

    If both roster files exist, the one without the suffix takes precedence.
    """
    game_id = col("game_id")
    games = files.select(
        extract_tracking_game_id(col("file_path")).alias("game_id"),
        col("file_path").alias("tracking_path"),
    ).filter(game_id.isNotNull())
    for column, template in _COMPANION_PATH_TEMPLATES.items():
        candidates = files.select(col("file_path").alias(column))
        games = games.join(
            candidates, col(column) == format_string(template, game_id), "left"
        )
    roster_path = coalesce("plain_roster", "suffixed_roster")
    return games.select(
        "game_id",
        "tracking_path",
        "metadata_path",
        roster_path.alias("roster_path"),
        (col("metadata_path").isNotNull() & roster_path.isNotNull()).alias(
            "is_complete"
        ),
    )


def classify_files(files: DataFrame) -> DataFrame:
    """Return each landing file's ``role`` in a load and its ``game_id``, if any.

    A game is read from its 'tracking', 'metadata' and 'roster' files. A 'second_roster' is ignored,
    an 'unpaired' document has no tracking file, and a 'stray' matches no known path pattern. A file
    matching two games is assigned to the one that reads it, with ties broken by the lower ID.
    """
    suffixed_roster = format_string(
        _COMPANION_PATH_TEMPLATES["suffixed_roster"], "game_id"
    )
    paths = {role: col(f"{role}_path") for role in ("tracking", "metadata", "roster")}
    roles = map_from_arrays(
        lit([*paths, "second_roster"]), array(*paths.values(), suffixed_roster)
    )
    assignments = (
        discover_games(files)
        .select("game_id", explode(roles).alias("role", "file_path"))
        .groupBy("file_path")
        .agg(F.min(struct("role", "game_id")).alias("claim"))
    )
    fallback_role = when(
        col("file_path").rlike(_DOCUMENT_PATH_PATTERN), "unpaired"
    ).otherwise("stray")
    return files.join(assignments, "file_path", "left").select(
        "file_path",
        coalesce("claim.role", fallback_role).alias("role"),
        "claim.game_id",
    )


def _filter_tracking_files(files: DataFrame) -> DataFrame:
    return files.filter(extract_tracking_game_id(col("file_path")).isNotNull()).select(
        "file_path", "size"
    )


def _list_landing_files(
    spark: SparkSession, folder: str, text_suffix: str | None = None
) -> DataFrame:
    if not SharedPath(spark, folder).contains(TRACKING_FOLDER):
        raise FileNotFoundError(
            f"{folder} is not a landing folder: it has no {TRACKING_FOLDER}/"
        )
    return list_files(spark, folder, FOLDERS, text_suffix)
