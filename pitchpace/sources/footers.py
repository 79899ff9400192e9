"""Derive row count bounds from Parquet footer statistics without scanning any rows.

Writers record each row group's row count and min/max game ID. A game cannot have more rows than the
row groups that may contain it. For files clustered by game, such as stored tables and most
deliveries, this upper bound is tight enough to rule out oversized blocks.
"""

from __future__ import annotations

import posixpath
from functools import partial
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract, substr
from pyspark.sql.pandas.types import from_arrow_schema

from pitchpace.filesystem import SharedPath
from pitchpace.operators.frames import with_row_count_bounds
from pitchpace.session import tune_for_small_files
from pitchpace.sources import task_files
from pitchpace.sources.listing import repartition_listing

# Reading this many footers on the driver is faster than launching a Spark job.
MAX_DIRECT_FILES = 16

# Game ID ranges are collected to the driver at tens of bytes each. Above this, no bound is set.
MAX_GAME_RANGES = 4_000_000

# Min/max bounds that cover every UTF-8 string.
_UNBOUNDED_GAME_RANGE = {"lowest": b"", "highest": b"\xff"}


def read_row_group_stats(files: DataFrame, root: str) -> DataFrame:
    """Return ``n_rows`` and the game ID range per row group of each ``file_path`` under ``root``."""
    uri = SharedPath(files.sparkSession, root).uri()
    read_stats = partial(task_files.read_row_groups, uri, "game_id")
    paths = repartition_listing(files.select("file_path"), "file_path")
    return paths.mapInArrow(read_stats, from_arrow_schema(task_files.ROW_GROUP_SCHEMA))


def with_footer_size_bounds(frames: DataFrame, path: str) -> DataFrame:
    """Attach total and per-game row count bounds to ``frames``, the Parquet table at ``path``.

    Returns ``frames`` unchanged if only Spark can open the file system.
    """
    spark = frames.sparkSession
    tune_for_small_files(spark)
    parent = posixpath.dirname(SharedPath(spark, path).uri())
    if not task_files.can_open(parent):
        return frames

    # The JVM already holds the file list; only transfer it to Python if it is short.
    uris = frames._jdf.inputFiles()
    if len(uris) <= MAX_DIRECT_FILES:
        base_path = SharedPath(spark, parent).plain_path()
        relative_paths = [
            posixpath.relpath(unquote(urlsplit(uri).path), base_path) for uri in uris
        ]
        batch = pa.record_batch({"file_path": relative_paths})
        stats_batches = task_files.read_row_groups(parent, "game_id", [batch])
        stats = pa.Table.from_batches(stats_batches, task_files.ROW_GROUP_SCHEMA)
    else:
        listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        files = listing.select(substr("path", lit(len(parent) + 2)).alias("file_path"))
        stats = (
            _aggregate_by_game_range(read_row_group_stats(files, parent))
            .limit(MAX_GAME_RANGES + 1)
            .toArrow()
        )
    if len(stats) > MAX_GAME_RANGES:
        return frames
    n_rows = int(stats["n_rows"].to_numpy().sum())
    return with_row_count_bounds(frames, _estimate_max_rows_per_game(stats), n_rows)


def _aggregate_by_game_range(stats: DataFrame) -> DataFrame:
    """Sum row counts by game partition folder and min/max game ID."""
    folder = regexp_extract("file_path", "/game_id=[^/]*/", 0).alias("file_path")
    return stats.groupBy(folder, "lowest", "highest").agg(
        F.sum("n_rows").alias("n_rows")
    )


def _estimate_max_rows_per_game(stats: pa.Table) -> int:
    """Return an upper bound on rows per game, from partition values or row group min/max stats."""
    partition_match = pc.extract_regex(stats["file_path"], "/game_id=(?P<game>[^/]*)/")
    partition_value = pc.struct_field(partition_match, "game").cast(pa.binary())
    lower, upper = (
        pc.coalesce(partition_value, stats[bound], default)
        for bound, default in _UNBOUNDED_GAME_RANGE.items()
    )
    # The sort is stable, so for the same game ID all range starts come before range ends.
    sort_indices = pc.sort_indices(
        pa.chunked_array(lower.chunks + upper.chunks, pa.binary())
    )
    n_rows = stats["n_rows"].to_numpy()
    return int(
        np.cumsum(np.concatenate([n_rows, -n_rows])[sort_indices]).max(initial=0)
    )
