"""Restore a landing folder from a delivery's archive tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
)

from pitchpace.filesystem import SharedPath
from pitchpace.sources import task_files
from pitchpace.sources.landing import FOLDERS, TRACKING_FOLDER

# Compress lines in chunks of 256 so that a long game is processed in parallel across tasks.
CHUNK_BITS = 8

# Only paths under a landing folder, with no "." or ".." segments, are ever written.
_LANDING_PATH_PATTERN = rf"^({'|'.join(FOLDERS)})(/(?!\.\.?(/|\z))[^/\x00]+)+\z"


def unpack_delivery(files: DataFrame, lines: DataFrame | None, folder: str) -> int:
    """Write each row of ``files`` as a file under ``folder`` and return the number written.

    Documents are written from ``file_text``. Tracking files are rebuilt from ``lines`` and
    compressed.
    """
    spark = files.sparkSession
    for name in FOLDERS:
        SharedPath(spark, f"{folder}/{name}").make_folder()

    files = files.filter(col("file_path").rlike(_LANDING_PATH_PATTERN))
    is_tracking = col("file_path").startswith(f"{TRACKING_FOLDER}/")
    chunks = files.select(
        "file_path",
        lit(None).cast("long").alias("chunk"),
        when(~is_tracking, col("file_text").cast("binary")).alias("content"),
    )
    if lines is not None:
        tracking_lines = lines.join(files.filter(is_tracking), "file_path", "left_semi")
        chunks = chunks.unionByName(_compress_chunks(tracking_lines))
    write_partition = partial(task_files.write_files, SharedPath(spark, folder).uri())
    sorted_chunks = chunks.repartition("file_path").sortWithinPartitions(
        "file_path", "chunk"
    )
    return sorted_chunks.mapInArrow(write_partition, "file_path string").count()


def _compress_chunks(lines: DataFrame) -> DataFrame:
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))
    text = concat(array_join(sorted_lines["line_text"], "\n"), lit("\n"))
    chunk_id = shiftright("line_no", CHUNK_BITS).alias("chunk")
    chunks = lines.groupBy("file_path", chunk_id).agg(
        text.cast("binary").alias("content")
    )
    return chunks.mapInArrow(task_files.compress_chunks, chunks.schema)
