"""Read numbered lines from bzip2 files whose sizes may be heavily skewed.

A file is normally decompressed sequentially by one task. Files large enough to cause stragglers are
split into byte ranges. Tasks first validate each range's blocks and count its line breaks. A
running sum then assigns line numbers, and the ranges are decompressed in parallel. Files that fail
block or checksum validation fall back to the sequential reader, and only that reader reports
corruption. Both read paths therefore produce the same lines.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    every,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pitchpace import schemas
from pitchpace.filesystem import SharedPath
from pitchpace.scratch import saved
from pitchpace.sources import bzip2_blocks, task_files
from pitchpace.sources.listing import repartition_listing

# A range of this size takes a few seconds to decompress.
RANGE_BYTES = 16 << 20

# Splitting decompresses twice, so it only pays off for files several times the mean bytes per core.
_SHARES_TO_SPLIT = 2

# A range's contribution to the file checksum: rotated left by one bit for each subsequent block.
_ROTATED_CHECKSUM_EXPR = (
    "(shiftleft(checksum, turns) | shiftright(checksum, 32 - turns)) & 4294967295"
)


def read_compressed_lines(folder: str, files: DataFrame) -> DataFrame:
    """Read a materialized (``file_path``, ``size``) listing into ``schemas.FEED_LINE`` rows.

    The output for a corrupt file ends with a row whose ``line_no`` and ``line_text`` are null.
    """
    spark = files.sparkSession
    root = SharedPath(spark, folder).uri()
    size = col("size")
    total_size, max_size = files.agg(
        zeroifnull(F.sum(size)), zeroifnull(F.max(size))
    ).first()
    split_threshold = _SHARES_TO_SPLIT * max(
        RANGE_BYTES, total_size // spark.sparkContext.defaultParallelism
    )
    if max_size <= split_threshold:
        return _read_lines_sequentially(root, files)
    ranges = _get_valid_ranges(root, files.where(size > split_threshold))
    ranges_with_lines = ranges.where((col("n_breaks") > 0) | (col("start") == 0))
    read_ranges = partial(bzip2_blocks.read_ranges, root)
    range_lines = repartition_listing(
        ranges_with_lines, "file_path", "start"
    ).mapInArrow(read_ranges, schemas.FEED_LINE)
    return range_lines.union(
        _read_lines_sequentially(root, files.join(ranges, "file_path", "left_anti"))
    )


def check_compressed_files(folder: str, files: DataFrame) -> DataFrame:
    """Return ``is_intact`` and, if intact, ``n_lines`` per ``file_path``, without parsing lines."""
    root = SharedPath(files.sparkSession, folder).uri()
    ranges = _get_valid_ranges(root, files)
    ends_with_newline = max_by("ends_in_break", when(col("n_blocks") > 0, col("start")))
    validated_stats = ranges.groupBy("file_path").agg(
        lit(True).alias("is_intact"),
        (F.sum("n_breaks") + when(~ends_with_newline, 1).otherwise(0)).alias("n_lines"),
    )
    fallback_stats = (
        _read_lines_sequentially(root, files.join(ranges, "file_path", "left_anti"))
        .groupBy("file_path")
        .agg(every(col("line_no").isNotNull()), count("*"))
    )
    return (
        files.select("file_path")
        .join(validated_stats.union(fallback_stats), "file_path", "left")
        .fillna({"is_intact": True, "n_lines": 0})
        .withColumn("n_lines", when(col("is_intact"), col("n_lines")))
    )


def _read_lines_sequentially(root: str, files: DataFrame) -> DataFrame:
    paths = repartition_listing(files.select("file_path"), "file_path")
    return paths.mapInArrow(partial(task_files.read_lines, root), schemas.FEED_LINE)


def _get_valid_ranges(root: str, files: DataFrame) -> DataFrame:
    """Return scanned ranges, with ``breaks_before``, for files with valid blocks and checksums.

    Each window partition holds only one small row per range of a file.
    """
    last_byte = greatest(col("size") - 1, lit(0))
    starts = explode(sequence(lit(0), last_byte, lit(RANGE_BYTES))).alias("start")
    ranges = files.select("file_path", starts).withColumn(
        "stop", col("start") + RANGE_BYTES
    )
    scan_ranges = partial(bzip2_blocks.survey_ranges, root)
    schema = from_arrow_schema(bzip2_blocks.RANGE_SCAN_SCHEMA)
    file_window = Window.partitionBy("file_path")
    running_window = file_window.orderBy("start")
    remaining_blocks = F.sum("n_blocks").over(file_window) - F.sum("n_blocks").over(
        running_window
    )
    is_checksum_valid = bit_xor(expr(_ROTATED_CHECKSUM_EXPR)).over(file_window) == 0
    return saved(
        repartition_listing(ranges, "file_path", "start")
        .mapInArrow(scan_ranges, schema)
        .withColumn("turns", (remaining_blocks % 32).cast("int"))
        .withColumn(
            "breaks_before", F.sum("n_breaks").over(running_window) - col("n_breaks")
        )
        .withColumn("is_sound", every("is_sound").over(file_window) & is_checksum_valid)
        .where("is_sound")
    )
