"""Compact the small files produced by appends and streaming writes.

Each append adds a file to every partition it touches, which increases listing and open costs for
readers. Tasks list the files and Spark aggregates them by partition, so fragmented partitions are
found without reading any data. Only those are rewritten, as a partition replacement: rows are
unchanged, the next writer recovers an interrupted run, and old files stay for the retention period.
"""

from __future__ import annotations

import logging
import math
import posixpath
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from pitchpace.concurrency import run_concurrently
from pitchpace.scratch import saved, scratch_scope
from pitchpace.sources.listing import list_files
from pitchpace.sources.table import Table

logger = logging.getLogger(__name__)

# Opening a file costs roughly as much as reading this many bytes.
SMALL_FILE_BYTES = 4 << 20

_UNPARTITIONED_FILE_BYTES = 128 << 20


class CompactionStats(NamedTuple):
    """The number of partitions rewritten, with their file count and size before compaction."""

    table_name: str
    n_partitions: int = 0
    n_files: int = 0
    n_bytes: int = 0


def get_partition_file_stats(table: Table) -> DataFrame:
    """Return the key columns, ``n_files`` and ``n_bytes`` of each current partition or bucket.

    A table that is neither partitioned nor bucketed produces a single row.
    """
    version = table.current()
    if version is None:
        raise FileNotFoundError(f"no table has been written at {table.path}")
    physical_table = table.partitioned
    files = list_files(
        table.spark, table.path, [posixpath.basename(version.path)], hidden=False
    )
    partition_files = files.select(
        *physical_table.partition_of(col("file_path")), "size"
    )
    return partition_files.groupBy(*physical_table.partition_by).agg(
        count("*").alias("n_files"), zeroifnull(F.sum("size")).alias("n_bytes")
    )


def compact_tables(
    tables: Sequence[Table],
    min_files: int = 2,
    small_file_bytes: int = SMALL_FILE_BYTES,
) -> list[CompactionStats]:
    """Compact partitions with at least ``min_files`` files averaging under ``small_file_bytes``.

    Using the average avoids rewriting a large partition because of a few small files. Missing
    tables are skipped. As with any write, the tables must have no concurrent writers.
    """
    if min_files < 2:
        raise ValueError("it takes at least two files to merge")
    jobs = [
        partial(_compact_table, table, min_files, small_file_bytes) for table in tables
    ]
    return run_concurrently(tables[0].spark, jobs) if tables else []


def _compact_table(
    table: Table, min_files: int, small_file_bytes: int
) -> CompactionStats:
    if table.recover() is None:
        return CompactionStats(table.name)
    n_files = col("n_files")
    n_bytes = col("n_bytes")
    needs_compaction = (n_files >= min_files) & (n_bytes < n_files * small_file_bytes)
    with scratch_scope(table.spark):
        to_compact = saved(get_partition_file_stats(table).filter(needs_compaction))
        totals = to_compact.agg(count("*"), F.sum(n_files), F.sum(n_bytes)).first()
        if not totals[0]:
            return CompactionStats(table.name)
        stats = CompactionStats(table.name, *totals)
        physical_table = table.partitioned
        if physical_table.partition_by:
            physical_table.replace_partitions(
                physical_table.read_matching(
                    to_compact.select(*physical_table.partition_by)
                )
            )
        else:
            n_output_files = math.ceil(stats.n_bytes / _UNPARTITIONED_FILE_BYTES)
            physical_table.write(
                physical_table.read().repartition(max(n_output_files, 1))
            )
    logger.info("compacted %s: %d partitions that had %d files of %d bytes", *stats)
    return stats
