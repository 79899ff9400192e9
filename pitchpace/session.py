"""Spark session setup and tuning. Pass externally created sessions through ``prepared`` first."""

from __future__ import annotations

import atexit
import os
import re
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These jobs generate more classes than the default limit of 100 and would thrash the cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.ui.enabled": "false",
}

# Lower bound, since executors may still be starting when defaultParallelism is read.
_MIN_LISTING_TASKS = 32

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_UNLIMITED = str(2**31 - 1)


def get_spark(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to spark-submit."""
    conf = dict(DEFAULT_SETTINGS)
    if master:
        conf["spark.master"] = master
    if master and is_local(master):
        conf |= _local_mode_settings()
    builder = SparkSession.builder.appName("pitchpace")
    return prepared(builder.config(map={**conf, **(settings or {})}).getOrCreate())


def prepared(spark: SparkSession) -> SparkSession:
    """Set a temporary checkpoint directory, deleted at exit, on a local session that has none.

    Cluster sessions and sessions with a configured directory are left unchanged.
    """
    if shared_folder(spark) is None and is_local(spark.sparkContext.master):
        temp_dir = tempfile.TemporaryDirectory(
            prefix="pitchpace-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        spark.sparkContext.setCheckpointDir(temp_dir.name)
    return spark


def tune_for_small_files(spark: SparkSession) -> None:
    """Tune the session for tables of many small, dense files, preserving explicit settings.

    By default, Spark launches one task per listed directory, which costs far more than the listing.
    It also assigns each task 128 MB of Parquet: over ten million frames, too many to sort in
    memory. The file open cost is reduced proportionally, so a task still reads as many small files.
    """
    listing_tasks = max(_MIN_LISTING_TASKS, 2 * spark.sparkContext.defaultParallelism)
    defaults = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.files.openCostInBytes": "512k",
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def short_arrow_rows(spark: SparkSession) -> Iterator[None]:
    """Limit this thread's Arrow batches by row count only, unless the session sets a byte limit.

    Spark otherwise checks the batch size after every row. For narrow rows such as frames, that
    costs as much as the conversion itself.
    """
    sc = spark.sparkContext
    previous_limit = sc.getLocalProperty(_ARROW_BATCH_BYTES)
    sc.setLocalProperty(_ARROW_BATCH_BYTES, _UNLIMITED)
    try:
        yield
    finally:
        sc.setLocalProperty(_ARROW_BATCH_BYTES, previous_limit)


def shared_folder(spark: SparkSession) -> str | None:
    """Return the session's checkpoint directory, if configured."""
    return (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def is_local(master: str) -> bool:
    """Return whether ``master`` specifies local mode (a single JVM)."""
    return re.fullmatch(r"local(\[.*\])?", master) is not None


def _local_mode_settings() -> dict[str, str]:
    """Return overrides for local mode, where Spark's default task counts only add overhead."""
    cores = str(os.cpu_count() or 1)
    return {
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        "spark.sql.artifact.isolation.enabled": "false",
    }
