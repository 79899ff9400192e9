"""Caching and checkpointing helpers for intermediate results that tolerate executor loss.

``cached`` preserves lineage, so lost blocks are recomputed. The other helpers truncate it, and
therefore write to the shared directory set in ``spark.checkpoint.dir``. Tables written by ``saved``
are deleted when the enclosing ``scratch_scope`` ends; outside a scope, they are not cleaned up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pitchpace.filesystem import SharedPath, generate_unique_token, work_folder
from pitchpace.session import CHECKPOINT_SETTING, shared_folder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting the checkpoint directory if unset."""
    root = shared_folder(spark)
    if root is None:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_shared_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for output that must outlive the call."""
    return f"{shared_root(spark)}/{prefix}-{generate_unique_token()}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path that is cleaned up with the active ``scratch_scope``, if any."""
    return f"{_scope.get() or shared_root(spark)}/{prefix}-{generate_unique_token()}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables written by ``saved`` within the block when it exits successfully."""
    with work_folder(spark, shared_root(spark), "scope") as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def run_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in order, checkpointing each result to Parquet.

    Only the final result is retained. Earlier checkpoints and each step's scratch tables are
    deleted as soon as they are no longer needed.
    """
    spark, previous_dir = rows.sparkSession, None
    for step in steps:
        step_dir = scratch_folder(spark, "step")
        with scratch_scope(spark):
            rows = _checkpoint_to_parquet(step(rows), step_dir)
        if previous_dir:
            SharedPath(spark, previous_dir).remove_own()
        previous_dir = step_dir
    return rows


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to avoid recomputation."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def saved(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet so that Spark has accurate size statistics.

    A regular checkpoint keeps the planner's size estimate. For the output of a Python function,
    that can be far too low, causing Spark to broadcast it regardless of its actual size.
    """
    return _checkpoint_to_parquet(rows, scratch_folder(rows.sparkSession, "saved"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block, preserving partitioning.

    A DataFrame that the caller has already cached is left unchanged.
    """
    level = rows.storageLevel
    if level.useMemory or level.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def spilled(rows: DataFrame) -> Iterator[DataFrame]:
    """Store ``rows`` as Parquet for the duration of the block, so readers can prune columns."""
    spark = rows.sparkSession
    with work_folder(spark, shared_root(spark), "spill") as spill_dir:
        yield _checkpoint_to_parquet(rows, f"{spill_dir}/rows")


def _checkpoint_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
