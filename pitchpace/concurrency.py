"""Run independent Spark jobs concurrently so that small jobs do not wait on each other."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run jobs concurrently and return results in input order. Wait for all jobs before raising."""
    with ThreadPoolExecutor() as pool:
        targets = [inheritable_thread_target(spark)(job) for job in jobs]
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
