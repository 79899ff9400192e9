"""List folders of any size as a DataFrame, including the empty and hidden files that Spark skips.

Each folder's names are fetched from a single paginated iterator and distributed across tasks, which
perform the slow per-path metadata lookups. Traversal is breadth-first: subfolders are listed in
parallel in the next pass, so there is one pass per level of the tree.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial, reduce
from itertools import count, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from pitchpace.concurrency import run_concurrently
from pitchpace.filesystem import SharedPath
from pitchpace.scratch import saved, scratch_folder
from pitchpace.sources import task_files

NAMES_PER_PAGE = 20_000

_MAX_TASKS_PER_CORE = 4
_HIDDEN_FILE_PATTERN = r"/[._][^/]*\z"
_FILE_ENTRY_SCHEMA = from_arrow_schema(task_files.FILE_ENTRY_SCHEMA)


def list_files(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    text_suffix: str | None = None,
    hidden: bool = True,
) -> DataFrame:
    """Recursively list the files in ``folders`` under ``root``, skipping missing folders.

    Returns ``file_path`` (relative to the root), ``modified_at``, ``size`` and ``file_text``, which
    is null unless the name ends in ``text_suffix`` and the file is valid UTF-8. The listing is
    materialized, so later file changes do not affect it. If ``hidden`` is false, files and folders
    whose names start with a dot or an underscore are neither looked up nor traversed.
    """
    root_path = SharedPath(spark, root)
    list_names = partial(task_files.list_names, root_path.uri())

    def list_children(parent_folders: DataFrame) -> DataFrame:
        return parent_folders.mapInArrow(list_names, "file_path string")

    existing_folders = [folder for folder in folders if root_path.contains(folder)]
    if root_path.is_mounted():
        indices = spark.range(
            len(existing_folders), numPartitions=max(len(existing_folders), 1)
        )
        folder_path = lit(existing_folders).cast("array<string>")[col("id")]
        paths = list_children(indices.select(folder_path.alias("file_path")))
    else:
        paths = _list_names_paginated(spark, root, existing_folders)

    levels = []
    while True:
        included_paths = (
            paths
            if hidden
            else paths.where(~col("file_path").rlike(_HIDDEN_FILE_PATTERN))
        )
        levels.append(look_up(root, included_paths, text_suffix))
        subfolders = levels[-1].where("is_folder").select("file_path")
        if not subfolders.count():
            return (
                reduce(DataFrame.union, levels).where("NOT is_folder").drop("is_folder")
            )
        paths = list_children(repartition_listing(subfolders, "file_path"))


def look_up(root: str, paths: DataFrame, text_suffix: str | None = None) -> DataFrame:
    """Materialize the ``list_files`` columns and ``is_folder`` for each existing ``file_path``."""
    uri = SharedPath(paths.sparkSession, root).uri()
    describe = partial(task_files.describe_entries, uri, text_suffix)
    return saved(
        repartition_listing(paths, "file_path").mapInArrow(describe, _FILE_ENTRY_SCHEMA)
    )


def repartition_listing(entries: DataFrame, *keys: str) -> DataFrame:
    """Repartition to an explicit count, since a listing's byte size understates the work per row."""
    spark = entries.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    return entries.repartition(
        min(max(shuffle_partitions, cores), _MAX_TASKS_PER_CORE * cores), *keys
    )


def _list_names_paginated(
    spark: SparkSession, root: str, folders: Sequence[str]
) -> DataFrame:
    """List remote folders on the driver with Hadoop's iterator, as tasks cannot paginate them.

    Each page is written to the shared scratch folder before the next is fetched.
    """
    pages_folder = scratch_folder(spark, "listing")
    SharedPath(spark, pages_folder).make_folder()

    def write_pages(folder_index: int, folder: str) -> None:
        names = SharedPath(spark, f"{root}/{folder}").stream_child_names()
        lines = (json.dumps({"file_path": f"{folder}/{name}"}) for name in names)
        for page in count():
            if not (text := "\n".join(islice(lines, NAMES_PER_PAGE))):
                return
            SharedPath(spark, f"{pages_folder}/{folder_index}-{page}.json").write_text(
                text
            )

    run_concurrently(
        spark, [partial(write_pages, *item) for item in enumerate(folders)]
    )
    return spark.read.schema("file_path string").json(pages_folder)
