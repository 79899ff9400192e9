"""Versioned tables stored in Spark's native file layout, with one folder per overwrite.

An overwrite writes to a new folder, ``<table>/v<number>-<token>``, and a commit marker then makes
that version current. An interrupted write therefore leaves the previous version readable, and a
job can overwrite a table that it is reading. Appends and partition replacements modify the current
version in place. Writes never delete data: ``retention`` cleans up superseded files. Concurrent
writers to the same table are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from typing import Literal

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    java_method,
    left,
    lit,
    nullif,
    regexp_extract,
    spark_partition_id,
    substr,
    when,
)
from pyspark.sql.types import StructType

from pitchpace.concurrency import run_concurrently
from pitchpace.filesystem import SharedPath, file_prefix_options, generate_unique_token
from pitchpace.operators.joins import join_dimension
from pitchpace.schemas import conform_to_schema, empty_table
from pitchpace.session import short_arrow_rows, tune_for_small_files
from pitchpace.sources.commits import StagedWrite, Version, write_atomically
from pitchpace.sources.partition_writer import NULL_PARTITION_VALUE, write_partitions
from pitchpace.sources.replacements import (
    PartitionReplacement,
    list_pending_replacements,
)

WriteMode = Literal["overwrite", "append"]

# Maximum number of partitions to read by explicit path. Above it, list the whole table and join.
MAX_NAMED_PARTITIONS = 50_000

_LOOKUPS_PER_JOB = 64

_VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")
_GLOB_METACHARACTERS = re.compile(r"[{}\[\]*?\\]")

# The class that Spark's writers use to build and escape partition folder names.
_CATALOG_UTILS_CLASS = "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"

# On a mounted disk, Hadoop writes a checksum file for each data file, doubling the file count.
# Parquet already stores page-level checksums, so readers verify those instead.
_NO_CHECKSUM_FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_PAGE_CHECKSUM_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}


@dataclass(frozen=True)
class Table:
    """A table with a declared schema, stored under ``path``.

    Set ``tiny_partitions`` if a typical partition holds only kilobytes, so that write cost is
    dominated by file count rather than data size.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    tiny_partitions: bool = False

    def __post_init__(self) -> None:
        tune_for_small_files(self.spark)

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    @property
    def partitioned(self) -> Table:
        """A view of the same files that exposes every folder level as a partition column."""
        return self

    def partition_of(self, file_path: Column) -> list[Column]:
        """Extract the partition column values from the path of a data file."""

        def parse_partition_column(name: str) -> Column:
            raw_value = _extract_partition_value(file_path, name)
            value = _unescape_game_id(raw_value) if name == "game_id" else raw_value
            return value.cast(self.schema[name].dataType).alias(name)

        return [parse_partition_column(name) for name in self.partition_by]

    def versions(self) -> list[Version]:
        """List all stored versions, including uncommitted ones, by descending version number."""
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch,
            SharedPath(self.spark, self.path).child_names(),
        )
        version_folders = sorted(
            ((int(match[1]), match[0]) for match in matches if match), reverse=True
        )
        return [
            Version(self.spark, f"{self.path}/{folder}", n)
            for n, folder in version_folders
        ]

    def current(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(
            (version for version in self.versions() if version.is_committed()), None
        )

    def exists(self) -> bool:
        return self.current() is not None

    def read(self, game_id: str | None = None) -> DataFrame:
        """Read the current version, optionally filtered to one game."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        if game_id is not None and "game_id" in self.partition_by:
            return self.read_matching(
                self.spark.range(1).select(lit(game_id).alias("game_id"))
            )
        rows = self._scan(version.path)
        return rows if game_id is None else rows.filter(col("game_id") == game_id)

    def read_or_empty(self) -> DataFrame:
        return self.read() if self.exists() else empty_table(self.spark, self.schema)

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Read the rows matching the distinct ``keys``. A missing table yields an empty result.

        If the keys are the leading partition columns, other partitions are pruned before listing.
        """
        version = self.current()
        folders = self._partition_folders(version, keys) if version else []
        if folders is None:
            matching_rows = join_dimension(self.read(), keys, keys.columns, "left_semi")
            return matching_rows.select(*self.schema.names)
        if not folders:
            return empty_table(self.spark, self.schema)
        return self._scan(version.path, folders)

    def write(
        self, rows: DataFrame, mode: WriteMode = "overwrite", is_clustered: bool = False
    ) -> None:
        """Overwrite the table with ``rows``, or append them. See ``stage`` for ``is_clustered``."""
        if mode not in ("overwrite", "append"):
            raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
        version = self.recover() if mode == "append" else None
        if version is None:
            self.stage(rows, is_clustered).commit()
        elif self._is_written_by_arrow():
            staged = PartitionReplacement.of(version)
            with self._arrow_write(
                rows, staged.new_folder, staged.token, is_clustered
            ) as folders:
                staged.name_partitions(folders.distinct())
            staged.append()
        else:
            self._writer(rows, generate_unique_token(), is_clustered).mode(
                "append"
            ).save(version.path)
            version.note_change()

    def stage(self, rows: DataFrame, is_clustered: bool = False) -> Version:
        """Write ``rows`` as the next version without committing it.

        Set ``is_clustered`` to skip the shuffle when rows are already colocated by partition key.
        """
        current = self.current()
        token = generate_unique_token()
        number = 0 if current is None else current.number + 1
        version = Version(self.spark, f"{self.path}/v{number:05d}-{token}", number)
        if self._is_written_by_arrow():
            with self._arrow_write(rows, version.path, token, is_clustered) as folders:
                folders.count()
        else:
            self._writer(rows, token, is_clustered).save(version.path)
        return version

    def replace_partitions(
        self, rows: DataFrame, also: DataFrame | None = None, is_clustered: bool = False
    ) -> None:
        """Overwrite only the partitions present in ``rows``. This operation is idempotent.

        Partitions whose keys are in ``also`` are replaced even if they end up empty. If ``rows``
        are derived from this table, call ``recover`` before reading them.
        """
        write_atomically(
            self.spark, [partial(self.stage_partitions, rows, also, is_clustered)]
        )

    def stage_partitions(
        self, rows: DataFrame, also: DataFrame | None = None, is_clustered: bool = False
    ) -> StagedWrite:
        """Stage a ``replace_partitions`` write without committing it."""
        if not self.partition_by:
            raise ValueError(f"{self.name} has no partitions to replace")
        version = self.recover()
        if version is None:
            return self.stage(rows, is_clustered)
        replacement = PartitionReplacement.of(version)
        path = replacement.new_folder
        token = replacement.token
        if self._is_written_by_arrow():
            with self._arrow_write(rows, path, token, is_clustered) as folders:
                folders.count()
        else:
            self._writer(rows, token, is_clustered).save(path)
        keys = self.read_staged(replacement).select(*self.partition_by)
        keys = keys if also is None else keys.unionByName(also)
        replacement.name_partitions(self._folder_names(keys.distinct()))
        return replacement

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        """Read the rows written by ``stage`` or ``stage_partitions``. Valid only before commit."""
        return self._scan(
            staged.new_folder
            if isinstance(staged, PartitionReplacement)
            else staged.path
        )

    def recover(self) -> Version | None:
        """Complete any committed but interrupted replacement, and return the current version."""
        version = self.current()
        for replacement in list_pending_replacements(version) if version else []:
            replacement.complete()
        return version

    def clustered(
        self, rows: DataFrame, n_shuffle_partitions: int | None = None
    ) -> DataFrame:
        """Rebalance ``rows`` to write one file per table partition, or several for very large ones.

        Spark splits an oversized shuffle partition across all the table partitions it contains, so
        large inputs need a high enough ``n_shuffle_partitions``. It defaults to the session setting.
        """
        if self.partition_by:
            rows = rows.hint(
                "rebalance",
                *([n_shuffle_partitions] if n_shuffle_partitions else []),
                *self.partition_by,
            )
        if self.tiny_partitions:
            # Rebalancing is size-based and would assign thousands of tiny files to a single task.
            n_tasks = self.spark.sparkContext.defaultParallelism
            rows = rows.repartition(n_tasks, *self.partition_by, spark_partition_id())
        return rows

    def _is_written_by_arrow(self) -> bool:
        has_many_files = (
            "game_id" in self.partition_by and self.file_format == "parquet"
        )
        return has_many_files and SharedPath(self.spark, self.path).is_mounted()

    @contextmanager
    def _arrow_write(
        self, rows: DataFrame, path: str, token: str, is_clustered: bool
    ) -> Iterator[DataFrame]:
        """Yield a DataFrame that writes under the new ``path`` and returns each file's ``folder``.

        Evaluating the DataFrame performs the write, so run exactly one action on it.
        """
        root = SharedPath(self.spark, path)
        keys = self.partition_by
        root.make_folder()
        other_keys = [key for key in keys if key != "game_id"]
        string_columns = {
            key: nullif(col(key).cast("string"), lit("")) for key in other_keys
        }
        rows = conform_to_schema(
            rows if is_clustered else self.clustered(rows), self.schema
        )
        sorted_rows = self._as_stored(
            rows.withColumns(string_columns).sortWithinPartitions(*keys)
        )
        write_batches = partial(write_partitions, root.uri(), f"part-{token}", keys)
        has_frame_columns = {"frame_id", "player_id"} <= set(self.schema.names)
        with short_arrow_rows(self.spark) if has_frame_columns else nullcontext():
            yield sorted_rows.mapInArrow(write_batches, "folder string")

    def _writer(
        self, rows: DataFrame, token: str, is_clustered: bool
    ) -> DataFrameWriter:
        rows = rows if is_clustered else self.clustered(rows)
        writer = self._as_stored(conform_to_schema(rows, self.schema)).write.format(
            self.file_format
        )
        if self.file_format == "parquet":
            writer = writer.options(**_NO_CHECKSUM_FILE_OPTIONS)
        return writer.options(**file_prefix_options(f"part-{token}")).partitionBy(
            *self.partition_by
        )

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        is_partitioned_by_game = "game_id" in self.partition_by
        return (
            rows.withColumn("game_id", _escape_game_id(col("game_id")))
            if is_partitioned_by_game
            else rows
        )

    def _scan(self, base_path: str, folders: Sequence[str] = ()) -> DataFrame:
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        escaped_paths = [
            _GLOB_METACHARACTERS.sub(r"\\\g<0>", folder)
            for folder in folders or [base_path]
        ]
        rows = reader.options(basePath=base_path, **_PAGE_CHECKSUM_OPTIONS).load(
            escaped_paths
        )
        if "game_id" in self.partition_by:
            rows = rows.withColumn("game_id", _unescape_game_id(col("game_id")))
        return rows.select(*self.schema.names)

    def _folder_names(self, keys: DataFrame) -> DataFrame:
        path_segments = [
            _call_catalog_utils(
                "getPartitionPathString", lit(name), col(name).cast("string")
            )
            for name in keys.columns
        ]
        return self._as_stored(keys).select(
            concat_ws("/", *path_segments).alias("folder")
        )

    def _partition_folders(self, version: Version, keys: DataFrame) -> list[str] | None:
        """Return the existing partition folders for ``keys``, or None to fall back to a join.

        Existence checks run concurrently, since each is a round trip on an object store.
        """
        if tuple(keys.columns) != self.partition_by[: len(keys.columns)]:
            return None
        requested_folders = (
            self._folder_names(keys).limit(MAX_NAMED_PARTITIONS + 1).collect()
        )
        if len(requested_folders) > MAX_NAMED_PARTITIONS:
            return None
        names = sorted({row.folder for row in requested_folders})
        root = SharedPath(self.spark, version.path)

        def find_existing_paths(folder_names: list[str]) -> list[str]:
            return [
                f"{version.path}/{name}" for name in folder_names if root.contains(name)
            ]

        n_jobs = len(names) // _LOOKUPS_PER_JOB + 1
        jobs = [partial(find_existing_paths, names[i::n_jobs]) for i in range(n_jobs)]
        return list(chain(*run_concurrently(self.spark, jobs)))


def extract_partition_game_id(file_path: Column) -> Column:
    """Extract the ``game_id`` partition value from a file path, or null if there is none."""
    return _unescape_game_id(_extract_partition_value(file_path, "game_id"))


def publish_atomically(writes: Sequence[tuple[Table, DataFrame]]) -> None:
    """Overwrite several tables on one file system atomically: either all commit or none do."""
    write_atomically(
        writes[0][0].spark, [partial(table.stage, rows) for table, rows in writes]
    )


def audit_tables(tables: Sequence[Table]) -> DataFrame:
    """Return one row per table with its row count, current version and last write time."""

    def audit_table(table: Table) -> DataFrame:
        rows, version = table.read(), table.current()
        return rows.agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            lit(version.number).cast("long").alias("table_version"),
            lit(version.written_at()).alias("written_at"),
        )

    return reduce(DataFrame.unionByName, map(audit_table, tables))


def _extract_partition_value(file_path: Column, name: str) -> Column:
    raw_value = regexp_extract(file_path, f"/{name}=([^/]+)/", 1)
    return when(
        ~raw_value.isin("", NULL_PARTITION_VALUE),
        _call_catalog_utils("unescapePathName", raw_value),
    )


def _call_catalog_utils(method: str, *args: Column) -> Column:
    return java_method(lit(_CATALOG_UTILS_CLASS), lit(method), *args)


def _escape_game_id(game_id: Column) -> Column:
    """Prepend an underscore to game IDs that are empty or already start with one.

    Spark reads both an empty partition value and its underscore-prefixed null sentinel as null.
    """
    is_reserved = left(game_id, lit(1)).isin("", "_")
    return when(is_reserved, concat(lit("_"), game_id)).otherwise(game_id)


def _unescape_game_id(stored: Column) -> Column:
    return when(stored.startswith("_"), substr(stored, lit(2))).otherwise(stored)
