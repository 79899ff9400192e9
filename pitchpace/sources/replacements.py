"""Replace partitions of a table version by moving files on the executors::

    <version>/_pending/<token>/new/         staged partitions, in Spark's output layout
    <version>/_pending/<token>/partitions/  manifest of the partitions to replace or empty
    <version>/_superseded/<token>/          superseded files, kept for the retention period

New rows are fully written before any existing file moves, so they can be derived from the existing
data, and the next writer can resume an interrupted replacement. The partition manifest is never
collected to the driver.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from pitchpace.filesystem import SharedPath, file_prefix_options, generate_unique_token
from pitchpace.sources import task_files
from pitchpace.sources.commits import StagedWrite, Version
from pitchpace.sources.listing import repartition_listing

PENDING_FOLDER = "_pending"
SUPERSEDED_FOLDER = "_superseded"
FINISHED_MARKER = "_FINISHED"

_PARTITIONS = "partitions"


@dataclass(frozen=True)
class PartitionReplacement(StagedWrite):
    """A staged overwrite of selected partitions of ``version``."""

    version: Version

    @classmethod
    def of(cls, version: Version, token: str | None = None) -> PartitionReplacement:
        path = f"{version.path}/{PENDING_FOLDER}/{token or generate_unique_token()}"
        return cls(version.spark, path, version)

    @property
    def token(self) -> str:
        """The token in each new file name, which distinguishes new files from old ones on retry."""
        return posixpath.basename(self.path)

    @property
    def new_folder(self) -> str:
        return f"{self.path}/new"

    def name_partitions(self, folders: DataFrame) -> None:
        """Write the manifest of distinct partition folders to replace, relative to the version."""
        folders.write.options(**file_prefix_options(f"part-{self.token}")).text(
            f"{self.path}/{_PARTITIONS}"
        )

    def is_unfinished(self) -> bool:
        """Return whether the replacement is committed but not yet fully applied.

        An interrupted cleanup may leave any subset of the staging folder behind.
        """
        is_ready = self.is_committed() and self.file(_PARTITIONS).exists()
        return is_ready and not self.file(FINISHED_MARKER).exists()

    def complete(self) -> None:
        if not self.is_unfinished():
            return
        self.release_followers()
        superseded_folder = f"{SUPERSEDED_FOLDER}/{self.token}"
        self._move_files(
            posixpath.relpath(self.new_folder, self.version.path), superseded_folder
        )
        if self.version.file(superseded_folder).exists():
            self.version.file(f"{superseded_folder}/{FINISHED_MARKER}").write_text("")
        self.file(FINISHED_MARKER).write_text("")
        self.version.note_change()
        self.spark.catalog.refreshByPath(self.version.path)
        folder = SharedPath(self.spark, self.path)
        if folder.is_own():
            folder.remove_own()

    def append(self) -> None:
        """Append the staged files instead of committing them. Existing files remain current."""
        root = SharedPath(self.spark, self.version.path).uri()
        staged_folder = posixpath.relpath(self.new_folder, self.version.path)
        self._for_partitions(
            partial(task_files.add_to_partitions, root, staged_folder, self.token)
        )
        self.version.note_change()
        self.spark.catalog.refreshByPath(self.version.path)
        SharedPath(self.spark, self.path).remove_own()

    def _move_files(self, staged_folder: str, superseded_folder: str) -> None:
        root = SharedPath(self.spark, self.version.path).uri()
        self._for_partitions(
            partial(
                task_files.swap_partitions,
                root,
                staged_folder,
                superseded_folder,
                self.token,
            )
        )

    def _for_partitions(
        self, move_files: Callable[[task_files.Batches], task_files.Batches]
    ) -> None:
        folders = self.spark.read.text(f"{self.path}/{_PARTITIONS}").toDF("folder")
        repartition_listing(folders, "folder").mapInArrow(
            move_files, folders.schema
        ).count()


def list_pending_replacements(version: Version) -> list[PartitionReplacement]:
    """List replacements left by interrupted writes: unfinished, uncommitted or not cleaned up."""
    return [
        PartitionReplacement.of(version, token)
        for token in version.file(PENDING_FOLDER).child_names()
    ]
