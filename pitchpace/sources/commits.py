"""Staged writes that each use a separate folder and become visible through a commit marker file."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from pitchpace.concurrency import run_concurrently
from pitchpace.filesystem import SharedPath

_COMMIT_MARKER = "_COMMITTED"
_LEADER_FILE = "_COMMITTED_WITH"
_FOLLOWERS_FILE = "_COMMITS_ALSO"
_CHANGED_FILE = "_CHANGED"


@dataclass(frozen=True)
class StagedWrite:
    """A fully written folder that readers ignore until it is committed."""

    spark: SparkSession
    path: str

    def commit(self) -> None:
        self.file(_COMMIT_MARKER).write_text("")

    def complete(self) -> None:
        """Run any post-commit steps. This operation is idempotent."""

    def lead(self, followers: Sequence[StagedWrite]) -> None:
        """Link ``followers`` to this write so that its commit atomically commits them too."""
        for follower in followers:
            follower.file(_LEADER_FILE).write_text(
                posixpath.relpath(self.path, follower.path)
            )
        if followers:
            paths = (
                posixpath.relpath(follower.path, self.path) for follower in followers
            )
            self.file(_FOLLOWERS_FILE).write_text("\n".join(paths))

    def release_followers(self) -> None:
        """Write follower markers missed by an interrupted commit, before this folder is deleted."""
        if self.is_committed() and self.file(_FOLLOWERS_FILE).exists():
            for path in self.file(_FOLLOWERS_FILE).read_text().splitlines():
                if (
                    self.file(path).exists()
                    and not self.file(f"{path}/{_COMMIT_MARKER}").exists()
                ):
                    StagedWrite(self.spark, f"{self.path}/{path}").commit()

    def is_committed(self) -> bool:
        return self._deciding_marker().exists()

    def committed_at(self) -> datetime:
        return self._deciding_marker().modified_at()

    def file(self, name: str) -> SharedPath:
        """Return the path of a sidecar file. Readers skip names that start with an underscore."""
        return SharedPath(self.spark, f"{self.path}/{name}")

    def _deciding_marker(self) -> SharedPath:
        own_marker = self.file(_COMMIT_MARKER)
        leader_file = self.file(_LEADER_FILE)
        if own_marker.exists() or not leader_file.exists():
            return own_marker
        return self.file(f"{leader_file.read_text()}/{_COMMIT_MARKER}")


@dataclass(frozen=True)
class Version(StagedWrite):
    """A stored version of a table. Version numbers start at 0."""

    number: int

    def note_change(self) -> None:
        self.file(_CHANGED_FILE).write_text("")

    def written_at(self) -> datetime:
        """Return the time of the latest append or replacement, falling back to the commit time."""
        change_marker = self.file(_CHANGED_FILE)
        return (
            change_marker.modified_at()
            if change_marker.exists()
            else self.committed_at()
        )


def commit_atomically(staged_writes: Sequence[StagedWrite]) -> None:
    """Atomically commit writes on the same file system using the first write's commit marker.

    The other writes then get their own markers, so the first folder can be deleted later.
    """
    staged_writes[0].lead(staged_writes[1:])
    for write in staged_writes:
        write.commit()


def write_atomically(
    spark: SparkSession, stage_fns: Sequence[Callable[[], StagedWrite]]
) -> None:
    """Stage several writes concurrently, then commit them atomically.

    No table changes during staging, so the writes can safely read the tables they modify.
    """
    staged_writes = run_concurrently(spark, stage_fns)
    commit_atomically(staged_writes)
    run_concurrently(spark, [write.complete for write in staged_writes])
