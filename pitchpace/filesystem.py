"""File system operations that Spark's readers and writers do not provide.

The library only deletes paths it created during the current run (the same Python process).
These files and directories are identified by the run id in their names.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

RUN_ID = uuid.uuid4().hex[:12]

_CONCAT_CAPABILITY = "fs.capability.paths.concat"


def generate_unique_token() -> str:
    """Return a unique token for path names, prefixed with the run id to mark ownership."""
    return RUN_ID + uuid.uuid4().hex[:12]


def file_prefix_options(prefix: str) -> dict[str, str]:
    """Return Spark writer options that start output file names with ``prefix`` instead of "part"."""
    return {"mapreduce.output.basename": prefix}


class SharedPath:
    """A path on any file system accessible to the session: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._fs.makeQualified(self._path).toString()

    def plain_path(self) -> str:
        """Return the absolute path without the scheme or host."""
        return self._fs.makeQualified(self._path).toUri().getPath()

    def is_mounted(self) -> bool:
        """Return whether tasks access the path through a local or network mount."""
        return self.uri().startswith("file:")

    def is_own(self) -> bool:
        """Return whether the current run created this path."""
        return RUN_ID in self._path.getName()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def contains(self, relative_path: str) -> bool:
        return self._fs.exists(self._new_path(self._path, relative_path))

    def child_names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def stream_child_names(self) -> Iterator[str]:
        """Yield entry names lazily, holding one page of the directory listing at a time."""
        statuses = self._fs.listStatusIterator(self._path)
        while statuses.hasNext():
            yield statuses.next().getPath().getName()

    def size(self) -> int:
        """Return the total size in bytes of a file or directory tree, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._path).getLength() if self.exists() else 0
        )

    def modified_at(self) -> datetime:
        millis = self._fs.getFileStatus(self._path).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, UTC)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def rename_child(self, name: str, new_name: str) -> None:
        source, target = (
            self._new_path(self._path, child) for child in (name, new_name)
        )
        if not self._fs.rename(source, target):
            raise OSError(f"could not rename {name} in {self.uri()}")

    def can_concatenate(self) -> bool:
        """Return whether the file system can concatenate files without copying, as HDFS can."""
        return not self.is_mounted() and self._fs.hasPathCapability(
            self._path, _CONCAT_CAPABILITY
        )

    def concatenate_children(
        self, target_name: str, source_names: Sequence[str]
    ) -> None:
        """Move the contents of ``source_names`` to the end of ``target_name`` using native concat."""
        sources = self._gateway.new_array(self._new_path, len(source_names))
        for index, name in enumerate(source_names):
            sources[index] = self._new_path(self._path, name)
        self._fs.concat(self._new_path(self._path, target_name), sources)

    def remove_own(self) -> None:
        """Delete this path recursively. Raise ``PermissionError`` unless this run created it."""
        if not self.is_own():
            raise PermissionError(f"{self.uri()} was not made in this run")
        if not self._fs.delete(self._path, True) and self.exists():
            raise OSError(f"could not remove {self.uri()}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._fs.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()


@contextmanager
def work_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a unique temporary directory under ``parent`` and delete it if the block succeeds.

    On failure it is kept for inspection or recovery. Nothing else under ``parent`` is modified.
    """
    path = f"{parent}/{prefix}-{generate_unique_token()}"
    temp_dir = SharedPath(spark, path)
    temp_dir.make_folder()
    yield path
    temp_dir.remove_own()
