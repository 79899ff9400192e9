"""Executor-side file I/O for operations that Spark's built-in data sources do not support.

Spark's file listing omits empty and hidden files, its readers cannot identify which file is corrupt
or split a CSV file with quoted newlines, and its writers cannot set file names. These functions
are used with ``mapInArrow`` and are safe to rerun on task retry. They are pickled by value, so the
package does not need to be installed on the executors.
"""

from __future__ import annotations

import bz2
import codecs
import os
import posixpath
import shutil
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import csv, fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

_ROWS_PER_BATCH = 2000
_BYTES_PER_READ = 1 << 20

FILE_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size": pa.int64(),
        "file_text": pa.string(),
        "is_folder": pa.bool_(),
    }
)
ROW_GROUP_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "n_rows": pa.int64(),
        "lowest": pa.binary(),
        "highest": pa.binary(),
    }
)
_FILE_PATH_SCHEMA = pa.schema({"file_path": pa.string()})
_LINE_SCHEMA = pa.schema(
    {"file_path": pa.string(), "line_no": pa.int64(), "line_text": pa.string()}
)


class _CorruptFileError(Exception):
    """The bzip2 data is invalid or truncated. Unlike an I/O failure, this is not retryable."""


def list_names(root: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """List the child paths of each ``file_path`` folder under ``root``, in batches."""
    filesystem, base_path = resolve_filesystem(root)
    folders = _iter_file_paths(batches)
    rows = (
        (f"{path}/{name}",)
        for path in folders
        for name in _iter_entry_names(filesystem, f"{base_path}/{path}")
    )
    return _to_record_batches(rows, _FILE_PATH_SCHEMA)


def describe_entries(root: str, text_suffix: str | None, batches: Batches) -> Batches:
    """Return a ``FILE_ENTRY_SCHEMA`` row for each ``file_path`` that still exists."""
    filesystem, base_path = resolve_filesystem(root)

    def iter_entries() -> Iterator[tuple]:
        for path in _iter_file_paths(batches):
            info = filesystem.get_file_info(f"{base_path}/{path}")
            if info.is_file or info.type == fs.FileType.Directory:
                should_read_text = (
                    info.is_file and text_suffix and path.endswith(text_suffix)
                )
                text = _read_text(filesystem, info.path) if should_read_text else None
                yield path, info.mtime, info.size, text, not info.is_file

    return _to_record_batches(iter_entries(), FILE_ENTRY_SCHEMA)


def read_lines(root: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Stream numbered lines from the bzip2 file at each ``file_path``.

    If a file is corrupt, its output ends with a row whose line number and text are null.
    """
    filesystem, base_path = resolve_filesystem(root)
    for path in _iter_file_paths(batches):
        with filesystem.open_input_stream(
            f"{base_path}/{path}", compression=None
        ) as stream:
            try:
                yield from iter_numbered_lines(path, _decompress_bz2(stream))
            except _CorruptFileError:
                yield pa.record_batch([[path], [None], [None]], schema=_LINE_SCHEMA)


def iter_numbered_lines(
    path: str, chunks: Iterable[bytes], start_line_no: int = 1
) -> Iterator[pa.RecordBatch]:
    """Yield the lines in consecutive ``chunks`` of a file, numbered from ``start_line_no``."""
    for lines in _iter_line_arrays(chunks):
        paths = pa.repeat(path, len(lines))
        line_numbers = start_line_no + np.arange(len(lines))
        yield pa.record_batch([paths, line_numbers, lines], schema=_LINE_SCHEMA)
        start_line_no += len(lines)


def read_row_groups(
    root: str, column: str, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Read row group statistics (``ROW_GROUP_SCHEMA``) from each ``file_path``'s Parquet footer.

    The bounds are the min and max of the string ``column``, or null if the footer lacks them. Files
    without a footer, such as those from an interrupted write, have no readable rows and are skipped.
    """
    filesystem, base_path = resolve_filesystem(root)

    def iter_stats(path: str) -> Iterator[tuple]:
        try:
            footer = pq.read_metadata(f"{base_path}/{path}", filesystem=filesystem)
        except pa.ArrowInvalid:
            return
        for group in map(footer.row_group, range(footer.num_row_groups)):
            chunks = map(group.column, range(group.num_columns))
            stats = next(
                (c.statistics for c in chunks if c.path_in_schema == column), None
            )
            has_string_bounds = (
                stats and stats.has_min_max and stats.physical_type == "BYTE_ARRAY"
            )
            yield path, group.num_rows, *(
                (stats.min_raw, stats.max_raw) if has_string_bounds else [None] * 2
            )

    return _to_record_batches(
        (row for path in _iter_file_paths(batches) for row in iter_stats(path)),
        ROW_GROUP_SCHEMA,
    )


def read_csv_ranges(uri: str, columns: Sequence[str], batches: Batches) -> Batches:
    """Read the complete CSV records in each ``start`` to ``stop`` byte range as string columns."""
    filesystem, path = resolve_filesystem(uri)
    parse_options = csv.ParseOptions(
        newlines_in_values=True, ignore_empty_lines=len(columns) > 1
    )
    convert_options = csv.ConvertOptions(
        column_types=dict.fromkeys(columns, pa.string()),
        null_values=[""],
        strings_can_be_null=True,
        quoted_strings_can_be_null=False,
    )
    with filesystem.open_input_file(path) as file:
        for row in _rows(batches):
            # Include the newline before the range; it terminates the header prepended below.
            content = file.read_at(row["stop"] - row["start"] + 1, row["start"] - 1)
            is_terminated = content.endswith(b"\n") or row["stop"] == file.size()
            if (
                not (content.startswith(b"\n") and is_terminated)
                or content.count(b'"') % 2
            ):
                raise ValueError(
                    f"{path} has changed since its record offsets were written"
                )
            content = ",".join(columns).encode() + content
            read_options = csv.ReadOptions(use_threads=False, block_size=len(content))
            records = csv.read_csv(
                pa.BufferReader(content), read_options, parse_options, convert_options
            )
            yield from records.to_batches(_ROWS_PER_BATCH)


def compress_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Compress each ``content`` value into its own bzip2 stream. The streams can be concatenated."""
    for batch in batches:
        compressed = [
            bz2.compress(content.as_py(), compresslevel=1)
            for content in batch["content"]
        ]
        column_index = batch.schema.get_field_index("content")
        yield batch.set_column(
            column_index, "content", pa.array(compressed, pa.binary())
        )


def write_files(root: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Write the ``content`` of consecutive rows to their shared ``file_path``, and yield the paths.

    Each file is written under a temporary name and then renamed, so failed or retried tasks are safe.
    """
    filesystem, base_path = resolve_filesystem(root)
    for path, chunks in groupby(_rows(batches), key=itemgetter("file_path")):
        target = f"{base_path}/{path}"
        temp_path = f"{base_path}/.{uuid.uuid4().hex}.unfinished"
        filesystem.create_dir(posixpath.dirname(target))
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk["content"] or b"")
        filesystem.move(temp_path, target)
        yield pa.record_batch({"file_path": pa.array([path], pa.string())})


def copy_to_offsets(
    root: str, target: str, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Copy each ``file_path`` to offset ``start`` in ``target``, a shared file on a mounted disk."""
    _, base_path = resolve_filesystem(root)
    with os.fdopen(
        os.open(f"{base_path}/{target}", os.O_WRONLY | os.O_CREAT, 0o666), "wb"
    ) as output_file:
        for batch in batches:
            for row in batch.to_pylist():
                output_file.seek(row["start"])
                with open(f"{base_path}/{row['file_path']}", "rb") as part_file:
                    shutil.copyfileobj(part_file, output_file, _BYTES_PER_READ)
            yield batch


def copy_in_order(root: str, target: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Concatenate each ``file_path`` into ``target`` in input order."""
    filesystem, base_path = resolve_filesystem(root)
    with filesystem.open_output_stream(
        f"{base_path}/{target}", compression=None
    ) as output_file:
        for batch in batches:
            for path in _iter_file_paths([batch]):
                with filesystem.open_input_stream(
                    f"{base_path}/{path}", compression=None
                ) as part_file:
                    shutil.copyfileobj(part_file, output_file, _BYTES_PER_READ)
            yield batch


def swap_partitions(
    root: str, new: str, retired: str, token: str, batches: Batches
) -> Batches:
    """Move each ``folder``'s files under ``retired``, then move in its staged files from ``new``.

    New files have ``token`` in their names, so a retry leaves them in place.
    """
    filesystem, base_path = resolve_filesystem(root)

    def move_files(source: str, target: str, are_new: bool) -> None:
        names = [
            name
            for name in _iter_entry_names(filesystem, source)
            if (token in name) == are_new
        ]
        if names:
            filesystem.create_dir(target)
        for name in names:
            filesystem.move(f"{source}/{name}", f"{target}/{name}")

    for batch in batches:
        for folder in batch["folder"].to_pylist():
            move_files(
                f"{base_path}/{folder}",
                f"{base_path}/{retired}/{folder}",
                are_new=False,
            )
            move_files(
                f"{base_path}/{new}/{folder}", f"{base_path}/{folder}", are_new=True
            )
        yield batch


def add_to_partitions(root: str, new: str, token: str, batches: Batches) -> Batches:
    """Move staged files with ``token`` in their names from ``new`` into each partition ``folder``."""
    filesystem, base_path = resolve_filesystem(root)
    for batch in batches:
        for folder in batch["folder"].to_pylist():
            source, target = f"{base_path}/{new}/{folder}", f"{base_path}/{folder}"
            filesystem.create_dir(target)
            for name in [
                name for name in _iter_entry_names(filesystem, source) if token in name
            ]:
                filesystem.move(f"{source}/{name}", f"{target}/{name}")
        yield batch


def remove_files(root: str, run_id: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Delete each ``file_path`` with ``run_id`` in its name, and add an ``is_removed`` column."""
    filesystem, base_path = resolve_filesystem(root)
    for batch in batches:
        paths = [f"{base_path}/{path}" for path in _iter_file_paths([batch])]
        delete_mask = [run_id in posixpath.basename(path) for path in paths]
        for path, should_delete in zip(paths, delete_mask, strict=True):
            if should_delete and filesystem.get_file_info(path).is_file:
                filesystem.delete_file(path)
        yield batch.append_column("is_removed", pa.array(delete_mask, pa.bool_()))


def resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    if root.startswith("file:"):
        return fs.LocalFileSystem(), root.removeprefix("file:")
    return fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))


def can_open(root: str) -> bool:
    """Return whether Arrow supports this folder's file system and can access the folder."""
    try:
        filesystem, base_path = resolve_filesystem(root)
        return filesystem.get_file_info(base_path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _iter_file_paths(batches: Batches) -> Iterator[str]:
    for batch in batches:
        yield from batch["file_path"].to_pylist()


def _read_text(filesystem: fs.FileSystem, path: str) -> str | None:
    with filesystem.open_input_stream(path, compression=None) as stream:
        try:
            return stream.read().decode()
        except UnicodeDecodeError:
            return None


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_rows, strict=True)), schema=schema)


def _iter_entry_names(filesystem: fs.FileSystem, folder: str) -> Iterator[str]:
    if not isinstance(filesystem, fs.LocalFileSystem):
        entries = filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        )
        yield from (entry.base_name for entry in entries)
    elif os.path.isdir(folder):
        with os.scandir(folder) as entries:
            yield from (entry.name for entry in entries)


def _decompress_bz2(stream: pa.NativeFile) -> Iterator[bytes]:
    """Decompress multi-stream bzip2. Unlike ``bz2.open``, never treat a corrupt later stream as EOF."""
    decompressor, compressed = None, b""
    while (decompressor and not decompressor.needs_input) or (
        compressed := compressed or stream.read(_BYTES_PER_READ)
    ):
        decompressor = decompressor or bz2.BZ2Decompressor()
        try:
            content = decompressor.decompress(compressed, _BYTES_PER_READ)
        except OSError as error:
            raise _CorruptFileError from error
        yield content
        decompressor, compressed = (
            (None, decompressor.unused_data)
            if decompressor.eof
            else (decompressor, b"")
        )
    if decompressor:
        raise _CorruptFileError


def _iter_line_arrays(chunks: Iterable[bytes]) -> Iterator[pa.Array]:
    """Yield the lines completed by each chunk, split in Arrow to avoid per-line Python overhead."""
    line_buffer = []
    for text in codecs.iterdecode(chunks, "utf-8-sig", errors="replace"):
        complete_lines, line_break, remainder = text.rpartition("\n")
        if line_break:
            yield _split_lines("".join([*line_buffer, complete_lines]))
            line_buffer = []
        line_buffer.append(remainder)
    if last_line := "".join(line_buffer):
        yield _split_lines(last_line)


def _split_lines(text: str) -> pa.Array:
    return pc.ascii_rtrim(pc.split_pattern(pa.array([text]), "\n").flatten(), "\r")
