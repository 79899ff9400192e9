"""Read WARC files into a DataFrame of records."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pitchpace.llm.batches import CHUNK_BYTES, Batches, map_batches
from pitchpace.sources.task_files import resolve_filesystem

_SCHEMA = "path string, warc_headers string, http_headers string, payload binary, error string"
_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "warc_headers": pa.string(),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

# Magic bytes of a gzip member (RFC 1952), and the zlib wbits value that selects the gzip format.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS
_COMPRESSED_CHUNK_BYTES = 1 << 14

_VERSION = re.compile(rb"WARC/\d+\.\d+\r?\n")
_CONTENT_LENGTH = re.compile(rb"\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files from ``path`` (a folder or glob), one row per record.

    The columns are ``path``, ``warc_headers``, ``http_headers`` (null unless the record holds an
    HTTP response), ``payload`` and ``error``. Files are streamed one record at a time. Each corrupt
    section produces one row with only ``path`` and ``error`` set, and reading resumes at the next
    record or gzip member. An empty folder produces no rows.
    """
    return map_batches(
        spark.read.format("binaryFile").load(path).select("path"), _read, _SCHEMA
    )


def _read(batches: Batches) -> Batches:
    buffered_rows, n_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for record in _read_file_records(path):
            buffered_rows.append({"path": path} | record)
            n_bytes += sum(map(len, record.values()))
            if n_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffered_rows, _ARROW_SCHEMA)
                buffered_rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, _ARROW_SCHEMA)


def _read_file_records(path: str) -> Iterator[dict]:
    filesystem, file_path = resolve_filesystem(path)
    with filesystem.open_input_file(file_path) as raw:
        stream = io.BufferedReader(
            _GzipMemberReader(raw) if file_path.endswith(".gz") else raw, CHUNK_BYTES
        )
        in_corrupt_section = False
        while True:
            try:
                if (record := _read_next_record(stream)) is None:
                    return
            except ValueError as error:
                record = {"error": str(error)}
            if not (in_corrupt_section and "error" in record):
                yield record
            in_corrupt_section = "error" in record


def _read_next_record(stream: BinaryIO) -> dict | None:
    """Parse the next record, or return None at EOF.

    Raises ValueError on corrupt input, but only after consuming some of it, so retries make progress.
    """
    while (warc_headers := stream.readline(CHUNK_BYTES)).isspace():
        pass
    if not warc_headers:
        return None
    if not _VERSION.fullmatch(warc_headers):
        raise ValueError("a record does not start with a WARC version")
    while (line := stream.readline()).strip():
        warc_headers += line
    if not (length_match := _CONTENT_LENGTH.search(warc_headers)):
        raise ValueError("a record has no Content-Length")
    block = _read_exactly(stream, int(length_match[1]))
    record = {
        "warc_headers": warc_headers.decode(errors="replace").rstrip(),
        "payload": block,
    }
    if block.startswith(b"HTTP/"):
        http_headers, *body = _BLANK_LINE.split(block, maxsplit=1)
        record.update(
            http_headers=http_headers.decode("latin-1").rstrip(), payload=b"".join(body)
        )
    return record


class _GzipMemberReader(io.RawIOBase):
    """Decompressing reader for a gzip file. A corrupt member raises once and is then skipped."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._member_start = 0
        self._packed = b""
        self._member = None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content:
            compressed = self._packed or self._file.read(_COMPRESSED_CHUNK_BYTES)
            if self._member is None:
                if not compressed:
                    break
                self._member_start = self._file.tell() - len(compressed)
                self._member = zlib.decompressobj(_GZIP_WINDOW_BITS)
            try:
                content = self._member.decompress(compressed, len(buffer))
                if not (compressed or content or self._member.eof):
                    raise zlib.error("it is cut off")
            except zlib.error as error:
                self._skip_member()
                raise ValueError(f"a gzip member is damaged: {error}") from error
            self._packed = self._member.unconsumed_tail
            if self._member.eof:
                self._packed, self._member = self._member.unused_data, None
        buffer[: len(content)] = content
        return len(content)

    def _skip_member(self) -> None:
        self._packed, self._member = b"", None
        for start in range(self._member_start + 1, self._size, _COMPRESSED_CHUNK_BYTES):
            self._file.seek(start)
            offset = self._file.read(_COMPRESSED_CHUNK_BYTES + len(_GZIP_MAGIC)).find(
                _GZIP_MAGIC
            )
            if offset >= 0:
                self._file.seek(start + offset)
                return


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes.

    Reads in chunks so that a corrupt length cannot allocate more memory than the file has data.
    """
    chunks = []
    while length:
        chunks.append(stream.read(min(length, CHUNK_BYTES)))
        if not chunks[-1]:
            raise ValueError("the last record is cut off")
        length -= len(chunks[-1])
    return b"".join(chunks)
