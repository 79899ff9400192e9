"""Unpacking a bzip2 file from any byte on, inside tasks.

Such a file is a series of streams, and a stream is a header, blocks that unpack on their own, and
an end mark. Blocks and end marks begin at any bit, with 48 fixed bits and then a checksum. A block
belongs to the range of bytes in which it begins.
"""

from __future__ import annotations

import bz2
import re
import sys
from collections.abc import Iterator
from itertools import chain, pairwise, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle

from pitchpace.sources.task_files import (
    Batches,
    iter_numbered_lines,
    resolve_filesystem,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_SCAN_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "start": pa.int64(),
        "is_sound": pa.bool_(),
        "n_blocks": pa.int64(),
        "n_breaks": pa.int64(),
        "checksum": pa.int64(),
        "ends_in_break": pa.bool_(),
    }
)

# The format's marks for a block and for the end of a stream, and the header of a stream.
_BLOCK, _END = 0x314159265359, 0x177245385090
_HEADER = re.compile(rb"BZh[1-9]")
_MARK_BITS = 48
_CHECKSUM_BITS = 32
_HEADER_BYTES = 4

# A block holds 900 kB at most, so a window of this size without a mark is not part of one.
_WINDOW_BYTES = 2 << 20


class _BlockBoundaryError(Exception):
    """The marks do not delimit whole blocks: by damage, or because data looks like a mark."""


class _Marker(NamedTuple):
    bit: int
    kind: int
    checksum: int


def survey_ranges(root: str, batches: Batches) -> Batches:
    """For rows of ``file_path``, ``start`` and ``stop``: a ``SURVEYED_RANGE`` each.

    The checksum turns left by a bit for each block, and takes in that of every block and end mark.
    Over a whole and intact file it comes to zero.
    """
    files, base = resolve_filesystem(root)
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with files.open_input_file(f"{base}/{row['file_path']}") as file:
            try:
                found = _scan_range(file, row["start"], row["stop"]) | {
                    "is_sound": True
                }
            except _BlockBoundaryError:
                found = {"is_sound": False}
        yield pa.RecordBatch.from_pylist([row | found], RANGE_SCAN_SCHEMA)


def read_ranges(root: str, batches: Batches) -> Batches:
    """For sound ranges with ``breaks_before``: the numbered lines that follow their line breaks.

    The last of those lines may end in a later range. The first range also has the first line.
    """
    files, base = resolve_filesystem(root)
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        begun = row["breaks_before"] + 1
        first = begun + (row["start"] > 0)
        last = begun + row["n_breaks"]
        with files.open_input_file(f"{base}/{row['file_path']}") as file:
            spans = _iter_marker_pairs(file, row["start"])
            blocks = (
                _decompress_block(file, mark, after)
                for mark, after in spans
                if mark.kind == _BLOCK
            )
            for lines in iter_numbered_lines(row["file_path"], blocks, begun):
                numbers = lines["line_no"].to_numpy()
                yield lines.filter((first <= numbers) & (numbers <= last))
                if numbers[-1] >= last:
                    break


def _scan_range(file: pa.NativeFile, start: int, stop: int) -> dict:
    if start == 0:
        _validate_stream_boundary(file, 0, next(_find_markers(file, 0), None))
    found = {"n_blocks": 0, "n_breaks": 0, "checksum": 0}
    for mark, after in takewhile(
        lambda span: span[0].bit < 8 * stop, _iter_marker_pairs(file, start)
    ):
        if mark.kind == _BLOCK:
            content = _decompress_block(file, mark, after)
            before = found["checksum"]
            found["n_blocks"] += 1
            found["n_breaks"] += content.count(b"\n")
            found["ends_in_break"] = content.endswith(b"\n")
            found["checksum"] = _low_bits(
                before << 1 | before >> _CHECKSUM_BITS - 1, _CHECKSUM_BITS
            )
        else:
            _validate_stream_boundary(
                file, _bits_to_bytes(mark.bit + _MARK_BITS + _CHECKSUM_BITS), after
            )
        found["checksum"] ^= mark.checksum
    return found


def _validate_stream_boundary(
    file: pa.NativeFile, offset: int, after: _Marker | None
) -> None:
    """Either the file ends at ``offset``, or a header leads straight to the next mark."""
    if offset == file.size():
        return
    leads_to_mark = after and after.bit == 8 * (offset + _HEADER_BYTES)
    if not (leads_to_mark and _HEADER.fullmatch(file.read_at(_HEADER_BYTES, offset))):
        raise _BlockBoundaryError


def _iter_marker_pairs(
    file: pa.NativeFile, start: int
) -> Iterator[tuple[_Marker, _Marker | None]]:
    return pairwise(chain(_find_markers(file, start), [None]))


def _find_markers(file: pa.NativeFile, start: int) -> Iterator[_Marker]:
    """At each of the eight shifts within a byte, a mark fixes five whole bytes to search for."""
    n_bits = _MARK_BITS + _CHECKSUM_BITS
    for offset in range(start, file.size(), _WINDOW_BYTES):
        window = file.read_at(_WINDOW_BYTES + _bits_to_bytes(n_bits), offset)
        found = []
        for kind, shift in (
            (kind, shift) for kind in (_BLOCK, _END) for shift in range(8)
        ):
            fixed = (kind << 8 - shift).to_bytes(7)[1:6]
            at = 0
            while 0 < (at := window.find(fixed, at + 1)) <= _WINDOW_BYTES:
                bit = 8 * (at - 1) + shift
                if (
                    bit + n_bits <= 8 * len(window)
                    and _read_bits(window, bit, _MARK_BITS) == kind
                ):
                    checksum = _read_bits(window, bit + _MARK_BITS, _CHECKSUM_BITS)
                    found.append(_Marker(8 * offset + bit, kind, checksum))
        if not found and len(window) > _WINDOW_BYTES:
            raise _BlockBoundaryError
        yield from sorted(found)


def _decompress_block(
    file: pa.NativeFile, block: _Marker, after: _Marker | None
) -> bytes:
    """Unpack a block as a stream of its own, whose checksum is then that of the block."""
    if after is None:
        raise _BlockBoundaryError
    offset = block.bit // 8
    n_bits = after.bit - block.bit
    packed = _read_bits(
        file.read_at(_bits_to_bytes(after.bit) - offset, offset), block.bit % 8, n_bits
    )
    ended = (packed << _MARK_BITS | _END) << _CHECKSUM_BITS | block.checksum
    n_bits += _MARK_BITS + _CHECKSUM_BITS
    try:
        return bz2.decompress(
            b"BZh9" + (ended << -n_bits % 8).to_bytes(_bits_to_bytes(n_bits))
        )
    except (OSError, ValueError) as error:
        raise _BlockBoundaryError from error


def _read_bits(content: bytes, first: int, n_bits: int) -> int:
    end = first + n_bits
    return _low_bits(
        int.from_bytes(content[first // 8 : _bits_to_bytes(end)]) >> -end % 8, n_bits
    )


def _low_bits(value: int, n_bits: int) -> int:
    return value & (1 << n_bits) - 1


def _bits_to_bytes(n_bits: int) -> int:
    return (n_bits + 7) // 8
