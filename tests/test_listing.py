from __future__ import annotations

import bz2
import codecs

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pitchpace.filesystem import SharedPath
from pitchpace.sources import listing, task_files
from pitchpace.sources.listing import list_files
from tests.builders import write_landing_file, values
from tests.stored import get_local_input_files

FILE_PATHS = [f"flat/{n}.json" for n in range(200)]
FILE_PATHS += [
    "flat/.hidden",
    "flat/_marker",
    'flat/line\nbreak "é" %20',
    "deep/a/b/c.json",
    "deep/d",
]


@pytest.mark.parametrize("is_mounted", [True, False])
def test_distributed_listing_returns_each_file_once(
    spark, tmp_path, monkeypatch, is_mounted
):
    monkeypatch.setattr(SharedPath, "is_mounted", lambda _: is_mounted)
    monkeypatch.setattr(listing, "NAMES_PER_PAGE", 30)
    for name in [*FILE_PATHS, "unwanted/x.json"]:
        write_landing_file(tmp_path, name, "{}" if name.endswith(".json") else "")
    (tmp_path / "deep/empty").mkdir()
    files_df = list_files(
        spark, str(tmp_path), ["flat", "deep", "missing"], text_suffix=".json"
    )
    assert values(files_df, "file_path", "size", "file_text") == [
        (name, 2, "{}") if name.endswith(".json") else (name, 0, None)
        for name in sorted(FILE_PATHS)
    ]
    assert len(get_local_input_files(files_df)) >= 8
    assert list_files(spark, str(tmp_path), ["missing"]).isEmpty()


def test_mounted_directory_is_listed_in_bounded_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(task_files, "_ROWS_PER_BATCH", 2)
    for name in ("a", "b", ".c", "d", "deep/er/e"):
        write_landing_file(tmp_path, f"metadata/{name}", "")
    folders = pa.record_batch({"file_path": ["metadata", "missing"]})
    assert list(map(len, task_files.list_names(f"file:{tmp_path}", [folders]))) == [
        2,
        2,
        1,
    ]


def test_remote_directory_listing_is_paginated(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "NAMES_PER_PAGE", 4)
    for number in range(10):
        write_landing_file(tmp_path, f"flat/{number}", "")
    pages = get_local_input_files(
        listing._list_names_paginated(spark, str(tmp_path), ["flat"])
    )
    assert sorted(len(page.read_text().splitlines()) for page in pages) == [2, 4, 4]


def test_skips_file_removed_after_listing(tmp_path):
    names = pa.record_batch({"file_path": ["renamed since.tmp"]})
    assert list(task_files.describe_entries(f"file:{tmp_path}", ".tmp", [names])) == []


# Synthetic bytes: line endings, a byte order mark, and valid, truncated and invalid UTF-8.
fragment_strategy = st.sampled_from(
    [b"\n", b"\r\n", b"\r", b"a", codecs.BOM_UTF8, b"\xc3", b"\xa9", b"\0"]
)


@given(st.lists(st.lists(fragment_strategy).map(b"".join)))
def test_line_splitting_is_independent_of_buffer_boundaries(chunks):
    *expected, last_line = b"".join(chunks).decode("utf-8-sig", "replace").split("\n")
    expected = [line.rstrip("\r") for line in expected + [last_line] * bool(last_line)]
    actual = [
        line
        for lines in task_files._iter_line_arrays(chunks)
        for line in lines.to_pylist()
    ]
    assert actual == expected


def test_large_file_streams_in_batches_with_line_numbers(tmp_path, monkeypatch):
    monkeypatch.setattr(task_files, "_BYTES_PER_READ", 1000)
    texts = [str(number) for number in range(1, 5001)]
    write_landing_file(tmp_path, "long.bz2", bz2.compress("\n".join(texts).encode()))
    paths = pa.record_batch({"file_path": ["long.bz2"]})
    batches = list(task_files.read_lines(f"file:{tmp_path}", [paths]))
    lines = pa.Table.from_batches(batches)
    assert 20 < len(batches) < 30
    assert (
        lines["line_text"].to_pylist()
        == list(map(str, lines["line_no"].to_pylist()))
        == texts
    )
