from __future__ import annotations

import bz2
import codecs
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from pitchpace.sources import bzip2_blocks, packed_lines
from pitchpace.sources.landing import check_tracking_files, list_landing_folder
from tests.builders import write_landing_file, compress_lines, values

# The lines and corrupt files in this module are synthetic test data.
LINES = [
    random.Random(n).randbytes(150_000 if n == 700 else 200).hex() + "é"
    for n in range(9000)
]
WHOLE = compress_lines(LINES)
PART = compress_lines(LINES[:500])


def flip_bit(content, offset):
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset:][1:]


CORRUPT_FILES = {
    "flipped": flip_bit(PART, len(PART) // 2),
    "checksum": flip_bit(PART, -2),
    "halved": PART[: len(PART) // 2],
    "unended": PART[:-3],
    "header": PART + flip_bit(PART, 0) + PART,
    "trailing": PART + b"?",
    "plain": "\n".join(LINES[:200]).encode(),
}
INTACT_FILES = {
    "whole": (WHOLE, LINES),
    "streams": (
        PART + bz2.compress(b"") + PART + bz2.compress(b"end"),
        LINES[:500] * 2 + ["end"],
    ),
    "short": (compress_lines(["a"]), ["a"]),
    "blank": (bz2.compress(b""), []),
    "empty": (b"", []),
}


def path_of(name):
    return f"tracking_data/{name}.jsonl.bz2"


@pytest.fixture
def folder(tmp_path, monkeypatch):
    monkeypatch.setattr(packed_lines, "RANGE_BYTES", 40_000)
    for name, content in (
        CORRUPT_FILES | {name: file[0] for name, file in INTACT_FILES.items()}
    ).items():
        write_landing_file(tmp_path, path_of(name), content)
    return str(tmp_path)


@pytest.mark.parametrize("shares_to_split", [0, 1])
def test_splits_large_files_and_isolates_corrupt_files(
    spark, folder, monkeypatch, shares_to_split
):
    monkeypatch.setattr(packed_lines, "_SHARES_TO_SPLIT", shares_to_split)
    lines_df = packed_lines.read_compressed_lines(
        folder, list_landing_folder(spark, folder)
    )
    lines_pdf = lines_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    for name, (_, expected) in INTACT_FILES.items():
        file_pdf = lines_pdf[lines_pdf.file_path == path_of(name)].sort_values(
            "line_no"
        )
        assert list(zip(file_pdf.line_no, file_pdf.line_text, strict=True)) == list(
            enumerate(expected, 1)
        )
    assert sorted(lines_pdf[lines_pdf.line_no.isna()].file_path) == sorted(
        map(path_of, CORRUPT_FILES)
    )
    lines_per_task = lines_pdf[
        lines_pdf.file_path == path_of("whole")
    ].task.value_counts()
    assert lines_per_task.max() < len(LINES) / 2


def test_checks_file_integrity_without_loading(spark, folder):
    expected = [(path_of(name), False, None) for name in CORRUPT_FILES]
    expected += [
        (path_of(name), True, len(lines)) for name, (_, lines) in INTACT_FILES.items()
    ]
    result_df = check_tracking_files(spark, folder)
    assert values(result_df, "file_path", "is_intact", "n_lines") == sorted(expected)


fragment_strategy = st.sampled_from(
    [b"\n", b"\r\n", b"\r", b"a", codecs.BOM_UTF8, b"\xc3", b"\xa9"]
)


@settings(deadline=None)
@given(
    st.lists(st.lists(fragment_strategy).map(b"".join), min_size=1, max_size=6),
    st.integers(3, 90),
)
def test_line_splitting_is_independent_of_block_and_range_boundaries(
    tmp_path_factory, chunks, range_bytes
):
    folder = tmp_path_factory.mktemp("ranges")
    content = b"".join(map(bz2.compress, chunks))
    write_landing_file(folder, "file", content)
    actual, line_offset = [], 0
    for start in range(0, len(content), range_bytes):
        byte_range = {
            "file_path": ["file"],
            "start": [start],
            "stop": [start + range_bytes],
        }
        (range_stats,) = bzip2_blocks.survey_ranges(
            f"file:{folder}", [pa.record_batch(byte_range)]
        )
        range_with_offset = range_stats.append_column(
            "breaks_before", pa.array([line_offset])
        )
        for batch in bzip2_blocks.read_ranges(f"file:{folder}", [range_with_offset]):
            actual += [
                (line["line_no"], line["line_text"]) for line in batch.to_pylist()
            ]
        line_offset += range_stats["n_breaks"][0].as_py()
    *complete_lines, last_line = (
        b"".join(chunks).decode("utf-8-sig", "replace").split("\n")
    )
    assert actual == list(
        enumerate(
            [
                line.rstrip("\r")
                for line in complete_lines + [last_line] * bool(last_line)
            ],
            1,
        )
    )
