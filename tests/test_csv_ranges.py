from __future__ import annotations

import csv
import io

import pytest

from pitchpace.filesystem import SharedPath
from pitchpace.sources import csv_ranges, exports
from tests.builders import write_landing_file, values

NAMES = [None, "", "a,b", '"', 'q""q', "l\nb", '",\n"1","x"\n', "é", "long\n" * 2000]
RECORDS = [(f"{n:03}", name, n / 7) for n, name in enumerate(NAMES * 5)]


@pytest.fixture(autouse=True)
def small_ranges(monkeypatch):
    monkeypatch.setattr(csv_ranges, "RANGE_BYTES", 3001)


def load_records(spark, export_dir):
    df = exports.read_export(spark, str(export_dir), exports.RUNS)
    return values(df, *df.columns), len(df.inputFiles())


@pytest.mark.parametrize(
    ("path", "line_end", "ending"),
    [("gold_runs.csv", "\r\n", ""), ("gold_runs.csv/runs.csv", "\n", "\n\n")],
)
def test_external_csv_is_split_across_tasks(spark, tmp_path, path, line_end, ending):
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerows([("player_id", "player_name", "distance_m"), *RECORDS])
    write_landing_file(
        tmp_path, path, buffer.getvalue().removesuffix(line_end) + ending
    )
    records, n_tasks = load_records(spark, tmp_path)
    assert records == [(player_id, name or None, x) for player_id, name, x in RECORDS]
    assert n_tasks >= 5


@pytest.mark.parametrize("n_bytes", [1, 5])
def test_ranges_can_start_at_any_byte_offset(spark, tmp_path, monkeypatch, n_bytes):
    monkeypatch.setattr(csv_ranges, "RANGE_BYTES", n_bytes)
    write_landing_file(tmp_path, "gold_runs.csv", 'a,b\n1,"""\n"\n2,""\n"3\n",\n')
    assert load_records(spark, tmp_path)[0] == [("1", '"\n'), ("2", ""), ("3\n", None)]


@pytest.mark.parametrize(
    "text",
    [
        "a,b\n" + '1,74" tall\n' * 900,
        'a,b\n1,"open\n' + "2,x\n" * 900,
        "a,b\r" + "1,x\r" * 900,
    ],
    ids=["stray quotes", "unclosed quote", "no line feed"],
)
def test_csv_with_ambiguous_record_boundaries_is_not_split(spark, tmp_path, text):
    write_landing_file(tmp_path, "file.csv", text)
    assert (
        csv_ranges.compute_record_ranges(
            spark, SharedPath(spark, str(tmp_path / "file.csv"))
        )
        is None
    )
