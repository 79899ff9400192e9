from __future__ import annotations

import os
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pitchpace import schemas
from pitchpace.operators.frames import live_player_frames
from pitchpace.streaming.feed import FeedIngest
from pitchpace.streaming.frames import FrameUpsert
from pitchpace.streaming.job import SPAN_BITS, read_parquet_stream
from pitchpace.streaming.metrics import AbsoluteRunStream, MinuteLoadStream
from tests.brute_force import (
    generate_dirty_rows,
    compute_expected_runs,
    compute_expected_speeds,
)
from tests.builders import (
    LATER_LOAD_TIME,
    make_arrow_table,
    make_player_entry,
    make_feed_line,
    make_frame,
    make_player_series,
    table,
    tracking,
    values,
)
from tests.compare import assert_same_rows
from tests.faults import stop_while_swapping_partitions
from tests.stored import get_local_input_files

SPAN_BOUNDARY = 1 << SPAN_BITS


def write_stream_input(input_dir, name, schema, rows):
    input_dir.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), input_dir / f"{name}.parquet")


def test_out_of_order_stream_matches_batch_result_after_restart(
    spark, tmp_path, monkeypatch
):
    rows = generate_dirty_rows(seed=4, around_frame=SPAN_BOUNDARY)
    for part in range(3):
        write_stream_input(tmp_path / "in", part, schemas.TRACKING, rows[part::3])

    def run_stream():
        job = AbsoluteRunStream(spark, str(tmp_path / "job"))
        job.catch_up(
            read_parquet_stream(spark, str(tmp_path / "in"), schemas.TRACKING, 1)
        )
        return job

    upsert_frames = FrameUpsert.apply

    def fail_during_second_batch(job, batch_df, batch_id):
        upsert_frames(job, batch_df, batch_id)
        assert batch_id == 0, "stopped for the test"

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(FrameUpsert, "apply", fail_during_second_batch)
        run_stream()
    job = run_stream()

    expected = [
        (*run[:3], *run[4:])
        for run in compute_expected_runs(compute_expected_speeds(rows), lambda _: 20)
    ]
    columns = ["player_id", "game_id", "period_id", "start_frame_id", "end_frame_id"]
    assert values(job.result(), *columns, "peak_speed_kmh") == expected
    assert any(start < SPAN_BOUNDARY <= end for *_, start, end, _ in expected)
    latest_frames_df = live_player_frames(
        tracking(spark, rows), only_alive=False, drop_ball=False
    )
    assert_same_rows(job.upserts.result(), latest_frames_df)


def test_new_rows_are_appended_and_updates_rewrite_one_span(spark, tmp_path):
    batch_size = 2500
    rows = make_player_series("a", *[(25, 40), (-5, 200)] * 62)
    late_rows = rows[5000:5030]
    corrections = [rows[9140] | {"ball_state": "dead", "ingested_at": LATER_LOAD_TIME}]
    on_time_rows = rows[:5000] + rows[5030:]
    batches = [
        on_time_rows[i : i + batch_size]
        for i in range(0, len(on_time_rows), batch_size)
    ]

    def list_data_files():
        return set(tmp_path.glob("frames/v*/game_id=*/*/*.parquet"))

    for batch_id, batch in enumerate([*batches, late_rows, corrections, late_rows]):
        files_before = list_data_files()
        job = AbsoluteRunStream(spark, str(tmp_path))
        job.apply(tracking(spark, batch), batch_id)
        rows_written = sum(
            pq.read_metadata(path).num_rows for path in list_data_files() - files_before
        )
        assert rows_written == (
            len(batch) if batch_id <= len(batches) else SPAN_BOUNDARY
        )

    expected = [
        run[4:6]
        for run in compute_expected_runs(
            compute_expected_speeds(rows + corrections), lambda _: 20
        )
    ]
    assert values(job.result(), "start_frame_id", "end_frame_id") == expected
    assert len(expected) == 61 and job.upserts.result().count() == len(rows)


def test_correcting_last_frame_of_span_removes_run_in_next_span(spark, tmp_path):
    job = AbsoluteRunStream(spark, str(tmp_path))
    rows = make_player_series("a", (25, 25), start=SPAN_BOUNDARY - 1)
    job.apply(
        tracking(spark, rows, make_player_series("a", (25, 25), game_id="other")), 0
    )
    assert values(job.result(), "game_id", "start_frame_id") == [
        ("g1", SPAN_BOUNDARY),
        ("other", 1),
    ]
    unaffected_files = job.combined.read("other").inputFiles()

    job.apply(
        tracking(
            spark, [rows[0] | {"ball_state": "dead", "ingested_at": LATER_LOAD_TIME}]
        ),
        1,
    )
    assert values(job.result(), "game_id") == ["other"]
    assert job.combined.read("other").inputFiles() == unaffected_files


def test_minute_load_matches_brute_force(spark, tmp_path):
    rows = generate_dirty_rows(seed=6, around_frame=SPAN_BOUNDARY, n_frames=1200)
    top_speeds = [
        {"player_id": "a", "speed_threshold_kmh": 24.0, "low_confidence": False},
        {"player_id": "b", "speed_threshold_kmh": 24.0, "low_confidence": True},
    ]
    job = MinuteLoadStream(
        spark, str(tmp_path), table(spark, schemas.TOP_SPEED, top_speeds)
    )
    for batch_id in range(2):
        job.apply(tracking(spark, rows[batch_id::2]), batch_id)

    speeds_by_minute = {}
    for row in compute_expected_speeds(rows).values():
        if row["speed_kmh"] is not None:
            key = (
                row["game_id"],
                row["player_id"],
                row["period_id"],
                row["timestamp_ms"] // 60_000,
            )
            speeds_by_minute.setdefault(key, []).append(row["speed_kmh"])
    actual = {row[:4]: row[4:] for row in job.result().collect()}
    assert actual.keys() == speeds_by_minute.keys()
    for key, speeds in speeds_by_minute.items():
        high_speeds = [speed for speed in speeds if speed >= 24 and key[1] == "a"]
        expected = (
            len(speeds),
            sum(speeds) / 90,
            max(speeds),
            len(high_speeds),
            sum(high_speeds) / 90,
        )
        assert actual[key] == pytest.approx(expected)


def test_batch_replay_restores_partition_after_interrupted_swap(spark, tmp_path):
    job = FrameUpsert(spark, str(tmp_path))
    job.apply(
        tracking(spark, [make_frame("a", 1, 1.0, ingested_at=LATER_LOAD_TIME)]), 0
    )
    batch_df = tracking(spark, [make_frame("a", 1, 9.0), make_frame("a", 2, 2.0)])
    with stop_while_swapping_partitions():
        job.apply(batch_df, 1)
    assert job.result().isEmpty()
    job.apply(batch_df, 1)
    assert values(job.result(), "frame_id", "x") == [(1, 1.0), (2, 2.0)]


def test_stream_deletes_superseded_files(spark, tmp_path):
    for part, overrides in enumerate([{}, {"x": 2.0, "ingested_at": LATER_LOAD_TIME}]):
        write_stream_input(
            tmp_path / "in",
            part,
            schemas.TRACKING,
            [make_frame("a", 1, 1.0) | overrides],
        )
    stream_df = read_parquet_stream(spark, str(tmp_path / "in"), schemas.TRACKING, 1)
    latest_frames_df = FrameUpsert(spark, str(tmp_path / "job")).catch_up(
        stream_df, retention=timedelta(0)
    )
    assert values(latest_frames_df, "x") == [2.0]
    assert set((tmp_path / "job").rglob("*.parquet")) == get_local_input_files(
        latest_frames_df
    )


def test_feed_ingest_is_order_independent_and_idempotent(spark, tmp_path):
    # The malformed line is synthetic test data.
    raw_lines = [
        make_feed_line(i, [make_player_entry("a"), make_player_entry("b")])
        for i in (1, 2, SPAN_BOUNDARY)
    ]
    raw_lines += [
        "",
        "{cut",
        make_feed_line(2, [make_player_entry("a", 8.0)], ball=None),
    ]
    lines = [
        {
            "file_path": "tracking_data/g.jsonl.bz2",
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(raw_lines, 1)
    ]
    lines += [
        {"file_path": "tracking_data/blank.jsonl.bz2", "line_no": 1, "line_text": " "},
        {
            "file_path": "tracking_data/g.jsonl.bz2.tmp",
            "line_no": 1,
            "line_text": raw_lines[0],
        },
    ]
    random.Random(0).shuffle(lines)
    late_lines = [line for line in lines if line["line_no"] in (2, 3, 5)]
    job = FeedIngest(spark, str(tmp_path / "job"))
    for part, batch in enumerate(
        [[line for line in lines if line not in late_lines], late_lines]
    ):
        write_stream_input(tmp_path / "in", part, schemas.FEED_LINE, batch)
        if batch is late_lines:
            os.utime(tmp_path / "in" / f"{part}.parquet", (0, 0))
        job.catch_up(
            read_parquet_stream(spark, str(tmp_path / "in"), schemas.FEED_LINE)
        )
    job.apply(table(spark, schemas.FEED_LINE, late_lines), 1)

    assert values(job.result(), *job.result().columns) == [
        ("blank", 0, 0, 0, 0, None, None),
        ("g", 4, 1, 3, 7, 1, SPAN_BOUNDARY),
    ]
    assert values(job.positions().filter("frame_id = 2"), "player_id", "x") == [
        ("a", 8.0)
    ]
    assert values(job.rejected.read(), "line_no", "line_text") == [(5, "{cut")]
