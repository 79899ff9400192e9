from __future__ import annotations

import os

import pytest

from pitchpace import cli, schemas
from pitchpace.plans import build
from pitchpace.scratch import saved
from pitchpace.sources.arrivals import (
    compute_backlog,
    find_pending_delivery,
    ledger_entries,
)
from pitchpace.sources.landing import read_landing_files
from tests.builders import (
    FIRST_LOAD_TIME,
    LATER_LOAD_TIME,
    make_feed_line,
    to_feed_lines,
    make_frame,
    write_landing_file,
    write_game_files,
    make_metadata_json,
    compress_lines,
    make_roster_json,
    make_player_series,
    table,
    tracking,
    values,
)


def build_ledger(spark, landing_dir):
    return saved(ledger_entries(read_landing_files(spark, str(landing_dir))))


def get_game_paths(game_id):
    json_paths = [f"{folder}/{game_id}.json" for folder in ("metadata", "rosters")]
    return [*json_paths, f"tracking_data/{game_id}.jsonl.bz2"]


def test_reads_only_games_with_new_or_modified_files(spark, tmp_path):
    for game_id in ("same", "restored", "shrunk"):
        write_game_files(tmp_path, game_id, [make_feed_line(1)])
    write_landing_file(
        tmp_path, "tracking_data/late.jsonl.bz2", compress_lines([make_feed_line(1)])
    )
    write_landing_file(tmp_path, "metadata/late.json", make_metadata_json("late"))
    ledger = build_ledger(spark, tmp_path)
    (tmp_path / "rosters/shrunk.json").unlink()
    assert find_pending_delivery(spark, str(tmp_path), ledger) is None

    write_game_files(tmp_path, "new", [make_feed_line(1)])
    write_landing_file(tmp_path, "rosters/late.json", make_roster_json("a"))
    os.utime(tmp_path / "tracking_data/restored.jsonl.bz2", (1000, 1000))
    delivery, entries = find_pending_delivery(spark, str(tmp_path), ledger)
    pending_paths = [get_game_paths(game_id) for game_id in ("late", "new", "restored")]
    expected = sorted(path for paths in pending_paths for path in paths)
    assert (
        values(delivery.files, "file_path") == values(entries, "file_path") == expected
    )
    assert values(delivery.lines, "file_path") == [paths[-1] for paths in pending_paths]


def test_backlog_classifies_new_resent_incomplete_and_loaded_games(spark):
    modified_times = {
        "loaded": FIRST_LOAD_TIME,
        "new": FIRST_LOAD_TIME,
        "resent": LATER_LOAD_TIME,
    }
    files = [
        {"file_path": p, "modified_at": ts}
        for g, ts in modified_times.items()
        for p in get_game_paths(g)
    ]
    files.append(
        {"file_path": get_game_paths("incomplete")[-1], "modified_at": LATER_LOAD_TIME}
    )
    loaded_df = tracking(
        spark,
        [make_frame("a", 1, 0.0, game_id=g) for g in ("loaded", "resent", "gone")],
    )
    backlog_df = compute_backlog(table(spark, schemas.LANDING_FILE, files), loaded_df)
    assert values(backlog_df, "game_id", "state") == [
        (g, g) for g in ("incomplete", *modified_times)
    ]


def test_sync_is_incremental_resumable_and_idempotent(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    folders = (f"{tmp_path}/landing", f"{tmp_path}/out")
    write_game_files(
        landing_dir, "1", to_feed_lines(make_player_series("a", (22, 300)))
    )
    warehouse = build.build_warehouse(spark, *folders)
    original_files = warehouse.bronze_tracking.read("1").inputFiles()
    write_game_files(
        landing_dir, "2", to_feed_lines(make_player_series("b", (25, 300)))
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(build, "refresh_games", raise_interrupted)
        build.sync_warehouse(spark, *folders)
    cli.main(["sync", *folders])
    assert "|loaded|1 " in capsys.readouterr().out
    assert values(warehouse.gold_runs.read(), "game_id", "player_id") == [
        ("1", "a"),
        ("2", "b"),
    ]
    assert warehouse.bronze_tracking.read("1").inputFiles() == original_files
    assert warehouse.landed_files.read().count() == 6

    write_times = [tbl.current().written_at() for tbl in warehouse.written_tables()]
    cli.main(["sync", *folders])
    assert "loaded" not in capsys.readouterr().out
    assert [
        tbl.current().written_at() for tbl in warehouse.written_tables()
    ] == write_times
