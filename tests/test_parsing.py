from __future__ import annotations

import json
import random

import numpy as np
import pytest

from pitchpace import schemas
from pitchpace.sources.landing import discover_games
from tests.builders import make_player_entry, make_feed_line, table, values

# The malformed lines in this module are synthetic test data.
LINE_CASES = {
    "plain": (make_feed_line(1), "good"),
    "padded": (f"  {make_feed_line(1)} ", "good"),
    "bare": ('{"frame_id": 1, "period_id": 1}', "good"),
    "repeated_key": ('{"frame_id": 1, "period_id": 1, "note": 1, "note": 2}', "good"),
    "wrong_types": (
        make_feed_line(
            1, [5, make_player_entry("a", "far")], timestamp_ms="soon", ball=[1]
        ),
        "good",
    ),
    "empty": ("", "blank"),
    "spaces": ("   ", "blank"),
    "prose": ("upstream timed out", "bad"),
    "cut_off": (make_feed_line(1, [make_player_entry("a")])[:-12], "bad"),
    "trailing_text": (make_feed_line(1) + " x", "bad"),
    "two_objects": (make_feed_line(1) + make_feed_line(2), "bad"),
    "two_with_comma": (f"{make_feed_line(1)},{make_feed_line(2)}", "bad"),
    "opens_another_key": ('{"frame_id":1,"period_id":1}],"x":[', "bad"),
    "closes_too_much": ('{"frame_id":2,"period_id":1}],"closed":true} junk', "bad"),
    "closes_after_two": ('{"frame_id":2,"period_id":1},0],"x":[0', "bad"),
    "in_a_list": (f"[{make_feed_line(1)}]", "bad"),
    "encoded_twice": (json.dumps(make_feed_line(1)), "bad"),
    "single_quotes": ("{'frame_id': 1, 'period_id': 1}", "bad"),
    "json_null": ("null", "bad"),
    "frame_as_text": (make_feed_line("1"), "bad"),
    "frame_as_fraction": (make_feed_line(1.5), "bad"),
    "frame_too_large": (make_feed_line(10**30), "bad"),
    "no_period": (make_feed_line(1, period_id=None), "bad"),
}


def make_lines_df(spark, lines_by_path):
    rows = (
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in lines_by_path.items()
        for line_no, text in enumerate(lines, 1)
    )
    return table(spark, schemas.FEED_LINE, rows)


def make_files_df(spark, text_by_path):
    rows = (
        {"file_path": path, "file_text": text} for path, text in text_by_path.items()
    )
    return table(spark, schemas.LANDING_FILE, rows)


def parse_players_with_python(text):
    """Return x by player ID using Python's JSON parser, or None if the line is not a valid frame."""
    try:
        record = json.loads(text)
        required_ids = record["frame_id"], record["period_id"]
    except (ValueError, TypeError, KeyError):
        return None
    if any(type(value) is not int for value in required_ids):
        return None
    entries = record["players"] if isinstance(record.get("players"), list) else []
    valid_entries = [
        entry for entry in entries if isinstance(entry, dict) and "player_id" in entry
    ]
    return {
        str(entry["player_id"]): (
            np.float32(entry["x"]) if type(entry.get("x")) in (int, float) else None
        )
        for entry in valid_entries
    }


def test_discovers_games_by_exact_file_name(spark):
    paths = [
        *[
            f"tracking_data/{game_id}.jsonl.bz2"
            for game_id in ("1", "2", "3 %s", "", "old/4")
        ],
        "tracking_data/5.jsonl.bz2.tmp",
        "tracking_data/6.jsonl.bz2\n",
        "Tracking_data/7.jsonl.bz2",
        "metadata/1.json",
        "metadata/3 %s.json",
        "metadata/8.json",
        "rosters/1.json",
        "rosters/1_rosters.json",
        "rosters/2_rosters.json",
    ]
    games_df = discover_games(make_files_df(spark, dict.fromkeys(paths)))
    assert values(
        games_df, "game_id", "metadata_path", "roster_path", "is_complete"
    ) == [
        ("1", "metadata/1.json", "rosters/1.json", True),
        ("2", None, "rosters/2_rosters.json", False),
        ("3 %s", "metadata/3 %s.json", None, False),
    ]
