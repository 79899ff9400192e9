from __future__ import annotations

import bz2
import json
import random

import pytest
from pyspark.sql.types import ArrayType

from pitchpace import schemas
from pitchpace.schemas import LONG, STRING, make_schema
from pitchpace.sources.landing import (
    classify_files,
    list_landing_folder,
    read_landing_folder,
)
from tests.builders import (
    make_player_entry,
    make_feed_line,
    make_frame,
    table,
    tracking,
    values,
)

# The corrupt files in this module are synthetic test data.
LINES = [
    make_feed_line(1, [make_player_entry("a", 5.0)]),
    "",
    make_feed_line(2, [make_player_entry("a", 6.0)], ball_state="dead"),
    make_feed_line(9, [make_player_entry("a", 7.0)], period_id=2),
]


def test_classify_files_assigns_one_role_per_file(spark):
    expected = [
        ("metadata/a.json", "metadata", "a"),
        ("metadata/a.json.bak", "stray", None),
        ("metadata/lone.json", "unpaired", None),
        ("rosters/a.json", "roster", "a"),
        ("rosters/a_rosters.json", "second_roster", "a"),
        ("rosters/b.json", "roster", "b"),
        ("rosters/b_rosters.json", "roster", "b_rosters"),
        *[
            (f"tracking_data/{g}.jsonl.bz2", "tracking", g)
            for g in ("a", "b", "b_rosters")
        ],
        ("tracking_data/old/a.jsonl.bz2", "stray", None),
    ]
    files_df = table(
        spark, schemas.LANDING_FILE, ({"file_path": row[0]} for row in expected)
    )
    assert values(classify_files(files_df), "file_path", "role", "game_id") == expected


def test_rejects_landing_folder_without_tracking_data(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="tracking_data"):
        list_landing_folder(spark, str(tmp_path))


def make_shirt_line(period, home, away=(), **overrides):
    players_by_side = {
        side: [{"shirt": shirt, "u": u, "v": 0.25} for shirt, u in entries]
        for side, entries in {"away": away, "home": home}.items()
    }
    fields = {"frame": period, "period": period, "in_play": True, "possession": "away"}
    return json.dumps(fields | players_by_side | overrides)
