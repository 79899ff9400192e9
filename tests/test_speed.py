from __future__ import annotations

import math
from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from pitchpace.config import MetricConfig
from pitchpace.operators.blocks import BLOCK_FRAMES
from pitchpace.operators.frames import (
    live_player_frames,
    normalise_frames,
    orient_frames,
)
from pitchpace.operators.speed import player_speeds, with_speed
from pitchpace.schemas import PERIOD_DIRECTION
from tests.brute_force import generate_dirty_rows, compute_expected_speeds
from tests.builders import (
    LATER_LOAD_TIME,
    make_frame,
    make_player_series,
    table,
    tracking,
    values,
)

CASES = {
    "steady": ([(0, 0.0), (1, 0.4), (2, 0.8)], [None, 36, 36]),
    "gap": ([(0, 0.0), (1, 0.4), (10, 4.0)], [None, 36, None]),
    "jump": ([(0, 0.0), (1, 100.0)], [None, 45]),
    "lost": ([(0, 0.0), (1, None), (2, 0.8), (3, 1.0)], [None, None, None, 18]),
    "nan": (
        [(0, 0.0), (1, math.nan), (2, 0.8), (3, math.inf)],
        [None, None, None, None],
    ),
    "block_edge": ([(BLOCK_FRAMES - 1, 0.0), (BLOCK_FRAMES, 0.4)], [None, 36]),
    "negative_ids": ([(-2, 0.0), (-1, 0.4), (0, 0.8)], [None, 36, 36]),
    "largest_ids": ([(2**63 - 2, 0.0), (2**63 - 1, 0.4)], [None, 36]),
}


@pytest.fixture(scope="module")
def case_speeds(spark):
    rows = [
        make_frame(name, *point)
        for name, (points, _) in CASES.items()
        for point in points
    ]
    return values(
        player_speeds(tracking(spark, rows)), "player_id", "frame_id", "speed_kmh"
    )


@pytest.mark.parametrize("name", CASES)
def test_speed_between_consecutive_frames(case_speeds, name):
    actual = [speed_kmh for player_id, _, speed_kmh in case_speeds if player_id == name]
    assert actual == pytest.approx(CASES[name][1], abs=1e-4)


def test_speed_uses_x_and_y_but_not_height(spark):
    rows = [make_frame("a", 0, 0.0), make_frame("a", 1, 0.12, y=0.16, z=9.0)]
    assert values(player_speeds(tracking(spark, rows)), "speed_kmh") == [
        None,
        pytest.approx(18),
    ]


def test_ball_speed_uses_configured_frame_rate_and_cap(spark):
    frames_df = tracking(spark, make_player_series("ball", (9, 1), (90, 1))).drop(
        "ingested_at"
    )
    speeds_df = with_speed(frames_df, MetricConfig(frame_rate_hz=50, speed_cap_kmh=120))
    assert values(speeds_df, "speed_kmh") == [None, pytest.approx(18), 120]


@pytest.mark.parametrize(
    ("crowded", "n_thinned"), [(False, 0), (True, 1000), (True, 2)]
)
def test_speeds_match_brute_force_on_dirty_data(spark, monkeypatch, crowded, n_thinned):
    rows = generate_dirty_rows(seed=1, around_frame=BLOCK_FRAMES)
    if crowded:
        rows += [rows[0]] * 2000
        monkeypatch.setattr("pitchpace.operators.frames.MAX_BLOCK_ROWS", 100)
        monkeypatch.setattr("pitchpace.operators.frames.MAX_CROWDED_BLOCKS", n_thinned)
    actual_df = player_speeds(tracking(spark, rows).repartition(5))
    expected = [
        (*key, row["speed_kmh"]) for key, row in compute_expected_speeds(rows).items()
    ]
    assert (
        values(actual_df, "player_id", "game_id", "frame_id", "speed_kmh") == expected
    )


def test_frames_are_deduplicated_before_filtering_on_ball_state(spark):
    rows = [
        make_frame("a", 1, 1.0),
        make_frame("a", 1, 1.0, ball_state="dead", ingested_at=LATER_LOAD_TIME),
        make_frame("a", 2, 1.0, ball_state="dead"),
        make_frame("a", 2, math.nan, team_id=None, ingested_at=LATER_LOAD_TIME),
        make_frame("a", 3, 1.0, ball_state=None),
        make_frame("ball", 2, 1.0),
    ]
    live_df = live_player_frames(tracking(spark, rows, rows))
    assert values(live_df, "frame_id", "team_id", "x", "y") == [(2, None, None, 0.0)]


def test_normalise_frames_converts_intervals_casts_types_and_adds_ingestion_time(spark):
    raw_df = spark.range(1).select(
        lit(7).alias("player_id"),
        lit(timedelta(minutes=61, milliseconds=40)).alias("timestamp"),
        lit(1.5).alias("x"),
    )
    normalised_df = normalise_frames(raw_df, LATER_LOAD_TIME)
    assert dict(normalised_df.dtypes) == {
        "player_id": "string",
        "x": "float",
        "timestamp_ms": "bigint",
        "ingested_at": "timestamp",
    }
    assert values(normalised_df, "player_id", "timestamp_ms", "x") == [
        ("7", 3_660_040, 1.5)
    ]


def test_orient_frames_flips_only_right_to_left_periods(spark):
    rows = [
        make_frame("a", period, 5.0, y=None, z=1.0, period_id=period)
        for period in (1, 2, 3, 4)
    ]
    flags = [(1, True), (2, False), (2, False), (3, None)]
    directions = [
        {"game_id": "g1", "period_id": p, "home_attacks_right": r} for p, r in flags
    ]
    oriented_df = orient_frames(
        tracking(spark, rows), table(spark, PERIOD_DIRECTION, directions)
    )
    assert values(oriented_df, "period_id", "x") == [
        (1, 5.0),
        (2, -5.0),
        (3, 5.0),
        (4, 5.0),
    ]
    assert set(values(oriented_df, "y", "z")) == {(None, 1.0)}
