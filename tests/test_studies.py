from __future__ import annotations

import random
from datetime import date

import pytest

from pitchpace import schemas
from pitchpace.studies.peak_demand import compute_peak_demand_windows
from pitchpace.studies.situations import build_run_context
from pitchpace.studies.workload import compute_player_workload
from tests.builders import LATER_LOAD_TIME, make_frame, table, tracking, values


def test_run_context_uses_latest_live_tracking_rows(spark):
    trajectory = {"start_frame_id": 1, "end_frame_id": 30, "start_x": 0.0, "end_x": 8.0}
    base_run = {
        "game_id": "g1",
        "period_id": 1,
        "run_id": 1,
        "start_y": 0.0,
        "end_y": 0.0,
    } | trajectory
    runs = [base_run | {"player_id": player_id} for player_id in ("runner", "teamless")]
    runs.append(base_run | {"player_id": "10", "start_x": 2.0})
    frames = [
        make_frame("runner", 1, 0.0),
        make_frame("teamless", 1, 0.0, team_id=None),
        make_frame("ball", 1, 3.0, y=4.0),
        make_frame("ball", 30, float("nan")),
        make_frame("mate", 1, 0.5),
        make_frame("9", 1, -2.0, team_id="away"),
        *[make_frame("10", 1, 2.0, team_id="away")] * 2,
        make_frame("corrected", 1, 1.0, team_id="away"),
        make_frame(
            "corrected",
            1,
            1.0,
            team_id="away",
            ball_state="dead",
            ingested_at=LATER_LOAD_TIME,
        ),
    ]
    match = {"game_id": "g1", "home_team_id": "home", "away_team_id": "away"}
    actual_df = build_run_context(
        table(spark, schemas.RUN, runs),
        tracking(spark, frames),
        table(spark, schemas.MATCH, [match, match]),
    )
    assert values(actual_df, "player_id", *actual_df.columns[4:]) == [
        ("10", "away", "out", 17**0.5, None, "mate", 1.5, -6.0),
        ("runner", "home", "in", 5.0, None, "10", 2.0, 8.0),
        ("teamless", None, "unknown", 5.0, None, None, None, None),
    ]


def test_rolling_workload_aggregates_by_day_and_excludes_undated_games(spark):
    dates = [
        "2024-02-01",
        "2024-02-07T12:00",
        "2024-02-07 20:00",
        "2024-02-08",
        "2024-02-29",
    ]
    dates += ["2024-02-30", "2024-2-7", None]
    games = [
        {"player_id": "a", "game_id": str(i), "match_date": d}
        for i, d in enumerate(dates)
    ]
    silver_rows = [
        game | {"speed_kmh": 9.0, "low_confidence": False} for game in games
    ] * 50
    silver_rows.append({"player_id": "never moved", "game_id": "0"})
    runs = [game | {"distance_m": 2.0**i} for i, game in enumerate(games) if i != 4]
    actual_df = compute_player_workload(
        table(spark, schemas.SILVER, silver_rows),
        table(spark, schemas.RUN, runs),
        table(spark, schemas.MATCH, games * 2),
    )
    assert values(actual_df, "game_id", *actual_df.columns[3:]) == [
        ("0", 2.0, 1, 1.0, 2700.0, date(2024, 2, 1), 1.0, 1.0, None),
        ("1", 2.0, 1, 2.0, 2700.0, date(2024, 2, 7), 7.0, 7.0, 6),
        ("2", 2.0, 1, 4.0, 2700.0, date(2024, 2, 7), 7.0, 7.0, 6),
        ("3", 2.0, 1, 8.0, 2700.0, date(2024, 2, 8), 14.0, 15.0, 1),
        ("4", 2.0, 0, 0.0, 0.0, date(2024, 2, 29), 0.0, 14.0, 21),
        *[(str(i), 2.0, 1, 2.0**i, 2700.0, None, None, None, None) for i in (5, 6, 7)],
    ]


@pytest.mark.parametrize("first_frame", [-700, 2**63 - 1400])
def test_peak_windows_match_brute_force(spark, first_frame):
    rng, rows_by_player = random.Random(5), {}
    for player_id, tracked_prob, high_speed_prob in [
        ("a", 0.9, 0.3),
        ("b", 0.1, 0.5),
        ("slow", 0.5, 0),
    ]:
        rows_by_player[player_id] = [
            {"player_id": player_id, "game_id": "g", "frame_id": first_frame + offset}
            | {"period_id": 1 + offset // 900, "low_confidence": player_id == "slow"}
            | {
                "speed_kmh": rng.randrange(120) / 4,
                "is_high_speed": rng.random() < high_speed_prob,
            }
            for offset in range(1400)
            if rng.random() < tracked_prob
        ]

    def compute_window_metrics(rows, start_row, seconds):
        rows_in_range = [
            r for r in rows if 0 <= r["frame_id"] - start_row["frame_id"] < 25 * seconds
        ]
        window_rows = [
            r for r in rows_in_range if r["period_id"] == start_row["period_id"]
        ]
        high_speeds = [r["speed_kmh"] for r in window_rows if r["is_high_speed"]]
        distance = sum(r["speed_kmh"] for r in window_rows) / 90
        start_key = start_row["period_id"], start_row["frame_id"]
        return (
            distance,
            *start_key,
            len(window_rows),
            len(high_speeds),
            sum(high_speeds) / 90,
        )

    expected = []
    for player_id, rows in rows_by_player.items():
        for seconds in (1, 2):
            windows = [
                compute_window_metrics(rows, start_row, seconds) for start_row in rows
            ]
            peak_window = max(windows, key=lambda window: window[4])
            expected.append(
                (
                    player_id,
                    "g",
                    seconds,
                    player_id == "slow",
                    max(windows)[0],
                    *peak_window[1:],
                )
            )
    null_speed_rows = [
        {"player_id": player_id, "game_id": "g", "frame_id": 0}
        for player_id in ("a", "never")
    ]
    silver_df = table(
        spark, schemas.SILVER, sum(rows_by_player.values(), null_speed_rows)
    )
    actual_df = compute_peak_demand_windows(silver_df, window_seconds=[1, 2])
    assert values(actual_df, *actual_df.columns) == expected
    with pytest.raises(ValueError):
        compute_peak_demand_windows(silver_df, window_seconds=[0])
