from __future__ import annotations

import pytest
from pyspark.sql.functions import col, when

from pitchpace import analyse_runs, compare_definitions, schemas
from pitchpace.config import MetricConfig
from pitchpace.operators.blocks import BLOCK_FRAMES
from pitchpace.operators.runs import absolute_run_counts, absolute_runs
from pitchpace.operators.speed import player_motion
from tests.brute_force import (
    RUN_COLUMNS,
    generate_dirty_rows,
    compute_expected_runs,
    compute_expected_speeds,
)
from tests.builders import collect_by_key, make_player_series, tracking, values

# Per player: (km/h, frame count) segments, top speed, and relative and absolute run frame ranges.
SCENARIOS = {
    "glitch": ([(30, 250), (90, 1), (30, 250)], 30, [(1, 501)], [(1, 501)]),
    "substitute": ([(25, 249)], 25, [], [(1, 249)]),
    "regular": ([(25, 250)], 25, [(1, 250)], [(1, 250)]),
    "fast": (
        [(5, 50), (34, 300), (5, 50), (22, 49)],
        34,
        [(51, 350)],
        [(51, 350), (401, 449)],
    ),
    "average": (
        [(26, 300), (5, 50), (22, 49)],
        26,
        [(1, 300), (351, 399)],
        [(1, 300), (351, 399)],
    ),
    "slow": ([(18, 300), (5, 25), (14.5, 35), (5, 9)], 18, [(1, 300), (326, 360)], []),
    "too_short": ([(10, 300), (30, 24), (10, 9)], 30, [], []),
    "just_enough": (
        [(10, 300), (30, 5), (10, 5), (30, 25)],
        30,
        [(311, 335)],
        [(311, 335)],
    ),
}


@pytest.fixture(scope="module")
def frames(spark):
    players = [
        make_player_series(name, *segments)
        for name, (segments, *_) in SCENARIOS.items()
    ]
    return tracking(spark, *players, make_player_series("ball", (40, 450)))


@pytest.fixture(scope="module")
def analysis(frames):
    top_speeds_df, runs_df, summary_df = analyse_runs(frames)
    return (
        collect_by_key(top_speeds_df, "player_id"),
        runs_df.collect(),
        collect_by_key(summary_df, "player_id"),
    )


@pytest.fixture(scope="module")
def flat_runs(frames):
    return absolute_runs(player_motion(frames)).collect()


def get_run_ranges(runs, player_id):
    return sorted(
        (r.start_frame_id, r.end_frame_id) for r in runs if r.player_id == player_id
    )


@pytest.mark.parametrize("player_id", SCENARIOS)
def test_top_speed_and_runs_under_both_definitions(analysis, flat_runs, player_id):
    top_speeds, runs, summary = analysis
    _, vmax_kmh, expected_relative, expected_absolute = SCENARIOS[player_id]
    assert top_speeds[player_id].vmax_kmh == pytest.approx(vmax_kmh, abs=0.01)
    assert top_speeds[player_id].low_confidence == (player_id == "substitute")
    assert get_run_ranges(runs, player_id) == expected_relative
    assert get_run_ranges(flat_runs, player_id) == expected_absolute
    assert (player_id in summary) == bool(expected_relative)


def test_ball_is_excluded_from_all_results(analysis, flat_runs):
    top_speeds, runs, summary = analysis
    assert "ball" not in {
        *top_speeds,
        *summary,
        *(run.player_id for run in runs + flat_runs),
    }


def test_run_metrics_and_numbering(analysis):
    (run,) = (run for run in analysis[1] if run.player_id == "just_enough")
    assert (run.run_id, run.duration_sec) == (2, 1.0)
    assert (run.mean_speed_kmh, run.distance_m) == pytest.approx(
        (30, 30 / 3.6), abs=0.01
    )
    assert run.pct_of_vmax == pytest.approx(1, abs=1e-3)
    assert run.end_x - run.start_x == pytest.approx(24 * 30 / 90, abs=0.01)


def test_summary_totals(analysis):
    slow_player = analysis[2]["slow"]
    assert (slow_player.total_runs, slow_player.n_games, slow_player.runs_per_game) == (
        2,
        1,
        2.0,
    )
    assert slow_player.mean_duration_sec == pytest.approx((300 + 35) / 2 / 25)
    assert slow_player.total_distance_m == pytest.approx(
        (18 * 300 + 14.5 * 35) / 90, abs=0.01
    )


def test_comparison_classifies_gains_and_losses(frames):
    rows_by_player = collect_by_key(compare_definitions(frames), "player_id")
    results = {
        name: (row.run_delta, row.pct_change, row.category)
        for name, row in rows_by_player.items()
    }
    assert results["fast"] == (-1, -50.0, "lost")
    assert results["average"] == (0, 0.0, "unchanged")
    assert results["slow"] == (2, None, "gained")
    assert results["too_short"] == (0, None, "unchanged")
    assert "substitute" not in results


def test_comparison_uses_precomputed_speeds_and_both_thresholds(spark):
    stationary_df = tracking(spark, make_player_series("a", (0, 299)) * 2)
    speeds_df = stationary_df.withColumn(
        "speed_kmh", when(col("frame_id") % 100 < 50, 16).otherwise(10)
    )
    comparison_df = compare_definitions(
        speeds_df, threshold_pct=0.6, absolute_threshold_kmh=15.0
    )
    assert values(comparison_df, "vmax_kmh", "runs_relative", "runs_absolute") == [
        (16.0, 1, 3)
    ]


def test_per_game_mode_evaluates_each_game_independently(spark):
    segment_by_game = {"g1": (32, 300), "g2": (20, 300), "g3": (36, 100)}
    frames_df = tracking(
        spark,
        *[
            make_player_series("a", segment, game_id=game_id)
            for game_id, segment in segment_by_game.items()
        ],
    )
    top_speeds_df, runs_df, summary_df = analyse_runs(frames_df, vmax_per_game=True)
    assert top_speeds_df.count() == 3
    assert values(runs_df, "game_id") == ["g1", "g2"]
    assert values(summary_df, "total_runs", "vmax_kmh") == [
        (2, pytest.approx(32, abs=0.01))
    ]


def test_period_boundary_splits_runs_but_is_ignored_by_absolute_run_counts(spark):
    rows = [
        row | {"period_id": 1 + (row["frame_id"] > 20)}
        for row in make_player_series("a", (25, 40))
    ]
    speeds_df = player_motion(tracking(spark, rows))
    assert absolute_runs(speeds_df).isEmpty()
    assert values(
        absolute_run_counts(speeds_df), "runs_absolute", "n_games_absolute"
    ) == [(1, 1)]
    split_runs_df = absolute_runs(speeds_df, MetricConfig(min_duration_sec=0.5))
    assert values(split_runs_df, "period_id", "run_id", "duration_sec") == [
        (1, 1, 0.8),
        (2, 1, 0.8),
    ]


def test_runs_are_merged_and_numbered_across_blocks(spark):
    long_run_frames = 3 * BLOCK_FRAMES
    segments = [
        (25, 3),
        (5, 4),
        (25, 26),
        (5, 9),
        (25, 2),
        (5, 1),
        (25, long_run_frames),
        (5, 1),
        (25, 30),
    ]
    start_frame = BLOCK_FRAMES - 20
    rows_after_gap = make_player_series("a", (25, 25), start=100 * BLOCK_FRAMES - 1)
    runs_df = absolute_runs(
        player_motion(
            tracking(
                spark,
                make_player_series("a", *segments, start=start_frame),
                rows_after_gap,
            )
        )
    )
    lengths = [
        (run_id, round(seconds * 25))
        for run_id, seconds in values(runs_df, "run_id", "duration_sec")
    ]
    assert lengths == [(2, 26), (4, long_run_frames), (5, 30), (6, 25)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_runs_match_brute_force_on_dirty_data(spark, seed):
    rows = generate_dirty_rows(seed, around_frame=BLOCK_FRAMES * (seed - 1))
    top_speeds_df, runs_df, _ = analyse_runs(tracking(spark, rows).repartition(seed))
    thresholds = dict(values(top_speeds_df, "player_id", "speed_threshold_kmh"))
    expected = compute_expected_runs(compute_expected_speeds(rows), thresholds.get)
    assert len(expected) > 10
    assert values(runs_df, *RUN_COLUMNS) == expected


def test_stationary_player_has_run_with_null_pct_of_vmax(spark):
    runs_df = analyse_runs(tracking(spark, make_player_series("a", (0, 300)))).runs
    assert values(runs_df, "vmax_kmh", "pct_of_vmax", "distance_m") == [
        (0.0, None, 0.0)
    ]


def test_empty_input_returns_empty_results_with_expected_schema(spark):
    top_speeds_df, runs_df, summary_df = analyse_runs(tracking(spark))
    assert top_speeds_df.isEmpty() and runs_df.isEmpty() and summary_df.isEmpty()
    assert runs_df.schema.toNullable() == schemas.RUN


def test_missing_column_error_includes_column_name(frames):
    with pytest.raises(ValueError, match=r"missing required columns \['y'\]"):
        analyse_runs(frames.drop("y"))
