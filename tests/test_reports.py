from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit

from pitchpace import report_setting, schemas
from pitchpace.functions.numbers import round_half_away
from pitchpace.operators import dimensions
from pitchpace.operators.ranking import top_n, with_list_rank
from pitchpace.reports import comparison, matches, settings, zones
from pitchpace.reports.measures import filter_runs_by_threshold
from pitchpace.studies.definitions import compute_run_overlap
from tests.builders import spark_settings, table, values


def make_runs_df(spark, *overrides):
    defaults = {
        "player_id": "a",
        "game_id": "g1",
        "pct_of_vmax": 0.9,
        "peak_speed_kmh": 25.0,
        "start_x": 0.0,
        "start_y": 0.0,
        "team_short": "HOM",
        "position_code": "CM",
    }
    return table(
        spark,
        schemas.GOLD_RUN,
        [defaults | {"run_id": i} | override for i, override in enumerate(overrides)],
    )


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    numbers = [2.125, -2.125, 1.005, 2.1249999999999996, 2.1249]
    rounded_df = spark.range(1).select(
        *[round_half_away(lit(number), 2) for number in numbers]
    )
    assert tuple(rounded_df.first()) == (2.13, -2.13, 1.01, 2.13, 2.12)


@pytest.mark.parametrize("by", [[], ["game_id"]])
def test_ranking_across_partitions_matches_local_sort(spark, by):
    rng = random.Random(2)
    pairs = [(rng.choice("aaaabc"), f"{rng.random():.9f}") for _ in range(3000)]
    df = table(
        spark, schemas.APPEARANCE, ({"game_id": g, "player_id": p} for g, p in pairs)
    )
    groups = (
        [[pair for pair in pairs if pair[0] == game_id] for game_id in "abc"]
        if by
        else [pairs]
    )
    expected = sorted(
        (*pair, rank)
        for group in groups
        for rank, pair in enumerate(sorted(group, key=lambda p: p[1], reverse=True), 1)
    )
    columns = ["game_id", "player_id", "list_rank"]
    order = [desc("player_id")]
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert values(with_list_rank(df, order, by), *columns) == expected
    assert values(top_n(df, order, 5, by), *columns) == [
        row for row in expected if row[2] <= 5
    ]


def test_player_lookup_uses_first_game_even_with_nulls(spark):
    entries = [
        {
            "game_id": "99990",
            "player_id": "a",
            "player_name": "Later",
            "position_code": "GK",
        },
        {"game_id": "100000", "player_id": "a", "team_id": "7", "position_code": "SW"},
        {"game_id": "1", "player_id": "b", "position_code": "ST "},
    ]
    games = [
        {
            "game_id": "2",
            "home_team_id": "7",
            "home_team_name": "LATER",
            "home_team_short": "L",
        },
        {"game_id": "1", "away_team_id": "7", "away_team_name": "First"},
    ]
    rosters_df = table(spark, schemas.ROSTER, entries * 2)
    matches_df = table(spark, schemas.MATCH, games)
    players_df = dimensions.with_position_group(
        dimensions.player_lookup(rosters_df, matches_df)
    )
    columns = ["player_id", "player_name", "team_name", "team_short", "position_group"]
    assert values(players_df, *columns) == [
        ("a", None, "First", None, "DEF"),
        ("b", None, None, None, "UNK"),
    ]


def test_each_zone_report_applies_its_own_boundary_rule(spark):
    runs_df = make_runs_df(
        spark, *[{"start_x": x} for x in (-53.0, -17.5, 17.5, 60.0, None)]
    )
    assert values(zones.zone_position_report(runs_df), "pitch_zone", "n_runs") == [
        ("Attacking third", 2),
        ("Defensive third", 1),
        ("Middle third", 1),
    ]
    assert values(zones.thirds_summary(runs_df), "pitch_zone", "n_runs") == [
        ("Defensive third", 1),
        ("Middle third", 1),
    ]
    cells = values(
        zones.match_zone_grid(runs_df), "x_index", "y_index", "n_runs", "intensity"
    )
    assert len(cells) == 9
    assert [cell for cell in cells if cell[2]] == [
        (0, 1, 2, 1.0),
        (1, 1, 1, 0.5),
        (2, 1, 1, 0.5),
    ]


def test_run_starting_on_inexact_float_boundary_falls_in_lower_cell(spark):
    on_boundary = {"start_y": 6.8}
    off_pitch = {"start_x": 99.0, "start_y": -99.0}
    runs_df = make_runs_df(spark, on_boundary, on_boundary, off_pitch)
    top_zones_df = zones.player_top_zones(zones.player_zone_grid(runs_df))
    assert values(
        top_zones_df, "list_rank", "n_runs", "channel_name", "third_name"
    ) == [
        (1, 2, "central channel", "middle third"),
        (2, 1, "right channel", "attacking third"),
    ]


def test_settings_qualify_by_threshold_and_match_and_select_by_team_and_group(spark):
    other_game_run = {"pct_of_vmax": 0.8, "game_id": "g2"}
    runs_df = make_runs_df(
        spark, {}, other_game_run, {"pct_of_vmax": None}, {"team_short": None}
    )
    setting_dfs = [
        report_setting(spark, filter_id=1),
        report_setting(spark, filter_id=2, game_id="g2", teams=["HOM", None, "HOM"]),
        report_setting(spark, filter_id=3, threshold_pct=0.9, teams=["hom", None]),
        report_setting(spark, filter_id=4, game_id="unknown", teams=[]),
    ]
    all_settings_df = (
        setting_dfs[0].union(setting_dfs[1]).union(setting_dfs[2]).union(setting_dfs[3])
    )
    qualifying_df = settings.qualifying_runs(runs_df, all_settings_df)
    assert values(qualifying_df, "filter_id", "run_id", "is_selected") == [
        (1, 0, True),
        (1, 1, True),
        (1, 3, False),
        (2, 1, True),
        (3, 0, False),
        (3, 3, False),
    ]
    cells_df = zones.zone_grid(qualifying_df, all_settings_df)
    grid_totals_df = cells_df.groupBy("filter_id").agg(count("*"), F.sum("n_runs"))
    assert values(grid_totals_df, *grid_totals_df.columns) == [
        (1, 9, 2),
        (2, 9, 1),
        (3, 9, 2),
        (4, 9, 0),
    ]
    assert values(filter_runs_by_threshold(runs_df, 0.8, game_id="g2"), "run_id") == [1]


def test_comparison_supports_absolute_count_override_and_recomputed_totals(spark):
    player = {
        "team_name": "Home",
        "team_short": "HOM",
        "position_code": "CM",
        "n_games": 2,
    }
    gold_rows = [
        player | {"player_id": p, "runs_relative": 9, "runs_absolute": 6} for p in "ab"
    ]
    match_counts_df = table(
        spark, schemas.ABSOLUTE_RUN_COUNT, [{"player_id": "a", "runs_absolute": 1}]
    )
    setting_df = report_setting(spark, game_id="g1")
    comparison_df = comparison.dynamic_comparison(
        table(spark, schemas.GOLD_COMPARISON, gold_rows),
        settings.qualifying_runs(make_runs_df(spark, {}, {}), setting_df),
        setting_df,
        match_counts_df,
    )
    histogram_df = comparison.run_delta_histogram(comparison_df)
    assert values(histogram_df, "bin_index", "category") == [
        (0, "unchanged"),
        (29, "gained"),
    ]
    team_df = comparison.dynamic_team_outperformance(
        comparison_df, recounted_totals=True
    )
    assert values(
        team_df, "total_runs_relative", "pct_outperformance", "n_players"
    ) == [(2, 100.0, 0)]


def test_match_labels_and_phases(spark):
    teams = {"home_team_short": "HOM", "away_team_short": "AWY"}
    games = [
        teams | {"game_id": "1", "match_week": 4},
        teams | {"game_id": "2", "match_week": 3, "match_date": "2024-06-02T18:00:00"},
        teams | {"game_id": "3", "match_date": "2024-06-01T18:00:00"},
    ]
    matches_df = table(spark, schemas.MATCH, games * 2)
    assert values(
        matches.match_list(matches_df), "list_rank", "match_day", "match_label"
    ) == [
        (1, "2024-06-01", None),
        (2, "2024-06-02", "HOM vs AWY  ·  W3  (GR)"),
        (3, None, "HOM vs AWY  ·  W4  (KN)"),
    ]
    matches_with_round_df = matches_df.withColumn("match_round", lit("Final"))
    runs_with_phase_df = matches.attach_phase(
        make_runs_df(spark, {"game_id": "2"}, {}), matches_with_round_df
    )
    assert values(runs_with_phase_df, "match_round") == ["Final"]


def test_run_overlap_matches_frame_set_intersection(spark):
    rng = random.Random(8)

    def generate_random_ranges():
        boundaries = sorted(rng.sample(range(-3000, 3000), 80))
        return [
            range(start, end)
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        ]

    def make_runs_from_ranges(ranges):
        overrides = [
            {"start_frame_id": r[0], "end_frame_id": r[-1], "distance_m": 1.0}
            for r in ranges
        ]
        return make_runs_df(spark, *overrides)

    relative = generate_random_ranges()
    absolute = generate_random_ranges()
    shared_frames = set().union(*relative) & set().union(*absolute)
    disjoint_counts = [
        sum(shared_frames.isdisjoint(run) for run in runs)
        for runs in (relative, absolute)
    ]
    top_speeds_df = table(
        spark,
        schemas.TOP_SPEED,
        [{"player_id": p, "low_confidence": False} for p in "ab"],
    )
    overlap_df = compute_run_overlap(
        make_runs_from_ranges(relative), make_runs_from_ranges(absolute), top_speeds_df
    )
    assert values(overlap_df, *overlap_df.columns) == [
        ("a", 40, 40, *disjoint_counts, len(shared_frames), disjoint_counts[0]),
        ("b", 0, 0, 0, 0, 0, 0),
    ]
