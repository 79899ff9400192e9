from __future__ import annotations

import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from pitchpace import Warehouse, build_warehouse, load_exports, update_warehouse
from pitchpace.plans.gold import gold_from_silver
from pitchpace.plans.labels import refresh_labels
from pitchpace.sources.table import Table
from tests.builders import (
    to_feed_lines,
    write_landing_file,
    write_game_files,
    make_metadata_json,
    make_player_series,
    values,
)
from tests.compare import assert_same_rows
from tests.faults import stop_while_swapping_partitions
from tests.stored import get_local_input_files

PLAYER_BY_GAME = {"2": "a", "3": "b", "4": "unlisted"}


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    for game_id, player_id in PLAYER_BY_GAME.items():
        write_game_files(
            landing_dir,
            game_id,
            to_feed_lines(make_player_series(player_id, (22, 300))),
            squad="ab",
        )
    return build_warehouse(
        spark, str(landing_dir), str(tmp_path_factory.mktemp("out")), min_buckets=16
    )


@pytest.fixture
def built(spark, original, tmp_path):
    return Warehouse(spark, str(shutil.copytree(original.root, tmp_path / "copy")))


def get_gold_tables(warehouse):
    return [
        warehouse.gold_runs,
        warehouse.gold_comparison,
        warehouse.gold_player_summary,
    ]


def get_gold_files(warehouse):
    return [get_local_input_files(table.read()) for table in get_gold_tables(warehouse)]


def assert_matches_full_rebuild(warehouse, rosters, matches):
    gold = gold_from_silver(warehouse, rosters, matches)
    rebuilt_dfs = [gold.runs, gold.comparison, gold.player_summary]
    for table, expected in zip(get_gold_tables(warehouse), rebuilt_dfs, strict=True):
        assert_same_rows(table.read(), expected)


def test_update_relabels_players_and_games_without_new_tracking_data(
    spark, built, tmp_path
):
    landing_dir = tmp_path / "new"
    renamed_team = {"id": "home", "name": "New Town", "shortName": "NEW"}
    write_game_files(
        landing_dir, "1", to_feed_lines(make_player_series("c", (22, 30))), squad="c"
    )
    write_landing_file(
        landing_dir, "metadata/1.json", make_metadata_json("1", homeTeam=renamed_team)
    )
    write_landing_file(landing_dir, "metadata/4.json", make_metadata_json("4", week=5))
    update_warehouse(spark, str(landing_dir), built.root)
    assert_matches_full_rebuild(
        built, built.bronze_players.read(), built.matches.read()
    )
    runs = load_exports(spark, built.exports_folder).runs
    assert values(runs, "player_id", "team_short", "match_week") == [
        ("a", "NEW", 1),
        ("b", "NEW", 1),
        ("unlisted", None, 5),
    ]


def test_refresh_rewrites_only_changed_partitions_without_scanning_frames(
    built, monkeypatch
):
    matches = built.matches.read()
    is_player_a = col("player_id") == "a"
    renumbered_rosters = built.bronze_players.read().withColumn(
        "jersey_number", when(is_player_a, 9)
    )
    renamed_rosters = renumbered_rosters.replace("Player a", "A. Player", "player_name")
    scanned_tables, original_scan = set(), Table._scan
    monkeypatch.setattr(
        Table,
        "_scan",
        lambda t, *args: scanned_tables.add(t.name) or original_scan(t, *args),
    )

    def run_refresh(rosters):
        files_before = get_gold_files(built)
        changes = refresh_labels(built, rosters, matches, matches.limit(0))
        changed_files = [
            old ^ new
            for old, new in zip(files_before, get_gold_files(built), strict=True)
        ]
        changed_partition_counts = [
            len({path.parent for path in files}) for files in changed_files
        ]
        return values(changes, *changes.columns), changed_partition_counts

    assert run_refresh(renumbered_rosters) == (
        [("player", "a", "jersey_number", None, "9")],
        [0, 1, 1],
    )
    name_change = ("player", "a", "player_name", "Player a", "A. Player")
    assert run_refresh(renamed_rosters) == ([name_change], [1, 1, 1])
    assert run_refresh(renamed_rosters) == ([], [0, 0, 0])
    assert scanned_tables == {
        table.name for table in (*get_gold_tables(built), built.appearances)
    }


def test_deleted_dimension_rows_yield_null_labels_after_interrupted_refresh(built):
    rosters = built.bronze_players.read().filter("player_id != 'b'")
    matches = built.matches.read().filter("game_id != '4'")
    with stop_while_swapping_partitions():
        refresh_labels(built, rosters, matches)
    assert refresh_labels(built, rosters, matches).isEmpty()
    assert_matches_full_rebuild(built, rosters, matches)


def test_refresh_requires_built_warehouse(original, warehouse):
    with pytest.raises(FileNotFoundError, match="build gold"):
        refresh_labels(
            warehouse, original.bronze_players.read(), original.matches.read()
        )
