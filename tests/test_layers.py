from __future__ import annotations

import json
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import to_json

from pitchpace import (
    Dashboard,
    StoredGold,
    Warehouse,
    cli,
    load_exports,
    report,
    report_setting,
)
from pitchpace.plans import build
from pitchpace.queries.catalog import all_queries
from pitchpace.reports.menu import REPORT_NAMES
from pitchpace.schemas import POSITION_ROW, ROSTER
from pitchpace.sources.table import Table
from tests.builders import (
    make_arrow_table,
    make_feed_line,
    to_feed_lines,
    write_game_files,
    make_player_series,
    values,
)
from tests.compare import assert_same_rows

OLD_GAMES = {
    "1": to_feed_lines(make_player_series("a", (20, 150), (5, 150))),
    "2": to_feed_lines(
        make_player_series("a", (5, 60), (18, 40)),
        make_player_series("b", (24, 60), (5, 240)),
    ),
    "3": to_feed_lines(make_player_series("c", (22, 300))),
    "4": to_feed_lines(make_player_series("dropped", (25, 300))),
}
# Player a reaches a much higher top speed, and game 4 is redelivered without its only player.
NEW_GAMES = {
    "4": [make_feed_line(1)],
    "5": to_feed_lines(
        make_player_series("a", (33, 50)), make_player_series("new", (21, 300))
    ),
}


def stop(*_):
    raise InterruptedError


def landing(landing_dir, lines_by_game):
    for game_id, lines in lines_by_game.items():
        write_game_files(landing_dir, game_id, lines, squad="abc")
    return str(landing_dir)


def serialize_map_columns(df):
    map_columns = [name for name, dtype in df.dtypes if dtype.startswith("map")]
    return df.withColumns({name: to_json(name) for name in map_columns})


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Return a warehouse whose initial build was interrupted at the gold layer and restarted."""
    landing_dir = landing(tmp_path_factory.mktemp("landing"), OLD_GAMES)
    output_dir = str(tmp_path_factory.mktemp("warehouse"))

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(build, "publish_gold", stop)
        build.build_warehouse(spark, landing_dir, output_dir, min_buckets=64)
    return build.build_warehouse(spark, landing_dir, output_dir, min_buckets=64)


def test_restarted_build_resumes_after_last_completed_layer(built):
    assert {table.current().number for table in built.written_tables()} == {0}
    summary = built.gold_player_summary.read()
    assert values(
        summary, "player_id", "team_short", "games_appeared", "total_runs"
    ) == [
        ("a", "HOM", 2, 2),
        ("b", "HOM", 1, 1),
        ("c", "HOM", 1, 1),
        ("dropped", None, 1, 1),
    ]


def test_dashboard_returns_same_rows_from_exports_and_gold_tables(spark, built):
    settings = report_setting(spark, min_games=1, teams=["HOM"], game_id="2")
    gold_players_df = Dashboard(StoredGold(built), settings).players
    assert values(gold_players_df, "player_id", "total_runs_dynamic") == [
        ("a", 1),
        ("b", 1),
        ("c", 0),
    ]
    assert_same_rows(
        Dashboard(load_exports(spark, built.exports_folder), settings).players,
        gold_players_df,
    )


@pytest.mark.parametrize(
    ("name", "controls", "n_rows"),
    [
        ("team_report", {}, 2),
        ("match_zone_grid", {"game_id": "2"}, 9),
        ("dashboard_kpis", {}, 1),
        ("player_zone_grid", {"player_id": "b"}, 30),
        ("player_top_zones", {"player_id": "a", "n": 1}, 1),
        ("top_players", {"n": 3}, 3),
        ("dynamic_top_players", {"n": 2, "min_games": 1}, 2),
    ],
)
def test_reports_are_resolved_by_name(built, name, controls, n_rows):
    assert report(name, StoredGold(built), **controls).count() == n_rows
    assert set(REPORT_NAMES) < all_queries().keys()


@pytest.mark.parametrize("controls", [{"n": 3}, {"player_id": "a"}])
def test_report_rejects_unsupported_parameters(built, controls):
    with pytest.raises(ValueError):
        report("team_report", StoredGold(built), **controls)


def test_cli_prints_audit_list_report_and_error_output(built, tmp_path, capsys):
    cli.main(["audit", built.root])
    cli.main(["list"])
    cli.main(
        [
            "report",
            "dynamic_top_players",
            built.root,
            "--teams",
            "HOM",
            "--min-games",
            "2",
        ]
    )
    cli.main(["report", "top_players", built.root, "--n", "4", "--player-id", "c"])
    stdout = capsys.readouterr().out
    assert "Player c" in stdout
    assert "|gold_player_summary|4 " in stdout
    assert "Player a (HOM)" in stdout and "Player b" not in stdout
    assert "frame_speed: Each player's speed" in stdout
    with pytest.raises(SystemExit):
        cli.main(["build", str(tmp_path), str(tmp_path / "out")])
    assert "is not a landing folder" in capsys.readouterr().err


def test_cli_repairs_tracking_and_lists_expired_folders(built, tmp_path, capsys):
    root = str(shutil.copytree(built.root, tmp_path / "copy"))
    cli.main(["repair", root])
    cli.main(["repair", root])
    cli.main(["expired", root])
    stdout = capsys.readouterr().out
    assert "|observed|1305 " in stdout and "repaired_tracking" not in stdout
    cli.main(["expired", root, "--retention-days", "0"])
    assert f"{root}/repaired_tracking/v00000-" in capsys.readouterr().out


def test_cli_build_supports_custom_provider_and_keep_dead_ball(spark, tmp_path):
    provider_config = {
        "line_schema": "n long, state string, tags array<struct<id string, cx float, cy float>>",
        "fields": dict.fromkeys(["ball", "ball_owning_team_id"], "null")
        | {
            "frame_id": "n",
            "period_id": "1",
            "timestamp_ms": "n * 40",
            "ball_state": "state",
        }
        | {"players": "transform(tags, t -> struct('home', t.id, t.cx, t.cy, 0))"},
        "coordinates": {"metres_per_unit": 0.01},
    }
    (tmp_path / "provider.json").write_text(json.dumps(provider_config))
    tags = [{"id": "a", "cx": 5000, "cy": 100}]
    states = enumerate(["alive", "dead"])
    lines = [json.dumps({"n": n, "state": state, "tags": tags}) for n, state in states]
    folders = landing(tmp_path / "landing", {"g": lines}), str(tmp_path / "out")
    cli.main(
        [
            "build",
            *folders,
            "--provider",
            str(tmp_path / "provider.json"),
            "--keep-dead-ball",
        ]
    )
    warehouse = Warehouse(spark, folders[1])
    bronze_rows = values(warehouse.bronze_tracking.read(), "ball_state", "x")
    assert bronze_rows == [("alive", 50.0), ("dead", 50.0)]
    assert values(warehouse.silver_tracking.read(), "ball_state") == ["alive"]


def test_cli_loads_external_game_files(spark, tmp_path):
    frames = make_arrow_table(POSITION_ROW, make_player_series("a", (22, 300)))
    players = make_arrow_table(
        ROSTER, [{"game_id": "g1", "player_id": "a", "player_name": "Player a"}]
    )
    pq.write_table(frames, tmp_path / "g1_tracking.parquet")
    pq.write_table(players, tmp_path / "g1_players.parquet")
    ledger = Warehouse(spark, str(tmp_path / "out")).landed_files
    ledger.write(
        spark.createDataFrame([("metadata/1.json", None, 2, "1")], ledger.schema)
    )
    cli.main(["load", str(tmp_path), str(tmp_path / "out"), "--export-layout", "parts"])
    assert ledger.read().isEmpty()
    summary = load_exports(spark, str(tmp_path / "out/exports")).player_summary
    assert values(summary, "player_name", "total_runs") == [("Player a", 1)]
