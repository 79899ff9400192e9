from __future__ import annotations

import csv
import json
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from pitchpace import schemas, scratch, session
from pitchpace.filesystem import SharedPath
from pitchpace.plans import staging
from pitchpace.sources import exports
from pitchpace.sources import table as table_module
from pitchpace.sources.commits import write_atomically
from pitchpace.sources.replacements import PartitionReplacement
from pitchpace.sources.table import Table, audit_tables, publish_atomically
from tests.builders import (
    make_arrow_table,
    make_frame,
    spark_settings,
    table,
    tracking,
    values,
)
from tests.compare import assert_same_rows
from tests.faults import another_run, stop_after_markers, stop_while_swapping_partitions
from tests.stored import appearances, collect_game_player_ids, failing

EDGE_CASE_STRINGS = [
    None,
    "",
    " a ",
    "a,b",
    'q"q',
    '""',
    "l\nb",
    "c\r\nd",
    "\\",
    "\\N",
    "#é",
    "007",
]


@pytest.fixture
def games(spark, tmp_path):
    return Table(spark, str(tmp_path / "games"), schemas.APPEARANCE, ("game_id",))


def test_overwrite_increments_version_and_append_adds_rows(spark, games):
    with pytest.raises(FileNotFoundError):
        games.read()
    games.write(appearances(spark, ("1", "a")), "append")
    games.write(appearances(spark, ("2", "b")))
    games.write(appearances(spark, ("2", "b")), "append")
    assert collect_game_player_ids(games.read()) == [("2", "b"), ("2", "b")]
    audit = audit_tables([games]).first()
    assert (audit.table_name, audit.row_count, audit.table_version) == ("games", 2, 1)
    assert audit.written_at is not None


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_game_id_partition_values_round_trip(spark, tmp_path, file_format):
    games = Table(spark, str(tmp_path), schemas.APPEARANCE, ("game_id",), file_format)
    game_ids = ["", " 7", "007", "1e3", "7", "_", "__HIVE_DEFAULT_PARTITION__"]
    game_ids += ["a b", "a/b=c%20*", "{é}"]
    games.write(appearances(spark, *[(game_id, "a") for game_id in game_ids]))
    assert values(games.read(), "game_id") == game_ids
    for game_id in game_ids:
        assert values(games.read(game_id), "game_id") == [game_id]
        assert len(games.read(game_id).inputFiles()) == 1


def test_reading_one_game_prunes_other_partitions(spark, games, monkeypatch):
    games.write(appearances(spark, ("1", "a"), ("2", "b")))
    assert all("game_id=2" in path for path in games.read("2").inputFiles())
    assert games.read("3").isEmpty()
    monkeypatch.setattr(table_module, "MAX_NAMED_PARTITIONS", 0)
    assert collect_game_player_ids(games.read("2")) == [("2", "b")]


def test_failed_publish_leaves_all_tables_unchanged(spark, games, tmp_path):
    other_table = Table(spark, str(tmp_path / "other"), schemas.APPEARANCE)
    old_df = appearances(spark, ("1", "old"))
    new_df = appearances(spark, ("1", "new"))
    publish_atomically([(games, old_df), (other_table, old_df)])
    with pytest.raises(PySparkException, match="stopped"):
        publish_atomically([(games, new_df), (other_table, failing(new_df))])
    assert (
        collect_game_player_ids(games.read())
        == collect_game_player_ids(other_table.read())
        == [("1", "old")]
    )
    publish_atomically([(games, new_df), (other_table, new_df)])
    assert collect_game_player_ids(games.read()) == [("1", "new")]
    assert (games.current().number, other_table.current().number) == (1, 1)


@pytest.mark.parametrize(("markers_written", "shown"), [(0, "old"), (1, "new")])
def test_interrupted_commit_is_atomic_across_tables(
    spark, games, tmp_path, markers_written, shown
):
    tables = [games, Table(spark, str(tmp_path / "other"), schemas.APPEARANCE)]
    publish_atomically(
        [(target, appearances(spark, ("1", "old"))) for target in tables]
    )
    with stop_after_markers(markers_written):
        publish_atomically(
            [(target, appearances(spark, ("1", "new"))) for target in tables]
        )
    assert [collect_game_player_ids(target.read()) for target in tables] == [
        [("1", shown)]
    ] * 2
    assert values(audit_tables(tables), "table_version") == [markers_written] * 2


def test_replace_partitions_overwrites_or_clears_only_target_partitions(spark, games):
    games.write(appearances(spark, ("1", "a"), ("2", "a"), ("2", "b"), ("3 %+/", "a")))
    unaffected_files = games.read("1").inputFiles()
    keys_to_clear_df = appearances(
        spark, ("2", None), ("3 %+/", None), ("5", None)
    ).select("game_id")
    incoming_df = appearances(spark, ("2", "c"), ("4", "d"))
    for _ in range(2):
        games.replace_partitions(incoming_df, also=keys_to_clear_df)
    assert collect_game_player_ids(games.read()) == [("1", "a"), ("2", "c"), ("4", "d")]
    assert games.read("1").inputFiles() == unaffected_files
    assert sorted(pq.read_table(games.current().path)["player_id"].to_pylist()) == [
        "a",
        "c",
        "d",
    ]


def test_replace_partitions_does_not_collect_keys_or_files_to_driver(
    spark, games, monkeypatch
):
    df = spark.range(60).selectExpr("string(id) AS game_id", "'a' AS player_id")
    games.write(df)
    with monkeypatch.context() as patch:
        for method in (
            "collect",
            "toLocalIterator",
            "toArrow",
            "toPandas",
            "inputFiles",
        ):
            patch.delattr(type(df), method)
        keys_to_clear_df = spark.range(1, 5000).selectExpr("string(id) AS game_id")
        games.replace_partitions(appearances(spark, ("1", "b")), also=keys_to_clear_df)
    assert collect_game_player_ids(games.read()) == [("0", "a"), ("1", "b")]


def test_read_after_partition_replacement_does_not_use_stale_cache(spark, games):
    games.write(appearances(spark, ("1", "old")))
    with scratch.cached(games.read()) as cached_df:
        assert collect_game_player_ids(cached_df) == [("1", "old")]
        games.replace_partitions(appearances(spark, ("1", "new")))
        assert collect_game_player_ids(games.read()) == [("1", "new")]


def test_partition_replacement_failure_before_commit_leaves_table_unchanged(
    spark, games
):
    games.write(appearances(spark, ("1", "old")))
    with pytest.raises(PySparkException, match="stopped"):
        games.replace_partitions(failing(games.read()))
    games.recover()
    assert collect_game_player_ids(games.read()) == [("1", "old")]


def test_next_writer_completes_interrupted_partition_swap(spark, games):
    games.write(appearances(spark, ("1", "old"), ("2", "old")))
    with another_run(), stop_while_swapping_partitions():
        games.replace_partitions(
            games.read("1").union(games.read("1")), games.read()[["game_id"]]
        )
    assert games.read().isEmpty()
    for player_id in ("appended", "later"):
        games.write(appearances(spark, ("1", player_id)), "append")
    assert values(games.read(), "player_id") == ["appended", "later", "old", "old"]


def test_partition_swap_is_idempotent_on_task_retry(spark, games, monkeypatch):
    move_files = PartitionReplacement._move_files
    monkeypatch.setattr(
        PartitionReplacement,
        "_move_files",
        lambda *args: [move_files(*args), move_files(*args)],
    )
    games.write(appearances(spark, ("1", "old")))
    games.replace_partitions(appearances(spark, ("1", "new")))
    assert collect_game_player_ids(games.read()) == [("1", "new")]


@pytest.mark.parametrize(("markers_written", "shown"), [(0, "old"), (1, "new")])
def test_partition_replacement_is_atomic_across_tables(
    spark, games, tmp_path, markers_written, shown
):
    tables = [
        games,
        Table(spark, str(tmp_path / "other"), schemas.APPEARANCE, ("game_id",)),
    ]
    publish_atomically(
        [(target, appearances(spark, ("1", "old"))) for target in tables]
    )
    new_df = appearances(spark, ("1", "new"))
    with stop_after_markers(markers_written):
        write_atomically(
            spark, [partial(target.stage_partitions, new_df) for target in tables]
        )
    for target in tables:
        target.recover()
        assert collect_game_player_ids(target.read()) == [("1", shown)]


def test_staged_files_are_deleted_only_after_successful_load(spark, warehouse):
    frames_df = tracking(
        spark, [make_frame("a", 1, 1.0), make_frame("a", 1, 1.0, game_id="g2")]
    )

    def get_staged_paths(staged):
        return [
            Path(path.removeprefix("file://"))
            for path in staged["tracking"].inputFiles()
        ]

    with pytest.raises(ValueError), staging.staged_games(
        spark, tracking=frames_df
    ) as staged:
        staging.load_staged(staged, warehouse, "upsert")
    assert [path.exists() for path in get_staged_paths(staged)] == [True, True]
    with staging.staged_games(spark, tracking=frames_df) as staged:
        staging.load_staged(staged, warehouse)
    assert [path.exists() for path in get_staged_paths(staged)] == [False, False]
    assert values(warehouse.bronze_tracking.read(), "game_id") == ["g1", "g2"]


def test_read_game_files_combines_files_of_requested_kind(warehouse, tmp_path):
    for game_id, kind in [("1", "tracking"), ("2", "tracking"), ("3", "players")]:
        arrow_table = make_arrow_table(
            schemas.TRACKING, [make_frame("a", 1, 1.0, game_id=game_id)]
        )
        pq.write_table(arrow_table, tmp_path / f"{game_id}_{kind}.parquet")
    actual_df = staging.read_game_files(warehouse, str(tmp_path), "tracking")
    assert values(actual_df, "game_id") == ["1", "2"]


@pytest.mark.parametrize("layout", ["single", "parts"])
def test_exports_round_trip_edge_case_strings_and_fill_missing_labels(
    spark, tmp_path, layout
):
    players = [
        {"player_id": f"{i:03}", "player_name": text}
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    runs = [
        row | {"stadium_name": row["player_name"], "distance_m": 0.1 + 0.2}
        for row in players
    ]
    tables = {
        exports.PLAYER_SUMMARY: table(spark, schemas.GOLD_PLAYER_SUMMARY, players * 2),
        exports.COMPARISON: table(spark, schemas.GOLD_COMPARISON, []),
        exports.RUNS: table(spark, schemas.GOLD_RUN, runs).drop("player_name"),
    }
    exports.write_exports(tables, str(tmp_path), layout)
    loaded = exports.load_exports(spark, str(tmp_path))
    assert values(
        loaded.runs, "player_id", "player_name", "stadium_name", "distance_m"
    ) == [
        (f"{i:03}", text, text, 0.1 + 0.2) for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    assert set(values(loaded.runs, "position_group")) == {"UNK"}
    assert loaded.comparison.columns == [
        *schemas.GOLD_COMPARISON.names,
        "position_group",
    ]
    assert loaded.matches.isEmpty()
    assert loaded.absolute_run_counts.schema == schemas.ABSOLUTE_RUN_COUNT


@pytest.mark.parametrize(
    ("layout", "n_rows"),
    [("single", 0), ("single", 50), ("single", 2_000_001), ("parts", 50)],
)
def test_export_uses_requested_layout_regardless_of_row_count(
    spark, tmp_path, layout, n_rows
):
    date_expr = "if(id > 0, string(9999999 - id), NULL) AS match_date"
    matches_df = spark.range(n_rows, numPartitions=4).selectExpr(
        "string(id) AS game_id", date_expr
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        exports.write_exports({exports.MATCHES: matches_df}, str(tmp_path), layout)
    lines_per_file = [
        path.read_text().splitlines() for path in sorted(tmp_path.glob("*.csv/*.csv"))
    ]
    assert (len(lines_per_file) == 1) == (layout == "single")
    assert {lines[0] for lines in lines_per_file} == {"game_id,match_date"}
    game_ids = [
        int(row[0]) for lines in lines_per_file for row in csv.reader(lines[1:])
    ]
    assert game_ids == list(reversed(range(n_rows)))


@pytest.fixture
def awkward_runs(spark):
    rows = [
        {
            "player_id": f"{i:05}",
            "player_name": text,
            "stadium_name": text,
            "start_x": i / 7,
        }
        for i, text in enumerate(EDGE_CASE_STRINGS * 500)
    ]
    return table(spark, schemas.GOLD_RUN, rows).repartition(4)


def export_from_partitions(runs_df, output_dir):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with spark_settings(runs_df.sparkSession, no_coalesce_conf):
        exports.write_exports({exports.RUNS: runs_df}, str(output_dir))
    (part_file,) = (
        path for path in (output_dir / "gold_runs.csv").iterdir() if "part" in path.name
    )
    return part_file


@pytest.mark.parametrize("is_mounted", [True, False])
def test_single_file_export_is_written_and_read_in_parallel(
    spark, tmp_path, monkeypatch, awkward_runs, is_mounted
):
    monkeypatch.setattr(SharedPath, "is_mounted", lambda _: is_mounted)
    export_from_partitions(awkward_runs.limit(9), tmp_path)
    part_file = export_from_partitions(awkward_runs, tmp_path)
    assert not list(part_file.parent.glob("*piece*"))
    with part_file.open(newline="") as csv_file:
        header, *records = csv.reader(csv_file)
    assert (header, len(records)) == (schemas.GOLD_RUN.names, 6000)

    loaded_df = exports.read_export(spark, str(tmp_path), exports.RUNS)
    assert len(loaded_df.inputFiles()) == 8
    assert_same_rows(loaded_df, awkward_runs)


def test_export_uses_native_filesystem_concat_when_supported(
    spark, tmp_path, monkeypatch, awkward_runs
):
    def fake_concatenate(directory, target_name, source_names):
        target, *sources = (
            Path(directory.plain_path(), name) for name in (target_name, *source_names)
        )
        target.write_bytes(b"".join(path.read_bytes() for path in (target, *sources)))
        target.with_name(f".{target_name}.crc").unlink()

    # Simulate HDFS, which has no sidecar checksum files.
    monkeypatch.setattr(SharedPath, "can_concatenate", lambda _: True)
    monkeypatch.setattr(SharedPath, "concatenate_children", fake_concatenate)
    export_from_partitions(awkward_runs, tmp_path)
    assert_same_rows(
        exports.read_export(spark, str(tmp_path), exports.RUNS), awkward_runs
    )


def test_read_export_detects_stale_offsets_for_modified_file(
    spark, tmp_path, awkward_runs
):
    part_file = export_from_partitions(awkward_runs, tmp_path)
    content = part_file.read_bytes()
    part_file.write_bytes(
        content + b"added" + b"," * (len(schemas.GOLD_RUN) - 1) + b"\n"
    )
    assert exports.read_export(spark, str(tmp_path), exports.RUNS).count() == 6001
    first_offset = json.loads((part_file.parent / "_record_offsets.json").read_text())[
        "offsets"
    ][0]
    part_file.write_bytes(content[:first_offset] + content[first_offset + 1 :] + b"\n")
    with pytest.raises(PySparkException, match="has changed"):
        exports.read_export(spark, str(tmp_path), exports.RUNS)


def test_export_does_not_overwrite_unmanaged_file(spark, tmp_path):
    unmanaged_file = tmp_path / "gold_runs.csv"
    unmanaged_file.write_text("kept")
    with pytest.raises(FileExistsError):
        exports.write_exports(
            {exports.RUNS: table(spark, schemas.GOLD_RUN, [])}, str(tmp_path)
        )
    assert unmanaged_file.read_text() == "kept"


def test_error_names_missing_required_export(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=exports.PLAYER_SUMMARY):
        exports.load_exports(spark, str(tmp_path))


def test_cluster_without_shared_directory_raises(spark, monkeypatch):
    monkeypatch.setattr(session, "CHECKPOINT_SETTING", "spark.checkpoint.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.shared_root(session.prepared(spark))


def test_cache_context_unpersists_only_dataframes_it_cached(spark):
    uncached_df = spark.range(3)
    precached_df = spark.range(4).cache()
    with scratch.cached(uncached_df), scratch.cached(precached_df):
        assert uncached_df.storageLevel.useMemory
    assert (
        uncached_df.storageLevel.useMemory,
        precached_df.storageLevel.useMemory,
    ) == (False, True)
    precached_df.unpersist()
