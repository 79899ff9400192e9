from __future__ import annotations

import pytest

from pitchpace import schemas
from pitchpace.sources import buckets
from pitchpace.sources.buckets import BucketedTable
from pitchpace.sources.table import Table
from tests.stored import appearances, collect_game_player_ids, get_local_input_files


def make_bucketed_table(spark, table_dir, min_buckets=1):
    bucket_options = {"key": "player_id", "min_buckets": min_buckets}
    return BucketedTable(spark, str(table_dir), schemas.APPEARANCE, **bucket_options)


def keys(spark, *player_ids):
    return appearances(spark, *[("", player_id) for player_id in player_ids]).select(
        "player_id"
    )


def make_players_df(spark, start, stop):
    ids = spark.range(start, stop)
    return ids.selectExpr("string(id) AS player_id", "sha1(hex(id)) AS game_id")


def test_read_and_replace_by_key_touch_only_matching_buckets(spark, tmp_path):
    rows = [(game, str(player)) for game in "12" for player in range(100)]
    make_bucketed_table(spark, tmp_path, min_buckets=16).write(
        appearances(spark, *rows)
    )
    table = make_bucketed_table(spark, tmp_path)
    changed_keys = keys(spark, "7", "8", "new")
    files_before = get_local_input_files(table.read())
    assert len(files_before) == table.n_buckets() == 16
    assert collect_game_player_ids(table.read_matching(changed_keys)) == [
        (g, p) for g in "12" for p in "78"
    ]
    assert len(get_local_input_files(table.read_matching(changed_keys))) <= 3

    for _ in range(2):
        table.replace_keys(appearances(spark, ("3", "7"), ("3", "new")), changed_keys)
    table.write(appearances(spark, ("4", "7")), "append")
    assert len(files_before - get_local_input_files(table.read())) <= 3
    new_rows = [("3", "7"), ("3", "new"), ("4", "7")]
    assert (
        collect_game_player_ids(table.read())
        == sorted(r for r in rows if r[1] not in ("7", "8")) + new_rows
    )
    assert collect_game_player_ids(table.read_matching(changed_keys)) == new_rows


def test_replace_keys_can_delete_last_row_of_bucket_and_table(spark, tmp_path):
    table = make_bucketed_table(spark, tmp_path, min_buckets=4)
    assert table.read_matching(keys(spark, "a")).isEmpty()
    table.replace_keys(appearances(spark, ("1", "a")), keys(spark, "a"))
    table.replace_keys(appearances(spark), keys(spark))
    assert collect_game_player_ids(table.read()) == [("1", "a")]
    table.replace_keys(appearances(spark), keys(spark, "a"))
    assert collect_game_player_ids(table.read()) == []


def test_bucket_count_grows_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 20_000)
    table = make_bucketed_table(spark, tmp_path)
    table.write(make_players_df(spark, 0, 2000))
    initial_bucket_count = table.n_buckets()
    assert 3 <= initial_bucket_count <= 6 and len(table.versions()) == 1
    for start, stop in [(2000, 8000), (8000, 8001)]:
        batch_df = make_players_df(spark, start, stop)
        table.replace_keys(batch_df, batch_df.select("player_id"))
    assert table.n_buckets() >= 3 * initial_bucket_count
    assert (
        max(path.stat().st_size for path in get_local_input_files(table.read()))
        < 40_000
    )
    assert collect_game_player_ids(table.read()) == collect_game_player_ids(
        make_players_df(spark, 0, 8001)
    )
    assert table.read_matching(keys(spark, "5", "8000")).count() == 2


def test_unbucketed_table_is_bucketed_on_next_update(spark, tmp_path):
    unbucketed = Table(spark, str(tmp_path), schemas.APPEARANCE)
    unbucketed.write(appearances(spark, ("1", "a"), ("1", "b")))
    table = make_bucketed_table(spark, tmp_path, min_buckets=2)
    assert collect_game_player_ids(table.read_matching(keys(spark, "b"))) == [
        ("1", "b")
    ]
    table.replace_keys(appearances(spark, ("2", "b")), keys(spark, "b"))
    assert (table.n_buckets(), collect_game_player_ids(table.read())) == (
        2,
        [("1", "a"), ("2", "b")],
    )
    with pytest.raises(ValueError):
        make_bucketed_table(spark, tmp_path, min_buckets=0)
