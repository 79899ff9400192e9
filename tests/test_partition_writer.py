"""Tests for tables partitioned by game and written with Arrow."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from pitchpace import schemas
from pitchpace.sources import partition_writer
from pitchpace.sources.replacements import list_pending_replacements
from pitchpace.sources.table import Table
from pitchpace.streaming.frames import FrameUpsert
from tests.builders import make_player_series, spark_settings, tracking, values
from tests.stored import appearances, collect_game_player_ids, failing


@pytest.fixture
def games(spark, tmp_path):
    return Table(spark, str(tmp_path / "games"), schemas.APPEARANCE, ("game_id",))


def test_frame_upsert_writes_one_file_per_span_without_hadoop_writer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(Table, "_writer")
    frames_df = tracking(
        spark,
        *[
            make_player_series("a", (25, 20), start=4090, game_id=game_id)
            for game_id in "12"
        ],
    )
    job = FrameUpsert(spark, str(tmp_path))
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        job.apply(frames_df, 0)
    assert values(job.result(), *frames_df.columns) == values(
        frames_df, *frames_df.columns
    )
    assert len(job.result().inputFiles()) == 4


def test_partition_directory_names_match_spark_escaping(spark, games, tmp_path):
    game_ids = [None, *[f"g{chr(code)}" for code in [*range(1, 128), 233]]]
    df = appearances(spark, *[(game_id, "a") for game_id in game_ids])
    games.write(df)
    df.write.partitionBy("game_id").parquet(str(tmp_path / "plain"))
    arrow_dirs, spark_dirs = (
        {name for name in os.listdir(folder) if "=" in name}
        for folder in (games.current().path, tmp_path / "plain")
    )
    assert arrow_dirs == spark_dirs
    assert values(games.read(), "game_id") == game_ids


def test_task_retry_leaves_one_file_with_bounded_row_groups(tmp_path, monkeypatch):
    task_context = partition_writer.TaskContext
    monkeypatch.setattr(task_context, "get", lambda: task_context)
    monkeypatch.setattr(task_context, "partitionId", lambda: 3)
    monkeypatch.setattr(partition_writer, "ROW_GROUP_ROWS", 4)
    batches = [
        pa.record_batch({"game_id": ["1", "1"], "frame_id": [n, None]})
        for n in range(5)
    ]
    for _ in range(2):
        list(
            partition_writer.write_partitions(
                f"file:{tmp_path}", "part", ["game_id"], batches
            )
        )
    (file,) = [path for path in tmp_path.rglob("*") if path.is_file()]
    footer = pq.read_metadata(file)
    assert (footer.num_rows, footer.num_row_groups) == (10, 3)


def test_replaces_partitions_with_special_values_without_hadoop_writer(
    spark, games, monkeypatch
):
    games.write(
        appearances(spark, *[(game_id, "old") for game_id in (None, "", "a/b", "kept")])
    )
    monkeypatch.delattr(Table, "_writer")
    partitions_to_clear_df = appearances(spark, ("a/b", None)).select("game_id")
    games.replace_partitions(
        appearances(spark, (None, "new"), ("", "new")), partitions_to_clear_df
    )
    assert collect_game_player_ids(games.read()) == [
        (None, "new"),
        ("", "new"),
        ("kept", "old"),
    ]


def test_append_bypasses_hadoop_writer_and_commits_nothing_on_failure(
    spark, games, monkeypatch
):
    monkeypatch.delattr(Table, "_writer")
    games.write(appearances(spark, ("1", "a")))
    games.write(appearances(spark, ("1", "a"), ("2", "b")), "append")
    assert list_pending_replacements(games.current()) == []
    df = appearances(spark, ("3", "c"))
    with pytest.raises(PySparkException, match="stopped"):
        games.write(df.union(failing(df)), "append", is_clustered=True)
    games.recover()
    assert collect_game_player_ids(games.read()) == [("1", "a"), ("1", "a"), ("2", "b")]
