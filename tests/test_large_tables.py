"""Test the optimizations that keep the cost of large tables proportional to their row count."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from pitchpace import schemas
from pitchpace.operators.frames import current_rows
from pitchpace.plans import staging
from pitchpace.queries import ingestion
from pitchpace.sources.table import Table
from pitchpace.streaming.feed import FeedIngest
from pitchpace.streaming.frames import FrameUpsert
from pitchpace.streaming.job import MIN_GAME_BUCKETS
from pitchpace.streaming.metrics import AbsoluteRunStream
from tests.builders import (
    make_player_entry,
    make_feed_line,
    make_player_series,
    spark_settings,
    table,
    tracking,
    values,
)
from tests.stored import get_local_input_files

GAME_IDS = [f"g{number}" for number in range(6)]


@pytest.fixture
def frames(spark):
    """Return tracking data for six games, each with four players and 50 frames per player."""
    return tracking(
        spark,
        *[make_player_series(p, (25, 49), game_id=g) for g in GAME_IDS for p in "abcd"],
    )


@pytest.fixture
def reshuffled(monkeypatch):
    """Record the names of tables whose rows are shuffled solely for a write."""
    table_names = []
    original_clustered = Table.clustered

    def spy_clustered(target, *args):
        table_names.append(target.name)
        return original_clustered(target, *args)

    monkeypatch.setattr(Table, "clustered", spy_clustered)
    return table_names


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower ``ROWS_PER_TASK`` so the sample games span three tasks."""
    monkeypatch.setattr("pitchpace.operators.blocks.ROWS_PER_TASK", 450)


@pytest.fixture
def smallest_dir(data_root):
    return str(data_root / "sf0.001")


def test_staged_frames_are_loaded_without_a_shuffle(
    spark, frames, warehouse, reshuffled
):
    with staging.staged_games(spark, tracking=frames) as staged:
        for mode in ("overwrite", "append"):
            staging.load_staged(staged, warehouse, mode)
    assert "bronze_tracking" not in reshuffled
    assert (
        values(warehouse.bronze_tracking.read().groupBy("game_id").count(), "count")
        == [400] * 6
    )


def test_table_limits_partition_discovery_parallelism_and_preserves_explicit_config(
    spark, tmp_path
):
    parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    session = spark.newSession()
    session.conf.unset(parallelism_key)
    session.conf.set("spark.sql.files.maxPartitionBytes", "77m")
    Table(session, str(tmp_path), schemas.APPEARANCE, ("game_id",))
    assert int(session.conf.get(parallelism_key)) == max(
        32, 2 * spark.sparkContext.defaultParallelism
    )
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "77m"


def test_writes_one_file_per_game_and_detects_corruption(frames, warehouse):
    warehouse.bronze_tracking.write(frames)
    (file,) = get_local_input_files(warehouse.bronze_tracking.read("g0"))
    assert list(file.parent.iterdir()) == [file]
    # Simulate corruption by flipping a bit in the first column chunk.
    column_chunk = pq.read_metadata(file).row_group(0).column(0)
    content = bytearray(file.read_bytes())
    start_offset = column_chunk.dictionary_page_offset or column_chunk.data_page_offset
    content[start_offset + column_chunk.total_compressed_size - 1] ^= 1
    file.write_bytes(content)
    with pytest.raises(Exception, match="CRC checksum"):
        warehouse.bronze_tracking.read("g0").collect()


def test_merge_does_not_reshuffle_stored_rows(spark, smallest_dir, reshuffled):
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged_df = ingestion.bronze_merge_games(spark, smallest_dir)
        assert (
            "hashpartitioning"
            not in merged_df._jdf.queryExecution().executedPlan().toString()
        )
    assert "bronze_tracking" not in reshuffled


def test_streamed_frames_are_shuffled_once(
    spark, frames, tmp_path, reshuffled, small_tasks
):
    job = FrameUpsert(spark, str(tmp_path))
    for batch_id in range(2):
        job.apply(frames, batch_id)
    assert reshuffled == []
    assert values(job.result(), *frames.columns) == values(frames, *frames.columns)


def test_run_stream_file_count_is_bounded_by_bucket_count(spark, tmp_path):
    game_ids = [None, "", "_", *[f"g{number:02}" for number in range(30)]]
    job = AbsoluteRunStream(spark, str(tmp_path))
    for batch_id, start in enumerate((0, 31)):
        rows = [
            make_player_series("a", (25, 70), game_id=game_id)[start : start + 31]
            for game_id in game_ids
        ]
        job.apply(tracking(spark, *rows), batch_id)
    assert values(job.result(), "game_id", "end_frame_id") == [
        (game_id, 61) for game_id in game_ids
    ]
    for stored_table in (job.parts, job.combined):
        assert len(stored_table.read().inputFiles()) <= MIN_GAME_BUCKETS


def test_ingest_progress_file_count_is_bounded_by_bucket_count(spark, tmp_path):
    line = {"line_no": 1, "line_text": make_feed_line(1, [make_player_entry("a")])}
    lines = [
        line | {"file_path": f"tracking_data/{game_id}.jsonl.bz2"}
        for game_id in range(30)
    ]
    job = FeedIngest(spark, str(tmp_path))
    job.apply(table(spark, schemas.FEED_LINE, lines), 0)
    assert values(job.result(), "good_lines", "n_rows") == [(1, 2)] * 30
    assert len(job.result().inputFiles()) <= MIN_GAME_BUCKETS


def test_ingested_positions_are_never_shuffled(spark, smallest_dir, reshuffled):
    assert not ingestion.bronze_ingest(spark, smallest_dir).isEmpty()
    assert "bronze_tracking" not in reshuffled


def test_write_partition_count_can_exceed_session_shuffle_partitions(
    spark, frames, warehouse
):
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            warehouse.bronze_tracking.clustered(frames, 21).rdd.getNumPartitions() == 21
        )
