"""Test that frames partitioned by game are shuffled as packed records with their values intact."""

from __future__ import annotations

from pitchpace.operators.blocks import BLOCK_FRAMES
from pitchpace.operators.frames import current_rows
from pitchpace.session import short_arrow_rows
from tests.builders import (
    LATER_LOAD_TIME,
    make_frame,
    make_player_series,
    tracking,
    values,
)
from tests.stored import count_shuffled_records


def test_frames_with_same_labels_are_shuffled_as_one_record(spark):
    frames = tracking(
        spark, *[make_player_series(player, (25, 199)) for player in "abc"]
    ).coalesce(1)
    assert count_shuffled_records(current_rows(frames, by_game=True)) == 3


def test_handles_nulls_duplicates_and_corrections_in_small_and_large_games(
    spark, monkeypatch
):
    monkeypatch.setattr("pitchpace.operators.blocks.ROWS_PER_TASK", 40)
    rows = [
        make_frame(
            player,
            i * BLOCK_FRAMES // 3,
            x,
            game_id=game,
            team_id=None,
            ball_state=state,
        )
        for game, n_frames in [(None, 30), ("", 2), ("large", 60), ("small", 1)]
        for player, x, state in [("a", None, "alive"), (None, 1.5, None)]
        for i in range(n_frames)
    ]
    corrections = [
        row | {"x": 9.0, "ingested_at": LATER_LOAD_TIME} for row in rows[::5]
    ]
    frames = tracking(spark, rows, corrections, rows[::7])
    by_game_df = current_rows(frames, by_game=True)
    assert values(by_game_df, *frames.columns) == values(
        current_rows(frames), *frames.columns
    )
    partition_game_ids = values(
        by_game_df.selectExpr("game_id", "spark_partition_id()").distinct(), "game_id"
    )
    assert (
        partition_game_ids.count("small")
        == partition_game_ids.count("")
        == 1
        < partition_game_ids.count("large")
    )


def test_arrow_batch_size_override_is_scoped_to_context_manager(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with short_arrow_rows(spark):
        assert spark.sparkContext.getLocalProperty(config_key) == str(2**31 - 1)
    assert spark.sparkContext.getLocalProperty(config_key) is None
