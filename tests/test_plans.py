"""Tests for the physical plan properties the pipeline relies on at scale."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from pitchpace import TOURNAMENT, schemas
from pitchpace.operators import frames as frame_operators
from pitchpace.operators import joins
from pitchpace.operators.dimensions import backfill_run_labels
from pitchpace.operators.runs import absolute_runs, relative_runs
from pitchpace.operators.speed import player_motion
from pitchpace.plans.analysis import measure
from pitchpace.queries.inputs import Inputs
from pitchpace.reports import settings
from pitchpace.scratch import cached
from pitchpace.sources import footers, task_files
from pitchpace.sources.landing import discover_games, read_landing_files
from tests.builders import (
    make_arrow_table,
    make_frame,
    write_game_files,
    spark_settings,
    table,
    tracking,
    values,
)


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return Inputs(spark, str(data_root / "sf0.001"))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    assert df.collect()
    return get_executed_plan(df).split("\n+- == Initial Plan ==")[0]


def extract_shuffle_keys(plan):
    matches = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", keys) for keys in matches]


def test_run_detection_shuffles_frames_once(inputs):
    plan = get_final_plan(absolute_runs(player_motion(inputs.frames)))
    assert extract_shuffle_keys(plan) == [
        "player_id, game_id",
        "player_id, game_id, frame_block",
    ]
    assert "Python" not in plan
    scan = plan[plan.index("FileScan") :]
    assert "Not(EqualTo(player_id,ball))" in scan
    assert "team_id" not in scan


def test_building_speed_plan_triggers_no_spark_job(spark, inputs):
    sc = spark.sparkContext
    sc.setJobGroup("planning", "")
    try:
        player_motion(inputs.frames)
        sc.parallelize([1], 1).count()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("planning")) == 1


def test_stored_frames_are_scanned_once(inputs, warehouse):
    warehouse.bronze_tracking.write(inputs.frames)
    for frames_df in (inputs.frames, warehouse.bronze_frames()):
        plan = get_executed_plan(absolute_runs(player_motion(frames_df)))
        assert plan.count("FileScan") == 1 and "Join" not in plan


@pytest.mark.parametrize("direct_files", [footers.MAX_DIRECT_FILES, 0])
def test_parquet_footers_give_upper_bound_on_rows_per_game(
    spark, warehouse, tmp_path, monkeypatch, direct_files
):
    monkeypatch.setattr(footers, "MAX_DIRECT_FILES", direct_files)

    def make_rows(game_ids):
        return [make_frame("a", 1, 0.0, game_id=game_id) for game_id in game_ids]

    def get_row_bound(frames_df):
        return frames_df.schema["ingested_at"].metadata.get(
            frame_operators.MAX_GAME_ROWS_KEY
        )

    def add_file_and_get_bound(name, game_ids, **options):
        folder = tmp_path / "some frames"
        folder.mkdir(exist_ok=True)
        (folder / "not begun.parquet").touch()
        pq.write_table(
            make_arrow_table(schemas.TRACKING, make_rows(game_ids)),
            folder / name,
            3,
            **options,
        )
        frames_df = spark.read.schema(schemas.TRACKING).parquet(str(folder))
        return get_row_bound(footers.with_footer_size_bounds(frames_df, str(folder)))

    assert add_file_and_get_bound("empty.parquet", "") == 0
    assert add_file_and_get_bound("sorted.parquet", "aab" + "bbc" + "dde" + "f") == 6
    assert add_file_and_get_bound("late.parquet", "af") == 8
    assert add_file_and_get_bound("unknown.parquet", "z", write_statistics=False) == 9
    for _ in range(2):
        warehouse.bronze_tracking.write(tracking(spark, make_rows("aaabc")), "append")
    assert get_row_bound(warehouse.bronze_frames()) == 6
    monkeypatch.setattr(footers, "MAX_GAME_RANGES", 2)
    assert get_row_bound(warehouse.bronze_frames()) is None
    assert not task_files.can_open("viewfs://cluster/frames")


def test_skewed_blocks_are_deduplicated_before_shuffle(inputs, monkeypatch):
    monkeypatch.setattr("pitchpace.operators.frames.MAX_UNGUARDED_GAME_ROWS", 10)
    monkeypatch.setattr("pitchpace.operators.frames.MAX_BLOCK_ROWS", 10)
    plan = get_executed_plan(player_motion(inputs.frames))
    assert re.search(r"Exchange hashpartitioning\(frame_id.*\n.*partial_max_by", plan)
    assert "LeftAnti" in plan


def test_top_speeds_too_large_to_broadcast_join_without_reshuffling_frames(
    spark, inputs, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with spark_settings(spark, no_broadcast_conf), measure(
        inputs.frames, TOURNAMENT
    ) as measurements:
        final_plan = get_final_plan(relative_runs(measurements.tagged))
    plan_above_cache_scan = final_plan[: final_plan.index("InMemoryTableScan")]
    assert extract_shuffle_keys(plan_above_cache_scan) == ["player_id, game_id"]
    broadcast_joins = re.findall(r"BroadcastHashJoin .*\], (\w+), Build", final_plan)
    assert set(broadcast_joins) <= {
        "LeftSemi",
        "LeftAnti",
    }, "only crowded blocks are broadcast"


def test_high_speed_filter_is_pushed_down_to_silver_scan(spark, warehouse):
    warehouse.silver_tracking.write(schemas.empty_table(spark, schemas.SILVER))
    assert "EqualTo(is_high_speed,true)" in get_executed_plan(
        relative_runs(warehouse.silver_tracking.read())
    )


def test_runs_join_settings_without_shuffle(spark, inputs, warehouse):
    runs = [
        {"game_id": game_id, "player_id": "a", "pct_of_vmax": 1.0} for game_id in "123"
    ]
    warehouse.gold_runs.write(table(spark, schemas.GOLD_RUN, runs))
    runs_df = warehouse.gold_runs.read()
    settings_df = spark.createDataFrame(
        inputs.table("report_filters").collect(), schemas.REPORT_SETTING
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for join_fn in (settings.qualifying_runs, settings.selected_runs):
            assert re.findall(
                r"\w*Exchange|Generate",
                get_executed_plan(join_fn(runs_df, settings_df)),
            ) == ["BroadcastExchange"]
    single_game_df = settings.qualifying_runs(
        runs_df, settings.report_setting(spark, game_id="2")
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*game_id", get_executed_plan(single_game_df)
    )
    assert values(single_game_df, "game_id") == ["2"]


def test_label_backfill_uses_skew_join_when_too_large_to_broadcast(spark):
    ids_df = spark.range(90_000, numPartitions=8)
    runs_df = ids_df.selectExpr(
        "if(id % 3 > 0, 'busy', string(id)) AS player_id", "sha1(hex(id)) AS x"
    )
    summary_df = ids_df.selectExpr("string(id) AS player_id").to(
        schemas.GOLD_PLAYER_SUMMARY
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with spark_settings(spark, skew_join_conf):
        labelled_df = backfill_run_labels(runs_df, summary_df)
        assert labelled_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_executed_plan(labelled_df)


def test_skewed_game_partition_is_written_by_multiple_tasks(spark, warehouse):
    runs_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'large', string(id % 30)) AS game_id",
        "sha1(string(id)) AS player_id",
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "400k"}
    ):
        warehouse.gold_runs.write(runs_df.to(schemas.GOLD_RUN))
    assert len(warehouse.gold_runs.read("large").inputFiles()) > 1


def test_landing_listing_above_size_threshold_is_not_broadcast(spark, tmp_path):
    for game_id in range(300):
        write_game_files(tmp_path, str(game_id), [])
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in get_executed_plan(
            discover_games(read_landing_files(spark, str(tmp_path)))
        )
