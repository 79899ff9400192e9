from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from pitchpace import cli, schemas
from pitchpace.sources import table as table_module
from pitchpace.sources.buckets import BucketedTable
from pitchpace.sources.compaction import CompactionStats, compact_tables
from pitchpace.sources.table import Table
from pitchpace.streaming.frames import FrameUpsert
from pitchpace.streaming.job import read_parquet_stream
from tests.builders import make_arrow_table, make_frame, tracking, values
from tests.faults import stop_while_swapping_partitions
from tests.stored import appearances, collect_game_player_ids, get_local_input_files

EDGE_CASE_GAME_IDS = [None, "", "_x", "a/b=%é*"]


def append_twice(table: Table) -> Table:
    table.write(
        appearances(
            table.spark, ("once", "a"), *[(game, "a") for game in EDGE_CASE_GAME_IDS]
        )
    )
    table.write(
        appearances(table.spark, *[(game, "a") for game in EDGE_CASE_GAME_IDS]),
        "append",
    )
    return table


@pytest.fixture
def scattered(spark, tmp_path):
    return append_twice(
        Table(spark, f"{tmp_path}/games", schemas.APPEARANCE, ("game_id",))
    )


def test_compaction_skips_low_file_counts_large_files_and_missing_tables(
    spark, scattered, tmp_path
):
    missing_table = Table(spark, f"{tmp_path}/missing", schemas.APPEARANCE)
    assert compact_tables([scattered], min_files=3) == [CompactionStats("games")]
    assert compact_tables([scattered], small_file_bytes=10) == [
        CompactionStats("games")
    ]
    assert compact_tables([missing_table]) == [CompactionStats("missing")]
    with pytest.raises(ValueError, match="two files"):
        compact_tables([scattered], min_files=1)


def test_interrupted_compaction_of_many_partitions_preserves_rows(
    scattered, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_NAMED_PARTITIONS", 1)
    expected = collect_game_player_ids(scattered.read())
    with stop_while_swapping_partitions():
        compact_tables([scattered])
    compact_tables([scattered])
    assert collect_game_player_ids(scattered.read()) == expected
    assert len(get_local_input_files(scattered.read())) == 5


def test_compacts_bucketed_and_unpartitioned_tables(spark, tmp_path):
    unpartitioned = Table(spark, f"{tmp_path}/plain", schemas.APPEARANCE)
    bucket_options = {"key": "player_id", "min_buckets": 4}
    bucketed = BucketedTable(
        spark, f"{tmp_path}/bucketed", schemas.APPEARANCE, **bucket_options
    )
    tables = [append_twice(unpartitioned), append_twice(bucketed)]
    expected = collect_game_player_ids(unpartitioned.read())
    assert [stats.n_partitions for stats in compact_tables(tables)] == [1, 1]
    assert [collect_game_player_ids(table.read()) for table in tables] == [
        expected,
        expected,
    ]
    assert [len(get_local_input_files(table.read())) for table in tables] == [1, 1]
    assert bucketed.n_buckets() == 4


def test_stream_compacts_micro_batch_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for frame_id in range(2):
        arrow_table = make_arrow_table(
            schemas.TRACKING, [make_frame("a", frame_id, 1.0)]
        )
        pq.write_table(arrow_table, tmp_path / f"in/{frame_id}.parquet")
    job = FrameUpsert(spark, str(tmp_path / "out"))
    stream = read_parquet_stream(
        spark, str(tmp_path / "in"), schemas.TRACKING, files_per_batch=1
    )
    job.start(stream, compact_every=2).awaitTermination()
    assert values(job.result(), "frame_id") == [0, 1]
    assert len(get_local_input_files(job.result())) == 1


def test_cli_compacts_warehouse(spark, warehouse, capsys):
    for frame_id in range(3):
        warehouse.bronze_tracking.write(
            tracking(spark, [make_frame("a", frame_id, 1.0)]), "append"
        )
    cli.main(["compact", warehouse.root])
    assert "|bronze_tracking|1           |3 " in capsys.readouterr().out
    assert values(warehouse.bronze_tracking.read(), "frame_id") == [0, 1, 2]
