"""Partition frames by game, bundling them so that repeated values are shuffled only once.

Over a few seconds, a player's rows differ only in frame, time and position. Spark shuffles each row
with all its label columns, which even compressed are larger than those values. A *bundle* packs the
frames of one batch that share labels into a single row, with an array for each varying column.

A *shard* is the set of whole blocks assigned to one task. Shards are derived from per-game row
counts, which avoids an extra sampling pass over the frames.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from pitchpace import schemas
from pitchpace.operators import blocks
from pitchpace.operators.blocks import BLOCK_KEY, SHARD, estimate_num_partitions

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LABELS = ["period_id", "ball_state", "ball_owning_team_id", "team_id", "ingested_at"]
_N_SHARDS = "n_shares"

# Only hash-partition games small enough for several to fit in one task, to limit skew.
_MIN_GAMES_PER_TASK = 4


class GameCounts(NamedTuple):
    """Maximum per-game and total row counts, plus the games that need dedicated partitions."""

    most_rows: int
    n_rows: int
    large_games: list[Row]


def count_game_rows(frames: DataFrame) -> GameCounts:
    """Count frames per game. Only large games are collected, so at most a few per task."""
    n_rows = col("n_rows")
    game_id_str = col("game_id").cast("string").alias("game_id")
    is_large = n_rows > blocks.ROWS_PER_TASK // _MIN_GAMES_PER_TASK
    large_games = sort_array(collect_list(when(is_large, struct(game_id_str, n_rows))))
    agg_exprs = zeroifnull(F.max(n_rows)), zeroifnull(F.sum(n_rows)), large_games
    game_counts = frames.groupBy("game_id").agg(count("*").alias("n_rows"))
    return GameCounts(*game_counts.agg(*agg_exprs).first())


def partition_by_game_shard(frames: DataFrame, counts: GameCounts) -> DataFrame:
    """Add ``SHARD`` and repartition by it. Only large games span multiple partitions."""
    frames = frames.drop(SHARD)
    labels = [name for name in frames.columns if name in (*BLOCK_KEY, *_LABELS)]
    arrays = {
        field.name: ArrayType(field.dataType) for field in frames.drop(*labels).schema
    }
    schema = schemas.make_schema(
        schemas.select_fields(frames.schema, *labels), **arrays
    )
    bundles = _with_shard(
        frames.mapInArrow(partial(_bundle_batches, labels), schema), counts
    )
    exploded = repartition_by_shard(bundles).select(
        *labels, SHARD, inline(arrays_zip(*arrays))
    )
    return exploded.select(*frames.columns, SHARD)


def repartition_by_shard(df: DataFrame) -> DataFrame:
    """Repartition using ``SHARD`` as the partition id. No-op if the column is missing."""
    if SHARD not in df.columns:
        return df
    return df.repartitionById(df.schema[SHARD].metadata[_N_SHARDS], SHARD)


def _with_shard(df: DataFrame, counts: GameCounts) -> DataFrame:
    spark = df.sparkSession
    sizes = [game.n_rows for game in counts.large_games]
    n_common = estimate_num_partitions(spark, counts.n_rows - sum(sizes))
    n_dedicated = [math.ceil(size / blocks.ROWS_PER_TASK) for size in sizes]
    *shard_offsets, n_shards = accumulate(n_dedicated, initial=n_common)
    shard = pmod(F.hash("game_id"), lit(n_common))
    if sizes:
        games = pa.array([game.game_id for game in counts.large_games], pa.string())
        lookup = pa.table(
            {"large_game": games, "first_share": shard_offsets, "n_own": n_dedicated}
        )
        join_condition = col("game_id").cast("string").eqNullSafe(col("large_game"))
        df = df.join(broadcast(spark.createDataFrame(lookup)), join_condition, "left")
        shard = coalesce(col("first_share") + pmod(F.hash(*BLOCK_KEY), "n_own"), shard)
    return df.select(
        "*", shard.cast("int").alias(SHARD, metadata={_N_SHARDS: n_shards})
    )


def _bundle_batches(
    labels: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.select(labels)
        values = batch.drop_columns(labels)
        indexed = pa.table([*keys.columns, np.arange(len(batch))], [*labels, "row"])
        groups = indexed.group_by(labels, use_threads=False).aggregate(
            [("row", "list")]
        )
        indices = groups["row_list"].combine_chunks()
        group_keys, members = keys.take(pc.list_element(indices, 0)), values.take(
            indices.values
        )
        arrays = [
            pa.ListArray.from_arrays(indices.offsets, column)
            for column in members.columns
        ]
        yield pa.record_batch(
            [*group_keys.columns, *arrays], [*labels, *values.schema.names]
        )
