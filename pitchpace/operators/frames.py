"""Clean tracking data: cast types, deduplicate, drop dead-ball frames and orient the pitch."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lead,
    lit,
    max_by,
    when,
    zeroifnull,
)
from pyspark.sql.types import DayTimeIntervalType

from pitchpace import schemas
from pitchpace.config import ALIVE, BALL
from pitchpace.functions.numbers import finite_or_null
from pitchpace.operators.blocks import (
    BLOCK_FRAMES,
    BLOCK_KEY,
    SHARD,
    get_block_key,
    estimate_num_partitions,
    with_block,
)
from pitchpace.operators.bundles import count_game_rows, partition_by_game_shard
from pitchpace.operators.joins import join_dimension

OBSERVATION_KEY = ["frame_id", "player_id", "game_id"]
COORDINATES = ("x", "y", "z")

# Maximum rows per block, including duplicates, to pass to a window function.
MAX_BLOCK_ROWS = 16 * BLOCK_FRAMES
MAX_CROWDED_BLOCKS = 100_000

# About a dozen loads of a full game, which one task could still sort if all were in one block.
MAX_UNGUARDED_GAME_ROWS = 1 << 24

MAX_GAME_ROWS_KEY = "most_rows_per_game"
MAX_TOTAL_ROWS_KEY = "most_rows"


def ball_in_play() -> Column:
    return col("ball_state") == ALIVE


def is_player() -> Column:
    return col("player_id").cast("string") != BALL


def normalise_frames(
    frames: DataFrame, ingested_at: datetime | None = None
) -> DataFrame:
    """Cast the tracking columns that are present to their storage schema types.

    A ``timestamp`` column, as an interval or in milliseconds, becomes ``timestamp_ms``. NaN and
    infinite coordinates become null. If ``ingested_at`` is given, it is set on every row.
    """
    if "timestamp" in frames.columns and "timestamp_ms" not in frames.columns:
        elapsed = col("timestamp")
        if isinstance(frames.schema["timestamp"].dataType, DayTimeIntervalType):
            elapsed = elapsed.cast("interval second").cast("decimal(19,6)") * 1000
        frames = frames.withColumn("timestamp_ms", elapsed).drop("timestamp")
    input_types = {field.name: field.dataType for field in frames.schema}
    columns = {
        field.name: col(field.name).cast(field.dataType)
        for field in schemas.POSITION_ROW
        if input_types.get(field.name, field.dataType) != field.dataType
    }
    for axis in input_types.keys() & COORDINATES:
        columns[axis] = finite_or_null(columns.get(axis, frames[axis]))
    if ingested_at is not None:
        columns["ingested_at"] = lit(ingested_at)
    return frames.withColumns(columns).drop(SHARD)


def current_rows(frames: DataFrame, by_game: bool = False) -> DataFrame:
    """Return the latest row per game, frame and player. See ``build_deduplicated_blocks``."""
    schemas.require_columns(frames, "ingested_at")
    return build_deduplicated_blocks(frames, with_block, by_game).select(
        *frames.columns
    )


def build_deduplicated_blocks(
    frames: DataFrame,
    assign_blocks: Callable[[DataFrame], DataFrame],
    by_game: bool = False,
) -> DataFrame:
    """Apply ``assign_blocks`` and, if ``ingested_at`` is present, keep each frame's latest row.

    Use ``by_game`` for rows about to be written to a table. They are counted eagerly and sharded
    so that each task gets whole blocks. A typical game fits in one task and a very large one spans
    several, so the shuffle into blocks is the only one required.
    """
    has_ingested_at = "ingested_at" in frames.columns
    if not by_game:
        blocked_df = assign_blocks(
            reduce_duplicate_skew(frames) if has_ingested_at else frames
        )
        return drop_superseded(blocked_df) if has_ingested_at else blocked_df
    counts = count_game_rows(frames)
    if has_ingested_at:
        frames = reduce_duplicate_skew(
            with_row_count_bounds(frames, counts.most_rows, counts.n_rows)
        )
    blocked_df = partition_by_game_shard(assign_blocks(frames), counts)
    return _keep_latest_loads(blocked_df) if has_ingested_at else blocked_df


def game_sizes(df: DataFrame, size_expr: Column) -> tuple[int, int]:
    """Aggregate ``size_expr`` per game and return its maximum and sum across games."""
    sizes_df = df.groupBy("game_id").agg(size_expr.alias("size"))
    return tuple(
        sizes_df.agg(zeroifnull(F.max("size")), zeroifnull(F.sum("size"))).first()
    )


def with_row_count_bounds(
    frames: DataFrame, max_game_rows: int, max_total_rows: int
) -> DataFrame:
    """Attach upper bounds on the per-game and total row counts as column metadata.

    The bounds include duplicates. They affect query plans only, never results.
    """
    return frames.withMetadata(
        "ingested_at",
        {MAX_GAME_ROWS_KEY: max_game_rows, MAX_TOTAL_ROWS_KEY: max_total_rows},
    )


def reduce_duplicate_skew(frames: DataFrame) -> DataFrame:
    """Deduplicate blocks that have too many duplicate rows to be sorted in one task.

    Stored frames carry ``with_row_count_bounds`` metadata from counts recorded at write time. If
    no game is large, this is a no-op and the frames are scanned once.

    Otherwise, a count over the key columns detects skewed blocks at query time. Their rows are
    aggregated, which merges duplicates before the shuffle. Duplicates within one load are
    identical, so each column can be aggregated independently and Spark can prune unused ones.

    The list of skewed blocks is broadcast, so its size is capped. Blocks that miss the cap are less
    skewed than those on the list, and are deduplicated by the regular window sort.
    """
    max_game_rows = frames.schema["ingested_at"].metadata.get(MAX_GAME_ROWS_KEY)
    if max_game_rows is not None and max_game_rows <= MAX_UNGUARDED_GAME_ROWS:
        return frames
    blocked_df = with_block(frames)
    skewed_keys = (
        blocked_df.groupBy(*BLOCK_KEY).count().filter(col("count") > MAX_BLOCK_ROWS)
    )
    skewed_keys = broadcast(
        skewed_keys.orderBy(desc("count"), *BLOCK_KEY).limit(MAX_CROWDED_BLOCKS)
    )
    value_columns = [name for name in blocked_df.columns if name not in OBSERVATION_KEY]
    deduplicated_df = (
        blocked_df.join(skewed_keys, BLOCK_KEY, "left_semi")
        .groupBy(*OBSERVATION_KEY)
        .agg(*[max_by(name, "ingested_at").alias(name) for name in value_columns])
    )
    non_skewed_df = blocked_df.join(skewed_keys, BLOCK_KEY, "left_anti")
    return non_skewed_df.unionByName(deduplicated_df).select(*frames.columns)


def drop_superseded(blocked_df: DataFrame) -> DataFrame:
    """Keep each frame's latest row, leaving the result partitioned by block and sorted by frame.

    If the metadata indicates a large input, the partition count scales with the row count.
    """
    spark = blocked_df.sparkSession
    num_partitions = estimate_num_partitions(
        spark, blocked_df.schema["ingested_at"].metadata.get(MAX_TOTAL_ROWS_KEY, 0)
    )
    if num_partitions > spark.sparkContext.defaultParallelism:
        blocked_df = blocked_df.repartition(num_partitions, *BLOCK_KEY)
    return _keep_latest_loads(blocked_df)


def _keep_latest_loads(blocked_df: DataFrame) -> DataFrame:
    block_window = Window.partitionBy(*get_block_key(blocked_df)).orderBy(
        "frame_id", "ingested_at"
    )
    is_superseded = lead("frame_id").over(block_window).eqNullSafe(col("frame_id"))
    return (
        blocked_df.withColumn("superseded", is_superseded)
        .filter("NOT superseded")
        .drop("superseded")
    )


def live_player_frames(
    frames: DataFrame,
    only_alive: bool = True,
    drop_ball: bool = True,
    by_game: bool = False,
) -> DataFrame:
    """Return one cleaned row per player and frame while the ball is in play.

    The ball state filter runs after deduplication, because a correction can change the state.
    Each step is skipped if its column (``ingested_at`` or ``ball_state``) is missing. For
    ``by_game``, see ``build_deduplicated_blocks``.
    """
    df = normalise_frames(frames.filter(is_player()) if drop_ball else frames)
    if by_game or "ingested_at" in df.columns:
        df = build_deduplicated_blocks(df, with_block, by_game).select(*df.columns)
    return (
        df.filter(ball_in_play()) if only_alive and "ball_state" in df.columns else df
    )


def orient_frames(frames: DataFrame, directions: DataFrame) -> DataFrame:
    """Negate x and y in the periods where the home team attacks towards -x.

    Periods with an unknown direction are left unchanged.
    """
    period_key = ["game_id", "period_id"]
    flipped_periods = (
        directions.filter(~col("home_attacks_right"))
        .select(*period_key, lit(True).alias("turned"))
        .distinct()
    )
    oriented_coords = {
        axis: when(col("turned"), -col(axis)).otherwise(col(axis)) for axis in "xy"
    }
    return (
        join_dimension(frames, flipped_periods, period_key)
        .withColumns(oriented_coords)
        .select(*frames.columns)
    )
