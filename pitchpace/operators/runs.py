"""Detect runs in high-speed frames using gaps-and-islands grouping.

A *stretch* is a maximal sequence of qualifying frames with consecutive IDs. ``run_id`` numbers the
stretches of a player in a game from 1, including short ones. The part of a stretch within one
period is a *run* if it meets the minimum duration.

Detection has two steps. ``summarise_blocks`` aggregates each block, within its partition, to one
row holding its few stretch *segments* (the ``pieces`` column). ``stitch_runs`` shuffles only those
rows, numbers the stretches and merges segments across block boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    dense_rank,
    inline,
    lag,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
)

from pitchpace import schemas
from pitchpace.config import ANALYSIS, KMH_PER_METRE_PER_SECOND, MetricConfig
from pitchpace.functions.sql import sql_columns
from pitchpace.operators.blocks import (
    BLOCK,
    BLOCK_KEY,
    SERIES_KEY,
    get_block_key,
    offset_in_block,
    with_block,
)
from pitchpace.operators.top_speed import reaches_flat_threshold

# Expressions to build a single-frame segment, and aggregations to merge segments.
_FRAME_TO_SEGMENT_EXPRS = {
    "start_frame_id": "frame_id",
    "start_x": "x",
    "start_y": "y",
    "end_frame_id": "frame_id",
    "end_x": "x",
    "end_y": "y",
    "n_frames": "1",
    "speed_sum": "speed_kmh",
    "peak_speed_kmh": "speed_kmh",
    "vmax_kmh": "vmax_kmh",
}
_SEGMENT_MERGE_EXPRS = {
    "start_frame_id": "min(start_frame_id)",
    "start_x": "min_by(start_x, start_frame_id)",
    "start_y": "min_by(start_y, start_frame_id)",
    "end_frame_id": "max(end_frame_id)",
    "end_x": "max_by(end_x, end_frame_id)",
    "end_y": "max_by(end_y, end_frame_id)",
    "n_frames": "sum(n_frames)",
    "speed_sum": "sum(speed_sum)",
    "peak_speed_kmh": "max(peak_speed_kmh)",
    "vmax_kmh": "max(vmax_kmh)",
}


def relative_runs(tagged_df: DataFrame, config: MetricConfig = ANALYSIS) -> DataFrame:
    """Detect runs at or above each player's own threshold, from frames tagged ``is_high_speed``."""
    schemas.require_columns(tagged_df, "is_high_speed", "vmax_kmh")
    return find_runs(tagged_df.filter("is_high_speed"), config)


def absolute_runs(speeds: DataFrame, config: MetricConfig = ANALYSIS) -> DataFrame:
    """Detect runs at or above the absolute threshold. Metrics based on top speed are null."""
    return find_runs(absolute_frames(speeds, config), config)


def absolute_frames(speeds: DataFrame, config: MetricConfig = ANALYSIS) -> DataFrame:
    """Return the frames that meet the absolute threshold, ready for run detection."""
    schemas.require_columns(speeds, "player_id", "speed_kmh")
    qualifying_df = speeds.filter(reaches_flat_threshold(config))
    return qualifying_df.withColumn("vmax_kmh", lit(None).cast("float"))


def absolute_run_counts(
    speeds: DataFrame, config: MetricConfig = ANALYSIS
) -> DataFrame:
    """Count each player's absolute runs and the games with at least one.

    This published count does not split runs at period boundaries.
    """
    single_period_df = speeds.withColumn("period_id", lit(1))
    return (
        absolute_runs(single_period_df, config)
        .groupBy("player_id")
        .agg(
            count("*").alias("runs_absolute"),
            count_distinct("game_id").alias("n_games_absolute"),
        )
    )


def find_runs(
    qualifying_df: DataFrame, config: MetricConfig = ANALYSIS, by: Sequence[str] = ()
) -> DataFrame:
    """Detect runs in the qualifying frames, separately for each value of the ``by`` columns."""
    return stitch_runs(summarise_blocks(qualifying_df, config, by), config, by)


def label_stretches(qualifying_df: DataFrame) -> DataFrame:
    """Label each qualifying frame with its stretch's ``run_id``, regardless of stretch length."""
    block_window = Window.partitionBy(*BLOCK_KEY).orderBy("stretch")
    numbered_df = (
        with_block(qualifying_df)
        .withColumn("stretch", _count_skipped_frames(BLOCK_KEY))
        .withColumn("stretch", dense_rank().over(block_window))
    )
    block_summaries = numbered_df.groupBy(*BLOCK_KEY).agg(
        F.min("frame_id").alias("first_frame_id"),
        F.max("frame_id").alias("last_frame_id"),
        F.max("stretch").alias("n_stretches"),
    )
    run_id = (col("n_earlier") + col("stretch")).alias("run_id")
    joined_df = numbered_df.join(
        _count_earlier_stretches(block_summaries, SERIES_KEY), BLOCK_KEY
    )
    return joined_df.select(*qualifying_df.columns, run_id)


def summarise_blocks(
    qualifying_df: DataFrame, config: MetricConfig = ANALYSIS, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each block to its first and last qualifying frame, stretch count and segments.

    A short segment is kept only if it belongs to the block's first or last stretch, since only
    those can continue into an adjacent block and become a run.
    """
    schemas.require_columns(
        qualifying_df, *SERIES_KEY, "frame_id", "period_id", "x", "y"
    )
    block_key = [*get_block_key(qualifying_df), *by]
    segment_key = [*block_key, "stretch", "period_id"]
    block_summaries = (
        with_block(qualifying_df)
        .withColumn("stretch", _count_skipped_frames(block_key))
        .select(*segment_key, *sql_columns(**_FRAME_TO_SEGMENT_EXPRS))
        .groupBy(*segment_key)
        .agg(*sql_columns(**_SEGMENT_MERGE_EXPRS))
        .groupBy(*block_key)
        .agg(
            F.min("start_frame_id").alias("first_frame_id"),
            F.max("end_frame_id").alias("last_frame_id"),
            sort_array(collect_set("stretch")).alias("stretches"),
            collect_list(struct("stretch", "period_id", *_SEGMENT_MERGE_EXPRS)).alias(
                "pieces"
            ),
        )
    )
    n_stretches = size("stretches")

    def renumber_stretch(segment: Column) -> Column:
        return segment.withField(
            "stretch", array_position("stretches", segment["stretch"])
        )

    def is_run_candidate(segment: Column) -> Column:
        return (segment["n_frames"] >= config.min_run_frames) | segment["stretch"].isin(
            1, n_stretches
        )

    return block_summaries.select(
        *BLOCK_KEY,
        *by,
        "first_frame_id",
        "last_frame_id",
        n_stretches.alias("n_stretches"),
        F.filter(transform("pieces", renumber_stretch), is_run_candidate).alias(
            "pieces"
        ),
    )


def stitch_runs(
    block_summaries: DataFrame, config: MetricConfig = ANALYSIS, by: Sequence[str] = ()
) -> DataFrame:
    """Merge the segments from ``summarise_blocks`` into numbered runs and compute their metrics."""
    series_key = [*SERIES_KEY, *by]
    n_frames = col("n_frames")
    duration = n_frames / config.frame_rate_hz
    mean_speed = col("speed_sum") / n_frames
    metrics = {
        "duration_sec": duration,
        "mean_speed_kmh": mean_speed,
        "pct_of_vmax": try_divide("peak_speed_kmh", "vmax_kmh"),
        "distance_m": mean_speed * duration / KMH_PER_METRE_PER_SECOND,
    }
    return (
        _count_earlier_stretches(block_summaries, series_key)
        .select(*series_key, "n_earlier", inline("pieces"))
        .groupBy(
            *series_key,
            "period_id",
            (col("n_earlier") + col("stretch")).alias("run_id"),
        )
        .agg(*sql_columns(**_SEGMENT_MERGE_EXPRS))
        .filter(n_frames >= config.min_run_frames)
        .withColumns(metrics)
        .select(*by, *schemas.RUN.names)
    )


def _count_skipped_frames(block_key: list[str]) -> Column:
    """Count the block's preceding non-qualifying frames. The count is constant within a stretch."""
    block_window = Window.partitionBy(*block_key).orderBy("frame_id")
    return offset_in_block(col("frame_id")) + 1 - row_number().over(block_window)


def _count_earlier_stretches(
    block_summaries: DataFrame, series_key: list[str]
) -> DataFrame:
    """Add ``n_earlier``, the number of stretches in the series before each block's first one."""
    series_window = Window.partitionBy(*series_key).orderBy(BLOCK)
    is_continuation = (lag("last_frame_id").over(series_window) + 1).eqNullSafe(
        col("first_frame_id")
    )
    counts_df = block_summaries.withColumn(
        "n_begun", col("n_stretches") - is_continuation.cast("int")
    )
    return counts_df.withColumn(
        "n_earlier", F.sum("n_begun").over(series_window) - col("n_stretches")
    )
