"""Sensitivity of run detection to the run definition and speed threshold."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_and,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from pitchpace.config import SLIDER_PERCENTS, TOURNAMENT, MetricConfig
from pitchpace.operators.blocks import SERIES_KEY
from pitchpace.operators.joins import join_onto_frames
from pitchpace.operators.runs import find_runs
from pitchpace.operators.top_speed import personal_threshold, select_trusted_top_speeds

# Each run is encoded as a bitmap of 64-bit words, with one bit per frame.
_WORD_BITS = 6
_LAST_BIT = (1 << _WORD_BITS) - 1


def compute_run_overlap(
    relative_runs: DataFrame, absolute_runs: DataFrame, top_speeds: DataFrame
) -> DataFrame:
    """Count the runs of each type that overlap no run of the other type, per trusted player.

    Bitmaps avoid a pairwise join of runs. Each run is split into 64-bit words with one bit per
    frame. Within each word, the bits are ORed by run type and intersected with the other type's.
    """
    run_key = [*SERIES_KEY, "is_relative", "start_frame_id"]
    run_columns = [*run_key, "end_frame_id", "distance_m"]
    runs = relative_runs.withColumn("is_relative", lit(True)).select(*run_columns)
    runs = runs.unionByName(
        absolute_runs.withColumn("is_relative", lit(False)).select(*run_columns)
    )

    is_relative = col("is_relative")
    bits = col("bits")
    word_window = Window.partitionBy(*SERIES_KEY, "word")
    relative_bits = bit_or(when(is_relative, bits)).over(word_window)
    absolute_bits = bit_or(when(~is_relative, bits)).over(word_window)
    overlap_columns = {
        "shared": zeroifnull(relative_bits.bitwiseAND(absolute_bits)),
        "is_first": row_number().over(
            word_window.orderBy("is_relative", "start_frame_id")
        )
        == 1,
    }
    run_overlap = (
        _explode_to_bitmap_words(runs)
        .withColumns(overlap_columns)
        .groupBy(*run_columns)
        .agg(
            bool_and(bits.bitwiseAND(col("shared")) == 0).alias("alone"),
            F.sum(when(col("is_first"), bit_count("shared"))).alias("shared_frames"),
        )
    )
    has_no_overlap = col("alone")
    player_overlap = run_overlap.groupBy("player_id").agg(
        count_if(is_relative).alias("runs_relative"),
        count_if(~is_relative).alias("runs_absolute"),
        count_if(is_relative & has_no_overlap).alias("relative_only_runs"),
        count_if(~is_relative & has_no_overlap).alias("absolute_only_runs"),
        F.sum("shared_frames").alias("shared_frames"),
        F.sum(when(is_relative & has_no_overlap, col("distance_m"))).alias(
            "relative_only_distance_m"
        ),
    )
    return (
        select_trusted_top_speeds(top_speeds)
        .select("player_id")
        .join(player_overlap, "player_id", "left")
        .fillna(0)
    )


def sweep_thresholds(
    speeds: DataFrame,
    top_speeds: DataFrame,
    stored_runs: DataFrame,
    percents: Sequence[int] = SLIDER_PERCENTS,
    config: MetricConfig = TOURNAMENT,
) -> DataFrame:
    """Compare recomputed runs with the stored runs that pass each slider threshold.

    All thresholds are evaluated in one job by exploding each frame to a row per threshold it meets.
    """
    key = "threshold_percent"

    def build_level(percent: int) -> Column:
        level_config = replace(config, threshold_pct=percent / 100)
        threshold = personal_threshold(col("vmax_kmh"), level_config)
        return struct(lit(percent).alias(key), threshold.alias("threshold_kmh"))

    levels = [build_level(percent) for percent in sorted(percents)]
    thresholds = select_trusted_top_speeds(top_speeds).select(
        "player_id", "vmax_kmh", array(*levels).alias("levels")
    )
    speed = col("speed_kmh")
    flagged_frames = (
        join_onto_frames(speeds, thresholds, ["player_id"])
        .filter(speed >= col("levels")[0]["threshold_kmh"])
        .select(*speeds.columns, "vmax_kmh", inline("levels"))
        .filter(speed >= col("threshold_kmh"))
    )
    exploded_percents = explode(lit(list(percents))).alias(key)
    summaries = [
        flagged_frames.groupBy(key).agg(count("*").alias("flagged_frames")),
        find_runs(flagged_frames, config, by=[key])
        .groupBy(key)
        .agg(
            count("*").alias("n_runs"),
            count_distinct("player_id").alias("n_players"),
            F.sum("distance_m").alias("total_distance_m"),
        ),
        stored_runs.select("pct_of_vmax", exploded_percents)
        .groupBy(key)
        .agg(count_if(col("pct_of_vmax") >= col(key) / 100).alias("stored_runs_kept")),
    ]
    result = speeds.sparkSession.range(1).select(exploded_percents)
    for summary in summaries:
        result = result.join(summary, key, "left")
    return result.fillna(0)


def _explode_to_bitmap_words(runs: DataFrame) -> DataFrame:
    """Explode each run to one row per ``word`` it overlaps, with a frame bitmask in ``bits``."""
    start_frame = col("start_frame_id")
    end_frame = col("end_frame_id")
    word_indices = sequence(
        shiftright(start_frame, _WORD_BITS), shiftright(end_frame, _WORD_BITS)
    )
    word_start = shiftleft("word", _WORD_BITS)
    unused_low_bits = greatest(start_frame - word_start, lit(0)).cast("int")
    unused_high_bits = greatest(word_start + _LAST_BIT - end_frame, lit(0)).cast("int")
    full_mask = lit(-1).cast("long")
    start_mask = call_function("shiftleft", full_mask, unused_low_bits)
    end_mask = call_function("shiftrightunsigned", full_mask, unused_high_bits)
    return runs.withColumn("word", explode(word_indices)).withColumn(
        "bits", start_mask.bitwiseAND(end_mask)
    )
