"""Peak demand over rolling windows, which match totals and fixed one-minute bins can hide.

A window starts at every frame with a non-null speed. Its sum is the difference of two running
totals, so the cost is independent of window length. Totals are computed within chunks (the ``leg``
column): frame id ranges, several windows long, that overlap the start of the next chunk. This
distributes a series of any length across tasks in partitions of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    explode,
    inline,
    lit,
    max_by,
    shiftleft,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from pitchpace.config import KMH_PER_METRE_PER_SECOND, TOURNAMENT, MetricConfig
from pitchpace.operators.blocks import SERIES_KEY
from pitchpace.schemas import require_columns

WINDOW_SECONDS = (10, 60, 300)

# Minimum chunk length as a multiple of the longest window, so the overlap duplicates few frames.
_WINDOWS_PER_CHUNK = 8


def compute_peak_demand_windows(
    silver: DataFrame,
    window_seconds: Sequence[int] = WINDOW_SECONDS,
    config: MetricConfig = TOURNAMENT,
) -> DataFrame:
    """Compute peak demand per player, game and ``window_sec`` from tagged frames with a speed.

    ``peak_distance_m`` is the maximum distance in any window. The other metrics describe the
    window with the most high-speed frames, with ties broken by earliest start. Windows never cross
    period boundaries. Those with gaps or truncated by the end of a period are included unscaled.
    """
    window_lengths = {
        seconds: round(seconds * config.frame_rate_hz) for seconds in window_seconds
    }
    if min(window_lengths.values(), default=0) < 1:
        raise ValueError(
            "there must be a window, and each must last at least one frame"
        )
    require_columns(
        silver, *SERIES_KEY, "period_id", "frame_id", "speed_kmh", "is_high_speed"
    )
    aggregates = [
        _build_peak_aggregates(seconds, length, config)
        for seconds, length in window_lengths.items()
    ]
    return (
        _with_running_totals(
            silver.filter(col("speed_kmh").isNotNull()), set(window_lengths.values())
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("low_confidence").alias("low_confidence"),
            array(*aggregates).alias("windows"),
        )
        .select(*SERIES_KEY, "low_confidence", inline("windows"))
        .select(
            *SERIES_KEY, "window_sec", "low_confidence", "peak_distance_m", "hardest.*"
        )
    )


def _with_running_totals(frames: DataFrame, window_lengths: set[int]) -> DataFrame:
    """Add ``<measure>_<n>``, the chunk total before ``frame_id + n``, for n = 0 and each length."""
    frame_id = col("frame_id")
    speed = col("speed_kmh").cast("double")
    is_high_speed = col("is_high_speed").cast("long")
    measures = {
        "frames": lit(1),
        "kmh": speed,
        "fast_frames": is_high_speed,
        "fast_kmh": speed * is_high_speed,
    }

    chunk_bits = (_WINDOWS_PER_CHUNK * max(window_lengths) - 1).bit_length()
    chunk_id = shiftright(frame_id, chunk_bits)
    offset = frame_id.bitwiseAND((1 << chunk_bits) - 1)
    chunks = when(
        offset < max(window_lengths) - 1, array(chunk_id - 1, chunk_id)
    ).otherwise(array(chunk_id))
    # Unlike frame ids, chunk-relative positions cannot overflow when the window length is added.
    chunk_position = offset + shiftleft(chunk_id - col("leg"), chunk_bits)
    chunk_window = Window.partitionBy(*SERIES_KEY, "period_id", "leg").orderBy("place")
    running_totals = {
        f"{name}_{n}": F.sum(name).over(
            chunk_window.rangeBetween(Window.unboundedPreceding, n - 1)
        )
        for name in measures
        for n in sorted({0, *window_lengths})
    }
    return (
        frames.withColumn("leg", explode(chunks))
        .withColumns({**measures, "place": chunk_position})
        .withColumns(running_totals)
        .filter(col("leg") == chunk_id)
    )


def _build_peak_aggregates(
    seconds: int, window_length: int, config: MetricConfig
) -> Column:
    """Build the per-series aggregate expressions for windows of ``window_length`` frames."""
    kmh_per_metre = config.frame_rate_hz * KMH_PER_METRE_PER_SECOND

    def sum_over_window(measure: str) -> Column:
        return col(f"{measure}_{window_length}") - zeroifnull(f"{measure}_0")

    window_stats = struct(
        "period_id",
        col("frame_id").alias("start_frame_id"),
        sum_over_window("frames").alias("tracked_frames"),
        sum_over_window("fast_frames").alias("high_speed_frames"),
        (sum_over_window("fast_kmh") / kmh_per_metre).alias("high_speed_distance_m"),
    )
    ranking_key = struct(sum_over_window("fast_frames"), bitwise_not("frame_id"))
    return struct(
        lit(seconds).alias("window_sec"),
        (F.max(sum_over_window("kmh")) / kmh_per_metre).alias("peak_distance_m"),
        max_by(window_stats, ranking_key).alias("hardest"),
    )
