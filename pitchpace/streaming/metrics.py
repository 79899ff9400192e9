"""Runs and per-minute load, updated incrementally as late and corrected frames arrive."""

from __future__ import annotations

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, sequence

from pitchpace import schemas
from pitchpace.concurrency import run_concurrently
from pitchpace.config import KMH_PER_METRE_PER_SECOND, TOURNAMENT, MetricConfig
from pitchpace.operators.frames import normalise_frames
from pitchpace.operators.joins import filter_by_keys
from pitchpace.operators.runs import absolute_frames, stitch_runs, summarise_blocks
from pitchpace.operators.speed import player_speeds
from pitchpace.operators.top_speed import tag_relative_frames
from pitchpace.scratch import materialize
from pitchpace.session import short_arrow_rows
from pitchpace.streaming.frames import FrameUpsert
from pitchpace.streaming.job import (
    SPAN_COLUMN,
    SPAN_KEY,
    StreamJob,
    is_last_frame_in_span,
    get_frame_span,
    with_span,
)

MILLISECONDS_PER_MINUTE = 60_000


class SpeedMetric(StreamJob):
    """Maintains a per-game table derived from speeds, in three steps.

    Partial aggregates (*parts*) are recomputed for the spans whose speeds a batch can affect, using
    the batch and previously stored frames to avoid reading back newly written data. The parts of
    the affected games are then merged while the batch is upserted into the frames table. Rows
    present in both the table and the batch are deduplicated, so replays are idempotent.
    """

    def __init__(
        self, spark: SparkSession, folder: str, name: str, config: MetricConfig
    ) -> None:
        super().__init__(spark, folder)
        self.config = config
        self.upserts = FrameUpsert(spark, folder)
        empty_parts = self._parts_of(
            schemas.empty_table(spark, self.upserts.frames.schema)
        )
        self.parts = self.game_table(f"{name}_parts", empty_parts.schema)
        self.combined = self.game_table(name, self.combine(empty_parts).schema)

    @abstractmethod
    def reduce(self, speeds: DataFrame) -> DataFrame:
        """Reduce frames with non-null speeds to partial aggregates that each depend on one span."""

    @abstractmethod
    def combine(self, parts: DataFrame) -> DataFrame:
        """Merge all partial aggregates for a set of games into their final result rows."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        for table in self.tables():
            table.recover()
        affected_spans = _get_affected_spans(batch)
        game_ids = affected_spans.select("game_id").distinct()
        incoming_frames = normalise_frames(batch).select(*schemas.TRACKING.names)
        updated_parts = self._parts_of(
            self._frames_for(affected_spans)
            .drop(SPAN_COLUMN)
            .unionByName(incoming_frames)
        )
        unchanged_parts = filter_by_keys(
            self.parts.read_matching(game_ids), affected_spans, "left_anti"
        )
        with short_arrow_rows(self.spark):
            self.parts.replace_keys(
                unchanged_parts.unionByName(updated_parts), game_ids
            )

        def write_combined() -> None:
            self.combined.replace_keys(
                self.combine(self.parts.read_matching(game_ids)), game_ids
            )

        run_concurrently(
            self.spark, [partial(self.upserts.apply, batch, batch_id), write_combined]
        )

    def result(self) -> DataFrame:
        return self.combined.read_or_empty()

    def _frames_for(self, spans: DataFrame) -> DataFrame:
        """Read the frames in ``spans`` plus one lookback frame per span, which gets no speed."""
        frames_table = self.upserts.frames
        preceding_spans = spans.withColumn(SPAN_COLUMN, col(SPAN_COLUMN) - 1).subtract(
            spans
        )
        lookback_frames = frames_table.read_matching(preceding_spans).filter(
            is_last_frame_in_span(col("frame_id"))
        )
        return frames_table.read_matching(spans).unionByName(lookback_frames)

    def _parts_of(self, frames: DataFrame) -> DataFrame:
        positions = frames.drop("ball_owning_team_id", "team_id", "z")
        speeds = with_span(player_speeds(positions, self.config, by_game=True))
        return self.reduce(speeds.filter(col("speed_kmh").isNotNull()))


class AbsoluteRunStream(SpeedMetric):
    """Stores runs detected at the absolute threshold, matching the batch operator's output."""

    def __init__(
        self, spark: SparkSession, folder: str, config: MetricConfig = TOURNAMENT
    ) -> None:
        super().__init__(spark, folder, "absolute_runs", config)

    def reduce(self, speeds: DataFrame) -> DataFrame:
        blocks = summarise_blocks(absolute_frames(speeds, self.config), self.config)
        return blocks.withColumn(SPAN_COLUMN, get_frame_span(col("first_frame_id")))

    def combine(self, parts: DataFrame) -> DataFrame:
        return stitch_runs(parts, self.config).select(
            "player_id",
            "game_id",
            "start_frame_id",
            "end_frame_id",
            "period_id",
            "duration_sec",
            "peak_speed_kmh",
            "mean_speed_kmh",
            "distance_m",
        )


class MinuteLoadStream(SpeedMetric):
    """Stores each player's distance and high-speed load per minute, using fixed top speeds."""

    _KEY = ("game_id", "player_id", "period_id", "period_minute")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        top_speeds: DataFrame,
        config: MetricConfig = TOURNAMENT,
    ) -> None:
        self.top_speeds = top_speeds
        super().__init__(spark, folder, "minute_load", config)

    def reduce(self, speeds: DataFrame) -> DataFrame:
        distance_m = col("speed_kmh") / (
            self.config.frame_rate_hz * KMH_PER_METRE_PER_SECOND
        )
        is_high_speed = col("is_high_speed").cast("int")
        frame_loads = tag_relative_frames(speeds, self.top_speeds).withColumns(
            {
                "period_minute": floor(col("timestamp_ms") / MILLISECONDS_PER_MINUTE),
                "n_frames": lit(1),
                "distance_m": distance_m,
                "peak_speed_kmh": col("speed_kmh"),
                "high_speed_frames": is_high_speed,
                "high_speed_distance_m": distance_m * is_high_speed,
            }
        )
        return self._totals(frame_loads, *self._KEY, SPAN_COLUMN)

    def combine(self, parts: DataFrame) -> DataFrame:
        return self._totals(parts, *self._KEY)

    @staticmethod
    def _totals(loads: DataFrame, *keys: str) -> DataFrame:
        return loads.groupBy(*keys).agg(
            F.sum("n_frames").alias("n_frames"),
            F.sum("distance_m").alias("distance_m"),
            F.max("peak_speed_kmh").alias("peak_speed_kmh"),
            F.sum("high_speed_frames").alias("high_speed_frames"),
            F.sum("high_speed_distance_m").alias("high_speed_distance_m"),
        )


def _get_affected_spans(batch: DataFrame) -> DataFrame:
    """Return spans whose speeds ``batch`` can change. A span's last frame also affects the next."""
    frame_id = col("frame_id")
    frame_span = get_frame_span(frame_id)
    last_span = F.max(frame_span + is_last_frame_in_span(frame_id).cast("long"))
    span_ranges = batch.groupBy("game_id", frame_span.alias("own")).agg(
        last_span.alias("last")
    )
    affected_span = explode(sequence("own", "last"))
    return materialize(
        span_ranges.select("game_id", affected_span.alias(SPAN_COLUMN)).distinct()
    )
