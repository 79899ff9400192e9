"""Streaming ingestion of tracking feed lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import ArrayType

from pitchpace.concurrency import run_concurrently
from pitchpace.schemas import FEED_LINE, INT, LONG, STRING, make_schema
from pitchpace.scratch import materialize, spilled
from pitchpace.sources import feed
from pitchpace.sources.provider import FRAME_HEADER, POSITION
from pitchpace.sources.upsert import upsert, upsert_rows
from pitchpace.streaming.job import SPAN_KEY, StreamJob, with_span

_FRAME_SCHEMA = make_schema(
    make_schema(game_id=STRING, line_no=LONG),
    FRAME_HEADER,
    positions=ArrayType(POSITION),
    n_positions=INT,
)
_PROGRESS_SCHEMA = make_schema(
    game_id=STRING,
    good_lines=LONG,
    bad_lines=LONG,
    n_frames=LONG,
    n_rows=LONG,
    first_frame_id=LONG,
    last_frame_id=LONG,
    batch_id=LONG,
)


class FeedIngest(StreamJob):
    """Stores the last-sent version of each frame, rejected lines and per-game progress."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.frames = self.table("frames", _FRAME_SCHEMA, *SPAN_KEY)
        self.rejected = self.table(
            "rejected_lines", make_schema(FEED_LINE, batch_id=LONG), "batch_id"
        )
        self.progress = self.game_table("progress", _PROGRESS_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with spilled(feed.parse_lines(batch)) as parsed_lines:
            write_rejected = partial(self._set_aside, parsed_lines, batch_id)
            run_concurrently(
                self.spark, [partial(self._store_frames, parsed_lines), write_rejected]
            )
            line_counts = materialize(feed.line_counts(parsed_lines))
        upsert(
            self.progress,
            line_counts.select("game_id"),
            partial(self._advanced, line_counts, batch_id),
        )

    def result(self) -> DataFrame:
        return self.progress.read_or_empty().drop("batch_id")

    def positions(self) -> DataFrame:
        """Return the stored frames in long format, with one row per player or ball per frame."""
        return feed.position_rows(self.frames.read_or_empty())

    def _store_frames(self, parsed_lines: DataFrame) -> None:
        incoming_frames = with_span(feed.good_lines(parsed_lines))
        upsert_rows(
            self.frames,
            incoming_frames,
            ["game_id", "frame_id"],
            feed.last_sent_by_game,
        )

    def _set_aside(self, parsed_lines: DataFrame, batch_id: int) -> None:
        rejected_lines = feed.rejected_lines(parsed_lines).withColumn(
            "batch_id", lit(batch_id)
        )
        self.rejected.replace_partitions(rejected_lines)

    def _advanced(
        self, line_counts: DataFrame, batch_id: int, previous_progress: DataFrame
    ) -> DataFrame:
        """Return updated per-game progress. The stored batch id prevents double counting."""
        frame_stats = (
            self.frames.read_matching(line_counts.select("game_id"))
            .groupBy("game_id")
            .agg(
                count("*").alias("n_frames"),
                F.sum("n_positions").alias("n_rows"),
                F.min("frame_id").alias("first_frame_id"),
                F.max("frame_id").alias("last_frame_id"),
            )
        )
        already_processed = previous_progress.filter(col("batch_id") >= batch_id)
        return (
            line_counts.join(already_processed, "game_id", "left_anti")
            .withColumn("batch_id", lit(batch_id))
            .unionByName(previous_progress.select(*line_counts.columns, "batch_id"))
            .groupBy("game_id")
            .agg(
                F.sum("good_lines").alias("good_lines"),
                F.sum("bad_lines").alias("bad_lines"),
                F.max("batch_id").alias("batch_id"),
            )
            .join(frame_stats, "game_id", "left")
            .fillna(0, ["n_frames", "n_rows"])
        )
