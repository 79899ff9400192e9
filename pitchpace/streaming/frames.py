"""Streaming upserts of tracking data that may contain duplicate, late and corrected rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitchpace import schemas
from pitchpace.operators.frames import OBSERVATION_KEY, current_rows, normalise_frames
from pitchpace.sources.upsert import upsert_rows
from pitchpace.streaming.job import SPAN_COLUMN, SPAN_KEY, StreamJob, with_span


class FrameUpsert(StreamJob):
    """Stores the latest row by ``ingested_at`` for each game, frame and player."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.frames = self.table("frames", schemas.TRACKING, *SPAN_KEY)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming_frames = with_span(
            normalise_frames(batch).select(*schemas.TRACKING.names)
        )
        upsert_rows(
            self.frames,
            incoming_frames,
            OBSERVATION_KEY,
            partial(current_rows, by_game=True),
        )

    def result(self) -> DataFrame:
        return self.frames.read_or_empty().drop(SPAN_COLUMN)
