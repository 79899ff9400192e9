"""Queries that read an input table as a stream and return the streaming job's stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchpace.config import TOURNAMENT
from pitchpace.plans.analysis import measure
from pitchpace.queries.inputs import Inputs
from pitchpace.scratch import new_shared_folder
from pitchpace.streaming.feed import FeedIngest
from pitchpace.streaming.frames import FrameUpsert
from pitchpace.streaming.metrics import AbsoluteRunStream, MinuteLoadStream


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest tracking lines as they arrive, and return each game's progress."""
    stream = Inputs(spark, data_dir).stream("feed_lines")
    return FeedIngest(spark, new_shared_folder(spark, "stream")).catch_up(stream)


def stream_frame_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert tracking rows from a stream containing duplicate, late and corrected rows."""
    stream = Inputs(spark, data_dir).stream("tracking_frames")
    return FrameUpsert(spark, new_shared_folder(spark, "stream")).catch_up(stream)


def stream_absolute_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally detect runs at 20 km/h or more, updating them as frames arrive."""
    stream = Inputs(spark, data_dir).stream("tracking_frames")
    return AbsoluteRunStream(spark, new_shared_folder(spark, "stream")).catch_up(stream)


def stream_minute_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each player's load per match minute, using their stored speed threshold."""
    inputs = Inputs(spark, data_dir)
    top_speeds_table = inputs.new_warehouse().top_speeds
    with measure(inputs.frames, TOURNAMENT) as measurements:
        top_speeds_table.write(measurements.top_speeds)
    job = MinuteLoadStream(
        spark, new_shared_folder(spark, "stream"), top_speeds_table.read()
    )
    return job.catch_up(inputs.stream("tracking_frames"))
