"""Shared source, trigger and span partitioning logic for the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pitchpace import schemas
from pitchpace.sources.buckets import BucketedTable
from pitchpace.sources.compaction import compact_tables
from pitchpace.sources.retention import clear_superseded
from pitchpace.sources.table import Table

# Streaming tables are partitioned by game and span, a range of 4,096 frame ids (under three
# minutes). This bounds the data rewritten per correction and recomputed per incoming frame.
SPAN_BITS = 12
SPAN_COLUMN = "frame_span"
SPAN_KEY = ("game_id", SPAN_COLUMN)

# Initial bucket count for tables with few rows per game. It increases as the table grows.
MIN_GAME_BUCKETS = 16

# Every micro-batch supersedes some files, so retention is shorter than for a batch job.
RETENTION = timedelta(hours=1)

# Every micro-batch also appends small files. Compaction needs a file listing, so it runs rarely.
BATCHES_PER_COMPACTION = 100


def get_frame_span(frame_id: Column) -> Column:
    return shiftright(frame_id, SPAN_BITS)


def is_last_frame_in_span(frame_id: Column) -> Column:
    offset_mask = (1 << SPAN_BITS) - 1
    return frame_id.bitwiseAND(offset_mask) == offset_mask


def with_span(df: DataFrame) -> DataFrame:
    return df.withColumn(SPAN_COLUMN, get_frame_span(col("frame_id")))


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory or glob pattern in arrival order."""
    # By default, Spark ignores files more than a week older than the newest file.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options).parquet(path)


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. Must be idempotent across replays and restarts."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        retention: timedelta = RETENTION,
        compact_every: int | None = BATCHES_PER_COMPACTION,
    ) -> StreamingQuery:
        """Start or resume the query. With no ``interval`` (e.g. '1 minute'), stop when caught up.

        Files that the stream writes and later supersedes are deleted after ``retention``. Small
        files are compacted every ``compact_every`` batches. Pass None to disable compaction.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # A shutdown may have interrupted compaction of a table that this batch only reads.
            for table in self.tables():
                table.recover()
            self.apply(batch, batch_id)
            if compact_every and (batch_id + 1) % compact_every == 0:
                compact_tables(self.tables())
            clear_superseded(self.tables(), retention)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/_checkpoint"
        )
        return writer.foreachBatch(process_batch).trigger(**trigger).start()

    def catch_up(
        self, stream: DataFrame, retention: timedelta = RETENTION
    ) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream, retention=retention).awaitTermination()
        return self.result()

    def tables(self) -> list[Table]:
        """Return the job's tables, including those of nested jobs."""
        members = vars(self).values()
        nested_tables = [
            table
            for job in members
            if isinstance(job, StreamJob)
            for table in job.tables()
        ]
        return nested_tables + [
            member for member in members if isinstance(member, Table)
        ]

    def table(self, name: str, schema: StructType, *partition_by: str) -> Table:
        """Define a table for this job, adding the span column if it is a partition column."""
        if SPAN_COLUMN in partition_by:
            schema = schemas.make_schema(schema, **{SPAN_COLUMN: schemas.LONG})
        path = f"{self.folder}/{name}"
        return Table(self.spark, path, schema.toNullable(), partition_by)

    def game_table(self, name: str, schema: StructType) -> BucketedTable:
        """Define a table bucketed by game, avoiding small files when each game has few rows."""
        options = {"key": "game_id", "min_buckets": MIN_GAME_BUCKETS}
        return BucketedTable(
            self.spark, f"{self.folder}/{name}", schema.toNullable(), **options
        )
