"""Queries on landing files and the bronze layer."""

from __future__ import annotations

from functools import partial
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from pitchpace import schemas
from pitchpace.concurrency import run_concurrently
from pitchpace.operators.frames import live_player_frames
from pitchpace.operators.joins import broadcast_if_small
from pitchpace.plans import bronze, staging
from pitchpace.queries.inputs import Inputs
from pitchpace.scratch import materialize, saved
from pitchpace.sources import arrivals, documents, feed, landing
from pitchpace.sources.compaction import compact_tables, get_partition_file_stats
from pitchpace.sources.table import WriteMode


def discover_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the games in the landing folder with their metadata and roster files."""
    folder = Inputs(spark, data_dir).landing_folder(with_tracking=False)
    return landing.discover_games(landing.list_landing_folder(spark, folder))


def landing_file_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landing file by its role in ingestion, to identify unused files."""
    folder = Inputs(spark, data_dir).landing_folder(with_tracking=False)
    return landing.classify_files(landing.list_landing_folder(spark, folder))


def landing_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List new, redelivered and incomplete games awaiting ingestion, and when each became pending."""
    inputs = Inputs(spark, data_dir)
    return arrivals.compute_backlog(
        inputs.table("landing_files"), inputs.table("tracking_frames")
    )


def tracking_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify every landed tracking file's checksums and count its lines, without ingesting it."""
    return landing.check_tracking_files(spark, Inputs(spark, data_dir).landing_folder())


def read_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each tracking line into one row per player or ball, quarantining invalid lines."""
    inputs = Inputs(spark, data_dir)
    parsed_lines = saved(feed.parse_lines(inputs.lines("feed_lines")))
    inputs.new_warehouse().rejected_lines.write(feed.rejected_lines(parsed_lines))
    return feed.position_rows(feed.last_sent(feed.good_lines(parsed_lines)))


def rejected_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracking lines that are not valid frames, with their source file and line number."""
    return feed.rejected_lines(
        feed.parse_lines(Inputs(spark, data_dir).lines("feed_lines"))
    )


def read_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the roster files into one row per game and player."""
    files = Inputs(spark, data_dir).table("landing_files")
    return documents.roster_table(
        documents.parse_rosters(landing.discover_games(files), files)
    )


def match_metadata_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the metadata files and load them into the match table."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    folder = inputs.landing_folder(with_tracking=False)
    bronze.load_matches(landing.read_landing_files(spark, folder), warehouse)
    return warehouse.matches.read()


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion status, failure reason and row count for each game in the batch."""
    with bronze.check_delivery(Inputs(spark, data_dir).delivery) as validated_batch:
        return materialize(validated_batch.status())


def delivered_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze period table: the first and last frame per period for each valid game."""
    with bronze.check_delivery(Inputs(spark, data_dir).delivery) as validated_batch:
        return materialize(validated_batch.periods().select(*schemas.PERIOD.names))


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing folder into bronze, skipping and reporting the games that fail."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    batch = landing.read_landing_folder(spark, inputs.landing_folder())
    bronze.ingest(batch, warehouse, inputs.directions)
    return warehouse.bronze_tracking.read()


def provider_tracking_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a provider feed into bronze, mapping jersey numbers to players and coordinates to metres.

    Source coordinates are fractions of the pitch size. Failed matches, invalid lines and unmatched
    jersey numbers are reported separately.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    matches = inputs.table("provider_matches")
    lineups = inputs.table("provider_lineups")
    bronze.import_shirt_feed(
        inputs.lines("provider_lines"), matches, lineups, warehouse
    )
    return warehouse.bronze_tracking.read()


def bronze_merge_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch's games into a bronze table of previously loaded games."""
    inputs = Inputs(spark, data_dir)
    table = inputs.new_warehouse().bronze_tracking
    table.write(
        live_player_frames(inputs.frames, drop_ball=False, by_game=True),
        is_clustered=True,
    )
    with bronze.check_delivery(inputs.delivery) as validated_batch:
        merge_actions = bronze.merge_games(
            table, validated_batch.tracking(inputs.directions), is_clustered=True
        )
    merged = table.read().join(broadcast_if_small(merge_actions), "game_id", "left")
    return merged.fillna("kept", "merge_action").select(
        *schemas.POSITION_ROW.names, "merge_action"
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the batch to bronze, compact small files, and return per-game statistics."""
    inputs = Inputs(spark, data_dir)
    table = inputs.new_warehouse().bronze_tracking
    table.write(inputs.table("tracking_frames"))
    with bronze.check_delivery(inputs.delivery) as validated_batch:
        table.write(validated_batch.tracking(inputs.directions), "append")
    file_counts_before = get_partition_file_stats(table).select(
        "game_id", col("n_files").alias("files_before")
    )
    compact_tables([table])
    compaction_stats = file_counts_before.join(
        get_partition_file_stats(table), "game_id"
    ).select("game_id", (col("files_before") - col("n_files")).alias("files_saved"))
    frame_bounds = F.min("frame_id").alias("first_frame_id"), F.max("frame_id").alias(
        "last_frame_id"
    )
    game_stats = (
        table.read().groupBy("game_id").agg(count("*").alias("n_rows"), *frame_bounds)
    )
    return game_stats.join(compaction_stats, "game_id")


def staged_games_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per game after loading the same staged files twice in each write mode."""
    inputs = Inputs(spark, data_dir)

    def load_twice(staged: staging.StagedData, mode: WriteMode) -> DataFrame:
        warehouse = inputs.new_warehouse()
        staging.load_staged(staged, warehouse, mode)
        staging.load_staged(staged, warehouse, mode)
        staging.validate_first_game(staged, warehouse)
        return staging.stored_rows_per_game(warehouse).select(
            lit(mode).alias("write_mode"), "*"
        )

    with staging.staged_games(
        spark, tracking=inputs.frames, players=inputs.rosters
    ) as staged:
        load_tasks = [partial(load_twice, staged, mode) for mode in get_args(WriteMode)]
        overwrite_counts, append_counts = run_concurrently(spark, load_tasks)
    return overwrite_counts.unionByName(append_counts)
