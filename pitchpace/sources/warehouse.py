"""Bronze, silver and gold table definitions under a single warehouse root."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitchpace import schemas
from pitchpace.config import MetricConfig
from pitchpace.sources.buckets import BucketedTable
from pitchpace.sources.commits import Version
from pitchpace.sources.footers import with_footer_size_bounds
from pitchpace.sources.table import Table

_CONFIG_FILE = "_metric_config.json"


class Warehouse:
    """Defines table names, schemas and partitioning. Instantiation performs no file I/O.

    Frame and run tables are partitioned by game. Small per-player and per-game tables are
    hash-bucketed, with a bucket count of at least ``min_buckets`` that grows with the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        min_buckets: int = 1,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.exports_folder = f"{self.root}/exports"

        def make_table(
            name: str, schema: StructType, *partition_by: str, is_small: bool = False
        ) -> Table:
            return Table(
                spark,
                f"{self.root}/{name}",
                schema,
                partition_by,
                file_format,
                is_small,
            )

        def make_bucketed_table(
            name: str, schema: StructType, key: str = "player_id"
        ) -> BucketedTable:
            options = {
                "file_format": file_format,
                "key": key,
                "min_buckets": min_buckets,
            }
            return BucketedTable(spark, f"{self.root}/{name}", schema, **options)

        def with_ingested_at(schema: StructType) -> StructType:
            return schemas.make_schema(schema, ingested_at=schemas.TIMESTAMP)

        self.bronze_tracking = make_table(
            "bronze_tracking", schemas.TRACKING, "game_id"
        )
        self.bronze_players = make_bucketed_table(
            "bronze_players", with_ingested_at(schemas.ROSTER), "game_id"
        )
        self.bronze_periods = make_bucketed_table(
            "bronze_periods", with_ingested_at(schemas.PERIOD), "game_id"
        )
        self.matches = make_bucketed_table("match_metadata", schemas.MATCH, "game_id")
        self.ingest_status = make_table("ingest_status", schemas.INGEST_STATUS)
        self.rejected_lines = make_table("rejected_lines", schemas.FEED_LINE)
        self.rejected_files = make_table("rejected_files", schemas.REJECTED_FILE)
        self.unlisted_shirts = make_table("unlisted_shirts", schemas.UNLISTED_SHIRT)
        self.landed_files = make_bucketed_table(
            "landed_files", schemas.LEDGER_ENTRY, "file_path"
        )

        self.top_speeds = make_bucketed_table("silver_vmax", schemas.TOP_SPEED)
        self.silver_tracking = make_table("silver_tracking", schemas.SILVER, "game_id")
        self.appearances = make_bucketed_table(
            "silver_player_games", schemas.SPEED_SUMMARY
        )
        self.speed_summaries = make_bucketed_table(
            "silver_speed_summaries", schemas.SPEED_SUMMARY, "game_id"
        )
        self.repaired_tracking = make_table(
            "repaired_tracking", schemas.REPAIRED_FRAME, "game_id"
        )

        self.gold_runs = make_table(
            "gold_runs", schemas.GOLD_RUN, "game_id", is_small=True
        )
        self.gold_comparison = make_bucketed_table(
            "gold_comparison", schemas.GOLD_COMPARISON
        )
        self.gold_player_summary = make_bucketed_table(
            "gold_player_summary", schemas.GOLD_PLAYER_SUMMARY
        )
        self.absolute_run_counts = make_bucketed_table(
            "absolute_run_counts", schemas.ABSOLUTE_RUN_COUNT
        )

    def bronze_frames(self) -> DataFrame:
        """Read bronze tracking for analysis, with the row counts recorded at write time."""
        table = self.bronze_tracking
        frames = table.read()
        is_parquet = table.file_format == "parquet"
        return (
            with_footer_size_bounds(frames, table.current().path)
            if is_parquet
            else frames
        )

    @staticmethod
    def attach_config(silver_version: Version, config: MetricConfig) -> None:
        """Write the config to a staged silver version so that both are committed atomically."""
        silver_version.file(_CONFIG_FILE).write_text(json.dumps(asdict(config)))

    def config(self) -> MetricConfig:
        """Load the config used to build silver. Gold and every refresh must use the same one."""
        silver_version = self.silver_tracking.current()
        if silver_version is None:
            raise FileNotFoundError(f"no silver layer has been built at {self.root}")
        return MetricConfig(**json.loads(silver_version.file(_CONFIG_FILE).read_text()))

    def written_tables(self) -> list[Table]:
        """Return the tables that exist, in layer order."""
        tables = [value for value in vars(self).values() if isinstance(value, Table)]
        return [table for table in tables if table.exists()]
