"""Load bronze from externally parsed per-game Parquet files."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit

from pitchpace.concurrency import run_concurrently
from pitchpace.filesystem import work_folder
from pitchpace.schemas import empty_table
from pitchpace.scratch import shared_root
from pitchpace.sources.table import Table, WriteMode, publish_atomically
from pitchpace.sources.warehouse import Warehouse

StagedData = Mapping[str, DataFrame]


def bronze_tables(warehouse: Warehouse) -> dict[str, Table]:
    """Map each kind of staged file to its target bronze table."""
    return {
        "tracking": warehouse.bronze_tracking,
        "players": warehouse.bronze_players,
        "periods": warehouse.bronze_periods,
    }


@contextmanager
def staged_games(spark: SparkSession, **kinds: DataFrame) -> Iterator[StagedData]:
    """Stage each DataFrame as Parquet partitioned by game, and yield the staged data keyed by kind.

    Files are written to a new staging folder. It is cleaned up only if the block succeeds, so a
    failed load causes no data loss.
    """
    with work_folder(spark, shared_root(spark), "staging") as folder:
        tables = {
            kind: Table(
                spark,
                f"{folder}/{kind}",
                df.schema,
                partition_by=("game_id",),
                tiny_partitions=kind != "tracking",
            )
            for kind, df in kinds.items()
        }
        publish_atomically([(tables[kind], df) for kind, df in kinds.items()])
        yield {kind: table.read() for kind, table in tables.items()}


def read_game_files(warehouse: Warehouse, folder: str, kind: str) -> DataFrame:
    """Read a folder's externally produced ``<game_id>_<kind>.parquet`` files into one DataFrame.

    The lookup is not recursive, so the warehouse itself can be in a subfolder.
    """
    spark = warehouse.spark
    schema = bronze_tables(warehouse)[kind].schema
    try:
        return spark.read.schema(schema).parquet(f"{folder}/*_{kind}.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_table(spark, schema)


def find_game_files(warehouse: Warehouse, folder: str) -> StagedData:
    """Return a DataFrame for each kind of game file in the folder. Tracking files are required."""
    datasets = {
        kind: read_game_files(warehouse, folder, kind)
        for kind in bronze_tables(warehouse)
    }
    staged = {kind: df for kind, df in datasets.items() if df.inputFiles()}
    if "tracking" not in staged:
        raise FileNotFoundError(f"{folder} has no <game_id>_tracking.parquet file")
    return staged


def load_staged(
    staged: StagedData, warehouse: Warehouse, mode: WriteMode = "overwrite"
) -> None:
    """Write staged rows to bronze as is, filling in ``ingested_at`` where it is missing.

    Appending the same files again creates duplicates, which silver deduplicates. Each file holds
    a single game, so frames are written to their partitions without a shuffle.
    """
    now = lit(datetime.now(UTC))
    targets = bronze_tables(warehouse)

    def load_table(kind: str, df: DataFrame) -> None:
        ingested_at = (
            coalesce("ingested_at", now) if "ingested_at" in df.columns else now
        )
        targets[kind].write(
            df.withColumn("ingested_at", ingested_at), mode, is_clustered=True
        )

    run_concurrently(
        warehouse.spark, [partial(load_table, kind, df) for kind, df in staged.items()]
    )


def validate_first_game(staged: StagedData, warehouse: Warehouse) -> None:
    """Read back only the first staged game from bronze and raise if it has fewer rows than staged."""
    for first_row in staged["tracking"].select("game_id").take(1):
        n_staged = (
            staged["tracking"].filter(col("game_id") == first_row.game_id).count()
        )
        n_stored = warehouse.bronze_tracking.read(first_row.game_id).count()
        if n_stored < n_staged:
            raise OSError(
                f"bronze holds {n_stored} of the {n_staged} rows of game {first_row.game_id}"
            )


def stored_rows_per_game(warehouse: Warehouse) -> DataFrame:
    """Return row counts per game for the bronze tracking and players tables."""
    tracking = warehouse.bronze_tracking.read().select(
        "game_id", lit(True).alias("tracked")
    )
    players = warehouse.bronze_players.read().select(
        "game_id", lit(False).alias("tracked")
    )
    return (
        tracking.unionByName(players)
        .groupBy("game_id")
        .agg(
            count_if("tracked").alias("tracking_rows"),
            count_if(~col("tracked")).alias("roster_rows"),
        )
    )
