"""End-to-end jobs for full warehouse builds from landing or staged files, and incremental updates."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64

from pitchpace.config import TOURNAMENT, MetricConfig
from pitchpace.filesystem import SharedPath
from pitchpace.plans.bronze import LOADED, ingest
from pitchpace.plans.gold import StoredGold, export_gold, gold_from_silver, publish_gold
from pitchpace.plans.labels import refresh_labels
from pitchpace.plans.refresh import refresh_games
from pitchpace.plans.silver import build_silver
from pitchpace.plans.staging import find_game_files, load_staged
from pitchpace.schemas import empty_table
from pitchpace.scratch import saved, scratch_scope
from pitchpace.sources.arrivals import find_pending_delivery, ledger_entries
from pitchpace.sources.documents import match_table, parse_metadata
from pitchpace.sources.exports import ExportLayout
from pitchpace.sources.landing import LandingBatch, read_landing_folder
from pitchpace.sources.provider import STANDARD_FEED, Provider
from pitchpace.sources.table import WriteMode
from pitchpace.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

PROGRESS_FILE = "_BUILD_PROGRESS"


def build_warehouse(
    spark: SparkSession,
    landing_folder: str,
    output_folder: str,
    config: MetricConfig = TOURNAMENT,
    directions: DataFrame | None = None,
    provider: Provider = STANDARD_FEED,
    only_alive: bool = True,
    export_layout: ExportLayout = "single",
    min_buckets: int = 1,
) -> Warehouse:
    """Run a full build of bronze, silver, gold and the CSV exports from a landing folder.

    Each layer reads the previous layer's persisted output and is recorded in a progress file on
    completion. An interrupted build resumes after the last completed layer if its input files and
    parameters are unchanged. Otherwise, the build starts from scratch.

    If ``only_alive`` is False, bronze also keeps dead-ball frames. Downstream layers ignore them.
    """
    warehouse = Warehouse(spark, output_folder, min_buckets=min_buckets)

    def build_bronze_layer(batch: LandingBatch) -> None:
        ingest(batch, warehouse, directions, "overwrite", provider, only_alive)

    def build_silver_layer() -> None:
        # A single ingestion writes each frame once, so no deduplication across loads is needed.
        build_silver(
            warehouse.bronze_tracking.read().drop("ingested_at"), warehouse, config
        )

    def build_gold_layer() -> None:
        rosters = warehouse.bronze_players.read()
        matches = warehouse.matches.read()
        publish_gold(gold_from_silver(warehouse, rosters, matches), warehouse)

    with scratch_scope(spark):
        batch = read_landing_folder(spark, landing_folder)
        layers = {
            "bronze": partial(build_bronze_layer, batch),
            "silver": build_silver_layer,
            "gold": build_gold_layer,
            "exports": partial(_export, warehouse, export_layout),
            "ledger": partial(
                warehouse.landed_files.write, ledger_entries(batch.files)
            ),
        }
        checksums = [
            _compute_checksum(df) for df in (batch.files, directions) if df is not None
        ]
        build_inputs = repr((checksums, config, provider, only_alive)).encode()
        _resume_build(warehouse, hashlib.sha256(build_inputs).hexdigest(), layers)
    return warehouse


def update_warehouse(
    spark: SparkSession,
    landing_folder: str,
    output_folder: str,
    directions: DataFrame | None = None,
    provider: Provider = STANDARD_FEED,
    only_alive: bool = True,
    export_layout: ExportLayout = "single",
) -> Warehouse:
    """Incrementally load a folder of new and redelivered games into an existing warehouse.

    Only affected data is recomputed, using the original build's parameters. The result matches a
    full rebuild, including labels. Metadata-only updates are supported. If the job is interrupted,
    rerun it on the same folder.
    """
    warehouse = _open_built_warehouse(spark, output_folder)
    with scratch_scope(spark):
        batch = read_landing_folder(spark, landing_folder)
        ingest(batch, warehouse, directions, "append", provider, only_alive)
        _update_downstream_layers(warehouse, batch, export_layout)
    return warehouse


def sync_warehouse(
    spark: SparkSession,
    landing_folder: str,
    output_folder: str,
    directions: DataFrame | None = None,
    provider: Provider = STANDARD_FEED,
    only_alive: bool = True,
    export_layout: ExportLayout = "single",
) -> bool:
    """Load files that landed since the last build or sync, and return whether any were found.

    Schedule this job for a growing landing folder. It reads only games with new or changed files
    and writes nothing if there are none. The ledger is updated last, so files from an interrupted
    sync are reprocessed by the next one. If no ledger exists, every file is treated as new.
    """
    warehouse = _open_built_warehouse(spark, output_folder)
    ledger = warehouse.landed_files
    ledger.recover()
    with scratch_scope(spark):
        pending = find_pending_delivery(spark, landing_folder, ledger.read_or_empty())
        if pending is None:
            logger.info("nothing has landed in %s", landing_folder)
            return False
        ingest(pending.delivery, warehouse, directions, "append", provider, only_alive)
        _update_downstream_layers(warehouse, pending.delivery, export_layout)
        ledger.replace_keys(pending.entries, pending.entries)
    return True


def build_from_game_files(
    spark: SparkSession,
    staged_folder: str,
    output_folder: str,
    config: MetricConfig = TOURNAMENT,
    mode: WriteMode = "overwrite",
    export_layout: ExportLayout = "single",
) -> Warehouse:
    """Load externally parsed per-game Parquet files into bronze and build the downstream layers.

    Match labels come from the warehouse's match table, if it exists. Overwrite mode also truncates
    the ledger of landed files, since their games are no longer loaded afterwards.
    """
    warehouse = Warehouse(spark, output_folder)
    staged = find_game_files(warehouse, staged_folder)
    ledger = warehouse.landed_files
    if mode == "overwrite" and ledger.exists():
        ledger.write(empty_table(spark, ledger.schema))
    load_staged(staged, warehouse, mode)
    build_silver(warehouse.bronze_frames(), warehouse, config)
    rosters = warehouse.bronze_players.read_or_empty()
    matches = warehouse.matches.read_or_empty()
    publish_gold(gold_from_silver(warehouse, rosters, matches), warehouse)
    _export(warehouse, export_layout)
    return warehouse


def _open_built_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse(spark, folder)
    if not (warehouse.appearances.exists() and warehouse.gold_runs.exists()):
        raise FileNotFoundError(f"no warehouse has been built at {folder}")
    return warehouse


def _update_downstream_layers(
    warehouse: Warehouse, batch: LandingBatch, export_layout: ExportLayout
) -> None:
    """Refresh silver, gold and the exports for a newly ingested batch."""
    metadata_game_ids = saved(
        match_table(parse_metadata(batch.files)).select("game_id")
    )
    loaded_games = warehouse.ingest_status.read().filter(col("status") == LOADED)
    rosters = warehouse.bronze_players.read()
    matches = warehouse.matches.read()
    refresh_games(warehouse, loaded_games, rosters, matches)
    label_changes = refresh_labels(warehouse, rosters, matches, metadata_game_ids)
    logger.info(
        "%d labels of other players and games have changed", label_changes.count()
    )
    _export(warehouse, export_layout)


def _resume_build(
    warehouse: Warehouse, build_id: str, layers: Mapping[str, Callable[[], None]]
) -> None:
    """Build each layer, skipping those the progress file marks as completed for ``build_id``."""
    progress_file = SharedPath(warehouse.spark, f"{warehouse.root}/{PROGRESS_FILE}")
    progress_entries = (
        progress_file.read_text().split() if progress_file.exists() else []
    )
    completed_layers = (
        progress_entries[1:] if progress_entries[:1] == [build_id] else []
    )
    for name, build_layer in layers.items():
        if name in completed_layers:
            logger.info("the %s layer is already stored", name)
            continue
        progress_file.write_text(" ".join([build_id, *completed_layers]))
        logger.info("building the %s layer", name)
        build_layer()
        completed_layers.append(name)
    progress_file.write_text("")


def _export(warehouse: Warehouse, layout: ExportLayout) -> None:
    export_gold(StoredGold(warehouse), warehouse.exports_folder, layout)


def _compute_checksum(rows: DataFrame) -> int | None:
    """Return an order-independent checksum of the distinct rows."""
    return rows.distinct().agg(bit_xor(xxhash64(*rows.columns))).first()[0]
