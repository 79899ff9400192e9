"""The command line: build, maintain or report on a warehouse, or run a ready-made query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from pitchpace import schemas
from pitchpace.config import TOURNAMENT, MetricConfig, TopSpeedMethod
from pitchpace.operators.ranking import RANK_COLUMN
from pitchpace.plans.build import (
    build_from_game_files,
    build_warehouse,
    sync_warehouse,
    update_warehouse,
)
from pitchpace.plans.gold import StoredGold
from pitchpace.plans.silver import store_repaired_tracking
from pitchpace.queries.catalog import all_queries
from pitchpace.reports.menu import REPORT_NAMES, report
from pitchpace.session import get_spark
from pitchpace.sources.compaction import compact_tables
from pitchpace.sources.exports import ExportLayout
from pitchpace.sources.provider import Provider
from pitchpace.sources.retention import DEFAULT_RETENTION, expired_folders
from pitchpace.sources.table import Table, WriteMode, audit_tables
from pitchpace.sources.warehouse import Warehouse

_METRIC_OPTIONS = {
    "threshold_pct": {
        "type": float,
        "help": "fraction of top speed that is high speed",
    },
    "vmax_percentile": {
        "type": float,
        "help": "percentile of speeds that is the top speed",
    },
    "vmax_method": {
        "choices": get_args(TopSpeedMethod),
        "help": "how that percentile is found",
    },
    "min_vmax_frames": {"type": int, "help": "speeds needed to trust a top speed"},
    "min_duration_sec": {"type": float, "help": "shortest run"},
    "absolute_threshold_kmh": {
        "type": float,
        "help": "the flat threshold to compare with",
    },
    "frame_rate_hz": {"type": float, "help": "frames per second"},
}
_CONTROL_OPTIONS = {
    "threshold_pct": {
        "type": float,
        "help": "fraction of top speed that a run must peak at",
    },
    "game_id": {"help": "one match instead of all"},
    "teams": {"nargs": "+", "help": "team codes instead of all"},
    "positions": {
        "nargs": "+",
        "help": "position groups, of GK, DEF, MID, FWD and UNK",
    },
    "min_games": {"type": int, "help": "games with a run that a player needs"},
    "player_id": {"help": "one player instead of all"},
    "n": {"type": int, "help": "length of a ranking"},
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pitchpace").setLevel(logging.INFO)
    try:
        result = args.run(get_spark(args.master), args)
    except (OSError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")
    if getattr(args, "output", None):
        result.write.parquet(args.output)
    else:
        (result.orderBy(RANK_COLUMN) if RANK_COLUMN in result.columns else result).show(
            args.rows, truncate=False
        )


def _run_build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = _get_delivery_options(spark, args) | {"min_buckets": args.min_buckets}
    return _summarize_load_status(
        build_warehouse(
            spark, args.landing, args.warehouse, _build_metric_config(args), **options
        )
    )


def _run_update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = _get_delivery_options(spark, args)
    return _summarize_load_status(
        update_warehouse(spark, args.landing, args.warehouse, **options)
    )


def _run_sync(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = _get_delivery_options(spark, args)
    if sync_warehouse(spark, args.landing, args.warehouse, **options):
        return _summarize_load_status(Warehouse(spark, args.warehouse))
    return schemas.empty_table(
        spark, schemas.make_schema(status=schemas.STRING, count=schemas.LONG)
    )


def _run_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    paths = args.staged, args.warehouse
    build_from_game_files(
        spark, *paths, _build_metric_config(args), args.mode, args.export_layout
    )
    return _run_audit(spark, args)


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return audit_tables(_get_written_tables(spark, args))


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    compaction_stats = compact_tables(_get_written_tables(spark, args), args.min_files)
    schema = "table_name string, n_partitions long, n_files long, n_bytes long"
    return spark.createDataFrame(compaction_stats, schema)


def _run_expired(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    retention = timedelta(days=args.retention_days)
    tables = _get_written_tables(spark, args)
    expired = [
        folder for table in tables for folder in expired_folders(table, retention)
    ]
    return spark.createDataFrame(
        expired, "table_name string, path string, superseded_at timestamp"
    )


def _run_repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    store_repaired_tracking(warehouse.bronze_frames(), warehouse, warehouse.config())
    return (
        warehouse.repaired_tracking.read().groupBy("status").count().orderBy("status")
    )


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    gold = StoredGold(Warehouse(spark, args.warehouse))
    return report(args.name, gold, **_get_provided_options(args, _CONTROL_OPTIONS))


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return all_queries()[args.name](spark, args.data_dir)


def _get_written_tables(spark: SparkSession, args: argparse.Namespace) -> list[Table]:
    tables = Warehouse(spark, args.warehouse).written_tables()
    if not tables:
        raise FileNotFoundError(f"no warehouse has been built at {args.warehouse}")
    return tables


def _build_metric_config(args: argparse.Namespace) -> MetricConfig:
    return replace(TOURNAMENT, **_get_provided_options(args, _METRIC_OPTIONS))


def _get_delivery_options(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, object]:
    options = {
        "only_alive": not args.keep_dead_ball,
        "export_layout": args.export_layout,
    }
    if args.directions:
        options["directions"] = spark.read.schema(schemas.PERIOD_DIRECTION).parquet(
            args.directions
        )
    if args.provider:
        options["provider"] = Provider.from_json(Path(args.provider).read_text("utf-8"))
    return options


def _summarize_load_status(warehouse: Warehouse) -> DataFrame:
    """Count games in the latest delivery by ingest status (loaded, or the failure reason)."""
    return warehouse.ingest_status.read().groupBy("status").count().orderBy("status")


def _get_provided_options(
    args: argparse.Namespace, option_specs: dict[str, dict]
) -> dict[str, object]:
    return {name: value for name, value in vars(args).items() if name in option_specs}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pitchpace", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows of the result to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    build = subparsers.add_parser(
        "build", help="Build every layer and export from a landing folder."
    )
    _add_options(build, _METRIC_OPTIONS)
    build.add_argument(
        "--min-buckets", type=int, default=1, help="for tables by player or game"
    )
    build.set_defaults(run=_run_build)

    update = subparsers.add_parser(
        "update", help="Add new and re-sent games to a built warehouse."
    )
    update.set_defaults(run=_run_update)

    sync = subparsers.add_parser(
        "sync", help="Load what has landed since the build or last sync."
    )
    sync.set_defaults(run=_run_sync)

    for subparser in (build, update, sync):
        subparser.add_argument(
            "landing", help="folder with tracking_data/, metadata/ and rosters/"
        )
        subparser.add_argument(
            "warehouse", help="folder of the stored tables and exports"
        )
        subparser.add_argument(
            "--directions", help="Parquet table of attacking directions"
        )
        subparser.add_argument(
            "--provider", help="JSON file that describes the tracking lines"
        )
        subparser.add_argument(
            "--keep-dead-ball", action="store_true", help="keep them in bronze"
        )

    load = subparsers.add_parser(
        "load", help="Build from <game_id>_<kind>.parquet files."
    )
    load.add_argument(
        "staged", help="folder with tracking, and perhaps players and periods, files"
    )
    load.add_argument("warehouse")
    load.add_argument("--mode", choices=get_args(WriteMode), default="overwrite")
    _add_options(load, _METRIC_OPTIONS)
    load.set_defaults(run=_run_load)

    for subparser in (build, update, sync, load):
        subparser.add_argument(
            "--export-layout", choices=get_args(ExportLayout), default="single"
        )

    audit = subparsers.add_parser(
        "audit", help="Show the rows, version and age of each table."
    )
    audit.add_argument("warehouse")
    audit.set_defaults(run=_run_audit)

    compact = subparsers.add_parser(
        "compact", help="Merge the small files that appends have left."
    )
    compact.add_argument("warehouse")
    compact.add_argument(
        "--min-files", type=int, default=2, help="in a partition, to rewrite it"
    )
    compact.set_defaults(run=_run_compact)

    expired = subparsers.add_parser(
        "expired", help="List superseded folders that can be deleted."
    )
    expired.add_argument("warehouse")
    expired.add_argument("--retention-days", type=float, default=DEFAULT_RETENTION.days)
    expired.set_defaults(run=_run_expired)

    repair = subparsers.add_parser(
        "repair", help="Store the tracking without jumps and dropouts."
    )
    repair.add_argument("warehouse")
    repair.set_defaults(run=_run_repair)

    reports = subparsers.add_parser(
        "report", help="Answer a report from the stored gold tables."
    )
    reports.add_argument(
        "name", choices=REPORT_NAMES, metavar="name", help=", ".join(REPORT_NAMES)
    )
    reports.add_argument("warehouse")
    _add_options(reports, _CONTROL_OPTIONS)
    reports.set_defaults(run=_run_report)

    query = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of input tables."
    )
    query.add_argument("name", choices=all_queries(), metavar="name", help="see 'list'")
    query.add_argument("data_dir")
    query.set_defaults(run=_run_query)

    for subparser in (expired, reports, query):
        subparser.add_argument(
            "--output", help="write the result to this new folder as Parquet"
        )

    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _add_options(
    parser: argparse.ArgumentParser, option_specs: dict[str, dict]
) -> None:
    for name, kwargs in option_specs.items():
        parser.add_argument(
            "--" + name.replace("_", "-"), default=argparse.SUPPRESS, **kwargs
        )
