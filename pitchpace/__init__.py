"""High-speed running analytics for football tracking data, on Spark."""

from pitchpace.config import ANALYSIS, TOURNAMENT, MetricConfig
from pitchpace.plans.analysis import analyse_runs, compare_definitions
from pitchpace.plans.build import build_warehouse, sync_warehouse, update_warehouse
from pitchpace.plans.gold import StoredGold
from pitchpace.reports.dashboard import Dashboard
from pitchpace.reports.menu import report
from pitchpace.reports.settings import report_setting
from pitchpace.session import get_spark, prepared
from pitchpace.sources.compaction import compact_tables
from pitchpace.sources.exports import load_exports
from pitchpace.sources.warehouse import Warehouse

__all__ = [
    "ANALYSIS",
    "TOURNAMENT",
    "Dashboard",
    "MetricConfig",
    "StoredGold",
    "Warehouse",
    "analyse_runs",
    "build_warehouse",
    "compact_tables",
    "compare_definitions",
    "get_spark",
    "load_exports",
    "prepared",
    "report",
    "report_setting",
    "sync_warehouse",
    "update_warehouse",
]
