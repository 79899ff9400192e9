"""Build and export the gold layer: runs, the run definition comparison and the player summary."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pitchpace.concurrency import run_concurrently
from pitchpace.config import TOURNAMENT, MetricConfig
from pitchpace.operators import summaries
from pitchpace.operators.dimensions import distinct_matches, enrich_runs, player_lookup
from pitchpace.operators.runs import absolute_run_counts, relative_runs
from pitchpace.operators.speed import MOTION_COLUMNS
from pitchpace.operators.top_speed import reaches_flat_threshold
from pitchpace.scratch import cached, materialize
from pitchpace.sources import exports
from pitchpace.sources.table import publish_atomically
from pitchpace.sources.warehouse import Warehouse

_RUN_INPUTS = [*MOTION_COLUMNS, "vmax_kmh", "is_high_speed"]


class Gold(Protocol):
    """The gold tables used by reports, whether computed on demand, stored or loaded from exports."""

    runs: DataFrame
    comparison: DataFrame
    player_summary: DataFrame
    absolute_run_counts: DataFrame
    matches: DataFrame


@dataclass(frozen=True)
class DerivedGold:
    """Gold tables derived lazily from tagged frames.

    Frames are read only when a table first needs them, and the detected runs are materialized.
    Once accessed, a table therefore remains usable after ``silver`` is released or overwritten.
    """

    silver: DataFrame
    top_speeds: DataFrame
    rosters: DataFrame
    matches: DataFrame
    config: MetricConfig = TOURNAMENT

    @cached_property
    def unlabelled_runs(self) -> DataFrame:
        return materialize(relative_runs(self._fast_frames, self.config))

    @cached_property
    def absolute_run_counts(self) -> DataFrame:
        return materialize(absolute_run_counts(self._fast_frames, self.config))

    @cached_property
    def players(self) -> DataFrame:
        return player_lookup(self.rosters, self.matches)

    @cached_property
    def runs(self) -> DataFrame:
        return enrich_runs(self.unlabelled_runs, self.players, self.matches)

    @cached_property
    def player_summary(self) -> DataFrame:
        return summaries.player_summary(
            self.unlabelled_runs, self.top_speeds, self.players
        )

    @cached_property
    def comparison(self) -> DataFrame:
        tasks = [lambda: self.unlabelled_runs, lambda: self.absolute_run_counts]
        with cached(self._fast_frames):
            runs, absolute_counts = run_concurrently(self.silver.sparkSession, tasks)
        return summaries.comparison_table(
            self.top_speeds, runs, absolute_counts, self.players
        )

    @cached_property
    def _fast_frames(self) -> DataFrame:
        """Frames meeting the relative or absolute threshold, so both run types share a silver scan."""
        input_columns = [name for name in self.silver.columns if name in _RUN_INPUTS]
        meets_threshold = col("is_high_speed") | reaches_flat_threshold(self.config)
        return self.silver.filter(meets_threshold).select(*input_columns)


@dataclass(frozen=True)
class StoredGold:
    """Gold tables read lazily from a warehouse on first access."""

    warehouse: Warehouse

    @cached_property
    def runs(self) -> DataFrame:
        return self.warehouse.gold_runs.read()

    @cached_property
    def comparison(self) -> DataFrame:
        return self.warehouse.gold_comparison.read()

    @cached_property
    def player_summary(self) -> DataFrame:
        return self.warehouse.gold_player_summary.read()

    @cached_property
    def absolute_run_counts(self) -> DataFrame:
        return self.warehouse.absolute_run_counts.read()

    @cached_property
    def matches(self) -> DataFrame:
        return self.warehouse.matches.read_or_empty()


def gold_from_silver(
    warehouse: Warehouse, rosters: DataFrame, matches: DataFrame
) -> DerivedGold:
    """Derive gold from the stored silver layer. The speed filter is pushed down to the scan."""
    silver = warehouse.silver_tracking.read()
    top_speeds = warehouse.top_speeds.read()
    return DerivedGold(silver, top_speeds, rosters, matches, warehouse.config())


def publish_gold(gold: Gold, warehouse: Warehouse) -> None:
    """Atomically overwrite the stored gold tables."""
    publish_atomically(
        [
            (warehouse.gold_comparison, gold.comparison),
            (warehouse.gold_runs, gold.runs),
            (warehouse.gold_player_summary, gold.player_summary),
            (warehouse.absolute_run_counts, gold.absolute_run_counts),
        ]
    )


def export_gold(
    gold: Gold, folder: str, layout: exports.ExportLayout = "single"
) -> None:
    """Write the five CSV exports, overwriting any existing ones."""
    match_columns = exports.EXPORT_SCHEMAS[exports.MATCHES].names
    tables = {
        exports.COMPARISON: gold.comparison,
        exports.PLAYER_SUMMARY: gold.player_summary,
        exports.RUNS: gold.runs,
        exports.ABSOLUTE_RUN_COUNTS: gold.absolute_run_counts,
        exports.MATCHES: distinct_matches(gold.matches.select(*match_columns)),
    }
    exports.write_exports(tables, folder, layout)
