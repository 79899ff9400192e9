"""Ad-hoc analysis of a tracking DataFrame, without any stored layers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pitchpace.config import ANALYSIS, MetricConfig
from pitchpace.operators.runs import absolute_runs, relative_runs
from pitchpace.operators.speed import player_motion
from pitchpace.operators.summaries import compare_run_counts, summarise_players
from pitchpace.operators.top_speed import tag_relative_frames, top_speeds
from pitchpace.scratch import cached, materialize


@dataclass(frozen=True)
class SpeedAnalysis:
    """Cached player speeds and derived DataFrames, each computed on first access."""

    speeds: DataFrame
    config: MetricConfig

    @cached_property
    def top_speeds(self) -> DataFrame:
        return top_speeds(self.speeds, self.config)

    @cached_property
    def tagged(self) -> DataFrame:
        return tag_relative_frames(self.speeds, self.top_speeds)


class RunAnalysis(NamedTuple):
    top_speeds: DataFrame
    runs: DataFrame
    summary: DataFrame


@contextmanager
def measure(
    frames: DataFrame, config: MetricConfig = ANALYSIS, also: Sequence[str] = ()
) -> Iterator[SpeedAnalysis]:
    """Compute and cache speeds for reuse. Materialize results before exiting the context."""
    with cached(player_motion(frames, config, also)) as speeds:
        yield SpeedAnalysis(speeds, config)


def analyse_runs(
    frames: DataFrame, config: MetricConfig = ANALYSIS, **overrides: Any
) -> RunAnalysis:
    """Compute top speeds, relative runs and a per-player summary from tracking frames.

    ``overrides`` replace fields of ``config``, such as ``threshold_pct``, ``vmax_percentile``,
    ``min_duration_sec`` or ``vmax_per_game``.
    """
    config = replace(config, **overrides)
    with measure(frames, config) as analysis:
        top_speeds_df = analysis.top_speeds
        runs = materialize(relative_runs(analysis.tagged, config))
    return RunAnalysis(top_speeds_df, runs, summarise_players(runs, top_speeds_df))


def compare_definitions(
    frames: DataFrame, config: MetricConfig = ANALYSIS, **overrides: Any
) -> DataFrame:
    """Compare each trusted player's run counts using the relative and absolute thresholds.

    Rows are sorted by largest difference first. ``frames`` may include a ``speed_kmh`` column.
    ``overrides`` replace ``config`` fields such as ``threshold_pct`` or ``absolute_threshold_kmh``.
    """
    config = replace(config, **overrides)
    with measure(frames, config) as analysis:
        absolute_runs_df = absolute_runs(analysis.speeds, config)
        counts = compare_run_counts(
            analysis.top_speeds,
            relative_runs(analysis.tagged, config),
            absolute_runs_df.groupBy("player_id").agg(
                count("*").alias("runs_absolute")
            ),
        )
        counts = materialize(counts)
    return counts.orderBy(F.abs("run_delta").desc(), "player_id").select(
        "player_id",
        "vmax_kmh",
        col("speed_threshold_kmh").alias("relative_threshold_kmh"),
        "runs_relative",
        "runs_absolute",
        "run_delta",
        "pct_change",
        "category",
    )
