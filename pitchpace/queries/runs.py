"""Queries that detect runs and compare the relative and absolute run definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchpace.config import TOURNAMENT
from pitchpace.operators import runs
from pitchpace.operators.speed import player_motion
from pitchpace.plans import analysis
from pitchpace.queries.inputs import Inputs
from pitchpace.scratch import materialize
from pitchpace.sources import exports
from pitchpace.studies import peak_demand, situations, workload
from pitchpace.studies.definitions import compute_run_overlap, sweep_thresholds


def relative_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of at least one second at 75% or more of the player's own top speed."""
    return analysis.analyse_runs(Inputs(spark, data_dir).frames).runs


def relative_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each player's high-speed runs, relative to their own top speed."""
    return analysis.analyse_runs(Inputs(spark, data_dir).frames).summary


def relative_run_summary_by_game_vmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise runs using thresholds based on each player's per-game top speed."""
    return analysis.analyse_runs(
        Inputs(spark, data_dir).frames, vmax_per_game=True
    ).summary


def high_speed_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every high-speed frame with its run ID, for plotting or replaying the run's path."""
    with analysis.measure(Inputs(spark, data_dir).frames, TOURNAMENT) as measurements:
        columns = [
            "player_id",
            "game_id",
            "frame_id",
            "period_id",
            "x",
            "y",
            "speed_kmh",
        ]
        high_speed_frames = materialize(
            measurements.tagged.filter("is_high_speed").select(*columns)
        )
    return runs.label_stretches(high_speed_frames)


def absolute_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of at least one second at 20 km/h or more."""
    return runs.absolute_runs(player_motion(Inputs(spark, data_dir).frames))


def absolute_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's runs at 20 km/h or more, and export the counts as CSV."""
    inputs = Inputs(spark, data_dir)
    export_dir = inputs.new_warehouse().exports_folder
    run_counts = runs.absolute_run_counts(player_motion(inputs.frames))
    exports.write_exports({exports.ABSOLUTE_RUN_COUNTS: run_counts}, export_dir)
    return exports.read_export(spark, export_dir, exports.ABSOLUTE_RUN_COUNTS)


def compare_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's run counts under the relative and absolute thresholds."""
    return analysis.compare_definitions(Inputs(spark, data_dir).frames)


def run_definition_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute run-level overlap to identify runs detected by only one of the two definitions."""
    with analysis.measure(Inputs(spark, data_dir).frames, TOURNAMENT) as measurements:
        relative_df = runs.relative_runs(measurements.tagged, TOURNAMENT)
        absolute_df = runs.absolute_runs(measurements.speeds, TOURNAMENT)
        return materialize(
            compute_run_overlap(relative_df, absolute_df, measurements.top_speeds)
        )


def threshold_resegment_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare re-segmenting runs with filtering the stored runs at each slider threshold."""
    with analysis.measure(Inputs(spark, data_dir).frames, TOURNAMENT) as measurements:
        baseline = runs.relative_runs(measurements.tagged, TOURNAMENT)
        return materialize(
            sweep_thresholds(measurements.speeds, measurements.top_speeds, baseline)
        )


def run_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each run with match context: possession, direction, ball and nearest opponent."""
    inputs = Inputs(spark, data_dir)
    with inputs.gold() as gold:
        runs_df = gold.unlabelled_runs
    return situations.build_run_context(runs_df, inputs.frames, inputs.matches)


def peak_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's peak-demand 10-second, 1-minute and 5-minute windows per match."""
    with analysis.measure(Inputs(spark, data_dir).frames, TOURNAMENT) as measurements:
        return materialize(peak_demand.compute_peak_demand_windows(measurements.tagged))


def player_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's high-speed load per match, rolling 7/28-day loads and rest days."""
    with Inputs(spark, data_dir).gold() as gold:
        loads = workload.compute_player_workload(
            gold.silver, gold.unlabelled_runs, gold.matches
        )
        return materialize(loads)
