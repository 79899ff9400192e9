"""Impact of tracking repair on the metrics, for deciding whether to analyse the repaired data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from pitchpace.config import TOURNAMENT, MetricConfig
from pitchpace.operators.repair import ADDED, LOST, OBSERVED, REPLACED
from pitchpace.operators.runs import absolute_runs
from pitchpace.operators.top_speed import top_speeds


def compute_repair_effect(
    speeds: DataFrame, repaired_frames: DataFrame, config: MetricConfig = TOURNAMENT
) -> DataFrame:
    """Return per-player frame counts by status, plus top speed and absolute runs pre/post repair.

    Both inputs are scanned several times, so they should be cached or stored. Top speed is null for
    players with no speeds, and the run count is zero for players with no runs.
    """
    statuses = (OBSERVED, REPLACED, ADDED, LOST)
    status_counts = [
        count_if(col("status") == status).alias(f"{status}_frames")
        for status in statuses
    ]
    result = repaired_frames.groupBy("player_id").agg(*status_counts)
    for stage, frames in {"before": speeds, "after": repaired_frames}.items():
        vmax = col("vmax_kmh").alias(f"vmax_{stage}_kmh")
        count_alias = f"runs_{stage}"
        player_top_speeds = top_speeds(frames, config).select("player_id", vmax)
        run_counts = (
            absolute_runs(frames, config)
            .groupBy("player_id")
            .agg(count("*").alias(count_alias))
        )
        result = result.join(player_top_speeds, "player_id", "left").join(
            run_counts, "player_id", "left"
        )
    return result.fillna(0, ["runs_before", "runs_after"])
