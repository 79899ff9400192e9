"""Reports on run start locations, by pitch third and heat map cell.

Zones are named from the home team's perspective, including for away players. Runs without a start
position are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    zeroifnull,
)

from pitchpace.functions.numbers import percentage
from pitchpace.functions.pitch import (
    CHANNEL_NAMES,
    NINE_ZONES,
    THIRD_NAMES,
    THIRTY_ZONES,
    Grid,
    band_index,
    name_at,
    pitch_third,
)
from pitchpace.operators.dimensions import with_position_group
from pitchpace.operators.ranking import RANK_COLUMN, top_n
from pitchpace.reports.measures import run_measures

# The dashboard's thirds end half a metre behind each goal line.
THIRDS_MAX_ABS_X = 53.0

_ZONE_MEASURES = (
    "n_runs",
    "avg_peak_speed_kmh",
    "avg_intensity_pct",
    "avg_distance_m",
    "avg_duration_sec",
)


def zone_position_report(runs: DataFrame) -> DataFrame:
    """Aggregate runs by pitch third and position code.

    Boundary values fall in the upper third. Runs starting off the pitch are included.
    """
    zoned = runs.withColumn(
        "pitch_zone", pitch_third(col("start_x"), edge_goes_up=True)
    )
    grouped = zoned.dropna(subset="pitch_zone").groupBy("pitch_zone", "position_code")
    return grouped.agg(*run_measures(*_ZONE_MEASURES)).orderBy(
        "pitch_zone", desc("n_runs")
    )


def thirds_summary(runs: DataFrame) -> DataFrame:
    """Aggregate runs by pitch third.

    Boundary values fall in the lower third. Runs starting behind the goals are excluded.
    """
    return (
        _with_pitch_third(runs)
        .groupBy("pitch_zone")
        .agg(*run_measures(*_ZONE_MEASURES))
    )


def thirds_by_position(runs: DataFrame) -> DataFrame:
    """Count runs by pitch third and position group, using the boundaries of ``thirds_summary``."""
    zoned = with_position_group(_with_pitch_third(runs))
    return zoned.groupBy("pitch_zone", "position_group").agg(*run_measures("n_runs"))


def heat_maps(runs: DataFrame, grid: Grid, by: str) -> DataFrame:
    """Build a dense grid of run starts, including empty cells, for each value of column ``by``."""
    return _densify_grid(
        _collect_cell_map(_aggregate_by_cell(runs, grid, by), by), grid, by
    )


def match_zone_grid(runs: DataFrame) -> DataFrame:
    """Build a nine-zone heat map for each match."""
    return heat_maps(runs, NINE_ZONES, "game_id")


def player_zone_grid(runs: DataFrame) -> DataFrame:
    """Build a thirty-zone heat map for each player."""
    return heat_maps(runs, THIRTY_ZONES, "player_id").drop("avg_peak_speed_kmh")


def zone_grid(
    runs: DataFrame, settings: DataFrame, grid: Grid = NINE_ZONES
) -> DataFrame:
    """Build a heat map of each setting's selected runs, falling back to all its qualifying runs."""
    cell_stats = _aggregate_by_cell(runs, grid, "filter_id", "is_selected")
    any_selected = bool_or("is_selected").over(Window.partitionBy("filter_id"))
    filtered = cell_stats.withColumn(
        "shown", col("is_selected") == any_selected
    ).filter("shown")
    cell_maps = _collect_cell_map(filtered, "filter_id")
    per_setting = settings.select("filter_id").join(cell_maps, "filter_id", "left")
    return _densify_grid(per_setting, grid, "filter_id")


def player_top_zones(grids: DataFrame, n: int = 3) -> DataFrame:
    """Return each player's top ``n`` ``player_zone_grid`` cells by run count, with zone names."""
    order = [desc("n_runs"), desc("y_index"), desc("x_index")]
    third_names = [name.lower() for name in THIRD_NAMES]
    return top_n(grids.filter(col("n_runs") > 0), order, n, by=["player_id"]).select(
        "player_id",
        RANK_COLUMN,
        "x_index",
        "y_index",
        "n_runs",
        "pct_of_runs",
        name_at(CHANNEL_NAMES, col("y_index")).alias("channel_name"),
        name_at(third_names, floor(col("x_index") / 2)).alias("third_name"),
    )


def _with_pitch_third(runs: DataFrame) -> DataFrame:
    x = col("start_x")
    in_bounds = (x > -THIRDS_MAX_ABS_X) & (x <= THIRDS_MAX_ABS_X)
    return runs.filter(in_bounds).withColumn("pitch_zone", pitch_third(x))


def _aggregate_by_cell(runs: DataFrame, grid: Grid, *keys: str) -> DataFrame:
    """Aggregate runs by ``keys`` and grid cell. Cells are numbered along y first."""
    x, y = col("start_x"), col("start_y")
    cell = band_index(x, grid.x_edges) * grid.cells_across + band_index(y, grid.y_edges)
    binned = runs.withColumn("cell", cell).dropna(subset="cell")
    return binned.groupBy(*keys, "cell").agg(
        *run_measures("n_runs", "avg_peak_speed_kmh")
    )


def _collect_cell_map(cell_stats: DataFrame, key: str) -> DataFrame:
    """Collect cell metrics into one map per key, with at most one entry per grid cell."""
    entry = struct("cell", struct("n_runs", "avg_peak_speed_kmh"))
    return cell_stats.groupBy(key).agg(
        map_from_entries(collect_list(entry)).alias("cells"),
        F.sum("n_runs").alias("all_runs"),
        F.max("n_runs").alias("most_runs"),
    )


def _densify_grid(cell_maps: DataFrame, grid: Grid, key: str) -> DataFrame:
    def get_measure(measure: str) -> Column:
        return try_element_at("cells", "cell")[measure]

    cell_index = explode(sequence(lit(0), lit(grid.cell_count - 1)))
    return cell_maps.withColumn("cell", cell_index).select(
        key,
        floor(col("cell") / grid.cells_across).cast("int").alias("x_index"),
        (col("cell") % grid.cells_across).alias("y_index"),
        zeroifnull(get_measure("n_runs")).alias("n_runs"),
        zeroifnull(percentage(get_measure("n_runs"), col("all_runs"))).alias(
            "pct_of_runs"
        ),
        zeroifnull(get_measure("n_runs") / col("most_runs")).alias("intensity"),
        zeroifnull(get_measure("avg_peak_speed_kmh")).alias("avg_peak_speed_kmh"),
    )
