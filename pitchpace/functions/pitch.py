"""Pitch geometry. Positions are metres from the centre spot, with the home team attacking +x."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, when

# Standard pitch dimensions, in metres.
PITCH_LENGTH = 105.0
PITCH_WIDTH = 68.0

# The thirds along x and the five channels along y, named from the home team's perspective.
THIRD_EDGES = (-17.5, 17.5)
THIRD_NAMES = ("Defensive third", "Middle third", "Attacking third")
CHANNEL_NAMES = (
    "right channel",
    "right half-space",
    "central channel",
    "left half-space",
    "left channel",
)


@dataclass(frozen=True)
class Grid:
    """A grid of pitch cells, defined by its interior bin edges in ascending order."""

    x_edges: tuple[float, ...]
    y_edges: tuple[float, ...]

    @property
    def cells_across(self) -> int:
        return len(self.y_edges) + 1

    @property
    def cell_count(self) -> int:
        return (len(self.x_edges) + 1) * self.cells_across


# Grids for the match and player heat maps.
NINE_ZONES = Grid(x_edges=THIRD_EDGES, y_edges=(-11.33, 11.33))
THIRTY_ZONES = Grid(
    x_edges=(-35.0, -17.5, 0.0, 17.5, 35.0), y_edges=(-20.4, -6.8, 6.8, 20.4)
)


def band_index(
    coordinate: Column, edges: Sequence[float], edge_goes_up: bool = False
) -> Column:
    """Return the zero-based bin index of a coordinate. The outer bins extend beyond the pitch.

    Edges are cast to 32-bit floats to match the coordinates, so values exactly on an edge compare
    equal. These values fall in the lower bin unless ``edge_goes_up`` is set.
    """
    index = when(coordinate.isNotNull(), 0)
    for edge in edges:
        bound = lit(edge).cast("float")
        index += (coordinate >= bound if edge_goes_up else coordinate > bound).cast(
            "int"
        )
    return index


def name_at(names: Sequence[str], index: Column) -> Column:
    """Look up a name by its zero-based index."""
    return get(lit(list(names)), index.cast("int"))


def pitch_third(x: Column, edge_goes_up: bool = False) -> Column:
    """Return the name of the pitch third that contains ``x``."""
    return name_at(THIRD_NAMES, band_index(x, THIRD_EDGES, edge_goes_up))


def is_off_pitch(x: Column, y: Column) -> Column:
    """Return whether a position is out of bounds; false if either coordinate is null."""
    out_of_bounds = (F.abs(x) > PITCH_LENGTH / 2) | (F.abs(y) > PITCH_WIDTH / 2)
    return x.isNotNull() & y.isNotNull() & out_of_bounds
