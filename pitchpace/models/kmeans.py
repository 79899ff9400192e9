"""Column expressions for k-means with a small number of centres.

MLlib's k-means does not accept initial centres, and its random initialisation depends on the input
partitioning. These jobs need deterministic results that depend only on the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_min, array_position, expr

Centre = tuple[float, ...]


def squared_distances(features: Sequence[str], centres: Sequence[Centre]) -> Column:
    """Return an array of the row's squared distances to each centre."""

    def squared_distance_to(centre: Centre) -> Column:
        diffs = [
            f"(`{name}` - {value!r}D)"
            for name, value in zip(features, centre, strict=True)
        ]
        return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))

    return array(*[squared_distance_to(centre) for centre in centres])


def nearest_centre(features: Sequence[str], centres: Sequence[Centre]) -> Column:
    """Return the zero-based index of the nearest centre, breaking ties by lowest index."""
    distances = squared_distances(features, centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
