"""Fit speed bands with k-means, as a data-driven check on the flat threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, posexplode, zeroifnull

from pitchpace.config import TOURNAMENT, MetricConfig
from pitchpace.models.kmeans import nearest_centre
from pitchpace.scratch import cached, materialize

INITIAL_CENTRES_KMH = (5.0, 10.0, 15.0, 20.0, 25.0)


def fit_speed_bands(
    speeds: DataFrame,
    initial_centres: Sequence[float] = INITIAL_CENTRES_KMH,
    max_iterations: int = 20,
    config: MetricConfig = TOURNAMENT,
) -> DataFrame:
    """Return one row per band, numbered from 1, with its centre and final-iteration statistics.

    Capped speeds are tracking artefacts and are excluded. An empty band keeps its previous centre.
    Frames are scanned once: k-means iterates over the distinct speeds and their counts, whose
    cardinality is bounded by the number of 32-bit floats below the cap.
    """
    counts = (
        speeds.filter(col("speed_kmh") < config.speed_cap_kmh)
        .groupBy("speed_kmh")
        .count()
    )
    centres = [float(centre) for centre in initial_centres]
    with cached(counts):
        for _ in range(max_iterations - 1):
            means = {
                row.band: row.mean_kmh
                for row in _aggregate_bands(counts, centres).collect()
            }
            new_centres = [
                means.get(band, centre) for band, centre in enumerate(centres)
            ]
            if new_centres == centres:
                break
            centres = new_centres
        band_stats = materialize(_aggregate_bands(counts, centres))

    band_centres = posexplode(lit(centres)).alias("band", "before")
    bands = speeds.sparkSession.range(1).select(band_centres)
    return bands.join(band_stats, "band", "left").select(
        (col("band") + 1).alias("band"),
        coalesce("mean_kmh", "before").alias("centre_kmh"),
        zeroifnull("n_frames").alias("n_frames"),
        "min_speed_kmh",
        "max_speed_kmh",
    )


def _aggregate_bands(counts: DataFrame, centres: list[float]) -> DataFrame:
    band = nearest_centre(["speed_kmh"], [(centre,) for centre in centres])
    weighted_speed = col("speed_kmh").cast("double") * col("count")
    return counts.groupBy(band.alias("band")).agg(
        (F.sum(weighted_speed) / F.sum("count")).alias("mean_kmh"),
        F.sum("count").alias("n_frames"),
        F.min("speed_kmh").alias("min_speed_kmh"),
        F.max("speed_kmh").alias("max_speed_kmh"),
    )
