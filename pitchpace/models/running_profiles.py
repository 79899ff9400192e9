"""Cluster players by running profile, regardless of their roster position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    pmod,
    sqrt,
    xxhash64,
)

from pitchpace.models.features import standardise
from pitchpace.models.kmeans import Centre, nearest_centre, squared_distances
from pitchpace.scratch import cached, materialize

PROFILE_MEASURES = [
    "runs_per_game",
    "vmax_kmh",
    "distance_per_game_m",
    "mean_pct_of_vmax_pct",
    "tournament_peak_speed_kmh",
]

# Clustering has converged once at most this fraction of players would change cluster.
CONVERGENCE_TOLERANCE = 0.01
MAX_ITERATIONS = 200
# Beyond this precision, distances depend on the summation order of the cluster means.
DISTANCE_DECIMALS = 11

_RANDOM_RANGE = 1 << 52


def cluster_players(summary: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Return ``cluster_id`` and distance to the cluster mean for players with no missing measures.

    Runs k-means on the standardised measures. The k-means++ initialisation hashes the measures for
    its random draws, so results are deterministic. Returns fewer than ``n_clusters`` clusters only
    if there are too few distinct players. Raises ``RuntimeError`` if k-means does not converge.
    """
    features = summary.select("player_id", *PROFILE_MEASURES).dropna()
    features = materialize(features.withColumn("luck", xxhash64(*PROFILE_MEASURES)))
    points = standardise(features, PROFILE_MEASURES)
    with cached(points):
        centres, means = _fit_kmeans(points, n_clusters)
    if not centres:
        centres = means = [(0.0,) * len(PROFILE_MEASURES)]
    distance = sqrt(squared_distances(PROFILE_MEASURES, means)[col("cluster_id")])
    rounded = F.round(distance, DISTANCE_DECIMALS)
    assigned = points.withColumn(
        "cluster_id", nearest_centre(PROFILE_MEASURES, centres)
    )
    return assigned.select("player_id", "cluster_id", rounded.alias("centre_distance"))


def _fit_kmeans(
    points: DataFrame, n_clusters: int
) -> tuple[list[Centre], list[Centre]]:
    """Run k-means to convergence. Return the assignment centres and the resulting cluster means."""
    centres = _add_centres(points, [], n_clusters)
    if not centres:
        return [], []
    prev_centres: list[Centre] | None = None
    for _ in range(MAX_ITERATIONS):
        means, moved_fraction = _update_centres(points, centres, prev_centres)
        if prev_centres is not None and moved_fraction <= CONVERGENCE_TOLERANCE:
            return prev_centres, centres
        if len(means) == len(centres):
            prev_centres, centres = centres, means
        else:
            prev_centres = None
            centres = _add_centres(points, means, n_clusters)
    raise RuntimeError(
        f"the clusters have not settled after {MAX_ITERATIONS} iterations"
    )


def _update_centres(
    points: DataFrame, centres: list[Centre], prev_centres: list[Centre] | None
) -> tuple[list[Centre], float]:
    """Return the means of non-empty clusters and the fraction of players who changed cluster."""
    cluster = nearest_centre(PROFILE_MEASURES, centres)
    prev_cluster = (
        nearest_centre(PROFILE_MEASURES, prev_centres) if prev_centres else cluster
    )
    clusters = (
        points.withColumns({"cluster": cluster, "before": prev_cluster})
        .groupBy("cluster")
        .agg(
            array(*[avg(name) for name in PROFILE_MEASURES]).alias("mean"),
            count("*").alias("n_players"),
            count_if(col("cluster") != col("before")).alias("n_moved"),
        )
        .collect()
    )
    moved_fraction = sum(row.n_moved for row in clusters) / sum(
        row.n_players for row in clusters
    )
    return [tuple(row.mean) for row in sorted(clusters)], moved_fraction


def _add_centres(
    points: DataFrame, centres: list[Centre], n_clusters: int
) -> list[Centre]:
    """Sample more centres, weighted by squared distance to the nearest existing one (k-means++)."""
    centres = list(centres)
    while len(centres) < n_clusters:
        draw = pmod(xxhash64("luck", lit(len(centres))), lit(_RANDOM_RANGE))
        exp_draw = -log((draw + 0.5) / _RANDOM_RANGE)
        weight = (
            array_min(squared_distances(PROFILE_MEASURES, centres))
            if centres
            else lit(1.0)
        )
        row = (
            points.filter(weight > 0)
            .orderBy(exp_draw / weight)
            .select(*PROFILE_MEASURES)
            .first()
        )
        if row is None:
            break
        centres.append(tuple(row))
    return centres
