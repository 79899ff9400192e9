from __future__ import annotations

import random

import numpy as np
import pytest

from pitchpace import TOURNAMENT, schemas
from pitchpace.models import position_groups
from pitchpace.models.features import standardise
from pitchpace.models.running_profiles import PROFILE_MEASURES, cluster_players
from pitchpace.models.sparse_top_speed import estimate_top_speeds
from pitchpace.models.speed_bands import fit_speed_bands
from pitchpace.plans.analysis import measure
from pitchpace.schemas import DOUBLE, FLOAT, STRING, make_schema
from tests.brute_force import compute_expected_bands, assert_valid_clusters
from tests.builders import collect_by_key, make_player_series, table, tracking, values

POSITION_GROUP_SCHEMA = make_schema(player_id=STRING, position_group=STRING)


def make_summary_df(spark, feature_vectors):
    rows = [
        {"player_id": str(i), **dict(zip(PROFILE_MEASURES, vector, strict=True))}
        for i, vector in enumerate(feature_vectors)
    ]
    return table(spark, schemas.GOLD_PLAYER_SUMMARY, rows)


def test_speed_bands_assign_ties_to_lower_band_and_keep_empty_clusters(spark):
    speeds = [7.5, 7.5, 0.0, 3.0, 12.5, 44.0]
    rows = [{"speed_kmh": kmh} for kmh in [*speeds, 45.0, None]]
    bands_df = fit_speed_bands(table(spark, make_schema(speed_kmh=FLOAT), rows))
    assert values(bands_df, *bands_df.columns) == compute_expected_bands(speeds)
    assert values(bands_df, "n_frames") == [0, 0, 1, 1, 4]


def test_clustering_converges_and_is_independent_of_partitioning(spark):
    rng = np.random.default_rng(0)
    blobs = rng.normal(size=(200, 5)) + 3 * rng.integers(0, 4, size=(200, 1))
    blobs[:, 1] = 30.0
    summary_df = make_summary_df(spark, [*blobs.tolist(), [None, 1.0, 1.0, 1.0, 1.0]])
    clusters_df = cluster_players(summary_df)
    assert_valid_clusters(summary_df.toArrow(), clusters_df.toArrow(), n_clusters=4)
    reclustered_df = cluster_players(summary_df.repartition(3))
    assert values(reclustered_df, "player_id", "cluster_id") == values(
        clusters_df, "player_id", "cluster_id"
    )


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("pitchpace.models.running_profiles.MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_players(make_summary_df(spark, [[i + 0.1] * 5 for i in range(9)]))


@pytest.mark.parametrize("n_distinct", [0, 1, 3])
def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark, n_distinct):
    clusters_df = cluster_players(
        make_summary_df(spark, [[i + 0.1] * 5 for i in range(n_distinct)] * 3)
    )
    assert values(clusters_df, "cluster_id") == sorted(list(range(n_distinct)) * 3)
    assert values(clusters_df, "centre_distance") == pytest.approx([0] * 3 * n_distinct)


def classify_labels(spark, labels):
    rng = random.Random(1)
    features = dict.fromkeys(position_groups.FEATURES, DOUBLE)
    rows = [
        {
            "player_id": str(i),
            "position_group": label,
            "depth_m": 20.0 * (i % 2) + rng.random(),
        }
        for i, label in enumerate(labels)
    ]
    players_df = standardise(
        table(spark, make_schema(POSITION_GROUP_SCHEMA, **features), rows),
        list(features),
    )
    return collect_by_key(position_groups.classify(players_df), "player_id")


def test_own_label_does_not_leak_into_prediction(spark):
    other_labels = ["FWD", "DEF"] * 10
    predictions = [
        classify_labels(spark, [label, *other_labels])["0"]
        for label in ("DEF", "FWD", "GK", "UNK")
    ]
    ((group, confidence),) = {
        (row.predicted_group, row.confidence) for row in predictions
    }
    assert group == "DEF"
    assert 0.5 < confidence <= 1


def test_prediction_is_null_without_other_labelled_players(spark):
    predictions = classify_labels(spark, ["MID", "UNK"])
    assert (predictions["0"].predicted_group, predictions["1"].predicted_group) == (
        None,
        "MID",
    )
    assert classify_labels(spark, ["UNK"])["0"].predicted_group is None


def collect_top_speed_estimates(spark, frames_df, groups):
    group_rows = [
        {"player_id": name, "position_group": group} for name, group in groups.items()
    ]
    with measure(frames_df, TOURNAMENT) as measurements:
        speeds_df = measurements.speeds
        top_speeds_df = measurements.top_speeds
        return collect_by_key(
            estimate_top_speeds(
                speeds_df,
                top_speeds_df,
                table(spark, POSITION_GROUP_SCHEMA, group_rows),
            ),
            "player_id",
        )


def test_substitute_top_speed_is_estimated_from_similar_players(spark):
    sprint_kmh = {"GK": 20, "FWD": 32}
    groups = {f"{group}{i}": group for group in sprint_kmh for i in range(15)}
    regulars = [
        make_player_series(name, (8, 350), (sprint_kmh[group], 30))
        for name, group in groups.items()
    ]
    substitutes = [
        make_player_series("keeper", (8, 100)),
        make_player_series("striker", (8, 100)),
        make_player_series("sprinter", (8, 70), (33, 30)),
        make_player_series("glitch", (90, 1)),
    ]
    groups |= {"keeper": "GK", "striker": "FWD", "sprinter": "FWD"}
    estimates = collect_top_speed_estimates(
        spark, tracking(spark, *regulars, *substitutes), groups
    )
    assert estimates.keys() == {"keeper", "striker", "sprinter", "glitch"}
    assert estimates["keeper"].estimated_vmax_kmh == pytest.approx(20, abs=1)
    assert estimates["striker"].estimated_vmax_kmh == pytest.approx(32, abs=1)
    assert estimates["sprinter"].estimated_vmax_kmh >= 33
    assert 20 < estimates["glitch"].estimated_vmax_kmh < 32
    assert (estimates["striker"].n_runs, estimates["sprinter"].n_runs) == (0, 1)
    assert (
        estimates["keeper"].held_out_error_kmh
        < 1
        < estimates["keeper"].observed_peak_error_kmh
    )


def test_estimate_falls_back_to_observed_peak_without_training_data(spark):
    (estimate,) = collect_top_speed_estimates(
        spark, tracking(spark, make_player_series("a", (18, 30))), {}
    ).values()
    assert (
        estimate.estimated_vmax_kmh,
        estimate.n_runs,
        estimate.held_out_error_kmh,
    ) == (18.0, 1, None)
