"""Brute-force Python reference implementations of the Spark logic, and random test input."""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterable
from itertools import groupby

import numpy as np
import pyarrow as pa

from pitchpace.models.running_profiles import PROFILE_MEASURES
from tests.builders import LATER_LOAD_TIME, make_frame

FrameKey = tuple[str, str, int]

RUN_COLUMNS = (
    "player_id",
    "game_id",
    "period_id",
    "run_id",
    "start_frame_id",
    "end_frame_id",
    "peak_speed_kmh",
)


def generate_dirty_rows(
    seed: int, around_frame: int, n_frames: int = 500
) -> list[dict]:
    """Generate shuffled tracking rows for three players and the ball over two games.

    The data includes missing frames, invalid coordinates, duplicates and late corrections.
    """
    rng = random.Random(seed)
    rows = []
    for game_id in ("g1", "g2"):
        half_time_frame = around_frame + rng.randint(-60, 60)
        for player_id in ("a", "b", "c", "ball"):
            x, kmh = 0.0, 26.0
            for frame_id in range(
                around_frame - n_frames // 2, around_frame + n_frames // 2
            ):
                if rng.random() < 0.03:
                    kmh = rng.choice([4.0, 20.5, 26.0, 26.0, 31.0])
                x += (kmh + rng.uniform(-1, 1)) / 90
                period_id = 1 if frame_id < half_time_frame else 2
                row = make_frame(
                    player_id, frame_id, x, game_id=game_id, period_id=period_id
                )
                late_row = row | {"ingested_at": LATER_LOAD_TIME}
                dirty_variants = [
                    [],
                    [row | {"x": math.nan}],
                    [row, late_row | {"ball_state": "dead"}],
                    [row, late_row | {"y": None}],
                    *[[row, row]] * 4,
                    *[[row | {"x": x + 5, "ball_state": None}, late_row]] * 4,
                ]
                rows += rng.choice(dirty_variants) if rng.random() < 0.03 else [row]
    rng.shuffle(rows)
    return rows


def compute_expected_speeds(rows: Iterable[dict]) -> dict[FrameKey, dict]:
    """Return deduplicated in-play player rows with ``speed_kmh``, by player, game and frame."""
    latest = {}
    for row in sorted(rows, key=lambda row: row["ingested_at"]):
        latest[row["player_id"], row["game_id"], row["frame_id"]] = dict(row)
    in_play = {
        k: row
        for k, row in latest.items()
        if row["ball_state"] == "alive" and k[0] != "ball"
    }
    for (player_id, game_id, frame_id), row in in_play.items():
        prev_row = in_play.get((player_id, game_id, frame_id - 1), {})
        positions = np.array(
            [[r.get("x"), r.get("y")] for r in (row, prev_row)], np.float32
        )
        dx, dy = positions[0].astype(float) - positions[1].astype(float)
        kmh = math.sqrt(dx * dx + dy * dy) * 25 * 3.6
        row["speed_kmh"] = (
            float(np.float32(min(kmh, 45))) if math.isfinite(kmh) else None
        )
    return dict(sorted(in_play.items()))


def compute_expected_runs(
    speeds: dict[FrameKey, dict], get_threshold: Callable[[str], float]
) -> list[tuple]:
    """Return the player, game, period, run id, first and last frame and peak speed of each run."""
    runs = []
    for (player_id, game_id), keys in groupby(speeds, key=lambda key: key[:2]):
        rows_by_run: dict[tuple[int, int], list[dict]] = {}
        run_id, prev_frame_id = 0, None
        for row in (speeds[key] for key in keys):
            if row["speed_kmh"] is not None and row["speed_kmh"] >= get_threshold(
                player_id
            ):
                run_id += prev_frame_id != row["frame_id"] - 1
                prev_frame_id = row["frame_id"]
                rows_by_run.setdefault((row["period_id"], run_id), []).append(row)
        for run_key, run_rows in rows_by_run.items():
            if len(run_rows) >= 25:
                frame_bounds = run_rows[0]["frame_id"], run_rows[-1]["frame_id"]
                peak_speed = max(row["speed_kmh"] for row in run_rows)
                runs.append((player_id, game_id, *run_key, *frame_bounds, peak_speed))
    return sorted(runs)


def compute_expected_bands(speeds: Iterable[float]) -> list[tuple]:
    """Return each band's number, centroid, size, min and max speed after 20 k-means iterations."""
    kmh = np.array(list(speeds), float)
    centroids = np.array([5.0, 10.0, 15.0, 20.0, 25.0])
    for _ in range(20):
        labels = np.abs(kmh[:, None] - centroids).argmin(axis=1)
        members = [kmh[labels == band] for band in range(5)]
        centroids = np.array(
            [m.mean() if len(m) else centroids[b] for b, m in enumerate(members)]
        )
    return [
        (band + 1, centroids[band], len(m), min(m, default=None), max(m, default=None))
        for band, m in enumerate(members)
    ]


def assert_valid_clusters(
    summary: pa.Table, clusters: pa.Table, n_clusters: int
) -> None:
    """Assert that centroid distances are correct and at least 99% of players get the nearest one."""
    players = summary.select(["player_id", *PROFILE_MEASURES]).to_pandas().dropna()
    joined = players.merge(clusters.to_pandas(), how="outer", validate="one_to_one")
    assert len(joined) == len(players)
    assert set(joined.cluster_id) == set(range(n_clusters))
    raw = joined[PROFILE_MEASURES].to_numpy()
    scaled = (raw - raw.mean(axis=0)) / np.where(
        np.ptp(raw, axis=0) > 0, raw.std(axis=0), np.inf
    )
    centroids = np.array(
        [scaled[joined.cluster_id == c].mean(axis=0) for c in range(n_clusters)]
    )
    distances = np.linalg.norm(scaled[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(joined)), joined.cluster_id]
    np.testing.assert_allclose(joined.centre_distance, assigned_distances, atol=1e-9)
    assert (distances.argmin(axis=1) == joined.cluster_id).mean() >= 0.99
