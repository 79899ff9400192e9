"""Configuration for high-speed run metrics, with two standard presets."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from typing import Literal, get_args

BALL = "ball"
ALIVE = "alive"
KMH_PER_METRE_PER_SECOND = 3.6

# Dashboard threshold slider: steps in percent of top speed, and the default as a fraction.
SLIDER_PERCENTS = (60, 65, 70, 75, 80, 85, 90, 95)
SLIDER_DEFAULT = 0.80

TopSpeedMethod = Literal["interpolated", "observed", "approximate"]


@dataclass(frozen=True)
class MetricConfig:
    """Parameters for computing speeds, top speeds and runs.

    Attributes:
        threshold_pct: Minimum fraction of a player's top speed for a frame to count as high speed.
        vmax_percentile: Percentile of a player's speeds used as their top speed. A high
            percentile ignores the single-frame tracking outliers that the maximum would report.
        vmax_method: ``interpolated`` interpolates between the two speeds around the percentile,
            ``observed`` takes the first speed at or above it, and ``approximate`` estimates that
            speed from a sketch in a single pass.
        vmax_per_game: Compute top speed per game instead of across all games.
        threshold_decimals: Decimal places to round each player's threshold to. ``None`` keeps the
            32-bit float precision of the speeds.
        min_vmax_frames: Minimum number of speed samples for a reliable top speed.
        min_duration_sec: Minimum duration of a run.
        absolute_threshold_kmh: Fixed threshold that the per-player threshold is compared with.
        frame_rate_hz: Frame rate of the tracking data.
        speed_cap_kmh: Upper bound on speeds; anything faster is a tracking artifact.
    """

    threshold_pct: float = 0.75
    vmax_percentile: float = 99.5
    vmax_method: TopSpeedMethod = "interpolated"
    vmax_per_game: bool = False
    threshold_decimals: int | None = None
    min_vmax_frames: int = 250
    min_duration_sec: float = 1.0
    absolute_threshold_kmh: float = 20.0
    frame_rate_hz: float = 25.0
    speed_cap_kmh: float = 45.0

    def __post_init__(self) -> None:
        if self.vmax_method not in get_args(TopSpeedMethod):
            raise ValueError(f"vmax_method must be one of {get_args(TopSpeedMethod)}")
        if not 0 < self.vmax_percentile <= 100:
            raise ValueError("vmax_percentile must be above 0 and at most 100")
        if not 0 < self.threshold_pct <= 1:
            raise ValueError("threshold_pct is a fraction: above 0 and at most 1")
        if self.frame_rate_hz <= 0 or self.speed_cap_kmh <= 0:
            raise ValueError("frame_rate_hz and speed_cap_kmh must be positive")
        if self.min_duration_sec < 0:
            raise ValueError("min_duration_sec must not be negative")

    @property
    def min_run_frames(self) -> int:
        """Minimum run length in frames, rounded down."""
        return int(self.min_duration_sec * self.frame_rate_hz)

    @property
    def vmax_share(self) -> Fraction:
        """Top speed percentile as an exact fraction, e.g. 999/1000 for 99.9."""
        return Fraction(self.vmax_percentile / 100).limit_denominator(1_000_000)

    @property
    def vmax_keys(self) -> list[str]:
        """Grouping keys for the top speed aggregation."""
        return ["player_id", "game_id"] if self.vmax_per_game else ["player_id"]


# For ad-hoc analysis: 75% of the interpolated 99.5th percentile.
ANALYSIS = MetricConfig()

# For warehouse tables: 80% of the observed 99.9th percentile. Broadcast tracking shows mostly
# walking and jogging, so a lower percentile underestimates a player's top speed.
TOURNAMENT = MetricConfig(
    threshold_pct=0.80,
    vmax_percentile=99.9,
    vmax_method="observed",
    threshold_decimals=2,
)
