"""Builders for small test inputs. All players, teams and files are synthetic."""

from __future__ import annotations

import bz2
import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchpace import schemas

FIRST_LOAD_TIME = datetime(2024, 1, 1, tzinfo=UTC)
LATER_LOAD_TIME = FIRST_LOAD_TIME + timedelta(days=2)


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with ``schema``, filling missing keys with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def table(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def tracking(spark: SparkSession, *batches: Iterable[dict]) -> DataFrame:
    return table(spark, schemas.TRACKING, (row for batch in batches for row in batch))


def make_frame(
    player_id: str, frame_id: int, x: float | None, **overrides: object
) -> dict:
    return {
        "game_id": "g1",
        "frame_id": frame_id,
        "player_id": player_id,
        "period_id": 1,
        "timestamp_ms": frame_id % 1_000_000 * 40,
        "ball_state": "alive",
        "ball_owning_team_id": "home",
        "team_id": "ball" if player_id == "ball" else "home",
        "x": x,
        "y": 0.0,
        "z": 0.0,
        "ingested_at": FIRST_LOAD_TIME,
    } | overrides


def make_player_series(
    player_id: str, *segments: tuple[float, int], start: int = 0, **overrides: object
) -> list[dict]:
    """Build rows for a player moving along x. Each segment is (speed in km/h, frame count).

    An extra initial frame, which has no speed, precedes the segments.
    """
    displacements = [kmh / 90 for kmh, n_frames in segments for _ in range(n_frames)]
    positions = accumulate(displacements, initial=0.0)
    return [
        make_frame(player_id, start + i, x, **overrides)
        for i, x in enumerate(positions)
    ]


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or tuples for several columns. Nulls sort first."""
    collected = [tuple(row) for row in rows.select(*columns).collect()]
    collected.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in collected] if len(columns) == 1 else collected


def collect_by_key(rows: DataFrame, key: str) -> dict:
    return {row[key]: row for row in rows.collect()}


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def make_feed_line(
    frame_id: object, players: Sequence[object] = (), **overrides: object
) -> str:
    record = {
        "frame_id": frame_id,
        "period_id": 1,
        "timestamp_ms": 40,
        "ball_state": "alive",
        "ball_owning_team_id": "home",
        "ball": {"x": 1.0, "y": 2.0, "z": 0.5},
        "players": list(players),
    }
    return json.dumps(record | overrides)


def make_player_entry(player_id: object, x: object = 1.0, **overrides: object) -> dict:
    return {
        "team_id": "home",
        "player_id": player_id,
        "x": x,
        "y": 3.0,
        "z": 0.0,
    } | overrides


def to_feed_lines(*batches: Iterable[dict]) -> list[str]:
    """Convert one game's tracking rows to JSON feed lines, one per frame."""
    entries: dict[int, list[dict]] = {}
    for row in (row for batch in batches for row in batch):
        entries.setdefault(row["frame_id"], []).append(
            make_player_entry(row["player_id"], row["x"])
        )
    return [
        make_feed_line(frame_id, players)
        for frame_id, players in sorted(entries.items())
    ]


def make_metadata_json(game_id: object, **overrides: object) -> str:
    metadata = {
        "id": game_id,
        "date": "2024-06-01T18:00:00",
        "week": 1,
        "stadium": {"name": "Test Park", "pitches": [{"length": 100.0, "width": 64.0}]},
        "homeTeam": {"id": "home", "name": "Home Town", "shortName": "HOM"},
        "awayTeam": {"id": "away", "name": "Away City", "shortName": "AWY"},
    }
    return json.dumps(metadata | overrides)


def make_roster_json(*player_ids: str) -> str:
    roster = [
        {
            "player_id": player,
            "name": f"Player {player}",
            "team_id": "home",
            "position": "CM",
        }
        for player in player_ids
    ]
    return json.dumps(roster)


def write_landing_file(landing_dir: Path, path: str, content: str | bytes) -> None:
    target = landing_dir / path
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_bytes(content.encode() if isinstance(content, str) else content)


def compress_lines(lines: Iterable[str]) -> bytes:
    return bz2.compress(
        "".join(f"{line}\n" for line in lines).encode(), compresslevel=1
    )


def write_game_files(
    landing_dir: Path, game_id: str, lines: Iterable[str], squad: Sequence[str] = "ab"
) -> None:
    write_landing_file(
        landing_dir, f"tracking_data/{game_id}.jsonl.bz2", compress_lines(lines)
    )
    write_landing_file(
        landing_dir, f"metadata/{game_id}.json", make_metadata_json(game_id)
    )
    write_landing_file(landing_dir, f"rosters/{game_id}.json", make_roster_json(*squad))
