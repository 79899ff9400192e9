"""Feed format for providers that track shirt numbers, not player IDs, in normalized coordinates.

Each line has ``home`` and ``away`` lists of shirt positions (u, v), given as fractions of the pitch
from the top left corner. Teams change ends between periods. A match table provides the teams, the
pitch dimensions and the periods in which the home team attacks the left goal. A line-up table maps
shirt numbers to players.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    map_from_entries,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from pitchpace.config import BALL
from pitchpace.functions.numbers import finite_or_null
from pitchpace.functions.sql import let
from pitchpace.operators.frames import orient_frames
from pitchpace.operators.joins import join_dimension
from pitchpace.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, make_schema
from pitchpace.sources import feed
from pitchpace.sources.provider import Coordinates, Provider, to_pitch_metres

_SIDES = ("home", "away")
_SHIRT_ARRAY_TYPE = ArrayType(make_schema(shirt=INT, u=DOUBLE, v=DOUBLE))
_ENTRIES_SQL_TEMPLATE = "nvl(transform({0}, p -> struct('{0}', '{0}:' || p.shirt, p.u, p.v, null)), array())"

SHIRT_FEED = Provider(
    make_schema(
        frame=LONG,
        period=INT,
        clock=DOUBLE,
        in_play=BOOLEAN,
        possession=STRING,
        ball=make_schema(u=DOUBLE, v=DOUBLE, h=DOUBLE),
        home=_SHIRT_ARRAY_TYPE,
        away=_SHIRT_ARRAY_TYPE,
    ),
    fields={
        "frame_id": "frame",
        "period_id": "period",
        "timestamp_ms": "round(clock * 1000)",
        "ball_state": "CASE in_play WHEN true THEN 'alive' WHEN false THEN 'dead' END",
        "ball_owning_team_id": "possession",
        "players": " || ".join(map(_ENTRIES_SQL_TEMPLATE.format, _SIDES)),
    },
    coordinates=Coordinates(
        metres_per_unit=None, origin_at_corner=True, y_points_down=True
    ),
)


def parse_shirt_lines(lines: DataFrame) -> DataFrame:
    """Parse lines with ``feed.parse_game_lines``, using ``match_id`` as game ID and file path."""
    game_lines = lines.select(
        _game_id_column(), _game_id_column().alias("file_path"), "line_no", "line_text"
    )
    return feed.parse_game_lines(game_lines, SHIRT_FEED)


def describe_matches(matches: DataFrame, lineups: DataFrame) -> DataFrame:
    """Return one row per game, with a ``wearers`` map from side and shirt number to player ID."""
    entry = struct(concat_ws(":", "side", "shirt"), col("player_id").cast("string"))
    valid_lineups = lineups.filter(
        col("side").isin(*_SIDES) & col("player_id").isNotNull()
    )
    shirt_to_player = map_from_entries(collect_set(entry)).alias("wearers")
    games = matches.select(_game_id_column(), "*").dropDuplicates(["game_id"])
    return games.join(
        valid_lineups.groupBy(_game_id_column()).agg(shirt_to_player), "game_id", "left"
    )


def get_match_validation_rules() -> list[tuple[Column, str, str]]:
    """Return rejection rules for games, based on line counts and ``describe_matches`` columns."""
    dimension_checks = [
        finite_or_null(col(name)) > 0 for name in ("pitch_length", "pitch_width")
    ]
    has_valid_pitch = coalesce(dimension_checks[0] & dimension_checks[1], lit(False))
    return [
        (col("match_id").isNull(), "missing_metadata", "no row in the match table"),
        (
            ~has_valid_pitch,
            "bad_metadata",
            "the pitch's length or width is not a positive number",
        ),
        (
            col("bad_lines") > 0,
            "bad_tracking",
            "the tracking has lines that are not frames",
        ),
        (col("good_lines") == 0, "empty_tracking", "the tracking has no frames"),
    ]


def explode_shirt_positions(frames: DataFrame, games: DataFrame) -> DataFrame:
    """Explode frames to long format, in metres, with the home team attacking +x.

    ``games`` comes from ``describe_matches``. Shirts with no matching player are dropped. If a
    player has several entries in a frame, the last is kept, with away entries ordered after home.
    """
    enriched_frames = join_dimension(frames, games, ["game_id"], "inner")
    ball = F.filter("positions", lambda entry: entry["player_id"] == BALL)
    resolved_columns = {
        "positions": concat(
            let(
                transform(_filter_player_entries(), _resolve_entry_ids),
                feed.last_entries,
            ),
            ball,
        ),
        "ball_owning_team_id": _resolve_team_id(col("ball_owning_team_id")),
    }
    positions = feed.position_rows(enriched_frames.withColumns(resolved_columns))
    home_left_periods = games.select(
        "game_id",
        explode("home_left_periods").alias("period_id"),
        lit(False).alias("home_attacks_right"),
    )
    return orient_frames(
        to_pitch_metres(positions, games, SHIRT_FEED.coordinates), home_left_periods
    )


def unlisted_shirts(frames: DataFrame, games: DataFrame) -> DataFrame:
    """Count entries with no line-up match as ``n_entries``, per game, ``side`` and ``shirt``."""
    unmatched_entries = F.filter(
        _filter_player_entries(),
        lambda entry: col("wearers")[entry["player_id"]].isNull(),
    )
    shirt = substring_index("player_id", ":", -1).cast("int").alias("shirt")
    return (
        join_dimension(frames, games, ["game_id"], "inner")
        .select("game_id", inline(unmatched_entries))
        .groupBy("game_id", col("team_id").alias("side"), shirt)
        .agg(count("*").alias("n_entries"))
    )


def _filter_player_entries() -> Column:
    return F.filter("positions", lambda entry: entry["player_id"] != BALL)


def _resolve_entry_ids(entry: Column) -> Column:
    player_id = col("wearers")[entry["player_id"]]
    return entry.withField("team_id", _resolve_team_id(entry["team_id"])).withField(
        "player_id", player_id
    )


def _resolve_team_id(side: Column) -> Column:
    team_ids = [when(side == name, col(f"{name}_team_id")) for name in _SIDES]
    return coalesce(*team_ids).cast("string")


def _game_id_column() -> Column:
    return col("match_id").cast("string").alias("game_id")
