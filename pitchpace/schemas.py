"""Explicit schemas for all input and stored tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def make_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``fields``."""
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast the columns of ``df`` to match ``schema``."""
    require_columns(df, *schema.names)
    return df.select(*schema.names).to(schema)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the columns of ``schema``."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def require_columns(df: DataFrame, *names: str) -> None:
    """Fail fast with a ``ValueError`` if ``df`` is missing any of the named columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"missing required columns {missing}; found {df.columns}")


# Inputs and bronze layer.

POSITION_ROW = make_schema(
    game_id=STRING,
    frame_id=LONG,
    player_id=STRING,
    period_id=INT,
    timestamp_ms=LONG,
    ball_state=STRING,
    ball_owning_team_id=STRING,
    team_id=STRING,
    x=FLOAT,
    y=FLOAT,
    z=FLOAT,
)
TRACKING = make_schema(POSITION_ROW, ingested_at=TIMESTAMP)
ROSTER = make_schema(
    game_id=STRING,
    player_id=STRING,
    player_name=STRING,
    team_id=STRING,
    jersey_number=INT,
    position_code=STRING,
    is_starter=BOOLEAN,
)
MATCH = make_schema(
    game_id=STRING,
    match_date=STRING,
    season=STRING,
    competition_id=STRING,
    competition_name=STRING,
    stadium_name=STRING,
    home_team_id=STRING,
    home_team_name=STRING,
    home_team_short=STRING,
    away_team_id=STRING,
    away_team_name=STRING,
    away_team_short=STRING,
    pitch_length=DOUBLE,
    pitch_width=DOUBLE,
    fps=DOUBLE,
    match_week=INT,
)
PERIOD = make_schema(
    game_id=STRING,
    period_id=INT,
    start_frame_id=LONG,
    end_frame_id=LONG,
    start_ms=LONG,
    end_ms=LONG,
    tracked_frames=LONG,
)
LANDING_FILE = make_schema(file_path=STRING, modified_at=TIMESTAMP, file_text=STRING)
LEDGER_ENTRY = make_schema(
    file_path=STRING, modified_at=TIMESTAMP, size=LONG, described_game=STRING
)
FEED_LINE = make_schema(file_path=STRING, line_no=LONG, line_text=STRING)
PERIOD_DIRECTION = make_schema(
    game_id=STRING, period_id=INT, home_attacks_right=BOOLEAN
)
PROVIDER_MATCH = make_schema(
    match_id=LONG,
    home_team_id=LONG,
    away_team_id=LONG,
    pitch_length=DOUBLE,
    pitch_width=DOUBLE,
    home_left_periods=ArrayType(INT),
)
PROVIDER_LINEUP = make_schema(match_id=LONG, side=STRING, shirt=INT, player_id=LONG)
PROVIDER_LINE = make_schema(match_id=LONG, line_no=LONG, line_text=STRING)
INGEST_STATUS = make_schema(
    game_id=STRING,
    status=STRING,
    good_lines=LONG,
    bad_lines=LONG,
    n_rows=LONG,
    error_text=STRING,
)
REJECTED_FILE = make_schema(file_path=STRING, error_text=STRING)
UNLISTED_SHIRT = make_schema(game_id=STRING, side=STRING, shirt=INT, n_entries=LONG)
REPORT_SETTING = make_schema(
    filter_id=LONG,
    threshold_pct=DOUBLE,
    teams=ArrayType(STRING),
    positions=ArrayType(STRING),
    min_games=INT,
    game_id=STRING,
)

# Silver layer.

TOP_SPEED = make_schema(
    player_id=STRING,
    vmax_kmh=FLOAT,
    frame_count=LONG,
    low_confidence=BOOLEAN,
    speed_threshold_kmh=DOUBLE,
)
SILVER = make_schema(
    POSITION_ROW,
    speed_kmh=FLOAT,
    vmax_kmh=FLOAT,
    speed_threshold_kmh=DOUBLE,
    low_confidence=BOOLEAN,
    is_high_speed=BOOLEAN,
)
APPEARANCE = make_schema(player_id=STRING, game_id=STRING)
SPEED_SUMMARY = make_schema(APPEARANCE, frames_by_bin=MapType(INT, LONG))
REPAIRED_FRAME = make_schema(
    select_fields(POSITION_ROW, "game_id", "frame_id", "player_id", "period_id"),
    x=DOUBLE,
    y=DOUBLE,
    status=STRING,
    speed_kmh=FLOAT,
)

# Gold layer.

RUN = make_schema(
    player_id=STRING,
    game_id=STRING,
    period_id=INT,
    run_id=LONG,
    start_frame_id=LONG,
    end_frame_id=LONG,
    duration_sec=DOUBLE,
    peak_speed_kmh=FLOAT,
    mean_speed_kmh=DOUBLE,
    vmax_kmh=FLOAT,
    pct_of_vmax=DOUBLE,
    distance_m=DOUBLE,
    start_x=FLOAT,
    start_y=FLOAT,
    end_x=FLOAT,
    end_y=FLOAT,
)
PLAYER_LABELS = make_schema(
    player_name=STRING, team_name=STRING, team_short=STRING, position_code=STRING
)
MATCH_LABELS = select_fields(
    MATCH,
    "match_date",
    "home_team_name",
    "away_team_name",
    "competition_name",
    "stadium_name",
    "match_week",
)
GOLD_RUN = make_schema(RUN, PLAYER_LABELS, MATCH_LABELS)
GOLD_COMPARISON = make_schema(
    make_schema(player_id=STRING),
    PLAYER_LABELS,
    jersey_number=INT,
    vmax_kmh=DOUBLE,
    threshold_kmh=DOUBLE,
    n_games=LONG,
    runs_absolute=LONG,
    runs_relative=LONG,
    run_delta=LONG,
    pct_change=DOUBLE,
    category=STRING,
    runs_per_game_absolute=DOUBLE,
    runs_per_game_relative=DOUBLE,
)
GOLD_PLAYER_SUMMARY = make_schema(
    make_schema(player_id=STRING),
    PLAYER_LABELS,
    jersey_number=INT,
    is_starter=BOOLEAN,
    vmax_kmh=DOUBLE,
    threshold_kmh=DOUBLE,
    low_confidence=BOOLEAN,
    games_appeared=LONG,
    total_runs=LONG,
    runs_per_game=DOUBLE,
    total_distance_m=DOUBLE,
    distance_per_game_m=DOUBLE,
    mean_duration_sec=DOUBLE,
    mean_pct_of_vmax_pct=DOUBLE,
    tournament_peak_speed_kmh=DOUBLE,
    mean_peak_speed_kmh=DOUBLE,
)
ABSOLUTE_RUN_COUNT = make_schema(
    player_id=STRING, runs_absolute=LONG, n_games_absolute=LONG
)
