"""Helpers for table storage tests: build small synthetic DataFrames and inspect data files."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error

from pitchpace import schemas
from tests.builders import table, values


def appearances(spark: SparkSession, *pairs: tuple[str, str | None]) -> DataFrame:
    return table(
        spark, schemas.APPEARANCE, ({"game_id": g, "player_id": p} for g, p in pairs)
    )


def collect_game_player_ids(rows: DataFrame) -> list[tuple]:
    return values(rows, "game_id", "player_id")


def failing(rows: DataFrame) -> DataFrame:
    return rows.repartition(1).withColumn(
        "player_id", raise_error("stopped").cast("string")
    )


def get_local_input_files(rows: DataFrame) -> set[Path]:
    return {Path(unquote(urlsplit(uri).path)) for uri in rows.inputFiles()}


def count_shuffled_records(rows: DataFrame) -> int:
    """Collect ``rows`` and return the number of records written by its last shuffle."""
    rows.collect()
    node = rows._jdf.queryExecution().executedPlan().executedPlan()
    while node.nodeName() != "Exchange":
        node = (
            node.plan()
            if node.nodeName().endswith("QueryStage")
            else node.children().head()
        )
    return node.metrics().apply("shuffleRecordsWritten").value()
