"""Read and write the CSV exports used by the dashboard.

Each export is a folder named ``<name>.csv``. It contains one CSV file with a header or, with the
``parts`` layout, several files that each have the header. Quoting follows RFC 4180. An empty field
is null and a quoted empty field is an empty string.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, count, lit

from pitchpace import schemas
from pitchpace.concurrency import run_concurrently
from pitchpace.filesystem import SharedPath
from pitchpace.operators.dimensions import backfill_run_labels, with_position_group
from pitchpace.sources.single_csv import read_split_csv, write_single_csv

# A single file suits spreadsheets and the dashboard. Part files skip the concatenation step.
ExportLayout = Literal["single", "parts"]

PLAYER_SUMMARY = "gold_player_summary"
COMPARISON = "gold_comparison"
RUNS = "gold_runs"
ABSOLUTE_RUN_COUNTS = "absolute_run_counts"
MATCHES = "match_metadata"

EXPORT_SCHEMAS = {
    PLAYER_SUMMARY: schemas.GOLD_PLAYER_SUMMARY,
    COMPARISON: schemas.GOLD_COMPARISON,
    RUNS: schemas.GOLD_RUN,
    ABSOLUTE_RUN_COUNTS: schemas.ABSOLUTE_RUN_COUNT,
    MATCHES: schemas.select_fields(
        schemas.MATCH,
        "game_id",
        "match_date",
        "home_team_name",
        "home_team_short",
        "away_team_name",
        "away_team_short",
        "stadium_name",
        "match_week",
        "competition_name",
    ),
}
_OPTIONAL_EXPORTS = (ABSOLUTE_RUN_COUNTS, MATCHES)
_SORT_COLUMNS = {MATCHES: ("match_date", "game_id")}

# File name prefixes of the data, marker and checksum files that Spark writes.
_SPARK_PREFIXES = ("part-", "_", ".")

_DIALECT = {"header": "true", "escape": '"'}
_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark reads values equal to nullValue as null. The default is the empty string, so use a sentinel
# that never appears in an export.
_READ_OPTIONS = {**_DIALECT, "multiLine": "true", "nullValue": "\0null\0"}


@dataclass(frozen=True)
class LoadedExports:
    """The five exports prepared for the dashboard. Player and run rows include a position group."""

    player_summary: DataFrame
    comparison: DataFrame
    runs: DataFrame
    absolute_run_counts: DataFrame
    matches: DataFrame


def export_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.csv"


def write_exports(
    exports: Mapping[str, DataFrame], folder: str, layout: ExportLayout = "single"
) -> None:
    """Write each DataFrame as a named export, refusing to overwrite anything but a prior export."""
    if layout not in get_args(ExportLayout):
        raise ValueError(f"layout must be 'single' or 'parts', not {layout!r}")
    spark = next(iter(exports.values())).sparkSession
    for path in (export_path(folder, name) for name in exports):
        existing_files = SharedPath(spark, path).child_names()
        if not all(file.startswith(_SPARK_PREFIXES) for file in existing_files):
            raise FileExistsError(
                f"{path} holds something other than an earlier export"
            )

    def write_export(name: str, df: DataFrame) -> None:
        sort_order = [asc_nulls_last(column) for column in _SORT_COLUMNS.get(name, ())]
        output_df = df.orderBy(*sort_order) if sort_order else df.hint("rebalance")
        if layout == "single":
            write_single_csv(output_df, export_path(folder, name), _WRITE_OPTIONS)
        else:
            output_df.write.options(**_WRITE_OPTIONS).mode("overwrite").csv(
                export_path(folder, name)
            )

    run_concurrently(spark, [partial(write_export, *item) for item in exports.items()])


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an export, using declared types for known header columns and strings for the rest.

    A missing match or absolute run count export returns an empty DataFrame. The others must exist.
    """
    declared_schema = EXPORT_SCHEMAS[name]
    path = export_path(folder, name)
    if not SharedPath(spark, path).exists():
        if name in _OPTIONAL_EXPORTS:
            return schemas.empty_table(spark, declared_schema)
        raise FileNotFoundError(f"the export {name} is missing from {folder}")
    header = spark.read.options(**_READ_OPTIONS).csv(path).columns
    types = {field.name: field.dataType for field in declared_schema}
    schema = schemas.make_schema(
        **{column: types.get(column, schemas.STRING) for column in header}
    )
    if (split_df := read_split_csv(spark, path, schema)) is not None:
        return split_df
    reader = spark.read.options(**_READ_OPTIONS, mode="FAILFAST", enforceSchema="false")
    return reader.schema(schema).csv(path)


def load_exports(spark: SparkSession, folder: str) -> LoadedExports:
    """Load an export folder, backfilling missing player labels in the runs from the summary."""
    tables = _read_all_exports(spark, folder)
    return LoadedExports(
        player_summary=with_position_group(tables[PLAYER_SUMMARY]),
        comparison=with_position_group(tables[COMPARISON]),
        runs=with_position_group(
            backfill_run_labels(tables[RUNS], tables[PLAYER_SUMMARY])
        ),
        absolute_run_counts=tables[ABSOLUTE_RUN_COUNTS],
        matches=tables[MATCHES],
    )


def describe_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per export with its record count and the header found in its files."""
    descriptions = [
        df.agg(
            lit(name).alias("export_name"),
            count("*").alias("n_rows"),
            lit(",".join(df.columns)).alias("header_line"),
        )
        for name, df in _read_all_exports(spark, folder).items()
    ]
    return reduce(DataFrame.unionByName, descriptions)


def _read_all_exports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    readers = [partial(read_export, spark, folder, name) for name in EXPORT_SCHEMAS]
    return dict(zip(EXPORT_SCHEMAS, run_concurrently(spark, readers), strict=True))
