"""Input table readers and common setup steps for queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pitchpace import schemas
from pitchpace.config import TOURNAMENT
from pitchpace.plans.analysis import measure
from pitchpace.plans.gold import DerivedGold
from pitchpace.reports.dashboard import Dashboard
from pitchpace.scratch import new_shared_folder
from pitchpace.session import prepared
from pitchpace.sources.archive import unpack_delivery
from pitchpace.sources.footers import with_footer_size_bounds
from pitchpace.sources.landing import LandingBatch
from pitchpace.sources.warehouse import Warehouse
from pitchpace.streaming.job import read_parquet_stream

INPUT_SCHEMAS = {
    "tracking_frames": schemas.TRACKING,
    "rosters": schemas.ROSTER,
    "match_metadata": schemas.MATCH,
    "landing_files": schemas.LANDING_FILE,
    "feed_lines": schemas.FEED_LINE,
    "period_directions": schemas.PERIOD_DIRECTION,
    "report_filters": schemas.REPORT_SETTING,
    "provider_matches": schemas.PROVIDER_MATCH,
    "provider_lineups": schemas.PROVIDER_LINEUP,
    "provider_lines": schemas.PROVIDER_LINE,
}


@dataclass(frozen=True)
class Inputs:
    """Reader for the input tables at ``<folder>/<name>.parquet``, each a file or a directory."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        prepared(self.spark)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def lines(self, name: str) -> DataFrame:
        """Read a table of JSON lines, repartitioning if it has too few files to parse on all cores."""
        df = self.table(name)
        parallelism = self.spark.sparkContext.defaultParallelism
        has_enough_splits = (
            df.rdd.getNumPartitions() > parallelism
            or len(df.inputFiles()) >= parallelism
        )
        return df if has_enough_splits else df.repartition(parallelism, "line_no")

    def stream(self, name: str) -> DataFrame:
        # The braces make the path a glob, which, unlike a plain path, can point to a single file.
        return read_parquet_stream(
            self.spark, f"{self.folder}/{{{name}.parquet}}", INPUT_SCHEMAS[name]
        )

    @property
    def frames(self) -> DataFrame:
        name = "tracking_frames"
        return with_footer_size_bounds(
            self.table(name), f"{self.folder}/{name}.parquet"
        )

    @property
    def rosters(self) -> DataFrame:
        return self.table("rosters")

    @property
    def matches(self) -> DataFrame:
        return self.table("match_metadata")

    @property
    def directions(self) -> DataFrame:
        return self.table("period_directions")

    @property
    def delivery(self) -> LandingBatch:
        """The batch of files pending ingestion, in archived form."""
        return LandingBatch(self.table("landing_files"), self.lines("feed_lines"))

    def landing_folder(self, with_tracking: bool = True) -> str:
        """Unpack the archived batch into a new landing folder and return its path.

        Pass ``with_tracking=False`` to leave tracking files empty for jobs that never read them.
        """
        folder = new_shared_folder(self.spark, "landing")
        lines = self.table("feed_lines") if with_tracking else None
        unpack_delivery(self.table("landing_files"), lines, folder)
        return folder

    def new_warehouse(self) -> Warehouse:
        return Warehouse(self.spark, new_shared_folder(self.spark, "warehouse"))

    @contextmanager
    def gold(self) -> Iterator[DerivedGold]:
        """Derive gold directly from frames, caching silver on the executors instead of writing it."""
        with measure(self.frames, TOURNAMENT) as measurements:
            yield DerivedGold(
                measurements.tagged, measurements.top_speeds, self.rosters, self.matches
            )

    @contextmanager
    def dashboard(self) -> Iterator[Dashboard]:
        """Yield a dashboard covering all saved filter settings."""
        with self.gold() as gold:
            yield Dashboard(gold, self.table("report_filters"))
