"""Hash-bucketed storage for tables with a few rows per player or game.

Reading or replacing rows by key touches only the matching buckets. The bucket count scales with
the table size, so the cost of these operations does not grow with the table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from pitchpace.filesystem import SharedPath
from pitchpace.operators.joins import filter_by_keys
from pitchpace.schemas import INT, conform_to_schema, make_schema
from pitchpace.sources.commits import StagedWrite, Version, write_atomically
from pitchpace.sources.table import Table, WriteMode

BUCKET = "bucket"

# Target bucket size. The table is rebucketed once its buckets exceed twice this size.
BUCKET_BYTES = 2 << 20

_COUNT_FILE = "_BUCKETS"
_SAMPLED_BUCKETS = 5


@dataclass(frozen=True, kw_only=True)
class BucketedTable(Table):
    """A table hashed by ``key`` into at least ``min_buckets`` buckets.

    Each version records its bucket count.
    """

    key: str
    min_buckets: int = 1

    def __post_init__(self) -> None:
        if self.min_buckets < 1:
            raise ValueError("a table needs at least one bucket")
        super().__post_init__()

    def n_buckets(self) -> int:
        """Return the bucket count, or 0 if the table does not exist or is not bucketed."""
        version = self.current()
        count_file = version and version.file(_COUNT_FILE)
        return int(count_file.read_text()) if count_file and count_file.exists() else 0

    def read(self, game_id: str | None = None) -> DataFrame:
        if game_id is None or self.key != "game_id" or not self.exists():
            return super().read(game_id)
        return self.read_matching(
            self.spark.range(1).select(lit(game_id).alias("game_id"))
        )

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Read the rows matching the distinct ``keys``, scanning only their buckets."""
        n_buckets = self.n_buckets()
        if not n_buckets or self.key not in keys.columns:
            return super().read_matching(keys)
        bucket_rows = self.partitioned.read_matching(self._buckets_of(keys, n_buckets))
        return filter_by_keys(bucket_rows, keys).select(*self.schema.names)

    def write(
        self, rows: DataFrame, mode: WriteMode = "overwrite", is_clustered: bool = False
    ) -> None:
        if mode != "append" or not self.exists():
            super().write(rows, mode)
        elif n_buckets := self.n_buckets():
            self.partitioned.write(
                rows.withColumn(BUCKET, self._bucket(n_buckets)), mode
            )
        else:
            super().write(self.read().unionByName(conform_to_schema(rows, self.schema)))

    def stage(self, rows: DataFrame, is_clustered: bool = False) -> Version:
        """Stage ``rows`` as a new version, rebucketing if needed.

        The size is only known after writing, so a table that outgrows its buckets is written twice.
        """
        n_buckets = max(self.min_buckets, self.n_buckets())
        initial_version = self._stage_in(rows, n_buckets)
        target_buckets = self._wanted_buckets(initial_version, n_buckets)
        if target_buckets == n_buckets:
            return initial_version
        version = self._stage_in(self._scan(initial_version.path), target_buckets)
        SharedPath(self.spark, initial_version.path).remove_own()
        return version

    def replace_keys(self, rows: DataFrame, keys: DataFrame) -> None:
        """Replace all stored rows matching ``keys`` with ``rows``, whose keys must be in ``keys``.

        Only the affected buckets are rewritten, unless the table needs rebucketing. That happens
        once its size has doubled, so the amortized cost per new row is constant.
        """
        write_atomically(self.spark, [partial(self.stage_keys, rows, keys)])

    def stage_keys(self, rows: DataFrame, keys: DataFrame) -> StagedWrite:
        """Stage a ``replace_keys`` write without committing it."""
        version = self.recover()
        n_buckets = self.n_buckets()

        def replace_rows(existing: DataFrame) -> DataFrame:
            retained = filter_by_keys(existing, keys.select(self.key), "left_anti")
            return retained.select(*self.schema.names).unionByName(
                conform_to_schema(rows, self.schema)
            )

        if not n_buckets or self._wanted_buckets(version, n_buckets) > n_buckets:
            return self.stage(replace_rows(self.read_or_empty()))
        affected_buckets = self._buckets_of(keys, n_buckets)
        merged = replace_rows(self.partitioned.read_matching(affected_buckets))
        bucketed = merged.withColumn(BUCKET, self._bucket(n_buckets))
        return self.partitioned.stage_partitions(bucketed, affected_buckets)

    @property
    def partitioned(self) -> Table:
        """A view of the same files that exposes the bucket as a partition column."""
        schema = make_schema(self.schema, **{BUCKET: INT})
        return Table(self.spark, self.path, schema, (BUCKET,), self.file_format)

    def _bucket(self, n_buckets: int) -> Column:
        key = col(self.key).cast(self.schema[self.key].dataType)
        return pmod(xxhash64(key), lit(n_buckets)).cast(INT)

    def _buckets_of(self, keys: DataFrame, n_buckets: int) -> DataFrame:
        return keys.select(self._bucket(n_buckets).alias(BUCKET)).distinct()

    def _stage_in(self, rows: DataFrame, n_buckets: int) -> Version:
        version = self.partitioned.stage(
            rows.withColumn(BUCKET, self._bucket(n_buckets))
        )
        version.file(_COUNT_FILE).write_text(str(n_buckets))
        return version

    def _wanted_buckets(self, version: Version, n_buckets: int) -> int:
        """Estimate the target bucket count from the median size of a sample of buckets.

        Hashing keeps bucket sizes similar, except for skew from hot keys, which the median ignores.
        """
        sampled = range(min(n_buckets, _SAMPLED_BUCKETS))
        load_factor = (
            median(version.file(f"{BUCKET}={i}").size() for i in sampled) / BUCKET_BYTES
        )
        return max(
            self.min_buckets,
            math.ceil(n_buckets * load_factor) if load_factor > 2 else n_buckets,
        )
