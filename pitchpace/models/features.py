"""Feature preparation shared by the models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_pop, struct


def standardise(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Scale each feature to mean 0 and population standard deviation 1. Constant features become 0.

    Computing the statistics scans ``df`` once, so cache or materialize it. Nulls are preserved.
    """

    def compute_stats(name: str) -> Column:
        varies = (F.min(name) < F.max(name)).alias("varies")
        return struct(varies, avg(name).alias("mean"), stddev_pop(name).alias("spread"))

    def scale_feature(name: str, stats: Row) -> Column:
        return (
            (col(name) - stats.mean) / stats.spread if stats.varies else col(name) * 0.0
        )

    feature_stats = df.agg(
        *[compute_stats(name).alias(name) for name in features]
    ).first()
    return df.withColumns(
        {name: scale_feature(name, feature_stats[name]) for name in features}
    )
