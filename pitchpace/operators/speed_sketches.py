"""Approximate a high speed percentile in one pass by tree aggregation of quantile sketches.

A *sketch* samples a group's speeds on a fixed quantile grid, in descending order. The grid is dense
near the target percentile and increasingly sparse below it, so a few hundred points suffice. Each
sample represents all speeds down to the next one, which is the only error a merge introduces.

No task merges more than ``FAN_IN`` sketches per player, regardless of the input partition count.
The result is an observed speed with a rank error of at most 1 in 10,000.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    last,
    lit,
    percentile_approx,
    size,
    sort_array,
    spark_partition_id,
    transform,
    zip_with,
)

from pitchpace.scratch import materialize

FAN_IN = 256

# Leaf sketches use percentile_approx, whose relative rank error is about 1 / LEAF_ACCURACY.
# The remaining error budget, less a safety margin, is split across the merges.
LEAF_ACCURACY = 25_000
_MERGE_ERROR = 4e-5

# Spark's partition IDs within a stage fit in this many bits, which bounds the tree height.
_PARTITION_BITS = 24


def approximate_speeds(
    speeds: DataFrame, keys: Sequence[str], quantile: Fraction
) -> DataFrame:
    """Estimate ``quantile`` per group of non-null speeds, along with the exact ``frame_count``."""
    quantiles, target_index = _build_quantile_grid(quantile)
    grid = expr(f"array({', '.join(f'{q!r}D' for q in quantiles)})")
    leaves = speeds.withColumn("node", floor(spark_partition_id() / FAN_IN))
    sketches = materialize(
        leaves.groupBy(*keys, "node").agg(
            count("*").alias("frame_count"),
            percentile_approx("speed_kmh", grid, LEAF_ACCURACY).alias("rungs"),
        )
    )
    max_node_id = sketches.agg(F.max("node")).first()[0]
    while max_node_id:
        sketches = merge_sketches(sketches, keys, grid)
        max_node_id = max_node_id // FAN_IN
    return sketches.select(
        *keys, "frame_count", col("rungs")[target_index].alias("speed_kmh")
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str], grid: Column) -> DataFrame:
    """Merge one tree level: sort the samples of sibling nodes and resample on the quantile grid."""
    parent_window = Window.partitionBy(*keys, "node")
    sketches = sketches.withColumn("node", floor(col("node") / FAN_IN))
    sketches = materialize(
        sketches.withColumn("total", F.sum("frame_count").over(parent_window))
    )
    has_no_siblings = col("total") == col("frame_count")
    siblings_df = sketches.filter(~has_no_siblings)
    group_keys = [*keys, "node", "total"]

    def get_rank_offsets(count_column: str) -> Column:
        """Return the number of speeds ranked above each grid point, out of ``count_column``."""
        n = col(count_column)
        return transform(grid, lambda q: n - greatest(ceil(n * q), lit(1)))

    def build_cumulative_window(*order: Column) -> WindowSpec:
        return parent_window.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    offsets = get_rank_offsets("frame_count")
    next_offsets = concat(F.slice(offsets, 2, size(grid)), array("frame_count"))
    weights = zip_with(next_offsets, offsets, lambda end, start: end - start)
    weighted_samples = arrays_zip(
        col("rungs").alias("speed_kmh"), weights.alias("weight")
    )
    samples_df = (
        siblings_df.select(*group_keys, inline(weighted_samples))
        .filter(col("weight") > 0)
        .withColumn(
            "place",
            F.sum("weight").over(build_cumulative_window(desc("speed_kmh")))
            - col("weight"),
        )
    )
    target_ranks_df = (
        siblings_df.select(*group_keys)
        .distinct()
        .withColumn("place", explode(get_rank_offsets("total")))
    )
    forward_filled_speed = last("speed_kmh", True).over(
        build_cumulative_window(col("place"), asc_nulls_last("weight"))
    )
    merged_df = (
        samples_df.unionByName(target_ranks_df, allowMissingColumns=True)
        .withColumn("speed_kmh", forward_filled_speed)
        .filter(col("weight").isNull())
        .groupBy(*keys, "node", col("total").alias("frame_count"))
        .agg(sort_array(collect_list("speed_kmh"), asc=False).alias("rungs"))
    )
    return merged_df.unionByName(sketches.filter(has_no_siblings).drop("total"))


def _build_quantile_grid(quantile: Fraction) -> tuple[list[float], int]:
    """Return quantiles descending from 1 to 0, and the index of ``quantile`` among them.

    Each step is a fixed fraction of the sum of ``tail`` and the proportion of faster speeds. Across
    the sketches in a merge, the steps at the target speed thus total twice that fraction of ``tail``.
    """
    n_merges = math.ceil(_PARTITION_BITS / math.log2(FAN_IN)) - 1
    min_step = _MERGE_ERROR / (2 * n_merges)
    tail = max(float(1 - quantile), min_step)
    steps_per_doubling = math.ceil(1 / math.log2(1 + min_step / tail))
    n_steps = math.ceil(steps_per_doubling * math.log2(1 + 1 / tail))
    quantiles = [
        max(1 - tail * (2 ** (i / steps_per_doubling) - 1), 0.0)
        for i in range(n_steps + 1)
    ]
    quantiles = sorted({*quantiles, float(quantile)}, reverse=True)
    return quantiles, quantiles.index(float(quantile))
