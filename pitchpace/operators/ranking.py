"""Rank rows without moving the whole dataset into a single partition.

The sort order must be total within a group, so callers append the row's key as a tiebreaker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from pitchpace.scratch import materialize

RANK_COLUMN = "list_rank"

Order = Sequence[Column | str]


def top_n(df: DataFrame, order: Order, n: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``n`` rows, overall or per group, with a 1-based ``list_rank``.

    In both cases Spark keeps only each partition's top ``n`` candidates before the shuffle.
    """
    if not by:
        top_df = df.orderBy(*order).limit(n).coalesce(1).sortWithinPartitions(*order)
        return top_df.withColumn(RANK_COLUMN, monotonically_increasing_id() + 1)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    ranked_df = df.withColumn(RANK_COLUMN, row_number).filter(col(RANK_COLUMN) <= n)
    return ranked_df.withColumn(RANK_COLUMN, col(RANK_COLUMN).cast("long"))


def with_list_rank(df: DataFrame, order: Order, by: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based ``list_rank`` to all rows, overall or within groups with non-null keys.

    After a distributed sort, a row's rank is its position in its partition plus its group's row
    count in preceding partitions, so the only window runs over per-partition counts.
    """
    id_columns = {"slice": spark_partition_id(), "place": monotonically_increasing_id()}
    sorted_df = materialize(df.orderBy(*by, *order).withColumns(id_columns))
    preceding_rows = F.sum("n_rows").over(
        Window.partitionBy(*by).orderBy("slice")
    ) - col("n_rows")
    offsets_df = (
        sorted_df.groupBy(*by, "slice")
        .agg(count("*").alias("n_rows"), F.min("place").alias("first_place"))
        .select(*by, "slice", (preceding_rows + 1 - col("first_place")).alias("shift"))
    )
    rank = col("place") + col("shift")
    return sorted_df.join(offsets_df, [*by, "slice"]).select(
        *df.columns, rank.alias(RANK_COLUMN)
    )
