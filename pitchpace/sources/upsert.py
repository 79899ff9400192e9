"""Idempotent upserts that rewrite the affected partitions and are safe to replay after a failure."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from pitchpace.operators.joins import broadcast_if_small
from pitchpace.scratch import materialize
from pitchpace.sources.buckets import BucketedTable
from pitchpace.sources.table import Table


def upsert(
    table: BucketedTable, keys: DataFrame, merge: Callable[[DataFrame], DataFrame]
) -> None:
    """Replace the existing rows matching ``keys`` with the result of applying ``merge`` to them.

    ``merge`` must be idempotent, since it may receive its own previous output after a failure.
    """
    table.recover()
    table.replace_keys(merge(table.read_matching(keys)), keys)


def upsert_rows(
    table: Table,
    incoming_df: DataFrame,
    key_columns: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert ``incoming_df`` on ``key_columns``, using ``deduplicate`` to keep one row per key.

    Only partitions that already contain an incoming key are rewritten. All other rows are appended.
    A replay matches the rows it appended earlier and merges them instead of creating duplicates.

    ``deduplicate`` should leave rows colocated by partition key, as they are written without a shuffle.
    """
    partition_columns = list(table.partition_by)
    if table.recover():
        existing_df = table.read_matching(
            incoming_df.select(*partition_columns).distinct()
        )
        matched_df = existing_df.join(incoming_df, list(key_columns), "left_semi")
        affected_partitions = materialize(
            matched_df.select(*partition_columns).distinct()
        )
        if not affected_partitions.isEmpty():
            updates_df = incoming_df.join(
                broadcast_if_small(affected_partitions), partition_columns, "left_semi"
            )
            merged_df = deduplicate(
                table.read_matching(affected_partitions).unionByName(updates_df)
            )
            table.replace_partitions(merged_df, is_clustered=True)
            incoming_df = incoming_df.join(
                broadcast_if_small(affected_partitions), partition_columns, "left_anti"
            )
    table.write(deduplicate(incoming_df), "append", is_clustered=True)
