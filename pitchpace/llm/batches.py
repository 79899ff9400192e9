"""Arrow utilities for operators that run Python on executors in bounded-size batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pitchpace.llm.texts import END, START
from pitchpace.shipping import ship_package

Batches = Iterable[pa.RecordBatch]
BatchTransform = Callable[[pa.RecordBatch], pa.RecordBatch]

# Intermediate arrays use tens of bytes of memory per input byte in a chunk.
CHUNK_BYTES = 2 << 20

# Above this limit, each task processes multiple groups sequentially.
_MAX_TASKS = 200_000

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Spark includes the row that exceeds the limit, so leave headroom to fit a batch in two chunks.
_SMALL_BATCH_BYTES = 2 * CHUNK_BYTES - (128 << 10)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about 4 MB, unless the session already sets a size.

    A task holds several copies of each batch off-heap, and Spark's default is 64 MB.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _SMALL_BATCH_BYTES)


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def map_text_chunks(rows: DataFrame, step: BatchTransform, schema: str) -> DataFrame:
    """Apply ``step`` to chunks of about ``CHUNK_BYTES`` of ``text``, split on row boundaries."""

    def process_partition(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            yield step(chunk)
            # Python workers are reused across tasks, and Arrow would otherwise retain freed pages.
            pa.default_memory_pool().release_unused()

    return map_batches(rows, process_partition, schema)


def iter_text_chunks(
    batches: Batches, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        yield from (batch[row_slice] for row_slice in slice_by_size(sizes, max_bytes))


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``. Oversized items get their own."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        limit = ends[start] - sizes[start] + max_size
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield slice(start, stop)
        start = stop


def map_groups(
    rows: DataFrame,
    key: str,
    step: Callable[[pa.Table], Batches],
    schema: str,
    n_tasks: int,
) -> DataFrame:
    """Apply ``step`` to each ``key`` group.

    Each group must fit in memory. ``step`` may yield any number of rows.
    """

    def process_partition(batches: Batches) -> Batches:
        for group_batches in group_batches_by_key(batches, key):
            yield from step(pa.Table.from_batches(group_batches))
            pa.default_memory_pool().release_unused()

    return map_batches(
        spread(rows, key, n_tasks).sortWithinPartitions(key), process_partition, schema
    )


def spread(rows: DataFrame, key: str, n_tasks: int) -> DataFrame:
    """Repartition by ``key`` using a data-dependent partition count, not the session default."""
    return rows.repartition(min(n_tasks, _MAX_TASKS), key)


def group_batches_by_key(batches: Batches, key: str) -> Iterator[Batches]:
    """Return an iterator of batches for each key. The input must be sorted by ``key``."""

    def split_by_key() -> Iterator[tuple[object, pa.RecordBatch]]:
        for batch in batches:
            keys = pc.run_end_encode(batch[key])
            bounds = pairwise([0, *keys.run_ends.to_pylist()])
            for value, (start, stop) in zip(
                keys.values.to_pylist(), bounds, strict=True
            ):
                yield value, batch[start:stop]

    return (
        map(itemgetter(1), group)
        for _, group in groupby(split_by_key(), key=itemgetter(0))
    )


def probe_shards(
    build_df: DataFrame,
    probe_df: DataFrame,
    load_shard: Callable[[pa.Table], BatchTransform],
    schema: str,
) -> DataFrame:
    """Join on ``shard``, using ``load_shard`` to turn each shard's build rows into a probe function.

    Only one shard's build side is held in memory at a time. Probe rows are streamed, so their
    number is unbounded. A shard with no build rows is loaded from an empty table.
    """
    combined_df = build_df.withColumn("is_probe", lit(False)).unionByName(
        probe_df.withColumn("is_probe", lit(True)), allowMissingColumns=True
    )

    def process_partition(batches: Batches) -> Batches:
        for _, shard_batches in groupby(
            _split_batches_by_shard(batches), key=itemgetter(0)
        ):
            shard_batches = map(itemgetter(1), shard_batches)
            build_batches = []
            for batch in shard_batches:
                if batch["is_probe"][0].as_py():
                    probe = load_shard(
                        pa.Table.from_batches(build_batches, batch.schema)
                    )
                    yield from map(probe, chain([batch], shard_batches))
                else:
                    build_batches.append(batch)

    sorted_df = combined_df.repartition("shard").sortWithinPartitions(
        "shard", "is_probe"
    )
    return map_batches(sorted_df, process_partition, schema)


def _split_batches_by_shard(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        shards = batch["shard"].to_numpy().astype(np.int64)
        group_keys = 2 * shards + batch["is_probe"].to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(group_keys, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            yield shards[start], batch[start:stop]


def tokenize_texts(
    texts: pa.Array, with_start: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of lowercase tokens, including end markers, and per-text offsets."""
    start, end, space = (
        pa.scalar(part, texts.type) for part in (START * with_start, END, " ")
    )
    marked = pc.binary_join_element_wise(start, pc.ascii_lower(texts), end, space)
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(marked))
    return tokens.flatten(), tokens.offsets.to_numpy().astype(np.int64)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a string or binary array, and the offset of each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``items`` at ``offsets``."""
    byte_offsets = pa.array(offsets.astype(np.int64) * items.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
