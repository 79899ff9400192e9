"""Build each document's set of word shingles, ordered by global frequency (rarest first).

Documents are hash-partitioned into batches of a few megabytes. Each batch pre-aggregates its
shingle counts and shuffles them, packed, by hash range, so even a shingle that occurs in every
document is sent only once per batch. Each range sums the counts and returns the frequencies.

Counts are keyed by a short slot number instead of the full hash. Slot collisions overestimate a
shingle's frequency equally for all documents, so the order stays globally consistent, and a
shingle whose slot count is 1 is guaranteed to be unique to its document. Duplicate texts are
distributed across batches by id. Rows with the same id and text land in the same batch, so when
they would cause skew they are collapsed into a single row with a count.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pitchpace.llm.batches import lengths_to_offsets, spread
from pitchpace.llm.texts import doc_id, text_or_empty
from pitchpace.operators.joins import broadcast_if_small
from pitchpace.scratch import saved
from pitchpace.shipping import ship_package

BATCH_BYTES = 8 << 20

# A token is a positive long: floor(log2(frequency)) in the high bits, then the shingle hash.
HASH_BITS = 57
HASH_MASK = (1 << HASH_BITS) - 1

# Each hash range receives about two batches' worth of shingles, which fill about 1% of its slots.
_BATCHES_PER_RANGE = 2
_SLOT_BITS = 28

_MAX_COUNT = 2**32 - 1
_REPEATS_PER_RUN = 10_000

# Fibonacci hashing constant: 2^64 divided by the golden ratio, an odd number that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_COUNT_SCHEMA = pa.schema(
    {
        "range": pa.int64(),
        "batch": pa.int64(),
        "slots": pa.binary(),
        "counts": pa.binary(),
    }
)
_RESPONSE_SCHEMA = pa.schema(
    {"batch": pa.int64(), "range": pa.int64(), "magnitudes": pa.binary()}
)
_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "tokens": pa.list_(pa.int64()),
        "n_rows": pa.int64(),
    }
)


def build_ordered_sets(
    docs: DataFrame,
    shingle_words: int,
    min_shared: Fraction,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, the shingle set's ``digest`` and ``tokens`` for each row.

    ``tokens`` holds the shingles that may also occur in other rows, in ascending order. Both
    ``tokens`` and ``digest`` are null if the set is empty or those shingles make up less than
    ``min_shared`` of it. Among rows with the same digest, at least one has ``tokens`` populated;
    it may be null for the rest.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(doc_id(), text_or_empty().cast("binary").alias("text"))
    size_bytes = F.sum(octet_length("text") + 64)
    is_skewed = (F.count("*") > 1) & (size_bytes > batch_bytes)
    id_stats = texts.groupBy("doc_id").agg(
        size_bytes.alias("load"), is_skewed.alias("crowds")
    )
    n_bytes, has_skew = id_stats.agg(
        zeroifnull(F.sum("load")), bool_or("crowds")
    ).first()
    texts = texts.withColumn("n_rows", lit(1).cast("long"))
    if has_skew:
        texts = _collapse_duplicates(texts, id_stats.where("crowds"))
    n_batches = n_bytes // batch_bytes + 1
    ordering = _ShingleOrdering(
        shingle_words, min_shared, n_ranges=n_batches // _BATCHES_PER_RANGE + 1
    )

    batch_id = pmod(xxhash64("doc_id", "text"), lit(n_batches))
    batches = spread(texts.withColumn("batch", batch_id), "batch", n_batches).groupBy(
        "batch"
    )
    counts = batches.applyInArrow(
        lambda rows: ordering.count(rows), from_arrow_schema(_COUNT_SCHEMA)
    )
    ranges = spread(counts, "range", n_batches).groupBy("range")
    responses = ranges.applyInArrow(
        _aggregate_slot_counts, from_arrow_schema(_RESPONSE_SCHEMA)
    )
    sets = batches.cogroup(
        spread(responses, "batch", n_batches).groupBy("batch")
    ).applyInArrow(
        lambda rows, batch_responses: ordering.order(rows, batch_responses),
        from_arrow_schema(_SET_SCHEMA),
    )
    return (_restore_duplicates(saved(sets)) if has_skew else sets).drop("n_rows")


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return a text's sorted, distinct shingle hashes.

    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    width = min(shingle_words, len(word_hashes))
    hashes = word_hashes[: len(word_hashes) - width + 1]
    for offset in range(1, width):
        hashes = (hashes ^ (hashes >> 29)) * _HASH_MULTIPLIER + word_hashes[
            offset : offset + len(hashes)
        ]
    hashes = np.sort((hashes >> (64 - HASH_BITS)).view(np.int64))
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))


def _collapse_duplicates(texts: DataFrame, skewed_ids: DataFrame) -> DataFrame:
    ids = broadcast_if_small(
        saved(skewed_ids.select(col("doc_id").alias("crowded_id")))
    )
    join_condition = col("doc_id").eqNullSafe(col("crowded_id"))
    collapsed = (
        texts.join(ids, join_condition, "left_semi").groupBy("doc_id", "text").count()
    )
    return texts.join(ids, join_condition, "left_anti").union(saved(collapsed))


def _restore_duplicates(sets: DataFrame) -> DataFrame:
    """Add back the collapsed duplicate rows with null tokens, generating them in parallel runs."""
    run_starts = explode(sequence(lit(2), "n_rows", lit(_REPEATS_PER_RUN))).alias(
        "first"
    )
    runs = sets.where(col("n_rows") > 1).drop("tokens").select("*", run_starts)
    run_end = least(col("first") + (_REPEATS_PER_RUN - 1), "n_rows")
    row_numbers = explode(sequence("first", run_end))
    duplicates = (
        runs.repartition("doc_id", "first")
        .withColumn("first", row_numbers)
        .drop("first")
    )
    return sets.unionByName(duplicates, allowMissingColumns=True)


@dataclass(frozen=True)
class _ShingleOrdering:
    """The count and order passes over a batch. Both sort its slots, so responses need no keys."""

    shingle_words: int
    min_shared: Fraction
    n_ranges: int

    def count(self, rows: pa.Table) -> pa.Table:
        sets = self._sets(rows)
        n_duplicates = rows["n_rows"].to_numpy() - 1
        slots, counts = np.unique(self._slots(sets), return_counts=True)
        for row in np.flatnonzero(n_duplicates):
            np.add.at(
                counts,
                np.searchsorted(slots, self._slots([sets[row]])),
                n_duplicates[row],
            )
        ranges, starts = np.unique(slots >> _SLOT_BITS, return_index=True)
        range_slices = [slice(*bounds) for bounds in pairwise([*starts, len(slots)])]
        local_slots = slots & ((1 << _SLOT_BITS) - 1)
        columns = [
            ranges,
            pa.repeat(rows["batch"][0], len(range_slices)),
            [_packed(np.diff(local_slots[part], prepend=0)) for part in range_slices],
            [_packed(np.minimum(counts[part], _MAX_COUNT)) for part in range_slices],
        ]
        return pa.table(columns, schema=_COUNT_SCHEMA)

    def order(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        sets = self._sets(rows)
        magnitude_bytes = b"".join(responses.sort_by("range")["magnitudes"].to_pylist())
        _, slot_indices = np.unique(self._slots(sets), return_inverse=True)
        magnitudes = np.frombuffer(magnitude_bytes, np.uint8)[slot_indices]
        sizes = [len(hashes) for hashes in sets]
        digests = [None] * len(sets)
        tokens = [None] * len(sets)
        seen = set()
        for row, (start, stop) in enumerate(pairwise(lengths_to_offsets(sizes))):
            shared = np.flatnonzero(magnitudes[start:stop])
            if len(shared) and len(shared) >= self.min_shared * sizes[row]:
                digests[row] = xxhash.xxh3_128_digest(sets[row])
                if digests[row] not in seen:
                    seen.add(digests[row])
                    high_bits = magnitudes[start + shared].astype(np.int64) << HASH_BITS
                    tokens[row] = np.sort(high_bits | sets[row][shared])
        return pa.table(
            [rows["doc_id"], sizes, digests, tokens, rows["n_rows"]], schema=_SET_SCHEMA
        )

    def _sets(self, rows: pa.Table) -> list[np.ndarray]:
        return [
            hash_shingles(text.as_py(), self.shingle_words) for text in rows["text"]
        ]

    def _slots(self, sets: list[np.ndarray]) -> np.ndarray:
        return np.concatenate(sets) % (self.n_ranges << _SLOT_BITS)


def _aggregate_slot_counts(requests: pa.Table) -> pa.Table:
    """Sum the counts per slot and return floor(log2(total)) for each batch's slots."""
    slots = [
        np.cumsum(_unpack_uint32(deltas.as_py()), dtype=np.uint32)
        for deltas in requests["slots"]
    ]
    counts = np.concatenate(
        [_unpack_uint32(counts.as_py()) for counts in requests["counts"]]
    )
    _, slot_indices = np.unique(np.concatenate(slots), return_inverse=True)
    magnitudes = np.log2(np.bincount(slot_indices, counts)).astype(np.uint8)[
        slot_indices
    ]
    bounds = pairwise(lengths_to_offsets([len(batch_slots) for batch_slots in slots]))
    responses = [magnitudes[start:stop].tobytes() for start, stop in bounds]
    return pa.table(
        [requests["batch"], requests["range"], responses], schema=_RESPONSE_SCHEMA
    )


def _packed(values: np.ndarray) -> bytes:
    """Pack values as byte-transposed uint32, with all the least significant bytes first.

    Small values then produce long runs of zeros, which compress well in the shuffle.
    """
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack_uint32(packed: bytes) -> np.ndarray:
    return np.frombuffer(
        np.frombuffer(packed, np.uint8).reshape(4, -1).T.tobytes(), "<u4"
    )
