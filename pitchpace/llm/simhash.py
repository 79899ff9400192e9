"""Near-duplicate detection using SimHash fingerprints and vantage-point trees.

Shingles are sequences of ``shingle_words`` consecutive words, ASCII-lowercased and joined by
spaces; a shorter text is a single shingle. A fingerprint bit is set if it is set in more than half
of the shingles' XXH64 hashes. Two documents share an edge when the Hamming distance between their
fingerprints is at most ``max_distance``, and each connected component forms a group.

Fingerprints are deduplicated before the search, so a large group of exact duplicates is a single
point. A text with no words has fingerprint zero and is matched like any other. Null ids sort last.
Rows with the same id but different texts are distinct documents; rows with the same id and text
are kept or dropped together.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lower, lpad, struct, xxhash64

from pitchpace.llm.batches import map_text_chunks
from pitchpace.llm.components import find_connected_components
from pitchpace.llm.texts import doc_id, row_as_struct, text_or_empty
from pitchpace.llm.vantage_tree import SHARD_FINGERPRINTS, find_near_duplicate_pairs
from pitchpace.operators.joins import broadcast_if_small, join_dimension
from pitchpace.scratch import saved

HASH_SEED = 42

# Small enough that the 16-bit counters cannot overflow.
_SHINGLES_PER_BLOCK = 1 << 15


@dataclass(frozen=True)
class SimHashSettings:
    shingle_words: int = 3
    max_distance: int = 2
    shard_fingerprints: int = SHARD_FINGERPRINTS


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns ``doc_id``, ``fingerprint`` (hex), ``component_id``, ``group_size`` and ``kept``.
    ``component_id`` is the smallest id in the group, and that document is the one kept.
    """
    return _group_near_duplicates(docs, settings).select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
        "group_size",
        (_document_key() == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the first document of each near-duplicate group."""
    duplicates = _group_near_duplicates(docs, settings).filter(
        _document_key() != col("first")
    )
    duplicate_keys = saved(duplicates.select(_document_key().alias("identity")))
    rows = docs.select(row_as_struct(), doc_id(), _text_hash()).withColumn(
        "identity", _document_key()
    )
    return rows.join(
        broadcast_if_small(duplicate_keys), "identity", "left_anti"
    ).select("row.*")


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while block := b"".join(islice(hashes, _SHINGLES_PER_BLOCK)):
        bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), signed=True)


def _group_near_duplicates(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's fingerprint with its group's ``first`` document key and ``group_size``."""
    fingerprinted = saved(_compute_fingerprints(docs, settings.shingle_words))
    distinct_fingerprints = saved(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(_document_key()).alias("first"), count("*").alias("n_rows")
        )
    )
    edges = find_near_duplicate_pairs(
        distinct_fingerprints,
        settings.max_distance,
        settings.shard_fingerprints,
        spanning_only=True,
    )
    roots = find_connected_components(edges).withColumnRenamed("node", "fingerprint")

    def with_root(df: DataFrame) -> DataFrame:
        joined = df.join(broadcast_if_small(roots), "fingerprint", "left")
        return joined.withColumn("root", coalesce("root", "fingerprint"))

    groups = (
        with_root(distinct_fingerprints)
        .groupBy("root")
        .agg(F.min("first").alias("first"), F.sum("n_rows").alias("group_size"))
    )
    return join_dimension(with_root(fingerprinted), groups, ["root"], "inner")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        texts = chunk["text"].cast(pa.large_binary()).to_pylist()
        fingerprints = pa.array(
            [compute_simhash(text, shingle_words) for text in texts], pa.int64()
        )
        return chunk.drop_columns("text").append_column("fingerprint", fingerprints)

    rows = docs.select(doc_id(), _text_hash(), text_or_empty().alias("text"))
    return map_text_chunks(
        rows, fingerprint_chunk, "doc_id long, text_hash long, fingerprint long"
    )


def _text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("text_hash")


def _document_key() -> Column:
    """Return a sortable key that identifies a document even when ids are null or duplicated."""
    return struct(col("doc_id").isNull().alias("has_no_id"), "doc_id", "text_hash")
