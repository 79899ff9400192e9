"""Exact deduplication with a two-pass Bloom filter, using only DataFrame operations.

The first pass builds a counting Bloom filter and keeps the bits that are set at least twice. The
second probes every row against those bits. Rows that miss a bit are guaranteed unique and skip the
shuffle; only the remaining candidates are shuffled and compared by SHA-256. False positives cost
time but never change the result. The filter scales with the row count. If it is too large for one
broadcast, it is partitioned by hash range and each row is probed against only its own range.

Texts must match exactly, with null treated as empty. The row with the largest ``doc_id`` is kept,
and null ids sort lowest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    lower,
    max_by,
    sha2,
    shiftleft,
    shiftright,
    struct,
    to_json,
    try_sum,
    unhex,
    when,
    xxhash64,
)

from pitchpace.filesystem import work_folder
from pitchpace.llm import bloom
from pitchpace.llm.texts import doc_id, row_as_struct, text_or_empty
from pitchpace.operators.joins import join_dimension
from pitchpace.scratch import saved, scratch_folder, shared_root

# Maximum number of filter words in a single broadcast.
MAX_FILTER_WORDS = 1 << 22

# A word has 16 nibbles, each with one bit per lane. This mask selects the bits of lane 0.
_FIRST_LANE_MASK = 0x1111_1111_1111_1111


def find_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Rows with the same id and text each count towards ``group_size`` and share a ``kept`` value.
    The texts are scanned once; both passes run over the materialized digests.
    """
    digests = saved(docs.select(doc_id(), _text_digest()))
    unique_df, candidates_df = split_duplicate_candidates(
        digests, digests.count(), max_filter_words
    )
    groups_df = candidates_df.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    singletons_df = unique_df.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    return singletons_df.unionByName(
        join_dimension(candidates_df, groups_df, ["digest"], "inner")
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Deduplicate ``docs`` by text, preserving all columns.

    Ties on id are broken by the largest hash of the row's JSON. Partial aggregation keeps one row
    per text in each task, so heavily duplicated texts add little to the shuffle. The filter uses a
    cheap hash; SHA-256 is computed only for duplicate candidates.
    """
    rows = docs.select(
        row_as_struct(), doc_id(), "text", xxhash64(text_or_empty()).alias("digest")
    )
    unique_df, candidates_df = split_duplicate_candidates(
        rows, docs.count(), max_filter_words
    )
    precedence = struct("doc_id", xxhash64(to_json("row"))).alias("precedence")
    top_row = max_by("row", "precedence").alias("row")
    deduplicated_df = (
        candidates_df.select(_text_digest(), "row", precedence)
        .groupBy("digest")
        .agg(top_row)
    )
    return unique_df.select("row").union(deduplicated_df.select("row")).select("row.*")


def split_duplicate_candidates(
    rows: DataFrame, n_rows: int, max_filter_words: int = MAX_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a guaranteed unique ``digest`` and duplicate candidates."""
    if max_filter_words < 1:
        raise ValueError("max_filter_words must be positive")
    n_words = bloom.required_word_count(n_rows)
    repeated = saved(build_duplicate_filter(rows, n_words))
    indexed_df = rows.withColumn("word", bloom.word_index(_digest_hash(), n_words))
    if repeated.count() <= max_filter_words:
        probed_df = _probed(indexed_df, repeated)
    else:
        probed_df = _probe_filter_by_range(
            indexed_df, repeated, n_words, max_filter_words
        )
    return (
        probed_df.filter("NOT maybe_repeated").select(*rows.columns),
        probed_df.filter("maybe_repeated").select(*rows.columns),
    )


def build_duplicate_filter(rows: DataFrame, n_words: int) -> DataFrame:
    """Return each ``word`` that can match a duplicate ``digest``, with its ``bits`` (first pass).

    Each lane's 16 counters are packed into one long and summed together, so a task shuffles one row
    per distinct word. If a word has enough rows to overflow a counter, all its set bits are kept.
    """
    counters = [try_sum(_lane_counter(lane)) for lane in range(bloom.LANES)]
    above_one = [
        _union_masks([shiftright(counter, n) for n in (1, 2, 3)])
        for counter in counters
    ]
    lanes = [mask.bitwiseAND(_FIRST_LANE_MASK) for mask in above_one]
    repeated_bits = when(count("*") < 16, _interleave_lanes(lanes))
    by_word = rows.groupBy(bloom.word_index(_digest_hash(), n_words).alias("word"))
    words = by_word.agg(coalesce(repeated_bits, bit_or(_bloom_mask())).alias("bits"))
    lane_bits = [
        shiftright("bits", lane).bitwiseAND(_FIRST_LANE_MASK)
        for lane in range(bloom.LANES)
    ]
    return words.filter(least(*lane_bits) > 0)


def _probed(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    has_all_bits = coalesce("bits", lit(0)).bitwiseAND(col("mask")) == col("mask")
    joined_df = rows.withColumn("mask", _bloom_mask()).join(
        broadcast(repeated), "word", "left"
    )
    return joined_df.withColumn("maybe_repeated", has_all_bits).drop(
        "word", "mask", "bits"
    )


def _probe_filter_by_range(
    rows: DataFrame, repeated: DataFrame, n_words: int, words_per_range: int
) -> DataFrame:
    """Write rows partitioned by hash range, then probe them with one job per range and no shuffle."""
    spark = rows.sparkSession
    hash_range = floor(col("word") / words_per_range)
    output_path = scratch_folder(spark, "probed")
    with_range_df = rows.withColumn("range", hash_range)
    with work_folder(spark, shared_root(spark), "ranges") as staging_dir:
        with_range_df.write.partitionBy("range").parquet(f"{staging_dir}/rows")
        staged_df = spark.read.schema(with_range_df.schema).parquet(
            f"{staging_dir}/rows"
        )
        for range_id in range(-(-n_words // words_per_range)):
            partition_df = staged_df.filter(col("range") == range_id).drop("range")
            probed_df = _probed(partition_df, repeated.filter(hash_range == range_id))
            probed_df.write.mode("append").parquet(output_path)
    return spark.read.schema(probed_df.schema).parquet(output_path)


def _digest_hash() -> Column:
    return xxhash64("digest")


def _lane_counter(lane: int) -> Column:
    """Return an increment for the 4-bit counter that the hash selects in this lane."""
    return bloom.bit_at(shiftright(_digest_hash(), 4 * lane).bitwiseAND(15) * 4)


def _bloom_mask() -> Column:
    return _interleave_lanes([_lane_counter(lane) for lane in range(bloom.LANES)])


def _interleave_lanes(lanes: list[Column]) -> Column:
    return _union_masks([shiftleft(bits, lane) for lane, bits in enumerate(lanes)])


def _union_masks(masks: list[Column]) -> Column:
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")
