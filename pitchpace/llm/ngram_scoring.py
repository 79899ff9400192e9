"""Compute per-document perplexity with a sharded join between document and model n-grams.

N-grams are joined on 64-bit hash keys. Two size-bounded summaries of the model are broadcast: its
most frequent n-grams, which would be hot keys in the join and are summed map-side, and a Bloom
filter, which prunes n-grams missing from the model. The remaining n-grams are shuffled to their
model shard, packed into one row per document and shard, and each row is reduced to one sum. The
summaries affect shuffle volume but never the scores. Weights are summed as fixed-point integers, so
the result does not depend on summation order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    col,
    count_if,
    explode,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftrightunsigned,
    split,
    struct,
    xxhash64,
)

from pitchpace.llm import bloom
from pitchpace.llm.batches import (
    BatchTransform,
    to_binary_array,
    map_text_chunks,
    tokenize_texts,
    lengths_to_offsets,
    probe_shards,
    get_bytes_and_offsets,
)
from pitchpace.llm.kneser_ney import NgramModel
from pitchpace.llm.texts import START, doc_id, text_or_empty
from pitchpace.operators.joins import join_dimension
from pitchpace.scratch import saved

_UNITS_PER_LOG10 = 1 << 28

# Spark's xxhash64 seed, and the left rotation applied to a key before XORing in the next word's hash.
_HASH_SEED = 42
_ROTATION = 21

_RESPONSE_SCHEMA = "document long, doc_id long, n_tokens long, units long"


@dataclass(frozen=True)
class JoinSettings:
    """Size limits for the sharded n-gram join.

    ``hot_ngrams`` and ``max_filter_words`` limit the broadcast size, and ``shard_ngrams`` limits how
    much of the model a task holds. Shards are replicated across tasks so that each task handles
    lookups for about ``text_bytes_per_task`` of text.
    """

    hot_ngrams: int = 1 << 18
    max_filter_words: int = 1 << 21
    min_shards: int = 16
    shard_ngrams: int = 2_000_000
    text_bytes_per_task: int = 256 << 20


@dataclass(frozen=True)
class _WeightTable:
    keys: pd.Index
    units: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> _WeightTable:
        """Build a lookup table, summing the weights of n-grams whose keys collide."""
        summed = rows.group_by("key", use_threads=False).aggregate([("units", "sum")])
        keys = pd.Index(summed["key"].to_numpy().view(np.uint64))
        return cls(keys, np.append(summed["units_sum"].to_numpy(), 0))

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's weight (zero if missing) and a mask of the missing keys."""
        positions = self.keys.get_indexer(keys)
        return self.units[positions], positions < 0


def score_perplexity(
    docs: DataFrame, model: NgramModel, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_tokens``, ``log10_probability`` and ``perplexity`` per row.

    ``n_tokens`` includes the end token, which is the only token of an empty text.
    """
    doc_hash = _document_hash().alias("document")
    lang = col("lang").cast("string")
    n_bytes = octet_length(text_or_empty()).alias("n_bytes")
    doc_metadata = saved(docs.select(doc_hash, doc_id(), lang.alias("lang"), n_bytes))
    total_bytes = doc_metadata.agg(F.sum("n_bytes")).first()[0] or 0

    units = F.round(col("weight") * _UNITS_PER_LOG10).cast("long").alias("units")
    ngrams = model.weights.select(
        "gram", "occurrences", _hash_ngram(col("gram")).alias("key"), units
    )
    n_ngrams = model.weights.count()
    n_shards = max(settings.min_shards, n_ngrams // settings.shard_ngrams + 1)
    n_copies = total_bytes // (n_shards * settings.text_bytes_per_task) + 1
    summaries = docs.sparkSession.sparkContext.broadcast(
        (
            _collect_hot_weights(ngrams, settings.hot_ngrams),
            _build_bloom_filter(ngrams, n_ngrams, settings),
        )
    )

    base_shard = shiftrightunsigned("key", 40).cast("int") % n_shards
    replica_shards = sequence(base_shard, lit(n_shards * n_copies - 1), lit(n_shards))
    sharded_weights = ngrams.select(
        explode(replica_shards).alias("shard"), "key", "units"
    )
    requests = map_text_chunks(
        docs.select(doc_hash, doc_id(), text_or_empty().alias("text")),
        partial(_build_lookup_requests, summaries, model.order, n_shards, n_copies),
        f"shard int, {_RESPONSE_SCHEMA}, keys binary",
    )
    responses = probe_shards(
        sharded_weights, requests, _make_shard_lookup, _RESPONSE_SCHEMA
    )

    # Rows with the same id and text are aggregated together; each reports its token count once.
    n_rows = count_if(col("n_tokens") > 0)
    n_tokens = (F.sum("n_tokens") / n_rows).cast("long")
    log10_prob = (
        n_tokens * model.unknown_log10 + F.sum("units") / n_rows / _UNITS_PER_LOG10
    )
    join_key = struct("doc_id", "document").alias("document")
    scores = responses.groupBy(join_key).agg(
        n_tokens.alias("n_tokens"),
        log10_prob.alias("log10_probability"),
        F.pow(10.0, -log10_prob / n_tokens).alias("perplexity"),
    )
    keyed_docs = doc_metadata.select(join_key, "doc_id", "lang")
    return join_dimension(keyed_docs, scores, ["document"]).drop("document")


def _document_hash() -> Column:
    """Hash id and text to spread documents across shards and distinguish texts that share an id."""
    return xxhash64(doc_id(), text_or_empty())


def _hash_ngram(ngram: Column) -> Column:
    def combine_hash(acc: Column, word: Column) -> Column:
        rotated = shiftleft(acc, _ROTATION).bitwiseOR(
            shiftrightunsigned(acc, 64 - _ROTATION)
        )
        return rotated.bitwiseXOR(xxhash64(word))

    return aggregate(split(ngram, " "), lit(0).cast("long"), combine_hash)


def _collect_hot_weights(ngrams: DataFrame, limit: int) -> _WeightTable:
    """Collect the weights of the start token and all n-grams above a frequency threshold.

    The threshold is the lowest frequency that at most ``limit`` n-grams exceed.
    """
    histogram = ngrams.groupBy("occurrences").count().toArrow()
    histogram = histogram.sort_by([("occurrences", "descending")])
    exceeds_limit = np.cumsum(histogram["count"].to_numpy()) > limit
    threshold = int(histogram["occurrences"].to_numpy()[exceeds_limit].max(initial=1))
    hot_ngrams = ngrams.where((col("occurrences") > threshold) | (col("gram") == START))
    return _WeightTable.of(hot_ngrams.select("key", "units").toArrow())


def _build_bloom_filter(
    ngrams: DataFrame, n_ngrams: int, settings: JoinSettings
) -> np.ndarray:
    n_words = min(
        bloom.required_word_count(n_ngrams),
        1 << settings.max_filter_words.bit_length() - 1,
    )
    by_word = ngrams.groupBy(bloom.word_index(col("key"), n_words).alias("word"))
    nonzero_words = by_word.agg(
        bit_or(bloom.bit_mask(col("key"))).alias("bits")
    ).toArrow()
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint64)


def _build_lookup_requests(
    summaries: Broadcast,
    order: int,
    n_shards: int,
    n_copies: int,
    chunk: pa.RecordBatch,
) -> pa.RecordBatch:
    """Pack the cold n-gram keys into one lookup request per document and shard.

    Exactly one of a document's requests also carries its token count and its sum of hot weights.
    """
    hot_weights, bloom_filter = summaries.value
    tokens, offsets = tokenize_texts(chunk["text"], with_start=True)
    hashes = _hash_tokens(tokens)
    token_docs = np.repeat(np.arange(len(chunk)), np.diff(offsets))
    hot_units = np.zeros(len(chunk), np.int64)
    cold_keys = []
    key_docs = []
    keys, starts = hashes, np.arange(len(hashes))
    for length in range(1, order + 1):
        maybe_present = bloom.might_contain(bloom_filter, keys)
        keys = keys[maybe_present]
        starts = starts[maybe_present]
        units, is_cold = hot_weights.look_up(keys)
        hot_units += np.diff(
            lengths_to_offsets(units)[np.searchsorted(starts, offsets)]
        )
        cold_keys.append(keys[is_cold])
        key_docs.append(token_docs[starts[is_cold]])
        # The model can only contain an n-gram if it also contains its prefix.
        can_extend = starts + length < offsets[token_docs[starts] + 1]
        keys = keys[can_extend]
        starts = starts[can_extend]
        keys = ((keys << _ROTATION) | (keys >> 64 - _ROTATION)) ^ hashes[
            starts + length
        ]

    keys = np.concatenate(cold_keys)
    doc_hashes = chunk["document"].to_numpy()
    key_request_ids = (
        np.concatenate(key_docs) * n_shards + (keys >> 40).view(np.int64) % n_shards
    )
    sort_order = np.argsort(key_request_ids, kind="stable")
    primary_request_ids = np.arange(len(chunk)) * n_shards + doc_hashes % n_shards
    request_ids = np.union1d(pd.unique(key_request_ids), primary_request_ids)
    doc_index, shard = np.divmod(request_ids, n_shards)
    is_primary = request_ids == primary_request_ids[doc_index]
    key_offsets = np.append(
        np.searchsorted(key_request_ids[sort_order], request_ids), len(key_request_ids)
    )
    return pa.record_batch(
        {
            "shard": (
                shard + n_shards * ((doc_hashes[doc_index] >> 32) % n_copies)
            ).astype(np.int32),
            "document": doc_hashes[doc_index],
            "doc_id": chunk["doc_id"].take(doc_index),
            "n_tokens": is_primary * (np.diff(offsets)[doc_index] - 1),
            "units": is_primary * hot_units[doc_index],
            "keys": to_binary_array(keys[sort_order], key_offsets),
        }
    )


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    encoded = pc.dictionary_encode(tokens.cast(pa.large_binary()))
    words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.array(
        [xxhash.xxh64_intdigest(word, _HASH_SEED) for word in words], np.uint64
    )
    return hashes[encoded.indices.to_numpy()]


def _make_shard_lookup(shard: pa.Table) -> BatchTransform:
    weights = _WeightTable.of(shard)

    def sum_weights(requests: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = get_bytes_and_offsets(requests["keys"])
        key_units, _ = weights.look_up(data.view(np.uint64))
        units = requests["units"].to_numpy() + np.diff(
            lengths_to_offsets(key_units)[offsets // 8]
        )
        doc_metadata = requests.select(["document", "doc_id", "n_tokens"])
        return doc_metadata.append_column("units", pa.array(units))

    return sum_weights
