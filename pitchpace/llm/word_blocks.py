"""Store a corpus as dictionary-encoded blocks, for models with per-word parameters.

A *block* is a file holding tens of megabytes of documents, with each token encoded as a block-local
word id. The vocabulary is hash-partitioned into *shards*, and ids are assigned in shard order, so
concatenating the values a block receives from the shards gives a lookup table indexed by word id.
Tokens are never shuffled again, and each word is shuffled once per block regardless of frequency.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from pitchpace.filesystem import SharedPath
from pitchpace.llm.batches import (
    CHUNK_BYTES,
    Batches,
    to_binary_array,
    map_batches,
    tokenize_texts,
    lengths_to_offsets,
    get_bytes_and_offsets,
    iter_text_chunks,
)
from pitchpace.scratch import scratch_folder
from pitchpace.sources.task_files import resolve_filesystem

BLOCK_BYTES = 32 << 20


@dataclass(frozen=True)
class WordBlocks:
    """A directory of corpus blocks. Only blocks returned by ``write`` belong to the corpus."""

    uri: str
    n_shards: int
    block_bytes: int

    @classmethod
    def sized_for(cls, df: DataFrame, block_bytes: int = BLOCK_BYTES) -> WordBlocks:
        """Create a new block directory, with roughly one shard per expected block."""
        folder = SharedPath(df.sparkSession, scratch_folder(df.sparkSession, "blocks"))
        folder.make_folder()
        n_bytes = df.agg(F.sum(octet_length("text"))).first()[0] or 0
        return cls(folder.uri(), n_bytes // block_bytes + 1, block_bytes)

    def write(self, df: DataFrame) -> DataFrame:
        """Lazily write rows of ``doc_id``, ``held_out`` and ``text`` as blocks.

        Return the ``words`` and their ``counts`` per ``shard`` and ``block``. Counts exclude
        held-out rows. A rerun task writes new blocks, so materialize the result once.
        """
        schema = "shard long, block string, words array<binary>, counts array<long>"
        return map_batches(df, self._write_blocks, schema)

    def read(self, block: str) -> pa.Table:
        """Read a block's rows, with the text replaced by word ids in ``symbols``."""
        fs, base = resolve_filesystem(self.uri)
        with fs.open_input_file(f"{base}/{block}") as file:
            return pq.ParquetFile(file).read(use_threads=False)

    def _write_blocks(self, batches: Batches) -> Batches:
        buffer, n_bytes = [], 0
        for chunk in iter_text_chunks(batches, min(CHUNK_BYTES, self.block_bytes)):
            tokens, offsets = tokenize_texts(chunk["text"])
            docs = chunk.drop_columns("text").append_column(
                "length", pa.array(np.diff(offsets))
            )
            buffer.append((docs, pc.dictionary_encode(tokens.cast(pa.binary()))))
            if (n_bytes := n_bytes + chunk.nbytes) >= self.block_bytes:
                yield self._write_block(buffer)
                buffer, n_bytes = [], 0
        if buffer:
            yield self._write_block(buffer)
        pa.default_memory_pool().release_unused()

    def _write_block(
        self, chunks: list[tuple[pa.RecordBatch, pa.Array]]
    ) -> pa.RecordBatch:
        docs = pa.Table.from_batches([batch for batch, _ in chunks])
        encoded = (
            pa.chunked_array([arr for _, arr in chunks])
            .unify_dictionaries()
            .combine_chunks()
        )
        shards = (hash_words(encoded.dictionary) % self.n_shards).view(np.int64)
        shard_order = np.argsort(shards, kind="stable")
        symbols = np.argsort(shard_order).astype(np.uint32)[encoded.indices.to_numpy()]
        lengths = docs["length"].to_numpy()
        is_training = np.repeat(~docs["held_out"].to_numpy(), lengths)
        counts = np.bincount(symbols[is_training], minlength=len(shards))

        (fs, base), name = resolve_filesystem(self.uri), uuid.uuid4().hex
        table = docs.append_column(
            "symbols", to_binary_array(symbols, lengths_to_offsets(lengths))
        )
        options = {
            "use_dictionary": False,
            "write_statistics": False,
            "compression": "zstd",
        }
        pq.write_table(
            table.drop_columns("length"), f"{base}/{name}", filesystem=fs, **options
        )

        shard_ids, shard_sizes = np.unique(shards, return_counts=True)
        offsets = lengths_to_offsets(shard_sizes).astype(np.int32)
        return pa.record_batch(
            {
                "shard": shard_ids,
                "block": pa.repeat(name, len(shard_ids)),
                "words": pa.ListArray.from_arrays(
                    offsets, encoded.dictionary.take(shard_order)
                ),
                "counts": pa.ListArray.from_arrays(offsets, counts),
            }
        )


def flatten_sequences(docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ids of the given block rows as one flat array, plus each row's offset."""
    data, offsets = get_bytes_and_offsets(docs["symbols"].combine_chunks())
    return data.view(np.uint32), offsets // 4


def hash_words(words: pa.Array) -> np.ndarray:
    values = words.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(words))
