"""Read and write token ids as flat binary files, with Elias-Fano encoded document boundaries.

A folder holds shards whose names sort in ``doc_id`` order:

- ``<shard>.ids`` holds the concatenated token ids as little-endian uint16, or uint32 if the
  vocabulary requires it. It has no header, so a trainer can memory-map it directly.
- ``<shard>.index`` holds a header and two Elias-Fano sequences: the document boundaries within the
  token ids, and the document ids as offsets from the first one.
- ``manifest`` is a Parquet table of the shards and their sizes. Spark commits it last, and readers
  treat it as the source of truth. Files are renamed into place only when complete, so failed and
  retried tasks are safe.

An empty text is encoded as just the end-of-document token. Null ids sort first, and rows with equal
ids are ordered by text hash. A document is never split across shards.
"""

from __future__ import annotations

import io
import string
import struct
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from pitchpace.filesystem import SharedPath
from pitchpace.llm.batches import (
    Batches,
    to_binary_array,
    map_batches,
    lengths_to_offsets,
    slice_by_size,
    iter_text_chunks,
)
from pitchpace.llm.elias_fano import EliasFano
from pitchpace.llm.segments import TEXT_BYTES_PER_CALL, SegmentEncoder
from pitchpace.llm.texts import doc_id, text_or_empty
from pitchpace.sources.task_files import resolve_filesystem

SHARD_TOKENS = 1 << 26

_MANIFEST_SCHEMA = "shard string, n_documents long, n_tokens long"

# Magic bytes, bytes per token id, number of documents with a null id, and the first document id.
_INDEX_HEADER = struct.Struct("<4sBIq")
_MAGIC_BYTES = b"EFT1"

_DOCUMENTS_PER_LOOKUP = 1 << 14
_TOKENS_PER_READ = 1 << 20

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))

# Document ids, token ids and per-document token counts for a chunk of documents.
EncodedChunk = tuple[pa.Array, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class DocumentTokenizer:
    """Wraps a ``tokenizers`` tokenizer and appends ``end_id`` to every document.

    ``by_word`` encodes each distinct word once, which is several times faster. It is only correct
    for tokenizers that drop whitespace and never merge a letter with a following period or comma.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str, end_id: int, by_word: bool = False
    ) -> DocumentTokenizer:
        """Load a tokenizer definition on the driver. The file need not exist on the executors."""
        with open(path, encoding="utf-8") as file:
            return cls(file.read(), end_id, by_word)

    @cached_property
    def id_type(self) -> np.dtype:
        max_id = max(self.end_id, *self._library.get_vocab().values())
        return np.dtype("<u2" if max_id < 1 << 16 else "<u4")

    def encode(self, chunk: pa.RecordBatch) -> EncodedChunk:
        ids, offsets = self._segments.encode(chunk["text"])
        terminated_ids = np.insert(ids.astype(self.id_type), offsets[1:], self.end_id)
        return pa.concat_arrays([chunk["doc_id"]]), terminated_ids, np.diff(offsets) + 1

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _segments(self) -> SegmentEncoder:
        split_table = np.zeros((256, 256), bool)
        if self.by_word:
            split_table[:, list(string.whitespace.encode())] = True
            split_table[np.ix_(list(string.ascii_letters.encode()), list(b".,"))] = True
        return SegmentEncoder(split_table, self._encode_segments)

    @cached_property
    def _spellings(self) -> dict[str, str]:
        """Normalized form of each Latin letter, if runs of them are pre-tokenized as one word."""
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        added_tokens = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        if not (self.by_word and normalizer and pre_tokenizer) or any(
            map(str.isalpha, added_tokens)
        ):
            return {}

        def pre_tokenize(text: str) -> list[str]:
            return [
                word
                for word, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(text)
                )
            ]

        letters = "".join(
            letter for letter in _LATIN_LETTERS if len(pre_tokenize(letter * 2)) == 1
        )
        normalized = {letter: "".join(pre_tokenize(letter)) for letter in letters}
        return (
            normalized
            if pre_tokenize(letters) == ["".join(normalized.values())]
            else {}
        )

    def _encode_segments(self, segments: list[str]) -> Iterator[list[int]]:
        """Yield the token ids of each segment.

        Words made only of Latin letters take a fast path straight to the model, bypassing tokenizer
        pipeline steps that cost four times as much.
        """
        is_latin = frozenset(self._spellings).issuperset
        translation_table = str.maketrans(self._spellings)
        tokenize = self._library.model.tokenize
        for segment in segments:
            if (word := segment.lstrip(string.whitespace)) and is_latin(word):
                yield [
                    token.id for token in tokenize(word.translate(translation_table))
                ]
            else:
                yield self._library.encode(segment, add_special_tokens=False).ids


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: DocumentTokenizer,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize all texts into a new ``folder``, closing a shard once it reaches ``shard_tokens``."""
    target = SharedPath(docs.sparkSession, folder)
    if target.child_names():
        raise FileExistsError(f"{folder} is not empty")
    target.make_folder()
    root = target.uri()
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def write_partition(batches: Batches) -> Batches:
        chunks = map(
            broadcast_tokenizer.value.encode,
            iter_text_chunks(batches, TEXT_BYTES_PER_CALL),
        )
        for shard_number, first_chunk in enumerate(chunks):
            name = f"{TaskContext.get().partitionId():07d}-{shard_number:05d}"
            yield _write_shard(root, name, chain([first_chunk], chunks), shard_tokens)

    sort_keys = ["doc_id", xxhash64("text")]
    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    map_batches(sorted_texts, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    broadcast_tokenizer.destroy()


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document in ``folder``.

    ``start`` is the document's token offset across all shards. ``ids`` is a binary column of
    little-endian uint32 values.
    """
    root = SharedPath(spark, folder).uri()
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards = manifest.select("shard", offset.alias("start")).repartition(
        max(manifest.count(), 1)
    )

    def read_partition(batches: Batches) -> Batches:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from Shard(root, row["shard"]).documents(row["start"])

    return map_batches(
        shards, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class Shard:
    """Random-access reader for one shard under the URI ``root``. The index stays compressed."""

    def __init__(self, root: str, name: str) -> None:
        self._files, folder = resolve_filesystem(root)
        self._ids_path = f"{folder}/{name}.ids"
        with self._files.open_input_stream(f"{folder}/{name}.index") as stream:
            index = io.BytesIO(stream.read())
        header = _INDEX_HEADER.unpack(index.read(_INDEX_HEADER.size))
        magic, self._id_bytes, self._n_without_id, self._first_id = header
        if magic != _MAGIC_BYTES:
            raise ValueError(f"{name}.index is not a token index")
        self._boundaries = EliasFano.read(index)
        self._doc_ids = EliasFano.read(index)

    def __len__(self) -> int:
        return self._boundaries.length - 1

    def __getitem__(self, position: int) -> np.ndarray:
        """Return the token ids of the document at ``position`` in the shard."""
        with self._files.open_input_file(self._ids_path) as file:
            return self._read(file, *self._boundaries.at([position, position + 1]))

    def documents(self, start: int = 0) -> Batches:
        """Yield all documents in order. ``start`` is the shard's token offset within its folder."""
        with self._files.open_input_file(self._ids_path) as file:
            for first in range(0, len(self), _DOCUMENTS_PER_LOOKUP):
                positions = np.arange(
                    first, min(first + _DOCUMENTS_PER_LOOKUP, len(self)) + 1
                )
                boundaries = self._boundaries.at(positions).astype(np.int64)
                for doc_slice in slice_by_size(np.diff(boundaries), _TOKENS_PER_READ):
                    offsets = boundaries[doc_slice.start : doc_slice.stop + 1]
                    ids = self._read(file, offsets[0], offsets[-1]).astype("<u4")
                    yield pa.record_batch(
                        {
                            "doc_id": self._doc_ids_at(positions[doc_slice]),
                            "start": start + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids": to_binary_array(ids, offsets - offsets[0]),
                        }
                    )

    def _doc_ids_at(self, positions: np.ndarray) -> pa.Array:
        id_indices = positions[positions >= self._n_without_id] - self._n_without_id
        ids = pa.array(self._doc_ids.at(id_indices).view(np.int64) + self._first_id)
        return pa.concat_arrays(
            [pa.nulls(len(positions) - len(id_indices), pa.int64()), ids]
        )

    def _read(self, file: pa.NativeFile, start: int, stop: int) -> np.ndarray:
        count = int(stop - start)
        content = file.read_at(count * self._id_bytes, int(start) * self._id_bytes)
        return np.frombuffer(content, f"<u{self._id_bytes}", count)


def _write_shard(
    root: str, name: str, chunks: Iterable[EncodedChunk], shard_tokens: int
) -> pa.RecordBatch:
    """Write chunks until the shard is full, and return its manifest row."""
    doc_ids, lengths, n_tokens = [], [], 0
    with _open_atomic_write(root, f"{name}.ids") as stream:
        for chunk_doc_ids, tokens, chunk_lengths in chunks:
            stream.write(tokens.tobytes())
            doc_ids.append(chunk_doc_ids)
            lengths.append(chunk_lengths)
            n_tokens += len(tokens)
            if n_tokens >= shard_tokens:
                break
    doc_ids = pa.concat_arrays(doc_ids)
    non_null_ids = doc_ids.drop_null().to_numpy()
    first_id = non_null_ids[0] if len(non_null_ids) else 0
    with _open_atomic_write(root, f"{name}.index") as stream:
        stream.write(
            _INDEX_HEADER.pack(
                _MAGIC_BYTES, tokens.itemsize, doc_ids.null_count, first_id
            )
        )
        stream.write(
            EliasFano.encode(lengths_to_offsets(np.concatenate(lengths))).to_bytes()
        )
        stream.write(
            EliasFano.encode((non_null_ids - first_id).view(np.uint64)).to_bytes()
        )
    return pa.record_batch(
        {"shard": [name], "n_documents": [len(doc_ids)], "n_tokens": [n_tokens]}
    )


@contextmanager
def _open_atomic_write(root: str, name: str) -> Iterator[BinaryIO]:
    filesystem, folder = resolve_filesystem(root)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.unfinished"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, f"{folder}/{name}")
