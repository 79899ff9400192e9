from __future__ import annotations

import io
import math
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitchpace.llm import queries
from pitchpace.llm.elias_fano import EliasFano
from pitchpace.llm.segments import SegmentEncoder
from pitchpace.llm.token_files import (
    DocumentTokenizer,
    Shard,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_numbered_documents,
    generate_text,
)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_with_reference_tokenizer(
    rows, path: str, end_id: int
) -> list[tuple[int, bytes]]:
    texts = [text or "" for _, text, *_ in rows]
    encoded = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [
        (row[0], np.array([*e.ids, end_id], "<u4").tobytes())
        for row, e in zip(rows, encoded)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50), max_size=40),
    st.integers(1, 40),
)
def test_elias_fano_round_trip(numbers, repeats):
    numbers = sorted(numbers * repeats)
    encoded = EliasFano.read(
        io.BytesIO(EliasFano.encode(np.array(numbers, np.uint64)).to_bytes())
    )
    assert encoded.at(np.arange(len(numbers))[::-1]).tolist() == numbers[::-1]


def test_elias_fano_size_is_near_theoretical_minimum():
    offsets = np.cumsum(
        np.random.default_rng(0).lognormal(6, 1, 100_000).astype(np.int64)
    )
    encoded = EliasFano.encode(offsets)
    assert (encoded.at(np.arange(len(offsets))) == offsets).all()
    min_bits_per_value = math.log2(math.e * offsets[-1] / len(offsets))
    assert 8 * len(encoded.to_bytes()) / len(offsets) < min_bits_per_value + 1


def test_elias_fano_rejects_invalid_input():
    with pytest.raises(ValueError, match="decrease"):
        EliasFano.encode(np.array([2, 1]))
    with pytest.raises(IndexError):
        EliasFano.encode(np.array([1, 2])).at([2])


def test_query_matches_reference_tokenizer(spark, sample_dir, sample_rows):
    expected, start = [], 0
    for doc_id, ids in sorted(
        encode_with_reference_tokenizer(sample_rows, tokenizer_path(), 2)
    ):
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert to_multiset(queries.token_files(spark, sample_dir)) == to_multiset(expected)


@pytest.mark.parametrize(
    ("name", "end_id", "by_word"),
    [("word_bpe_49k.json", 2, True), ("byte_bpe_50k.json", 70_000, False)],
)
def test_edge_case_rows_round_trip(spark, odd_docs, tmp_path, name, end_id, by_word):
    path = tokenizer_path(name)
    output_dir = str(tmp_path / "token files")
    write_token_files(
        odd_docs, output_dir, DocumentTokenizer.from_file(path, end_id, by_word)
    )
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert to_multiset((r.doc_id, bytes(r.ids)) for r in actual) == to_multiset(
        encode_with_reference_tokenizer(EDGE_CASE_ROWS, path, end_id)
    )
    non_null_ids = sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None)
    assert [row.doc_id for row in actual] == [None, None, *non_null_ids]
    assert [row.start for row in actual[1:]] == [
        row.start + row.n_tokens for row in actual[:-1]
    ]


def test_shards_are_raw_arrays_with_random_access(spark, tmp_path):
    texts = [f"{generate_text(seed, 200)} " * 300 for seed in range(72)]
    tokenizer = DocumentTokenizer.from_file(tokenizer_path(), 2, by_word=True)
    write_token_files(
        make_numbered_documents(spark, texts),
        str(tmp_path),
        tokenizer,
        shard_tokens=1000,
    )
    files = sorted(tmp_path.glob("*.ids"))
    assert any(file.stem.endswith("-00001") for file in files)
    base_encodings = encode_with_reference_tokenizer(
        [(0, generate_text(seed, 200)) for seed in range(72)], tokenizer_path(), 2
    )
    expected = [
        np.append(np.tile(np.frombuffer(ids, "<u4")[:-1], 300), 2)
        for _, ids in base_encodings
    ]
    stored_ids = np.concatenate([np.fromfile(file, "<u2") for file in files])
    assert (stored_ids == np.concatenate(expected)).all()
    last_shard = Shard(f"file:{tmp_path}", files[-1].stem)
    assert (last_shard[len(last_shard) - 1] == expected[-1]).all()
    start_offsets = dict(
        read_token_files(spark, str(tmp_path)).select("doc_id", "start").collect()
    )
    assert start_offsets == dict(enumerate(np.cumsum([0, *map(len, expected[:-1])])))


def test_per_word_encoding_matches_full_text_encoding():
    fragments = [
        "It",
        "'s",
        "'",
        "s",
        "Σ",
        "ΑΣ",
        "e",
        "́",
        ".",
        ",",
        "!",
        "1",
        " ",
        "\n",
        " ",
    ]
    fragments += ["É", "ß", "İ", "ǅ", "ª"]
    rng = np.random.default_rng(0)
    texts = [
        "".join(rng.choice([*fragments, "<|endoftext|>"], 12)) for _ in range(3000)
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    tokenizer = DocumentTokenizer.from_file(tokenizer_path(), 2, by_word=True)
    _, ids, _ = tokenizer.encode(batch)
    assert tokenizer._spellings["A"] == "a", "plain words should take the short way"
    expected = encode_with_reference_tokenizer(
        list(enumerate(texts)), tokenizer_path(), 2
    )
    assert ids.astype("<u4").tobytes() == b"".join(ids for _, ids in expected)


def test_full_segment_cache_does_not_change_token_ids():
    boundaries = np.zeros((256, 256), bool)
    boundaries[:, ord(" ")] = True
    encoder = SegmentEncoder(
        boundaries, lambda texts: [[*text.encode()] for text in texts], capacity=8
    )
    for seed in (0, 1, 0):
        ids, offsets = encoder.encode(pa.array(["", generate_text(seed), ""]))
        assert bytes(ids.tolist()).decode() == generate_text(seed)
        assert offsets.tolist() == [0, 0, len(ids), len(ids)]


def test_writes_empty_table_and_rejects_existing_output(spark, no_docs, tmp_path: Path):
    tokenizer = DocumentTokenizer.from_file(tokenizer_path(), 2)
    write_token_files(no_docs, str(tmp_path), tokenizer)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(no_docs, str(tmp_path), tokenizer)
