"""Tokenize text with a SentencePiece model in a single Viterbi pass over an automaton.

An Aho-Corasick automaton built from all pieces scans the text once. At each position, its output
links yield every piece that ends there, and each piece relaxes that position's best score.

For a unigram model, this is the native segmentation algorithm. A BPE model is defined by merges, so
maximizing the total score would produce id sequences that downstream models never saw in training.
However, a piece sequence is the BPE result if and only if each adjacent pair is the BPE result for
its own text. For BPE, a piece therefore only relaxes a position if it can follow the previous
piece, which gives the same ids as applying the merges. The pass also tracks the unconstrained
highest-scoring path, called the *best path*.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, groupby, pairwise
from operator import invert

import ahocorasick
import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from pitchpace.llm.batches import get_bytes_and_offsets
from pitchpace.llm.segments import SegmentEncoder

# SentencePiece encodes a space as this character.
SPACE = "\u2581"

# From the SentencePiece protobuf: the field numbers leading to the model type, and two enum values.
_TRAINER_SPEC, _MODEL_TYPE = 2, 3
_UNIGRAM, _BPE = 1, 2

_MAX_CACHED_PAIRS = 1 << 19
_MAX_CACHE_BYTES = 32 << 20


class Segmenter:
    """Find the best sequence of pieces for a text, given each piece's score.

    Whether one piece can follow another is cached for at most ``capacity`` pairs.
    """

    def __init__(
        self,
        scores: dict[str, float],
        follow_merges: bool,
        capacity: int = _MAX_CACHED_PAIRS,
    ) -> None:
        self._scores = scores
        self._follow_merges = follow_merges
        self._capacity = self._room = capacity
        self._verdicts: dict[str, dict[str, bool]] = {piece: {} for piece in scores}
        self._histories: dict[str, list[tuple[float, str, str]]] = {}
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(
                piece, (piece, len(piece), score, self._verdicts[piece])
            )
        self._automaton.make_automaton()

    def paths(self, text: str) -> tuple[list[str], list[str]]:
        """Return the model's native segmentation and the best path, identical for a unigram model.

        Every character of ``text`` must be a piece. Ties go to the path with the longer last piece.
        """
        native_scores = [0.0] + [-math.inf] * len(text)
        native_last = [""] * (len(text) + 1)
        best_scores = native_scores.copy()
        best_last = native_last.copy()
        for end, (piece, length, score, pair_cache) in self._automaton.iter(text):
            end += 1
            if (path_score := best_scores[end - length] + score) > best_scores[end]:
                best_scores[end], best_last[end] = path_score, piece
            if (path_score := native_scores[end - length] + score) > native_scores[end]:
                previous = native_last[end - length]
                may_follow = pair_cache.get(previous)
                if may_follow is None:
                    may_follow = self._judge_pair(previous, piece)
                if may_follow:
                    native_scores[end], native_last[end] = path_score, piece
        return _backtrack_path(native_last), _backtrack_path(best_last)

    def _judge_pair(self, previous: str, piece: str) -> bool:
        if self._room <= 0:
            for pair_cache in self._verdicts.values():
                pair_cache.clear()
            self._room = self._capacity
        self._room -= 1
        may_follow = not self._follow_merges or self._survive_merging(previous, piece)
        self._verdicts[piece][previous] = may_follow
        return may_follow

    def _survive_merging(self, previous: str, piece: str) -> bool:
        """Return whether applying BPE to ``previous + piece`` yields exactly these two pieces.

        Each piece merges as it would in isolation, unless the pair spanning their boundary becomes
        the highest-priority merge at some step.
        """
        right = self._histories.get(piece) or self._history(piece)
        if not previous or right[-1][1] != piece:
            return right[-1][1] == piece
        left = self._histories.get(previous) or self._history(previous)
        left_step = 0
        right_step = 0
        while True:
            (left_score, _, last), (right_score, first, _) = (
                left[left_step],
                right[right_step],
            )
            boundary_score = self._scores.get(last + first)
            if (
                boundary_score is not None
                and left_score < boundary_score >= right_score
            ):
                return False
            if left_score < right_score:
                right_step += 1
            elif left_score == -math.inf:
                return last == previous
            else:
                left_step += 1

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Compute and cache a piece's BPE steps as (next merge score, first symbol, last symbol)."""
        symbols = list(piece)
        history = self._histories.setdefault(piece, [])
        while True:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            max_score = max(scores, default=-math.inf)
            history.append((max_score, symbols[0], symbols[-1]))
            if max_score == -math.inf:
                return history
            index = scores.index(max_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


@dataclass(frozen=True)
class PieceModel:
    """A serialized unigram or BPE model. SentencePiece loads its vocabulary and normalizes text.

    Setting ``keeps_best_path`` enables ``encode_both`` and doubles memory usage.
    """

    serialized: bytes
    keeps_best_path: bool = False

    @classmethod
    def from_file(cls, path: str) -> PieceModel:
        """Load a model from a local file, which does not need to exist on the executors."""
        with open(path, "rb") as file:
            return cls(file.read())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as piece ids.

        Out-of-vocabulary characters use byte fallback if available, otherwise the unknown piece.
        """
        return (
            self.encode_both(texts)[0] if self.keeps_best_path else self._encoded(texts)
        )

    def encode_both(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the model's native ids and the best-path ids, computed in one pass."""
        if not self.keeps_best_path:
            raise ValueError("this model does not keep the best path")
        combined = self._encoded(texts)
        ids = combined.values.to_numpy()
        offsets = combined.offsets.to_numpy()
        native_positions = np.flatnonzero(ids >= 0)
        native_offsets = np.searchsorted(native_positions, offsets).astype(np.int32)
        native_ids = pa.ListArray.from_arrays(
            native_offsets, ids.take(native_positions)
        )
        return native_ids, pa.ListArray.from_arrays(
            offsets - native_offsets, ~ids.compress(ids < 0)
        )

    def total_scores(self, ids: pa.ListArray) -> np.ndarray:
        """Return the sum of piece scores for each row."""
        rows = ids.value_parent_indices().to_numpy()
        scores = self._scores[ids.flatten().to_numpy()]
        return np.bincount(rows, scores, len(ids)).astype(np.float64)

    def _encoded(self, texts: pa.Array) -> pa.ListArray:
        """Normalize and encode texts. Best-path ids, if enabled, are bit-inverted and interleaved."""
        raw = texts.cast(pa.large_binary()).to_pylist()
        normalized = pa.array(
            map(self._library.normalize, raw), pa.large_binary(), size=len(raw)
        )
        ids, offsets = self._segments.encode(normalized)
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode piece ids to text.

        Control ids are skipped. Null and out-of-range ids decode as the unknown piece.
        """
        flat = ids.flatten().fill_null(-1).to_numpy()
        flat = np.where(
            (flat >= 0) & (flat < len(self._surfaces)), flat, self._library.unk_id()
        )
        data, byte_offsets = get_bytes_and_offsets(self._surfaces.take(flat))
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        texts = []
        for start, stop in pairwise(offsets):
            has_dummy_prefix = self._starts_with_added_space(flat[start:stop])
            content = data[byte_offsets[start] + has_dummy_prefix : byte_offsets[stop]]
            texts.append(content.tobytes().decode(errors="replace"))
        return pa.array(texts, pa.string())

    def _starts_with_added_space(self, ids: np.ndarray) -> bool:
        model = self._library
        pieces = (
            model.id_to_piece(i) for i in map(int, ids) if not model.is_control(i)
        )
        return self._adds_space and next(pieces, "").startswith(SPACE)

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized)

    @cached_property
    def _adds_space(self) -> bool:
        return self._library.normalize("a").startswith(SPACE)

    @cached_property
    def _ids(self) -> dict[str, int]:
        """Piece-to-id mapping, excluding control, unknown, byte and unused pieces."""
        model = self._library
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = (
            i
            for i in range(model.vocab_size())
            if not any(check(i) for check in special_checks)
        )
        return {model.id_to_piece(i): i for i in ids}

    @cached_property
    def _alphabet(self) -> frozenset[str]:
        alphabet = frozenset("".join(self._ids))
        if not alphabet.issubset(self._ids):
            raise ValueError("every character of a piece must be a piece itself")
        return alphabet

    @cached_property
    def _byte_ids(self) -> list[int]:
        ids = self._library.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        return ids if all(map(self._library.is_byte, ids)) else []

    @cached_property
    def _surfaces(self) -> pa.Array:
        model = self._library
        surfaces = [b""] * model.vocab_size()
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        for piece, piece_id in self._ids.items():
            surfaces[piece_id] = piece.replace(SPACE, " ").encode()
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        return pa.array(surfaces, pa.large_binary())

    @cached_property
    def _scores(self) -> np.ndarray:
        return np.array(
            self._library.get_score(list(range(self._library.vocab_size())))
        )

    @cached_property
    def _segmenter(self) -> Segmenter:
        trainer_spec = dict(_iter_protobuf_fields(self.serialized)).get(
            _TRAINER_SPEC, b""
        )
        model_type = dict(_iter_protobuf_fields(trainer_spec)).get(
            _MODEL_TYPE, _UNIGRAM
        )
        if model_type not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")
        scores = {
            piece: self._library.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        return Segmenter(scores, follow_merges=model_type == _BPE)

    @cached_property
    def _segments(self) -> SegmentEncoder:
        """Encoder that splits text at boundaries shared by every possible segmentation.

        A split between two characters is safe if their bytes are never adjacent within a piece.
        """
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for piece in self._ids:
            for left, right in pairwise(piece.encode()):
                can_split[left, right] = False
        if not self._byte_ids:
            # A run of unknown characters is one piece, so only split next to a known character.
            maybe_unknown = [
                byte >= 0x80 or chr(byte) not in self._alphabet for byte in range(256)
            ]
            can_split[np.ix_(maybe_unknown, maybe_unknown)] = False
        capacity = _MAX_CACHE_BYTES * (2 if self.keeps_best_path else 1)
        return SegmentEncoder(can_split, partial(map, self._segment_ids), capacity)

    def _segment_ids(self, segment: str) -> Iterable[int]:
        if not self._alphabet.issuperset(segment):
            return self._ids_with_unknown(segment)
        native_path, best_path = self._segmenter.paths(segment)
        return self._kept(
            map(self._ids.get, native_path), map(self._ids.get, best_path)
        )

    def _ids_with_unknown(self, segment: str) -> Iterator[int]:
        for is_known, characters in groupby(segment, self._alphabet.__contains__):
            run = "".join(characters)
            if is_known:
                yield from self._segment_ids(run)
            else:
                fallback_ids = self._byte_ids and [
                    self._byte_ids[byte] for byte in run.encode()
                ]
                ids = fallback_ids or [self._library.unk_id()]
                yield from self._kept(ids, ids)

    def _kept(
        self, native_ids: Iterable[int], best_ids: Iterable[int]
    ) -> Iterable[int]:
        return (
            chain(native_ids, map(invert, best_ids))
            if self.keeps_best_path
            else native_ids
        )

    def __reduce__(self) -> tuple:
        """Pickle the model without its cached state; executors rebuild the automaton."""
        return PieceModel, (self.serialized, self.keeps_best_path)


def _backtrack_path(last_pieces: list[str]) -> list[str]:
    path, end = [], len(last_pieces) - 1
    while last_pieces[end]:
        path.append(last_pieces[end])
        end -= len(last_pieces[end])
    return path[::-1]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte - 0x80 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        fixed_size = {1: 8, 5: 4}.get(wire_type)
        yield field_number, (
            stream.read(fixed_size or read_varint()) if wire_type else read_varint()
        )
