"""Tokenize text with a per-segment cache, so that repeated words are encoded only once."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchpace.llm.batches import to_binary_array, get_bytes_and_offsets

# Enough for nearly two million words and their token ids.
MAX_CACHE_BYTES = 64 << 20

# Each call scans the whole cache, so pass about this much text per call to amortize the scan.
TEXT_BYTES_PER_CALL = 5 << 20


class SegmentEncoder:
    """Splits texts at boundaries that no token can cross, and caches each segment's token ids.

    ``can_split[a, b]`` is true if a text may be split between bytes ``a`` and ``b``. ``encode``
    returns the token ids for each segment in a list. The cache affects only speed, never the ids.
    """

    def __init__(
        self,
        can_split: np.ndarray,
        encode: Callable[[list[str]], Iterable[Sequence[int]]],
        capacity: int = MAX_CACHE_BYTES,
    ) -> None:
        self._cuts = can_split.ravel()
        self._encode = encode
        self._capacity = capacity
        self._known = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offset into it."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pc.dictionary_encode(to_binary_array(data, boundaries))
        ids, id_offsets = get_bytes_and_offsets(
            self._packed_ids(segments.dictionary).take(segments.indices)
        )
        return ids.view(np.int32), id_offsets[np.searchsorted(boundaries, offsets)] // 4

    def _packed_ids(self, segments: pa.Array) -> pa.Array:
        """Return each segment's packed token ids, encoding and caching any cache misses.

        The lookup builds its hash table on ``segments``, which is far smaller than the cache.
        """
        positions = (
            pc.index_in(self._known, value_set=segments).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(positions >= 0)
        cache_indices = np.full(len(segments), -1)
        cache_indices[positions[hits]] = hits
        misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))

        texts = [
            raw.decode("utf-8", "replace")
            for raw in misses.to_numpy(zero_copy_only=False)
        ]
        new_ids = pa.array(
            [array("i", ids).tobytes() for ids in self._encode(texts)], pa.binary()
        )
        self._known = pa.concat_arrays([self._known, misses])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        packed = self._known_ids.take(cache_indices)
        while (
            len(self._known)
            and self._known.nbytes + self._known_ids.nbytes > self._capacity
        ):
            # Evict the newest entries, since frequent segments tend to be cached early.
            retained = slice(len(self._known) * 3 // 4)
            self._known, self._known_ids = (
                self._known[retained],
                self._known_ids[retained],
            )
        return packed.cast(pa.large_binary())
