"""Per-document text measures used by quality rules, as native column expressions.

Every measure takes the text and its array of words and is computed within the row, with no explode
or shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    concat_ws,
    flatten,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pitchpace.functions.sql import let
from pitchpace.llm.texts import WORD_PATTERN

Measure = Callable[[Column, Column], Column]

REPEAT_WINDOW = 3


def n_words(text: Column, words: Column) -> Column:
    return size(words)


def word_chars(text: Column, words: Column) -> Column:
    """Count the code points in all words."""
    return length(concat_ws("", words))


def n_symbols(text: Column, words: Column) -> Column:
    return regexp_count(text, lit("[#*$%&|<>]"))


def n_letterless_words(text: Column, words: Column) -> Column:
    return regexp_count(concat(lit(" "), text), lit(r"\s[^\s\p{L}]++(?!\S)"))


def n_capitals(text: Column, words: Column) -> Column:
    return regexp_count(text, lit(r"\p{Lu}"))


def n_lines(text: Column, words: Column) -> Column:
    """Count the non-blank lines."""
    return size(_nonblank_lines(text))


def n_dup_lines(text: Column, words: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return let(
        _nonblank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    )


def n_repeat_words(text: Column, words: Column) -> Column:
    """Count the words covered by a repeated three-word window, including its first occurrence.

    Windows are first compared by hash. Only those with matching hashes are materialized and
    compared as strings, so the count is exact.
    """
    starts = _repeated_window_starts(words, _candidate_window_starts(words))
    return when(size(words) > REPEAT_WINDOW, _count_covered_words(starts)).otherwise(0)


def _nonblank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _candidate_window_starts(words: Column) -> Column:
    """Return the start positions of windows that share a hash with another window.

    Each window is packed into a long (hash in the high bits, position in the low bits), which sorts
    much faster than a string.
    """

    def pack_window(last_word: Column, start: Column) -> Column:
        window_hash = xxhash64(*_window_words(words, start)[:-1], last_word)
        return shiftleft(window_hash, 32).bitwiseOR(start)

    return _matching_window_starts(
        transform(F.slice(words, REPEAT_WINDOW, size(words)), pack_window),
        alike=lambda a, b: shiftright(a.bitwiseXOR(b), 32) == 0,
        start_of=lambda window: window.bitwiseAND(0xFFFFFFFF).cast("int"),
    )


def _repeated_window_starts(words: Column, starts: Column) -> Column:
    """Filter ``starts`` to the windows whose words exactly match another candidate's."""

    def to_window_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *_window_words(words, start)).alias("text"),
            start.alias("at"),
        )

    return _matching_window_starts(
        transform(starts, to_window_struct),
        alike=lambda a, b: a["text"] == b["text"],
        start_of=lambda window: window["at"],
    )


def _window_words(words: Column, start: Column) -> list[Column]:
    return [
        words[start],
        *(words[start + offset] for offset in range(1, REPEAT_WINDOW)),
    ]


def _matching_window_starts(
    windows: Column,
    alike: Callable[[Column, Column], Column],
    start_of: Callable[[Column], Column],
) -> Column:
    """Return the start positions of windows that match another under the ``alike`` predicate.

    Sorting makes matching windows adjacent, so only consecutive pairs are compared.
    """

    def get_starts_if_matching(a: Column, b: Column) -> Column:
        return when(alike(a, b), array(start_of(a), start_of(b))).otherwise(array())

    def compare_adjacent(ordered: Column) -> Column:
        return zip_with(
            ordered, F.slice(ordered, 2, size(ordered)), get_starts_if_matching
        )

    return array_distinct(flatten(let(sort_array(windows), compare_adjacent)))


def _count_covered_words(starts: Column) -> Column:
    spans = transform(
        starts, lambda start: sequence(start, start + (REPEAT_WINDOW - 1))
    )
    return size(array_distinct(flatten(spans)))
