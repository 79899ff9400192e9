"""Scan text for secrets using one deterministic finite automaton (DFA) for all rules.

The combined DFA scans the bytes of a text once, in reverse, regardless of the number of rules. It
therefore accepts at exactly the offsets where a match starts. Each rule's own DFA then runs forward
from only those few offsets to find the end of the match. No shuffle is required.

Matches of one rule are leftmost-longest and non-overlapping. Matches of different rules may overlap.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, lit, sort_array, struct, transform

from pitchpace.llm.automaton import SEPARATOR, compile_patterns
from pitchpace.llm.batches import map_text_chunks, get_bytes_and_offsets
from pitchpace.llm.texts import doc_id, text_or_empty


@dataclass(frozen=True)
class SecretRule:
    """Matches the greedy prefix ``lead``, then ``secret``, then the literal suffix ``trail``.

    A match whose secret is shorter than ``min_bytes`` is dropped, but still consumes its input.
    """

    kind: str
    secret: str
    lead: str = ""
    min_bytes: int = 1
    trail: str = ""


ASSIGNMENT = SecretRule(
    "assign",
    lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    secret=r"[A-Za-z0-9+/_.=-]+",
    min_bytes=6,
)
ACCESS_KEY = SecretRule("access", r"AKIA[A-Z0-9]+", min_bytes=20)
LONG_HEX = SecretRule("hex", r"[0-9a-f]{24,}")

CORE_RULES = (ASSIGNMENT, ACCESS_KEY, LONG_HEX)

# Documented formats of widely used credentials.
STANDARD_RULES = (
    *CORE_RULES,
    SecretRule("github", r"(gh[pousr]|github_pat)_[A-Za-z0-9_]+", min_bytes=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_bytes=20),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", min_bytes=39),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", min_bytes=24),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_bytes=40),
    SecretRule(
        "bearer", r"[\w.~+/=-]+", lead=r"(?i:authorization: *bearer +)", min_bytes=16
    ),
    SecretRule(
        "url_password", r"[^\s:/@]+", lead=r"://[^\s:/@]+:", min_bytes=3, trail="@"
    ),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
)


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = STANDARD_RULES
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row. ``spans`` is empty if no secrets are found.

    A span has the rule's ``kind``, the ``start`` and exclusive ``end`` of the secret, and the
    ``lead_start`` of the full match, all in code points. Spans are sorted by start, then by rule.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(Scanner(rules))

    def scan_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        spans = scanner.value.spans(chunk["text"])
        return pa.record_batch({"doc_id": chunk["doc_id"], "spans": spans})

    span_schema = "struct<kind string, start long, end long, lead_start long>"
    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    return map_text_chunks(
        texts, scan_chunk, f"doc_id long, spans array<{span_schema}>"
    )


def expand_to_full_matches(
    spans: Column, rules: Sequence[SecretRule] = STANDARD_RULES
) -> Column:
    """Expand ``spans`` to include their prefixes, and re-sort by start, then by rule."""
    kinds = lit([rule.kind for rule in rules])

    def expand_span(span: Column) -> Column:
        return struct(
            span["lead_start"].alias("start"),
            array_position(kinds, span["kind"]).alias("rule"),
            span["kind"].alias("kind"),
            span["end"].alias("end"),
        )

    return sort_array(transform(spans, expand_span))


class Scanner:
    """Finds secrets using DFAs compiled from the given rules."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._rules = tuple(rules)
        patterns = [
            f"(?:{rule.lead})(?:{rule.secret}){re.escape(rule.trail)}" for rule in rules
        ]
        self._starts = compile_patterns(patterns, search=True, backwards=True)
        if self._starts.accepts[0].any():
            raise ValueError("a rule must not match the empty text")
        self._wholes = [compile_patterns([pattern]) for pattern in patterns]
        self._leads = [compile_patterns([rule.lead]) for rule in rules]

    def spans(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(texts)
        data = np.insert(data, offsets[1:], SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        matches = np.array(sorted(self._matches(data)), np.int64).reshape(-1, 4)
        start, rule_index, end, match_start = matches.T

        continuations = np.flatnonzero((data & 0xC0) == 0x80)
        text_start = offsets[np.searchsorted(offsets, start, "right") - 1]
        byte_offsets = np.array([text_start, start, end, match_start])
        code_point_offsets = byte_offsets - np.searchsorted(continuations, byte_offsets)
        kinds = pa.array([rule.kind for rule in self._rules], pa.string()).take(
            rule_index
        )
        spans = pa.StructArray.from_arrays(
            [kinds, *(code_point_offsets[1:] - code_point_offsets[0])],
            ["kind", "start", "end", "lead_start"],
        )
        return pa.ListArray.from_arrays(np.searchsorted(start, offsets), spans)

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield (secret start, rule index, secret end, match start), with offsets in bytes."""
        states = self._starts.states(data[::-1])[::-1]
        starts = np.flatnonzero(self._starts.accepts.any(axis=1)[states])
        text = data.tobytes()
        for rule_index, rule in enumerate(self._rules):
            candidates = starts[self._starts.accepts[states[starts], rule_index]]
            i = 0
            while i < len(candidates):
                start = int(candidates[i])
                end = self._wholes[rule_index].longest_match(text, start)
                secret_start = start + self._leads[rule_index].longest_match(
                    text[start:end], 0
                )
                secret_end = end - len(rule.trail)
                if secret_end - secret_start >= rule.min_bytes:
                    yield secret_start, rule_index, secret_end, start
                i = np.searchsorted(candidates, end)
