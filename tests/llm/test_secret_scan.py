"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from pitchpace.llm import queries
from pitchpace.llm.automaton import compile_patterns
from pitchpace.llm.secret_scan import (
    CORE_RULES,
    STANDARD_RULES,
    Scanner,
    SecretRule,
    scan_secrets,
)
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, make_numbered_documents

KEYWORD_PATTERN = "(?ai)(?:password|passwd|secret|token|api_?key)"
ASSIGNMENT_PATTERN = KEYWORD_PATTERN + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def find_reference_spans(text: str) -> list[tuple[str, int, int, int]]:
    spans = [
        (kind, *match.span(1), match.start())
        for kind, pattern, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_texts(scanner: Scanner, texts: list[str]) -> list[list[tuple]]:
    spans_per_text = scanner.spans(pa.array(texts)).to_pylist()
    return [[tuple(span.values()) for span in spans] for spans in spans_per_text]


def test_query_matches_reference_regexes(spark, sample_dir, sample_rows):
    expected = []
    for doc_id, text, *_ in sample_rows:
        spans = find_reference_spans(text)
        value_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        ]
        match_spans = ",".join(f"{kind}:{start}:{end}" for kind, _, end, start in spans)
        by_match_start = sorted(spans, key=lambda span: span[3])
        sorted_match_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, _, end, start in by_match_start
        )
        digest = hashlib.sha256(sorted_match_spans.encode()).hexdigest()
        expected.append(
            (doc_id, *counts, digest, sorted_match_spans, match_spans, value_spans)
        )
    assert any(row[-1] for row in expected)
    assert to_multiset(queries.secret_spans(spark, sample_dir)) == to_multiset(expected)


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    make_numbered_documents(spark, ["é Token = '" + "ab" * 12]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = queries.secret_spans(spark, str(tmp_path)).first()
    assert (actual.spans, actual.value_spans) == (
        "assign:2:35,hex:11:35",
        "assign:11:35,hex:11:35",
    )
    assert actual.base_sha256 == hashlib.sha256(b"assign:2:35,hex:11:35").hexdigest()


def test_overlaps_short_matches_and_multibyte_characters():
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "apikey",
        "ſecret",
        "AKIA",
        "ABCDEFGH",
        "0123456789ab",
    ]
    fragments += [*"==::\"'  é😀\n-z"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=n % 60)) for n in range(4000)]
    texts += [
        "token=token: abcdefgh",
        "a" * 12,
        "a" * 12,
        "é" * 999 + "f" * 3000 + "AKIA" * 500,
    ]
    assert scan_texts(Scanner(CORE_RULES), texts) == [
        find_reference_spans(text) for text in texts
    ]


def test_each_non_core_rule_detects_its_secret_format():
    filler = "Xy9" * 14
    samples = {
        "github": f"ghp_{filler}",
        "slack": f"xoxb-{filler}",
        "google": f"AIza{filler}",
        "stripe": f"sk_live_{filler}",
        "jwt": f"eyJ{filler}.eyJ{filler}.{filler}",
        "bearer": f"Authorization: Bearer {filler}",
        "url_password": "://someone:made-up@",
        "private_key": f"-----BEGIN EC PRIVATE KEY-----\n{filler}\n-----END EC PRIVATE KEY-----",
    }
    actual = scan_texts(
        Scanner(STANDARD_RULES), [f"é {sample} end" for sample in samples.values()]
    )
    expected = [
        [(kind, 2 + len(sample.rstrip("@")), 2)] for kind, sample in samples.items()
    ]
    assert [[(span[0], *span[2:]) for span in spans] for spans in actual] == expected


@pytest.mark.parametrize(
    "pattern",
    [
        "(a|ab)(c|bcd)?",
        "a{2,3}b*",
        "(a*b)*c?",
        r"(?i:[^b\d])+.",
        "(a?b?){2}c+",
        r"[\Wb]d|",
    ],
)
def test_automaton_longest_match_agrees_with_regex(pattern):
    automaton = compile_patterns([pattern])
    rng = random.Random(0)
    for text in (bytes(rng.choices(b"aabbcdB1\n", k=n % 9)) for n in range(2000)):
        match_ends = [
            end
            for end in range(len(text) + 1)
            if re.fullmatch(pattern.encode(), text[:end])
        ]
        assert automaton.longest_match(text, 0) == max(match_ends, default=None)


def test_equivalent_patterns_compile_to_same_minimal_dfa():
    dfa, equivalent_dfa = (
        compile_patterns([p], search=True) for p in ("abb", "(a|b)*(abb|aabb|ab{2})")
    )
    assert len(dfa.transitions) == 4
    assert (dfa.transitions == equivalent_dfa.transitions).all() and (
        dfa.accepts == equivalent_dfa.accepts
    ).all()


@pytest.mark.parametrize("n_bytes", [3000, 40_000])
def test_vectorized_scan_matches_sequential_scan_when_states_never_converge(n_bytes):
    automaton = compile_patterns(["(b*ab*ab*a)*b*"])
    data = np.random.default_rng(0).choice(np.frombuffer(b"ab", np.uint8), n_bytes)
    expected_states = [0]
    for byte in data:
        expected_states.append(automaton.transitions[expected_states[-1], byte])
    assert automaton.states(data).tolist() == expected_states[1:]


@pytest.mark.parametrize("pattern", ["^a", "a(?=b)", r"(a)\1", "a+?", "é", "a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        Scanner([SecretRule("odd", pattern)])


def test_detects_secret_at_end_of_long_text(spark):
    text = "wörd " * 1_000_000 + "secret=made-up"
    assert scan_secrets(
        make_numbered_documents(spark, [text])
    ).first().spans == find_reference_spans(text)


def test_edge_case_rows_and_empty_table(odd_docs, no_docs):
    actual = to_multiset(
        (row.doc_id, *row.spans) for row in scan_secrets(odd_docs).collect()
    )
    assert actual == to_multiset(
        (row[0], *find_reference_spans(row[1] or "")) for row in EDGE_CASE_ROWS
    )
    assert scan_secrets(no_docs).isEmpty()
