"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))


def simhash(text: str | None, shingle_size: int = 3) -> int:
    tokens = tokenize_lowercase(text)
    starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else []
    hashes = [
        xxhash.xxh64(" ".join(tokens[i : i + shingle_size]), seed=42).intdigest()
        for i in starts
    ]
    bit_columns = zip(*(f"{hash_value:064b}" for hash_value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def find_close_pairs(
    fingerprints: Iterable[int], max_distance: int
) -> set[tuple[int, int]]:
    fingerprints = set(fingerprints)
    pairs = ((a, b) for a in fingerprints for b in fingerprints if a < b)
    return {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance}


def find_component_roots(edges: Iterable[Sequence[int]]) -> dict[int, int]:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    components: dict[int, set[int]] = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, {a}) | components.get(b, {b})
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def compute_text_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word code points, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    covered = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def compute_source_targets(
    sizes: dict, weights: dict, budget_ratio: float, max_copies: int
) -> dict:
    targets, budget, uncapped = {}, budget_ratio * sum(sizes.values()), set(sizes)
    while uncapped:
        total_weight = sum(weights[source] for source in uncapped)
        targets |= {
            source: budget * weights[source] / total_weight for source in uncapped
        }
        over_cap = {
            source
            for source in uncapped
            if targets[source] > max_copies * sizes[source]
        }
        if not over_cap:
            break
        targets |= {source: max_copies * sizes[source] for source in over_cap}
        budget -= sum(targets[source] for source in over_cap)
        uncapped -= over_cap
    return targets


class KneserNey:
    """Reference modified Kneser-Ney model, using the textbook recursion over dictionaries."""

    def __init__(self, texts: Iterable[str | None], order: int) -> None:
        self.order = order
        raw_counts = Counter(
            tuple(tokens[start : start + length])
            for tokens in map(self._tokens, texts)
            for length in range(1, order + 1)
            for start in range(len(tokens) - length + 1)
        )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.followers = defaultdict(dict)
        for ngram in raw_counts.keys() - {("<S>",)}:
            use_raw = len(ngram) == order or ngram[0] == "<S>"
            self.followers[ngram[:-1]][ngram[-1]] = (
                raw_counts[ngram] if use_raw else continuation_counts[ngram]
            )
        self.discounts = [self._discounts(length) for length in range(order)]

    def probability(self, word: str, context: tuple[str, ...]) -> float:
        uniform_prob = 1 / (len(self.followers[()]) + 1)
        backoff_prob = self.probability(word, context[1:]) if context else uniform_prob
        if not (counts := self.followers.get(context)):
            return backoff_prob
        discount = self.discounts[len(context)]
        backoff_mass = sum(discount[min(count, 3)] for count in counts.values())
        count = counts.get(word, 0)
        return (count - discount[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            counts.values()
        )

    def log10_probability(self, text: str | None) -> float:
        tokens = self._tokens(text)
        ngram_counts = Counter(
            (tokens[i], tuple(tokens[max(i - self.order + 1, 0) : i]))
            for i in range(1, len(tokens))
        )
        return sum(
            n * math.log10(self.probability(*ngram))
            for ngram, n in ngram_counts.items()
        )

    def _discounts(self, context_length: int) -> list[float]:
        follower_counts = [
            c for context, c in self.followers.items() if len(context) == context_length
        ]
        n = Counter(count for counts in follower_counts for count in counts.values())
        if n[1] and n[2] and n[3] and n[4]:
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]

    @staticmethod
    def _tokens(text: str | None) -> list[str]:
        return ["<S>", *tokenize_lowercase(text), "</S>"]
