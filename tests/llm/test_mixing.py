from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from pitchpace.llm import queries
from pitchpace.llm.mixing import MixSettings, named_weights, plan_mix
from pitchpace.llm.order_statistics import value_at_rank
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents


def expected_sizes_and_targets(rows) -> tuple[Counter, dict]:
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(brute_force.words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    return sizes, brute_force.compute_source_targets(sizes, weights, 1.5, 2)


def assert_sizes_and_targets(actual, input_rows) -> None:
    sizes, targets = expected_sizes_and_targets(input_rows)
    expected = [
        (doc_id, len(brute_force.words(text)), sizes[source], round(targets[source], 5))
        for doc_id, text, _, source in input_rows
    ]
    assert to_multiset(
        (*row[:3], round(row.target, 5)) for row in actual
    ) == to_multiset(expected)
    assert all(
        row.taken == row.copies * row.size and 0 <= row.copies <= 2 for row in actual
    )


def test_query_samples_each_source_close_to_target_size(spark, sample_dir, sample_rows):
    actual = queries.source_mix(spark, sample_dir).collect()
    assert_sizes_and_targets(actual, sample_rows)
    source_by_doc_id = {row[0]: row[3] for row in sample_rows}
    sampled_sizes = Counter()
    for row in actual:
        sampled_sizes[source_by_doc_id[row.doc_id]] += row.taken
        assert 0 <= row.copies - row.target // row.source_size <= 1
    assert sampled_sizes == pytest.approx(
        expected_sizes_and_targets(sample_rows)[1], rel=0.04
    )

    repartitioned_df = queries.read_input_table(spark, sample_dir).repartition(7)
    assert to_multiset(
        plan_mix(repartitioned_df, queries.STANDARD_MIX).allocation()
    ) == to_multiset(actual)


def test_edge_case_rows(odd_docs):
    mix = plan_mix(odd_docs, queries.STANDARD_MIX)
    allocation = mix.allocation().collect()
    mixed_df = mix.documents()
    assert_sizes_and_targets(allocation, EDGE_CASE_ROWS)
    assert mixed_df.columns == odd_docs.columns
    assert to_multiset(mixed_df.select("doc_id")) == to_multiset(
        row[:1] for row in allocation for _ in range(row.copies)
    )


def test_sample_has_fixed_size_and_follows_inclusion_probabilities(spark):
    docs = documents(
        spark, [(n, "one two", "en" if n % 2 else "de") for n in range(4000)]
    )
    settings = MixSettings(
        named_weights({"web": 1}),
        1.5,
        preference=lambda row, _: (row["lang"] == "en").cast("int"),
    )
    samples = []
    en_inclusion_prob = 0.5 + 0.5 * 0.5 * (1 - 0.5)
    for seed in (0, 1):
        extra_rows = to_multiset(
            plan_mix(docs, replace(settings, seed=seed)).documents()
        ) - to_multiset(docs)
        assert len(extra_rows) == extra_rows.total() == 2000
        assert sum(row[2] == "en" for row in extra_rows) == pytest.approx(
            en_inclusion_prob * 2000, abs=60
        )
        samples.append(extra_rows)
    assert samples[0] != samples[1]


def test_pareto_sampling_selects_lowest_ranks(spark):
    sources = ["web", "books", "web"]
    weights = named_weights({"web": 13, "books": 2})
    docs = documents(
        spark, [(n, f"word {n}", "en", sources[n % 3]) for n in range(300)]
    )
    settings = MixSettings(
        weights, preference=lambda row, _: row["doc_id"] % 5 / 4, seed=3
    )
    hashes = dict(docs.select("doc_id", xxhash64(lit(3), "doc_id", "text")).collect())

    expected = {}
    for source, base_copies, fraction in [("web", 1, 0.3), ("books", 0, 0.4)]:
        ranks = {}
        for n in (n for n in hashes if sources[n % 3] == source):
            draw = ((hashes[n] % 2**64 >> 12) + 0.5) / 2**52
            inclusion_prob = fraction + fraction * (1 - fraction) * (n % 5 / 4 - 0.5)
            ranks[n] = (draw / (1 - draw)) / (inclusion_prob / (1 - inclusion_prob))
        sampled_ids = sorted(ranks, key=ranks.get)[: round(fraction * len(ranks))]
        expected |= {n: base_copies + (n in sampled_ids) for n in ranks}
    actual = plan_mix(docs, settings).allocation()
    assert dict(actual.select("doc_id", "copies").collect()) == expected


def test_sample_size_is_fixed_with_duplicate_rows(spark):
    rows = [(1, "one two three four", "en" if n % 4 else "de") for n in range(100)]
    rows += [(n // 30 + 2, "five six seven eight", "en", "books") for n in range(100)]
    docs = documents(spark, rows)
    settings = MixSettings(named_weights({}, default=1), 1.55)
    mix = plan_mix(docs, settings)
    sampled_sizes = mix.allocation().groupBy(col("doc_id") == 1).agg(F.sum("taken"))
    assert dict(sampled_sizes.collect()) == {True: 620, False: 620}
    mixed = to_multiset(mix.documents())
    assert mixed.total() == 310
    assert to_multiset(plan_mix(docs.repartition(5), settings).documents()) == mixed


def test_drops_unweighted_sources_and_caps_targets_at_max_copies(spark):
    docs = documents(
        spark, [(1, "a b", "en", "web"), (2, "c", "en", None), (3, "d", "en", "spam")]
    )
    settings = MixSettings(
        named_weights({"web": 1, None: 0.1}), budget_share=9, max_copies=3
    )
    actual = plan_mix(docs, settings).allocation().select("doc_id", "target", "copies")
    assert to_multiset(actual) == to_multiset([(1, 6.0, 3), (2, 3.0, 3), (3, 0.0, 0)])


def test_value_at_rank_with_ties_and_skewed_buckets(spark):
    rng = random.Random(0)
    values = [1.0] * 100 + [1 + rng.random() * 1e-5 for _ in range(100)]
    values += [10 ** rng.uniform(-9, 9) for _ in range(100)]
    ranks = [1, 77, 150, 222, 300]
    df = spark.createDataFrame(
        [(k, v) for k in [*ranks, 301] for v in values], "k int, v double"
    )
    actual = value_at_rank(df, ["k"], "v", col("k"))
    assert dict(actual.collect()) == {rank: sorted(values)[rank - 1] for rank in ranks}


def test_empty_table(no_docs):
    mix = plan_mix(no_docs, queries.STANDARD_MIX)
    assert mix.allocation().isEmpty() and mix.documents().isEmpty()
