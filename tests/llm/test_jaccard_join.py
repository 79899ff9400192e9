from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchpace.llm import jaccard_join, prefix_tree, queries, shingle_sets
from pitchpace.llm.jaccard_join import JaccardJoin, JaccardSettings
from pitchpace.llm.prefix_tree import PrefixTree, TokenSets
from pitchpace.operators import joins
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, generate_text


def make_shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    return frozenset(
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    )


def find_similar_pairs(sets, threshold):
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if not a.isdisjoint(b) and len(a & b) >= threshold * len(a | b)
    ]


def components(n_nodes, edges):
    groups = [{node} for node in range(n_nodes)]
    for i, j in edges:
        if groups[i] is not groups[j]:
            groups[i] |= groups[j]
            for node in groups[j]:
                groups[node] = groups[i]
    return groups


def expected_groups(rows, shingle_size, threshold):
    sets = [make_shingles(row[1], shingle_size) for row in rows]
    groups = components(len(rows), find_similar_pairs(sets, threshold))
    ids = [[rows[i][0] for i in group if rows[i][0] is not None] for group in groups]
    return Counter(
        (row[0], len(shingles), min(non_null_ids, default=None), len(group))
        for row, shingles, non_null_ids, group in zip(
            rows, sets, ids, groups, strict=True
        )
    )


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = rng.choices(
            "uvwxyz", k=rng.randint(0, 1)
        )
    return words


@pytest.fixture(scope="module")
def families():
    """Generate chains of near-duplicate texts, many close to the threshold, plus boilerplate."""
    rng = random.Random(4)
    texts = []
    footer = generate_text(99, 60).split()
    for seed in range(25):
        base_words = generate_text(seed, rng.choice([2, 5, 12, 40, 90])).split()
        versions = [base_words + footer * (seed % 2)]
        for _ in range(14):
            versions.append(
                apply_random_edits(rng.choice(versions), rng, rng.randint(0, 4))
            )
        texts += [" ".join(words) for words in versions]
    texts += [
        " ".join([*footer, *generate_text(200 + n, n % 12).split()]).upper()
        for n in range(60)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


small_sets_strategy = st.lists(
    st.tuples(st.sets(st.integers(1, 12), min_size=1), st.integers(0, 2)), max_size=25
)


@settings(deadline=None, max_examples=300)
@given(
    small_sets_strategy,
    st.fractions(Fraction(1, 5), 1, max_denominator=20),
    st.sampled_from([9, 10**6]),
)
def test_prefix_tree_matches_brute_force(samples, threshold, table_cells):
    samples = [
        (tokens, n_unique)
        for tokens, n_unique in samples
        if len(tokens) >= threshold * (len(tokens) + n_unique)
    ]
    full_sets = [
        tokens | {(i, n) for n in range(n_unique)}
        for i, (tokens, n_unique) in enumerate(samples)
    ]
    sets = TokenSets(
        [np.array(sorted(t)) for t, _ in samples], np.array([len(s) for s in full_sets])
    )
    expected = find_similar_pairs(full_sets, threshold)
    nodes = np.arange(len(full_sets))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(prefix_tree, "MAX_TABLE_CELLS", table_cells)
        tree = PrefixTree(sets, threshold)
        actual = [
            (i, j, n)
            for probe_indices, j, overlaps in tree.pairs(sets)
            for i, n in zip(probe_indices, overlaps, strict=True)
            if i < j
        ]
        edges = [
            (first, j)
            for first, *others in tree.connect(sets, nodes, nodes)
            for j in others
        ]
        weights = tree.partner_weights(sets, 2**nodes, nodes)
    neighbours = [[a + b - i for a, b in expected if i in (a, b)] for i in nodes]
    assert weights.tolist() == [sum(2**j for j in others) for others in neighbours]
    assert sorted(actual) == [
        (i, j, len(full_sets[i] & full_sets[j])) for i, j in expected
    ]
    assert components(len(full_sets), edges) == components(len(full_sets), expected)
    assert len(edges) < max(len(full_sets), 1)


def test_prefix_tree_counts_shared_prefix_once_and_prunes_below_threshold(monkeypatch):
    indexed_sets = [
        np.array([*range(1, 21), *range(100 * n, 100 * n + 20)]) for n in range(1, 51)
    ]
    tree = PrefixTree(TokenSets(indexed_sets, np.full(50, 40)), Fraction(4, 5))
    edge_lengths = []
    original_overlaps = prefix_tree._ProbeTable.overlaps
    monkeypatch.setattr(
        prefix_tree._ProbeTable,
        "overlaps",
        lambda table, active, edge: edge_lengths.append(len(edge))
        or original_overlaps(table, active, edge),
    )
    probe = TokenSets([np.array([*range(1, 11), *range(100, 130)])], np.array([40]))
    assert not list(tree.pairs(probe))
    assert edge_lengths == [20]


@pytest.mark.parametrize(
    ("width", "threshold", "sizes", "broadcast_rows"),
    [(4, 0.85, (), 10**6), (3, 0.8, (150, 3000), 10**6), (1, 0.9, (400, 20_000), 0)],
)
def test_groups_match_brute_force_at_any_task_size(
    spark, families, monkeypatch, width, threshold, sizes, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    join_settings = JaccardSettings(width, threshold, *sizes)
    groups_df = JaccardJoin(documents(spark, families), join_settings).groups()
    assert to_multiset(groups_df) == expected_groups(
        families, width, join_settings.share
    )


def test_pairs_and_classes_match_brute_force(spark, families):
    join = JaccardJoin(
        documents(spark, families), JaccardSettings(3, 0.8, shard_tokens=300)
    )
    members = defaultdict(list)
    for doc_id, text in families:
        members[make_shingles(text, 3) or doc_id].append(doc_id)
    sets = [key for key in members if isinstance(key, frozenset)]
    similar_pairs = [
        (sets[i], sets[j]) for i, j in find_similar_pairs(sets, Fraction(4, 5))
    ]
    assert len(similar_pairs) > 500
    assert to_multiset(join.pairs()) == Counter(
        (members[a][0], members[b][0], len(a & b), len(a | b)) for a, b in similar_pairs
    )
    assert to_multiset(join.classes().drop("n_shingles")) == Counter(
        (doc_id, ids[0], len(ids)) for ids in members.values() for doc_id in ids
    )


def test_large_near_duplicate_cluster_is_sharded_without_all_pairs_comparison(
    spark, monkeypatch
):
    words = generate_text(1, 300).split()
    texts = [
        " ".join([*words[: n % 300], f"w{n}", *words[n % 300 + 1 :]])
        for n in range(1500)
    ]
    shard_sizes = []
    original_map_groups = jaccard_join.map_groups

    def map_groups_spy(df, *args):
        shard_sizes.append(
            [row["count"] for row in df.groupBy("shard").count().collect()]
        )
        return original_map_groups(df, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", map_groups_spy)
    docs_df = documents(spark, enumerate(texts + texts[:1] * 1000))
    groups_df = JaccardJoin(
        docs_df, JaccardSettings(4, 0.85, shard_tokens=15_000)
    ).groups()
    assert to_multiset(groups_df.select("component_id", "group_size")) == {
        (0, 2500): 2500
    }
    first_pass_sizes, exact_search_sizes = shard_sizes
    assert max(first_pass_sizes) < 150
    assert sum(exact_search_sizes) < 3000


def test_duplicate_id_and_text_rows_do_not_skew_batches(spark, monkeypatch):
    rows = (
        [(None, generate_text(1))] * 200
        + [(7, generate_text(2))] * 150
        + [(8, None)] * 100
    )
    rows += [
        (7, generate_text(3)),
        (9, f"{generate_text(1)} more"),
        *[(n, generate_text(n)) for n in range(10, 30)],
    ]
    batch_sizes = []
    original_spread = shingle_sets.spread

    def spread_spy(df, key, n_tasks):
        if "text" in df.columns:
            batch_sizes.extend(
                row["count"] for row in df.groupBy(key).count().collect()
            )
        return original_spread(df, key, n_tasks)

    monkeypatch.setattr(shingle_sets, "spread", spread_spy)
    monkeypatch.setattr(shingle_sets, "_REPEATS_PER_RUN", 33)
    groups_df = JaccardJoin(
        documents(spark, rows), JaccardSettings(batch_bytes=6000)
    ).groups()
    assert to_multiset(groups_df) == expected_groups(rows, 5, Fraction(4, 5))
    assert sum(batch_sizes) == len(set(rows))


def test_edge_case_rows_and_empty_table(odd_docs, no_docs):
    assert to_multiset(JaccardJoin(odd_docs).groups()) == expected_groups(
        EDGE_CASE_ROWS, 5, Fraction(4, 5)
    )
    empty_join = JaccardJoin(no_docs)
    assert empty_join.groups().isEmpty() and empty_join.pairs().isEmpty()


def test_null_and_blank_texts_form_singleton_classes(spark):
    classes_df = JaccardJoin(
        documents(spark, enumerate([None, "", " ", " "]))
    ).classes()
    assert to_multiset(classes_df) == Counter((n, 0, n, 1) for n in range(4))


def test_query_matches_brute_force(spark, sample_dir, sample_rows):
    expected = expected_groups(sample_rows, 4, Fraction(85, 100))
    assert to_multiset(queries.jaccard_groups(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "wrong", [{"threshold": 0}, {"threshold": 85}, {"shingle_words": 0}]
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        JaccardSettings(**wrong)


def test_link_counts_match_brute_force_across_small_shards(spark, families):
    cluster = [(1000 + n, f"{generate_text(7, 80)} ending{n % 40}") for n in range(60)]
    rows = [
        *families,
        *cluster,
        cluster[0],
        (None, cluster[1][1]),
        (2000, None),
        (2001, " "),
    ]
    sets = [make_shingles(text, 3) for _, text in rows]
    n_links = Counter(
        node for pair in find_similar_pairs(sets, Fraction(4, 5)) for node in pair
    )
    join = JaccardJoin(documents(spark, rows), JaccardSettings(3, 0.8, 2000, 50_000))
    actual = join.link_counts().collect()
    expected = Counter((row[0], n_links[i]) for i, row in enumerate(rows))
    assert Counter((row.doc_id, row.n_links) for row in actual) == expected
    assert Counter(row[:3] for row in actual) == Counter(
        row[:3] for row in join.classes().collect()
    )


def test_empty_table_has_no_link_counts(spark):
    assert JaccardJoin(documents(spark, [])).link_counts().collect() == []
