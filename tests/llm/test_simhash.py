from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from pitchpace.llm import queries
from pitchpace.llm.components import find_connected_components, star_links
from pitchpace.llm.simhash import drop_near_duplicates, find_near_duplicates
from pitchpace.llm.vantage_tree import (
    ShardRouter,
    build_tree,
    find_near_duplicate_pairs,
    find_candidate_leaves,
)
from tests.builders import spark_settings
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_numbered_documents,
    generate_text,
)


def expected_groups(rows) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, brute_force.simhash(text)) for doc_id, text, *_ in rows
    ]
    roots = brute_force.find_component_roots(
        brute_force.find_close_pairs(
            (fingerprint for _, fingerprint in doc_fingerprints), 2
        )
    )
    groups = defaultdict(list)
    for doc_id, fingerprint in doc_fingerprints:
        groups[roots.get(fingerprint, fingerprint)].append(doc_id)
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min((i for i in ids if i is not None), default=None),
            len(ids),
        )
        for doc_id, fingerprint in doc_fingerprints
        for ids in [groups[roots.get(fingerprint, fingerprint)]]
    ]


def generate_clustered_fingerprints(n_clusters: int) -> list[int]:
    """Generate signed fingerprints from random walks that flip one or two bits per step."""
    rng, fingerprints = random.Random(0), set()
    for _ in range(n_clusters):
        fingerprint = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 30])):
            fingerprint ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
            fingerprints.add(fingerprint - 2**63)
    return sorted(fingerprints)


def test_query_groups_match_all_pairs_comparison(spark, sample_dir, sample_rows):
    actual = queries.near_duplicates(spark, sample_dir).drop("kept")
    assert to_multiset(actual) == to_multiset(expected_groups(sample_rows))


def test_edge_case_rows(odd_docs):
    groups_df = find_near_duplicates(odd_docs)
    deduped_df = drop_near_duplicates(odd_docs)
    assert to_multiset(groups_df.drop("kept")) == to_multiset(
        expected_groups(EDGE_CASE_ROWS)
    )
    assert deduped_df.columns == odd_docs.columns
    dropped_rows = to_multiset(odd_docs.select("doc_id", "text")) - to_multiset(
        deduped_df.select("doc_id", "text")
    )
    assert {doc_id for doc_id, _ in dropped_rows} == {2, 4, 5, None} and (
        None,
        None,
    ) in dropped_rows
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        groups_df.filter("kept").select("doc_id")
    )


def test_keeps_one_document_per_near_duplicate_group(spark):
    base_text = generate_text(1, 20_000)
    texts = [
        generate_text(2),
        *(f"{base_text} edit{n}" for n in range(6)),
        base_text.upper(),
    ]
    assert to_multiset(
        drop_near_duplicates(make_numbered_documents(spark, texts)).select("doc_id")
    ) == to_multiset([(0,), (1,)])


@pytest.mark.parametrize("max_distance", [0, 2, 5])
def test_sharded_pair_search_matches_brute_force(spark, max_distance):
    fingerprints = generate_clustered_fingerprints(150)
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    expected = brute_force.find_close_pairs(fingerprints, max_distance)
    assert to_multiset(
        find_near_duplicate_pairs(fingerprints_df, max_distance, shard_fingerprints=20)
    ) == to_multiset(expected)
    edges_df = find_near_duplicate_pairs(
        fingerprints_df, max_distance, shard_fingerprints=20, spanning_only=True
    )
    assert brute_force.find_component_roots(
        edges_df.collect()
    ) == brute_force.find_component_roots(expected)


@pytest.mark.parametrize("n_shards", [16, 512, 8192])
def test_replication_factor_is_bounded_regardless_of_shard_count(n_shards):
    rng = np.random.default_rng(1)
    sample, fingerprints = np.split(
        rng.integers(0, 2**64, 64 * n_shards + 5000, np.uint64), [-5000]
    )
    router = ShardRouter(sample, n_shards, max_distance=2)
    assert len(router.route(fingerprints, 0)[0]) == 3 * len(fingerprints)
    assert len(router.route(fingerprints, 2)[0]) < 4.5 * len(fingerprints)

    def get_shards_by_fingerprint(radius):
        shards = defaultdict(set)
        for fingerprint, shard in zip(
            *router.route(np.array(clustered_fingerprints).view(np.uint64), radius)
        ):
            shards[int(fingerprint.view(np.int64))].add(shard)
        return shards

    clustered_fingerprints = generate_clustered_fingerprints(60)
    index_shards = get_shards_by_fingerprint(0)
    probe_shards = get_shards_by_fingerprint(2)
    for a, b in brute_force.find_close_pairs(clustered_fingerprints, 2):
        assert probe_shards[a] & index_shards[b] or probe_shards[b] & index_shards[a]


def test_fingerprints_sharing_a_band_are_partitioned_by_distance():
    fingerprints = np.random.default_rng(2).integers(0, 2**64, 60_000, np.uint64)
    fingerprints[::3] <<= 22
    _, shards = ShardRouter(fingerprints[:6400], 100, max_distance=2).route(
        fingerprints, 0
    )
    assert np.bincount(shards).max() < 2 * len(fingerprints) / 100


def test_triangle_inequality_prunes_most_of_the_tree():
    fingerprints = np.random.default_rng(0).integers(
        2**64, size=50_000, dtype=np.uint64
    )
    candidates = find_candidate_leaves(
        build_tree(fingerprints, 32), fingerprints[:200], 2
    )
    assert sum(
        len(leaf.points) * len(probes) for leaf, probes in candidates
    ) < 0.04 * 200 * len(fingerprints)


@pytest.mark.parametrize("links_per_task", [10, 1000])
def test_connected_components_handle_chains_stars_and_cycles(spark, links_per_task):
    chain = random.Random(0).sample(range(1000), 60)
    star_edges = [(5000, leaf) for leaf in range(2000, 2300)]
    edges = [*zip(chain, chain[1:]), *star_edges, (-1, -2), (-2, -1)]
    expected = {
        node: root
        for node, root in brute_force.find_component_roots(edges).items()
        if node != root
    }
    edges_df = spark.createDataFrame(
        [*edges, (9000, 9000)], "a long, b long"
    ).repartition(8)
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = find_connected_components(edges_df, links_per_task)
    assert to_multiset(actual) == to_multiset(expected.items())
    assert dict(star_links(np.array(edges)).tolist()) == expected


def test_empty_table(no_docs):
    assert (
        find_near_duplicates(no_docs).isEmpty()
        and drop_near_duplicates(no_docs).isEmpty()
    )
